"""Near-duplicate detection by SimHash fingerprints and a table of pivot distances.

A fingerprint sums up a document's word shingles in 64 bits.  For every
distinct fingerprint the Hamming distances to a fixed set of pivots are
computed once.  Two fingerprints at distance d differ by at most d in every
one of these coordinates, so a pair whose largest coordinate difference
exceeds the limit is discarded; only survivors are compared bit by bit.

Pairs are formed only inside buckets.  The bits are cut into blocks, three
more than may differ, so any pair within the limit agrees on at least three
whole blocks and meets in the bucket of those blocks.  A pivot splits every
bucket further, into cells of its distance.  Fingerprints close to the next
cell also stand there as guests, so no link is lost.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations, repeat
from operator import and_

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm.texts import ROW_KEY, drop_rows, id_and_text, map_texts, stored, with_row_key
from basketry.operators.components import connected_components

# Eight reference fingerprints, one byte of distance each in a packed 64-bit table row.
PIVOTS = [xxhash.xxh64_intdigest(f"pivot {i}") for i in range(8)]


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def fingerprint(text: bytes, width: int = 3) -> int:
    """SimHash of a text's word shingles as an unsigned number.

    Words are runs of bytes other than ASCII white space, with A-Z in lower
    case.  A bit is set when it is set in over half of the shingles' XXH64
    hashes.  Fewer words than ``width`` make one shingle; none give zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    runs = map(b" ".join, zip(*(words[i:] for i in range(width)))) if len(words) >= width else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, runs, repeat(42)), np.uint64)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 14):
        octets = hashes[start : start + (1 << 14)].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, width: int = 3) -> DataFrame:
    """doc_id, ``ROW_KEY`` and the text's fingerprint as a signed 64-bit ``fp``; a NULL text counts as empty."""

    def start():
        def work(texts: pa.Array):
            values = (fingerprint(t, width) for t in texts.cast(pa.binary()).to_pylist())
            return [pa.array(np.fromiter(values, np.uint64, len(texts)).view(np.int64))]

        return work

    return map_texts(id_and_text(with_row_key(docs), also=(ROW_KEY,)), "fp long", start)


def _pivot_table() -> Column:
    """The distances of ``fp`` to all pivots, packed into one long."""
    parts = [F.shiftleft(F.bit_count(F.col("fp").bitwiseXOR(F.lit(_signed(p)))).cast("long"), 8 * i)
             for i, p in enumerate(PIVOTS)]
    return reduce(Column.bitwiseOR, parts)


def _block_masks(max_distance: int) -> list[int]:
    """Masks of every choice of three blocks out of ``max_distance`` + 3."""
    blocks = max_distance + 3
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    masks = [((1 << (end - start)) - 1) << start for start, end in zip(edges, edges[1:], strict=False)]
    return [_signed(sum(chosen)) for chosen in combinations(masks, 3)]


def fingerprint_links(distinct: DataFrame, max_distance: int = 3) -> DataFrame:
    """All pairs a < b of the distinct ``fp`` values that differ in 1 to ``max_distance`` bits."""
    table = distinct.select("fp", _pivot_table().alias("pivots"))
    masks = F.array(*(F.lit(m) for m in _block_masks(max_distance)))
    # Linked fingerprints stand in one cell or in two next to each other, as a cell is wider than ``max_distance``.
    cell_width = 2 * max_distance + 2
    turn = (8 * (F.col("choice") % len(PIVOTS))).cast("int")
    distance = F.call_function("shiftrightunsigned", "pivots", turn).bitwiseAND(F.lit(255))
    cell = F.floor(distance / cell_width)
    guest = distance % cell_width >= cell_width - max_distance
    keyed = (
        table.select("fp", "pivots", F.posexplode(masks).alias("choice", "mask"))
        .withColumn("cells", F.when(guest, F.array(cell, cell + 1)).otherwise(F.array(cell)))
        .withColumn("bucket", F.col("fp").bitwiseAND(F.col("mask")))
        .select("choice", "bucket", "fp", "pivots", F.posexplode("cells").alias("guest", "cell"))
    )
    a, b = keyed.alias("a"), keyed.alias("b")

    def coordinate(side: str, i: int) -> Column:
        return F.shiftrightunsigned(F.col(f"{side}.pivots"), 8 * i).bitwiseAND(F.lit(255))

    near = [F.abs(coordinate("a", i) - coordinate("b", i)) <= max_distance for i in range(len(PIVOTS))]
    same_bucket = reduce(and_, (F.col(f"a.{c}") == F.col(f"b.{c}") for c in ("choice", "bucket", "cell")))
    # Two guests have met in the cell before.
    same_bucket &= F.col("a.guest") + F.col("b.guest") < 2
    verified = F.bit_count(F.col("a.fp").bitwiseXOR(F.col("b.fp"))) <= max_distance
    # Every fingerprint has over twenty rows here, which Spark's size estimate misses: unless told to merge, it
    # would send them all through the driver.
    return (
        a.join(b.hint("merge"), same_bucket & (F.col("a.fp") < F.col("b.fp")) & reduce(and_, near) & verified)
        .select(F.col("a.fp").alias("a"), F.col("b.fp").alias("b"))
        .distinct()
    )


def near_duplicates(docs: DataFrame, width: int = 3, max_distance: int = 3) -> DataFrame:
    """Per document its fingerprint and the smallest id reachable over links.

    Returns doc_id, fingerprint (16 hex digits) and component_id.  Documents
    link when their fingerprints differ in at most ``max_distance`` bits;
    texts without words share the fingerprint zero and link like any other.
    Equal fingerprints are compared once, however many documents share them.
    A component made only of NULL ids has a NULL component_id; repeated rows
    stay repeated.
    """
    return _grouped(docs, width, max_distance).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), F.col("first.doc_id").alias("component_id")
    )


def _grouped(docs: DataFrame, width: int, max_distance: int) -> DataFrame:
    """Per document its id, ``ROW_KEY``, ``fp`` and the ``first`` row of its component: of the smallest id, NULL ids last."""
    marked = stored(fingerprints(docs, width), "fingerprints")
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW_KEY)
    distinct = stored(marked.groupBy("fp").agg(F.min(row).alias("least")), "fingerprints")
    groups = connected_components(fingerprint_links(distinct, max_distance)).withColumnRenamed("node", "fp")
    # All of these tables grow with the documents, so none is broadcast: that would send them through the driver.
    labelled = distinct.join(groups.hint("merge"), "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    smallest = labelled.groupBy("component").agg(F.min("least").alias("first"))
    by_print = labelled.select("fp", "component").join(smallest.hint("merge"), "component").select("fp", "first")
    return marked.join(by_print.hint("merge"), "fp")


def keep_one_per_group(docs: DataFrame, width: int = 3, max_distance: int = 3) -> DataFrame:
    """Of each group of near-duplicates, one row with the smallest id; one without an id only where no other has any."""
    others = F.col(ROW_KEY) != F.col(f"first.{ROW_KEY}")
    return drop_rows(docs, lambda keyed: _grouped(keyed, width, max_distance).where(others))
