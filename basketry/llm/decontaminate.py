"""Benchmark decontamination by greedy string tiling.

A benchmark item has leaked into a document when most of its words stand
there in long enough runs, in whatever order.  Runs of ``seed`` words that
both share are found first, by a join on their hashes.  The join leaves out an
item's most common runs as long as they cannot make up a leak by themselves, so
a phrase that many items and documents have does not pair them all.  A
document's shared stretches are then laid over the item like tiles: the longest match first,
words used once, until no match of ``seed`` words is left.  The share of the
item's words under tiles is its coverage.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.texts import ROW_KEY, drop_rows, id_and_text, slices, stored, word_hashes

# The filter that tells documents' word runs that no item has is 2^18 words of 64 bits (2 MB), whatever the benchmark's size.
FILTER_WORDS = 18
# A run's hash mixes its words' hashes by this factor.
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def run_hashes(words: np.ndarray, seed: int) -> np.ndarray:
    """The hash of every run of ``seed`` words, by its first word."""
    count = max(0, len(words) - seed + 1)
    runs = np.zeros(count, np.uint64)
    for i in range(seed):
        runs = runs * _FACTOR + words[i : i + count]
    return runs ^ (runs >> np.uint64(29))


def longest_matches(a: np.ndarray, b: np.ndarray, free_a: np.ndarray, free_b: np.ndarray, length: int) -> list:
    """(length, start in a, start in b) of unmarked matches of ``length`` or more words, by Karp-Rabin.

    Only matches that cannot be extended to the left are reported, each extended to the right.
    """
    at = defaultdict(list)
    for j, h in enumerate(run_hashes(b, length).tolist()):
        if free_b[j : j + length].all():
            at[h].append(j)
    found = []
    for i, h in enumerate(run_hashes(a, length).tolist()):
        if h not in at or not free_a[i : i + length].all():
            continue
        for j in at[h]:
            if i and j and free_a[i - 1] and free_b[j - 1] and a[i - 1] == b[j - 1]:
                continue
            n = 0
            while i + n < len(a) and j + n < len(b) and free_a[i + n] and free_b[j + n] and a[i + n] == b[j + n]:
                n += 1
            if n >= length:
                found.append((n, i, j))
    return found


def tile(item: np.ndarray, text: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """Greedy string tiling: (length, start in item, start in text), longest first, no word used twice."""
    free_item, free_text, tiles = np.ones(len(item), bool), np.ones(len(text), bool), []
    while found := longest_matches(item, text, free_item, free_text, least):
        longest = max(n for n, _, _ in found)
        for n, i, j in sorted(found, key=lambda m: (-m[0], m[1], m[2])):
            if n < longest:
                break  # shorter ones may have been cut by the tiles just laid; the next search finds what is left
            if free_item[i : i + n].all() and free_text[j : j + n].all():
                free_item[i : i + n] = free_text[j : j + n] = False
                tiles.append((n, i, j))
    return tiles


def covered_words(size: int, places: np.ndarray, width: int) -> np.ndarray:
    """Which of ``size`` words lie in the runs of ``width`` words that begin at ``places``."""
    edges = np.zeros(size + 1, np.int64)
    np.add.at(edges, places, 1)
    np.add.at(edges, places + width, -1)
    return np.cumsum(edges[:-1]) > 0


def telling_runs(runs: np.ndarray, counts: dict[int, int], size: int, width: int, least_coverage: float) -> list[int]:
    """Runs of an item of which every document that it has leaked into shares at least one.

    ``counts`` tells how many documents have each run.  The most common runs
    are left out, as long as all those left out cover too few of the item's
    ``size`` words for a leak.
    """
    places = defaultdict(list)
    for place, run in enumerate(runs.tolist()):
        if run in counts:
            places[run].append(place)
    covered, kept = set(), []
    for run in sorted(places, key=lambda r: (-counts[r], r)):
        more = {word for place in places[run] for word in range(place, place + width)} - covered
        if (len(covered) + len(more)) / size < least_coverage:
            covered |= more
        else:
            kept.append(run)
    return kept


def _items(benchmark: DataFrame, seed: int) -> DataFrame:
    """item_id, the item's word hashes, the width of its runs and their hashes.

    An item shorter than ``seed`` is one run of its own width; those without words are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                hashes, starts = word_hashes(part.column("text"))
                words = [hashes[a:b] for a, b in zip(starts, starts[1:], strict=False)]
                widths = [min(seed, len(w)) for w in words]
                runs = [run_hashes(w, n) if n else w for w, n in zip(words, widths, strict=True)]
                lists = (pa.array([x.view(np.int64) for x in c], pa.list_(pa.int64())) for c in (words, runs))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(widths, pa.int32()), *lists],
                    names=["item_id", "width", "item_words", "runs"],
                )

    rows = id_and_text(benchmark, "item_id")
    kind = rows.schema["doc_id"].dataType.simpleString()
    made = rows.mapInArrow(run, f"item_id {kind}, width int, item_words array<long>, runs array<long>")
    return made.where(F.col("width") > 0)


def _filter(items: DataFrame) -> np.ndarray:
    """The filter's words: a bit is set where a run's hash has its first bits."""
    run = F.explode("runs").alias("run")
    word = F.shiftrightunsigned("run", 64 - FILTER_WORDS).alias("word")
    bit = F.expr(f"shiftleft(1L, cast(shiftrightunsigned(run, {58 - FILTER_WORDS}) & 63 AS int))")
    words = np.zeros(1 << FILTER_WORDS, np.int64)
    for row in items.select(run).groupBy(word).agg(F.bit_or(bit).alias("bits")).toLocalIterator():
        words[row.word] = row.bits
    return words.view(np.uint64)


def _in_filter(words: np.ndarray, runs: np.ndarray) -> np.ndarray:
    bit = (runs >> np.uint64(58 - FILTER_WORDS)) & np.uint64(63)
    return (words[runs >> np.uint64(64 - FILTER_WORDS)] >> bit) & np.uint64(1) > 0


def _shared_stretches(docs: DataFrame, widths: list[int], filter_words: np.ndarray) -> DataFrame:
    """Per document with runs in the filter: the word hashes of those stretches, a 0 between two of them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                hashes, starts = word_hashes(part.column("text"))
                covered, places, keys = np.zeros(len(hashes), bool), [], []
                for width in widths:
                    runs = run_hashes(hashes, width)
                    hit = np.flatnonzero(_in_filter(filter_words, runs))
                    # A run must not reach into the next text.
                    hit = hit[hit + width <= starts[np.searchsorted(starts, hit, side="right")]]
                    covered |= covered_words(len(hashes), hit, width)
                    places.append(hit)
                    keys.append(runs[hit].view(np.int64))
                places, keys, words = np.concatenate(places), np.concatenate(keys), np.flatnonzero(covered)
                order = np.argsort(places, kind="stable")
                places, keys = places[order], keys[order]
                rows = np.unique(np.searchsorted(starts, places, side="right") - 1)
                stretches, shared = [], []
                for start, end in zip(starts[rows], starts[rows + 1], strict=True):
                    own = words[slice(*np.searchsorted(words, (start, end)))]
                    gaps = np.flatnonzero(np.diff(own) > 1) + 1
                    stretches.append(np.insert(hashes[own], gaps, 0).view(np.int64))
                    shared.append(np.unique(keys[slice(*np.searchsorted(places, (start, end)))]))
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id").take(pa.array(rows, pa.int64())),
                        pa.array(stretches, pa.list_(pa.int64())),
                        pa.array(shared, pa.list_(pa.int64())),
                    ],
                    names=["doc_id", "stretches", "keys"],
                )

    rows = id_and_text(docs)
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, stretches array<long>, keys array<long>")


def _telling(items: DataFrame, counts: DataFrame, least_coverage: float) -> DataFrame:
    """item and key, for the runs that :func:`telling_runs` keeps of each item."""
    found = (
        items.select("item", F.explode(F.array_distinct("runs")).alias("key"))
        .join(counts, "key")
        .groupBy("item")
        .agg(F.collect_list(F.struct("key", "documents")).alias("found"))
        .join(items, "item")
        .select("item", "width", F.size("item_words").alias("size"), "runs", "found.key", "found.documents")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [
                telling_runs(
                    runs.values.to_numpy(),
                    dict(zip(keys.as_py(), documents.as_py(), strict=True)),
                    size.as_py(),
                    width.as_py(),
                    least_coverage,
                )
                for _, width, size, runs, keys, documents in zip(*batch.columns, strict=True)
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column("item"), pa.array(kept, pa.list_(pa.int64()))], names=["item", "keys"]
            )

    return found.mapInArrow(run, "item long, keys array<long>").select("item", F.explode("keys").alias("key"))


def leaks(docs: DataFrame, benchmark: DataFrame, least_coverage: float = 0.8, seed: int = 5) -> DataFrame:
    """Pairs of document and benchmark item whose words the document covers to ``least_coverage`` or more.

    Returns doc_id, item_id, coverage and tiles (their number).  An item with
    fewer than ``seed`` words leaks where it stands whole and in one piece;
    one without words cannot leak.  NULL texts count as empty, and long texts
    are searched whole.  Equal rows of either table give equal pairs once.
    Documents with a NULL id are searched like others; items with one are
    left out, as no pair could name them.  An empty table gives no pairs.
    """
    items = _items(benchmark.where(F.col("item_id").isNotNull()), seed).distinct()
    items = stored(items.withColumn("item", F.monotonically_increasing_id()), "benchmark_items")
    # At most ``seed`` widths, and a filter of fixed size, go to every task however large the benchmark is.
    widths = sorted(r.width for r in items.select("width").distinct().collect()) or [seed]
    shared = _shared_stretches(docs, widths, _filter(items)).distinct()
    shared = stored(shared.withColumn("row", F.monotonically_increasing_id()), "benchmark_stretches")

    keys = shared.select("row", F.explode("keys").alias("key"))
    counts = keys.groupBy("key").agg(F.count(F.lit(1)).alias("documents"))
    candidates = (
        keys.join(_telling(items, counts, least_coverage), "key")
        .select("row", "item")
        .distinct()
        .join(items.select("item", "item_id", "width", "item_words"), "item")
        .join(shared.select("doc_id", "row", "stretches"), "row")
        .select("doc_id", "item_id", "width", "item_words", "stretches")
    )

    def coverage(width: int, item: np.ndarray, text: np.ndarray) -> tuple[float, int]:
        # Tiles only cover words of shared runs, so most pairs need no tiling.
        common = np.flatnonzero(np.isin(run_hashes(item, width), run_hashes(text, width)))
        if covered_words(len(item), common, width).sum() / len(item) < least_coverage:
            return 0.0, 0
        tiles = tile(item, text, width)
        return sum(n for n, _, _ in tiles) / len(item), len(tiles)

    def lay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch.column("width"), batch.column("item_words"), batch.column("stretches"), strict=True)
            laid = [coverage(n.as_py(), *(x.values.to_numpy().view(np.uint64) for x in both)) for n, *both in pairs]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("item_id"), pa.array([c for c, _ in laid], pa.float64()),
                 pa.array([n for _, n in laid], pa.int32())],
                names=["doc_id", "item_id", "coverage", "tiles"],
            )

    kinds = {f.name: f.dataType.simpleString() for f in candidates.schema}
    schema = f"doc_id {kinds['doc_id']}, item_id {kinds['item_id']}, coverage double, tiles int"
    return candidates.mapInArrow(lay, schema).where(F.col("coverage") >= least_coverage).distinct()


def drop_leaked(docs: DataFrame, benchmark: DataFrame, least_coverage: float = 0.8, seed: int = 5) -> DataFrame:
    """The documents into which no benchmark item has leaked, with all their columns; ids may be missing in both tables."""
    items = benchmark.select("text").distinct().withColumn("item_id", F.monotonically_increasing_id())

    def found(keyed: DataFrame) -> DataFrame:
        rows = keyed.select(F.col(ROW_KEY).alias("doc_id"), "text")
        return leaks(rows, items, least_coverage, seed).select(F.col("doc_id").alias(ROW_KEY)).distinct()

    return drop_rows(docs, found)
