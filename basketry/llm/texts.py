"""What the text operators share: reading rows, folds, labelled samples and slices of texts."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.sources.storage import stored

# Texts handed to one call of a batch function; one longer text goes alone.
SLICE_BYTES = 8 << 20
# Tells rows apart where their ids are missing or repeated.
ROW_KEY = "_row_key"


def fold(key: str, folds: int) -> Column:
    """The fold of a row, from the CRC-32 of its key written as text; NULL keys are in fold 0."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds, F.lit(0))


def id_and_text(rows: DataFrame, id_col: str = "doc_id", text_col: str = "text", also: tuple[str, ...] = ()) -> DataFrame:
    """Only the id, the text and ``also``, NULL texts as empty ones; other columns cannot clash from here on."""
    return rows.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), *also)


def with_row_key(rows: DataFrame) -> DataFrame:
    """The rows with a unique ``ROW_KEY``, unless they have one.

    A new key holds for one evaluation: store the result before using it twice.
    """
    return rows if ROW_KEY in rows.columns else rows.withColumn(ROW_KEY, F.monotonically_increasing_id())


def drop_rows(docs: DataFrame, found: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows of ``docs`` whose ``ROW_KEY`` is not among those that ``found`` returns for them.

    Rows without a key are stored with one first.
    """
    keyed = docs if ROW_KEY in docs.columns else stored(with_row_key(docs), "keyed_rows")
    return keyed.join(found(keyed).select(ROW_KEY), ROW_KEY, "left_anti").select(*(F.col(f"`{c}`") for c in docs.columns))


def slices(batch: pa.RecordBatch, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch with a ``text`` column into runs of rows holding about ``limit`` bytes of text."""
    sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
    block = np.cumsum(sizes.astype(np.int64)) // limit
    cuts = np.flatnonzero(np.diff(block)) + 1
    for start, end in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
        if end > start:
            yield batch.slice(start, end - start)


def map_texts(
    rows: DataFrame, columns: str, start: Callable[[], Callable[..., Iterable]], also: tuple[str, ...] = ()
) -> DataFrame:
    """One result row per input row: its other columns, then ``columns`` computed from its text.

    ``start`` runs once per task and returns a function from an array of
    texts to one sequence of values per new column.  Columns named in
    ``also`` are further arguments of that function and are not kept.
    """
    kept = [f for f in rows.schema if f.name not in ("text", *also)]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), columns])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = None
        for batch in batches:
            work = work or start()
            for part in slices(batch):
                made = [x if isinstance(x, pa.Array) else pa.array(x) for x in work(*map(part.column, ("text", *also)))]
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(f.name) for f in kept), *made],
                    names=[*(f.name for f in kept), *(c.split()[0] for c in columns.split(", "))],
                )

    return rows.mapInArrow(run, schema)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The runs of characters other than ASCII white space of all texts, and where each text's begin.

    The starts have one more entry than there are texts.
    """
    split = pc.ascii_split_whitespace(texts)
    words, starts = split.flatten(), split.offsets.to_numpy().astype(np.int64)
    starts = starts - starts[0]
    # White space at either end of a text leaves an empty word there.
    there = pc.not_equal(words, "").to_numpy(zero_copy_only=False)
    if not there.all():
        words, starts = words.filter(pa.array(there)), np.append(0, np.cumsum(there))[starts]
    return words, starts


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words in order, and where each text's words start (one more entry than texts).

    Words are runs of characters other than ASCII white space, without their
    case and without punctuation at the ends.
    """
    words, starts = split_words(pc.utf8_lower(texts))
    coded = pc.ascii_trim(words, ".,;:!?\"'()[]{}*#&%$|-").dictionary_encode()
    distinct = pd.util.hash_array(coded.dictionary.to_numpy(zero_copy_only=False), categorize=False)
    return distinct.astype(np.uint64)[coded.indices.to_numpy()], starts


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, limit: int, also: tuple[str, ...] = ()) -> list[tuple]:
    """At most ``limit`` rows (text, label, then the columns ``also`` of ``docs``) on the driver, for fitting.

    Both frames have a ``doc_id``; rows are drawn by its hash and those
    without a label are left out.  Only the drawn ids are sent to the
    documents, so what is broadcast and what is collected are bounded by
    ``limit``.  Equal rows count once.
    """
    drawn = (
        labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
        .select("doc_id", F.col(label).alias("label"))
        .orderBy(F.xxhash64(F.col("doc_id"), F.lit("sample")), "doc_id", "label")
        .limit(limit)
    )
    rows = docs.select("doc_id", "text", *also).join(F.broadcast(drawn), "doc_id").select("text", "label", *also)
    found = {(r.text or "", *r[1:]) for r in rows.toLocalIterator()}
    return sorted(found, key=lambda r: (r[0], str(r[1:])))


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """A table stored as ``<folder>/<table>.parquet``."""
    return spark.read.parquet(f"{folder}/{table}.parquet")
