"""Stream sources and exactly-once sinks for the feed streams.

Sinks keep their progress in a checkpoint folder, so a query stopped at any
point resumes where it left off:

* :func:`append_files` writes append-mode output with Spark's file sink,
  whose commit log makes every micro-batch land exactly once.
* :func:`changelog` writes the keys an update-mode aggregation changed in a
  micro-batch to a folder named after the batch id, replacing that folder
  when a batch is replayed; :func:`current_values` reads the newest value of
  every key.
* :func:`snapshot` replaces a small folder with a complete-mode result.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from basketry.sources.feeds import FeedSpec

BATCH_COLUMN = "batch_id"
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # One limit for all stores of an executor, instead of buffers for each.
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


def single_file_source(path: str) -> str:
    """A file stream source path that matches exactly one stored file.

    File streams take folders or glob patterns; bracketing the last
    character turns a file name into a pattern that matches only itself.
    """
    path = path.rstrip("/")
    if path.endswith(".parquet") and not os.path.isdir(path):
        return path[:-1] + "[" + path[-1] + "]"
    return path


def stream_files(spark: SparkSession, source: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files read as a stream under a fixed schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def stream_feed(spark: SparkSession, source: str, spec: FeedSpec, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files of a raw feed read as a stream under the feed's all-text schema."""
    return stream_files(spark, source, spec.raw_schema, max_files_per_trigger)


def _finish(query: StreamingQuery) -> None:
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def append_files(stream: DataFrame, path: str, checkpoint: str) -> None:
    """Run an append-mode stream over all available input into Parquet files at ``path``."""
    query = (
        stream.writeStream.format("parquet")
        .outputMode("append")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _finish(query)


def state_on_disk(spark: SparkSession) -> AbstractContextManager[None]:
    """Streams started inside keep their state in RocksDB, so it may outgrow the executors' memory."""
    return settings(spark, STATE_ON_DISK)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Queries run inside have these session settings; the earlier ones come back afterwards."""
    before = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def changelog(stream: DataFrame, path: str, checkpoint: str) -> None:
    """Run an update-mode aggregation over all available input, logging changed keys per batch."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/{BATCH_COLUMN}={batch_id}")

    query = (
        stream.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _finish(query)


def snapshot(stream: DataFrame, path: str, checkpoint: str) -> None:
    """Run a complete-mode aggregation over all available input, keeping its latest full result."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    query = (
        stream.writeStream.outputMode("complete")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _finish(query)


def read_output(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Rows a sink wrote to ``path``, or no rows when nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def current_values(spark: SparkSession, path: str, schema: StructType, keys: Sequence[str]) -> DataFrame:
    """The newest logged row of every key of a :func:`changelog` folder."""
    logged = read_output(spark, path, StructType([*schema.fields, StructField(BATCH_COLUMN, LongType())]))
    values = [c for c in schema.fieldNames() if c not in keys]
    newest = logged.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_v"))
    return newest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])
