"""Stored tables replayed as streams, in the order of a day that each row carries.

Rows are written as files, one period after the other, so that a file stream
reads them about in order.  A last file holds a marker row, dated so late
that event-time state waiting for older rows is let go; a stream that never
ends needs no marker.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Files of one period may be read in any order, so rows are up to this many days out of order.
PERIOD = "quarter"
OUT_OF_ORDER_DAYS = 92


def store_in_order(rows: DataFrame, day: str, path: str, marker: dt.date) -> None:
    """Write the rows to ``path`` by rising ``day``, then a row that has only ``marker`` as its day.

    Rows without a day are left out.  One job distributes the rows over
    periods; the files of each period are then written in turn.
    """
    spark = rows.sparkSession
    dated = rows.where(F.col(day).isNotNull()).withColumn("_period", F.date_trunc(PERIOD, day).cast("date")).checkpoint()
    periods = [row[0] for row in dated.select("_period").distinct().orderBy("_period").toLocalIterator()]
    for period in periods:
        dated.where(F.col("_period") == F.lit(period)).drop("_period").write.mode("append").parquet(path)
    end = spark.range(1).select(*(F.lit(marker if f.name == day else None).cast(f.dataType).alias(f.name) for f in rows.schema))
    end.write.mode("append").parquet(path)
