"""Join helpers that keep skew and NULL keys under control."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join in which NULL keys match each other, keeping the left key columns.

    Spark plans ``<=>`` keys as an ordinary hash or sort-merge join.  The right
    side must not share non-key column names with the left.
    """
    keys = list(keys)
    tmp = {k: f"__right_{k}" for k in keys}
    right = right.select(*[F.col(c).alias(tmp[c]) if c in tmp else F.col(c) for c in right.columns])
    cond = [F.col(k).eqNullSafe(F.col(tmp[k])) for k in keys]
    return left.join(right, cond, how).drop(*tmp.values())


def unmatched(child: DataFrame, parent_keys: DataFrame, key: str) -> DataFrame:
    """Child rows whose key equals no parent key; a NULL key never matches.

    Rows with a NULL key are orphans by definition, so they bypass the join
    instead of all hashing to one shuffle partition.
    """
    cols = child.columns
    keys = parent_keys.select(key).where(F.col(key).isNotNull())
    keyed = child.where(F.col(key).isNotNull()).join(keys, key, "left_anti").select(*cols)
    return child.where(F.col(key).isNull()).unionByName(keyed)


def matched(child: DataFrame, parent_keys: DataFrame, key: str) -> DataFrame:
    """Child rows whose key equals at least one parent key, each once."""
    return child.join(parent_keys.select(key), key, "left_semi").select(*child.columns)
