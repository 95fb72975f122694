"""Exact and near deduplication against brute force on small, odd tables."""

from __future__ import annotations

import hashlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketry.llm import exact_dedup, simhash

# Made-up texts: copies, an empty and a missing text, white space, a long text and near-copies.
LONG = " ".join(f"w{i % 997}" for i in range(30_000))
TEXTS = [
    "a b c d", "a b c d", "A b c d", "", None, " ", "a b c d ", LONG, LONG, LONG + " x", "one", "ONE", "x y", "é ü",
]
# Columns whose names the operators use themselves.
SCHEMA = "doc_id long, text string, run string, fp int, component string, kept string"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "r", None, "c", None) for i, t in enumerate(TEXTS)], SCHEMA).repartition(5)


@pytest.mark.parametrize("keep", ["largest", "smallest"])
def test_equal_texts_form_one_group(docs, keep):
    groups: dict[str, list[int]] = {}
    for i, text in enumerate(TEXTS):
        groups.setdefault(text or "", []).append(i)
    pick = max if keep == "largest" else min
    found = exact_dedup.duplicate_groups(docs, keep, fan_in=2).collect()
    assert len(found) == len(TEXTS)
    for row in found:
        text = TEXTS[row.doc_id] or ""
        assert (row.keep_id, row.group_size) == (pick(groups[text]), len(groups[text]))
        assert row.kept == (row.doc_id == row.keep_id)
        assert row.text_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_dropping_copies_keeps_columns_and_unique_rows_without_id(spark, docs):
    extra = spark.createDataFrame([(None, t, "r", 1, "c", "k") for t in ("a b c d", "only here")], SCHEMA)
    kept = exact_dedup.drop_duplicates(docs.unionByName(extra))
    assert kept.columns == docs.columns
    assert sorted(r.text or "" for r in kept.collect()) == sorted({t or "" for t in TEXTS} | {"only here"})


@pytest.mark.parametrize("drop", [exact_dedup.drop_duplicates, simhash.keep_one_per_group])
def test_rows_are_dropped_one_by_one_where_ids_repeat(spark, drop):
    first, second, third = (" ".join(f"{c}{i}" for i in range(30)) for c in "abc")
    rows = [(5, first), (7, first), (5, second), (7, second), (9, third), (9, third)]
    kept = drop(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(r.text for r in kept.collect()) == [first, second, third]


def test_near_copies_without_id_are_dropped(spark):
    text = " ".join(f"a{i}" for i in range(30))
    rows = [(None, text), (4, text.upper()), (None, "one two three"), (None, "One two three")]
    kept = simhash.keep_one_per_group(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.doc_id or 0, r.text.lower()) for r in kept.collect()) == [(0, "one two three"), (4, text)]


def test_repeated_rows_and_empty_tables(spark, docs):
    twice = docs.unionByName(docs)
    assert {r.group_size % 2 for r in exact_dedup.duplicate_groups(twice).collect()} == {0}
    none = docs.where("false")
    assert exact_dedup.duplicate_groups(none).count() == 0
    assert simhash.near_duplicates(none).count() == 0


def test_near_duplicates_are_all_those_reachable(docs):
    prints = [simhash.fingerprint((t or "").encode()) for t in TEXTS]
    label = list(range(len(TEXTS)))
    for _ in TEXTS:
        for a, b in combinations(range(len(TEXTS)), 2):
            if (prints[a] ^ prints[b]).bit_count() <= 3:
                label[a] = label[b] = min(label[a], label[b])
    found = simhash.near_duplicates(docs).collect()
    assert {(r.doc_id, r.fingerprint, r.component_id) for r in found} == {
        (i, f"{p:016x}", c) for i, (p, c) in enumerate(zip(prints, label, strict=True))
    }
    kept = simhash.keep_one_per_group(docs)
    assert {r.doc_id for r in kept.collect()} == set(label)


def test_no_link_between_fingerprints_is_missed(spark):
    rng = np.random.default_rng(3)
    seeds = rng.integers(0, 1 << 63, 40).tolist()
    values = {s ^ sum(1 << int(b) for b in rng.choice(63, n, False)) for s in seeds for n in (0, 1, 2, 3, 4)}
    expected = {(a, b) for a, b in combinations(sorted(values), 2) if (a ^ b).bit_count() <= 3}
    table = spark.createDataFrame([(v,) for v in values], "fp long")
    assert {(r.a, r.b) for r in simhash.fingerprint_links(table).collect()} == expected


def test_fingerprints_are_not_broadcast(spark):
    distinct = spark.range(100).select(F.xxhash64("id").alias("fp"))
    plan = simhash.fingerprint_links(distinct)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_groups_of_documents_are_not_broadcast(spark, docs):
    plan = simhash.near_duplicates(docs)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_a_fingerprint_bit_needs_more_than_half_of_the_shingles():
    hashes = [simhash.xxhash.xxh64_intdigest(s, 42) for s in (b"a b c", b"b c d")]
    assert simhash.fingerprint(b"A b\tc\nd") == hashes[0] & hashes[1]
