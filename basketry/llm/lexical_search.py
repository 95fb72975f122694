"""Ranked search for the documents closest to each of many short texts, over tries of documents.

Scores grow with how often a document holds an item's terms, weighted by
their rarity, and shrink with the document's length.  Documents are reduced
to the terms that items ask for.  Ordered from the most to the least
frequent term, these vectors form a trie (an FP-tree), in which similar
documents share paths.  Every subtree knows the most occurrences of each term
in one document and the smallest length penalty, which bound all scores below
it.  Each item is searched depth first, best bound first, and leaves out
subtrees that cannot reach its best scores so far.

Each batch of documents has its own trie; the best of all batches are then
ranked together.  Items are taken in blocks with a bounded number of terms,
so only blocks pass through the driver, never the documents.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.llm.texts import id_and_text, map_texts, split_words, stored
from basketry.sources.storage import run_folder

# Every character that is neither an ASCII letter or digit nor outside ASCII separates terms.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Distinct terms after which a block of items is full; a longer item is a block of its own.
BLOCK_TERMS = 20_000
# Documents of a subtree that are scored one by one instead of being split further.
LEAF_SIZE = 64
NO_ID = np.iinfo(np.int64).max


def split_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All texts' terms, only A-Z lower-cased, and where each text's begin (one more entry than texts)."""
    return split_words(pc.replace_substring_regex(pc.ascii_lower(texts), SEPARATORS, " "))


def scores(occurrences: np.ndarray, penalty: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The score of each row of term occurrences, in whole numbers."""
    return (weights * (10**9 * occurrences // (1000 * occurrences + 8 * penalty[:, None]))).sum(axis=1)


def term_vectors(docs: DataFrame, terms: list[str]) -> DataFrame:
    """doc_id, the text's number of terms, and which of ``terms`` it has, by their places, and how often."""

    def start():
        wanted = pa.array(terms, pa.string())

        def work(texts: pa.Array):
            found, starts = split_terms(texts)
            coded = found.dictionary_encode()
            place = pc.fill_null(pc.index_in(coded.dictionary, wanted), -1).to_numpy()[coded.indices.to_numpy()]
            owner = np.repeat(np.arange(len(texts)), np.diff(starts))
            there = place >= 0
            pairs, occurrences = np.unique(owner[there] * len(terms) + place[there], return_counts=True)
            bounds = pa.array(np.searchsorted(pairs, np.arange(len(starts)) * len(terms)), pa.int32())
            lists = [pa.ListArray.from_arrays(bounds, pa.array(x, pa.int32())) for x in (pairs % len(terms), occurrences)]
            return [pa.array(np.diff(starts), pa.int64()), *lists]

        return work

    return map_texts(docs, "n_terms long, terms array<int>, occurrences array<int>", start)


@dataclass
class Subtree:
    """Documents ``first`` to ``end`` in trie order, and the subtrees they are split into, if any."""

    first: int
    end: int
    parts: list[int]


class DocumentTrie:
    """A batch of documents as a trie over their terms, most frequent first.

    ``terms`` are numbered by falling frequency; document i has those from
    ``starts[i]`` to ``starts[i + 1]``, in rising order.
    """

    def __init__(self, ids: np.ndarray, penalty: np.ndarray, starts: np.ndarray, terms: np.ndarray, occurrences: np.ndarray, size: int):
        paths = [path.tobytes() for path in np.split(terms.astype(">u4"), starts[1:-1])]
        order = np.array(sorted(range(len(ids)), key=paths.__getitem__), np.int64)
        sizes = np.diff(starts)[order]
        self.starts = np.append(0, np.cumsum(sizes))
        entries = np.repeat(starts[order] - self.starts[:-1], sizes) + np.arange(len(terms))
        self.terms, self.occurrences = terms[entries], occurrences[entries].astype(np.int64)
        self.ids, self.penalty = ids[order], penalty[order]
        self.subtrees: list[Subtree] = []
        self._split()

        self.most = np.zeros((len(self.subtrees), size), np.int32)
        self.least_penalty = np.zeros(len(self.subtrees), np.int64)
        for number in reversed(range(len(self.subtrees))):  # parts come after the subtree they belong to
            tree = self.subtrees[number]
            if tree.parts:
                self.most[number] = self.most[tree.parts].max(axis=0)
            else:
                own = slice(self.starts[tree.first], self.starts[tree.end])
                np.maximum.at(self.most[number], self.terms[own], self.occurrences[own])
            self.least_penalty[number] = self.penalty[tree.first : tree.end].min()

    def _split(self) -> None:
        """Split every subtree by the next term of its documents' paths; small neighbours stay together as one leaf."""
        sizes = np.diff(self.starts)
        self.subtrees.append(Subtree(0, len(self.ids), []))
        waiting = [(0, 0)]
        while waiting:
            number, depth = waiting.pop()
            tree = self.subtrees[number]
            if tree.end - tree.first <= LEAF_SIZE:
                continue
            own, cuts = np.arange(tree.first, tree.end), np.empty(0, np.int64)
            while not len(cuts) and (longer := sizes[own] > depth).any():  # a path without branches is passed at once
                term = np.full(len(own), -1)
                term[longer] = self.terms[self.starts[own[longer]] + depth]
                cuts, depth = np.flatnonzero(np.diff(term)) + 1, depth + 1
            if not len(cuts):
                continue  # all paths end here: equal vectors
            first = tree.first
            edges = [*(tree.first + cuts).tolist(), tree.end]
            for edge, following in zip(edges, [*edges[1:], math.inf], strict=True):
                if following - first > LEAF_SIZE:
                    tree.parts.append(len(self.subtrees))
                    waiting.append((len(self.subtrees), depth))
                    self.subtrees.append(Subtree(first, edge, []))
                    first = edge

    def search(self, terms: np.ndarray, weights: np.ndarray, best: np.ndarray, limit: int) -> np.ndarray:
        """``best`` (rows of falling score and rising id) with this trie's documents, cut to ``limit`` rows."""
        column = np.full(self.most.shape[1], -1)
        column[terms] = np.arange(len(terms))
        waiting = [(math.inf, 0)]
        while waiting:
            bound, number = waiting.pop()
            least = best[-1, 0] if len(best) == limit else 1
            if bound < least:
                continue
            tree = self.subtrees[number]
            if tree.parts:
                parts = np.array(tree.parts)
                bounds = scores(self.most[parts][:, terms].astype(np.int64), self.least_penalty[parts], weights)
                order = np.argsort(bounds)
                waiting += zip(bounds[order].tolist(), parts[order].tolist(), strict=True)
                continue
            low, high = self.starts[tree.first], self.starts[tree.end]
            place = column[self.terms[low:high]]
            owner = np.repeat(np.arange(tree.end - tree.first), np.diff(self.starts[tree.first : tree.end + 1]))
            asked = place >= 0
            occurrences = np.zeros((tree.end - tree.first, len(terms)), np.int64)
            occurrences[owner[asked], place[asked]] = self.occurrences[low:high][asked]
            reached = scores(occurrences, self.penalty[tree.first : tree.end], weights)
            good = reached >= least
            if good.any():
                rows = np.concatenate([best, np.stack((reached[good], self.ids[tree.first : tree.end][good]), 1)])
                best = rows[np.lexsort((rows[:, 1], -rows[:, 0]))[:limit]]
        return best


def _item_blocks(items: DataFrame) -> Iterator[list[tuple[object, list[str]]]]:
    """(item_id, distinct terms) of all items, in blocks of about ``BLOCK_TERMS`` terms."""
    block, terms = [], set()
    for row in items.toLocalIterator():
        own = sorted({t for t in re.split(SEPARATORS, re.sub("[A-Z]+", lambda m: m[0].lower(), row.text)) if t})
        if block and len(terms.union(own)) > BLOCK_TERMS:
            yield block
            block, terms = [], set()
        block.append((row.doc_id, own))
        terms.update(own)
    if block:
        yield block


def _search_block(docs: DataFrame, block: list[tuple[object, list[str]]], limit: int) -> DataFrame:
    """item (its place in the block), doc_id and score of each batch's best documents."""
    words = sorted({t for _, own in block for t in own})
    vectors = stored(term_vectors(docs, words), "search_vectors")
    total = vectors.agg(F.count_if(F.col("n_terms") > 0).alias("documents"), F.coalesce(F.sum("n_terms"), F.lit(0)).alias("terms")).first()
    holders = np.zeros(len(words), np.int64)
    for row in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        holders[row.term] = row["count"]
    weight = np.array([math.floor(1000 * math.log((2 * total.documents + 2) / (2 * df + 1))) for df in holders.tolist()], np.int64)
    rank = np.empty(len(words), np.int64)
    rank[np.argsort(-holders, kind="stable")] = np.arange(len(words))
    place = {word: i for i, word in enumerate(words)}
    queries = [np.array([place[t] for t in own], np.int64) for _, own in block]
    queries = [(rank[q], weight[q]) for q in queries]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [np.empty((0, 2), np.int64) for _ in queries]
        for batch in batches:
            if not batch.num_rows:
                continue
            ids = pc.fill_null(batch.column("doc_id"), NO_ID).to_numpy()
            penalty = 10 + 90 * batch.column("n_terms").to_numpy() * total.documents // max(total.terms, 1)
            lists = batch.column("terms")
            starts = lists.offsets.to_numpy().astype(np.int64)
            starts = starts - starts[0]
            terms, occurrences = rank[lists.flatten().to_numpy()], batch.column("occurrences").flatten().to_numpy()
            order = np.lexsort((terms, np.repeat(np.arange(len(ids)), np.diff(starts))))
            trie = DocumentTrie(ids, penalty, starts, terms[order], occurrences[order], len(words))
            best = [trie.search(*query, rows, limit) for query, rows in zip(queries, best, strict=True)]
        found = np.concatenate(best)
        item = np.repeat(np.arange(len(best)), [len(rows) for rows in best])
        yield pa.RecordBatch.from_arrays(
            [pa.array(item, pa.int32()), pa.array(found[:, 1], mask=found[:, 1] == NO_ID), pa.array(found[:, 0])],
            names=["item", "doc_id", "score"],
        )

    return vectors.mapInArrow(run, "item int, doc_id long, score long")


def search(docs: DataFrame, items: DataFrame, limit: int = 10) -> DataFrame:
    """The ``limit`` highest-scoring documents of every item: item_id, rank (from 1), doc_id and score.

    ``docs`` has a whole-number ``doc_id`` and a ``text``, ``items`` an
    ``item_id`` and a ``text``; other columns are ignored.  Only scores above
    0 are ranked; equal scores go by rising doc_id, those without an id last.
    NULL and empty texts have no terms: such items have no rows, and such
    documents are never found.  Each row of ``items`` is searched and ranked
    by itself, and each row of ``docs`` can be found, also when ids or texts
    repeat.  Texts of any length are read whole.  If either table is empty,
    so is the result.
    """
    spark = docs.sparkSession
    rows = id_and_text(docs).withColumn("doc_id", F.col("doc_id").cast("long"))
    asked = id_and_text(items, "item_id")
    kind = asked.schema["doc_id"].dataType.simpleString()
    found = spark.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    store = run_folder(spark, "search_results")
    found.write.parquet(store)
    for block in _item_blocks(asked):
        first = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        best = _search_block(rows, block, limit).withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= limit)
        names = spark.createDataFrame([(i, item_id) for i, (item_id, _) in enumerate(block)], f"item int, item_id {kind}")
        best.join(names, "item").select("item_id", "rank", "doc_id", "score").write.mode("append").parquet(store)
    return spark.read.schema(found.schema).parquet(store)
