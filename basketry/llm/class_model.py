"""Language-model scores from word classes found by exchange clustering.

The probability of a word is that of its class after the class of the word
directly before it, times that of the word within its class.  Every training
word takes part in the clustering.  The most frequent words are exchanged one
at a time first: each moves to the class where the text's class pairs become
most predictable.  All words are then exchanged at once, several times over:
every slice of texts moves its words to the classes that fit the classes
before and after them best, and slices vote on each word by how often they
have it.  The number of classes grows with the vocabulary.

A word's class is looked up by its hash in a table of fixed size, one byte per
entry, which is all that tasks need for the clustering.  In a very large
vocabulary, rare words share entries and so are placed together.

Counts cover all training texts and every word has its own.  They are gathered
slice by slice: a slice of texts has a dictionary of its words, and the
dictionaries, not the texts, are grouped, joined with the counts and sent back.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.texts import slices, split_words, stored

END = ""  # Stands for the end of a text; no word is empty. It is a class of its own, number 0.
# Words that are exchanged one at a time, and whose counts every task knows.
FREQUENT_WORDS = 800
# Times that all words are exchanged at once, and bytes of text in which they are moved together.
SWEEPS, SWEEP_BYTES = 2, 3 << 19
# Votes that a task adds up before it sends them on.
VOTES_HELD = 3_000_000
# The class table has this many bits' worth of entries (4 MB); words not placed yet are of no class.
TABLE_BITS, UNPLACED = 22, 255
# One word in this many is counted to estimate the vocabulary.
SAMPLED = 1024
# Members that every class is credited with when words choose, with the average neighbours.
PRIOR_MEMBERS = 100
# How far class transitions lean on the classes' overall shares.
SMOOTHING = 0.05


@dataclass
class Tokens:
    """A slice's words as codes of ``words``, with ``END`` (the last code) after each text."""

    words: pa.Array
    codes: np.ndarray
    owners: np.ndarray


def tokens_of(texts: pa.Array) -> Tokens:
    """Words are runs of characters other than ASCII white space, with A-Z in lower case."""
    words, starts = split_words(pc.ascii_lower(texts))
    coded = words.dictionary_encode()
    words = pa.concat_arrays([coded.dictionary.cast(pa.string()), pa.array([END])])
    codes = np.insert(coded.indices.to_numpy().astype(np.int64), starts[1:], len(words) - 1)
    return Tokens(words, codes, np.repeat(np.arange(len(texts)), np.diff(starts) + 1))


def word_hashes(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word."""
    return pd.util.hash_array(words.to_numpy(zero_copy_only=False), categorize=False).astype(np.uint64)


def _places(words: pa.Array, frequent: pa.Array) -> np.ndarray:
    """Each word's place among the frequent ones, -1 for others."""
    return pc.fill_null(pc.index_in(words, frequent), -1).to_numpy(zero_copy_only=False).astype(np.int64)


def frequent_words(training: DataFrame, limit: int = FREQUENT_WORDS) -> tuple[list[str], int]:
    """The end mark and the ``limit`` most frequent words, and about how many distinct words there are.

    Slices report words that make up 1 in 20,000 of their tokens; a word with
    that share overall reaches it in some slice.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                tokens = tokens_of(part.column("text"))
                counts = np.bincount(tokens.codes, minlength=len(tokens.words))[:-1]
                sampled = word_hashes(tokens.words)[:-1] % SAMPLED == 0
                told = np.flatnonzero((counts > len(tokens.codes) / 20_000) | sampled)
                columns = [tokens.words.take(pa.array(told)), pa.array(counts[told]), pa.array(sampled[told])]
                yield pa.RecordBatch.from_arrays(columns, ["word", "n", "sampled"])

    found = training.select("text").mapInArrow(run, "word string, n long, sampled boolean")
    counted = stored(found.groupBy("word").agg(F.sum("n").alias("n"), F.max("sampled").alias("sampled")), "class_model")
    often = [r.word for r in counted.orderBy(F.desc("n"), "word").limit(limit).collect()]
    return [END, *often], max(SAMPLED * counted.where("sampled").count(), len(often))


def _summed(training: DataFrame, size: int, cells) -> np.ndarray:
    """How often ``cells`` gives each number below the square of ``size``, over all slices, as a square table."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = np.zeros(size * size, np.int64)
        for batch in batches:
            for part in slices(batch):
                pairs += np.bincount(cells(tokens_of(part.column("text"))), minlength=size * size)
        there = np.flatnonzero(pairs)
        yield pa.RecordBatch.from_arrays([pa.array(there), pa.array(pairs[there])], ["pair", "n"])

    counted = training.select("text").mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    found = counted.toPandas()  # one row per cell of the table
    pairs = np.zeros(size * size, np.int64)
    pairs[found["pair"].to_numpy(np.int64)] = found["n"].to_numpy(np.int64)
    return pairs.reshape(size, size)


def frequent_pairs(training: DataFrame, frequent: list[str]) -> np.ndarray:
    """How often each frequent word directly follows each other one; the last row and column stand for all other words."""
    known, size = pa.array(frequent), len(frequent) + 1

    def cells(tokens: Tokens) -> np.ndarray:
        place = _places(tokens.words, known)[tokens.codes] % size  # -1 becomes the last place
        return np.append(0, place[:-1]) * size + place

    return _summed(training, size, cells)


def _xlogx(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def exchange_classes(pairs: np.ndarray, classes: int, sweeps: int = 20) -> np.ndarray:
    """The class of each word, by moving words one at a time to the class where pairs tell most."""
    pairs = pairs.astype(float)
    of = np.arange(len(pairs)) % classes
    member = np.eye(classes)[of]
    between = member.T @ pairs @ member
    for _ in range(sweeps):
        moved = 0
        for w in np.argsort(-pairs.sum(0), kind="stable"):
            itself = pairs[w, w]
            to, back = pairs[w] @ member, pairs[:, w] @ member
            to[of[w]] -= itself
            back[of[w]] -= itself
            between[of[w]] -= to
            between[:, of[w]] -= back
            between[of[w], of[w]] -= itself
            rows, columns, diagonal = between.sum(1), between.sum(0), np.diag(between)
            gain = (_xlogx(between + to) - _xlogx(between)).sum(1) + (_xlogx(between.T + back) - _xlogx(between.T)).sum(1)
            gain -= _xlogx(diagonal + to) + _xlogx(diagonal + back) - _xlogx(diagonal)
            gain += _xlogx(diagonal + to + back + itself)
            gain -= _xlogx(rows + to.sum() + itself) - _xlogx(rows) + _xlogx(columns + back.sum() + itself) - _xlogx(columns)
            best = int(gain.argmax())
            moved += best != of[w]
            member[w], of[w] = np.eye(classes)[best], best
            between[best] += to
            between[:, best] += back
            between[best, best] += itself
        if not moved:
            break
    return of


@dataclass
class ClassTable:
    """The class of every word, by the first bits of its hash, and how often each class follows each."""

    of: np.ndarray
    pairs: np.ndarray

    @property
    def classes(self) -> int:
        return len(self.pairs)

    def classes_of(self, words: pa.Array) -> np.ndarray:
        """The classes of a slice's words, whose last one is the end mark."""
        kind = self.of[word_hashes(words) >> np.uint64(64 - TABLE_BITS)].astype(np.int64)
        kind[-1] = 0
        return kind

    def counted(self, training: DataFrame) -> ClassTable:
        """The same classes with their pairs counted in all training texts."""

        def cells(tokens: Tokens) -> np.ndarray:
            kind = self.classes_of(tokens.words)[tokens.codes]
            before = np.append(0, kind[:-1])
            return (before * self.classes + kind)[(before != UNPLACED) & (kind != UNPLACED)]

        return ClassTable(self.of, _summed(training, self.classes, cells))


def best_classes(tokens: Tokens, table: ClassTable) -> tuple[np.ndarray, np.ndarray]:
    """Each word's best class, given the classes next to it, and how many neighbours of a class it has.

    The end mark comes last and does not move; no other word joins its class.
    """
    size, words = table.classes, len(tokens.words)
    kind = table.classes_of(tokens.words)[tokens.codes]
    members = table.pairs.sum(axis=0)
    # What a class's neighbours tell counts in full once it has many; a small class is near the average.
    usual = PRIOR_MEMBERS * (members + 1) / (members + 1).sum()
    gain, seen = np.zeros((words, size)), np.zeros(words)
    for beside, pairs in ((np.append(0, kind[:-1]), table.pairs), (np.append(kind[1:], 0), table.pairs.T)):
        fit = np.log((pairs + usual[:, None]) / (members + PRIOR_MEMBERS))
        placed = beside != UNPLACED
        near = np.bincount(tokens.codes[placed] * size + beside[placed], minlength=words * size).reshape(words, size)
        gain += near @ fit
        seen += near.sum(axis=1)
    gain[:, 0] = -np.inf
    return gain.argmax(axis=1), seen


def exchange_all(training: DataFrame, table: ClassTable) -> ClassTable:
    """Move all words at once to the classes that most of their occurrences fit best, by the pairs known so far."""

    def added_up(votes: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        cast, times = (np.concatenate(x) for x in zip(*votes, strict=True))
        cast, slot = np.unique(cast, return_inverse=True)
        columns = (cast >> 8, cast & 255, np.bincount(slot, times))
        return pa.RecordBatch.from_arrays([pa.array(x.astype(np.int32)) for x in columns], ["entry", "class", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        votes = []
        for batch in batches:
            for part in slices(batch, SWEEP_BYTES):
                tokens = tokens_of(part.column("text"))
                kind, seen = best_classes(tokens, table)
                moved = np.flatnonzero(seen[:-1])
                entry = (word_hashes(tokens.words) >> np.uint64(64 - TABLE_BITS))[moved].astype(np.int64)
                votes.append((entry << 8 | kind[moved], seen[moved]))
                if sum(len(cast) for cast, _ in votes) > VOTES_HELD:
                    yield added_up(votes)
                    votes = []
        if votes:
            yield added_up(votes)

    votes = training.select("text").mapInArrow(run, "entry int, class int, n int").repartition("entry")
    best = F.max_by("class", F.struct("n", "class")).cast("short").alias("class")
    won = votes.groupBy("entry", "class").agg(F.sum("n").alias("n")).groupBy("entry").agg(best)
    found = won.toArrow()  # at most one small row per entry of the table
    of = table.of.copy()
    of[found["entry"].to_numpy()] = found["class"].to_numpy()
    return ClassTable(of, table.pairs)


@dataclass
class ClassModel:
    """The class table, and the frequent words (the end mark first) with their counts."""

    table: ClassTable
    frequent: list[str]
    counts: np.ndarray

    def transitions(self) -> np.ndarray:
        """The chance of each class after each class."""
        pairs = self.table.pairs
        overall = (pairs.sum(axis=0) + 0.5) / (pairs.sum(axis=0) + 0.5).sum()
        return (1 - SMOOTHING) * (pairs + overall) / (pairs.sum(axis=1, keepdims=True) + 1) + SMOOTHING * overall


def fit(training: DataFrame) -> ClassModel:
    """Put all words of the training texts into classes, about as many as the fourth root of their number."""
    frequent, distinct = frequent_words(training)
    pairs = frequent_pairs(training, frequent)
    counts, pairs = pairs.sum(axis=0)[:-1], pairs[:-1, :-1]
    classes = int(np.clip(round(distinct**0.25), 1, UNPLACED - 2))
    # The end mark is a class of its own; the others are exchanged without it.
    seeds = np.append(0, 1 + exchange_classes(pairs[1:, 1:], classes))
    of = np.full(1 << TABLE_BITS, UNPLACED, np.uint8)
    of[word_hashes(pa.array(frequent[1:], pa.string())) >> np.uint64(64 - TABLE_BITS)] = seeds[1:]
    member = np.eye(classes + 1, dtype=np.int64)[seeds]
    table = ClassTable(of, member.T @ pairs @ member)
    for _ in range(SWEEPS):
        table = exchange_all(training, table)
    table.of[table.of == UNPLACED] = 1  # also the class of words that no training text has
    return ClassModel(table.counted(training), frequent, counts)


def _read_slices(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Two kinds of rows per slice of texts: its documents, and its dictionary of other than frequent words.

    A document has its number of tokens and, for its frequent words, the
    summed logs of their counts (``base``) and of the moves to their classes
    (``steps``) and how many there are of each class (``held``).  ``others``
    has the code times the number of classes plus the class before, for every
    other word.  A dictionary row has a word's hash, its code and class, and
    how often it stands in the slice's training texts.
    """
    id_kind, classes = docs.schema["doc_id"].dataType.simpleString(), model.table.classes
    schema = (
        f"slice long, doc_id {id_kind}, held_out boolean, n_tokens long, base double, steps double,"
        " held array<int>, others binary, hash long, code int, class short, n int"
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, base, step = pa.array(model.frequent), np.log10(model.counts + 0.5), np.log10(model.transitions())
        for batch in batches:
            for part in slices(batch):
                tokens, size = tokens_of(part.column("text")), part.num_rows
                held_out = part.column("held_out").to_numpy(zero_copy_only=False).astype(bool)
                place = _places(tokens.words, known)[tokens.codes]
                kinds = model.table.classes_of(tokens.words)
                kind = kinds[tokens.codes]
                before = np.append(0, kind[:-1])

                often = place >= 0
                owner = tokens.owners[often]
                held = np.bincount(owner * classes + kind[often], minlength=size * classes).astype(np.int32)
                codes, slot = np.unique(tokens.codes[~often], return_inverse=True)
                others = (slot * classes + before[~often]).astype(np.int32)
                trains = ~held_out[tokens.owners[~often]]
                ends = np.cumsum(np.bincount(tokens.owners[~often], minlength=size))[:-1]

                name, n = int(np.frombuffer(os.urandom(8), np.int64)[0]), len(codes)
                texts = {
                    "slice": np.full(size, name), "doc_id": part.column("doc_id"), "held_out": part.column("held_out"),
                    "n_tokens": np.bincount(tokens.owners, minlength=size),
                    "base": np.bincount(owner, base[place[often]], size),
                    "steps": np.bincount(owner, step[before[often], kind[often]], size),
                    "held": pa.ListArray.from_arrays(np.arange(size + 1, dtype=np.int32) * classes, held),
                    "others": [x.tobytes() for x in np.split(others, ends)],
                }
                words = {
                    "slice": np.full(n, name), "hash": word_hashes(tokens.words)[codes].view(np.int64),
                    "code": np.arange(n, dtype=np.int32), "class": kinds[codes].astype(np.int16),
                    "n": np.bincount(slot[trains], minlength=n).astype(np.int32),
                }
                kept = pa.schema([("slice", pa.int64()), *((f, part.schema.field(f).type) for f in ("doc_id", "held_out")),
                    ("n_tokens", pa.int64()), ("base", pa.float64()), ("steps", pa.float64()), ("held", pa.list_(pa.int32())),
                    ("others", pa.binary()), ("hash", pa.int64()), ("code", pa.int32()), ("class", pa.int16()), ("n", pa.int32())])
                for columns, rows in ((texts, size), (words, n)):
                    made = [pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(rows, f.type) for f in kept]
                    yield pa.RecordBatch.from_arrays(made, schema=kept)

    return docs.select("doc_id", "held_out", "text").mapInArrow(run, schema)


def class_model_scores(docs: DataFrame) -> DataFrame:
    """Score every text by a class model learned from the rows that are not held out.

    ``docs`` has doc_id, text and a boolean held_out; NULL texts count as
    empty and consist of their end.  Returns doc_id, held_out, n_tokens (the
    end included), n_known (tokens that training texts have), train_tokens,
    base_score (log10 probability by single-word counts with a half added)
    and score (that of the class model).  Both share out their probability
    over the words of the training texts and unseen words: one in all for the
    base, one per class for the model.  Without training texts every token is
    unseen.  Texts of any length are read whole; repeated rows each get their
    row, and all count for training; an empty table gives an empty result.
    """
    docs = docs.select("doc_id", F.coalesce("held_out", F.lit(False)).alias("held_out"), F.coalesce("text", F.lit("")).alias("text"))
    model = fit(docs.where(~F.col("held_out")))
    classes, chance = model.table.classes, model.transitions()

    read = stored(_read_slices(docs, model), "class_model")
    dictionary = read.where("hash IS NOT NULL")
    counted = dictionary.groupBy("hash").agg(F.sum("n").alias("n"), F.first("class").alias("class")).where("n > 0")
    others = stored(counted, "class_model")
    own = model.table.classes_of(pa.array([*model.frequent[1:], END]))
    own = np.append(0, own[:-1])
    members, size = np.bincount(own, model.counts, classes), np.bincount(own[model.counts > 0], minlength=classes)
    for row in others.groupBy("class").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).collect():
        members[row["class"]] += row.n
        size[row["class"]] += row.words
    train_tokens, distinct = int(members.sum()), int(size.sum())
    width = members + 0.5 * (size + 1)
    step, wide, unseen = np.log10(chance), np.log10(width), np.log10(chance @ (0.5 / width))
    base_total = np.log10(train_tokens + 0.5 * (distinct + 1))

    def score(texts: pa.Table, words: pa.Table) -> pa.Table:
        n, kind = np.zeros(words.num_rows), np.zeros(words.num_rows, np.int64)
        code = words["code"].to_numpy()
        n[code], kind[code] = words["n"].to_numpy(), words["class"].to_numpy()
        lists = texts["others"].to_pylist()
        owner = np.repeat(np.arange(len(lists)), [len(x) // 4 for x in lists])
        code, last = np.divmod(np.frombuffer(b"".join(lists), np.int32), classes)
        seen = n[code] > 0
        single = np.where(seen, step[last, kind[code]] + np.log10(n[code] + 0.5) - wide[kind[code]], unseen[last])
        held = np.array(texts["held"].to_pylist(), float).reshape(len(lists), classes)
        tokens, base = texts["n_tokens"].to_numpy(), texts["base"].to_numpy()
        return pa.table({
            "doc_id": texts["doc_id"], "held_out": texts["held_out"], "n_tokens": tokens,
            "n_known": tokens - np.bincount(owner[~seen], minlength=len(lists)) if train_tokens else 0 * tokens,
            "train_tokens": np.full(len(lists), train_tokens),
            "base_score": base + np.bincount(owner, np.log10(n[code] + 0.5), len(lists)) - tokens * base_total,
            "score": base + texts["steps"].to_numpy() - held @ wide + np.bincount(owner, single, len(lists)),
        })

    known = dictionary.select("slice", "code", "hash").join(others, "hash", "left")
    # Words without a count are unseen, whatever their class.
    count, kind = (F.coalesce(c, F.lit(0)).alias(c) for c in ("n", "class"))
    known = known.select(F.col("slice").alias("in_slice"), "code", kind, count)
    texts = read.where("hash IS NULL").select("slice", "doc_id", "held_out", "n_tokens", "base", "steps", "held", "others")
    schema = (
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, held_out boolean, n_tokens long, n_known long,"
        " train_tokens long, base_score double, score double"
    )
    return texts.groupBy("slice").cogroup(known.groupBy("in_slice")).applyInArrow(score, schema)
