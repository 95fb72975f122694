"""Quality scores from a factorisation machine over words, structure and metadata.

Every text becomes a sparse row of features: its hashed words, its structure
(shares of capitals, signs, repeats and the like, each as one of a few
levels) and levels of numeric metadata.  The machine weighs each feature and,
through a short vector per feature, each pair of features.  The sum over all
pairs equals half the square of the summed vectors less the sum of their
squares, so scoring takes time in proportion to the features present.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.texts import map_texts, word_hashes

WORD_BITS, LEVELS, FACTORS = 14, 16, 6
# Kinds of bytes whose shares describe a text's structure; all others are lower-case letters.
KINDS = ["white space", "line end", "capital", "digit", "sentence mark", "other sign", "part of a non-ASCII character"]


def _kind_of_byte() -> np.ndarray:
    kind = np.full(256, len(KINDS), np.uint8)
    kind[[9, 11, 12, 13, 32]], kind[10] = 0, 1
    kind[65:91], kind[48:58] = 2, 3
    kind[[b for b in range(33, 127) if not chr(b).isalnum()]] = 5
    kind[[ord(c) for c in ".,;:?'\"-"]] = 4
    kind[128:] = 6
    return kind


_KIND = _kind_of_byte()


@dataclass
class Rows:
    """Sparse feature rows: feature numbers and values, and where each row starts."""

    features: np.ndarray
    values: np.ndarray
    starts: np.ndarray


def _structure(texts: pa.Array, words: np.ndarray, distinct: np.ndarray) -> np.ndarray:
    """Numbers in 0 to 1 per text: shares of byte kinds, of distinct words, word length and text length."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    size = np.diff(offsets)
    cells = np.repeat(np.arange(len(texts)) * 8, size) + _KIND[data]
    shares = np.bincount(cells, minlength=8 * len(texts)).reshape(-1, 8) / np.maximum(size, 1)[:, None]
    return np.column_stack([
        np.sqrt(shares),
        distinct / np.maximum(words, 1),
        np.minimum(size / np.maximum(words, 1) / 32, 1),
        np.minimum(np.log1p(size) / 16, 1),
    ])


def feature_rows(texts: pa.Array, metadata: np.ndarray) -> Rows:
    """The features of each text; ``metadata`` has a row per text with numbers of any size, NaN where unknown."""
    hashes, starts = word_hashes(texts)
    counts = np.diff(starts)
    owner = np.repeat(np.arange(len(texts), dtype=np.int64), counts)
    pairs, times = np.unique((owner << WORD_BITS) | (hashes >> np.uint64(64 - WORD_BITS)).astype(np.int64), return_counts=True)
    word_owner = pairs >> WORD_BITS
    distinct = np.bincount(word_owner, minlength=len(texts))

    structure = _structure(texts, counts, distinct)
    # Whole powers of two for metadata, with level 0 for unknown values.
    magnitude = np.where(np.isnan(metadata), 0, 1 + np.log2(1 + np.abs(np.nan_to_num(metadata)))).clip(0, LEVELS - 1)
    levels = np.column_stack([(structure * (LEVELS - 1)).round(), magnitude.astype(int)]).astype(np.int64)
    columns = (1 << WORD_BITS) + LEVELS * np.arange(levels.shape[1])

    features = np.concatenate([pairs & ((1 << WORD_BITS) - 1), (levels + columns).ravel()])
    values = np.concatenate([np.sqrt(times / np.maximum(counts, 1)[word_owner]), np.full(levels.size, 0.5)])
    rows = np.concatenate([word_owner, np.repeat(np.arange(len(texts)), levels.shape[1])])
    order = np.argsort(rows, kind="stable")
    starts = np.searchsorted(rows[order], np.arange(len(texts)))
    return Rows(features[order], values[order].astype(np.float32), starts)


@dataclass
class FactorisationMachine:
    """Bias, weights and pair vectors of all features."""

    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def margin(self, x: Rows) -> tuple[np.ndarray, np.ndarray]:
        """The score before the logistic curve, and the summed vectors, per row."""
        v = self.vectors[x.features] * x.values[:, None]
        summed = np.add.reduceat(v, x.starts)
        pairs = 0.5 * (summed**2 - np.add.reduceat(v**2, x.starts)).sum(axis=1)
        return self.bias + np.add.reduceat(self.weights[x.features] * x.values, x.starts) + pairs, summed


def _probability(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def fit(
    sample: Sequence[tuple[str, int, Sequence[float]]], metadata: int = 0, passes: int = 12, batch: int = 128
) -> FactorisationMachine:
    """Learn from (text, 1 if good else 0, numbers) rows by mini-batch AdaGrad.

    Every row, and every text scored later, has ``metadata`` numbers; unknown
    ones are None.  Without any row all texts are as likely good as not.
    """
    size = (1 << WORD_BITS) + LEVELS * (len(KINDS) + 4 + metadata)
    rng = np.random.default_rng(7)
    share = (sum(y for _, y, _ in sample) + 1) / (len(sample) + 2)
    machine = FactorisationMachine(
        float(np.log(share / (1 - share))), np.zeros(size, np.float32), rng.normal(0, 0.02, (size, FACTORS)).astype(np.float32)
    )
    order = rng.permutation(len(sample))
    batches = []
    for start in range(0, len(order), batch):
        part = [sample[i] for i in order[start : start + batch]]
        meta = np.array([m for _, _, m in part], float).reshape(len(part), -1)
        batches.append((feature_rows(pa.array([t for t, _, _ in part], pa.string()), meta), np.array([y for _, y, _ in part])))
    squares_w, squares_v, rate, shrink = np.full(size, 1e-3), np.full((size, FACTORS), 1e-3), 0.1, 1e-4
    for _ in range(passes):
        for x, y in batches:
            margin, summed = machine.margin(x)
            error = (_probability(margin) - y) / len(y)
            machine.bias -= rate * float(error.sum())
            lengths = np.diff(np.append(x.starts, len(x.features)))
            pull = np.repeat(error, lengths) * x.values
            present, slot = np.unique(x.features, return_inverse=True)
            slope_w = np.bincount(slot, pull) + shrink * machine.weights[present]
            vectors = machine.vectors[x.features]
            towards = pull[:, None] * (np.repeat(summed, lengths, axis=0) - vectors * x.values[:, None])
            slope_v = np.column_stack([np.bincount(slot, towards[:, f]) for f in range(FACTORS)])
            slope_v += shrink * machine.vectors[present]
            squares_w[present] += slope_w**2
            squares_v[present] += slope_v**2
            machine.weights[present] -= rate * slope_w / np.sqrt(squares_w[present])
            machine.vectors[present] -= rate * slope_v / np.sqrt(squares_v[present])
    return machine


def quality(docs: DataFrame, machine: FactorisationMachine, metadata: Sequence[str] = ()) -> DataFrame:
    """doc_id and the probability that the text is good, for every row.

    ``metadata`` names the numeric columns the machine was fitted with; NULL
    in them is a value of its own.  NULL texts count as empty, and texts of
    any length are read whole.  Repeated rows each get their row; an empty
    table gives an empty result.
    """
    known = F.array(*(F.col(c).cast("double") for c in metadata)).cast("array<double>")
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), known.alias("metadata"))

    def start():
        def work(texts: pa.Array, meta: pa.Array):
            numbers = meta.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(texts), -1)
            return [pa.array(_probability(machine.margin(feature_rows(texts, numbers))[0]), pa.float64())]

        return work

    return map_texts(rows, "score double", start, also=("metadata",))
