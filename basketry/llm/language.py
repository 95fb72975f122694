"""Language identification word by word with a linear-chain conditional random field.

Each word gets a score per language from its letter groups (with the word's
edges, so they include its prefixes and suffixes) and from its entry in a
hashed lexicon.  Learned transitions say how likely the next word is to stay
in the same language.  Forward-backward turns both into the probability of
each language for every word, which labels texts that switch between
languages; a text's language is the one with the most expected words.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from basketry.llm.texts import id_and_text, map_texts, split_words

# Byte groups of these lengths, and the lexicon, each have a table of this many rows.
GROUPS, TABLE_BITS = (2, 3, 4), 15
UNDETERMINED = "und"
# Steps of forward-backward between two rescalings; the numbers stay within range for longer.
RESCALED = 8
_MIX = np.uint32(0x9E3779B1)


@dataclass
class Words:
    """The words of some texts, and the features of each distinct word.

    ``codes`` numbers every word in order and ``starts`` tells where each
    text's words begin.  ``places`` has a row of table rows for every byte of
    the distinct words, which begin at the bytes ``first``.
    """

    starts: np.ndarray
    codes: np.ndarray
    places: np.ndarray
    first: np.ndarray
    lexicon: np.ndarray


def words_of(texts: pa.Array) -> Words:
    words, starts = split_words(pc.utf8_lower(texts))
    coded = words.dictionary_encode()
    padded = pc.binary_join_element_wise(" ", coded.dictionary, " ", "").cast(pa.large_string())
    offsets = np.frombuffer(padded.buffers()[1], np.int64)[: len(padded) + 1]
    group, table = np.frombuffer(padded.buffers()[2] or b"", np.uint8)[: offsets[-1]].astype(np.uint32), []
    hashed, first = group * _MIX, offsets[:-1]
    # Behind a word's end there are only spaces, so a word's features do not depend on its neighbours.
    left = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(group))
    for n in range(2, max(GROUPS) + 1):
        following = np.where(left >= n, np.roll(group, 1 - n), np.uint32(32))
        hashed = (hashed ^ following) * _MIX
        if n in GROUPS:
            table.append((hashed >> np.uint32(32 - TABLE_BITS)) + np.uint32(len(table) << TABLE_BITS))
    whole = np.add.reduceat(hashed, first, dtype=np.uint32) * _MIX if len(first) else np.empty(0, np.uint32)
    lexicon = (whole >> np.uint32(32 - TABLE_BITS)) + np.uint32(len(GROUPS) << TABLE_BITS)
    return Words(starts, coded.indices.to_numpy(), np.column_stack(table), first, lexicon)


@dataclass
class LanguageField:
    """Languages, the weights of every feature per language, and log weights of moving between languages."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, words: Words) -> np.ndarray:
        """The score of every language for every distinct word."""
        if not len(words.first):
            return np.zeros((0, len(self.languages)), np.float32)
        by_byte = self.weights[words.places[:, 0]]
        for column in words.places.T[1:]:
            by_byte += self.weights[column]
        return np.add.reduceat(by_byte, words.first, axis=0) + self.weights[words.lexicon]

    def forward_backward(self, emissions: np.ndarray, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For every word and language: its own factor, and what the words up to it and those after it say.

        The latter two are right up to a factor per word.  Texts advance together, one word at a time, the longest first.
        ``emissions`` are those of the distinct words.
        """
        lengths = np.diff(words.starts)
        order = np.argsort(-lengths, kind="stable")
        begin, length = words.starts[:-1][order], lengths[order]
        distinct = np.exp(emissions - emissions.max(axis=1, keepdims=True), dtype=np.float64) + 1e-12
        factor = distinct[words.codes]
        move = np.exp(self.transitions - self.transitions.max(), dtype=np.float64)
        forward, backward = np.empty_like(factor), np.empty_like(factor)
        active = np.searchsorted(-length, -np.arange(length[0] if len(length) else 0), side="left").tolist()
        state = np.ones((len(begin), len(move)))
        for t, n in enumerate(active):
            at = begin[:n] + t
            state = (state[:n] @ move if t else state[:n]) * factor[at]
            if t % RESCALED == 0:
                state /= state.sum(axis=1, keepdims=True)
            forward[at] = state
        after = np.ones((len(begin), len(move)))
        for t in range(len(active) - 1, -1, -1):
            at = begin[: active[t]] + t
            later = after[: active[t]]
            backward[at] = later
            later[:] = (factor[at] * later) @ move.T
            if t % RESCALED == 0:
                later /= later.sum(axis=1, keepdims=True)
        return factor, forward, backward

    def posteriors(self, emissions: np.ndarray, words: Words) -> np.ndarray:
        """The probability of each language for every word, given its whole text."""
        _, forward, backward = self.forward_backward(emissions, words)
        both = forward * backward
        return both / both.sum(axis=1, keepdims=True)

    def expected_moves(self, emissions: np.ndarray, words: Words) -> np.ndarray:
        """How often each language is expected to follow each other one, over all neighbouring words of a text."""
        factor, forward, backward = self.forward_backward(emissions, words)
        inner = np.setdiff1d(np.arange(len(words.codes) - 1), words.starts[1:] - 1)
        move = np.exp(self.transitions - self.transitions.max(), dtype=np.float64)
        joint = forward[inner][:, :, None] * move * (factor * backward)[inner + 1][:, None]
        return (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)

    def classify(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """Each text's language and the expected share of its words in that language."""
        words = words_of(texts)
        found = self.posteriors(self.emissions(words), words)
        owner = np.repeat(np.arange(len(texts)), np.diff(words.starts))
        expected = np.column_stack([np.bincount(owner, p, len(texts)) for p in found.T])
        best = expected.argmax(axis=1)
        share = expected.max(axis=1) / np.maximum(np.diff(words.starts), 1)
        lettered = [any(map(str.isalpha, t)) for t in texts.to_pylist()]
        names = [self.languages[b] if ok else UNDETERMINED for b, ok in zip(best, lettered, strict=True)]
        return names, np.where(lettered, share.clip(0, 1), 0.0)


def fit(sample: Sequence[tuple[str, str]], passes: int = 6, stretch: int = 12) -> LanguageField:
    """Learn from (text, language) pairs.

    The sequences to learn from are made by joining stretches of words of
    different sample texts, so they switch between languages; weights and
    transitions follow the gradient of the sequences' likelihood.
    """
    languages = sorted({language for _, language in sample}) or [UNDETERMINED]
    size = len(languages)
    field = LanguageField(
        languages, np.zeros(((len(GROUPS) + 1) << TABLE_BITS, size), np.float32), np.eye(size, dtype=np.float32)
    )
    rng = np.random.default_rng(11)
    word_lists = [(t.split(), languages.index(y)) for t, y in sample]
    pieces = [(w[i : i + stretch], y) for w, y in word_lists for i in range(0, len(w), stretch)]
    squares, squares_move, rate = np.full(field.weights.shape, 1e-2, np.float32), np.full((size, size), 1e-2), 0.3
    for _ in range(passes if size > 1 else 0):
        order = rng.permutation(len(pieces))
        for start in range(0, len(order), 4096):
            chosen = [pieces[i] for i in order[start : start + 4096]]
            sequences = [chosen[i : i + 4] for i in range(0, len(chosen), 4)]
            words = words_of(pa.array([" ".join(w for p, _ in s for w in p) for s in sequences], pa.string()))
            truth = np.concatenate([np.full(len(p), y) for p, y in chosen])
            emissions = field.emissions(words)
            slope = field.posteriors(emissions, words)
            moves = field.expected_moves(emissions, words)
            inner = np.setdiff1d(np.arange(len(truth) - 1), words.starts[1:] - 1)
            np.subtract.at(moves, (truth[inner], truth[inner + 1]), 1)
            moves = moves / len(truth) + 1e-4 * field.transitions
            squares_move += moves**2
            field.transitions -= (rate * moves / np.sqrt(squares_move)).astype(np.float32)

            slope[np.arange(len(truth)), truth] -= 1
            slope /= len(sequences)
            by_word = np.column_stack([np.bincount(words.codes, s, len(words.first)) for s in slope.T])
            by_byte = np.repeat(by_word, np.diff(np.append(words.first, len(words.places))), axis=0)
            rows = np.concatenate([words.places.T.ravel(), words.lexicon])
            present, slot = np.unique(rows, return_inverse=True)
            for k in range(size):
                pull = np.concatenate([np.tile(by_byte[:, k], len(GROUPS)), by_word[:, k]])
                step = np.bincount(slot, pull) + 1e-5 * field.weights[present, k]
                squares[present, k] += step**2
                field.weights[present, k] -= rate * step / np.sqrt(squares[present, k])
    return field


def languages(docs: DataFrame, field: LanguageField) -> DataFrame:
    """doc_id, lang_pred and score (the expected share of words in that language) for every row.

    A text that is NULL or has no letter is ``und`` with score 0.  Texts of
    any length are read whole, and a text scores the same in any company.
    Repeated rows each get their row; an empty table gives an empty result.
    """

    def start():
        def work(texts: pa.Array):
            names, share = field.classify(texts)
            return [pa.array(names, pa.string()), pa.array(share, pa.float64())]

        return work

    return map_texts(id_and_text(docs), "lang_pred string, score double", start)

