"""Runs of words that repeat with a fixed period, found with a dictionary of basic factors.

A run is a stretch of consecutive words in which every word equals the one
``period`` places earlier, too long by one word at neither end.  Menus that
were scraped over and over, stuck generators and padded pages leave such runs.

The dictionary names every stretch of 1, 2, 4, 8, ... words, equal stretches
alike.  Each name is made of two names of half the length, and a stretch that
stands only once in its text gets none, so ordinary text leaves the search
after a few lengths.  Occurrences of one name that overlap by half or more
form arithmetic progressions.  The distance from an occurrence to the next
progressions of its name, up to twice the stretch's length, is a possible
period.  Comparing names, longest first, extends each proposal in both
directions to the whole run.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.texts import id_and_text, map_texts, split_words

# Runs are this many words long at least, whatever their period.
SHORTEST_RUN = 12
# Stretches of four words propose the periods 1 to 7, longer ones those from their own length to twice that.
FIRST_LENGTH = 4


def _names(keys: np.ndarray) -> np.ndarray:
    """A number for every key, equal keys alike; -1 for keys that occur once."""
    names = pd.factorize(keys)[0].astype(np.int32)
    return np.where(np.bincount(names)[names] > 1, names, -1) if len(names) else names


def basic_factors(words: np.ndarray, ends: np.ndarray, owners: np.ndarray) -> list[np.ndarray]:
    """For the lengths 1, 2, 4, ...: the name of the stretch that starts at each word, -1 where it has none.

    ``ends`` and ``owners`` give for every word where its text ends and which text that is.
    """
    levels = [_names(owners * (words.max(initial=0) + 1) + words)]
    for level in count():
        half, names = 1 << level, levels[-1]
        left, right = names[:-half], names[half:]
        within = np.arange(len(left)) + 2 * half <= ends[: len(left)]
        at = np.flatnonzero((left >= 0) & (right >= 0) & within)
        longer = np.full(len(names), -1, np.int32)
        longer[at] = _names(left[at].astype(np.int64) * len(names) + right[at])
        if not (longer >= 0).any():
            return levels
        levels.append(longer)


def proposals(names: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of equal stretches of ``length`` words, less than twice that apart, enough to meet every run of such a period.

    Progressions that follow each other can be shifted onto each other first
    on first, last on last, or any occurrence on the next one's first.
    """
    at = np.flatnonzero(names >= 0)
    at = at[np.argsort(names[at], kind="stable")]
    name = names[at]
    same = name[1:] == name[:-1]
    yield at[:-1][same], at[1:][same]

    first = np.flatnonzero(np.append(True, ~same | (np.diff(at) > length // 2))[: len(at)])
    last = np.append(first[1:], len(at)) - 1
    mine = np.repeat(np.arange(len(first)), last - first + 1)
    for froms, progression, tos in ((np.arange(len(at)), mine, first), (last, np.arange(len(first)), last)):
        for step in count(1):
            there = progression + step < len(first)
            froms, progression = froms[there], progression[there]
            to = tos[progression + step]
            near = (name[froms] == name[to]) & (at[to] - at[froms] < 2 * length)
            froms, progression = froms[near], progression[near]
            if not len(froms):
                break
            yield at[froms], at[to[near]]


def _extend(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray, step: int) -> np.ndarray:
    """How many words on from ``a`` and ``b`` are equal: from them on if ``step`` is 1, before them if it is -1."""
    size, done = len(levels[0]), np.zeros(len(a), np.int64)
    for level in reversed(range(len(levels))):
        length, names = 1 << level, levels[level]
        x, y = (p + done if step > 0 else p - done - length for p in (a, b))
        inside = (x >= 0) & (y < size)
        x, y = np.where(inside, x, 0), np.where(inside, y, 0)
        done += length * (inside & (names[x] >= 0) & (names[x] == names[y]))
    return done


def find_runs(words: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, end and smallest period of every run, in the order of their places.

    ``words`` are the numbered words of all texts in a row; text i has those
    from ``starts[i]`` to ``starts[i + 1]``.
    """
    sizes = np.diff(starts)
    levels = basic_factors(words, np.repeat(starts[1:], sizes), np.repeat(np.arange(len(sizes)), sizes))
    found = [np.empty((0, 3), np.int64)]
    for level, names in enumerate(levels):
        length = 1 << level
        if length < FIRST_LENGTH:
            continue
        least = length if length > FIRST_LENGTH else 1
        pairs = [((b - a) * len(words) + a)[(b - a >= least) & (b - a < 2 * length)] for a, b in proposals(names, length)]
        period, a = np.divmod(np.unique(np.concatenate(pairs)), max(len(words), 1))
        # Neighbouring pairs with one distance belong to one run: its first pair is enough.
        head = np.append(True, (np.diff(period) != 0) | (np.diff(a) != 1))[: len(a)]
        period, a = period[head], a[head]
        first = a - _extend(levels, a, a + period, -1)
        end = a + period + _extend(levels, a, a + period, 1)
        runs = np.stack((first, end, period), 1)
        found.append(runs[end - first >= np.maximum(SHORTEST_RUN, 2 * period)])
    runs = np.unique(np.concatenate(found), axis=0)
    # A run also repeats with every multiple of its period; the smallest one comes first.
    smallest = np.append(True, (np.diff(runs[:, :2], axis=0) != 0).any(1))[: len(runs)]
    return tuple(runs[smallest].T)


def _runs_and_rest(texts: pa.Array) -> list[pa.Array]:
    words, starts = split_words(texts)
    first, end, period = find_runs(words.dictionary_encode().indices.to_numpy().astype(np.int64), starts)
    owner = np.searchsorted(starts, first, side="right") - 1
    runs = pa.StructArray.from_arrays(
        [pa.array(x, pa.int64()) for x in (first - starts[owner], end - first, period)], names=["start", "length", "period"]
    )
    bounds = np.searchsorted(owner, np.arange(len(starts)))

    # A word is dropped if it lies in any run behind that run's first period.
    depth = np.zeros(len(words) + 1, np.int64)
    np.add.at(depth, first + period, 1)
    np.add.at(depth, end, -1)
    kept = np.cumsum(depth[:-1]) == 0
    left = np.append(0, np.cumsum(kept))[starts]
    rest = pa.ListArray.from_arrays(pa.array(left, pa.int32()), words.filter(pa.array(kept)))
    return [pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), runs), pc.binary_join(rest, " ")]


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Every text's runs of repeating words, and the text with each run cut to its first period.

    Returns doc_id, ``runs`` (an array of start, length and period, all in
    words, by start and then period) and ``collapsed``, the words that are
    left, joined by single spaces.  Words are separated by ASCII white space
    and compare exactly.  A run has at least 12 words and two full periods;
    runs may overlap.  NULL and empty texts have no runs and collapse to an
    empty text.  Texts are searched whole, however long: a task holds one
    number per word for every length that still repeats.  Repeated rows and
    ids each get their row; other columns are ignored; an empty table gives
    an empty result.
    """
    kind = "runs array<struct<start:long,length:long,period:long>>, collapsed string"
    return map_texts(id_and_text(docs), kind, lambda: _runs_and_rest)


def run_summary(docs: DataFrame) -> DataFrame:
    """One row per document: how many runs it has, its longest run, and digests of all runs and of the collapsed text.

    Of equally long runs the first counts, then the one with the smaller
    period; without runs its ``start``, ``length``, ``period`` and
    ``exponent_milli`` (length over period in thousandths) are NULL.
    ``runs_sha256`` digests one line ``start,length,period`` per run.
    """
    line = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"], r.alias("run"))))
    found = periodic_runs(docs).withColumn("longest", longest["run"])
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        *(F.col("longest")[c].alias(c) for c in ("start", "length", "period")),
        F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(line, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
