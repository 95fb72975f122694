"""Toxicity scores from a weighted lexicon matched by an Aho-Corasick automaton.

Texts are folded first: letters that only look Latin, accented letters and
digits standing in for letters become the letters they imitate.  Lexicon
entries are word beginnings with a weight, learned from labelled texts.  The
weights found in a text are set against its length, and a logistic curve
turns them into a probability.  Entries inside an exception phrase, in which
the word is harmless, do not count.
"""

from __future__ import annotations

import math
import re
import unicodedata
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from basketry.llm.texts import id_and_text, map_texts, slices

# Latin letters, each with Cyrillic, Greek and other lower-case letters that look like it.
LOOKALIKES = {
    "a": "аɑα", "b": "вь", "c": "сϲ", "e": "еєε", "g": "ɡ", "h": "һн", "i": "іıι", "j": "ј", "k": "кκ", "m": "м",
    "n": "ո", "o": "оοօ", "p": "рρ", "q": "ԛ", "s": "ѕ", "t": "тτ", "u": "υս", "v": "ν", "w": "ԝω", "x": "хχ", "y": "уү",
}
# Digits and signs used in place of letters.
SUBSTITUTES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s", "!": "i"}

_LATIN = {ord(c): latin for latin, others in LOOKALIKES.items() for c in others}
_IMITATION = re.compile(f"[{''.join(map(chr, _LATIN))}]")
_ACCENT = re.compile("[̀-ͯ]+")
_PLAIN = str.maketrans(SUBSTITUTES)
# A whole run before a letter, or the digits after one: an ending "8" or "!" is more often just that.
_SUBSTITUTE = re.compile(r"(?<![0134578@$!])[0134578@$!]++(?=[a-z])|(?<=[a-z])[013457]++")
_WORD = re.compile(r"[^\W\d_]+")

# Word beginnings of this many letters can become entries, and whole words of any length.
STEM_LENGTHS = range(4, 13)
# An entry is found in at least this many toxic texts, and its weight (a log ratio of shares) is at least this.
LEAST_TEXTS, LEAST_WEIGHT = 4, 2.0


def fold(text: str) -> str:
    """Lower case, with lookalikes, accents and substitutes replaced by the plain letters they stand for.

    Any white space between words becomes one space.
    """
    text = " ".join(text.lower().split())
    if not text.isascii():
        # Some capitals, such as mathematical ones, have lower-case forms only once they are plain letters.
        text = _ACCENT.sub("", unicodedata.normalize("NFKD", text)).lower()
        if _IMITATION.search(text):
            text = text.translate(_LATIN)
    return _SUBSTITUTE.sub(lambda found: found[0].translate(_PLAIN), text)


class Lexicon:
    """Entries with weights, exception phrases, and the curve from found weights to a probability."""

    def __init__(self, weights: dict[str, float], exceptions: Iterable[str] = ()):
        self.weights, self.exceptions = weights, sorted({fold(e) for e in exceptions})
        # Intercept, and factors of the weights per length and of the heaviest entry.
        self.curve = np.array([-3.0, 1.0, 1.0])
        self._automaton = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_automaton": None}  # built anew in each process

    def found(self, folded: str) -> Iterator[tuple[int, str, float]]:
        """Start, entry and weight of the longest entry at every word that begins with one."""
        if self._automaton is None:
            self._automaton = ahocorasick.Automaton()
            for entry in self.weights:
                self._automaton.add_word(entry, (entry, True))
            for phrase in self.exceptions:
                self._automaton.add_word(phrase, (phrase, False))
            self._automaton.make_automaton()
        at: dict[int, str] = {}
        starts, ends = [], []  # of stretches under exception phrases, in order and apart
        for end, (entry, counts) in self._automaton.iter(folded) if len(self._automaton) else ():
            start = end + 1 - len(entry)
            if start and folded[start - 1].isalpha():
                continue
            if counts:
                at[start] = entry  # matches come by rising end, so the longest stays
            elif not folded[end + 1 : end + 2].isalpha():
                while starts and ends[-1] >= start:
                    start = min(start, starts.pop())
                    ends.pop()
                starts.append(start)
                ends.append(end)
        for start, entry in at.items():
            stretch = bisect_right(starts, start) - 1
            if stretch < 0 or ends[stretch] < start:
                yield start, entry, self.weights[entry]

    def features(self, text: str) -> tuple[float, float, float]:
        folded = fold(text)
        weights = [w for _, _, w in self.found(folded)]
        words = 1 + folded.count(" ")
        return 1.0, math.log1p(100 * sum(weights) / words), max(weights, default=0.0)

    def score(self, text: str) -> float:
        return 1 / (1 + math.exp(-float(np.clip(np.dot(self.curve, self.features(text)), -30, 30))))


def _stems(folded: str) -> set[str]:
    words = set(_WORD.findall(folded))
    return words | {w[:n] for w in words for n in STEM_LENGTHS if n < len(w)}


def _weights(toxic: list[str], clean: list[str]) -> dict[str, float]:
    """Weights of the word beginnings that mark toxic texts, without near repeats of an entry."""
    there, elsewhere = Counter(), Counter()
    for counts, texts in ((there, toxic), (elsewhere, clean)):
        for text in texts:
            counts.update(_stems(text))
    weight = {
        s: math.log((n + 0.5) / (len(toxic) + 1)) - math.log((elsewhere[s] + 0.5) / (len(clean) + 1))
        for s, n in there.items()
        if n >= LEAST_TEXTS
    }
    weight = {s: w for s, w in weight.items() if w >= LEAST_WEIGHT}
    # A stem whose texts nearly all have one longer form gives way to that form.
    longer = Counter()
    for s in weight:
        for n in range(1, len(s)):
            longer[s[:n]] = max(longer[s[:n]], there[s])
    kept = {s: w for s, w in weight.items() if longer[s] < 0.9 * there[s]}
    # A longer form hardly heavier than its stem adds nothing.
    return {s: w for s, w in kept.items() if not any(kept.get(s[:n], -9) > w - 0.7 for n in range(1, len(s)))}


def _harmless_phrases(lexicon: Lexicon, toxic: list[str], clean: list[str]) -> list[str]:
    """Two-word phrases around entries that clean texts have at least three times and toxic texts never."""
    seen = Counter()
    for texts, sign in ((clean, 1), (toxic, -len(clean))):
        for text in texts:
            phrases = set()
            for start, _, _ in lexicon.found(text):
                around = re.search(r"(\w* ?)\Z", text[max(0, start - 40) : start])[0]
                phrases.add(re.match(r"\w+ \w+|", text[start : start + 80])[0])
                phrases.add(around + re.match(r"\w+", text[start : start + 40])[0] if around.strip() else "")
            seen.update({p: sign for p in phrases if p})
    return [p for p, n in seen.items() if n >= 3]


def fit_lexicon(sample: Sequence[tuple[str, int]], exceptions: Iterable[str] = ()) -> Lexicon:
    """Learn from (text, 1 if toxic else 0) pairs; ``exceptions`` adds known harmless phrases.

    The curve is fitted on one half of the pairs with the entries of the other
    half, so it sees a lexicon as new texts will; the final entries come from
    all pairs.  Without both labels in the
    sample every text gets the share of toxic pairs as its score.
    """
    folded = [(fold(t), int(y)) for t, y in sample]
    half = folded[::2]
    toxic, clean = ([t for t, y in half if y == label] for label in (1, 0))
    lexicon = Lexicon(_weights(toxic, clean) if toxic and clean else {}, exceptions)
    lexicon = Lexicon(lexicon.weights, [*lexicon.exceptions, *_harmless_phrases(lexicon, toxic, clean)])
    x = np.array([lexicon.features(t) for t, _ in folded[1::2]]).reshape(-1, 3)
    y = np.array([y for _, y in folded[1::2]], float)
    weights, ridge = np.zeros(3), np.diag([1e-3, 0.05, 0.05])
    for _ in range(25):  # Newton steps of a logistic regression
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - y) + ridge @ weights
        weights = weights - np.linalg.solve((x * (p * (1 - p) + 1e-6)[:, None]).T @ x + ridge, slope)
    toxic, clean = ([t for t, y in folded if y == label] for label in (1, 0))
    full = Lexicon(_weights(toxic, clean) if toxic and clean else {}, lexicon.exceptions)
    full.curve = weights
    return full


def toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """doc_id and the probability that the text is toxic, for every row.

    NULL texts count as empty, long ones are read whole, repeated rows get
    equal scores, and an empty table gives an empty result.
    """

    def start():
        return lambda texts: [pa.array([lexicon.score(t) for t in texts.to_pylist()], pa.float64())]

    return map_texts(id_and_text(docs), "score double", start)


def drop_toxic(docs: DataFrame, lexicon: Lexicon, least: float = 0.7) -> DataFrame:
    """The documents with a score below ``least``, with all their columns.

    NULL texts count as empty, and repeated rows stay or go together.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield part.filter(pa.array([lexicon.score(t or "") < least for t in part.column("text").to_pylist()]))

    return docs.mapInArrow(run, docs.schema)
