"""Exact results of a stored tokenizer, with each distinct word encoded once per worker.

Tokenizers that cut at spaces before they merge give a text the tokens of its
words in a row.  A space with a visible character on both sides is such a
cut: no token reaches across it.  Words recur so often that looking them up
is several times faster than encoding whole texts.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

from tokenizers import Tokenizer

# A single space between two visible characters.
WORD_CUT = re.compile(r" (?<=\S )(?=\S)")
# A space that is not such a cut: at an end of the text or beside white space.
_OTHER_SPACE = re.compile(r"^ | (?:\s|(?<=\s\s)|$)")
# Distinct words remembered per worker process before it starts afresh.
REMEMBERED_WORDS = 800_000


def words_of(text: str) -> list[str]:
    """The text cut at every single space between visible characters."""
    return WORD_CUT.split(text) if _OTHER_SPACE.search(text) else text.split(" ")


def groups(texts: list[str], size: int = 256) -> Iterator[list[str]]:
    """The texts in groups small enough to hold all their words at once."""
    for start in range(0, len(texts), size):
        yield texts[start : start + size]


@lru_cache(maxsize=4)
def load(path: str) -> Tokenizer:
    """The tokenizer stored at ``path``, without truncation or padding; special strings stay special."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def cuts_at_spaces(tokenizer: Tokenizer) -> bool:
    """Whether the tokens of a text are those of its words in a row."""
    if tokenizer.pre_tokenizer is None:
        return False
    pieces = [span for _, span in tokenizer.pre_tokenizer.pre_tokenize_str("ab cd")]
    special = tokenizer.get_added_tokens_decoder().values()
    return all(end <= 2 or start >= 2 for start, end in pieces) and not any(
        " " in t.content or t.lstrip or t.rstrip or t.single_word or t.normalized for t in special
    )


class WordTokens:
    """What ``value`` makes of the token ids of words, each word encoded once.

    ``start`` looks up texts as they are; ``inner`` those with a space in front.
    """

    def __init__(self, tokenizer: Tokenizer, value: Callable[[str, list[int]], object]):
        self.tokenizer, self.value = tokenizer, value
        self.start: dict[str, object] = {}
        self.inner: dict[str, object] = {}

    def learn(self, starts: Iterable[str], inner: Iterable[str]) -> None:
        """Encode those words that are not known yet."""
        if len(self.start) + len(self.inner) > REMEMBERED_WORDS:
            self.start.clear()
            self.inner.clear()
        for known, words, front in ((self.start, starts, ""), (self.inner, inner, " ")):
            new = [w for w in set(words) if w not in known]
            if new:
                encoded = self.tokenizer.encode_batch_fast([front + w for w in new], add_special_tokens=False)
                known.update((w, self.value(front + w, e.ids)) for w, e in zip(new, encoded, strict=True))
