"""Byte-level BPE encoding and decoding that reuses chunks shared by documents.

A rolling hash cuts texts into chunks at places that depend only on nearby
bytes, so copies and shared passages fall into the same chunks wherever they
stand.  Documents are dealt to tasks by their smallest chunk digest, which
brings documents with common chunks together; a task encodes each chunk
once.  A cut can split a word, and then the chunks' own tokens would differ
from those of the whole text.  Each join is therefore repaired: the stretch
around it is encoded again, out to the next word cut on either side, where
the tokens of part and whole agree exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from basketry.llm.texts import id_and_text, map_texts
from basketry.llm.tokenizer import WordTokens, cuts_at_spaces, groups, load, words_of

# Bytes that the rolling hash sees, and the share of places where it cuts (one in 1024).
WINDOW = 16
CUT_MASK = np.uint32((1 << 10) - 1)
# Chunks that a worker process remembers before it starts afresh.
REMEMBERED_CHUNKS = 20_000
_GEAR = np.frombuffer(hashlib.shake_256(b"chunk cuts").digest(1024), np.uint32)


def cut_places(data: bytes) -> np.ndarray:
    """Offsets at which chunks start, other than 0; never inside a character."""
    octets = np.frombuffer(data, np.uint8)
    rolled, width = _GEAR[octets], 1
    while width < WINDOW:  # doubles the window: after each step the hash covers twice the bytes
        wider = rolled.copy()
        wider[width:] += rolled[:-width] * np.uint32(pow(0x9E3779B1, width, 1 << 32))
        rolled, width = wider, 2 * width
    places = np.flatnonzero((rolled >> np.uint32(16)) & CUT_MASK == 0) + 1
    places = places[places < len(octets)]
    return places[(octets[places] & 0xC0) != 0x80]


def chunks_of(text: str) -> Iterator[str]:
    """The text's chunks in order."""
    data = text.encode()
    places = cut_places(data).tolist() if len(data) > WINDOW else []
    for start, end in zip([0, *places], [*places, len(data)], strict=True):
        yield data[start:end].decode()


def _anchor(text: str) -> bytes:
    """The smallest digest of the text's chunks."""
    return min(hashlib.blake2b(c.encode(), digest_size=8).digest() for c in chunks_of(text))


def _token_bytes(tokenizer: Tokenizer) -> list[bytes]:
    """The bytes behind every id of a byte-level vocabulary, in which each byte is written as one character."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
    return [bytes(byte_of.get(c, 0) for c in token or "") for token in tokens]


@dataclass
class Chunk:
    """A chunk's part before its first word cut, its whole words, and the part after its last cut.

    ``words`` become their ids once these are known.  Without a cut there is no ``tail``.
    """

    head: str
    words: list[str] | str
    tail: str | None


class ChunkEncoder:
    """Token ids of texts as comma-separated decimals, and the text these decode to."""

    def __init__(self, path: str):
        self.tokenizer = load(path)
        self.by_word = cuts_at_spaces(self.tokenizer)
        self.token_bytes = _token_bytes(self.tokenizer)
        self.words = WordTokens(self.tokenizer, self._ids_as_text)
        self.chunks: dict[str, Chunk] = {}
        # Whether all words so far decode to themselves, and so do texts made of them.
        self.faithful = True

    def _ids_as_text(self, text: str, ids: list[int]) -> str:
        self.faithful &= b"".join(map(self.token_bytes.__getitem__, ids)) == text.encode()
        return ",".join(map(str, ids))

    def _whole(self, text: str) -> tuple[str, str]:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return ",".join(map(str, ids)), self.tokenizer.decode(ids, skip_special_tokens=False)

    def encode(self, texts: list[str]) -> list[tuple[str, str]]:
        if not self.by_word:
            return [self._whole(t) for t in texts]
        return [made for group in groups(texts) for made in self._encode_group(group)]

    def _encode_group(self, texts: list[str]) -> list[tuple[str, str]]:
        if len(self.chunks) > REMEMBERED_CHUNKS:
            self.chunks.clear()
        new: list[Chunk] = []
        plans = []
        for text in texts:
            joins, chunks, open_part = [], [], ""
            for content in chunks_of(text):
                chunk = self.chunks.get(content)
                if chunk is None:
                    head, *words = words_of(content)
                    chunk = self.chunks[content] = Chunk(head, words, words.pop() if words else None)
                    new.append(chunk)
                open_part += chunk.head
                if chunk.tail is not None:
                    joins.append(open_part)
                    chunks.append(chunk)
                    open_part = chunk.tail
            plans.append(([*joins, open_part], chunks))

        self.words.learn(
            (joins[0] for joins, _ in plans),
            chain(*(joins[1:] for joins, _ in plans), *(chunk.words for chunk in new)),
        )
        inner = self.words.inner
        for chunk in new:
            chunk.words = ",".join(map(inner.__getitem__, chunk.words))
        made = []
        for text, (joins, chunks) in zip(texts, plans, strict=True):
            parts = [self.words.start[joins[0]]]
            for chunk, join in zip(chunks, joins[1:], strict=True):
                parts += chunk.words, inner[join]
            ids = ",".join(filter(None, parts))
            made.append((ids, text if self.faithful else self._decode(ids)))
        return made

    def _decode(self, ids: str) -> str:
        return self.tokenizer.decode([int(i) for i in ids.split(",") if i], skip_special_tokens=False)


@lru_cache(maxsize=2)
def _encoder(path: str) -> ChunkEncoder:
    return ChunkEncoder(path)


def _together(docs: DataFrame) -> DataFrame:
    """The documents' ids and texts, those with common chunks next to each other.

    Ranges of (anchor, id) also split an anchor that very many documents share.
    """

    def start():
        return lambda texts: [texts, pa.array([_anchor(t) for t in texts.to_pylist()], pa.binary())]

    rows = map_texts(id_and_text(docs), "text string, anchor binary", start)
    return rows.repartitionByRange("anchor", "doc_id").sortWithinPartitions("anchor", "doc_id").drop("anchor")


def encode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """doc_id, token_ids (array of int) and the text they decode to, for every document.

    The ids equal those of the tokenizers library for the whole text, without
    added special tokens; NULL texts count as empty and have no ids.  Rows
    that repeat stay repeated.
    """

    def start():
        encoder = _encoder(tokenizer_path)

        def work(texts: pa.Array):
            made = encoder.encode(texts.to_pylist())
            ids = [np.array(i.split(","), np.int32) if i else np.empty(0, np.int32) for i, _ in made]
            return [pa.array(ids, pa.list_(pa.int32())), pa.array([t for _, t in made], pa.string())]

        return work

    return map_texts(_together(docs), "token_ids array<int>, decoded string", start)


def encoding_digests(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """doc_id, n_tokens and SHA-256 digests of the comma-joined ids and of the decoded text.

    The same encoding as :func:`encode`, for comparing two encodings without storing them.
    """

    def start():
        encoder = _encoder(tokenizer_path)

        def digest(text: str) -> str:
            return hashlib.sha256(text.encode()).hexdigest()

        def work(texts: pa.Array):
            made = encoder.encode(texts.to_pylist())
            counts = [ids.count(",") + 1 if ids else 0 for ids, _ in made]
            return [pa.array(counts, pa.int64()), [digest(i) for i, _ in made], [digest(t) for _, t in made]]

        return work

    return map_texts(_together(docs), "n_tokens long, ids_sha256 string, decoded_sha256 string", start)
