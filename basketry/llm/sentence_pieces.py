"""SentencePiece encoding and decoding for merge-type (BPE) models, without running the merges.

Merging pairs in the order of their scores gives every text one list of
pieces.  A list of pieces is that one exactly if each two neighbours, merged
again from their characters, come out as the same two pieces.  So a text is
encoded from left to right: take the longest piece that starts there, as the
Aho-Corasick automaton found it, then shorter ones, until one agrees with the
piece before it.  Where none does, the place is marked as failed and the
piece before it is taken back.  Every start of a text has only one valid last
piece, so no place is tried twice.

Pieces begin with their space, so the pieces of a text are those of its words
in a row, and each distinct word is encoded once per worker process.
"""

from __future__ import annotations

import hashlib
import re
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from basketry.llm.texts import id_and_text, map_texts

# Stands for a space inside pieces.
SPACE = "▁"
# Distinct words that a worker process remembers before it starts afresh, and the longest that it remembers.
REMEMBERED_WORDS, REMEMBERED_LENGTH = 800_000, 64
REMEMBERED_PAIRS = 2_000_000
# A word behind its first space, with any further spaces in front.
_SPACED_WORD = re.compile(" ( *[^ ]*)")


class Agreement(dict):
    """Whether two pieces stay as they are when their characters are merged again; worked out at first use."""

    def __init__(self, scores: dict[str, float]):
        super().__init__()
        self.scores = scores

    def merged(self, text: str) -> list[str]:
        """The text's pieces, by merging the best-scored pair, the leftmost of equal ones, until none is left."""
        parts = list(text)
        while True:
            pairs = [(-self.scores[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)) if a + b in self.scores]
            if not pairs:
                return parts
            _, i = min(pairs)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    def __missing__(self, pair: tuple[str, str]) -> bool:
        if len(self) >= REMEMBERED_PAIRS:
            self.clear()
        self[pair] = agree = self.merged("".join(pair)) == [*pair]
        return agree


class PieceEncoder:
    """The vocabulary of a model, with the ids and the decoded text of each word seen so far."""

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        every = range(model.get_piece_size())
        special = [i for i in every if model.is_unknown(i) or model.is_control(i) or model.is_unused(i)]
        self.byte_ids = {int(model.id_to_piece(i)[1:-1], 16): i for i in every if model.is_byte(i)}
        plain = set(every) - set(special) - set(self.byte_ids.values())
        self.ids = {model.id_to_piece(i): i for i in plain}
        self.text_of = {i: piece.replace(SPACE, " ") for piece, i in self.ids.items()}
        self.byte_of = {i: bytes([b]) for b, i in self.byte_ids.items()}
        self.begin, self.end, self.unknown = model.bos_id(), model.eos_id(), model.unk_id()
        if any(SPACE in piece.lstrip(SPACE) for piece in self.ids) or model.normalize(" Ａ  b ") != f"{SPACE * 2}Ａ{SPACE * 2}b{SPACE}":
            raise ValueError(f"{path}: only models that keep texts as they are and cut pieces before spaces are supported")

        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            self.automaton.add_word(piece, (len(piece) - 1, piece))
        self.automaton.make_automaton()
        # The next shorter piece that a piece starts with.
        self.shorter = {p: next((p[:n] for n in range(len(p) - 1, 0, -1) if p[:n] in self.ids), None) for p in self.ids}
        self.agree = Agreement({piece: model.get_score(i) for piece, i in self.ids.items()})

    def pieces(self, text: str) -> list[str]:
        """The pieces of a text whose spaces are written as in pieces; characters without a piece stand alone."""
        longest: list[str | None] = list(text)
        for end, (before, piece) in self.automaton.iter(text):
            longest[end - before] = piece  # matches come by their ends, so the longest from a place comes last
        found, failed, place = [], bytearray(len(text) + 1), 0
        piece = longest[0] if text else None
        while place < len(text):
            while piece and (failed[place + len(piece)] or (found and not self.agree[found[-1], piece])):
                piece = self.shorter.get(piece)
            if piece:
                found.append(piece)
                place += len(piece)
                piece = longest[place] if place < len(text) else None
            else:
                failed[place] = 1
                piece = found.pop()
                place -= len(piece)
        return found

    def piece_ids(self, piece: str) -> list[int]:
        """The piece's id, or those of its bytes if it is a character without one."""
        known = self.ids.get(piece)
        return [known] if known is not None else [self.byte_ids.get(b, self.unknown) for b in piece.encode()]

    def decode(self, ids: list[int]) -> str:
        """The text behind ids: bytes that form no character are replaced, and the space put before a text is dropped."""
        if self.text_of.keys() >= set(ids):
            return "".join(map(self.text_of.__getitem__, ids)).removeprefix(" ")
        parts, octets = [], b""
        for i in [*ids, self.end]:
            if i in self.byte_of:
                octets += self.byte_of[i]
                continue
            parts += octets.decode(errors="replace"), self.text_of.get(i, "")
            octets = b""
        return "".join(parts).removeprefix(" ")


class Words(dict):
    """For each word: its ids as little-endian 32-bit numbers, and what they decode to."""

    def __init__(self, encoder: PieceEncoder):
        super().__init__()
        self.encoder = encoder

    def __missing__(self, word: str) -> tuple[bytes, str]:
        encoder = self.encoder
        ids = [i for piece in encoder.pieces(SPACE + word.replace(" ", SPACE)) for i in encoder.piece_ids(piece)]
        made = np.array(ids, "<u4").tobytes(), " " + encoder.decode(ids)
        if len(word) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = made
        return made

    def encode(self, text: str) -> tuple[bytes, str]:
        """The ids of a whole text with those for begin and end, and the text that they decode to."""
        text = text.replace(SPACE, " ")
        plain = "  " not in text and text[:1] != " " and text[-1:] != " "
        words = [] if not text else text.split(" ") if plain else _SPACED_WORD.findall(" " + text)
        made = [self[w] for w in words]
        begin, end = (np.array([i], "<u4").tobytes() for i in (self.encoder.begin, self.encoder.end))
        return b"".join([begin, *[ids for ids, _ in made], end]), "".join([text for _, text in made])[1:]


@lru_cache(maxsize=2)
def _words(path: str) -> Words:
    return Words(PieceEncoder(path))


def encode(docs: DataFrame, model_path: str) -> DataFrame:
    """doc_id, token_ids (with begin and end) and the text they decode to, for every document.

    ``model_path`` names a merge-type sentencepiece ``.model`` that every
    executor can read, with byte fallback or without.  Ids and decoded texts
    equal those of the sentencepiece library for the whole text.  NULL texts
    count as empty and have only the begin and end ids.  Repeated rows and
    ids each get their row; other columns are ignored; an empty table gives
    an empty result.
    """

    def start():
        words = _words(model_path)

        def work(texts: pa.Array):
            made = [words.encode(t) for t in texts.to_pylist()]
            ids = [np.frombuffer(i, "<u4").astype(np.int32) for i, _ in made]
            return [pa.array(ids, pa.list_(pa.int32())), pa.array([t for _, t in made], pa.string())]

        return work

    return map_texts(id_and_text(docs), "token_ids array<int>, decoded string", start)


def encoding_digests(docs: DataFrame, model_path: str) -> DataFrame:
    """doc_id, n_tokens and SHA-256 digests of the ids (as little-endian 32-bit numbers) and of the decoded text.

    The same encoding as :func:`encode`, for comparing two encodings without storing them.
    """

    def start():
        words = _words(model_path)

        def work(texts: pa.Array):
            made = [words.encode(t) for t in texts.to_pylist()]
            digests = ([hashlib.sha256(x).hexdigest() for x in column] for column in ((i for i, _ in made), (t.encode() for _, t in made)))
            return [pa.array([len(i) // 4 for i, _ in made], pa.int64()), *digests]

        return work

    return map_texts(id_and_text(docs), "n_tokens long, ids_sha256 string, decoded_sha256 string", start)
