"""Ranked search, SentencePiece encoding and periodic runs against plain versions of the same results."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from basketry.llm import lexical_search, periodic, sentence_pieces

MODEL = "piece_bpe_32k.model"
# Extra columns whose names the operators use themselves.
CLASHING = ", rank string, terms string, runs string, score string"


def _docs(spark, texts, first_id=0):
    rows = [(None if t == "no id" else first_id + i, t, "x", "x", "x", "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string" + CLASHING).repartition(3)


def _search_texts() -> list[str | None]:
    """Made-up texts of few words, so that many share terms, scores and whole texts."""
    rng = random.Random(3)
    words = [f"w{i}" for i in range(40)] + ["Éa", "日本", "X1", "x1"]
    texts = [" ,-"[rng.randrange(3)].join(rng.choice(words[: rng.choice([4, 15, 44])]) for _ in range(rng.randint(0, 60))) for _ in range(700)]
    return [None, "", "...", "no id", *texts, *texts[:90], *[texts[5]] * 150, "w1 " * 5000]


def _plain_search(docs: list[tuple], items: list[tuple], limit: int) -> list[tuple]:
    def terms(text):
        return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]

    counted = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    filled = [c for _, c in counted if c]
    n, total = len(filled), sum(c.total() for c in filled)
    found = []
    for item_id, text in items:
        weights = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * sum(t in c for c in filled) + 1))) for t in set(terms(text))}
        rows = []
        for doc_id, c in counted:
            m = 10 + 90 * c.total() * n // max(total, 1)
            score = sum(w * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t, w in weights.items())
            if score > 0:
                rows.append((-score, doc_id is None, doc_id or 0, doc_id))
        found += [(item_id, rank, row[3], -row[0]) for rank, row in enumerate(sorted(rows)[:limit], 1)]
    return found


@pytest.mark.parametrize("block_terms", [lexical_search.BLOCK_TERMS, 8])
def test_search_finds_what_scoring_every_document_finds(spark, monkeypatch, block_terms):
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", block_terms)
    texts = _search_texts()
    items = [("a", "w1 w2 w30"), ("b", texts[9]), ("b", "W39 x1 Éa"), ("c", None), ("d", "unheard of"), (None, "w3, w3 w4")]
    docs = _docs(spark, texts)
    got = lexical_search.search(docs, spark.createDataFrame(items, "item_id string, text string"), 10).collect()
    ids = [(None if t == "no id" else i, t) for i, t in enumerate(texts)]
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, _plain_search(ids, items, 10)))


def test_search_of_empty_tables(spark):
    docs, items = _docs(spark, ["w1"]), spark.createDataFrame([(1, "w1")], "item_id int, text string")
    assert lexical_search.search(docs.where("false"), items).count() == 0
    assert lexical_search.search(docs, items.where("false")).count() == 0


def _piece_texts() -> list[str | None]:
    """Made-up texts of pieces, odd spacing, marks, special strings and characters without a piece."""
    rng = random.Random(2)
    pieces = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], MODEL))
    odd = [" ", "  ", "\n", "\t", "▁", "a", "b", "th", "é", "́", "12", ".", "日", "😀", "\x00", "①", "<s>", "<0x41>", "​"]
    mixed = ["".join(rng.choice(odd) for _ in range(rng.randint(0, 30))) for _ in range(1500)]
    joined = ["".join(pieces.id_to_piece(rng.randrange(259, 32000)) for _ in range(rng.randint(1, 8))) for _ in range(3000)]
    letters = ["".join(rng.choice("abcdehilnorst -=") for _ in range(rng.randint(1, 60))) for _ in range(1500)]
    return [None, "", " ", "ab" * 40_000, "=" * 40_000, "word " * 30_000, *mixed, *joined, *letters, *mixed[:20]]


def test_pieces_match_the_library_and_decode_alike(spark):
    path, texts = os.path.join(os.environ["TOKENIZER_DIR"], MODEL), _piece_texts()
    library = SentencePieceProcessor(model_file=path)
    rows = sentence_pieces.encode(_docs(spark, texts), path).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = library.encode(texts[row.doc_id] or "", add_bos=True, add_eos=True)
        assert row.token_ids == ids
        assert row.decoded == library.decode(ids)
    assert sentence_pieces.encode(_docs(spark, ["a"]).where("false"), path).count() == 0


def test_ids_of_part_of_a_character_decode_to_replacements():
    path = os.path.join(os.environ["TOKENIZER_DIR"], MODEL)
    encoder, library = sentence_pieces.PieceEncoder(path), SentencePieceProcessor(model_file=path)
    whole = library.encode("a ① b")
    for ids in (whole[:3], whole[3:], whole, []):
        assert encoder.decode(ids) == library.decode(ids)


def _plain_runs(words: list) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(12, 2 * period):
                found.setdefault((start, end + period), period)
            start = max(end, start + 1)
    return sorted((start, end - start, period) for (start, end), period in found.items())


def _repeating(rng: random.Random, length: int) -> list[str]:
    """Made-up words of a small alphabet, with stretches that repeat up to four times."""
    letters, words = "ab" if rng.random() < 0.6 else "abcd", []
    while len(words) < length:
        part = [rng.choice(letters) for _ in range(rng.randint(1, 40))]
        if rng.random() < 0.5:
            part = (part[: rng.randint(1, 5)] * 40)[: len(part)]
        words += (part * 5)[: rng.randint(1, 4 * len(part))]
    return words[:length]


def test_every_run_is_found_among_many_texts():
    rng = random.Random(4)
    for _ in range(800):
        texts = [_repeating(rng, rng.choice([0, 11, 12, 60, 150])) for _ in range(rng.randint(1, 4))]
        starts = np.append(0, np.cumsum([len(t) for t in texts])).astype(np.int64)
        codes = np.array([ord(w) for t in texts for w in t], np.int64)
        expected = [(s + a, s + a + n, p) for s, t in zip(starts.tolist(), texts, strict=False) for a, n, p in _plain_runs(t)]
        assert list(zip(*(x.tolist() for x in periodic.find_runs(codes, starts)), strict=True)) == expected


def test_runs_and_collapsed_texts(spark):
    rng = random.Random(6)
    texts = [None, "", " \n", "one two", "a\tb  " * 6, "menu " * 50_000, "no id", *(" ".join(_repeating(rng, 90)) for _ in range(60))]
    rows = periodic.periodic_runs(_docs(spark, [*texts, texts[-1]])).collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        text = "no id" if row.doc_id is None else [*texts, texts[-1]][row.doc_id]
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = [(0, len(words), 1)] if len(words) > 1000 else _plain_runs(words)
        assert [tuple(r) for r in row.runs] == runs
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
    assert periodic.periodic_runs(_docs(spark, ["a"]).where("false")).count() == 0
