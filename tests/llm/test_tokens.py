"""Token counts and BPE encodings equal those of the tokenizers library on whole texts."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
from tokenizers import Tokenizer

from basketry.llm import bpe, queries, token_counts
from basketry.llm.texts import stored
from basketry.sources.storage import run_folder, shared_folder


def _texts() -> list[str | None]:
    """Made-up texts with odd spacing, marks, special strings and characters of several bytes."""
    rng = random.Random(5)
    parts = [" ", "  ", "\n", "\t", "'s", "a", "b", "é", "́", "12", ".", " x", "<|endoftext|>", " ", "\x1c", "日", "😀"]
    odd = ["".join(rng.choice(parts) for _ in range(rng.randint(1, 80))) for _ in range(300)]
    passage = " ".join(rng.choice(["the", "quick", "fox", "jumps", "over"]) + str(rng.randint(0, 99)) for _ in range(3000))
    return [None, "", " ", passage, "new start " + passage, passage[500:] + "  end ", "x" * 5000, "é" * 3000, *odd, *odd[:20]]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "v", b"c") for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, version string, content binary").repartition(3)


def _file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_encoding_matches_the_library_and_decodes_exactly(docs):
    library, texts = Tokenizer.from_file(_file("byte_bpe_50k.json")), _texts()
    encoded = stored(bpe.encode(docs, _file("byte_bpe_50k.json")), "test")
    assert encoded.count() == len(texts)
    for row in encoded.collect():
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.token_ids == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False) == (texts[row.doc_id] or "")
    digest = {r.doc_id: r for r in bpe.encoding_digests(docs, _file("byte_bpe_50k.json")).collect()}
    for row in encoded.collect():
        assert digest[row.doc_id].n_tokens == len(row.token_ids)
        assert digest[row.doc_id].ids_sha256 == hashlib.sha256(",".join(map(str, row.token_ids)).encode()).hexdigest()


def test_chunks_depend_on_content_only():
    passage = _texts()[3]
    own = set(bpe.chunks_of(passage))
    assert "".join(bpe.chunks_of(passage)) == passage
    assert len(own) > 5
    assert len(own & set(bpe.chunks_of("something else first " + passage))) >= len(own) - 2


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_counts_match_the_library_and_are_stored_once(spark, docs, name):
    store, texts = run_folder(spark, "test_store"), _texts()
    if name.endswith(".model"):
        from sentencepiece import SentencePieceProcessor

        expected = [len(x) for x in SentencePieceProcessor(model_file=_file(name)).encode([t or "" for t in texts])]
    else:
        library = Tokenizer.from_file(_file(name))
        expected = [len(library.encode(t or "", add_special_tokens=False).ids) for t in texts]
    first = token_counts.token_counts(docs.where("doc_id < 200"), _file(name), store).collect()
    before = spark.read.parquet(store).count()
    rows = token_counts.token_counts(docs, _file(name), store).collect()
    after = spark.read.parquet(store)
    assert {(r.doc_id, r.n_tokens) for r in rows} == set(enumerate(expected))
    assert {(r.doc_id, r.n_bytes) for r in rows} == {(i, len((t or "").encode())) for i, t in enumerate(texts)}
    assert len(first) == 200 and before < after.count() == after.select("content").distinct().count()


def test_empty_table(spark, docs):
    none = docs.where("false")
    assert bpe.encode(none, _file("byte_bpe_50k.json")).count() == 0
    assert token_counts.token_counts(none, _file("byte_bpe_50k.json"), run_folder(spark, "test_store")).count() == 0


def test_a_second_run_encodes_nothing(spark, small_dir):
    first = {tuple(r) for r in queries.document_token_counts(spark, small_dir).collect()}
    store = shared_folder(spark, "token_count_store")
    stored_counts = spark.read.parquet(store).count()
    assert {tuple(r) for r in queries.document_token_counts(spark, small_dir).collect()} == first
    assert spark.read.parquet(store).count() == stored_counts  # every text encoded would have been added
