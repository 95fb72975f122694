"""Learned operators: held-out accuracy on stored tables, exact parts by brute force, odd rows."""

from __future__ import annotations

import math
import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from basketry.llm import class_model, language, quality, queries, toxicity
from basketry.llm.texts import read_table
from tests.compare import data_root


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.1")


def _held_out_accuracy(scored, labels, label: str) -> float:
    both = scored.where("held_out").join(labels.where(F.col(label).isNotNull()), "doc_id")
    return both.agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0]


def test_quality_on_held_out_documents(spark, folder):
    scored = queries.document_quality(spark, folder)
    assert _held_out_accuracy(scored, read_table(spark, folder, "labels"), "quality") > 0.97


def test_toxicity_on_held_out_documents(spark, folder):
    scored = queries.document_toxicity(spark, folder)
    assert _held_out_accuracy(scored, read_table(spark, folder, "labels"), "toxic") > 0.95


def test_language_on_held_out_documents(spark, folder):
    found = queries.document_languages(spark, folder).where("held_out")
    both = found.join(read_table(spark, folder, "documents").select("doc_id", "lang"), "doc_id").where("lang_pred != 'und'")
    assert both.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_disguised_words_match_and_exceptions_do_not():
    # "blorp" is a made-up insult.
    lexicon = toxicity.Lexicon({"blorp": 5.0}, ["blorp fish"])
    for text in ("you blorp", "Bl0rp!", "BLОRP", "blörps", "(blorp)"):
        assert [e for _, e, _ in lexicon.found(toxicity.fold(text))] == ["blorp"], text
    for text in ("a blorp fish", "ablorp", "", "bl orp"):
        assert not list(lexicon.found(toxicity.fold(text))), text


def test_runs_of_substitutes_and_odd_capitals_fold_to_letters():
    for text, plain in {
        "p155": "piss", "a$$hole": "asshole", "\U0001d401LORP": "blorp", "bl00d!": "blood!", "a55!": "ass!",
        "in 2024": "in 2024", "x\n\ty\u00a0z": "x y z", "100 $": "100 $",
    }.items():
        assert toxicity.fold(text) == plain
    assert toxicity.fold("0" * 300_000 + " !" * 300_000)  # in time proportional to the length


def test_white_space_does_not_change_toxicity():
    # "blorp" is a made-up insult.
    lexicon = toxicity.Lexicon({"blorp": 5.0}, ["blorp fish"])
    words = ["you", "blorp", "and", "blorp", "fish"] * 20
    assert len({lexicon.score(gap.join(words)) for gap in (" ", "\n", "  \t", "\r\n")}) == 1


def test_lexicon_matches_equal_a_plain_search():
    rng = np.random.default_rng(3)

    def made(letters: str, longest: int) -> str:
        return "".join(rng.choice(list(letters), rng.integers(1, longest)))

    for _ in range(300):
        weights = {made("ab", 5): float(n) for n in range(6)}
        phrases = [f"{made('ab', 4)} {made('ab', 4)}" for _ in range(3)]
        text = toxicity.fold(made("aabb  ", 60))
        expected = {}
        for start in range(len(text)):
            if text[start] == " " or (start and text[start - 1] != " "):
                continue
            entries = [e for e in weights if text.startswith(e, start)]
            under = any(
                (not at or text[at - 1] == " ") and text.startswith(p, at) and text[at + len(p) : at + len(p) + 1] in ("", " ")
                for p in phrases
                for at in range(max(0, start + 1 - len(p)), start + 1)
            )
            if entries and not under:
                expected[start] = max(entries, key=len)
        assert {start: entry for start, entry, _ in toxicity.Lexicon(weights, phrases).found(text)} == expected


def test_pair_sum_identity():
    rng = np.random.default_rng(1)
    machine = quality.FactorisationMachine(0.5, rng.normal(size=9), rng.normal(size=(9, 3)))
    x = quality.Rows(np.array([1, 4, 7, 2, 3]), np.array([0.5, 1.0, 2.0, 1.0, 3.0]), np.array([0, 3]))
    for row, part in enumerate((slice(0, 3), slice(3, 5))):
        f, v = x.features[part], x.values[part]
        pairs = sum(machine.vectors[f[i]] @ machine.vectors[f[j]] * v[i] * v[j] for i in range(len(f)) for j in range(i))
        assert math.isclose(machine.margin(x)[0][row], 0.5 + machine.weights[f] @ v + pairs, rel_tol=1e-9)


def test_forward_backward_equals_summing_over_all_labellings():
    from itertools import product

    rng = np.random.default_rng(2)
    field = language.LanguageField(["a", "b"], np.zeros((1, 2)), rng.normal(size=(2, 2)))
    words = language.words_of(pa.array(["p q r p", "", "q"]))
    scores = rng.normal(size=(3, 2))
    found = field.posteriors(scores, words)
    expected, moves = np.zeros((4, 2)), np.zeros((2, 2))
    for path in product(range(2), repeat=4):
        total = sum(scores[words.codes[i], k] for i, k in enumerate(path))
        total += sum(field.transitions[a, b] for a, b in zip(path, path[1:], strict=False))
        expected[np.arange(4), path] += math.exp(total)
        moves = moves + math.exp(total) * np.array([[sum(m == (a, b) for m in zip(path, path[1:], strict=False)) for b in (0, 1)] for a in (0, 1)])
    assert np.allclose(found[:4], expected / expected.sum(axis=1, keepdims=True), atol=1e-6)
    assert np.allclose(field.expected_moves(scores, words), moves / expected[0].sum(), atol=1e-6)


def test_a_text_has_one_language_score_in_any_company():
    field = language.fit([("the cat and the dog sat", "en"), ("le chat et le chien sont la", "fr")] * 5)
    texts = ["le dog", "the chat et", "x", "", "½ ²", "dog " * 40_000]
    together = field.classify(pa.array(texts))
    alone = [field.classify(pa.array([t])) for t in texts]
    assert together[0] == [names[0] for names, _ in alone]
    assert np.allclose(together[1], [share[0] for _, share in alone], rtol=1e-12)
    assert together[0][3:5] == ["und", "und"]


def test_quality_of_every_document_without_labels(spark, small_dir, tmp_path):
    for table in ("documents", "labels"):
        rows = read_table(spark, small_dir, table)
        (rows.where("false") if table == "labels" else rows).write.parquet(f"{tmp_path}/{table}.parquet")
    scored = queries.document_quality(spark, str(tmp_path)).collect()
    assert len(scored) == read_table(spark, small_dir, "documents").count()
    assert all(0 <= r.score <= 1 for r in scored)


def test_scores_of_empty_tables_and_long_texts(spark):
    docs = spark.createDataFrame([(1, "word " * 200_000, 5), (2, "", None)], "doc_id long, text string, n_chars long")
    machine = quality.fit([("good text here", 1, (5,)), ("BAD!!!", 0, (None,))], metadata=1)
    for scored in (
        quality.quality(docs, machine, ["n_chars"]),
        toxicity.toxicity(docs, toxicity.fit_lexicon([("bad", 1), ("good", 0)])),
        language.languages(docs, language.fit([("a b", "en")])),
    ):
        assert scored.count() == 2
    assert quality.quality(docs.where("false"), machine, ["n_chars"]).count() == 0
    assert toxicity.toxicity(docs.where("false"), toxicity.fit_lexicon([])).count() == 0


def test_class_model_counts_and_gain(spark, folder):
    docs = read_table(spark, folder, "documents").where("doc_id < 600").select("doc_id", "text", (F.col("doc_id") % 5 == 1).alias("held_out"))
    docs = docs.unionByName(spark.createDataFrame([(-1, None, False), (-2, "zzz zzz", True)], docs.schema))
    word = re.compile(r"[^\x20\x09-\x0D]+")
    tokens = {r.doc_id: [*word.findall(re.sub("[A-Z]", lambda m: m[0].lower(), r.text or "")), ""] for r in docs.collect()}
    held = {r.doc_id for r in docs.where("held_out").collect()}
    counts = Counter(w for i, t in tokens.items() if i not in held for w in t)
    total, distinct = sum(counts.values()), len(counts)
    rows = class_model.class_model_scores(docs).collect()
    assert len(rows) == len(tokens)
    for r in rows:
        own = tokens[r.doc_id]
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in counts for w in own), total)
        assert math.isclose(r.base_score, base, rel_tol=1e-9)
        assert r.score < 0
    unseen = [r for r in rows if r.held_out and r.doc_id >= 0]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)


def test_exchange_separates_words_that_never_meet():
    pairs = np.zeros((8, 8), int)
    pairs[:4, :4], pairs[4:, 4:] = 50, 50
    of = class_model.exchange_classes(pairs, classes=2)
    assert len(set(of)) == 2 and len(set(of[:4])) == len(set(of[4:])) == 1
    of = class_model.exchange_classes(pairs, classes=4)
    assert not set(of[:4]) & set(of[4:])


def _two_topics(rng, count: int) -> list[str]:
    """Made-up texts in which words of one kind follow those of the other, most of them rare."""
    kinds = [[f"{letter}{i}" for i in range(400)] for letter in "xy"]
    return [" ".join(rng.choice(kinds[(i + start) % 2]) for i in range(40)) for start in rng.integers(0, 2, count)]


def test_all_words_are_placed_and_scores_follow_from_classes_and_counts(spark, monkeypatch):
    monkeypatch.setattr(class_model, "FREQUENT_WORDS", 20)
    texts = [None, "", "never x1 seen", *_two_topics(np.random.default_rng(5), 400), "x1 " * 3000]
    rows = [(i, t, i % 5 == 2) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean").repartition(3)
    training = docs.where("NOT held_out").select(F.coalesce("text", F.lit("")).alias("text"))
    model = class_model.fit(training)
    tokens = {i: [*(t or "").split(), ""] for i, t, _ in rows}
    counts = Counter(w for i, _, out in rows if not out for w in tokens[i])
    words = sorted(counts.keys() - {""})
    kind = dict(zip([*words, "never", "seen", ""], model.table.classes_of(pa.array([*words, "never", "seen", ""])).tolist(), strict=True))
    # Words that alternate are told apart, also those outside the 20 frequent ones.
    main = [Counter(kind[w] for w in words if w[0] == letter) for letter in "xy"]
    assert sum((main[0] & main[1]).values()) < 0.1 * len(words)

    pairs = Counter((kind[a], kind[b]) for i, _, out in rows if not out for a, b in zip(["", *tokens[i]], tokens[i], strict=False))
    assert all(model.table.pairs[a, b] == n for (a, b), n in pairs.items()) and model.table.pairs.sum() == sum(pairs.values())
    members, sizes = Counter(), Counter(kind[w] for w in counts)
    for w, n in counts.items():
        members[kind[w]] += n
    width = [members[k] + 0.5 * (sizes[k] + 1) for k in range(model.table.classes)]
    chance = model.transitions()
    assert np.allclose(chance.sum(axis=1), 1)
    found = {r.doc_id: r.score for r in class_model.class_model_scores(docs).collect()}
    for i, own in tokens.items():
        expected = 0.0
        for a, b in zip(["", *own], own, strict=False):
            after = chance[kind[a]]
            p = after[kind[b]] * (counts[b] + 0.5) / width[kind[b]] if b in counts else sum(c * 0.5 / w for c, w in zip(after, width, strict=True))
            expected += math.log10(p)
        assert math.isclose(found[i], expected, rel_tol=1e-9), i


def test_models_without_anything_to_learn_from(spark):
    docs = spark.createDataFrame([(1, None, None), (2, "", None), (3, "a b", None)], "doc_id long, text string, n_chars long")
    assert toxicity.toxicity(docs, toxicity.fit_lexicon([])).count() == 3
    assert quality.quality(docs, quality.fit([]), []).count() == 3
    found = {r.doc_id: r.lang_pred for r in language.languages(docs, language.fit([("a b", "en")])).collect()}
    assert found == {1: "und", 2: "und", 3: "en"}
    unlearned = class_model.class_model_scores(docs.select("doc_id", "text", F.lit(True).alias("held_out"))).collect()
    assert {r.n_known for r in unlearned} == {0}


def test_pipeline_keeps_whole_rows_through_every_stage(spark, odd_dir):
    docs = read_table(spark, odd_dir, "documents")
    assert [name for name, _ in corpus_pipeline.STAGES] == ["toxicity", "exact_dedup", "near_dedup", "decontamination", "bpe"]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, odd_dir)
        assert kept.columns == docs.columns, name
        assert 0 < kept.count() < docs.count(), name
    assert corpus_pipeline.run(spark, odd_dir).count() > 0
