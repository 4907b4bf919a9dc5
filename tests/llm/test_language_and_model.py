import itertools
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from loomwork.llm.backoff_automaton import score_texts
from loomwork.llm.language_spans import LanguageModel, label_languages, learn_languages, viterbi
from loomwork.llm.reports import document_languages, document_likelihoods
from loomwork.session import read_table


def test_viterbi_finds_the_best_labelling():
    rng = np.random.default_rng(1)
    lengths = np.array([4, 0, 6, 1])
    starts = np.cumsum(lengths) - lengths
    scores = rng.normal(size=(11, 3)).astype(np.float32)
    labels = viterbi(scores, starts, lengths, 0.7)
    for start, n in zip(starts, lengths):
        own = scores[start : start + n]

        def value(path):
            switches = sum(a != b for a, b in itertools.pairwise(path))
            return sum(own[i][k] for i, k in enumerate(path)) - 0.7 * switches

        best = max(map(value, itertools.product(range(3), repeat=int(n))))
        assert value(labels[start : start + n]) == pytest.approx(best, abs=1e-4)


def test_words_scored_together_equal_plain_sums():
    grams = [("en", " th", 3), ("en", "the", 3), ("en", "he ", 2), ("de", " de", 4), ("de", "der", 4), ("ru", " до", 5)]
    model = LanguageModel(grams)
    totals, distinct = {"de": 8, "en": 8, "ru": 5}, 6
    counts = {(lang, gram): n for lang, gram, n in grams}
    words = ["the", "x", "дом", "der", "家", "thethethe", "½", "the"]
    scores = model.word_scores(words)
    for word, row in zip(words, scores):
        scripts = {"д": ["ru"], "家": []}.get(word[0], ["de", "en"])
        edged = f" {word} "
        plain = {
            lang: sum(
                math.log((counts.get((lang, edged[i : i + 3]), 0) + 0.5) / (total + 0.5 * (distinct + 1)))
                for i in range(len(word))
            )
            for lang, total in totals.items()
        }
        best = max(plain.values())
        want = [(plain[k] - best if k in scripts else -1000) if scripts else 0 for k in model.languages]
        assert row.tolist() == pytest.approx(want, abs=1e-5)


def test_labels_do_not_depend_on_the_texts_before(spark):
    model = LanguageModel([("en", " th", 3), ("en", "the", 3), ("de", " de", 4), ("de", "der", 4)], 1)
    texts = ["the the ½ der der der", "½ 5 ²", None, "", "THE the", "der " * 50, "the"]
    rows = [(i, texts[i % 7] if i % 3 else f"the w{'abcdefgh'[i % 8] * (i % 40)} der der") for i in range(2500)]
    docs = spark.createDataFrame(rows, "doc_id int, text string").coalesce(1)
    found = {r.doc_id: tuple(r)[1:] for r in label_languages(docs, model).collect()}
    by_text = {}
    assert len(found) == len(rows)
    for text, *labels in found.values():
        assert by_text.setdefault(text, labels) == labels
    assert by_text["½ 5 ²"] == by_text[None] == by_text[""] == ["und", 0.0, []]
    assert [tuple(s) for s in by_text[texts[0]][2]] == [("en", 0, 2), ("de", 2, 3)]


def test_held_out_languages(spark, sf001):
    found = document_languages(spark, sf001).join(read_table(spark, sf001, "documents"), "doc_id")
    right = found.where("held_out and lang is not null").agg(
        F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))
    )
    assert right.first()[0] > 0.97


def test_spans_scripts_and_odd_texts(spark):
    learned = [("the house and the garden there", "en"), ("der garten und das haus dort", "de"), ("дом и сад там", "ru")]
    docs = spark.createDataFrame(
        [(i, t * 30, l) for i, (t, l) in enumerate(learned)], "doc_id long, text string, lang string"
    )
    model = learn_languages(docs, switch_penalty=4)
    rows = [
        (1, "the garden and the house there der garten und das haus dort", 5),
        (2, "сад", 5), (3, None, 5), (4, "", 5), (5, "12 %", 5), (6, "家", 5), (6, "家", 5),
    ]
    odd = spark.createDataFrame(rows, "doc_id long, text string, score int")
    found = sorted(label_languages(odd, model).collect(), key=lambda r: r.doc_id)
    assert [tuple(s) for s in found[0].spans] == [("en", 0, 6), ("de", 6, 6)]
    assert found[1].lang_pred == "ru"
    assert [(r.lang_pred, r.score) for r in found[2:5]] == [("und", 0.0)] * 3
    assert found[5].lang_pred in model.languages and found[5] == found[6]
    assert {r.lang_pred for r in label_languages(odd, LanguageModel([])).collect()} == {"und"}
    assert label_languages(odd.limit(0), model).count() == 0


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_match_plain_counting(docs, texts, order):
    def tokens(text):
        for c in "\t\n\x0b\x0c\r":
            text = (text or "").replace(c, " ")
        return [*(t for t in (text or "").lower().split(" ") if t), "\n"]

    grams = Counter()
    for i, text in texts.items():
        if i % 2:
            padded = ["\n", *tokens(text)]
            for n in range(1, order + 1):
                grams.update(tuple(padded[k - n + 1 : k + 1]) for k in range(max(n - 1, 1), len(padded)))
    single = {g: c for g, c in grams.items() if len(g) == 1}
    total, distinct = sum(single.values()), len(single)
    share = 0.3

    def probability(gram):
        if len(gram) == 1:
            return (single.get(gram, 0) + 0.5) / (total + 0.5 * (distinct + 1))
        lower = probability(gram[1:])
        history = grams[gram[:-1]]
        return share * grams[gram] / history + (1 - share) * lower if history else lower

    found = {r.doc_id: r for r in score_texts(docs, "doc_id % 2 = 1", order, share).collect()}
    assert found.keys() == texts.keys()
    for i, text in texts.items():
        own = tokens(text)
        padded = ["\n", *own]
        base = sum(math.log10(probability((t,))) for t in own)
        full = sum(
            math.log10(probability(tuple(padded[max(0, k - order + 1) : k + 1] if order > 1 else [padded[k]])))
            for k in range(1, len(padded))
        )
        r = found[i]
        assert (r.n_tokens, r.train_tokens) == (len(own), total)
        assert r.n_known == sum((t,) in single for t in own)
        assert r.base_score == pytest.approx(base) and r.score == pytest.approx(full)


def test_held_out_texts_are_more_likely_under_ngrams(spark, sf001, no_docs):
    mean = document_likelihoods(spark, sf001).where("held_out").agg(
        F.sum("score"), F.sum("base_score")
    )
    score, base = mean.first()
    assert base < score < 0
    assert score_texts(no_docs, "true").count() == 0


def test_a_model_without_training_texts(docs, texts):
    found = score_texts(docs, "false").collect()
    assert len(found) == len(texts)
    assert all(r.n_known == 0 and r.train_tokens == 0 and r.score == r.base_score for r in found)
