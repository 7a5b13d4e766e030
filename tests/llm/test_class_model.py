"""Language-model scores: counts against plain ones, probabilities that add up, and texts held out."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from prepkit.llm import class_model
from prepkit.llm.class_model import fit_class_model, score_texts

SCHEMA = "doc_id long, text string, word string, n int, print string"


def sentences(n: int, seed: int) -> list[str]:
    """Invented sentences in which a subject is followed by a verb, and a verb by an object."""
    rng = random.Random(seed)
    kinds = [[f"{kind}{i}" for i in range(30)] for kind in ("sub", "verb", "obj")]
    return [" ".join(rng.choice(kinds[k % 3]) for k in range(3 * rng.randint(3, 12))) for _ in range(n)]


def words_of(text) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + ["\n"]


@pytest.fixture(scope="module")
def model(spark):
    texts = [*sentences(400, 1), None, "", "Only Once"]
    docs = spark.createDataFrame([(i, t, "w", 1, "p") for i, t in enumerate(texts)], SCHEMA)
    return texts, fit_class_model(docs.repartition(3))


def test_scores_of_all_kinds_of_texts(spark, model):
    texts, fitted = model
    counts = Counter(w for t in texts for w in words_of(t))
    total = sum(counts.values())
    long = " ".join(sentences(3000, 9))
    rows = [(1, "SUB1 verb2\tobj3"), (1, "SUB1 verb2\tobj3"), (1, "another text"), (None, "sub1"), (None, None), (5, ""), (6, "İstanbul élan\x0bobj1"), (7, long)]
    found = score_texts(spark.createDataFrame([(*r, "w", 1, "p") for r in rows], SCHEMA), fitted).collect()
    expected = []
    for i, text in rows:
        words = words_of(text)
        expected.append((i, len(words), sum(w in counts for w in words), sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)))
    key = lambda r: (r[0] or 0, r[1], r[2], round(r[3], 6))
    assert (fitted.n_tokens, fitted.n_words) == (total, len(counts))
    assert [key(r) for r in sorted(found, key=key)] == [key(r) for r in sorted(expected, key=key)]
    assert all(-1e7 < r.score < 0 for r in found)


def test_probabilities_after_each_class_add_up_to_one(model):
    _, fitted = model
    words = fitted.vocabulary.toPandas()
    for before in range(class_model.CLASSES + 1):
        each = fitted.score(words.n.to_numpy(), words.cls.to_numpy(), np.full(len(words), before))
        assert abs((10**each).sum() + 10 ** fitted.unseen[before] - 1) < 1e-6


def test_order_of_words_counts(spark, model):
    held_out = sentences(50, 2)
    mixed = [" ".join(sorted(t.split())) for t in held_out]
    docs = spark.createDataFrame([(i, t, "w", 1, "p") for i, t in enumerate(held_out + mixed)], SCHEMA)
    scores = {r.doc_id: r for r in score_texts(docs, model[1]).collect()}
    assert all(scores[i].score > scores[i].base_score and scores[i].score > scores[i + 50].score for i in range(50))


def test_words_outside_the_core_score_alike_wherever_their_counts_are_kept(spark, monkeypatch):
    monkeypatch.setattr(class_model, "CORE_SHARE", 0.012)
    texts = spark.createDataFrame([(i, t, "w", 1, "p") for i, t in enumerate(sentences(300, 3))], SCHEMA)
    held = fit_class_model(texts)
    monkeypatch.setattr(class_model, "HEAD_SHARE", 0.012)
    joined = fit_class_model(texts)
    assert len(joined.head) < len(held.head) == held.n_words
    a, b = ({r.doc_id: r for r in score_texts(texts, m).collect()} for m in (held, joined))
    assert all(abs(a[i].score - b[i].score) < 1e-6 and a[i].n_known == b[i].n_known == a[i].n_tokens for i in range(300))


def test_a_model_learned_from_nothing(spark):
    empty = spark.createDataFrame([], SCHEMA)
    fitted = fit_class_model(empty)
    assert score_texts(empty, fitted).collect() == []
    row = score_texts(spark.createDataFrame([(1, "some words", "w", 1, "p")], SCHEMA), fitted).head()
    assert (row.n_tokens, row.n_known) == (3, 0) and math.isfinite(row.score)
