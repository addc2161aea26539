import os
import random

import numpy as np
import pytest

from ringwise.llm import toxicity
from ringwise.llm.toxicity import (DECAY, fit_toxicity, kernel_against, letters, score_toxicity, squared_hinge,
                                   words_of)

# Made up for this test: harmless words that play the part of insults.
INSULTS = ["grumblefink", "snorkwit", "blatherpot"]


def sentences(seed, n):
    rng = random.Random(seed)
    syllables = ["ta", "ri", "mo", "len", "sor", "ki", "pan", "du", "fe", "wick"]
    for i in range(n):
        words = ["".join(rng.choices(syllables, k=rng.choice([1, 2, 2, 3, 4]))) for _ in range(rng.randrange(5, 60))]
        toxic = i % 3 == 0
        if toxic:
            for _ in range(2):
                words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
        yield " ".join(words), int(toxic)


@pytest.fixture(scope="module")
def machine():
    return fit_toxicity(list(sentences(1, 600)))


def brute_force(a, b):
    def features(word):
        word = f"`{word}{{"
        found = {}
        n = len(word)
        for i in range(n):
            for j in range(i + 1, n):
                for k in range(j + 1, n):
                    for m in range(k + 1, min(n, i + 6)):
                        key = word[i] + word[j] + word[k] + word[m]
                        found.setdefault(key, []).append(DECAY ** (m - i - 3))
        return found

    x, y = features(a), features(b)
    size = [sum(v * v for vs in f.values() for v in vs) ** 0.5 for f in (x, y)]
    return sum(sum(x[k]) * sum(y[k]) for k in x if k in y) / size[0] / size[1]


def test_kernel_equals_the_sum_over_common_subsequences():
    words, marks = ["snork", "snoork", "banana", "ab"], ["snork", "nana", "abba"]
    expected = [[brute_force(a, b) for b in marks] for a in words]
    assert np.allclose(kernel_against(words, marks), expected, atol=1e-5)


def test_squared_hinge_separates_separable_points():
    rng = np.random.default_rng(0)
    x = np.column_stack([rng.normal(size=(200, 2)), np.ones(200)])
    y = np.where(x[:, 0] + 0.5 * x[:, 1] > 0.2, 1.0, -1.0)
    assert (np.sign(x @ squared_hinge(x, y, np.ones(200))) == y).mean() > 0.98


def test_held_out_sentences_and_spoiled_insults(spark, machine):
    rows = [(i, text, toxic) for i, (text, toxic) in enumerate(sentences(2, 300))]
    clean = next(text for text, toxic in sentences(3, 3) if not toxic)
    odd = [None, "", " \n ", "0" * 10_000, "ta ri " * 100_000]
    spoiled = [f"{clean} {a} and {b}" for a, b in [("snorxkwit", "grumblefiink"), ("s n o r k w i t", "g.r.u.m.b.l.e.f.i.n.k"),
                                                   ("SNORKW1T", "blather-pot")]]
    rows += [(None, text, 0) for text in odd] + [(1, text, 1) for text in spoiled]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int").selectExpr("*", "'x' AS score")
    found = score_toxicity(df, machine).collect()
    assert len(found) == len(rows)
    assert all(0 <= r.score <= 1 for r in found)
    assert np.mean([(r.score >= 0.3) == bool(r.toxic) for r in found]) > 0.98
    assert all((r.score >= 0.3) == bool(r.toxic) for r in found[300:])


def test_insults_in_long_runs_and_between_marks(spark, machine):
    clean = "tarimolensorkipandufewick" * 3
    texts = [f"{clean}snorkwit{clean}grumblefink{clean}", f"{clean}/snorkwit,grumblefink_{clean}", "tari,molen/sorki.pandu_fewick,tari,snorkwit,blatherpot"]
    found = score_toxicity(spark.createDataFrame([(t, i) for i, t in enumerate([*texts, clean * 2])], "text string, i int"), machine)
    assert [r.score >= 0.3 for r in found.orderBy("i").collect()] == [True, True, True, False]


def test_without_both_labels_nothing_is_toxic(spark):
    machine = fit_toxicity([("some text", 0)])
    assert score_toxicity(spark.createDataFrame([("snorkwit",)], "text string"), machine).first().score < 0.01
    assert score_toxicity(spark.createDataFrame([], "text string"), machine).collect() == []


def test_words():
    assert letters("i.d-0.t9!") == "idot" and letters("12345a") == ""
    assert "abc" in words_of("x, a b c yy")


def test_the_machine_is_fitted_outside_the_driver(spark, tmp_path, monkeypatch):
    """The driver would otherwise keep the memory that fitting takes through all later steps."""
    driver, fit = os.getpid(), toxicity.fit_toxicity

    def elsewhere(sample):
        assert os.getpid() != driver
        return fit(sample)

    monkeypatch.setattr(toxicity, "fit_toxicity", elsewhere)
    pairs = [(i, text, label) for i, (text, label) in enumerate(sentences(1, 600))]
    spark.createDataFrame([p[:2] for p in pairs], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([p[::2] for p in pairs], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    found = {r.doc_id: r.predicted for r in toxicity.document_toxicity(spark, str(tmp_path)).collect()}
    assert sum(found[i] == label for i, _, label in pairs) > 0.95 * len(pairs)
