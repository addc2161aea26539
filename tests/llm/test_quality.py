import random
import re
from itertools import product

import numpy as np
import pytest

from ringwise.llm.quality import FEATURES, LineField, fit_field, learn_line_field, measure, quality_rules


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    hit = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(hit))


def test_counts_equal_plain_ones():
    rng = random.Random(4)
    for _ in range(400):
        text = "".join(rng.choices(["a", "b", " ", " ", "\n", "\t", "\x0b", "\x1c", " ", "é|", "#", "\x85", "\U0001f600"],
                                   k=rng.randrange(80)))
        assert measure(text)[0] == plain_counts(text)


def test_decoding_finds_the_best_labels():
    rng = np.random.default_rng(1)
    for n in range(7):
        field = LineField(rng.normal(size=FEATURES), rng.normal(size=(2, 2)))
        features = rng.normal(size=(n, FEATURES))
        unary = features @ field.weights

        def value(labels):
            return sum(unary[i] for i, y in enumerate(labels) if y) + sum(field.changes[a, b] for a, b in zip(labels, labels[1:]))

        assert np.isclose(value(field.decode(features)), max(map(value, product((0, 1), repeat=n))))


def test_learned_weights_raise_the_likelihood():
    rng = np.random.default_rng(2)
    lines = [rng.normal(size=(rng.integers(1, 9), FEATURES)) for _ in range(200)]
    labels = [(f[:, 3] > 0).astype(int) for f in lines]
    field = fit_field(lines, labels)
    right = np.concatenate([field.decode(f) == y for f, y in zip(lines, labels)])
    assert right.mean() > 0.97


@pytest.fixture(scope="module")
def sample():
    rng = random.Random(3)

    def prose(n):
        return " ".join(rng.choices(["the", "river", "was", "calm", "and", "people", "walked", "home", "over", "hills"], k=n)) + f" {rng.random()}."

    def junk(n):
        return " | ".join(rng.choices(["Home", "Login", "Cart", "FAQ", "$$$"], k=n))

    out = []
    for i in range(300):
        good = i % 2
        kinds = [prose, prose, prose, junk] if good else [junk, junk, junk, prose]
        out.append(("\n".join(rng.choice(kinds)(rng.randrange(12, 40)) for _ in range(8)), good))
    return out


def test_verdicts_and_odd_rows(spark, sample):
    field = learn_line_field(sample[:200])
    rows = [(i, text, good) for i, (text, good) in enumerate(sample[200:])]
    odd = [(None, None, 0), (1, "", 0), (1, "", 0), (2, "\n" * 1000, 0), (3, "x" * 1_000_000, 0), (4, "a b c " * 100_000, 0)]
    df = spark.createDataFrame(rows + odd, "doc_id long, text string, good int").selectExpr("*", "'x' AS kept", "1 AS n_words")
    found = quality_rules(df, field).collect()
    assert len(found) == len(rows + odd)
    texts = found[:len(rows)]
    assert np.mean([(r.content_share >= 0.5) == bool(r.good) for r in texts]) > 0.85
    assert all(r.kept == (not r.base_failed and r.content_share >= 0.5) for r in found)
    assert all(r.base_failed and not r.kept for r in found[len(rows):])


def test_without_labels_only_the_basic_rules_hold(spark):
    df = spark.createDataFrame([(" ".join(map(str, range(60))),), ("short",)], "text string")
    assert [r.kept for r in quality_rules(df, learn_line_field([])).collect()] == [True, False]
    assert quality_rules(df.limit(0), learn_line_field([])).collect() == []
