import random
import re
from itertools import product

import numpy as np
import pytest

from ringwise.llm import personal_data
from ringwise.llm.personal_data import (KINDS, TRAITS, Mention, SkipChainField, find_personal_data, fit_field,
                                        mentions, passes_luhn, pattern_spans, skip_links)

# All addresses and numbers in this file are made up for the tests.
PATTERNS = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+",
            r"\+[0-9][\x20().0-9-]+[0-9]"]


def plain_spans(text):
    found = []
    for kind, pattern in enumerate(PATTERNS):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            good = (True, all(int(p) <= 255 for p in m[0].split(".")) if kind == 1 else False,
                    13 <= len(digits) <= 19 and passes_luhn(digits), 9 <= len(digits) <= 15)[kind]
            if good:
                found.append((kind, *m.span()))
    return found


def test_patterns_equal_plain_matching():
    rng = random.Random(2)
    parts = ["a", "b.c", "@", "@", ".", "-", " ", "+", "1", "255", "256", "4111111111111111", "(", ")", "é", "\U0001f600", "٣", "12", "00"]
    for _ in range(6_000):
        text = "".join(rng.choices(parts, k=rng.randrange(1, 22)))
        assert pattern_spans(text) == plain_spans(text), text


def test_message_passing_is_exact_without_loops_and_close_with_them():
    rng = np.random.default_rng(1)
    labels = len(KINDS) + 1
    for keys in (["a", "b", "c", "d"], ["a", "b", "a", "c"]):
        field = SkipChainField(rng.normal(size=(TRAITS, labels)), rng.normal(size=(labels, labels)) / 2, np.eye(labels) / 2)
        found = [Mention(i, i + 1, [int(rng.integers(TRAITS))], [k]) for i, k in enumerate(keys)]
        found[3].label = 2
        expected = np.zeros((4, labels))
        for y in product(range(labels), repeat=4):
            if y[3] == 2:
                score = sum(field.traits[m.traits[0], k] for m, k in zip(found[:3], y)) + sum(field.neighbours[a, b] for a, b in zip(y, y[1:]))
                score += sum(field.alike[y[a], y[b]] for a, b in skip_links(found))
                for i, k in enumerate(y):
                    expected[i, k] += np.exp(score)
        expected /= expected.sum(axis=1, keepdims=True)
        assert np.allclose(field.beliefs([found, []])[0], expected, atol=1e-4 if len(set(keys)) == 4 else 0.05)


@pytest.fixture(scope="module")
def field():
    rng = random.Random(3)
    texts = []
    for _ in range(400):
        phone = f"+{rng.randrange(1, 9)} ({rng.randrange(100, 999)}) 555-{rng.randrange(1000, 9999)}"
        texts.append(f"call {phone} or order {rng.randrange(10**7, 10**11)} write to user{rng.randrange(99)}@example.com today")
    return fit_field(texts)


def test_a_known_number_is_found_in_its_other_forms(spark, field):
    rows = [(1, "Call +1 (176) 555-0570 now. Later: 176 555 0570 again, invoice 90817263."), (2, None), (2, ""), (2, ""),
            (3, "9" * 200_000), (4, "a@" * 50_000), (5, "mail jo.doe@example.org, that is jo.doe [at] example [dot] org"), (None, "10.0.0.1")]
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' AS spans", "1 AS kind")
    found = {r.text: [(KINDS[s.kind], r.text[s.start:s.end], s.fixed) for s in r.spans] for r in find_personal_data(df, field).collect() if r.text}
    assert found[rows[0][1]] == [("phone", "+1 (176) 555-0570", True), ("phone", "176 555 0570", False)]
    assert found[rows[6][1]] == [("email", "jo.doe@example.org", True), ("email", "jo.doe [at] example [dot] org", False)]
    assert found["10.0.0.1"] == [("ip", "10.0.0.1", True)] and found[rows[4][1]] == found[rows[5][1]] == []


def test_a_known_number_is_found_however_often_it_is_repeated(field):
    # Traits of the loose form lean to no personal data.
    leaning = SkipChainField(np.zeros_like(field.traits), np.zeros_like(field.neighbours), field.alike)
    leaning.traits[0, 0] = 1.0
    for times in (1, 5, 10, 60):
        text = "Call +1 (176) 555-0570 now." + " Again: 176 555 0570, or so." * times
        belief = leaning.beliefs([mentions(text, pattern_spans(text))])[0]
        assert len(belief) == times + 1 and (belief[:, 1 + KINDS.index("phone")] > 0.8).all()


def test_copies_of_a_text_are_learned_once(spark, monkeypatch):
    monkeypatch.setattr(personal_data, "fit_field", list)
    df = spark.createDataFrame([(f"call 555 0100 {i % 40:03}",) for i in range(2_000)], "text string")
    learned = personal_data.learn_field(df, sample_docs=1_000)
    assert learned and len(learned) == len(set(learned))
    assert len(personal_data.learn_field(df.distinct(), sample_docs=40)) == 40


def test_untrained_field_and_empty_table(spark):
    df = spark.createDataFrame([(1, "5550123456 and x@example.com")], "doc_id long, text string")
    assert [s.fixed for s in find_personal_data(df, fit_field([])).first().spans] == [True]
    assert find_personal_data(df.limit(0), fit_field([])).collect() == []
