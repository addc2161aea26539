import random
import re

import pytest

from ringwise.llm.decontamination import drop_contaminated, mark_contaminated

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def plain(text, items):
    """n_words, n_hit and items by looking for every window at every place."""
    own, hit, found = words(text), set(), set()
    for item_id, item in items:
        w = words(item)
        n = min(13, len(w))
        for i in range(len(w) - n + 1 if n else 0):
            for at in range(len(own) - n + 1):
                if own[at:at + n] == w[i:i + n]:
                    hit.update(range(at, at + n))
                    found.add(str(item_id))
    return len(own), len(hit), sorted(found)


@pytest.fixture(scope="module")
def tables():
    rng = random.Random(6)
    vocabulary = ["a", "b", "C", "dé", "7", "x_y", "Ünder", "the"]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([13, 14, 20, 30])))) for i in range(12)]
    items += [(20, "b C dé 7"), (21, "only six words are in here"), (22, ""), (23, None), (3, items[3][1]), (24, "the the the the the the the")]
    docs = []
    for i in range(160):
        text = rng.choices(vocabulary, k=rng.randrange(0, 60))
        for _ in range(rng.randrange(3)):
            source = (rng.choice(items)[1] or "").split(" ")
            start = rng.randrange(len(source))
            text[len(text) // 2:len(text) // 2] = source[start:start + rng.randrange(8, 25)]
        docs.append((i, rng.choice([" ", ", ", "\n"]).join(text)))
    docs += [(None, None), (5, ""), (5, ""), (5, items[0][1]), (6, items[0][1]), (7, "the " * 3_000)]
    return docs, items


def test_results_equal_a_full_search(spark, tables):
    docs, items = tables
    df = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS n_hit", "text AS original", "'k' AS key2")
    bench = spark.createDataFrame(items, "item_id long, text string").selectExpr("*", "'x' AS window")
    rows = mark_contaminated(df, bench).collect()
    assert len(rows) == len(docs)
    for r in rows:
        n_words, n_hit, found = plain(r.original, items)
        assert (r.n_words, r.n_hit, r["items"]) == (n_words, n_hit, found)
        assert r.contaminated == (n_hit > 0 and 20 * n_hit >= n_words)
    kept = drop_contaminated(df, bench)
    assert kept.columns == df.columns
    assert sorted(str(r.original) for r in kept.collect()) == sorted(str(r.original) for r in rows if not r.contaminated)


def test_windows_with_runs_of_one_word(spark):
    items = [(1, "0 " * 13 + "7"), (2, "5 " + "0 " * 20 + "5 5 0 0")]
    texts = ["0 " * 12 + "7", "0 " * 13, "1 " + "0 " * 30 + "7 7", "0 " * 11 + "7", "5 " + "0 " * 12, "0 " * 11 + "5 5 0 0"]
    rows = mark_contaminated(spark.createDataFrame([(t, t) for t in texts], "text string, original string"),
                             spark.createDataFrame(items, "item_id long, text string")).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert (r.n_words, r.n_hit, r["items"]) == plain(r.original, items)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert mark_contaminated(docs, none).first().n_hit == 0
    assert mark_contaminated(docs.limit(0), none).collect() == []
    assert drop_contaminated(docs, none).count() == 1
