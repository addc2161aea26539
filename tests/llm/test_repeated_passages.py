import random
from collections import Counter

from ringwise.llm.repeated_passages import remove_repeats


def plain(texts, length):
    """Removed bytes of each text by counting every string."""
    data = [(t or "").encode() for t in texts]
    counts = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        hit = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if counts[d[i:i + length]] > 1:
                hit[i:i + length] = b"\x01" * length
        spans = [i for i in range(len(d) + 1) if (i < len(d) and hit[i]) != (i > 0 and hit[i - 1])]
        out.append((bytes(b for b, h in zip(d, hit) if not h), list(zip(spans[::2], spans[1::2]))))
    return out


def test_removed_bytes_equal_those_of_a_full_count(spark):
    rng = random.Random(5)

    def words(n):
        return " ".join("".join(rng.choices("abcdeé", k=rng.randrange(1, 7))) for _ in range(n))

    passages = [words(n) for n in (15, 20, 40, 90, 200)]
    texts = [None, "", "", "short", "a" * 500, "ab" * 300, passages[3], passages[3], passages[4] + passages[4]]
    for _ in range(150):
        parts = [words(rng.randrange(30))]
        for _ in range(rng.randrange(3)):
            passage = rng.choice(passages)
            start = rng.randrange(len(passage) // 2)
            parts += [passage[start:start + rng.randrange(40, len(passage))], words(rng.randrange(20))]
        texts.append("".join(parts))
    base = words(150)
    for _ in range(60):  # edited copies
        copy = list(base)
        for _ in range(rng.randrange(4)):
            copy[rng.randrange(len(copy))] = "X"
        texts.append("".join(copy))
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'x' AS key", "1 AS row", "2 AS runs")
    for length in (60, 133):
        found = {r.doc_id: r for r in remove_repeats(df, length).collect()}
        assert len(found) == len(texts)
        for i, (kept, spans) in enumerate(plain(texts, length)):
            assert [(s.start, s.end) for s in found[i].spans] == spans
            assert bytes(found[i].kept) == kept and found[i].n_bytes == len((texts[i] or "").encode())


def test_repeated_rows_and_empty_table(spark):
    df = spark.createDataFrame([(None, "y" * 10 + str(i // 2) * 90) for i in range(4)], "doc_id long, text string")
    assert [bytes(r.kept) for r in remove_repeats(df, 100).collect()] == [b""] * 4
    assert remove_repeats(df.limit(0), 100).collect() == []
