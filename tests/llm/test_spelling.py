import random
import re

from ringwise.llm.spelling import spelling_variants


def near(a, b):
    """One inserted, deleted or replaced letter."""
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[i + (len(a) >= len(b)):] == b[i + (len(b) >= len(a)):]


def brute_force(texts):
    counts = {}
    for text in texts:
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = "".join(c.lower() if c.isascii() else c for c in word)
            counts[word] = counts.get(word, 0) + 1
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    out = {}
    for word, n in counts.items():
        around = sorted((-counts[w], w) for w in counts if near(word, w))
        form = around[0][1] if around and -around[0][0] >= 5 * n else None
        out[word] = form, n, len(around), counts.get(form)
    roots = {}
    for word in out:
        root = word
        while out[root][0]:
            root = out[root][0]
        roots[word] = root
    return {(w, form, roots[w], n, k, m) for w, (form, n, k, m) in out.items()}


def test_variants_equal_all_pairs(spark):
    rng = random.Random(4)
    words = ["letter", "lettre", "lettér", "aaaaaa", "aaaaaaa", "aaaaaaaa", "ÉCOLES", "écoles"]
    for _ in range(150):
        word = "".join(rng.choice("abcdeé") for _ in range(rng.randint(6, 8)))
        words.append(word)
        for _ in range(rng.randint(0, 4)):  # a chain of slips, each rarer than the one before
            i = rng.randrange(len(word))
            word = rng.choice([word[:i] + word[i + 1:], word[:i] + "x" + word[i:], word[:i] + "y" + word[i + 1:]])
            words.append(word)
    texts = [None, "", "1 2 3", "short words only", "Letter-LETTER_letter"]
    texts += [" ".join([word] * rng.choice([4, 5, 25, 26, 130, 700])) for word in words]
    rng.shuffle(texts)
    found = spelling_variants(spark.createDataFrame([(t, "x") for t in texts], "text string, word string").repartition(4))
    expected = brute_force(texts)
    assert sum(row[1] is not None for row in expected) > 50 and any(row[1] != row[2] for row in expected if row[1])
    assert {tuple(r) for r in found.collect()} == expected


def test_empty_table(spark):
    assert spelling_variants(spark.createDataFrame([], "text string")).collect() == []
