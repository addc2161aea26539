import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from ringwise.llm.packing import best_two_fit, pack_documents
from ringwise.llm.tokens import blocks, load_encoding, token_ids


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


def test_ids_equal_those_of_the_json_vocabulary(folder):
    rng = random.Random(5)
    marks = [" ", " ", "\n", "a", "b2", "'s", "\t", "é", " ", "!", "　", "\x1c", "\U0001f600", "²", "́", "the"]
    texts = ["".join(rng.choices(marks, k=rng.randrange(60))) for _ in range(2000)] + ["<|endoftext|> x"]
    tokenizer = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    tokenizer.encode_special_tokens = True
    encoding = load_encoding(f"{folder}/byte_bpe_50k.tiktoken")
    for text, expected in zip(texts, tokenizer.encode_batch(texts, add_special_tokens=False)):
        assert token_ids(encoding, text, block=7).tolist() == expected.ids
        assert "".join(blocks(text, 7)) == text


def first_fit_decreasing(lengths, capacity):
    gaps = []
    for length in sorted(lengths, reverse=True):
        for i, gap in enumerate(gaps):
            if gap >= length:
                gaps[i] -= length
                break
        else:
            gaps.append(capacity - length)
    return len(gaps)


def test_packing_places_every_piece_once(spark, folder):
    rng = random.Random(1)
    docs = [(i, " ".join(rng.choices(["alpha", "beta", "1234", "é"], k=rng.choice([0, 3, 40, 300])))) for i in range(120)]
    docs += [(500, None), (501, ""), (7, "twice"), (7, "twice"), (None, "no id")]
    df = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "'x' as length", "1 as part")
    rows = pack_documents(df, sequence_length=64).collect()
    tokenizer = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    expected = []
    for doc_id, text in docs:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        first = len(ids) % 64 or 64
        cuts = [0, *range(first, len(ids) + 1, 64)]
        expected += [(doc_id, k, a, b - a, zlib.crc32(np.array(ids[a:b], "<u4").tobytes()))
                     for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    assert sorted((tuple(r[:5]) for r in rows), key=str) == sorted(expected, key=str)
    places = defaultdict(list)
    for r in rows:
        places[r.sequence_id].append((r.offset, r.length))
    for spans in places.values():
        end = 0
        for offset, length in sorted(spans):
            assert offset == end
            end += length
        assert end <= 64
    assert len(places) <= first_fit_decreasing([r.length for r in rows], 64)


def test_smallest_piece_gives_way_to_two_that_fit_better():
    # Greedy filling takes 6 + 3; replacing 3 by 2 + 2 fills all ten places.
    plan = best_two_fit({6: 1, 3: 1, 2: 2}, 10)
    first = sorted((int(r[0]), int(r[3])) for r in plan if r[4] == 0)
    assert first == [(2, 2), (6, 1)]


def test_plan_size_does_not_follow_the_number_of_pieces():
    rng = random.Random(2)
    counts = {length: rng.randrange(1, 50) for length in range(1, 300)}
    small, large = best_two_fit(counts, 300), best_two_fit({k: v * 10_000 for k, v in counts.items()}, 300)
    assert len(large) < 10 * len(small)
    for plan in (small, large):
        assert plan[:, 2].max() > 0


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []
