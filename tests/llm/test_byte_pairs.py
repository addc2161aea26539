import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ringwise.llm.byte_pairs import SHORT, decode_ids, document_tokens, encode_texts
from ringwise.llm.tokens import load_encoding

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def encoding():
    return load_encoding(RANKS)


def odd_texts():
    rng = random.Random(3)
    texts = ["", " ", "\n\n  x \t y  ", "it's we'll I'D 'quoted'", "café naïve ½ ² 12345", "你好，世界　สวัสดี",
             "\U0001f600\U0001f468‍\U0001f469", "a b c\u0085d\x1ce᠎f", "ࡰࡱ \U00031350 \U00010d40\U0001ccf0", "<|endoftext|>", "ĀāĂ~~~~~~",
             "a" * 3_000, "aB" * 150, "q" * SHORT, "q" * (SHORT + 1), "\x00\x01\x02"]
    texts += ["".join(rng.choice("etaoinshrdlu") for _ in range(rng.randint(1, 260))) for _ in range(60)]
    texts += ["".join(chr(rng.choice([rng.randint(0, 127), rng.randint(128, 0x2fff), rng.randint(0x10000, 0x1ffff)])) for _ in range(80)) for _ in range(60)]
    return texts


@pytest.mark.parametrize("most_sent", [0, 100])
def test_ids_equal_those_of_the_library_and_decode_to_the_text(spark, encoding, most_sent):
    texts = odd_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate([*texts, None])], "n int, text string, word string").repartition(4)
    rows = encode_texts(docs, RANKS, most_sent=most_sent).withColumn("back", decode_ids(F.col("ids"), RANKS)).collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        assert row.ids == encoding.encode_ordinary(row.text or ""), row.text
        assert bytes(row.back) == (row.text or "").encode()


def test_empty_table(spark):
    assert encode_texts(spark.createDataFrame([], "text string"), RANKS).collect() == []


def test_words_of_the_texts_are_not_part_of_the_plan(spark, capsys):
    encode_texts(spark.createDataFrame([("qzxqzx " * 5,)], "text string").repartition(2).selectExpr("lower(text) AS text"), RANKS).explain(True)
    parsed = capsys.readouterr().out.split("== Optimized Logical Plan ==")[0]
    assert "lower(text" in parsed and "Āqzxqzxā" not in parsed


def test_digests_of_a_table(spark, encoding, tmp_path):
    texts = {1: "Some text, some more text.", 2: None, 3: "Some text, some more text."}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    rows = document_tokens(spark, str(tmp_path)).collect()
    assert len(rows) == 3
    for row in rows:
        text = texts[row.doc_id] or ""
        ids = np.array(encoding.encode_ordinary(text), dtype="<u4")
        assert (row.n_tokens, row.ids_sha256) == (len(ids), hashlib.sha256(ids.tobytes()).hexdigest())
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
