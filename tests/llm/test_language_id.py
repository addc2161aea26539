import math
import os

import numpy as np
import pytest

from ringwise.llm.language_id import (LONGEST_PIECE, WORD_START, PieceModel, fit_piece_model, identify_language,
                                      vocabulary_pieces, words_of)

# Short sentences written for this test.
SENTENCES = {
    "en": ["the weather is nice and we walk through the town", "she was reading the long letter with her brother",
           "there is nothing to eat in this house", "they have been working on that for three years"],
    "de": ["das wetter ist schön und wir gehen durch die stadt", "sie hat den langen brief mit ihrem bruder gelesen",
           "es gibt nichts zu essen in diesem haus", "sie haben drei jahre lang daran gearbeitet"],
    "es": ["el tiempo es bueno y caminamos por la ciudad", "ella leyó la larga carta con su hermano",
           "no hay nada para comer en esta casa", "han trabajado en eso durante tres años"],
}


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def brute_force(model, pieces, word, language):
    text = WORD_START + word
    index = {p: i for i, p in enumerate(sorted(pieces, key=lambda p: model._hash(p)))}

    def total(at):
        if at == len(text):
            return 1.0
        value = 0.0
        for end in range(at + 1, min(len(text), at + LONGEST_PIECE) + 1):
            part = text[at:end]
            if part in index:
                value += model.probabilities[index[part], language] * total(end)
            elif end == at + 1:
                value += model.probabilities[-1, language] * total(end)
        return value

    return math.log(total(0))


def test_word_scores_sum_over_all_segmentations():
    pieces = ["a", "b", "ab", "ba", "bab", WORD_START, WORD_START + "a", "c", "abc"]
    model = PieceModel(pieces, ["x", "y"])
    rng = np.random.default_rng(0)
    model.probabilities = rng.uniform(0.01, 0.2, model.probabilities.shape)
    words = ["a", "abab", "babc", "zab", "cabbab", "éa"]
    expected = [[brute_force(model, pieces, w, k) for k in range(2)] for w in words]
    assert np.allclose(model.word_scores(words), expected)


def test_long_pieces_of_the_vocabulary_are_used(vocabulary):
    pieces = vocabulary_pieces(vocabulary)
    long = max(pieces, key=len)
    assert len(long) > 9
    model = PieceModel(pieces, ["x"])
    before = model.word_scores([long.removeprefix(WORD_START)])
    model.probabilities[np.searchsorted(model.keys, np.uint64(model._hash(long)))] = 0.5
    assert model.word_scores([long.removeprefix(WORD_START)]) > before + 1


def test_learning_raises_the_likelihood_of_the_counts():
    model = PieceModel(["a", "b", "ab", WORD_START, WORD_START + "a"], ["x"])
    counts = {"x": {"ab": 5, "aab": 2, "b": 1}}
    likelihoods = []
    for _ in range(4):
        scores = model.word_scores(list(counts["x"]))[:, 0]
        likelihoods.append(float(np.dot(scores, list(counts["x"].values()))))
        model.learn(counts, rounds=1, smoothing=1e-9)
    assert likelihoods == sorted(likelihoods)


def test_languages_of_new_texts_and_odd_rows(spark, vocabulary):
    model = fit_piece_model([(t, k) for k, texts in SENTENCES.items() for t in texts[:3]], vocabulary)
    rows = [(i, texts[3], k) for i, (k, texts) in enumerate(SENTENCES.items())]
    rows += [(10, None, "und"), (11, "", "und"), (12, "123 ... 45", "und"), (14, "½ ² ①", "und"), (None, "there is the house", "en"),
             (13, "the " * 300_000, "en"), (13, "x" * 100_000 + " this is the town", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, expected string").selectExpr("*", "'old' AS score")
    found = identify_language(df, model).collect()
    assert len(found) == len(rows)
    for row in found:
        assert row.expected is None or row.lang_pred == row.expected
        assert 0 <= row.score <= 1


def test_without_labels_or_rows(spark, vocabulary):
    model = fit_piece_model([], vocabulary)
    df = spark.createDataFrame([(1, "text")], "doc_id long, text string")
    assert [r.lang_pred for r in identify_language(df, model).collect()] == ["und"]
    assert identify_language(df.limit(0), model).collect() == []


def test_long_runs_of_letters_are_cut():
    assert [len(w) for w in words_of("a" * 65)] == [30, 30, 5]
