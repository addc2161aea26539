"""Groups rare spellings with the common form that they are one letter away from.

A word is the set of its letters, numbered where they repeat (``letter`` is l1 e1 t1 t2 e2 r1).  One inserted, deleted or
replaced letter changes at most two elements.  With the elements dealt into ``PARTS`` parts, the sets of two near words agree
in all parts but two; so each word is written under one signature for every two parts that are left out, words with a
common signature are joined, and their distance is checked.
"""

from __future__ import annotations

from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringwise.llm.bindings import let
from ringwise.session import materialize

#: More parts mean more signatures for each word, and fewer words that share one by chance.
PARTS = 8
LETTERS = r"[A-Za-zÀ-ÿ]+"


def words_of(text: Column) -> Column:
    """The runs of Latin letters of a text, with A to Z in lower case."""
    return F.regexp_extract_all(F.translate(text, ascii_uppercase, ascii_lowercase), F.lit(LETTERS), F.lit(0))


def word_counts(docs: DataFrame, least_length: int, least_count: int, text_col: str = "text") -> DataFrame:
    """(word, n) for words of so many letters and occurrences in all texts."""
    words = docs.select(F.explode(words_of(F.col(text_col))).alias("word")).where(F.length("word") >= least_length)
    return words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)


def signatures(word: Column) -> Column:
    """One number for every two parts left out; near words share one of them."""
    pairs = F.array(*[F.array(F.lit(a), F.lit(b)) for a, b in combinations(range(PARTS), 2)])
    elements = let(F.array_sort(F.split(word, "")), lambda letters: F.transform(letters, lambda letter, i: F.concat(
        letter, (i + 1 - F.array_position(letters, letter)).cast("string"))))
    parts = let(elements, lambda elements: let(
        F.transform(elements, lambda e: F.pmod(F.xxhash64(e), F.lit(PARTS))),
        lambda places: F.transform(F.sequence(F.lit(0), F.lit(PARTS - 1)), lambda part: F.xxhash64(
            F.filter(elements, lambda _, i: F.get(places, i) == part)))))
    return let(parts, lambda parts: F.transform(pairs, lambda left_out: F.xxhash64(left_out, F.transform(
        parts, lambda part, i: F.when(~F.array_contains(left_out, i), part)))))


def near_words(words: DataFrame) -> DataFrame:
    """(word, near) for words that differ by one inserted, deleted or replaced letter, in both directions."""
    signed = materialize(words.select("word", F.explode(signatures(F.col("word"))).alias("signature")), "word-signatures")
    other = signed.withColumnRenamed("word", "near")
    pairs = signed.join(other, "signature").where((F.col("word") < F.col("near")) & (F.levenshtein("word", "near", 1) == 1))
    pairs = materialize(pairs.select("word", "near").distinct(), "near-words")
    return pairs.unionByName(pairs.select(F.col("near").alias("word"), F.col("word").alias("near")))


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root) from (word, form) by following forms to the last one, twice as far in each round."""
    roots = materialize(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if not roots.join(further, "root", "left_semi").limit(1).count():
            return roots
        roots = materialize(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")


def spelling_variants(docs: DataFrame, least_length: int = 6, least_count: int = 5, times: int = 5, text_col: str = "text") -> DataFrame:
    """(word, form, root, n, n_near, form_n) for the words of all texts.

    A word's ``form`` is the most frequent of its ``n_near`` near words (ties: the first in code-point order), if it is at least
    ``times`` as frequent as the word.  ``root`` is the last of a chain of forms, or the word itself.  Null and empty texts
    have no words.
    """
    words = materialize(word_counts(docs, least_length, least_count, text_col), "words")
    near = near_words(words).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    forms = words.join(best, "word", "left").withColumn("is_form", -F.col("best.less") >= times * F.col("n")).select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(F.col("is_form"), F.col("best.near")).alias("form"),
        F.when(F.col("is_form"), -F.col("best.less")).alias("form_n"))
    forms = materialize(forms, "spelling-forms")
    roots = last_forms(forms.where("form IS NOT NULL"))
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
