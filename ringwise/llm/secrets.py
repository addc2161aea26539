"""Secrets in texts, found with SQL functions only.

Three shapes are always secrets: values assigned to a name such as password or token, access key ids and long
hexadecimal strings.  Other random strings are found by their letters: two Markov chains of characters, one of random
strings and one of ordinary words and identifiers, are compared by the logarithm of their likelihood ratio.

Both chains are learned from tokens of a sample of the texts, labelled by the three shapes.  The chain of random
strings is mixed with even chances for all token characters, since secrets of unknown alphabets must be found as well.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ringwise.llm.samples import in_share

#: Regular expression of each basic kind, in order; a match counts if the given group has so many characters.
KINDS = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
TOKEN = "[A-Za-z0-9+/_=-]"
TOKEN_CHARACTERS = 66
LONGEST_SAMPLE = 64


def matches(text: Column, pattern: str) -> Column:
    """What stands before each match, and the match; the last element has no match.

    Both functions find the same matches, so adding up the lengths gives the places.
    """
    return F.arrays_zip(F.split(text, pattern, -1).alias("before"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"))


def gather(items: Column, start: Column, step, block: int = 500) -> Column:
    """Goes through an array of items and joins what ``step`` finds into one array of spans.

    ``step(carry, item)`` gives the next carry and an array of spans.  SQL's fold copies its state at each item, so spans are
    gathered in blocks and joined once at the end.
    """
    none = F.array().cast("array<struct<start:int,kind:int,end:int>>")

    def add(state: Column, item: Column) -> Column:
        carry, more = step(state["carry"], item)
        return F.struct(carry.alias("carry"), F.when(F.size(more) > 0, F.concat(state["found"], more)).otherwise(state["found"]).alias("found"))

    def add_block(states: Column, part: Column) -> Column:
        first = F.struct(F.element_at(states, -1)["carry"].alias("carry"), none.alias("found"))
        return F.concat(states, F.array(F.aggregate(part, first, add)))

    def fold(whole: Column) -> Column:
        parts = F.transform(F.sequence(F.lit(0), (F.size(whole) / block).cast("int")), lambda i: F.slice(whole, i * block + 1, block))
        states = F.array(F.struct(start.alias("carry"), none.alias("found")))
        return F.aggregate(parts, states, add_block, lambda found: F.flatten(F.transform(found, lambda state: state["found"])))

    # As the only element of an array, the items are computed once for all blocks.
    return F.get(F.transform(F.array(items), fold), F.lit(0))


def spans(text: Column, kind: int, pattern: str, counts) -> Column:
    """Array of (start, kind, end) in characters, for the matches for which ``counts`` holds."""

    def step(at: Column, item: Column) -> tuple[Column, Column]:
        start = at + F.char_length(item["before"])
        end = start + F.coalesce(F.char_length(item["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"))
        return end, F.when(F.coalesce(counts(item["match"]), F.lit(False)), F.array(span)).otherwise(F.array())

    return gather(matches(text, pattern), F.lit(0), step)


def untouched(base: Column, random: Column) -> Column:
    """The random strings that overlap no basic span.

    In order of their starts, a string waits for the next span, the first that could begin inside it.
    """
    kind = len(KINDS)
    nothing = F.struct(F.lit(0).alias("start"), F.lit(-1).alias("kind"), F.lit(0).alias("end"))

    def step(carry: Column, span: Column) -> tuple[Column, Column]:
        is_random, waiting = span["kind"] == kind, carry["waiting"]
        covered = F.when(is_random, carry["covered"]).otherwise(F.greatest(carry["covered"], span["end"]))
        free = is_random & (span["start"] >= carry["covered"])
        out = (waiting["kind"] == kind) & (span["start"] >= waiting["end"])
        return (F.struct(covered.alias("covered"), F.when(free, span).otherwise(nothing).alias("waiting")),
                F.when(out, F.array(waiting)).otherwise(F.array()))

    last = F.struct(F.lit(2**31 - 1).alias("start"), F.lit(-1).alias("kind"), F.lit(2**31 - 1).alias("end"))
    ordered = F.concat(F.array_sort(F.concat(base, random)), F.array(last))
    found = gather(ordered, F.struct(F.lit(0).alias("covered"), nothing.alias("waiting")), step)
    return F.when((F.size(base) > 0) & (F.size(random) > 0), found).otherwise(random)


def token_ratio(token: Column, table: Column) -> Column:
    """The log-likelihood ratio of a token, summed over its pairs of neighbouring characters."""
    start = F.struct(F.lit(0).alias("last"), F.lit(0.0).alias("sum"))

    def add(state: Column, code: Column) -> Column:
        return F.struct(code.alias("last"), (state["sum"] + F.get(table, state["last"] * 128 + code)).alias("sum"))

    return F.aggregate(F.transform(F.split(token, ""), F.ascii), start, add, lambda state: state["sum"])


def learn_ratios(docs: DataFrame, text_col: str = "text", sample_docs: int = 20_000) -> np.ndarray:
    """Log-likelihood ratios of all pairs of ASCII characters (the first is 0 at the start of a token).

    Learned from about ``sample_docs`` texts chosen by a hash of their content.  Only the counts of character pairs,
    at most 2 x 128 x 128 rows, come to the driver.
    """
    text = F.col(text_col)
    sample = docs.where(in_share(text, sample_docs / max(1, docs.count()))).select(text.alias("text"))
    base = F.concat(*[F.regexp_extract_all("text", F.lit(p), F.lit(g)) for p, g, _ in KINDS.values()])
    secrets = sample.select(F.explode(base).alias("token"), F.lit(1).alias("secret")).where(F.char_length("token") >= 16)
    ordinary = sample.select(F.explode(F.regexp_extract_all("text", F.lit(f"{TOKEN}{{6,}}"), F.lit(0))).alias("token"),
                             F.lit(0).alias("secret"))
    # Random strings have long runs without vowels or many digits; tokens with digits are left to the other chain.
    ordinary = ordinary.where(~F.col("token").rlike("[0-9]"))
    tokens = secrets.union(ordinary).where(F.char_length("token") <= LONGEST_SAMPLE)
    pairs = F.transform(F.sequence(F.lit(1), F.char_length("token")),
                        lambda i: F.substring(F.concat(F.lit("\x01"), F.col("token")), i, F.lit(2)))
    counted = tokens.select("secret", F.explode(pairs).alias("pair")).groupBy("secret", "pair").count().collect()
    counts = np.zeros((2, 128, 128))
    for row in counted:
        a, b = map(ord, row["pair"])
        if a < 128 and b < 128:
            counts[row["secret"], 0 if a == 1 else a, b] += row["count"]
    even = 1 / TOKEN_CHARACTERS
    # After characters seldom seen, a chain falls back on how often its tokens hold each character at all.
    single = counts.sum(axis=1, keepdims=True)
    single = (single + 10 * even) / (single.sum(axis=2, keepdims=True) + 10)
    chains = (counts + 10 * single) / (counts.sum(axis=2, keepdims=True) + 10)
    return np.log((chains[1] + even) / 2) - np.log(chains[0])


def find_secrets(docs: DataFrame, ratios: np.ndarray, text_col: str = "text", least_length: int = 16,
                 least_ratio: float = 20.0) -> DataFrame:
    """Adds ``secrets``: an array of (start, kind, end) in characters, ordered by start and then kind.

    Kinds are numbered as in KINDS; the number after them marks random strings of at least ``least_length`` characters
    whose log-likelihood ratio is ``least_ratio`` or more and that touch no other secret; plain numbers are left out.
    A null text has none.
    An earlier column called secrets is replaced.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    table = F.split(F.lit(",".join(f"{x:.4f}" for x in ratios.ravel())), ",").cast("array<double>")
    base = [spans(text, i, pattern, lambda m, p=pattern, g=group, n=least: F.char_length(F.regexp_extract(m, p, g)) >= n)
            for i, (pattern, group, least) in enumerate(KINDS.values())]
    random = spans(text, len(KINDS), f"{TOKEN}{{{least_length},}}",
                   lambda m: m.rlike("[A-Za-z]") & (token_ratio(m, table) >= least_ratio))
    found = docs.withColumn("_base", F.concat(*base)).withColumn("_random", random)
    apart = untouched(F.col("_base"), F.col("_random"))
    return found.withColumn("secrets", F.array_sort(F.concat("_base", apart))).drop("_base", "_random")


def redact(text: Column, secrets: Column, mark: str = "[secret]") -> Column:
    """The text with each secret, or run of overlapping ones, replaced by ``mark``."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def add(state: Column, span: Column) -> Column:
        between = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        parts = F.when(span["start"] >= state["at"], F.concat(state["parts"], F.array(between, F.lit(mark)))).otherwise(state["parts"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), parts.alias("parts"))

    def finish(state: Column) -> Column:
        return F.concat(F.array_join(state["parts"], ""), F.substring(text, state["at"] + 1, F.char_length(text)))

    return F.when(F.size(secrets) > 0, F.aggregate(secrets, start, add, finish)).otherwise(text)


def listed(secrets: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    names = F.array(*[F.lit(k) for k in (*KINDS, "random")])
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The secrets of every document: the number of each basic kind, a digest of the basic spans, and all spans."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    found = find_secrets(docs, learn_ratios(docs)).drop("text")
    kinds = F.transform("secrets", lambda s: s["kind"])
    numbers = [(F.size(kinds) - F.size(F.array_remove(kinds, i))).cast("long").alias(f"n_{kind}") for i, kind in enumerate(KINDS)]
    base = F.filter("secrets", lambda s: s["kind"] < len(KINDS))
    return found.select("doc_id", *numbers, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
