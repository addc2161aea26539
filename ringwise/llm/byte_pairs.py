"""Byte-pair encoding and decoding of texts with SQL functions.

A text is split into words by the vocabulary's pattern.  Each word starts as an array of its bytes; a fold then merges
the neighbours of lowest rank until no merge is left.  Ranks come from a public rank file and stand in the plan as
literal tables.  The most frequent words of all texts are folded once and sent to all tasks; the others are folded where
they stand, so the result does not depend on how many words are sent.

SQL strings hold no arbitrary bytes, so a byte is written as the character of the same number (ISO 8859-1).

Null texts count as empty and have no ids.  A word without white space or change of character class may have any length;
a step of its fold merges all places of a pair.
"""

from __future__ import annotations

import base64
import hashlib
import os
import zlib
from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from ringwise.llm.bindings import let
from ringwise.session import materialize

#: Letters and digits that Unicode added after version 13, which older Java versions do not know as such.
NEW_LETTERS = """870-887 889-88E 8B5 8C8-8C9 C5D CDD 170D 171F 1B4C 1C89-1C8A 2C2F 2C5F 9FFD-9FFF A7C0-A7C1 A7CB-A7CD A7D0-A7D1
A7D3 A7D5-A7DC A7F2-A7F4 10570-1057A 1057C-1058A 1058C-10592 10594-10595 10597-105A1 105A3-105B1 105B3-105B9 105BB-105BC
105C0-105F3 10780-10785 10787-107B0 107B2-107BA 10D4A-10D65 10D6F-10D85 10EC2-10EC4 10F70-10F81 11071-11072 11075 1123F-11240
11380-11389 1138B 1138E 11390-113B5 113B7 113D1 113D3 11740-11746 11AB0-11ABF 11BC0-11BE0 11F02 11F04-11F10 11F12-11F33
12F90-12FF0 1342F 13441-13446 13460-143FA 16100-1611D 16A70-16ABE 16D40-16D6C 18CFF 1AFF0-1AFF3 1AFF5-1AFFB 1AFFD-1AFFE
1B11F-1B122 1B132 1B155 1DF00-1DF1E 1DF25-1DF2A 1E030-1E06D 1E290-1E2AD 1E4D0-1E4EB 1E5D0-1E5ED 1E5F0 1E7E0-1E7E6
1E7E8-1E7EB 1E7ED-1E7EE 1E7F0-1E7FE 2A6DE-2A6DF 2B735-2B739 2EBF0-2EE5D 31350-323AF"""
NEW_DIGITS = """10D40-10D49 116D0-116E3 11BF0-11BF9 11F50-11F59 16130-16139 16AC0-16AC9 16D70-16D79 1CCF0-1CCF9 1D2C0-1D2D3
1E4F0-1E4F9 1E5F1-1E5FA"""
#: White space by Unicode's definition.
SPACE = r"\t-\r \x85\xA0  -     　"

#: Marks around keys of literal maps and around pieces of a word that is being merged; no byte is written as one of them.
OPEN, CLOSE, END = "Ā", "ā", "Ă"
#: Ranks are written in so many digits.
RANK_WIDTH = 6
#: Words of so many bytes are merged pair by pair.
SHORT = 200

#: A piece of a short word is one number: the id that it makes with the next piece, its place in the word, and its own id.
ID_BITS, PLACE_BITS = 20, 20
NO_ID = (1 << ID_BITS) - 1
MADE = ID_BITS + PLACE_BITS
UNRANKED = NO_ID << MADE


def _characters(known: str, later: str) -> str:
    """Contents of a character class: a Unicode category and its newer characters, tested only above their least one."""
    ranges = "".join("-".join(rf"\x{{{end}}}" for end in part.split("-")) for part in later.split())
    return rf"{known}[\x{{870}}-\x{{10FFFF}}&&[{ranges}]]"


def split_pattern() -> str:
    """How byte-level vocabularies of this family split a text into words, for Java's regular expressions."""
    letter, digit = _characters(r"\p{L}", NEW_LETTERS), _characters(r"\p{N}", NEW_DIGITS)
    return (rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{letter}]+| ?[{digit}]+| ?[^{SPACE}{letter}{digit}]+"
            rf"|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")


def read_ranks(path: str) -> dict[str, str]:
    """Token to rank of a public rank file (base64 token and rank on each line), tokens with one character for each byte.

    Ranks are texts of equal length, which sort like the numbers.
    """
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token).decode("latin-1"): int(rank) for token, rank in map(bytes.split, lines)}
    return {token: f"{rank:0{RANK_WIDTH}}" for token, rank in ranks.items()}


def literal_map(entries: dict[str, str]) -> Column:
    """A map in the plan; its keys have one character for each byte.

    It is an array of texts with about one entry each, chosen by a checksum of the key; an array of maps would take
    seconds to be sent to a task.
    """
    buckets = [""] * (len(entries) + 1)
    for key, value in entries.items():
        buckets[zlib.crc32(key.encode()) % len(buckets)] += f"{OPEN}{key}{CLOSE}{value}"
    return F.split(F.lit(END.join(buckets)), END)


def find(table: Column, key: Column) -> Column:
    """The value of a key in a literal map, as text; empty if there is none."""
    bucket = F.get(table, (F.crc32(key) % F.size(table)).cast("int"))
    after = F.call_function("substring_index", bucket, F.concat(F.lit(OPEN), key, F.lit(CLOSE)), F.lit(-1))
    return F.substring_index(after, OPEN, 1)


def _numbers(values: Iterable[int]) -> Column:
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>")


class Merges:
    """Literal tables of the ids of single bytes and of the id that two neighbours make.

    A pair is one number.  Its remainder by ``groups`` gives a shift, and with this shift its remainder by ``size`` is a
    slot of its own.  Both remainders together tell all pairs apart, so that a free shift exists for each group.
    """

    def __init__(self, ranks: dict[str, str]):
        ids = {token: int(rank) for token, rank in ranks.items()}
        self.end = max(ids.values()) + 1  # stands at both ends of a word
        splits = ((ids.get(token[:i]), ids.get(token[i:]), made) for token, made in ids.items() for i in range(1, len(token)))
        pairs = {left * (self.end + 1) + right: made for left, right, made in splits if left is not None and right is not None}
        self.size, self.groups = 2 * len(pairs) + 1, 1
        while self.groups * self.size < (self.end + 1) ** 2 or 4 * self.groups < len(pairs):
            self.groups *= 2
        members: dict[int, list[int]] = {}
        for pair in pairs:
            members.setdefault(pair % self.groups, []).append(pair)
        slots, shifts = [-1] * self.size, [0] * self.groups
        for group, own in sorted(members.items(), key=lambda item: -len(item[1])):
            while any(slots[(pair + shifts[group]) % self.size] >= 0 for pair in own):
                shifts[group] += 1 + group % 97
            for pair in own:
                slots[(pair + shifts[group]) % self.size] = pair << ID_BITS | pairs[pair]
        self.tables = F.array(_numbers(slots), _numbers(shifts), _numbers(ids[chr(byte)] for byte in range(256)))

    def made(self, tables: Column, left: Column, right: Column) -> Column:
        """The id that two neighbours make, or ``NO_ID``."""
        pair = left * (self.end + 1) + right
        slot = (pair + F.get(F.get(tables, 1), (pair % self.groups).cast("int"))) % self.size
        # What is left is small only if the slot holds this pair; an empty slot is negative.
        rest = F.get(F.get(tables, 0), slot.cast("int")).bitwiseXOR(F.shiftleft(pair, ID_BITS))
        return F.least(rest.bitwiseAND(F.lit(2**63 - 1)), F.lit(NO_ID).cast("long"))


def merge_short(word: Column, merges: Merges, tables: Column) -> Column:
    """The ids of a word by merging the first of the neighbours of lowest rank until none has a rank."""

    def own(piece: Column) -> Column:
        return piece.bitwiseAND(F.lit(NO_ID).cast("long"))

    def joined(pieces: Column, least: Column, place: Column) -> Column:
        new, before = F.shiftright(least, MADE), F.get(pieces, place - 2)
        left = F.shiftleft(merges.made(tables, own(before), new), MADE) + before % (1 << MADE)
        here = F.shiftleft(merges.made(tables, new, own(F.get(pieces, place + 1))), MADE) + (least % (1 << MADE) - own(least) + new)
        return F.flatten(F.array(F.slice(pieces, F.lit(1), place - 2), F.array(left, here), F.slice(pieces, place + 2, F.size(pieces))))

    def step(pieces: Column, _: Column) -> Column:
        return let(F.array_min(pieces), lambda least: F.when(least < UNRANKED, let(
            F.array_position(pieces, least).cast("int"), lambda place: joined(pieces, least, place))).otherwise(pieces))

    size, end = F.length(word), F.array(F.lit(UNRANKED + merges.end))
    letters = F.transform(F.sequence(F.lit(1), size), lambda i: F.get(F.get(tables, 2), F.ascii(F.substring(word, i, F.lit(1)))))
    start = let(letters, lambda ids: F.flatten(F.array(end, F.transform(ids, lambda left, i: F.shiftleft(merges.made(
        tables, left, F.coalesce(F.get(ids, i + 1), F.lit(merges.end))), MADE) + F.shiftleft(i.cast("long"), ID_BITS) + left), end)))
    return F.aggregate(F.sequence(F.lit(2), F.greatest(size, F.lit(2))), start, step, lambda pieces: F.transform(
        F.slice(pieces, F.lit(2), F.size(pieces) - 2), lambda piece: own(piece).cast("int")))


def _pieces(marked: Column) -> Column:
    return F.split(F.substring(marked, F.lit(2), F.length(marked) - 2), CLOSE + OPEN)


def merge_long(word: Column, ranks: Column) -> Column:
    """Like ``merge_short``, but merges a pair in all places at once, as a long run of letters has many of them."""

    def merged(marked: Column) -> Column:
        def lowest(pieces: Column) -> Column:
            pairs = F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), lambda left, i: F.struct(
                find(ranks, F.concat(left, F.get(pieces, i + 1))).alias("rank"), i.alias("place"), left.alias("left"),
                F.get(pieces, i + 1).alias("right")))
            return F.array_min(F.filter(pairs, lambda pair: pair["rank"] != ""))

        return let(let(_pieces(marked), lowest), lambda best: F.when(best.isNotNull(), F.replace(
            marked, F.concat(F.lit(OPEN), best["left"], F.lit(CLOSE + OPEN), best["right"], F.lit(CLOSE)),
            F.concat(F.lit(OPEN), best["left"], best["right"], F.lit(CLOSE)))))

    def step(state: Column, _: Column) -> Column:
        further = let(merged(state["marked"]), lambda text: F.struct(
            F.coalesce(text, state["marked"]).alias("marked"), text.isNotNull().alias("open")))
        return F.when(state["open"], further).otherwise(state)

    start = F.struct(F.regexp_replace(word, "(?s)(.)", f"{OPEN}$1{CLOSE}").alias("marked"), (F.length(word) > 1).alias("open"))
    return F.aggregate(F.sequence(F.lit(1), F.length(word)), start, step, lambda state: F.array_join(
        F.transform(_pieces(state["marked"]), lambda piece: find(ranks, piece)), " "))


def _bytes(text: Column) -> Column:
    return F.decode(F.encode(text, "UTF-8"), "ISO-8859-1")


def _listed(ids: Column) -> Column:
    return F.split(ids, " ").cast("array<int>")


def ids_of_words(words: Column, ranks: dict[str, str]) -> Column:
    """The ids of each word of an array: its own, if the vocabulary has it, else those of its merged bytes."""
    merges = Merges(ranks)

    def ids(word: Column, table: Column, tables: Column) -> Column:
        return let(find(table, word), lambda own: F.when(own != "", F.array(own.cast("int"))).when(
            F.length(word) <= SHORT, merge_short(word, merges, tables)).otherwise(_listed(merge_long(word, table))))

    # The words are bound first: they may come from a Python function, which can't stand inside a lambda.
    return let(words, lambda items: let(literal_map(ranks), lambda table: let(merges.tables, lambda tables: F.transform(
        items, lambda word: let(_bytes(word), lambda data: ids(data, table, tables))))))


def split_words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(split_pattern()), F.lit(0))


def frequent_words(docs: DataFrame, ranks: dict[str, str], most: int, text_col: str = "text") -> pa.Table:
    """The most frequent words of all texts with their ids: all that occur so often that they are ``most`` at most."""
    counts = docs.select(F.explode(split_words(F.col(text_col))).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    counts = materialize(counts, "word-counts")
    # Counts from a thousand up are taken together, so that few rows are gathered.
    sizes = sorted(counts.groupBy(F.least("n", F.lit(1000)).alias("n")).count().collect(), reverse=True)
    least = next((r.n + 1 for r, total in zip(sizes, accumulate(r["count"] for r in sizes)) if total > most), 1)
    frequent = counts.where(F.col("n") >= least) if least <= 1000 else counts.orderBy(F.desc("n"), "word").limit(most)
    return frequent.select("word", F.get(ids_of_words(F.array("word"), ranks), 0).alias("ids")).toArrow().combine_chunks()


def _cut_like(lists: pa.ListArray, inner: pa.Array) -> pa.Array:
    """Offsets into the values of ``inner``, which has one item for each item of ``lists``."""
    offsets = lists.offsets.to_numpy()
    return pa.array(inner.offsets.to_numpy()[offsets - offsets[0]])


def encode_texts(docs: DataFrame, ranks_path: str, text_col: str = "text", ids_col: str = "ids", most_sent: int = 200_000) -> DataFrame:
    """Adds the ids of each whole text (array of int), as the rank file's tokenizer gives them without special tokens.

    ``most_sent`` words are folded beforehand and sent to all tasks, a few megabytes; it changes the work, not the ids.
    """
    ranks = read_ranks(ranks_path)
    table = frequent_words(docs, ranks, most_sent, text_col)
    columns = [table.column(i).combine_chunks() for i in (0, 1)] if len(table) else [pa.array([], pa.string()), pa.array([], pa.list_(pa.int32()))]
    sent_words, sent_ids = map(docs.sparkSession.sparkContext.broadcast, columns)

    @F.arrow_udf("places array<int>, others array<string>")
    def look_up(texts: pa.Array) -> pa.Array:
        words = texts.flatten()
        places = pc.index_in(words, sent_words.value)
        missing = places.is_null()
        offsets = texts.offsets.to_numpy() - texts.offsets[0].as_py()
        before = np.append(0, np.cumsum(missing.to_numpy(zero_copy_only=False))).astype(np.int32)
        return pa.StructArray.from_arrays([pa.ListArray.from_arrays(pa.array(offsets), places),
                                           pa.ListArray.from_arrays(pa.array(before[offsets]), words.filter(missing))], ["places", "others"])

    def put_together(places: pa.Array, others: pa.Array) -> pa.Array:
        known, own = sent_ids.value, others.flatten()
        found = places.flatten().to_numpy(zero_copy_only=False)
        missing = np.isnan(found) if found.dtype.kind == "f" else np.zeros(len(found), dtype=bool)
        found = np.where(missing, len(known) + np.cumsum(missing) - 1, found).astype(np.int64)
        ids = pa.concat_arrays([known.cast(own.type), own]).take(pa.array(found))
        return pa.ListArray.from_arrays(_cut_like(places, ids), ids.values)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index(ids_col)
            yield batch.set_column(at, ids_col, put_together(batch.column(at).field(0), batch.column(at).field(1)))

    words = F.coalesce(split_words(F.col(text_col)), F.array().cast("array<string>"))
    found = docs.withColumn(ids_col, look_up(words))
    found = found.withColumn(ids_col, F.struct(F.col(ids_col)["places"], ids_of_words(F.col(ids_col)["others"], ranks)))
    schema = StructType([StructField(f.name, ArrayType(IntegerType()) if f.name == ids_col else f.dataType) for f in found.schema])
    return found.mapInArrow(fill, schema)


def decode_ids(ids: Column, ranks_path: str) -> Column:
    """The bytes for which an array of ids stands."""
    ranks = read_ranks(ranks_path)
    pieces = [b""] * (max(map(int, ranks.values())) + 1)
    for piece, rank in ranks.items():
        pieces[int(rank)] = piece.encode("latin-1")

    @F.arrow_udf("binary")
    def joined(rows: pa.Array) -> pa.Array:
        found = pa.array(pieces, pa.binary()).take(rows.flatten())
        offsets = np.frombuffer(found.buffers()[1], np.int32)[:len(found) + 1]
        cuts = rows.offsets.to_numpy()
        return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets[cuts - cuts[0]]), found.buffers()[2]])

    return F.when(ids.isNotNull(), joined(ids))


def ids_sha256(ids: Column) -> Column:
    """Lower-case hex digest of ids as little-endian unsigned 32-bit numbers."""

    @F.pandas_udf("string")
    def digest(rows: pd.Series) -> pd.Series:
        return rows.map(lambda row: hashlib.sha256(row.astype("<u4").tobytes()).hexdigest())

    return digest(ids)


def document_tokens(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number and digest of each document's token ids, and the digest of the bytes that they decode to."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = encode_texts(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"), path)
    return docs.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), ids_sha256(F.col("ids")).alias("ids_sha256"),
                       F.sha2(decode_ids(F.col("ids"), path), 256).alias("decoded_sha256"))
