"""Personal data in texts, found by fixed patterns and a skip-chain conditional random field.

Fixed patterns find e-mail and IP addresses, payment card numbers and international phone numbers.  People also write
them in looser forms: a phone number without its plus sign, an address with "[at]".  Such mentions become the variables
of a random field, one for each mention in a text.  Neighbouring mentions are linked, and so are distant ones that are
repeated or alike, so that a number found by a pattern once is known wherever it comes back.  Loopy belief propagation
brings the labels of a text into agreement; mentions with a fixed pattern keep its label.

The field is trained in pieces on a sample of texts, with the patterns as labels.  The marks that define a pattern, such
as the plus sign, are hidden from it, so that it has to judge a mention by its other traits.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ringwise.llm.samples import in_share

KINDS = ("email", "ip", "card", "phone")
LOCAL_CHARACTERS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

#: Looser forms: seven digits or more with marks between them, and addresses with a sign or word for "at".
NUMBER = re.compile(r"\+?\(?(?<![0-9])[0-9](?:[\x20().\-/]{0,2}[0-9]){6,}+")
AT = re.compile(r"\x20?(?:[\[({<]\x20?at\x20?[\])}>]|@)\x20?", re.I)
HOST = re.compile(r"[A-Za-z0-9-]{1,63}(?:\x20?(?:\.|[\[({<]\x20?dot\x20?[\])}>])\x20?[A-Za-z0-9-]{1,63}){1,8}", re.I)
TRAITS = 20


def passes_luhn(digits: str) -> bool:
    total = 0
    for i, digit in enumerate(map(int, reversed(digits))):
        total += digit if i % 2 == 0 else 2 * digit - 9 * (digit > 4)
    return total % 10 == 0


def digits_of(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right: the longest run of local characters before each @, and a domain behind it."""
    end = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL_CHARACTERS:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of everything that a fixed pattern finds, in the order of kinds and places."""
    found = [(0, start, end) for start, end in emails(text)]
    found += [(1, *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        if m.end() - m.start() > 12 and 13 <= len(digits := digits_of(m[0])) <= 19 and passes_luhn(digits):
            found.append((2, *m.span()))
    found += [(3, *m.span()) for m in PHONE.finditer(text) if 9 <= len(digits_of(m[0])) <= 15]
    return found


@dataclass
class Mention:
    start: int
    end: int
    traits: list[int]
    keys: list[str]
    label: int = 0


def mentions(text: str, spans: list[tuple[int, int, int]]) -> list[Mention]:
    """Loose forms in page order; ``label`` is 0, or 1 more than the kind of a pattern that overlaps the mention."""
    found = []
    for m in NUMBER.finditer(text):
        digits, n = digits_of(m[0]), len(digits_of(m[0]))
        groups = len(re.findall(r"[0-9]+", m[0][:64]))
        traits = [0, 1 + min(max(n - 7, 0), 13) // 2, 8 + min(groups, 5), 14 if "(" in m[0][:64] else 15, 16 if m[0][:64].count(".") > 1 else 17]
        found.append(Mention(m.start(), m.end(), traits, [f"n{digits}"[:64], f"t{digits[-9:]}"]))
    for m in AT.finditer(text):
        start = m.start()
        while start > 0 and text[start - 1] in LOCAL_CHARACTERS:
            start -= 1
        if start < m.start() and (host := HOST.match(text, m.end())):
            name = text[start:m.start()].lower()
            place = re.sub(r"[\[({<]\s?dot\s?[\])}>]|[\s.]+", ".", host[0].lower())
            found.append(Mention(start, host.end(), [0, 18, 19 if host[0].count(".") else 18], [f"e{name}@{place}", f"l{name}"]))
    found.sort(key=lambda x: (x.start, x.end))
    apart: list[Mention] = []
    for mention in found:
        if not apart or mention.start >= apart[-1].end:
            apart.append(mention)
    ordered, first = sorted((start, end, kind) for kind, start, end in spans), 0
    for mention in apart:
        while first < len(ordered) and ordered[first][1] <= mention.start:
            first += 1
        at = first
        while at < len(ordered) and ordered[at][0] < mention.end:
            if ordered[at][1] > mention.start:
                mention.label = ordered[at][2] + 1
                break
            at += 1
    return apart


def skip_links(found: list[Mention]) -> list[tuple[int, int]]:
    """Each mention with the first known one of its keys, or with the first of each key if none is known.

    Links grow with mentions, not with pairs, and a known label reaches every repetition in one step.
    """
    first: dict[str, int] = {}
    known: dict[str, int] = {}
    for i, mention in enumerate(found):
        for key in mention.keys:
            first.setdefault(key, i)
            if mention.label:
                known.setdefault(key, i)
    links = set()
    for i, mention in enumerate(found):
        others = {known[k] for k in mention.keys if k in known} or {first[k] for k in mention.keys}
        links.update((min(i, j), max(i, j)) for j in others if i != j)
    return sorted(links)


@dataclass
class SkipChainField:
    """Scores of labels (none and the kinds) for traits, for neighbours and for mentions that are alike."""

    traits: np.ndarray
    neighbours: np.ndarray
    alike: np.ndarray

    def beliefs(self, texts: list[list[Mention]], rounds: int = 30) -> list[np.ndarray]:
        """Label probabilities of the mentions of each text, by sum-product message passing over all texts at once."""
        labels = len(KINDS) + 1
        unary, ends, tables, at = [], [], [], 0
        for found in texts:
            for mention in found:
                score = self.traits[mention.traits].sum(axis=0)
                # No number of repetitions can outvote a known label.
                unary.append(np.where(np.arange(labels) == mention.label, 0.0, -1e9) if mention.label else score - score.max())
            near = [(i, i + 1) for i in range(len(found) - 1)]
            links = skip_links(found)
            ends += [(at + a, at + b) for a, b in near + links]
            tables += [self.neighbours] * len(near) + [self.alike] * len(links)
            at += len(found)
        if not unary:
            return [np.zeros((0, labels)) for _ in texts]
        local = np.array(unary)
        total = local.copy()
        if ends:
            ends = np.array(ends)
            source, target = np.concatenate([ends[:, 0], ends[:, 1]]), np.concatenate([ends[:, 1], ends[:, 0]])
            table = np.exp(np.array(tables + [t.T for t in tables]))
            back = np.roll(np.arange(len(source)), len(ends))
            messages = np.full((len(source), labels), 1 / labels)
            for _ in range(rounds):
                total = local.copy()
                np.add.at(total, target, np.log(messages))
                inward = total[source] - np.log(messages[back])
                inward = np.exp(inward - inward.max(axis=1, keepdims=True))
                sent = np.einsum("ei,eij->ej", inward, table)
                sent = np.maximum(sent / sent.sum(axis=1, keepdims=True), 1e-30)
                if np.abs(sent - messages).max() < 1e-6:
                    break
                messages = (messages + sent) / 2 if len(ends) >= len(local) else sent
            total = local.copy()
            np.add.at(total, target, np.log(messages))
        belief = np.exp(total - total.max(axis=1, keepdims=True))
        belief /= belief.sum(axis=1, keepdims=True)
        return np.split(belief, np.cumsum([len(found) for found in texts])[:-1])


def fit_field(texts: Iterable[str], steps: int = 400) -> SkipChainField:
    """Trains the field in pieces: traits by softmax regression, links by how often linked labels agree.

    Mentions without a pattern that are alike to one with a pattern are left out, as their label is not known.  Before any
    evidence, mentions that are alike are taken to agree in all but a few of a hundred cases.
    """
    labels = len(KINDS) + 1
    rows, targets = [], []
    near, alike = np.ones((labels, labels)), np.ones((labels, labels)) + 200 * np.eye(labels)
    for text in texts:
        found = mentions(text, pattern_spans(text))
        unknown = set()
        for a, b in skip_links(found):
            if found[a].label and found[b].label:
                alike[found[a].label, found[b].label] += 1
            elif found[a].label or found[b].label:
                unknown.add(a if found[b].label else b)
        for i, mention in enumerate(found):
            if i not in unknown:
                rows.append(np.bincount(mention.traits, minlength=TRAITS))
                targets.append(mention.label)
        for a, b in zip(found, found[1:]):
            near[a.label, b.label] += 1
    weights = np.zeros((TRAITS, labels))
    # Without evidence a mention is taken for no personal data.
    weights[0, 0] = 2.0
    if rows:
        x, y = np.array(rows, dtype=float), np.eye(labels)[targets]
        for _ in range(steps):
            p = np.exp(x @ weights)
            p /= p.sum(axis=1, keepdims=True)
            weights += 0.5 * (x.T @ (y - p) / len(x) - 1e-3 * weights)

    def strength(counts: np.ndarray) -> np.ndarray:
        """How much more often two labels meet than if they were independent."""
        share = counts / counts.sum()
        return np.log(share / np.outer(share.sum(axis=1), share.sum(axis=0)))

    return SkipChainField(weights, np.clip(strength(near), -1, 1), np.clip(strength(alike + alike.T), -4, 4))


def find_personal_data(docs: DataFrame, field: SkipChainField, text_col: str = "text", least_belief: float = 0.8) -> DataFrame:
    """Adds ``spans``, an array of (kind, start, end, fixed) in characters, and drops nothing.

    ``fixed`` tells whether a pattern found the span; the others are mentions to which the field gives a kind with a
    probability of ``least_belief`` or more.  They are ordered by kind and start.  Null and empty texts have none.
    """

    def read(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            out = []
            for at in range(0, len(column), 256):
                texts = [t or "" for t in column.slice(at, 256).to_pylist()]
                fixed = [pattern_spans(t) for t in texts]
                loose = [mentions(t, spans) for t, spans in zip(texts, fixed)]
                for spans, found, belief in zip(fixed, loose, field.beliefs(loose)):
                    added = [(int(p.argmax()) - 1, m.start, m.end) for m, p in zip(found, belief)
                             if not m.label and p.argmax() and p.max() >= least_belief]
                    out.append(sorted([(*s, True) for s in spans] + [(*s, False) for s in added]))
            yield pa.array([[dict(zip(("kind", "start", "end", "fixed"), s)) for s in spans] for spans in out], SPANS)

    return docs.withColumn("spans", F.arrow_udf(read, "array<struct<kind:int,start:int,end:int,fixed:boolean>>")(F.col(text_col).cast("string")))


SPANS = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32()), ("fixed", pa.bool_())]))


def learn_field(docs: DataFrame, sample_docs: int = 20_000, text_col: str = "text", max_chars: int = 50_000) -> SkipChainField:
    """Fits the field to at most ``sample_docs`` different texts, chosen by a hash, that may hold a mention."""
    text = F.col(text_col)
    sample = docs.where(in_share(text, sample_docs / max(1, docs.count()))).where(F.length(text) <= max_chars)
    sample = sample.where(text.rlike("@|[0-9][0-9 .()/-]{5,}[0-9]")).select(text.alias("text")).distinct()
    return fit_field(sorted(r[0] for r in sample.orderBy(F.xxhash64("text"), "text").limit(sample_docs).collect()))


def listed(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document: the number found by each pattern, a digest of these spans, and all spans."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    found = find_personal_data(docs, learn_field(docs)).select("doc_id", "spans")
    fixed = F.filter("spans", lambda s: s["fixed"])
    kinds = F.transform(fixed, lambda s: s["kind"])
    numbers = [(F.size(kinds) - F.size(F.array_remove(kinds, i))).cast("long").alias(f"n_{kind}") for i, kind in enumerate(KINDS)]
    return found.select("doc_id", *numbers, F.sha2(listed(fixed), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
