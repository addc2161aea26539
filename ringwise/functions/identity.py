"""Identity vocabulary and the column expressions built on it.

* Which event type carries which identity label (the request body holds the
  identity under a JSON key equal to the label).
* Which labels are weak identifiers ("terminators") that traversal may reach but
  never pass through, and which labels keep their plaintext after masking.
* Parsing of request bodies, pseudonymisation and node keys.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Registered event types and the identity label each one looks up.
EVENT_LABELS = {
    "pan-profile": "pan",
    "pan-advanced": "pan",
    "dummy_phone": "mobile",
    "dummy_email": "email",
    "dummy_dl": "dlNumber",
    "dummy_rc": "vehicleRC",
    "dummy_voter": "voterId",
    "dummy_address": "completeAddress",
}
PAN_EVENTS = ("pan-profile", "pan-advanced")

# Weak identifiers shared by many people: reachable, never traversed through.
DEFAULT_TERMINATORS = ("fullName", "completeAddress", "publicIP")

# Labels whose plaintext is kept for every node, looked up or not.
PLAINTEXT_LABELS = ("fullName",)

# Closes the array in which a request body is parsed.
_LAST = "end of body"

# Variant type names of JSON values accepted as an identity: text or a number.
_IDENTITY_TYPES = r"^(STRING|BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)$"


def validate_events(event_types: Iterable[str] | None, rules: dict[str, str] = EVENT_LABELS) -> list[str]:
    """Check requested event types against the registry before any plan is built.

    ``None`` or an empty list selects every registered event.  An unregistered
    name raises ``KeyError`` whether or not the data holds rows of that type.
    """
    if not event_types:
        return list(rules)
    unknown = [e for e in event_types if e not in rules]
    if unknown:
        raise KeyError(f"unregistered event types: {sorted(set(unknown))}")
    return list(dict.fromkeys(event_types))


def event_label(event: Column, rules: dict[str, str] = EVENT_LABELS) -> Column:
    """Identity label routed from the event type (NULL for unregistered events)."""
    expr = None
    for ev, label in rules.items():
        expr = F.when(event == ev, F.lit(label)) if expr is None else expr.when(event == ev, F.lit(label))
    return expr


def body_verdict(df: DataFrame, rules: dict[str, str] = EVENT_LABELS,
                 body: str = "request_body", event: str = "event") -> DataFrame:
    """Add ``label``, ``value`` and ``reason`` for every row of a registered event.

    The body is parsed once as JSON.  The identity is the top-level key equal to
    the label (case-sensitive; of repeated keys the last wins).  Text is used as
    it is and a number as it is written; the value is lower-cased but not trimmed.
    ``reason`` says why a row yields no identity: ``null_body``, ``bad_json``
    (not a JSON object, including empty text), ``missing_key`` or ``null_value``
    (JSON null, boolean, object or array).  Rows of unregistered events get a
    NULL label, value and reason.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    label = event_label(F.col(event), rules)
    # The parser stops at the end of a value and ignores what follows.  As the first of two elements, with a known
    # last one, only a body that is one whole JSON value parses to exactly these two.
    parsed = F.try_parse_json(F.concat(F.lit("["), F.col(body), F.lit(f',"{_LAST}"]')))
    labels = sorted(set(rules.values()))
    raw = F.coalesce(*[F.when(F.col("label") == lb, F.variant_get("_v", f"$[0]['{lb}']", "string"))
                       for lb in labels])
    vtype = F.coalesce(*[F.when(F.col("label") == lb,
                                F.schema_of_variant(F.variant_get("_v", f"$[0]['{lb}']", "variant")))
                         for lb in labels])
    whole = F.coalesce((F.try_variant_get("_v", "$[1]", "string") == _LAST)
                       & F.variant_get("_v", "$[2]", "variant").isNull(), F.lit(False))
    is_object = whole & F.schema_of_variant(F.variant_get("_v", "$[0]", "variant")).startswith("OBJECT")
    # A parsed number loses its written form (1.50, 1e5); it is the last one under its key with that value.
    written = F.coalesce(*[F.when(F.col("label") == lb, F.regexp_extract_all(
        F.col(body), F.lit(rf'"{lb}"\s*:\s*(-?[0-9][0-9.eE+-]*)'), F.lit(1))) for lb in labels])
    number = F.try_element_at(F.filter(written, lambda x: x.try_cast("double") == F.col("_raw").try_cast("double")), F.lit(-1))
    text = F.when(F.col("_t").rlike("^(DOUBLE|FLOAT|DECIMAL)"), F.coalesce(number, F.col("_raw"))).otherwise(F.col("_raw"))
    reason = (F.when(F.col("label").isNull(), F.lit(None).cast("string"))
              .when(F.col(body).isNull(), F.lit("null_body"))
              .when(~F.coalesce(is_object, F.lit(False)), F.lit("bad_json"))
              .when(F.col("_t").isNull(), F.lit("missing_key"))
              .when(~F.col("_t").rlike(_IDENTITY_TYPES), F.lit("null_value")))
    # The parse sits in a one-element explode (a Generate node): filters on the
    # results cannot be pushed below it, so each body is parsed exactly once
    # instead of once per reference after predicate pushdown inlines the alias.
    return (df.withColumn("label", label)
              .select("*", F.explode(F.array(parsed)).alias("_v"))
              .withColumns({"_t": vtype, "_raw": raw})
              .withColumn("reason", reason)
              .withColumn("value", F.when(F.col("label").isNotNull() & F.col("reason").isNull(), F.lower(text)))
              .drop("_v", "_t", "_raw"))


def hash_value(value: Column) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 value, unsalted; NULL stays NULL.

    Unsalted hashes of short values (phone numbers) can be recovered by guessing,
    so the result is pseudonymised, not anonymised.
    """
    return F.sha2(value, 256)


def primary_label(labels: Column) -> Column:
    """The label a node is stored under: the smallest of its labels in byte order."""
    return F.array_min(labels)


def is_terminator(labels: Column, terminators: Sequence[str] = DEFAULT_TERMINATORS) -> Column:
    """True if any label of the node is a terminator label."""
    return F.coalesce(F.arrays_overlap(labels, F.array(*[F.lit(t) for t in terminators])), F.lit(False))


def node_key(label: Column, hashed_value: Column) -> Column:
    """Merchant graph node key as one string, ``label:hashed_value``; ring ids use it."""
    return F.concat(label, F.lit(":"), hashed_value)
