"""Column expressions shared by the operators (all built-in Spark functions)."""

from ringwise.functions.identity import (
    DEFAULT_TERMINATORS, EVENT_LABELS, PAN_EVENTS, PLAINTEXT_LABELS, body_verdict,
    hash_value, is_terminator, node_key, primary_label, validate_events,
)
from ringwise.functions.times import ntz, ntz_literal

__all__ = [
    "DEFAULT_TERMINATORS", "EVENT_LABELS", "PAN_EVENTS", "PLAINTEXT_LABELS", "body_verdict",
    "hash_value", "is_terminator", "node_key", "ntz", "ntz_literal", "primary_label", "validate_events",
]
