"""Table readers with declared schemas."""

from ringwise.sources.tables import SCHEMAS, read_table

__all__ = ["SCHEMAS", "read_table"]
