"""Table readers with declared schemas, export clean-up readers and sinks."""

from insightkit.sources.tables import SCHEMAS, read_table

__all__ = ["SCHEMAS", "read_table"]
