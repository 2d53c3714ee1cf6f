"""Reading the exported tables, cleaning raw exports and copying operational tables."""

from chitwise.sources.tables import SCHEMAS, Tables, from_frames, read_table

__all__ = ["SCHEMAS", "Tables", "from_frames", "read_table"]
