"""Input tables: declared schemas, validated reads and managed-table loads."""

from runoff.sources.schemas import SCHEMAS, schema_of
from runoff.sources.tables import (
    SchemaMismatch,
    check_schema,
    read_table,
    table_path,
)

__all__ = ["SCHEMAS", "schema_of", "SchemaMismatch", "check_schema", "read_table", "table_path"]
