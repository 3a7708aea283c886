from tempora.sources.schemas import SCHEMAS
from tempora.sources.tables import HistoryTables, SchemaError, read_table, table_path

__all__ = ["SCHEMAS", "HistoryTables", "SchemaError", "read_table", "table_path"]
