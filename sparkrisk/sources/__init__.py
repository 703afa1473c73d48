"""Source tables: declared schemas, readers and validated ingestion."""

from .schemas import (APPLICATION_NAMES, APPLICATION_SCHEMA, CATEGORY_COLUMNS, CREDIT_SCHEMA,
                      FEATURES, REQUEST_SCHEMA, RISK_LEVELS, SCHEMAS, SCORE_LOG_SCHEMA)
from .ingest import split_applications, split_credit_records, write_split
from .tables import read_csv_table, read_table, read_table_keyed, table_path, with_row_key

__all__ = [
    "APPLICATION_NAMES", "APPLICATION_SCHEMA", "CATEGORY_COLUMNS", "CREDIT_SCHEMA", "FEATURES",
    "REQUEST_SCHEMA", "RISK_LEVELS", "SCHEMAS", "SCORE_LOG_SCHEMA", "read_csv_table",
    "read_table", "read_table_keyed", "split_applications", "split_credit_records",
    "table_path", "with_row_key", "write_split",
]
