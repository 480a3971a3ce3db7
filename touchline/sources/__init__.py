"""Declared schemas, table readers, ingestion into managed tables and CSV export."""

from touchline.sources.schemas import (
    AD_SCHEMA,
    LEAD_CHANGES_SCHEMA,
    LEADS_SCHEMA,
    SCHEMAS,
    SESSIONS_SCHEMA,
)
from touchline.sources.tables import Tables, read_table

__all__ = [
    "AD_SCHEMA",
    "LEAD_CHANGES_SCHEMA",
    "LEADS_SCHEMA",
    "SCHEMAS",
    "SESSIONS_SCHEMA",
    "Tables",
    "read_table",
]
