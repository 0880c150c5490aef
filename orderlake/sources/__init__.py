"""Sources and sinks: Parquet extracts in, catalog tables, views and Parquet exports out."""

from orderlake.sources.extracts import normalize_raw, read_entity, read_extracts, read_rates
from orderlake.sources.tables import (
    ensure_namespace,
    export_parquet,
    publish_table,
    publish_view,
    read_source,
    write_table,
)

__all__ = [
    "ensure_namespace",
    "export_parquet",
    "normalize_raw",
    "publish_table",
    "publish_view",
    "read_entity",
    "read_extracts",
    "read_rates",
    "read_source",
    "write_table",
]
