"""Source readers, declared schemas and sinks."""

from .readers import Sources, read_csv_source, read_source, read_table
from .schemas import SCHEMAS, SCORING_SOURCES, SOURCE_NAMES
from .sinks import export_csv, export_json, name_table, publish_table, source_row_counts

__all__ = [
    "SCHEMAS",
    "SCORING_SOURCES",
    "SOURCE_NAMES",
    "Sources",
    "export_csv",
    "export_json",
    "name_table",
    "publish_table",
    "read_csv_source",
    "read_source",
    "read_table",
    "source_row_counts",
]
