"""Readers and writers: raw tables, typed staging, boundaries, sinks."""

from hidromet.sources.boundaries import boundary_features, read_boundaries_json
from hidromet.sources.sinks import export_report_json
from hidromet.sources.staging import (
    StagingError,
    load_consumption_staging,
    load_weather_staging,
    read_consumption_csv,
    read_weather_csv,
)
from hidromet.sources.tables import read_table, table_path

__all__ = [
    "StagingError",
    "boundary_features",
    "export_report_json",
    "load_consumption_staging",
    "load_weather_staging",
    "read_boundaries_json",
    "read_consumption_csv",
    "read_table",
    "read_weather_csv",
    "table_path",
]
