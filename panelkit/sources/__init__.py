"""Sources and sinks: landed delivery tables, CSV, Parquet layers and optional tables."""

from panelkit.sources.sinks import append_partitions, stash, write_partitions, write_snapshot
from panelkit.sources.tables import (
    Landed,
    normalize_names,
    scan_csv,
    scan_delivered_csv,
    scan_optional,
    scan_parquet,
    scan_partitioned,
)

__all__ = [
    "Landed",
    "append_partitions",
    "normalize_names",
    "scan_csv",
    "scan_delivered_csv",
    "scan_optional",
    "scan_parquet",
    "scan_partitioned",
    "stash",
    "write_partitions",
    "write_snapshot",
]
