"""Reading and writing the lake: tables, Bronze folders, Silver and Gold sinks."""
from marketlake.sources.gold import write_daily_gold, write_hourly_gold, write_snapshot_file
from marketlake.sources.silver import read_silver, write_silver_hours
from marketlake.sources.tables import materialize, read_table, scratch_path

__all__ = [
    "materialize",
    "read_silver",
    "read_table",
    "scratch_path",
    "write_daily_gold",
    "write_hourly_gold",
    "write_silver_hours",
    "write_snapshot_file",
]
