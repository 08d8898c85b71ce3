"""Writers of reports, counts, cleaned text and trip tables."""

from tripcraft.sinks.deliveries import deliver, delivered
from tripcraft.sinks.files import (
    output_folder,
    preview,
    write_bike_clean_text,
    write_counts_tsv,
    write_once,
    write_report_csv,
    write_trips_parquet,
)
from tripcraft.sinks.merging import merge_small_files, store_table, stored_table

__all__ = ["deliver", "delivered", "merge_small_files", "output_folder", "preview", "store_table", "stored_table",
           "write_bike_clean_text", "write_counts_tsv", "write_once", "write_report_csv", "write_trips_parquet"]
