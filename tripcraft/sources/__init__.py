"""Readers of the trip inputs: monthly Parquet trip files, bike-share lines, lookups."""

from tripcraft.sources.bike import read_bike_clean_text, read_bike_lines
from tripcraft.sources.hail import landed_month, read_hail_trips, table_path
from tripcraft.sources.lookups import read_hail_bases, read_taxi_zones

__all__ = ["landed_month", "read_bike_clean_text", "read_bike_lines", "read_hail_bases",
           "read_hail_trips", "read_taxi_zones", "table_path"]
