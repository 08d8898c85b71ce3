"""Trip analytics on Spark.

Cleans and enriches ride-hailing trip records and bike-share CSV lines, and
builds count profiles, volume and duration reports with period-on-period
changes, data-quality checks, streaming ingestion and a few models, all as
DataFrame functions that Catalyst plans and Spark distributes.
"""

__version__ = "0.1.0"
