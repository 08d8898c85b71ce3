"""Money, ride-sharing and waiting-time reports per month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcraft.functions import company_label, seconds_between
from tripcraft.operators.enrich import add_trip_columns


def fee_monthly_company(raw: DataFrame) -> DataFrame:
    """Passenger money per company and month: total fees, mean fee, tips, tipped share."""
    trips = add_trip_columns(raw)
    tipped = F.count(F.when(F.col("tips") > 0, F.lit(1)))
    return (trips.groupBy("year", "month", "company")
            .agg(F.count(F.lit(1)).alias("trips"), F.sum("total_fee").alias("fee_sum"),
                 F.coalesce(F.sum("tips"), F.lit(0.0)).alias("tips_sum"),
                 F.try_divide(tipped, F.count("tips")).alias("tipped_share"))
            .withColumn("fee_avg", F.col("fee_sum") / F.col("trips"))
            .select("year", "month", "company", "trips", "fee_sum", "fee_avg", "tips_sum", "tipped_share"))


def shared_ride_rate_monthly(raw: DataFrame) -> DataFrame:
    """Share of trips whose passenger asked for a shared ride ('Y' exactly), per month."""
    pickup = F.col("pickup_datetime")
    flag = F.col("shared_request_flag")
    return (raw.groupBy(F.year(pickup).alias("year"), F.month(pickup).alias("month"))
            .agg(F.count(flag).alias("trips"), F.count(F.when(flag == "Y", F.lit(1))).alias("shared"))
            .withColumn("shared_rate", F.try_divide(F.col("shared"), F.col("trips"))))


FEE_MONTHLY_COMPANY_SQL = """
WITH t AS (
  SELECT CAST(year(pickup_datetime) AS INTEGER) AS year, CAST(month(pickup_datetime) AS INTEGER) AS month,
    CASE WHEN hvfhs_license_num = 'HV0003' THEN 'Uber' WHEN hvfhs_license_num = 'HV0005' THEN 'Lyft'
         ELSE 'Others' END AS company, tips,
    coalesce(base_passenger_fare, 0) + coalesce(tolls, 0) + coalesce(bcf, 0) + coalesce(sales_tax, 0)
      + coalesce(congestion_surcharge, 0) + coalesce(airport_fee, 0) + coalesce(tips, 0) AS total_fee
  FROM hail_trips)
SELECT year, month, company, count(*) AS trips, sum(total_fee) AS fee_sum, sum(total_fee) / count(*) AS fee_avg,
       coalesce(sum(tips), 0) AS tips_sum,
       count(*) FILTER (WHERE tips > 0) / nullif(count(tips), 0) AS tipped_share
FROM t GROUP BY ALL"""
SHARED_RIDE_RATE_MONTHLY_SQL = """
SELECT CAST(year(pickup_datetime) AS INTEGER) AS year, CAST(month(pickup_datetime) AS INTEGER) AS month,
       count(shared_request_flag) AS trips, count(*) FILTER (WHERE shared_request_flag = 'Y') AS shared,
       count(*) FILTER (WHERE shared_request_flag = 'Y') / nullif(count(shared_request_flag), 0) AS shared_rate
FROM hail_trips GROUP BY ALL"""


def wait_time_monthly(raw: DataFrame) -> DataFrame:
    """How long passengers wait, per company and pickup month.

    ``wait`` is request to pickup, ``board`` is the driver's arrival to pickup,
    both in whole wall-clock seconds over rows that have both times; negative
    values from broken clocks stay in, so the means expose them.
    """
    pickup = F.col("pickup_datetime")
    wait = seconds_between(F.col("request_datetime"), pickup)
    board = seconds_between(F.col("on_scene_datetime"), pickup)
    return (raw.groupBy(F.year(pickup).alias("year"), F.month(pickup).alias("month"),
                        company_label(F.col("hvfhs_license_num")).alias("company"))
            .agg(F.count(F.lit(1)).alias("trips"), F.count(wait).alias("wait_trips"),
                 F.avg(wait).alias("avg_wait_seconds"), F.max(wait).alias("max_wait_seconds"),
                 F.count(board).alias("arrival_trips"), F.avg(board).alias("avg_board_seconds")))


HAIL_WAIT_TIME_MONTHLY_SQL = """
WITH t AS (
  SELECT CAST(year(pickup_datetime) AS INTEGER) AS year, CAST(month(pickup_datetime) AS INTEGER) AS month,
    CASE WHEN hvfhs_license_num = 'HV0003' THEN 'Uber' WHEN hvfhs_license_num = 'HV0005' THEN 'Lyft'
         ELSE 'Others' END AS company,
    epoch_us(pickup_datetime) // 1000000 - epoch_us(request_datetime) // 1000000 AS wait,
    epoch_us(pickup_datetime) // 1000000 - epoch_us(on_scene_datetime) // 1000000 AS board
  FROM hail_trips)
SELECT year, month, company, count(*) AS trips, count(wait) AS wait_trips, avg(wait) AS avg_wait_seconds,
       max(wait) AS max_wait_seconds, count(board) AS arrival_trips, avg(board) AS avg_board_seconds
FROM t GROUP BY ALL"""


COMPANY_MONTH = ["year", "month", "company"]
_COMPANY_MONTH_SQL = """SELECT CAST(year(pickup_datetime) AS INTEGER) AS year,
  CAST(month(pickup_datetime) AS INTEGER) AS month,
  CASE WHEN hvfhs_license_num = 'HV0003' THEN 'Uber' WHEN hvfhs_license_num = 'HV0005' THEN 'Lyft'
       ELSE 'Others' END AS company"""


def _answered(raw: DataFrame, asked: str, got: str, count: str, share: str) -> DataFrame:
    """Trips with the flag ``asked``, those of them with ``got`` too, and their share."""
    wish = F.col(asked) == "Y"
    return (add_trip_columns(raw).groupBy(*COMPANY_MONTH)
            .agg(F.count_if(wish).alias("requests"), F.count_if(wish & (F.col(got) == "Y")).alias(count))
            .withColumn(share, F.try_divide(F.col(count), F.col("requests"))))


def wav_service_monthly(raw: DataFrame) -> DataFrame:
    """Requests for a wheelchair-accessible vehicle and how many got one."""
    return _answered(raw, "wav_request_flag", "wav_match_flag", "served", "served_share")


def shared_match_rate_monthly(raw: DataFrame) -> DataFrame:
    """Requests for a shared ride and how many were matched with another passenger."""
    return _answered(raw, "shared_request_flag", "shared_match_flag", "matched", "match_rate")


def driver_pay_share_monthly(raw: DataFrame) -> DataFrame:
    """What drivers get of the passengers' fares, tips aside, over trips that state both."""
    paid = add_trip_columns(raw.where("driver_pay IS NOT NULL AND base_passenger_fare IS NOT NULL"))
    return (paid.groupBy(*COMPANY_MONTH)
            .agg(F.count(F.lit(1)).alias("trips"), F.sum("base_passenger_fare").alias("fare_sum"),
                 F.sum(F.col("driver_pay") - F.coalesce("tips", F.lit(0.0))).alias("pay_sum"))
            .withColumn("pay_share", F.try_divide(F.col("pay_sum"), F.col("fare_sum"))))


WAV_SERVICE_MONTHLY_SQL = f"""{_COMPANY_MONTH_SQL}, count(*) FILTER (WHERE wav_request_flag = 'Y') AS requests,
  count(*) FILTER (WHERE wav_request_flag = 'Y' AND wav_match_flag = 'Y') AS served, served / nullif(requests, 0)
FROM hail_trips GROUP BY ALL"""
SHARED_MATCH_RATE_MONTHLY_SQL = f"""{_COMPANY_MONTH_SQL}, count(*) FILTER (WHERE shared_request_flag = 'Y') AS requests,
  count(*) FILTER (WHERE shared_request_flag = 'Y' AND shared_match_flag = 'Y') AS matched, matched / nullif(requests, 0)
FROM hail_trips GROUP BY ALL"""
DRIVER_PAY_SHARE_MONTHLY_SQL = f"""{_COMPANY_MONTH_SQL}, count(*) AS trips, sum(base_passenger_fare) AS fare_sum,
  sum(driver_pay - coalesce(tips, 0)) AS pay_sum, pay_sum / nullif(fare_sum, 0) AS pay_share
FROM hail_trips WHERE driver_pay IS NOT NULL AND base_passenger_fare IS NOT NULL GROUP BY ALL"""
