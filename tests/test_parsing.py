"""Times and coordinates that look right but are not; all values are made up for the tests."""

from pyspark.sql import functions as F

from tripcraft.functions.calendar import epoch_seconds, parse_wallclock
from tripcraft.operators.bike_clean import classify_bike_lines


def test_fractions_before_1970_round_down(spark):
    rows = spark.sql("SELECT explode(array('1969-12-31 23:59:59.5', '1970-01-01 00:00:01.9', '1970-01-01')) AS t")
    assert [r[0] for r in rows.select(epoch_seconds(F.col("t").cast("timestamp_ntz"))).collect()] == [-1, 1, 0]


def test_a_line_break_after_the_time_is_not_a_time(spark):
    rows = spark.createDataFrame([("2021-03-01 10:00:00",), ("2021-03-01 10:00:00\r",), ("2021-03-01 10:00:00\n",)], "t string")
    assert [r[0] is None for r in rows.select(parse_wallclock(F.col("t"))).collect()] == [False, True, True]


def test_only_plain_numbers_are_coordinates(spark):
    texts = ["40.7", "-73.9", "1e1", "40.7f", "1d", "NaN", "Infinity", ""]
    line = "id,bike,2021-03-01 10:00:00,2021-03-01 10:05:00,a,1,b,2,{},1,2,3,member"
    lines = spark.createDataFrame([(line.format(t), "f.csv") for t in texts], "value string, source_file string")
    found = {r.start_lat_text: r.start_lat for r in classify_bike_lines(lines).collect()}
    assert found == {"40.7": 40.7, "-73.9": -73.9, "1e1": 10.0, "40.7f": None, "1d": None, "NaN": None,
                     "Infinity": None, "": None}
