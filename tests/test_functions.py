import datetime as dt

import pytest
from pyspark.sql import functions as F

from flightrisk.functions import labels, text


def one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_text_to_int(spark):
    values = ["1.00", "12.90", "-7.00", "-0.50", " 5 ", "+3", "007", "n/a", "", None, "1 2",
              "99999999999", "1.", ".5", "1e3"]
    assert one_column(spark, values, text.text_to_int) == [
        1, 12, -7, 0, 5, 3, 7, None, None, None, None, None, None, None, None]


def test_parse_date_prefix(spark):
    values = ["2017-04-12T00:00:00", "2019-02-15", "2019-02-29", "2020-02-29",
              "4/23/2018 12:00:00 AM", "not-a-date", None, "2019-2-15", ""]
    assert one_column(spark, values, text.parse_date_prefix) == [
        dt.date(2017, 4, 12), dt.date(2019, 2, 15), None, dt.date(2020, 2, 29),
        None, None, None, None, None]


def test_date_from_parts(spark):
    rows = [(2019, 2, 29), (2020, 2, 29), (2020, 13, 1), (2020, None, 5), (2020, 4, 31),
            (0, 1, 1), (2019, 12, 31)]
    df = spark.createDataFrame(rows, "y int, m int, d int")
    got = [r[0] for r in df.select(text.date_from_parts("y", "m", "d")).collect()]
    assert got == [None, dt.date(2020, 2, 29), None, None, None, None, dt.date(2019, 12, 31)]


def test_flight_number_rule(spark):
    values = ["738", "0738", "12345", " 738", "738\n", "", None, "73a", "1"]
    assert one_column(spark, values, text.is_flight_number) == [
        True, True, False, False, False, False, False, False, True]


def test_normalise_flight_number(spark):
    values = ["0738", "000", " 12 ", "0", "", None]
    assert one_column(spark, values, text.normalise_flight_number) == ["738", "0", "12", "0", "", None]


def test_weather_label(spark):
    rows = [(5, 1), (0, 1), (None, 0), (None, 1), (None, None), (-3, 1)]
    df = spark.createDataFrame(rows, "weather_delay int, arr_del15 int")
    assert [r[0] for r in df.select(labels.weather_label()).collect()] == [1, 0, 0, None, None, None]


def test_resolve_outcome_choice(spark):
    values = ["delay", "weather", "cancellation", None, "delayed", "Delay ", "DELAY"]
    assert one_column(spark, values, labels.resolve_outcome_choice) == [
        "delay", "weather", "cancellation", "delay", None, None, None]


def test_check_outcome_rejects_other_text():
    assert labels.check_outcome(None) == "delay"
    with pytest.raises(ValueError):
        labels.check_outcome("delay; drop table x")
