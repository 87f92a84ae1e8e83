import pytest
from pyspark.sql import functions as F
from flightrisk.plans import training
from flightrisk.spec import FeatureSpec

SPEC = FeatureSpec(categorical=("origin",))

# Made-up flights: three origins with different delay shares.
SHARES = {"SEA": (30, 70), "JFK": (10, 90), "ORD": (50, 50)}


def flights(spark, shares=SHARES):
    rows = []
    rid = 0
    for origin, (late, on_time) in shares.items():
        for label, n in ((1, late), (0, on_time)):
            for _ in range(n):
                rows.append((rid, origin, label, 0))
                rid += 1
    return spark.createDataFrame(rows, "rid long, origin string, arr_del15 int, cancelled int")


def test_backtest_trains_on_earlier_years_only(spark):
    # Made-up flights: late ones leave SEA until 2017 and JFK in 2018; 2019 has no late flight.
    rows = [(f"{year}-03-01", origin, int(late), 0)
            for year in (2016, 2017, 2018, 2019) for origin in ("SEA", "JFK") for i in range(20)
            for late in [year < 2019 and (i < 15) == (origin == ("JFK" if year == 2018 else "SEA"))]]
    df = spark.createDataFrame(rows, "fl_date string, origin string, arr_del15 int, cancelled int")
    df = df.withColumn("fl_date", F.to_date("fl_date"))
    got = [tuple(r) for r in training.backtest(spark, df, ["delay", "cancellation"], SPEC).collect()]
    assert sorted(got[:3]) == [("delay", 2017, 40, 40, 20, 0.75), ("delay", 2018, 80, 40, 20, 0.25),
                               ("delay", 2019, 120, 40, 0, None)]
    assert got[3:] == [("cancellation", y, n, 40, 0, None) for y, n in ((2017, 40), (2018, 80), (2019, 120))]
    assert training.backtest(spark, df.where("year(fl_date) = 2016"), ["delay"], SPEC).count() == 0
