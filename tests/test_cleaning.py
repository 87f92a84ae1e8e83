import os

import pytest
from pyspark.sql import functions as F

from flightrisk.operators import cleaning, features
from flightrisk.sources.raw import scan_csv
from flightrisk.spec import RAW_HISTORY_COLUMNS

COLUMNS = ("source_file", "loaded_at", "year", "month", "day_of_month", "day_of_week", "fl_date",
           "op_unique_carrier", "op_carrier_fl_num", "origin", "dest", "weather_delay", "arr_del15",
           "cancelled")

# Made-up export rows with the usual dirt: blank fields, 'n/a', a timestamped
# date, a leap day of a common year, zero-padded flight numbers.
DIRTY_CSV = """YEAR,MONTH,DAY_OF_MONTH,DAY_OF_WEEK,FL_DATE,OP_UNIQUE_CARRIER,OP_CARRIER_FL_NUM,ORIGIN,DEST,WEATHER_DELAY,ARR_DEL15,CANCELLED
2019,2,15,5,2019-02-15,UA,738,SEA,DEN,,0.00,0.00
2019,2,16,6,2019-02-16,UA,738,SEA,DEN,42.00,1.00,0.00
2019,2,17,7,2019-02-17,UA,738,SEA,DEN,0.00,1.00,0.00
2019,2,18,1,2019-02-18,UA,738,SEA,DEN,,,1.00
2019,7,4,4,2019-07-04,AA,0012,JFK,ATL,,0.00,0.00
2019,7,5,5,2019-07-05T00:00:00,AA,0012,JFK,ATL,,,0.00
2019,7,6,6,2019-07-06,DL,1204,,ATL,,0.00,0.00
2019,2,29,5,not-a-date,DL,1204,ORD,ATL,,n/a,0.00
2019,7,6,6,2019-07-06,DL,1204,,ATL,,0.00,0.00
"""


def write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as f:
        f.write(text)


def test_csv_scan_clean_and_count(spark, scratch):
    write(scratch, "ontime_2019_07.csv", DIRTY_CSV)
    raw = scan_csv(spark, scratch, COLUMNS)
    assert raw.count() == 9
    assert {r["source_file"] for r in raw.select("source_file").collect()} == {"ontime_2019_07.csv"}
    cleaned = cleaning.clean_records(raw)
    # The last row repeats an earlier one; the leap day of 2019 is rejected.
    assert cleaned.count() == 7
    assert cleaned.where(F.col("op_carrier_fl_num") == "0012").count() == 2
    counts = {r["outcome"]: (r["rows"], r["positives"], r["negatives"])
              for r in features.class_counts(cleaned).collect()}
    assert counts == {"delay": (5, 2, 3), "weather": (5, 1, 4), "cancellation": (7, 1, 6)}
    weights = {(r["outcome"], r["label"]): r["weight"] for r in features.class_weight_table(cleaned).collect()}
    assert weights[("delay", 1)] == pytest.approx(0.6)
    assert weights[("weather", 1)] == pytest.approx(0.8)
    rejects = cleaning.rejected_records(raw).collect()
    assert [(r["fl_date"], r["reason"]) for r in rejects] == [("not-a-date", "bad_date")]


def test_repeats_are_told_by_all_columns(spark):
    columns = ("source_file", "loaded_at", *RAW_HISTORY_COLUMNS[2:])
    row = dict.fromkeys(columns) | {"source_file": "a.csv", "fl_date": "2019-02-15", "op_carrier_fl_num": "738"}
    # Made-up rows: a value that moves to the next column, and texts that only type alike, are different rows.
    rows = [row | {"origin": "SEA"}, row | {"dest": "SEA"}, row | {"cancelled": "1"}, row | {"cancelled": "1.00"}]
    raw = spark.createDataFrame([tuple(r.values()) for r in rows * 3], ", ".join(f"{c} string" for c in columns))
    cleaned = cleaning.clean_records(raw)
    assert sorted((r.origin or "", r.dest or "", r.cancelled or 0) for r in cleaned.collect()) == [
        ("", "", 1), ("", "", 1), ("", "SEA", 0), ("SEA", "", 0)]
    report = cleaning.quality_report(raw).first()
    assert (report["rows"], report["repeated_rows"], report["rejected_rows"]) == (12, 8, 0)
    # Rows are dealt out before they are grouped, and a query shuffles only what it uses.
    plan = features.class_counts(cleaned)._jdf.queryExecution().executedPlan().toString()
    below = plan[plan.index("Exchange hashpartitioning(_row_hash"):]
    assert "Aggregate" not in below and " AS origin" not in below


def test_csv_header_in_another_order_fails(spark, scratch):
    header, *rows = DIRTY_CSV.splitlines()
    names = header.split(",")
    names[0], names[1] = names[1], names[0]
    write(scratch, "ontime_2019_08.csv", "\n".join([",".join(names), *rows]) + "\n")
    with pytest.raises(Exception):
        scan_csv(spark, scratch, COLUMNS).collect()


def test_quality_report_counts(spark, scratch):
    write(scratch, "ontime_2019_07.csv", DIRTY_CSV)
    report = cleaning.quality_report(scan_csv(spark, scratch, COLUMNS)).first()
    assert (report["rows"], report["repeated_rows"], report["rejected_rows"]) == (9, 1, 1)
    # Five February flights sit in the July file; the rejected leap day has no date.
    assert report["late_rows"] == 4
    assert report["null_arr_del15"] == 3


def test_select_drop_and_rename(spark):
    df = spark.createDataFrame([("1.00", None, "x"), ("0.00", "3", "y"), (None, "1", "z")],
                               "arr_del15 string, weather_delay string, origin string")
    assert cleaning.select_columns(df, ["origin", "arr_del15"]).columns == ["origin", "arr_del15"]
    assert cleaning.drop_unlabelled(df, ["arr_del15"]).count() == 2
    assert cleaning.drop_unlabelled(df, ["arr_del15", "weather_delay"]).count() == 1
    assert cleaning.rename_columns(df, ["a", "b", "c"]).columns == ["a", "b", "c"]
    with pytest.raises(ValueError):
        cleaning.rename_columns(df, ["a", "b"])
    typed = cleaning.cast_columns(df, ["arr_del15", "weather_delay"]).collect()
    assert [(r["arr_del15"], r["weather_delay"]) for r in typed] == [(1, None), (0, 3), (None, 1)]


def test_balance_ratio_and_single_class(spark):
    df = spark.createDataFrame([(1,), (0,), (0,), (0,), (None,)], "label int")
    assert features.balance_ratio(df) == pytest.approx(0.75)
    with pytest.raises(ValueError, match="single class"):
        features.balance_ratio(df.where("label = 0"))
