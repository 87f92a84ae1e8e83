from collections import defaultdict

from pyspark.sql import functions as F

from flightrisk.operators import features
from flightrisk.spec import FLIGHT_FEATURES, FeatureSpec


def murmur3_32(data: bytes, seed: int = 42) -> int:
    """Plain MurmurHash3 x86 32-bit, written out for the test."""
    c1, c2, mask = 0xCC9E2D51, 0x1B873593, 0xFFFFFFFF
    h = seed & mask
    n = len(data)
    body = n - n % 4

    def mix(k):
        k = (k * c1) & mask
        k = ((k << 15) | (k >> 17)) & mask
        return (k * c2) & mask

    for i in range(0, body, 4):
        h ^= mix(int.from_bytes(data[i:i + 4], "little"))
        h = ((h << 13) | (h >> 19)) & mask
        h = (h * 5 + 0xE6546B64) & mask
    tail = data[body:]
    if tail:
        h ^= mix(int.from_bytes(tail, "little"))
    h ^= n
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & mask
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & mask
    h ^= h >> 16
    return h - (1 << 32) if h & 0x80000000 else h


def brute_force(row, names, width=262144):
    slots = defaultdict(float)
    for name in names:
        value = row[name]
        if value is not None:
            slots[murmur3_32(f"{name}={value}".encode("utf-8")) % width] += 1.0
    return sorted(slots.items())


def test_hashed_slots_match_brute_force(spark):
    rows = [
        (2, 15, 5, "UA", "738", "SEA", "DEN"),
        (12, 1, 7, "ua ", "0738", "SEA", None),
        (None, None, None, None, None, None, None),
        (1, 31, 1, "DL", "1204", "Zürich", "ATL"),
    ]
    names = list(FLIGHT_FEATURES.categorical)
    df = spark.createDataFrame(rows, "month int, day_of_month int, day_of_week int, op_unique_carrier string, "
                                     "op_carrier_fl_num string, origin string, dest string")
    idx, vals = features.vector_parts("features")
    out = features.hash_features(df).select(*names, idx.alias("i"), vals.alias("v")).collect()
    for r in out:
        assert list(zip(r["i"], r["v"])) == brute_force(r, names)
        assert sum(r["v"]) == sum(r[n] is not None for n in names)


def test_pinned_slots(spark):
    df = spark.createDataFrame([(2, "SEA")], "month int, origin string")
    idx, vals = features.vector_parts("features")
    spec = FeatureSpec(categorical=("month", "origin"))
    r = features.hash_features(df, spec).select(idx.alias("i"), vals.alias("v")).first()
    assert list(zip(r["i"], r["v"])) == [(19487, 1.0), (76116, 1.0)]


def test_split_laws(spark, data_root):
    cleaned = spark.read.parquet(f"{data_root}/sf0.01/ontime_history.parquet")
    from flightrisk.operators.cleaning import clean_records
    rows = clean_records(cleaned).select("fl_date", "op_unique_carrier", "op_carrier_fl_num", "origin")
    a = rows.withColumn("in_train", features.in_train())
    b = rows.repartition(13).withColumn("in_train", features.in_train())
    key = ["fl_date", "op_unique_carrier", "op_carrier_fl_num", "origin"]
    joined = a.groupBy(*key).agg(F.countDistinct("in_train").alias("sides"))
    assert joined.where("sides > 1").count() == 0
    assert a.exceptAll(b).count() == 0
    share = a.agg(F.avg(F.col("in_train").cast("double"))).first()[0]
    assert abs(share - 0.8) < 0.01


def test_history_slots_match_brute_force(spark, data_root):
    from flightrisk.plans import training

    rows = training.hash_features(spark, f"{data_root}/sf0.001").collect()
    names = list(FLIGHT_FEATURES.categorical)
    assert len(rows) > 1000
    for r in rows:
        assert list(zip(r["indices"], r["values"])) == brute_force(r, names)
