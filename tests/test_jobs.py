import os
import uuid

from pyspark.sql import functions as F

from flightrisk import jobs
from flightrisk.operators import cleaning, merging
from flightrisk.sources.raw import read_table
from flightrisk.spec import CLEAN_COLUMNS

from .conftest import as_bag


def test_history_merged_in_deliveries_equals_one_merge(spark, data_root, scratch):
    raw = read_table(spark, os.path.join(data_root, "odd"), "ontime_history")
    cleaned = cleaning.clean_records(raw).persist()
    table = f"{scratch}/merged-{uuid.uuid4().hex}"
    cut = "2017-06-01"
    jobs.merge_into_history(spark, cleaned.where(F.col("loaded_at") < cut), table)
    jobs.merge_into_history(spark, cleaned.where(F.col("loaded_at") >= cut), table)
    # Merging the same rows again changes nothing.
    jobs.merge_into_history(spark, cleaned.where(F.col("loaded_at") >= cut), table)
    got = spark.read.parquet(table).select(*merging.MERGED_HISTORY_COLUMNS)
    expected = merging.merge_history(cleaned)
    assert as_bag(got.collect()) == as_bag(expected.collect())
    cleaned.unpersist()


def test_runs_merged_one_by_one_equal_latest(spark, data_root, scratch):
    scores = read_table(spark, os.path.join(data_root, "odd"), "published_risk")
    table = f"{scratch}/serving-{uuid.uuid4().hex}"
    runs = sorted(r[0] for r in scores.select("run_id").distinct().collect())
    for run in reversed(runs):  # arrival order must not matter
        jobs.merge_run_into_serving(spark, scores.where(F.col("run_id") == run), table)
    got = (spark.read.parquet(table).withColumn("outcome", F.col("outcome").cast("string"))
           .select(*merging.PUBLISHED_COLUMNS))
    assert as_bag(got.collect()) == as_bag(merging.latest_scores(scores).collect())
