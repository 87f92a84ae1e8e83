"""Training queries: labels, class balance, split, hashing, fitting, tuning,
model choice and scoring of the 2020 schedule."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType)

from ..functions.labels import check_outcome
from ..functions.metrics import auc_lead, grouped_auc, weighted_accuracy
from ..operators import cleaning, features, model
from ..session import shared_dir
from ..sources import results as store
from ..sources.raw import read_table
from ..spec import (COMPACT_FEATURES, FLIGHT_FEATURES, FLIGHT_KEY, OUTCOMES, SERVING_COLUMNS,
                    FeatureSpec, GridPoint, default_grid)
from . import history

QUALITY_SCHEMA = StructType([
    StructField("outcome", StringType()), StructField("train_rows", LongType()),
    StructField("test_rows", LongType()), StructField("test_auc", DoubleType()),
])

TUNING_SCHEMA = StructType([
    StructField("outcome", StringType()), StructField("elastic_net", DoubleType()),
    StructField("fit_intercept", BooleanType()), StructField("max_iter", IntegerType()),
    StructField("reg_param", DoubleType()), StructField("mean_auc", DoubleType()),
    StructField("best", BooleanType()),
])

CHOICE_SCHEMA = StructType([
    StructField("outcome", StringType()), StructField("baseline_train_auc", DoubleType()),
    StructField("baseline_test_auc", DoubleType()), StructField("tuned_train_auc", DoubleType()),
    StructField("tuned_test_auc", DoubleType()), StructField("chosen", StringType()),
])


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled, positive and negative history rows per outcome."""
    return features.class_counts(history.cleaned_history(spark, data_dir))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per outcome and label: labelled rows and the weight that balances the classes."""
    return features.class_weight_table(history.cleaned_history(spark, data_dir))


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cleaned history row's flight key and side of the 80/20 split."""
    cleaned = history.cleaned_history(spark, data_dir)
    return cleaned.select(*FLIGHT_KEY, features.in_train().alias("in_train"))


def hash_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven flight attributes of each history row and their hashed slots."""
    cols = list(FLIGHT_FEATURES.categorical)
    rows = features.hash_features(history.cleaned_history(spark, data_dir).select(*cols))
    indices, values = features.vector_parts("features")
    return rows.select(*cols, indices.alias("indices"), values.alias("values"))


def labelled_history(spark: SparkSession, data_dir: str, outcome: str = "weather") -> DataFrame:
    """Cleaned history rows that carry ``outcome``'s label, with the label."""
    outcome = check_outcome(outcome)
    return features.with_label(history.cleaned_history(spark, data_dir), outcome)


def fit_quality(spark: SparkSession, cleaned: DataFrame, outcomes: Sequence[str],
                spec: FeatureSpec = FLIGHT_FEATURES, key=FLIGHT_KEY) -> DataFrame:
    """Per outcome: train and test rows and the baseline's test AUC.

    The outcomes' baselines are fitted concurrently (each fit is its own
    Spark job) and all test AUCs come from one grouped, exact AUC job.
    """
    prepared = model.prepare(cleaned, outcomes, spec, key)
    try:
        sets = [prepared.training_set(o) for o in outcomes]
        with ThreadPoolExecutor(max_workers=len(sets)) as pool:
            fitted = list(pool.map(model.fit_baseline, sets))
        scored = None
        for ts, m in zip(sets, fitted):
            part = model.score(m, ts.test).select(F.lit(ts.outcome).alias("outcome"),
                                                  model.positive_probability().alias("score"), "label")
            scored = part if scored is None else scored.unionByName(part)
        aucs = {r["outcome"]: (r["rows"], r["auc"])
                for r in grouped_auc(scored, ["outcome"], "score", "label").collect()}
        rows = [(ts.outcome, ts.train_rows, *aucs.get(ts.outcome, (0, None))) for ts in sets]
    finally:
        prepared.release()
    return spark.createDataFrame(rows, QUALITY_SCHEMA)


def fit_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per outcome: the class-weighted baseline's train and test rows and test AUC."""
    return fit_quality(spark, history.cleaned_history(spark, data_dir), OUTCOMES)


def fit_classifier_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The baseline on the narrower layout: airports by id, no flight number,
    split by row."""
    compact = history.load_compact_layout(spark, data_dir)
    row_key = features.row_key_column(compact.columns)
    return fit_quality(spark, compact, ("delay", "weather"), COMPACT_FEATURES, row_key)


def tune_classifier(spark: SparkSession, data_dir: str, grid: Sequence[GridPoint] | None = None) -> DataFrame:
    """Per outcome and grid point: mean three-fold validation AUC and the best point."""
    grid = default_grid() if grid is None else grid
    cleaned = history.cleaned_history(spark, data_dir)
    prepared = model.prepare(cleaned, OUTCOMES)
    rows = []
    try:
        for outcome in OUTCOMES:
            result = model.tune(prepared.training_set(outcome), grid)
            rows += model.tuning_rows(outcome, result)
    finally:
        prepared.release()
    return spark.createDataFrame(rows, TUNING_SCHEMA)


def candidates(ts: model.TrainingSet, grid: Sequence[GridPoint]):
    """The baseline and the tuned model of one outcome."""
    return model.fit_baseline(ts), model.tune(ts, grid).best_model


def choose(ts: model.TrainingSet, grid: Sequence[GridPoint]):
    """Fit baseline and tuned models, compare their AUCs, return (row, chosen model)."""
    baseline, tuned = candidates(ts, grid)
    aucs = {(r["model"], r["split"]): r["auc"] for r in
            model.scored_auc({"baseline": baseline, "tuned": tuned},
                             {"train": ts.train, "test": ts.test}).collect()}
    b_test, t_test = aucs[("baseline", "test")], aucs[("tuned", "test")]
    chosen = "baseline" if (b_test is not None and t_test is not None and b_test > t_test) else "tuned"
    row = (ts.outcome, aucs[("baseline", "train")], b_test, aucs[("tuned", "train")], t_test, chosen)
    return row, (baseline if chosen == "baseline" else tuned)


def choose_model(spark: SparkSession, data_dir: str, grid: Sequence[GridPoint] | None = None) -> DataFrame:
    """Per outcome: baseline and tuned AUC on both sides, and the model chosen."""
    grid = default_grid() if grid is None else grid
    cleaned = history.cleaned_history(spark, data_dir)
    prepared = model.prepare(cleaned, OUTCOMES)
    try:
        rows = [choose(prepared.training_set(o), grid)[0] for o in OUTCOMES]
    finally:
        prepared.release()
    return spark.createDataFrame(rows, CHOICE_SCHEMA)


def model_choice_confidence(spark: SparkSession, data_dir: str,
                            grid: Sequence[GridPoint] | None = None) -> DataFrame:
    """Per outcome: how much better the tuned model ranks the test flights than the
    baseline, and the range in which that lead lies for other draws of test flights."""
    grid = default_grid() if grid is None else grid
    cleaned = history.cleaned_history(spark, data_dir)
    prepared = model.prepare(cleaned, OUTCOMES, extra=("fl_date",))
    scored = None
    try:
        for outcome in OUTCOMES:
            ts = prepared.training_set(outcome)
            baseline, tuned = candidates(ts, grid)
            rows = ts.test.withColumn("flight", F.xxhash64(*FLIGHT_KEY))
            for name, fitted in (("baseline", baseline), ("tuned", tuned)):
                rows = model.score(fitted, rows).withColumn(name, model.positive_probability()).drop(
                    "rawPrediction", "probability", "prediction")
            part = rows.select(F.lit(outcome).alias("outcome"), "flight", "label", "baseline", "tuned")
            scored = part if scored is None else scored.unionByName(part)
        # Kept in the shared checkpoint folder, because the report reads it twice.
        report = auc_lead(scored.checkpoint(), ["outcome"], "tuned", "baseline", "label", "flight")
    finally:
        prepared.release()
    return report.select("outcome", F.col("rows").alias("test_rows"), "difference", "low", "high",
                         F.coalesce((F.col("low") > 0) | (F.col("high") < 0), F.lit(False)).alias("clear"))


def holdout_auc_by_month(spark: SparkSession, data_dir: str,
                         grid: Sequence[GridPoint] | None = None) -> DataFrame:
    """Per outcome and calendar month: how well the chosen model ranks held-out
    flights of that month, to see in which season it ranks worse."""
    grid = default_grid() if grid is None else grid
    cleaned = history.cleaned_history(spark, data_dir).withColumn("fl_month", F.month("fl_date"))
    prepared = model.prepare(cleaned, OUTCOMES, extra=("fl_month",))
    scored = None
    try:
        for outcome in OUTCOMES:
            ts = prepared.training_set(outcome)
            part = model.score(choose(ts, grid)[1], ts.test).select(
                F.lit(outcome).alias("outcome"), F.col("fl_month").alias("month"),
                model.positive_probability().alias("score"), "label")
            scored = part if scored is None else scored.unionByName(part)
        report = grouped_auc(scored, ["outcome", "month"], "score", "label")
        rows = report.select("outcome", "month", F.col("rows").alias("test_rows"), "positives", "auc").collect()
    finally:
        prepared.release()
    return spark.createDataFrame(
        rows, "outcome string, month int, test_rows long, positives long, auc double")


BACKTEST_SCHEMA = StructType([
    StructField("outcome", StringType()), StructField("test_year", IntegerType()),
    StructField("train_rows", LongType()), StructField("test_rows", LongType()),
    StructField("positives", LongType()), StructField("auc", DoubleType()),
])


def backtest_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per outcome and year: how well the baseline trained on all earlier years
    ranks that year's flights, as it is used when next year's schedule is scored."""
    return backtest(spark, history.cleaned_history(spark, data_dir), OUTCOMES)


def backtest(spark: SparkSession, cleaned: DataFrame, outcomes: Sequence[str],
             spec: FeatureSpec = FLIGHT_FEATURES) -> DataFrame:
    """One row per outcome and flight year but the first: labelled rows of the
    earlier years and of the year, the year's positives, and the AUC there of the
    baseline fitted to the earlier years.

    Class weights come from the earlier years too. ``auc`` is null when either
    side lacks one of the two classes. Only counts per year, models and
    the report itself reach the driver.
    """
    dated = cleaned.withColumn("fl_year", F.year("fl_date")).where(F.col("fl_year").isNotNull())
    hashed, _ = model.hashed_rows(dated, outcomes, spec, ("fl_year",))
    try:
        labels = {o: F.col(f"_label_{o}") for o in outcomes}
        per_year = hashed.groupBy("fl_year").agg(
            *[F.count_if(y.isin(0, 1)).alias(f"{o}__rows") for o, y in labels.items()],
            *[F.count_if(y == 1).alias(f"{o}__pos") for o, y in labels.items()]).orderBy("fl_year").collect()
        partitions = model.partitions_for(hashed)

        sides = {}
        for o in outcomes:
            train_rows = train_pos = 0
            for earlier, year in zip(per_year, per_year[1:]):
                train_rows, train_pos = train_rows + earlier[f"{o}__rows"], train_pos + earlier[f"{o}__pos"]
                sides[o, year["fl_year"]] = (train_rows, train_pos, year[f"{o}__rows"], year[f"{o}__pos"])

        def scored(side: tuple[str, int]) -> DataFrame:
            outcome, year = side
            train_rows, train_pos, _, _ = sides[side]
            rows = hashed.where(labels[outcome].isin(0, 1)).withColumn("label", labels[outcome])
            fitted = model.fit_rows(rows.where(F.col("fl_year") < year), 1.0 - train_pos / train_rows, partitions)
            return model.score(fitted, rows.where(F.col("fl_year") == year)).select(
                F.lit(outcome).alias("outcome"), "fl_year", model.positive_probability().alias("score"), "label")

        rankable = [s for s, (n, pos, m, hits) in sides.items() if 0 < pos < n and 0 < hits < m]
        aucs = {}
        if rankable:
            # Each fit keeps blocks of its training rows, so only a few run at once.
            with ThreadPoolExecutor(max_workers=len(outcomes)) as pool:
                parts = reduce(DataFrame.unionByName, pool.map(scored, rankable))
            aucs = {(r["outcome"], r["fl_year"]): r["auc"]
                    for r in grouped_auc(parts, ["outcome", "fl_year"], "score", "label").collect()}
    finally:
        hashed.unpersist()
    rows = [(o, year, n, m, hits, aucs.get((o, year))) for (o, year), (n, _, m, hits) in sides.items()]
    return spark.createDataFrame(rows, BACKTEST_SCHEMA)


def chosen_models(cleaned: DataFrame, outcomes: Sequence[str],
                  grid: Sequence[GridPoint] | None = None) -> dict:
    """The chosen model of each outcome as a pipeline that scores cleaned rows."""
    grid = default_grid() if grid is None else grid
    prepared = model.prepare(cleaned, outcomes)
    try:
        out = {}
        for outcome in outcomes:
            ts = prepared.training_set(outcome)
            out[outcome] = model.as_pipeline(ts, choose(ts, grid)[1])
        return out
    finally:
        prepared.release()


def _predict(spark: SparkSession, data_dir: str, outcomes: Sequence[str], grid, root: str | None) -> DataFrame:
    root = root or f"{shared_dir(spark)}/results-{uuid.uuid4().hex}"
    fitted = chosen_models(history.cleaned_history(spark, data_dir), outcomes, grid)
    target = cleaning.clean_records(read_table(spark, data_dir, "target_flights"))
    for outcome in outcomes:
        rows = model.serving_rows(fitted[outcome].transform(target))
        store.write_results(rows.withColumn("outcome", F.lit(outcome)), root)
    return store.read_results(spark, root)


def predict_risk(spark: SparkSession, data_dir: str, outcome: str = "delay",
                 grid: Sequence[GridPoint] | None = None, root: str | None = None) -> DataFrame:
    """Score every 2020 schedule row for one outcome, replace that outcome's rows
    in the result store under ``root`` and read them back in the serving layout."""
    outcome = check_outcome(outcome)
    return store.select_outcome(_predict(spark, data_dir, [outcome], grid, root), outcome).select(*SERVING_COLUMNS)


def predict_all_outcomes(spark: SparkSession, data_dir: str, grid: Sequence[GridPoint] | None = None,
                         root: str | None = None) -> DataFrame:
    """Score the schedule for all three outcomes over one cleaned input, store
    each outcome's rows under ``root`` and read the store back."""
    return _predict(spark, data_dir, OUTCOMES, grid, root).select("outcome", *SERVING_COLUMNS)


ACCURACY_SCHEMA = StructType([
    StructField("outcome", StringType()), StructField("train_rows", LongType()),
    StructField("accuracy", DoubleType()), StructField("weighted_accuracy", DoubleType()),
])


def baseline_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per outcome: the baseline's training accuracy, plain and class-weighted.

    The weighted figure counts each row with its class weight, so both
    classes matter equally; it is the accuracy a weighted model reports for
    its own training rows.
    """
    cleaned = history.cleaned_history(spark, data_dir)
    prepared = model.prepare(cleaned, OUTCOMES)
    rows = []
    try:
        for outcome in OUTCOMES:
            ts = prepared.training_set(outcome)
            scored = model.score(model.fit_baseline(ts), ts.train)
            acc = scored.agg(weighted_accuracy(scored, "label").alias("a"),
                             weighted_accuracy(scored, "label", weight="weight").alias("w")).first()
            rows.append((outcome, ts.train_rows, acc["a"], acc["w"]))
    finally:
        prepared.release()
    return spark.createDataFrame(rows, ACCURACY_SCHEMA)


DRIVER_COLUMNS = ("outcome", "feature", "value", "slot", "coefficient", "rows")


def risk_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """What drives each outcome's score: per outcome, every carrier, airport,
    flight number, month, day and weekday value of the training rows with
    the baseline's coefficient for it (positive raises the risk) and the
    number of training rows carrying it."""
    cleaned = history.cleaned_history(spark, data_dir)
    prepared = model.prepare(cleaned, OUTCOMES)
    out = None
    try:
        for outcome in OUTCOMES:
            ts = prepared.training_set(outcome)
            drivers = model.coefficients(ts, model.fit_baseline(ts)).select(
                F.lit(outcome).alias("outcome"), *DRIVER_COLUMNS[1:])
            out = drivers if out is None else out.unionByName(drivers)
        # Written to the shared checkpoint folder before the cached training
        # rows are released, so the result does not recompute them.
        return out.checkpoint(eager=True)
    finally:
        prepared.release()
