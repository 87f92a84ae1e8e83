"""Queries over published risk scores and the lookup requests typed into the form."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.labels import resolve_outcome_choice as resolve_choice_expr
from ..functions.labels import label_for
from ..functions.metrics import binned_auc, classification_report
from ..operators import calibration, cleaning, features, lookup, merging, routes
from ..session import shared_dir
from ..sources import results as store
from ..sources import stored
from ..sources.raw import read_table
from ..spec import ITINERARY, OUTCOMES, SCORED_FLIGHT_KEY

# Parameters of the example lookups.
EXAMPLE_START = dt.date(2020, 2, 15)
EXAMPLE_END = dt.date(2020, 2, 29)
EXAMPLE_CHOICE = "cancellation"
EXAMPLE_CHOICE_START = dt.date(2020, 3, 1)
EXAMPLE_CHOICE_END = dt.date(2020, 6, 30)
EXAMPLE_OUTCOME = "weather"


def published(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "published_risk")


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "risk_requests")


def latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return merging.latest_scores(published(spark, data_dir))


def busiest_itinerary(results: DataFrame) -> tuple:
    """The itinerary with the most stored rows (ties to the smallest text), used
    as the example lookup. A top-1 over per-itinerary counts: one row reaches
    the driver."""
    counts = results.groupBy(*ITINERARY).agg(F.count(F.lit(1)).alias("_n"))
    row = counts.orderBy(F.col("_n").desc(), *[F.col(c).asc_nulls_first() for c in ITINERARY]).first()
    return tuple(row[c] for c in ITINERARY) if row else (None, None, None, None)


def latest_risk_per_flight(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Merge the published runs into the serving table, where each outcome and
    scheduled flight keeps the score of its newest run, and read it back."""
    table = table or f"{shared_dir(spark)}/serving-{uuid.uuid4().hex}"
    stored.merge_run_into_serving(spark, published(spark, data_dir), table)
    return stored.read_serving(spark, table)


def select_outcome(spark: SparkSession, data_dir: str, outcome: str = EXAMPLE_OUTCOME) -> DataFrame:
    """Every stored row of one outcome, repeats kept."""
    return store.select_outcome(published(spark, data_dir), outcome)


def filter_itinerary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows of the busiest itinerary, every outcome, repeats kept."""
    rows = published(spark, data_dir)
    itinerary = busiest_itinerary(rows)
    return lookup.filter_itinerary(rows, *itinerary).select(*lookup.LOOKUP_COLUMNS)


def filter_dates(spark: SparkSession, data_dir: str, start=EXAMPLE_START, end=EXAMPLE_END) -> DataFrame:
    """Stored rows dated after ``start`` and up to ``end``."""
    return lookup.filter_dates(published(spark, data_dir), start, end).select(*lookup.LOOKUP_COLUMNS)


def risk_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heatmap cells for every itinerary and outcome over all stored rows."""
    return lookup.risk_grid(published(spark, data_dir))


def limit_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 5,000 delay rows in date and itinerary order."""
    rows = store.select_outcome(published(spark, data_dir), "delay").select(*lookup.LOOKUP_COLUMNS)
    # The stated order, then the remaining columns so that the cut is fixed
    # even when rows tie on every stated column.
    order = [F.col(c).asc_nulls_first() for c in (
        "date", "carrier", "flight_num", "origin_airport", "destination_airport", "run_id",
        "probability", "day_of_week", "prediction")]
    return lookup.limit_rows(rows, order)


def plan_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-by-day delay risk of the busiest itinerary after 15 February 2020."""
    rows = published(spark, data_dir)
    return lookup.plan_trip(rows, "delay", *busiest_itinerary(rows), start=EXAMPLE_START, end=None)


def plan_trip_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-by-day cancellation risk of the busiest itinerary from March to June 2020."""
    rows = published(spark, data_dir)
    return lookup.plan_trip_by_choice(rows, EXAMPLE_CHOICE, *busiest_itinerary(rows),
                                      start=EXAMPLE_CHOICE_START, end=EXAMPLE_CHOICE_END)


def plan_trips_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk cells by day for every stored lookup request."""
    return lookup.plan_trips(requests(spark, data_dir), published(spark, data_dir))


def resolve_outcome_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored outcome each request's form choice maps to (null if none)."""
    return requests(spark, data_dir).select("request_id",
                                            resolve_choice_expr("outcome_choice").alias("outcome"))


def unanswered_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests that get no risk cells, with the first reason that applies."""
    return lookup.unanswered(requests(spark, data_dir), lookup.risk_cells(published(spark, data_dir)))


def top_requested_itineraries(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` itineraries looked up most often, after normalising the typing."""
    keys = lookup.REQUESTED_ITINERARY
    counts = (lookup.requested_itineraries(requests(spark, data_dir))
              .groupBy(*keys).agg(F.count(F.lit(1)).alias("requests")))
    top = counts.orderBy(F.col("requests").desc(), *[F.col(k).asc() for k in keys]).limit(n)
    # `top` holds at most n rows, so ranking them in one partition is bounded.
    w = Window.orderBy(F.col("requests").desc(), *[F.col(k).asc() for k in keys])
    return top.select(F.row_number().over(w).alias("rank"), *keys, "requests")


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per outcome and scoring run: flights scored, latest time, mean score,
    share predicted positive."""
    rows = published(spark, data_dir).distinct()
    return (rows.groupBy("outcome", "run_id")
                .agg(F.count(F.lit(1)).alias("rows"), F.max("scored_at").alias("scored_at"),
                     F.avg("probability").alias("mean_probability"),
                     F.avg("prediction").alias("positive_share")))


def run_to_run_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest score of each flight against the run before it."""
    return merging.run_changes(published(spark, data_dir))


def weekday_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean newest score per outcome, origin airport and weekday."""
    return (latest(spark, data_dir)
            .groupBy("outcome", "origin_airport", "day_of_week")
            .agg(F.count(F.lit(1)).alias("flights"), F.avg("probability").alias("probability")))


def riskiest_days_per_itinerary(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` dates with the highest newest delay score of each itinerary.

    The rank filter becomes a per-partition group limit before the shuffle,
    so each task ships at most ``k`` rows per itinerary.
    """
    rows = latest(spark, data_dir).where((F.col("outcome") == "delay") & F.col("probability").isNotNull())
    w = Window.partitionBy(*ITINERARY).orderBy(F.col("probability").desc(), F.col("date").asc())
    return (rows.select(*ITINERARY, F.row_number().over(w).alias("rank"), "date", "probability")
                .where(F.col("rank") <= k))


def probability_quantiles_approx(spark: SparkSession, data_dir: str, accuracy: int = 1000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of newest scores per outcome
    and origin (mergeable quantile sketches; rank error at most n / accuracy)."""
    rows = latest(spark, data_dir).where(F.col("probability").isNotNull())
    q = F.percentile_approx("probability", [0.5, 0.9, 0.99], accuracy)
    return (rows.groupBy("outcome", "origin_airport")
                .agg(F.count(F.lit(1)).alias("flights"), q.alias("_q"))
                .select("outcome", "origin_airport", "flights",
                        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                        F.col("_q")[2].alias("p99")))


def observed_labels(target: DataFrame) -> DataFrame:
    """Observed outcomes of cleaned schedule rows: one row per flight row and
    outcome with a known label (unpivoted in one pass)."""
    per_outcome = F.array(*[F.struct(F.lit(o).alias("outcome"), label_for(o).alias("label"))
                            for o in OUTCOMES])
    return (target.select("fl_date", "op_unique_carrier", "op_carrier_fl_num", "origin",
                          F.explode(per_outcome).alias("_o"))
                  .select("fl_date", "op_unique_carrier", "op_carrier_fl_num", "origin",
                          F.col("_o.outcome").alias("outcome"), F.col("_o.label").alias("label"))
                  .where(F.col("label").isNotNull()))


def scored_pairs(scores: DataFrame, target: DataFrame) -> DataFrame:
    """Published scores joined with the outcomes later observed for the same flights."""
    labels = observed_labels(target)
    s = scores.where(F.col("probability").isNotNull())
    cond = [s["outcome"] == labels["outcome"], s["date"] == labels["fl_date"],
            s["carrier"] == labels["op_unique_carrier"],
            s["flight_num"] == labels["op_carrier_fl_num"], s["origin_airport"] == labels["origin"]]
    return s.join(labels, cond, "inner").select(s["outcome"], "run_id", "probability", "prediction", "label")


def evaluate_published_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's published scores against outcomes observed later: AUC,
    accuracy and balanced accuracy per outcome and run, from one pass over
    the scored pairs."""
    target = cleaning.clean_records(read_table(spark, data_dir, "target_flights"))
    pairs = scored_pairs(published(spark, data_dir).distinct(), target)
    return classification_report(pairs, ["outcome", "run_id"], "probability", "label", "prediction")


def roc_auc_binned(spark: SparkSession, data_dir: str, bins: int = 10000) -> DataFrame:
    """Approximate AUC per outcome of the newest scores from binned scores."""
    target = cleaning.clean_records(read_table(spark, data_dir, "target_flights"))
    pairs = scored_pairs(latest(spark, data_dir), target)
    out = binned_auc(pairs, ["outcome"], "probability", "label", bins)
    return out.where(F.col("auc").isNotNull()).select("outcome", "rows", F.col("auc").alias("auc_approx"))


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per outcome and score decile: how often the event happened on flights later flown.

    Scores are reduced to their distinct values first. The values are ranged
    over the tasks and counted there, and only the tasks' totals are summed up
    across them, so no task sorts all scores of an outcome.
    """
    scores = latest(spark, data_dir).where(F.col("probability").isNotNull())
    target = cleaning.clean_records(read_table(spark, data_dir, "target_flights"))
    value = ["outcome", "probability"]
    seen = scored_pairs(scores, target).groupBy(*value).agg(
        F.count(F.lit(1)).alias("observed"), F.count_if(F.col("label") == 1).alias("events"))
    cells = scores.groupBy(*value).agg(F.count(F.lit(1)).alias("flights")).join(seen, value, "left")
    # Written once, so that both reads below see the same ranges.
    cells = cells.repartitionByRange(*value).withColumn("_part", F.spark_partition_id()).checkpoint()
    parts = cells.groupBy("outcome", "_part").agg(F.sum("flights").alias("_n"))
    order = Window.partitionBy("outcome").orderBy("_part")
    parts = parts.select("outcome", "_part", (F.sum("_n").over(order) - F.col("_n")).alias("_before"),
                         F.sum("_n").over(Window.partitionBy("outcome")).alias("_total"))
    within = Window.partitionBy("outcome", "_part").orderBy("probability")
    below = F.col("_before") + F.sum("flights").over(within) - F.col("flights")
    ranked = cells.join(parts, ["outcome", "_part"]).withColumn(
        "decile", (1 + F.floor(10 * below / F.col("_total"))).cast("int"))
    return ranked.groupBy("outcome", "decile").agg(
        F.sum("flights").alias("flights"), F.min("probability").alias("min_probability"),
        F.max("probability").alias("max_probability"),
        (F.sum(F.col("probability") * F.col("flights")) / F.sum("flights")).alias("mean_probability"),
        F.coalesce(F.sum("observed"), F.lit(0)).alias("observed"),
        F.coalesce(F.sum("events"), F.lit(0)).alias("events"),
        F.try_divide(F.sum("events"), F.sum("observed")).alias("event_rate"))


def expected_event_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event rate to expect behind each newest score.

    Models are trained with both classes weighted equally, so a score of one half
    means the outcome's usual rate. This undoes the weighting.
    """
    counts = features.class_counts(cleaning.clean_records(read_table(spark, data_dir, "ontime_history")))
    base = counts.select("outcome", F.try_divide("positives", "rows").alias("base_rate"))
    p, b = F.col("probability"), F.col("base_rate")
    return latest(spark, data_dir).join(base, "outcome", "left").select(
        "outcome", "date", "carrier", "flight_num", "origin_airport", "destination_airport", "probability",
        "base_rate", F.try_divide(p * b, p * b + (1 - p) * (1 - b)).alias("expected_rate"))


def safest_flights_per_request(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """For every lookup request, the ``n`` flights with the lowest newest score on
    the same route within the same dates, whatever the carrier.

    Only the ``n`` best flights of a route and day can be among them, so the others are
    dropped before the join. Equal requests are answered once.
    """
    asked = ["outcome", "origin_airport", "destination_airport", "start", "end"]
    route, best = asked[:3], [F.asc("probability"), F.asc_nulls_last("carrier"), F.asc_nulls_last("flight_num")]
    known = latest(spark, data_dir).where(F.col("date").isNotNull() & F.col("probability").isNotNull())
    daily = known.withColumn("_rank", F.row_number().over(Window.partitionBy(*route, "date").orderBy(*best)))
    c = daily.where(F.col("_rank") <= n).select(*route, "date", "carrier", "flight_num", "probability").alias("c")
    every = lookup.parsed_requests(requests(spark, data_dir)).select("request_id", *asked)
    r = every.select(*asked).distinct().alias("r")
    cond = [F.col(f"r.{k}") == F.col(f"c.{k}") for k in route]
    cond.append(lookup.date_range(F.col("c.date"), F.col("r.start"), F.col("r.end")))
    found = r.join(c, cond).select("r.*", "c.date", "c.carrier", "c.flight_num", "c.probability")
    order = Window.partitionBy(*asked).orderBy(best[0], "date", *best[1:])
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n).alias("f")
    e = every.alias("e")
    same = [F.col(f"e.{k}").eqNullSafe(F.col(f"f.{k}")) for k in asked]
    return e.join(ranked, same).select("request_id", "rank", "date", "f.carrier", "f.flight_num", "probability")


def lowest_risk_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every lookup request: the route with the lowest risk between its airports, with up
    to two stops, on the first day of its range. Requests without a route are left out."""
    asked = lookup.parsed_requests(requests(spark, data_dir)).select(
        "request_id", "outcome", F.date_add("start", 1).alias("date"), "origin_airport", "destination_airport")
    best = routes.lowest_risk_routes(asked, latest(spark, data_dir))
    trip = ["outcome", "date", "origin_airport", "destination_airport"]
    return asked.join(best, trip).select("request_id", *trip, "stops", "risk", "legs")


def calibrated_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest score of every flight with the rate at which such scores came true on flights since flown."""
    scores = latest(spark, data_dir)
    target = cleaning.clean_records(read_table(spark, data_dir, "target_flights"))
    curves = calibration.fit_curves(scored_pairs(scores, target), OUTCOMES)
    return calibration.apply_curves(scores, curves).select(*SCORED_FLIGHT_KEY, "probability", "event_rate")


def publish_results(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write the newest scores to a fresh store partitioned by outcome, replace
    the 'delay' outcome a second time, and read the whole store back."""
    root = root or f"{shared_dir(spark)}/published-{uuid.uuid4().hex}"
    rows = latest(spark, data_dir)
    store.write_results(rows, root)
    store.write_results(store.select_outcome(rows, "delay"), root)
    return store.read_results(spark, root).select(*merging.PUBLISHED_COLUMNS)
