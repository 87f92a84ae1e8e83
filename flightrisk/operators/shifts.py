"""Months in which the delay rate of a route changed for good.

Delays follow the season, so each month is compared with the usual rate of
its calendar month over all routes. A route's level is its delayed flights
divided by those that are usual. The months are cut into stretches of one
level each, at the cuts that explain the counts best, where each cut must
earn more than a fixed penalty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUTE = ("origin", "dest")
# Log-likelihood that a cut must add: one in about 3,000 cuts between like months does so by chance.
PENALTY = 8.0
STRETCH_SCHEMA = ("origin string, dest string, stretch int, since date, until date, flights long, "
                  "delay_rate double, level double, is_current boolean")


def stretches(delayed: np.ndarray, usual: np.ndarray, penalty: float = PENALTY) -> list[int]:
    """Positions at which a new level starts, by dynamic programming over all cuts.

    Counts are taken as Poisson, with the usual count times the level of their
    stretch as mean. The result has the greatest likelihood after ``penalty`` for each cut.
    """
    d, u = np.concatenate([[0], np.cumsum(delayed)]), np.concatenate([[0], np.cumsum(usual)])
    best, start = np.zeros(len(d)), np.zeros(len(d), int)
    best[0] = penalty
    for end in range(1, len(d)):
        count, mean = d[end] - d[:end], u[end] - u[:end]
        gain = np.where(count > 0, count * np.log(np.maximum(count, 1) / np.maximum(mean, 1e-12)), 0.0)
        totals = best[:end] + gain - penalty
        start[end] = totals.argmax()
        best[end] = totals[start[end]]
    cuts, end = [], len(delayed)
    while end and start[end]:
        end = int(start[end])
        cuts.append(end)
    return cuts[::-1]


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for route in batch.itertuples(index=False):
            months = sorted(route.months, key=lambda m: m["month"])
            flights, delayed, usual = (np.array([m[c] for m in months], float) for c in ("flights", "delayed", "usual"))
            edges = [0, *stretches(delayed, usual), len(months)]
            for k, (a, b) in enumerate(zip(edges, edges[1:])):
                n, d, u = flights[a:b].sum(), delayed[a:b].sum(), usual[a:b].sum()
                rows.append((route.origin, route.dest, k, months[a]["month"], months[b - 1]["month"],
                             int(n), d / n, d / u, b == len(months)))
        yield pd.DataFrame(rows, columns=[c.split()[0] for c in STRETCH_SCHEMA.split(", ")])


def delay_levels(merged: DataFrame) -> DataFrame:
    """One row per route and stretch of months with one level: its first and last month,
    flights, delay rate and level. History before the current stretch no longer tells
    how late the route is now.

    Only flights with a known delay flag, a date and both airports count. A route
    whose rate never changed is one stretch. Flights are counted per route and month first,
    so what is cut has one entry per month, however busy the route.
    """
    known = merged.where(F.col("arr_del15").isin(0, 1) & F.col("dest").isNotNull() & F.col("fl_date").isNotNull())
    monthly = known.groupBy(*ROUTE, F.trunc("fl_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("flights"), F.sum("arr_del15").alias("delayed"))
    season = monthly.groupBy(F.month("month").alias("_season")).agg(
        (F.sum("delayed") / F.sum("flights")).alias("_rate"))
    # Twelve rows at most. A calendar month without a delay anywhere tells nothing.
    rated = monthly.join(season, F.month("month") == F.col("_season")).where(F.col("_rate") > 0)
    month = F.struct("month", "flights", "delayed", (F.col("flights") * F.col("_rate")).alias("usual"))
    return rated.groupBy(*ROUTE).agg(F.collect_list(month).alias("months")).mapInPandas(_cut, STRETCH_SCHEMA)
