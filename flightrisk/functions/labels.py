"""Outcome labels and the outcome names the lookup form accepts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..spec import DEFAULT_OUTCOME, OUTCOMES


def weather_label(weather_delay: str = "weather_delay", arr_del15: str = "arr_del15") -> Column:
    """1 when weather minutes are positive; 0 when they are zero, or absent on an
    on-time flight; otherwise null (unknown)."""
    w, a = F.col(weather_delay), F.col(arr_del15)
    return (F.when(w > 0, F.lit(1))
            .when(w == 0, F.lit(0))
            .when(w.isNull() & (a == 0), F.lit(0))
            .cast("int"))


def label_for(outcome: str) -> Column:
    """The training label of one outcome over cleaned history columns."""
    if outcome == "delay":
        return F.col("arr_del15").cast("int")
    if outcome == "cancellation":
        return F.col("cancelled").cast("int")
    if outcome == "weather":
        return weather_label()
    raise ValueError(f"unknown outcome {outcome!r}; expected one of {OUTCOMES}")


def check_outcome(outcome: str | None) -> str:
    """Resolve an outcome parameter: None means the default; other text must be
    one of the three outcomes exactly, so it can never act as a pattern or a
    table name."""
    if outcome is None:
        return DEFAULT_OUTCOME
    if outcome not in OUTCOMES:
        raise ValueError(f"unknown outcome {outcome!r}; expected one of {OUTCOMES}")
    return outcome


def resolve_outcome_choice(c: str | Column) -> Column:
    """The form's outcome choice as a stored outcome: exact names pass, null is
    the default, any other text (such as 'delayed' or 'Delay ') is null."""
    c = F.col(c) if isinstance(c, str) else c
    return (F.when(c.isNull(), F.lit(DEFAULT_OUTCOME))
            .when(c.isin(*OUTCOMES), c))
