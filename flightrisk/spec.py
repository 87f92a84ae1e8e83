"""Column roles, outcomes, the serving layout and the default search grid."""

from __future__ import annotations

from dataclasses import dataclass

# The three outcomes a model is trained for, in the order jobs run them.
OUTCOMES = ("delay", "weather", "cancellation")
DEFAULT_OUTCOME = "delay"

# Raw on-time export: every column arrives as text, in this order.
RAW_HISTORY_COLUMNS = (
    "source_file", "loaded_at", "year", "month", "day_of_month", "day_of_week",
    "fl_date", "op_unique_carrier", "op_carrier_fl_num", "origin", "dest",
    "origin_airport_id", "dest_airport_id", "flights", "arr_delay",
    "weather_delay", "arr_del15", "cancelled", "diverted",
)

# Narrower export layout without dates, flight numbers, codes or cancellations.
RAW_COMPACT_COLUMNS = (
    "source_file", "year", "month", "day_of_month", "day_of_week",
    "op_unique_carrier", "flights", "origin_airport_id", "dest_airport_id",
    "weather_delay", "arr_del15",
)

# Numeric history columns that are typed as int on load.
INT_COLUMNS = (
    "year", "month", "day_of_month", "day_of_week",
    "weather_delay", "arr_del15", "cancelled",
)

# The cleaned, typed history (and schedule) layout.
CLEAN_COLUMNS = (
    "source_file", "loaded_at", "year", "month", "day_of_month", "day_of_week",
    "fl_date", "op_unique_carrier", "op_carrier_fl_num", "origin", "dest",
    "weather_delay", "arr_del15", "cancelled",
)

# A flight is identified by date, carrier, flight number and origin.
FLIGHT_KEY = ("fl_date", "op_unique_carrier", "op_carrier_fl_num", "origin")

# A scored flight in the result store is identified per outcome like this.
SCORED_FLIGHT_KEY = (
    "outcome", "date", "carrier", "flight_num", "origin_airport", "destination_airport",
)

ITINERARY = ("carrier", "flight_num", "origin_airport", "destination_airport")

# Serving rows: cleaned flight columns under the lookup's names, then the score.
SERVING_COLUMNS = (
    "year", "month", "day_of_month", "day_of_week", "date", "carrier", "flight_num",
    "origin_airport", "destination_airport", "weather_delay", "arrival_delay",
    "cancelled", "prediction", "probability",
)

# Cleaned column -> serving column.
SERVING_NAMES = {
    "year": "year", "month": "month", "day_of_month": "day_of_month",
    "day_of_week": "day_of_week", "fl_date": "date", "op_unique_carrier": "carrier",
    "op_carrier_fl_num": "flight_num", "origin": "origin_airport",
    "dest": "destination_airport", "weather_delay": "weather_delay",
    "arr_del15": "arrival_delay", "cancelled": "cancelled",
}

# The lookup never fetches more than this many rows or cells.
LOOKUP_ROW_CAP = 5000

# Hashing width of the feature vector.
NUM_FEATURES = 262144

# Seed of the train/test split.
SPLIT_SEED = 12345


@dataclass(frozen=True)
class FeatureSpec:
    """Which columns are hashed, and how.

    ``categorical`` columns contribute 1.0 to the slot of ``name=value``;
    ``numeric`` columns contribute their value to the slot of their name.
    """

    categorical: tuple[str, ...]
    numeric: tuple[str, ...] = ()
    num_features: int = NUM_FEATURES

    @property
    def columns(self) -> tuple[str, ...]:
        return self.numeric + self.categorical


# Flight preset: calendar fields and the itinerary as categories. Year and
# date are left out because a future year or date never occurs in training.
FLIGHT_FEATURES = FeatureSpec(
    categorical=("month", "day_of_month", "day_of_week", "op_unique_carrier",
                 "op_carrier_fl_num", "origin", "dest"),
)

# Compact layout preset: airports by numeric id, no flight number.
COMPACT_FEATURES = FeatureSpec(
    categorical=("month", "day_of_month", "day_of_week", "op_unique_carrier",
                 "origin_airport_id", "dest_airport_id"),
)


@dataclass(frozen=True)
class GridPoint:
    """One logistic-regression setting of the search grid."""

    elastic_net: float
    fit_intercept: bool
    max_iter: int
    reg_param: float


# Search grid: elastic-net mix x intercept x iteration cap x regularization,
# enumerated in this order (the first listed point wins ties).
GRID_ELASTIC_NET = (0.0, 0.5, 1.0)
GRID_FIT_INTERCEPT = (False, True)
GRID_MAX_ITER = (10, 100, 1000)
GRID_REG_PARAM = (0.01, 0.5, 2.0)


def default_grid() -> list[GridPoint]:
    return [
        GridPoint(e, i, m, r)
        for e in GRID_ELASTIC_NET
        for i in GRID_FIT_INTERCEPT
        for m in GRID_MAX_ITER
        for r in GRID_REG_PARAM
    ]
