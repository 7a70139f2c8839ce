"""Speed adjusted for the going (ground conditions)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formbook.features.runner import SPEED_COLUMNS, recent_speed
from formbook.functions.numeric import finite_or_null, safe_divide
from formbook.operators.joins import lookup
from formbook.schema import require_columns
from formbook.sources.small import broadcast_if_small

GOING_INPUTS = ("going", *SPEED_COLUMNS)
GOING_FEATURES = ("going_factor", "adjusted_speed_going")


def fit_going_factors(runners: DataFrame) -> DataFrame:
    """Build a lookup table of mean recent speed per going.

    ``going`` has very low cardinality, so this uses an aggregation and a lookup join instead of a window.
    """
    require_columns(runners, GOING_INPUTS, "the input of the going factors")
    factor = finite_or_null(F.avg(recent_speed())).alias("going_factor")
    return broadcast_if_small(
        runners.where(F.isnotnull("going")).groupBy("going").agg(factor)
    )


def with_going_adjustment(runners: DataFrame, factors: DataFrame) -> DataFrame:
    """Add the going factor and the runner's recent speed divided by it; both are null for an unseen going."""
    return lookup(runners, factors, ["going"]).withColumn(
        "adjusted_speed_going", safe_divide(recent_speed(), "going_factor")
    )
