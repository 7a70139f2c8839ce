"""Betting market transforms that remove the bookmaker's margin from prices.

The implied probabilities (1 / decimal odds) of a race sum to more than 1. The excess is the
*overround*, the bookmaker's margin; normalizing by the total gives probabilities that sum to 1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formbook.functions.calendar import (
    month_label,
    coalesce_unknown,
    parse_race_time,
    year_label,
)
from formbook.functions.numeric import ColumnOrName, safe_divide
from formbook.functions.probability import implied_probability, valid_odds, win_label
from formbook.operators.groups import Grouping, Groups, Step, apply_per_group
from formbook.operators.joins import latest_per_key, lookup
from formbook.operators.metrics import forecast_metrics
from formbook.racing.history import deduplicate_runners
from formbook.schema import ROW_KEYS, RUNNER_KEY

QUOTE_ORDER = ("quoted_at", "quote_id")


def is_fully_priced(odds_col: ColumnOrName) -> Column:
    """Return an aggregate expression that is true if every runner in the race has valid odds."""
    return F.bool_and(F.isnotnull(valid_odds(odds_col)))


def remove_margin(odds_col: str) -> Step:
    """Return a step that adds ``overround``, ``market_prob`` and ``fair_odds`` from each race's valid odds.

    ``is_priced`` flags races where every runner has valid odds. Odds are scaled by the race's minimum
    so that their reciprocals cannot overflow.
    """

    def step(runners: DataFrame, race_groups: Groups) -> DataFrame:
        weight = F.col("_shortest_odds") / valid_odds(odds_col)
        totals_df = race_groups.totals(
            runners,
            {
                "_shortest_odds": F.min(valid_odds(odds_col)),
                "is_priced": is_fully_priced(odds_col),
            },
        )
        market_cols = {
            "overround": safe_divide("_weights", "_shortest_odds") - 1,
            "market_prob": weight / F.col("_weights"),
            "fair_odds": safe_divide("_weights", weight),
        }
        weighted_df = race_groups.totals(totals_df, {"_weights": F.sum(weight)})
        return weighted_df.withColumns(market_cols).drop("_shortest_odds", "_weights")

    return step


def remove_margin_if_fully_priced(odds_col: str) -> Step:
    """Like :func:`remove_margin`, but ``market_prob`` is null unless every runner has valid odds."""

    def step(runners: DataFrame, race_groups: Groups) -> DataFrame:
        priced_df = remove_margin(odds_col)(runners, race_groups)
        return priced_df.withColumn(
            "market_prob", F.when(F.col("is_priced"), F.col("market_prob"))
        )

    return step


def compute_fair_prices(
    results: DataFrame, odds_col: str = "starting_price"
) -> DataFrame:
    """Compute margin-free probabilities and odds and flag each race's favourite, in a single shuffle."""

    def flag_favourite(runners: DataFrame, race_groups: Groups) -> DataFrame:
        favourite = F.min(F.when(F.col(odds_col) > 0, F.struct(odds_col, "row_id")))
        is_favourite = F.col("_shortest.row_id").eqNullSafe(F.col("row_id"))
        return race_groups.totals(runners, {"_shortest": favourite}).withColumn(
            "is_favourite", is_favourite
        )

    priced_df = apply_per_group(
        results.select(*ROW_KEYS, odds_col),
        ["race_id"],
        _deduplicate_step,
        remove_margin(odds_col),
        flag_favourite,
    )
    return priced_df.select(
        *RUNNER_KEY, "overround", "market_prob", "fair_odds", "is_favourite"
    )


def margins_by_course_and_month(results: DataFrame) -> DataFrame:
    """Compute the mean, minimum and maximum overround of fully priced races by course and month."""
    races_df = (
        deduplicate_runners(results)
        .groupBy("race_id")
        .agg(
            F.min_by(F.struct("course", "race_time"), "row_id").alias("first"),
            F.when(
                is_fully_priced("starting_price"),
                F.sum(implied_probability("starting_price")) - 1,
            ).alias("overround"),
        )
    )
    month = month_label(parse_race_time("first.race_time"))
    return races_df.groupBy(
        coalesce_unknown("first.course").alias("course"), month.alias("year_month")
    ).agg(
        F.count("*").alias("races"),
        F.count("overround").alias("priced_races"),
        F.avg("overround").alias("mean_overround"),
        F.min("overround").alias("min_overround"),
        F.max("overround").alias("max_overround"),
    )


def market_accuracy_by_year(results: DataFrame) -> DataFrame:
    """Evaluate how well starting prices predict the winners of fully priced races, by year."""

    def add_race_year(runners: DataFrame, race_groups: Groups) -> DataFrame:
        return race_groups.totals(runners, {"_start": F.min("time")}).withColumn(
            "year_label", year_label("_start")
        )

    projected_df = results.select(
        *ROW_KEYS,
        "starting_price",
        win_label().alias("target"),
        parse_race_time().alias("time"),
    )
    priced_df = apply_per_group(
        projected_df,
        ["race_id"],
        _deduplicate_step,
        remove_margin("starting_price"),
        add_race_year,
    ).where("is_priced")
    return forecast_metrics(
        priced_df, {"market_": "market_prob"}, tie_break="row_id", by=["year_label"]
    )


def get_latest_quotes_before_start(cards: DataFrame, quotes: DataFrame) -> DataFrame:
    """Join each runner to its latest quote at or before the start time, with nulls if there is none.

    A runner has one start time, so this as-of join is an equi-join followed by an aggregate.
    """
    runners = deduplicate_runners(
        cards.select(*ROW_KEYS, parse_race_time().alias("start"))
    ).drop("row_id")
    pre_race_quotes = (
        lookup(quotes, runners, RUNNER_KEY)
        .where(F.col("quoted_at") <= F.col("start"))
        .drop("start")
    )
    return runners.join(
        latest_per_key(pre_race_quotes, RUNNER_KEY, *QUOTE_ORDER),
        list(RUNNER_KEY),
        "left",
    )


def compute_market_at_start(cards: DataFrame, quotes: DataFrame) -> DataFrame:
    """Compute margin-free probabilities from each runner's latest quote as of the start time."""
    market_df = Grouping.of(cards, "race_id").apply(
        get_latest_quotes_before_start(cards, quotes), remove_margin("odds")
    )
    return market_df.select(
        *RUNNER_KEY,
        "quote_id",
        "quoted_at",
        valid_odds("odds").alias("odds"),
        "market_prob",
    )


def _deduplicate_step(runners: DataFrame, _: Groups) -> DataFrame:
    """Deduplicate runners as a per-group step, which reuses the shuffle by race."""
    return deduplicate_runners(runners)
