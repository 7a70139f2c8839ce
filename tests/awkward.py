"""Synthetic edge-case tables with far more data quality issues than real data.

Every column has nulls, non-finite and boundary values. Names differ only in case, whitespace or
Unicode normalization. The data is skewed toward one race, one horse, one trainer and one duplicate group.
"""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta

from formbook.schema import PRE_RACE_FIELDS

EDGE_CASE_NAMES = [
    "",
    " ",
    "nan",
    "Unknown",
    "Ros\u00e9",
    "Rose\u0301",
    "rose",
    "Rose ",
    'Say "Go", Jo',
]
EDGE_CASE_NAMES += ["\uffee", "\N{HORSE}", "a|b", "x\\y"]
EDGE_CASE_TIMES = [
    None,
    "",
    "TBA",
    "31/02/2024 10:00",
    "02/13/2024 10:00",
    " 1/2/2024 10:00",
]
EDGE_CASE_TIMES += ["1/2/2024 24:00", "1/2/2024 9:05:60"]
MISSING_VALUES = [None, math.nan, math.inf, -math.inf]
INVALID_PRICES = [0.0, -1.0, *MISSING_VALUES]
LARGE_RACE_ID = 2**40


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    results = _runners(rng, range(1, 46), 2023)
    new_runners = _runners(rng, range(44, 56), 2024)
    cards = [{name: row[name] for name in PRE_RACE_FIELDS} for row in new_runners]
    cards += [
        {**cards[0], "horse": "Newcomer", "going": "Frozen", "course": "New Course"}
    ]
    return {
        "race_results": [
            {"row_id": 3 * index - 50, **row} for index, row in enumerate(results)
        ],
        "race_cards": cards,
        "result_feed": _make_result_feed(rng, rng.sample(results, 60) + new_runners),
        "forecasts": _make_forecasts(rng, results + new_runners),
        "price_quotes": _make_quotes(rng, new_runners),
    }


def _runners(rng: random.Random, race_ids: range, year: int) -> list[dict]:
    def maybe_replace(value, edge_cases, rate=0.03):
        return rng.choice(edge_cases) if rng.random() < rate else value

    def sample_float(*choices):
        return maybe_replace(float(rng.choice(choices)), MISSING_VALUES)

    horses = EDGE_CASE_NAMES + [f"Horse {n}" for n in range(45)]
    rows = []
    for race_id in [*race_ids, LARGE_RACE_ID]:
        field_size = (
            110 if race_id == LARGE_RACE_ID else rng.choice([1, 2, 4, 5, 7, 10])
        )
        race_time = (
            f"{rng.randint(1, 3)}/{rng.choice([1, 3, 6, 9, 12])}/{year + race_id % 2} "
        )
        race_time += rng.choice(["2:30", "11:59:59", "12:00", "17:00", "21:00"])
        race = {
            "race_time": maybe_replace(race_time, EDGE_CASE_TIMES, 0.1),
            "course": rng.choice(EDGE_CASE_NAMES[:6]),
            "going": rng.choice(["Good", "good", "Soft", "Soft ", ""]),
            "distance_label": rng.choice(["5f", "1m"]),
            "distance_yards": rng.choice([0, 1100, 1320, 1321, 2200, 2201, 4400, 4401]),
            "runners": maybe_replace(field_size, [0, field_size + 1], 0.1),
        }
        for position in range(1, field_size + 1):
            row = {
                "race_id": race_id,
                **{
                    name: maybe_replace(value, [None], 0.015)
                    for name, value in race.items()
                },
                "horse": maybe_replace(
                    f"Extra {position}" if field_size > 10 else rng.choice(horses),
                    ["Unnamed"],
                    0.2,
                ),
                "jockey": maybe_replace(rng.choice(EDGE_CASE_NAMES[:5]), [None]),
                "trainer": maybe_replace(
                    rng.choice(["Big Yard"] * 8 + EDGE_CASE_NAMES), [None]
                ),
                "prize": sample_float(0, 1500.5, 3000, 250_000),
                "age": maybe_replace(rng.randint(2, 5), [None]),
                "speed_previous_run": sample_float(0, 60, 70, 70, 81.5, 100),
                "speed_2nd_previous_run": sample_float(-60, 0, 65, 70),
                "nmfplto": sample_float(0, 0.1, 0.2, 0.3, 0.3333, 0.875),
                "market_odds_previous_run": sample_float(1.01, 4, rng.uniform(2, 50)),
                "market_odds_2nd_previous_run": sample_float(0, 4, 7.5),
                "trainer_rating": sample_float(0, 2.25, 2.5, rng.uniform(1, 4)),
                "jockey_rating": sample_float(2.1, 2.2, 2.3),
                "days_since_last_run": sample_float(-1, 0, 14, 14.5, 30, 90, 365, 366),
                "sire_rating": sample_float(0.1),
                "damsire_rating": sample_float(-2, -1e-7, 0, 3),
                "mean_runners": sample_float(8, 9.5),
                "finish_position": maybe_replace(position, [None, 1], 0.08),
                "starting_price": maybe_replace(
                    rng.choice([1.5, 3.0, 3.0, 11.0]),
                    INVALID_PRICES,
                    0.3 / field_size**1.5,
                ),
                "time_secs": sample_float(60, 61.25),
                "pds_beaten": None,
                "nmfp": maybe_replace(
                    round(1 - position / field_size, 4),
                    [0.2, 0.3, *MISSING_VALUES],
                    0.2,
                ),
            }
            rows.append(row)
            if rng.random() < 0.08:
                rows.append(
                    {
                        **row,
                        **rng.choice(
                            [{}, {"starting_price": 5.0}, {"race_time": None}]
                        ),
                    }
                )
    rows += [rows[7]] * 60
    rng.shuffle(rows)
    return rows


def _make_result_feed(rng: random.Random, runners: list[dict]) -> list[dict]:
    messages = []
    for runner in runners + rng.choices(runners, k=150):
        withdrawn = rng.random() < 0.2
        payload = (
            {"race_id": runner["race_id"], "horse": runner["horse"]}
            if withdrawn
            else dict(runner)
        )
        if not withdrawn and rng.random() < 0.5:
            payload |= {
                "finish_position": rng.randint(1, 3),
                "distance_yards": rng.choice([1000, 3000, None]),
            }
        sent_at = datetime(2025, 3, 1, 23, 30) + timedelta(
            hours=rng.choice([0, 1, 30, 700])
        )
        messages.append({"sent_at": sent_at, "withdrawn": withdrawn, **payload})
    return _add_ids_and_duplicates(rng, messages, "message_id")


def _make_forecasts(rng: random.Random, runners: list[dict]) -> list[dict]:
    def sample_score(forecaster: str) -> float | None:
        if forecaster == "wild" and rng.random() < 0.15:
            return rng.choice([-0.01, 1.25, 900.0, -900.0, *MISSING_VALUES])
        score_by_forecaster = {
            "silent": 0.0,
            "flat": 0.25,
            "": rng.random(),
            "wild": rng.choice([0.0, 0.2, 0.2, 0.5, 1.0]),
        }
        return score_by_forecaster[forecaster]

    forecasts = [
        {
            "forecaster": name,
            "race_id": runner["race_id"],
            "horse": runner["horse"],
            "raw_prob": sample_score(name),
        }
        for name in ("", "wild", "flat", "silent")
        for runner in runners
        if rng.random() < 0.9
    ]
    forecasts += [
        {"forecaster": name, "race_id": 3, "horse": "Misspelt", "raw_prob": 0.4}
        for name in ("wild", "lost")
    ]
    rng.shuffle(forecasts)
    return forecasts


def _make_quotes(rng: random.Random, runners: list[dict]) -> list[dict]:
    timestamps = [
        datetime(2023, 12, 31),
        datetime(2024, 1, 1, 12),
        datetime(2024, 6, 2, 17),
        datetime(2026, 1, 1),
    ]
    quotes = [
        {
            "race_id": runner["race_id"],
            "horse": runner["horse"],
            "odds": (
                rng.choice(INVALID_PRICES)
                if rng.random() < 0.05
                else rng.choice([2.0, 4.5, 9.0])
            ),
            "quoted_at": rng.choice(timestamps),
        }
        for runner in rng.choices(runners, k=3 * len(runners))
    ]
    return _add_ids_and_duplicates(rng, quotes, "quote_id")


def _add_ids_and_duplicates(
    rng: random.Random, rows: list[dict], id_column: str
) -> list[dict]:
    rng.shuffle(rows)
    rows_with_ids = [{id_column: row_id, **row} for row_id, row in enumerate(rows, 1)]
    return rows_with_ids + rng.choices(rows_with_ids, k=25)
