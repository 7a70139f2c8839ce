"""Tests that every job expressible in SQL returns the same rows as its DuckDB reference query."""

import pytest

from formbook.catalog import jobs
from formbook.operators import groups
from formbook.operators.groups import HOT_GROUP_SETTING
from tests.support import assert_same_rows, run_sql, settings, discover_sql_statements

JOBS = jobs()
STATEMENTS = discover_sql_statements()

# Treat the skewed groups in the edge-case tables as hot, and stop AQE from coalescing their partitions.
LARGE_SCALE_SETTINGS = {
    HOT_GROUP_SETTING: 40,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.mark.parametrize("tables", ["small_data", "awkward_data", "empty_data"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_reference_sql(spark, request, tables, name):
    data = request.getfixturevalue(tables)
    assert_same_rows(JOBS[name](spark, data), run_sql(data, STATEMENTS[name]))


def test_all_groups_are_split_when_hot_group_limit_is_exceeded(
    spark, awkward_data, monkeypatch
):
    monkeypatch.setattr(groups, "_MAX_HOT_GROUPS", 0)
    monkeypatch.delattr(groups, "WholeGroups")
    with settings(spark, LARGE_SCALE_SETTINGS):
        name = "recent_form_and_streaks"
        assert_same_rows(
            JOBS[name](spark, awkward_data), run_sql(awkward_data, STATEMENTS[name])
        )
