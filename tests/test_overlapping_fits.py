"""Tests that independent model fits run concurrently to use idle cores, within the cache memory budget."""

from types import SimpleNamespace

import pytest

from formbook.models.examples import ROW_BYTES, choose_fit_parallelism


def make_fake_session(cores):
    return SimpleNamespace(sparkContext=SimpleNamespace(defaultParallelism=cores))


@pytest.mark.parametrize(("cores", "rows"), [(8, 700_000), (12, 2_300_000)])
def test_fits_using_all_cores_still_run_concurrently(cores, rows):
    assert choose_fit_parallelism(make_fake_session(cores), rows) == 4


def test_small_fits_run_concurrently_and_large_fits_run_serially():
    assert [
        choose_fit_parallelism(make_fake_session(8), rows)
        for rows in (0, 1_000, 12_000_000)
    ] == [16, 16, 1]


@pytest.mark.parametrize("row_bytes", [ROW_BYTES, 650, 1_800])
@pytest.mark.parametrize("rows", [700_000, 2_000_000, 4_000_000, 70_000_000])
def test_concurrent_fits_stay_within_per_core_cache_budget(rows, row_bytes):
    parallelism = choose_fit_parallelism(make_fake_session(12), rows, row_bytes)
    assert parallelism == 1 or parallelism * rows * row_bytes <= 12 * 320_000_000
