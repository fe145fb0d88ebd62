"""Tests that compare approximate aggregates and samples with exact results."""

import math

import numpy as np
import pytest

from heliofleet.queries import feeds, model, readings
from tests.compare import run_sql
from tests.helpers import collect_sorted


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, data_root, awkward_dir):
    return str(data_root / "sf0.01") if request.param == "sample" else awkward_dir


def assert_rank_is_close(estimate, values, quantile, rank_error=0.005):
    sorted_values = np.sort(values)
    min_rank = max(math.floor((quantile - rank_error) * len(sorted_values)), 1)
    max_rank = min(
        math.ceil((quantile + rank_error) * len(sorted_values)) + 1, len(sorted_values)
    )
    assert sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def test_approximate_capacity_is_within_rank_error(spark, data_dir):
    implied_by_plant = (
        run_sql(model.IMPLIED_CAPACITY_SQL, data_dir)
        .to_pandas()
        .groupby("plant_id")["implied_kw"]
    )
    estimates = collect_sorted(model.approx_plant_capacity(spark, data_dir))
    assert {plant: n for plant, n, _ in estimates} == implied_by_plant.size().to_dict()
    for plant, _, capacity in estimates:
        assert_rank_is_close(capacity, implied_by_plant.get_group(plant), 0.9)


def test_approximate_ratio_quantiles_are_within_rank_error(spark, data_dir):
    sql = f"""
        SELECT plant_id, ac_power / expected_ac AS ratio FROM ({model.SCORE_READINGS_SQL})
        WHERE irradiation > 0.1 AND expected_ac > 0 AND ac_power IS NOT NULL
    """
    exact = run_sql(sql, data_dir).to_pandas()
    estimates = collect_sorted(model.approx_ratio_quantiles(spark, data_dir))
    plant_keys = [("plant", plant) for plant in sorted(set(exact.plant_id))]
    assert [row[:2] for row in estimates] == [("fleet", None), *plant_keys]
    for _, plant, n_readings, *approx_quantiles in estimates:
        ratios = exact.ratio if plant is None else exact.ratio[exact.plant_id == plant]
        assert n_readings == len(ratios)
        for estimate, quantile in zip(approx_quantiles, (0.1, 0.5, 0.9)):
            assert_rank_is_close(estimate, ratios, quantile)


def test_approximate_coverage_is_within_three_percent(spark, data_dir):
    sql = f"""
        SELECT coalesce(day, 'all') AS scope, count(*),
               count(DISTINCT inverter_id), count(DISTINCT (reading_time, inverter_id))
        FROM (SELECT *, reading_time::DATE::VARCHAR AS day FROM ({feeds.CONFORM_GENERATION_SQL}))
        GROUP BY ROLLUP (day) ORDER BY scope
    """
    exact = [tuple(row.values()) for row in run_sql(sql, data_dir).to_pylist()]
    assert collect_sorted(feeds.approx_feed_coverage(spark, data_dir)) == [
        (scope, n_rows, *(pytest.approx(count, rel=0.03) for count in distinct_counts))
        for scope, n_rows, *distinct_counts in exact
    ]


def test_sample_contains_five_distinct_daylight_readings_per_plant(spark, data_dir):
    sample_df = readings.daylight_sample(spark, data_dir)
    sql = f"SELECT {', '.join(sample_df.columns)} FROM ({readings.LABEL_READINGS_SQL}) WHERE irradiation > 0"
    daylight_rows = {tuple(row.values()) for row in run_sql(sql, data_dir).to_pylist()}
    sampled_rows = collect_sorted(sample_df)
    assert set(sampled_rows) <= daylight_rows and len(set(sampled_rows)) == len(
        sampled_rows
    )
    assert sorted(row[1] for row in sampled_rows) == sorted(
        [*{row[1] for row in daylight_rows}] * 5
    )
