"""Tests for learned and iterative models against brute-force references, synthetic ground truth and held-out days."""

import itertools
import random
from dataclasses import replace
from datetime import date, timedelta
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from heliofleet import Fleet
from heliofleet.learning import factors, flag_risk, power, regression, shifts
from heliofleet.operators.recalibration import refit_capacity_without_flags
from heliofleet.queries import model
from heliofleet.queries.readings import LABEL_READINGS_SQL
from heliofleet.scaling import limits
from tests.compare import assert_same_rows, run_sql
from tests.helpers import (
    assert_size_estimate_is_bounded,
    make_time,
    make_fleet,
    make_df,
    collect_sorted,
    session_options,
)

DAY_TOTALS_SCHEMA = "day date, plant_id bigint, inverter_id string, actual_kwh double, expected_kwh double"
FIRST_DAY = date(2024, 5, 1)


def reference_refit(readings):
    inverter_days = readings.groupby(["inverter_id", "day"])
    actual_sum, unit_sum = (
        inverter_days[column].transform("sum", min_count=1)
        for column in ("ac_power", "unit")
    )
    calibration_mask = readings.calibrates
    capacities = []
    while True:
        capacities.append(
            np.quantile((readings.ac_power / readings.unit)[calibration_mask], 0.9)
        )
        flagged_mask = (actual_sum / (capacities[-1] * unit_sum)).round(3) < 0.75
        if (calibration_mask & flagged_mask).sum() in (0, calibration_mask.sum()):
            n_flagged = len(readings[flagged_mask].groupby(["inverter_id", "day"]))
            return (
                capacities[0],
                capacities[-1],
                len(capacities) - 1,
                calibration_mask.sum(),
                n_flagged,
            )
        calibration_mask = calibration_mask & ~flagged_mask


def test_refit_matches_reference_implementation(spark, data_root, awkward_dir):
    sql = f"""
        SELECT *, reading_time::DATE AS day, {model.UNIT_OUTPUT_SQL} AS unit,
               coalesce({model.IS_CALIBRATION_SQL}, false) AS calibrates
        FROM ({LABEL_READINGS_SQL}) WHERE irradiation > 0
    """
    refit_counts = set()
    for data_dir in (str(data_root / "sf0.01"), awkward_dir):
        plant_groups = run_sql(sql, data_dir).to_pandas().groupby("plant_id")
        expected = [
            (plant, *reference_refit(readings))
            for plant, readings in plant_groups
            if readings.calibrates.any()
        ]
        actual = collect_sorted(model.refit_capacity_without_flags(spark, data_dir))
        assert actual == [pytest.approx(row, rel=1e-12) for row in expected]
        refit_counts |= {row[3] for row in expected}
    assert max(refit_counts) > 1


def test_refit_iterates_until_no_new_days_are_flagged(spark):
    # Day n has one low-power calibration reading, and its ratio drops below the threshold once n readings are excluded.
    high_powers = [1000 * (2 + step) for step in range(30)]
    capacities = [
        np.quantile([1] * (8 - n_excluded) + high_powers, 0.9)
        for n_excluded in range(9)
    ]
    readings = [
        (1, "strong", make_time("00:00") + timedelta(minutes=step), 1, kw)
        for step, kw in enumerate(high_powers)
    ]
    readings.append((1, "strong", make_time("12:00"), 0.5, 1e6))
    for day, capacity in enumerate(capacities[:8], start=2):
        readings += [
            (1, "weak", make_time("12:00", day), 1, 1),
            (1, "weak", make_time("13:00", day), 0.5, 0.749 * 1.5 * capacity),
        ]
    refitted_df = refit_capacity_without_flags(make_fleet(spark, readings).day_sums)
    assert collect_sorted(refitted_df) == [
        pytest.approx((1, capacities[0], capacities[8], 8, 30, 8))
    ]
    assert_size_estimate_is_bounded(refitted_df)


def test_least_squares_recovers_coefficients_and_returns_null_for_degenerate_fits(
    spark,
):
    def make_readings(plant, temperatures, kw_per_irradiation):
        irradiations = [0.7 + 0.05 * slot for slot in range(len(temperatures))]
        slots = enumerate(zip(irradiations, temperatures))
        return [
            (
                make_time(f"1{slot}:00"),
                plant,
                "ok",
                irradiation,
                t,
                irradiation * kw_per_irradiation(t),
            )
            for slot, (irradiation, t) in slots
        ]

    rows = [
        *make_readings(1, [30, 45.5, 100], lambda t: 800 * (1 - 0.003 * (t - 25))),
        *make_readings(1, [327.6], lambda t: 5),
        *make_readings(2, [41.3, 41.3, 41.3], lambda t: 800),
        *make_readings(3, [31, 47], lambda t: 3 * (t - 25)),
    ]
    measures = "irradiation double, module_temp double, ac_power double"
    schema = f"reading_time timestamp_ntz, plant_id bigint, status string, {measures}"
    assert collect_sorted(regression.fit_plant_model(make_df(spark, schema, rows))) == [
        pytest.approx((1, 3, 800, -0.003, 0), abs=1e-10),
        (2, 3, None, None, None),
        (3, 2, None, None, None),
    ]


def assert_factors_balance(factors_df):
    fit = factors_df.toPandas()
    assert (fit.inverter_factor > 0).all() and (fit.day_factor > 0).all()
    assert np.allclose(
        fit.fitted_kwh,
        fit.expected_kwh * fit.inverter_factor * fit.day_factor,
        rtol=1e-12,
    )
    assert (fit.groupby("plant_id").day_factor.max() == 1).all()
    for keys, factor in (
        ("inverter_id", "inverter_factor"),
        (["plant_id", "day"], "day_factor"),
    ):
        groups = fit.groupby(keys)
        assert (groups[factor].nunique() == 1).all()
        assert np.allclose(
            groups.fitted_kwh.sum(), groups.actual_kwh.sum(), rtol=1e-9, atol=0
        )


@pytest.mark.parametrize("group_rows", ["200000", "30", "4"])
def test_factors_converge_for_chains_disconnected_components_and_single_rows(
    spark, monkeypatch, group_rows
):
    rng = random.Random(1)
    chain_keys = [
        (1, f"chain {number}", day)
        for number in range(40)
        for day in (number, number + 1)
    ]
    disconnected_keys = [
        (2, inverter, day)
        for inverters, days in (("ab", (0, 1)), ("cde", (5, 6)))
        for inverter in inverters
        for day in days
    ]
    rows = [
        (
            FIRST_DAY + timedelta(day),
            plant,
            inverter,
            rng.uniform(1, 3000),
            rng.uniform(500, 2000),
        )
        for plant, inverter, day in [*chain_keys, *disconnected_keys, (3, "alone", 0)]
    ]
    excluded_rows = [(FIRST_DAY, 3, "dead", 0, 5), (FIRST_DAY, 4, "unrated", 5, None)]
    iteration_spy = Mock(wraps=factors._next_factors)
    monkeypatch.setattr(factors, "_next_factors", iteration_spy)
    with session_options(spark, {limits.GROUP_ROWS: group_rows}):
        factors_df = factors.fit_inverter_day_factors(
            make_df(spark, DAY_TOTALS_SCHEMA, rows + excluded_rows)
        )
    assert factors_df.count() == len(rows) and iteration_spy.call_count < 24
    assert_factors_balance(factors_df)


def test_distributed_and_single_task_fits_produce_same_factors(spark, awkward_dir):
    totals_df = Fleet.read(spark, awkward_dir).day_totals
    single_task_df = factors.fit_inverter_day_factors(totals_df)
    with session_options(spark, {limits.GROUP_ROWS: "30"}):
        distributed_df = factors.fit_inverter_day_factors(totals_df)
    assert_factors_balance(distributed_df)
    assert_same_rows(distributed_df, single_task_df)


def test_large_plant_with_replaced_inverters_converges_in_few_iterations(
    spark, monkeypatch
):
    rng = random.Random(3)
    rows = [
        (
            FIRST_DAY + timedelta(day),
            1,
            str(number),
            rng.uniform(500, 1000),
            rng.uniform(900, 1100),
        )
        for number in range(40)
        for day in (range(31) if number % 2 else range(30, 60))
    ]
    iteration_spy = Mock(wraps=factors._next_factors)
    monkeypatch.setattr(factors, "_next_factors", iteration_spy)
    with session_options(spark, {limits.GROUP_ROWS: "100"}):
        assert_factors_balance(
            factors.fit_inverter_day_factors(make_df(spark, DAY_TOTALS_SCHEMA, rows))
        )
    assert 0 < iteration_spy.call_count < 20


def test_power_model_excludes_test_days_from_training_and_handles_unseen_inverters(
    spark,
):
    def predict(test_power):
        train_rows = [
            (1, "old", make_time("12:00"), 1, 100),
            (1, "old", make_time("12:15"), 1, 0),
            (2, "big", make_time("12:00"), 1, 300),
        ]
        inverters = enumerate(["old", "new", "unseen"], start=1)
        test_rows = [
            (plant, inverter, make_time("12:00", day=2), 0.8, test_power)
            for plant, inverter in inverters
        ]
        predictions_df = power.predict_expected_power(
            make_fleet(spark, train_rows + test_rows).scored, FIRST_DAY + timedelta(1)
        )
        return dict(collect_sorted(predictions_df, "inverter_id", "predicted_ac"))

    assert (
        predict(50)
        == predict(5000)
        == pytest.approx({"old": 80, "new": 240, "unseen": 160})
    )


@pytest.fixture(scope="module")
def large_fleet(spark, data_root):
    return Fleet.read(spark, str(data_root / "sf0.1"))


def test_flag_risk_meets_auc_and_calibration_thresholds_on_held_out_days(large_fleet):
    predictions_df = flag_risk.predict_next_day_flags(large_fleet.daily_performance)
    labelled = predictions_df.dropna().toPandas()
    positive_scores, negative_scores = (
        labelled.risk[labelled.flagged_next_day == label].to_numpy()
        for label in (True, False)
    )
    auc = (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2
    assert (
        auc > 0.75
        and abs(labelled.risk.mean() - labelled.flagged_next_day.mean()) < 0.07
    )
    assert flag_risk.evaluate_ranking(predictions_df).first().auc == pytest.approx(auc)


def test_flag_risk_does_not_leak_future_data(large_fleet):
    daily_df = large_fleet.daily_performance
    first_test_day = daily_df.selectExpr("max(day) - 4").first()[0]
    perturbed_ratio = when(col("day") > first_test_day, 0.1).otherwise(
        col("performance_ratio")
    )
    risk_dfs = [
        flag_risk.predict_next_day_flags(df)
        .where(col("day") <= first_test_day)
        .drop("flagged_next_day")
        for df in (daily_df, daily_df.withColumn("performance_ratio", perturbed_ratio))
    ]
    assert collect_sorted(risk_dfs[0].select("day").distinct()) == [(first_test_day,)]
    assert_same_rows(*risk_dfs)


def test_flag_risk_defaults_to_fifty_percent_without_training_data(spark):
    readings = [
        (1, "a", make_time("12:00", day), 1, kw)
        for day, kw in ((1, 100), (2, 0), (4, 0))
    ]
    daily_df = make_fleet(spark, readings).daily_performance
    predictions_df = flag_risk.predict_next_day_flags(daily_df).selectExpr(
        "day(day)", "flagged_next_day", "risk"
    )
    assert collect_sorted(predictions_df) == [
        (1, True, 0.5),
        (2, None, 0.5),
        (4, None, 0.5),
    ]


def test_segmentation_cost_matches_brute_force_minimum():
    def compute_cost(values, segments):
        return sum(
            values[segments == n].var() * (segments == n).sum() + 0.01
            for n in set(segments)
        )

    rng = np.random.default_rng(1)
    for size in [1, 2, *[8] * 30]:
        values = rng.choice([0.8, 0.9, 1e9], size, p=[0.45, 0.5, 0.05]) + rng.normal(
            0, 0.04, size
        )
        segmentations = (
            np.cumsum([1, *start_flags])
            for start_flags in itertools.product((0, 1), repeat=size - 1)
        )
        min_cost = min(compute_cost(values, segments) for segments in segmentations)
        assert compute_cost(
            values, shifts.find_optimal_segments(values, 0.01)
        ) == pytest.approx(min_cost, abs=1e-9)


def test_level_shifts_detect_pv_string_failure_and_repair_across_outages_and_missing_days(
    spark,
):
    power_by_day = {1: 100, 2: 100, 3: 0, 4: 100, 5: 80, 7: 80, 8: 100}
    fleet = make_fleet(
        spark,
        [(1, "a", make_time("12:00", day), 1, kw) for day, kw in power_by_day.items()],
    )
    shifts_df = shifts.detect_inverter_level_shifts(fleet.day_totals)
    assert collect_sorted(
        shifts_df.selectExpr(
            "day(first_day)", "day(last_day)", "n_days", "mean_ratio", "round(shift, 9)"
        )
    ) == [
        (1, 4, 3, 1, None),
        (5, 7, 2, 0.8, -0.2),
        (8, 8, 1, 1, 0.2),
    ]
