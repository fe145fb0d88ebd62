"""Boundary tests for thresholds, rounding order and null handling."""

import itertools
import math
import random
from dataclasses import replace
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col

from heliofleet import Fleet, Settings
from heliofleet.operators import causes, gaps, losses, outages, shading, trends
from heliofleet.operators.readings import label_status
from heliofleet.tables import GENERATION, INVERTERS, WEATHER
from tests.compare import assert_same_rows
from tests.helpers import make_time, make_fleet, make_df, collect_sorted


def make_day_totals(spark, *inverter_rows):
    """Build one plant's daily totals from (inverter ID, actual kWh, expected kWh, hours down) tuples."""
    schema = "day date, plant_id bigint, inverter_id string, actual_kwh double, expected_kwh double, hours_down double"
    return make_df(
        spark, schema, [(date(2024, 5, 1), 1, *row) for row in inverter_rows]
    )


def test_status_defaults_to_ok(spark):
    cases = [
        (0.1, 0, "ok"),
        (0.11, 0, "down"),
        (0, 1, "suspect"),
        (-0.1, 1, "ok"),
        (0.5, None, "ok"),
        (None, 0, "ok"),
    ]
    cases.append((0.5, -1, "ok"))
    labelled_df = label_status(
        make_df(spark, "irradiation double, ac_power double, wanted string", cases)
    )
    assert collect_sorted(labelled_df.filter("NOT status <=> wanted")) == []


def test_flags_use_rounded_ratio_and_rounded_energies(spark):
    totals_df = make_day_totals(
        spark,
        ("just under", 749.4, 1000, 0.75),
        ("rounds up to the threshold", 749.6, 1000, 5),
        ("an hour down", 0.5, 2.4, 1),
        ("nothing expected", 0, 0, 5),
        ("no capacity", 0, None, 5),
    )
    flags_df = losses.flagged_days(losses.daily_performance(totals_df))
    assert collect_sorted(
        flags_df, "inverter_id", "performance_ratio", "lost_kwh", "reason"
    ) == [
        ("an hour down", 0.208, 1, "downtime"),
        ("just under", 0.749, 251, "underperforming"),
    ]


def test_rounds_half_up_regardless_of_summation_order(spark):
    sums = {a + b + c for a, b, c in itertools.permutations([0.1, 0.3, 4.1])}
    assert min(sums) < 4.5 <= max(sums)
    daily_df = losses.daily_ratios(
        make_day_totals(spark, *((str(kwh), kwh, 10, 0) for kwh in sums))
    )
    assert set(collect_sorted(daily_df, "actual_kwh")) == {(5,)}


def test_plant_average_is_unweighted_and_plant_ratio_is_weighted(spark):
    totals_df = make_day_totals(spark, ("a", 100, 100, 0), ("b", 150, 300, 0))
    assert collect_sorted(losses.daily_performance(totals_df), "plant_avg_ratio") == [
        (0.75,),
        (0.75,),
    ]
    assert collect_sorted(
        losses.compute_plant_performance(totals_df), "performance_ratio"
    ) == [(0.625,)]


def test_ratio_equal_to_threshold_is_not_flagged(spark):
    totals_df = make_day_totals(
        spark, *((str(pct), pct, 100, 0) for pct in range(50, 100, 5))
    )
    sweep_df = trends.sweep_flag_thresholds(losses.daily_ratios(totals_df))
    assert collect_sorted(sweep_df, "threshold_pct", "flagged_days") == [
        (50 + 5 * n_below, n_below) for n_below in range(10)
    ]


def test_null_ratio_ranks_worst_and_ties_break_by_code_point(spark):
    ratios = [
        ("a", 0.5),
        ("z", None),
        ("\U0001f506", 0.5),
        ("\uff21", 0.5),
        ("B", 0.5),
        ("best", 0.9),
    ]
    worst_df = losses.get_worst_inverters(
        make_df(spark, "inverter_id string, performance_ratio double", ratios), k=5
    )
    assert [row.inverter_id for row in worst_df.collect()] == [
        "z",
        "B",
        "a",
        "\uff21",
        "\U0001f506",
    ]


def test_summary_retains_plants_without_capacity_and_negative_losses(spark):
    readings = [
        (1, "overcast", make_time("12:00"), 0.6, 400),
        (1, "overcast and down", make_time("12:00"), 0.6, 0),
        (2, "calibrates", make_time("12:00"), 1.0, 400),
        (2, "outdoes at dusk", make_time("19:00"), 0.1, 80),
    ]
    assert collect_sorted(make_fleet(spark, readings).inverter_summary) == [
        (1, "overcast", 100, None, None, None, 0, 100),
        (1, "overcast and down", 0, None, None, None, None, 0),
        (2, "calibrates", 100, 100, 1, 0, 0, 100),
        (2, "outdoes at dusk", 20, 10, 2, -10, 0, None),
    ]


def make_clear_sky_readings(n_days, power_fns):
    """Build readings with sinusoidal irradiation, given a function of (unconstrained kW, slot) per inverter."""
    irradiation_by_slot = {
        slot: math.sin(math.pi * (slot % 96 - 24) / 48)
        for slot in range(96 * n_days)
        if 24 < slot % 96 < 72
    }
    return [
        (
            1,
            inverter_id,
            make_time("00:00") + timedelta(minutes=15 * slot),
            irradiation,
            power_fn(1000 * irradiation, slot),
        )
        for inverter_id, power_fn in power_fns.items()
        for slot, irradiation in irradiation_by_slot.items()
    ]


@pytest.mark.parametrize("n_days", [2, 21, 365])
def test_clipping_requires_peak_plateau_regardless_of_history_length_or_spikes(
    spark, n_days
):
    rng = random.Random(1)
    power_fns = {
        "sine": lambda kw, slot: kw,
        "noisy": lambda kw, slot: 0.9 * kw * rng.gauss(1, 0.01),
        "meter stuck each morning": lambda kw, slot: (
            500 if 32 <= slot % 96 < 38 else kw
        ),
        "held": lambda kw, slot: min(kw, 700),
        "held, one 707": lambda kw, slot: 707 if slot == 48 else min(kw, 700),
        "held, one 7000": lambda kw, slot: 7000 if slot == 48 else min(kw, 700),
    }
    clipped_kw = [
        kw - 700
        for *_, kw in make_clear_sky_readings(n_days, {"sine": power_fns["sine"]})
        if kw >= 700
    ]
    hours = len(clipped_kw) / 4
    kwh = sum(clipped_kw) / 4
    assert collect_sorted(
        causes.inverter_clipping(
            make_fleet(spark, make_clear_sky_readings(n_days, power_fns)).loss_causes
        )
    ) == [
        pytest.approx((1, "held", 700, hours, kwh)),
        pytest.approx((1, "held, one 7000", 700, hours - 0.25, kwh - 75)),
        pytest.approx((1, "held, one 707", 700, hours - 0.25, kwh - 75)),
    ]


def test_clipping_is_distinguished_from_underperformance_and_downtime(spark):
    irradiation = [0.25, 0.5, *[0.875, 1.125] * 4]
    ac_power = {
        "clips": [0, 40, *[60] * 8],
        "free": [25, 50, *[87.5, 112.5] * 3, 87.5, 102.5],
    }
    readings = [
        (
            1,
            inverter_id,
            make_time(f"1{hour}:00"),
            irradiation[hour],
            ac_power[inverter_id][hour],
        )
        for inverter_id in ac_power
        for hour in range(10)
    ]
    loss_causes_df = make_fleet(spark, readings).loss_causes
    assert collect_sorted(causes.inverter_clipping(loss_causes_df)) == [
        (1, "clips", 60, 2, 40)
    ]
    assert collect_sorted(causes.plant_loss_waterfall(loss_causes_df)) == [
        (1, 437.5, 0, 6.25, 40, 45, 346.25)
    ]


def test_persistent_shading_is_reported_once_and_uniform_underperformance_is_ignored(
    spark,
):
    power_fns = {
        "free": lambda kw, slot: kw,
        "weak": lambda kw, slot: kw / 2,
        "shaded": lambda kw, slot: kw / 4 if 60 <= slot % 96 < 68 else kw,
        "shaded on two days": lambda kw, slot: (
            kw / 4 if 60 <= slot % 96 < 68 and slot < 192 else kw
        ),
    }
    readings = make_clear_sky_readings(5, power_fns)
    lost_kwh = (
        sum(
            1000 * irradiation - kw
            for _, inverter_id, _, irradiation, kw in readings
            if inverter_id == "shaded"
        )
        / 4
    )
    shading_df = shading.detect_inverter_shading(make_fleet(spark, readings).scored)
    assert collect_sorted(shading_df) == [
        pytest.approx((1, "shaded", 15, 16, 5, 0.25, lost_kwh))
    ]


def test_lifetime_yield_counter_distinguishes_logger_gaps_from_inverter_outages(spark):
    counters = {
        "kept going": (10, 160),
        "stood still": (10, 159),
        "reset": (10, 0),
        "unread": (None, 160),
    }
    gap_bounds = make_time("23:45"), make_time("00:15", day=2)
    generation = [
        (time, inverter_id, 0, 0, 0, kwh)
        for inverter_id, yields in counters.items()
        for time, kwh in zip(gap_bounds, yields)
    ]
    generation += [
        (make_time(time_str, 3), "by night", 0, 0, 0, 5)
        for time_str in ("01:00", "01:30", "04:00")
    ]
    irradiation_by_time = {
        make_time("12:00"): 1e200,
        make_time("12:15"): 1e9,
        gap_bounds[0]: 0.3,
        make_time("00:00", 2): 1,
        gap_bounds[1]: 1,
    }
    weather = [
        (time, 1, 20, 25, irradiation)
        for time, irradiation in (
            irradiation_by_time | {make_time("01:15", 3): 0, make_time("01:30", 3): 0}
        ).items()
    ]
    gaps_df = gaps.diagnose_gaps(
        make_df(spark, GENERATION, generation),
        make_df(
            spark,
            INVERTERS,
            [(inverter_id, 1) for inverter_id in [*counters, "by night"]],
        ),
        make_df(spark, WEATHER, weather),
        make_df(spark, "plant_id bigint, capacity_kw double", [(1, 400)]),
    )
    assert collect_sorted(
        gaps_df,
        "inverter_id",
        "counter_kwh",
        "weather_slots",
        "expected_kwh",
        "verdict",
    ) == [
        ("by night", 0, 0, 0, "unknown"),
        ("by night", 0, 2, 0, "dark"),
        ("kept going", 150, 2, 200, "logger_only"),
        ("reset", None, 2, 200, "unknown"),
        ("stood still", 149, 2, 200, "shortfall"),
        ("unread", None, 2, 200, "unknown"),
    ]


def test_settings_propagate_to_every_step(spark):
    powers = [100, 0, 0, 100, 100, 100]
    readings = [
        (1, "a", make_time("10:00") + timedelta(hours=hour), 0.5, power)
        for hour, power in enumerate(powers)
    ]
    hourly_settings = Settings(
        cadence_minutes=60, strong_sun=0.4, flag_ratio=0.7, downtime_hours=3
    )
    fleet = replace(make_fleet(spark, readings), settings=hourly_settings)
    assert collect_sorted(fleet.flagged_days, "hours_down", "lost_kwh", "reason") == [
        (2, 200, "underperforming")
    ]
    assert collect_sorted(
        outages.find_outage_episodes(fleet.scored, hourly_settings)
    ) == [(1, "a", make_time("11:00"), make_time("13:00"), 2, 200)]


@pytest.mark.parametrize(
    "wrong", [{"cadence_minutes": 0}, {"capacity_quantile": 90}, {"sun_up": -1}]
)
def test_invalid_settings_are_rejected(wrong):
    with pytest.raises(ValueError):
        Settings(**wrong)


def test_ratios_are_invariant_to_power_scale_and_row_order(spark, awkward_dir):
    fleet = Fleet.read(spark, awkward_dir)
    doubled_fleet = replace(
        fleet,
        generation=fleet.generation.withColumn(
            "ac_power", col("ac_power") * 2
        ).repartition(5),
    )
    columns = ["day", "inverter_id", "performance_ratio", "plant_avg_ratio"]
    assert_same_rows(
        doubled_fleet.daily_performance.select(columns),
        fleet.daily_performance.select(columns),
    )
