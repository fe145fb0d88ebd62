"""Check one small plant against hand-calculated values, to catch errors shared by the code and the reference SQL."""

from datetime import date

import pytest

from heliofleet import Fleet
from heliofleet.operators import dashboard, losses, model, quality
from heliofleet.tables import GENERATION, INVERTERS, WEATHER
from tests.compare import assert_same_rows
from tests.helpers import make_time, make_df, collect_sorted

DAY = date(2024, 5, 1)

# Time, irradiation, module temperature, and the AC power of inverters A, B and C.
SLOTS = [
    ("00:00", 0.0, 20, (0, 5, 0)),
    ("06:00", 0.1, 25, (104, 0, 54)),
    ("10:00", 0.6, 25, (600, 0, 300)),
    ("10:15", 0.8, 25, (800, 0, 400)),
    ("10:30", 1.0, 50, (900, 0, 450)),
    ("10:45", 0.8, 25, (960, 0, None)),
]


@pytest.fixture(scope="module")
def fleet(spark):
    power_rows = [
        (time_str, inverter_id, ac)
        for time_str, _, _, powers in SLOTS
        for inverter_id, ac in zip("ABC", powers)
    ]
    power_rows.append(("11:00", "A", 700))
    return Fleet(
        make_df(
            spark,
            GENERATION,
            [
                (make_time(time_str), inverter_id, ac and ac / 0.98, ac)
                for time_str, inverter_id, ac in power_rows
            ],
        ),
        make_df(spark, INVERTERS, [(inverter_id, 1) for inverter_id in "ABC"]),
        make_df(
            spark,
            WEATHER,
            [
                (make_time(time_str), 1, None, module_temp, irradiation)
                for time_str, irradiation, module_temp, _ in SLOTS
            ],
        ),
    )


def test_capacity_interpolates_between_implied_capacities(fleet):
    implied_kw = [
        kw
        for kw, in collect_sorted(
            model.compute_implied_capacity(fleet.readings), "implied_kw"
        )
    ]
    assert implied_kw == pytest.approx([500, 500, 1000, 1000, 1200])
    assert collect_sorted(fleet.capacity) == [(1, 5, pytest.approx(1120))]


def test_only_daylight_readings_with_weather_are_scored(fleet):
    curve = dashboard.inverter_day_detail(
        dashboard.get_power_curves(fleet.scored), "A", DAY
    ).collect()
    assert [row.expected_kw for row in curve] == pytest.approx(
        [112, 672, 896, 1008, 896]
    )


def test_quality_checks(fleet):
    results = quality.run_checks(fleet.generation, fleet.inverters, fleet.weather)
    assert {name: collect_sorted(df) for name, df in results.items()} == {
        "completeness": [
            (1, "A", 7, 45, 15.6),
            (1, "B", 6, 45, 13.3),
            (1, "C", 6, 45, 13.3),
        ],
        "ac_dc_ratio": [(1, 0.98)],
        "outages": [(1, "B", 4, 1.0)],
        "night_power": [(1, 1)],
        "missing_weather": [(1, 1)],
        "status_counts": [(1, "down", 4), (1, "ok", 13), (1, "suspect", 1)],
    }


def test_daily_performance_and_flags(fleet):
    assert collect_sorted(fleet.daily_performance) == [
        (DAY, 1, "A", 841, 896, 0, 0.939, 0.425),
        (DAY, 1, "B", 0, 896, 1, 0, 0.425),
        (DAY, 1, "C", 301, 896, 0, 0.336, 0.425),
    ]
    assert collect_sorted(fleet.flagged_days, "inverter_id", "reason", "lost_kwh") == [
        ("B", "downtime", 896),
        ("C", "underperforming", 595),
    ]


def test_null_power_counts_towards_expected_energy_and_availability_but_not_loss(fleet):
    assert collect_sorted(fleet.inverter_summary) == [
        (1, "A", 841, 896, 0.939, 55, 0, 100),
        (1, "B", 0, 896, 0, 896, 868, 0),
        (1, "C", 301, 896, 0.336, 371, 0, 100),
    ]


def test_plant_metrics(fleet):
    assert collect_sorted(losses.compute_plant_performance(fleet.day_totals)) == [
        (1, 1142, 2688, 0.425)
    ]
    assert collect_sorted(losses.loss_by_plant(fleet.inverter_summary)) == [
        (1, 1322, 868, 65.7)
    ]
    findings_df = losses.fleet_findings(fleet.day_totals)
    assert collect_sorted(findings_df) == [
        (1, 3, 0.425, 1322, 65.7, pytest.approx(200 / 3), 2, "B", 0)
    ]
    kpis_df = dashboard.compute_plant_kpis(fleet.inverter_summary, plant=1)
    assert collect_sorted(kpis_df) == [
        pytest.approx((1, 3, 1142 / 2688, 1322, 100 * 868 / 1322, 200 / 3))
    ]


def test_dashboard_lists_filter_by_plant_or_inverter(fleet):
    ranked_df = dashboard.plant_inverters(fleet.inverter_summary, plant=1)
    assert collect_sorted(ranked_df, "rank_in_plant", "inverter_id") == [
        (1, "B"),
        (2, "C"),
        (3, "A"),
    ]
    assert collect_sorted(
        dashboard.compute_plant_daily_energy(fleet.daily_ratios, plant=1)
    ) == [(1, DAY, 1142, 2688)]
    assert collect_sorted(dashboard.rank_plant_flags(fleet.flagged_days, plant=2)) == []
    assert collect_sorted(dashboard.list_inverter_days(fleet.daily_ratios, "C")) == [
        ("C", DAY)
    ]


def test_scaling_after_aggregation_matches_aggregating_scored_readings(fleet):
    assert_same_rows(
        losses.inverter_summary(model.compute_day_totals_from_scored(fleet.scored)),
        fleet.inverter_summary,
    )
