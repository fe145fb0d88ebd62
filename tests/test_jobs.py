"""Tests for batch job output, idempotency and recovery from interrupted runs."""

import logging
import re
from datetime import date

import pytest

from heliofleet import Settings, Store
from heliofleet.operators import model
from heliofleet.plans import analysis, append, load, merge, run_all, views
from heliofleet.plans.dashboard import Dashboard, refresh_dashboard
from heliofleet.plans.fleet import Fleet
from heliofleet.plans.serving import StoredModel, load_power_curves
from heliofleet.sources.journal import NEW_PLANTS, Journal
from heliofleet.sources.stamps import StaleOutputError
from heliofleet.tables import (
    BASE_TABLES,
    DAILY_PERFORMANCE,
    FLAGGED_DAYS,
    GENERATION,
    GENERATION_FEED,
    INVERTERS,
    PERFORMANCE,
    PLANTS,
    QUARANTINE,
    WEATHER,
    WEATHER_FEED,
)
from tests.awkward_fleet import SMALL
from tests.compare import assert_same_rows
from tests.helpers import (
    make_time,
    make_df,
    collect_sorted,
    find_table_scans,
    stopped_at,
)


def feeds(spark, generation, weather):
    """Build feeds of full-sun noon readings from (day, plant, inverter, power) and (day, plant) tuples."""
    generation_rows = [
        (day and str(make_time("12:00", day)), plant, inverter, kw, kw)
        for day, plant, inverter, kw in generation
    ]
    weather_rows = [
        (str(make_time("12:00", day)), plant, 20, 25, 1) for day, plant in weather
    ]
    return [
        make_df(
            spark, table, [(arrival_id, *row) for arrival_id, row in enumerate(rows)]
        )
        for table, rows in (
            (GENERATION_FEED, generation_rows),
            (WEATHER_FEED, weather_rows),
        )
    ]


def snapshot_store(store):
    return {
        table.name: collect_sorted(store.read(table))
        for table in (*BASE_TABLES, QUARANTINE)
    }


@pytest.fixture
def stocked(spark, store):
    """Seed the store with two plants, each with one inverter producing 400 kW at noon on the first day."""
    rows_by_table = {
        PLANTS: [(1,), (2,)],
        INVERTERS: [("a", 1), ("b", 2)],
        GENERATION: [
            (make_time("12:00"), "a", None, 400),
            (make_time("12:00"), "b", 400, 400),
        ],
        WEATHER: [(make_time("12:00"), plant, 20, 25, 1) for plant in (1, 2)],
    }
    store.replace_all(
        {table: make_df(spark, table, rows) for table, rows in rows_by_table.items()}
    )
    return store


def test_full_load_overwrites_tables_and_reports_anomalies(spark, stocked):
    batch = feeds(
        spark,
        [(2, 3, "c", 10), (2, 4, "c", 20), (None, 3, "c", 30)],
        [(2, 3), (2, 9), (2, None)],
    )
    reports = load.load_feeds(*batch, stocked)
    assert {name: collect_sorted(df) for name, df in reports.items()} == {
        "table_counts": [
            ("generation", 1),
            ("inverters", 1),
            ("plants", 1),
            ("weather", 2),
        ],
        "repaired_plants": [],
        "inverters_in_two_plants": [("c", 3, 2)],
        "weather_of_unknown_plants": [(9, 1)],
    }
    assert collect_sorted(stocked.read(GENERATION)) == [
        (make_time("12:00", 2), "c", 10, 10, None, None)
    ]
    assert collect_sorted(stocked.read(QUARANTINE), "feed", "problem", "ac_power") == [
        ("generation", "bad_time", 30),
        ("weather", "no_plant", None),
    ]


def test_rerun_completes_interrupted_append_without_duplicates(spark, stocked):
    generation = [
        (2, 1, "x", 1),
        (2, 3, "c", 1),
        (3, 3, "c", 1),
        (2, 4, "b", 1),
        (None, 3, "c", 1),
    ]
    batch = feeds(spark, generation, [(2, 1), (2, 3), (2, 4), (2, 9)])
    with stopped_at(Store, "append", lambda _, table, df: table == GENERATION):
        append.append_new_plants(*batch, stocked)

    outcomes_df = append.append_new_plants(*batch, stocked)["appended_plants"]
    assert collect_sorted(outcomes_df, "plant_id", "outcome", "generation_added") == [
        (1, "known_plant", 0),
        (3, "known_plant", 0),
        (4, "inverter_conflict", 0),
    ]
    snapshot = snapshot_store(stocked)
    assert snapshot["inverters"] == [("a", 1), ("b", 2), ("c", 3)]
    assert [
        len(snapshot[name])
        for name in ("plants", "generation", "weather", "quarantine")
    ] == [3, 4, 3, 1]


def test_full_load_discards_staged_append(spark, stocked):
    journal = Journal(stocked, NEW_PLANTS)
    journal.mark_staged(days=[])
    load.load_feeds(*feeds(spark, [], []), stocked)
    assert journal.unfinished() is None
    assert not any(snapshot_store(stocked).values())


def test_merge_preserves_existing_rows_and_rerun_inserts_only_missing_rows(
    spark, stocked
):
    batch = feeds(
        spark,
        [(1, 1, "a", 999), (2, 1, "a", 5), (2, 7, "b", 6), (None, 1, "a", 1)],
        [(1, 1), (2, 1)],
    )
    with stopped_at(Store, "append", lambda _, table, df: table == WEATHER):
        merge.merge_late_readings(*batch, stocked)

    report_df = merge.merge_late_readings(*batch, stocked)["merged_inverters"]
    assert collect_sorted(report_df) == [
        ("a", 1, 2, 0, 2, 2, 5, 405),
        ("b", 2, 2, 0, 1, 1, 406, 406),
    ]
    assert [len(rows) for rows in snapshot_store(stocked).values()] == [3, 2, 4, 3, 1]


def test_restatement_updates_history_only_for_plants_in_batch(spark, stocked):
    stocked.replace(DAILY_PERFORMANCE, Fleet.of(stocked).daily_performance)
    batch = feeds(spark, [(2, 1, "a", 800)], [(2, 1)])

    def restate():
        restated_df = merge.restate_daily_performance(*batch, stocked, stocked)
        return collect_sorted(
            restated_df, "inverter_id", "actual_kwh", "expected_kwh", "change"
        )

    first_result = restate()
    assert first_result == [
        ("a", 100, 190, "updated"),
        ("a", 200, 190, "inserted"),
        ("b", 100, 100, "unchanged"),
    ]
    assert restate() == [(*row[:3], "unchanged") for row in first_result]


def test_quality_job_logs_checks_with_empty_results(stocked, caplog):
    with caplog.at_level(logging.INFO, "heliofleet"):
        reports = analysis.check_quality(stocked, stocked.within("out"))
    assert "The outages check found no rows." in caplog.messages
    assert "The completeness check found no rows." not in caplog.messages
    assert reports["outages"].columns == [
        "plant_id",
        "inverter_id",
        "zero_readings",
        "hours_down",
    ]


def test_flagging_uses_stored_expected_power(spark, stocked):
    stocked.replace(
        PERFORMANCE, make_df(spark, PERFORMANCE, [(make_time("12:00"), "a", 4000)])
    )
    assert collect_sorted(analysis.flag_issues(stocked, stocked)["loss_by_plant"]) == [
        (1, 900, 0, 0)
    ]
    assert collect_sorted(
        stocked.read(FLAGGED_DAYS), "inverter_id", "performance_ratio"
    ) == [("a", 0.1)]


def test_views_are_replaced_and_bound_parameters_prevent_sql_injection(
    spark, stocked, awkward_dir
):
    views.register_views(Store(spark, awkward_dir))
    view_names = views.register_views(stocked)
    assert {name: spark.table(name).count() for name in view_names} == {
        **dict.fromkeys(view_names, 2),
        "flagged_days": 0,
    }
    assert len(view_names) == 9
    sql = "SELECT plant_id FROM inverter_summary WHERE inverter_id = ?"
    assert collect_sorted(views.run_query(spark, sql, ["a"])) == [(1,)]
    # Simulate a SQL injection attempt.
    assert collect_sorted(views.run_query(spark, sql, ["a' OR '1' = '1"])) == []


def test_stale_model_output_fails_jobs_and_warns_readers(spark, stocked, caplog):
    analysis.store_expected_power(stocked, stocked)
    assert not StoredModel(stocked, stocked).is_stale()
    merge.merge_late_readings(*feeds(spark, [(2, 1, "a", 800)], [(2, 1)]), stocked)

    with pytest.raises(StaleOutputError, match="'model' wrote"):
        analysis.flag_issues(stocked, stocked)
    assert collect_sorted(StoredModel(stocked, stocked).coverage().drop("day")) == [
        (1, 0, 1, None, 200, True),
        (1, 1, 0, 100, None, True),
        (2, 1, 0, 100, None, False),
    ]
    views.register_views(stocked)
    assert "older than the tables" in caplog.text
    assert collect_sorted(
        spark.table("inverter_summary"), "inverter_id", "expected_kwh"
    ) == [("a", 100), ("b", 100)]

    with stopped_at(Store, "replace"):
        analysis.store_expected_power(stocked, stocked)
    assert StoredModel(stocked, stocked).is_stale()
    analysis.store_expected_power(stocked, stocked)
    assert analysis.flag_issues(stocked, stocked)["loss_by_plant"].count() == 2
    analysis.store_expected_power(stocked, stocked)
    with pytest.raises(StaleOutputError, match="'flag' wrote"):
        refresh_dashboard(stocked, stocked)


def test_views_serve_published_output_and_prune_day_partitions(
    spark, awkward_dir, store, monkeypatch
):
    settings = Settings(flag_ratio=0.9)
    day = date(2024, 2, 29)
    fleet = Fleet.of(Store(spark, awkward_dir).copy_to(store, BASE_TABLES), settings)
    flags_df = fleet.flagged_days
    daily_df = fleet.daily_performance.filter(f"inverter_id = 'a' AND day = '{day}'")
    analysis.store_expected_power(store, store, settings)
    monkeypatch.setattr(model, "fit_capacity", None)

    def assert_pruned_to_day(df, *tables):
        scans = [scan for table in tables for scan in find_table_scans(df, table)]
        assert len(scans) >= len(tables) and all(
            re.search(rf"PartitionFilters: \[[^\]]*{day}", scan) for scan in scans
        )

    stored_model = StoredModel(store, store)
    for result_df in (
        stored_model.curves(inverter="a", day=day),
        stored_model.daily_performance(inverter="a", day=day),
    ):
        assert_pruned_to_day(result_df, GENERATION, WEATHER, PERFORMANCE)
        assert all(
            "EqualTo(plant_id" in scan for scan in find_table_scans(result_df, WEATHER)
        )
    assert_same_rows(result_df, daily_df)
    selection_df = daily_df.select("inverter_id", "day")
    assert_pruned_to_day(
        load_power_curves(store, fleet.capacity, selection_df), GENERATION, WEATHER
    )

    analysis.flag_issues(store, store, settings)
    views.register_views(store)
    assert_same_rows(spark.table("flagged_days"), flags_df)
    assert_pruned_to_day(
        views.run_query(spark, "SELECT * FROM flagged_days WHERE day = ?", [day]),
        FLAGGED_DAYS,
    )
    assert_pruned_to_day(
        views.run_query(spark, "SELECT * FROM readings WHERE day = ?", [day]),
        GENERATION,
        WEATHER,
    )


def test_single_plant_results_match_filtered_fleet_results(spark, awkward_dir):
    fleet = Fleet.read(spark, awkward_dir)
    single_plant = fleet.of_plant(SMALL)
    assert collect_sorted(single_plant.day_sums.select("plant_id").distinct()) == [
        (SMALL,)
    ]
    assert_same_rows(
        single_plant.daily_performance,
        fleet.daily_performance.filter(f"plant_id = {SMALL}"),
    )


def write_exports(directory, plant, day):
    directory.mkdir(exist_ok=True)
    (directory / "Plant_1_Generation_Data.csv").write_text(
        f"DATE_TIME,PLANT_ID,SOURCE_KEY,AC_POWER\n{day} 12:00:00,{plant},up,400\n{day} 12:00:00,{plant},off,0\n,,cut"
    )
    (directory / "Plant_1_Weather_Sensor_Data.csv").write_text(
        f"DATE_TIME,PLANT_ID,MODULE_TEMPERATURE,IRRADIATION\n{day} 12:00:00,{plant},25,1\n"
    )
    return str(directory)


def test_pipeline_resumes_on_unchanged_input_and_restarts_on_changed_input(
    store, tmp_path, caplog
):
    def run_and_list_stages(plant, day, stop_before):
        caplog.clear()
        input_dir = (
            write_exports(tmp_path / "in", plant, day)
            if plant
            else str(tmp_path / "in")
        )
        if stop_before:
            with stopped_at(analysis, stop_before):
                run_all.run_all(input_dir, store)
        else:
            run_all.run_all(input_dir, store)
        return [
            message.split()[2]
            for message in caplog.messages
            if message.startswith("Starting")
        ]

    caplog.set_level(logging.INFO, "heliofleet")
    day = date(2024, 5, 2)
    assert run_and_list_stages(1, date(2024, 5, 1), "check_quality") == [
        "load",
        "quality",
    ]
    assert run_and_list_stages(22, day, "flag_issues") == [
        "load",
        "quality",
        "model",
        "flags",
    ]
    assert run_and_list_stages(None, None, None) == ["flags", "dashboard"]

    assert collect_sorted(store.report("fleet_findings")) == [
        (22, 2, 0.5, 100, 100, 50, 1, "off", 0)
    ]
    assert store.report("sample_readings").count() == 2
    quarantined_rows = collect_sorted(
        store.read(QUARANTINE), "file_name", "line_no", "problem"
    )
    assert quarantined_rows == [("Plant_1_Generation_Data.csv", 4, "bad_time")]
    dashboard = Dashboard.under(store)
    assert collect_sorted(dashboard.plants()) == [(22, 2, 0.5, 100, 100, 50)]
    assert [row.inverter_id for row in dashboard.inverters(22).collect()] == [
        "off",
        "up",
    ]
    assert collect_sorted(dashboard.daily_energy(22)) == [(22, day, 100, 200)]
    assert collect_sorted(dashboard.flags(22), "inverter_id", "rank_in_plant") == [
        ("off", 1)
    ]
    assert collect_sorted(dashboard.days("off")) == [("off", day)]
    assert collect_sorted(dashboard.curve("off", day), "actual_kw", "expected_kw") == [
        (0, 400)
    ]
