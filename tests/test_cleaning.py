"""Tests for timestamp parsing, DC scale repair, deduplication and data quality audits."""

import math
import re
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from heliofleet.operators import cleaning
from heliofleet.tables import GENERATION_FEED, WEATHER_FEED
from tests.helpers import make_time, make_df, collect_sorted, session_options

NOON = "2024-05-01 12:00:00"


def parse_reading_times(spark, texts):
    feed_df = make_df(spark, WEATHER_FEED, enumerate(texts))
    return [
        timestamp
        for _, timestamp in collect_sorted(
            cleaning.normalize_times(feed_df), "arrival_id", "reading_time"
        )
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parses_only_supported_logger_timestamp_formats(spark, ansi):
    valid = {
        "05-06-2020 06:15": datetime(2020, 6, 5, 6, 15),
        "5-6-2020 6:5": datetime(2020, 6, 5, 6, 5),
        "2020-6-5 6:15:7": datetime(2020, 6, 5, 6, 15, 7),
        "10-03-2024 02:15": datetime(2024, 3, 10, 2, 15),
        "29-02-2024 23:59": datetime(2024, 2, 29, 23, 59),
        "0001-01-01 00:00:00": datetime(1, 1, 1),
        "10-10-1582 00:00": datetime(1582, 10, 10),
    }
    # Synthetic examples of the malformed timestamps seen in exports.
    invalid = [
        *(
            None,
            "",
            "junk",
            "2024-03-1",
            "45361.38542",
            "10/03/2024 09:15",
            "10-03-24 09:15",
            "٢٠٢٤-03-10 09:15:00",
        ),
        *(
            "2024-03-10 09:15",
            "10-03-2024 09:15:00",
            "2024-03-10T09:15:00",
            "2024-03-10  09:15:00",
        ),
        *(f" {NOON}", f"{NOON} ", f"{NOON}\n", f"{NOON}.5", f"{NOON}Z", f"+{NOON}"),
        *(
            "29-02-2023 10:00",
            "31-04-2024 10:00",
            "0-1-2024 10:00",
            "1-13-2024 10:00",
            "1-1-0000 10:00",
        ),
        *(
            "0000-01-01 10:00:00",
            "2024-01-01 24:00:00",
            "2024-01-01 10:60:00",
            "2024-01-01 23:59:60",
        ),
    ]
    with session_options(spark, {"spark.sql.ansi.enabled": ansi}):
        assert parse_reading_times(spark, [*valid, *invalid]) == [*valid.values()] + [
            None
        ] * len(invalid)


def reference_parse_time(text):
    if match := re.fullmatch(r"(\d{4})-(\d\d?)-(\d\d?) (\d\d?):(\d\d?):(\d\d?)", text):
        fields = match.groups()
    elif match := re.fullmatch(r"(\d\d?)-(\d\d?)-(\d{4}) (\d\d?):(\d\d?)", text):
        fields = match.group(3, 2, 1, 4, 5)
    else:
        return None
    try:
        return datetime(*map(int, fields))
    except ValueError:
        return None


@st.composite
def nearly_times(draw):
    timestamp = draw(st.datetimes(min_value=datetime(1000, 1, 1)))
    text = timestamp.strftime(
        draw(st.sampled_from(["%Y-%m-%d %H:%M:%S", "%d-%m-%Y %H:%M"]))
    )
    position = draw(st.integers(0, len(text)))
    return (
        text[:position]
        + draw(st.text("0139-: T.", max_size=1))
        + text[position + draw(st.integers(0, 1)) :]
    )


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(nearly_times(), min_size=40, max_size=60))
def test_timestamp_parsing_matches_reference_after_single_character_edit(spark, texts):
    assert parse_reading_times(spark, texts) == [
        reference_parse_time(text) for text in texts
    ]


def test_rejected_rows_report_first_validation_failure(spark):
    feed_df = make_df(
        spark,
        GENERATION_FEED,
        [(1, None, None, None), (2, NOON, None, None), (3, NOON, 1), (4, NOON, 1, "")],
    )
    rejected_df = cleaning.rejected_rows(generation=feed_df)
    assert collect_sorted(rejected_df, "arrival_id", "problem") == [
        (1, "bad_time"),
        (2, "no_plant"),
        (3, "no_inverter"),
    ]


def test_dc_scale_repair_uses_median_ratio_near_threshold(spark, at_any_size):
    ac_by_plant = {
        1: [9.8, 9.8, 98],
        2: [50],
        3: [25, 75],
        4: [24, 75],
        5: [0, 0, 26, 75, 99, 99],
        6: [math.nan, None],
        7: [9.8] * 20 + [98] * 19,
        None: [9.8],
    }
    rows = [
        (None, plant, None, 100, ac)
        for plant, powers in ac_by_plant.items()
        for ac in powers
    ]
    rows += [
        (None, 1, None, -5, 1),
        (None, 1, None, math.nan, 1),
        (None, 8, None, 0, 1),
    ]
    feed_df = make_df(
        spark,
        GENERATION_FEED,
        [(arrival_id, *row) for arrival_id, row in enumerate(rows)],
    )

    assert collect_sorted(
        cleaning.detect_dc_scale(feed_df).filter("needs_fix"), "plant_id"
    ) == [(1,), (4,), (7,)]
    repaired_df = cleaning.repair_dc_scale(
        feed_df, cleaning.find_misscaled_plants(feed_df)
    )
    rescaled = set(
        collect_sorted(repaired_df.filter("repaired"), "plant_id", "dc_power")
    )
    assert rescaled == {(1, 10), (1, -0.5), (1, None), (4, 10), (7, 10)}
    assert set(collect_sorted(repaired_df.filter("NOT repaired"), "dc_power")) == {
        (100,),
        (0,),
    }


def test_deduplication_keeps_earliest_arrival_without_merging_values(spark):
    rows = [
        (9, NOON, 2, "a", 5, 5),
        (-3, "1-5-2024 12:00", 1, "a", None, math.nan),
        (4, NOON, 1, "a ", 6, 6),
    ]
    deduplicated_df = cleaning.dedup_generation(
        make_df(spark, GENERATION_FEED, rows).repartition(3)
    )
    assert collect_sorted(
        deduplicated_df,
        "inverter_id",
        "arrival_id",
        "plant_id",
        "dc_power",
        "ac_power",
        "copies",
    ) == [
        ("a", -3, 1, None, None, 2),
        ("a ", 4, 1, 6, 6, 1),
    ]
