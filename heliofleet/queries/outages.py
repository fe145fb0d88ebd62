"""Queries for outage episodes, incidents, reliability and common-cause failures."""

from pyspark.sql import DataFrame, SparkSession

from heliofleet.operators import outages
from heliofleet.plans.fleet import Fleet
from heliofleet.queries.losses import DAILY_PERFORMANCE_SQL, FLAGGED_DAYS_SQL
from heliofleet.queries.model import SCORE_READINGS_SQL
from heliofleet.queries.readings import LABEL_READINGS_SQL
from heliofleet.settings import DEFAULTS, Settings


def outage_episodes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each inverter's outage episodes with their start time, end time and energy loss."""
    fleet = Fleet.read(spark, data_dir, settings).for_single_readings()
    return outages.find_outage_episodes(fleet.scored, settings)


NUMBERED_DOWN_READINGS_SQL = f"""
    SELECT *, sum(is_new::INTEGER) OVER (PARTITION BY inverter_id ORDER BY reading_time) AS episode
    FROM (
        SELECT *, coalesce(reading_time - lag(reading_time) OVER (PARTITION BY inverter_id ORDER BY reading_time)
                           > INTERVAL 15 MINUTES, true) AS is_new
        FROM ({SCORE_READINGS_SQL}) WHERE status = 'down'
    )
"""
OUTAGE_EPISODES_SQL = f"""
    SELECT plant_id, inverter_id, min(reading_time) AS start_time, max(reading_time) + INTERVAL 15 MINUTES AS end_time,
           count(*) / 4 AS hours_down, sum(expected_ac) / 4 AS lost_kwh
    FROM ({NUMBERED_DOWN_READINGS_SQL}) GROUP BY plant_id, inverter_id, episode
"""


def shared_outage_days(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the days on which multiple inverters at the same plant were down."""
    return outages.find_shared_outage_days(
        Fleet.read(spark, data_dir, settings).daily_ratios, settings
    )


SHARED_OUTAGE_DAYS_SQL = f"""
    SELECT plant_id, day, count(*) AS inverters_down, inverters_scored, count(*) / inverters_scored AS share_down,
           sum(hours_down) AS hours_down, sum(lost_kwh) AS lost_kwh
    FROM ({FLAGGED_DAYS_SQL})
    JOIN (SELECT plant_id, day, count(*) AS inverters_scored FROM ({DAILY_PERFORMANCE_SQL}) GROUP BY ALL)
    USING (plant_id, day)
    WHERE reason = 'downtime' GROUP BY plant_id, day, inverters_scored HAVING count(*) >= 2
"""


def plant_outage_incidents(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Merge each plant's overlapping outages into incidents."""
    fleet = Fleet.read(spark, data_dir, settings).for_single_readings()
    return outages.plant_outage_incidents(fleet.scored, settings)


PLANT_OUTAGE_INCIDENTS_SQL = f"""
    WITH marked AS (
        SELECT *, coalesce(start_time > max(end_time) OVER (
            PARTITION BY plant_id ORDER BY start_time, inverter_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ), true) AS is_new
        FROM ({OUTAGE_EPISODES_SQL})
    ),
    incidents AS (
        SELECT plant_id, min(start_time) AS start_time, max(end_time) AS end_time, count(*) AS n_episodes,
               count(DISTINCT inverter_id) AS n_inverters, sum(hours_down) AS hours, sum(lost_kwh) AS lost_kwh
        FROM (SELECT *, sum(is_new::INTEGER) OVER (PARTITION BY plant_id ORDER BY start_time) AS incident FROM marked)
        GROUP BY plant_id, incident
    ),
    moments AS (
        SELECT plant_id, reading_time, count(*) AS n FROM ({LABEL_READINGS_SQL}) WHERE status = 'down' GROUP BY ALL
    )
    SELECT plant_id, start_time, end_time, n_episodes, n_inverters, max(n) AS peak_down,
           hours AS inverter_hours_down, lost_kwh
    FROM incidents JOIN moments USING (plant_id) WHERE reading_time BETWEEN start_time AND end_time GROUP BY ALL
"""


def inverter_reliability(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return failure count, MTBF and MTTR per inverter, with durations measured in sunlit hours."""
    return outages.compute_inverter_reliability(
        Fleet.read(spark, data_dir, settings).readings, settings
    )


INVERTER_RELIABILITY_SQL = f"""
    WITH stretches AS (
        SELECT plant_id, inverter_id, count(*) FILTER (status = 'down') AS down, count(*) - down AS up
        FROM (
            SELECT *, count(*) FILTER (status <> 'down') OVER (PARTITION BY inverter_id ORDER BY reading_time) AS ups
            FROM ({LABEL_READINGS_SQL}) WHERE irradiation > 0.1
        ) GROUP BY plant_id, inverter_id, ups
    )
    SELECT plant_id, inverter_id, count(*) FILTER (down > 0) AS n_failures, sum(down) / 4 AS hours_down,
           sum(up) / 4 AS hours_up, hours_down / nullif(n_failures, 0) AS mean_hours_to_restore,
           hours_up / nullif(n_failures, 0) AS mean_hours_between_failures,
           nullif(max(down), 0) / 4 AS longest_failure_hours
    FROM stretches GROUP BY plant_id, inverter_id
"""


def common_cause_groups(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Group inverters whose outages repeatedly have the same start and end times."""
    fleet = Fleet.read(spark, data_dir, settings)
    return outages.common_cause_groups(
        outages.find_outage_episodes(fleet.readings, settings)
    )


COMMON_CAUSE_GROUPS_SQL = f"""
    WITH RECURSIVE episodes AS ({OUTAGE_EPISODES_SQL}),
    links AS (
        SELECT a.inverter_id AS a, b.inverter_id AS b
        FROM episodes a JOIN episodes b USING (plant_id, start_time, end_time) GROUP BY ALL HAVING count(*) >= 2
    ),
    reached AS (
        SELECT inverter_id, inverter_id AS other FROM episodes
        UNION
        SELECT inverter_id, b FROM reached JOIN links ON a = other
    )
    SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
    FROM (SELECT plant_id, inverter_id, count(*) AS n_episodes FROM episodes GROUP BY ALL)
    JOIN (SELECT inverter_id, min(other) AS group_id FROM reached GROUP BY ALL) USING (inverter_id)
"""
