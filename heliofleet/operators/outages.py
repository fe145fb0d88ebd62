"""Outage analysis: inverter episodes, plant-level incidents and reliability metrics."""

from pyspark.sql import DataFrame

from heliofleet.functions import solar
from heliofleet.functions.columns import alias_exprs
from heliofleet.functions.times import truncate_to_hour, add_seconds
from heliofleet.scaling.checkpoints import checkpoint
from heliofleet.scaling.graphs import group_by_two_shared_events
from heliofleet.scaling.joins import join_lookup
from heliofleet.scaling.sequences import find_runs
from heliofleet.settings import DEFAULTS, Settings

INVERTER_KEYS = ["plant_id", "inverter_id"]


def find_outage_episodes(
    readings: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Group each inverter's consecutive down readings into episodes. A night or a missing reading ends an episode.

    If the readings are scored, the result also includes ``lost_kwh`` per episode.
    """
    is_scored = "expected_ac" in readings.columns
    runs = find_runs(
        readings.filter(solar.is_down(settings)),
        INVERTER_KEYS,
        max_step_seconds=settings.cadence_seconds,
        totals={"expected_ac": "sum(expected_ac)"} if is_scored else None,
    )
    return runs.selectExpr(
        *INVERTER_KEYS,
        *_build_time_range_exprs(settings),
        f"{solar.duration_hours('n_readings', settings)} AS hours_down",
        *(
            [f"{solar.energy_kwh('expected_ac', settings)} AS lost_kwh"]
            if is_scored
            else []
        ),
    )


def find_shared_outage_days(
    daily: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find days when multiple inverters at a plant were flagged for downtime, which suggests a common cause."""
    is_down = f"{solar.is_flagged('performance_ratio', settings)} AND {solar.is_downtime_day(settings)}"
    return (
        daily.groupBy("plant_id", "day")
        .agg(
            *alias_exprs(
                inverters_down=f"count_if({is_down})",
                inverters_scored="count(*)",
                share_down=f"count_if({is_down}) / count(*)",
                hours_down=f"sum(if({is_down}, hours_down, NULL))",
                lost_kwh=f"sum(if({is_down}, expected_kwh - actual_kwh, NULL))",
            )
        )
        .filter("inverters_down > 1")
    )


def plant_outage_incidents(
    scored: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Merge each plant's overlapping or adjacent episodes into incidents, with inverter counts and lost energy.

    An incident is a run of consecutive timestamps with at least one inverter down. Readings are aggregated by plant
    and timestamp first, so merging a plant-wide outage costs no more than merging a single-inverter outage.
    """
    down_readings = checkpoint(
        scored.filter(solar.is_down(settings)).select(
            *INVERTER_KEYS, "reading_time", "expected_ac"
        )
    )
    down_by_time = down_readings.groupBy("plant_id", "reading_time").agg(
        *alias_exprs(peak_down="count(*)", lost_kw="sum(expected_ac)")
    )
    incidents = checkpoint(
        find_runs(
            down_by_time,
            ["plant_id"],
            max_step_seconds=settings.cadence_seconds,
            totals={"peak_down": "max(peak_down)", "lost_kw": "sum(lost_kw)"},
        )
    )
    # Bin the range join by episode start hour; only a few incidents can overlap any given hour.
    incident_hours = incidents.selectExpr(
        "plant_id",
        "first_time",
        "last_time",
        f"explode(sequence({truncate_to_hour('first_time')}, last_time, INTERVAL 1 HOUR)) AS hour",
    )
    episodes = find_runs(
        down_readings, INVERTER_KEYS, max_step_seconds=settings.cadence_seconds
    ).selectExpr(
        *INVERTER_KEYS,
        "first_time AS began",
        f"{truncate_to_hour('first_time')} AS hour",
        "n_readings",
    )
    incident_stats = (
        join_lookup(episodes, incident_hours, ["plant_id", "hour"], "inner")
        .filter("began >= first_time AND began <= last_time")
        .groupBy("plant_id", "first_time")
        .agg(
            *alias_exprs(
                n_episodes="count(*)",
                n_inverters="count(DISTINCT inverter_id)",
                n_down="sum(n_readings)",
            )
        )
    )
    return incidents.join(incident_stats, ["plant_id", "first_time"]).selectExpr(
        "plant_id",
        *_build_time_range_exprs(settings),
        "n_episodes",
        "n_inverters",
        "peak_down",
        f"{solar.duration_hours('n_down', settings)} AS inverter_hours_down",
        f"{solar.energy_kwh('lost_kw', settings)} AS lost_kwh",
    )


def compute_inverter_reliability(
    readings: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each inverter's failure count, downtime, MTTR and MTBF, with durations measured in sunlit hours.

    Unlike an episode, a failure spans nights and data gaps until a reading shows the inverter running again.
    """
    states = readings.filter(solar.is_sunlit_reading(settings)).selectExpr(
        *INVERTER_KEYS, "reading_time", "status = 'down' AS down"
    )
    return (
        find_runs(states, INVERTER_KEYS, same=["down"])
        .groupBy(*INVERTER_KEYS)
        .agg(
            *alias_exprs(
                n_failures="count_if(down)",
                hours_down=solar.duration_hours(
                    "sum(if(down, n_readings, 0))", settings
                ),
                hours_up=solar.duration_hours("sum(if(down, 0, n_readings))", settings),
                longest=solar.duration_hours(
                    "max(if(down, n_readings, NULL))", settings
                ),
            )
        )
        .selectExpr(
            *INVERTER_KEYS,
            "n_failures",
            "hours_down",
            "hours_up",
            "try_divide(hours_down, n_failures) AS mean_hours_to_restore",
            "try_divide(hours_up, n_failures) AS mean_hours_between_failures",
            "longest AS longest_failure_hours",
        )
    )


def common_cause_groups(episodes: DataFrame) -> DataFrame:
    """Find groups of inverters that likely share a feeder or breaker.

    Two inverters at a plant are linked if they share at least two outages with identical start and end times. Each
    group is a connected component of that graph, identified by its lowest inverter ID.
    """
    episodes = checkpoint(
        episodes.selectExpr(
            *INVERTER_KEYS, "concat_ws('/', plant_id, start_time, end_time) AS event"
        )
    )
    components = group_by_two_shared_events(
        episodes.selectExpr("inverter_id AS member", "event")
    )
    members = components.selectExpr("node AS inverter_id", "component AS group_id")
    members_with_size = join_lookup(
        members,
        members.groupBy("group_id").agg(*alias_exprs(group_size="count(*)")),
        ["group_id"],
    )
    return (
        episodes.groupBy(*INVERTER_KEYS)
        .agg(*alias_exprs(n_episodes="count(*)"))
        .join(members_with_size, "inverter_id", "left")
        .selectExpr(
            *INVERTER_KEYS,
            "n_episodes",
            "coalesce(group_id, inverter_id) AS group_id",
            "coalesce(group_size, 1) AS group_size",
        )
    )


def _build_time_range_exprs(settings: Settings) -> list[str]:
    """Build start and end time expressions for a run, which ends one interval after its last reading."""
    return [
        "first_time AS start_time",
        f"{add_seconds('last_time', settings.cadence_seconds)} AS end_time",
    ]
