"""The six data-quality checks.

Each check is a lightweight transformation of per-inverter statistics. An individual check requires only the statistics
it uses; :func:`run_checks` computes all of them in one pass over the readings.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, desc

from heliofleet.functions import solar
from heliofleet.functions.columns import alias_exprs
from heliofleet.functions.frames import union_all
from heliofleet.functions.rounding import round_half_up
from heliofleet.functions.times import seconds_between
from heliofleet.operators.readings import PLANT_TIME_KEYS, join_weather_by_day
from heliofleet.scaling.checkpoints import checkpoint
from heliofleet.settings import DEFAULTS, Settings

POWER_AGGS = {
    "n_rows": "count(*)",
    "first_time": "min(reading_time)",
    "last_time": "max(reading_time)",
    "n_with_dc": "count_if(dc_power > 0)",
    "n_ratios": "count(if(dc_power > 0, ac_power, NULL))",
    "ratio_sum": "sum(if(dc_power > 0, ac_power / dc_power, NULL))",
}

# Maps each check to the (subject, value) columns of its findings in the combined report.
FINDINGS = {
    "completeness": ("inverter_id", "pct_complete"),
    "ac_dc_ratio": ("''", "avg_ac_dc_ratio"),
    "outages": ("inverter_id", "hours_down"),
    "night_power": ("''", "night_power_readings"),
    "missing_weather": ("''", "readings_without_weather"),
    "status_counts": ("status", "readings"),
}


def compute_power_stats(generation: DataFrame, inverters: DataFrame) -> DataFrame:
    """Compute per-inverter statistics that need no weather data. ``plant_id`` is null for unknown inverters."""
    return (
        generation.groupBy("inverter_id")
        .agg(*alias_exprs(**POWER_AGGS))
        .join(inverters, "inverter_id", "left")
    )


def compute_inverter_stats(
    generation: DataFrame,
    inverters: DataFrame,
    weather: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the :func:`compute_power_stats` metrics plus down, suspect and missing-weather counts per inverter."""
    irradiation = weather.selectExpr(
        *PLANT_TIME_KEYS, "irradiation", "true AS has_weather"
    )
    return (
        join_weather_by_day(generation, inverters, irradiation, "left")
        .groupBy("plant_id", "inverter_id")
        .agg(
            *alias_exprs(
                **POWER_AGGS,
                n_down=f"count_if({solar.is_down(settings)})",
                n_suspect=f"count_if({solar.IS_SUSPECT})",
                n_without_weather="count_if(has_weather IS NULL)",
            )
        )
    )


def count_readings_with_status(
    readings: DataFrame, status: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count ``down`` or ``suspect`` readings per inverter. The explicit predicate allows pushdown to both scans."""
    predicate = {"down": solar.is_down(settings), "suspect": solar.IS_SUSPECT}[status]
    return (
        readings.filter(predicate)
        .groupBy("plant_id", "inverter_id")
        .agg(count("*").alias(f"n_{status}"))
    )


def check_completeness(
    stats: DataFrame, settings: Settings = DEFAULTS, k: int = 5
) -> DataFrame:
    """Return the ``k`` inverters with the lowest percentage of expected readings over the fleet-wide time range."""
    span_seconds = seconds_between("min(first_time)", "max(last_time)")
    expected_count = stats.selectExpr(
        f"{span_seconds} / {settings.cadence_seconds} + 1"
    ).scalar()
    return (
        _filter_known_inverters(stats)
        .withColumn("slots", expected_count)
        .selectExpr(
            "plant_id",
            "inverter_id",
            "n_rows AS actual",
            "CAST(round(slots) AS BIGINT) AS expected",
            f"{round_half_up('100D * n_rows / slots', 1)} AS pct_complete",
        )
        .orderBy("pct_complete", "inverter_id")
        .limit(k)
    )


def check_ac_dc_ratio(stats: DataFrame) -> DataFrame:
    """Compute the mean AC/DC power ratio per plant. Plausible values are slightly below 1."""
    return (
        _filter_known_inverters(stats)
        .filter("n_with_dc > 0")
        .groupBy("plant_id")
        .agg(
            *alias_exprs(
                avg_ac_dc_ratio=round_half_up(
                    "try_divide(sum(ratio_sum), sum(n_ratios))", 3
                )
            )
        )
    )


def check_outages(
    stats: DataFrame, settings: Settings = DEFAULTS, k: int = 5
) -> DataFrame:
    """Return the ``k`` inverters with the most zero-power readings during sunlit hours."""
    return (
        stats.filter("n_down > 0")
        .selectExpr(
            "plant_id",
            "inverter_id",
            "n_down AS zero_readings",
            f"round({solar.duration_hours('n_down', settings)}, 1) AS hours_down",
        )
        .orderBy(desc("zero_readings"), "inverter_id")
        .limit(k)
    )


def check_night_power(stats: DataFrame) -> DataFrame:
    """Return plants with readings that report power without any irradiation."""
    return (
        stats.filter("n_suspect > 0")
        .groupBy("plant_id")
        .agg(*alias_exprs(night_power_readings="sum(n_suspect)"))
    )


def check_missing_weather(stats: DataFrame) -> DataFrame:
    """Return plants with power readings that are excluded from analysis because they have no matching weather row."""
    return (
        _filter_known_inverters(stats)
        .filter("n_without_weather > 0")
        .groupBy("plant_id")
        .agg(*alias_exprs(readings_without_weather="sum(n_without_weather)"))
    )


def check_status_counts(stats: DataFrame) -> DataFrame:
    """Count readings by plant and status."""
    n_ok = "n_rows - n_without_weather - n_down - n_suspect"
    return (
        stats.selectExpr(
            "plant_id",
            f"stack(3, 'ok', {n_ok}, 'down', n_down, 'suspect', n_suspect) AS (status, n)",
        )
        .filter("n > 0")
        .groupBy("plant_id", "status")
        .agg(*alias_exprs(readings="sum(n)"))
    )


def run_checks(
    generation: DataFrame,
    inverters: DataFrame,
    weather: DataFrame,
    settings: Settings = DEFAULTS,
) -> dict[str, DataFrame]:
    """Run all six checks and return the results keyed by check name."""
    stats = checkpoint(compute_inverter_stats(generation, inverters, weather, settings))
    return {
        "completeness": check_completeness(stats, settings),
        "ac_dc_ratio": check_ac_dc_ratio(stats),
        "outages": check_outages(stats, settings),
        "night_power": check_night_power(stats),
        "missing_weather": check_missing_weather(stats),
        "status_counts": check_status_counts(stats),
    }


def combine_findings(results: dict[str, DataFrame]) -> DataFrame:
    """Union the results of :func:`run_checks` into one table of check, plant, subject and value."""
    findings = [
        results[name].selectExpr(
            f"'{name}' AS check_name",
            "plant_id",
            f"{subject} AS subject",
            f"CAST({value} AS DOUBLE) AS check_value",
        )
        for name, (subject, value) in FINDINGS.items()
    ]
    return union_all(findings)


def count_findings(findings: DataFrame) -> DataFrame:
    """Count :func:`combine_findings` rows per check, including zero counts to show that every check ran."""
    counts = findings.agg(
        *alias_exprs(**{name: f"count_if(check_name = '{name}')" for name in FINDINGS})
    )
    return counts.unpivot([], list(FINDINGS), "check_name", "n_rows")


def _filter_known_inverters(stats: DataFrame) -> DataFrame:
    return stats.filter("plant_id IS NOT NULL")
