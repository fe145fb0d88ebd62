"""Detect missing telemetry and stuck sensors. Missing data is reported separately and never counted as a loss."""

from pyspark.sql import DataFrame

from heliofleet.functions import solar
from heliofleet.functions.columns import alias_exprs
from heliofleet.functions.times import DAY, seconds_between
from heliofleet.operators.readings import PLANT_TIME_KEYS, join_inverters
from heliofleet.scaling.checkpoints import checkpoint, checkpoint_with_stats
from heliofleet.scaling.joins import join_lookup
from heliofleet.scaling.sequences import (
    find_gaps,
    find_runs,
    compute_cumulative_sums,
    with_neighbours,
)
from heliofleet.settings import DEFAULTS, Settings

SENSORS = ["ambient_temp", "module_temp", "irradiation"]


def find_logger_gaps(
    generation: DataFrame, inverters: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find gaps in the readings of ``inverters`` and count how many inverters in the same plant share each gap.

    A gap shared by several inverters indicates a logger failure rather than an inverter failure.
    """
    cadence = settings.cadence_seconds
    gaps = join_inverters(
        checkpoint(find_gaps(generation, ["inverter_id"], 2 * cadence)),
        inverters,
        time="last_seen",
    )
    gap_keys = ["plant_id", "last_seen", "next_seen"]
    shared_gaps = gaps.groupBy(*gap_keys).count().filter("count > 1")
    return join_lookup(gaps, shared_gaps, gap_keys).selectExpr(
        "plant_id",
        "inverter_id",
        "last_seen",
        "next_seen",
        f"{seconds_between('last_seen', 'next_seen')} DIV {cadence} - 1 AS missing_slots",
        "coalesce(count, 1) AS inverters_sharing",
    )


def diagnose_gaps(
    generation: DataFrame,
    inverters: DataFrame,
    weather: DataFrame,
    capacity: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compare the lifetime yield counter's increase with expected energy for each gap from :func:`find_logger_gaps`.

    The ``verdict`` is ``logger_only`` if the inverter kept producing and ``shortfall`` if it had an unreported energy
    loss. It is ``dark`` if the gap has no sunlit readings, and ``unknown`` if the counter or capacity is missing, the
    counter decreased, or weather data covers less than 90% of the gap.
    """
    cadence = settings.cadence_seconds
    raw_gaps = find_gaps(
        generation, ["inverter_id"], 2 * cadence, carry=["total_yield"]
    )
    gaps = join_inverters(checkpoint(raw_gaps), inverters, time="last_seen")
    # A gap's total is the difference of two cumulative sums. Decimals keep it exact regardless of earlier values.
    output = f"if({solar.IS_DAYLIGHT}, {solar.unit_output(settings)}, 0)"
    decimal_output = f"try_cast({output} AS DECIMAL(27, 17))"
    weather_slots = weather.dropna(subset=["irradiation", "module_temp"]).select(
        *PLANT_TIME_KEYS,
        *alias_exprs(
            n="1",
            n_sunlit=f"int({solar.is_sunlit_reading(settings)})",
            exact=decimal_output,
            vast=f"nvl2({decimal_output}, 0, {output})",
        ),
    )
    gap_boundaries = gaps.selectExpr(
        "plant_id", "explode(array(last_seen, next_seen)) AS reading_time"
    )
    cumulative_sums = checkpoint_with_stats(
        compute_cumulative_sums(gap_boundaries, weather_slots, ["plant_id"])
    )
    for boundary in ("last", "next"):
        sums = cumulative_sums.rows.selectExpr(
            "plant_id", f"reading_time AS {boundary}_seen", f"struct(*) AS {boundary}"
        )
        gaps = join_lookup(
            gaps, cumulative_sums.narrowed(sums), ["plant_id", f"{boundary}_seen"]
        )
    expected_output = "double(next.exact - last.exact) + if(next.vast = last.vast, 0, next.vast - last.vast)"
    return (
        join_lookup(gaps, capacity, ["plant_id"])
        .selectExpr(
            "plant_id",
            "inverter_id",
            "last_seen",
            "next_seen",
            "if(next_total_yield >= last_total_yield, next_total_yield - last_total_yield, NULL) AS counter_kwh",
            "next.n - last.n AS weather_slots",
            f"{solar.energy_kwh(f'capacity_kw * ({expected_output})', settings)} AS expected_kwh",
            "next.n_sunlit = last.n_sunlit AS dark",
        )
        .selectExpr(
            "* EXCEPT (dark)",
            f"""CASE WHEN counter_kwh IS NULL OR expected_kwh IS NULL
                       OR 10 * weather_slots < 9 * ({seconds_between("last_seen", "next_seen")} DIV {cadence})
                     THEN 'unknown'
                     WHEN dark THEN 'dark'
                     WHEN counter_kwh >= {settings.flag_ratio}D * expected_kwh THEN 'logger_only'
                     ELSE 'shortfall' END AS verdict""",
        )
    )


def estimate_unreported_energy(
    daily_sums: DataFrame,
    capacity: DataFrame,
    inverters: DataFrame,
    weather: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Count the daylight slots with no reading for each inverter in ``inverters`` and estimate their expected energy.

    Subtracts the inverter's ``daily_sums`` from the plant's weather-based totals, which avoids a cross join of
    all inverters and timestamps.
    """
    plant_totals = (
        weather.filter(solar.IS_DAYLIGHT)
        .groupBy("plant_id")
        .agg(
            *alias_exprs(
                daylight_slots="count(*)",
                offered_output=f"sum({solar.unit_output(settings)})",
                magnitude=f"sum(abs({solar.unit_output(settings)}))",
            )
        )
        .join(capacity.select("plant_id", "capacity_kw"), "plant_id", "left")
    )
    reported = daily_sums.groupBy("inverter_id").agg(
        *alias_exprs(reported_slots="sum(n_scored)", reported_output="sum(model_sum)")
    )
    # Summing the same terms in a different order causes floating-point error, which must not be reported as energy.
    missing_output = "offered_output - reported_output"
    unreported = f"capacity_kw * if(abs({missing_output}) > 1e-13 * magnitude, {missing_output}, 0)"
    return (
        join_lookup(inverters, plant_totals, ["plant_id"])
        .join(reported, "inverter_id", "left")
        .fillna(
            0, ["daylight_slots", "offered_output", "reported_slots", "reported_output"]
        )
        .selectExpr(
            "plant_id",
            "inverter_id",
            "daylight_slots",
            "daylight_slots - reported_slots AS missing_slots",
            f"{solar.energy_kwh(unreported, settings)} AS unreported_kwh",
        )
    )


def interpolate_missing_weather(
    generation: DataFrame,
    inverters: DataFrame,
    weather: DataFrame,
    max_span_minutes: int = 60,
) -> DataFrame:
    """Estimate weather for timestamps at which a plant has power readings but no weather row.

    Values are interpolated between the nearest complete weather rows, if those are at most ``max_span_minutes`` apart.
    """
    missing_times = checkpoint(
        join_inverters(generation, inverters)
        .groupBy(*PLANT_TIME_KEYS)
        .agg(*alias_exprs(n_readings="count(*)"))
        .join(
            weather.selectExpr(*PLANT_TIME_KEYS, "true AS measured"),
            PLANT_TIME_KEYS,
            "left",
        )
        .filter("measured IS NULL")
        .drop("measured")
    )
    measures = ["irradiation", "module_temp"]
    complete_weather = weather.dropna(subset=measures).select(
        *PLANT_TIME_KEYS, *measures
    )
    span = seconds_between("before.reading_time", "after.reading_time")
    elapsed = seconds_between("before.reading_time", "reading_time")
    weight = f"if({span} <= {max_span_minutes * 60}, {elapsed} / {span}, NULL)"
    return with_neighbours(missing_times, complete_weather, ["plant_id"]).selectExpr(
        *PLANT_TIME_KEYS,
        "n_readings",
        "before.reading_time AS before_time",
        "after.reading_time AS after_time",
        *(
            f"before.{name} + (after.{name} - before.{name}) * {weight} AS {name}"
            for name in measures
        ),
    )


def stuck_weather_sensors(weather: DataFrame, min_readings: int = 8) -> DataFrame:
    """Find runs in which a sensor repeats exactly the same value. Zero irradiation is normal at night and is excluded."""
    candidates = _find_stuck_candidates(weather, min_readings)
    return (
        find_runs(
            candidates,
            ["plant_id", "sensor"],
            same=["stuck_value"],
            min_readings=min_readings,
        )
        .filter("stuck_value IS NOT NULL")
        .select(
            "plant_id", "sensor", "first_time", "last_time", "n_readings", "stuck_value"
        )
    )


def _find_stuck_candidates(weather: DataFrame, min_readings: int) -> DataFrame:
    """Return one row per sensor reading that equals an adjacent reading or is the first or last of its day.

    Other readings only terminate a run, so each consecutive sequence of them is collapsed to a single null.
    """
    day_window = "OVER (PARTITION BY plant_id, day ORDER BY reading_time)"
    is_day_boundary = f"lag(reading_time) {day_window} IS NULL OR lead(reading_time) {day_window} IS NULL"

    def build_candidate_expr(name: str) -> str:
        is_repeated = (
            f"{name} = lag({name}) {day_window} OR {name} = lead({name}) {day_window}"
        )
        value = f"nullif({name}, 0)" if name == "irradiation" else name
        return f"if({min_readings} < 2 OR {is_day_boundary} OR {is_repeated}, {value}, NULL) AS {name}"

    stack_args = ", ".join(f"'{name}', {name}, {name}_ends_run" for name in SENSORS)
    return (
        weather.selectExpr(*PLANT_TIME_KEYS, *SENSORS, f"{DAY} AS day")
        .selectExpr(*PLANT_TIME_KEYS, "day", *map(build_candidate_expr, SENSORS))
        .selectExpr(
            "*",
            *(
                f"lag({name}, 1, 0D) {day_window} IS NOT NULL AS {name}_ends_run"
                for name in SENSORS
            ),
        )
        .selectExpr(
            *PLANT_TIME_KEYS,
            f"stack({len(SENSORS)}, {stack_args}) AS (sensor, stuck_value, ends_run)",
        )
        .filter("stuck_value IS NOT NULL OR ends_run")
    )
