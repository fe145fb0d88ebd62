"""Join inverter power readings with plant weather data."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from heliofleet.functions import solar
from heliofleet.functions.columns import alias_exprs
from heliofleet.functions.frames import union_all
from heliofleet.functions.times import DAY
from heliofleet.scaling import limits
from heliofleet.scaling.checkpoints import FIELD_BYTES, scratch_table
from heliofleet.scaling.joins import SHARD, salted_join
from heliofleet.scaling.timelines import range_partition_by_day
from heliofleet.settings import DEFAULTS, Settings

PLANT_TIME_KEYS = ["plant_id", "reading_time"]
PLANT_DAY_KEYS = ["plant_id", "day"]


def join_inverters(
    df: DataFrame,
    inverters: DataFrame,
    how: str = "inner",
    key_counts: DataFrame | None = None,
    time: str = "reading_time",
) -> DataFrame:
    """Join ``inverters`` to rows that have an ``inverter_id`` and a ``time`` column, avoiding skew on the join key.

    If ``inverters`` is too large to broadcast, hot keys are salted based on their row counts. These are computed from
    ``df`` unless ``key_counts`` already provides a ``count`` per inverter.
    """
    if limits.is_auto_broadcast(inverters):
        return df.join(inverters, "inverter_id", how)
    key_counts = df.groupBy("inverter_id").count() if key_counts is None else key_counts
    return salted_join(
        df, inverters, ["inverter_id"], how, time, key_counts, hashed=True
    ).drop(SHARD)


def join_weather(
    generation: DataFrame, inverters: DataFrame, weather: DataFrame
) -> DataFrame:
    """Inner join generation to inverters, then to weather on plant and exact timestamp, adding both tables' columns.

    Both joined tables grow with the fleet, so neither has a broadcast hint: Spark decides based on their size. The
    join key includes the timestamp, so even the largest plant is distributed across the cluster.
    """
    keys = ["reading_time", "plant_id", "inverter_id"]
    joined_cols = [
        name for name in (*weather.columns, *inverters.columns) if name not in keys
    ]
    return (
        join_inverters(generation, inverters)
        .join(weather, PLANT_TIME_KEYS)
        .selectExpr(*keys, "dc_power", "ac_power", "daily_yield", *joined_cols)
    )


def join_weather_by_day(
    generation: DataFrame, inverters: DataFrame, weather: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join like :func:`join_weather` (``inner`` or ``left``), optimized for downstream aggregation by inverter.

    Shuffling by plant and time spreads an inverter-day over as many tasks as it has readings, so the aggregation would
    shuffle every reading again. Instead, weather that is too large to broadcast is collected into one map per plant
    and day and joined on those keys. This keeps each inverter-day in one partition, and each plant-day is salted based
    on its row count. During the join, a task holds only its weather maps in memory and streams the readings.
    """
    spark = weather.sparkSession
    row_bytes = FIELD_BYTES * (len(weather.columns) + 1)
    if limits.is_auto_broadcast(
        weather
    ) or weather.count() * row_bytes <= limits.get_broadcast_threshold(spark):
        return join_inverters(generation, inverters, how).join(
            broadcast(weather), PLANT_TIME_KEYS, how
        )

    generation_with_day = generation.selectExpr("*", f"{DAY} AS day")
    counts = scratch_table(generation_with_day.groupBy("inverter_id", "day").count())
    count_aggs = alias_exprs(count="sum(count)")
    power = join_inverters(
        generation_with_day,
        inverters,
        how,
        counts.groupBy("inverter_id").agg(*count_aggs),
    )
    plant_day_counts = (
        counts.join(inverters, "inverter_id").groupBy(*PLANT_DAY_KEYS).agg(*count_aggs)
    )

    measure_cols = ", ".join(
        name for name in weather.columns if name not in PLANT_TIME_KEYS
    )
    weather_map_expr = (
        f"map_from_entries(collect_list((reading_time, struct({measure_cols}))))"
    )
    daily_weather = weather.groupBy("plant_id", *alias_exprs(day=DAY)).agg(
        *alias_exprs(by_time=weather_map_expr)
    )
    joined = salted_join(
        power,
        daily_weather,
        PLANT_DAY_KEYS,
        how,
        "inverter_id",
        plant_day_counts,
        hashed=True,
    )
    with_weather = joined.selectExpr(
        "* EXCEPT (by_time)", "explode_outer(array(by_time[reading_time])) AS found"
    )
    if how == "inner":
        with_weather = with_weather.filter("found IS NOT NULL")
    return with_weather.selectExpr("* EXCEPT (found)", "found.*")


def prepare_inverter_day_grouping(readings: DataFrame) -> tuple[DataFrame, list[str]]:
    """Return the readings with a ``day`` column, and the keys for grouping them by inverter and day.

    For readings from :func:`join_weather_by_day`, the keys include its partitioning columns to avoid a shuffle.
    """
    readings_with_day = (
        readings
        if "day" in readings.columns
        else readings.selectExpr("*", f"{DAY} AS day")
    )
    # Sort-based aggregation compares a prefix of the first key, so put the most selective key first.
    return readings_with_day, [
        name
        for name in ("inverter_id", "day", SHARD, "plant_id")
        if name in readings_with_day.columns
    ]


def label_status(readings: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add ``status``: ``down`` for no power while sunlit, ``suspect`` for power without irradiation, else ``ok``."""
    return readings.selectExpr("*", f"{solar.status(settings)} AS status")


def label_readings(
    generation: DataFrame,
    inverters: DataFrame,
    weather: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Join power to weather and add a status, producing the *readings* used by all analyses."""
    return label_status(join_weather(generation, inverters, weather), settings)


def get_daylight_readings(
    generation: DataFrame,
    inverters: DataFrame,
    weather: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the daylight rows of :func:`label_readings`, partitioned as in :func:`join_weather_by_day`."""
    daylight_weather = weather.filter(solar.IS_DAYLIGHT).selectExpr(
        *PLANT_TIME_KEYS, "module_temp", "irradiation"
    )
    return label_status(
        join_weather_by_day(generation, inverters, daylight_weather), settings
    )


def combine_feeds(
    generation: DataFrame, weather: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build readings from deduplicated feeds whose generation rows include ``plant_id``. Both feeds are scanned twice.

    The feeds are unioned rather than joined, so a single shuffle matches their rows and partitions the result by day.
    """
    union_inputs = [
        generation.selectExpr(
            *PLANT_TIME_KEYS, "inverter_id", "ac_power", "false AS is_weather"
        ),
        weather.selectExpr(
            *PLANT_TIME_KEYS, "module_temp", "irradiation", "true AS is_weather"
        ),
    ]
    plant_time_window = "OVER (PARTITION BY reading_time, plant_id, day)"
    readings = (
        range_partition_by_day(
            union_all(union_inputs).dropna(subset=PLANT_TIME_KEYS), ["plant_id"]
        )
        .selectExpr(
            "* EXCEPT (module_temp, irradiation)",
            *(
                f"max({name}) {plant_time_window} AS {name}"
                for name in ("module_temp", "irradiation")
            ),
            f"max(is_weather) {plant_time_window} AS has_weather",
        )
        .filter("has_weather AND NOT is_weather")
        .select(
            "reading_time",
            "plant_id",
            "inverter_id",
            "ac_power",
            "module_temp",
            "irradiation",
        )
    )
    return label_status(readings, settings)


def sample_daylight_readings(readings: DataFrame, n: int = 5) -> DataFrame:
    """Return a deterministic sample of ``n`` daylight readings per plant, drawn across inverters and days.

    Spark applies the limit in each task before the shuffle, so only a few rows are shuffled even for a large plant.
    """
    sample_window = "PARTITION BY plant_id ORDER BY xxhash64(reading_time, inverter_id)"
    return (
        readings.filter(solar.IS_DAYLIGHT)
        .selectExpr("*", f"row_number() OVER ({sample_window}) AS pick")
        .filter(f"pick <= {n}")
        .select("reading_time", "plant_id", "inverter_id", "ac_power", "irradiation")
    )
