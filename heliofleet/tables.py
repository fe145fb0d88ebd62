"""Schemas, keys and storage layouts of the input and published tables."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Table:
    """A Parquet table definition.

    Attributes:
        schema: Comma-separated column names and scalar types.
        key: Columns that uniquely identify a row.
        by_day: Whether the table is partitioned by date, using ``day`` if present and ``reading_time`` otherwise.
        lookup_by: Columns to sort by across files, so that lookups can skip nearly all files.
        ordered_by: Column to sort by within each file. Used instead of ``lookup_by`` for tables that are appended to.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    by_day: bool = False
    lookup_by: tuple[str, ...] = ()
    ordered_by: str | None = None

    @property
    def types(self) -> dict[str, str]:
        return dict(field.split() for field in self.schema.split(","))

    @property
    def columns(self) -> list[str]:
        return list(self.types)


POWER_MEASURES = (
    "dc_power double, ac_power double, daily_yield double, total_yield double"
)
WEATHER_MEASURES = "ambient_temp double, module_temp double, irradiation double"
RAW_WEATHER_MEASURES = (
    "ambient_temperature double, module_temperature double, irradiation double"
)

# Raw input.
GENERATION_FEED = Table(
    "generation_feed",
    f"arrival_id bigint, date_time string, plant_id bigint, source_key string, {POWER_MEASURES}",
    key=("arrival_id",),
)
WEATHER_FEED = Table(
    "weather_feed",
    f"arrival_id bigint, date_time string, plant_id bigint, {RAW_WEATHER_MEASURES}",
    key=("arrival_id",),
)
PLANT_FILES = Table(
    "plant_files", "file_name string, csv_text string", key=("file_name",)
)

# Base tables.
PLANTS = Table("plants", "plant_id bigint", key=("plant_id",))
INVERTERS = Table(
    "inverters", "inverter_id string, plant_id bigint", key=("inverter_id",)
)
GENERATION = Table(
    "generation",
    f"reading_time timestamp_ntz, inverter_id string, {POWER_MEASURES}",
    key=("reading_time", "inverter_id"),
    by_day=True,
    ordered_by="inverter_id",
)
WEATHER = Table(
    "weather",
    f"reading_time timestamp_ntz, plant_id bigint, {WEATHER_MEASURES}",
    key=("reading_time", "plant_id"),
    by_day=True,
    ordered_by="plant_id",
)
BASE_TABLES = (PLANTS, INVERTERS, GENERATION, WEATHER)

QUARANTINE = Table(
    "quarantine",
    "feed string, problem string, file_name string, line_no bigint, arrival_id bigint, date_time string, "
    f"plant_id bigint, source_key string, {POWER_MEASURES}, {RAW_WEATHER_MEASURES}",
)

# Published results.
PERFORMANCE = Table(
    "performance",
    "reading_time timestamp_ntz, inverter_id string, expected_ac double",
    key=("reading_time", "inverter_id"),
    by_day=True,
)
DAILY_PERFORMANCE = Table(
    "daily_performance",
    "day date, plant_id bigint, inverter_id string, actual_kwh double, expected_kwh double, hours_down double, "
    "performance_ratio double, plant_avg_ratio double",
    key=("day", "inverter_id"),
    by_day=True,
)
FLAGGED_DAYS = Table(
    "flagged_days",
    "day date, plant_id bigint, inverter_id string, performance_ratio double, plant_avg_ratio double, "
    "hours_down double, lost_kwh double, reason string",
    key=("day", "inverter_id"),
    by_day=True,
)
INVERTER_SUMMARY = Table(
    "inverter_summary",
    "plant_id bigint, inverter_id string, actual_kwh double, expected_kwh double, performance_ratio double, "
    "lost_kwh double, lost_to_downtime_kwh double, availability_pct double",
    key=("inverter_id",),
)
