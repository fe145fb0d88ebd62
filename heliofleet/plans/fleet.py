"""The standard analysis pipeline over one set of base tables."""

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, min_by

from heliofleet.operators import causes, cleaning, losses, model
from heliofleet.operators.readings import (
    get_daylight_readings,
    join_weather_by_day,
    label_readings,
    label_status,
)
from heliofleet.scaling.checkpoints import (
    Measured,
    checkpoint_with_stats,
    scratch_table,
)
from heliofleet.scaling.concurrency import run_concurrently
from heliofleet.settings import DEFAULTS, Settings
from heliofleet.sources.store import Store
from heliofleet.tables import GENERATION, INVERTERS, WEATHER


@dataclass(frozen=True, eq=False)
class Fleet:
    """The base tables and their derived DataFrames, each built on first access and then reused.

    Properties are named after the operators that compute them; see those operators for their output.

    Attributes:
        daily: Whether to fit capacity from the daily sums, so that capacity and all daily metrics share one scan of
            the readings. See :meth:`for_single_readings` for the alternative; both produce the same capacity.
    """

    generation: DataFrame
    inverters: DataFrame
    weather: DataFrame
    settings: Settings = DEFAULTS
    daily: bool = True

    @classmethod
    def of(cls, store: Store, settings: Settings = DEFAULTS) -> "Fleet":
        """Create a fleet from the base tables in ``store``."""
        return cls(
            store.read(GENERATION), store.read(INVERTERS), store.read(WEATHER), settings
        )

    @classmethod
    def read(
        cls, spark: SparkSession, store_dir: str, settings: Settings = DEFAULTS
    ) -> "Fleet":
        """Create a fleet from the base tables in ``store_dir``."""
        return cls.of(Store(spark, store_dir), settings)

    @classmethod
    def from_feeds(
        cls,
        generation_feed: DataFrame,
        weather_feed: DataFrame,
        settings: Settings = DEFAULTS,
    ) -> "Fleet":
        """Create a fleet directly from the raw feeds, keeping AC power as the only generation measure.

        The other measures are null because no loss calculation uses them. Each feed is read and parsed once.
        Deduplication never drops an inverter's first row, so its plant can be derived from the deduplicated rows.
        """
        required_cols = [*GENERATION.key, "plant_id", "arrival_id", "ac_power"]
        generation, weather = run_concurrently(
            generation_feed.sparkSession,
            lambda: scratch_table(
                cleaning.dedup_generation(generation_feed, by_day=True).select(
                    *required_cols
                )
            ),
            lambda: scratch_table(
                cleaning.dedup_weather(weather_feed, by_day=True).select(
                    *WEATHER.columns
                )
            ),
        )
        inverters = generation.groupBy("inverter_id").agg(
            min_by("plant_id", "arrival_id").alias("plant_id")
        )
        columns = [
            name if name in generation.columns else f"double(NULL) AS {name}"
            for name in GENERATION.columns
        ]
        return cls(
            generation.selectExpr(*columns), scratch_table(inverters), weather, settings
        )

    def of_plant(self, plant_id: int) -> "Fleet":
        """Filter the fleet to one plant. Its metrics match a full-fleet run, and other plants are not computed."""
        inverters, weather = (
            df.filter(col("plant_id") == plant_id)
            for df in (self.inverters, self.weather)
        )
        return replace(self, inverters=scratch_table(inverters), weather=weather)

    def for_single_readings(self) -> "Fleet":
        """Return a copy for jobs without daily metrics, whose capacity fit reads only high-irradiation readings."""
        return replace(self, daily=False)

    @cached_property
    def readings(self) -> DataFrame:
        return label_readings(
            self.generation, self.inverters, self.weather, self.settings
        )

    @cached_property
    def day_sums(self) -> DataFrame:
        daylight = get_daylight_readings(
            self.generation, self.inverters, self.weather, self.settings
        )
        # Write to Parquet so that column pruning skips the calibration arrays everywhere except the capacity fit.
        return scratch_table(
            model.day_sums(daylight, self.settings, with_calibration=True)
        )

    @property
    def capacity(self) -> DataFrame:
        return self._capacity.rows

    @cached_property
    def scored(self) -> DataFrame:
        return model.score_readings(
            self.generation, self.inverters, self.weather, self._capacity, self.settings
        )

    @cached_property
    def scored_by_day(self) -> DataFrame:
        """Scored readings with each inverter-day in a single partition, for per-inverter aggregations."""
        return self._score_by_day(self.inverters)

    @cached_property
    def day_totals(self) -> DataFrame:
        return model.day_totals(self.day_sums, self._capacity, self.settings)

    @cached_property
    def daily_ratios(self) -> DataFrame:
        return losses.daily_ratios(self.day_totals)

    @cached_property
    def daily_performance(self) -> DataFrame:
        return losses.daily_performance(self.day_totals)

    @cached_property
    def flagged_days(self) -> DataFrame:
        return losses.flagged_days(self.daily_performance, self.settings)

    @cached_property
    def inverter_summary(self) -> DataFrame:
        return losses.inverter_summary(self.day_totals)

    @cached_property
    def loss_causes(self) -> DataFrame:
        power_limits = causes.detect_power_limits(self.scored_by_day, self.settings)
        inverters = scratch_table(
            self.inverters.join(power_limits, "inverter_id", "left")
        )
        return causes.loss_causes(self._score_by_day(inverters), self.settings)

    def _score_by_day(self, inverters: DataFrame) -> DataFrame:
        expected_power = model.compute_expected_power(
            self.weather, self._capacity, self.settings
        )
        return label_status(
            join_weather_by_day(self.generation, inverters, expected_power),
            self.settings,
        )

    @cached_property
    def _capacity(self) -> Measured:
        if self.daily:
            return checkpoint_with_stats(
                model.estimate_capacity_from_day_sums(self.day_sums, self.settings)
            )
        return checkpoint_with_stats(
            model.estimate_plant_capacity(self.readings, self.settings)
        )
