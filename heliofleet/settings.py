"""Thresholds and physical constants shared by all jobs."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Settings:
    """Domain parameters. Power is in kW, irradiation in kW per square metre and temperature in degrees Celsius.

    Attributes:
        cadence_minutes: Sampling interval covered by one reading.
        dc_ratio_floor: Median AC/DC ratio below which a plant's DC power is considered incorrectly scaled.
        dc_divisor: Divisor that corrects incorrectly scaled DC power.
        sun_up: Irradiation above which zero output counts as an outage.
        strong_sun: Irradiation above which a reading is used to calibrate capacity.
        temp_coeff: Relative change in output per degree of module temperature.
        rated_temp: Module temperature at which capacity is rated.
        capacity_quantile: Quantile of the readings' implied capacities used as the capacity estimate.
        flag_ratio: Performance ratio below which a day is flagged.
        downtime_hours: Minimum outage hours for a flagged day to be attributed to downtime.
        min_module_temp: Minimum valid module temperature. Lower values indicate a faulty sensor.
        max_module_temp: Maximum valid module temperature. Higher values indicate a faulty sensor.
    """

    cadence_minutes: int = 15
    dc_ratio_floor: float = 0.5
    dc_divisor: float = 10.0
    sun_up: float = 0.1
    strong_sun: float = 0.6
    temp_coeff: float = -0.004
    rated_temp: float = 25.0
    capacity_quantile: float = 0.9
    flag_ratio: float = 0.75
    downtime_hours: float = 1.0
    min_module_temp: float = -50.0
    max_module_temp: float = 100.0

    def __post_init__(self) -> None:
        if self.cadence_minutes <= 0 or self.dc_divisor <= 0:
            raise ValueError("cadence_minutes and dc_divisor must be positive")
        if self.sun_up < 0 or self.strong_sun < 0:
            raise ValueError("sun_up and strong_sun must not be negative")
        if not 0 <= self.capacity_quantile <= 1:
            raise ValueError("capacity_quantile must lie between 0 and 1")

    @property
    def cadence_seconds(self) -> int:
        return self.cadence_minutes * 60

    @property
    def readings_per_hour(self) -> float:
        return 60 / self.cadence_minutes


DEFAULTS = Settings()
