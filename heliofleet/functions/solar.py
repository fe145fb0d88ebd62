"""SQL expressions for the physical model and for classifying readings and days."""

from heliofleet.functions.rounding import round_half_up
from heliofleet.settings import Settings

IS_DAYLIGHT = "irradiation > 0"
IS_SUSPECT = "(irradiation = 0 AND ac_power > 0)"


def unit_output(settings: Settings, module_temp: str = "module_temp") -> str:
    """Compute expected kW per kW of capacity using PVWatts (Dobos, *PVWatts Version 5 Manual*, NREL, 2014).

    Capacity is calibrated on AC power, so there is no separate efficiency, clipping limit or floor at zero.
    """
    return f"(irradiation * (1 + {settings.temp_coeff}D * ({module_temp} - {settings.rated_temp}D)))"


def is_sunlit_reading(settings: Settings) -> str:
    """Check whether irradiation is high enough for a working inverter to produce power."""
    return f"(irradiation > {settings.sun_up}D)"


def is_down(settings: Settings) -> str:
    """Check whether AC power is exactly zero in a sunlit reading."""
    return f"({is_sunlit_reading(settings)} AND ac_power = 0)"


def status(settings: Settings) -> str:
    """Classify a reading as ``down``, ``suspect`` (power without sunlight) or ``ok`` (all others, including nulls)."""
    return f"CASE WHEN {is_down(settings)} THEN 'down' WHEN {IS_SUSPECT} THEN 'suspect' ELSE 'ok' END"


def is_high_irradiation(settings: Settings) -> str:
    """Check whether irradiation is high enough to estimate capacity from the reading."""
    return f"(irradiation > {settings.strong_sun}D)"


def implied_capacity(settings: Settings) -> str:
    """Compute the capacity implied by AC power for ``ok`` readings at high irradiation, or null otherwise."""
    capacity_expr = f"try_divide(ac_power, {unit_output(settings)})"
    return f"CASE WHEN status = 'ok' AND {is_high_irradiation(settings)} THEN {capacity_expr} END"


def has_plausible_temp(settings: Settings) -> str:
    """Check whether the module temperature is within the plausible range for a working sensor."""
    return f"(module_temp >= {settings.min_module_temp}D AND module_temp <= {settings.max_module_temp}D)"


def energy_kwh(power_sum: str, settings: Settings) -> str:
    """Convert a sum of power readings in kW to energy in kWh."""
    return f"(({power_sum}) / {settings.readings_per_hour}D)"


def duration_hours(n_readings: str, settings: Settings) -> str:
    """Convert a reading count to a duration in hours."""
    return f"(({n_readings}) / {settings.readings_per_hour}D)"


def performance_ratio(actual: str, expected: str) -> str:
    """Compute the published ratio of actual to expected energy, to three decimals, or null if ``expected`` is zero."""
    return round_half_up(f"try_divide({actual}, {expected})", 3)


def is_flagged(ratio: str, settings: Settings) -> str:
    """Check whether a day's published ratio is below the flag threshold."""
    return f"({ratio} < {settings.flag_ratio}D)"


def is_downtime_day(settings: Settings) -> str:
    """Check whether a day has enough downtime to explain a shortfall."""
    return f"(hours_down >= {settings.downtime_hours}D)"


def availability_pct(n_down: str, n_sunlit: str) -> str:
    """Compute the percentage of sunlit readings in which the inverter was running."""
    return f"try_divide(100D * ({n_sunlit} - {n_down}), {n_sunlit})"
