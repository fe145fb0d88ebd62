"""Performance analytics for fleets of photovoltaic plants, on Apache Spark."""

from heliofleet.plans.fleet import Fleet
from heliofleet.session import build_session
from heliofleet.settings import Settings
from heliofleet.sources.store import Store

__all__ = ["Fleet", "Settings", "Store", "build_session"]
