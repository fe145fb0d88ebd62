"""Lineage tracking that detects stale outputs by fingerprinting their input files."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass

from heliofleet.settings import Settings
from heliofleet.sources import filesystem
from heliofleet.sources.store import Store


class StaleOutputError(RuntimeError):
    """Raised when a job depends on an output that is out of date with its input tables."""


@dataclass(frozen=True)
class LineageRecord:
    """Lineage metadata that ``job`` writes to ``output`` about the tables at the ``inputs`` paths."""

    output: Store
    job: str
    inputs: Sequence[str]

    @contextmanager
    def publishing(self, settings: Settings) -> Iterator[None]:
        """Mark the output as stale while the block runs. On success, record the input fingerprints taken on entry."""
        record = {"inputs": self._fingerprint(), "settings": asdict(settings)}
        filesystem.write_record(
            self.output.spark, self._location, record | {"inputs": "unfinished"}
        )
        yield
        filesystem.write_record(self.output.spark, self._location, record)

    def settings(self) -> Settings | None:
        """Return the settings used by the job's last run, if recorded."""
        record = filesystem.read_record(self.output.spark, self._location)
        return record and Settings(**record["settings"])

    def is_stale(self) -> bool:
        """Return whether the inputs have changed since the last run, or that run was interrupted.

        Outputs without a lineage record, such as externally produced tables, are assumed to be up to date.
        """
        if not filesystem.exists(self.output.spark, self._location):
            return False
        record = filesystem.read_record(self.output.spark, self._location)
        return record is None or record["inputs"] != self._fingerprint()

    def require_current(self) -> None:
        """Raise :class:`StaleOutputError` if the output is stale."""
        if self.is_stale():
            raise StaleOutputError(
                f"What '{self.job}' wrote to {self.output.root} is out of date; run it again first."
            )

    @property
    def _location(self) -> str:
        return f"{self.output.root}/stamps/{self.job}.json"

    def _fingerprint(self) -> list[str]:
        return [
            filesystem.fingerprint(self.output.spark, location)
            for location in self.inputs
        ]
