"""Job parameters. Time is always passed in explicitly so that reruns are deterministic."""

import uuid
from dataclasses import dataclass
from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import col, lit


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching how tables store timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


@dataclass(frozen=True)
class Run:
    """A scheduled run, with its logical time and the batch ID that makes retries idempotent."""

    time: datetime
    batch_id: str

    @classmethod
    def at(cls, time: datetime) -> "Run":
        """Create the daily run scheduled for ``time``."""
        return cls(time, f"run_{time:%Y-%m-%d}")

    @property
    def day(self) -> date:
        """The run's logical date."""
        return self.time.date()

    @property
    def timestamp(self) -> Column:
        """The run time as a ``timestamp_ntz`` literal, independent of the session time zone."""
        return lit(self.time.isoformat()).cast("timestamp_ntz")

    def owns_row(self) -> Column:
        """Return a predicate for this batch's rows. Facts keep the batch ID set on insert."""
        return col("batch_id") == self.batch_id

    def run_id(self, job_name: str) -> str:
        """Return a deterministic UUID for the job and batch, stable across retries."""
        return str(uuid.uuid5(uuid.NAMESPACE_OID, f"{job_name}/{self.batch_id}"))


@dataclass(frozen=True)
class ReportingWindow:
    """A date range with inclusive start and end."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(
                f"The window ends on {self.end}, before its start on {self.start}"
            )

    def contains(self, column: str) -> Column:
        """Return a predicate that checks whether a date column falls within the window."""
        return col(column).between(self.start, self.end)


DEFAULT_RUN = Run.at(datetime(2026, 2, 1, 2))
DEFAULT_WINDOW = ReportingWindow(date(2024, 1, 1), date(2025, 12, 31))
