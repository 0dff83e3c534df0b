"""Metadata that identifies a single job run."""

import uuid
from dataclasses import dataclass, field
from datetime import UTC, date, datetime

from pyspark.sql import Column

from skyledger.functions.clock import time_literal


def utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


@dataclass(frozen=True)
class Run:
    """A run's optional logical date, and the batch ID and UTC timestamp written to its output.

    The values are fixed before any task starts, so task retries write identical rows.
    """

    day: date | None = None
    batch_id: str = field(default_factory=lambda: str(uuid.uuid4()))
    started_at: datetime = field(default_factory=utc_now)

    def __post_init__(self) -> None:
        if not self.batch_id.strip():
            raise ValueError("a run needs a batch id")

    def stamp(self) -> Column:
        return time_literal(self.started_at)
