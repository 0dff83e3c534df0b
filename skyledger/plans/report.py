"""Build the daily alert report from the stored alerts table."""

import uuid
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame

from skyledger.models import alert_report
from skyledger.plans.run import Run
from skyledger.plans.warehouse import ALERTS
from skyledger.runtime import cached, materialize
from skyledger.sources.lake import Lake


class Message(NamedTuple):
    """A message's numbered ``lines``, and the output ``folder`` whose text files hold it in filename order."""

    lines: DataFrame
    folder: str


def _read_due_alerts(lake: Lake, report_date: date) -> DataFrame:
    return ALERTS.read(
        lake, [day for day in ALERTS.table(lake).days() if day >= report_date]
    )


def read_report(lake: Lake, report_date: date) -> DataFrame:
    """Return the stored alerts on or after ``report_date``. Earlier partitions are pruned."""
    return alert_report.alerts_since(_read_due_alerts(lake, report_date), report_date)


def write_message(
    lake: Lake, report_date: date, run: Run, alerts_df: DataFrame | None = None
) -> Message:
    """Write the message for a notifier to pick up once the ``_SUCCESS`` marker exists.

    The message lists the due alerts in ``alerts_df`` (default: the stored alerts). Each run writes to its own
    directory under the report date, and the directory names sort chronologically.
    """
    dir_name = f"{run.started_at:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    output_path = str(lake.root / "messages" / report_date.isoformat() / dir_name)
    alerts_df = _read_due_alerts(lake, report_date) if alerts_df is None else alerts_df
    with cached(alert_report.build_message_lines(alerts_df, report_date)) as lines_df:
        lines_df.select("line").write.text(output_path)
        return Message(materialize(lines_df), output_path)
