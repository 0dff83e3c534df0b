"""Propagate column configuration changes to staging, the base tables and the typed views."""

from pyspark.sql import DataFrame

from skyledger.config.layouts import Layouts
from skyledger.plans.extract import stage_documents
from skyledger.plans.load import load_days
from skyledger.plans.run import Run
from skyledger.plans.typed import publish_views
from skyledger.sources.documents import get_latest_deliveries
from skyledger.sources.lake import Lake
from skyledger.sources.table import collect_distinct_days


def change_layout(
    lake: Lake, documents: DataFrame, layouts: Layouts, batch_id: str
) -> dict[str, DataFrame]:
    """Load each day's latest deliveries into the tables in ``layouts`` and return their updated views.

    Each table commits its new columns, new types and batches atomically, so an interrupted run leaves the previous
    version readable. Retrying with the same ``batch_id`` is idempotent.
    """
    run = Run(batch_id=batch_id)
    days = collect_distinct_days(documents, "exec_date")
    kinds = list(layouts)
    stage_documents(
        lake, get_latest_deliveries(documents, days), run, days, kinds, layouts
    )
    load_days(lake, days, run, kinds, layouts)
    return publish_views(lake, kinds, layouts)
