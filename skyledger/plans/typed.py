"""Publish the typed views that the warehouse uses to read the base tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from skyledger.config.layouts import Layouts, default_layouts
from skyledger.models.typed import build_typed_select
from skyledger.schemas import RECORD_KINDS
from skyledger.sources.catalog import create_namespace
from skyledger.sources.lake import Lake


def publish_views(
    lake: Lake, kinds: Iterable[str] = RECORD_KINDS, layouts: Layouts | None = None
) -> dict[str, DataFrame]:
    """Create or replace ``<lake name>_typed.<kind>`` over each base table using its layout, and return the views."""
    spark = lake.spark
    namespace = lake.namespace("typed")
    create_namespace(spark, namespace, str(lake.root / "typed"))
    views = {}
    for kind in kinds:
        base_table = lake.base(kind)
        if not base_table.exists():
            raise FileNotFoundError(
                f"nothing has been loaded into {base_table.view} yet"
            )
        base_table.publish()
        select_list = ", ".join(
            build_typed_select(
                (layouts or default_layouts())[kind], base_table.head().schema
            )
        )
        spark.sql(
            f"CREATE OR REPLACE VIEW {namespace}.{kind} AS SELECT {select_list} FROM {base_table.view}"
        )
        views[kind] = spark.table(f"{namespace}.{kind}")
    return views
