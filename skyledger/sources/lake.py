"""Map the layers of a weather warehouse to directories under a root path and to catalog namespaces."""

import re
import uuid

from pyspark.sql import SparkSession

from skyledger.runtime import create_scratch_dir
from skyledger.sources.files import FilePath
from skyledger.sources.table import Table

# Layers whose tables are exposed to SQL users as <lake name>_<layer>.<table>.
PUBLISHED_LAYERS = ("base", "warehouse")


def _validate_name(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z]\w*", name, re.ASCII):
        raise ValueError(
            f"{name!r} must start with a letter and hold only letters, digits and underscores"
        )
    return name


class Lake:
    """Provides access to all tables in a deployment. Construction is cheap; tables are created on first write."""

    def __init__(
        self, spark: SparkSession, root: str | FilePath, name: str = "weather"
    ) -> None:
        self.spark = spark
        self.root = FilePath(spark, root).qualified()
        self.name = _validate_name(name)
        self._tables: dict[tuple[str, str], Table] = {}

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake with unique namespaces. Its files are deleted on application exit."""
        return cls(
            spark, create_scratch_dir(spark, "lake"), f"scratch_{uuid.uuid4().hex[:12]}"
        )

    def namespace(self, layer: str) -> str:
        return f"{self.name}_{layer}"

    def table(
        self,
        layer: str,
        name: str,
        day_column: str | None = None,
        watermark_column: str | None = None,
    ) -> Table:
        view = f"{self.namespace(layer)}.{name}" if layer in PUBLISHED_LAYERS else None
        table = Table(
            self.root / layer / _validate_name(name), day_column, view, watermark_column
        )
        return self._tables.setdefault((layer, name), table)

    def staging(self, kind: str) -> Table:
        """Return the staging table of extracted batches pending load, partitioned by ``load_day``."""
        return self.table("staging", kind, "load_day")

    def base(self, kind: str) -> Table:
        """Return the history table. Observations and forecasts are date-partitioned, so a load rewrites few days."""
        return self.table(
            "base", kind, None if kind == "location" else "date", "load_dt"
        )
