"""Job configuration: column extraction specs and data quality rules."""

import tomllib
from importlib import resources
from pathlib import Path

from pyspark.sql import DataFrame

MAX_CONFIG_ROWS = 10_000


def read_toml(path: str | None, default_name: str) -> dict:
    """Parse the TOML file at ``path``, or the bundled file ``default_name`` if no path is given."""
    source = Path(path) if path else resources.files(__name__) / default_name
    return tomllib.loads(source.read_text(encoding="utf-8"))


def collect_config_rows(df: DataFrame) -> list[dict]:
    """Collect a configuration table as dicts. Raise ``ValueError`` if it exceeds ``MAX_CONFIG_ROWS``."""
    rows = df.take(MAX_CONFIG_ROWS + 1)
    if len(rows) > MAX_CONFIG_ROWS:
        raise ValueError(
            f"a configuration table may hold at most {MAX_CONFIG_ROWS} rows"
        )
    return [row.asDict() for row in rows]
