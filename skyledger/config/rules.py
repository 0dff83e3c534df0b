"""Configuration for data quality rules and freshness limits."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from skyledger.config import collect_config_rows, read_toml


@dataclass(frozen=True)
class Rule:
    """A column-level test: ``not_null``, ``unique``, ``between``, ``accepted_values`` or ``relationships``."""

    rule_id: int
    table_name: str
    column_name: str
    test_name: str
    min_value: float | None = None
    max_value: float | None = None
    accepted: Sequence[str | None] | None = None
    parent_table: str | None = None
    parent_column: str | None = None


def load_rules(layer: str, path: str | None = None) -> list[Rule]:
    """Load the rules for ``layer`` from a file in ``rules.toml`` format, assigning IDs in file order."""
    rule_configs = [
        (table, column, test, {} if settings is True else settings)
        for table, columns in read_toml(path, "rules.toml").get(layer, {}).items()
        for column, tests in columns.items()
        for test, settings in tests.items()
        if settings is not False
    ]
    return [
        Rule(rule_id, table, column, test, **settings)
        for rule_id, (table, column, test, settings) in enumerate(rule_configs, 1)
    ]


def rules_from_table(quality_rules: DataFrame) -> list[Rule]:
    return sorted(
        (Rule(**row) for row in collect_config_rows(quality_rules)),
        key=lambda rule: rule.rule_id,
    )


@dataclass(frozen=True)
class FreshnessLimits:
    """A table's load timestamp column and the age thresholds for a freshness warning or error."""

    loaded_at: str = "load_dt"
    warn_after_hours: float = 24
    error_after_hours: float = 48

    def __post_init__(self) -> None:
        if not 0 <= self.warn_after_hours <= self.error_after_hours:
            raise ValueError(
                "freshness needs 0 <= warn_after_hours <= error_after_hours"
            )


def load_freshness(path: str | None = None) -> dict[str, FreshnessLimits]:
    """Load the freshness limits for each table from a file in ``rules.toml`` format."""
    config = read_toml(path, "rules.toml").get("freshness", {})
    return {table: FreshnessLimits(**settings) for table, settings in config.items()}
