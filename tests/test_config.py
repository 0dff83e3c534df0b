from collections import Counter

import pytest

from skyledger import schemas
from skyledger.config import MAX_CONFIG_ROWS, collect_config_rows
from skyledger.config.layouts import (
    ColumnSpec,
    default_layouts,
    group_specs,
    load_layouts,
)
from skyledger.config.rules import load_rules
from skyledger.sources.dataset import Dataset


@pytest.mark.parametrize("kind", schemas.RECORD_KINDS)
def test_declared_schemas_match_dataset_tables(spark, data_root, kind):
    dataset = Dataset(spark, data_root / "sf0.001")
    assert dataset.read(f"staged_{kind}").schema == schemas.staged_schema(kind)
    assert dataset.read(f"base_{kind}").schema == schemas.history_schema(kind)


def test_default_layouts_match_dataset_config(spark, data_root):
    dataset_layouts = Dataset(spark, data_root / "sf0.001").layouts()
    assert {
        kind: dataset_layouts[kind] for kind in schemas.RECORD_KINDS
    } == default_layouts()


def test_default_rules_cover_every_layer():
    rule_counts = Counter(
        rule.test_name
        for layer in ("base", "typed", "warehouse")
        for rule in load_rules(layer)
    )
    assert rule_counts == {
        "not_null": 15,
        "between": 13,
        "accepted_values": 7,
        "unique": 2,
        "relationships": 2,
    }


def test_load_layouts_rejects_unknown_validation(tmp_path):
    path = tmp_path / "columns.toml"
    path.write_text(
        '[air]\nwind = { mapping = "current.wind", data_type = "FLOAT", validation = "wind_sped" }'
    )
    with pytest.raises(ValueError, match="wind_sped"):
        load_layouts(str(path))


def test_group_specs_rejects_multiple_source_arrays_per_table():
    with pytest.raises(ValueError, match="more than one array"):
        group_specs(
            [
                ColumnSpec(1, "t", "a", "x[].a", "STRING"),
                ColumnSpec(2, "t", "b", "y[].b", "STRING"),
            ]
        )


def test_collect_config_rows_enforces_row_limit(spark):
    with pytest.raises(ValueError, match="at most"):
        collect_config_rows(spark.range(MAX_CONFIG_ROWS + 1))
