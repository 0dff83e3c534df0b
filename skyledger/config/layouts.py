"""Column configuration: each column's path in a city's JSON, its data type and its validator."""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StringType

from skyledger.config import collect_config_rows, read_toml
from skyledger.functions.convert import CONVERSIONS, TRANSFORMATIONS
from skyledger.functions.validate import VALIDATORS

JsonPath = tuple[str, ...]


def _split_path(dotted_path: str) -> JsonPath:
    return tuple(segment for segment in dotted_path.split(".") if segment)


@dataclass(frozen=True)
class ColumnSpec:
    """Spec for one extracted column. In the dotted ``mapping`` path, ``[]`` marks an array to explode into rows."""

    spec_id: int
    table_name: str
    column_name: str
    mapping: str
    data_type: str
    transformation: str | None = None
    validation: str | None = None

    @property
    def array_path(self) -> JsonPath | None:
        """The path from the city entry to the array to explode, if any."""
        prefix, marker, _ = self.mapping.partition("[]")
        return _split_path(prefix) if marker else None

    @property
    def value_path(self) -> JsonPath:
        """The path to the value, relative to the array element, or to the city entry if there is no array."""
        return _split_path(self.mapping.split("[]", 1)[-1])

    @property
    def spark_type(self) -> DataType:
        return (
            CONVERSIONS[self.data_type].spark_type
            if self.data_type in CONVERSIONS
            else StringType()
        )

    def unknown_names(self) -> dict[str, str]:
        """Return the settings that refer to an unknown data type, transformation or validator."""
        settings = (
            ("data_type", self.data_type, CONVERSIONS),
            ("transformation", self.transformation, TRANSFORMATIONS),
            ("validation", self.validation, VALIDATORS),
        )
        return {
            setting: name
            for setting, name, registry in settings
            if name is not None and name not in registry
        }


@dataclass(frozen=True)
class TableLayout:
    """The columns of one extracted table."""

    name: str
    columns: tuple[ColumnSpec, ...]

    def __post_init__(self) -> None:
        if len({spec.array_path for spec in self.columns} - {None}) > 1:
            raise ValueError(
                f"table {self.name} takes its rows from more than one array"
            )
        if len({spec.column_name for spec in self.columns}) < len(self.columns):
            raise ValueError(f"table {self.name} declares a column twice")

    @property
    def array_path(self) -> JsonPath | None:
        """The path of the array to explode into rows, or None if the table has one row per city entry."""
        return next(
            (spec.array_path for spec in self.columns if spec.array_path is not None),
            None,
        )


Layouts = dict[str, TableLayout]


def group_specs(specs: Iterable[ColumnSpec]) -> Layouts:
    specs_by_table: dict[str, list[ColumnSpec]] = {}
    for spec in sorted(specs, key=lambda spec: spec.spec_id):
        specs_by_table.setdefault(spec.table_name, []).append(spec)
    return {
        name: TableLayout(name, tuple(columns))
        for name, columns in specs_by_table.items()
    }


def load_layouts(path: str | None = None, shipped: str = "columns.toml") -> Layouts:
    """Read a file in the form of ``columns.toml``, or else a ``shipped`` one. A misspelt name in it is an error."""
    column_configs = [
        {"table_name": table, "column_name": column, **settings}
        for table, columns in read_toml(path, shipped).items()
        for column, settings in columns.items()
    ]
    specs = [
        ColumnSpec(spec_id, **settings)
        for spec_id, settings in enumerate(column_configs, 1)
    ]
    for spec in specs:
        if unknown := spec.unknown_names():
            raise ValueError(
                f"{spec.table_name}.{spec.column_name} has unknown settings: {unknown}"
            )
    return group_specs(specs)


@cache
def default_layouts() -> Layouts:
    return load_layouts()


def layouts_from_table(column_specs: DataFrame) -> Layouts:
    """Load layouts from a table with one row per column. Unknown names are kept so extraction can report them."""
    return group_specs(ColumnSpec(**row) for row in collect_config_rows(column_specs))
