"""Parquet tables with atomic commits.

Overwriting Parquet in place can fail partway through. Instead, Spark writes every change to a new folder, and a
small commit file then lists the folders that make up the table::

    data/write_id=4f1c.../date=2024-02-05/part-*.parquet
    commits/0000000007.json

Until that file exists, readers see the previous version. A write replaces only the affected date partitions, and
files are immutable. Assumes a single writer per table at a time.
"""

import json
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date, datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from skyledger.functions.clock import is_in_dates, is_in_dates_sql
from skyledger.functions.sql_text import identifier
from skyledger.operators.evolve import conform_to_schema, can_evolve_in_place
from skyledger.operators.joins import union_by_name
from skyledger.runtime import (
    create_empty_df,
    is_small_input,
    get_small_input_partitions,
)
from skyledger.sources.catalog import (
    ParquetFiles,
    create_namespace,
    partition_values,
    create_or_replace_view,
)
from skyledger.sources.files import FilePath

Days = Collection[date | None]
CombineFn = Callable[[DataFrame, DataFrame], DataFrame]

# A daily load touches at most this many date partitions and is written without an extra shuffle.
FEW_DAYS = 8


@dataclass(frozen=True)
class Commit:
    """A table snapshot: its data ``folders`` plus the ``adopted`` external files, excluding their ``superseded`` days.

    ``marks`` holds each write's high-water mark (the maximum of the mark column). ``notes`` holds job metadata
    that must be committed atomically with the data.
    """

    version: int = 0
    schema: StructType = field(default_factory=StructType)
    folders: Sequence[str] = ()
    adopted: str | None = None
    superseded: Sequence[str | None] = ()
    marks: Mapping[str, str | None] = field(default_factory=dict)
    notes: Mapping = field(default_factory=dict)


def _get_write_id(folder: str) -> str:
    return folder.partition("/")[0]


def _to_partition_values(days: Days) -> set[str | None]:
    return {day and day.isoformat() for day in days}


def _with_write_id(schema: StructType) -> StructType:
    return StructType(list(schema)).add("write_id", "string")


class Table:
    """A table at ``path``, optionally partitioned by the date ``day_column`` and exposed to SQL as ``view``.

    Every write records the maximum of ``mark_column``, a date or timestamp that increases from run to run.
    """

    def __init__(
        self,
        path: FilePath,
        day_column: str | None = None,
        view: str | None = None,
        mark_column: str | None = None,
    ) -> None:
        self.spark = path.spark
        self.path = path
        self.day_column = day_column
        self.view = view
        self.mark_column = mark_column
        self._data = path / "data"
        self._commits = path / "commits"
        self._head = Commit()
        self._own_folders: set[str] = set()

    def head(self) -> Commit:
        """Return the latest commit, or version 0 if the table doesn't exist yet."""
        if self._commit_file(self._head.version + 1).exists():
            latest_file = max(
                name for name in self._commits.names() if name.endswith(".json")
            )
            payload = json.loads((self._commits / latest_file).read_text())
            self._head = Commit(
                **{**payload, "schema": StructType.fromJson(payload["schema"])}
            )
        return self._head

    def exists(self) -> bool:
        return self.head().version > 0

    def days(self) -> list[date]:
        """Return the sorted non-null partition dates. Uses folder names unless the table has adopted files."""
        if self.head().adopted:
            return [
                day
                for day in collect_distinct_days(self.read(), self.day_column)
                if day
            ]
        day_values = {
            partition_values(folder)[self.day_column] for folder in self.head().folders
        }
        return sorted(date.fromisoformat(value) for value in day_values if value)

    def read(
        self, days: Days | None = None, schema: StructType | None = None
    ) -> DataFrame:
        """Read the current snapshot, isolated from later commits. If ``days`` is given, read only those partitions.

        If ``schema`` is given, it is used as the read schema and a missing table is treated as empty.
        """
        head = self.head()
        if not head.version and schema is None:
            raise FileNotFoundError(f"there is no table at {self.path}")
        return self._read(
            head.folders if days is None else self._folders_of(head, days),
            schema or head.schema,
            days,
        )

    def read_beyond(self, mark: date | datetime) -> DataFrame:
        """Read the rows whose mark column is greater than ``mark``, skipping writes that have no such rows."""
        head, column = self.head(), self.mark_column
        skipped = {
            write_id
            for write_id, value in head.marks.items()
            if not value or self._parse_mark(value) <= mark
        }
        df = self._read(
            [folder for folder in head.folders if _get_write_id(folder) not in skipped],
            head.schema,
        )
        return df.filter(
            F.col(column) > F.lit(mark.isoformat()).cast(head.schema[column].dataType)
        )

    def high_water(self) -> date | datetime | None:
        """Return the high-water mark from commit metadata, or scan the table if some data has no recorded mark."""
        head = self.head()
        write_ids = {_get_write_id(folder) for folder in head.folders}
        if head.adopted or not write_ids <= head.marks.keys():
            return self.read().agg(F.max(self.mark_column)).first()[0]
        return max(
            (self._parse_mark(head.marks[key]) for key in write_ids if head.marks[key]),
            default=None,
        )

    def adopt(self, path: str, schema: StructType) -> None:
        """Create the table from existing Parquet data without copying it. Later writes supersede it per partition."""
        if self.exists():
            raise FileExistsError(f"there is a table at {self.path} already")
        self._commit(
            Commit(1, schema, adopted=str(FilePath(self.spark, path).required()))
        )

    def replace(
        self,
        df: DataFrame,
        days: Days | None = None,
        notes: Mapping | None = None,
        laid_out_as: str | None = None,
    ) -> None:
        """Overwrite the whole table, or only the ``days`` partitions, with ``df``. The table takes its schema.

        If ``laid_out_as`` is given, ``df`` is written without repartitioning and the label prefixes the write ID.
        """
        head, schema = self.head(), df.schema.toNullable()
        if days is not None and not can_evolve_in_place(head.schema, schema):
            retained_df = (
                self.read().filter(~is_in_dates(self.day_column, days))
                if days
                else self.read()
            )
            df = conform_to_schema(retained_df, schema).unionByName(df)
            days = None
        base = Commit() if days is None else head
        replaced_folders = set(self._folders_of(base, days or ()))
        superseded = (
            sorted({*base.superseded, *_to_partition_values(days)}, key=str)
            if base.adopted
            else ()
        )

        write_id = f"write_id={laid_out_as or ''}{uuid.uuid4().hex}"
        marks = {
            **base.marks,
            **self._write(df if laid_out_as else self._arranged(df, days), write_id),
        }
        new_folders = self._folders_in(write_id)
        self._own_folders.update(new_folders)

        folders = [
            folder for folder in base.folders if folder not in replaced_folders
        ] + new_folders
        marks = {key: marks[key] for key in map(_get_write_id, folders) if key in marks}
        notes = {**head.notes, **(notes or {})}
        self._commit(
            Commit(
                head.version + 1,
                schema,
                folders,
                base.adopted,
                superseded,
                marks,
                notes,
            )
        )

    def append(self, df: DataFrame, notes: Mapping | None = None) -> None:
        """Append ``df`` and evolve to its schema: new columns are null in existing rows, missing ones are dropped."""
        self.replace(df, days=(), notes=notes)

    def merge(
        self,
        df: DataFrame,
        combine: CombineFn,
        notes: Mapping | None = None,
        by_day: bool = True,
        laid_out_as: str | None = None,
    ) -> None:
        """Overwrite the date partitions present in ``df`` with ``combine(existing rows of those partitions, df)``.

        Pass ``by_day=False`` to combine with the whole table if rows can affect partitions other than their own.
        Pass ``laid_out_as`` to skip repartitioning, as in ``replace``, if ``combine`` already partitions by day.
        """
        if not self.exists():
            self.replace(
                combine(create_empty_df(self.spark, df.schema), df),
                notes=notes,
                laid_out_as=laid_out_as,
            )
            return
        days = (
            collect_distinct_days(df, self.day_column)
            if by_day and self.day_column
            else None
        )
        self.replace(combine(self.read(days), df), days, notes, laid_out_as)

    def unused_folders(self) -> list[str]:
        """List superseded and orphaned data folders, for a retention policy to delete while no job is running."""
        in_use = set(self.head().folders)
        folders = [
            folder
            for write_id in self._data.names()
            for folder in self._folders_in(write_id) or [write_id]
        ]
        return [str(self._data / folder) for folder in folders if folder not in in_use]

    def remove_own_unused_folders(self) -> None:
        """Delete the superseded folders written by this instance. Folders from other runs are not touched."""
        for folder in self._own_folders - set(self.head().folders):
            (self._data / folder).remove()
            self._own_folders.remove(folder)

    def publish(self) -> None:
        """Point the table's view at the current snapshot, creating its namespace if needed."""
        head = self.head()
        if self.view is None or not head.version:
            return
        sources = (
            [ParquetFiles(head.adopted, head.schema, condition=self._not_superseded())]
            if head.adopted
            else []
        )
        if head.folders or not sources:
            partition_keys = [
                column for column in ("write_id", self.day_column) if column
            ]
            sources.append(
                ParquetFiles(
                    str(self._data),
                    _with_write_id(head.schema),
                    partition_keys,
                    list(head.folders),
                )
            )
        create_namespace(
            self.spark, self.view.rpartition(".")[0], str(self.path).rpartition("/")[0]
        )
        create_or_replace_view(self.spark, self.view, head.schema.names, sources)

    def _commit_file(self, version: int) -> FilePath:
        return self._commits / f"{version:010d}.json"

    def _commit(self, commit: Commit) -> None:
        text = json.dumps({**vars(commit), "schema": commit.schema.jsonValue()})
        self._commit_file(commit.version).create_text(text)
        self._head = commit
        self.publish()

    def _arranged(self, df: DataFrame, days: Days | None) -> DataFrame:
        """Repartition by day, unless every task can already write a reasonably sized file for each day."""
        if self.day_column is None:
            return df
        if is_small_input(df):
            return df.repartition(
                get_small_input_partitions(self.spark), self.day_column
            )
        # Unlike repartition, the rebalance hint splits a skewed date partition across many tasks.
        return (
            df
            if days and len(days) <= FEW_DAYS
            else df.hint("rebalance", self.day_column)
        )

    def _write(self, df: DataFrame, write_id: str) -> dict[str, str | None]:
        """Write ``df`` and return its ``Commit.marks`` entry, collected as an observed metric during the write."""
        observation = Observation()
        has_mark_column = self.mark_column in df.columns
        if has_mark_column:
            df = df.observe(
                observation, F.max(self.mark_column).cast("string").alias("mark")
            )
        df.write.parquet(str(self._data / write_id), partitionBy=self.day_column)
        return {write_id: observation.get["mark"]} if has_mark_column else {}

    def _parse_mark(self, text: str) -> date | datetime:
        return (
            date
            if self._head.schema[self.mark_column].dataType == DateType()
            else datetime
        ).fromisoformat(text)

    def _folders_in(self, write_id: str) -> list[str]:
        if self.day_column is None:
            return [write_id]
        return [
            f"{write_id}/{name}"
            for name in (self._data / write_id).names()
            if "=" in name
        ]

    def _folders_of(self, commit: Commit, days: Days) -> list[str]:
        day_values = _to_partition_values(days)
        return [
            f
            for f in commit.folders
            if day_values and partition_values(f)[self.day_column] in day_values
        ]

    def _not_superseded(self) -> str:
        days = [value and date.fromisoformat(value) for value in self._head.superseded]
        return f"NOT ({is_in_dates_sql(self.day_column, days)})" if days else "true"

    def _read(
        self, folders: Sequence[str], schema: StructType, days: Days | None = None
    ) -> DataFrame:
        """Read ``folders`` plus the adopted rows that are not superseded, filtering the latter to ``days`` if given."""
        head, dfs = self._head, []
        if folders:
            reader = self.spark.read.schema(_with_write_id(schema)).option(
                "basePath", str(self._data)
            )
            dfs.append(
                reader.parquet(*(str(self._data / folder) for folder in folders))
            )
        # Including a superseded day (e.g. null) in the filter would stop Parquet from pruning its row groups.
        active_days = [
            day
            for day in days or ()
            if (day and day.isoformat()) not in head.superseded
        ]
        if head.adopted and (days is None or active_days):
            adopted_df = (
                self.spark.read.schema(schema)
                .parquet(head.adopted)
                .filter(self._not_superseded())
            )
            dfs.append(
                adopted_df
                if days is None
                else adopted_df.filter(is_in_dates(self.day_column, active_days))
            )
        dfs = [df.selectExpr(*map(identifier, schema.names)) for df in dfs]
        return union_by_name(dfs) if dfs else create_empty_df(self.spark, schema)


def collect_distinct_days(df: DataFrame, column: str) -> list[date | None]:
    """Collect the sorted distinct dates in ``column``. The result is bounded by the date range, not the row count."""
    return sorted(
        (day for (day,) in df.select(column).distinct().collect()),
        key=lambda day: day or date.min,
    )
