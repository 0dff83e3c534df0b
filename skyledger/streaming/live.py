"""Write streams to tables with exactly-once semantics."""

from collections.abc import Callable, Mapping
from contextlib import nullcontext
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from skyledger.runtime import cached, create_empty_df
from skyledger.sources.lake import Lake
from skyledger.sources.table import Table

TransformFn = Callable[[DataFrame], DataFrame]
StoreFn = Callable[[Table, DataFrame, Mapping], None]


def unchanged(rows: DataFrame) -> DataFrame:
    return rows


def make_merge_store(merge_fn: TransformFn) -> StoreFn:
    """Return a store function that applies ``merge_fn`` to the union of new rows and their existing partitions."""
    return lambda table, rows, notes: table.merge(
        rows, lambda stored, new: merge_fn(stored.unionByName(new)), notes
    )


@dataclass(frozen=True)
class LiveTable:
    """A target table of a streaming job.

    ``summarise`` converts a micro-batch to the table's schema, or is None if it already matches. ``store``
    writes the result in a single commit, and ``present`` transforms the stored rows for readers.
    """

    name: str
    summarise: TransformFn | None
    store: StoreFn
    day_column: str | None = None
    present: TransformFn = unchanged

    def table(self, lake: Lake) -> Table:
        return lake.table("live", self.name, self.day_column)

    def read(self, lake: Lake) -> DataFrame:
        return self.present(self.table(lake).read())

    def has_epoch(self, lake: Lake, epoch: int) -> bool:
        """Return whether this micro-batch is already committed. Its epoch is committed atomically with its rows."""
        committed_epoch = self.table(lake).head().notes.get("epoch")
        if committed_epoch is not None and committed_epoch > epoch:
            raise RuntimeError(
                f"{self.table(lake).path} is ahead of its stream's checkpoint"
            )
        return committed_epoch == epoch

    def take_in(self, lake: Lake, batch_df: DataFrame, epoch: int) -> None:
        table = self.table(lake)
        df = self.summarise(batch_df) if self.summarise else batch_df
        # Merging into an existing table reads the batch twice. Untransformed input is cheaper to reread than to cache.
        with cached(df) if self.summarise and table.exists() else nullcontext():
            self.store(table, df, {"epoch": epoch})


@dataclass(frozen=True)
class StreamJob:
    """A stream and the tables that it feeds; the first is the main one and keeps the stream's checkpoint.

    ``prepare`` is work on a micro-batch that is done once and kept while the tables take it in.
    """

    stream: DataFrame
    tables: tuple[LiveTable, ...]
    prepare: TransformFn | None = None

    def start(self, lake: Lake, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every`` (e.g. ``"5 minutes"``), or ``availableNow`` if omitted."""
        main_table = self.tables[0].table(lake)
        checkpoint = main_table.path / "checkpoint"
        if main_table.exists() and not checkpoint.exists():
            raise RuntimeError(
                f"{checkpoint} is gone; starting over would count rows twice"
            )
        writer = self.stream.writeStream.foreachBatch(partial(self.apply, lake))
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        return writer.start(checkpointLocation=str(checkpoint))

    def catch_up(self, lake: Lake) -> DataFrame:
        """Process all available data and return the main table."""
        self.start(lake).awaitTermination()
        if not self.tables[0].table(lake).exists():
            self.apply(lake, create_empty_df(lake.spark, self.stream.schema), epoch=-1)
        return self.tables[0].read(lake)

    def apply(self, lake: Lake, batch_df: DataFrame, epoch: int) -> None:
        """Write a micro-batch to each table that hasn't committed it, as Spark replays the last batch on restart."""
        with (
            cached(self.prepare(batch_df)) if self.prepare else nullcontext(batch_df)
        ) as prepared_df:
            for live_table in self.tables:
                if not live_table.has_epoch(lake, epoch):
                    live_table.take_in(lake, prepared_df, epoch)
