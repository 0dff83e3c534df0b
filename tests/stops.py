"""Fault injection helpers that simulate job crashes. Tables are specified as ``layer/name`` or just ``layer``."""

from unittest import mock

from pyspark import TaskContext
from pyspark.sql import DataFrame

from skyledger.sources.files import FilePath


class SimulatedCrash(Exception):
    pass


def _crash_at_commit(table: str, committed: bool, version: int | None = None):
    original_create_text = FilePath.create_text

    def create_text_with_crash(path: FilePath, text: str) -> None:
        should_crash = f"/{table}/" in str(path) and (
            version is None or str(path).endswith(f"/{version:010d}.json")
        )
        if committed or not should_crash:
            original_create_text(path, text)
        if should_crash:
            raise SimulatedCrash(table)

    return mock.patch.object(FilePath, "create_text", create_text_with_crash)


def stop_before_commit(table: str, version: int | None = None):
    """Simulate a crash after data is written but before it is committed, optionally only for the given ``version``."""
    return _crash_at_commit(table, committed=False, version=version)


def stop_after_commit(table: str):
    """Simulate a crash immediately after a commit, before any post-commit steps run."""
    return _crash_at_commit(table, committed=True)


def inject_task_failures(df: DataFrame) -> DataFrame:
    """Return the same rows, but fail each task's first attempt after it has yielded all its batches."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("task lost")

    return df.mapInArrow(fail_first_attempt, df.schema)
