"""Tests for bundle shuffles under large-corpus conditions: many shards, multiple passes and task failures."""

from skyledger.llm.exchange import ShuffleSpec
from tests.support import values

SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}


def test_fan_out_per_pass_is_bounded():
    assert [ShuffleSpec(None, shards).counts for shards in (1, 256, 257)] == [
        [1],
        [256],
        [17, 289],
    ]
    assert ShuffleSpec(None, 16_000_000).counts == [252, 252**2, 252**3]
