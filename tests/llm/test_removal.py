import pytest
from pyspark.sql import functions as F

from skyledger.llm.removal import bitmap_anti_join
from tests.support import settings


@pytest.mark.parametrize("max_bits, least_in_place", [(1 << 20, 2600), (64, 0)])
def test_bitmap_anti_join_removes_matches_and_limits_shuffle(
    spark, max_bits, least_in_place
):
    df = spark.range(3000, numPartitions=2).selectExpr(
        "id", "array(nullif(id, 0)) AS key"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = bitmap_anti_join(
            df, df.filter("id % 10 = 0").select("key"), ["key"], max_bits
        )
        actual = result_df.select("id", F.spark_partition_id() < 2).collect()
    assert sorted(row_id for row_id, _ in actual) == [
        row_id for row_id in range(3000) if row_id % 10
    ]
    assert sum(is_unshuffled for _, is_unshuffled in actual) >= least_in_place
