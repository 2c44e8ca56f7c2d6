import pytest
from pyspark.sql.functions import spark_partition_id

from doublebill import operators as ops
from doublebill.scratch import materialize_with_size
from tests.support import assert_rows_equal, settings


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join_and_distributes_hot_keys(spark, how):
    skewed_df = spark.range(3000).selectExpr(
        "id", "if(id % 10 = 0, nullif(id, 50), id % 2) AS key"
    )
    lookup = materialize_with_size(
        spark.range(100).selectExpr("id div 2 * 10 AS key", "id AS value")
    )
    joined_df = ops.join_evenly(skewed_df, lookup, "key", how)
    assert_rows_equal(joined_df, skewed_df.join(lookup.table, "key", how).collect())
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        partition_sizes = [
            row["count"]
            for row in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert max(partition_sizes) < sum(partition_sizes) / 4
