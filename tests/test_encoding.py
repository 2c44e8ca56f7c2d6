from doublebill import operators as ops
from doublebill import plans
from doublebill.sources.tables import create_small_dataframe
from tests.support import assert_rows_equal, validate_physical_plan

VECTOR_SCHEMA = "user_id long, watched array<int>"


def test_vectors_to_baskets_extracts_indices_without_higher_order_functions(spark):
    rows = [
        (1, [0, 1, 1]),
        (2, None),
        (3, []),
        (4, [None, 2, 1, 0]),
        (4, [0]),
        (None, [1]),
    ]
    baskets_df = ops.vectors_to_baskets(
        create_small_dataframe(spark, rows, VECTOR_SCHEMA).repartition(1)
    )
    assert_rows_equal(
        baskets_df,
        [
            (1, 3, [1, 2]),
            (2, None, None),
            (3, 0, []),
            (4, 4, [2]),
            (4, 1, []),
            (None, 1, [0]),
        ],
    )
    assert "lambdafunction" not in validate_physical_plan(baskets_df)


def test_stored_vectors_are_converted_to_sparse_format(spark, tmp_path):
    create_small_dataframe(spark, [(1, [0, 1, 1])], VECTOR_SCHEMA).write.parquet(
        str(tmp_path / "vectors")
    )
    assert_rows_equal(
        plans.sparse_watch_vectors(spark, str(tmp_path), str(tmp_path / "vectors")),
        [(1, 3, "1,2")],
    )
