from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from doublebill import files, scratch
from doublebill.sources import store as store_module
from doublebill.sources.store import Store, Table, sum_deltas
from doublebill.sources.tables import create_small_dataframe
from tests.support import assert_rows_equal, stop

COUNTS = Table("counts", "name string, n long")
AGGREGATED_COUNTS = COUNTS._replace(fold=sum_deltas)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path / "a, b é")


def counts(store, **counts_by_name):
    return create_small_dataframe(store.spark, counts_by_name.items(), COUNTS.schema)


def test_uncommitted_writes_are_not_visible(spark, store):
    with pytest.raises(InterruptedError), store.commit("first"):
        store.append(COUNTS, counts(store, a=1))
        assert Store(spark, store.folder).read(COUNTS).isEmpty()
        stop()
    assert store.labels() == []
    assert store.once("first", store.append, COUNTS, counts(store, a=2))
    assert not store.once("first", stop)
    assert_rows_equal(store.read(COUNTS), [("a", 2)])


def test_replace_supersedes_earlier_rows_without_deleting_them(store):
    store.once("first", store.replace, COUNTS, counts(store, a=1))
    store.once("second", store.replace, COUNTS, counts(store, b=2))
    store.once("third", store.append, COUNTS, counts(store, c=3))
    assert_rows_equal(store.read(COUNTS), [("b", 2), ("c", 3)])
    assert_rows_equal(store.read(COUNTS, as_of="first"), [("a", 1)])
    assert store.superseded(COUNTS.name) == store.paths(COUNTS.name, as_of="first")


def test_deltas_are_merged_on_read_and_eventually_compacted(store, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_UNFOLDED_PARTS", 2)
    batches = [
        (2, [("rising", 1), ("fading", 2)]),
        (-1, [("rising", 2), ("fading", 1)]),
        (-1, [("rising", 3)]),
    ]
    for batch_id, (delta, expected) in enumerate(batches):
        store.once(
            f"batch-{batch_id}",
            store.accumulate,
            AGGREGATED_COUNTS,
            counts(store, rising=1, fading=delta),
        )
        assert_rows_equal(store.read(AGGREGATED_COUNTS), expected)
    assert_rows_equal(
        store.spark.read.parquet(*store.paths(AGGREGATED_COUNTS.name)), [("rising", 3)]
    )


def test_compacting_small_deltas_does_not_rewrite_base_data(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_UNFOLDED_PARTS", 3)
    store.once(
        "start",
        store.replace,
        AGGREGATED_COUNTS,
        spark.range(20_000).selectExpr("string(id) AS name", "1 AS n"),
    )
    (base_path,) = store.paths(AGGREGATED_COUNTS.name)
    for batch_id in range(5):
        store.once(
            f"batch-{batch_id}",
            store.accumulate,
            AGGREGATED_COUNTS,
            counts(store, **{str(batch_id): -1, "new": 1}),
        )
    for reader in (store, Store(spark, store.folder)):
        assert (
            reader.paths(AGGREGATED_COUNTS.name)[0] == base_path
            and len(reader.paths(AGGREGATED_COUNTS.name)) <= 3
        )
        assert_rows_equal(
            reader.read(AGGREGATED_COUNTS).groupBy("n").count(), [(1, 19_995), (5, 1)]
        )


def test_writer_caches_directory_listing_and_detects_commits_from_other_writer(
    spark, store, monkeypatch
):
    store.once("batch-0", store.accumulate, AGGREGATED_COUNTS, counts(store, a=1))
    with monkeypatch.context() as patch:
        patch.setattr(files, "list_names", stop)
        store.once("batch-1", store.accumulate, AGGREGATED_COUNTS, counts(store, a=1))
        assert not store.once("batch-1", stop)
        assert_rows_equal(store.read(AGGREGATED_COUNTS), [("a", 2)])
    other_writer = Store(spark, store.folder)
    other_writer.once(
        "batch-2", other_writer.accumulate, AGGREGATED_COUNTS, counts(store, a=1)
    )
    assert not store.once("batch-2", stop)
    assert_rows_equal(store.read(AGGREGATED_COUNTS), [("a", 3)])


def test_writes_require_commit_with_valid_label(store):
    with pytest.raises(RuntimeError):
        store.append(COUNTS, counts(store, a=1))
    with pytest.raises(ValueError, match="label"):
        store.once("../elsewhere", stop)


def test_scratch_tables_use_checkpoint_dir_and_cleanup_is_scoped_to_step(spark):
    def get_first_input_file(df):
        return Path(urlparse(df.inputFiles()[0]).path)

    outer_path = get_first_input_file(scratch.materialize(spark.range(3)))
    with scratch.scratch_step(spark):
        step_path = get_first_input_file(scratch.materialize(spark.range(3)))
        assert step_path.exists()
    assert outer_path.is_relative_to(
        urlparse(scratch.get_checkpoint_folder(spark)).path
    )
    assert outer_path.exists()
    assert not step_path.exists()


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_folder(cluster_session)


def test_large_compressible_table_is_not_broadcast(spark):
    compressible = scratch.materialize_with_size(
        spark.range(2000).selectExpr("repeat('x', 10000) AS title")
    )
    assert compressible.size > scratch.BROADCAST_BYTES
    assert compressible.lookup is compressible.table
