"""Jobs that incrementally update stored results from batches of changes.

Each batch is one commit in ``output``. A rerun skips committed batches and resumes from the first pending one. A
batch whose rows have changed since it was merged is treated as pending, and merging a change is idempotent.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, when

from doublebill import operators as ops
from doublebill.incremental import counts, watch_table
from doublebill.plans import shared_sql as sql
from doublebill.plans.inputs import load_all_watches
from doublebill.scratch import lookup, materialize, materialize_with_size, scratch_step
from doublebill.settings import MIN_CONFIDENCE, MIN_SUPPORT, validate_arguments
from doublebill.sources.data_folder import read_table
from doublebill.sources.results import PAIR_COUNTS, RULES
from doublebill.sources.store import Store, sum_deltas

# Maximum number of batches that share one scan of the initial watches. Bounds the size of the resulting scratch table.
DELIVERIES_PER_SCAN = 8


def _apply_deliveries(
    store: Store,
    data_dir: str,
    apply_batch: Callable[..., None],
    read_ahead: bool = False,
) -> None:
    """Apply pending batches in order. With ``read_ahead``, prefetched watches may be passed as ``starting``."""
    changes = read_table(store.spark, data_dir, "rating_changes")
    batch_stats = changes.groupBy("batch_no").agg(
        count("*"), F.sum(F.hash(*changes.columns))
    )
    committed, pending = set(store.labels()), []
    for batch_no, row_count, checksum in sorted(batch_stats.collect()):
        label = f"batch-{batch_no}-{row_count}-{checksum % 2**32:08x}"
        if label not in committed:
            pending.append((batch_no, label))
    for offset in range(0, len(pending), DELIVERIES_PER_SCAN):
        labels = dict(pending[offset : offset + DELIVERIES_PER_SCAN])
        with scratch_step(store.spark):
            prefetched = (
                watch_table.prefetch_initial_watches(store, changes, list(labels))
                if read_ahead
                else {}
            )
            for batch_no, label in labels.items():
                batch_fn = (
                    partial(apply_batch, starting=prefetched[batch_no])
                    if prefetched
                    else apply_batch
                )
                store.once(
                    label, batch_fn, store, changes.filter(col("batch_no") == batch_no)
                )


def merge_rating_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge batches of rating upserts and deletes into the stored watch table."""
    store = Store(spark, output)
    store.once(
        "start",
        watch_table.initialize_watches,
        store,
        read_table(spark, data_dir, "ratings"),
    )
    _apply_deliveries(store, data_dir, watch_table.merge_changes)
    return watch_table.get_current_watches(store)


MERGE_RATING_CHANGES_SQL = f"""
WITH {sql.CHANGED_WATCHES}
SELECT user_id, movie_id, rating, rated_at FROM identified ANTI JOIN decisions USING (user_id, movie_id)
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY line_no DESC) = 1
UNION ALL SELECT user_id, movie_id, rating, changed_at FROM decisions WHERE change_kind = 'put'"""


def update_pair_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update stored film and pair counts from each batch, and return the pair counts that changed."""

    def initialize(store: Store) -> None:
        counts.initialize_counts(
            store,
            watch_table.initialize_watches(
                store, read_table(spark, data_dir, "ratings")
            ),
        )

    def apply_batch(
        store: Store, changes: DataFrame, starting: DataFrame | None = None
    ) -> None:
        counts.update_counts(
            store, watch_table.merge_and_diff(store, changes, ["user_id"], starting)
        )

    store = Store(spark, output)
    store.once("start", initialize, store)
    _apply_deliveries(store, data_dir, apply_batch, read_ahead=True)
    deltas = store.movements(PAIR_COUNTS, since="start").withColumnRenamed(
        "pair_support", "movement"
    )
    support_before = coalesce("pair_support", lit(0))
    return deltas.join(
        store.read(PAIR_COUNTS, as_of="start").hint("merge"), ops.PAIR, "left"
    ).select(
        *ops.PAIR,
        support_before.alias("support_before"),
        (support_before + col("movement")).alias("support_after"),
    )


UPDATE_PAIR_COUNTS_SQL = f"""
WITH {sql.CHANGED_WATCHES}
SELECT movie_a, movie_b, coalesce(b.pair_support, 0) AS support_before, coalesce(a.pair_support, 0) AS support_after
FROM {sql.pairs()} b FULL JOIN {sql.pairs("later_watches")} a USING (movie_a, movie_b)
WHERE support_before <> support_after"""


@validate_arguments
def rule_changes(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    min_support: int = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Refresh the published rules from new change batches and report which were added, dropped or kept.

    Pairs are counted once over the full log. Updated counts are derived from the affected users' baskets only.
    The ``rules`` table in ``output`` is replaced with the updated rules; the write is skipped if it already matches.
    """
    watches = load_all_watches(spark, data_dir)
    latest_changes = materialize(
        ops.deciding_changes(read_table(spark, data_dir, "rating_changes"))
    )
    affected_watches = ops.restrict_to_users(
        watches, lookup(latest_changes.select("user_id").distinct())
    )
    watch_deltas = materialize(ops.watch_shifts(affected_watches, latest_changes))
    supports = materialize(ops.item_support(watches))
    updated_supports = sum_deltas(
        supports.unionByName(ops.support_changes(watch_deltas))
    )
    films = materialize_with_size(
        ops.frequent_items(supports.unionByName(updated_supports), min_support)
        .select("movie_id")
        .distinct()
    )
    pairs = materialize(
        ops.pair_counts(
            ops.restrict_to_items(watches, films.lookup), longest=films.rows
        )
    )
    updated_pairs = sum_deltas(
        pairs.unionByName(
            ops.pair_count_changes(ops.restrict_to_items(watch_deltas, films.lookup))
        )
    )

    def publish_rules(film_counts: DataFrame, pair_counts: DataFrame) -> None:
        rules = counts.derive_rules_from_counts(
            film_counts, pair_counts, min_support, min_confidence
        )
        store.refresh(RULES, materialize(rules))

    store = Store(spark, output)
    store.once("start", publish_rules, supports, pairs)
    with store.commit("refresh"):
        publish_rules(updated_supports, updated_pairs)
    rules_before, rules_after = (
        store.read(RULES, as_of).select(*ops.RULE, col("confidence").alias(column_name))
        for as_of, column_name in (
            ("start", "confidence_before"),
            (None, "confidence_after"),
        )
    )
    status = when(isnull("confidence_before"), "added").when(
        isnull("confidence_after"), "dropped"
    )
    return rules_before.join(rules_after, ops.RULE, "full").select(
        *ops.RULE,
        status.otherwise("kept").alias("status"),
        "confidence_before",
        "confidence_after",
    )


RULE_CHANGES_SQL = f"""
WITH {sql.CHANGED_WATCHES}
SELECT antecedent, consequent,
       CASE WHEN b.confidence IS NULL THEN 'added' WHEN a.confidence IS NULL THEN 'dropped' ELSE 'kept' END AS status,
       b.confidence AS confidence_before, a.confidence AS confidence_after
FROM {sql.rules()} b FULL JOIN {sql.rules("later_watches")} a USING (antecedent, consequent)"""
