"""Generate suggestions for incoming ratings from stored association rules."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from doublebill import operators as ops
from doublebill.incremental.lookups import lookup_settings, build_key_filter
from doublebill.scratch import lookup, materialize, materialize_with_size
from doublebill.settings import MIN_CONFIDENCE, MIN_SUPPORT, validate_arguments
from doublebill.sources.results import RULES
from doublebill.sources.store import Store, Table
from doublebill.streaming.runner import for_each_batch
from doublebill.streaming.state import deduplicate_within_partitions

SEEN = Table("seen", "user_id long, consequent long", order=("user_id", "consequent"))
SUGGESTIONS = Table(
    "suggestions",
    "change_id long, user_id long, antecedent long, consequent long, confidence double",
)


@validate_arguments
def track_suggestions(
    changes: DataFrame,
    ratings: DataFrame,
    store: Store,
    min_support: int = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
    interval: str | None = None,
) -> StreamingQuery:
    """For each distinct ``put``, append to ``suggestions`` its film's consequents not in the user's stored history.

    Before the stream starts, ``ratings`` is mined once to build the ``rules`` table and the ``seen`` table, which
    records the users who have watched each consequent.
    """

    def initialize_tables() -> None:
        watches = materialize(ops.distinct_watches(ratings))
        mined_rules = store.replace(
            RULES, ops.mine_pairs(watches, min_support).rules(min_confidence)
        )
        consequents = lookup(mined_rules.select("consequent").distinct())
        store.replace(SEEN, watches.toDF(*SEEN.columns).join(consequents, "consequent"))

    def process_batch(batch: DataFrame) -> None:
        candidates = materialize_with_size(batch)
        with lookup_settings(store.spark):
            seen = materialize(
                store.read(SEEN, only=build_key_filter(candidates, SEEN.columns))
            )
        store.append(
            SUGGESTIONS,
            candidates.table.join(
                candidates.as_lookup(seen), SEEN.columns, "left_anti"
            ),
        )

    store.once("start", initialize_tables)
    rules = lookup(store.read(RULES).drop("pair_support"))
    puts = ops.identified(changes).filter(col("change_kind") == "put")
    puts = puts.select("change_id", "user_id", col("movie_id").alias("antecedent"))
    matched_puts = deduplicate_within_partitions(
        puts.join(rules, "antecedent", "left_semi")
    ).dropDuplicates(["change_id"])
    return for_each_batch(
        matched_puts.join(rules, "antecedent"), store, process_batch, interval
    )
