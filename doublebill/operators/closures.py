"""Closed frequent itemset mining without enumerating non-closed itemsets (LCM; Uno et al., 2004).

Movies are indexed by ascending support. A search *branch* is a closed itemset, ``known``, plus one extension item,
``core``. Its projected database is the distinct baskets containing all of these, stored as their remaining items
(``rest``) and user count (``weight``). The closure adds every item common to those baskets. If one of them precedes the
core item, another branch reaches the same itemset and this one is pruned. Each closed itemset is therefore found once,
and the cost scales with the number of closed itemsets.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    array_min,
    col,
    collect_list,
    concat,
    explode,
    lit,
    size,
    sort_array,
    struct,
)

from doublebill.operators.pairs import item_support
from doublebill.operators.ranking import with_position
from doublebill.operators.rules import frequent_items
from doublebill.operators.watches import baskets
from doublebill.scratch import lookup, materialize, materialize_with_size, spread
from doublebill.settings import validate_arguments

# A branch whose projected database has at most this many entries is mined to completion in a single task.
TASK_ENTRIES = 1_000_000

_BRANCH = ["known", "core"]
_CLOSED = pa.schema(
    {"closed": pa.list_(pa.int64()), "support": pa.int64(), "maximal": pa.bool_()}
)


@validate_arguments
def closed_itemsets(watches: DataFrame, min_support: int) -> DataFrame:
    """Return the closed frequent itemsets as ``films`` and ``support``; ``maximal`` if no superset is frequent."""
    min_support = max(min_support, 1)

    def mine_branch(projected: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(
            list(_mine_closed_itemsets(projected, min_support)), _CLOSED
        )

    indexed_items = with_position(
        frequent_items(item_support(watches), min_support),
        ["support", "movie_id"],
        "number",
    )
    item_index = lookup(indexed_items.drop("support"))
    encoded = baskets(
        watches.join(item_index, "movie_id").withColumn("movie_id", col("number"))
    )
    projected = encoded.select(
        array().cast("array<long>"), lit(-1), "films", lit(1)
    ).toDF(*_BRANCH, "rest", "weight")
    results = []
    while True:
        projected = materialize(
            projected.groupBy(*_BRANCH, "rest").agg(F.sum("weight").alias("weight"))
        )
        branches = projected.withColumn(
            "core", explode(F.filter("rest", lambda item: item > col("core")))
        )
        branch_sizes = branches.groupBy(*_BRANCH).agg(
            F.sum(size("rest")).alias("entries")
        )
        large = materialize_with_size(
            branch_sizes.filter(col("entries") > TASK_ENTRIES)
        )
        small = spread(branches.join(large.lookup, _BRANCH, "left_anti"), *_BRANCH)
        results.append(
            small.groupBy(*_BRANCH).applyInArrow(
                mine_branch, "closed array<long>, support long, maximal boolean"
            )
        )
        if not large.rows:
            break
        closures = materialize_with_size(
            _compute_closures(
                branches.join(large.lookup, _BRANCH, "left_semi"), min_support
            )
        )
        results.append(closures.table.select("closed", "support", size("open") == 0))
        remaining = array_intersect("rest", "open")
        projected = (
            branches.join(closures.lookup, _BRANCH)
            .select("closed", "core", remaining, "weight")
            .toDF(*projected.columns)
        )

    members = (
        reduce(DataFrame.union, results)
        .withColumn("number", explode("closed"))
        .join(item_index, "number")
    )
    itemsets = members.groupBy("closed", "support", "maximal").agg(
        sort_array(collect_list("movie_id")).alias("films")
    )
    return itemsets.select("films", "support", "maximal")


def _compute_closures(branches: DataFrame, min_support: int) -> DataFrame:
    """Compute each unpruned branch's ``closed`` itemset and frequent extensions (``open``) in one distributed step."""
    by_item = branches.select(
        *_BRANCH, "weight", explode("rest").alias("film")
    ).groupBy(*_BRANCH, "film")
    frequent = by_item.agg(F.sum("weight").alias("users")).filter(
        col("users") >= min_support
    )
    common_items = F.filter("counts", lambda count: count["users"] == col("support"))[
        "film"
    ]
    return (
        frequent.groupBy(*_BRANCH)
        .agg(
            collect_list(struct("film", "users")).alias("counts"),
            F.max("users").alias("support"),
        )
        .filter(array_min(common_items) == col("core"))
        .withColumns(
            {
                "closed": sort_array(concat("known", common_items)),
                "open": array_except("counts.film", common_items),
            }
        )
        .drop("counts")
    )


def _mine_closed_itemsets(projected: pa.Table, min_support: int) -> Iterator[dict]:
    """Yield the closed itemsets in a branch's subtree, depth first, using flat arrays of basket ids and items."""
    item_lists = projected["rest"].combine_chunks()
    weights = projected["weight"].to_numpy()
    all_basket_ids = np.repeat(
        np.arange(len(item_lists)), item_lists.value_lengths().to_numpy()
    )
    stack = [
        (
            projected["known"][0].as_py(),
            projected["core"][0].as_py(),
            all_basket_ids,
            item_lists.flatten().to_numpy(),
        )
    ]
    while stack:
        itemset, core, basket_ids, items = stack.pop()
        has_core = np.isin(basket_ids, basket_ids[items == core])
        basket_ids, items = basket_ids[has_core], items[has_core]
        support = np.bincount(items, weights[basket_ids]).astype(np.int64)
        common_items = np.flatnonzero(support == support[core]).tolist()
        if common_items[0] == core:
            is_extension = (support >= min_support) & (support < support[core])
            yield {
                "closed": itemset + common_items,
                "support": support[core],
                "maximal": not is_extension.any(),
            }
            basket_ids, items = (
                basket_ids[is_extension[items]],
                items[is_extension[items]],
            )
            stack += [
                (itemset + common_items, item, basket_ids, items)
                for item in np.flatnonzero(is_extension)
                if item > core
            ]
