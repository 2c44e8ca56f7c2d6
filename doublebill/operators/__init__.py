"""Reusable DataFrame transformations that the jobs are built from.

Operators share a few schema conventions. *Watches* have one row per ``user_id`` and ``movie_id``; *pairs* have
``movie_a < movie_b``; *rules* have an ``antecedent`` and a ``consequent``. Operators that take watches may scan them
more than once, so pass a materialized table (see :func:`doublebill.scratch.materialize`).
"""

from doublebill.operators.audience import audience_cover, dense_core
from doublebill.operators.catalogue import (
    compare_editions,
    current_catalogue,
    film_genres,
    name_pairs,
    name_rules,
    with_film_values,
)
from doublebill.operators.changes import (
    apply_decisions,
    deciding_changes,
    is_valid_change,
    last_ratings,
    support_changes,
    watch_shifts,
)
from doublebill.operators.closures import closed_itemsets
from doublebill.operators.cohort import (
    Cohort,
    cohort_baskets,
    first_n_items,
    first_n_users,
    leading_titles,
    load_nested_cohorts,
    load_watches,
    nested_users,
    opening_arrivals,
    restrict_to_items,
    restrict_to_users,
    user_arrivals,
)
from doublebill.operators.communities import find_communities
from doublebill.operators.companions import top_companions
from doublebill.operators.confounders import strongest_confounders
from doublebill.operators.copies import copy_rings, long_baskets, near_copies
from doublebill.operators.encoding import (
    index_items,
    index_users,
    item_titles,
    sparse_vectors,
    vectors_to_baskets,
    watch_vectors,
)
from doublebill.operators.graph import connected_components, pagerank, rule_chains
from doublebill.operators.history import rule_spans
from doublebill.operators.itemsets import (
    frequent_itemsets,
    frequent_sequences,
    itemset_rules,
    support_floor,
    top_itemsets,
)
from doublebill.operators.likeness import co_watching_by_likeness
from doublebill.operators.neighbours import nearest_users, similar_audiences
from doublebill.operators.pairs import (
    PAIR,
    basket_pairs,
    bucket_mates,
    item_support,
    pair_count_changes,
    pair_counts,
    pairs_with_product,
)
from doublebill.operators.ranking import (
    first_n,
    lower_median,
    number_runs,
    top_per_group,
    top_ranked,
    with_position,
)
from doublebill.operators.recommend import (
    hit_rate,
    popularity_chart,
    popularity_hit_rate,
    suggest,
)
from doublebill.operators.report import (
    describe_pairs,
    describe_rules,
    label_rules,
    labelled_union,
    preview,
    rule_chart_data,
    strongest_first,
    top_rules,
)
from doublebill.operators.rules import (
    RULE,
    FrequentPairs,
    both_directions,
    confident_rules,
    frequent_items,
    mine_pairs,
    mine_rules,
    pairs_among,
    prune_baskets,
    rule_confidence,
    titled_pairs_and_rules,
)
from doublebill.operators.segments import (
    cohort_sweep,
    nested_cohort_rules,
    segment_counts,
)
from doublebill.operators.sketches import (
    audience_sketches,
    estimate_support,
    estimate_users,
    merge_sketches,
    rolling_audience,
    sample_users,
)
from doublebill.operators.skew import join_evenly
from doublebill.operators.timeline import (
    SITTING_GAP,
    followers_within,
    join_sittings,
    moments,
    next_films,
    rule_lags,
    sitting_pairs,
    sittings,
)
from doublebill.operators.watches import (
    HIGHEST_RATING,
    LOWEST_RATING,
    WATCH,
    Holdout,
    basket_sizes,
    baskets,
    count_users,
    current_ratings,
    dated,
    distinct_watches,
    first_ratings,
    hold_out_last,
    identified,
    ordered_baskets,
    timed_watches,
)

__all__ = [
    "HIGHEST_RATING",
    "LOWEST_RATING",
    "PAIR",
    "RULE",
    "SITTING_GAP",
    "WATCH",
    "Cohort",
    "FrequentPairs",
    "Holdout",
    "apply_decisions",
    "audience_cover",
    "audience_sketches",
    "basket_pairs",
    "basket_sizes",
    "baskets",
    "both_directions",
    "bucket_mates",
    "closed_itemsets",
    "co_watching_by_likeness",
    "cohort_baskets",
    "cohort_sweep",
    "compare_editions",
    "confident_rules",
    "connected_components",
    "copy_rings",
    "count_users",
    "current_catalogue",
    "current_ratings",
    "dated",
    "deciding_changes",
    "dense_core",
    "describe_pairs",
    "describe_rules",
    "distinct_watches",
    "estimate_support",
    "estimate_users",
    "film_genres",
    "find_communities",
    "first_n",
    "first_n_items",
    "first_n_users",
    "first_ratings",
    "followers_within",
    "frequent_items",
    "frequent_itemsets",
    "frequent_sequences",
    "hit_rate",
    "hold_out_last",
    "identified",
    "index_items",
    "index_users",
    "is_valid_change",
    "item_support",
    "item_titles",
    "itemset_rules",
    "join_evenly",
    "join_sittings",
    "label_rules",
    "labelled_union",
    "last_ratings",
    "leading_titles",
    "load_nested_cohorts",
    "load_watches",
    "long_baskets",
    "lower_median",
    "merge_sketches",
    "mine_pairs",
    "mine_rules",
    "moments",
    "name_pairs",
    "name_rules",
    "near_copies",
    "nearest_users",
    "nested_cohort_rules",
    "nested_users",
    "next_films",
    "number_runs",
    "opening_arrivals",
    "ordered_baskets",
    "pagerank",
    "pair_count_changes",
    "pair_counts",
    "pairs_among",
    "pairs_with_product",
    "popularity_chart",
    "popularity_hit_rate",
    "preview",
    "prune_baskets",
    "restrict_to_items",
    "restrict_to_users",
    "rolling_audience",
    "rule_chains",
    "rule_chart_data",
    "rule_confidence",
    "rule_lags",
    "rule_spans",
    "sample_users",
    "segment_counts",
    "similar_audiences",
    "sitting_pairs",
    "sittings",
    "sparse_vectors",
    "strongest_confounders",
    "strongest_first",
    "suggest",
    "support_changes",
    "support_floor",
    "timed_watches",
    "titled_pairs_and_rules",
    "top_companions",
    "top_itemsets",
    "top_per_group",
    "top_ranked",
    "top_rules",
    "user_arrivals",
    "vectors_to_baskets",
    "watch_shifts",
    "watch_vectors",
    "with_film_values",
    "with_position",
]
