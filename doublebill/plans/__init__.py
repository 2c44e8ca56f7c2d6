"""Batch jobs. Each takes a SparkSession and input paths, validates its arguments and returns a DataFrame."""

from doublebill.plans.accounts import (
    audience_cover,
    dense_core,
    identical_baskets,
    near_copy_accounts,
    rules_without_copies,
)
from doublebill.plans.bundles import (
    closed_itemsets,
    frequent_itemsets,
    itemset_rules,
    top_itemsets,
    viewing_sequences,
)
from doublebill.plans.deliveries import (
    merge_rating_changes,
    rule_changes,
    update_pair_counts,
)
from doublebill.plans.estimates import (
    approx_item_support,
    approx_nearest_viewer,
    approx_rolling_audience,
    approx_rules,
    approx_similar_films,
    approx_top_pairs,
    sample_viewers,
)
from doublebill.plans.film_graph import (
    film_communities,
    film_pagerank,
    rule_chains,
    rule_components,
)
from doublebill.plans.from_files import (
    mine_rules_from_files,
    prepare_baskets_from_files,
    publish_reports_from_files,
    refresh_catalogue,
    scan_movies,
    scan_ratings,
    sweep_from_files,
)
from doublebill.plans.loading import (
    audit_inputs,
    distinct_watches,
    first_n_items,
    first_n_users,
    index_users,
    item_titles,
    load_cohort_vectors,
    load_watches,
    sparse_watch_vectors,
)
from doublebill.plans.mining import (
    basket_size_profile,
    cohort_sweep,
    cohort_workload,
    confident_rules,
    export_results,
    genre_rules,
    item_support,
    liked_film_rules,
    mine_cohort_rules,
    mine_pairs,
    mine_rules,
    pair_counts,
    preview_pairs,
    preview_rules,
    prune_baskets,
    rule_chart_data,
    rule_confidence,
    rules_among_most_watched,
)
from doublebill.plans.models import (
    film_embeddings,
    learned_recommendations,
    predict_ratings,
    viewer_segments,
    watch_matrix_factors,
    watch_propensity,
)
from doublebill.plans.over_time import (
    follow_within_week,
    next_film_transitions,
    rule_drift,
    rule_history,
    rule_watch_order,
    sitting_pairs,
    yearly_rules,
)
from doublebill.plans.recommendations import (
    also_watched,
    parts_bought_together,
    recommend_from_rules,
    recommendation_hit_rate,
    similar_films,
)
from doublebill.plans.reruns import publish_run, rerun_with_settings
from doublebill.plans.rule_quality import (
    avoided_pairs,
    co_watch_drivers,
    cohort_rule_stability,
    rating_correlation,
    rule_confidence_bounds,
    rule_confounders,
    rule_holdout_check,
    rule_measures,
    rules_by_viewer_activity,
    significant_pairs,
    threshold_grid,
)

__all__ = [
    "also_watched",
    "approx_item_support",
    "approx_nearest_viewer",
    "approx_rolling_audience",
    "approx_rules",
    "approx_similar_films",
    "approx_top_pairs",
    "audience_cover",
    "audit_inputs",
    "avoided_pairs",
    "basket_size_profile",
    "closed_itemsets",
    "co_watch_drivers",
    "cohort_rule_stability",
    "cohort_sweep",
    "cohort_workload",
    "confident_rules",
    "dense_core",
    "distinct_watches",
    "export_results",
    "film_communities",
    "film_embeddings",
    "film_pagerank",
    "first_n_items",
    "first_n_users",
    "follow_within_week",
    "frequent_itemsets",
    "genre_rules",
    "identical_baskets",
    "index_users",
    "item_support",
    "item_titles",
    "itemset_rules",
    "learned_recommendations",
    "liked_film_rules",
    "load_cohort_vectors",
    "load_watches",
    "merge_rating_changes",
    "mine_cohort_rules",
    "mine_pairs",
    "mine_rules",
    "mine_rules_from_files",
    "near_copy_accounts",
    "next_film_transitions",
    "pair_counts",
    "parts_bought_together",
    "predict_ratings",
    "prepare_baskets_from_files",
    "preview_pairs",
    "preview_rules",
    "prune_baskets",
    "publish_reports_from_files",
    "publish_run",
    "rating_correlation",
    "recommend_from_rules",
    "recommendation_hit_rate",
    "refresh_catalogue",
    "rerun_with_settings",
    "rule_chains",
    "rule_changes",
    "rule_chart_data",
    "rule_components",
    "rule_confidence",
    "rule_confidence_bounds",
    "rule_confounders",
    "rule_drift",
    "rule_history",
    "rule_holdout_check",
    "rule_measures",
    "rule_watch_order",
    "rules_among_most_watched",
    "rules_by_viewer_activity",
    "rules_without_copies",
    "sample_viewers",
    "scan_movies",
    "scan_ratings",
    "significant_pairs",
    "similar_films",
    "sitting_pairs",
    "sparse_watch_vectors",
    "sweep_from_files",
    "threshold_grid",
    "top_itemsets",
    "update_pair_counts",
    "viewer_segments",
    "viewing_sequences",
    "watch_matrix_factors",
    "watch_propensity",
    "yearly_rules",
]
