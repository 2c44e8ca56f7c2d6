"""Result table definitions shared by multiple jobs."""

from doublebill.sources.store import Table, sum_deltas

WATCHES = Table("watches", "user_id long, movie_id long")
FILM_COUNTS = Table("film_counts", "movie_id long, support long", fold=sum_deltas)
PAIR_COUNTS = Table(
    "pair_counts", "movie_a long, movie_b long, pair_support long", fold=sum_deltas
)
RULES = Table(
    "rules", "antecedent long, consequent long, confidence double, pair_support long"
)
TITLED_PAIRS = Table("pairs", f"{PAIR_COUNTS.schema}, title_a string, title_b string")
TITLED_RULES = Table(
    "rules", f"{RULES.schema}, antecedent_title string, consequent_title string"
)
SWEEP_RULES = Table("sweep", f"num_users long, {TITLED_RULES.schema}")
