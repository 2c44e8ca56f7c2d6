"""Shared CTEs and subqueries for the ``*_SQL`` reference queries defined alongside the jobs.

Each reference query computes a job's expected result at its default settings in plain DuckDB SQL. The queries use
self-joins and global windows and are not meant to scale. The tests compare job output against them.
"""

VALID_RATINGS = "identified AS (SELECT * FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL)"

WATCHES = (
    f"{VALID_RATINGS}, watches AS (SELECT DISTINCT user_id, movie_id FROM identified)"
)

TIMED_RATINGS = (
    f"{VALID_RATINGS}, dated AS (SELECT * FROM identified WHERE rated_at > 0)"
)

TIMED_WATCHES = f"{TIMED_RATINGS}, watches AS (SELECT user_id, movie_id, min(rated_at) AS rated_at FROM dated GROUP BY ALL)"

CURRENT_RATINGS = f"""{VALID_RATINGS},
current_ratings AS (
  SELECT * FROM identified WHERE rating BETWEEN 0.5 AND 5
  QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY line_no DESC) = 1)"""

CATALOGUE = """catalogue AS (
  SELECT movie_id, title, genres, min(line_no) OVER (PARTITION BY movie_id) AS first_line
  FROM movies WHERE movie_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY line_no DESC) = 1)"""

CATALOGUE_WATCHES = f"""{VALID_RATINGS}, {CATALOGUE},
watches AS (SELECT DISTINCT user_id, movie_id FROM identified SEMI JOIN catalogue USING (movie_id))"""

USER_ARRIVALS = f"""{VALID_RATINGS}, {CATALOGUE},
leading_films AS (SELECT * FROM catalogue ORDER BY first_line LIMIT 100),
selected AS (SELECT * FROM identified SEMI JOIN leading_films USING (movie_id)),
arrivals AS (
  SELECT user_id, min(line_no) AS line_no, row_number() OVER (ORDER BY min(line_no)) AS place
  FROM selected GROUP BY user_id)"""

COHORT_WATCHES = f"""{USER_ARRIVALS},
watches AS (SELECT DISTINCT user_id, movie_id FROM selected JOIN arrivals USING (user_id) WHERE place <= 330975)"""

USER_COUNT = "population AS (SELECT count(DISTINCT user_id) AS n FROM watches)"

SUPPORTS = (
    "supports AS (SELECT movie_id, count(*) AS support FROM watches GROUP BY ALL)"
)

SESSIONS = f"""{TIMED_RATINGS},
breaks AS (
  SELECT *, coalesce(rated_at - lag(rated_at) OVER (PARTITION BY user_id ORDER BY rated_at) > 1800, true) AS opens
  FROM dated),
sittings AS (
  SELECT user_id, movie_id, rated_at, count_if(opens) OVER (PARTITION BY user_id ORDER BY rated_at) AS sitting
  FROM breaks)"""

CHANGED_WATCHES = f"""{WATCHES},
decisions AS (
  SELECT * FROM rating_changes
  WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND changed_at IS NOT NULL AND change_kind IN ('put', 'delete')
  QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY changed_at DESC, change_id DESC) = 1),
later_watches AS (
  SELECT * FROM watches ANTI JOIN decisions USING (user_id, movie_id)
  UNION ALL SELECT user_id, movie_id FROM decisions WHERE change_kind = 'put')"""


def scored(watches: str = "watches", min_support: int = 100) -> str:
    """Build a subquery for both directions of each pair of frequent films, with support counts and confidence."""
    return f"""(
  WITH counted AS (
    SELECT user_id, movie_id, count(*) OVER (PARTITION BY movie_id) AS support FROM {watches}
    QUALIFY support >= {min_support})
  SELECT a.movie_id AS antecedent, b.movie_id AS consequent, count(*) / a.support AS confidence,
         count(*) AS pair_support, a.support AS antecedent_support, b.support AS consequent_support
  FROM counted a JOIN counted b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
  GROUP BY a.movie_id, b.movie_id, a.support, b.support)"""


def rules(watches: str = "watches") -> str:
    """Build a subquery that mines association rules from the ``watches`` table."""
    return f"""(
  SELECT antecedent, consequent, confidence, pair_support FROM {scored(watches)} WHERE confidence >= 0.7::DOUBLE)"""


def pairs(watches: str = "watches", min_support: int = 0) -> str:
    """Build a subquery that computes pair support from the ``watches`` table."""
    return f"""(
  SELECT antecedent AS movie_a, consequent AS movie_b, pair_support
  FROM {scored(watches, min_support)} WHERE antecedent < consequent)"""


def with_titles(rule_table: str) -> str:
    """Build a subquery that joins antecedent and consequent titles onto ``rule_table``."""
    return f"""(
  SELECT r.*, a.title AS antecedent_title, c.title AS consequent_title
  FROM {rule_table} r JOIN catalogue a ON a.movie_id = antecedent JOIN catalogue c ON c.movie_id = consequent)"""
