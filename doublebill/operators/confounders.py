"""Confounder detection: find the third movie that best explains each association rule."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_min,
    col,
    collect_list,
    count,
    desc,
    greatest,
    inline,
    lit,
    min_by,
    sequence,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from doublebill.operators.catalogue import with_film_values
from doublebill.operators.ranking import with_position
from doublebill.operators.rules import RULE, FrequentPairs, both_directions
from doublebill.operators.skew import join_evenly
from doublebill.scratch import materialize, materialize_with_size, spread
from doublebill.settings import MIN_CONFIDENCE, validate_arguments


@validate_arguments
def strongest_confounders(
    mined: FrequentPairs, users: int, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Return each rule with the frequent movie, ``via_movie``, that maximizes its ``expected`` pair support.

    A third movie stratifies the ``users`` into viewers and non-viewers. ``expected`` is the pair support if the rule's
    movies were independent within each stratum, and ``residual_lift`` is the ratio of observed to expected support.
    Ties go to the smaller id, and all three columns are null if no third movie is frequent.

    Each rule is joined only to movies that co-occur with its antecedent or consequent. Of the remaining movies, the
    most watched is the strongest confounder, so only that one is evaluated.
    """
    mined = mined._replace(pairs=materialize(mined.pairs))
    rules = materialize_with_size(mined.rules(min_confidence))
    ranked = materialize_with_size(
        with_position(mined.films, [desc("support"), "movie_id"], "place")
    )
    edges = (
        both_directions(mined.pairs)
        .toDF("film", "movie_id", "shared")
        .join(ranked.lookup, "movie_id")
    )

    rule_sides = (
        struct(col(side).alias("film"), lit(side).alias("side")) for side in RULE
    )
    joined = join_evenly(
        spread(edges, "movie_id"),
        materialize_with_size(rules.table.select(*RULE, inline(array(*rule_sides)))),
        "film",
    )
    overlaps = (
        F.max(when(col("side") == side, col("shared"))).alias(f"with_{side}")
        for side in RULE
    )
    neighbours = materialize(joined.groupBy(*RULE, "place").agg(*overlaps))
    neighbour_ranks = collect_list("place")
    first_missing_rank = array_min(
        array_except(sequence(lit(0).cast("long"), count("*")), neighbour_ranks)
    )
    candidates = neighbours.unionByName(
        neighbours.groupBy(*RULE).agg(first_missing_rank.alias("place")),
        allowMissingColumns=True,
    )
    candidates = candidates.join(ranked.lookup, "place").filter(
        ~col("movie_id").isin(*map(col, RULE))
    )
    candidates = with_film_values(
        candidates,
        ranked.lookup,
        "support",
        of_antecedent="antecedent",
        of_consequent="consequent",
    )

    overlap_a, overlap_b = (zeroifnull(f"with_{side}").cast("double") for side in RULE)
    viewers = col("support").cast("double")
    non_viewers = greatest(users - col("support"), lit(1))
    # Divide only once so that equal fractions give identical floating-point values and tie.
    non_viewer_product = (col("of_antecedent") - overlap_a) * (
        col("of_consequent") - overlap_b
    )
    expected = (overlap_a * overlap_b * non_viewers + non_viewer_product * viewers) / (
        viewers * non_viewers
    )
    confounder = min_by("movie_id", struct(-expected, "movie_id")).alias("via_movie")
    strongest = candidates.groupBy(*RULE).agg(
        confounder, F.max(expected).alias("expected")
    )
    residual_lift = try_divide("pair_support", "expected")
    return rules.table.join(strongest, RULE, "left").withColumn(
        "residual_lift", residual_lift
    )
