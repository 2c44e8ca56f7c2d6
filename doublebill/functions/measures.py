"""Association metrics for pairs of films.

Throughout this module, ``pair_support`` is the number of users who watched both films, ``support_a`` and ``support_b``
are the viewer counts of films A and B, and ``num_users`` is the total number of users.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    covar_pop,
    least,
    lit,
    log,
    sqrt,
    try_divide,
    var_pop,
    when,
)


def jaccard(pair_support: Column, support_a: Column, support_b: Column) -> Column:
    """Compute the Jaccard similarity: intersection size divided by union size."""
    return pair_support / (support_a + support_b - pair_support)


def expected_overlap(support_a: Column, support_b: Column, num_users: int) -> Column:
    """Compute the expected co-occurrence count, assuming the two films are independent."""
    return try_divide(support_a.cast("double") * support_b, lit(num_users))


def lift(confidence: Column, support_b: Column, num_users: int) -> Column:
    """Compute lift: film B's watch rate among viewers of film A, divided by its overall watch rate."""
    return confidence / (support_b / num_users)


def leverage(
    pair_support: Column, support_a: Column, support_b: Column, num_users: int
) -> Column:
    """Compute leverage: the observed co-occurrence rate minus the rate expected under independence."""
    return pair_support / num_users - (support_a / num_users) * (support_b / num_users)


def conviction(confidence: Column, support_b: Column, num_users: int) -> Column:
    """Compute the ratio of a rule's failure rate under independence to its observed rate; null if confidence is 1."""
    return try_divide(1 - support_b / num_users, 1 - confidence)


def g_score(
    pair_support: Column, support_a: Column, support_b: Column, num_users: int
) -> Column:
    """Compute the log-likelihood ratio (G-test) statistic for the two films' 2x2 contingency table."""
    cells = [
        (pair_support, support_a, support_b),
        (support_a - pair_support, support_a, num_users - support_b),
        (support_b - pair_support, num_users - support_a, support_b),
        (
            num_users - support_a - support_b + pair_support,
            num_users - support_a,
            num_users - support_b,
        ),
    ]
    return 2 * sum(
        when(
            observed > 0,
            observed * log(observed / expected_overlap(row_sum, col_sum, num_users)),
        ).otherwise(0.0)
        for observed, row_sum, col_sum in cells
    )


def pearson(x: Column, y: Column) -> Column:
    """Compute the Pearson correlation as an aggregate; null if a column is constant, where ``corr`` would fail."""
    has_variance = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return when(
        has_variance, try_divide(covar_pop(x, y), sqrt(var_pop(x) * var_pop(y)))
    )


def wilson_interval(
    pair_support: Column, support_a: Column, z: float
) -> tuple[Column, Column]:
    """Return the Wilson score interval for a rule's confidence at ``z`` standard errors (Wilson, 1927)."""
    margin = z * sqrt(pair_support / support_a * (support_a - pair_support) + z**2 / 4)
    centre = pair_support + z**2 / 2
    denominator = support_a + z**2
    return (centre - margin) / denominator, least(
        (centre + margin) / denominator, lit(1.0)
    )
