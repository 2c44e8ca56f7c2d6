"""Reconstruct rule history from timestamped watches without mining each day separately.

The date range is first bucketed into a few periods. Cumulative counts never decrease, so within a period a pair's
confidence is at most its ending support divided by the antecedent's starting support, and at least its starting support
divided by the antecedent's ending support. These bounds resolve nearly all pairs for the whole period, regardless of
input size. Only the remaining pairs are evaluated daily.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    posexplode,
    sequence,
    try_divide,
    when,
    width_bucket,
    zeroifnull,
)

from doublebill.functions.numbers import integer_divide
from doublebill.functions.times import SECONDS_PER_DAY
from doublebill.operators.catalogue import with_film_values
from doublebill.operators.cohort import restrict_to_items
from doublebill.operators.pairs import PAIR, basket_pairs, build_partner_lists
from doublebill.operators.rules import RULE, both_directions
from doublebill.operators.watches import WATCH
from doublebill.scratch import (
    MaterializedTable,
    lookup,
    materialize,
    materialize_with_size,
)
from doublebill.settings import MIN_CONFIDENCE, MIN_SUPPORT, validate_arguments

# Number of periods in the date range, excluding one at each end for outliers. Affects performance only.
NUM_PERIODS = 96
# Maximum number of frequent films for which a task holds a dense film-by-period count matrix.
MAX_DENSE_FILMS = 10_000


@validate_arguments
def rule_spans(
    timed: DataFrame,
    min_support: int = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Return each span of consecutive days on which a rule held, based on all watches up to each day.

    A span has its ``from_day``, that day's ``confidence`` and ``pair_support``, and an exclusive ``until_day``, which
    is null if the rule still holds. ``timed`` is read three times. A task sorts at most one row per rule and day.
    """
    rule_window = Window.partitionBy(*RULE).orderBy("from_day")
    holds = col("holds")
    return (
        find_candidate_days(timed, min_support, min_confidence)
        .withColumn(
            "holds", (col("pair_support") > 0) & (col("confidence") >= min_confidence)
        )
        .withColumn("turns", holds != lag(holds, default=False).over(rule_window))
        .filter("turns")
        .withColumn("until_day", lead("from_day").over(rule_window))
        .filter(holds)
        .select(*RULE, "from_day", "until_day", "confidence", "pair_support")
    )


@validate_arguments
def find_candidate_days(
    timed: DataFrame, min_support: int, min_confidence: float
) -> DataFrame:
    """Return ``confidence`` and ``pair_support`` for each ``from_day`` on which a rule may start or stop holding.

    Only rules between two frequent films are considered.
    """
    day = col("day")
    watches = timed.select(
        *WATCH, integer_divide(col("rated_at"), SECONDS_PER_DAY).alias("day")
    )
    daily_viewers = materialize(
        watches.groupBy("movie_id", "day").agg(count("*").alias("viewers"))
    )
    first_day, last_day = daily_viewers.approxQuantile(
        "day", [0.005, 0.995], 0.001
    ) or (0, 0)

    def to_period(days: Column) -> Column:
        return width_bucket(days, lit(first_day), lit(last_day + 1), NUM_PERIODS)

    cumulative = daily_viewers.withColumn(
        "support", F.sum("viewers").over(Window.partitionBy("movie_id").orderBy(day))
    )
    frequent = cumulative.filter(col("support") >= min_support).groupBy("movie_id")
    films = materialize_with_size(
        frequent.agg(F.min(day).alias("since"), F.max("support").alias("support"))
    )
    watches, daily_viewers = (
        restrict_to_items(df, films.lookup) for df in (watches, daily_viewers)
    )
    watches, daily_viewers = (
        df.withColumn("period", to_period(day)) for df in (watches, daily_viewers)
    )

    shared_before = col("shared_before")
    shared_after = col("shared_after")
    period = col("period")
    if films.is_small and films.rows <= MAX_DENSE_FILMS:
        pairs = _find_candidate_periods(
            watches.join(films.lookup, "movie_id"),
            daily_viewers,
            min_support,
            min_confidence,
        )
    else:
        pairs = _pair_support_by_period(
            watches, films, shared_after / max(min_support, 1) >= min_confidence
        )
    pairs = with_film_values(
        pairs, films.lookup, "since", since_a="movie_a", since_b="movie_b"
    )
    rules = both_directions(pairs.withColumn("since", greatest("since_a", "since_b")))
    may_hold = (
        shared_after / greatest("viewers_before", lit(max(min_support, 1)))
        >= min_confidence
    )
    must_hold = (shared_before > 0) & (
        try_divide(shared_before, "viewers_after") >= min_confidence
    )
    first_period = to_period(col("since"))
    candidates = materialize_with_size(
        rules.join(
            lookup(_film_support_by_period(daily_viewers)), ["antecedent", "period"]
        )
        .filter(
            (period >= first_period) & may_hold & ~((period > first_period) & must_hold)
        )
        .select(
            *RULE,
            "period",
            "since",
            "shared_before",
            "viewers_before",
            (period == first_period).alias("opens"),
        )
    )
    return _accumulate_daily_counts(candidates, watches, daily_viewers, to_period)


def _film_support_by_period(daily_viewers: DataFrame) -> DataFrame:
    """Return the support of each film, as ``antecedent``, before and after every period starting with its first."""
    period_counts = daily_viewers.groupBy(
        col("movie_id").alias("antecedent"), "period"
    ).agg(F.sum("viewers").alias("viewers"))
    return _running_totals(period_counts, ["antecedent"], "viewers", lit(True))


def _pair_support_by_period(
    watches: DataFrame, films: MaterializedTable, condition: Column
) -> DataFrame:
    """Return each pair's support before and after every period, starting with the first that meets ``condition``."""
    pairs = basket_pairs(watches, carry="period", longest=films.rows)
    period_counts = pairs.groupBy(
        *PAIR, greatest("period_a", "period_b").alias("period")
    ).agg(count("*").alias("shared"))
    return _running_totals(period_counts, PAIR, "shared", condition)


def _find_candidate_periods(
    watches: DataFrame,
    daily_viewers: DataFrame,
    min_support: int,
    min_confidence: float,
) -> DataFrame:
    """Return the rows of :func:`_pair_support_by_period` in which a rule may hold.

    Each pair is counted in the task of its rarer film. Nearly every co-occurrence is the only one for its pair and
    period, so the intermediate counts stay in a dense matrix instead of being emitted as rows.
    """
    period_counts = (
        daily_viewers.groupBy("movie_id", "period")
        .agg(F.sum("viewers").alias("viewers"))
        .toArrow()
    )
    film_ids, film_indices = np.unique(
        period_counts["movie_id"].to_numpy(), return_inverse=True
    )
    total_periods = NUM_PERIODS + 2
    min_viewers = max(min_support, 1)
    viewer_counts = np.zeros((len(film_ids), total_periods), np.int64)
    viewer_counts[film_indices, period_counts["period"].to_numpy()] = period_counts[
        "viewers"
    ].to_numpy()
    support_bounds = watches.sparkSession.sparkContext.broadcast(
        np.maximum(viewer_counts.cumsum(axis=1) - viewer_counts, min_viewers)
    )

    def count_cooccurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(film_ids), total_periods), np.int64)
        for batch in batches:
            film_id = batch["movie_id"][0].as_py()
            partners = batch["other_movie_id"]
            film_periods = np.repeat(
                batch["period"].to_numpy(), partners.value_lengths().to_numpy()
            )
            periods = np.maximum(
                film_periods, batch["other_period"].flatten().to_numpy()
            )
            np.add.at(
                counts.ravel(),
                film_ids.searchsorted(partners.flatten().to_numpy()) * total_periods
                + periods,
                1,
            )
        candidates = np.flatnonzero(counts.sum(axis=1) / min_viewers >= min_confidence)
        totals = counts[candidates].cumsum(axis=1)
        lower_bound = np.minimum(
            support_bounds.value[candidates],
            support_bounds.value[film_ids.searchsorted(film_id)],
        )
        rows, periods = np.nonzero(
            (totals > 0) & (totals / lower_bound >= min_confidence)
        )
        partner_ids = film_ids[candidates[rows]]
        totals = totals[rows, periods]
        columns = [
            np.minimum(film_id, partner_ids),
            np.maximum(film_id, partner_ids),
            periods,
            totals - counts[candidates[rows], periods],
        ]
        yield pa.record_batch(
            [*columns, totals], names=[*PAIR, "period", "shared_before", "shared_after"]
        )

    by_film = (
        build_partner_lists(watches, "support", ["period"])
        .drop("user_id")
        .groupBy("movie_id")
    )
    return by_film.applyInArrow(
        count_cooccurrences,
        "movie_a long, movie_b long, period long, shared_before long, shared_after long",
    )


def _running_totals(
    period_counts: DataFrame, keys: list[str], count_col: str, condition: Column
) -> DataFrame:
    """Compute the running totals ``<count_col>_before`` and ``<count_col>_after``, forward-filling missing periods."""
    period_window = Window.partitionBy(*keys).orderBy("period")
    after_col = f"{count_col}_after"
    next_period = lead("period", default=NUM_PERIODS + 2).over(period_window)
    totals = period_counts.withColumns(
        {after_col: F.sum(count_col).over(period_window), "until": next_period}
    ).filter(condition)
    filled = totals.select(
        *keys, count_col, after_col, posexplode(sequence("period", col("until") - 1))
    )
    total_before = col(after_col) - when(col("pos") == 0, col(count_col)).otherwise(0)
    return filled.select(
        *keys,
        col("col").alias("period"),
        total_before.alias(f"{count_col}_before"),
        after_col,
    )


def _accumulate_daily_counts(
    candidates: MaterializedTable,
    watches: DataFrame,
    daily_viewers: DataFrame,
    to_period: Callable[[Column], Column],
) -> DataFrame:
    """Compute daily running totals within the candidate periods.

    Counts from before both films are frequent are attributed to the first day on which both are.
    """
    pairs = materialize_with_size(
        candidates.table.select(least(*RULE), greatest(*RULE), "period")
        .toDF(*PAIR, "period")
        .distinct()
    )
    films = materialize_with_size(
        pairs.table.select(explode(array(*PAIR)).alias("movie_id")).distinct()
    )
    cooccurrences = basket_pairs(
        restrict_to_items(watches, films.lookup), carry="day", longest=films.rows
    )
    cooccurrences = cooccurrences.select(
        *PAIR, greatest("day_a", "day_b").alias("day")
    ).withColumn("period", to_period(col("day")))
    if pairs.is_small:
        cooccurrences = cooccurrences.join(
            pairs.lookup, pairs.table.columns, "left_semi"
        )
    shared_counts = both_directions(
        cooccurrences.groupBy(*PAIR, "period", "day").agg(count("*").alias("shared"))
    )
    viewer_counts = daily_viewers.withColumnRenamed("movie_id", "antecedent").join(
        candidates.lookup, ["antecedent", "period"]
    )
    daily_counts = shared_counts.join(candidates.lookup, [*RULE, "period"]).unionByName(
        viewer_counts, allowMissingColumns=True
    )
    # A rule can also start to hold with no change in its counts, on the day its consequent becomes frequent.
    daily_counts = daily_counts.unionByName(
        candidates.table.filter("opens"), allowMissingColumns=True
    )

    def running_total(count_col: str) -> Column:
        return col(f"{count_col}_before") + F.sum(count_col).over(
            Window.partitionBy(*RULE, "period").orderBy("from_day")
        )

    return (
        daily_counts.repartition(*RULE)
        .groupBy(
            *RULE,
            "period",
            "shared_before",
            "viewers_before",
            greatest("day", "since").alias("from_day"),
        )
        .agg(
            *(
                zeroifnull(F.sum(count_col)).alias(count_col)
                for count_col in ("shared", "viewers")
            )
        )
        .withColumns(
            {
                "confidence": running_total("shared") / running_total("viewers"),
                "pair_support": running_total("shared"),
            }
        )
        .select(*RULE, "from_day", "confidence", "pair_support")
    )
