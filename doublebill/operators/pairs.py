"""Count film co-occurrences across user baskets.

A basket of k films has k(k-1)/2 pairs. They are generated one at a time inside the stage that counts them, so only
partial counts are shuffled. Those are keyed by both films, so a popular film does not become a hot key. A long basket
is split into chunks and each pair of chunks forms a tile, which distributes the work across the cluster and bounds how
much of the basket one task collects. Baskets are never truncated.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    concat,
    count,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    log2,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from doublebill.operators.tallies import select_dense_film_ids, count_pairs_dense
from doublebill.scratch import lookup, materialize_with_size, spread

PAIR = ["movie_a", "movie_b"]
CHUNK_SIZE = 1024
# Skip tiling if no basket can exceed this many chunks: processing the longest whole costs less than a pass to find it.
HARMLESS_CHUNKS = 6

_TILE = ["low", "high"]


def item_support(watches: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the viewers of each watched film, as ``support``."""
    return watches.groupBy(*by, "movie_id").agg(count("*").alias("support"))


def basket_pairs(
    watches: DataFrame,
    by: Sequence[str] = (),
    carry: str | None = None,
    longest: int | None = None,
    meet_at: str | None = None,
) -> DataFrame:
    """Generate all film pairs ``movie_a < movie_b`` in each basket. Aggregate the result; do not shuffle or store it.

    A basket is the set of watches with the same ``user_id`` and ``by`` columns. The ``carry`` column is included for
    both films with the suffixes ``_a`` and ``_b``. ``longest`` is a known upper bound on basket length, which can avoid
    the pass that detects long baskets.

    ``meet_at`` names a column holding each film's viewer count. If set, pairs come from :func:`build_partner_lists`, so
    each pair occurs in only one task. This costs a shuffle of the lists, but is worthwhile when partial aggregates
    would be wide.
    """
    if meet_at:
        return _pairs_partitioned_by_rarer_film(
            watches, by, [carry] if carry else [], meet_at
        )
    basket_keys = [*by, "user_id"]
    entry = struct("movie_id", carry) if carry else col("movie_id")
    a, b = col("a"), col("b")
    if (tiled := _replicate_to_tiles(watches, basket_keys, longest)) is None:
        grouped = (
            spread(watches, *basket_keys)
            .groupBy(*basket_keys)
            .agg(collect_list(entry).alias("entries"))
        )
        partners = F.slice("entries", col("place") + 2, size("entries"))
    else:
        # A diagonal tile pairs one chunk with itself; an off-diagonal tile pairs its low chunk with its high chunk.
        chunk_lists = (
            sort_array(collect_list(when(col("chunk") == col(side), entry)))
            for side in _TILE
        )
        tile_keys = [*basket_keys, *_TILE]
        grouped = (
            spread(tiled, *tile_keys)
            .groupBy(*tile_keys)
            .agg(*chunk_lists)
            .toDF(*tile_keys, "entries", "facing")
        )
        offset = when(col("low") == col("high"), col("place") + 1).otherwise(0)
        partners = F.slice("facing", offset + 1, size("facing"))
    pairs = grouped.select("*", posexplode("entries").alias("place", "a"))
    pairs = pairs.select(*basket_keys, a, explode(partners).alias("b"))
    pairs = pairs.select(
        *basket_keys, least(a, b).alias("a"), greatest(a, b).alias("b")
    )
    if carry is None:
        return pairs.toDF(*basket_keys, *PAIR)
    return pairs.select(
        *basket_keys, a["movie_id"], b["movie_id"], a[carry], b[carry]
    ).toDF(*basket_keys, *PAIR, f"{carry}_a", f"{carry}_b")


def build_partner_lists(
    watches: DataFrame, viewers: str, carry_cols: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return each watch with the films in its basket that have more ``viewers``, as the array ``other_movie_id``.

    The result is partitioned by film, so all co-occurrences of a pair are in the task of its rarer film. This limits
    skew: a popular film has few partners, and a long basket is distributed across the tasks of its films. Each of the
    ``carry_cols``, which must not be null, gets a matching ``other_`` array.
    """
    basket_keys = [*by, "user_id"]
    columns = ["movie_id", *carry_cols]
    load = watches.count()
    basket_window = Window.partitionBy(*basket_keys).orderBy(viewers, "movie_id")
    unbounded_window = basket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    list_exprs = {
        f"other_{name}": collect_list(name).over(unbounded_window) for name in columns
    }
    ranked = spread(watches, *basket_keys, load=load).withColumns(
        {"place": row_number().over(basket_window), **list_exprs}
    )
    suffixes = (
        F.slice(name, col("place") + 1, size(name)).alias(name) for name in list_exprs
    )
    partner_lists = ranked.filter(col("place") < size("other_movie_id")).select(
        *basket_keys, *columns, *suffixes
    )
    return spread(partner_lists, "movie_id", load=load)


def pair_counts(
    watches: DataFrame,
    by: Sequence[str] = (),
    longest: int | None = None,
    supports: DataFrame | None = None,
) -> DataFrame:
    """Compute ``pair_support`` for every pair of films that share a user.

    If ``supports`` is given for all watched films, inputs with many watches of few films use :func:`count_pairs_dense`.
    """
    if (
        not by
        and supports is not None
        and (film_ids := select_dense_film_ids(supports)) is not None
    ):
        by_user = spread(watches, "user_id", load=_total_support(supports)).groupBy(
            "user_id"
        )
        baskets = by_user.agg(sort_array(collect_list("movie_id")).alias("films"))
        return count_pairs_dense(baskets.withColumn("weight", lit(1)), film_ids)
    return (
        basket_pairs(watches, by, longest=longest)
        .groupBy(*by, *PAIR)
        .agg(count("*").alias("pair_support"))
    )


def pair_count_changes(
    affected_watches: DataFrame,
    supports: DataFrame | None = None,
    by_user: DataFrame | None = None,
) -> DataFrame:
    """Compute the delta in each ``pair_support`` when films are added to or removed from user baskets.

    ``affected_watches`` holds all films of those users, with a ``shift`` of 1 if added, -1 if removed and 0 if
    unchanged. Pairs of two unchanged films are never generated, so the cost scales with the number of changes.

    If ``supports`` is given, inputs with many rows of few films use :func:`count_pairs_dense` instead, which adds the
    new state of each changed basket and subtracts the old one. To save that path a shuffle, pass the same films
    aggregated ``by_user``, as the arrays ``kept``, ``gained`` and ``lost``.
    """
    if (
        supports is not None
        and (film_ids := select_dense_film_ids(supports)) is not None
    ):
        if by_user is None:
            list_exprs = (
                collect_list(when(col("shift") == delta, col("movie_id")))
                for delta in (0, 1, -1)
            )
            grouped = (
                spread(affected_watches, "user_id", load=_total_support(supports))
                .groupBy("user_id")
                .agg(*list_exprs)
            )
            by_user = grouped.toDF("user_id", "kept", "gained", "lost")
        changed_baskets = by_user.filter(size("gained") + size("lost") > 0)
        weighted_states = (
            struct(
                sort_array(concat("kept", change_col)).alias("films"),
                lit(weight).alias("weight"),
            )
            for change_col, weight in (("gained", 1), ("lost", -1))
        )
        return count_pairs_dense(
            changed_baskets.select(inline(array(*weighted_states))), film_ids
        )
    entry = struct("movie_id", "shift", "chunk")
    tile_keys = ["user_id", *_TILE]
    if (tiled := _replicate_to_tiles(affected_watches, ["user_id"], None)) is None:
        tiled = affected_watches.withColumns(dict.fromkeys(["chunk", *_TILE], lit(0)))
    entry_lists = collect_list(when(col("shift") != 0, entry)).alias("a"), collect_list(
        entry
    ).alias("b")
    pairs = (
        spread(tiled, *tile_keys)
        .groupBy(*tile_keys)
        .agg(*entry_lists)
        .withColumn("a", explode("a"))
        .withColumn("b", explode("b"))
    )
    # In an off-diagonal tile, only pair entries from different chunks.
    pairs = pairs.filter(col("a.chunk") + col("b.chunk") == col("low") + col("high"))
    film_id = col("a.movie_id")
    partner_id = col("b.movie_id")
    changed_together = (col("a.shift") == col("b.shift")) & (film_id < partner_id)
    return (
        pairs.filter((col("b.shift") == 0) | changed_together)
        .groupBy(
            least(film_id, partner_id).alias("movie_a"),
            greatest(film_id, partner_id).alias("movie_b"),
        )
        .agg(F.sum("a.shift").alias("pair_support"))
        .filter(col("pair_support") != 0)
    )


def bucket_mates(
    df: DataFrame, bucket: str, member_col: str, carry: str | None = None
) -> DataFrame:
    """Generate all member pairs ``first < second`` per bucket by applying :func:`basket_pairs` to arbitrary columns."""
    as_watches = df.select(
        col(bucket).alias("user_id"),
        col(member_col).alias("movie_id"),
        *filter(None, [carry]),
    )
    column_mapping = {"user_id": bucket, "movie_a": "first", "movie_b": "second"}
    return basket_pairs(as_watches, carry=carry).withColumnsRenamed(column_mapping)


def pairs_with_product(supports: DataFrame, min_product: float) -> DataFrame:
    """Generate film pairs whose support product may reach ``min_product``, whether or not they share a user.

    Films are assigned to bands by the floor of log2 of their support. Each film is joined only to the bands, from its
    own upwards, that are high enough to reach the threshold. The result includes every pair that reaches
    ``min_product`` and none below half of it. Large bands are salted into chunks to avoid a skewed join key.
    """
    support = col("support")
    film = struct(support, "movie_id")
    band = floor(log2(support))
    max_band = lit(supports.agg(F.max(band)).first()[0] or 0)
    min_band = greatest(band, floor(log2(floor(min_product / support))))
    chunk_counts = lookup(
        supports.groupBy(band.alias("band")).agg(
            ceil(count("*") / CHUNK_SIZE).alias("chunks")
        )
    )
    lower_support_films = (
        spread(supports.filter(min_band <= max_band), "movie_id")
        .select(
            film.alias("lesser"), explode(sequence(min_band, max_band)).alias("band")
        )
        .join(chunk_counts, "band")
        .select(
            "lesser",
            "band",
            explode(sequence(lit(0), col("chunks") - 1)).alias("chunk"),
        )
    )
    chunk = pmod(xxhash64("movie_id"), "chunks").alias("chunk")
    higher_support_films = (
        supports.withColumn("band", band)
        .join(chunk_counts, "band")
        .select(film.alias("greater"), "band", chunk)
    )
    pairs = lower_support_films.join(
        lookup(higher_support_films), ["band", "chunk"]
    ).filter(col("lesser") < col("greater"))
    is_ordered = col("lesser.movie_id") < col("greater.movie_id")
    a = when(is_ordered, col("lesser")).otherwise(col("greater"))
    b = when(is_ordered, col("greater")).otherwise(col("lesser"))
    return pairs.select(
        a["movie_id"].alias("movie_a"),
        b["movie_id"].alias("movie_b"),
        a["support"].alias("support_a"),
        b["support"].alias("support_b"),
    )


def _pairs_partitioned_by_rarer_film(
    watches: DataFrame, by: Sequence[str], carry_cols: list[str], viewers: str
) -> DataFrame:
    pairs = build_partner_lists(watches, viewers, carry_cols, by).select(
        "*", posexplode("other_movie_id").alias("at", "other")
    )
    is_ordered = col("movie_id") < col("other")
    pair_exprs = []
    for name in ["movie_id", *carry_cols]:
        value = col(name)
        partner_value = (
            col("other") if name == "movie_id" else col(f"other_{name}")[col("at")]
        )
        pair_exprs += [
            when(is_ordered, value).otherwise(partner_value),
            when(is_ordered, partner_value).otherwise(value),
        ]
    suffixed_cols = (f"{name}_{side}" for name in carry_cols for side in "ab")
    return pairs.select(*by, "user_id", *pair_exprs).toDF(
        *by, "user_id", *PAIR, *suffixed_cols
    )


def _total_support(supports: DataFrame) -> int:
    return supports.agg(F.sum("support")).first()[0] or 0


def _replicate_to_tiles(
    df: DataFrame, basket_keys: list[str], longest: int | None
) -> DataFrame | None:
    """Assign each row a ``chunk`` and replicate it to every tile ``low <= high`` that includes that chunk.

    A short basket forms a single tile. Return ``None`` if no basket needs tiling.
    """
    if longest is not None and longest <= HARMLESS_CHUNKS * CHUNK_SIZE:
        return None
    chunk_counts = df.groupBy(*basket_keys).agg(
        ceil(count("*") / CHUNK_SIZE).cast("int").alias("chunks")
    )
    long_baskets = materialize_with_size(chunk_counts.filter(col("chunks") > 1))
    if not long_baskets.rows:
        return None
    return (
        df.join(long_baskets.lookup, basket_keys, "left")
        .fillna(1, "chunks")
        .withColumn("chunk", pmod(xxhash64("movie_id"), "chunks").cast("int"))
        .withColumn("facing", explode(sequence(lit(0), col("chunks") - 1)))
        .withColumns(
            {"low": least("chunk", "facing"), "high": greatest("chunk", "facing")}
        )
    )
