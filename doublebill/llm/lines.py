"""Deduplicate runs of lines by winnowing (Schleimer et al., 2003), using only built-in Spark functions.

A *window* is a sequence of lines just long enough to qualify for removal. The minimum line hash in each window is kept
as a fingerprint, so two copies of a run are guaranteed to share one. Positions are joined on their fingerprints, and
each match is extended backwards and forwards. An extended match is compared only with its earliest occurrence rather
than pairwise, so even a line shared by half the corpus costs one row per copy. Overlapping extended matches together
cover the full duplicate run.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_max,
    array_min,
    array_position,
    btrim,
    coalesce,
    col,
    collect_set,
    element_at,
    explode,
    flatten,
    get,
    inline,
    least,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from doublebill.llm.texts import build_row_key
from doublebill.operators.skew import join_evenly
from doublebill.scratch import lookup, materialize, materialize_with_size

_WHITESPACE = " \t\r\f\x0b"


def remove_repeated_runs(
    docs: DataFrame,
    min_lines: int = 3,
    min_words: int = 50,
    id_col: str = "doc_id",
    text_col: str = "text",
    removed_col: str | None = None,
) -> DataFrame:
    """Remove duplicate runs of at least ``min_lines`` lines or ``min_words`` words, keeping the first occurrence.

    A run is a duplicate if it appears in a document with a smaller id, or earlier in the same document without overlap.
    Lines are trimmed and compared by 64-bit hash. Blank lines are ignored for comparison and removed together with the
    preceding line.

    All rows and columns are preserved, even if no text remains. If set, ``removed_col`` is added or replaced with the
    zero-based indices of the removed lines. Null and empty texts are unchanged, and long texts are never truncated.
    Null ids sort first, and different texts with the same id are ordered by hash. Rows with the same id and text are
    treated as one document and get the same result. Empty input yields empty output.
    """
    if min_lines < 1 or min_words < 1:
        raise ValueError("min_lines and min_words must be at least 1")
    keyed_docs = docs.select(
        build_row_key(id_col, text_col), col(text_col), struct("*")
    ).toDF("key", "text", "row")
    line_summaries = materialize(_summarize_lines(keyed_docs, min_words))
    anchors = _winnow(line_summaries, min_lines, min_words)
    shared_hashes = materialize_with_size(
        anchors.groupBy("fingerprint").count().filter(col("count") > 1).drop("count")
    )
    windows = materialize(
        _extend_matches(
            join_evenly(anchors, shared_hashes, "fingerprint"), min_lines, min_words
        )
    )
    duplicate_lines = lookup(_find_duplicate_lines(windows))

    text = col("row")[text_col]
    removed_indices = col("removed")
    joined = keyed_docs.select("key", "row").join(duplicate_lines, "key", "left")
    joined = joined.withColumn(
        "lines", when(removed_indices.isNotNull(), split(text, "\n"))
    )
    retained_indices = array_except(
        sequence(lit(0), size("lines") - 1), removed_indices
    )
    deduplicated_text = array_join(
        transform(retained_indices, lambda index: get("lines", index)), "\n"
    )
    columns = {name: col("row")[name] for name in docs.columns}
    columns[text_col] = when(removed_indices.isNull(), text).otherwise(
        deduplicated_text
    )
    if removed_col:
        columns[removed_col] = coalesce(removed_indices, array().cast("array<int>"))
    return joined.select(*(column.alias(name) for name, column in columns.items()))


def _summarize_lines(keyed_docs: DataFrame, min_words: int) -> DataFrame:
    """Build a ``lines`` array for each document, with one struct per non-blank line.

    Each struct holds the line's hash, its word count capped at ``min_words``, and the index range from the line itself
    (``first``) through any blank lines that follow it (``last``).
    """

    def summarize_line(line: Column, index: Column) -> Column:
        n_words = size(split(line, f"[{_WHITESPACE}]+", min_words))
        return when(
            line != "",
            struct(
                xxhash64(line).alias("hash"),
                n_words.alias("words"),
                index.alias("first"),
            ),
        )

    trimmed = transform("raw", lambda line: btrim(line, lit(_WHITESPACE)))
    next_indices = F.slice(array_append("lines.first", size("raw")), 2, size("lines"))
    return (
        keyed_docs.withColumn("raw", split("text", "\n"))
        .withColumn("lines", array_compact(transform(trimmed, summarize_line)))
        .withColumn(
            "lines",
            zip_with(
                "lines",
                next_indices,
                lambda line, index: line.withField("last", index - 1),
            ),
        )
        .select("key", "lines")
    )


def _is_complete_window(lines: Column, min_lines: int, min_words: int) -> Column:
    n_words = aggregate(lines["words"], lit(0), lambda total, count: total + count)
    return (size(lines) == min_lines) | (n_words >= min_words)


def _min_hash_position(lines: Column) -> Column:
    """Return the one-based position of the first line with the minimum hash."""
    return array_position(lines["hash"], array_min(lines["hash"]))


def _winnow(line_summaries: DataFrame, min_lines: int, min_words: int) -> DataFrame:
    """Return a row per line with a window's minimum hash, with its context (``around``) and position in it (``at``)."""

    def find_window_minima(_line: Column, start: Column) -> Column:
        candidates = array(
            *(F.slice("lines", start + 1, length) for length in range(1, min_lines + 1))
        )
        windows = F.filter(
            candidates,
            lambda candidate: _is_complete_window(candidate, min_lines, min_words),
        )
        return transform(windows, lambda lines: start + _min_hash_position(lines))

    def build_anchor(position: Column) -> Column:
        anchor_pos = least(position, lit(min_lines))
        context = F.slice(
            "lines", position - anchor_pos + 1, anchor_pos + min_lines - 1
        ).alias("around")
        return struct(
            element_at("lines", position)["hash"].alias("fingerprint"),
            context,
            anchor_pos.alias("at"),
        )

    min_positions = array_distinct(
        flatten(transform("lines", find_window_minima))
    ).cast("array<int>")
    return line_summaries.select("key", inline(transform(min_positions, build_anchor)))


def _extend_matches(matches: DataFrame, min_lines: int, min_words: int) -> DataFrame:
    """Extend each match backwards and forwards to every window in which it has the minimum hash."""
    anchor_pos = col("at")
    n_before = col("back")
    n_after = col("ahead")
    lines = col("lines")
    return (
        matches.withColumn("back", explode(sequence(lit(0), anchor_pos - 1)))
        .withColumn(
            "ahead",
            explode(
                sequence(
                    lit(0), least(size("around") - anchor_pos, min_lines - 1 - n_before)
                )
            ),
        )
        .withColumn(
            "lines", F.slice("around", anchor_pos - n_before, n_before + n_after + 1)
        )
        .filter(_min_hash_position(lines) == n_before + 1)
        .filter(_is_complete_window(lines, min_lines, min_words))
        .select(
            "key",
            xxhash64(lines["hash"]).alias("content"),
            array_min(lines["first"]).alias("first"),
            array_max(lines["last"]).alias("last"),
        )
    )


def _find_duplicate_lines(windows: DataFrame) -> DataFrame:
    """Return each document's ``removed`` line indices: those in windows starting after their first occurrence ends."""
    start, end = (
        struct("key", col(col_name).alias("line")) for col_name in ("first", "last")
    )
    occurrences = windows.groupBy("content").agg(
        F.min(end).alias("earliest_end"), F.count("*").alias("count")
    )
    first_occurrences = materialize_with_size(
        occurrences.filter(col("count") > 1).drop("count")
    )
    duplicates = join_evenly(windows, first_occurrences, "content").filter(
        start > col("earliest_end")
    )
    line_indices = duplicates.select(
        "key", explode(sequence("first", "last")).alias("number")
    )
    return line_indices.groupBy("key").agg(
        sort_array(collect_set("number")).alias("removed")
    )
