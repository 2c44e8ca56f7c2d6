"""Jobs that ingest raw CSV files.

The mining jobs take a catalogue input and a ratings input, each a file, directory or glob, and write plain files to
fixed paths in ``output``. Malformed lines go to ``rejected_lines``, and their counts by file and status go to
``rejected_counts``. A rerun resumes an interrupted run; a run with different results needs a new output directory. If
an input's files were written in parallel, ``order_column`` names the sequence column that orders their records.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, size

from doublebill import operators as ops
from doublebill.functions.text import join_with_commas
from doublebill.plans.mining import report_sweep
from doublebill.scratch import lookup, materialize, scratch_step
from doublebill.settings import (
    MIN_CONFIDENCE,
    MIN_SUPPORT,
    SWEEP_SIZES,
    validate_arguments,
)
from doublebill.sources.csv_files import fingerprint_files, read_lines
from doublebill.sources.csv_import import (
    MOVIES,
    RATINGS,
    CsvLayout,
    import_files,
    import_lines,
)
from doublebill.sources.data_folder import read_table
from doublebill.sources.export import Export, export_results
from doublebill.sources.prepared import BASKETS, FILMS
from doublebill.sources.results import SWEEP_RULES, TITLED_PAIRS, TITLED_RULES
from doublebill.sources.store import Store, Table

log = logging.getLogger(__name__)

REJECTED_LINES = Table(
    "rejected_lines", "line_no long, file_name string, raw_line string, status string"
)
REJECTED_COUNTS = Table(
    "rejected_counts", "file_name string, status string, lines long"
)
PAIR_REPORT = Table("pairs", f"{TITLED_PAIRS.schema}, sentence string")
RULE_REPORT = Table("rules", f"{TITLED_RULES.schema}, sentence string")
CHART = Table("chart", f"rank long, {TITLED_RULES.schema}, label string")
CATALOGUE = Table("catalogue", "movie_id long, title string, genres string")


@validate_arguments
def mine_rules_from_files(
    spark: SparkSession,
    movies_path: str,
    ratings_path: str,
    output: str,
    min_support: int = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
    num_movies: int | None = None,
    num_users: int | None = None,
    order_column: str | None = None,
) -> DataFrame:
    """Mine rules from catalogue and ratings CSV files and write them with titles to ``<output>/rules`` as Parquet."""
    movies, ratings, rejected = _import_inputs(
        spark, movies_path, ratings_path, order_column
    )
    rules = ops.mine_rules(
        movies, ratings, num_users, num_movies, min_support, min_confidence
    )
    export_results(spark, output, rejected | {Export(TITLED_RULES): rules})
    return Export(TITLED_RULES).read(spark, output)


@validate_arguments
def publish_reports_from_files(
    spark: SparkSession,
    movies_path: str,
    ratings_path: str,
    output: str,
    min_support: int = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
    num_movies: int | None = None,
    num_users: int | None = None,
    k: int = 20,
    order_column: str | None = None,
) -> DataFrame:
    """Build the pair report, the rule report and the chart table of the top ``k`` rules from CSV files.

    They are written to ``<output>/pairs-csv``, ``pairs-json``, ``rules-csv`` and so on, with their descriptions or
    labels. Returns the union of all three as read back from CSV, with each rule's antecedent as ``movie_a``.
    """
    movies, ratings, rejected = _import_inputs(
        spark, movies_path, ratings_path, order_column
    )
    watches, titles = ops.load_watches(movies, ratings, num_users, num_movies)
    pairs, rules = ops.titled_pairs_and_rules(
        ops.mine_pairs(watches, min_support), titles.lookup, min_confidence
    )
    reports = {
        PAIR_REPORT: ops.describe_pairs(pairs),
        RULE_REPORT: ops.describe_rules(rules),
        CHART: ops.label_rules(ops.top_rules(rules, k)),
    }
    exports = {
        Export(table, file_format): df
        for table, df in reports.items()
        for file_format in ("csv", "json")
    }
    export_results(spark, output, rejected | exports)

    renames = dict(
        zip(
            [*ops.RULE, "antecedent_title", "consequent_title"],
            [*ops.PAIR, "title_a", "title_b"],
        )
    )
    published = {
        table.name: Export(table, "csv").read(spark, output).withColumnsRenamed(renames)
        for table in reports
    }
    combined = ops.labelled_union("report", published)
    return combined.select(
        "report", *ops.PAIR, "pair_support", "confidence", "rank", "title_a", "title_b"
    )


@validate_arguments
def sweep_from_files(
    spark: SparkSession,
    movies_path: str,
    ratings_path: str,
    output: str,
    sizes: Sequence[int] = SWEEP_SIZES,
    min_support: int = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
    num_movies: int | None = None,
    order_column: str | None = None,
) -> DataFrame:
    """Mine rules from CSV files for several cohort sizes, and log the top three rules per size.

    The rules for all sizes are written together, with titles, to ``<output>/sweep`` as Parquet.
    """
    movies, ratings, rejected = _import_inputs(
        spark, movies_path, ratings_path, order_column
    )
    rules = ops.cohort_sweep(
        movies, ratings, sizes, min_support, min_confidence, num_movies
    )
    export_results(spark, output, rejected | {Export(SWEEP_RULES): rules})
    return report_sweep(spark, output)


def prepare_baskets_from_files(
    spark: SparkSession,
    movies_path: str,
    ratings_path: str,
    output: str,
    order_column: str | None = None,
) -> DataFrame:
    """Load CSV files into the stored ``baskets`` and ``films`` tables, and return each user's basket.

    ``output`` can then serve as the data directory for any job that needs only watches and titles, with any limits and
    thresholds. It also contains ``rejected_lines``. The load is skipped if file names, sizes and modification times
    match the previous load. Otherwise all three tables are replaced atomically, and readers see the previous load
    until the commit completes.
    """
    store = Store(spark, output)
    fingerprints = (
        *(fingerprint_files(spark, path) for path in (movies_path, ratings_path)),
        (order_column or "").encode().hex(),
    )
    label = "-".join(["load", *fingerprints])
    if store.labels()[-1:] != [label]:
        with store.commit(label), scratch_step(spark):
            movies, ratings, rejected = _import_inputs(
                spark, movies_path, ratings_path, order_column
            )
            films = store.replace(FILMS, ops.current_catalogue(movies))
            matched_ratings = ops.restrict_to_items(
                ratings, lookup(films.select("movie_id"))
            )
            store.replace(
                BASKETS, ops.ordered_baskets(ops.first_ratings(matched_ratings))
            )
            store.replace(REJECTED_LINES, rejected[Export(REJECTED_LINES)])
    basket_columns = join_with_commas("films").alias("films"), size("films").cast(
        "long"
    ).alias("basket_size")
    return store.read(BASKETS).select("user_id", "first_line", *basket_columns)


def refresh_catalogue(
    spark: SparkSession,
    data_dir: str,
    movies_path: str,
    output: str | None = None,
    order_column: str | None = None,
) -> DataFrame:
    """Refresh the stored catalogue from a new CSV snapshot, and return its diff against the one in ``data_dir``.

    The ``catalogue`` table in ``output`` is initialized from ``data_dir`` and then replaced with the new snapshot.
    Malformed lines go to ``rejected_lines``. Each film in either snapshot is marked ``added``, ``removed``,
    ``retitled`` or ``unchanged``, with its ``viewers`` count from the ratings log.
    """

    def build_snapshot(movies: DataFrame) -> DataFrame:
        return ops.current_catalogue(movies).select(CATALOGUE.columns).replace("", None)

    accepted, quarantined = import_files(spark, movies_path, MOVIES, order_column)
    store = Store(spark, output)
    store.once(
        "start",
        store.replace,
        CATALOGUE,
        build_snapshot(read_table(spark, data_dir, "movies")),
    )
    with store.commit("refresh"):
        store.refresh(CATALOGUE, materialize(build_snapshot(accepted)))
        store.refresh(REJECTED_LINES, quarantined)
    viewers = ops.item_support(
        ops.distinct_watches(read_table(spark, data_dir, "ratings"))
    ).toDF("movie_id", "viewers")
    catalogue_diff = ops.compare_editions(
        store.read(CATALOGUE, as_of="start"), store.read(CATALOGUE)
    )
    return catalogue_diff.join(viewers, "movie_id", "left").fillna(0, "viewers")


def scan_movies(
    spark: SparkSession,
    data_dir: str,
    csv_files: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Parse raw catalogue CSV into a typed table, preserving line order and quarantining malformed lines.

    Reads the files matching ``csv_files`` in ``data_dir`` if given, otherwise the ``movie_lines`` table.
    Returns each line's status and parsed values.
    """
    return _scan_line_statuses(
        spark, data_dir, csv_files, "movie_lines", MOVIES, output
    )


def scan_ratings(
    spark: SparkSession,
    data_dir: str,
    csv_files: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Parse raw ratings CSV files with varying headers into one typed table, quarantining malformed lines.

    Reads the files matching ``csv_files`` in ``data_dir`` if given, otherwise the ``rating_lines`` table.
    Only the two ID columns are required; a rating or timestamp that is missing or not a plain number becomes null.
    """
    return _scan_line_statuses(
        spark, data_dir, csv_files, "rating_lines", RATINGS, output
    )


def _import_inputs(
    spark: SparkSession, movies_path: str, ratings_path: str, order_column: str | None
) -> tuple[DataFrame, DataFrame, dict[Export, DataFrame]]:
    """Return the valid catalogue rows, the valid ratings rows and the exports for rejected lines."""
    movies = import_files(spark, movies_path, MOVIES, order_column)
    ratings = import_files(spark, ratings_path, RATINGS, order_column)
    rejected = movies.quarantined.unionByName(ratings.quarantined)
    log.info("set %d broken lines aside", rejected.count())
    counts = rejected.groupBy("file_name", "status").agg(count("*").alias("lines"))
    return (
        movies.accepted,
        ratings.accepted,
        {Export(REJECTED_LINES): rejected, Export(REJECTED_COUNTS): counts},
    )


def _scan_line_statuses(
    spark: SparkSession,
    data_dir: str,
    csv_files: str | None,
    table: str,
    layout: CsvLayout,
    output: str | None,
) -> DataFrame:
    lines = (
        read_lines(spark, f"{data_dir}/{csv_files}")
        if csv_files
        else read_table(spark, data_dir, table)
    )
    store = Store(spark, output)
    with store.commit("import"):
        return import_lines(lines, layout, store).statuses().drop("file_name")


def _records_sql(table: str) -> str:
    """Build a subquery of non-header lines with their unquoted ``fields`` and the header's column ``names``."""
    field_regex = '"(?:[^"]|"")*"|[^",]*'
    return f"""(
  WITH split AS (
    SELECT *, CASE WHEN regexp_full_match(raw_line, '(?:{field_regex})(?:,(?:{field_regex}))*') THEN
      [CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END
       FOR f IN regexp_extract_all(raw_line || ',', '({field_regex}),', 1)] END AS fields
    FROM {table})
  SELECT *, first_value(fields) OVER file AS names FROM split
  WINDOW file AS (PARTITION BY file_name ORDER BY line_no) QUALIFY row_number() OVER file > 1)"""


def _parse_number_sql(
    column: str, pattern: str = "[0-9]{1,18}", sql_type: str = "BIGINT"
) -> str:
    return f"nullif(regexp_extract(fields[list_position(names, '{column}')], '^ *({pattern}) *$', 1), '')::{sql_type}"


def _status_sql(*id_columns: str) -> str:
    return f"""CASE
    WHEN regexp_full_match(raw_line, ' *') THEN 'blank'
    WHEN NOT coalesce(len(fields) = len(names), false) THEN 'bad_shape'
    WHEN {" OR ".join(f"{_parse_number_sql(column)} IS NULL" for column in id_columns)} THEN 'bad_id' ELSE 'ok' END"""


SCAN_MOVIES_SQL = f"""
SELECT line_no, {_status_sql("movieId")} AS status,
  CASE WHEN status = 'ok' THEN {_parse_number_sql("movieId")} END AS movie_id,
  CASE WHEN status = 'ok' THEN nullif(fields[list_position(names, 'title')], '') END AS title,
  CASE WHEN status = 'ok' THEN nullif(fields[list_position(names, 'genres')], '') END AS genres
FROM {_records_sql("movie_lines")}"""

SCAN_RATINGS_SQL = f"""
SELECT line_no, {_status_sql("userId", "movieId")} AS status,
  CASE WHEN status = 'ok' THEN {_parse_number_sql("userId")} END AS user_id,
  CASE WHEN status = 'ok' THEN {_parse_number_sql("movieId")} END AS movie_id,
  CASE WHEN status = 'ok' THEN {_parse_number_sql("rating", "-?[0-9]+(?:[.][0-9]+)?", "DOUBLE")} END AS rating,
  CASE WHEN status = 'ok' THEN {_parse_number_sql("timestamp")} END AS rated_at
FROM {_records_sql("rating_lines")}"""
