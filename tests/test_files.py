"""Tests for CSV ingestion and CSV/JSON export. All titles and malformed lines are synthetic."""

import csv
import gzip
import json
from itertools import product
from pathlib import Path

import pytest
from pyspark.sql.functions import col, transform

from doublebill import files, plans
from doublebill.functions.csv_fields import split_line, unquote
from doublebill.plans.from_files import CATALOGUE, REJECTED_LINES
from doublebill.sources.csv_files import read_lines
from doublebill.sources.csv_import import MOVIES, read_imported
from doublebill.sources.export import Export, export_results
from doublebill.sources.results import TITLED_PAIRS, TITLED_RULES
from doublebill.sources.store import Store
from doublebill.sources.tables import create_small_dataframe
from tests.support import assert_rows_equal, build_ratings, stop, write_tables

EDGE_CASE_TITLES = [
    'a, "b"',
    '"',
    '""',
    " pad ",
    "\\",
    'x\\"',
    "1\n2",
    "3\r\n4",
    "5\r",
    "\t",
    "#",
    "null",
    "é映🎬",
    None,
]
BEECH_TO_ASH_RULE = (2, 1, 1.0, 2, "Beech, The", "Ash II")


def read_records_without_spark(directory):
    """Read all records from a directory of CSV or JSON part files without using Spark."""
    records = []
    for path in Path(directory).rglob("part-*"):
        with path.open(encoding="utf-8", newline="") as file:
            records += (
                csv.DictReader(file) if path.suffix == ".csv" else map(json.loads, file)
            )
    return records


@pytest.fixture
def paths(tmp_path):
    (tmp_path / "movies.csv").write_text(
        'movieId,title\n1,Ash\n2,"Beech, The"\n3,"Cut\n1,Ash II\n'
    )
    (tmp_path / "ratings.csv").write_text(
        "movieId,userId\n1,7\n2,7\n3,7\n1,8\n2,8\n3,8\n1,9\nx,9\n\n"
    )
    return [str(tmp_path / name) for name in ("movies.csv", "ratings.csv", "out")]


def test_read_lines_preserves_order_across_files_and_splits(spark, tmp_path):
    lines_by_file = {
        "a.csv": [f"{n}," + "x" * (n % 17) if n % 9 else "" for n in range(1, 900)],
        "b.csv": ["é", "last"],
    }
    (tmp_path / "a.csv").write_text(
        "\n".join(lines_by_file["a.csv"]) + "\n", encoding="utf-8"
    )
    (tmp_path / "b.csv").write_bytes(
        "\r\n".join(lines_by_file["b.csv"]).encode("utf-8-sig")
    )
    (tmp_path / "c.csv.gz").write_bytes(gzip.compress(b"packed\n"))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    try:
        lines_df = read_lines(spark, str(tmp_path))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert_rows_equal(
        lines_df.drop("file_name"),
        enumerate([*lines_by_file["a.csv"], *lines_by_file["b.csv"], "packed"], 1),
    )


def test_catalog_lines_are_validated_independently(spark, tmp_path):
    long_title = 'x,"' * 20_000
    expected_by_line = {
        '"Fir, ""The""", 007 ': ("ok", 7, 'Fir, "The"'),
        '"unclosed,1': ("bad_shape", None, None),
        ' back\\ ,"2"': ("ok", 2, " back\\ "),
        'in"side,3': ("bad_shape", None, None),
        '"",4': ("ok", 4, None),
        "title,movieId": ("bad_id", None, None),
        "  ": ("blank", None, None),
        "x,5,": ("bad_shape", None, None),
        "x,\t6": ("bad_id", None, None),
        '"' + long_title.replace('"', '""') + '",8': ("ok", 8, long_title),
    }
    (tmp_path / "movies.csv").write_text(
        "\n".join(["title,movieId", *expected_by_line])
    )
    result_df = plans.scan_movies(
        spark, str(tmp_path), "movies*.csv", str(tmp_path / "out")
    )
    assert_rows_equal(
        result_df,
        (
            (line_no, *expected, None)
            for line_no, expected in enumerate(expected_by_line.values(), 2)
        ),
    )
    quarantined_df = read_imported(Store(spark, tmp_path / "out"), MOVIES).quarantined
    invalid_lines = [
        (line, status)
        for line, (status, _, _) in expected_by_line.items()
        if status != "ok"
    ]
    assert_rows_equal(quarantined_df.select("raw_line", "status"), invalid_lines)
    assert quarantined_df.first().file_name.endswith("/movies.csv")


def test_split_line_matches_csv_module_and_rejects_malformed_quoting(spark):
    def parse_strict(line):
        fields = next(csv.reader([line])) or [""]
        quoted = ['"' + field.replace('"', '""') + '"' for field in fields]
        unquoted = [None if set(field) & set('",') else field for field in fields]
        valid_lines = {
            ",".join(tokens)
            for tokens in product(*zip(quoted, unquoted))
            if None not in tokens
        }
        return fields if line in valid_lines else None

    lines = [
        "".join(chars)
        for length in range(7)
        for chars in product('a", \\', repeat=length)
    ]
    lines_df = create_small_dataframe(spark, ((line,) for line in lines), "line string")
    parsed_df = lines_df.select("line", transform(split_line(col("line")), unquote))
    assert_rows_equal(parsed_df, ((line, parse_strict(line)) for line in lines))


def test_ratings_columns_are_resolved_from_each_file_header(spark, tmp_path):
    (tmp_path / "r1.csv").write_text("userId,movieId\n1,2\n")
    (tmp_path / "r2.csv").write_text(
        "timestamp,rating,movieId,note,userId\n9,-0.5,2,x,1\n-9,.5,3,,1\n"
    )
    expected = [
        (2, "ok", 1, 2, None, None),
        (4, "ok", 1, 2, -0.5, 9),
        (5, "ok", 1, 3, None, None),
    ]
    assert_rows_equal(plans.scan_ratings(spark, str(tmp_path), "r*.csv"), expected)


def test_mine_rules_from_files_publishes_once_across_crash_and_reruns(
    spark, paths, monkeypatch
):
    original_move = files.move
    output_dir = Path(paths[2])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(
            files,
            "move",
            lambda *args: (
                stop() if args[-1].endswith("/rules") else original_move(*args)
            ),
        )
        plans.mine_rules_from_files(spark, *paths, min_support=2)
    assert not (output_dir / "rules").exists()

    assert_rows_equal(
        plans.mine_rules_from_files(spark, *paths, min_support=2), [BEECH_TO_ASH_RULE]
    )
    with pytest.raises(ValueError, match="already holds a different result"):
        plans.mine_rules_from_files(spark, *paths, min_support=2, num_users=2)
    assert_rows_equal(spark.read.parquet(f"{output_dir}/rules"), [BEECH_TO_ASH_RULE])
    rejected_counts_df = spark.read.parquet(f"{output_dir}/rejected_counts").drop(
        "file_name"
    )
    assert_rows_equal(
        rejected_counts_df, [("bad_shape", 1), ("bad_id", 1), ("blank", 1)]
    )
    assert sorted(path.name for path in output_dir.iterdir()) == [
        "rejected_counts",
        "rejected_lines",
        "rules",
    ]


def test_reports_are_published_idempotently_with_sentences_and_labels(spark, paths):
    expected = [
        ("pairs", 1, 2, 2, None, None, "Ash II", "Beech, The"),
        ("rules", 2, 1, 2, 1.0, None, "Beech, The", "Ash II"),
        ("chart", 2, 1, 2, 1.0, 1, "Beech, The", "Ash II"),
    ]
    for _ in range(2):
        assert_rows_equal(
            plans.publish_reports_from_files(spark, *paths, min_support=2), expected
        )
    for file_format in ("csv", "json"):
        (pair,), (rule,), (chart_row,) = (
            read_records_without_spark(f"{paths[2]}/{row[0]}-{file_format}")
            for row in expected
        )
        assert pair["sentence"] == "Ash II & Beech, The — watched together by 2 users"
        assert rule["sentence"].endswith(
            "they also watch 'Ash II' with confidence 1.00 (support=2)"
        )
        assert chart_row["label"] == "Beech, The → Ash II"


def test_order_column_determines_row_order_across_files(spark, tmp_path):
    file_contents = {
        "m1.csv": "at,movieId,title\n2,2,Beech\n4,1,New\n",
        "m2.csv": "title,movieId,at\nOld,1,3\nUnplaced,1,\n",
        "r1.csv": "at,userId,movieId\n5,7,1\n",
        "r2.csv": "at,userId,movieId\n4,8,1\n6,8,2\n",
    }
    for name, text in file_contents.items():
        (tmp_path / name).write_text(text)
    path_args = (str(tmp_path / name) for name in ("m*.csv", "r*.csv", "out"))
    plans.sweep_from_files(
        spark, *path_args, sizes=[1, 2], min_support=1, order_column="at"
    )
    expected = [
        (1, 1, 2, 1.0, 1, "New", "Beech"),
        (1, 2, 1, 1.0, 1, "Beech", "New"),
        (2, 2, 1, 1.0, 1, "Beech", "New"),
    ]
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/out/sweep"), expected)


def test_catalog_refresh_replaces_snapshot_and_is_idempotent(spark, tmp_path):
    old_movies = [
        (1, 1, "Draft", None),
        (2, 1, "Ash", "a"),
        (3, 2, "beech", None),
        (4, 3, "", None),
        (5, 4, "Elm", None),
    ]
    ratings = build_ratings({1: [1, 1, 5], None: [2]})
    data_dir = write_tables(
        tmp_path, movies=[*old_movies, (6, None, "x", None)], ratings=ratings
    )
    (tmp_path / "new.csv").write_text(
        'movieId,title\n01,Ash\n2,Beech\n3,\n5,Fir\n4,"Elm\n'
    )
    expected = [(1, "unchanged", "Ash", "Ash", 1), (2, "retitled", "beech", "Beech", 0)]
    expected += [
        (3, "unchanged", None, None, 0),
        (4, "removed", "Elm", None, 0),
        (5, "added", None, "Fir", 1),
    ]
    store = Store(spark, tmp_path / "out")
    catalog_paths = []
    for _ in range(2):
        assert_rows_equal(
            plans.refresh_catalogue(
                spark, data_dir, f"{tmp_path}/new.csv", store.folder
            ),
            expected,
        )
        catalog_paths += store.paths(CATALOGUE.name)
    assert catalog_paths[0] == catalog_paths[1]
    assert_rows_equal(
        store.read(CATALOGUE).drop("genres"),
        [(1, "Ash"), (2, "Beech"), (3, None), (5, "Fir")],
    )
    assert_rows_equal(store.read(REJECTED_LINES).select("raw_line"), [('4,"Elm',)])


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_export_round_trips_with_spark_and_stdlib_readers(spark, tmp_path, file_format):
    rules = [
        (n, 2**40, 1 / (n + 3), 5, title, title)
        for n, title in enumerate(EDGE_CASE_TITLES)
    ]
    export = Export(TITLED_RULES, file_format)
    for _ in range(2):
        export_results(
            spark,
            tmp_path,
            {export: create_small_dataframe(spark, rules, TITLED_RULES.schema)},
        )
    assert_rows_equal(export.read(spark, tmp_path), rules, tolerance=0)
    records = read_records_without_spark(tmp_path / f"rules-{file_format}")
    titles = sorted(
        (int(record["antecedent"]), record["consequent_title"] or None)
        for record in records
    )
    assert titles == list(enumerate(EDGE_CASE_TITLES))


def test_repeated_export_does_not_duplicate_rows(spark, odd_dir, tmp_path):
    first_run_rows = plans.export_results(spark, odd_dir, str(tmp_path)).collect()
    assert_rows_equal(
        plans.export_results(spark, odd_dir, str(tmp_path)), first_run_rows
    )
    pairs = (
        plans.mine_pairs(spark, odd_dir).drop("sentence").replace("", None).collect()
    )
    for file_format in ("csv", "json"):
        assert_rows_equal(
            Export(TITLED_PAIRS, file_format).read(spark, tmp_path), pairs
        )
        assert (
            len(read_records_without_spark(tmp_path / f"rules-{file_format}"))
            == len(first_run_rows) / 2
        )
