import pytest

from doublebill import cli
from doublebill.plans.mining import TITLED_RULES_SQL
from tests.support import assert_matches_sql, assert_rows_equal


def test_job_runs_with_options_and_saves_result(spark, odd_dir, tmp_path, capsys):
    output_path = str(tmp_path / "rules")
    cli.main(
        [
            "mine_cohort_rules",
            odd_dir,
            "--num-movies",
            "none",
            "--min-confidence",
            "0.7",
            "--save",
            output_path,
        ]
    )
    assert "antecedent_title" in capsys.readouterr().out
    assert_matches_sql(spark.read.parquet(output_path), TITLED_RULES_SQL, odd_dir)


def test_sweep_logs_three_rules_per_cohort_size(odd_dir, caplog):
    cli.main(["cohort_sweep", odd_dir, "--sizes", "900", "300", "--min-support", "20"])
    logged_cohorts = [
        message.partition(":")[0]
        for message in caplog.messages
        if "they also watch" in message
    ]
    assert logged_cohorts == ["300 users"] * 3 + ["900 users"] * 3


def test_sweep_and_export_accept_csv_input_directory(spark, tmp_path):
    (tmp_path / "movies.csv").write_text("movieId,title\n1,Alder\n2,Birch\n")
    (tmp_path / "ratings.csv").write_text("userId,movieId\n9,1\n7,1\n7,2\n8,1\n8,2\n")
    common_args = [str(tmp_path), "--min-support", "2", "--output", f"{tmp_path}/out"]
    rule = (2, 1, 1.0, 2, "Birch", "Alder")
    cli.main(["cohort_sweep", *common_args, "--sizes", "2", "3"])
    cli.main(["export_results", *common_args, "--formats", "csv"])
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/out/sweep"), [(3, *rule)])
    assert_rows_equal(
        spark.read.csv(f"{tmp_path}/out/rules-csv", header=True, inferSchema=True),
        [rule],
    )


def test_invalid_option_exits_with_error_message(odd_dir, capsys):
    with pytest.raises(SystemExit, match="2"):
        cli.main(["mine_rules", odd_dir, "--min-confidence", "7"])
    assert "min_confidence must be from 0 to 1" in capsys.readouterr().err


def test_every_job_has_help_text(capsys):
    parser = cli.build_parser()
    for name in cli.JOBS:
        assert name in parser.format_help()
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert "--save" in capsys.readouterr().out
