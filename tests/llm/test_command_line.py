import runpy

from tests.llm.support import sample_rows
from tests.support import data_folder


def test_cli_runs_corpus_job_and_saves_result(spark, tmp_path, monkeypatch):
    output_path = str(tmp_path / "chats")
    monkeypatch.setattr(
        "sys.argv",
        [
            "",
            "formatted_chats",
            data_folder("sf0.001"),
            "--save",
            output_path,
            "--show",
            "0",
        ],
    )
    runpy.run_module("doublebill.llm", run_name="__main__")
    (turn_count,) = (
        spark.read.parquet(output_path).selectExpr("sum(size(turns))").first()
    )
    assert turn_count == len(sample_rows("conversations", "sf0.001"))
