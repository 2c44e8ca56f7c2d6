import random
from itertools import combinations_with_replacement

import pytest

from doublebill.llm import jobs
from doublebill.llm.lines import remove_repeated_runs
from tests.llm.support import make_docs_df, generate_text
from tests.support import assert_matches_sql, assert_rows_equal, data_folder


def brute_force_deduplicate_runs(docs, min_lines, min_words):
    """Deduplicate by comparing every run of lines, of any length, with its first occurrence."""
    earliest_end = {}
    for doc_id, text in sorted(docs):
        lines, removed = text.split("\n"), set()
        non_blank = [
            (line_no, line.strip())
            for line_no, line in enumerate(lines)
            if line.strip()
        ]
        for first, last in combinations_with_replacement(range(len(non_blank)), 2):
            line_nos, run = zip(*non_blank[first : last + 1])
            if len(run) >= min_lines or len(" ".join(run).split()) >= min_words:
                if earliest_end.setdefault(run, (doc_id, line_nos[-1])) < (
                    doc_id,
                    line_nos[0],
                ):
                    removed.update(
                        range(
                            line_nos[0],
                            (
                                non_blank[last + 1][0]
                                if non_blank[last + 1 :]
                                else len(lines)
                            ),
                        )
                    )
        yield doc_id, "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in removed
        ), sorted(removed)


@pytest.mark.parametrize(("min_lines", "min_words"), [(3, 9), (5, 1000), (1, 1)])
def test_winnowing_finds_every_repeated_run(spark, min_lines, min_words):
    rng = random.Random(8)
    line_pool = [
        "",
        " ",
        "a",
        " a\r",
        "b",
        "c d",
        generate_text(1, 4),
        generate_text(2, 5),
        generate_text(3, 9),
    ]
    doc_ids = rng.sample(range(-99, 99), 90)
    docs = [
        (doc_id, "\n".join(rng.choices(line_pool, k=rng.randint(1, 16))))
        for doc_id in doc_ids
    ]
    expected = list(brute_force_deduplicate_runs(docs, min_lines, min_words))
    assert sum(bool(removed) for *_, removed in expected) > 5
    result_df = remove_repeated_runs(
        make_docs_df(spark, docs), min_lines, min_words, removed_col="removed"
    )
    assert_rows_equal(result_df.select("doc_id", "text", "removed"), expected)


@pytest.mark.usefixtures("either_plan")
def test_handles_edge_case_rows(spark):
    passage = generate_text(1, 50)
    below_threshold = generate_text(2, 49)
    many_lines = "\n".join(map(str, range(30_000)))
    cases = [
        ((1, f"{passage}\n{below_threshold}"), below_threshold),
        ((None, f"x\n{passage}"), f"x\n{passage}"),
        ((2, f"{below_threshold}\ny\n{passage}\nz"), f"{below_threshold}\ny\nz"),
        ((3, passage), ""),
        ((3, None), None),
        ((4, ""), ""),
        ((5, "p\nq\nr"), "p\nq\nr"),
        ((5, "p\nq\nr"), "p\nq\nr"),
        ((6, many_lines), many_lines),
        ((7, f"top\n{many_lines}\nbottom"), "top\nbottom"),
    ]
    docs_df = make_docs_df(spark, (row for row, _ in cases))
    result_df = remove_repeated_runs(docs_df)
    assert result_df.columns == docs_df.columns
    assert_rows_equal(
        result_df.select("doc_id", "text", "removed"),
        ((row[0], text, "mine") for row, text in cases),
    )
    assert remove_repeated_runs(docs_df.limit(0)).isEmpty()


def test_sample_corpus_matches_sql_without_python_plan_nodes(spark, written_plans):
    data_dir = data_folder("sf0.01")
    result_df = jobs.line_dedup(spark, data_dir)
    assert_matches_sql(result_df, jobs.LINE_DEDUP_SQL, data_dir, may_be_empty=False)
    result_df.write.format("noop").mode("append").save()
    assert len(written_plans) > 1
    assert not any(
        node in plan
        for plan in written_plans
        for node in ("Python", "Pandas", "Arrow", "ExistingRDD")
    )
