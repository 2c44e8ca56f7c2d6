import random
import re

import numpy as np
import pytest

from doublebill.llm import contamination, jobs
from doublebill.llm.contamination import (
    MatchCriteria,
    drop_contaminated,
    find_contamination,
    index_benchmark,
)
from doublebill.llm.signatures import SizePartition, get_partition_level
from doublebill.sources.tables import create_small_dataframe
from tests.llm.support import (
    make_docs_df,
    generate_text,
    sample_rows,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, data_folder

ITEMS = [
    (n, generate_text(1000 + n, n_words))
    for n, n_words in enumerate([4, 5, 6, 9, 14, 21, 37, 68, 150, 400])
]


def shingles(text, width):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return set(zip(*(words[offset:] for offset in range(width))))


def brute_force_matches(docs, items, matching=MatchCriteria()):
    widths = range(matching.shingle_words, 0, -1)
    docs = [
        (key, set().union(*(shingles(text, width) for width in widths)))
        for key, text in docs
    ]
    items = [
        (key, next(filter(None, (shingles(text, width) for width in widths)), None))
        for key, text in set(items)
    ]
    overlaps = (
        (doc_id, item_id, len(item_shingles & doc_shingles), len(item_shingles))
        for doc_id, doc_shingles in docs
        for item_id, item_shingles in items
        if item_shingles
    )
    return [
        (*row, row[2] / row[3])
        for row in overlaps
        if row[2] / row[3] >= matching.min_containment
    ]


def make_items_df(spark, rows):
    return with_clashing_columns(
        create_small_dataframe(spark, rows, "item_id long, text string")
    )


def make_contaminated_documents():
    rng = random.Random(3)
    for doc_id in range(150):
        words = ITEMS[doc_id % len(ITEMS)][1].split()
        for _ in range(rng.randint(0, len(words) // 12)):
            position = rng.randrange(len(words))
            words[position : position + rng.randint(0, 1)] = ["other"] * rng.randint(
                0, 3
            )
        leaked_text = rng.choice([" ", ",\n"]).join(words).upper()
        yield doc_id, f"{generate_text(doc_id, rng.choice([0, 7, 300]))} {leaked_text}. {generate_text(-doc_id, rng.choice([0, 50]))}"


@pytest.mark.parametrize(
    ("matching", "filter_bytes", "either_plan"),
    [(MatchCriteria(), 8, "salted"), (MatchCriteria(3, 0.5), 10**6, "broadcast")],
    indirect=["either_plan"],
)
def test_search_matches_brute_force(
    spark, monkeypatch, matching, filter_bytes, either_plan
):
    monkeypatch.setattr(contamination, "FILTER_BYTES", filter_bytes)
    docs = list(make_contaminated_documents())
    expected = brute_force_matches(docs, ITEMS, matching)
    assert sum(row[-1] < 1 for row in expected) > 20
    assert_rows_equal(
        find_contamination(
            make_docs_df(spark, docs), make_items_df(spark, ITEMS), matching
        ),
        expected,
    )


def test_threshold_is_inclusive_and_long_texts_are_fully_searched(spark):
    words = ITEMS[4][1].split()
    docs = [
        (1, " ".join(words[:12])),
        (2, " ".join(words[:11])),
        (3, f"{generate_text(5, 200_000)} {ITEMS[4][1]}"),
    ]
    matches = find_contamination(
        make_docs_df(spark, docs), make_items_df(spark, ITEMS[4:])
    )
    assert_rows_equal(matches, [(1, 4, 8, 10, 0.8), (3, 4, 10, 10, 1.0)])


def test_finds_items_with_non_contiguous_shingles(spark):
    def scatter_shingles(text):
        return " ".join(
            f"{' '.join(shingle)} {generate_text(n, 100)}"
            for n, shingle in enumerate(sorted(shingles(text, 5)))
        )

    docs = [(item_id, scatter_shingles(text)) for item_id, text in ITEMS[1:]]
    matches = find_contamination(make_docs_df(spark, docs), make_items_df(spark, ITEMS))
    assert_rows_equal(
        matches.select("doc_id", "item_id", "containment"),
        ((item_id, item_id, 1.0) for item_id, _ in docs),
    )


def test_finds_items_in_cjk_text_without_spaces(spark):
    # These questions are synthetic test data.
    items = [
        (1, "小明有三个苹果又买了五个一共有几个"),
        (2, "日本でいちばん高い山はどこですか"),
    ]
    docs = [
        (1, f"请回答{items[0][1]}然后写出过程"),
        (2, f"さて{items[1][1]}と聞いた"),
        (3, "小明有三个朋友"),
    ]
    matches = find_contamination(make_docs_df(spark, docs), make_items_df(spark, items))
    assert_rows_equal(
        matches.select("doc_id", "item_id", "containment"), [(1, 1, 1.0), (2, 2, 1.0)]
    )


def test_item_shorter_than_shingle_matches_when_fully_contained(spark):
    items = [(1, "bani kolo mesu tiru"), (2, "bani"), (3, "kolo bani")]
    docs = [
        (1, f"{generate_text(1, 9, ['x'])} Bani kolo, mesu tiru! x"),
        (2, "kolo mesu tiru"),
        (3, "bani"),
    ]
    matches = find_contamination(make_docs_df(spark, docs), make_items_df(spark, items))
    assert_rows_equal(
        matches, [(1, 1, 1, 1, 1.0), (1, 2, 1, 1, 1.0), (3, 2, 1, 1, 1.0)]
    )


def test_corpus_is_scanned_once_with_broadcast_disabled(spark, as_if_huge):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs = make_docs_df(spark, [(1, ITEMS[5][1]), (2, "clean")]).select(
        "doc_id", "text"
    )
    matches = find_contamination(
        docs.mapInArrow(count_rows, docs.schema), make_items_df(spark, ITEMS)
    )
    assert_rows_equal(matches.select("doc_id", "item_id"), [(1, 5)])
    assert rows_read.value == 2


@pytest.mark.parametrize(("stem_words", "own_words"), [(9, 3), (9, 20), (44, 16)])
def test_boilerplate_prefix_causes_no_signature_matches_or_false_negatives(
    spark, stem_words, own_words
):
    prefix = generate_text(1, stem_words)
    items = [
        (n, f"{prefix} no{n} {generate_text(n + 2, own_words - 1)}") for n in range(400)
    ]
    index = index_benchmark(make_items_df(spark, items))
    clean_docs = [
        (n, f"{generate_text(-n - 500, 50)} {prefix} {generate_text(-n - 900, 50)}")
        for n in range(30)
    ]
    traces = index.traces(
        make_docs_df(spark, clean_docs).selectExpr("doc_id AS id", "text")
    )
    assert (
        traces.selectExpr("explode(keys) AS key")
        .join(index.signatures.table, "key")
        .isEmpty()
    )

    docs = clean_docs + [
        (100 + n, " ".join(text.split()[: -n or None])) for n, text in items[:16]
    ]
    assert_rows_equal(
        index.search(make_docs_df(spark, docs)), brute_force_matches(docs, items)
    )


def test_low_shingle_overlap_produces_no_candidates(spark):
    docs = [
        (
            n,
            f"{generate_text(n, 50)} {' '.join(ITEMS[7][1].split()[n : n + 6])} {generate_text(-n, 50)}",
        )
        for n in range(60)
    ]
    index = index_benchmark(make_items_df(spark, ITEMS))
    traces = index.traces(make_docs_df(spark, docs).selectExpr("doc_id AS id", "text"))
    assert traces.count() > 30 and index.candidates(traces).isEmpty()


@pytest.mark.parametrize("size", [1, 5, 17, 64])
def test_signature_match_threshold_respects_configured_miss_rate(size):
    matching = MatchCriteria(miss_rate=0.05)
    rng = np.random.default_rng(size)
    trials = 400
    max_missing = matching.may_lack(size)
    window = 1 << get_partition_level(size)
    n_hashes, min_matches = matching.demand(size, max_missing)
    partition = SizePartition(5, get_partition_level(size), n_hashes)
    misses = 0
    for _ in range(trials):
        # Worst case: the minimum number of shingles is shared, and each falls in a separate window.
        item, text = (
            rng.integers(0, 1 << 63, length)
            for length in (size, (size - max_missing) * window)
        )
        text[::window] = item[max_missing:]
        (_, item_signature), (_, text_signatures) = (
            next(partition.sign(side, np.array([len(side)]))) for side in (item, text)
        )
        misses += (item_signature == text_signatures).any(axis=0).sum() < min_matches
    assert misses <= 0.08 * trials


def test_handles_edge_case_rows(spark):
    leaked_text = ITEMS[5][1]
    rows = [
        (None, leaked_text),
        (None, "clean"),
        (1, leaked_text),
        (1, leaked_text),
        (1, None),
        (2, ""),
        (2, ""),
    ]
    items = [
        (5, leaked_text),
        (5, leaked_text),
        (None, leaked_text),
        (6, None),
        (7, ""),
    ]
    docs = make_docs_df(spark, rows)
    benchmark = make_items_df(spark, items)
    assert_rows_equal(
        find_contamination(docs, benchmark), brute_force_matches(rows, items)
    )
    clean_docs = drop_contaminated(docs, benchmark)
    assert clean_docs.columns == docs.columns
    assert_rows_equal(
        clean_docs.select("doc_id", "text"),
        (row for row in rows if row[1] != leaked_text),
    )
    assert find_contamination(docs.limit(0), benchmark).isEmpty()
    assert find_contamination(docs, benchmark.limit(0)).isEmpty()


def test_sample_corpus_matches_brute_force(spark):
    docs = [(row["doc_id"], row["text"]) for row in sample_rows("documents")]
    expected = brute_force_matches(
        docs, [(row["item_id"], row["text"]) for row in sample_rows("benchmark")]
    )
    assert expected
    assert_rows_equal(jobs.decontamination(spark, data_folder("sf0.01")), expected)
