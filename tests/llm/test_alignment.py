"""Tests for token alignment. The edge-case texts are synthetic."""

import hashlib
import random
from collections import Counter
from functools import cache
from itertools import accumulate, pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from doublebill.llm import alignment, jobs, vocabularies
from doublebill.llm.alignment import (
    align_documents,
    count_links,
    score_links,
    align_token_groups,
)
from doublebill.llm.merge_path import (
    align_ends,
    find_diagonal_intersections,
    compute_partition_overlaps,
)
from doublebill.llm.vocabularies import load_vocabulary
from tests.llm.support import write_corpus, make_docs_df, generate_text, sample_rows
from tests.support import assert_rows_equal, data_folder

TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    ".\n",
    "\t",
    "\r",
    "\0",
    " ",
    "　",
    "the",
    "A",
    "n't",
    ",",
    "?!",
    "12",
    "é",
    "ﬁ",
    "語",
]
TEXT_FRAGMENTS += ["🎬", "<|endoftext|>", "<s>", "</s>", "<unk>", "<0x41>"]
END_OFFSETS = st.sets(st.integers(1, 59)).map(
    lambda ends: np.array([*sorted(ends), 60])
)


@cache
def load_reference_tokenizers():
    tokenizer_a = Tokenizer.from_file(jobs.get_tokenizer_path(jobs.TOKENIZER_FILE))
    tokenizer_a.encode_special_tokens = True
    return tokenizer_a, SentencePieceProcessor(
        model_file=jobs.get_tokenizer_path(jobs.OTHER_TOKENIZER_FILE)
    )


@pytest.fixture(scope="module")
def both():
    return [
        load_vocabulary(jobs.get_tokenizer_path(name))
        for name in (jobs.TOKENIZER_FILE, jobs.OTHER_TOKENIZER_FILE)
    ]


def reference_groups(text):
    """Return each group's (start, end, A IDs, B IDs) by encoding the full text and splitting at shared end offsets."""
    if not text or "▁" in text:
        return []
    tokenizer_a, tokenizer_b = load_reference_tokenizers()
    encoded = tokenizer_a.encode(f" {text}", add_special_tokens=False)
    piece_ids = tokenizer_b.encode(text)
    byte_lengths = (
        (
            1
            if tokenizer_b.is_byte(n)
            else len(tokenizer_b.id_to_piece(n).replace("▁", " ").encode())
        )
        for n in piece_ids
    )
    ids_by_end = dict(zip(accumulate(map(len, encoded.tokens)), encoded.ids)), dict(
        zip(accumulate(byte_lengths), piece_ids)
    )
    spans = pairwise([0, *sorted(ids_by_end[0].keys() & ids_by_end[1].keys())])
    return [
        (
            start,
            stop,
            *(
                [side[end] for end in range(start + 1, stop + 1) if end in side]
                for side in ids_by_end
            ),
        )
        for start, stop in spans
    ]


def reference_alignment(docs):
    """Return the expected alignment job rows and the counts of linked token pairs."""
    groups = [[group[2:] for group in reference_groups(text)] for _, text in docs]
    links = [
        Counter(link for group in doc_groups for link in product(*group))
        for doc_groups in groups
    ]
    counts = Counter(link for doc_links in links for link in doc_links)
    max_counts = Counter()
    rows = []
    for (a_id, _), count in counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    for (doc_id, _), doc_groups, doc_links in zip(docs, groups, links):
        serialized = ";".join(
            "|".join(",".join(map(str, side)) for side in group) for group in doc_groups
        )
        sizes = (
            *(sum(len(group[side]) for group in doc_groups) for side in (0, 1)),
            len(doc_groups),
            doc_links.total(),
        )
        n_best = sum(
            occurrences
            for link, occurrences in doc_links.items()
            if counts[link] == max_counts[link[0]]
        )
        count_sum = sum(
            occurrences * counts[link] for link, occurrences in doc_links.items()
        )
        rows.append(
            (
                doc_id,
                *sizes,
                n_best,
                count_sum,
                serialized and hashlib.sha256(serialized.encode()).hexdigest(),
            )
        )
    return rows, [
        (*link, count, count == max_counts[link[0]]) for link, count in counts.items()
    ]


def make_edge_case_documents():
    rng = random.Random(1)
    texts = [
        None,
        "",
        " ",
        "a▁b",
        *(
            "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 12)))
            for _ in range(600)
        ),
    ]
    return [*enumerate(texts), (None, "no id"), (7, "twice"), (7, "twice")]


@settings(deadline=None, database=None, derandomize=True)
@given(END_OFFSETS, END_OFFSETS, st.integers(1, 9))
def test_any_partition_size_emits_each_overlap_once_and_yields_same_groups(
    a_ends, b_ends, steps
):
    merged = [
        side
        for _, side in sorted(
            [(end, "a") for end in a_ends] + [(end, "b") for end in b_ends]
        )
    ]
    diagonals = np.arange(len(merged) + 1)
    assert find_diagonal_intersections(a_ends, b_ends, diagonals).tolist() == [
        merged[:d].count("a") for d in diagonals
    ]

    overlaps = compute_partition_overlaps(a_ends, b_ends, steps)
    assert overlaps.closing.shape == (-(-len(merged) // steps), steps)
    bytes_per_pair = Counter(
        zip(
            *(
                np.searchsorted(ends, range(60), "right").tolist()
                for ends in (a_ends, b_ends)
            )
        )
    )
    emitted = zip(
        *(column[overlaps.shared_bytes > 0].tolist() for column in overlaps[:3])
    )
    assert list(emitted) == [(*tokens, size) for tokens, size in bytes_per_pair.items()]

    boundaries = [0, *np.intersect1d(a_ends, b_ends)]
    expected = [
        np.diff(np.searchsorted(ends, boundaries, "right")) for ends in (a_ends, b_ends)
    ]
    assert np.array_equal(
        align_ends(a_ends, b_ends, steps), [*expected, np.diff(boundaries)]
    )


@pytest.mark.parametrize("by_word", [True, False])
def test_groups_match_whole_text_encodings(spark, both, monkeypatch, by_word):
    if not by_word:
        monkeypatch.setattr(vocabularies, "_ACROSS_WORDS", vocabularies.re.compile(b""))
        both = [
            both[0],
            load_vocabulary(jobs.get_tokenizer_path(jobs.OTHER_TOKENIZER_FILE)),
        ]
    assert both[1].open().by_word == by_word
    docs = make_edge_case_documents()
    expected = [
        (doc_id, n, *group)
        for doc_id, text in docs
        for n, group in enumerate(reference_groups(text))
    ]
    assert_rows_equal(align_token_groups(make_docs_df(spark, docs), *both), expected)


@pytest.mark.parametrize(
    ("broadcast_pairs", "wide_links", "either_plan"),
    [(10**6, 1024, "broadcast"), (20, 2, "broadcast"), (0, 1024, "salted")],
    indirect=["either_plan"],
)
def test_edge_case_rows_match_reference_for_each_join_strategy(
    spark, tmp_path, monkeypatch, broadcast_pairs, wide_links, either_plan
):
    monkeypatch.setattr(alignment, "BROADCAST_PAIRS", broadcast_pairs)
    monkeypatch.setattr(alignment, "WIDE_GROUP_LINKS", wide_links)
    docs = make_edge_case_documents()
    data_dir = write_corpus(
        tmp_path, documents=[{"doc_id": doc_id, "text": text} for doc_id, text in docs]
    )
    assert_rows_equal(
        jobs.token_alignment(spark, data_dir), reference_alignment(docs)[0]
    )


def test_handles_long_texts_and_groups_with_many_links(spark, both):
    docs = [(1, generate_text(1, 150_000)), (2, "x" + "=" * 200_000)]
    groups = [reference_groups(text) for _, text in docs]
    link_counts = [
        [len(a_ids) * len(b_ids) for _, _, a_ids, b_ids in doc_groups]
        for doc_groups in groups
    ]
    result = align_documents(make_docs_df(spark, docs), *both).select(
        "doc_id", "n_groups", "n_links"
    )
    assert_rows_equal(
        result,
        (
            (doc_id, len(counts), sum(counts))
            for (doc_id, _), counts in zip(docs, link_counts)
        ),
    )

    ids = np.tile([3, 4], 100_000)
    sizes = np.array([200_000])
    single_group = alignment._Alignment(
        ids, ids * 0, (sizes, sizes, sizes), sizes, sizes, np.array([1])
    )
    assert alignment._extract_links(single_group)[1].tolist() == [100_000 * 200_000] * 2


def test_handles_blank_documents_and_empty_input(spark, both):
    blank_df = align_documents(make_docs_df(spark, [(1, None), (2, "")]), *both)
    assert_rows_equal(
        score_links(blank_df, count_links(blank_df)),
        [(n, 0, 0, 0, 0, "", 0, 0) for n in (1, 2)],
    )
    empty_df = align_documents(make_docs_df(spark, []), *both)
    assert score_links(empty_df, count_links(empty_df)).isEmpty()


def test_sample_documents_match_reference_implementation(spark):
    expected_rows, expected_counts = reference_alignment(
        [(row["doc_id"], row["text"]) for row in sample_rows("documents", "sf0.001")]
    )
    result = jobs.token_alignment(spark, data_folder("sf0.001"))
    assert [dtype for _, dtype in result.dtypes] == ["bigint"] * 7 + ["string"]
    assert_rows_equal(result, expected_rows)
    assert_rows_equal(
        jobs.token_mapping(spark, data_folder("sf0.001")), expected_counts
    )
