import math
import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from doublebill.llm import hamming, jobs, simhash
from doublebill.sources.tables import create_small_dataframe
from tests.llm.support import make_docs_df, generate_text, sample_rows
from tests.support import assert_rows_equal, data_folder


def reference_fingerprint(text):
    words = re.findall(
        "[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 3])
        for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    return {node: min(component) for node, component in components.items()}


def pairs_within_hamming_distance(values, distance):
    return [
        (a, b)
        for a in values
        for b in values
        if ((values[a] ^ values[b]) % 2**64).bit_count() <= distance
    ]


@pytest.mark.parametrize(
    ("distance", "n_parts", "tile_side"),
    [(3, None, 16), (3, 2, 1024), (6, 5, 40), (0, None, 1024)],
)
def test_spanning_edges_match_brute_force_components(
    spark, monkeypatch, distance, n_parts, tile_side
):
    monkeypatch.setattr(hamming, "TILE_SIDE", tile_side)
    monkeypatch.setattr(hamming, "WORK_LIMIT", 500)
    rng = random.Random(2)
    values = [
        0,
        2**64 - 1,
        *(rng.getrandbits(rng.choice([20, 64])) for _ in range(120)),
    ]
    for _ in range(400):
        parent = rng.choice([values[5], rng.choice(values), values[-1]])
        values.append(
            parent
            ^ sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, distance + 1))
            )
        )
    values = {to_signed_int64(value): value for value in values}
    df = create_small_dataframe(spark, zip(values), "fingerprint long").coalesce(2)
    edges = hamming.find_spanning_edges(df, distance, n_parts).collect()
    assert reference_components(values, edges) == reference_components(
        values, pairs_within_hamming_distance(values, distance)
    )


@pytest.mark.parametrize("quiet", [0, hamming.QUIET_ENTRIES])
def test_plans_skewed_bucket_grids_without_materializing_probes(
    spark, monkeypatch, either_plan, quiet
):
    monkeypatch.setattr(hamming, "TILE_SIDE", 20)
    monkeypatch.setattr(hamming, "QUIET_ENTRIES", quiet)
    rng = random.Random(5)
    skewed = {
        to_signed_int64(
            sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        )
        for _ in range(500)
    }
    values = {
        value: value
        for value in skewed | {to_signed_int64(rng.getrandbits(64)) for _ in range(500)}
    }
    df = create_small_dataframe(spark, zip(values), "fingerprint long").coalesce(2)
    parts = [list(range(first, 64, 3)) for first in range(3)]
    index = hamming._HammingIndex(
        3, len(values), parts, hamming._compute_densities(df, parts, 3)
    )
    postings = pa.Table.from_batches(
        index.postings([pa.record_batch({"fingerprint": list(values)})])
    )
    counts = Counter(
        zip(postings["bucket"].to_pylist(), postings["is_probe"].to_pylist())
    )
    exact = {
        bucket: [max(math.ceil(counts[bucket, side] / 20), 1) for side in (False, True)]
        for bucket, _ in counts
    }
    grids = {
        bucket: shape
        for bucket, *shape in hamming._plan_skewed_bucket_grids(df, index).collect()
    }
    if not quiet:
        assert grids == {
            bucket: shape for bucket, shape in exact.items() if max(shape) > 1
        }
    assert max(rows for rows, _ in grids.values()) > 3
    assert all(grids.get(bucket, [1])[0] == rows for bucket, (rows, _) in exact.items())
    edges = hamming.find_spanning_edges(df, 3).collect()
    assert reference_components(values, edges) == reference_components(
        values, pairs_within_hamming_distance(values, 3)
    )


def test_radius_can_exceed_part_width(spark):
    values = {value: value for value in (0, 2**20 - 1, 2**40 - 1, -1)}
    edges = hamming.find_spanning_edges(
        create_small_dataframe(spark, zip(values), "fingerprint long"), 20, 32
    ).collect()
    assert reference_components(values, edges) == reference_components(
        values, pairs_within_hamming_distance(values, 20)
    )


def test_allocate_radii_minimizes_cost_under_sum_constraint():
    costs = np.random.default_rng(4).exponential(size=(3, 5, 200)).cumsum(axis=1) ** 2
    radii = hamming.allocate_radii(costs)
    valid_allocations = [
        allocation for allocation in product(range(5), repeat=3) if sum(allocation) == 4
    ]
    min_costs = np.min(
        [costs[range(3), allocation].sum(axis=0) for allocation in valid_allocations],
        axis=0,
    )
    assert (radii.sum(axis=0) == 3 - 3 + 1).all() and radii.min() == -1
    assert np.take_along_axis(costs, radii[:, None] + 1, axis=1).sum(
        axis=(0, 1)
    ) == pytest.approx(min_costs)


def test_groups_correlated_bits_and_uses_fewer_parts_for_larger_corpus():
    group_ids = np.arange(64) % 4
    parts = hamming.group_correlated_bits(
        np.where(group_ids[:, None] == group_ids, -0.6, 0.1), 4
    )
    assert sorted(map(sorted, parts)) == [
        list(range(first, 64, 4)) for first in range(4)
    ]
    assert [
        hamming.choose_num_parts(corpus_size, 3) for corpus_size in (10**3, 10**10)
    ] == [3, 2]


def test_fingerprints_match_reference_on_edge_cases(spark):
    texts = [
        None,
        "",
        " \t\x0b",
        "One",
        "ONE  two",
        "É\xa0é x\x1cy z",
        "a b c d",
        "a a a a b",
        generate_text(1, 70_000),
    ]
    result_df = make_docs_df(spark, enumerate(texts)).select(
        "doc_id", simhash.simhash("text")
    )
    assert_rows_equal(
        result_df,
        enumerate(to_signed_int64(reference_fingerprint(text)) for text in texts),
    )


@pytest.mark.usefixtures("either_plan")
def test_groups_and_deduplicates_edge_case_rows(spark):
    text_a, text_b, text_c = (generate_text(seed, 4000) for seed in range(3))
    rows = [
        (5, text_a),
        (9, f"{text_a} more"),
        (None, text_a),
        (3, text_b),
        (3, text_b),
        (None, text_c),
        (3, None),
        (2, ""),
    ]
    docs_df = make_docs_df(spark, rows)
    groups_df = simhash.find_near_duplicate_groups(docs_df).drop("fingerprint")
    assert_rows_equal(
        groups_df,
        [(5, 5), (9, 5), (None, 5), (3, 3), (3, 3), (None, None), (3, 2), (2, 2)],
    )
    deduped_df = simhash.drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_rows_equal(
        deduped_df.select("doc_id", "text"),
        [(5, text_a), (3, text_b), (None, text_c), (2, "")],
    )


def test_simhash_dedup_matches_brute_force_on_sample_corpus(spark):
    values = {
        row["doc_id"]: reference_fingerprint(row["text"])
        for row in sample_rows("documents")
    }
    groups = reference_components(values, pairs_within_hamming_distance(values, 3))
    assert len(set(groups.values())) < len(values)
    expected = (
        (doc_id, f"{value:016x}", groups[doc_id]) for doc_id, value in values.items()
    )
    assert_rows_equal(jobs.simhash_dedup(spark, data_folder("sf0.01")), expected)


def test_empty_input_returns_no_groups(spark):
    assert simhash.find_near_duplicate_groups(make_docs_df(spark, [])).isEmpty()
