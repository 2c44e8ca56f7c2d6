import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations_with_replacement

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, nullif, when
from tokenizers import Tokenizer

from doublebill.llm import jobs, packing, texts, tokens
from doublebill.sources.tables import create_small_dataframe
from tests.llm.support import (
    make_docs_df,
    generate_text,
    sample_rows,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, data_folder


def tokenizer_file(name=jobs.TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_chunks(rows, max_length, tokenizer_name=jobs.TOKENIZER_FILE):
    tokenizer = Tokenizer.from_file(tokenizer_file(tokenizer_name))
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for chunk_index, end in enumerate(
            range(len(ids) % max_length or max_length, len(ids) + 1, max_length)
        ):
            start = max(end - max_length, 0)
            yield doc_id, chunk_index, start, end - start, np.array(
                ids[start:end], "<u4"
            ).tobytes()


def count_valid_sequences(rows, capacity):
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for offsets, lengths in (zip(*sorted(spans)) for spans in sequences.values()):
        assert offsets == (0, *accumulate(lengths[:-1])) and sum(lengths) <= capacity
    assert sorted(sequences) == list(range(len(sequences)))
    return len(sequences)


@pytest.mark.parametrize("name", [jobs.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_chunks_match_full_text_tokenization(spark, monkeypatch, name):
    monkeypatch.setattr(texts, "PORTION_BYTES", 300)
    monkeypatch.setattr(tokens, "CACHED_WORDS", 50)
    rng = random.Random(1)
    fragments = [
        " ",
        " ",
        "\n",
        "\t",
        "\xa0",
        "\u2003",
        "\x85",
        "\x1c",
        "'s",
        "'",
        "é",
        "a",
        "1",
        ".",
        "🎬",
        "<|endoftext|>",
    ]
    fragments += [".\n", "Z", "!!", "-", "re"]
    rows = [(n, "".join(rng.choices(fragments, k=n % 25))) for n in range(1500)]
    rows += [
        (None, None),
        (1, "twice"),
        (1, "twice"),
        (2, generate_text(2, 20_000)),
        (3, " a" * 15),
    ]
    chunks_df = tokens.tokenize_and_chunk(
        make_docs_df(spark, rows), tokenizer_file(name), max_length=8, end_id=0
    )
    assert_rows_equal(chunks_df, reference_chunks(rows, 8, name))


@settings(deadline=None, database=None, derandomize=True)
@given(st.dictionaries(st.integers(1, 30), st.sampled_from([0, 1, 2, 3, 7, 10**12])))
def test_layouts_use_each_chunk_exactly_once_at_any_scale(histogram):
    used_counts = Counter()
    for lengths, repeats in packing.plan_layouts(histogram, 30):
        assert 0 < sum(lengths) <= 30 and repeats > 0
        used_counts.update(
            {length: count * repeats for length, count in Counter(lengths).items()}
        )
    assert used_counts == +Counter(histogram)


def test_subset_sum_index_tracks_pool_counts():
    pool = packing._ChunkPool({2: 5, 3: 1, 5: 2, 9: 3}, 20)
    pool.set_count(2, 2)
    pool.set_count(9, 0)
    for size in (1, 2, 3):
        candidates = combinations_with_replacement([2, 3, 5], size)
        sums = [
            sum(lengths)
            for lengths in candidates
            if all(lengths.count(n) <= pool.counts[n] for n in lengths)
        ]
        assert pool.ways[size].tolist() == np.bincount(sums, minlength=21).tolist()


def test_exact_complements_use_fewer_sequences_than_best_fit_alone():
    assert sorted(packing.plan_layouts({5: 1, 4: 2, 3: 1, 2: 2}, 10)) == [
        ((4, 2, 4), 1),
        ((5, 2, 3), 1),
    ]
    assert len(packing._best_fit_decreasing({5: 1, 4: 2, 3: 1, 2: 2}, 10)) == 3
    assert packing.plan_layouts({11: 4, 3: 12}, 20) == [((11, 3, 3, 3), 4)]
    assert sorted(packing.plan_layouts({14: 1, 11: 1, 5: 1}, 20)) == [
        ((11,), 1),
        ((14, 5), 1),
    ]


def test_edge_case_rows_keep_columns_and_pack_without_overlap(spark):
    lengths = [None, 0, -1, 10, *[4] * 50, *[3] * 30, *range(1, 10)]
    chunks_df = create_small_dataframe(
        spark, [(length, "old") for length in lengths], "length int, offset string"
    )
    packed_rows = packing.pack_chunks(with_clashing_columns(chunks_df), 10).collect()
    assert Counter((row.length, row["a.b"]) for row in packed_rows) == Counter(
        (length, "mine") for length in lengths
    )
    assert {row.length for row in packed_rows if row.sequence_id is None} == {
        None,
        0,
        -1,
    }
    count_valid_sequences(
        [row for row in packed_rows if row.sequence_id is not None], 10
    )
    assert packing.pack_chunks(
        jobs.chunk_documents(make_docs_df(spark, [])), 10
    ).isEmpty()
    with pytest.raises(ValueError, match="between 1 and 9"):
        packing.pack_chunks(chunks_df, 9)


def test_assembled_sequences_contain_each_chunk_at_its_offset(spark):
    docs_df = make_docs_df(spark, [(n, generate_text(n, n)) for n in range(30)])
    packed_df = packing.pack_chunks(
        tokens.tokenize_and_chunk(docs_df, tokenizer_file(), 32, 0), 32
    )
    sequences = {
        row.sequence_id: row for row in packing.assemble_sequences(packed_df).collect()
    }
    for row in packed_df.collect():
        assert (
            sequences[row.sequence_id].ids[4 * row.offset :][: 4 * row.length]
            == row.ids
        )
        assert row.offset in sequences[row.sequence_id].offsets


def test_sample_corpus_packs_into_minimum_number_of_sequences(spark):
    manifest_df = jobs.best_fit_packing(spark, data_folder("sf0.01"))
    expected = reference_chunks(
        ((row["doc_id"], row["text"]) for row in sample_rows("documents")), 2048
    )
    assert_rows_equal(
        manifest_df.drop("sequence_id", "offset"),
        ((*metadata, zlib.crc32(ids)) for *metadata, ids in expected),
    )
    rows = manifest_df.collect()
    assert count_valid_sequences(rows, 2048) == -(
        -sum(row.length for row in rows) // 2048
    )


def test_assembly_handles_unassigned_chunks_null_ids_and_empty_input(spark):
    rows = [(1, 1, b"b"), (1, 0, b"a"), (None, None, b"c"), (2, 0, None)]
    packed_df = with_clashing_columns(
        create_small_dataframe(spark, rows, "sequence_id long, offset long, ids binary")
    )
    assert_rows_equal(
        packing.assemble_sequences(packed_df), [(1, b"ab", [0, 1]), (2, None, [0])]
    )
    assert packing.assemble_sequences(packed_df.limit(0)).isEmpty()


def test_packs_chunks_across_partitions_without_shuffle(spark, either_plan):
    length = when(col("id") % 3 == 0, 4).otherwise(nullif(col("id") * 7 % 17, lit(5)))
    chunks_df = spark.range(900, numPartitions=45).select(
        "id", length.alias("length"), lit("mine").alias("shard")
    )
    packed_df = packing.pack_chunks(chunks_df, 16)
    rows = packed_df.collect()
    assert sorted(row[:3] for row in rows) == sorted(chunks_df.collect())
    assert all((row.sequence_id is None) == (not row.length) for row in rows)
    layouts = packing.plan_layouts(
        Counter(row.length for row in rows if row.length), 16
    )
    assert count_valid_sequences([row for row in rows if row.length], 16) == sum(
        repeats for _, repeats in layouts
    )
    plan = packed_df._jdf.queryExecution().executedPlan().toString()
    plan_above_scan, _ = plan.split("FileScan", 1)
    assert "Exchange" not in plan_above_scan and "Sort" not in plan_above_scan
