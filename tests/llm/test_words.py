import re
import unicodedata

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from doublebill.llm import texts, words
from doublebill.llm.arrays import portions, ragged_indices
from tests.support import assert_rows_equal


def reference_word_spans(text):
    categories = "".join(
        "I" if "IDEOGRAPH" in unicodedata.name(ch, "") else unicodedata.category(ch)[0]
        for ch in text
    )
    return [word.span() for word in re.finditer("I|[LMN]+", categories)]


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.text("abAB1é́İ𝒜映 \n.\0🎬", max_size=30), max_size=4))
def test_tokenization_and_hashing_are_position_independent(docs):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(words, "STRETCH_CHARS", 7)
        tokens = words.scan_words(docs, prefixes=[2])
    expected = [
        (i, *span) for i, text in enumerate(docs) for span in reference_word_spans(text)
    ]
    assert list(zip(tokens.owners, tokens.starts, tokens.ends)) == expected
    lowercased = [
        "".join(ch.lower()[0] for ch in docs[i][start:end])
        for i, start, end in expected
    ]
    for hashes, forms in zip(
        tokens.forms, (lowercased, [word[:2] for word in lowercased])
    ):
        assert len(set(hashes)) == len(set(forms)) == len(set(zip(hashes, forms)))


def test_shingles_and_neighbours_do_not_cross_document_boundaries():
    tokens = words.scan_words(["a b c", "", "d", "A, b! C d"])
    hashes, counts = tokens.shingles(3)
    assert counts.tolist() == [1, 0, 0, 2]
    assert hashes[0] == hashes[1] != hashes[2]
    assert (tokens.neighbours(1) == 0).tolist() == [
        False,
        False,
        True,
        True,
        False,
        False,
        False,
        True,
    ]


def test_ragged_helpers():
    assert [part.tolist() for part in ragged_indices(np.array([2, 0, 1]))] == [
        [0, 0, 2],
        [0, 1, 0],
    ]
    assert list(portions(np.array([2, 2, 9, 0, 1]), 4)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
    ]


def test_map_texts_batches_whole_texts_and_sanitizes_nulls_and_invalid_utf8(
    spark, monkeypatch
):
    monkeypatch.setattr(texts, "PORTION_BYTES", 4)
    # The invalid UTF-8 bytes are synthetic test data.
    df = spark.sql(
        "SELECT explode(array('abcdefgh', NULL, 'ab', string(X'61FF'))) AS text"
    )
    wrapped_col = texts.map_texts(
        lambda batch: [f"<{text}>" for text in batch], "text", "string"
    )
    assert_rows_equal(
        df.select(wrapped_col), [("<abcdefgh>",), ("<>",), ("<ab>",), ("<a\ufffd>",)]
    )
