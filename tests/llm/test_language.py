import re
from collections import Counter

import pytest

from doublebill.llm import jobs, language
from tests.llm.support import (
    write_corpus,
    make_docs_df,
    is_held_out,
    generate_text,
    sample_rows,
)
from tests.support import assert_rows_equal, data_folder

LANGUAGE_SYLLABLES = {
    "north": ["ka", "rö", "sk", "ul"],
    "south": ["la", "mi", "ño", "ka"],
    "east": ["映", "画", "𝒜", "mi"],
}
EXAMPLES = [
    (n, generate_text(n, 40, LANGUAGE_SYLLABLES[lang]), lang)
    for n, lang in enumerate([*LANGUAGE_SYLLABLES] * 4)
]
EXAMPLES += [
    EXAMPLES[0],
    (None, "Zzz, zzz!", None),
    (1, None, "north"),
    (2, "12 !", "west"),
]


def most_common_ngrams(text, size):
    padded_words = [f" {word} " for word in re.findall(r"[^\W\d_]+", text.lower())]
    counts = Counter(
        word[start : start + n]
        for word in padded_words
        for n in (1, 2, 3)
        for start in range(len(word) - n + 1)
    )
    return sorted(counts.keys() - {" "}, key=lambda ngram: (-counts[ngram], ngram))[
        :size
    ]


def nearest(text, profiles, size, penalty):
    if not (ngrams := most_common_ngrams(text or "", size)):
        return "und", 0.0
    distance, lang = min(
        (
            sum(
                abs(profile.index(ngram) - rank) if ngram in profile else penalty
                for rank, ngram in enumerate(ngrams)
            ),
            lang,
        )
        for lang, profile in profiles.items()
    )
    return lang, 1 - distance / (penalty * len(ngrams))


@pytest.mark.parametrize("stretch", [5, language.STRETCH_CHARS])
def test_profiles_and_predictions_match_brute_force(spark, monkeypatch, stretch):
    monkeypatch.setattr(language, "STRETCH_CHARS", stretch)
    profiles = language.fit_language_profiles(
        make_docs_df(spark, EXAMPLES, ", lang string"), profile_size=30
    )
    text_by_lang = {
        lang: " ".join(text or "" for _, text, label in EXAMPLES if label == lang)
        for lang in LANGUAGE_SYLLABLES
    }
    assert profiles == {
        lang: most_common_ngrams(text, 30) for lang, text in text_by_lang.items()
    }

    texts = [
        None,
        "",
        "1 + 2",
        "KARÖ-sk",
        "q",
        "q",
        *(generate_text(99, 9, syllables) for syllables in LANGUAGE_SYLLABLES.values()),
    ]
    result_df = language.identify_languages(
        make_docs_df(spark, [(None, text) for text in texts]),
        profiles,
        document_size=12,
    )
    expected = [(text, *nearest(text, profiles, 12, 30), "mine") for text in texts]
    assert_rows_equal(result_df.select("text", "lang_pred", "score", "key"), expected)


def test_scores_entire_long_text_and_breaks_ties_by_name(spark):
    profiles = {
        lang: most_common_ngrams(generate_text(0, 500, LANGUAGE_SYLLABLES[lang]), 50)
        for lang in LANGUAGE_SYLLABLES
    }
    text = (
        generate_text(1, 30_000, LANGUAGE_SYLLABLES["north"])
        + " "
        + generate_text(2, 150_000, LANGUAGE_SYLLABLES["south"])
    )
    result_df = language.identify_languages(
        make_docs_df(spark, [(1, text)]), profiles | {"twin": profiles["south"]}
    )
    assert result_df.select("lang_pred").first()[0] == "south"


def test_handles_empty_input_and_empty_profiles(spark):
    empty_df = make_docs_df(spark, [], ", lang string")
    assert language.fit_language_profiles(empty_df) == {}
    assert language.identify_languages(empty_df, {"north": ["a"]}).isEmpty()
    undetermined_df = language.identify_languages(make_docs_df(spark, [(1, "ka")]), {})
    assert_rows_equal(undetermined_df.select("lang_pred", "score"), [("und", 0.0)])


def test_rejects_high_cardinality_language_column(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_LANGUAGES", 5)
    with pytest.raises(ValueError, match="doc_id has more than 5"):
        language.fit_language_profiles(
            make_docs_df(spark, EXAMPLES, ", lang string"), language_col="doc_id"
        )


def test_held_out_accuracy(spark):
    lang_by_doc_id = {row["doc_id"]: row["lang"] for row in sample_rows("documents")}
    rows = jobs.language_id(spark, data_folder("sf0.01")).collect()
    assert sorted(row.doc_id for row in rows) == sorted(lang_by_doc_id)
    held_out_correct = [
        row.lang_pred == lang_by_doc_id[row.doc_id] for row in rows if row.held_out
    ]
    assert sum(held_out_correct) >= 0.98 * len(held_out_correct) > 100


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [
        row | {"lang": "xx"} if is_held_out(row["doc_id"]) else row
        for row in sample_rows("documents", "sf0.001")
    ]
    relabelled_df = jobs.language_id(spark, write_corpus(tmp_path, documents=rows))
    assert_rows_equal(
        relabelled_df, jobs.language_id(spark, data_folder("sf0.001")).collect()
    )
