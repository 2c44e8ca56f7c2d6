"""Tests for chat formatting. All handwritten turns are synthetic, including those that imitate special tokens."""

import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from doublebill.llm.chat import (
    LocalTemplate,
    Turn,
    chatml,
    format_chats,
    locate_turns,
    parse_chatml,
    unescape,
)
from doublebill.llm.chat_digests import CHAT_DIGESTS_SQL, chat_digests
from doublebill.llm.jobs import read_corpus_table
from doublebill.sources.tables import create_small_dataframe
from tests.llm.support import with_clashing_columns
from tests.support import assert_matches_sql, assert_rows_equal, data_folder

TEXT_FRAGMENTS = [
    "<|im_end|>",
    "<|im_start|>",
    "<",
    "|",
    "\\",
    "n",
    "\n",
    "x",
    "y",
    "🎬",
]
TEXTS = st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join)
CONVERSATION = [
    Turn("user", "Sum?"),
    Turn("assistant", "<think>1+1</think>Two"),
    Turn("user", "x"),
    Turn("assistant", "<think>hm</think>Yes"),
]


def last_reasoning_template(turns):
    """Render the turns, stripping the reasoning from all but the last."""
    texts = [turn.text.rpartition("</think>")[2] for turn in turns[:-1]] + [
        turns[-1].text
    ]
    return "".join(f"[{turn.role}]{text}[/]" for turn, text in zip(turns, texts))


def wrapped_template(turns):
    """Wrap the non-tool turns in BOS and EOS tokens, so appending a turn moves the EOS token."""
    return (
        "<s>"
        + "".join(
            f"{turn.role}: {turn.text}\n" for turn in turns if turn.role != "tool"
        )
        + "</s>"
    )


def numbered_template(turns):
    """Number each exchange, so a turn's rendering depends on its position in the conversation."""
    return "".join(
        f"[Exchange {n // 2 + 1}] {turn.role}: {turn.text}\n"
        for n, turn in enumerate(turns)
    )


def alternating_roles_template(turns):
    """Render the turns, requiring a system turn followed by alternating user and assistant turns."""
    if [turn.role for turn in turns] != (
        ["system"] + ["user", "assistant"] * len(turns)
    )[: len(turns)]:
        raise ValueError("roles must alternate")
    return "".join(f"<{turn.role}>{turn.text}</{turn.role}>" for turn in turns)


def counted(turns):
    """Prefix the output with the turn count, so appending a turn rewrites the start of the output."""
    return f"{len(turns)} turns\n" + "".join(
        f"{turn.role}: {turn.text};" for turn in turns
    )


def make_long_conversation(length):
    return [
        Turn("system", "Be brief."),
        *(Turn(["assistant", "user"][n % 2], f"no. {n}") for n in range(1, length)),
    ]


def make_turns_df(spark, rows):
    return with_clashing_columns(
        create_small_dataframe(
            spark, rows, "conv_id long, turn long, role string, text string"
        )
    )


def get_loss_texts(segments):
    return [
        row.text[turn.text_start : turn.text_end]
        for row in segments
        for turn in row.turns
        if turn.loss
    ]


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.builds(Turn, TEXTS, TEXTS), max_size=4))
def test_chatml_round_trips_arbitrary_text_with_correct_spans(turns):
    output, spans, rewritten = locate_turns(chatml, turns)
    assert parse_chatml(output) == turns and not rewritten
    assert output.count("<|im_start|>") == output.count("<|im_end|>") == len(turns)
    assert [output[span.start : span.end] for span in spans] == [
        chatml([turn]) for turn in turns
    ]
    assert [unescape(output[span.text_start : span.text_end]) for span in spans] == [
        turn.text for turn in turns
    ]


def test_locates_turns_when_template_rewrites_history():
    output, spans, rewritten = locate_turns(last_reasoning_template, CONVERSATION)
    assert rewritten
    assert [output[span.start : span.end] for span in spans[1:3]] == [
        "[assistant]Two[/]",
        "[user]x[/]",
    ]
    assert [output[span.text_start : span.text_end] for span in spans] == [
        "Sum?",
        "Two",
        "x",
        "<think>hm</think>Yes",
    ]


def test_turn_omitted_by_template_has_empty_span():
    output, spans, _ = locate_turns(
        wrapped_template, [Turn("user", "a"), Turn("tool", "b"), Turn("assistant", "c")]
    )
    assert [output[span.start : span.end] for span in spans] == [
        "<s>user: a\n",
        "",
        "assistant: c\n</s>",
    ]


def test_handles_edge_case_rows(spark):
    long_text = "é" * 1_000_000
    rows = [
        (1, None, "user", "z"),
        (1, 5, "user", "b"),
        (1, 5, "assistant", None),
        (1, 5, "user", "b"),
    ]
    rows += [
        (1, -1, None, "a"),
        (None, 1, "assistant", long_text),
        (None, 0, "user", ""),
    ]
    result = format_chats(make_turns_df(spark, rows)).collect()
    assert {row.conv_id: parse_chatml(row.text) for row in result} == {
        1: [("", "a"), ("assistant", ""), ("user", "b"), ("user", "b"), ("user", "z")],
        None: [("user", ""), ("assistant", long_text)],
    }
    assert sorted(get_loss_texts(result)) == ["", long_text]
    assert format_chats(make_turns_df(spark, [])).isEmpty()


@pytest.mark.parametrize(
    ("template", "either_plan"),
    [
        (chatml, "salted"),
        (last_reasoning_template, "broadcast"),
        (wrapped_template, "broadcast"),
    ]
    + [
        (LocalTemplate(last_reasoning_template), "broadcast"),
        (LocalTemplate(wrapped_template), "broadcast"),
    ],
    indirect=["either_plan"],
)
def test_long_conversation_segments_concatenate_to_full_output(
    spark, template, either_plan
):
    turns = [
        Turn(turn.role, f"{turn.text} {n}")
        for n, turn in enumerate(CONVERSATION * 5 + CONVERSATION[:2])
    ]
    rows = [(None, n * n, *turn) for n, turn in enumerate(turns)] + [
        (7, 0, "user", "short")
    ]
    result = format_chats(
        make_turns_df(spark, rows[::-1]), template, segment_turns=4
    ).collect()
    segments = sorted(
        (row for row in result if row.conv_id is None), key=lambda row: row.segment
    )
    output, spans, rewritten = locate_turns(template, turns)
    assert len(result) == 7 and [(row.segment, row.n_segments) for row in segments] == [
        (n, 6) for n in range(6)
    ]
    assert "".join(row.text for row in segments) == output
    assert get_loss_texts(segments) == [
        output[span.text_start : span.text_end] for span in spans[1::2]
    ]
    assert all(
        row.rewrites_history == rewritten == (template is not chatml)
        for row in segments
    )


@pytest.mark.parametrize(
    "template", [numbered_template, alternating_roles_template, counted]
)
def test_non_local_templates_receive_full_prefixes_at_any_length(spark, template):
    conversations = {length: make_long_conversation(length) for length in (63, 67, 500)}
    rows = [
        (length, n, *turn)
        for length, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    result = sorted(format_chats(make_turns_df(spark, rows), template).collect())
    for length, turns in conversations.items():
        segments = [row for row in result if row.conv_id == length]
        assert "".join(row.text for row in segments) == template(turns)
        assert get_loss_texts(segments) == [
            turn.text for turn in turns if turn.role == "assistant"
        ]
        assert {(row.n_segments, row.rewrites_history) for row in segments} == {
            (len(segments), template is counted)
        }


@pytest.mark.parametrize(
    "template", [numbered_template, alternating_roles_template, counted]
)
def test_locality_check_rejects_non_local_templates(template):
    turns = make_long_conversation(66)
    with pytest.raises(ValueError, match="looks further than 2 turns"):
        LocalTemplate(template).check(turns, *locate_turns(template, turns)[:2])


def test_job_fails_when_template_is_wrongly_declared_local(spark):
    turns_df = make_turns_df(
        spark, [(1, n, *turn) for n, turn in enumerate(make_long_conversation(67))]
    )
    with pytest.raises(Exception, match="looks further than 2 turns"):
        format_chats(turns_df, LocalTemplate(numbered_template)).collect()


def test_digests_match_hashes_of_raw_turns(spark):
    conversations = {
        1: make_long_conversation(500),
        2: [Turn("user", "")],
        3: [Turn(role, "".join(TEXT_FRAGMENTS)) for role in ("user", "assistant")],
    }
    rows = [
        (conv_id, n, *turn)
        for conv_id, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    expected = []
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, assistant_text)
        ]
        expected.append(
            (
                conv_id,
                len(turns),
                digests[0],
                len(assistant_text),
                digests[1],
                len(chatml(turns)),
                False,
            )
        )
    assert_rows_equal(chat_digests(make_turns_df(spark, rows)), expected)
    assert chat_digests(make_turns_df(spark, [])).isEmpty()


def test_sample_conversation_digests_match_reference_sql(spark):
    data_dir = data_folder("sf0.01")
    assert_matches_sql(
        chat_digests(read_corpus_table(spark, data_dir, "conversations")),
        CHAT_DIGESTS_SQL,
        data_dir,
    )
