"""Chat formatting with loss masks, for any template.

A template is a black box: a function from a list of turns to a string. Each turn's span is found by rendering
successively longer prefixes of the conversation and comparing each output with the previous one. If an output does not
start with the previous one, the template rewrites history, for example by dropping the reasoning from earlier answers.

Prefixes start at the first turn, regardless of conversation length. Only a :class:`LocalTemplate` is rendered on a
limited window of turns.
"""

import re
from bisect import bisect_left
from collections.abc import Callable, Collection, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    collect_list,
    explode,
    floor,
    inline,
    isnull,
    lit,
    sequence,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DataType

from doublebill.llm.texts import text_or_empty
from doublebill.operators.ranking import with_position
from doublebill.operators.skew import join_evenly
from doublebill.scratch import materialize_with_size

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

_CHATML_TURN_PATTERN = re.compile(
    rf"{re.escape(TURN_START)}([^\n]*)\n(.*?){re.escape(TURN_END)}\n", re.DOTALL
)
_ESCAPE_PATTERN = re.compile(r"\\(.)")
_SEGMENT_SCHEMA = (
    "segment long, text string, rewrites_history boolean, "
    "turns array<struct<role: string, start: long, end: long, text_start: long, text_end: long, loss: boolean>>"
)


class Turn(NamedTuple):
    """One message of a conversation."""

    role: str
    text: str


class Span(NamedTuple):
    """A turn's offsets in the output, with and without its markup. Offsets count code points; ends are exclusive."""

    start: int
    end: int
    text_start: int
    text_end: int


Template = Callable[[Sequence[Turn]], str]


@dataclass(frozen=True)
class LocalTemplate:
    """A template declared to render each turn using at most ``context_turns`` turns on either side of it.

    This lets multiple tasks render one conversation, at a cost linear in its length. A template that numbers turns or
    validates the order of all roles is not local. The declaration is checked on every segment that relies on it.
    """

    template: Template
    context_turns: int = 2

    def __call__(self, turns: Sequence[Turn]) -> str:
        return self.template(turns)

    def check(self, turns: Sequence[Turn], output: str, spans: Sequence[Span]) -> None:
        """Raise ``ValueError`` unless turns still render as in ``output`` when some out-of-context turns are dropped."""
        trim_counts = {
            n
            for n in (1, 2, 3, len(turns) // 2)
            if 0 < n < len(turns) - self.context_turns
        }
        message = f"the template looks further than {self.context_turns} turns; do not declare it a LocalTemplate"
        for n in trim_counts:
            suffix = output[spans[n + self.context_turns].start :]
            prefix = output[: spans[~n - self.context_turns].end]
            try:
                is_unchanged = self(turns[n:]).endswith(suffix) and self(
                    turns[:-n]
                ).startswith(prefix)
            except Exception as error:
                raise ValueError(message) from error
            if not is_unchanged:
                raise ValueError(message)


def escape(text: str) -> str:
    """Escape backslashes and ``<|`` so that text cannot open or close a turn. Reversed by :func:`unescape`."""
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescape(text: str) -> str:
    """Restore a text or role escaped by :func:`chatml`."""
    return _ESCAPE_PATTERN.sub(
        lambda match: "\n" if match[1] == "n" else match[1], text
    )


@LocalTemplate
def chatml(turns: Sequence[Turn]) -> str:
    """Render each turn as ChatML, the default template: start token, role line, escaped text and end token."""
    roles = (escape(turn.role).replace("\n", "\\n") for turn in turns)
    return "".join(
        f"{TURN_START}{role}\n{escape(turn.text)}{TURN_END}\n"
        for role, turn in zip(roles, turns)
    )


def parse_chatml(formatted: str) -> list[Turn]:
    """Parse the output of :func:`chatml` back into turns."""
    return [
        Turn(unescape(role), unescape(text))
        for role, text in _CHATML_TURN_PATTERN.findall(formatted)
    ]


def format_chats(
    turns: DataFrame,
    template: Template = chatml,
    loss_roles: Collection[str] = ("assistant",),
    segment_turns: int = 64,
) -> DataFrame:
    """Render the conversations in a table of ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.

    The result has one row per ``segment_turns`` turns of a conversation: ``conv_id``, ``segment``, ``n_segments``, the
    formatted ``text``, ``rewrites_history`` and ``turns``, which holds each turn's role, its :class:`Span` in that
    text, and whether the ``loss`` covers its text. Concatenated in order, the segments equal ``template(all turns)``.

    A plain function needs all turns at once, so each conversation is rendered by one task, at a cost quadratic in its
    number of turns. The segments of a :class:`LocalTemplate`, such as the default, are rendered in parallel.

    Turns are ordered by ``turn``, nulls last, then by role and text. Null roles and texts become empty strings, texts
    are never truncated, duplicate rows are kept as separate turns, and rows with a null ``conv_id`` form one
    conversation. Empty input produces empty output. An exception raised by the template fails the job.
    """
    context_turns = (
        template.context_turns if isinstance(template, LocalTemplate) else None
    )
    if not 0 <= (context_turns or 0) < segment_turns:
        raise ValueError(
            "segment_turns must be positive, and context_turns at least 0 and less than it"
        )
    loss_roles = frozenset(loss_roles)
    spark_type = ArrayType(DataType.fromDDL(_SEGMENT_SCHEMA))
    arrow_type = to_arrow_type(spark_type)

    def render_batch(turn_groups: pa.Array) -> pa.Array:
        segments = (
            list(_render_segments(template, loss_roles, segment_turns, **group.as_py()))
            for group in turn_groups
        )
        return pa.array(segments, arrow_type)

    rendered = inline(
        arrow_udf(render_batch, spark_type)(struct("rows", "segment", "is_whole"))
    )
    segments = _group_turns_for_rendering(turns, segment_turns, context_turns).select(
        "conv_id", "n_segments", rendered
    )
    return segments.select(
        "conv_id", "segment", "n_segments", "text", "rewrites_history", "turns"
    )


def locate_turns(
    template: Template, turns: Sequence[Turn]
) -> tuple[str, list[Span], bool]:
    """Render a conversation and return the output, each turn's span, and whether the template rewrote history."""
    output = ""
    spans = []
    suffixes = []
    rewrites_history = False
    for index in range(len(turns)):
        previous_output = output
        output = template(turns[: index + 1])
        rewrites_history |= not output.startswith(previous_output)
        text_start, text_end = _find_text_span(
            template, turns[: index + 1], index, output
        ) or (len(output), len(output))
        spans.append(Span(len(previous_output), len(output), text_start, text_end))
        suffixes.append(output[text_end:])
    return (
        output,
        (
            _relocate_turns(template, turns, output, suffixes)
            if rewrites_history
            else spans
        ),
        rewrites_history,
    )


def _common_prefix_length(left: str, right: str) -> int:
    """Return the length of the longest common prefix."""
    return bisect_left(
        range(1, min(len(left), len(right)) + 1),
        True,
        key=lambda n: not left.startswith(right[:n]),
    )


def _find_text_span(
    template: Template, turns: Sequence[Turn], index: int, output: str
) -> tuple[int, int] | None:
    """Locate a turn's text by diffing the outputs for two probe texts. Return ``None`` if the template omits it."""
    output_x, output_y = (
        template([*turns[:index], Turn(turns[index].role, probe), *turns[index + 1 :]])
        for probe in "xy"
    )
    if output_x == output_y:
        return None
    start = min(
        _common_prefix_length(output_x, output_y),
        _common_prefix_length(output_x, output),
    )
    return start, max(
        start,
        len(output)
        - _common_prefix_length(output_x[start:][::-1], output_y[start:][::-1]),
    )


def _relocate_turns(
    template: Template, turns: Sequence[Turn], output: str, suffixes: Sequence[str]
) -> list[Span]:
    """Recompute spans in the final output after a history rewrite. Each includes any remaining closing markup."""
    spans, start = [], 0
    for index, suffix in enumerate(suffixes):
        text_span = _find_text_span(template, turns, index, output)
        text_start, text_end = text_span or (start, start)
        end = (
            max(start, text_end + _common_prefix_length(suffix, output[text_end:]))
            if text_span
            else start
        )
        spans.append(
            Span(
                start,
                len(output) if index == len(turns) - 1 else end,
                text_start,
                text_end,
            )
        )
        start = end
    return spans


def _render_segments(
    template: Template,
    loss_roles: frozenset[str],
    size: int,
    rows: list[dict],
    segment: int,
    is_whole: bool,
) -> Iterator[tuple]:
    """Render a group of rows and split those flagged ``own`` into segments, numbered from ``segment``."""
    turns = [Turn(row["role"], row["text"]) for row in rows]
    output, spans, rewrites_history = locate_turns(template, turns)
    if not is_whole:
        template.check(turns, output, spans)
    owned_turns = [(row["role"], span) for row, span in zip(rows, spans) if row["own"]]
    for segment_index, chunk_start in enumerate(
        range(0, len(owned_turns), size), segment
    ):
        chunk = owned_turns[chunk_start : chunk_start + size]
        start, end = chunk[0][1].start, chunk[-1][1].end
        turn_records = [
            (role, *(offset - start for offset in span), role in loss_roles)
            for role, span in chunk
        ]
        yield segment_index, output[start:end], rewrites_history, turn_records


def _group_turns_for_rendering(
    turns: DataFrame, size: int, context_turns: int | None
) -> DataFrame:
    """Collect the turns that are rendered together into sorted ``rows``, per conversation or per segment.

    If ``context_turns`` is given, multi-segment conversations are split. Only their turns are numbered, using a range
    sort that distributes each conversation across tasks. A segment's context turns are included with ``own`` false.
    """
    sort_cols = ["unnumbered", "turn", "role", "text"]
    rows = turns.select(
        struct("conv_id"),
        isnull("turn"),
        "turn",
        text_or_empty("role"),
        text_or_empty("text"),
    )
    rows = rows.toDF("key", *sort_cols)
    sorted_rows = sort_array(collect_list(struct(*sort_cols, "own"))).alias("rows")

    def group_by_conversation(df: DataFrame) -> DataFrame:
        # When the segment count is a literal, a filter on it lets Spark prune this entire branch.
        segment_count = (
            ceil(F.size("rows") / size)
            if context_turns is None
            else lit(1).cast("long")
        )
        metadata_cols = {
            "segment": lit(0),
            "n_segments": segment_count,
            "is_whole": lit(True),
        }
        return (
            df.withColumn("own", lit(True))
            .groupBy("key.conv_id")
            .agg(sorted_rows)
            .withColumns(metadata_cols)
        )

    if context_turns is None:
        return group_by_conversation(rows)
    long_conversations = materialize_with_size(
        rows.groupBy("key").count().where(col("count") > size)
    )
    if not long_conversations.rows:
        return group_by_conversation(rows)

    numbered = with_position(
        join_evenly(rows, long_conversations, "key"), ["key", *sort_cols], "position"
    )
    first_positions = materialize_with_size(
        numbered.groupBy("key").agg(F.min("position").alias("first"))
    )
    turn = col("turn")
    n_segments = ceil(col("count") / size)
    target_segments = sequence(
        floor((turn - context_turns) / size), floor((turn + context_turns) / size)
    )
    segmented = (
        join_evenly(numbered, first_positions, "key")
        .withColumns({"turn": col("position") - col("first"), "n_segments": n_segments})
        .withColumn("segment", explode(target_segments))
        .where(col("segment").between(0, n_segments - 1))
        .withColumn("own", floor(turn / size) == col("segment"))
        .groupBy("key.conv_id", "segment", "n_segments")
        .agg(sorted_rows)
        .withColumn("is_whole", lit(False))
    )
    return group_by_conversation(
        join_evenly(rows, long_conversations, "key", "left_anti")
    ).unionByName(segmented)
