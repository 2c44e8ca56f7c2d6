"""Digests computed from formatted chats, used to verify that no turn or loss-masked text was lost or altered."""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from doublebill.llm.chat import format_chats, parse_chatml, unescape

DIGEST_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, "
    "rewrites_history boolean"
)


def chat_digests(turns_df: DataFrame) -> DataFrame:
    """Format conversations with the default template and return one ``DIGEST_SCHEMA`` row per conversation.

    ``turns_sha256`` hashes each turn's role and text, each followed by a line feed, as parsed from the formatted
    output. The loss columns cover the unescaped text selected by the loss mask. See
    :func:`~doublebill.llm.chat.format_chats` for how irregular rows are handled.

    SHA-256 is sequential, so the segments of a long conversation are streamed in order through a single task.
    Single-segment conversations are hashed in the partition that formatted them, with no extra shuffle.
    """
    schema = to_arrow_schema(StructType.fromDDL(DIGEST_SCHEMA))

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segments = (row.as_py() for batch in batches for row in batch.to_struct_array())
        digests = (
            (conv_id, *_compute_digest(group))
            for conv_id, group in groupby(segments, itemgetter("conv_id"))
        )
        while rows := [
            dict(zip(schema.names, digest)) for digest in islice(digests, 1000)
        ]:
            yield pa.RecordBatch.from_pylist(rows, schema)

    formatted_df = format_chats(turns_df)
    single_segment_df = formatted_df.where(col("n_segments") == 1)
    multi_segment_df = formatted_df.where(col("n_segments") > 1)
    sorted_df = multi_segment_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "segment"
    )
    return single_segment_df.mapInArrow(digest_partition, DIGEST_SCHEMA).union(
        sorted_df.mapInArrow(digest_partition, DIGEST_SCHEMA)
    )


def _compute_digest(segments: Iterable[dict]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = 0
    loss_chars = 0
    formatted_chars = 0
    rewrites_history = False
    for segment in segments:
        for role, text in parse_chatml(segment["text"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for turn in filter(itemgetter("loss"), segment["turns"]):
            loss_text = unescape(segment["text"][turn["text_start"] : turn["text_end"]])
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
        formatted_chars += len(segment["text"])
        rewrites_history |= segment["rewrites_history"]
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
        rewrites_history,
    )


CHAT_DIGESTS_SQL = r"""
WITH turns AS (SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations),
joined AS (
    SELECT conv_id, count(*) AS n_turns,
        string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn NULLS LAST, role, text) AS everything,
        coalesce(string_agg(text, '' ORDER BY turn NULLS LAST, text) FILTER (role = 'assistant'), '') AS answers
    FROM turns GROUP BY conv_id
)
SELECT conv_id, n_turns, sha256(everything) AS turns_sha256, length(answers) AS loss_chars,
    sha256(answers) AS loss_sha256,
    length(everything.replace('\', '\\').replace('<|', '<\|')) + n_turns * length('<|im_start|><|im_end|>')
        AS formatted_chars,
    false AS rewrites_history
FROM joined
"""
