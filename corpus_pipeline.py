"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes all of ``docs``. All
stages except the last preserve the input columns, regardless of their names. Every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from doublebill.llm import jobs
from doublebill.llm.buffers import with_small_buffers
from doublebill.llm.contamination import drop_contaminated
from doublebill.llm.lines import remove_repeated_runs
from doublebill.llm.packing import pack_chunks
from doublebill.llm.simhash import drop_near_duplicates
from doublebill.llm.toxicity import drop_toxic
from doublebill.scratch import scratch_path, scratch_step


@with_small_buffers
def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of at least 0.5, using a model trained on the labelled data in ``sf_dir``.

    Texts are scored without truncation. Null and empty texts are kept, and duplicate rows are kept or dropped together.
    """
    return drop_toxic(docs, jobs.toxicity_model(spark, sf_dir))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate runs of lines and recompute ``n_chars`` if that column exists.

    No rows are dropped, null texts stay null, and texts are compared without truncation. Ties between runs are broken
    by the smallest id. Duplicate rows produce identical output.
    """
    deduped_df = remove_repeated_runs(docs)
    return (
        deduped_df.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped_df
    )


@with_small_buffers
def simhash_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster, breaking ties by the smallest text hash.

    Exact duplicates form a cluster, as do all texts with no words. Texts are fingerprinted without truncation.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


@with_small_buffers
def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. The match threshold is inclusive.

    Texts are searched without truncation. Null and empty texts are kept, and duplicate rows are kept or dropped
    together.
    """
    return drop_contaminated(docs, jobs.read_corpus_table(spark, sf_dir, "benchmark"))


@with_small_buffers
def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and chunk each document, then assign each chunk to a sequence and offset.

    A null or empty text becomes a single end token, and long texts are split into chunks. Duplicate rows are packed
    separately. Chunks of equal length fill the slots for that length in arbitrary order.
    """
    packed_df = pack_chunks(jobs.chunk_documents(docs), jobs.SEQUENCE_TOKENS)
    checksum = crc32("ids").alias("ids_crc32")
    return packed_df.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )


STAGES = [
    ("toxicity", toxicity),
    ("line_dedup", line_dedup),
    ("simhash_dedup", simhash_dedup),
    ("decontamination", decontamination),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is checkpointed to shared storage, so losing an executor recomputes at most part of one stage.
    A stage's scratch tables are deleted as soon as its output is written.
    """
    docs = jobs.read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        output_path = scratch_path(spark, name)
        with scratch_step(spark):
            stage(spark, docs, sf_dir).write.parquet(output_path)
        docs = spark.read.parquet(output_path)
    return docs
