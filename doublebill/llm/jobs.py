"""Jobs that run the corpus operators on the tables in a data directory, using production settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    posexplode,
    sha2,
    size,
    when,
)

from doublebill.llm.alignment import align_documents, count_links, score_links
from doublebill.llm.buffers import with_small_buffers
from doublebill.llm.chat import format_chats
from doublebill.llm.contamination import find_contamination
from doublebill.llm.language import identify_languages, fit_language_profiles
from doublebill.llm.lines import remove_repeated_runs
from doublebill.llm.main_text import extract_main_text
from doublebill.llm.packing import assemble_sequences, pack_chunks
from doublebill.llm.quality import fit_quality_model, score_quality
from doublebill.llm.simhash import find_near_duplicate_groups
from doublebill.llm.tokens import tokenize_and_chunk
from doublebill.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from doublebill.llm.urls import (
    ALLOW,
    BLOCK,
    classify_urls,
    build_pattern_rules,
    build_site_rules,
)
from doublebill.llm.vector_search import find_nearest_vectors
from doublebill.llm.vocabularies import load_vocabulary
from doublebill.llm.whitening import (
    QuantizationGrid,
    fit_whitening,
    identity_error,
    whiten,
)
from doublebill.scratch import materialize
from doublebill.sources.tables import create_small_dataframe

__all__ = [
    "best_fit_packing",
    "decontamination",
    "embedding_whitening",
    "formatted_chats",
    "html_extraction",
    "language_id",
    "line_dedup",
    "nearest_neighbours",
    "quality_classifier",
    "simhash_dedup",
    "token_alignment",
    "token_mapping",
    "toxicity",
    "training_sequences",
    "url_filters",
]

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
TOKENIZER_FILE = "byte_bpe_50k.json"
OTHER_TOKENIZER_FILE = "piece_bpe_32k.model"
# Documents are assigned to folds by a checksum of their id. Each split is (number of folds, held-out fold).
HELD_OUT, HELD_OUT_OF_QUALITY = (5, 0), (4, 2)
GOOD_QUALITY = 0.7
EMBEDDING_GRID = QuantizationGrid(steps=64, shift=1_000_000)

# Crawl policy rules as (verdict, host, path).
SITES = [
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
]
# Fallback when no site rule matches: block adult, gambling, pharma, spam and tracking sites, with one exception.
PATTERNS = [
    (BLOCK, "||adult^"),
    (ALLOW, "||adult-education^"),
    (BLOCK, "^porn^"),
    (BLOCK, "^casino^"),
    (BLOCK, "^free-bets^"),
    (BLOCK, "||cheap-*pills^"),
    (BLOCK, "||spam^"),
    (BLOCK, "||ads^"),
]


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with all its columns."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out(split: tuple[int, int] = HELD_OUT) -> Column:
    """Return a predicate for rows whose ``doc_id`` is in the held-out fold, which must not be used for training."""
    n_folds, held_out_fold = split
    return crc32(col("doc_id").cast("string")) % n_folds == held_out_fold


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents in ``data_dir``, excluding the held-out fold."""
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    return fit_toxicity_model(
        read_corpus_table(spark, data_dir, "documents"), train_labels
    )


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a tokenizer file. The directory defaults to the ``TOKENIZER_DIR`` environment variable."""
    folder = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            f"pass tokenizer_dir, or set TOKENIZER_DIR to the folder that holds {name}"
        )
    return os.path.join(folder, name)


def chunk_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents and split them into chunks that fit in a training sequence."""
    return tokenize_and_chunk(
        docs,
        get_tokenizer_path(TOKENIZER_FILE, tokenizer_dir),
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT,
    )


def align_corpus(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Align each document's tokens between the byte-level tokenizer (A) and the SentencePiece tokenizer (B)."""
    paths = (
        get_tokenizer_path(name, tokenizer_dir)
        for name in (TOKENIZER_FILE, OTHER_TOKENIZER_FILE)
    )
    return align_documents(docs, *map(load_vocabulary, paths))


@with_small_buffers
def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles fitted on the training folds."""
    docs = read_corpus_table(spark, data_dir, "documents")
    predictions = identify_languages(
        docs, fit_language_profiles(docs.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


@with_small_buffers
def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation as text, with a span and a loss mask flag for each turn."""
    return format_chats(read_corpus_table(spark, data_dir, "conversations"))


@with_small_buffers
def best_fit_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Build the training sequence manifest: the placement and token checksum of each document chunk."""
    chunks = chunk_documents(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    )
    return pack_chunks(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


@with_small_buffers
def training_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Build the packed training sequences, with their token ids and chunk start offsets."""
    chunks = chunk_documents(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    )
    return assemble_sequences(pack_chunks(chunks, SEQUENCE_TOKENS))


@with_small_buffers
def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, along with its character count."""
    pages = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def url_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the crawl policy, falling back to abuse patterns when no site rule matches."""
    site_rules = build_site_rules(
        create_small_dataframe(spark, SITES, "verdict string, host string, path string")
    )
    pattern_rules = build_pattern_rules(
        create_small_dataframe(spark, PATTERNS, "verdict string, pattern string")
    )
    return classify_urls(
        read_corpus_table(spark, data_dir, "pages"), site_rules.union(pattern_rules)
    )


URL_FILTERS_SQL = rf"""
WITH sites(verdict, host, path) AS (VALUES {", ".join(map(str, SITES))}),
patterns(verdict, pattern) AS (VALUES {", ".join(map(str, PATTERNS))}),
lowered AS (
    SELECT page_id, coalesce(url, '') AS url,
        translate(coalesce(url, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lower_url
    FROM pages
),
parts AS (
    SELECT page_id, lower_url, regexp_extract(lower_url, '://([^/?#]*)', 1) AS host,
        regexp_extract(url, '://[^/?#]*([^?#]*)', 1) AS path
    FROM lowered
)
SELECT page_id, u.host, u.path, s.host || s.path AS rule, coalesce(s.verdict, p.verdict, 'allow') AS verdict, p.pattern
FROM parts u
LEFT JOIN sites s ON ends_with('.' || u.host, '.' || s.host) AND starts_with(u.path, s.path)
LEFT JOIN patterns p ON regexp_matches(
    lower_url,
    p.pattern.replace('*', '.*').replace('^', '([^a-z0-9]|^|$)').replace('||', '^[^/?#]*://([^/?#]*[.@])?'),
    's'
)
QUALIFY row_number() OVER (
    PARTITION BY page_id ORDER BY length(rule) DESC, length(p.pattern) DESC, p.verdict DESC, p.pattern DESC
) = 1
"""


@with_small_buffers
def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find (document, benchmark item) pairs where the document has at least 80% of the item's five-word shingles."""
    docs, benchmark_items = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark_items)


@with_small_buffers
def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the smallest id among its near duplicates."""
    groups = find_near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate runs of at least three lines or fifty words, and count the lines removed per document."""
    deduplicated = remove_repeated_runs(
        read_corpus_table(spark, data_dir, "documents"), removed_col="removed"
    )
    return deduplicated.select(
        "doc_id", "text", size("removed").cast("long").alias("lines_removed")
    )


LINE_DEDUP_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number, len(parts) AS total
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
),
filled AS (
    SELECT doc_id, number, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content,
        row_number() OVER in_order AS place, coalesce(lead(number) OVER in_order - 1, total) AS through
    FROM lines WHERE content <> '' WINDOW in_order AS (PARTITION BY doc_id ORDER BY number)
),
runs AS (
    SELECT doc_id, min(number) AS first, max(through) AS last, string_agg(content, chr(10) ORDER BY number) AS run
    FROM filled, range(1, 4) sizes(size), range(3) steps(step)
    WHERE step < size
    GROUP BY doc_id, place - step, size
    HAVING count(*) = size AND (size = 3 OR len(regexp_split_to_array(run, '[\s\v]+')) >= 50)
),
later AS (FROM runs QUALIFY [doc_id, first] > min([doc_id, last]) OVER (PARTITION BY run)),
removed AS (SELECT DISTINCT doc_id, unnest(range(first, last + 1)) AS number, true AS gone FROM later),
cleaned AS (
    SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (gone IS NULL), '') AS text,
        count(gone) AS lines_removed
    FROM lines LEFT JOIN removed USING (doc_id, number) GROUP BY doc_id
)
SELECT doc_id, c.text, coalesce(lines_removed, 0) AS lines_removed FROM documents LEFT JOIN cleaned c USING (doc_id)
"""


@with_small_buffers
def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and return its toxic spans."""
    scored = score_toxicity(
        read_corpus_table(spark, data_dir, "documents"), toxicity_model(spark, data_dir)
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted, "spans"
    )


@with_small_buffers
def nearest_neighbours(
    spark: SparkSession,
    data_dir: str,
    k: int = 20,
    query_every: int = 20,
    recall: float = 0.95,
) -> DataFrame:
    """For each embedding whose id is a multiple of ``query_every``, find the top ``k`` others by inner product."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return find_nearest_vectors(
        embeddings, embeddings.filter(col("vec_id") % query_every == 0), k, recall
    )


@with_small_buffers
def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality by a nearest-neighbour vote over the labelled documents in the training folds."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = is_held_out(HELD_OUT_OF_QUALITY)
    scored = score_quality(docs, fit_quality_model(docs, labels.filter(~held_out)))
    predicted = (col("score") >= GOOD_QUALITY).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


@with_small_buffers
def token_alignment(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align two tokenizers on each document, count tokens, groups and links, and score links by corpus frequency."""
    aligned = align_corpus(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    )
    digest = when(col("n_groups") > 0, sha2("groups", 256)).otherwise("")
    materialized = materialize(
        aligned.withColumn("groups_sha256", digest).drop("groups"), compression="zstd"
    )
    count_cols = "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"
    return score_links(materialized, count_links(materialized)).select(
        "doc_id", *count_cols, "groups_sha256"
    )


@with_small_buffers
def token_mapping(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """For each aligned token pair from the two tokenizers, count the documents in which both cover the same text."""
    return count_links(
        align_corpus(read_corpus_table(spark, data_dir, "documents"), tokenizer_dir)
    )


@with_small_buffers
def embedding_whitening(
    spark: SparkSession, data_dir: str, components: int = 32
) -> DataFrame:
    """Return whitened values per embedding and principal component, and their covariance's error from the identity.

    ``deviation`` is null if it overflows a long.
    """
    embeddings = read_corpus_table(spark, data_dir, "embeddings").select(
        "vec_id", "embedding"
    )
    model = fit_whitening(embeddings, components, EMBEDDING_GRID)
    whitened = materialize(whiten(embeddings, model).drop("embedding"))
    return whitened.select(
        "vec_id", "n", "deviation", posexplode(arrays_zip("whitened", "explained"))
    ).select(
        "vec_id",
        (col("pos") + 1).alias("component"),
        "n",
        col("deviation").try_cast("long"),
        "col.*",
        lit(identity_error(whitened)).alias("identity_error"),
    )
