"""Maximum inner product search over one-bit quantized codes in an inverted file (IVF) index.

1. Run a brute-force search on a sample of the queries to calibrate the number of probes needed for the target recall.
2. Scan each query's top few lists and score the best candidates exactly to set its pruning threshold (``bar``).
3. Scan all probed lists and rerank only the vectors whose upper bound meets the threshold.

Scans shuffle codes and queries, and return ids. Full vectors are fetched by a join, only for the pairs being reranked.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    col,
    desc,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
    zip_with,
)

from doublebill.functions.numbers import deterministic_uniform
from doublebill.llm.arrays import (
    lengths_to_offsets,
    ragged_indices,
    group_indices_by_key,
)
from doublebill.llm.bit_codes import Quantizer
from doublebill.llm.inverted_file import InvertedLists
from doublebill.llm.vector_index import (
    BLOCK_ROWS,
    SAMPLE_VALUES,
    VectorIndex,
    build_index,
    get_valid_vectors,
)
from doublebill.llm.vectors import batch_by_length, lists_to_matrix
from doublebill.operators.ranking import top_per_group
from doublebill.operators.skew import join_evenly
from doublebill.scratch import (
    MaterializedTable,
    default_partition_count,
    lookup,
    materialize,
    spread,
)
from doublebill.sources.tables import create_small_dataframe

log = logging.getLogger(__name__)

# Minimum probes per query. The first pass scans 1 / FIRST_LOOK of the probes and reranks FIRST_RERANKED * k vectors.
MIN_PROBES, FIRST_LOOK, FIRST_RERANKED = 64, 8, 2
# Recall is measured on this many sampled queries and must exceed the target by this many standard errors.
TRIAL_QUERIES, TRIAL_MARGIN = 256, 2.0
# Thresholds are lowered by this fraction to allow for rounding when the error bound is zero, e.g. for equal vectors.
ROUNDING_TOLERANCE = 1e-9

_TILE_KEYS = ["length", "shard", "part"]


def find_nearest_vectors(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    recall: float = 0.98,
    confidence: float = 2.0,
    block_rows: int = 1 << 16,
    sample_values: int = SAMPLE_VALUES,
    skip_own_id: bool = True,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return each query's top ``k`` vectors by inner product: ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Scores are exact, in double precision, with ties broken by the smaller id. Queries probe enough lists to reach the
    target ``recall``; at 1 they skip only lists that provably contain no true neighbour. Within the probed lists, a
    neighbour is missed only if an estimate is off by more than ``confidence`` standard errors, so ``recall=1`` with
    ``confidence=math.inf`` gives an exact search. Each task receives up to about ``block_rows`` codes and as many
    queries. The lists are fitted on a sample of about ``sample_values`` values, with at most one list per 32 sampled
    vectors.

    Rows with a null id, and vectors that are null, zero or contain a null or non-finite value, are dropped from both
    inputs. Queries are only compared with vectors of the same length. For duplicate ids, the smallest vector is kept.
    Other columns are ignored. A query with fewer than ``k`` candidates returns them all; empty input returns no rows.
    """
    if k < 1 or block_rows < 1 or confidence < 0 or not 0 < recall <= 1:
        raise ValueError(
            "k and block_rows must be positive, confidence not negative, and recall above 0 and at most 1"
        )
    index = build_index(
        get_valid_vectors(vectors, id_col, vector_col), k + 1, sample_values
    )
    search = Search(
        index,
        get_valid_vectors(queries, id_col, vector_col),
        k,
        block_rows,
        skip_own_id,
    )
    return search.run(search.probes_for(recall), confidence)


@dataclass(frozen=True)
class Search:
    """The stages of :func:`find_nearest_vectors`. Probe counts are keyed by vector length."""

    index: VectorIndex
    queries: MaterializedTable
    k: int
    block_rows: int = 1 << 16
    skip_own_id: bool = True

    def run(self, probes: dict[int, int], confidence: float) -> DataFrame:
        """Return the ranked nearest neighbours of every query."""
        queries_df = self.queries.table.filter(size("vector").isin(list(probes)))
        initial_probes = {
            length: math.ceil(count / FIRST_LOOK) for length, count in probes.items()
        }
        candidates = self.scan(
            queries_df.withColumn("bar", lit(-math.inf)),
            initial_probes,
            FIRST_RERANKED * self.k,
            0,
        )
        top_candidates = top_per_group(
            candidates, "query_id", [desc("upper"), "id"], FIRST_RERANKED * self.k
        )
        initial_top_k = materialize(self._best(self.rerank(top_candidates)))

        threshold = col("score") - ROUNDING_TOLERANCE * F.abs("score")
        thresholds = initial_top_k.filter(col("rank") == self.k).select(
            col("query_id").alias("id"), threshold.alias("bar")
        )
        queries_df = queries_df.join(
            self.queries.as_lookup(thresholds), "id", "left"
        ).fillna({"bar": -math.inf})
        scored = self.rerank(self.scan(queries_df, probes, self.k, confidence)).union(
            initial_top_k.drop("rank")
        )
        top_k = self._best(self._best(scored, 2 * self.k).drop("rank").distinct())
        return top_k.select(
            "query_id", col("rank").cast("int"), col("id").alias("vec_id"), "score"
        )

    def probes_for(self, recall: float) -> dict[int, int]:
        """Return the minimum probe counts that reach the target ``recall`` on a sample of distinct queries."""
        probes = {
            length: len(lists.sizes) for length, lists in self.index.lists.items()
        }
        if not (
            lengths := [
                length
                for length, count in probes.items()
                if count > MIN_PROBES and recall < 1
            ]
        ):
            return probes
        distinct = self.queries.table.groupBy("vector").agg(F.min("id").alias("id"))
        distinct = distinct.withColumn("length", size("vector")).filter(
            col("length").isin(lengths)
        )
        sampled = (
            top_per_group(
                distinct, "length", [deterministic_uniform("id", 1)], TRIAL_QUERIES
            )
            .toArrow()
            .sort_by("id")
        )
        query_samples = {
            length: sampled.take(rows)
            for length, rows in group_indices_by_key(sampled["length"].to_numpy())
        }
        query_samples = {
            length: (group["id"].to_numpy(), lists_to_matrix(group["vector"]))
            for length, group in query_samples.items()
        }
        ground_truth = self.index.codes.join(
            lookup(self._brute_force(query_samples)), "id"
        ).select("length", "query_id", "list")
        lengths, query_ids, list_ids = map(np.asarray, ground_truth.toArrow().columns)
        for length, rows in group_indices_by_key(lengths):
            ids, matrix = query_samples[length]
            query_idx = np.searchsorted(ids, query_ids[rows])
            probes[length] = _find_min_probes(
                self.index.lists[length], matrix, query_idx, list_ids[rows], recall
            )
        return probes

    def scan(
        self,
        queries_df: DataFrame,
        probes: dict[int, int],
        top_n: int,
        confidence: float,
    ) -> DataFrame:
        """Return ``query_id``, ``id`` and the ``upper`` bound for codes that could rank in a query's ``top_n``.

        ``queries_df`` has each query's ``id``, ``vector`` and pruning threshold ``bar``. A query is routed once to each
        shard that holds one of its probed lists. Hot shards are split by query id, and only their codes are replicated.
        """
        lists = self.index.lists
        skip_own_id = self.skip_own_id
        spark = queries_df.sparkSession
        n_codes = sum(int(ivf.sizes.sum()) for ivf in lists.values())
        shard_rows = min(
            self.block_rows,
            max(n_codes // default_partition_count(spark), 4 * BLOCK_ROWS),
        )
        shards = {length: ivf.shards(shard_rows) for length, ivf in lists.items()}

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for length, rows in batch_by_length(batch["vector"], BLOCK_ROWS // 4):
                    block = batch.take(rows)
                    queries = lists_to_matrix(block["vector"])
                    thresholds = block["bar"].to_numpy()
                    probe_mask = lists[length].probe(
                        queries, thresholds, probes[length], top_n + 1
                    )
                    yield block.append_column(
                        "visits", _route_queries_to_shards(probe_mask, *shards[length])
                    )

        def scan_tile(query_table: pa.Table, code_table: pa.Table) -> pa.Table:
            candidates = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
            if query_table and code_table:
                centroids = lists[code_table["length"][0].as_py()].centroids
                candidates += _scan_tile(
                    query_table, code_table, centroids, top_n, confidence, skip_own_id
                )
            return pa.table(
                list(map(np.concatenate, zip(*candidates))), ["query_id", "id", "upper"]
            )

        routed_schema = f"{queries_df.schema.toDDL()}, visits array<struct<shard: long, lists: array<int>>>"
        routed = materialize(
            spread(queries_df, "id").mapInArrow(route_queries, routed_schema)
        )
        shard_queries = routed.select(
            size("vector").cast("long").alias("length"),
            inline("visits"),
            *queries_df.columns,
        )
        part_counts = lookup(
            shard_queries.groupBy("length", "shard").agg(
                ceil(F.count("*") / self.block_rows).alias("parts")
            )
        )
        shard_queries = shard_queries.join(part_counts, ["length", "shard"]).withColumn(
            "part", pmod(xxhash64("id"), "parts")
        )

        codes = self._codes_by_shard(shards).join(part_counts, ["length", "shard"])
        codes = codes.withColumn("part", explode(sequence(lit(0), col("parts") - 1)))
        left, right = (
            spread(side.drop("parts"), *_TILE_KEYS).groupBy(*_TILE_KEYS)
            for side in (shard_queries, codes)
        )
        return left.cogroup(right).applyInArrow(
            scan_tile, "query_id long, id long, upper double"
        )

    def rerank(self, pairs: DataFrame) -> DataFrame:
        """Join each (``query_id``, ``id``) pair to its vectors and compute ``score``, summing in a fixed order."""
        with_vectors = join_evenly(
            materialize(pairs.select("query_id", "id")), self.index.vectors, "id"
        )
        vector_pairs = with_vectors.join(
            self.queries.lookup.toDF("query_id", "query"), "query_id"
        )
        products = zip_with(
            "query", "vector", lambda a, b: a.cast("double") * b.cast("double")
        )
        return vector_pairs.select(
            "query_id",
            "id",
            aggregate(products, lit(0.0), lambda acc, x: acc + x).alias("score"),
        )

    def _codes_by_shard(
        self, shards: dict[int, tuple[np.ndarray, np.ndarray]]
    ) -> DataFrame:
        """Assign each code to a shard. The broadcast table has one row per list, so the sample size bounds it."""
        codes = self.index.codes
        schema = "length long, list long, first long, count long"
        rows = (
            (length, list_id, *map(int, shard_range))
            for length in shards
            for list_id, shard_range in enumerate(zip(*shards[length]))
        )
        joined = codes.join(
            broadcast(create_small_dataframe(codes.sparkSession, rows, schema)),
            ["length", "list"],
        )
        return joined.select(
            *codes.columns,
            (col("first") + pmod(xxhash64("id"), "count")).alias("shard"),
        )

    def _best(self, scored: DataFrame, top_n: int | None = None) -> DataFrame:
        return top_per_group(scored, "query_id", [desc("score"), "id"], top_n or self.k)

    def _brute_force(
        self, query_samples: dict[int, tuple[np.ndarray, np.ndarray]]
    ) -> DataFrame:
        """Find exact neighbours in one pass over the vectors. ``query_samples`` maps length to ``(ids, matrix)``."""
        k, skip_own_id = self.k, self.skip_own_id

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for length, rows in batch_by_length(batch["vector"], 4 * BLOCK_ROWS):
                    (query_ids, queries), ids = (
                        query_samples[length],
                        batch["id"].to_numpy()[rows],
                    )
                    scores = queries @ lists_to_matrix(batch["vector"].take(rows)).T
                    cutoff_idx = max(len(ids) - k - 1, 0)
                    query_idx, vector_idx = np.nonzero(
                        scores >= np.partition(scores, cutoff_idx)[:, [cutoff_idx]]
                    )
                    candidates = {
                        "query_id": query_ids[query_idx],
                        "id": ids[vector_idx],
                        "score": scores[query_idx, vector_idx],
                    }
                    yield pa.record_batch(candidates).filter(
                        (candidates["query_id"] != candidates["id"]) | (not skip_own_id)
                    )

        vectors = self.index.listed.filter(size("vector").isin(list(query_samples)))
        return self._best(
            vectors.mapInArrow(score_batches, "query_id long, id long, score double")
        )


def _find_min_probes(
    lists: InvertedLists,
    queries: np.ndarray,
    query_idx: np.ndarray,
    list_ids: np.ndarray,
    recall: float,
) -> int:
    """Return the probes needed for ``recall``, given each true neighbour's query row index and inverted list id."""
    order, _ = lists.rank(queries)
    hit_counts = np.zeros(order.shape)
    np.add.at(hit_counts, (query_idx, list_ids), 1)
    hit_counts = np.take_along_axis(hit_counts, order, axis=1).cumsum(axis=1)
    recalls = hit_counts / hit_counts[:, -1:]
    recall_lower_bounds = recalls.mean(axis=0) - TRIAL_MARGIN * recalls.std(
        axis=0
    ) / math.sqrt(len(queries))
    probes = max(int(np.argmax(recall_lower_bounds >= recall)) + 1, MIN_PROBES)
    scanned_fraction = (
        lists.sizes[order[:, :probes]].sum(axis=1).mean() / lists.sizes.sum()
    )
    log.info(
        "%d of %d lists hold %.1f%% of the codes and %.1f%% of the true neighbours",
        *(
            probes,
            len(lists.sizes),
            100 * scanned_fraction,
            100 * recalls[:, probes - 1].mean(),
        ),
    )
    return probes


def _route_queries_to_shards(
    probe_mask: np.ndarray, first_shards: np.ndarray, shard_counts: np.ndarray
) -> pa.Array:
    """Return each query's target shards, with the ids of the lists to probe in each shard."""
    query_idx, list_ids = np.nonzero(probe_mask)
    probe_idx, shard_offsets = ragged_indices(shard_counts[list_ids])
    keys = (
        query_idx[probe_idx] << 32 | first_shards[list_ids[probe_idx]] + shard_offsets
    )
    unique_keys, counts = np.unique(keys, return_counts=True)
    lists = pa.ListArray.from_arrays(
        lengths_to_offsets(counts),
        list_ids[probe_idx[np.argsort(keys)]].astype(np.int32),
    )
    routes = pa.record_batch(
        {"shard": unique_keys % (1 << 32), "lists": lists}
    ).to_struct_array()
    return pa.ListArray.from_arrays(
        np.searchsorted(unique_keys >> 32, np.arange(len(probe_mask) + 1)), routes
    )


def _scan_tile(
    query_table: pa.Table,
    code_table: pa.Table,
    centroids: np.ndarray,
    top_n: int,
    confidence: float,
    skip_own_id: bool,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Scan the lists for each block of queries, tightening each threshold with the running ``top_n`` lower bounds."""
    codes = lists_to_matrix(code_table["code"], np.int64)
    corrections = lists_to_matrix(code_table["corrections"])
    blocks_by_list = {
        list_id: np.array_split(rows, math.ceil(len(rows) / BLOCK_ROWS))
        for list_id, rows in group_indices_by_key(code_table["list"].to_numpy())
    }
    ids = code_table["id"].to_numpy()
    quantizer = Quantizer.around(centroids[0])
    for block in query_table.combine_chunks().to_batches(BLOCK_ROWS):
        query_ids = block["id"].to_numpy()
        queries = lists_to_matrix(block["vector"])
        thresholds = np.array(block["bar"])
        top_lower = np.full((len(block), top_n), -np.inf)
        candidates = []
        parent_idx = pc.list_parent_indices(block["lists"]).to_numpy()
        for list_id, probe_idx in group_indices_by_key(
            block["lists"].flatten().to_numpy()
        ):
            query_idx = parent_idx[probe_idx]
            list_quantizer = quantizer.moved_to(centroids[list_id])
            for rows in blocks_by_list.get(list_id, ()):
                lower, upper = list_quantizer.bounds(
                    queries[query_idx], codes[rows], corrections[rows], confidence
                )
                is_eligible = (query_ids[query_idx, None] != ids[rows]) | (
                    not skip_own_id
                )
                merged_lower = np.hstack(
                    [top_lower[query_idx], np.where(is_eligible, lower, -np.inf)]
                )
                top_lower[query_idx] = np.partition(merged_lower, len(rows))[
                    :, len(rows) :
                ]
                thresholds[query_idx] = np.maximum(
                    thresholds[query_idx],
                    top_lower[query_idx, 0]
                    - ROUNDING_TOLERANCE * np.abs(top_lower[query_idx, 0]),
                )
                hit_rows, hit_cols = np.nonzero(
                    (upper >= thresholds[query_idx, None]) & is_eligible
                )
                candidates.append(
                    (
                        query_idx[hit_rows],
                        ids[rows[hit_cols]],
                        upper[hit_rows, hit_cols],
                    )
                )
        if candidates:
            query_idx, candidate_ids, upper_bounds = map(
                np.concatenate, zip(*candidates)
            )
            meets_threshold = upper_bounds >= thresholds[query_idx]
            yield query_ids[query_idx[meets_threshold]], candidate_ids[
                meets_threshold
            ], upper_bounds[meets_threshold]
