"""Approximate nearest neighbour search by Euclidean distance, using an LSH forest.

Each tree is a sorted array of hash codes with one bit per random hyperplane, so rows that share a
prefix form a contiguous slice. A search finds the longest matching prefix in any tree, then
shortens it in all trees synchronously: Bawa et al., "LSH Forest" (2005). It stops once any closer
row would have been found with the target probability, as in Aumueller et al., "PUFFINN" (2019).
Recall therefore needs no tuning for data size or distribution; harder datasets just take longer.

Rows are hash-partitioned into shards of bounded size, each with its own forest. Queries are
replicated to every shard and processed in blocks, and Spark merges the per-shard top-k results.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventweir.sources.shipping import ship_package

# Length of a hash code in bits. The higher bits store the tree index.
HASH_BITS = 32

# Block size for hashing vectors and processing queries.
BLOCK_ROWS = 512

MIN_SHARDS = 4


@dataclass(frozen=True)
class ForestSettings:
    """`recall` is the minimum probability of finding each true neighbour; 1 searches exhaustively."""

    trees: int = 96
    recall: float = 0.9
    shard_bytes: int = 128 << 20
    seed: int = 0

    def __post_init__(self):
        if self.trees < 1 or not 0 < self.recall <= 1:
            raise ValueError(
                "a forest needs a tree, and a recall above 0 and at most 1"
            )


DEFAULT_SETTINGS = ForestSettings()


def _expand_ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of all `[start, stop)` ranges."""
    lengths = stops - starts
    return np.repeat(stops - np.cumsum(lengths), lengths) + np.arange(lengths.sum())


class PrefixForest:
    """LSH forest index for one shard. Its hyperplanes pass through the shard's centroid."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, settings: ForestSettings):
        self._ids = ids
        self._vectors = vectors
        self._settings = settings
        self._centre = vectors.mean(axis=0)
        radii = np.linalg.norm(vectors - self._centre, axis=1)
        self._radii = float(radii.min()), float(radii.max())
        shape = (vectors.shape[1], settings.trees * HASH_BITS)
        self._planes = np.random.default_rng(settings.seed).standard_normal(shape)

        hashes = np.empty((settings.trees, len(ids)), np.int64)
        for start in range(0, len(ids), BLOCK_ROWS):
            block = slice(start, start + BLOCK_ROWS)
            hashes[:, block] = self.hash_strings(vectors[block]).T
        self._rows = np.concatenate(
            [tree.argsort().astype(np.int32) for tree in hashes]
        )
        hashes.sort(axis=1)
        self._strings = hashes.ravel()

    def hash_strings(self, vectors: np.ndarray) -> np.ndarray:
        """Compute each vector's hash code for every tree."""
        sign_bits = (vectors - self._centre) @ self._planes > 0
        tree_offsets = np.arange(self._settings.trees) << HASH_BITS
        return np.packbits(sign_bits, axis=1).view(">u4") + tree_offsets

    def _descend(self, query_hashes: np.ndarray) -> tuple[np.ndarray, int]:
        """Return the insertion point in each tree and the length of the longest matching prefix."""
        positions = np.searchsorted(self._strings, query_hashes)
        adjacent_hashes = self._strings.take([positions - 1, positions], mode="clip")
        return (
            positions,
            HASH_BITS - int((adjacent_hashes ^ query_hashes).min()).bit_length(),
        )

    def _miss_chance(self, radius: float, distance: float, depth: int) -> float:
        """Return the maximum probability that a row within `distance` shares no `depth`-bit prefix.

        The probability that a bit differs from the query's is proportional to the angle at the
        centroid. The law of cosines gives the widest angle possible for the shard's range of radii.
        """
        min_radius, max_radius = self._radii
        tangent = math.sqrt(max(radius * radius - distance * distance, 0))
        row_radius = min(max(tangent, min_radius), max_radius)
        if radius * row_radius == 0:
            return 1
        cosine = (radius * radius + row_radius * row_radius - distance * distance) / (
            2 * radius * row_radius
        )
        collision_prob = 1 - math.acos(min(max(cosine, -1), 1)) / math.pi
        return (1 - collision_prob**depth) ** self._settings.trees

    def search(
        self, query_id: int, query: np.ndarray, query_hashes: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the ids and distances of the `k` nearest rows found, and the comparison count."""
        radius = float(np.linalg.norm(query - self._centre))
        seen = np.zeros(len(self._ids), bool)
        ids, distances = self._ids[:0], np.empty(0)
        low, max_depth = self._descend(query_hashes)
        high, n_compared = low, 0
        for depth in range(max_depth, -1, -1):
            suffix_mask = (1 << (HASH_BITS - depth)) - 1
            next_low = np.searchsorted(self._strings, query_hashes & ~suffix_mask)
            next_high = np.searchsorted(
                self._strings, query_hashes | suffix_mask, side="right"
            )
            new_rows = self._rows[
                _expand_ranges(np.append(next_low, high), np.append(low, next_high))
            ]
            low, high = next_low, next_high

            candidates = np.unique(new_rows[~seen[new_rows]])
            seen[candidates] = True
            candidates = candidates[self._ids[candidates] != query_id]
            if candidates.size:
                n_compared += candidates.size
                candidate_distances = np.sqrt(
                    np.square(self._vectors[candidates] - query).sum(axis=1)
                )
                within_cutoff = candidate_distances <= (
                    distances[-1] if len(ids) == k else np.inf
                )
                ids = np.append(ids, self._ids[candidates[within_cutoff]])
                distances = np.append(distances, candidate_distances[within_cutoff])
                top_k = np.lexsort((ids, distances))[:k]
                ids, distances = ids[top_k], distances[top_k]
            if len(ids) == k:
                if (
                    self._miss_chance(radius, distances[-1], depth)
                    < 1 - self._settings.recall
                ):
                    break
        return ids, distances, n_compared


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Split sorted batches into blocks of `((shard, width), is_query, ids, vectors)`."""
    for batch in batches:
        keys = np.column_stack(
            [batch[key].to_numpy(False) for key in ("shard", "width", "query")]
        )
        key_boundaries = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        block_starts = np.union1d(
            key_boundaries, np.arange(0, len(keys), BLOCK_ROWS)
        ).tolist()
        for start, stop in zip(block_starts, [*block_starts[1:], len(keys)]):
            shard, dim, is_query = keys[start].tolist()
            block = batch.slice(start, stop - start)
            vectors = (
                block["embedding"].flatten().to_numpy().astype(float).reshape(-1, dim)
            )
            yield (shard, dim), is_query, block["vec_id"].to_numpy(), vectors


def _search_shards(
    batches: Iterator[pa.RecordBatch], k: int, settings: ForestSettings
) -> Iterator[pa.RecordBatch]:
    """Build each shard's forest and run its queries. Index rows must precede query rows."""
    for _, shard_blocks in groupby(_iter_blocks(batches), itemgetter(0)):
        forest = None
        for is_query, blocks in groupby(shard_blocks, itemgetter(1)):
            if not is_query:
                ids, vectors = map(
                    np.concatenate, zip(*(block[2:] for block in blocks))
                )
                forest = PrefixForest(ids, vectors, settings)
            elif forest:
                for *_, ids, vectors in blocks:
                    search = partial(forest.search, k=k)
                    results = map(search, ids, vectors, forest.hash_strings(vectors))
                    neighbour_ids, distances, _ = zip(*results)
                    query_ids = np.repeat(
                        ids, [len(matches) for matches in neighbour_ids]
                    )
                    columns = [
                        query_ids,
                        np.concatenate(neighbour_ids),
                        np.concatenate(distances),
                    ]
                    yield pa.record_batch(columns, ["query_id", "vec_id", "score"])


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    """Keep finite, non-zero vectors and deduplicate by id, choosing the first in sort order."""
    is_finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda x: x != 0)
    )
    return (
        vectors.filter(is_valid)
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min("embedding").alias("embedding"))
        .withColumn("width", F.size("embedding"))
    )


def _shard_count(vectors: DataFrame, settings: ForestSettings) -> int:
    """Compute the number of shards, given that a row takes 8 bytes per dimension and 12 per tree."""
    row_bytes = 8 * F.array_size("embedding").cast("long") + 12 * settings.trees
    total_bytes = vectors.agg(F.sum(row_bytes)).first()[0] or 0
    return max(MIN_SHARDS, math.ceil(total_bytes / settings.shard_bytes))


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    settings: ForestSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the `k` nearest rows found for each query: `query_id`, `rank`, `vec_id` and `score`.

    Both inputs need `vec_id` and `embedding`, and a query never matches its own id. `score` is the
    exact distance in double precision. Ties are broken by the smaller id. If there are fewer than
    `k` rows, all are returned. Only vectors of the same dimension are compared.

    A row is ignored if its id is null, or its vector is null, empty, all zeros or has a null or
    non-finite component. For duplicate ids, the lexicographically smallest vector is used.
    """
    ship_package(vectors.sparkSession)
    n_shards = _shard_count(vectors, settings)
    shard_id = F.pmod(F.xxhash64("vec_id"), F.lit(n_shards)).cast("int")
    all_shard_ids = F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1)))
    index_rows = _clean_vectors(vectors).withColumns(
        {"shard": shard_id, "query": F.lit(False)}
    )
    query_rows = (
        _clean_vectors(queries)
        .withColumn("shard", all_shard_ids)
        .withColumn("query", F.lit(True))
    )
    candidates = (
        index_rows.unionByName(query_rows)
        .repartitionById(n_shards, "shard")
        .sortWithinPartitions("shard", "width", "query", "vec_id")
        .mapInArrow(
            partial(_search_shards, k=k, settings=settings),
            "query_id long, vec_id long, score double",
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    ranked = candidates.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(F.col("rank") <= k)


def measured_recall(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    settings: ForestSettings = DEFAULT_SETTINGS,
) -> float:
    """Return recall@k against an exact search, or 1 if there are no true neighbours."""
    exact = nearest_neighbours(
        vectors, queries, k, replace(settings, trees=1, recall=1)
    )
    approximate = nearest_neighbours(vectors, queries, k, settings).withColumn(
        "found", F.lit(1)
    )
    joined = exact.join(approximate, ["query_id", "vec_id"], "left")
    return joined.agg(
        F.coalesce(F.avg(F.coalesce("found", F.lit(0))), F.lit(1.0))
    ).first()[0]
