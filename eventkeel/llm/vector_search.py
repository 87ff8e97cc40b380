"""Nearest vectors by inner product with a hierarchical k-means tree.

The tree is fitted on a bounded sample and then files every vector of the table in a leaf. A
query walks the tree best bin first: a priority queue holds the nodes seen so far, and the
nearest one is opened next. How many leaves a query visits is calibrated: for a few queries the
true neighbours are found among all vectors, and visits are widened until enough of them lie in
the visited leaves. Queries meet vectors leaf by leaf, and large leaves are split. Visits go in
rounds, each to some times as many leaves as the one before, and after the first a leaf gives
only vectors that can still enter a query's best.

The largest inner product becomes the smallest distance by one more coordinate, which gives all
vectors the length of the longest.
"""

from __future__ import annotations

import heapq
import itertools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventkeel.llm.tables import stored

SAMPLE_ROWS = 100_000
CALIBRATION_QUERIES = 200
LEAF_ROWS = 400
BRANCHES = 8
BLOCK_ROWS = 20_000
FIRST_VISITS, WIDENING = 4, 5


class KMeansTree:
    """A tree of k-means centres; ``leaf`` numbers its leaves."""

    def __init__(self, points: np.ndarray, leaves: int, seed: int = 7):
        random = np.random.default_rng(seed)
        self.centres: list[np.ndarray | None] = []
        self.children: list[np.ndarray | None] = []
        self.leaf: list[int] = []
        self.leaves = 0
        room = max(1, len(points) // leaves)
        waiting = [(self._node(), np.arange(len(points)))]
        while waiting:
            node, rows = waiting.pop()
            parts = self._split(points[rows], random) if len(rows) > room else None
            if parts is None:
                self.leaf[node], self.leaves = self.leaves, self.leaves + 1
                continue
            labels, self.centres[node] = parts
            self.children[node] = np.array([self._node() for _ in self.centres[node]])
            waiting += [(child, rows[labels == i]) for i, child in enumerate(self.children[node])]

    def _node(self) -> int:
        self.centres.append(None)
        self.children.append(None)
        self.leaf.append(-1)
        return len(self.leaf) - 1

    @staticmethod
    def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
        return np.argmin((centres**2).sum(1) - 2 * points @ centres.T, axis=1)

    def _split(self, points: np.ndarray, random: np.random.Generator) -> tuple[np.ndarray, np.ndarray] | None:
        centres = np.unique(points[random.choice(len(points), min(BRANCHES, len(points)), replace=False)], axis=0)
        for _ in range(10):
            labels = self._nearest(points, centres)
            used = np.unique(labels)
            centres = np.stack([points[labels == i].mean(0) for i in used])
        labels = self._nearest(points, centres)
        used, labels = np.unique(labels, return_inverse=True)
        return (labels, centres[used]) if len(used) > 1 else None

    def file(self, points: np.ndarray) -> np.ndarray:
        """The leaf of each point."""
        out, waiting = np.zeros(len(points), np.int32), [(0, np.arange(len(points)))]
        while waiting:
            node, rows = waiting.pop()
            if self.children[node] is None:
                out[rows] = self.leaf[node]
                continue
            labels = self._nearest(points[rows], self.centres[node])
            waiting += [(child, rows[labels == i]) for i, child in enumerate(self.children[node])]
        return out

    def visits(self, query: np.ndarray) -> Iterator[int]:
        """Leaves in best-bin-first order."""
        count, queue = itertools.count(), [(0.0, 0, 0)]
        while queue:
            _, _, node = heapq.heappop(queue)
            if self.children[node] is None:
                yield self.leaf[node]
                continue
            for distance, child in zip(((self.centres[node] - query) ** 2).sum(1).tolist(), self.children[node].tolist()):
                heapq.heappush(queue, (distance, next(count) + 1, child))


def usable(vector: Column) -> Column:
    """Whether a vector has components, all of them finite numbers, not all zero."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.Array | pd.Series, size: int) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False) if isinstance(column, pa.Array) else np.concatenate([np.zeros(0), *column])
    return flat.astype(np.float64).reshape(-1, size)


def best_pairs(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int,
               floors: np.ndarray | None = None) -> pd.DataFrame:
    """The ``k`` vectors of largest inner product for each query, itself excluded, ties to smaller ids; none below its floor."""
    floors = np.full(len(queries), -np.inf) if floors is None else floors
    found = [pd.DataFrame({"query_id": np.zeros(0, np.int64), "vec_id": np.zeros(0, np.int64), "score": np.zeros(0)})]
    for start in range(0, len(queries) if len(ids) else 0, 512):
        some, own, floor = (x[start: start + 512] for x in (queries, query_ids, floors))
        scores = some @ vectors.T
        scores[own[:, None] == ids[None, :]] = -np.inf
        least = np.full(len(some), -np.inf) if len(ids) <= k else np.partition(scores, -k, axis=1)[:, -k]
        # Matrix products round differently from place to place: take all within reach, then score each pair alone.
        slack = 1e-12 * np.linalg.norm(some, axis=1) * np.linalg.norm(vectors, axis=1).max() * some.shape[1]
        row, column = np.nonzero((scores >= (np.maximum(least, floor) - slack)[:, None]) & (scores > -np.inf))
        exact = (some[row] * vectors[column]).sum(1)
        reached = exact >= floor[row]
        row, column, exact = row[reached], column[reached], exact[reached]
        order = np.lexsort((ids[column], -exact, row))
        row, column, exact = row[order], column[order], exact[order]
        rank = np.arange(len(row)) - np.searchsorted(row, row)
        row, column, exact = row[rank < k], column[rank < k], exact[rank < k]
        found.append(pd.DataFrame({"query_id": own[row], "vec_id": ids[column], "score": exact}))
    return pd.concat(found, ignore_index=True)


def nearest_vectors(
    vectors: DataFrame, is_query: Column, k: int = 20, recall: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding",
) -> DataFrame:
    """Find the ``k`` nearest other vectors of every row for which ``is_query`` holds.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the inner product of the
    original vectors in double precision; equal scores are ordered by id. A query gets fewer
    rows if there are fewer candidates. Vectors that are null, empty or zero or hold nulls or
    non-finite numbers take no part, nor do rows without an id and vectors of another length
    than most. Rows that repeat an id are candidates each, but never for their own id. An empty
    table gives an empty result.
    """
    rows = vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"),
                          F.coalesce(is_query, F.lit(False)).alias("asks")).where(F.col("id").isNotNull() & usable(F.col("vector")))
    spark = vectors.sparkSession
    sizes = rows.groupBy(F.size("vector").alias("size")).agg(
        F.count(F.lit(1)).alias("n"), F.max(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)).alias("square"))
    common = sizes.orderBy(F.desc("n"), "size").first()
    if common is None:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    size, count, square = common
    rows = rows.where(F.size("vector") == size)
    spot = F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(1 << 30))

    def lifted(points: np.ndarray) -> np.ndarray:
        return np.column_stack([points, np.sqrt(np.maximum(square - (points**2).sum(1), 0))])

    def aimed(points: np.ndarray) -> np.ndarray:
        return np.column_stack([points * (math.sqrt(square) / np.linalg.norm(points, axis=1))[:, None], np.zeros(len(points))])

    sample = rows.where(spot < int(min(1.0, SAMPLE_ROWS / count) * (1 << 30))).select("vector").toArrow()
    points = lifted(_matrix(sample.column(0).combine_chunks(), size)) if len(sample) else np.zeros((1, size + 1))
    tree = KMeansTree(points, max(1, min(count // LEAF_ROWS, len(points) // 8)))
    shared = spark.sparkContext.broadcast(tree)

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf = shared.value.file(lifted(_matrix(batch.column(1), size)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf)], ["id", "vector", "asks", "leaf"])

    filed = stored(rows.mapInArrow(file, "id bigint, vector array<double>, asks boolean, leaf int"), "vector-leaves")
    # Of equal vectors only the k + 1 smallest ids can be among any row's nearest k.
    copies = Window.partitionBy("vector").orderBy("id")
    candidates = stored(filed.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1)
                        .select("id", "vector", "leaf"), "vector-candidates")
    queries = filed.where("asks").select("id", "vector")
    visits = _calibrate(candidates, queries, tree, size, k, recall, aimed)

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = [list(itertools.islice(shared.value.visits(q), visits)) for q in aimed(_matrix(batch.column(1), size))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaves, pa.list_(pa.int32()))], ["id", "vector", "leaves"])

    asked = stored(queries.mapInArrow(walk, "id bigint, vector array<double>, leaves array<int>"), "vector-visits")
    down = stored(candidates.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias("down")), "leaf-sizes")
    best = spark.createDataFrame([], "query_id bigint, vec_id bigint, score double")
    first, width = 0, FIRST_VISITS
    while first < visits:
        floors = best.groupBy(F.col("query_id").alias("id")).agg(F.count(F.lit(1)).alias("found"), F.min("score").alias("least"))
        floor = F.when(F.col("found") >= k, F.col("least")).otherwise(F.lit(-math.inf))
        some = asked.join(floors, "id", "left").select("id", "vector", floor.alias("floor"), F.explode(F.slice("leaves", first + 1, width)).alias("leaf"))
        best = stored(_best(best.union(_meet(some, candidates, down, size, k)), k).drop("rank"), "vector-best")
        first, width = first + width, width * WIDENING
    return _best(best, k).select("query_id", "rank", "vec_id", "score")


def _best(pairs: DataFrame, k: int) -> DataFrame:
    """Each query's ``k`` best pairs with their ``rank``."""
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return pairs.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)


def _meet(asked: DataFrame, candidates: DataFrame, down: DataFrame, size: int, k: int) -> DataFrame:
    """The best pairs of each leaf's queries (``id``, ``vector``, ``floor``) and vectors, none below the query's floor."""
    # One row per leaf, whose number the sample bounds: into how many blocks its vectors and queries are cut.
    across = asked.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias("across"))
    cuts = F.broadcast(down.join(across, "leaf"))
    part = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    left = asked.join(cuts, "leaf").select("leaf", part("across").alias("q"), every("down").alias("v"), "id", "vector", "floor")
    right = candidates.join(cuts, "leaf").select("leaf", every("across").alias("q"), part("down").alias("v"), "id", "vector")

    def compare(ours: pd.DataFrame, theirs: pd.DataFrame) -> pd.DataFrame:
        return best_pairs(_matrix(ours["vector"], size), ours["id"].to_numpy(np.int64), _matrix(theirs["vector"], size), theirs["id"].to_numpy(np.int64),
                          k, ours["floor"].to_numpy(np.float64))

    keys = ["leaf", "q", "v"]
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(compare, "query_id bigint, vec_id bigint, score double")


def _calibrate(candidates: DataFrame, queries: DataFrame, tree: KMeansTree, size: int, k: int, recall: float, aimed) -> int:
    """How many leaves to visit so that ``recall`` of the true neighbours of some queries are met."""
    some = queries.orderBy(F.xxhash64("id", F.lit("calibrate")), "id").limit(CALIBRATION_QUERIES).toArrow()
    if not len(some):
        return 1
    ids, points = some.column(0).to_numpy(), _matrix(some.column(1).combine_chunks(), size)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = None  # of the whole task, so that few rows leave it
        for batch in batches:
            own = batch.column(0).to_numpy()
            found = best_pairs(points, ids, _matrix(batch.column(1), size), own, k)
            order = np.argsort(own, kind="stable")
            found["leaf"] = batch.column(2).to_numpy()[order[np.searchsorted(own[order], found["vec_id"])]]
            best = pd.concat([best, found]).sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True]).groupby("query_id").head(k)
        if best is not None:
            yield pa.RecordBatch.from_pandas(best, preserve_index=False)

    truth = _best(candidates.mapInArrow(scan, "query_id bigint, vec_id bigint, score double, leaf int"), k).select("query_id", "leaf").toPandas()
    if truth.empty:
        return 1
    turn = {q: {leaf: i for i, leaf in enumerate(tree.visits(point))} for q, point in zip(ids.tolist(), aimed(points))}
    needed = np.sort([turn[q][leaf] for q, leaf in zip(truth["query_id"], truth["leaf"])])
    return int(needed[math.ceil(recall * len(needed)) - 1]) + 1
