"""Approximate search for the vectors with the largest inner product.

Vectors are first stretched to equal length by one more component, which turns
the largest inner product into the smallest distance. Random projections onto
a few directions with normal (2-stable) weights then keep distances in the
following sense: the squared projected distance over the squared true distance
has a chi-squared distribution. The projected points lie in a kd-tree. Its top,
fitted on a bounded sample, deals all vectors out to cells, and each cell has the
rest of the tree to itself. A query visits the leaves of its own cell by their
projected distance and verifies all vectors in them on the original components.
It stops when a vector as near as the worst one found so far would, with the
chosen probability, have had a smaller projected distance than every leaf that
is left. The same test then tells which other cells it still has to visit.

Vectors go to their cell once, however many queries there are: a task reads the
vectors of a cell, builds its tree, and lets the queries stream by.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabflow.llm.texts import stored
from cabflow.sources.tables import read_table

NEIGHBOURS = 20
QUERY_EVERY = 20
DIRECTIONS = 16
CONFIDENCE = 0.97
CELL_VECTORS = 16_384
MAX_DEPTH = 12  # at most 4,096 cells, so their bounds can be sent to every task
SAMPLE_VECTORS = 65_536  # vectors that the top of the tree is fitted on, over all lengths
LEAF_VECTORS = 64
QUERIES_AT_ONCE = 64
LEAVES_AT_ONCE = 8


def chi_squared_quantile(probability: float, degrees: int) -> float:
    """Value below which a chi-squared variable with an even number of degrees stays with this probability."""

    def below(x: float) -> float:
        term, total = 1.0, 1.0
        for i in range(1, degrees // 2):
            term *= x / 2 / i
            total += term
        return 1 - math.exp(-x / 2) * total

    low, high = 0.0, 100.0 * degrees
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if below(middle) < probability else (low, middle)
    return high


def kd_leaves(points: np.ndarray, leaf: int = LEAF_VECTORS) -> list[np.ndarray]:
    """Positions of the points in each leaf, halving the widest direction at its median."""
    waiting, leaves = [np.arange(len(points))], []
    while waiting:
        part = waiting.pop()
        if len(part) <= leaf:
            leaves.append(part)
            continue
        widest = np.argmax(np.ptp(points[part], axis=0))
        half = len(part) // 2
        order = np.argpartition(points[part, widest], half)
        waiting += [part[order[:half]], part[order[half:]]]
    return leaves


def _vectors(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks()
    return flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(flat), -1)


def largest(scores: np.ndarray, numbers: np.ndarray, wanted: int) -> np.ndarray:
    """Places of the ``wanted`` largest scores of each row; of equal scores those with the smaller numbers."""
    top = np.argpartition(-scores, wanted - 1, axis=1)[:, :wanted]
    least = np.take_along_axis(scores, top, axis=1).min(axis=1)
    tied = ((scores >= least[:, None]).sum(axis=1) > wanted) & (least > -np.inf)
    top[tied] = np.lexsort((numbers[tied], -scores[tied]), axis=1)[:, :wanted]
    return top


def projected(vectors: np.ndarray) -> np.ndarray:
    """Points for vectors of at most length one, each stretched to that length by one more component."""
    missing = np.sqrt(np.maximum(1 - (vectors**2).sum(axis=1), 0))
    weights = np.random.default_rng(11).normal(size=(vectors.shape[1] + 1, DIRECTIONS))
    return np.column_stack([vectors, missing]) @ weights


def _away(points: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distance of every point from every box."""
    out = np.zeros((len(points), len(low)))
    for direction in range(DIRECTIONS):
        at = points[:, direction][:, None]
        out += np.maximum(np.maximum(low[:, direction] - at, at - high[:, direction]), 0) ** 2
    return out


@dataclass
class Cells:
    """The top of a kd-tree for vectors of one length: splits level by level, and the box of each cell."""

    longest: float
    parts: int  # cells that hold too many vectors are cut into so many parts
    directions: np.ndarray
    values: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of(cls, points: np.ndarray, count: int, longest: float) -> Cells:
        depth = min(max(math.ceil(math.log2(count / CELL_VECTORS)), 0), MAX_DEPTH) if len(points) else 0
        directions, values = np.zeros(2**depth - 1, np.int64), np.zeros(2**depth - 1)
        low, high, groups = np.full((1, DIRECTIONS), -np.inf), np.full((1, DIRECTIONS), np.inf), [points]
        for level in range(depth):
            first, halves = 2**level - 1, []
            low, high = np.repeat(low, 2, axis=0), np.repeat(high, 2, axis=0)
            for i, group in enumerate(groups):
                widest = int(np.argmax(np.ptp(group, axis=0))) if len(group) else 0
                value = float(np.median(group[:, widest])) if len(group) else 0.0
                directions[first + i], values[first + i] = widest, value
                high[2 * i, widest] = low[2 * i + 1, widest] = value
                right = group[:, widest] >= value
                halves += [group[~right], group[right]]
            groups = halves
        return cls(longest, math.ceil(count / CELL_VECTORS / 2**depth / 2), directions, values, low, high)

    def find(self, points: np.ndarray) -> np.ndarray:
        """The cell of each point."""
        at = np.zeros(len(points), np.int64)
        while len(self.values) and at[0] < len(self.values):
            at = 2 * at + 1 + (points[np.arange(len(at)), self.directions[at]] >= self.values[at])
        return at - len(self.values)


class Block:
    """The vectors of one cell as a kd-tree over their projected points.

    Equal vectors are searched as one, so the smallest of their numbers are
    found however many there are.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, longest: float) -> None:
        order = np.argsort(ids, kind="stable")
        vectors = vectors[order] + 0.0  # turns negative zeros, so that equal vectors have equal bytes
        raw = vectors.view(np.dtype((np.void, vectors.itemsize * vectors.shape[1]))).ravel()
        _, first, group, self.copies = np.unique(raw, return_index=True, return_inverse=True, return_counts=True)
        self.longest, self.vectors = longest, vectors[first]
        self.numbered = ids[order][np.argsort(group, kind="stable")]
        self.head = np.cumsum(self.copies) - self.copies
        self.smallest = self.numbered[self.head]
        self.second = self.numbered[np.minimum(self.head + 1, len(ids) - 1)]
        points = projected(self.vectors / longest)
        leaves = kd_leaves(points)
        width = max(len(leaf) for leaf in leaves)
        self.members = np.stack([np.pad(leaf, (0, width - len(leaf)), constant_values=-1) for leaf in leaves])
        self.low = np.stack([points[leaf].min(axis=0) for leaf in leaves])
        self.high = np.stack([points[leaf].max(axis=0) for leaf in leaves])

    def search(self, query_ids: np.ndarray, queries: np.ndarray, known: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
        """For each query the numbers and inner products of the best vectors found.

        ``known`` is the product that a vector has to reach to be of use. Short
        lists fill up with products of minus infinity.
        """
        lengths = np.linalg.norm(queries, axis=1)
        targets = projected(queries / lengths[:, None])
        enough = chi_squared_quantile(CONFIDENCE, DIRECTIONS)
        best = np.full((len(queries), wanted), -1)
        scores = np.full((len(queries), wanted), -np.inf)
        for begin in range(0, len(queries), QUERIES_AT_ONCE):
            now = np.arange(begin, min(begin + QUERIES_AT_ONCE, len(queries)))
            away = _away(targets[now], self.low, self.high)
            order = np.argsort(away, axis=1)
            active = np.arange(len(now))
            for step in range(0, len(self.members), LEAVES_AT_ONCE):
                worst = 2 - 2 * np.maximum(scores[now[active]].min(axis=1), known[now[active]]) / (self.longest * lengths[now[active]])
                active = active[away[active, order[active, step]] <= enough * worst]
                if not len(active):
                    break
                visited = self.members[order[active, step : step + LEAVES_AT_ONCE]].reshape(len(active), -1)
                product = np.matmul(self.vectors[visited], queries[now[active]][:, :, None])[:, :, 0]
                asked = query_ids[now[active]][:, None]
                product[(visited < 0) | ((self.smallest[visited] == asked) & (self.copies[visited] == 1))] = -np.inf
                together = np.concatenate([scores[now[active]], product], axis=1)
                found = np.concatenate([best[now[active]], visited], axis=1)
                numbers = np.where(self.smallest[found] == asked, self.second[found], self.smallest[found])
                top = largest(together, numbers, wanted)
                scores[now[active]] = np.take_along_axis(together, top, axis=1)
                best[now[active]] = np.take_along_axis(found, top, axis=1)
        exact = np.einsum("qnd,qd->qn", self.vectors[best], queries)
        exact[np.isneginf(scores)] = -np.inf
        copy = np.arange(min(wanted + 1, self.copies.max()))
        places = np.minimum(self.head[best][:, :, None] + copy, len(self.numbered) - 1)
        numbers = self.numbered[places].reshape(len(queries), -1)
        products = np.where(copy < self.copies[best][:, :, None], exact[:, :, None], -np.inf).reshape(len(queries), -1)
        products[numbers == query_ids[:, None]] = -np.inf
        top = np.lexsort((numbers, -products), axis=1)[:, :wanted]
        return np.take_along_axis(numbers, top, axis=1), np.take_along_axis(products, top, axis=1)


_ROW = "size int, cell int, part int, asks boolean, vec_id bigint, known double, embedding array<double>"
_NAMES = [field.split()[0] for field in _ROW.split(", ")]


def _rows(batch: pa.RecordBatch, at: np.ndarray, size: int, cell: np.ndarray, part: np.ndarray, asks: bool, known: np.ndarray) -> pa.RecordBatch:
    rows = batch.take(pa.array(at))
    columns = [np.full(len(at), size, np.int32), cell.astype(np.int32), part.astype(np.int32), np.full(len(at), asks)]
    return pa.RecordBatch.from_arrays([*map(pa.array, columns), rows.column("vec_id"), pa.array(known), rows.column("embedding")], _NAMES)


def _by_size(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    sizes = batch.column("size").to_numpy()
    for size in np.unique(sizes).tolist():
        at = np.flatnonzero(sizes == size)
        yield size, at, _vectors(pa.chunked_array([batch.column("embedding").take(pa.array(at))]))


def _settle(trees: dict[int, Cells]):
    """Give each vector its cell."""

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size, at, vectors in _by_size(batch):
                tree = trees[size]
                cell = tree.find(projected(vectors / tree.longest))
                part = batch.column("vec_id").to_numpy()[at] % tree.parts
                yield _rows(batch, at, size, cell, part, False, np.zeros(len(at)))

    return settle


def _ask(trees: dict[int, Cells], first: bool):
    """Send each query to its own cell first, and later to all others that could hold better vectors than it knows."""
    enough = chi_squared_quantile(CONFIDENCE, DIRECTIONS)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size, at, queries in _by_size(batch):
                tree, lengths = trees[size], np.linalg.norm(queries, axis=1)
                points = projected(queries / lengths[:, None])
                home, known = tree.find(points), np.full(len(at), -np.inf)
                visits = home[:, None] == np.arange(len(tree.low))
                if not first:
                    known = batch.column("known").to_numpy()[at]
                    worst = 2 - 2 * known / (tree.longest * lengths)
                    visits = ~visits & (_away(points, tree.low, tree.high) <= enough * worst[:, None])
                row, cell = np.nonzero(visits)
                for part in range(tree.parts):
                    yield _rows(batch, at[row], size, cell, np.full(len(row), part), True, known[row])

    return ask


def _visit(trees: dict[int, Cells], wanted: int):
    """Candidates from rows sorted by cell, the vectors of each cell before its queries."""

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, held, block = None, [], None
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in _NAMES[:4]], axis=1)
            edges = np.flatnonzero((np.diff(keys, axis=0) != 0).any(axis=1)) + 1
            for begin, end in zip([0, *edges], [*edges, len(keys)], strict=True):
                part = batch.slice(begin, end - begin)
                ids, vectors = part.column("vec_id").to_numpy(), _vectors(pa.chunked_array([part.column("embedding")]))
                *here, asks = keys[begin].tolist()
                if here != cell:
                    cell, held, block = here, [], None
                if not asks:
                    held.append((ids, vectors))
                    continue
                if held:
                    block, held = Block(*(np.concatenate(x) for x in zip(*held, strict=True)), trees[here[0]].longest), []
                if block is None:
                    continue
                known = part.column("known").to_numpy()
                numbers, scores = block.search(ids, vectors, known, wanted)
                row, column = np.nonzero((scores > -np.inf) & (scores >= known[:, None]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[row]), pa.array(numbers[row, column]), pa.array(scores[row, column])], ["query_id", "vec_id", "score"]
                )

    return visit


def usable(vector: Column) -> Column:
    """Whether a vector can be compared: present, without null or non-finite components, not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _prepared(vectors: DataFrame) -> DataFrame:
    embedding = F.col("embedding")
    rows = vectors.select(F.col("vec_id").cast("bigint"), embedding.cast("array<double>"))
    return rows.where(usable(embedding) & F.col("vec_id").isNotNull()).withColumn("size", F.size("embedding"))


def fitted_cells(vectors: DataFrame) -> dict[int, Cells]:
    """The top of the tree for every length of vector, fitted on a bounded sample."""
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x * x))
    sizes = vectors.groupBy("size").agg(F.count(F.lit(1)).alias("count"), F.max(norm).alias("longest")).collect()
    every = max(sum(r["count"] for r in sizes) // SAMPLE_VECTORS, 1)
    longest, large = {r["size"]: r["longest"] for r in sizes}, [r["size"] for r in sizes if r["count"] > CELL_VECTORS]

    def points(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size, at, own in _by_size(batch):
                found = pa.array(list(projected(own / longest[size])), pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(at), size, np.int32)), found], ["size", "point"])

    sample: dict[int, list] = {}
    if large:
        drawn = vectors.where(F.col("size").isin(large) & (F.pmod(F.xxhash64("vec_id"), F.lit(every)) == 0))
        for row in drawn.mapInArrow(points, "size int, point array<double>").collect():
            sample.setdefault(row["size"], []).append(row["point"])
    return {r["size"]: Cells.of(np.array(sample.get(r["size"], [])), r["count"], r["longest"]) for r in sizes}


def largest_inner_products(vectors: DataFrame, queries: DataFrame, wanted: int = NEIGHBOURS) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query the nearest vectors found, nearest first.

    Both inputs have ``vec_id`` and ``embedding``; further columns are ignored.
    A query does not find its own number. Vectors that are null, zero or hold
    null or non-finite components take no part, nor do those without a
    ``vec_id``. A query is compared with the vectors of its own length. Ties go
    to the smaller ``vec_id``. Rows that repeat count once.
    """
    # Of equal vectors no query needs more than the smallest numbers, so a very common one stays small.
    equal = Window.partitionBy("embedding").orderBy("vec_id")
    few = _prepared(vectors).withColumn("_place", F.dense_rank().over(equal)).where(F.col("_place") <= wanted + 1)
    known = stored(few.groupBy("embedding", "vec_id").agg(F.first("size").alias("size")), "vectors")
    trees = fitted_cells(known)
    placed = known.mapInArrow(_settle(trees), _ROW)
    asked = _prepared(queries).groupBy("vec_id").agg(F.min("embedding").alias("embedding")).withColumn("size", F.size("embedding"))
    asked = asked.where(F.col("size").isin(list(trees)))

    def visited(asking: DataFrame) -> DataFrame:
        rows = placed.unionByName(asking).repartition("size", "cell", "part")
        return rows.sortWithinPartitions(*_NAMES[:4]).mapInArrow(_visit(trees, wanted), "query_id bigint, vec_id bigint, score double")

    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")

    def nearest(found: DataFrame) -> DataFrame:
        return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= wanted)

    found = nearest(visited(asked.mapInArrow(_ask(trees, True), _ROW)))
    if any(len(tree.low) > 1 for tree in trees.values()):
        found = stored(found.drop("rank"), "nearest-in-cell")
        worst = found.groupBy("query_id").agg(F.count(F.lit(1)).alias("n"), F.min("score").alias("least"))
        reached = F.when(F.col("n") == wanted, F.col("least")).otherwise(F.lit(float("-inf")))
        again = asked.join(worst, F.col("vec_id") == F.col("query_id"), "left").select(
            "vec_id", "embedding", "size", F.coalesce(reached, F.lit(float("-inf"))).alias("known")
        )
        found = nearest(found.unionByName(visited(again.mapInArrow(_ask(trees, False), _ROW))))
    return found.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest vectors of every twentieth vector among all vectors."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return largest_inner_products(vectors, vectors.where(F.col("vec_id") % QUERY_EVERY == 0))
