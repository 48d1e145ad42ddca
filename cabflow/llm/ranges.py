"""Near-duplicate vectors: an exact join of all vectors of one label within a distance.

Scaled to length one, vectors with a cosine of ``c`` lie ``sqrt(2 - 2c)``
apart, so a least cosine is a largest distance: the reach. A label with many
vectors is split into cells, one around each of its pivots, and a vector is at
home in the cell of the nearest pivot. Two vectors within reach of each other
can be at home in two cells. The line between them then crosses the plane
midway between the two pivots. By the triangle inequality both parts of the
line are no shorter than the distance of their end from that plane, so one of
the two vectors lies within half the reach of it. Copying each vector into the
cells whose planes are that near leaves no pair apart, and every cell is
compared by itself. How many copies that takes depends on the vectors: few
where they form clusters, many where they point everywhere.

Equal vectors travel as one, and a cell that is still large is compared in
blocks. A task returns one row for each of its vectors, never a list of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.llm.components import component_labels
from cabflow.llm.neighbours import usable
from cabflow.llm.simhash import local_roots
from cabflow.llm.texts import stored
from cabflow.sources.tables import read_table

LEAST_COSINE = 0.98
CELL_VECTORS = 4_096
MAX_PIVOTS = 4_096  # over all labels; this bounds what is sent to every task
BLOCK_VECTORS = 8_192
ROWS_AT_ONCE = 256
_SLACK = 1e-9


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)


def _scaled(vectors: np.ndarray) -> np.ndarray:
    """Divided by a power of two, which changes no digit, so that squares neither vanish nor overflow."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = _scaled(vectors)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def cells(vectors: np.ndarray, pivots: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
    """Home cell of each vector, and which cells it belongs to; all of length one."""
    near = vectors @ pivots.T
    home = near.argmax(axis=1)
    between = np.sqrt(np.maximum(2 - 2 * pivots @ pivots.T, 0))
    # The distance from the plane between two pivots is the difference of the products over the pivots' distance.
    ahead = near[np.arange(len(home)), home][:, None] - near
    return home, ahead <= reach / 2 * between[home] + _SLACK


def _assign(pivots: dict, reach: float):
    """Add the cells of each vector, its home first."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[list[int]] = [[0]] * batch.num_rows
            groups = np.array([str(g) for g in batch.column("kind").to_pylist()], dtype=object)
            for kind in set(groups) & pivots.keys():
                rows = np.flatnonzero(groups == kind)
                vectors = _unit(_matrix(batch.column("embedding").take(pa.array(rows))))
                for row, home, inside in zip(rows, *cells(vectors, pivots[kind], reach), strict=True):
                    found[row] = [int(home), *(int(c) for c in np.flatnonzero(inside) if c != home)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(found, pa.list_(pa.int32()))], [*batch.schema.names, "cells"]
            )

    return assign


def cosines(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left @ right.T / (np.linalg.norm(left, axis=1)[:, None] * np.linalg.norm(right, axis=1))


def _spanning_roots(count: int, rows: np.ndarray, columns: np.ndarray, near: np.ndarray) -> np.ndarray:
    """Smallest position in the component of each position, from a matrix of links.

    Each time, every row follows one link out of its component, so few rounds
    join even a dense group, and its links are never listed.
    """
    left = right = np.zeros(0, np.int64)
    while True:
        root = local_roots(count, left, right)
        leaving = near & (root[rows][:, None] != root[columns])
        some = np.flatnonzero(leaving.any(axis=1))
        if not len(some):
            return root
        left = np.concatenate([left, rows[some]])
        right = np.concatenate([right, columns[leaving[some].argmax(axis=1)]])


def _compare(least_cosine: float):
    def compare(key: tuple, table: pa.Table) -> pa.Table:
        cell, first, second = (k.as_py() for k in key[1:])
        vectors = _scaled(_matrix(table["embedding"].combine_chunks()))
        node, block, copies = (table[c].to_numpy() for c in ("node", "block", "copies"))
        lists = table["cells"].to_pylist()
        home = np.array([c[0] for c in lists])
        member = np.zeros((len(lists), max(map(max, lists)) + 1), bool)
        member[np.repeat(np.arange(len(lists)), list(map(len, lists))), np.concatenate(lists)] = True
        rows, columns = np.flatnonzero(block == first), np.flatnonzero(block == second)
        near = np.zeros((len(rows), len(columns)), bool)
        others = np.zeros(len(vectors), np.int64)
        for start in range(0, len(rows), ROWS_AT_ONCE):
            some = rows[start : start + ROWS_AT_ONCE]
            # A pair at home in two cells counts in the lower one, if that holds both vectors, else in the other.
            own, other = home[some][:, None], home[columns]
            in_lower = np.where(own <= other, member[columns][:, home[some]].T, member[some][:, other])
            counted = np.where(in_lower, np.minimum(own, other), np.maximum(own, other)) == cell
            found = (cosines(vectors[some], vectors[columns]) >= least_cosine) & counted & (some[:, None] != columns)
            near[start : start + ROWS_AT_ONCE] = found
            others[some] += found @ copies[columns]
            if first != second:
                others[columns] += copies[some] @ found
        root = _spanning_roots(len(vectors), rows, columns, near)
        linked = others > 0
        return pa.table({"node": node[linked], "others": others[linked], "root": node[root[linked]]})

    return compare


def vector_links(vectors: DataFrame, least_cosine: float = LEAST_COSINE) -> DataFrame:
    """(node, others, root): for each vector how many others it links with, and links that connect each group.

    ``vectors`` holds each different vector of a ``kind`` once, with a number
    ``node`` and how many ``copies`` it stands for. A vector may come in
    several rows, whose ``others`` add up. Vectors without links are left out.
    """
    spark, reach = vectors.sparkSession, float(np.sqrt(2 - 2 * least_cosine))
    total = vectors.count()
    # Each pivot stands for as many vectors, so their number stays below the limit.
    every = max(CELL_VECTORS, -(-total // (MAX_PIVOTS // 2)))
    large = vectors.groupBy("kind").count().where(F.col("count") > every).select("kind")
    drawn = F.pmod(F.xxhash64("node"), F.lit(every)) == 0
    pivots: dict[str, list] = {}
    for row in vectors.where(drawn).join(large, "kind").select("kind", "embedding").orderBy("kind", "node").collect():
        pivots.setdefault(str(row["kind"].asDict()), []).append(row["embedding"])
    known = {kind: _unit(np.array(rows, np.float64)) for kind, rows in pivots.items()}
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in vectors.schema)
    placed = stored(vectors.mapInArrow(_assign(known, reach), f"{fields}, cells array<int>"), "vector-cells")
    spread = placed.withColumn("cell", F.explode("cells"))
    sizes = spread.groupBy("kind", "cell").agg(F.ceil(F.count(F.lit(1)) / BLOCK_VECTORS).cast("int").alias("blocks"))
    block = F.pmod(F.hash("node"), F.col("blocks"))
    dealt = (
        spread.join(sizes, ["kind", "cell"])
        .withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns({"first": F.least("block", "other"), "second": F.greatest("block", "other")})
    )
    return dealt.groupBy("kind", "cell", "first", "second").applyInArrow(
        _compare(least_cosine), "node bigint, others bigint, root bigint"
    )


def near_duplicate_vectors(vectors: DataFrame, least_cosine: float = LEAST_COSINE) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors``.

    Vectors link when their ``label`` is equal and their cosine, in double
    precision, is at least ``least_cosine``. ``n_links`` counts the other
    vectors linked directly, ``component_id`` is the smallest ``vec_id`` that
    links lead to, and that vector is the one to keep. Vectors link with
    nothing if their label is null or they are null, zero or hold null or
    non-finite components or have no ``vec_id``, and never with vectors of
    another length. Each repeat of a row counts as one more vector, and
    different vectors under one ``vec_id`` report their links together.
    Further columns are ignored, and an empty table gives an empty result.
    """
    joins = usable(F.col("embedding")) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    rows = vectors.select(
        F.col("vec_id").alias("node"), "embedding",
        F.when(joins, F.struct("label", F.size("embedding").alias("size"))).alias("kind"),
        F.when(joins, F.xxhash64("label", "embedding")).otherwise(F.xxhash64("vec_id")).alias("fingerprint"),
    )
    repeated = rows.groupBy("fingerprint").count().where("count > 1").select("fingerprint", F.lit(True).alias("again"))
    marked = stored(rows.join(repeated, "fingerprint", "left").drop("fingerprint"), "vectors")
    several = marked.where("again and kind is not null").drop("again")
    single = marked.where("again is null or kind is null").drop("again").withColumn("copies", F.lit(1).cast("bigint"))
    groups = stored(
        several.groupBy("kind", "embedding").agg(F.min("node").alias("node"), F.count(F.lit(1)).alias("copies")),
        "equal-vectors",
    )
    links = stored(vector_links(single.where("kind is not null").unionByName(groups), least_cosine), "vector-links")
    found = (
        links.groupBy("node").agg(F.sum("others").alias("others"))
        .join(component_labels(links.select("node", "root")), "node", "left")
    )
    copies = several.withColumnRenamed("node", "vec_id").join(groups, ["kind", "embedding"])
    every = single.select(F.col("node").alias("vec_id"), "node", "copies").unionByName(copies.select("vec_id", "node", "copies"))
    component = F.coalesce("component", "node")
    return every.join(found, "node", "left").select(
        "vec_id",
        (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"),
    )


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate vectors among all embeddings."""
    return near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"))
