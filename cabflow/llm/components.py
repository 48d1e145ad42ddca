"""Connected components of a link table that may have very large groups.

A round has two steps. In the first every node hands its larger neighbours to
its smallest neighbour, in the second its smaller ones. Both keep components
as they are, and together they turn each component into a star around its
smallest node in a few rounds. The smallest neighbour is an aggregation that
combines before the shuffle, so a node with very many links costs one row per
task. Its links then meet that one row in a join, which Spark splits over
several tasks where they are too many for one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.session import shared_dir

MAX_ROUNDS = 100


def _hand_over(links: DataFrame, larger: bool) -> DataFrame:
    """Re-link neighbours to the smallest one; links are (low, high) with low < high."""
    if larger:
        seen = links.unionByName(links.select(F.col("high").alias("low"), F.col("low").alias("high")))
        seen = seen.select(F.col("low").alias("node"), F.col("high").alias("other"))
    else:
        seen = links.select(F.col("high").alias("node"), F.col("low").alias("other"))
    least = seen.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
    # Adaptive execution splits a skewed join only if both sides come straight from a shuffle made for it.
    least = least.repartition(F.xxhash64("node"))
    joined = seen.join(least, "node")
    if larger:
        moved = joined.where(F.col("other") > F.col("node")).select("least", "other")
    else:
        own = least.select("least", F.col("node").alias("other"))
        moved = joined.select("least", "other").unionByName(own)
    return (
        moved.where(F.col("least") != F.col("other"))
        .select(F.col("least").alias("low"), F.col("other").alias("high"))
        .distinct()
    )


def component_labels(links: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """(node, component): the smallest node reachable, for every node that is not itself the smallest.

    ``links`` has two bigint columns in any order. Nodes without links do not
    appear. Each round is checkpointed into the shared folder. Raises an error
    if ``max_rounds`` do not suffice.
    """
    shared_dir(links.sparkSession)
    low, high = links.columns
    current = (
        links.where(F.col(low) != F.col(high))
        .select(F.least(low, high).alias("low"), F.greatest(low, high).alias("high"))
        .distinct()
        .checkpoint()
    )
    state = None
    for _ in range(max_rounds):
        current = _hand_over(_hand_over(current, larger=True), larger=False).checkpoint()
        # Links only ever move to smaller nodes, so equal sums mean that nothing moved.
        after = current.agg(
            F.count(F.lit(1)), F.sum(F.col("low").cast("decimal(38,0)")), F.bit_xor(F.xxhash64("low", "high"))
        ).first()
        if after == state:
            return current.select(F.col("high").alias("node"), F.col("low").alias("component"))
        state = after
    raise RuntimeError(f"components did not settle within {max_rounds} rounds")
