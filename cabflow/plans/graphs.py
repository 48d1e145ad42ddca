"""Graph analytics over the zone flow graph of the trip fact.

Nodes are the zones of the lookup; a directed link u -> v carries the number
of fact trips from pickup zone u to drop-off zone v. The trips are reduced to
links by one map-side combined aggregation, so the graph's size is bounded by
zones x zones however many trips there are. The iterations then run as
DataFrame joins and aggregations over that small graph; every few rounds the
state is checkpointed into the shared checkpoint folder so lineage stays short
and a lost executor only repeats the last rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.functions.timestamps import micros_between
from cabflow.plans.models import fact_from_tables
from cabflow.session import shared_dir
from cabflow.sources import tables

DAMPING = 0.85
PAGERANK_TOLERANCE = 1e-12
MAX_ROUNDS = 500
MIN_LINK_TRIPS = 5


def zone_nodes(zones: DataFrame) -> DataFrame:
    """One row per zone id of the lookup."""
    return zones.select(F.col("locationid").cast("bigint").alias("id")).distinct()


def flow_links(fact: DataFrame) -> DataFrame:
    """Directed links (src, dst) with their trip count ``w``, self-links included."""
    return fact.groupBy(
        F.col("pickup_zone_id").alias("src"), F.col("dropoff_zone_id").alias("dst")
    ).agg(F.count(F.lit(1)).cast("double").alias("w"))


def _checkpoint(df: DataFrame) -> DataFrame:
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def pagerank(nodes: DataFrame, links: DataFrame, damping: float = DAMPING,
             tolerance: float = PAGERANK_TOLERANCE, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """PageRank with uniform teleport; a zone without out-links jumps to every zone.

    Every round moves rank along the real links only. What does not arrive
    anywhere sat on zones without out-links and is spread evenly. Rounds stop
    when no zone's rank moves by more than ``tolerance`` of its value; if
    ``max_rounds`` do not suffice, the job fails.
    """
    n = nodes.count()
    if not n:
        return nodes.select(F.col("id").alias("zone_id"), F.lit(0.0).alias("rank"))
    out_weight = links.groupBy("src").agg(F.sum("w").alias("out_w"))
    shares = _checkpoint(links.join(out_weight, "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("p")))
    ranks = nodes.select("id", F.lit(1.0 / n).alias("rank"))
    for _ in range(max_rounds):
        arriving = (
            ranks.join(shares, F.col("id") == F.col("src"))
            .groupBy(F.col("dst").alias("id"))
            .agg(F.sum(F.col("rank") * F.col("p")).alias("arriving"))
        )
        moved = _checkpoint(
            ranks.join(arriving, "id", "left").select(
                "id", F.col("rank").alias("before"), F.coalesce("arriving", F.lit(0.0)).alias("arriving")
            )
        )
        spread = 1 - moved.agg(F.sum("arriving")).first()[0]
        after = (1 - damping) / n + damping * (F.col("arriving") + spread / n)
        ranks = moved.select("id", after.alias("rank"))
        if moved.agg(F.max(F.abs(after - F.col("before")) / after)).first()[0] <= tolerance:
            return ranks.withColumnRenamed("id", "zone_id")
    raise RuntimeError(f"PageRank did not settle within {max_rounds} rounds")


def zone_flow_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank of every zone over the trip flow graph weighted by trip counts."""
    fact = fact_from_tables(spark, tables_dir)
    return pagerank(zone_nodes(tables.taxi_zones(spark, tables_dir)), flow_links(fact))


def undirected_links(links: DataFrame) -> DataFrame:
    """Both directions of every link between two different zones, once each."""
    pairs = links.where(F.col("src") != F.col("dst")).select("src", "dst")
    return pairs.unionByName(pairs.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def connected_components(nodes: DataFrame, links: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """Label every node with the smallest node id of its component.

    Each round a node takes the smallest label among itself and its
    neighbours, then jumps to its label's label (pointer jumping), which
    halves the remaining distance on long chains. Labels only shrink and
    always name a node of the same component, so the rounds stop once no
    label changes, with every label the component's minimum.
    """
    edges = _checkpoint(undirected_links(links))
    label = _checkpoint(nodes.select("id", F.col("id").alias("label")))
    for _ in range(max_rounds):
        offered = label.join(edges, label["id"] == edges["src"]).select(
            F.col("dst").alias("id"), "label"
        )
        least = offered.unionByName(label).groupBy("id").agg(F.min("label").alias("label"))
        hop = least.select(F.col("id").alias("via"), F.col("label").alias("via_label"))
        jumped = least.join(hop, least["label"] == hop["via"], "left").select(
            "id", F.least("label", F.coalesce("via_label", "label")).alias("label")
        )
        jumped = _checkpoint(jumped)
        changed = (
            jumped.alias("a").join(label.alias("b"), "id")
            .where(F.col("a.label") != F.col("b.label"))
            .limit(1)
            .count()
        )
        label = jumped
        if changed == 0:
            break
    else:
        raise RuntimeError(f"components did not settle within {max_rounds} rounds")
    sizes = label.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return label.join(sizes, "label").select(
        F.col("id").alias("zone_id"), F.col("label").alias("component_id"), "component_size"
    )


def zone_connected_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of the undirected zone graph in which a trip links its two zones."""
    fact = fact_from_tables(spark, tables_dir)
    return connected_components(zone_nodes(tables.taxi_zones(spark, tables_dir)), flow_links(fact))


def timed_links(fact: DataFrame, min_trips: int = MIN_LINK_TRIPS) -> DataFrame:
    """Links (src, dst) between different zones with the median microseconds of their trips.

    Equal durations are counted before the median is taken. Pairs with fewer
    than ``min_trips`` trips that end after they start have no link.
    """
    took = micros_between("pickup_datetime", "dropoff_datetime")
    counted = (
        fact.where((took > 0) & (F.col("pickup_zone_id") != F.col("dropoff_zone_id")))
        .groupBy(F.col("pickup_zone_id").alias("src"), F.col("dropoff_zone_id").alias("dst"), took.alias("_took"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    medians = counted.groupBy("src", "dst").agg(
        F.percentile("_took", 0.5, F.col("_n")).alias("time"), F.sum("_n").alias("_trips")
    )
    return medians.where(F.col("_trips") >= min_trips).select("src", "dst", "time")


def shortest_routes(links: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """(src, dst, time, links) of the quickest route between every two nodes that one joins.

    Of equally quick routes, that with the fewest links counts. Each round
    joins routes end to end, which doubles the number of links they can have,
    so the rounds stop soon after the longest is found. There are never more
    routes than pairs of nodes. Fails if ``max_rounds`` do not suffice.
    """
    # The routes are few and joining them makes many more, so their small partitions have to stay apart.
    parts = int(links.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    routes, before = _checkpoint(links.select("src", "dst", "time", F.lit(1).alias("links"))), None
    for _ in range(max_rounds):
        state = routes.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("src", "dst", "time", "links"))).first()
        if state == before:
            return routes
        before = state
        onward = routes.select(F.col("src").alias("dst"), F.col("dst").alias("end"), F.col("time").alias("_time"), F.col("links").alias("_links"))
        longer = routes.repartition(parts, "dst").join(onward.repartition(parts, "dst"), "dst").where(F.col("src") != F.col("end")).select(
            "src", F.col("end").alias("dst"), (F.col("time") + F.col("_time")).alias("time"), (F.col("links") + F.col("_links")).alias("links")
        )
        best = routes.unionByName(longer).groupBy("src", "dst").agg(F.min(F.struct("time", "links")).alias("_best"))
        routes = _checkpoint(best.select("src", "dst", "_best.time", "_best.links"))
    raise RuntimeError(f"routes did not settle within {max_rounds} rounds")


def zone_route_times(fact: DataFrame, min_trips: int = MIN_LINK_TRIPS) -> DataFrame:
    """Shortest travel time in seconds between any two zones, over other zones where that is quicker or the only way."""
    links = _checkpoint(timed_links(fact, min_trips))
    direct = links.select("src", "dst", (F.col("time") / 1e6).alias("direct_seconds"))
    return shortest_routes(links).join(direct, ["src", "dst"], "left").select(
        F.col("src").alias("pickup_zone_id"), F.col("dst").alias("dropoff_zone_id"),
        (F.col("time") / 1e6).alias("seconds"), "links", "direct_seconds",
    )


def run_zone_route_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zone_route_times(fact_from_tables(spark, tables_dir))
