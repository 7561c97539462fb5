"""Connected components, and the who-rated-whom graph they are used on.

Components are found by contraction: every node moves to the smallest node
in its neighbourhood, in an order given by a hash, and links are renamed to
the nodes' new names. Links inside a component vanish, so the graph shrinks
by a constant factor a round and the rounds grow with the logarithm of its
size. Each round's tables are written to the shared folder, so lineage stays
short and a lost executor only costs the current round.

A hub -- a placeholder rater linked to a large share of all people -- is
reduced before the shuffle where its neighbours are aggregated, and split by
adaptive execution where links are renamed: no join needs all rows of a key
in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rungs.operators.pooling import join_group_totals
from rungs.session import last_stored_kept, stored


def rating_pairs(*stages: DataFrame) -> DataFrame:
    """Distinct (a, b) of person and rater; a missing side repeats the other."""
    pairs = None
    for stage in stages:
        p = stage.select(F.coalesce("person_id", "rater_id").alias("a"),
                         F.coalesce("rater_id", "person_id").alias("b"))
        pairs = p if pairs is None else pairs.unionByName(p)
    return pairs.where(F.col("a").isNotNull()).distinct()


def _ordered(name: str) -> Column:
    return F.struct(F.xxhash64(name).alias("h"), F.col(name).alias("id"))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node_id, component): the smallest node of each node's component.

    ``edges`` has columns ``a`` and ``b``; direction and repeats don't matter,
    and a node linked to itself alone is a component of its own.
    """
    with last_stored_kept(edges.sparkSession):
        edges = stored(edges.select("a", "b"), "edges")
        nodes = edges.select(F.explode(F.array("a", "b")).alias("node_id")).distinct()
        labels = nodes.withColumn("label", F.col("node_id"))
        links = stored(edges.where(F.col("a") != F.col("b")), "links")
        while not links.isEmpty():
            both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
            moves = both.groupBy("a").agg(F.min(_ordered("b")).alias("near")).select(
                F.col("a").alias("old"), F.least("near", _ordered("a"))["id"].alias("new"))
            moves = stored(moves, "moves")
            for side in ("a", "b"):
                links = links.join(moves, F.col(side) == F.col("old")) \
                    .withColumn(side, F.col("new")).drop("old", "new")
            links = stored(links.where(F.col("a") != F.col("b")).distinct(), "links")
            labels = labels.join(moves, F.col("label") == F.col("old"), "left").select(
                "node_id", F.coalesce("new", "label").alias("label"))
        labels = stored(labels, "labels")
        smallest = labels.groupBy("label").agg(F.min("node_id").alias("component"))
        return stored(labels.join(smallest, "label").select("node_id", "component"), "components")


def with_component_sizes(components: DataFrame) -> DataFrame:
    """Add ``size``: nodes in the node's component."""
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    sizes = sizes.withColumn("_n", F.col("size"))
    return join_group_totals(components, sizes, ["component"]).select(
        "node_id", "component", "size")
