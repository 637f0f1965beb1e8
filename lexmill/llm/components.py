"""Connected components by randomised contraction (Bögeholz, Brand and Todor 2020)."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexmill.plans.lookups import lookup, lookup_each
from lexmill.plans.staging import checkpoint, stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the undirected edges ``(a, b)`` to its ``component``, identified by one of its nodes.

    Each iteration maps every node to the node with the smallest hash among itself and its neighbours, then rewrites
    the edges between those representatives. The graph is expected to shrink by a constant factor, so even long chains
    converge quickly. Only map-side partial aggregation and skew-safe joins are used, so high-degree nodes are safe.
    """
    edges = checkpoint(edges.select("a", "b"))
    mappings = []
    for iteration in count():
        endpoints = edges.select(F.explode(F.array("a", "b")).alias("node"), "a", "b")
        min_hash = F.least(
            *(F.xxhash64(endpoint, F.lit(iteration)) for endpoint in "ab")
        )
        representative = F.when(
            F.xxhash64("a", F.lit(iteration)) == min_hash, F.col("a")
        ).otherwise(F.col("b"))
        mappings.append(
            stage(
                endpoints.groupBy("node").agg(
                    F.min_by(representative, min_hash).alias("component")
                )
            )
        )
        endpoint_lookups = [
            (
                mappings[-1].select(
                    F.col("node").alias(endpoint),
                    F.col("component").alias(f"new_{endpoint}"),
                ),
                [endpoint],
            )
            for endpoint in "ab"
        ]
        contracted_edges = lookup_each(edges, endpoint_lookups).where(
            F.col("new_a") != F.col("new_b")
        )
        canonical_edges = contracted_edges.select(
            F.least("new_a", "new_b").alias("a"),
            F.greatest("new_a", "new_b").alias("b"),
        )
        edges = checkpoint(canonical_edges.distinct())
        if edges.isEmpty():
            break

    components = mappings.pop().frame
    for mapping in reversed(mappings):
        resolved = lookup(
            mapping.frame, components.toDF("component", "final"), "component", "left"
        )
        components = resolved.select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return components
