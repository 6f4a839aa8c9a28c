"""Distributed connected components for graphs that are too large for one machine."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from feedgauge.scratch import materialize_to_parquet


def connected_components(edges: DataFrame, scratch_dir: str) -> DataFrame:
    """Compute `(node, group, degree)` using randomised contraction (Bögeholz, Brand and Todor, 2020).

    `edges` must be the materialized output of `to_undirected_edges`. The result reads from intermediate tables written
    under `scratch_dir`.

    Each step merges nodes into groups and keeps only the edges between groups. On average the graph shrinks by a
    constant factor per step regardless of topology, so even a long chain takes a logarithmic number of progressively
    cheaper steps. Each hash seed is used for two steps: a hub takes the minimum hash in its neighbourhood in the first,
    so all its neighbours merge into it in the second.
    """
    mappings = []
    while not mappings or not edges.isEmpty():
        step = len(mappings)
        mappings.append(
            materialize_to_parquet(
                _assign_min_hash_groups(edges, seed=step // 2),
                f"{scratch_dir}/groups-{step}",
            )
        )
        relabelled_edges = _relabel_nodes(
            _relabel_nodes(edges, "a", mappings[-1]), "b", mappings[-1]
        )
        edges = materialize_to_parquet(
            to_undirected_edges(relabelled_edges, "a", "b"),
            f"{scratch_dir}/edges-{step}",
        )
    components = mappings.pop()
    while mappings:
        components = _relabel_nodes(mappings.pop(), "group", components)
    return components


def to_undirected_edges(pairs: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Build distinct edges `(a, b)` with `a < b` from two columns, dropping self-loops and pairs with a null."""
    valid_pairs = pairs.where(col(src_col) != col(dst_col))
    return valid_pairs.select(
        least(src_col, dst_col).alias("a"), greatest(src_col, dst_col).alias("b")
    ).distinct()


def _assign_min_hash_groups(edges: DataFrame, seed: int) -> DataFrame:
    """Assign each node to a group identified by the node with the lowest hash among itself and its neighbours."""
    a_has_min_hash = xxhash64(lit(seed), "a") <= xxhash64(lit(seed), "b")
    endpoints = edges.select(
        explode(array("a", "b")).alias("node"),
        when(a_has_min_hash, col("a")).otherwise(col("b")).alias("lower"),
    )
    return endpoints.groupBy("node").agg(
        min_by("lower", xxhash64(lit(seed), "lower")).alias("group"),
        count("*").alias("degree"),
    )


def _relabel_nodes(df: DataFrame, node_col: str, groups: DataFrame) -> DataFrame:
    """Replace each node in `node_col` with its group, leaving unmatched nodes unchanged."""
    lookup = groups.select(
        col("node").alias(node_col), col("group").alias("replacement")
    )
    return (
        df.join(lookup, node_col, "left")
        .withColumn(node_col, coalesce("replacement", node_col))
        .drop("replacement")
    )
