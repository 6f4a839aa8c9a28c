"""An exact Jaccard self-join within regions, with bounded task size regardless of region size.

Regions are recursively split into Voronoi regions, first by Spark until they fit in a task and then within the task.
Pivots cannot split a dense cluster of near duplicates. However, all sets in its core (within half the radius of its
centre) match each other by the triangle inequality, so those links are counted without comparison. The cluster's
remaining pairs are compared in tiles.

A pair of sets may occur in several regions. To avoid double counting, replicas carry `tags` such that the pair shares
a tag in every occurrence but one, and only that occurrence is counted.
"""

from fractions import Fraction
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    ceil,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
)

from feedgauge.llm import jaccard_space
from feedgauge.llm.ragged import Ragged
from feedgauge.scratch import prepare_lookup_table, materialize_to_parquet


def count_links(
    members: DataFrame,
    sets: DataFrame,
    threshold: Fraction,
    task_load: int,
    work_dir: str,
) -> DataFrame:
    """Return partial link counts as `(set_id, anchor, links)`.

    Sets with the same anchor are connected, and summing `links` by set gives its total link count.

    `members` is `(region, set_id, copies, load, tags)` and `sets` is `(set_id, shingles)`. A link to a set is weighted
    by that set's `copies`. The result reads from intermediate tables written under `work_dir`.
    """
    partitioned = materialize_to_parquet(
        _split_large_regions(members, sets, threshold, task_load, work_dir),
        f"{work_dir}/divided",
    )
    regions, core_links = _count_core_links(partitioned, work_dir)
    return _join_regions(regions, sets, threshold, task_load).union(core_links)


def _split_large_regions(
    members: DataFrame,
    sets: DataFrame,
    threshold: Fraction,
    task_load: int,
    work_dir: str,
) -> DataFrame:
    """Repeatedly split regions that exceed `task_load`, as long as splitting saves enough comparisons.

    A region that remains oversized is a dense cluster, and members near its centre get a non-null `core`.
    """
    members = _with_region_load(members, f"{work_dir}/level-0")
    leaf_regions = []
    is_large = col("region_load") > task_load
    for level_dir in (f"{work_dir}/level-{depth}" for depth in count(1)):
        leaf_regions.append(
            members.where(~is_large).withColumn("core", lit(None).cast("long"))
        )
        if members.where(is_large).isEmpty():
            return reduce(DataFrame.unionByName, leaf_regions).where(
                "region_load > load"
            )
        children = materialize_to_parquet(
            _split(members.where(is_large), sets, threshold, task_load),
            f"{level_dir}/members",
        )
        children = _with_region_load(children, level_dir)
        cost_ratio = F.sum(
            col("load") / col("parent_load") * col("region_load") / col("parent_load")
        )
        split_decisions = children.groupBy("parent").agg(
            (cost_ratio <= jaccard_space.MAX_SPLIT_COST_RATIO).alias("pays")
        )
        with_decision = children.join(
            prepare_lookup_table(
                materialize_to_parquet(split_decisions, f"{level_dir}/verdicts")
            ),
            "parent",
        )
        unsplit = with_decision.withColumns(
            {"region": col("parent"), "region_load": col("parent_load")}
        )
        leaf_regions.append(
            unsplit.where("NOT pays AND NOT is_guest").select(*members.columns, "core")
        )
        members = with_decision.where("pays").select(members.columns)


def _with_region_load(members: DataFrame, work_dir: str) -> DataFrame:
    loads = materialize_to_parquet(
        members.groupBy("region").agg(F.sum("load").alias("region_load")),
        f"{work_dir}/loads",
    )
    return members.join(prepare_lookup_table(loads), "region")


def _split(
    members: DataFrame, sets: DataFrame, threshold: Fraction, task_load: int
) -> DataFrame:
    """Split each region into Voronoi regions, processing it in hash partitions of bounded size.

    All partitions of a region receive the same pivot candidates, so they select the same pivots.
    """
    num_parts = ceil(col("region_load") / task_load)
    member_hash = xxhash64("region", "set_id")
    passthrough_cols = ["region", "region_load", "set_id", "copies", "load"]
    candidates = (
        members.groupBy(
            "region", "region_load", pmod(member_hash, jaccard_space.NUM_PIVOTS)
        )
        .agg(min_by("set_id", member_hash).alias("set_id"))
        .select(
            "region", "set_id", explode(sequence(lit(0), num_parts - 1)).alias("part")
        )
    )

    def assign_cells(partition: pa.Table, candidate_table: pa.Table) -> pa.Table:
        if not len(partition):
            return pa.table({})
        pivots = Ragged.from_arrow(candidate_table.sort_by("set_id")["shingles"])
        shingle_sets = Ragged.from_arrow(partition["shingles"])
        radius = float(1 - threshold)
        primary_cells, membership = jaccard_space.voronoi_partition(
            shingle_sets, pivots, radius
        )
        centre, in_core = jaccard_space.core(shingle_sets, pivots, radius)
        core_ids = pa.array(np.repeat(centre.digests(), len(partition)), mask=~in_core)
        rows, cells = np.nonzero(membership)
        assigned = (
            partition.select([*passthrough_cols, "tags"])
            .append_column("core", core_ids)
            .take(rows)
        )
        return assigned.append_column("cell", pa.array(cells)).append_column(
            "is_guest", pa.array(cells != primary_cells[rows])
        )

    member_sets = sets.join(
        prepare_lookup_table(members, size("tags") + 1), "set_id"
    ).withColumn("part", pmod(member_hash, num_parts))
    candidate_sets = sets.join(prepare_lookup_table(candidates), "set_id").select(
        "region", "part", "set_id", "shingles"
    )
    schema = f"{' long, '.join(passthrough_cols)} long, tags array<long>, core long, cell long, is_guest boolean"
    cogrouped = member_sets.groupBy("region", "part").cogroup(
        candidate_sets.toDF(*candidate_sets.columns).groupBy("region", "part")
    )
    child_region = xxhash64("region", "cell")
    return cogrouped.applyInArrow(assign_cells, schema).select(
        col("region").alias("parent"),
        col("region_load").alias("parent_load"),
        "set_id",
        "copies",
        "load",
        "core",
        "is_guest",
        when(col("is_guest"), array_append("tags", child_region))
        .otherwise(col("tags"))
        .alias("tags"),
        child_region.alias("region"),
    )


def _count_core_links(members: DataFrame, work_dir: str) -> tuple[DataFrame, DataFrame]:
    """Return the members with `is_core` and their region's `core_load`, and `(set_id, anchor, links)` within cores.

    A set belongs to at most one core and is tagged with it in every region, so these links are not counted twice.
    """
    core_members = (
        members.where("core IS NOT NULL")
        .groupBy("set_id", "copies")
        .agg(F.min("core").alias("own_core"))
    )
    core_members = materialize_to_parquet(core_members, f"{work_dir}/inner")
    cores = core_members.groupBy("own_core").agg(
        F.min("set_id").alias("anchor"), F.sum("copies").alias("core_copies")
    )
    with_core_totals = core_members.join(
        prepare_lookup_table(materialize_to_parquet(cores, f"{work_dir}/cores")),
        "own_core",
    )
    tagged = members.join(
        prepare_lookup_table(core_members.drop("copies")), "set_id", "left"
    ).withColumns(
        {
            "tags": array_compact(array_append("tags", col("own_core"))),
            "is_core": expr("core = own_core"),
        }
    )
    loads = (
        tagged.where("is_core").groupBy("region").agg(F.sum("load").alias("core_load"))
    )
    with_core_load = tagged.join(
        prepare_lookup_table(materialize_to_parquet(loads, f"{work_dir}/core-loads")),
        "region",
        "left",
    )
    core_links = with_core_totals.selectExpr(
        "set_id", "anchor", "core_copies - copies AS links"
    ).where("links > 0")
    return with_core_load.fillna({"core_load": 0}), core_links


def _join_regions(
    members: DataFrame, sets: DataFrame, threshold: Fraction, task_load: int
) -> DataFrame:
    """Self-join each region or tile and return `(set_id, anchor, links)`.

    `anchor` is the smallest set id in the set's local component, and `links` is the number of rows it links to there.
    """
    num_outer_parts = ceil((col("region_load") - col("core_load")) / task_load)
    num_core_parts = ceil(col("core_load") / task_load)
    is_core = col("is_core")
    set_hash = xxhash64("set_id")
    # Core partitions are numbered last and are paired only with outer (non-core) partitions.
    partitioned = members.withColumns(
        {
            "part": when(
                is_core, num_outer_parts + pmod(set_hash, num_core_parts)
            ).otherwise(pmod(set_hash, num_outer_parts)),
            "meets": when(is_core, num_outer_parts).otherwise(
                num_outer_parts + num_core_parts
            ),
        }
    )
    part, other_part = col("part"), col("other")
    # Pairs within a partition are counted only in its diagonal tile.
    tags = when(part == other_part, col("tags")).otherwise(
        array_append("tags", xxhash64(part, "region"))
    )

    def join_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("set_id")
        adjacency = jaccard_space.links(Ragged.from_arrow(tile["shingles"]), threshold)
        deduplicated = adjacency & (
            jaccard_space.intersection_sizes(Ragged.from_arrow(tile["tags"])) == 0
        )
        ids = tile["set_id"].to_numpy()
        link_counts = deduplicated @ tile["copies"].to_numpy()
        result = pa.table(
            {
                "set_id": ids,
                "anchor": ids[jaccard_space.label_components(adjacency)],
                "links": link_counts,
            }
        )
        return result.filter(link_counts > 0)

    return (
        sets.join(
            prepare_lookup_table(partitioned.where("meets > 0"), size("tags") + 1),
            "set_id",
        )
        .withColumn("other", explode(sequence(lit(0), col("meets") - 1)))
        .withColumns(
            {
                "low": least(part, other_part),
                "high": greatest(part, other_part),
                "tags": tags,
            }
        )
        .select("region", "low", "high", "set_id", "copies", "tags", "shingles")
        .groupBy("region", "low", "high")
        .applyInArrow(join_tile, "set_id long, anchor long, links long")
    )
