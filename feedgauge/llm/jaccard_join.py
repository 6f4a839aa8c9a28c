"""An exact similarity join of documents in the metric space of their shingle sets (after Jacox and Samet, 2008).

Pivots partition the space into Voronoi regions, sets near a boundary are replicated across it, and regions are split
recursively until they are small. Unrelated texts are roughly equidistant, so each pivot only separates its own cluster,
and recursing from the whole corpus would need one level for every few clusters. The join therefore runs in stages:

1. Deduplicate identical sets, and prune sets that have too many unique shingles to match any other set.
2. Collapse sets of equal size that differ only in their unique shingles, such as templated pages, into a single
   point, since they are equidistant from every other set.
3. Assign points to many initial regions by their rarest shingles (prefix filtering), so any matching pair shares one.
4. Split these recursively into Voronoi regions and join within each, using `jaccard_regions`. Its tasks emit link
   counts and a spanning forest, never the pairs.
5. Merge the forests into connected components.

Shingles, sets and points are identified by 64-bit hashes.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    bit_xor,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    expr,
    greatest,
    isnull,
    lit,
    pmod,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from feedgauge.llm import jaccard_space
from feedgauge.llm.corpus import ROW_KEY, texts_with_hash, row_key_condition
from feedgauge.llm.jaccard_regions import count_links
from feedgauge.llm.words import split_words
from feedgauge.llm.workers import map_texts
from feedgauge.operators.graph import connected_components, to_undirected_edges
from feedgauge.scratch import (
    prepare_lookup_table,
    new_scratch_path,
    materialize_to_parquet,
    workspace,
)

# A set's load is its size, with this minimum, so capping a task's load bounds both its shingles and its pairs.
MIN_TASK_LOAD = 1024
# Extra fraction of shingles sampled for pruning, on top of `1 - threshold`. This affects only performance.
_SAMPLE_MARGIN = 0.125
# Roughly the number of sets that two rounds of pivot partitioning can separate.
_SETS_PER_INITIAL_REGION = 4 * jaccard_space.NUM_PIVOTS
_SOURCE_ID_EXPR = "xxhash64(doc_id, text_hash)"


def similarity_classes(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    task_load: int = 1024 * MIN_TASK_LOAD,
) -> DataFrame:
    """Cluster near duplicates and return `(doc_id, text_hash, n_shingles, component_id, n_links, is_first)` per row.

    A text's set is its distinct n-grams of `shingle_words` words after ASCII lowercasing; a shorter text is one
    shingle. Two rows are linked if their Jaccard similarity is at least `threshold`. `component_id` is the smallest id
    in the connected component, and `is_first` marks the rows with that id, breaking ties by text hash.

    Null texts and texts without words have no links. Duplicate rows link to each other. Rows with a null id are
    included, but `component_id` is null only if the component has no other id. Empty input gives empty output.
    `task_load` does not affect the result.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "the threshold must be above 0 and at most 1, and a shingle needs a word"
        )
    spark = docs.sparkSession
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    with workspace(spark, "jaccard-join") as work_dir:
        rows, candidates = _build_distinct_sets(
            docs, shingle_words, exact_threshold, work_dir
        )
        sets = materialize_to_parquet(
            _with_shingles(docs, candidates, shingle_words), f"{work_dir}/sets"
        )
        assignments = materialize_to_parquet(
            _assign_points_and_regions(sets, exact_threshold, work_dir),
            f"{work_dir}/located",
        )
        points = materialize_to_parquet(
            _aggregate_points(assignments, exact_threshold), f"{work_dir}/points"
        )
        link_counts = count_links(
            _build_initial_regions(points),
            sets.select("set_id", "shingles"),
            exact_threshold,
            task_load,
            work_dir,
        )
        connectivity = _compute_connectivity(points, link_counts, work_dir)
        return materialize_to_parquet(
            _assign_classes(rows, assignments, connectivity, work_dir),
            new_scratch_path(spark, "similarity-classes"),
        )


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one copy of the first row of each `similarity_classes` component, with all its columns."""
    classes = similarity_classes(docs, shingle_words=shingle_words, threshold=threshold)
    duplicate_counts = (
        classes.groupBy(*ROW_KEY, "is_first").count().where("NOT is_first OR count > 1")
    )
    duplicate_keys = materialize_to_parquet(
        duplicate_counts, new_scratch_path(docs.sparkSession, "duplicates")
    )
    unique_docs = docs.join(
        prepare_lookup_table(duplicate_keys),
        row_key_condition(docs, duplicate_keys),
        "left_anti",
    )
    repeated_keys = duplicate_keys.where("is_first")
    if repeated_keys.isEmpty():
        return unique_docs
    repeated_docs = docs.join(
        prepare_lookup_table(repeated_keys),
        row_key_condition(docs, repeated_keys),
        "left_semi",
    )
    return unique_docs.union(repeated_docs.dropDuplicates(["doc_id", "text"]))


def _build_distinct_sets(
    docs: DataFrame, width: int, threshold: Fraction, work_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the row-to-set mapping and the distinct candidate sets, each with its row count and one source row."""
    schema = "doc_id long, text_hash long, set_id long, n_shingles long, shingles array<long>"
    sampled = map_texts(
        texts_with_hash(docs),
        partial(_shingle_batch, width, 1 - threshold + _SAMPLE_MARGIN),
        schema,
    )
    with workspace(docs.sparkSession, "shingle-sample") as sample_dir:
        sampled = materialize_to_parquet(sampled, sample_dir)
        rows = materialize_to_parquet(sampled.drop("shingles"), f"{work_dir}/rows")
        unique_shingle_counts = (
            sampled.select("set_id", explode("shingles").alias("shingle"))
            .groupBy("shingle")
            .agg(F.min("set_id").alias("set_id"), F.max("set_id").alias("last"))
            .where("set_id = last")
            .groupBy("set_id")
            .agg(count("*").alias("own"))
        )
        max_overlap = col("n_shingles") - coalesce("own", lit(0))
        candidates = (
            rows.where("n_shingles > 0")
            .groupBy("set_id")
            .agg(
                *map(
                    expr,
                    [
                        "max(n_shingles) n_shingles",
                        "count(*) copies",
                        f"min({_SOURCE_ID_EXPR}) source",
                    ],
                )
            )
            .join(unique_shingle_counts, "set_id", "left")
            .where(_can_reach_threshold(max_overlap, threshold))
        )
        return rows, materialize_to_parquet(
            candidates.selectExpr("source", "set_id AS wanted", "copies"),
            f"{work_dir}/hopeful",
        )


def _with_shingles(docs: DataFrame, candidates: DataFrame, width: int) -> DataFrame:
    """Recompute the full shingle sets of the candidates, which is cheaper than storing them for every document."""
    source_docs = (
        texts_with_hash(docs)
        .withColumn("source", expr(_SOURCE_ID_EXPR))
        .join(prepare_lookup_table(candidates), "source")
    )
    schema = (
        "wanted long, copies long, set_id long, n_shingles long, shingles array<long>"
    )
    sets = map_texts(
        source_docs.select("wanted", "copies", "text"),
        partial(_shingle_batch, width, 1),
        schema,
    )
    return sets.where("set_id = wanted").drop("wanted").dropDuplicates(["set_id"])


def _assign_points_and_regions(
    sets: DataFrame, threshold: Fraction, work_dir: str
) -> DataFrame:
    """Return each set's `point`, its number of shingles shared with other sets, and its initial `regions`.

    This is prefix filtering. Every shingle in a matching pair's intersection is at least as frequent as the rarest
    one, so in both sets the running shingle count, in descending order of frequency, reaches the threshold by that
    shingle. Each shingle from there on maps to the region of the smallest set id containing it, which keeps the
    number of regions per cluster low.
    """
    postings = sets.select(
        "set_id", "copies", "n_shingles", explode("shingles").alias("shingle")
    )
    frequencies = postings.groupBy("shingle").agg(
        count("*").alias("holders"), F.min("set_id").alias("first_holder")
    )
    shared_shingles = materialize_to_parquet(
        frequencies.where("holders > 1"), f"{work_dir}/shared"
    )
    by_frequency_desc = Window.partitionBy("set_id").orderBy(
        desc("holders"), "first_holder"
    )
    region = pmod(
        xxhash64("first_holder"), lit(sets.count() // _SETS_PER_INITIAL_REGION + 1)
    )
    return (
        postings.join(shared_shingles.hint("shuffle_hash"), "shingle")
        .repartition("set_id")
        .groupBy("set_id", "copies", "n_shingles", "holders", "first_holder")
        .agg(count("*").alias("count"), bit_xor(xxhash64("shingle")).alias("digest"))
        .withColumn(
            "region",
            when(
                _can_reach_threshold(F.sum("count").over(by_frequency_desc), threshold),
                region,
            ),
        )
        .groupBy("set_id", "copies", "n_shingles")
        .agg(
            xxhash64(bit_xor("digest"), "n_shingles").alias("point"),
            F.sum("count").alias("n_shared"),
            array_sort(collect_set("region")).alias("regions"),
        )
        .where(size("regions") > 0)
    )


def _aggregate_points(assignments: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each point's representative set, its total row count, and whether its sets link to each other."""
    union_size = 2 * col("n_shingles") - col("n_shared")
    is_close = (
        col("n_shared") * threshold.denominator >= union_size * threshold.numerator
    )
    load = greatest("n_shingles", lit(MIN_TASK_LOAD))
    by_point = assignments.groupBy(
        "point", "regions", load.alias("load"), is_close.alias("is_close")
    )
    return by_point.agg(
        F.min("set_id").alias("set_id"), F.sum("copies").alias("copies")
    )


def _build_initial_regions(points: DataFrame) -> DataFrame:
    exploded = points.select("*", posexplode("regions").alias("earlier", "region"))
    return exploded.select(
        "region",
        "set_id",
        "copies",
        "load",
        F.slice("regions", 1, col("earlier")).alias("tags"),
    )


def _compute_connectivity(
    points: DataFrame, link_counts: DataFrame, work_dir: str
) -> DataFrame:
    """Return each point's count of linked rows in other points and, if there are any, its component id as `group`.

    Tasks have already merged their local components, so the only remaining edges connect anchors of the same set.
    """
    aggregates = (
        F.sum("links").alias("outside"),
        F.min("anchor").alias("node"),
        collect_set("anchor").alias("anchors"),
    )
    link_counts = materialize_to_parquet(
        link_counts.groupBy("set_id").agg(*aggregates), f"{work_dir}/linked"
    )
    anchor_edges = to_undirected_edges(
        link_counts.select("node", explode("anchors").alias("anchor")), "node", "anchor"
    )
    components = connected_components(
        materialize_to_parquet(anchor_edges, f"{work_dir}/bridges"), work_dir
    )
    connectivity = points.join(
        link_counts.join(components, "node", "left"), "set_id", "left"
    ).selectExpr(
        "point",
        "is_close",
        "copies AS point_copies",
        "coalesce(outside, 0) outside",
        "coalesce(`group`, node) `group`",
    )
    return materialize_to_parquet(connectivity, f"{work_dir}/reach")


def _assign_classes(
    rows: DataFrame, assignments: DataFrame, connectivity: DataFrame, work_dir: str
) -> DataFrame:
    set_links = assignments.join(
        prepare_lookup_table(connectivity), "point"
    ).selectExpr(
        "set_id",
        "coalesce(`group`, if(is_close, point, NULL)) AS `group`",
        "outside + if(is_close, point_copies - copies, 0) AS links",
    )
    sort_key = struct(isnull("doc_id").alias("is_unnamed"), *ROW_KEY)
    linked_sets = materialize_to_parquet(
        rows.where("n_shingles > 0")
        .groupBy("set_id")
        .agg(count("*").alias("copies"), F.min(sort_key).alias("first"))
        .join(set_links, "set_id", "left")
        .selectExpr(
            "set_id",
            "first",
            "coalesce(`group`, set_id) AS class",
            "copies - 1 + coalesce(links, 0) AS links",
        )
        .where("links > 0"),
        f"{work_dir}/accompanied",
    )
    representatives = materialize_to_parquet(
        linked_sets.groupBy("class").agg(F.min("first").alias("first")),
        f"{work_dir}/firsts",
    )
    first_key = coalesce("first", sort_key)
    return (
        rows.join(prepare_lookup_table(linked_sets.drop("first")), "set_id", "left")
        .withColumn("class", coalesce("class", "set_id"))
        .join(prepare_lookup_table(representatives), "class", "left")
        .select(
            *ROW_KEY,
            "n_shingles",
            first_key["doc_id"].alias("component_id"),
            coalesce("links", lit(0)).alias("n_links"),
            (first_key == sort_key).alias("is_first"),
        )
    )


def _can_reach_threshold(overlap: Column, threshold: Fraction) -> Column:
    """Return whether a set that shares `overlap` of its shingles could reach the threshold with another set."""
    return overlap * threshold.denominator >= col("n_shingles") * threshold.numerator


def _shingle_batch(
    width: int, share: float, batch: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Yield each text's set id and size, with the shingles that fall in the lowest `share` of the hash range."""
    words = split_words(pc.ascii_lower(batch["text"])).hashes()
    pad_lengths = np.where(words.lengths > 0, np.maximum(width - words.lengths, 0), 0)
    sets = words.padded(0, after=pad_lengths).ngrams(width).distinct()
    yield pa.record_batch(
        {
            **{name: batch[name] for name in batch.column_names if name != "text"},
            "set_id": sets.digests(),
            "n_shingles": sets.lengths,
            "shingles": sets.where(sets.values <= share * 2.0**64).to_arrow(),
        }
    )
