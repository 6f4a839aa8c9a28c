"""Tests that the metric-space Jaccard join finds exactly the same links as a brute-force comparison."""

import random
from fractions import Fraction

import numpy as np
import pytest

from feedgauge import scratch
from feedgauge.llm import jaccard_regions, jaccard_space, queries
from feedgauge.llm.jaccard_join import (
    MIN_TASK_LOAD,
    drop_near_duplicates,
    similarity_classes,
)
from feedgauge.llm.ragged import Ragged
from tests.comparing import assert_same_rows, rows_of
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    random_words,
    read_sample_rows,
    split_words,
)


def reference_links(sets, threshold):
    def is_linked(left, right):
        overlap = len(left & right)
        return overlap > 0 and overlap >= threshold * (len(left) + len(right) - overlap)

    return [
        [j for j, right in enumerate(sets) if i != j and is_linked(left, right)]
        for i, left in enumerate(sets)
    ]


def reference_clusters(rows, shingle_size, threshold):
    def hash_shingles(words):
        return {
            hash(tuple(words[i : i + shingle_size]))
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }

    sets = [hash_shingles(split_words(text, lower=True)) for _, text in rows]
    links = reference_links(sets, threshold)
    for index, (doc_id, _) in enumerate(rows):
        component = [index]
        for node in component:
            component += set(links[node]) - set(component)
        min_doc_id = min(
            (rows[node][0] for node in component if rows[node][0] is not None),
            default=None,
        )
        yield doc_id, len(sets[index]), min_doc_id, len(links[index])


def make_chained_texts(seed, count, length):
    """Yield texts that each differ from the previous one by at most two words, so links form long chains."""
    rng = random.Random(seed)
    words = random_words(seed, length)
    for _ in range(count):
        for _ in range(rng.choice([0, 1, 1, 2])):
            words[rng.randrange(length)] = f"edit{rng.randrange(20)}"
        yield " ".join(words)


def make_clustered_sets(seed, num_clusters, cluster_size):
    """Generate clustered sets from one small universe, so rare elements cannot distinguish the clusters."""
    rng = random.Random(seed)
    centres = [set(rng.sample(range(60), 24)) for _ in range(num_clusters)]
    return [
        centre ^ set(rng.sample(range(60), rng.randrange(5)))
        for centre in centres
        for _ in range(cluster_size)
    ]


@pytest.mark.parametrize(
    "threshold",
    [Fraction(3, 10), Fraction(7, 10), Fraction(4, 5), Fraction(9, 10), Fraction(1)],
)
def test_voronoi_partitioning_preserves_all_links(threshold):
    sets = make_clustered_sets(1, 25, 8) + [
        set(range(start, start + 40)) for start in range(100, 250)
    ]
    ragged = Ragged(
        np.array([value for elements in sets for value in sorted(elements)]),
        np.array(list(map(len, sets))),
    )
    adjacency = jaccard_space.links(ragged, threshold)
    assert [np.flatnonzero(row).tolist() for row in adjacency] == reference_links(
        sets, threshold
    )


def test_clustering_handles_chains_ties_duplicates_and_edge_cases(spark):
    tie_words = [f"tie{i}" for i in range(12)]
    texts = [
        *make_chained_texts(1, 60, 70),
        *make_chained_texts(2, 40, 120),
        " ".join(tie_words),
        " ".join(tie_words[:11]),
        " ".join(tie_words[:10]),
    ]
    rows = (
        EDGE_CASE_ROWS
        + list(enumerate(texts))
        + [(None, texts[0]), (500, EDGE_CASE_ROWS[-2][1] + " more")]
    )
    clusters_df = similarity_classes(
        documents(spark, rows), shingle_words=3, threshold=0.9
    )
    assert_same_rows(
        rows_of(clusters_df.drop("text_hash", "is_first")),
        list(reference_clusters(rows, 3, Fraction(9, 10))),
    )


def test_links_are_counted_once_across_splits_and_tiles_without_broadcast(
    spark, monkeypatch
):
    original_split = jaccard_regions._split
    split_calls = []
    monkeypatch.setattr(
        jaccard_regions,
        "_split",
        lambda *args: split_calls.append(1) or original_split(*args),
    )
    monkeypatch.setattr(scratch, "BROADCAST_ROWS", -1)
    rows = [
        (doc_id, " ".join(map(str, elements)))
        for doc_id, elements in enumerate(make_clustered_sets(2, 10, 25))
    ]
    clusters_df = similarity_classes(
        documents(spark, rows), shingle_words=1, task_load=12 * MIN_TASK_LOAD
    )
    assert len(split_calls) > 1
    assert_same_rows(
        rows_of(clusters_df.drop("text_hash", "is_first")),
        list(reference_clusters(rows, 1, Fraction(4, 5))),
    )


def test_pages_sharing_a_template_are_compared_as_one_set(spark, monkeypatch):
    original_join = jaccard_regions._join_regions
    set_counts = []

    def spy_on_join(members_df, *args):
        set_counts.append(members_df.select("set_id").distinct().count())
        return original_join(members_df, *args)

    monkeypatch.setattr(jaccard_regions, "_join_regions", spy_on_join)
    # "a" pages link to each other, "b" pages link only through the unfilled template, and "c" pages do not link.
    templates = {kind: [f"{kind}{i}" for i in range(40)] for kind in "abc"}
    pages = [
        " ".join(
            [
                *templates[kind],
                *(f"{kind}-{page}-{field}" for field in range(num_fields)),
            ]
        )
        for kind, num_fields in zip("abc", (1, 8, 8))
        for page in (0, *range(100))
    ]
    rows = list(enumerate([*pages, " ".join(templates["b"])]))
    clusters_df = similarity_classes(documents(spark, rows))
    assert_same_rows(
        rows_of(clusters_df.drop("text_hash", "is_first")),
        list(reference_clusters(rows, 5, Fraction(4, 5))),
    )
    assert set_counts == [4]


def test_links_within_cluster_core_are_counted_without_pairwise_comparison(
    spark, monkeypatch
):
    original_join = jaccard_regions._join_regions
    core_counts = []

    def spy_on_join(members_df, *args):
        core_counts.append(
            members_df.where("is_core").select("set_id").distinct().count()
        )
        return original_join(members_df, *args)

    def make_near_duplicate(seed, num_edits):
        words = random_words(seed, 120)
        for _ in range(num_edits):
            words[rng.randrange(120)] = f"edit{rng.randrange(2)}"
        return " ".join(words)

    monkeypatch.setattr(jaccard_regions, "_join_regions", spy_on_join)
    # The first cluster has more distant near-duplicates outside its core; the second has only core members.
    rng = random.Random(4)
    texts = [
        make_near_duplicate(1, num_edits) for num_edits in [1, 2] * 120 + [3, 4, 5] * 15
    ] + [make_near_duplicate(2, 1) for _ in range(100)]
    rows = list(enumerate(texts))
    clusters_df = similarity_classes(
        documents(spark, rows), shingle_words=3, task_load=30 * MIN_TASK_LOAD
    )
    assert_same_rows(
        rows_of(clusters_df.drop("text_hash", "is_first")),
        list(reference_clusters(rows, 3, Fraction(4, 5))),
    )
    assert core_counts[0] > 200


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    text = " ".join(random_words(5, 100))
    docs_df = documents(
        spark,
        [
            *EDGE_CASE_ROWS,
            (None, text),
            (3, text),
            (2, f"{text} more"),
            (4, text.upper()),
            (5, ""),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = {*EDGE_CASE_ROWS, (2, f"{text} more"), (5, "")} - {(-5, "ONE two")}
    assert_same_rows(rows_of(deduplicated_df.select("doc_id", "text")), list(expected))


def test_query_matches_brute_force_comparison(spark, sample_folder):
    expected = reference_clusters(read_sample_rows(sample_folder), 3, Fraction(9, 10))
    assert_same_rows(
        rows_of(queries.near_duplicate_classes(spark, sample_folder)), list(expected)
    )
