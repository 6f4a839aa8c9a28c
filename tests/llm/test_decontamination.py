"""Test that spaced seeds find exactly the same overlaps as a brute-force search over all alignments."""

import random
import re
from itertools import combinations

import pytest

from feedgauge.llm import decontamination, queries
from feedgauge.llm.decontamination import SpacedSeeds, decontaminate, find_overlaps
from tests.comparing import assert_same_rows, rows_of, sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    random_words,
    read_sample_rows,
    table,
)


def reference_overlap(doc_words, item_words):
    """Return `(coverage, minimum substitutions)` by brute force, or None if there is no overlap."""
    window_size = min(13, len(item_words))
    padded = [None] * window_size + doc_words + [None] * window_size
    matches = {}
    for start in range(len(item_words) - window_size + 1):
        window = item_words[start : start + window_size]
        min_substitutions = min(
            sum(map(str.__ne__, window, map(str, padded[offset:])))
            for offset in range(len(doc_words) + window_size)
        )
        if min_substitutions <= 2 * window_size // 13:
            matches[start] = min_substitutions
    return (
        (len(matches) / (len(item_words) - window_size + 1), min(matches.values()))
        if matches and len(item_words) >= 8
        else None
    )


def test_matches_up_to_two_substitutions_but_not_three(spark):
    item = [f"word{i}" for i in range(13)]
    substitution_sets = [
        positions for count in range(4) for positions in combinations(range(13), count)
    ]
    rows = [
        (
            doc_id,
            " ".join(
                [
                    *random_words(doc_id, 5),
                    *(
                        "other" if i in positions else word
                        for i, word in enumerate(item)
                    ),
                ]
            ),
        )
        for doc_id, positions in enumerate(substitution_sets)
    ]
    overlaps = find_overlaps(
        documents(spark, rows), table(spark, "benchmark", [(1, " ".join(item))])
    )
    expected = [
        (doc_id, len(positions), 5, 18)
        for doc_id, positions in enumerate(substitution_sets)
        if len(positions) < 3
    ]
    assert (
        sorted_rows(
            overlaps.select("doc_id", "substitutions", "start_word", "end_word")
        )
        == expected
    )


@pytest.mark.parametrize("filter_bits", [256, 1 << 27])
def test_matches_brute_force_even_with_saturated_filter(
    spark, monkeypatch, filter_bits
):
    monkeypatch.setattr(decontamination, "_MOST_FILTER_BITS", filter_bits)
    rng = random.Random(1)
    items = [random_words(length, length, 30) for length in (5, 8, 9, 12, 13, 14, 30)]
    texts = [
        random_words(seed, seed % 3, 30)
        + [w if rng.random() > 0.12 else "x" for w in rng.choice(items)[seed % 2 :]]
        for seed in range(120)
    ]
    docs, benchmark = (
        [(row_id, " ".join(words)) for row_id, words in enumerate(corpus)]
        for corpus in (texts, items)
    )
    overlaps = find_overlaps(
        documents(spark, docs), table(spark, "benchmark", benchmark)
    )
    expected = [
        (doc_id, item_id, *overlap)
        for doc_id, words in enumerate(texts)
        for item_id, item in enumerate(items)
        if (overlap := reference_overlap(words, item))
    ]
    assert len(expected) > 40
    assert_same_rows(
        rows_of(overlaps.select("doc_id", "item_id", "coverage", "substitutions")),
        expected,
    )


def test_removes_only_contaminated_rows_regardless_of_id_case_and_punctuation(spark):
    item = "Which café in the old town opens before seven on a Sunday?"
    contaminated_rows = [
        (None, item),
        (-8, f"Q:“{item.upper().replace(' ', ', ')}”"),
        (1, item),
        (1, item),
    ]
    benchmark = table(
        spark, "benchmark", [(None, item), (None, item), (2, None), (3, ""), (4, "One")]
    )
    docs = documents(spark, EDGE_CASE_ROWS + contaminated_rows)
    clean_docs = decontaminate(docs, benchmark)
    assert clean_docs.columns == docs.columns
    assert_same_rows(rows_of(clean_docs.select("doc_id", "text")), EDGE_CASE_ROWS)


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss"):
        SpacedSeeds(masks=("111111",))


def test_benchmark_overlaps_query_finds_documents_containing_an_item(
    spark, sample_folder
):
    docs, items = (
        {
            key: " ".join(re.findall(r"\w+", text.lower()))
            for key, text in read_sample_rows(sample_folder, name)
        }
        for name in ("documents", "benchmark")
    )
    expected = {
        (doc_id, item_id)
        for doc_id in docs
        for item_id in items
        if items[item_id] in docs[doc_id]
    }
    assert (
        set(
            rows_of(
                queries.benchmark_overlaps(spark, sample_folder).select(
                    "doc_id", "item_id"
                )
            )
        )
        == expected
    )
