"""Tests that license notices are detected regardless of position or formatting, without false positives."""

import re
from itertools import pairwise

import pytest

from feedgauge.llm import licenses, queries
from feedgauge.llm.license_notices import NOTICES, load_standard_templates
from feedgauge.llm.licenses import compute_num_bands, scan_licenses
from tests.building import make_df
from tests.comparing import rows_of, sorted_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, random_words, read_sample_rows

TEMPLATES = [(name, text) for name, notices in NOTICES.items() for text in notices]


def reference_words(text):
    return re.findall(r"[^\W_]+", text.lower())


def embed_in_random_text(text, word_offset):
    return " ".join(
        [*random_words(word_offset, word_offset), text, *random_words(1, 40)]
    )


def test_every_notice_is_detected_at_any_offset_and_outranks_similar_licenses(spark):
    cases = [
        (name, text, word_offset)
        for name, text in TEMPLATES
        for word_offset in (0, 1, 2, 203)
    ]
    rows = [
        (doc_id, embed_in_random_text(text, word_offset))
        for doc_id, (_, text, word_offset) in enumerate(cases)
    ]
    matches_df = scan_licenses(
        documents(spark, rows + EDGE_CASE_ROWS), load_standard_templates(spark)
    ).drop("text_hash")
    assert sorted_rows(matches_df) == [
        (doc_id, name, 1.0, start, start + len(reference_words(text)))
        for doc_id, (name, text, start) in enumerate(cases)
    ]


def test_scan_handles_edits_formatting_and_edge_cases_with_multi_block_index(
    spark, monkeypatch
):
    monkeypatch.setattr(licenses, "BROADCAST_ROWS", 200)
    # A synthetic notice with 20 shingles.
    words = [f"term{i}" for i in range(21)]
    templates = [("Own", " ".join(words))] * 2 + [
        ("Short", "all rights reserved"),
        ("Tiny", "two words"),
        ("No", None),
    ]
    rows = [
        (1, embed_in_random_text("\n * ".join(words).upper(), 7)),
        (
            2,
            embed_in_random_text(
                " ".join(words).replace("term5", "x").replace("term14", "y"), 9
            ),
        ),
        (
            3,
            embed_in_random_text(
                " ".join(words)
                .replace("term5", "x")
                .replace("term14", "y")
                .replace("term9", "z term9"),
                9,
            ),
        ),
        (4, " ".join([*words[:11], *random_words(4, 500), *words[10:]])),
        (5, "two words"),
        (6, "All rights reserved. " * 2000 + " ".join(words)),
        *[(None, "All rights reserved")] * 2,
    ]
    matches_df = scan_licenses(
        documents(spark, rows),
        make_df(spark, {"license": "string", "text": "string"}, templates),
    )
    assert sorted_rows(matches_df.select("doc_id", "license", "containment")) == [
        (None, "Short", 1.0),
        (1, "Own", 1.0),
        (2, "Own", 0.8),
        (6, "Own", 1.0),
        (6, "Short", 1.0),
    ]


@pytest.mark.parametrize("rows_per_band", [1, 2])
def test_num_bands_is_minimal_for_target_false_negative_rate(rows_per_band):
    num_bands = compute_num_bands(1e-6, 0.8, rows_per_band)
    band_miss_prob = 1 - 0.25**rows_per_band
    assert band_miss_prob**num_bands <= 1e-6 < band_miss_prob ** (num_bands - 1)


def test_query_matches_brute_force_comparison(spark, sample_folder):
    templates = [
        (name, set(pairwise(reference_words(text)))) for name, text in TEMPLATES
    ]
    doc_shingles = {
        doc_id: set(pairwise(reference_words(text)))
        for doc_id, text in read_sample_rows(sample_folder)
    }
    expected = {
        (doc_id, name)
        for doc_id in doc_shingles
        for name, shingles in templates
        if shingles <= doc_shingles[doc_id]
    }
    assert (
        set(
            rows_of(
                queries.license_matches(spark, sample_folder).select(
                    "doc_id", "license"
                )
            )
        )
        == expected
        != set()
    )
