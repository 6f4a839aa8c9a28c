"""Tests that each pipeline stage's output feeds the next and that every query handles empty tables."""

from pathlib import Path

import numpy as np
import pytest

import corpus_pipeline
from feedgauge.llm import queries
from feedgauge.llm.tokenizing import load_tokenizer, resolve_tokenizer_path
from tests.comparing import sorted_records, rows_of
from tests.llm.corpora import EDGE_CASE_ROWS, documents, random_words, write_corpus

QUERIES = [
    queries.language_model_scores,
    queries.packed_pieces,
    queries.license_matches,
    queries.benchmark_overlaps,
    queries.token_file_index,
    queries.secret_findings,
    queries.near_duplicate_classes,
    queries.quality_verdicts,
    queries.quality_scores,
    queries.formatted_chats,
    corpus_pipeline.run,
]


def test_each_stage_removes_its_injected_cases_and_keeps_clean_documents(
    spark, tmp_path, output
):
    texts = {
        seed: ("$$$ " if seed % 4 == 0 else " ").join(random_words(seed, 150))
        for seed in range(100)
    }
    benchmark_text = " ".join(random_words(500, 30))
    good_ids = {seed for seed in texts if seed % 4}
    # The password is a fake test value.
    texts |= {
        101: texts[1],
        102: f"{texts[2]} wa",
        3: f"{texts[3]} {benchmark_text}",
        5: f"{texts[5]} password=madeup123",
    }
    labels = [(seed, int(seed in good_ids)) for seed in range(10, 90)]
    corpus_dir = write_corpus(
        tmp_path,
        documents=[*texts.items(), *EDGE_CASE_ROWS],
        labels=labels,
        benchmark=[(1, benchmark_text)],
    )
    pieces = sorted_records(
        corpus_pipeline.run(spark, corpus_dir, output).where("doc_id BETWEEN 0 AND 200")
    )

    stage_dfs = (
        spark.read.parquet(f"{output}/{name}") for name, _ in corpus_pipeline.STAGES[:3]
    )
    ids_by_stage = [set(dict(rows_of(stage_df))) & set(texts) for stage_df in stage_dfs]
    assert ids_by_stage == [good_ids | {101, 102}, good_ids, good_ids - {3}]
    tokenizer = load_tokenizer(resolve_tokenizer_path("byte_bpe_50k.json"))
    decoded = {
        piece["doc_id"]: tokenizer.decode(np.frombuffer(piece["ids"], "<u4")[:-1])
        for piece in pieces
    }
    assert decoded == {
        doc_id: texts[doc_id].replace("password=madeup123", "[REDACTED]")
        for doc_id in good_ids - {3}
    }
    assert not list(Path(spark.conf.get("spark.checkpoint.dir")).glob("jaccard-join-*"))


def test_redaction_updates_character_count(spark):
    # The password is a fake test value.
    docs_df = documents(spark, [(1, "password=madeup123"), (2, None)]).selectExpr(
        "*", "18L AS n_chars"
    )
    redacted_df = corpus_pipeline.redact_secrets(spark, docs_df, "unused")
    assert [(row["text"], row["n_chars"]) for row in sorted_records(redacted_df)] == [
        ("[REDACTED]", 10),
        (None, None),
    ]


@pytest.mark.parametrize("query", QUERIES)
def test_query_returns_no_rows_for_empty_tables(spark, tmp_path, query):
    assert rows_of(query(spark, write_corpus(tmp_path))) == []
