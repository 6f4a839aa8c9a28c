"""Tests that sequence packing preserves all tokens, respects capacity limits and leaves little unused space."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedgauge.llm import queries
from feedgauge.llm.packing import (
    BestFitPacker,
    assemble_sequences,
    pack_pieces,
    tokenize_into_pieces,
)
from feedgauge.llm.tokenizing import load_tokenizer, resolve_tokenizer_path
from tests.comparing import sorted_records, rows_of
from tests.llm.corpora import EDGE_CASE_ROWS, documents, random_words, read_sample_rows

NAME = "byte_bpe_50k.json"
CHOICES = ["norm", "dot"]


def reference_pieces(rows, max_tokens):
    texts = [text or "" for _, text in rows]
    encodings = load_tokenizer(resolve_tokenizer_path(NAME)).encode_batch_fast(
        texts, add_special_tokens=False
    )
    for (doc_id, _), encoding in zip(rows, encodings):
        ids = np.array([*encoding.ids, 0], "<u4")
        for piece_index, end in enumerate(reversed(range(len(ids), 0, -max_tokens))):
            start = max(end - max_tokens, 0)
            yield doc_id, piece_index, start, end - start, ids[start:end].tobytes()


def get_sequence_lengths(pieces):
    """Return the token count of each sequence, asserting that its pieces are contiguous."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == lengths[piece["sequence_id"]]
        lengths[piece["sequence_id"]] += piece["length"]
    return lengths


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 20), max_size=40),
    st.integers(1, 5),
    st.floats(0.1, 1),
    st.sampled_from(CHOICES),
)
def test_packer_respects_limits_and_opens_no_unnecessary_sequences(
    lengths, max_pieces, attention_budget, choose_by
):
    def fits(piece_lengths):
        return (
            sum(piece_lengths) <= 20
            and len(piece_lengths) <= max_pieces
            and sum(n * n for n in piece_lengths) <= attention_budget * 400
        )

    sequence_ids, _ = BestFitPacker(
        20, max_pieces, attention_budget, (1, 1, 1), choose_by
    ).place(np.array(lengths, int))
    sequences = [
        [
            n
            for n, assigned_id in zip(lengths, sequence_ids)
            if assigned_id == sequence_id
        ]
        for sequence_id in sorted(set(sequence_ids))
    ]
    assert all(fits(sequence) or len(sequence) == 1 for sequence in sequences)
    assert not any(
        fits([*earlier, max(sequence)])
        for i, sequence in enumerate(sequences)
        for earlier in sequences[:i]
    )


@pytest.mark.parametrize("choose_by", CHOICES)
def test_weights_select_among_candidate_sequences(choose_by):
    lengths = np.array([70, 40, 40, 10])
    token_packer, attention_packer = (
        BestFitPacker(100, weights=weights, choose_by=choose_by)
        for weights in ((1, 0, 0), (0, 0, 1))
    )
    assert token_packer.place(lengths)[0].tolist() == [0, 1, 1, 1]
    assert attention_packer.place(lengths)[0].tolist() == [0, 1, 1, 0]


def test_edge_case_rows_round_trip_across_multiple_pools(spark):
    rows = EDGE_CASE_ROWS + [
        (seed, " ".join(random_words(seed, seed))) for seed in range(60)
    ]
    pieces_df = tokenize_into_pieces(
        documents(spark, rows), resolve_tokenizer_path(NAME), end_id=0, max_tokens=64
    )
    packed_df = pack_pieces(
        pieces_df.selectExpr("*", "7 AS row", "'old' AS offset"),
        BestFitPacker(64),
        pool_size=200,
    )
    packed_pieces = sorted_records(packed_df)
    assert Counter(tuple(piece.values())[:5] for piece in packed_pieces) == Counter(
        reference_pieces(rows, 64)
    )
    assert max(get_sequence_lengths(packed_pieces).values()) == 64 and {
        piece["row"] for piece in packed_pieces
    } == {7}
    sequences = dict(
        rows_of(assemble_sequences(packed_df).select("sequence_id", "ids"))
    )
    assert all(
        sequences[piece["sequence_id"]].startswith(piece["ids"], 4 * piece["offset"])
        for piece in packed_pieces
    )


def test_query_sequence_count_is_within_one_percent_of_optimal(spark, sample_folder):
    packed_pieces = sorted_records(queries.packed_pieces(spark, sample_folder))
    expected = [
        (*piece[:4], zlib.crc32(piece[4]))
        for piece in reference_pieces(read_sample_rows(sample_folder), 2048)
    ]
    assert [tuple(piece.values())[:5] for piece in packed_pieces] == sorted(expected)
    lengths = get_sequence_lengths(packed_pieces)
    assert (
        max(lengths.values()) <= 2048
        and len(lengths) <= 1.01 * sum(lengths.values()) / 2048
    )
