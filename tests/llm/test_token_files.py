"""Tests that word-by-word encoding matches the tokenizer and that token IDs round-trip through token files."""

import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import pre_tokenizers

from feedgauge.llm import queries, tokenizing
from feedgauge.llm.token_files import Shard, read_token_files, write_token_files
from feedgauge.llm.tokenizing import (
    CachingEncoder,
    load_tokenizer,
    resolve_tokenizer_path,
)
from tests.comparing import sorted_records, rows_of, sorted_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, random_words, read_sample_rows

TOKENIZER_FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]
TEXT_FRAGMENTS = [
    *" \n\t\r.,'!<|=aZs1éΣİ😀\x00\x1c\x85\xa0̸́ 　￿",
    " ",
    " the",
    "'ll",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=TOKENIZER_FILES)
def both_ways(request):
    return CachingEncoder(resolve_tokenizer_path(request.param)), load_tokenizer(
        resolve_tokenizer_path(request.param)
    )


def assert_same_ids(encoder, tokenizer, texts):
    ids = encoder.encode(pa.array(["sliced off", *texts]).slice(1), 7)
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 7] for text in texts
    ]
    assert [ids[row].tolist() for row in range(len(ids))] == expected


@settings(max_examples=400, deadline=None)
@example(["\n\n", "", ".", "end  ", "next"])
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_fragment_encoding_matches_full_text_encoding(both_ways, texts):
    assert_same_ids(*both_ways, texts)


def test_cache_eviction_does_not_change_token_ids(both_ways, monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_FRAGMENTS", 50)
    for seed in range(3):
        assert_same_ids(*both_ways, [" ".join(random_words(seed, 2000))])


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding(tmp_path):
    tokenizer = load_tokenizer(resolve_tokenizer_path(TOKENIZER_FILES[0]))
    path = str(tmp_path / "prefixing.json")
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(path)
    assert_same_ids(CachingEncoder(path), tokenizer, ["Some words, and\nmore."])


@pytest.mark.parametrize(("end_id", "width"), [(1, 2), (70_000, 4)])
def test_edge_case_rows_round_trip_in_order_across_shards(spark, output, end_id, width):
    rows = EDGE_CASE_ROWS + [
        (seed, " ".join(random_words(seed, 30))) for seed in range(30)
    ]
    path = resolve_tokenizer_path(TOKENIZER_FILES[0])
    write_token_files(documents(spark, rows), output, path, end_id=end_id, shards=5)
    stored_rows = sorted(
        rows_of(read_token_files(spark, output)), key=lambda row: row[1]
    )
    doc_ids, starts, lengths, buffers = zip(*stored_rows)
    ids = [np.frombuffer(buffer, "<u4").tolist() for buffer in buffers]
    tokenizer = load_tokenizer(path)

    decoded = [
        (doc_id, tokenizer.decode(doc_tokens[:-1]))
        for doc_id, doc_tokens in zip(doc_ids, ids)
    ]
    assert sorted(decoded, key=repr) == sorted(
        ((doc_id, text or "") for doc_id, text in rows), key=repr
    )
    assert {doc_tokens[-1] for doc_tokens in ids} == {end_id}
    assert list(doc_ids) == [*sorted(doc_ids[:-2]), None, None]
    assert list(starts) == [0, *accumulate(lengths[:-1])]
    assert sum(
        file.stat().st_size for file in Path(output).glob("*.tokens")
    ) == width * sum(lengths)

    manifest = sorted_records(spark.read.parquet(f"{output}/manifest"))
    assert len(manifest) == 5
    for entry in manifest:
        assert (
            Shard.open(output, entry["shard"], entry["dtype"])[0].tolist()
            == ids[entry["doc_base"]]
        )
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, rows), output, path, end_id=end_id)


def test_ignores_orphaned_files_from_failed_tasks(spark, output):
    Path(output).mkdir()
    Path(output, "shard-000000-lost.tokens").write_bytes(b"torn on purpose")
    write_token_files(
        documents(spark, [(None, None)]),
        output,
        resolve_tokenizer_path(TOKENIZER_FILES[0]),
        end_id=1,
    )
    assert rows_of(read_token_files(spark, output)) == [(None, 0, 1, b"\x01\0\0\0")]


def test_query_matches_reference_tokenizer(spark, sample_folder):
    doc_ids, texts = zip(*sorted(read_sample_rows(sample_folder)))
    encodings = load_tokenizer(
        resolve_tokenizer_path(TOKENIZER_FILES[1])
    ).encode_batch_fast(texts, add_special_tokens=False)
    ids = [np.array([*encoding.ids, 1], "<u4") for encoding in encodings]
    expected = zip(
        doc_ids,
        accumulate(map(len, ids), initial=0),
        map(len, ids),
        map(zlib.crc32, ids),
    )
    assert sorted_rows(queries.token_file_index(spark, sample_folder)) == list(expected)
