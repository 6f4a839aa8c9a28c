"""Tests that HashArray lookups match a dictionary while using only a few bytes per entry."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedgauge.llm.hash_arrays import HashArray, concatenate

HASHES = (
    st.integers(0, 2**64 - 1) | st.integers(0, 40) | st.integers(2**64 - 40, 2**64 - 1)
)
COUNTS = st.tuples(st.integers(1, 2**50), st.integers(0, 3))


@settings(deadline=None, database=None)
@given(st.dictionaries(HASHES, COUNTS, min_size=1, max_size=80), st.lists(HASHES))
def test_exact_array_matches_dict_for_any_hash_distribution(entries, extra_keys):
    hashes = sorted(entries)
    array = HashArray.build(
        np.array(hashes, np.uint64),
        np.array([*map(entries.get, hashes)], np.uint64).T,
        exact=True,
    )
    lookup_keys = [
        *extra_keys,
        *((key + delta) % 2**64 for key in entries for delta in (-1, 0, 1)),
    ]
    assert array.look_up(np.array(lookup_keys, np.uint64), 2).tolist() == [
        list(entries.get(key, (0, 0))) for key in lookup_keys
    ]


@pytest.mark.parametrize(
    ("lowest", "highest"), [(0, 2**64 - 1), (2**63, 2**63 + 2**54)]
)
def test_truncated_hash_array_finds_all_keys_in_under_six_bytes_per_entry(
    tmp_path, lowest, highest
):
    rng = np.random.default_rng(0)
    hashes = np.unique(rng.integers(lowest, highest, 200_000, np.uint64))
    present, absent = hashes[::2], hashes[1::2]
    counts = rng.zipf(2, len(present)).astype(np.uint64)
    HashArray.build(present, counts[None], exact=False).write(str(tmp_path / "shard"))
    stored = HashArray.open(str(tmp_path / "shard"))
    assert len(stored.rare) > 0
    assert (stored.look_up(present, 1)[:, 0] == counts).all()
    assert not stored.look_up(absent, 1).any()
    assert stored.look_up(present[:0], 1).shape == (0, 1)
    assert (tmp_path / "shard").stat().st_size < 6 * len(present)


@pytest.mark.parametrize("exact", [True, False])
def test_concatenate_preserves_all_entries(tmp_path, exact):
    rng = np.random.default_rng(5)
    all_hashes = np.unique(rng.integers(0, 2**64, 200_000, np.uint64))
    hashes = all_hashes[1:-1:2]
    absent = np.append(all_hashes[::2], all_hashes[-1])
    counts = rng.zipf(1.3, (2, len(hashes))).astype(np.uint64)
    # The parts use different integer widths, and the first two have no rare rows.
    sources = [str(tmp_path / name) for name in "abcde"]
    for source, indices in zip(
        sources, np.split(np.arange(len(hashes)), [1, 200, 70_000, 70_300])
    ):
        HashArray.build(hashes[indices], counts[:, indices], exact=exact).write(source)
    concatenate(sources[1:4], str(tmp_path / "middle"))
    concatenate(
        [sources[0], str(tmp_path / "middle"), sources[4]], str(tmp_path / "whole")
    )
    combined = HashArray.open(str(tmp_path / "whole"))
    assert (combined.look_up(hashes, 2) == counts.T).all()
    assert not combined.look_up(absent, 2).any()
