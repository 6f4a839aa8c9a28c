"""Test lookups in a count table whose shards are compacted into a few files."""

import numpy as np

from feedgauge.llm.count_tables import (
    SHARDS_PER_FILE,
    KeyCounts,
    CountTable,
    ShardRouting,
)


def test_compacting_shards_into_few_files_preserves_all_counts(tmp_path):
    num_shards = 2 * SHARDS_PER_FILE + 5
    staging_dir = str(tmp_path / "shards")
    keys = np.arange(400, dtype=np.uint64)[None]
    shard_sizes = [0] * num_shards
    shard_payloads = KeyCounts.summed(keys[:, :300], keys[:, :300] + 1).parcels(
        "words", ShardRouting(num_shards), sender=0
    )
    for row_index, shard in enumerate(shard_payloads["shard"].to_pylist()):
        shard_sizes[shard] = (
            KeyCounts.merged([shard_payloads.slice(row_index, 1)])
            .write(staging_dir, "words", shard)["entries"][0]
            .as_py()
        )
    table = CountTable(str(tmp_path / "model"), "words", shard_sizes)
    for first_shard in range(0, num_shards, SHARDS_PER_FILE):
        table.gather(staging_dir, first_shard)
    assert 0 in shard_sizes and len(list(tmp_path.glob("model/words/*"))) == 3
    assert table.look_up(keys).tolist() == [[*range(1, 301), *[0] * 100]]
