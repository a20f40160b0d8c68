"""Test corpus-wide counts against a pure-Python aggregation."""

from collections import Counter

import numpy as np
import pyarrow.compute as pc
import pytest

from tallygrid.llm import counting
from tallygrid.llm.arrays import mix64
from tallygrid.llm.counting import concat_totals, compress_ints, compute_global_counts
from tallygrid.storage.scratch import ScratchSpace
from tests.helpers import track_bytes_shuffled, create_df


def verify_and_measure_shuffle(spark, counts_by_block):
    """Assert that each block receives the expected global counts, and return the number of bytes shuffled."""
    rows = [
        (block, compress_ints(keys), compress_ints(counts))
        for block, (keys, counts) in counts_by_block.items()
    ]
    with ScratchSpace(spark, "counts") as scratch, track_bytes_shuffled(
        spark
    ) as shuffle_bytes:
        blocks_df = create_df(spark, "block bigint, keys binary, counts binary", rows)
        global_counts = compute_global_counts(
            blocks_df, counting._read_stored_counts, len(rows), scratch
        ).toArrow()
    expected = Counter(
        key
        for keys, counts in counts_by_block.values()
        for key in np.repeat(keys, counts).tolist()
    )
    for block, (keys, _) in counts_by_block.items():
        assert concat_totals(
            global_counts.filter(pc.field("block") == block)
        ).tolist() == [expected[key] for key in keys.tolist()]
    return sum(shuffle_bytes)


@pytest.mark.parametrize(
    "n_blocks", [4, 5, 20], ids=["one level", "two levels", "three levels"]
)
def test_each_block_receives_exact_global_counts_for_its_keys(
    spark, monkeypatch, n_blocks
):
    monkeypatch.setattr(counting, "FAN_IN", 4)
    rng = np.random.default_rng(0)
    block_keys = (mix64(rng.zipf(1.2, 1 + 300 * n)) for n in range(n_blocks))
    verify_and_measure_shuffle(
        spark,
        {
            block: np.unique(keys, return_counts=True)
            for block, keys in enumerate(block_keys, -2)
        },
    )


def test_each_key_is_shuffled_once_per_level(spark, monkeypatch):
    monkeypatch.setattr(counting, "FAN_IN", 4)
    block_keys = mix64(np.arange(160_000)).reshape(8, -1)
    counts_by_block = {
        block: np.unique(keys, return_counts=True)
        for block, keys in enumerate(block_keys)
    }
    assert verify_and_measure_shuffle(spark, counts_by_block) < 2.3 * block_keys.nbytes
