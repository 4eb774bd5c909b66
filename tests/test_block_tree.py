"""Tests for tree reductions and prefix scans over block summaries."""

from itertools import accumulate

import pytest

from wardlens.operators import block_tree
from wardlens.operators.block_tree import (
    deserialize_summaries,
    reduce_blocks,
    scan_blocks,
    serialize_summaries,
)


@pytest.mark.parametrize("blocks", [[], [1], [0, 1, 2, 3, 5, 6, 7, 18, 19, 22]])
def test_tree_preserves_order_with_sparse_block_ids_and_respects_fan_in(
    spark, monkeypatch, blocks
):
    monkeypatch.setattr(block_tree, "FAN_IN", 3)
    labels = [f"<{block}>" for block in blocks]
    num_blocks = max(blocks, default=0) + 1
    summaries_df = spark.createDataFrame(
        serialize_summaries(dict(zip(blocks[::-1], labels[::-1])))
    )

    def merge(children):
        assert len(children) <= 3
        return "".join(children)

    def propagate_prefix(children, prefix):
        assert len(children) <= 3
        return list(accumulate(children[:-1], initial=prefix or ""))

    assert reduce_blocks(summaries_df, num_blocks, merge) == "".join(labels)
    prefixes = deserialize_summaries(
        scan_blocks(summaries_df, num_blocks, merge, propagate_prefix).toArrow()
    )
    assert prefixes == {
        block: "".join(labels[:index]) for index, block in enumerate(blocks)
    }
