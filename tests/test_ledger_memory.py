"""Tests that the ledger's Python step streams batches instead of buffering a whole partition."""

import numpy as np
import pyarrow as pa

from closebook.operators import ledger


def test_compounding_large_partition_uses_bounded_memory():
    n_rows = 10_000
    baseline_bytes = pa.total_allocated_bytes()
    allocated_bytes = []

    def generate_batches():
        for _ in range(40):
            allocated_bytes.append(pa.total_allocated_bytes() - baseline_bytes)
            yield pa.record_batch(
                {
                    "is_first": np.arange(n_rows) % 10 == 0,
                    "opening_equity": pa.repeat(100.0, n_rows),
                    "is_rebalance": pa.repeat(True, n_rows),
                    **{
                        name: pa.repeat(0.0, n_rows)
                        for name in ("cost_bps", "closed_out")
                    },
                    "gain": pa.repeat(1.0, n_rows),
                    **{
                        name: pa.nulls(n_rows, pa.float64())
                        for name in ledger._LOT_COLUMNS
                    },
                }
            )

    total = sum(
        batch["pre_trade_value"].sum().as_py()
        for batch in ledger._compound_equity(generate_batches())
    )
    assert total == 40_000 * sum(100 * 2**n for n in range(1, 11))
    assert max(allocated_bytes) < 8e6
