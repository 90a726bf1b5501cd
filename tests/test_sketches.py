"""Approximate jobs stay within their stated error bounds (checked against exact answers)."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, sf001):
    import os
    return os.path.join(os.path.dirname(sf001), request.param)


def _rank_ok(sorted_vals: np.ndarray, value: float, q: float, eps: float) -> bool:
    n = len(sorted_vals)
    below = np.searchsorted(sorted_vals, value, side="left")
    at_or_below = np.searchsorted(sorted_vals, value, side="right")
    return below / n <= q + eps and at_or_below / n >= q - eps and value in set(sorted_vals)


def test_heavy_hitters_on_a_skewed_column(spark):
    # A made-up column where one key holds a third of all rows.
    keys = np.concatenate([np.zeros(30000, dtype=np.int64), np.arange(60000, dtype=np.int64) % 97 + 1])
    df = spark.createDataFrame(pd.DataFrame({"k": keys})).repartition(8)
    from platepick.operators.sketches import heavy_hitters
    got = {r["k"]: r["estimate"] for r in heavy_hitters(df, "k").collect()}
    assert abs(got[0] - 30000) <= 0.001 * len(keys)
