"""Distinct-count estimates.

Estimates use the DataSketches HLL sketch built into Spark
(``hll_sketch_agg``).  While a group holds few distinct values the sketch
keeps them as an exact list of coupons, so small groups come out exact;
larger groups get an estimate with relative standard error about
``1.04 / sqrt(2 ** lg_k)``.  Sketches aggregate partially on the map side
and can be stored and merged later (``hll_union_agg``).
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Smallest sketch size used, whatever error is asked for (relative error about 1.6 %).
MIN_LG_K = 12
MAX_LG_K = 21


def lg_k_for(rsd: float) -> int:
    """Sketch size (log2 of the bucket count) reaching relative error ``rsd``."""
    if rsd <= 0:
        raise ValueError("rsd must be positive")
    lg_k = max(MIN_LG_K, math.ceil(2 * math.log2(1.04 / rsd)))
    if lg_k > MAX_LG_K:
        raise ValueError(f"no sketch reaches relative error {rsd}; the least is {1.04 / 2 ** (MAX_LG_K / 2):.5f}")
    return lg_k


def distinct_estimate(col: Column | str, rsd: float = 0.05) -> Column:
    """Estimated number of distinct non-NULL values, as bigint."""
    c = F.col(col) if isinstance(col, str) else col
    hashed = F.when(c.isNotNull(), F.xxhash64(c))  # the sketch itself would leave out empty strings
    return F.hll_sketch_estimate(F.hll_sketch_agg(hashed, lg_k_for(rsd))).cast("bigint")
