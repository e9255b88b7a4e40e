"""Keep the latest version of every key.

A feed that re-sends records holds several versions of a key.  The latest
one is found with ``max(struct(version, other columns))`` per key: a single
aggregation whose partial (map-side) step already drops older versions before
the shuffle, and whose column list follows what the caller selected, so
Catalyst prunes everything else down to the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_LATEST = "__latest"


def latest_per_key(df: DataFrame, key: str | Sequence[str], version: str) -> DataFrame:
    """One row per key: the row with the greatest ``version``.

    Rows with the same key and version must be identical copies; among them
    any one is kept.  Rows whose version is NULL lose to any non-NULL version.
    Column names and order are those of ``df``.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in df.columns if c not in keys and c != version]
    latest = F.max(F.struct(F.col(version), *[F.col(c) for c in rest])).alias(_LATEST)
    return (
        df.groupBy(*keys)
        .agg(latest)
        .select(*[F.col(k) for k in keys], *[F.col(f"{_LATEST}.{c}").alias(c) for c in [version, *rest]])
        .select(*df.columns)
    )
