"""Priority merge of two sources that share a key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def priority_merge(primary: DataFrame, secondary: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """All primary rows plus the secondary rows whose key no primary row carries.

    Keys compare as raw values; secondary rows with a NULL key are dropped;
    repeats on either side stay. The primary keys are de-duplicated (with
    map-side partial aggregation) before the anti join, so a hot key costs
    one row on that side. Returns (merged, added secondary rows).
    """
    primary_keys = primary.select(key).where(F.col(key).isNotNull()).distinct()
    added = secondary.where(F.col(key).isNotNull()).join(primary_keys, key, "left_anti")
    merged = primary.unionByName(added.select(*primary.columns))
    return merged, added.select(*primary.columns)
