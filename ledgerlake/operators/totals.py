"""Report totals over the rows a report returns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def report_totals(df: DataFrame, sums: dict[str, tuple[str, str]], count_as: str = "filas") -> DataFrame:
    """Exactly one row: the row count and, per output name, the sum of a column.

    ``sums`` maps output name -> (column, result type). Sums ignore NULL and are
    0 when there is no row, like a spreadsheet SUBTOTAL over a filtered table.
    """
    aggs = [F.count(F.lit(1)).alias(count_as)]
    for name, (column, dtype) in sums.items():
        aggs.append(F.coalesce(F.sum(column), F.lit(0)).cast(dtype).alias(name))
    return df.agg(*aggs)
