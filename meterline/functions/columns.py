"""Column helpers shared by the expression modules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pinned(df: DataFrame, keep: list[str], columns: dict[str, Column]) -> DataFrame:
    """Select ``keep`` plus derived ``columns`` computed behind a one-row ``explode``.

    Filters, join keys and lambda bodies that use the derived columns then
    read them instead of inlining their whole expressions, so each value is
    computed once per row.
    """
    packed = F.struct(*[expr.alias(name) for name, expr in columns.items()])
    out = df.select(*keep, F.explode(F.array(packed)).alias("__pinned"))
    return out.select(*keep, *[F.col(f"__pinned.{name}").alias(name) for name in columns])
