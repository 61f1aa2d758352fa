"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The ASCII white space that separates words: space, tab, \n, \v, \f and \r.
ASCII_SPACE = " \t\n\x0b\x0c\r"


def text_or_empty(text: str | Column = "text") -> Column:
    """The text column with null read as the empty text."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only, leaving every other character as it is."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def join_by_id(docs: DataFrame, found: DataFrame, keys: dict[str, str], how: str) -> DataFrame:
    """Join ``found`` to ``docs`` on null-safe equality and drop its key columns.

    ``keys`` maps columns of ``docs`` to columns of ``found``.
    """
    condition = F.lit(True)
    for left, right in keys.items():
        condition &= docs[left].eqNullSafe(found[right])
    return docs.join(found, condition, how).drop(*[found[name] for name in keys.values()])
