"""Comma-joined list text, as carried by task criteria and order/payment id columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F



def split_list(c: Column) -> Column:
    """Split on commas and drop empty tokens, without trimming ("a, b" gives "a", " b").

    Null stays null; "," gives an empty array.
    """
    return F.filter(F.split(c, ",", -1), lambda x: x != F.lit(""))


def integer_list(tokens: Column) -> Column:
    """Tokens as longs; null if any token is not an integer (the caller flags it)."""
    return F.when(
        F.forall(tokens, is_integer_text),
        F.transform(tokens, lambda x: x.try_cast("long")),
    )


def is_integer_text(c: Column) -> Column:
    """Whether a text is a whole number that a bigint can hold."""
    return c.rlike(r"^-?\d+$") & c.try_cast("long").isNotNull()


def distinct_integers(c: Column) -> Column:
    """Distinct integer ids of a comma-joined list; tokens are trimmed, empty or non-integer ones ignored."""
    tokens = F.transform(F.split(c, ",", -1), lambda x: F.trim(x))
    ints = F.filter(tokens, lambda x: is_integer_text(x))
    return F.array_distinct(F.transform(ints, lambda x: x.cast("long")))
