"""Small pieces that several corpus operators share."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A stored table of up to this many narrow rows (a few dozen bytes each) may be
# sent to every executor; larger ones are joined through a shuffle.
MAX_BROADCAST_ROWS = 200_000


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def evaluated_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, or null for a null value, with ``value`` computed once per row.

    An expression named inside a lambda is otherwise computed again for every
    element that the lambda sees, and one named in a condition once more.
    """
    return F.transform(F.array(value), lambda v: F.when(v.isNotNull(), use(v)))[0]


def text_key(text: Column) -> Column:
    """A 64-bit key of a text; null texts share one key."""
    return F.xxhash64(F.coalesce(text, F.lit("")), text.isNull())


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Mark a stored table for broadcasting if its row count is below the bound.

    Beyond the bound the table is returned as it is and Spark joins it through
    a shuffle; the result is the same.
    """
    return F.broadcast(table) if table.count() <= MAX_BROADCAST_ROWS else table


def drawn(df: DataFrame, most: int, *key: str) -> DataFrame:
    """About ``most`` rows of ``df``, or all if there are fewer, picked by a 63-bit hash of ``key``."""
    share = most / max(1, df.count())
    if share >= 1:
        return df
    return df.where(F.xxhash64(*key).bitwiseAND(2**63 - 1) < int(share * 2**63))
