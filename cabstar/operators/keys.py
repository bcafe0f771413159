"""Surrogate keys.

Keys come from ``monotonically_increasing_id``: the task's partition number in
the upper bits and the row's position within the task in the lower bits. They
are unique within one evaluation without any coordination, shuffle or driver
round trip. They are not stable across evaluations, so every keyed table is
written once and read back before anything joins on its keys; a fact table
therefore always carries the keys its dimensions were stored with. A retried
task recomputes the same set of keys for its partition, and only one attempt's
files are committed, so retries cannot create duplicates.

Dimension rows get keys computed from their own values instead, so a trip's foreign
keys follow from the trip itself; see :func:`value_key`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_row_key(df: DataFrame, column: str) -> DataFrame:
    """Prefix ``df`` with a unique non-NULL bigint key column."""
    return df.select(F.monotonically_increasing_id().alias(column), *df.columns)


def with_offset_key(df: DataFrame, column: str, offset: int) -> DataFrame:
    """Like :func:`with_row_key`, with every key raised above ``offset``.

    Used when rows are appended to a table whose keys must stay unique: the
    new keys start after the largest key already stored.
    """
    return df.select((F.monotonically_increasing_id() + F.lit(offset + 1)).alias(column),
                     *df.columns)


def value_key(columns: Sequence[str]) -> Column:
    """A key between 0 and 2^62 computed from the values of ``columns``, NULLs included.

    Equal values always give the same key. Different ones may share a key, though hardly ever do:
    with 100 million of them, about one table in a thousand has such a pair.
    """
    return F.xxhash64(*columns, *(F.isnull(c) for c in columns)).bitwiseAND(F.lit(2 ** 62 - 1))
