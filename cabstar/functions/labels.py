"""Code-to-label expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cabstar.schema import (PAYMENT_TYPE_LABELS, RATE_CODE_LABELS, UNKNOWN_LABEL,
                            WEEKDAY_NAMES)


def _label(code: Column, labels: dict[int, str], default: str | None) -> Column:
    expr = None
    for value, label in labels.items():
        expr = F.when(code == value, label) if expr is None else expr.when(code == value, label)
    return expr.otherwise(F.lit(default))


def payment_type_name(code: str | Column) -> Column:
    """Label of a payment code; any other code, NULL included, is Unknown."""
    return _label(F.col(code) if isinstance(code, str) else code,
                  PAYMENT_TYPE_LABELS, UNKNOWN_LABEL)


def rate_code_name(code: str | Column) -> Column:
    """Label of a rate code; any other code, NULL included, is Unknown."""
    return _label(F.col(code) if isinstance(code, str) else code,
                  RATE_CODE_LABELS, UNKNOWN_LABEL)


def weekday_name(day_number: str | Column) -> Column:
    """English day name of Spark's dayofweek number (1 = Sunday)."""
    return _label(F.col(day_number) if isinstance(day_number, str) else day_number,
                  WEEKDAY_NAMES, None)
