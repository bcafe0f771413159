"""Building blocks for reference SQL in the DuckDB dialect.

Several reports carry a reference SQL text next to their Spark plan. The texts
run in DuckDB over the raw tables (registered as views under their names) and
give an independent answer the tests compare the Spark result with. These
helpers spell the shared pieces once: strict time parsing, labels, and the
same exact rounding the Spark side uses.
"""

from __future__ import annotations

from cabstar.schema import (PAYMENT_TYPE_LABELS, RATE_CODE_LABELS, RAW_COLUMNS,
                            UNKNOWN_LABEL, WEEKDAY_NAMES)

TIME_REGEX = "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"


def parse_time(col: str) -> str:
    return (f"CASE WHEN length({col}) = 19 AND regexp_full_match({col}, '{TIME_REGEX}') "
            f"THEN try_strptime({col}, '%Y-%m-%d %H:%M:%S') END")


def label_case(col: str, labels: dict[int, str], default: str | None,
               null_label: str | None) -> str:
    null_text = "NULL" if null_label is None else f"'{null_label}'"
    whens = " ".join(f"WHEN {col} = {code} THEN '{label}'" for code, label in labels.items())
    default_text = "NULL" if default is None else f"'{default}'"
    return f"CASE WHEN {col} IS NULL THEN {null_text} {whens} ELSE {default_text} END"


def payment_label(col: str, null_label: str | None = None) -> str:
    return label_case(col, PAYMENT_TYPE_LABELS, UNKNOWN_LABEL, null_label)


def rate_label(col: str, null_label: str | None = None) -> str:
    return label_case(col, RATE_CODE_LABELS, UNKNOWN_LABEL, null_label)


def weekday_label(day_number: str) -> str:
    return label_case(day_number, WEEKDAY_NAMES, None, None)


def money(col: str) -> str:
    return f"CAST({col} AS DECIMAL(18,2))"


def money_sum(col: str) -> str:
    return f"sum({money(col)})"


def as_double(expr: str) -> str:
    return f"CAST({expr} AS DOUBLE)"


def ratio(num: str, den: str, places: int = 2) -> str:
    """Whole-number ``num / den`` rounded half away from zero to ``places``."""
    scale = 10 ** places
    n = f"(CAST({num} AS HUGEINT) * {scale})"
    d = f"CAST({den} AS HUGEINT)"
    return (f"CASE WHEN {d} <> 0 THEN CAST((CASE WHEN ({n} < 0) <> ({d} < 0) THEN -1 ELSE 1 END)"
            f" * ((2 * abs({n}) + abs({d})) // (2 * abs({d}))) AS DOUBLE) / {scale} END")


def cents(total: str) -> str:
    return f"({total} * 100)"


def money_mean(col: str, places: int = 2) -> str:
    return ratio(cents(money_sum(col)), f"(count({col}) * 100)", places)


def percent(part: str, whole: str, places: int = 2) -> str:
    return ratio(f"({part}) * 100", whole, places)


def money_percent(part: str, whole: str, places: int = 2) -> str:
    return ratio(f"{cents(part)} * 100", cents(whole), places)


def round_value(expr: str, places: int = 2) -> str:
    return f"CAST(round(CAST({expr} AS DECIMAL(38,10)), {places}) AS DOUBLE)"


def _parsed_columns() -> str:
    cols = []
    for c in RAW_COLUMNS:
        cols.append(f"{parse_time(c)} AS {c}" if c.endswith("_datetime") else c)
    return ",\n    ".join(cols)


def _wide_columns() -> str:
    both_times = "tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL"
    pickup_pair = "pickup_latitude IS NOT NULL AND pickup_longitude IS NOT NULL"
    dropoff_pair = "dropoff_latitude IS NOT NULL AND dropoff_longitude IS NOT NULL"
    masked = {
        "tpep_pickup_datetime": both_times, "tpep_dropoff_datetime": both_times,
        "pickup_longitude": pickup_pair, "pickup_latitude": pickup_pair,
        "dropoff_longitude": dropoff_pair, "dropoff_latitude": dropoff_pair,
    }
    cols = [f"CASE WHEN {masked[c]} THEN {c} END AS {c}" if c in masked else c
            for c in RAW_COLUMNS]
    cols.append(f"{rate_label('ratecodeid')} AS rate_code_name")
    cols.append(f"{payment_label('payment_type')} AS payment_type_name")
    return ",\n    ".join(cols)


def wide_trips_cte(source: str = "taxi_trips") -> str:
    """Staged trips (times parsed, exact repeats removed) and the wide trip rows
    derived from them, as common table expressions named ``staged`` and
    ``wide`` over the raw rows of ``source``. There is no trip_id: it is free
    by design."""
    return f"""WITH parsed AS (
  SELECT
    {_parsed_columns()}
  FROM {source}),
staged AS (SELECT DISTINCT * FROM parsed),
wide AS (
  SELECT
    {_wide_columns()}
  FROM staged)
"""


# The wide trip rows of the raw ``taxi_trips`` table; queries append a SELECT.
WIDE_TRIPS_CTE = wide_trips_cte()
