"""Exact rounding against Python's decimal arithmetic on many random inputs."""

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cabstar.functions.numeric import money_mean, money_sum, round_half_away_ratio

CENTS = st.integers(min_value=-10**9, max_value=10**9)


def _half_away(num: int, den: int, places: int = 2) -> float:
    q = (Decimal(num) / Decimal(den)).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)
    return float(q)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**12, 10**12), st.integers(-10**6, 10**6)
                          .filter(lambda d: d != 0)), min_size=1, max_size=50))
def test_ratio_matches_decimal_rounding(spark, pairs):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r[0] for r in df.select(round_half_away_ratio(F.col("n"), F.col("d"))).collect()]
    assert got == [_half_away(n, d) for n, d in pairs]


@settings(max_examples=25, deadline=None)
@given(st.lists(CENTS, min_size=1, max_size=60))
def test_money_mean_matches_decimal_mean(spark, cents):
    df = spark.createDataFrame([(c / 100,) for c in cents], "x double")
    row = df.agg(money_sum("x").alias("s"), F.count("x").alias("n")) \
        .select(F.col("s").cast("double").alias("total"),
                money_mean(F.col("s"), F.col("n")).alias("mean")).first()
    assert row.total == float(Decimal(sum(cents)) / 100)
    assert row.mean == _half_away(sum(cents), 100 * len(cents))


def _brute_percentile(values, p):
    ordered = sorted(values)
    position = p * (len(ordered) - 1)
    lower, upper = int(position // 1), -int(-position // 1)
    if lower == upper:
        return ordered[lower]
    return (upper - position) * ordered[lower] + (position - lower) * ordered[upper]


@settings(max_examples=20, deadline=None)
@given(st.lists(st.integers(-500, 500).map(lambda c: c / 4), min_size=1, max_size=80))
def test_distributed_percentiles_match_a_sort(spark, values):
    from cabstar.operators.quantiles import exact_percentiles
    fractions = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99, 1.0]
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "x double").repartition(5)
    got = exact_percentiles(df, "x", fractions).first()["values"]
    expected = [_brute_percentile(values, p) for p in fractions]
    assert [round(g, 9) for g in got] == [round(e, 9) for e in expected]
