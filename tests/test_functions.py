"""Column functions against exact Python arithmetic, on generated values."""

from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal, localcontext

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.functions.numeric import line_revenue, pct_of, round_ratio
from tallyspark.functions.text import UNICODE_WHITESPACE, strip_edges

money = st.decimals(min_value=Decimal("-99999999.99"), max_value=Decimal("99999999.99"), places=2)


def exact_half_away(num: Decimal, den: Decimal, places: int) -> Decimal:
    """num / den rounded half away from zero, with Python's decimal arithmetic."""
    q = Decimal(10) ** -places
    with localcontext() as ctx:
        ctx.prec = 80
        value = (abs(num) / abs(den)).quantize(q, rounding=ROUND_HALF_UP)
    return -value if (num < 0) != (den < 0) and value != 0 else value


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(money, money), min_size=1, max_size=30))
def test_percentages_round_half_away_from_zero_exactly(spark, pairs):
    schema = T.StructType([T.StructField("a", T.DecimalType(28, 2)), T.StructField("b", T.DecimalType(28, 2))])
    df = spark.createDataFrame(pairs, schema)
    got = [r[0] for r in df.select(pct_of(F.col("a"), F.col("b")).alias("p")).collect()]
    for (a, b), p in zip(pairs, got):
        if b == 0:
            assert p is None
        else:
            assert p == exact_half_away(a * 100, b, 1), (a, b, p)


@settings(max_examples=40, deadline=None)
@given(st.lists(st.tuples(st.integers(-100000, 100000), st.decimals(Decimal("0"), Decimal("9999"), places=3)),
                min_size=1, max_size=30))
def test_line_revenue_rounds_half_to_even(spark, lines):
    df = spark.createDataFrame([(q, float(p)) for q, p in lines], "q bigint, p double")
    got = [r[0] for r in df.select(line_revenue("q", "p")).collect()]
    for (q, p), r in zip(lines, got):
        assert r == (Decimal(q) * p).quantize(Decimal("0.01"), rounding=ROUND_HALF_EVEN)


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list("ab Zé") + list(UNICODE_WHITESPACE)), max_size=12),
                min_size=1, max_size=20))
def test_strip_edges_matches_python_strip(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(strip_edges("s")).collect()]
    assert got == [v.strip() for v in values]


def test_round_ratio_of_counts(spark):
    df = spark.createDataFrame([(1, 8), (3, 8), (-1, 8), (0, 5), (2, 0)], "a bigint, b bigint")
    got = [r[0] for r in df.select(round_ratio(F.col("a"), F.col("b"), 2, T.DecimalType(10, 2))).collect()]
    assert got == [Decimal("0.13"), Decimal("0.38"), Decimal("-0.13"), Decimal("0.00"), None]
