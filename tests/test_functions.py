"""Test column expressions against Python's decimal and datetime implementations."""

from __future__ import annotations

from datetime import datetime, timezone
from decimal import Decimal, localcontext

import pyarrow as pa
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillage.functions.amounts import (
    add_exactly,
    divide_and_round,
    subtract_exactly,
    truncate_to_int,
)
from tillage.functions.text import clean_mobile, normalize_name, is_non_blank
from tillage.functions.times import utc_date, utc_hour, utc_month

AMOUNTS = st.integers(-(10**30), 10**30).map(
    lambda unscaled: Decimal(f"{unscaled}e-18")
)
INSTANTS = st.datetimes(
    datetime(1900, 1, 1), datetime(2200, 1, 1), timezones=st.just(timezone.utc)
)

few_examples = settings(max_examples=5, deadline=None, derandomize=True, database=None)


def evaluate(spark, expressions, **columns):
    return [
        tuple(row)
        for row in spark.createDataFrame(pa.table(columns))
        .select(*expressions)
        .collect()
    ]


@few_examples
@given(pairs=st.lists(st.tuples(AMOUNTS, AMOUNTS), min_size=30))
@example(
    pairs=[
        (Decimal("2.999999999999999999"), Decimal("1e-18")),
        (Decimal("-2147483648.9"), Decimal(0)),
    ]
)
def test_decimal_arithmetic_preserves_precision(spark, pairs):
    left, right = (
        pa.array(operands, pa.decimal128(38, 18)) for operands in zip(*pairs)
    )
    a, b = F.col("a"), F.col("b")
    with localcontext(prec=50):
        expected = [
            (x + y, x - y, int(x) if -(2**31) <= int(x) < 2**31 else None)
            for x, y in pairs
        ]
    assert (
        evaluate(
            spark,
            [add_exactly(a, b), subtract_exactly(a, b), truncate_to_int(a)],
            a=left,
            b=right,
        )
        == expected
    )


@few_examples
@given(instants=st.lists(INSTANTS, min_size=30))
@example(instants=[datetime(1969, 12, 31, 23, 59, 59, 999_999, timezone.utc)])
def test_timestamp_parts_are_extracted_in_utc(spark, instants):
    actual = evaluate(
        spark, [utc_date("at"), utc_hour("at"), utc_month("at")], at=instants
    )
    assert actual == [
        (instant.date(), instant.hour, f"{instant:%Y-%m}") for instant in instants
    ]


def test_divide_and_round_rounds_half_up(spark):
    mean = divide_and_round(F.col("total"), F.col("count"))
    assert evaluate(spark, [mean], total=[201, 1, 0], count=[200, 3, 5]) == [
        (1.01,),
        (0.33,),
        (0.0,),
    ]


def test_is_non_blank_trims_only_ascii_spaces(spark):
    actual = evaluate(
        spark, [is_non_blank("text")], text=[None, "", "  ", "\t", "\u00a0", " x"]
    )
    assert actual == [(None,), (False,), (False,), (True,), (True,), (True,)]


def test_clean_mobile_normalizes_to_ten_digits(spark):
    # Synthetic phone numbers.
    cases = {
        "+91 90000-00001": "9000000001",
        "09000000001": "9000000001",
        "9190000001": "9190000001",
        "91900000001": None,
        "0000000000": None,
        "\u0967" * 10: None,
        None: None,
    }
    assert evaluate(spark, [clean_mobile("text")], text=list(cases)) == [
        (value,) for value in cases.values()
    ]


def test_normalize_name_lowercases_and_strips_nicknames_parentheticals_and_punctuation(
    spark,
):
    # Synthetic names.
    cases = {
        " ASHA\u00a0 Rao. ": "asha rao",
        'Dev "D" Sen (jr)': "dev sen",
        "आशा राव": "आशा राव",
        " - ": None,
    }
    assert evaluate(spark, [normalize_name("text")], text=list(cases)) == [
        (value,) for value in cases.values()
    ]
