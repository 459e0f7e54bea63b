import csv
import io
from math import inf

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from metrogauge.functions import arithmetic, file_names, text
from metrogauge.functions.periods import quarters_to_months
from metrogauge.functions.prices import CPI_U, PriceIndex
from metrogauge.session import temporary_settings
from tests.builders import make_df


def values(spark, schema, rows, expression):
    return [row[0] for row in make_df(spark, schema, rows).select(expression).collect()]


@pytest.mark.parametrize("ansi", [True, False])
def test_divide_preserves_infinity_and_never_returns_nan(spark, ansi):
    cases = [
        (6, 3, 2),
        (5, 0, inf),
        (-5, 0, -inf),
        (5, -0.0, inf),
        (inf, 0, inf),
        (1, inf, 0),
    ]
    cases += [(0, 0, None), (inf, inf, None), (None, 0, None), (1, None, None)]
    with temporary_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        quotients = values(
            spark, "a double, b double, c double", cases, arithmetic.divide("a", "b")
        )
    assert quotients == [expected for _, _, expected in cases]


def test_median_of_odd_and_even_length_arrays(spark):
    rows = [([1],), ([1, 2],), ([1, 2, 9],), ([],)]
    assert values(spark, "a array<bigint>", rows, arithmetic.sorted_median("a")) == [
        1,
        1.5,
        2,
        None,
    ]


def test_parses_integers_and_returns_null_for_invalid_input(spark):
    cases = {
        "12": 12,
        "-7.0": -7,
        "007": 7,
        "9" * 18: int("9" * 18),
        "9" * 19: None,
        "1.5": None,
        "1,204": None,
    }
    cases |= {"+1": None, "": None, "5\n": None, " 5": None, "٣": None}
    assert values(
        spark, "t string, n bigint", list(cases.items()), text.whole_number("t")
    ) == list(cases.values())
    padded_rows = [("\t5.0 ",), ("\x0b5\x0c",)]
    assert values(
        spark, "t string", padded_rows, text.whole_number("t", allow_padding=True)
    ) == [5, 5]


@settings(max_examples=20, deadline=None, database=None, derandomize=True)
@given(
    records=st.lists(
        st.lists(st.text('a ,"\n\r\\é', max_size=5), min_size=2, max_size=5),
        min_size=3,
        max_size=12,
    ),
    quoting=st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_csv_round_trip(spark, records, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(records)
    parsed_col = F.transform(text.split_csv_records("t"), text.csv_fields)
    assert values(spark, "t string", [(buffer.getvalue(),)], parsed_col) == [records]


def test_large_csv_field_is_not_truncated(spark):
    field = 'a,"' * 200_000
    line = '1,"' + field.replace('"', '""') + '",2'
    assert values(spark, "t string", [(line,)], text.csv_fields("t")) == [
        ["1", field, "2"]
    ]


def test_unclosed_quote_affects_only_its_field(spark):
    assert values(spark, "t string", [('1,"cut,3',)], text.csv_fields("t")) == [
        ["1", "cut", "3"]
    ]


def test_area_id_and_metro_code_round_trip(spark):
    rows = [(42660, "C4266"), (70, "C0007"), (1234560, "C123456")]
    assert values(spark, "code bigint, area_id string", rows, file_names.area_id()) == [
        area_id for _, area_id in rows
    ]
    assert values(
        spark, "code bigint, area_id string", rows, file_names.metro_code()
    ) == [code for code, _ in rows]


def test_quarters_expand_to_months():
    assert quarters_to_months([4, 1, 1]) == [1, 2, 3, 10, 11, 12]
    with pytest.raises(ValueError, match="Quarters"):
        quarters_to_months([5])


def test_years_without_cpi_are_not_inflation_adjusted(spark):
    schema = "year int, wages bigint"
    rows = [(2014, 100), (2024, 100), (2030, 100)]
    assert values(spark, schema, rows, PriceIndex().restate("wages")) == [
        100 * (CPI_U[2024] / CPI_U[2014]),
        100,
        100,
    ]
    assert values(
        spark, schema, rows, PriceIndex({2014: 1.0, 2024: 0.0}).restate("wages")
    ) == [100, 100, 100]
    assert values(
        spark, schema, rows, PriceIndex({2014: 1, 2030: 4}, 2014).restate("wages")
    ) == [100, 100, 25]


def test_price_index_rejects_duplicate_years(spark):
    with pytest.raises(ValueError, match="one row per"):
        PriceIndex.from_table(
            make_df(spark, "year bigint, cpi double", [(2020, 1.0), (2020, 2.0)])
        )
