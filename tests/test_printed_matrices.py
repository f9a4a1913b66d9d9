"""Tests for serializing matrix text to its binary storage format. Inputs are synthetic and include edge cases."""

import tracemalloc

import numpy as np
import pytest

from foldgrade.functions.matrices import serialize_matrix_text
from foldgrade.operators.runs import pack_output
from foldgrade.session import create_small_df
from tests.support import assert_rows_equal, packed


@pytest.mark.parametrize(
    "printed",
    [
        "",
        " \n",
        "\t+1  1.\r\n.5\v-0\f007 \n",
        "1e-400 4.9e-324 2.2250738585072011e-308 1.7976931348623157E+308 9007199254740993",
        f"0.{'0' * 400}1e401",
        "nan inf -inf",
        "1_0\u00a0\u0663",
    ],
)
def test_number_formats_match_python_float_bit_for_bit(printed):
    assert serialize_matrix_text(printed) == packed(
        [float(token) for token in printed.split()]
    )


def test_long_decimals_are_rounded_correctly():
    rng = np.random.default_rng(0)
    values = rng.normal(size=20_000) * 10.0 ** rng.integers(-300, 300, 20_000)
    tokens = [
        f"{value:.{digits}e}"
        for value, digits in zip(values, rng.integers(0, 30, 20_000))
    ]
    assert serialize_matrix_text(" ".join(tokens)) == packed(
        [float(token) for token in tokens]
    )


def test_does_not_allocate_python_object_per_number():
    matrix_text = "12.25 " * 100_000
    serialized = serialize_matrix_text(matrix_text)
    tracemalloc.start()
    try:
        serialize_matrix_text(matrix_text)
        assert tracemalloc.get_traced_memory()[1] < 3 * len(serialized)
    finally:
        tracemalloc.stop()


def test_handles_null_empty_and_duplicate_outputs(spark):
    rows = [("a", None), ("b", ""), (None, "1"), (None, "1")]
    result_df = pack_output(
        create_small_df(spark, rows, "object_key STRING, stdout STRING")
    )
    assert_rows_equal(
        result_df, [("a", None), ("b", b""), (None, packed([1])), (None, packed([1]))]
    )
    with pytest.raises(ValueError):
        serialize_matrix_text("1 x")
