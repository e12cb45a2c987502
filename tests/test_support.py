"""Tests that ``assert_same_rows``, which most tests rely on, detects data and schema differences."""

import pyarrow as pa
import pytest

from tests.support.compare import assert_same_rows

NAN = float("nan")
ROWS = {"name": ["a", "a", None], "value": [1.0, NAN, None]}


def test_ignores_row_order_and_float_rounding_error():
    reordered = {"name": [None, "a", "a"], "value": [None, NAN, 1 + 1e-13]}
    assert_same_rows(pa.table(ROWS), pa.table(reordered))


@pytest.mark.parametrize(
    "change",
    [
        {"name": ["a", "A", None]},
        {"name": ["a", "a", "b"]},
        {"value": [1.001, NAN, None]},
        {"value": [1.0, None, None]},
        {"value": pa.array([1.0, NAN, None], pa.float32())},
        {"name": ["a", "a", "a", None], "value": [1.0, 1.0, NAN, None]},
        {"more": [1, 2, 3]},
    ],
)
def test_detects_value_schema_and_row_count_differences(change):
    with pytest.raises(AssertionError):
        assert_same_rows(pa.table(ROWS), pa.table(ROWS | change))
