"""Compare queries with Python reference implementations that are independent of their SQL."""

import pytest

from tests.helpers import assert_same_rows
from tests.plain_answers import ANSWERS


@pytest.mark.parametrize("name", ANSWERS)
def test_query_matches_python_reference(query_result, data_dir, name):
    expected = list(ANSWERS[name](data_dir))
    assert expected
    assert_same_rows(query_result(name, data_dir)[1], expected)
