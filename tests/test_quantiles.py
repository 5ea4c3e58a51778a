"""The exact quantile equals the value at its rank in a sorted list.

The numbers are made up for the test.
"""

import math
import random

import pytest

from tripscope.operators.conflicts import exact_quantile

draw = random.Random(3)
LISTS = {
    "spread over the whole range": [draw.randrange(-2**31, 2**31) for _ in range(3000)],
    "few values, many ties": [draw.choice([1, 2, 65_535, 65_536, 65_537]) for _ in range(500)],
    "one value": [7],
}


@pytest.mark.parametrize("name", LISTS)
def test_quantile_is_the_value_at_its_rank(spark, name):
    numbers = LISTS[name]
    df = spark.createDataFrame([(n,) for n in numbers] + [(None,)], "n int")
    for q in (0.001, 0.05, 0.5, 1.0):
        want = sorted(numbers)[math.ceil(q * len(numbers)) - 1]
        assert tuple(exact_quantile(df, "n", q).first()) == (want, len(numbers))


def test_no_values_have_no_quantile(spark):
    assert tuple(exact_quantile(spark.createDataFrame([], "n int"), "n", 0.5).first()) == (None, 0)
