"""Tests that display formatters match Python's formatting of the same floating-point values."""

import random

import pytest

from revpulse.functions import display


def texts(spark, formatter, values):
    df = spark.createDataFrame([(value,) for value in values], "value double")
    return [text for (text,) in df.select(formatter("value")).collect()]


@pytest.fixture(scope="module")
def near_ties():
    """Return values ending in 5 across magnitudes, where rounding methods differ, plus random values."""
    rng = random.Random(3)
    midpoints = [
        (10 * digits + 5) * 10.0**power
        for digits in range(-150, 150)
        for power in range(-3, 5)
    ]
    return [
        0.0,
        *midpoints,
        *(rng.uniform(-1, 1) * 10 ** rng.randint(-4, 11) for _ in range(2000)),
    ]


def test_compact_money_examples(spark):
    examples = {
        2500.0: "$2K",
        3500.0: "$4K",
        999_999.99: "$1000K",
        1e6: "$1.00M",
        1_015_000.0: "$1.01M",
    }
    examples |= {0.0: "$0K", -400.0: "$-0K", -1500.0: "$-2K", None: None}
    assert texts(spark, display.compact_money, examples) == list(examples.values())


@pytest.mark.parametrize(
    ("function", "in_python"),
    [
        (
            display.compact_money,
            lambda x: f"${x / 1e3:.0f}K" if x < 1e6 else f"${x / 1e6:.2f}M",
        ),
        (display.money, "${:,.2f}".format),
        (display.usage_percent, lambda x: f"{x:.1f}%" if x else "0%"),
        (display.whole_percent, lambda x: f"{int(x)}%"),
        (display.signed_percent, "{:+.1f}%".format),
    ],
)
def test_matches_python_formatting(spark, near_ties, function, in_python):
    actual = zip(near_ties, texts(spark, function, near_ties), strict=True)
    assert [(value, text) for value, text in actual if text != in_python(value)] == []
