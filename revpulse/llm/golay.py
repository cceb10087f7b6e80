"""Fuzzy hashing of 64-bit fingerprints with the binary Golay code, as SQL expressions.

The code is perfect: every 23-bit word lies within 3 bits of exactly one of 4,096 codewords. A word and its 23
neighbours decode to one codeword, or to six if the word is 3 bits from its own.

A fingerprint is cut into three segments. If two fingerprints differ in at most 4 bits, some pair of segments holds
at most 2 of them. On that pair both are within one bit of a common midpoint. So the keys of a fingerprint are, for
each pair of segments, the decodings of all words within one bit, and close fingerprints always share a key.
"""

import json
from functools import cache
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_union,
    col,
    concat,
    explode_outer,
    from_json,
    lit,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    transform,
)

MAX_DISTANCE = 4

# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1. A codeword's top 12 bits are its index.
GENERATOR = 0b110001110101
WORD_BITS, INDEX_BITS = 23, 12
_CHECK_BITS = WORD_BITS - INDEX_BITS

# First bit and width of each segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))


def syndrome(word: int) -> int:
    """The remainder of a word by the generator polynomial, which is zero for codewords."""
    for shift in reversed(range(INDEX_BITS)):
        if word >> (_CHECK_BITS + shift) & 1:
            word ^= GENERATOR << shift
    return word


@cache
def corrections() -> list[list[int]]:
    """By syndrome, what to flip in a word's top bits to get the index of its codeword, then of the nearby ones."""
    patterns = (
        sum(1 << bit for bit in bits)
        for weight in range(4)
        for bits in combinations(range(WORD_BITS), weight)
    )
    errors = {syndrome(pattern): pattern for pattern in patterns}
    steps = {
        step: syndrome(step) for step in (0, *(1 << bit for bit in range(WORD_BITS)))
    }
    return [
        list(
            dict.fromkeys(
                (step ^ errors[remainder ^ shift]) >> _CHECK_BITS
                for step, shift in steps.items()
            )
        )
        for remainder in range(len(errors))
    ]


def with_fuzzy_keys(prints: DataFrame) -> DataFrame:
    """One row for each of the 3 to 33 values of ``key`` of each row's ``fingerprint``."""
    nearby = [
        _nearby_indices(*segment).alias(f"_nearby_{at}")
        for at, segment in enumerate(SEGMENTS)
    ]
    pairs = combinations([col(f"_nearby_{at}") for at in range(len(SEGMENTS))], 2)
    keys = concat(*(_pair_keys(number, *pair) for number, pair in enumerate(pairs)))
    return prints.select("*", *nearby).select(
        *prints.columns, explode_outer(keys).alias("key")
    )


def _nearby_indices(first_bit: int, width: int) -> Column:
    word = (
        shiftrightunsigned("fingerprint", first_bit)
        .bitwiseAND((1 << width) - 1)
        .cast("int")
    )
    top = shiftright(word, _CHECK_BITS)
    checks = word.bitwiseAND((1 << _CHECK_BITS) - 1)
    expected = _array_literal(
        [syndrome(index << _CHECK_BITS) for index in range(1 << INDEX_BITS)],
        "array<int>",
    )
    flips = _array_literal(corrections(), "array<array<int>>")[
        checks.bitwiseXOR(expected[top])
    ]
    return transform(flips, lambda flip: top.bitwiseXOR(flip))


def _array_literal(values: list, schema: str) -> Column:
    """A constant array. ``lit`` would send its elements to the JVM one by one."""
    return from_json(lit(json.dumps(values)), schema)


def _pair_keys(number: int, left: Column, right: Column) -> Column:
    def key(first: Column, second: Column) -> Column:
        return shiftleft(first + (number << INDEX_BITS), INDEX_BITS) + second

    moving_left = transform(left, lambda index: key(index, right[0]))
    return array_union(moving_left, transform(right, lambda index: key(left[0], index)))
