"""Unicode handling compatible with the public tokenizer libraries.

Token ids depend on which characters are classified as letters, which changes with each Unicode version. The libraries
use Unicode 16 for splitting, 17 for lowercasing and 9 for NFC normalization, while Python and the ``regex`` package
each use their own version. The tables below cover the differences for Python 3.12 to 3.14.
"""

import re
import sys
import unicodedata
from collections.abc import Iterable
from functools import cache
from itertools import groupby

import pyarrow as pa
import pyarrow.compute as pc
import regex

# Letters and numbers added in Unicode 15.1 and 16.
_RECENT_LETTERS_AND_NUMBERS = """
    1C89-1C8A A7CB-A7CD A7DA-A7DC 105C0-105F3 10D40-10D65 10D6F-10D85 10EC2-10EC4 11380-11389 1138B 1138E 11390-113B5
    113B7 113D1 113D3 116D0-116E3 11BC0-11BE0 11BF0-11BF9 13460-143FA 16100-1611D 16130-16139 16D40-16D6C 16D70-16D79
    18CFF 1CCF0-1CCF9 1E5D0-1E5ED 1E5F0-1E5FA 2EBF0-2EE5D
"""

# Combining marks and scripts with precomposed characters added in Unicode 10 to 16.
_RECENT_COMBINING = """
    07FD 0897-089F 08CA-08D3 09FE 0C3C 0D3B-0D3C 0EBA 1715 1ABF-1ACE 1DF6-1DFA A82C 105C0-105F3 10D24-10D27 10D69-10D6D
    10EAB-10EAC 10EFD-10EFF 10F46-10F50 10F82-10F85 11070 1133B 11380-113E2 1145E 11839-1183A 11900-11959 119E0 11A34
    11A47 11A99 11D42 11D44-11D45 11D97 11F41-11F42 16100-16139 16D40-16D79 16FF0-16FF1 1E08F 1E130-1E136 1E2AE
    1E2EC-1E2EF 1E4EC-1E4EF 1E5EE-1E5EF
"""

# Uppercase letters added in Unicode 16 and 17, and their lowercase mappings in the same order.
_RECENT_CAPITALS = "1C89 A7CB A7CC A7CE A7D2 A7D4 A7DA A7DC 10D50-10D65 16EA0-16EB8"
_RECENT_LOWERCASE = "1C8A 0264 A7CD A7CF A7D3 A7D5 A7DB 019B 10D70-10D85 16EBB-16ED3"

# A code point that no version of Unicode will assign.
_NONCHARACTER = "\uffff"


def _expand_code_points(hex_ranges: str) -> str:
    ranges = (
        [int(code_point, 16) for code_point in entry.split("-")]
        for entry in hex_ranges.split()
    )
    return "".join(
        chr(code_point)
        for bounds in ranges
        for code_point in range(bounds[0], bounds[-1] + 1)
    )


def _build_character_class(characters: Iterable[str]) -> str:
    """Build a regex character class that matches any of the given characters."""
    indexed_chars = enumerate(sorted(characters))
    runs = (
        [char for _, char in run]
        for _, run in groupby(indexed_chars, lambda pair: ord(pair[1]) - pair[0])
    )
    return f"[{''.join(f'{run[0]}-{run[-1]}' for run in runs)}]"


def _compile_character_pattern(characters: Iterable[str]) -> re.Pattern:
    """Compile a regex that captures any of the given characters, rejecting ASCII early to skip the range checks."""
    return re.compile(rf"([^\x00-\x7f](?<={_build_character_class(characters)}))")


_RECENT_MARK = _compile_character_pattern(_expand_code_points(_RECENT_COMBINING))

# Map capital sigma explicitly, since Python would lowercase it to final sigma at the end of a word.
_LOWERCASE_MAP = dict(
    zip(
        "Σ" + _expand_code_points(_RECENT_CAPITALS),
        "σ" + _expand_code_points(_RECENT_LOWERCASE),
        strict=True,
    )
)
_UPPERCASE_PATTERN = _compile_character_pattern(_LOWERCASE_MAP)


def composed(text: str) -> str:
    """Normalize text to Unicode 9 NFC. Characters added in later versions are neither reordered nor composed."""
    return "".join(
        unicodedata.normalize("NFC", part) for part in _RECENT_MARK.split(text)
    )


def lower_cased(text: str) -> str:
    """Lowercase each character independently using Unicode 17 case mappings."""
    return _UPPERCASE_PATTERN.sub(lambda match: _LOWERCASE_MAP[match[0]], text).lower()


class SplitPattern:
    """A regex without capture groups whose letter and number classes are restricted to Unicode 16."""

    def __init__(self, pattern: str) -> None:
        self._pattern = regex.compile(pattern)
        self._too_new = _letters_and_numbers_after_16()

    def split(self, texts: pa.Array) -> list[list[str]]:
        """Return all matches in each text."""
        has_newer_chars = pc.match_substring_regex(texts, self._too_new).to_pylist()
        return [
            (
                self._split_masked(text)
                if needs_masking
                else self._pattern.findall(text, concurrent=False)
            )
            for text, needs_masking in zip(
                texts.to_pylist(), has_newer_chars, strict=True
            )
        ]

    def _split_masked(self, text: str) -> list[str]:
        matches = self._pattern.finditer(re.sub(self._too_new, _NONCHARACTER, text))
        return [text[match.start() : match.end()] for match in matches]


@cache
def _letters_and_numbers_after_16() -> str:
    """Return a character class of the post-Unicode 16 letters and numbers in the installed ``regex`` package."""
    alphanumerics = regex.findall(
        r"[\p{L}\p{N}]", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    unassigned_in_python = {
        character
        for character in alphanumerics
        if unicodedata.category(character) == "Cn"
    }
    return _build_character_class(
        {_NONCHARACTER}
        | unassigned_in_python - set(_expand_code_points(_RECENT_LETTERS_AND_NUMBERS))
    )
