"""Recognising licence statements by their sentences, with SQL functions only.

A text is split into sentences. Those that use legal words are normalised and mapped to the identifiers of known
licence sentences, and ordered rules then name licences from the sequence of identifiers. The sentences and rules
are in :mod:`revpulse.llm.license_rules`.

Every text is scanned whole and on its own, so there is no shuffle.
"""

from collections.abc import Mapping, Sequence
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_join,
    array_max,
    coalesce,
    concat,
    flatten,
    get,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
)

from revpulse.llm.expressions import let, sanitize_text, prefix_scan, with_struct_fields
from revpulse.llm.license_rules import (
    CATEGORIES,
    LEGAL_WORDS,
    RULES,
    SENTENCE_PATTERNS,
    UNKNOWN,
    Rule,
)

# A sentence ends at its closing mark, unless that follows an abbreviation, and at a line without letters or digits.
_SENTENCE_END = (
    r"(?i)[.!?](?<!\b(?:v|ver|inc|ltd|co|corp|[a-z])\.)(?=\s)|\n[^\p{L}\p{N}\n]*+\n"
)

# Steps to the normal form, after lower-casing.
_NORMALISATION = (
    ("licenc", "licens"),
    ("n['’]t", " not"),
    ("©", " copyright "),
    (r"(?:[^\p{L}\p{N}.]|(?<!\d)\.|\.(?!\d))++", " "),
)

# An unknown sentence is reported only if it speaks of licences outright.
_LICENSE_MENTION = r"\blicense[ds]?\b"

# "All rights reserved" after a copyright line and before a licence's own text is part of that text's heading.
_HEADING = "(?:<COPYRIGHT><ALL_RIGHTS>(?:<COPYRIGHT>|<ALL_RIGHTS>|<UNKNOWN>)*+)?"


def scan_licenses(
    docs: DataFrame,
    text_col: str = "text",
    sentences: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[Rule] = RULES,
    legal_words: str = LEGAL_WORDS,
) -> DataFrame:
    """Add ``sentence_ids`` in text order, the sorted ``licenses`` that they state, and ``category``.

    The category is that of the most restrictive licence. It is ``unknown`` if a text speaks of licences in words
    that no rule knows, and ``none`` if it does not, as with null and empty texts. A licence stated twice is listed
    once, and texts of any length are read whole. Every row is kept, repeated or not, so an empty table stays empty.
    Other columns stay too, but those named like the new ones are replaced.
    """
    identifiers = sentence_identifiers(sanitize_text(text_col), sentences, legal_words)
    return with_struct_fields(
        docs, let(identifiers, lambda found: _apply_license_rules(found, rules))
    )


def sentence_identifiers(
    text: Column, sentences: Mapping[str, str], legal_words: str
) -> Column:
    """The identifiers of the known sentences of a text, in order, with ``UNKNOWN`` for other licence sentences."""

    def is_legal(words: Column) -> Column:
        return words.rlike(f"(?i){legal_words}")

    def identify(sentence: Column) -> Column:
        marked = array(
            *(
                regexp_replace(sentence, pattern, "$0|")
                for pattern in sentences.values()
            )
        )
        in_order = sort_array(flatten(transform(marked, _match_end_positions)))[
            "number"
        ]
        known = transform(in_order, lambda number: lit(list(sentences))[number])
        unknown = sentence.rlike(_LICENSE_MENTION)
        return let(
            known,
            lambda found: when((size(found) == 0) & unknown, lit([UNKNOWN])).otherwise(
                found
            ),
        )

    normal = transform(F.filter(split(text, _SENTENCE_END), is_legal), normalise)
    return when(is_legal(text), flatten(transform(normal, identify))).otherwise(array())


def normalise(sentence: Column) -> Column:
    """Drop what varies between copies of a sentence: case, spelling, punctuation, comment marks and line breaks."""
    normal = lower(sentence)
    for pattern, replacement in _NORMALISATION:
        normal = regexp_replace(normal, pattern, replacement)
    return trim(normal)


def _match_end_positions(marked: Column, number: Column) -> Column:
    """Where each match of a pattern ends, with the pattern's number, from a sentence with a bar after each match."""
    ends = prefix_scan(transform(split(marked, r"\|"), lambda part: length(part)), add)
    hits = transform(ends, lambda end: struct(end.alias("end"), number.alias("number")))
    return when(
        marked.contains("|"), F.slice(hits, 1, regexp_count(marked, lit(r"\|")))
    ).otherwise(array())


def _apply_license_rules(identifiers: Column, rules: Sequence[Rule]) -> Column:
    """Apply the rules to the sequence, written as ``<A><B>``; each replaces its matches by ``[rule number]``."""
    patterns = lit([_rule_pattern(rule) for rule in rules])
    names = lit([rule.license for rule in rules])
    severities = lit([CATEGORIES.index(rule.category) for rule in rules])

    def apply_rule(sequence: Column, number: Column) -> Column:
        return regexp_replace(
            sequence,
            patterns[number],
            concat(lit("["), number.cast("string"), lit("]")),
        )

    def describe(matched: Column) -> Column:
        named = flatten(transform(matched, lambda number: split(names[number], " OR ")))
        licenses = sort_array(array_distinct(named))
        strictest = get(
            lit(list(CATEGORIES)),
            array_max(transform(matched, lambda at: severities[at])),
        )
        category = coalesce(
            strictest,
            when(array_contains(identifiers, UNKNOWN), "unknown").otherwise("none"),
        )
        return struct(
            identifiers.alias("sentence_ids"),
            licenses.alias("licenses"),
            category.alias("category"),
        )

    written = concat(lit("<"), array_join(identifiers, "><"), lit(">"))
    ruled = aggregate(
        lit(list(range(len(rules)))).cast("array<int>"), written, apply_rule
    )
    numbers = regexp_extract_all(ruled, lit(r"\[(\d+)\]")).cast("array<int>")
    return let(when(size(identifiers) > 0, numbers).otherwise(array()), describe)


def _rule_pattern(rule: Rule) -> str:
    steps = (
        f"(?:<{step[:-1]}>)?" if step.endswith("?") else f"<{step}>"
        for step in rule.sequence.split()
    )
    return (_HEADING if rule.spells_out_a_grant else "") + "".join(steps)
