"""Finding and masking credentials in text, with SQL functions only.

Three patterns find secrets of a known form. Beyond them, every long run of key-like characters is a candidate. A
window slides over each of its stretches in one character class, and the candidate is a secret if some window's
Shannon entropy reaches that class's threshold and the allow-list does not excuse it.

Every text is scanned whole and on its own, so there is no shuffle.
"""

import math
import operator
import re
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    array_position,
    array_repeat,
    coalesce,
    concat,
    element_at,
    get,
    greatest,
    length,
    lit,
    octet_length,
    position,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
    zip_with,
)

from revpulse.llm.expressions import let, sanitize_text, prefix_scan


@dataclass(frozen=True)
class Pattern:
    """A form of secret. The secret is ``group``, which must end the match; shorter ones are dropped."""

    kind: str
    regex: str
    group: int = 0
    min_length: int = 1


@dataclass(frozen=True)
class CharacterClass:
    """An alphabet of encoded keys, and the bits per character from which a window of it looks random."""

    kind: str
    alphabet: str
    min_entropy: float


PATTERNS = (
    Pattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
    ),
    Pattern("access", "AKIA[A-Z0-9]{12,}"),
    Pattern("hex", "[0-9a-f]{32,}"),
)

WINDOW = 20

# Random windows of these alphabets average 3.4, 3.8, 3.8 and 4.0 bits.
CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 3.0),
    CharacterClass("entropy_base36", string.ascii_uppercase + string.digits, 3.6),
    CharacterClass("entropy_base36_lower", string.ascii_lowercase + string.digits, 3.6),
    CharacterClass(
        "entropy_base64", string.ascii_letters + string.digits + "+/_-", 3.8
    ),
)

# Candidates that look random and are harmless.
ALLOW_LIST = (
    r"^[^A-Za-z]*$",  # numbers and dates
    r"^[A-Z/_-]*$",  # words in capitals
    r"^(?:[A-Z]?[a-z]{2,}+|[A-Z]{2,5}(?![a-z])|[/_-])++\d{0,4}$",  # words and camel-case names
    r"^[A-Z]?[a-z]{2,}+(?:\d{0,4}+[A-Z][a-z]++){2,}+\d{0,4}$",  # camel-case names with numbers inside
    r"^[/_-]*+(?:(?:[A-Z]?[a-z]++\d{0,4}|[A-Z]++\d{0,4}|\d++)(?:[/_-]++|$)){2,}+$",  # paths and slugs
    r"(?:^|/)\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",  # UUIDs
    r"^sha(?:1|256|384|512)-",  # integrity hashes
    r"(?i)example|placeholder|changeme|abcdefgh|0123456789",  # placeholders and alphabets
)

KINDS = tuple(rule.kind for rule in (*PATTERNS, *CLASSES))

_CANDIDATE = Pattern(
    "candidate", rf"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{{{WINDOW},}}+={{0,2}}"
)

Measure = Callable[[Column], Column]


def find_secrets(
    docs: DataFrame,
    text_col: str = "text",
    allow_list: Sequence[str] = ALLOW_LIST,
    whole_matches: bool = False,
) -> DataFrame:
    """Add ``secrets``: an array of (kind, start, end, entropy), by start and then in the order of ``KINDS``.

    Positions count code points from 0 and exclude the end. Spans of different kinds may overlap. ``entropy`` is
    that of the most random window, and null for a pattern's span. A candidate in which a regular expression of
    ``allow_list`` is found is passed over; the patterns' spans always stay. The span of an assignment is its value,
    or with ``whole_matches`` all from the keyword to the end of the value.

    Texts of any length are read whole; null and empty ones have no secrets. Every row is kept, repeated or not, so an
    empty table stays empty. Other columns stay too, but one that is named ``secrets`` is replaced.
    """
    spans = let(
        sanitize_text(text_col),
        lambda text: _spans(text, allow_list, length, whole_matches),
    )
    return docs.withColumn("secrets", spans)


def mask_secrets(
    docs: DataFrame,
    text_col: str = "text",
    mask: str = "[SECRET]",
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Replace each span of :func:`find_secrets`, or each run of overlapping spans, by ``mask``.

    Texts without secrets, null and empty ones among them, and all other columns stay as they are.
    """
    text = sanitize_text(text_col)
    found = let(text, lambda valid: _spans(valid, allow_list, octet_length))

    # Cutting by bytes costs only the length of the cut; cutting by characters would walk the text every time.
    def masked(spans: Column) -> Column:
        cut = struct(
            text.cast("binary").alias("bytes"),
            prefix_scan(spans["end"], greatest).alias("reached"),
        )
        return when(
            size(spans) > 0,
            let(cut, lambda it: _redact_spans(it["bytes"], spans, it["reached"], mask)),
        )

    return docs.withColumn(text_col, coalesce(let(found, masked), text_col))


def peak_entropy(run: Column, alphabet: str) -> Column:
    """The highest entropy, in bits per character, of any ``WINDOW`` consecutive characters of a run in the alphabet.

    A window's entropy is ``log2(n) - sum(c * log2(c)) / n`` over its character counts ``c``. Each step changes two
    counts, those of the characters that leave and enter, and corrects the sum by their terms alone.
    """
    terms = lit([0.0] + [count * math.log2(count) for count in range(1, WINDOW + 1)])

    def state(counts: Column, total: Column, least: Column) -> Column:
        return struct(
            counts.alias("counts"), total.alias("total"), least.alias("least")
        )

    def slide(now: Column, move: Column) -> Column:
        counts = now["counts"]
        entering = move["entering"]
        leaving = move["leaving"]
        gain = terms[counts[entering] + 1] - terms[counts[entering]]
        loss = when(leaving.isNull(), 0.0).otherwise(
            terms[counts[leaving]] - terms[counts[leaving] - 1]
        )
        total = when(entering == leaving, now["total"]).otherwise(
            now["total"] + gain - loss
        )
        recounted = transform(
            counts,
            lambda count, at: count
            + (at == entering).cast("int")
            - at.eqNullSafe(leaving).cast("int"),
        )
        return state(
            recounted,
            total,
            when(leaving.isNull(), total).otherwise(F.least(now["least"], total)),
        )

    def moves(symbols: Column) -> Column:
        return transform(
            symbols,
            lambda symbol, at: struct(
                symbol.alias("entering"), get(symbols, at - WINDOW).alias("leaving")
            ),
        )

    symbols = transform(
        split(run, ""), lambda character: position(character, lit(alphabet)) - 1
    )
    empty = state(array_repeat(lit(0), len(alphabet)), lit(0.0), lit(0.0))
    return aggregate(
        let(symbols, moves),
        empty,
        slide,
        lambda last: math.log2(WINDOW) - last["least"] / WINDOW,
    )


def _spans(
    text: Column,
    allow_list: Sequence[str],
    measure: Measure,
    whole_matches: bool = False,
) -> Column:
    def span(match: Column, kind: Column, entropy: Column) -> Column:
        rank = array_position(lit(list(KINDS)), kind)
        found = struct(
            kind.alias("kind"),
            match["start"].alias("start"),
            match["end"].alias("end"),
            entropy.alias("entropy"),
        )
        return struct(
            match["start"].alias("start"), rank.alias("rank"), found.alias("span")
        )

    def by_pattern(pattern: Pattern) -> Column:
        matches = _find_matches(text, pattern, measure, whole_matches)
        unmeasured = lit(None).cast("double")
        return transform(
            matches, lambda match: span(match, lit(pattern.kind), unmeasured)
        )

    def by_entropy(match: Column) -> Column:
        allowed = match["value"].rlike(
            "|".join(f"(?:{regex})" for regex in allow_list) or "(?!)"
        )
        verdict = when(
            ~allowed,
            coalesce(*(_classify_candidate(match["value"], each) for each in CLASSES)),
        )
        return let(
            verdict,
            lambda it: when(it.isNotNull(), span(match, it["kind"], it["entropy"])),
        )

    random_looking = F.filter(
        transform(_find_matches(text, _CANDIDATE, measure), by_entropy),
        lambda it: it.isNotNull(),
    )
    return sort_array(concat(*map(by_pattern, PATTERNS), random_looking))["span"]


def _classify_candidate(candidate: Column, character_class: CharacterClass) -> Column:
    """(kind, entropy) if a stretch of the candidate in this class looks random, else null."""
    runs = regexp_extract_all(
        candidate, lit(f"[{re.escape(character_class.alphabet)}]{{{WINDOW},}}+"), 0
    )
    peak = array_max(
        transform(runs, lambda run: peak_entropy(run, character_class.alphabet))
    )
    kind = lit(character_class.kind).alias("kind")
    return let(
        peak,
        lambda bits: when(
            bits >= character_class.min_entropy, struct(kind, bits.alias("entropy"))
        ),
    )


def _find_matches(
    text: Column, pattern: Pattern, measure: Measure, whole: bool = False
) -> Column:
    """(start, end, value) of the leftmost non-overlapping matches. They start at their value, unless kept ``whole``.

    No SQL function returns all positions, so they are added up from the matches and the gaps between them.
    """
    regex = lit(pattern.regex)
    matched = regexp_extract_all(text, regex, 0)
    steps = zip_with(
        split(text, regex), matched, lambda gap, match: measure(gap) + measure(match)
    )

    def place(value: Column, end: Column) -> Column:
        return struct(
            (end - measure(value)).alias("start"),
            end.alias("end"),
            value.alias("value"),
        )

    def placed(values: Column) -> Column:
        ends = when(size(values) > 0, prefix_scan(steps, operator.add)).otherwise(
            array()
        )
        found = zip_with(values, ends, place)
        if whole and pattern.group:
            found = zip_with(
                found,
                matched,
                lambda it, match: it.withField("start", it["end"] - measure(match)),
            )
        return F.filter(
            found, lambda match: length(match["value"]) >= pattern.min_length
        )

    return let(regexp_extract_all(text, regex, pattern.group), placed)


def _redact_spans(data: Column, spans: Column, reached: Column, mask: str) -> Column:
    def up_to_mask(span: Column, at: Column) -> Column:
        done = coalesce(get(reached, at - 1), lit(0))
        gap = substring(data, done + 1, span["start"] - done).cast("string")
        return when(span["start"] >= done, concat(gap, lit(mask)))

    rest = substr(data, element_at(reached, -1) + 1).cast("string")
    return concat(array_join(transform(spans, up_to_mask), ""), rest)
