"""Regex patterns for known licence sentences, and rules that identify a licence from a sequence of matches.

Sentences are normalised before matching: lowercased, with "license" spelt with an s, and stripped of everything
except letters, digits, single spaces and the dots in version numbers.
"""

from dataclasses import dataclass

# Ordered from least to most restrictive.
CATEGORIES = (
    "public_domain",
    "permissive",
    "weak_copyleft",
    "copyleft",
    "restricted",
    "proprietary",
)

# Identifier for a licence-related sentence that matches no known pattern.
UNKNOWN = "UNKNOWN"

# Raw text that normalises to a single space and a single word, respectively.
_SEPARATOR = r"[^\p{L}\p{N}]++"
_WORD = r"[\p{L}\p{N}]++(?:(?<=\d)\.(?=\d)[\p{L}\p{N}]++)*+"

_STEMS = (
    f"licen[sc]|copyright|copyleft|©|rights|permission|permitted|redistribut|warrant|liable|public{_SEPARATOR}domain|"
    f"free{_SEPARATOR}software|creative(?:{_SEPARATOR})?commons|acknowledg|misrepresent|gpl|gfdl|cc(?:{_SEPARATOR})?(?:by|0)|"
    rf"as{_SEPARATOR}is(?!\p{{L}})"
)

# Names not covered by ``_STEMS`` only match after a licensing phrase, so "published by MIT" does not match.
_LICENSED_UNDER = rf"under|terms{_SEPARATOR}of|subject{_SEPARATOR}to|covered|governed"
_PLAIN_NAMES = rf"(?:mit|expat|isc|bsd)(?!\p{{L}})|apache|bsl|[em]pl(?:v|(?!\p{{L}}))|(?:boost|mozilla|eclipse){_SEPARATOR}"

# Prefilter for legal sentences. In other text, "or later" or a licence name can mean something else.
# ``_license_reference_pattern`` allows up to 23 words before the licence name.
LEGAL_WORDS = rf"{_STEMS}|(?:{_LICENSED_UNDER})(?:{_SEPARATOR}{_WORD}){{0,23}}?{_SEPARATOR}(?:{_PLAIN_NAMES})"

# Text between a licence name and its version number; "or later" comes after the version.
_VERSION = r"(?: license)?(?: as published by the free software foundation)?(?: either)? ?(?:version |v ?)?"
_TOKEN_END = r"(?![\w.])"

_NEGATION = "(?:not|never|nor|no longer)"
_NOT_NEGATED = rf"(?<!{_NEGATION} )(?<!{_NEGATION} (?:be|been|yet) )"
_LICENSE_LOOKAHEAD = r"(?= (?:\S+ ){0,2}?license)"


def _license_reference_pattern(
    name: str, version: str = "", ambiguous: bool = False
) -> str:
    """Build a regex matching a non-negated declaration, reference or tag for the given licence.

    An ``ambiguous`` name can also refer to an institution, so after a weak cue it must be followed by "license".
    """
    verb_prefix = r"\b(?:licensed|released|distributed|available|published|provided|covered|governed) (?:\S+ ){0,8}?"
    terms_of = rf"terms of(?<!{_NEGATION} .{{1,30}} the terms of)"
    strong_cue = (
        rf"{verb_prefix}under|it under|{terms_of}|license identifier|licenses|^license"
    )
    weak_cue = rf"{verb_prefix}by|subject to"
    gap = r" (?:(?!not )\S+ ){0,12}?"
    name_re = rf"(?:{name}){_VERSION + version if version else ''}{_TOKEN_END}"
    if not ambiguous:
        return rf"{_NOT_NEGATED}(?:{strong_cue}|{weak_cue}){gap}{name_re}"
    not_institution = r"(?<!\b(?:by|at|from|with) )(?:(?<!\bof )|(?<=terms of ))"
    return rf"{_NOT_NEGATED}(?:(?:{strong_cue}){gap}{not_institution}{name_re}|(?:{strong_cue}|{weak_cue}){gap}{name_re}{_LICENSE_LOOKAHEAD})"


_GPL = r"(?<!lesser )(?<!library )(?<!affero )(?:general public license(?: gpl)?|gpl)"
_LGPL = r"(?:lesser|library) (?:general public license(?: lgpl)?|gpl)|lgpl"
_AGPL = r"affero (?:general public license(?: agpl)?|gpl)|agpl"
_OPTION = "(?: at your option)?"
_CC = r"\b(?:cc by|creative commons attribution|creativecommons org licenses by)\b"
_CC_TERMS = (
    r"(?: (?:nc|non ?commercial|sa|share ?alike|nd|no ?deriv\w*(?: works)?)){0,3}"
)

# Maps sentence identifiers to patterns. Multiple matches in one sentence are ordered by end position.
SENTENCE_PATTERNS = {
    "COPYRIGHT": r"\bcopyright (?:c )?\d{4}",
    "ALL_RIGHTS": r"\ball rights reserved\b",
    "AS_IS": r"\bis provided (?:by .{1,80}? )?as is\b|\bon an as is basis\b",
    "NO_LIABILITY": r"\bin no event (?:shall|will) .{1,80}? be (?:held )?liable\b",
    "MIT_GRANT": r"\bpermission is hereby granted free of charge to any person obtaining a copy\b",
    "MIT_NOTICE": r"\bthis permission notice (?:including the next paragraph )?shall be included in all copies\b",
    "MIT_NAMED": _license_reference_pattern("mit|expat", ambiguous=True),
    "ISC_GRANT": r"\bpermission to use copy modify and (?:or )?distribute this software for any purpose with or",
    "ISC_NOTICE": r"\bprovided that the above copyright notice and this permission notice appear in all copies\b",
    "ISC_NAMED": _license_reference_pattern("isc", ambiguous=True),
    "BSD_GRANT": r"\bredistribution and use in source and binary forms with or without modification are permitted\b",
    "BSD_SOURCE": r"\bredistributions of source code must retain the (?:above )?copyright notice\b",
    "BSD_BINARY": r"\bredistributions in binary form must reproduce the (?:above )?copyright notice\b",
    "BSD_ADVERTISING": r"\ball advertising materials mentioning .{1,80}? the following acknowledge?ment\b",
    "BSD_ENDORSEMENT": r"\bto endorse or promote products derived from this software without .{0,30}?permission\b",
    "BSD_2_NAMED": _license_reference_pattern(
        "(?:2|two) clause bsd|bsd 2 clause|simplified bsd"
    ),
    "BSD_3_NAMED": _license_reference_pattern(
        "(?:3|three) clause bsd|bsd 3 clause|(?:new|modified|revised) bsd"
    ),
    "BSD_NAMED": _license_reference_pattern(
        r"(?<!(?:clause|simplified|new|modified|revised) )bsd(?! \d)", ambiguous=True
    ),
    "ZLIB_GRANT": r"\bpermission is granted to anyone to use this software for any purpose including commercial\b",
    "ZLIB_ORIGIN": r"\bthe origin of this software must not be misrepresented\b",
    "BOOST_NAMED": _license_reference_pattern("boost software|bsl", r"1\.0"),
    "APACHE_2_NAMED": _license_reference_pattern("apache(?: software)?", r"2(?:\.0)?"),
    "APACHE_COMPLIANCE": r"\byou may not use this file except in compliance with the license\b",
    "APACHE_OBTAIN": r"\byou may obtain a copy of the license at\b",
    "APACHE_SEE": r"\bsee the license for the specific language governing\b",
    "MPL_1_1_NAMED": _license_reference_pattern("mozilla public|mpl", r"1\.1"),
    "MPL_2_NAMED": _license_reference_pattern("mozilla public|mpl", r"2(?:\.0)?"),
    "EPL_1_NAMED": _license_reference_pattern("eclipse public|epl", r"1(?:\.0)?"),
    "EPL_2_NAMED": _license_reference_pattern("eclipse public|epl", r"2(?:\.0)?"),
    "GPL_NAMED": _license_reference_pattern(rf"(?:{_GPL})(?:v\d)?"),
    "LGPL_NAMED": _license_reference_pattern(rf"(?:{_LGPL})(?:v[\d.]+)?"),
    "AGPL_NAMED": _license_reference_pattern(rf"(?:{_AGPL})(?:v\d)?"),
    "GFDL_NAMED": _license_reference_pattern("free documentation license|gfdl"),
    "GNU_2": rf"(?:general public|gpl){_VERSION}2(?:\.0)?{_TOKEN_END}",
    "GNU_2_1": rf"(?:general public|gpl){_VERSION}2\.1{_TOKEN_END}",
    "GNU_3": rf"(?:general public|gpl){_VERSION}3(?:\.0)?{_TOKEN_END}",
    "OR_GNU_3": rf"(?:general public|gpl){_VERSION}2(?:\.\d)?(?: of the license)? or{_OPTION}{_VERSION}3(?:\.0)?{_TOKEN_END}",
    "OR_LATER": rf"\bor{_OPTION} (?:any )?later\b",
    "GNU_NO_WARRANTY": r"\bin the hope that it will be useful but without any warranty\b",
    "GNU_SEE": r"\bsee the gnu .{0,20}?general public license for more details\b",
    "GNU_COPY": r"\byou should have received a copy of the gnu .{0,20}?general public license\b",
    "CC_BY": rf"(?<!{_NEGATION} licensed under )(?<!{_NEGATION} under ){_CC}",
    "CC_NC": rf"{_CC} (?:nc|non ?commercial)\b",
    "CC_SA": rf"{_CC}{_CC_TERMS} (?:sa|share ?alike)\b",
    "CC_ND": rf"{_CC}{_CC_TERMS} (?:nd\b|no ?deriv)",
    "CC_2": rf"{_CC}{_CC_TERMS}{_VERSION}2\.0{_TOKEN_END}",
    "CC_3": rf"{_CC}{_CC_TERMS}{_VERSION}3\.0{_TOKEN_END}",
    "CC_4": rf"{_CC}{_CC_TERMS}{_VERSION}4\.0{_TOKEN_END}",
    "CC0": r"\bcc ?0 (?:1\.0|license|public domain|universal)|\bunder (?:the )?cc ?0\b",
    "UNLICENSE": r"\bfree and unencumbered software\b(?= released into the public domain)|\bunlicense\b",
    "PUBLIC_DOMAIN": rf"{_NOT_NEGATED}\b(?:is|are|released|placed|dedicated) (?:in|into|to) the public domain\b",
}


@dataclass(frozen=True)
class Rule:
    """Maps a sequence of consecutive sentence identifiers to a licence. Identifiers ending in ``?`` are optional.

    Alternative licences (dual licensing) are separated by `` OR ``.
    """

    license: str
    category: str
    sequence: str

    @property
    def spells_out_a_grant(self) -> bool:
        """Whether the rule matches the licence text itself rather than just a reference to its name."""
        return any(
            identifier.endswith(("_GRANT", "_COMPLIANCE"))
            for identifier in self.sequence.split()
        )


def _gnu_rules(family: str, category: str, versions: dict[str, str]) -> list[Rule]:
    suffixes = {"or-later": " OR_LATER", "only": ""}
    versioned_rules = [
        Rule(
            f"{family}-{version}-{suffix}",
            category,
            f"{family}_NAMED {identifier}{tail}",
        )
        for version, identifier in versions.items()
        for suffix, tail in suffixes.items()
    ]
    dual_license_rules = [
        Rule(
            f"{family}-{version}-only OR {family}-3.0-{suffix}",
            category,
            f"{family}_NAMED {identifier} OR_GNU_3{tail}",
        )
        for version, identifier in versions.items()
        if version != "3.0"
        for suffix, tail in suffixes.items()
    ]
    return [
        *dual_license_rules,
        *versioned_rules,
        Rule(family, category, f"{family}_NAMED"),
    ]


def _creative_commons_rules(terms: str, category: str) -> list[Rule]:
    sequence = " ".join(f"CC_{term}" for term in terms.split("-"))
    versioned_rules = [
        Rule(f"CC-{terms}-{major}.0", category, f"{sequence} CC_{major}")
        for major in (2, 3, 4)
    ]
    return [*versioned_rules, Rule(f"CC-{terms}", category, sequence)]


# Evaluated in order. A rule consumes the sentences it matches, so a later, shorter rule cannot match them again.
RULES = (
    Rule(
        "BSD-4-Clause",
        "permissive",
        "BSD_GRANT BSD_SOURCE BSD_BINARY BSD_ADVERTISING BSD_ENDORSEMENT",
    ),
    Rule(
        "BSD-3-Clause", "permissive", "BSD_GRANT BSD_SOURCE BSD_BINARY BSD_ENDORSEMENT"
    ),
    Rule("BSD-2-Clause", "permissive", "BSD_GRANT BSD_SOURCE BSD_BINARY"),
    Rule("BSD-3-Clause", "permissive", "BSD_3_NAMED"),
    Rule("BSD-2-Clause", "permissive", "BSD_2_NAMED"),
    Rule("BSD", "permissive", "BSD_NAMED"),
    Rule("MIT", "permissive", "MIT_GRANT MIT_NOTICE"),
    Rule("MIT-0", "permissive", "MIT_GRANT AS_IS"),
    Rule("MIT", "permissive", "MIT_GRANT"),
    Rule("MIT", "permissive", "MIT_NAMED"),
    Rule("ISC", "permissive", "ISC_GRANT ISC_NOTICE"),
    Rule("0BSD", "permissive", "ISC_GRANT"),
    Rule("ISC", "permissive", "ISC_NAMED"),
    Rule("Zlib", "permissive", "AS_IS? NO_LIABILITY? ZLIB_GRANT ZLIB_ORIGIN"),
    Rule("BSL-1.0", "permissive", "BOOST_NAMED"),
    Rule("Apache-2.0", "permissive", "APACHE_2_NAMED APACHE_COMPLIANCE"),
    Rule("Apache-2.0", "permissive", "APACHE_2_NAMED"),
    Rule("MPL-1.1", "weak_copyleft", "MPL_1_1_NAMED"),
    Rule("MPL-2.0", "weak_copyleft", "MPL_2_NAMED"),
    Rule("EPL-1.0", "weak_copyleft", "EPL_1_NAMED"),
    Rule("EPL-2.0", "weak_copyleft", "EPL_2_NAMED"),
    *_gnu_rules("AGPL", "copyleft", {"3.0": "GNU_3"}),
    *_gnu_rules(
        "LGPL", "weak_copyleft", {"2.0": "GNU_2", "2.1": "GNU_2_1", "3.0": "GNU_3"}
    ),
    *_gnu_rules("GPL", "copyleft", {"2.0": "GNU_2", "3.0": "GNU_3"}),
    Rule("GFDL", "copyleft", "GFDL_NAMED"),
    *_creative_commons_rules("BY-NC-SA", "restricted"),
    *_creative_commons_rules("BY-NC-ND", "restricted"),
    *_creative_commons_rules("BY-NC", "restricted"),
    *_creative_commons_rules("BY-ND", "restricted"),
    *_creative_commons_rules("BY-SA", "copyleft"),
    *_creative_commons_rules("BY", "permissive"),
    Rule("CC0-1.0", "public_domain", "PUBLIC_DOMAIN? CC0 PUBLIC_DOMAIN?"),
    Rule("Unlicense", "public_domain", "UNLICENSE PUBLIC_DOMAIN?"),
    Rule("Public-Domain", "public_domain", "PUBLIC_DOMAIN"),
    Rule("All-Rights-Reserved", "proprietary", "ALL_RIGHTS"),
)
