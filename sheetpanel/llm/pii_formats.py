"""PII formats: candidate span generators, checksum validation and feature extraction."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    conv,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    reverse,
    transform,
    when,
)


class CandidateGenerator(NamedTuple):
    """Generates candidate spans from the leftmost non-overlapping matches of `pattern` in texts matching `trigger`.

    If `is_valid` is set, valid matches are marked certain and the rest are dropped. Otherwise the model classifies them.
    """

    kind: str
    trigger: str
    pattern: str
    is_valid: Callable[[Column], Column] | None = None


# Context keywords that often appear shortly before each kind of PII.
PII_CONTEXT_PATTERNS = {
    "email": "mail|write to|contact|reach|courriel|correo",
    "ip": r"\bip|address|host|server|client|login|connect",
    "card": "card|visa|amex|pay|paid|karte|carte|tarjeta",
    "phone": r"phone|\btel|\btél|call|mobil|móvil|fax|dial|handy",
    "national_id": "ssn|social security|taxpayer|tax id",
    "iban": "iban|account|bank|transfer|konto|compte|cuenta",
    "secret": "token|secret|passw|pwd|key|bearer|credential|auth",
}
PII_KINDS = tuple(PII_CONTEXT_PATTERNS)

# Context keywords that precede non-PII numbers and codes.
NON_PII_CONTEXT_PATTERN = (
    r"order|invoice|isbn|version|commit|checksum|\bsha|md5|hash|\bref\b|sku|serial|tracking|"
    r"total|price|date|time|\bdoi|part no|page|population|[$€£]"
)

_DIGIT = "[0-9]"
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_AT = r"(?: ?[\[({](?i:at)[\])}] ?| (?i:at) | @ |@)"
_OBFUSCATED_DOT = r" ?[\[({](?i:dot)[\])}] ?| (?i:dot) "

# Candidate format features: a match count per count pattern and a boolean flag per format pattern.
COUNT_FEATURE_PATTERNS = (_DIGIT, "[0-9]+", "[a-z]", "[A-Z]", " ", "-", r"\.", ":", "/")
FORMAT_PATTERNS = {
    "trunk prefix": r"^\(?0",
    "card network": "^[3-6]",
    "country or area code": r"^\+|^\([0-9]+\)",
    "North American number": r"^(?:1[ .-])?\(?[2-9][0-9]{2}\)?[ .-][0-9]{3}[ .-][0-9]{4}$",
    "date, year first": r"^[0-9]{4}([./-])[01]?[0-9]\1[0-3]?[0-9](?: [0-9]{2})?$",
    "date, year last": r"^[0-3]?[0-9]([./-])[0-3]?[0-9]\1(?:[0-9]{2}){1,2}(?: [0-9]{2})?$",
    "thousands": r"^[1-9][0-9]{0,2}(?:[ .][0-9]{3})++$",
    "hexadecimal": "^[0-9a-fA-F]++$",
    "shortened IPv6": "::",
    "known key prefix": r"^(?:AKIA|gh[pos]_|[sp]k[-_]|xox[bp]-|AIza|eyJ)",
    "marked at": r"[\[({@]",
    "spelt dot": _OBFUSCATED_DOT,
    "common domain": r"\b(?i:com|org|net|edu|gov|info|io|de|fr|es|uk)$",
}


def digit_count(value: Column) -> Column:
    """Count the ASCII digits in `value`."""
    return length(regexp_replace(value, "[^0-9]", ""))


def passes_luhn(value: Column) -> Column:
    """Check whether the digits pass the Luhn checksum used by payment cards."""
    doubled = lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    reversed_digits = regexp_extract_all(reverse(value), lit(_DIGIT), 0).cast(
        "array<int>"
    )
    terms = transform(
        reversed_digits,
        lambda digit, index: when(index % 2 == 0, digit).otherwise(doubled[digit]),
    )
    return aggregate(terms, lit(0), lambda acc, term: (acc + term) % 10) == 0


def passes_mod97(value: Column) -> Column:
    """Check whether the uppercase letters and digits pass the IBAN mod-97 checksum."""
    rotated = regexp_extract_all(
        regexp_replace(value, "^(.{4})(.*)", "$2$1"), lit("[0-9A-Z]"), 0
    )

    def update_remainder(remainder: Column, char: Column) -> Column:
        return concat(remainder.cast("string"), conv(char, 36, 10)).cast("int") % 97

    return aggregate(rotated, lit(0), update_remainder) == 1


# Quantifiers are possessive, and matching never restarts inside a run where an earlier attempt failed.
# This gives the same matches as the unoptimised patterns, but in linear time and without recursion on long runs.
GENERATORS = (
    CandidateGenerator(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
    ),
    CandidateGenerator(
        "ip",
        _DIGIT,
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        lambda value: value.rlike(rf"^(?:{_OCTET}(?:\.|$)){{4}}$"),
    ),
    CandidateGenerator(
        "card",
        _DIGIT,
        "[0-9](?:[ -]?[0-9])++",
        lambda value: digit_count(value).between(14, 19) & passes_luhn(value),
    ),
    CandidateGenerator(
        "phone",
        _DIGIT,
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: digit_count(value).between(10, 15),
    ),
    CandidateGenerator(
        "email",
        r"[ \[({](?:(?i:dot)[ \])}]|(?i:at)[\])}]|@ )",
        rf"(?<![\w.%+-])[\w.%+-]++{_AT}[A-Za-z0-9-]++(?:(?:{_OBFUSCATED_DOT}|\.)[A-Za-z0-9-]++)++",
    ),
    CandidateGenerator(
        "ip", ":", r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}+:){2,7}[0-9A-Fa-f]{1,4}+(?![\w:])"
    ),
    CandidateGenerator(
        "card",
        _DIGIT,
        r"(?<![\w.])[0-9]{4}([ .-]?)(?:[0-9]{4}\1[0-9]{4}\1[0-9]{1,4}|[0-9]{6}\1[0-9]{4,5})\b",
    ),
    CandidateGenerator(
        "phone",
        _DIGIT,
        r"(?<![\w.+/-])(?=[0-9 ()./+-]{7})[+(]?[0-9]{1,12}+(?:(?:[ ./-]|\) ?| ?\()[0-9]{1,10}+){0,6}+\b",
    ),
    CandidateGenerator(
        "national_id", _DIGIT, r"(?<![\w.-])[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}(?![\w-])"
    ),
    CandidateGenerator(
        "iban",
        _DIGIT,
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
    ),
    CandidateGenerator(
        "secret", _DIGIT, r"(?<![\w+/-])(?=[A-Za-z_+/-]*+[0-9])[\w+/-]{16,}+"
    ),
    CandidateGenerator("secret", "[=:]", r"""(?<=\w ?[=:] ?["']?)[^\s"',;=:]{6,}+"""),
)


def extract_span_features(
    kind: Column, value: Column, left_context: Column, right_context: Column
) -> Column:
    """Return integer features for a candidate's format and context. `kind` is an index into `PII_KINDS`."""
    left_context, right_context = lower(left_context), lower(right_context)
    has_pii_context = coalesce(
        *(
            when(kind == index, left_context.rlike(pattern))
            for index, pattern in enumerate(PII_CONTEXT_PATTERNS.values())
        )
    )
    features = [
        *(kind == index for index in range(len(PII_KINDS))),
        length(value),
        *(regexp_count(value, lit(pattern)) for pattern in COUNT_FEATURE_PATTERNS),
        *(value.rlike(pattern) for pattern in FORMAT_PATTERNS.values()),
        (kind == PII_KINDS.index("card")) & passes_luhn(value),
        (kind == PII_KINDS.index("iban")) & passes_mod97(value),
        has_pii_context,
        left_context.rlike(rf"(?:{NON_PII_CONTEXT_PATTERN})\W*+(?:\w++\W*+)?$"),
        left_context.rlike(r"""[=:] ?["']?$"""),
        right_context.rlike(
            r"^ ?(?:%|€|km|kg|ms|bytes|people|euros?|dollars)(?![a-z])"
        ),
    ]
    return array(*(feature.cast("int") for feature in features))
