"""Column expressions that generate candidate PII spans and extract their format and context features.

Every pattern runs in linear time and constant stack space: quantifiers are possessive or bounded, and a match may
begin only at the start of a run of its characters.
"""

import operator
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from curbflow.llm.arrays import let, prefix_scan

KINDS = ("email", "ip", "card", "phone", "ssn", "iban", "secret")
CONTEXT_CHARACTERS = 40
CANDIDATES_SCHEMA = (
    "array<struct<kind:int,start:int,end:int,value:string,before:string,after:string>>"
)


def extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def passes_luhn(value: Column) -> Column:
    """Check whether a value has 13 to 19 digits and a valid Luhn check digit."""

    def weight_digit(digit: Column, position: Column) -> Column:
        return (
            F.when(position % 2 == 1, F.translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    def validate_digits(digits: Column) -> Column:
        total = F.aggregate(
            F.transform(F.split(F.reverse(digits), ""), weight_digit),
            F.lit(0),
            lambda acc, x: acc + x,
        )
        return F.when(F.length(digits).between(13, 19), total % 10 == 0).otherwise(
            False
        )

    return let(extract_digits(value), validate_digits)


def has_byte_parts(value: Column) -> Column:
    """Check whether every dot-separated part is an octet (at most 255), allowing any number of leading zeros."""
    return F.forall(
        F.split(value, r"\."),
        lambda part: part.rlike(r"\A0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})\z"),
    )


def passes_mod_97(value: Column) -> Column:
    """Check whether a value has the IBAN format and a valid mod-97 checksum."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        number = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(number < 10, 10).otherwise(100) + number) % 97

    rotated = F.regexp_replace(F.replace(value, F.lit(" ")), "^(.{4})(.*)", "$2$1")
    remainder = F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder)
    return F.when(
        value.rlike(r"\A[A-Z]{2}[0-9]{2}[A-Z0-9 ]{11,40}\z"), remainder == 1
    ).otherwise(False)


class CandidateGenerator(NamedTuple):
    """A rule that selects the leftmost, non-overlapping matches of ``pattern`` that pass the optional ``valid`` check.

    ``needles`` names a prefilter. Texts that fail it cannot match, so most texts skip the regex search.
    """

    kind: str
    needles: str
    pattern: str
    valid: Callable[[Column], Column] | None = None


_PREFILTERS = {
    "at": lambda text: text.contains("@"),
    "digit": lambda text: text.rlike("[0-9]"),
    "assignment": lambda text: text.contains("=") | text.contains(":"),
    "spelt at": lambda text: text.rlike(r"[@\[({<]")
    | text.contains(" dot ")
    | text.contains(" DOT "),
}

# High-precision patterns. Their matches are always accepted and bypass the model.
STRICT_GENERATORS = (
    CandidateGenerator(
        "email",
        "at",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    CandidateGenerator(
        "ip",
        "digit",
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        has_byte_parts,
    ),
    CandidateGenerator("card", "digit", r"[0-9](?:[\x20-]?[0-9])++", passes_luhn),
    CandidateGenerator(
        "phone",
        "digit",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: F.length(extract_digits(value)).between(9, 15),
    ),
)

_FIRST_DIGIT = r"[0-9](?<![0-9A-Za-z][0-9])"
_AT = r"(?: ?[\[({<](?i:at)[\])}>] ?| (?i:at) | ?@ ?)"
_DOT = r"(?: ?[\[({<](?i:dot)[\])}>] ?| (?i:dot) |\.)"
_MAILBOX = r"(?<![\p{L}\w.%+-])[\p{L}\w.%+-]{1,64}+"
_CARD_GROUPS = r"([ .-])(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{5})"
_AREA_CODE = r"[(0-9](?<![\w+][(0-9])[0-9]{1,4}+(?:\) ?|[ ./-])"
# The two short lookbehinds reject most positions before the expensive one runs.
_AFTER_SECRET_NAME = r"(?<=[=:\"' ])(?<=[=:] ?[\"']?)(?<=(?i:password|passwd|pwd|secret|token|key)[\"']? ?[=:] ?[\"']?)"

# High-recall patterns. Their spans may overlap each other and the strict spans.
LOOSE_GENERATORS = (
    CandidateGenerator(
        "email",
        "spelt at",
        rf"{_MAILBOX}{_AT}[\w-]{{1,63}}+(?:{_DOT}[\w-]{{2,63}}+){{1,6}}+",
    ),
    CandidateGenerator(
        "ip",
        "digit",
        rf"{_FIRST_DIGIT}[0-9]{{0,2}}+(?:(?:\[\.\]|\(\.\)|\.)[0-9]{{1,3}}+){{3}}(?![0-9])",
    ),
    CandidateGenerator(
        "ip",
        "assignment",
        r"(?<![\w:])(?:[0-9A-Fa-f]{1,4}+::?+){2,7}[0-9A-Fa-f]{1,4}+(?![\w:])",
    ),
    CandidateGenerator(
        "card", "digit", rf"{_FIRST_DIGIT}[0-9]{{12,18}}+(?![0-9A-Za-z])"
    ),
    CandidateGenerator(
        "card", "digit", rf"{_FIRST_DIGIT}[0-9]{{3}}{_CARD_GROUPS}(?![0-9])"
    ),
    CandidateGenerator(
        "phone", "digit", _AREA_CODE + r"(?:[0-9]{2,4}+[ .-]){0,3}[0-9]{2,8}+(?!\w)"
    ),
    CandidateGenerator(
        "phone",
        "digit",
        r"\+[0-9]{1,3}[ .-]?\(?[0-9]{3}\)?[ .-]?[0-9]{3}[ .-]?[0-9]{4}(?![0-9])",
    ),
    CandidateGenerator("phone", "digit", rf"{_FIRST_DIGIT}[0-9]{{8,11}}+(?!\w)"),
    CandidateGenerator(
        "ssn", "digit", rf"{_FIRST_DIGIT}[0-9]{{2}}([ -]?)[0-9]{{2}}\1[0-9]{{4}}(?!\w)"
    ),
    CandidateGenerator(
        "iban",
        "digit",
        r"[A-Z](?<!\w[A-Z])[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}+(?: ?[0-9]{1,3})?(?!\w)",
    ),
    CandidateGenerator("secret", "assignment", _AFTER_SECRET_NAME + r"[\w/+!@-]{6,}+"),
    CandidateGenerator(
        "secret", "digit", r"(?<![A-Za-z0-9_])(?=[A-Za-z_]*+[0-9])[A-Za-z0-9_]{20,}+"
    ),
)

# Keywords shortly before a span that suggest its kind of PII, and keywords that suggest it is not PII.
CONTEXT_KEYWORDS = {
    "email": "mail|contact|write|reach",
    "ip": r"\bip|host|client|server|address|from",
    "card": "card|visa|amex|credit|debit|pay|carte|karte|tarjeta",
    "phone": "phone|tel|tél|call|mobile|cell|fax|dial",
    "ssn": "ssn|social|taxpayer",
    "iban": "iban|account|bank|transfer|konto",
    "secret": "password|passwd|pwd|secret|token|key|bearer|credential",
}
NON_PII_KEYWORDS = (
    r"order|invoice|isbn|serial|tracking|version|release|build|\bref|sku|\bpart\b|item|ticket|section|chapter|page|"
    "commit|sha|md5|checksum|hash|total|price|time|date|year"
)


def prefilter_flags(text: Column) -> Column:
    """Return a struct of flags that tells :func:`generate_candidates` which generators can match."""
    return F.struct(
        *(prefilter(text).alias(name) for name, prefilter in _PREFILTERS.items())
    )


def generate_candidates(
    text: Column, flags: Column, generators: tuple[CandidateGenerator, ...]
) -> Column:
    """Return candidate spans as ``CANDIDATES_SCHEMA``. ``kind`` indexes ``KINDS``, and offsets are in code points."""
    empty = F.array().cast(CANDIDATES_SCHEMA)
    return F.concat(
        *(
            F.when(flags[gen.needles], _matches(text, gen)).otherwise(empty)
            for gen in generators
        )
    )


def candidate_features(candidate: Column) -> Column:
    """Return the feature vector that the trees use to score a candidate."""
    value = candidate.value
    before = candidate.before
    after = candidate.after

    def count_matches(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern))

    format_features = (
        *(candidate.kind == i for i in range(len(KINDS))),
        F.length(value),
        *map(
            count_matches,
            ("[0-9]", "[0-9]+", "[a-z]", "[A-Z]", " ", "-", r"\.", ":", r"[\[({<]"),
        ),
        F.length(F.regexp_extract(value, "[0-9]+", 0)),
        F.length(F.regexp_extract(F.reverse(value), "[0-9]+", 0)),
        passes_luhn(value),
        has_byte_parts(F.translate(value, "[]()", "")),
        passes_mod_97(value),
        *map(
            value.rlike,
            (
                "@",
                r"(?i)\bdot\b",
                "^[+0]",
                "::",
                "^[0-9a-f]++$",
                r"^(19|20)\d\d\b|\b(19|20)\d\d$",
            ),
        ),
        value.rlike("^(AKIA|ASIA|AIza|gh[opsu]_|sk_|xox)"),
    )
    context_features = (
        F.regexp_like(
            F.lower(before), F.lit(list(CONTEXT_KEYWORDS.values()))[candidate.kind]
        ),
        F.lower(before).rlike(rf"(?:{NON_PII_KEYWORDS})s?\b\W*(?:\w+\W+)?\z"),
        before.rlike(r"[=:] ?[\"']?\z"),
        before.rlike(r"(?<![#$])[#$€£]\z|\w[./-]\z"),
        after.rlike(r"\A[.,:/-][0-9]"),
    )
    return F.array(
        *(feature.cast("double") for feature in (*format_features, *context_features))
    )


def _matches(text: Column, generator: CandidateGenerator) -> Column:
    """Find one generator's candidates. Matches and gaps alternate, so a prefix sum of their lengths gives offsets."""
    pattern = F.lit(generator.pattern)

    def locate_matches(values: Column, gaps: Column) -> Column:
        def build_candidate(end: Column, i: Column) -> Column:
            context = (
                F.right(gaps[i], F.lit(CONTEXT_CHARACTERS)),
                F.left(gaps[i + 1], F.lit(2)),
            )
            kind = F.lit(KINDS.index(generator.kind))
            return F.struct(kind, end - F.length(values[i]), end, values[i], *context)

        strides = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(prefix_scan(strides, operator.add), build_candidate).cast(
            CANDIDATES_SCHEMA
        )

    def to_candidates(values: Column) -> Column:
        candidates = let(
            F.split(text, pattern), lambda gaps: locate_matches(values, gaps)
        )
        return F.when(F.size(values) > 0, candidates).otherwise(
            F.array().cast(CANDIDATES_SCHEMA)
        )

    candidates = let(F.regexp_extract_all(text, pattern, 0), to_candidates)
    return (
        F.filter(candidates, lambda candidate: generator.valid(candidate.value))
        if generator.valid
        else candidates
    )
