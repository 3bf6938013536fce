"""PII formats: patterns that are always reported, high-recall candidate patterns, and features to classify candidates.

The patterns use possessive quantifiers and lookbehinds, so that very long runs of letters or digits are matched in
linear time without overflowing the stack.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    coalesce,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    size,
    split,
    transform,
    translate,
    when,
)

from wardledger.llm.spans import let

# Supported PII kinds, in output order.
PII_KINDS = ("email", "ip", "card", "phone", "ssn", "iban")

CONTEXT_CHARS = 32

# English, German, French and Spanish cue words that precede PII or non-PII values, and units that follow numbers.
PERSONAL_CUES = (
    "account address amex bank call card carte cell client compte contact correo courriel cuenta email fax handy host "
    "iban ip karte konto login mail mastercard mobile phone reach security ssn tarjeta tel telefon telephone teléfono "
    "téléphone visa write"
).split()
IMPERSONAL_CUES = (
    "amount article bestellung build chapter commande date factura facture invoice isbn item model order page part "
    "pedido population price rechnung ref release score section serial sku ticket timestamp total tracking version"
).split()
UNITS = "bytes dollars eur euros items kg km ms people points units usd views".split()


class PiiPattern(NamedTuple):
    """A regex for one PII kind. ``hint`` names a cheaper prefilter that matches every text the regex matches."""

    kind: str
    hint: str
    pattern: str
    is_valid: Callable[[Column], Column] | None = None


def extract_digits(value: Column) -> Column:
    """Remove all characters except ASCII digits."""
    return regexp_replace(value, "[^0-9]+", "")


def passes_luhn(digits: Column) -> Column:
    """Return whether a digit string passes the Luhn checksum used by payment cards."""

    def get_luhn_term(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 1, translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .try_cast("int")
        )

    terms = transform(split(reverse(digits), ""), get_luhn_term)
    return aggregate(terms, lit(0), lambda acc, value: acc + value) % 10 == 0


def is_card_number(value: Column) -> Column:
    """Return whether a string contains 13 to 19 digits that pass the Luhn check."""
    return let(
        extract_digits(value),
        lambda digits: length(digits).between(13, 19) & passes_luhn(digits),
    )


def is_ip_address(value: Column) -> Column:
    """Return whether a string is an IPv4 address: four dot-separated numbers of at most 255."""
    octet = "(?=[0-9])0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})"
    return value.rlike(rf"\A{octet}(?:\.{octet}){{3}}\z")


def passes_iban_check(value: Column) -> Column:
    """Return whether an IBAN, with its first four characters moved to the end, equals 1 modulo 97."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        code = F.ascii(char)
        return (
            when(code >= ord("A"), remainder * 100 + code - 55).otherwise(
                remainder * 10 + code - 48
            )
            % 97
        )

    rotated = regexp_replace(replace(value, lit(" ")), "^(.{4})(.*)", "$2$1")
    return value.rlike("^[A-Z]{2}[0-9]{2}") & (
        aggregate(split(rotated, ""), lit(0), update_remainder) == 1
    )


PREFILTER_PATTERNS = {
    "digit": "[0-9]",
    "at": r"@|[\[({] ?(?i:at) ?[\])}]| (?:dot|DOT) ",
}

# Patterns whose valid matches are always reported. The \G lets an email address start where the previous one ends.
CERTAIN_PATTERNS = (
    PiiPattern(
        "email",
        "at",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    PiiPattern("ip", "digit", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", is_ip_address),
    PiiPattern("card", "digit", r"[0-9](?:[ -]?[0-9])++", is_card_number),
    PiiPattern(
        "phone",
        "digit",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: length(extract_digits(value)).between(9, 15),
    ),
)

_AT_PATTERN = r"(?: ?[\[({] ?(?i:at) ?[\])}] ?| (?:at|AT|@) |@)"
_DOT_PATTERN = r"(?: ?[\[({] ?(?i:dot) ?[\])}] ?| (?:dot|DOT) |\.)"
_NAME, _LABEL = r"[\w%+-]{1,64}+", r"[\w-]{1,63}+"
_GROUPED_CARD_PATTERN = (
    r"[0-9]{4}([ .-])(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{5})"
)

# Patterns that only generate candidates for the model. They overlap, and also match dates, prices and serial numbers.
CANDIDATE_PATTERNS = (
    PiiPattern(
        "email",
        "at",
        rf"(?<![\w.%+-]){_NAME}(?:{_DOT_PATTERN}{_NAME}){{0,3}}{_AT_PATTERN}{_LABEL}(?:{_DOT_PATTERN}{_LABEL}){{1,4}}",
    ),
    PiiPattern(
        "ip", "digit", r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])"
    ),
    PiiPattern(
        "card",
        "digit",
        rf"(?<![0-9])(?:[0-9]{{13,19}}|{_GROUPED_CARD_PATTERN})(?![0-9])",
    ),
    PiiPattern(
        "phone",
        "digit",
        r"(?<![0-9])(?:\+?1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
    ),
    PiiPattern(
        "phone", "digit", r"(?<![0-9])[+(]?[0-9](?:[ ()./-]{0,2}[0-9]){6,14}(?![0-9])"
    ),
    PiiPattern("ssn", "digit", r"(?<![0-9])[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}(?![0-9])"),
    PiiPattern(
        "iban",
        "digit",
        r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?(?!\w)",
    ),
)

# Boolean format features, matched against the candidate's own text.
_FORMAT_FEATURE_PATTERNS = {
    "international": r"^(?:\+|00)",
    "trunk_prefix": r"^\(?0[1-9]",
    "brackets": r"[\[({]",
    "spaces": " ",
    "dashes": "-",
    "dots": r"\.",
    "letters": "[A-Za-z]",
    "double_colon": "::",
    "spelled_out": r"(?i)\bdot\b|[\[({@]",
    "area_code": r"^(?:\+?1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}$",
    "three_two_four": r"^[0-9]{3}[ -][0-9]{2}[ -][0-9]{4}$",
    "year_first": r"^\(?(?:19|20)[0-9]{2}[./-](?:[01]?[0-9][./-]|19|20)",
    "year_last": r"^\(?[0-3]?[0-9][./-][0-3]?[0-9][./-](?:19|20)[0-9]{2}",
    "thousands": r"^[1-9][0-9]{0,2}(?:[ .][0-9]{3})+$",
}


def _build_preceding_cue_pattern(cues: list[str]) -> str:
    return rf"(?iU)\b(?:{'|'.join(cues)})\b(?:\W+\w+){{0,2}}\W*$"


def extract_candidate_features(kind: Column, match: Column) -> Column:
    """Return a candidate's format and context features as an array of small integers."""
    value = match["value"]
    left_context = match["before"]
    right_context = match["after"]
    digit_group_lengths = transform(
        regexp_extract_all(value, lit("[0-9]+"), 0), lambda group: length(group)
    )
    features = [
        *(kind == name for name in PII_KINDS),
        length(value),
        length(extract_digits(value)),
        size(digit_group_lengths),
        array_max(digit_group_lengths),
        array_min(digit_group_lengths),
        is_card_number(value),
        is_ip_address(value),
        passes_iban_check(value),
        *(value.rlike(pattern) for pattern in _FORMAT_FEATURE_PATTERNS.values()),
        left_context.rlike(_build_preceding_cue_pattern(PERSONAL_CUES)),
        left_context.rlike(_build_preceding_cue_pattern(IMPERSONAL_CUES)),
        left_context.rlike(r"(?:[\w/$€£]|\w[.-])\z")
        | right_context.rlike(r"^(?:[\w/%]|[.,:-][0-9])"),
        left_context.rlike(r"[0-9] \z") | right_context.rlike("^ [0-9]"),
        right_context.rlike(rf"(?i)^ ?(?:{'|'.join(UNITS)})\b"),
    ]
    return array(*(coalesce(feature.cast("int"), lit(0)) for feature in features))
