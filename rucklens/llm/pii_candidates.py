"""Proposing spans that may be personal data, and describing their format and context."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from rucklens.llm.frames import let
from rucklens.llm.text_spans import find_all

KINDS = ("email", "ip", "card", "phone", "ssn", "iban", "secret")

# Keywords that typically precede each PII kind, in English, German, French and Spanish.
_CONTEXT_PATTERNS = {
    "email": "mail|write|contact|reach|kontakt|courriel|correo",
    "ip": r"\bip|host|client|server|address|adresse|direcci",
    "card": "card|visa|amex|credit|debit|karte|carte|tarjeta",
    "phone": r"phone|\btel|call|dial|mobil|\bcell|fax|whatsapp|contact|reach|ruf|appel|llam",
    "ssn": "ssn|social security|taxpayer|tax id",
    "iban": "iban|account|bank|transfer|konto|compte|cuenta",
    "secret": r"token|secret|key\b|passw|pwd|bearer|credential|mot de passe|contraseña",
}

# Preceding keywords and trailing units that suggest a number is not PII.
_NON_PII_CONTEXT_PATTERN = (
    r"order|invoice|isbn|sku|serial|version|build|tracking|\bref|ticket|\bpart\b|item|model|commit"
    r"|\bsha|md5|checksum|hash|uuid|\bid\b|total|price|population|time|date|\bean\b|bestell|pedido"
)
_UNIT_PATTERN = r"^ ?(?:%(?!%)|€|(?:usd|eur|euros?|dollars|km|kg|ms|bytes|people|units|views|points)\b)"


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        value = (F.ascii(digit) - ord("0")) * (1 + index % 2)
        return F.when(value > 9, value - 9).otherwise(value)

    values = F.transform(F.split(F.reverse(digits), ""), weight_digit)
    return F.aggregate(values, F.lit(0), lambda total, value: total + value) % 10 == 0


def _passes_mod_97(value: Column) -> Column:
    def update_remainder(remainder: Column, character: Column) -> Column:
        code = F.ascii(character)
        as_digit = remainder * 10 + code - ord("0")
        as_letter = remainder * 100 + code - ord("A") + 10
        return F.when(code < ord("A"), as_digit).otherwise(as_letter) % 97

    rotated = F.regexp_replace(F.replace(value, F.lit(" ")), "^(.{4})(.*)", "$2$1")
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


def _is_ipv4_address(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_card(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(16, 19) & _passes_luhn(
        _extract_digits(value)
    )


def _is_phone(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(8, 15)


@dataclass(frozen=True)
class CandidateGenerator:
    """Generates candidate spans from matches of ``pattern`` that pass ``check``.

    ``needs`` is a substring prefilter: only texts containing at least one entry need to be scanned.
    """

    kind: str
    pattern: str
    needs: tuple[str, ...] = tuple("0123456789")
    check: Callable[[Column], Column] | None = None

    def propose(self, text: Column) -> Column:
        """Return candidate spans in :func:`find_all` format, with an added ``kind`` index."""
        spans = find_all(text, self.pattern)
        if self.check:
            spans = F.filter(spans, lambda span: self.check(span["value"]))
        kind = F.lit(KINDS.index(self.kind))
        return F.transform(spans, lambda span: span.withField("kind", kind))


# The possessive quantifiers and lookbehinds do not affect what matches. They prevent quadratic
# backtracking and stack overflows on long runs of letters or digits.

#: Formats treated as PII regardless of context.
STRICT_GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs=("@",),
    ),
    CandidateGenerator(
        "ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", check=_is_ipv4_address
    ),
    CandidateGenerator("card", r"[0-9](?:[ -]?[0-9])++", check=_is_card),
    CandidateGenerator(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]", needs=("+",), check=_is_phone
    ),
)

_AT_PATTERN = r"(?: ?[\[({](?:at|AT)[\])}] ?| (?:at|AT|@) )"
_DOT_PATTERN = r"(?: ?[\[({](?:dot|DOT)[\])}] ?| (?:dot|DOT) |\.)"

#: High-recall formats that overlap each other and produce many false positives.
LOOSE_GENERATORS = (
    CandidateGenerator(
        "email",
        rf"(?<![\w.%+-])[\w.%+-]++{_AT_PATTERN}[\w-]++(?:{_DOT_PATTERN}[\w-]++)++",
        needs=("at]", "at)", "at}", "AT]", "AT)", "AT}", " at ", " AT ", " @ "),
    ),
    CandidateGenerator(
        "ip",
        r"(?<![\w:])(?:\p{XDigit}{0,4}+:){2,7}+\p{XDigit}{1,4}+(?!\w)",
        needs=(":",),
    ),
    CandidateGenerator(
        "card",
        r"\d(?<!\w\d)\d{3}([ .-]?)(?:\d{4}\1\d{4}\1\d{1,7}|\d{6}\1\d{4,5})(?!\w)",
    ),
    CandidateGenerator(
        "phone",
        r"(?=[+(\d])(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{1,4}\) ?)?"
        r"(?:\d{1,5}(?:([ .-])\d{2,8}+)(?:\1\d{2,8}+){0,3}|\d{7,15})(?!\w)",
        check=lambda value: F.length(_extract_digits(value)).between(7, 15),
    ),
    CandidateGenerator("ssn", r"\d(?<![\w-]\d)\d{2}([ -]?)\d{2}\1\d{4}(?![\w-])"),
    CandidateGenerator(
        "iban", r"[A-Z](?<!\w.)[A-Z]\d{2}(?: ?[A-Z\d]{4}){2,7}(?: ?\d{1,3})?(?!\w)"
    ),
    CandidateGenerator(
        "secret", r"(?<![\w+/-])(?=[\w+/-]{20})(?=[A-Za-z_+/-]*+\d)[\w+/-]++"
    ),
    CandidateGenerator(
        "secret", r"""(?<=[:=] ?["']?)[^\s"':=/,;][^\s"',;]{5,}+""", needs=(":", "=")
    ),
)

# Patterns for the format features of a candidate value.
_VALUE_SHAPE_PATTERNS = {
    "international": r"^(?:\+|00)",
    "leading_zero": "^0",
    "bracketed": r"[\[({]",
    "spelled_dot": r"(?i)\bdot\b",
    "common_domain": r"(?i)\W(?:com|org|net|edu|gov|io|de|fr|es|uk)$",
    "only_hex": r"^\p{XDigit}++$",
    "shortened_address": "::",
    "card_issuer": "^[3-6]",
    "three_three_four": r"\d{3}\W{1,2}\d{3}\W\d{4}$",
    "date": r"^(?:(?:19|20)\d\d\W[01]\d\W[0-3]\d|[0-3]?\d\W[0-3]\d\W(?:19|20)\d\d)$",
    "years": r"^(?:(?:1\d|20)\d\d\W?)++$",
    "amount": r"^(?:[1-9]\d{0,2}(?:[ .]\d{3})++|\d++\.\d++)$",
    "key_prefix": "^(?:AKIA|gh[pos]_|sk[-_]|xox|AIza|eyJ)",
}
_CHARACTER_COUNT_PATTERNS = {
    "capitals": "[A-Z]",
    "small_letters": "[a-z]",
    "groups": r"[^\W_]+",
}


def features(span: Column) -> Column:
    """Return a struct of integer features for a candidate span."""
    value, kind = span["value"], span["kind"]

    def build_features(digits: Column, before: Column) -> Column:
        kind_cues = [
            F.when(kind == i, before.rlike(_CONTEXT_PATTERNS[name]))
            for i, name in enumerate(KINDS)
        ]
        columns = {
            **{f"is_{name}": kind == i for i, name in enumerate(KINDS)},
            **{
                name: value.rlike(pattern)
                for name, pattern in _VALUE_SHAPE_PATTERNS.items()
            },
            **{
                name: F.regexp_count(value, F.lit(pattern))
                for name, pattern in _CHARACTER_COUNT_PATTERNS.items()
            },
            "characters": F.length(value),
            "digits": F.length(digits),
            "variety": F.size(F.array_distinct(F.split(value, ""))),
            "checksum_holds": F.when(kind == KINDS.index("card"), _passes_luhn(digits))
            .when(kind == KINDS.index("iban"), _passes_mod_97(value))
            .otherwise(False),
            "own_cue": F.coalesce(*kind_cues),
            "other_cue": before.rlike(_NON_PII_CONTEXT_PATTERN),
            "sign_before": before.rlike("(?<![#$])[#$€£] ?$"),
            "unit_after": F.lower(span["after"]).rlike(_UNIT_PATTERN),
        }
        return F.struct(
            *(column.cast("int").alias(name) for name, column in columns.items())
        )

    inputs = F.array(_extract_digits(value), F.lower(span["before"]))
    return let(inputs, lambda pair: build_features(pair[0], pair[1]))


def find_candidate_spans(
    text: Column, generators: tuple[CandidateGenerator, ...]
) -> Column:
    """Return the candidate spans from all ``generators`` as a single array.

    Texts are prefiltered on required substrings, which is much cheaper than running the regexes.
    """

    def find_with_prefilter(substrings: tuple[str, ...]) -> Column:
        may_match = F.exists(
            F.lit(list(substrings)), lambda substring: text.contains(substring)
        )
        spans = F.concat(
            *(gen.propose(text) for gen in generators if gen.needs == substrings)
        )
        return F.when(may_match, spans).otherwise(F.array())

    return F.concat(
        *map(find_with_prefilter, dict.fromkeys(gen.needs for gen in generators))
    )
