"""Candidate span generation and feature extraction for PII detection, implemented entirely in SQL.

Patterns are anchored to positions where a match can start and never backtrack over a repeated group, so a
megabyte of digits or letters is scanned in one pass and cannot overflow the regex engine's stack.
"""

from dataclasses import dataclass

from footfall.llm.span_sql import let, regex_spans

PII_TYPES = ("email", "ip", "card", "phone")

# Context keywords that indicate each kind of PII, and keywords that indicate a non-PII number or name.
CONTEXT_KEYWORDS = {
    "email": ("email", "e-mail", "mail", "write to", "contact", "courriel", "correo"),
    "ip": ("ip", "host", "server", "client", "address", "connected from"),
    "card": ("card", "visa", "mastercard", "amex", "karte", "carte", "tarjeta"),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "dial",
        "telefon",
        "téléphone",
        "teléfono",
    ),
}
NEGATIVE_KEYWORDS = (
    "order",
    "invoice",
    "isbn",
    "serial",
    "version",
    "part",
    "ticket",
    "tracking",
    "total",
    "build",
    "sku",
)
UNITS = ("km", "kg", "mb", "bytes", "usd", "eur", "people", "units")

_DIGITS = "REGEXP_REPLACE(span.value, '[^0-9]', '')"


@dataclass(frozen=True)
class CandidateGenerator:
    """Generates candidates from matches of `pattern` that pass `test`, in texts that pass the cheaper `only_if` prefilter."""

    kind: str
    pattern: str
    only_if: str = "has_digit"
    test: str = "TRUE"

    def sql(self, generator_id: int) -> str:
        candidates = f"FILTER({regex_spans('text', self.pattern, self.only_if)}, span -> {self.test})"
        fields = "span.start, span.end, span.value, span.before, span.after"
        return f"TRANSFORM({candidates}, span -> STRUCT('{self.kind}' AS kind, {generator_id} AS generator, {fields}))"


def luhn_remainder(digits: str) -> str:
    """Build SQL for the Luhn checksum modulo 10, which is 0 if valid. TRANSLATE does the double-and-sum-digits step."""
    digit = "SUBSTRING(figures, -place, 1)"
    term = (
        f"INT(IF(place % 2 = 0, TRANSLATE({digit}, '123456789', '246813579'), {digit}))"
    )
    total = (
        f"AGGREGATE(SEQUENCE(1, LENGTH(figures)), 0, (total, place) -> total + {term})"
    )
    return let("figures", f"CONCAT('0', {digits})", f"{total} % 10")


def _parts_at_most(limit: int) -> str:
    return f"FORALL(REGEXP_EXTRACT_ALL(span.value, '[0-9]+', 0), part -> (TRY_CAST(part AS INT) <= {limit}) IS TRUE)"


# Rules for standard formats, whose matches are always treated as PII.
BASE_RULES = (
    CandidateGenerator(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        only_if="CONTAINS(text, '@')",
    ),
    CandidateGenerator(
        "ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", test=_parts_at_most(255)
    ),
    CandidateGenerator(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        test=f"IF(LENGTH({_DIGITS}) BETWEEN 13 AND 19, {luhn_remainder(_DIGITS)} = 0, FALSE)",
    ),
    CandidateGenerator(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]", test=f"LENGTH({_DIGITS}) BETWEEN 9 AND 15"
    ),
)

_SPELLED_DOMAIN = r"(?:[\[({]at[\])}] ?|(?<= )at )[\w-]++(?:(?: ?[\[({]dot[\])}] ?| dot |\.)[a-z]{2,}+)++"

# High-recall patterns that overlap each other and the base rules, and produce many false positives.
GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++ ?@ ?[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)*+",
        only_if="CONTAINS(text, '@')",
    ),
    CandidateGenerator(
        "email",
        rf"(?i)(?<![\w.+-])[\w.+-]++ ?{_SPELLED_DOMAIN}",
        only_if=r"text RLIKE r'(?i)at(?:[\])}]| [\w-]++(?:\.[a-z]| ?[\[({ ]dot\b))'",
    ),
    CandidateGenerator(
        "ip",
        r"(?<![0-9])[0-9]{1,3}+(?:(?:\.|\[\.\]|\(\.\)| dot )[0-9]{1,3}+){3}(?![0-9])",
    ),
    CandidateGenerator(
        "ip", r"(?<![\w:])[0-9A-Fa-f]{1,4}+(?::[0-9A-Fa-f]{0,4}+){2,7}+(?![\w:])"
    ),
    CandidateGenerator(
        "card",
        r"(?<![0-9])[0-9]{4}(?:(?:[ ./-]{1,2}[0-9]{4}){3}|[ .-][0-9]{6}[ .-][0-9]{5}|[0-9]{9,15})(?![0-9])",
    ),
    CandidateGenerator(
        "phone",
        r"(?<![\w+])(?:\+?1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
    ),
    CandidateGenerator(
        "phone",
        r"(?<![\w+])\+?(?:\([0-9]{1,5}\) ?)?[0-9]++(?:[ ./-][0-9]++){0,5}+(?!\w)",
        test=f"LENGTH({_DIGITS}) BETWEEN 7 AND 15",
    ),
)


def _preceded_by(keywords: tuple[str, ...]) -> str:
    return rf"span.before RLIKE r'(?iU)\b(?:{'|'.join(keywords)})\b[^\n]{{0,14}}\z'"


def _count_matches(pattern: str) -> str:
    return f"REGEXP_COUNT(span.value, r'{pattern}')"


FEATURES = {
    "generator": "span.generator",
    "length": "LENGTH(span.value)",
    "digits": _count_matches("[0-9]"),
    "letters": _count_matches(r"\p{L}"),
    "groups": _count_matches("[0-9]+"),
    "spaces": _count_matches(" "),
    "dots": _count_matches(r"\.|\bdot\b"),
    "dashes": _count_matches("[/-]"),
    "colons": _count_matches(":"),
    "brackets": _count_matches(r"[\[({]"),
    "first_group": "LENGTH(REGEXP_EXTRACT(span.value, '[0-9]+', 0))",
    "last_group": "LENGTH(REGEXP_EXTRACT(REVERSE(span.value), '[0-9]+', 0))",
    "first_digit": f"INSTR('0123456789', LEFT({_DIGITS}, 1))",
    "has_plus": "STARTSWITH(span.value, '+')",
    "is_shortened": "CONTAINS(span.value, '::')",
    "spells_dot": r"span.value RLIKE r'(?i)\bdot\b'",
    "has_top_domain": r"span.value RLIKE r'(?i)(?:\.|dot\W{1,2})[a-z]{2,6}\z'",
    "holds_date": r"span.value RLIKE r'\b(?:(?:19|20)\d\d[./-]\d\d?[./-]\d\d?|\d\d?[./-]\d\d?[./-](?:19|20)\d\d)\b'",
    "passes_luhn": luhn_remainder(f"RIGHT({_DIGITS}, 19)") + " = 0",
    "parts_are_bytes": _parts_at_most(255),
    "cue_before": " OR ".join(
        f"span.kind = '{kind}' AND {_preceded_by(CONTEXT_KEYWORDS[kind])}"
        for kind in PII_TYPES
    ),
    "counter_cue_before": _preceded_by(NEGATIVE_KEYWORDS),
    "joined_before": r"span.before RLIKE r'(?:[#=$€£_/]|\w[.,-])\z'",
    "joined_after": r"span.after RLIKE r'^(?:[_/%]|[.,:-]\w)'",
    "unit_after": rf"span.after RLIKE r'(?i)^ ?(?:{'|'.join(UNITS)})\b'",
}


def candidate_spans(generators: tuple[CandidateGenerator, ...]) -> str:
    """Build SQL for the spans `generators` find in the `text` column: (kind, generator, start, end, value, before, after)."""
    spans = ", ".join(
        generator.sql(generator_id) for generator_id, generator in enumerate(generators)
    )
    return let(
        "has_digit",
        " OR ".join(f"CONTAINS(text, '{digit}')" for digit in range(10)),
        f"CONCAT({spans})",
    )


def feature_array() -> str:
    """Build SQL for the FEATURES of the candidate `span`, as an array of integers from 0 to 99."""
    return f"ARRAY({', '.join(f'LEAST(INT({feature}), 99)' for feature in FEATURES.values())})"
