"""Synthetic labelled sentences for training the PII model when no annotated data is available.

Each contains one fake PII value or non-PII look-alike, with or without a context keyword.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.pii_candidates import (
    NEGATIVE_KEYWORDS,
    CONTEXT_KEYWORDS,
    PII_TYPES,
    UNITS,
    luhn_remainder,
)

# Each placeholder in a template is replaced by one of its characters, and ? by a card's Luhn check digit.
_PLACEHOLDER_CHARS = {
    "#": "0123456789",
    "%": "23456789",
    "^": "0123456789abcdef",
    "~": "aeioubdklmnprst",
}

# Formats that are PII in any context.
_UNAMBIGUOUS_TEMPLATES = {
    "email": "~~~~.~~~~~@~~~~~.com|~~é~~@~~~~.fr|~~~ü~##@~~ö~~~~~.de|~~~~~ @ ~~~~~~.org|~~~~ [at] ~~~~~ [dot] net"
    "|~~~~~~(at)~~~~.co.uk|~.~~~~# at ~~~~~~ dot com|~~~ at ~~ dot ~~~~ dot edu|~~~~##{at}~~~~~{dot}es",
    "ip": "1##.1##.%#.%#|%#[.]1##[.]%#[.]#|1##(.)%#(.)#(.)1##|%#.%#.1##[.]%#|1## dot %# dot # dot %#"
    "|2###:^^^^:^^^^:^^^^:^^^^:^^^^:^^^^:^^^^|2^^^:^^^:^:^^:^^^^:^^^:^:^^|2###:^^#::^^^^:^^|fe80::^^^^:^^^:^^^^:^^^^",
    "card": "4###.####.####.###?|5###/####/####/###?|4###  ####  ####  ###?|37##.######.####?|4##############?"
    "|5##############?|4### #### #### ###?|5###-####-####-###?|6011###########?",
    "phone": "(%##) %##-####|(%##)%##-####|+1 (%##) %##-####|1-%##-%##-####|+%# ## ### ####|+%#/###/######"
    "|(0##) #### ####",
}

# Formats that are PII unless the context indicates otherwise.
_LIKELY_TEMPLATES = {
    "phone": "%##-%##-####|%##.%##.####|0# ## ## ## ##|0#.##.##.##.##|0### #######|0## #### ####|0###/######"
}

# Formats that are PII only when preceded by a context keyword.
_POSSIBLE_TEMPLATES = {
    "phone": "%##-####|%#########|0#########|%## ### ###|%## %## ####|%## ## ## ##|%#######",
    "card": "4### #### #### ####|%###############|%###-####-####-####",
}

_NON_PII_TEMPLATES = (
    "20##-0%-1#|1#.0%.19##|0%/2#/20##|19##-20##|20##-1#-0% 1#:3#|%.#.##.####|%.##.%##.%##|%##.%##.%##.%##|1#:3#:0#"
    "|^^:^^:#^:^^:^^:^^|% ### ###|%# ### ###|%.###.###|%####.##|0.#######|%#.######|978-#-###-#####-#|978##########"
    "|1############|%######|%###########|# ## # ## ## #|## ## ## ##|####-####|%####-####|%# %## %###"
    "|~~~~@%.#.#|~~~~~ @ %#.##"
    "|~~~ @~~~~~~|~~~~@~~~~~|~~~~~~ @ ~~~~|~~~~ at ~~~~~~.com|~~~~~~~ at www.~~~~.org|~~ at ~~~.~~~~|1###############"
)

_NEUTRAL_PREFIXES = (
    "",
    "~~~~ ~~ ",
    "~~~~~~, ",
    "~~ ~~~~~. ",
    "~~~~\n",
    "~~~ (",
    "~~~~~: ",
)
_NEUTRAL_SUFFIXES = ("", " ~~~~ ~~", ". ~~~", ", ~~~~~", "\n~~~~", ") ~~")
_KEYWORD_SEPARATORS = (" ", ": ", " is ", " number ", " no. ", " ~~ ~~ ")


def generate_synthetic_examples(
    spark: SparkSession, num_examples: int = 12_000
) -> DataFrame:
    """Deterministically generate `num_examples` rows of `text` with ground-truth `spans` (kind, start, end)."""

    def keyword_prefixes(keywords: tuple[str, ...]) -> list[str]:
        return [
            f"~~~ {keyword}{separator}"
            for keyword in keywords
            for separator in _KEYWORD_SEPARATORS
        ]

    neutral = list(_NEUTRAL_PREFIXES)
    negative = keyword_prefixes(NEGATIVE_KEYWORDS)
    ambiguous_templates = "|".join(
        [*_LIKELY_TEMPLATES.values(), *_POSSIBLE_TEMPLATES.values()]
    )
    cases = [
        *[
            (kind, prefixes, _UNAMBIGUOUS_TEMPLATES[kind], _NEUTRAL_SUFFIXES)
            for kind in PII_TYPES
            for prefixes in (neutral, keyword_prefixes(CONTEXT_KEYWORDS[kind]))
        ],
        *[
            (kind, neutral, templates, _NEUTRAL_SUFFIXES)
            for kind, templates in _LIKELY_TEMPLATES.items()
        ],
        *[
            (
                kind,
                keyword_prefixes(CONTEXT_KEYWORDS[kind]),
                templates,
                _NEUTRAL_SUFFIXES,
            )
            for kind, templates in _LIKELY_TEMPLATES.items()
        ],
        *[
            (
                kind,
                keyword_prefixes(CONTEXT_KEYWORDS[kind]),
                templates,
                _NEUTRAL_SUFFIXES,
            )
            for kind, templates in _POSSIBLE_TEMPLATES.items()
        ],
        *[
            ("", neutral, templates, _NEUTRAL_SUFFIXES)
            for templates in _POSSIBLE_TEMPLATES.values()
        ],
        *[
            ("", prefixes, _NON_PII_TEMPLATES, _NEUTRAL_SUFFIXES)
            for prefixes in (neutral, neutral, neutral, neutral, neutral, negative)
        ],
        ("", negative, ambiguous_templates, _NEUTRAL_SUFFIXES),
        ("", neutral, ambiguous_templates, [f" {unit}" for unit in UNITS]),
        (
            "",
            ["~~~=", "~~/", "~~~-", "$"],
            ambiguous_templates,
            ["", "/~~~", "-~~", ".~~~"],
        ),
    ]

    def pick_by_hash(options: Column, salt: str) -> Column:
        return F.get(options, F.pmod(F.hash("id", F.lit(salt)), F.size(options)))

    def fill_placeholders(part: str) -> Column:
        when_clauses = " ".join(
            f"WHEN '{placeholder}' THEN '{chars}'"
            for placeholder, chars in _PLACEHOLDER_CHARS.items()
        )
        choices = f"CASE sign {when_clauses} ELSE sign END"
        sampled_char = f"SUBSTRING({choices}, 1 + PMOD(HASH(id, '{part}', place), GREATEST(LENGTH({choices}), 1)), 1)"
        return F.expr(
            f"ARRAY_JOIN(TRANSFORM(SPLIT({part}, ''), (sign, place) -> {sampled_char}), '')"
        ).alias(part)

    parts = ("kind", "before", "value", "after")
    case_array = F.lit(
        [
            [kind, "|".join(prefixes), templates, "|".join(suffixes)]
            for kind, prefixes, templates, suffixes in cases
        ]
    )
    sampled_parts = [
        pick_by_hash(F.split(pick_by_hash(case_array, "case")[i], r"\|"), part).alias(
            part
        )
        for i, part in enumerate(parts)
    ]
    sentences = (
        spark.range(num_examples)
        .select("id", *sampled_parts)
        .select("kind", *map(fill_placeholders, parts[1:]))
    )
    remainder = luhn_remainder("REGEXP_REPLACE(REPLACE(value, '?', '0'), '[^0-9]', '')")
    span = (
        "STRUCT(kind, LENGTH(before) AS start, LENGTH(before) + LENGTH(value) AS end)"
    )
    return sentences.selectExpr(
        f"CONCAT(before, REPLACE(value, '?', STRING((10 - {remainder}) % 10)), after) AS text",
        f"FILTER(ARRAY({span}), span -> span.kind != '') AS spans",
    )
