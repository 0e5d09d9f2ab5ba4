"""Synthetic annotated sentences for training a span model when no labelled data is available.

All addresses and numbers are randomly generated from templates, not taken from real people.
"""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.corpus import nested_literal
from tillroll.llm.pii_candidates import (
    COMMON_DOMAINS,
    CONTEXT_KEYWORDS,
    NON_PII_KEYWORDS,
    UNITS,
)
from tillroll.storage import stage_as_parquet

ANNOTATED_SCHEMA = "text string, spans array<struct<kind string, start int, end int>>"

# Template placeholders: # = digit, N = digit 2-9, I = card issuer digit, L = valid Luhn check digit,
# X = invalid check digit, O = octet, B = number above 255, H = hex digit, W = word, C = TLD.
PII_TEMPLATES = {
    "email": (
        "W at W dot C",
        "W.W [at] W [dot] C",
        "W(at)W.C",
        "W## @ W.C",
        "W[at]W.W[.]C",
    ),
    "ip": (
        "O[.]O[.]O[.]O",
        "O.O.O[.]O",
        "O dot O dot O dot O",
        "2001:HHH:HHHH::HHHH",
        "fe80::HHH:HHHH:HHHH:HHHH",
        "2HHH:HHHH:HHHH:HHHH:HHHH:HHHH:HHHH:HHHH",
    ),
    "card": ("I###.####.####.###L", "I### - #### - #### - ###L", "I##############L"),
    "phone": (
        "(N##) N##-####",
        "N##-N##-####",
        "N##.N##.####",
        "1-N##-N##-####",
        "0# ## ## ## ##",
        "0## #### ####",
        "0###/#######",
        "+N# ##/########",
    ),
}
# These count as PII only when preceded by a context keyword.
AMBIGUOUS_TEMPLATES = {
    "card": ("I### #### #### ###X", "I###-####-####-###X", "###############X"),
    "phone": ("N#########", "N##-####", "N## ### ###", "0##########", "N#######"),
}
NON_PII_TEMPLATES = (
    "20##-0N-1#",
    "19##/0N/2#",
    "1#.0N.20##",
    "0N/1#/19##",
    "20##-0N-2# 1#:3#",
    "19##-20##",
    "1#:3#:4#",
    "HH:HH:HH:HH:HH:HH",
    "978-#-###-#####-X",
    "978#########X",
    "N ### ### ###",
    "N.###.###",
    "N######.##",
    "#.########",
    "## ## ## ##",
    "N####-####",
    "+N### ###",
    "B.O.O.O",
    "O.O.B.B",
    "#.#.#####.###",
    "#################X",
    "W at W dot W",
    "W @ #.##",
)

_FILLER_WORDS = (
    "the",
    "we",
    "sent",
    "it",
    "to",
    "see",
    "und",
    "avec",
    "para",
    "was",
    "here",
    "from",
)


def generate_annotated_examples(
    spark: SparkSession, n_examples: int = 4000, seed: int = 0
) -> DataFrame:
    """Generate ``ANNOTATED_SCHEMA`` rows, each containing one PII value or one hard negative."""
    rng = random.Random(seed)
    examples = [_generate_example(rng) for _ in range(n_examples)]
    examples_literal = nested_literal(examples, f"array<struct<{ANNOTATED_SCHEMA}>>")
    # Stage as Parquet so that downstream query plans do not embed the examples as a literal.
    return stage_as_parquet(
        spark.range(1, numPartitions=1).select(F.inline(examples_literal))
    )


def _generate_example(rng: random.Random) -> dict:
    def choose_template(templates: dict[str, tuple[str, ...]]) -> tuple[str, str]:
        return rng.choice(
            [(kind, template) for kind in templates for template in templates[kind]]
        )

    is_pii = rng.random() < 0.5
    is_ambiguous = rng.random() < 0.3
    if is_pii:
        kind, template = choose_template(
            AMBIGUOUS_TEMPLATES if is_ambiguous else PII_TEMPLATES
        )
        context_words = (
            CONTEXT_KEYWORDS[kind]
            if is_ambiguous
            else CONTEXT_KEYWORDS[kind] + _FILLER_WORDS
        )
    else:
        template = (
            choose_template(AMBIGUOUS_TEMPLATES)[1]
            if is_ambiguous
            else rng.choice(NON_PII_TEMPLATES)
        )
        context_words = NON_PII_KEYWORDS + _FILLER_WORDS
    separator = rng.choice([" ", " ", ": ", " is "] + ([] if is_pii else [" #", " $"]))
    prefix = f"{rng.choice(_FILLER_WORDS)} {rng.choice(context_words)}{separator}"
    value = _fill_template(template, rng)
    suffix = rng.choice([" ", ". ", ", "]) + rng.choice(
        _FILLER_WORDS + (() if is_pii else UNITS)
    )
    spans = (
        [{"kind": kind, "start": len(prefix), "end": len(prefix + value)}]
        if is_pii
        else []
    )
    return {"text": prefix + value + suffix, "spans": spans}


def _fill_template(template: str, rng: random.Random) -> str:
    placeholder_values = {
        "#": string.digits,
        "N": "23456789",
        "I": "3456",
        "O": range(256),
        "B": range(256, 1000),
        "H": "0123456789abcdef",
        "C": COMMON_DOMAINS,
    }
    value = ""
    for char in template:
        if char in "LX":
            check_digit_offset = rng.randint(1, 9) if char == "X" else 0
            value += str((_luhn_check_digit(value) + check_digit_offset) % 10)
        elif char == "W":
            value += "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 9)))
        else:
            value += str(rng.choice(placeholder_values.get(char, char)))
    return value


def _luhn_check_digit(value: str) -> int:
    digits = [int(digit) for digit in reversed(re.findall("[0-9]", value))]
    return (
        -(sum(sum(divmod(2 * digit, 10)) for digit in digits[::2]) + sum(digits[1::2]))
        % 10
    )
