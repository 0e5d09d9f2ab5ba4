"""Generate candidate PII spans and their format and context features in Spark SQL.

Patterns are anchored and use possessive quantifiers, so matching is linear in the text length.
"""

from dataclasses import dataclass

from tillroll.frames import sql_string_literal
from tillroll.llm.arrays import let, prefix_scan

PII_TYPES = ("email", "ip", "card", "phone")
CONTEXT_CHARS = 32

# Keywords that precede each PII type, keywords that precede non-PII numbers, and unit suffixes.
CONTEXT_KEYWORDS = {
    "email": ("email", "e-mail", "mail", "contact", "write"),
    "ip": ("ip", "ipv6", "host", "server", "client", "login"),
    "card": ("card", "visa", "mastercard", "amex", "carte", "tarjeta", "kreditkarte"),
    "phone": (
        "phone",
        "call",
        "tel",
        "mobile",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
}
NON_PII_KEYWORDS = (
    "order",
    "invoice",
    "isbn",
    "version",
    "serial",
    "ref",
    "total",
    "sku",
    "tracking",
)
UNITS = ("usd", "eur", "km", "kg", "bytes", "people", "units")
COMMON_DOMAINS = (
    "com",
    "org",
    "net",
    "edu",
    "gov",
    "io",
    "info",
    "uk",
    "de",
    "fr",
    "es",
)

_LOCAL_PART_CHAR = "[A-Za-z0-9._%+-]"
_DOMAIN_LABEL_CHAR = "[A-Za-z0-9-]"
_AT_PATTERN = r"(?: ?[\[(]at[\])] ?| at | ?@ ?)"
_DOT_PATTERN = r"(?: ?[\[(](?:dot|\.)[\])] ?| dot |\.)"
_DATE_PATTERN = (
    r"^((19|20)\d\d[ ./-][01]?\d[ ./-][0-3]?\d|[0-3]?\d[./-][0-3]?\d[./-](19|20))"
)


_DIGITS_SQL = "regexp_replace(span.value, '[^0-9]+', '')"
# The Luhn check doubles every second digit from the right and takes that product's digit sum.
_IS_CARD_NUMBER = let(
    "digits",
    _DIGITS_SQL,
    """length(digits) >= 13 AND length(digits) <= 19 AND aggregate(
        sequence(1, length(digits)), 0, (total, place) -> total + int(substr(
            IF(place % 2 = 1, digits, translate(digits, '0123456789', '0246813579')), -place, 1))
    ) % 10 = 0""",
)
_HAS_VALID_OCTETS = (
    "NOT span.value RLIKE '[1-9][0-9]{3}|[3-9][0-9]{2}|2[6-9][0-9]|25[6-9]'"
)
_HAS_PHONE_LENGTH = f"{_DIGITS_SQL} RLIKE '^[0-9]{{9,15}}$'"


@dataclass(frozen=True)
class CandidatePattern:
    """A regex that generates candidate spans for one PII type.

    ``check`` is an optional SQL predicate on ``span.value``. If set, matches that satisfy it are
    marked ``certain`` and the rest are dropped. Otherwise, all matches are scored by the model.
    """

    kind: str
    pattern: str
    check: str | None = None


# Keyed by a cheap prefilter regex. A text that fails it cannot match any pattern in the group.
CANDIDATE_PATTERNS = {
    "@": [
        CandidatePattern(
            "email",
            rf"(?:\G|(?<!{_LOCAL_PART_CHAR})){_LOCAL_PART_CHAR}++@{_DOMAIN_LABEL_CHAR}++(?:\.{_DOMAIN_LABEL_CHAR}++)++",
            "true",
        )
    ],
    r"(?i)[ \[(](?:at[\])]|dot[ \])]|\.[\])]|@ )": [
        CandidatePattern(
            "email",
            rf"(?i)(?<!{_LOCAL_PART_CHAR}){_LOCAL_PART_CHAR}++{_AT_PATTERN}{_DOMAIN_LABEL_CHAR}++(?:{_DOT_PATTERN}{_DOMAIN_LABEL_CHAR}++){{1,4}}+",
        )
    ],
    "[0-9]": [
        CandidatePattern("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _HAS_VALID_OCTETS),
        CandidatePattern("card", r"[0-9](?:[ -]?[0-9])++", _IS_CARD_NUMBER),
        CandidatePattern("phone", r"\+[0-9][ ().0-9-]+[0-9]", _HAS_PHONE_LENGTH),
        CandidatePattern(
            "ip",
            rf"(?<![\w.])[0-9]{{1,3}}+(?:{_DOT_PATTERN}[0-9]{{1,3}}+){{3}}(?!\w|\.[0-9])",
        ),
        CandidatePattern(
            "ip", r"(?i)(?<![\w:])[0-9a-f]{1,4}+(?:::?[0-9a-f]{1,4}+){2,7}+(?![\w:])"
        ),
        CandidatePattern(
            "card",
            r"(?<!\w)(?:[0-9]{4}(?:[ ./_-]{1,3}[0-9]{4}){3}|[0-9]{13,19}+)(?!\w)",
        ),
        CandidatePattern(
            "phone",
            r"(?<![\w+])(?=(?:[ ()./+-]{0,3}[0-9]){7})\+?\(?[0-9]{1,12}+"
            r"(?:(?:\) ?|[ ./-])[0-9]{2,8}+){0,5}+(?!\w)",
        ),
    ],
}


def candidate_spans_sql(text_col: str) -> str:
    """Build SQL for an array of spans: ``kind``, ``start``, ``end``, ``certain`` and ``features``.

    ``features`` is null for certain spans. ``text_col`` must name a column without nulls. Offsets
    are zero-based code point positions, and ends are exclusive.
    """
    candidates_sql = ", ".join(
        f"""IF({text_col} RLIKE {sql_string_literal(prefilter)},
            concat({", ".join(_pattern_matches_sql(text_col, pattern) for pattern in patterns)}), NULL)"""
        for prefilter, patterns in CANDIDATE_PATTERNS.items()
    )
    return f"""transform(
        flatten(filter(array({candidates_sql}), proposed -> proposed IS NOT NULL)),
        span -> named_struct(
            'kind', span.kind, 'start', span.start, 'end', span.end, 'certain', span.certain,
            'features', IF(span.certain, NULL, {_features_sql()})))"""


def _pattern_matches_sql(text_col: str, candidate_pattern: CandidatePattern) -> str:
    """Build SQL for the leftmost non-overlapping matches of a pattern.

    Offsets and context are derived from the text between matches.
    """
    regex_sql = sql_string_literal(candidate_pattern.pattern)
    end_offsets_sql = prefix_scan(
        "transform(found, (value, at) -> length(gaps[at]) + length(value))", "{} + {}"
    )
    span_structs_sql = f"""transform({end_offsets_sql}, (stop, at) -> named_struct(
        'kind', '{candidate_pattern.kind}', 'start', stop - length(found[at]), 'end', stop,
        'certain', {candidate_pattern.check is not None}, 'value', found[at],
        'before', lower(substr(gaps[at], -{CONTEXT_CHARS})),
        'after', lower(substr(gaps[at + 1], 1, {CONTEXT_CHARS}))))"""
    with_gaps_sql = let(
        "gaps",
        f"IF(size(found) > 0, split({text_col}, {regex_sql}), NULL)",
        span_structs_sql,
    )
    spans_sql = let(
        "found", f"regexp_extract_all({text_col}, {regex_sql}, 0)", with_gaps_sql
    )
    return (
        f"filter({spans_sql}, span -> {candidate_pattern.check})"
        if candidate_pattern.check
        else spans_sql
    )


def _features_sql() -> str:
    def keyword_regex(words: tuple[str, ...]) -> str:
        return rf"(?<!\p{{L}})(?:{'|'.join(words)})(?!\p{{L}})"

    def rlike_sql(field: str, pattern: str) -> str:
        return f"span.{field} RLIKE {sql_string_literal(pattern)}"

    count_patterns = [
        "[0-9]",
        "[0-9]+",
        "[0-9]{4,}",
        "[A-Za-z]",
        r"\.",
        "-",
        " ",
        ":",
        "/",
        r"[\[(]",
    ]
    flag_patterns = [
        r"^\(?0",
        r"^\(?\+",
        "^[3-6]",
        "::",
        _DATE_PATTERN,
        f"(?i){keyword_regex(COMMON_DOMAINS)}$",
    ]
    format_features = [
        *(f"span.kind = '{kind}'" for kind in PII_TYPES),
        *(
            f"least(regexp_count(span.value, {sql_string_literal(pattern)}), 64)"
            for pattern in count_patterns
        ),
        *(rlike_sql("value", pattern) for pattern in flag_patterns),
        _IS_CARD_NUMBER,
        _HAS_VALID_OCTETS,
    ]
    context_features = [
        " OR ".join(
            f"span.kind = '{kind}' AND {rlike_sql('before', keyword_regex(CONTEXT_KEYWORDS[kind]))}"
            for kind in PII_TYPES
        ),
        rlike_sql("before", keyword_regex(NON_PII_KEYWORDS)),
        rlike_sql("before", "[$€£#=] ?$"),
        rlike_sql("before", r"[\w./:-]$"),
        rlike_sql("after", f"^ ?{keyword_regex(UNITS)}"),
        rlike_sql("after", r"^[ ./:-]?[0-9]"),
    ]
    return f"array({', '.join(f'int({feature})' for feature in format_features + context_features)})"
