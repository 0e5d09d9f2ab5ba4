"""DuckDB SQL fragments that parse null tokens, numbers and dates from strings."""

from tillroll.functions.parsing import NULL_TOKENS

NUMBER_PATTERN = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"

_HOUR, _SIXTY = r"([01]\d|2[0-3])", r"[0-5]\d"
_ISO_PATTERN = (
    rf" *\d{{4}}-\d\d-\d\d([ T]{_HOUR}:{_SIXTY}(:{_SIXTY}(\.\d{{1,6}})?)?"
    rf"(Z|[+-]{_HOUR}:{_SIXTY})?)? *"
)
_MONTH_FIRST_PATTERN = (
    rf" *\d\d?/\d\d?/(\d\d|\d{{4}})( (\d|{_HOUR}):{_SIXTY}(:{_SIXTY})?)? *"
)


def null_if_token(text: str) -> str:
    """Return SQL that replaces null tokens in ``text`` with null."""
    tokens = ", ".join(f"'{token}'" for token in NULL_TOKENS)
    return f"CASE WHEN {text} NOT IN ({tokens}) THEN {text} END"


def parse_number(text: str) -> str:
    """Return SQL that parses ``text`` as a double, or null if invalid."""
    return f"CASE WHEN regexp_full_match({text}, '{NUMBER_PATTERN}') THEN trim({text})::DOUBLE END"


def parse_timestamp(text: str) -> str:
    """Return SQL that parses ``text`` as a timestamp, ignoring any UTC offset, or null if invalid."""
    return rf"""CASE
        WHEN regexp_full_match({text}, '{_ISO_PATTERN}') THEN
            try_cast(regexp_replace(trim({text}), '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)
        WHEN regexp_full_match({text}, '{_MONTH_FIRST_PATTERN}') THEN try_strptime(
            regexp_replace(trim({text}), '^(\d+/\d+/)(\d\d)\b', '\120\2'),
            ['%m/%d/%Y', '%m/%d/%Y %H:%M', '%m/%d/%Y %H:%M:%S'])
    END"""
