"""String cleaning and parsing expressions."""

from __future__ import annotations

from spendcast.functions.sql import literal, literals

# All Unicode whitespace; the ideographic space U+3000 has the highest code point.
WHITESPACE = "".join(chr(code) for code in range(0x3001) if chr(code).isspace())

# CSV values that are treated as null.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_MOJIBAKE_PATTERN = r"[\xC2\xC3][\x80-\xBF]"


def strip(text: str) -> str:
    """Trim leading and trailing whitespace, including tabs, line breaks and non-breaking spaces.

    Most values start and end with a visible ASCII character. A fast path checks the first and last byte
    to skip the character-set trim, which is several times more expensive.
    """
    last_byte = f"substring(CAST({text} AS BINARY), -1, 1)"
    is_trimmed = f"{text} >= '!' AND {text} <= '~' AND {last_byte} >= X'21' AND {last_byte} <= X'7E'"
    return f"IF({is_trimmed}, {text}, btrim({text}, {literal(WHITESPACE)}))"


def normalize_name(text: str) -> str:
    """Trim and lowercase an item name for comparison."""
    return f"lower({strip(text)})"


def id_as_string(value: str) -> str:
    """Cast an id or flag to a trimmed string, removing the ``.0`` suffix that spreadsheets add to numbers."""
    return rf"regexp_replace(btrim(CAST({value} AS STRING), {literal(WHITESPACE)}), r'\.0\z', '')"


def is_blank(text: str) -> str:
    """Check whether the string is null or empty."""
    return f"(coalesce({text}, '') = '')"


def null_if_missing(value: str) -> str:
    """Replace a value with null if it exactly matches one of ``MISSING_MARKERS``."""
    return f"IF({value} IN ({literals(MISSING_MARKERS)}), NULL, {value})"


def is_integer(text: str) -> str:
    """Check whether the string consists of digits with an optional sign."""
    return rf"({text} RLIKE r'^[+-]?[0-9]++\z')"


def is_plain_number(text: str) -> str:
    """Check whether the string is digits with an optional sign and decimal point, but no exponent or separators."""
    return rf"({text} RLIKE r'^[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)\z')"


def parse_number(text: str, number_type: str) -> str:
    """Trim and parse a plain number; null if the string is invalid or overflows ``number_type``."""
    trimmed = strip(text)
    return f"IF({is_plain_number(trimmed)}, try_cast({trimmed} AS {number_type}), NULL)"


def words(text: str, min_letters: int = 3) -> str:
    """Extract the sorted, distinct runs of at least ``min_letters`` letters."""
    return rf"sort_array(array_distinct(regexp_extract_all({text}, r'\p{{L}}{{{min_letters},}}+', 0)))"


def has_mojibake(text: str) -> str:
    """Check whether the string contains an accented character whose two UTF-8 bytes were decoded as Latin-1."""
    has_lead_byte = " OR ".join(
        f"contains({text}, {literal(lead)})" for lead in "\xc2\xc3"
    )
    return f"(({has_lead_byte}) AND {text} RLIKE r'{_MOJIBAKE_PATTERN}')"


def repair_mojibake(text: str) -> str:
    """Re-decode each mojibake character pair as UTF-8, leaving the rest of the string unchanged."""
    segments = f"regexp_extract_all({text}, r'(?s){_MOJIBAKE_PATTERN}|.', 0)"
    repaired = (
        "IF(length(piece) = 2, decode(encode(piece, 'ISO-8859-1'), 'UTF-8'), piece)"
    )
    return f"array_join(transform({segments}, piece -> {repaired}), '')"


def escape_line_breaks(text: str) -> str:
    r"""Escape line breaks and backslashes as ``\n``, ``\r`` and ``\\``, only in strings that contain a line break."""
    escaped = text
    for character, escape in (("\\", r"\\"), ("\n", r"\n"), ("\r", r"\r")):
        escaped = f"replace({escaped}, {literal(character)}, {literal(escape)})"
    return rf"IF({text} RLIKE r'[\n\r]', {escaped}, {text})"
