"""SQL expressions for candidate PII spans and the features that separate real PII from false positives.

Generators deliberately favour recall, and their matches may overlap. Their patterns limit backtracking and
never recurse, so matching time is linear in the text length.
"""

from __future__ import annotations

from typing import NamedTuple

from spendcast.functions.arrays import let, prefix_scan
from spendcast.functions.sql import literal, literals

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "national_id", "iban", "secret")

_CONTEXT_CHARS = 32
_MAX_CUE_DISTANCE = 12
_DIGITS = "regexp_replace(value, '[^0-9]', '')"
# Luhn check: double every second digit from the right and sum all resulting digits; the total must be divisible by 10.
# Digits are processed in pairs, using a lookup table of the contribution of each pair from 00 to 99.
_LUHN_PAIRS = literals(
    sum(divmod(2 * tens, 10)) + ones for tens in range(10) for ones in range(10)
)
_IS_VALID_CARD_NUMBER = let(
    f"""length(digits) BETWEEN 13 AND 19 AND aggregate(sequence(1, 19, 2), 0,
        (total, at) -> total + array({_LUHN_PAIRS})[int(substr(padded, at, 2))]) % 10 = 0""",
    digits=_DIGITS,
    padded="lpad(digits, 20, '0')",
)
_HAS_VALID_OCTETS = "forall(split(value, '[.]'), part -> part RLIKE '^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$')"
# IBAN checksum (ISO 13616): move the first four characters to the end and map letters to 10-35; the result mod 97 must be 1.
_MOD_97 = """aggregate(regexp_extract_all(concat(substr(value, 5), left(value, 4)), '[0-9A-Z]', 0), 0,
    (rest, sign) -> IF(sign < 'A', rest * 10 + ascii(sign) - 48, rest * 100 + ascii(sign) - 55) % 97) = 1"""

_AT_PATTERN = r"(?:\x20?[\[(](?i:at)[\])]\x20?|\x20(?i:at)\x20|\x20?@\x20?)"
_DOT_PATTERN = r"(?:\x20?[\[(](?i:dot)[\])]\x20?|\x20(?i:dot)\x20|\.)"
_SECRET_LABEL_PATTERN = r"(?i:pass(?:word|wd|code|phrase)|pwd|secret|token|key|bearer)\x20(?:is\x20|was\x20)?"
# Matches a value including internal punctuation, but not punctuation that ends a clause or precedes the next assignment.
_SECRET_VALUE_PATTERN = (
    r"""(?:[^\s"';&,.)]|[;&,.)](?=[^\s"';&,.)])(?!\w{1,32}=)){6,}+"""
)
_URL_USER_PATTERN = r"://[^\s/:@]{0,24}:"
# Adjacent cells in the middle of a row of numbers can look like a phone or card number.
_IS_IN_NUMERIC_CONTEXT = (
    "before <> '' AND after <> '' AND NOT concat(before, value, after) RLIKE '[^0-9 ]'"
)

# Cheap checks on the whole text, so that a generator only runs on texts it could match.
_PREFILTERS = {
    "has_digit": "scanned RLIKE '[0-9]'",
    "has_at": "contains(scanned, '@')",
    "has_spelled_at": f"scanned RLIKE {literal(r'(?i)[\[(\x20](?:at[\])]|dot[\])\x20])')}",
    "has_assignment": "contains(scanned, '=') OR contains(scanned, ':')",
    "has_statement": f"scanned RLIKE {literal(f'(?=[bkpstBKPST][aeowAEOW]){_SECRET_LABEL_PATTERN}')}",
}


class CandidateGenerator(NamedTuple):
    """Generates candidates from the leftmost matches of ``pattern`` in texts that pass the ``sign`` prefilter.

    Matches that satisfy ``certain`` are base spans and are always kept. Matches that satisfy ``unless`` show
    no evidence of their kind and are dropped before any features are computed.
    """

    kind: str
    sign: str
    pattern: str
    certain: str = "false"
    unless: str | None = None


GENERATORS = (
    CandidateGenerator(
        "email",
        "has_at",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "true",
    ),
    CandidateGenerator(
        "ip",
        "has_digit",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        _HAS_VALID_OCTETS,
    ),
    CandidateGenerator(
        "card", "has_digit", r"[0-9](?:[\x20-]?[0-9]){12,}+", _IS_VALID_CARD_NUMBER
    ),
    CandidateGenerator(
        "phone",
        "has_digit",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        f"length({_DIGITS}) BETWEEN 9 AND 15",
    ),
    # Email addresses obfuscated with words or spaces to evade scrapers.
    CandidateGenerator(
        "email",
        "has_at OR has_spelled_at",
        rf"(?<![\w.%+-])[\w.%+-]++{_AT_PATTERN}[\w-]++(?:{_DOT_PATTERN}[\w-]++)++",
    ),
    # IPv6 addresses.
    CandidateGenerator(
        "ip",
        "has_assignment",
        r"(?<![\w:])(?:\p{XDigit}{0,4}:){2,7}\p{XDigit}{1,4}(?![\w:])",
    ),
    # Card or phone numbers next to other digits, which the greedy patterns above would include in the match.
    CandidateGenerator(
        "card",
        "has_digit",
        r"[0-9](?<![0-9]{2})[0-9]{3}([\x20.-]?)[0-9]{4}\1[0-9]{4}\1[0-9]{1,7}(?![0-9])",
        unless=f"{_IS_IN_NUMERIC_CONTEXT} AND NOT {_IS_VALID_CARD_NUMBER}",
    ),
    CandidateGenerator(
        "phone",
        "has_digit",
        r"(?=[+(0-9])(?:\+\d{1,3}[\x20.-]?)?(?:\(\d{2,4}\)\x20?|\d{2,4}[\x20./-])\d{3,4}[\x20.-]?\d{4}",
        unless=_IS_IN_NUMERIC_CONTEXT,
    ),
    CandidateGenerator(
        "national_id", "has_digit", r"[0-9]{3}[\x20-][0-9]{2}[\x20-][0-9]{4}"
    ),
    CandidateGenerator(
        "iban",
        "has_digit",
        r"[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[0-9]{1,3})?",
    ),
    # Assigned values and long alphanumeric tokens.
    CandidateGenerator(
        "secret", "has_assignment", r"""(?<=[=:]\x20?["']?)[^\s"'=:,;]{6,}+"""
    ),
    CandidateGenerator(
        "secret", "has_digit", r"(?<![\w-])(?=[\w-]{20})[A-Za-z_-]*+[0-9][\w-]*+"
    ),
    # Assigned values containing punctuation, secrets stated in prose, and passwords in URLs.
    CandidateGenerator(
        "secret", "has_assignment", rf"""(?<=[=:]\x20?["']?){_SECRET_VALUE_PATTERN}"""
    ),
    CandidateGenerator(
        "secret",
        "has_statement",
        rf"""(?<=[\x20"'])(?<={_SECRET_LABEL_PATTERN}["']?){_SECRET_VALUE_PATTERN}""",
    ),
    CandidateGenerator(
        "secret",
        "has_at AND has_assignment",
        rf"(?<=:)(?<={_URL_USER_PATTERN})[^\s/@]++(?=@)",
    ),
)

# Context words before a span that indicate either its PII kind or a non-PII number or code.
PASSWORD_CUES = ("password", "passwd", "pwd", "passcode", "passphrase")
CUES = {
    "email": ("email", "e-mail", "mail", "contact", "write"),
    "ip": ("ip", "host", "server", "client", "address"),
    "card": ("card", "visa", "mastercard", "karte", "carte", "tarjeta"),
    "phone": (
        "phone",
        "tel",
        "call",
        "fax",
        "mobile",
        "cell",
        "telefon",
        "my number",
        "reach me",
    ),
    "national_id": ("ssn", "social security", "taxpayer"),
    "iban": ("iban", "account", "konto", "compte", "cuenta"),
    "secret": (*PASSWORD_CUES, "secret", "token", "key", "bearer"),
}
NON_PII_CUES = (
    "order",
    "invoice",
    "isbn",
    "serial",
    "version",
    "tracking",
    "sku",
    "commit",
    "checksum",
    "sha256",
)
# Access key prefixes of widely used services.
KEY_PREFIXES = ("AKIA", "AIza", "ghp_", "sk-", "sk_live_", "xoxb-")


def _preceded_by(words: tuple[str, ...]) -> str:
    pattern = (
        rf"(?is)(?<![a-z])(?:{'|'.join(words)})(?![a-z]).{{0,{_MAX_CUE_DISTANCE}}}\z"
    )
    return f"before RLIKE {literal(pattern)}"


def _case_by_kind(**predicates: str) -> str:
    return f"CASE kind {' '.join(f'WHEN {KINDS.index(kind)} THEN {predicate}' for kind, predicate in predicates.items())} END"


def _count_matches(pattern: str) -> str:
    return f"regexp_count(value, {literal(pattern)})"


# Plain words or code-style identifiers, optionally followed by a separator and a short number.
_WORDLIKE_PATTERN = r"^(?:[_.-]*+(?:\p{Lu}?\p{Ll}{2,}+|(?<!\p{L})\p{L}(?!\p{L})|\p{Lu}{2,}+(?!\p{L})))++(?:[_-]v?\d\d?)?\W?\z"
# A function call, an index expression, a placeholder, a path or a value masked with asterisks.
_CODE_EXPRESSION_PATTERN = r"^(?:[\w.]*+[(\[]|[$%]?[{<(]|\$[A-Z_]++\z|[.~]?/|\*++\z)"

FEATURES = {
    **{f"is_{kind}": f"kind = {index}" for index, kind in enumerate(KINDS)},
    "length": "length(value)",
    "digits": _count_matches("[0-9]"),
    "capitals": _count_matches("[A-Z]"),
    "symbols": _count_matches(r"[!#$%&*+;?@^~]"),
    "distinct_characters": "size(array_distinct(split(value, '')))",
    "changes_of_class": _count_matches(
        "[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])|[a-z](?=[A-Z])"
    ),
    "is_wordlike": f"value RLIKE {literal(_WORDLIKE_PATTERN)}",
    "is_expression": f"value RLIKE {literal(_CODE_EXPRESSION_PATTERN)}",
    "spaces": _count_matches(" "),
    "colons": _count_matches(":"),
    "has_brackets": f"value RLIKE {literal(r'[\[(]')}",
    "has_country_code": "startswith(value, '+')",
    "has_gap": "contains(value, '::')",
    "has_key_prefix": f"value RLIKE '^(?:{'|'.join(KEY_PREFIXES)})'",
    "ends_like_a_domain": f"value RLIKE {literal(r'(?i)\W(?:com|org|net|edu|gov|io|uk|de|fr|es)\z')}",
    "checksum_holds": _case_by_kind(card=_IS_VALID_CARD_NUMBER, iban=_MOD_97),
    "after_cue": _case_by_kind(
        **{kind: _preceded_by(words) for kind, words in CUES.items()}
    ),
    "after_password_cue": _preceded_by(PASSWORD_CUES),
    "is_quoted": f"concat(right(before, 1), left(after, 1)) RLIKE {literal(r'[\x22\x27]{2}')}",
    "is_url_password": f"before RLIKE {literal(_URL_USER_PATTERN + r'\z')} AND startswith(after, '@')",
    "after_harmless_cue": _preceded_by(NON_PII_CUES),
    "after_assignment": f"before RLIKE {literal(r'[=:]\W{0,2}\z')}",
    "joined_on_the_left": f"before RLIKE {literal(r'(?:\w|[0-9][./-])\z')}",
    "joined_on_the_right": f"after RLIKE {literal(r'^(?:\w|[./-][0-9])')}",
}


def extract_candidates(text: str) -> str:
    """Return SQL for a text's candidates: ``kind`` (an index into ``KINDS``), ``start``, ``stop``, ``base``, ``features``."""
    features = ", ".join(
        f"coalesce(double({feature}), 0D)" for feature in FEATURES.values()
    )
    candidate = _bind_match_fields(
        f"struct(kind AS kind, found.start, found.stop, found.base, array({features}) AS features)"
    )
    matches = let(
        f"concat({', '.join(map(_find_matches, GENERATORS))})",
        scanned=f"coalesce({text}, '')",
        **_PREFILTERS,
    )
    return f"transform({matches}, found -> {candidate})"


def _bind_match_fields(body: str) -> str:
    """Bind the kind, value and context fields of the match ``found`` so ``body`` can reference them unqualified."""
    return let(
        body, **{name: f"found.{name}" for name in ("kind", "value", "before", "after")}
    )


def _find_matches(generator: CandidateGenerator) -> str:
    """Return SQL for a generator's matches, deriving offsets and context by splitting the text on the pattern."""
    pattern = literal(generator.pattern)
    match_structs = let(
        f"""transform(hits, (value, at) -> struct({KINDS.index(generator.kind)} AS kind, value AS value,
            stops[at + 1] - length(value) AS start, stops[at + 1] AS stop, {generator.certain} AS base,
            right(gaps[at], {_CONTEXT_CHARS}) AS before, left(gaps[at + 1], {_CONTEXT_CHARS}) AS after))""",
        gaps=f"split(scanned, {pattern})",
        stops=prefix_scan(
            "transform(hits, (value, at) -> bigint(length(gaps[at]) + length(value)))"
        ),
    )
    if generator.unless:
        match_structs = f"filter({match_structs}, found -> NOT {_bind_match_fields(generator.unless)})"
    matches = let(
        f"IF(size(hits) > 0, {match_structs}, array())",
        hits=f"regexp_extract_all(scanned, {pattern}, 0)",
    )
    return f"IF({generator.sign}, {matches}, array())"
