"""Synthetic sentences containing PII and hard negatives, for training when no annotated texts are available.

All values are randomly generated; none comes from real personal data.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator

from spendcast.llm.pii_candidates import CUES, NON_PII_CUES, KEY_PREFIXES, PASSWORD_CUES

# Template placeholders: # is a digit, ^ a hex digit, ? a letter or digit, ` an uppercase letter, ! a symbol and ~ a word.
_PLACEHOLDER_ALPHABETS = {
    "#": string.digits,
    "^": "0123456789abcdef",
    "?": string.ascii_letters + string.digits,
    "`": string.ascii_uppercase,
    "!": "!#$%&*+;@",
}
_CARD_TEMPLATES = (
    "#" * 16,
    "#### #### #### ####",
    "####-####-####-####",
    "####.####.####.####",
    "#" * 15,
)
_IBAN_TEMPLATES = (
    "DE## #### #### #### #### ##",
    "ES" + "#" * 22,
    "GB## WEST #### #### #### ##",
)
_CODE_TEMPLATES = ("^" * 40, "^" * 32, "^" * 18, "?" * 24, "?" * 10, "~####", "~~#!")
_PASSWORD_TEMPLATES = (
    "~#",
    "~##",
    "`~####",
    "`~#!",
    "`~!~##",
    "?????!???!???",
    "`~#~.~#",
    "~#~#~",
)
# Non-secret values that follow words such as "key" or "password" in prose and code.
_NON_SECRET_TEMPLATES = (
    *(
        "~~",
        "~~",
        "`~~",
        "~~.",
        "~_~",
        "~_~_~",
        "~-~",
        "~.~",
        "~.~_~",
        "~`~",
        "`~`~",
        "````_`````",
        "~_v#",
        "~_#",
    ),
    *(
        "~.~(~)",
        "~_~()",
        "~[#]",
        "~.~[~]",
        "${````_```}",
        "$````_```",
        "<~-~>",
        "{~_~}",
        "/~/~.~",
        "********",
    ),
)
_URL_TEMPLATES = ("~://~:{}@~/~", "https://~:{}@~:####", "~://:{}@~")

# Unambiguous templates are PII in any context; ambiguous ones are PII only after a matching cue word.
_UNAMBIGUOUS_TEMPLATES = {
    "email": (
        "~ [at] ~ [dot] com",
        "~(at)~.org",
        "~ at ~ dot net",
        "~.~ @ ~.de",
        "~.##@~.~.com",
    ),
    "ip": (
        "2001:db8::^^^^:^^^",
        "2001:db8:^^^^:^:^^^^:^^^^:^^:^^^^",
        "fe80::^^^^:^^^^:^^^^:^^^^",
    ),
    "card": _CARD_TEMPLATES,
    "phone": (
        "(###) ###-####",
        "+# (###) ###-####",
        "+## ## #### ####",
        "+#-###-###-####",
        "(0##) #### ####",
    ),
    "iban": _IBAN_TEMPLATES,
    "secret": tuple(
        prefix + "?" * length for prefix in KEY_PREFIXES for length in (20, 36)
    ),
}
_AMBIGUOUS_TEMPLATES = {
    "card": _CARD_TEMPLATES,
    "phone": ("###-###-####", "### ### ####", "###.###.####", "0###/#######"),
    "national_id": ("###-##-####", "### ## ####"),
    "secret": _CODE_TEMPLATES + _PASSWORD_TEMPLATES,
}
_NON_PII_TEMPLATES = (
    *(
        "20##-0#-1#",
        "##:##:##",
        "#.#",
        "####",
        "### ###",
        "## ### #### ## #",
        "#.##.3###.#",
        "978-#-##-######-#",
    ),
    *(
        "~ at ~.~",
        "~ at ~ dot ~",
        "~ @ #.##",
        "~: ~~",
        "~ = ~_~",
        "~=######",
        "https://~.org/~",
        "+#.## (#.#)",
    ),
    *(
        "####-###-###-####-##",
        "X#-###-##-#####",
        "~_~_~_~_v#",
        "^^^^^^^^-^^^^-^^^^-^^^^-^^^^^^^^^^^^",
        "a::b",
    ),
    *_CARD_TEMPLATES,
    *_IBAN_TEMPLATES,
    *_CODE_TEMPLATES,
    *_PASSWORD_TEMPLATES,
)
_QUOTED_PHRASE_FORMATS = ('{} = "{}"', "{}: '{}'", '"{}": "{}"')
_UNQUOTED_PHRASE_FORMATS = (
    "{} {}",
    "{}: {}",
    "{} is {}",
    "{} no. {}",
    "{}={}",
    "{} = {}",
)
# Numeric suffixes teach the model to reject candidates that extend past the end of the true span.
_SUFFIX_TEMPLATES = (
    " ",
    " ~ ~ ~ ",
    ", ~ ~ ",
    ". `~ ",
    ") ",
    "\n~ ~ ",
    " ##### ~ ",
    " #### ####### ~ ",
)

Span = tuple[str, int, int]


def generate_synthetic_examples(
    count: int, seed: int = 0
) -> Iterator[tuple[str, list[Span]]]:
    """Yield synthetic sentences, each with the kind, start and end of its PII spans."""
    chance = random.Random(seed)
    for _ in range(count):
        text = _fill_template(chance, "~ " * chance.randrange(4))
        spans = []
        for _ in range(chance.choice((1, 1, 2))):
            kind, phrase, value = chance.choice(
                (_sample_easy_case, _sample_easy_case, _sample_hard_case)
            )(chance)
            if kind:
                start = len(text) + phrase.rindex(value)
                spans.append((kind, start, start + len(value)))
            text += phrase + _fill_template(chance, chance.choice(_SUFFIX_TEMPLATES))
        yield text, spans


def _sample_easy_case(chance: random.Random) -> tuple[str | None, str, str]:
    """Sample a value and return its PII kind (None if not PII), a phrase containing it, and the value."""
    kind, cue, value = _sample_item(chance)
    return (
        kind,
        (
            _format_phrase(
                chance, _UNQUOTED_PHRASE_FORMATS + _QUOTED_PHRASE_FORMATS, cue, value
            )
            if cue
            else value
        ),
        value,
    )


def _sample_hard_case(chance: random.Random) -> tuple[str | None, str, str]:
    """Like ``_sample_easy_case``, but the cue word is uninformative, so the label depends on the value's format."""
    draw = chance.random()
    cue = chance.choice(CUES["secret"])
    formats = chance.choice((_UNQUOTED_PHRASE_FORMATS, _QUOTED_PHRASE_FORMATS))
    if draw < 0.45:
        value = _fill_template(
            chance, chance.choice(_CODE_TEMPLATES + _PASSWORD_TEMPLATES)
        )
        return "secret", _format_phrase(chance, formats, cue, value), value
    if draw < 0.5:
        value = _fill_template(chance, chance.choice(("~", "~~", "~##", "?" * 12)))
        return (
            "secret",
            _fill_template(chance, chance.choice(_URL_TEMPLATES)).format(value),
            value,
        )
    value = _fill_template(chance, chance.choice(_NON_SECRET_TEMPLATES))
    is_weak_password = (
        cue in PASSWORD_CUES
        and formats is _QUOTED_PHRASE_FORMATS
        and re.fullmatch(r"[\w.-]+", value)
    )
    return (
        "secret" if is_weak_password else None,
        _format_phrase(chance, formats, cue, value),
        value,
    )


def _format_phrase(
    chance: random.Random, formats: tuple[str, ...], cue: str, value: str
) -> str:
    return chance.choice(formats).format(chance.choice((cue, cue.upper())), value)


def _sample_item(chance: random.Random) -> tuple[str | None, str, str]:
    """Sample a value and return its PII kind (None if not PII), its cue word (possibly empty), and the value."""
    draw = chance.random()
    if draw < 0.3:
        kind = chance.choice(list(_UNAMBIGUOUS_TEMPLATES))
        value = _with_checksum(
            kind, _fill_template(chance, chance.choice(_UNAMBIGUOUS_TEMPLATES[kind]))
        )
        return kind, chance.choice(("", "", chance.choice(CUES[kind]))), value
    if draw < 0.65:
        kind = chance.choice(list(_AMBIGUOUS_TEMPLATES))
        value = _fill_template(chance, chance.choice(_AMBIGUOUS_TEMPLATES[kind]))
        return (
            (kind, chance.choice(CUES[kind]), value)
            if draw < 0.55
            else (None, chance.choice(NON_PII_CUES), value)
        )
    cue = chance.choice(
        ("", "", _fill_template(chance, "~"), chance.choice(NON_PII_CUES))
    )
    return None, cue, _fill_template(chance, chance.choice(_NON_PII_TEMPLATES))


def _fill_template(chance: random.Random, template: str) -> str:
    def replace_placeholder(match: re.Match) -> str:
        if match[0] == "~":
            return "".join(
                chance.choices(string.ascii_lowercase, k=chance.randint(3, 8))
            )
        return chance.choice(_PLACEHOLDER_ALPHABETS[match[0]])

    return re.sub("[#^?`!~]", replace_placeholder, template)


def _with_checksum(kind: str, value: str) -> str:
    if kind == "card":
        digits = [int(digit) for digit in reversed(value[:-1]) if digit.isdigit()]
        total = sum(digits[1::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[::2]
        )
        return f"{value[:-1]}{-total % 10}"
    if kind == "iban":
        number = "".join(
            str(int(char, 36)) for char in f"{value[4:]}{value[:2]}00" if char != " "
        )
        return f"{value[:2]}{98 - int(number) % 97:02}{value[4:]}"
    return value
