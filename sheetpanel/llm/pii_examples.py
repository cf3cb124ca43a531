"""Synthetic labelled sentences for training the PII span model when a corpus has no labelled spans.

All names, numbers and keys are randomly generated. PII values appear with and without context
prefixes, alongside hard negatives such as dates, amounts, order numbers and checksums.
"""

import random
import re
import string
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from sheetpanel.llm.expressions import constant

# Template placeholders: each expands to one random character from its alphabet. `W` expands to a filler word.
_ALPHABETS = {
    "#": string.digits,
    "%": "23456789",
    "^": "0123456789abcdef",
    "~": string.ascii_uppercase + string.digits,
    "*": string.ascii_letters + string.digits,
}
_FILLER_WORDS = (
    "the of and to in is was for on with that then report garden winter river table window market anna "
    "miller der und nicht haus les une dans ville los una para casa"
).split()

_CARD_TEMPLATES = [
    "4### #### #### ####",
    "5###-####-####-####",
    "4###############",
    "37## ###### #####",
    "4###.####.####.####",
]
_IBAN_TEMPLATES = [
    "DE## #### #### #### #### ##",
    "FR" + "#" * 25,
    "GB## ~~~~ #### #### #### ##",
    "NL##~~~~##########",
]
_PHONE_TEMPLATES = [
    "(%##) %##-####",
    "%##-%##-####",
    "%##.%##.####",
    "%## %## ####",
    "1-8##-%##-####",
    "0%# #### ####",
    "0% ## ## ## ##",
    "0%.##.##.##.##",
    "0%## #######",
    "0%#/#######",
    "(0%##) ######",
    "00%# %# #######",
]
_CODE_TEMPLATES = [
    "^" * 18,
    "^" * 32,
    "^" * 40,
    "^" * 64,
    "*" * 20 + "#",
    "*" * 31 + "#",
]
_PASSWORD_TEMPLATES = ["W##!W", "W_W####", "*******#**", "W#W#"]
_API_KEY_TEMPLATES = [
    "AKIA" + "~" * 15 + "#",
    "ghp_#" + "*" * 35,
    "sk-#" + "*" * 30,
    "xoxb-###########-" + "*" * 24,
]
_BARE_NUMBER_TEMPLATES = [
    "%########",
    "%#########",
    "%## ### ###",
    "%##-####",
    "0%#########",
]
_HARD_NEGATIVE_TEMPLATES = [
    "##",
    "###",
    "19##",
    "20##",
    "#####",
    "#######",
    "19##-20##",
    "20##-0%-1#",
    "0%/1#/19##",
    "0%.0%.20##",
    "1#.0%.##",
    "%.##",
    "0.########",
    "%#.######",
    "% ### ### ###",
    "%#.###.###",
    "978-#-####-####-#",
    "0-###-#####-#",
    "## ## ## ## ## ##",
    "1#########",
    "1############",
    "%.#.##.####",
    "9##.###.###.##",
    "(20##) ###-###",
    "+%#.##",
    "+% ###",
    "1#:3#:4#",
    "^^:^^:^^:^^:^^:^^",
    "^^^^^^^^-^^^^-^^^^-^^^^-^^^^^^^^^^^^",
    "W at W.com",
    "W at W dot W",
    "W/W/W_20##/W",
    "W-W-W-20##-W",
    "https://W.org/W/####",
    "W: WW",
    "W = W_W",
    "W=######",
    "AB##~~~~~~~~~~",
]
_NON_PII_PREFIXES = [
    "order ",
    "Order number ",
    "invoice no. ",
    "ISBN ",
    "version ",
    "commit ",
    "checksum: ",
    "sha256=",
    "md5 ",
    "ref ",
    "SKU ",
    "serial ",
    "tracking number: ",
    "total ",
    "price $",
    "timestamp ",
    "population ",
    'hash = "',
]
_PII_PREFIXES = {
    "email": ["Email: ", "write to ", "contact ", "reach me: "],
    "ip": ["IP ", "from address ", "client ", "host="],
    "card": ["card ", "Card number: ", "Visa ", "Kreditkarte ", "tarjeta "],
    "phone": [
        "call ",
        "Phone: ",
        "Tel. ",
        "call me on ",
        "mobile ",
        "fax ",
        "Téléphone : ",
    ],
    "national_id": ["SSN ", "SSN: ", "social security number ", "tax id "],
    "iban": ["IBAN ", "account: ", "transfer to "],
    "secret": [
        'token = "',
        "password=",
        "Password: ",
        "api_key: ",
        "secret='",
        "Bearer ",
        "pwd = ",
        "ACCESS_KEY=",
    ],
}


def generate_synthetic_examples(
    spark: SparkSession, per_recipe: int = 200, seed: int = 0
) -> DataFrame:
    """Generate rows of `text` with labelled PII `spans` (`kind`, `start`, `end`)."""
    rng = random.Random(seed)
    rows = [
        _generate_example(rng, *spec)
        for spec in _build_example_specs()
        for _ in range(per_recipe)
    ]
    schema = "array<struct<text string, spans array<struct<kind string, start int, end int>>>>"
    return spark.range(1).select(inline(constant(rows, schema)))


def _build_example_specs() -> list[tuple]:
    """Return (kind, templates, prefixes, postprocess) for each example type. The kind is None for negatives."""
    unambiguous_specs = [
        (
            "email",
            [
                "W [at] W [dot] com",
                "W.W(at)W(dot)org",
                "W at W dot net",
                "W## AT W DOT de",
                "W @ W.fr",
            ],
            str,
        ),
        (
            "ip",
            [
                "2^^^:^^^^:^^^^:^^^^:^^^^:^^^^:^^^^:^^^^",
                "2001:db8::^^^^:^^^",
                "fe80::^^^:^^^^:^^^^:^^^^",
            ],
            str,
        ),
        ("card", [*_CARD_TEMPLATES, "4############"], _with_luhn_digit),
        *[("phone", _PHONE_TEMPLATES, str)] * 2,
        ("national_id", ["%##-%#-%###", "1##-%#-%###", "0%#-%#-%###"], str),
        ("iban", _IBAN_TEMPLATES, _with_iban_digits),
        ("secret", _API_KEY_TEMPLATES, str),
    ]
    ambiguous_specs = [
        ("phone", _BARE_NUMBER_TEMPLATES),
        ("national_id", ["%########", "%## ## ####"]),
        ("secret", _CODE_TEMPLATES),
        ("secret", _PASSWORD_TEMPLATES),
    ]
    return [
        *(
            (kind, templates, _PII_PREFIXES[kind] + [""] * 4, postprocess)
            for kind, templates, postprocess in unambiguous_specs
        ),
        *(
            (kind, templates, _PII_PREFIXES[kind], str)
            for kind, templates in ambiguous_specs
        ),
        *(
            (None, templates, _NON_PII_PREFIXES + [""] * 12, str)
            for _, templates in ambiguous_specs
        ),
        *[(None, _HARD_NEGATIVE_TEMPLATES, _NON_PII_PREFIXES + [""] * 40, str)] * 4,
        (
            None,
            _HARD_NEGATIVE_TEMPLATES[:14],
            ["call ", "the phone of ", "key ", "card ", "server ", "account "],
            str,
        ),
        (
            None,
            _CARD_TEMPLATES,
            _NON_PII_PREFIXES + [""] * 12,
            lambda card: _with_luhn_digit(card, off_by=3),
        ),
        (
            None,
            _IBAN_TEMPLATES,
            _NON_PII_PREFIXES + [""] * 12,
            lambda iban: iban[:2] + "00" + iban[4:],
        ),
    ]


def _generate_example(
    rng: random.Random,
    kind: str | None,
    templates: list[str],
    prefixes: list[str],
    postprocess: Callable,
) -> dict:
    def fill_placeholder(match: re.Match) -> str:
        return rng.choice(_ALPHABETS.get(match[0], _FILLER_WORDS))

    value = postprocess(re.sub(r"[#%^~*W]", fill_placeholder, rng.choice(templates)))
    left_context = "".join(
        f"{word} " for word in rng.choices(_FILLER_WORDS, k=rng.randrange(6))
    ) + rng.choice(prefixes)
    right_context = rng.choice(["", ",", ";"]) + "".join(
        f" {word}" for word in rng.choices(_FILLER_WORDS, k=rng.randrange(6))
    )
    spans = (
        [
            {
                "kind": kind,
                "start": len(left_context),
                "end": len(left_context) + len(value),
            }
        ]
        if kind
        else []
    )
    return {"text": left_context + value + right_context, "spans": spans}


def _with_luhn_digit(card: str, off_by: int = 0) -> str:
    reversed_digits = [int(digit) for digit in reversed(card[:-1]) if digit.isdigit()]
    total = sum(reversed_digits[1::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in reversed_digits[::2]
    )
    return card[:-1] + str((off_by - total) % 10)


def _with_iban_digits(iban: str) -> str:
    rotated = iban[4:].replace(" ", "") + iban[:2] + "00"
    return f"{iban[:2]}{98 - int(''.join(str(int(char, 36)) for char in rotated)) % 97:02}{iban[4:]}"
