"""Synthetic annotated sentences for training the PII model when no labeled corpus is available.

All addresses and numbers are randomly generated, not taken from real people. Half of the sentences contain PII in
a common format, including mistyped card numbers. The rest are hard negatives that only resemble PII.
"""

import json
import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit

ANNOTATIONS_SCHEMA = (
    "text string, spans array<struct<start: int, end: int, kind: string>>"
)

# Template placeholders: # is a digit, % a hex digit, ~ a word, ^ a number up to 255 and ? a Luhn check digit.
_PII_TEMPLATES = {
    "email": (
        ("Email me at", "Contact:", "write to", "mail"),
        (
            "~.~@~.org",
            "~ [at] ~ [dot] com",
            "~(at)~(dot)org",
            "~[at]~.net",
            "~ at ~ dot com",
            "~.~ @ ~.com",
        ),
        ("~.~ at ~.com",),
    ),
    "ip": (
        ("IP address", "client", "logged in from", "host:"),
        (
            "^.^.^.^",
            "2001:db8:%%%%:%%:%%%%:%%%:%%%%:%%%%",
            "2001:db8::%%%:%%%%",
            "fe80::%%%%:%%%%:%%%:%",
        ),
        (),
    ),
    "card": (
        ("card number", "Visa", "paid with", "credit card:"),
        (
            "4##############?",
            "5### #### #### ###?",
            "4###.####.####.###?",
            "37## ###### ####?",
            "################",
        )
        + ("####-####-####-####", "#### #### #### ####"),
        ("34############?", "4###########?"),
    ),
    "phone": (
        ("Phone:", "call me on", "Tel.", "mobile", "fax"),
        (
            "+1 (###) ###-####",
            "+## ### #######",
            "(###) ###-####",
            "###-###-####",
            "###.###.####",
            "0# ## ## ## ##",
        ),
        ("##########", "###-####", "0## #### ####", "0###/#######"),
    ),
}
_NON_PII_TEMPLATES = (
    (
        "order",
        "Invoice no.",
        "tracking number",
        "ISBN",
        "serial",
        "ref",
        "ticket id",
        "version",
        "total",
        "part",
    ),
    (
        "##:##:##",
        "%%:%%:%%:%%:%%:%%",
        "20##-##-##",
        "19##-20##",
        "19## 19## 20## 20##",
        "#######",
        "########",
        "#.#",
    )
    + (
        "##########",
        "17###########",
        "978-#-###-#####-#",
        "## ## ## ## ## ## ## ##",
        "######################",
    )
    + (
        "#.3##.9##.###",
        "##.#.#####.####",
        "~ at ~.com",
        "~_################",
        "0.################",
        "#### ####",
    ),
    (
        "################",
        "####-####-####-####",
        "###-###-####",
        "###-####",
        "###############",
        "############",
    ),
)
_FILLER_WORDS = "the of and to in is was for with by we they it this that from here then please note see new our your".split()
_LETTERS = "aabcdeefghiiklmnooprstuv"


def generate_synthetic_annotations(
    spark: SparkSession, num_sentences: int = 6000, seed: int = 0
) -> DataFrame:
    """Generate sentences as ``text`` with their PII ``spans``. Output is deterministic for a given seed."""
    rng = random.Random(seed)
    rows = from_json(
        lit(json.dumps([_generate_sentence(rng) for _ in range(num_sentences)])),
        f"array<struct<{ANNOTATIONS_SCHEMA}>>",
    )
    return spark.range(0, 1, 1, 1).select(inline(rows))


def _generate_sentence(rng: random.Random) -> dict:
    kind = rng.choice([*_PII_TEMPLATES, *[None] * len(_PII_TEMPLATES)])
    keywords, standalone_templates, ambiguous_templates = (
        _PII_TEMPLATES[kind] if kind else _NON_PII_TEMPLATES
    )
    template = rng.choice(standalone_templates + ambiguous_templates)
    context = (
        [rng.choice(keywords)]
        if template in ambiguous_templates or rng.random() < 0.4
        else []
    )
    prefix = "".join(
        f"{word} " for word in rng.choices(_FILLER_WORDS, k=rng.randrange(6)) + context
    )
    value = _fill_template(template, rng)
    suffix = (
        rng.choice(["", "", ".", ",", "!", " 12/29"])
        + " "
        + " ".join(rng.choices(_FILLER_WORDS, k=3))
    )
    spans = (
        [{"start": len(prefix), "end": len(prefix + value), "kind": kind}]
        if kind
        else []
    )
    return {"text": prefix + value + suffix, "spans": spans}


def _fill_template(template: str, rng: random.Random) -> str:
    value = ""
    for char in template:
        match char:
            case "#":
                value += rng.choice("0123456789")
            case "%":
                value += rng.choice("0123456789abcdef")
            case "^":
                value += str(rng.randrange(256))
            case "~":
                value += "".join(rng.choices(_LETTERS, k=rng.randint(2, 10)))
            case "?":
                digits = [int(digit) for digit in reversed(value) if digit.isdigit()]
                value += str(
                    -(
                        sum(sum(divmod(2 * digit, 10)) for digit in digits[::2])
                        + sum(digits[1::2])
                    )
                    % 10
                )
            case _:
                value += char
    return value
