"""A small synthetic training set for the PII model, for use until you have your own labelled data.

All words and values are randomly generated from a fixed seed.
"""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession

from tallyfold.sources.tables import inline_table

LABELLED_SCHEMA = "text string, spans array<struct<kind: string, start: int, end: int>>"

# Templates per PII kind: # is a digit, O an octet, W a word, H a hex group and K a long hex key.
_PII_FORMATS = {
    "email": (
        "W@W.W",
        "W.W@W.W",
        "W##@W.W.W",
        "W.##@W#.W.W",
        "W_W@W-W.W",
        "W+W@W.W",
        "W[at]W.W",
        "W(at)W.W",
        "W [at] W.W",
        "W [at] W [dot] W",
        "W.W [at] W [dot] W",
    ),
    "ip": (
        "O.O.O.O",
        "###.###.O.O",
        "##.O.O.O",
        "O[.]O[.]O[.]O",
        "H:H:H:H:H:H:H:H",
        "H:H::H",
        "H::H:H:H:H",
        "H:H:H::H:H",
    ),
    "card": (
        "################",
        "#### #### #### ####",
        "####-####-####-####",
        "####.####.####.####",
        "###############",
        "#### ###### #####",
        "####-######-#####",
    ),
    "phone": (
        "+# (###) ###-####",
        "+## ## #### ####",
        "+## ### #######",
        "+###########",
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "#-###-###-####",
        "(###) ### ####",
        "## ## ## ## ##",
        "####/#######",
        "(##) #### ####",
    ),
}
# Hard negatives: values that contain digits or punctuation but are not PII.
_NON_PII_FORMATS = (
    "#",
    "##",
    "###",
    "####",
    "#####",
    "######",
    "########",
    "##########",
    "#.#",
    "#.##",
    "#.#.#",
    "v#.##.#",
    "##%",
    "$##.##",
    "#,###",
    "#,###,###",
    "### ###",
    "# # # # #",
    "## ##",
    "####-####",
    "####-##-##",
    "##.##.####",
    "##/##/####",
    "##:##",
    "##:##:##",
    "(####)",
    "(###)",
    "[#]",
    "[W]",
    "(W)",
    "###-###",
    "###-#-##-######-#",
    "+#",
    "-#.#",
    "@W",
    "W @ W",
    "W.W",
    "W.W.W",
    "W-W",
    "W_W",
    "W's",
    "W::W",
    "W##",
    "https://W.W/W",
    'W = "K"',
    "K",
    "|",
    "-",
    "=",
    "&",
)
_LEADING_PUNCTUATION = ("",) * 12 + ('"', "<", "*")
_TRAILING_PUNCTUATION = ("",) * 12 + (
    ".",
    ".",
    ",",
    ",",
    ";",
    ":",
    "!",
    "?",
    '"',
    ">",
    "*",
    "...",
)


def generate_synthetic_examples(
    spark: SparkSession, num_rows: int = 2000, seed: int = 0
) -> DataFrame:
    """Generate rows of `text` and labelled `spans` that mix words, PII and hard negatives."""
    rng = random.Random(seed)
    return inline_table(
        spark, [_generate_example(rng) for _ in range(num_rows)], LABELLED_SCHEMA
    )


def _generate_example(rng: random.Random) -> tuple[str, list[tuple[str, int, int]]]:
    text, spans = "", []
    for _ in range(rng.randint(1, 12)):
        text += rng.choice(_LEADING_PUNCTUATION)
        (kind,) = rng.choices(
            [*_PII_FORMATS, "harmless", "word"], [1] * len(_PII_FORMATS) + [6, 20]
        )
        if kind in _PII_FORMATS:
            value = _fill_template(rng.choice(_PII_FORMATS[kind]), rng)
            spans.append((kind, len(text), len(text) + len(value)))
        else:
            value = _fill_template(
                "W" if kind == "word" else rng.choice(_NON_PII_FORMATS), rng
            )
        text += f"{value}{rng.choice(_TRAILING_PUNCTUATION)} "
    return text.rstrip(), spans


def _fill_template(template: str, rng: random.Random) -> str:
    def random_string(alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))

    generators = {
        "#": lambda: random_string(string.digits, 1, 1),
        "O": lambda: str(rng.randrange(rng.choice((10, 100, 256)))),
        "W": lambda: random_string(string.ascii_lowercase, 1, 10),
        "H": lambda: random_string(string.hexdigits[:16], 1, 4),
        "K": lambda: random_string(string.hexdigits[:16], 16, 40),
    }
    return re.sub("[#OWHK]", lambda match: generators[match[0]](), template)
