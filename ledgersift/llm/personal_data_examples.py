"""Generate labelled training examples for the PII tagger, for teams without hand-labelled text.

Synthetic values in many formats are embedded in filler text, alongside hard negatives that only resemble PII.
"""

from __future__ import annotations

import re
import string
from random import Random

from ledgersift.llm.spans import Span
from ledgersift.llm.tagger import Example

# In a template, # is a random digit and a placeholder in braces is filled by _PLACEHOLDER_GENERATORS.
PII_TEMPLATES = {
    "email": (
        "{name}@{word}.{tld}",
        "{name} at {word} dot {tld}",
        "{name} AT {word} DOT {tld}",
        "{name} [at] {word} [dot] {tld}",
        "{name}[at]{word}[dot]{tld}",
        "{name} (at) {word} (dot) {tld}",
        "{name}(at){word}.{tld}",
        "{name}[at]{word}.{tld}",
        "{name} [at] {word}.{tld}",
        "{name} @ {word}.{tld}",
    ),
    "ip": (
        "{byte}.{byte}.{byte}.{byte}",
        "{byte}[.]{byte}[.]{byte}[.]{byte}",
        "{byte}.{byte}.{byte}[.]{byte}",
        "2001:{hex}:{hex}:{hex}:{hex}:{hex}:{hex}:{hex}",
        "2001:{hex}::{hex}:{hex}",
        "fe80::{hex}:{hex}:{hex}:{hex}",
    ),
    "card": (
        "################",
        "###############",
        "#### #### #### ####",
        "####-####-####-####",
        "####.####.####.####",
        "#### ###### #####",
    ),
    "phone": (
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "### ### ####",
        "1-###-###-####",
        "+# (###) ###-####",
        "+## ## #### ####",
        "+###########",
        "0## #### ####",
        "0# ## ## ## ##",
        "0###/#######",
    ),
}
HARD_NEGATIVE_TEMPLATES = (
    "#",
    "##",
    "###",
    "####",
    "#####",
    "######",
    "########",
    "####-##-##",
    "##/##/####",
    "##.##.####",
    "####-####",
    "##:##",
    "##:##:##",
    "####-##-## ##:##:##",
    "#.#",
    "#.#.#",
    "v#.##.#",
    "#.######",
    "$#,###.##",
    "#,###,###",
    "###.##",
    "##%",
    "(####)",
    "[##]",
    "pp. ###-###",
    "#, #, #, #",
    "{word}##",
    "{word}.{tld}",
    "at {word}.{tld}",
    "www.{word}.{tld}/{word}",
    "{word} at {word} {word}",
    "{word} at {word}. {word}",
    "dot {word}",
    "@{word}",
    "{word}::{word}",
    "[{word}]",
    "({word})",
    "{hex}{hex}{hex}{hex}{hex}{hex}{hex}{hex}",
    "{word} = {word}",
)
_COMMON_WORDS = "a and at by do for in is it my not of on or that the to call mail phone card from de la der und".split()
_PLACEHOLDER_GENERATORS = {
    "word": lambda rng: _word(rng),
    "name": lambda rng: _word(rng)
    + rng.choice(["", "", f".{_word(rng)}", f"_{_word(rng)}", "84"]),
    "tld": lambda rng: rng.choice(
        ["com", "com", "org", "net", "edu", "de", "fr", "io"]
    ),
    "byte": lambda rng: str(rng.randrange(rng.choice([10, 256, 256]))),
    "hex": lambda rng: f"{rng.randrange(1 << 16):x}",
}


def generate_synthetic_examples(
    count: int, length: int = 64, seed: int = 42
) -> list[Example]:
    """Generate examples of about ``length`` characters. About half contain one PII value, the rest a hard negative."""
    rng = Random(seed)
    examples = []
    for _ in range(count):
        kind = rng.choice(list(PII_TEMPLATES)) if rng.random() < 0.5 else None
        value = _fill_template(
            rng.choice(PII_TEMPLATES.get(kind, HARD_NEGATIVE_TEMPLATES)), rng
        )
        prefix_length = rng.randint(0, max(length - len(value) - 3, 0))
        prefix = _generate_filler_text(prefix_length, rng) + rng.choice(
            [" "] * 8 + [": ", "\n", " (", ' "', " <"]
        )
        suffix = rng.choice(
            [" "] * 6 + [". ", ", ", ".\n", "! ", ") ", '" ', "> "]
        ) + _generate_filler_text(length, rng)
        spans = [Span(kind, len(prefix), len(prefix + value))] if kind else []
        examples.append(
            ((prefix + value + suffix)[: max(length, len(prefix + value))], spans)
        )
    return examples


def _fill_template(template: str, rng: Random) -> str:
    return re.sub(
        r"#|\{(\w+)\}",
        lambda m: (
            _PLACEHOLDER_GENERATORS[m[1]](rng) if m[1] else rng.choice(string.digits)
        ),
        template,
    )


def _word(rng: Random) -> str:
    return "".join(
        rng.choices(string.ascii_lowercase + "aeinorst" * 3, k=rng.randint(2, 9))
    )


def _generate_filler_text(length: int, rng: Random) -> str:
    text = ""
    while len(text) < length:
        word = rng.choice(_COMMON_WORDS) if rng.random() < 0.4 else _word(rng)
        variants = [
            word,
            word.title(),
            word.upper(),
            word.replace("e", "é"),
            word + word,
            str(rng.randrange(100)),
        ]
        punctuation = ["", ".", ",", rng.choice(string.punctuation) * rng.randint(1, 3)]
        text += (
            rng.choices(variants, [24, 4, 2, 4, 2, 1])[0]
            + rng.choices(punctuation, [20, 2, 2, 1])[0]
            + " "
        )
    return text[:length].rstrip(string.digits + " ")
