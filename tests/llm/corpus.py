"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from itertools import product

# Added to every test table to catch name collisions with the operators' output and intermediate columns.
COLLIDING_COLUMNS = (
    "carried",
    "copies",
    "digest",
    "fingerprint",
    "ids",
    "kept",
    "key",
    "lines",
    "n_tokens",
    "n_words",
    "node",
    "odd.name",
    "origin",
    "position",
    "positions",
    "row",
    "sequence",
    "size",
    "target",
    "tile",
)
COLUMNS = ("doc_id", "text", "lang", "source", "n_chars", *COLLIDING_COLUMNS)
SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, "
    + ", ".join(f"`{name}` string" for name in COLLIDING_COLUMNS)
)

VOCABULARY = [
    "".join(syllables)
    for syllables in product(
        ("ka", "lo", "mi", "tu", "ré", "ßo", "shi", "ing"), repeat=3
    )
]

# Edge cases for text splitting, normalization and token merging.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "a",
    "It's   we'll\t\n\n  x \r\n\r\r",
    "no break em \x1c\x1d next\x85line 　 wide",
    "<s>x</s><unk> <|endoftext|> a<|startoftext|>. <0x41>",
    "ΟΔΟΣ Σ İ é ́alone ﬁne",
    "▁▁ 𝒳😀梦\x00 ¿qué?",
    ",starts with a comma, ends with a letter",
    ".1,024.50e-3",
    "=" * 999,
    "x" + " " * 2001 + "y",
    "ab" * 3000,
    "a" * 20_001,
]


def words_of(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace (reference implementation)."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_prose(seed: int, num_words: int) -> str:
    """Generate random text with ten words per sentence and three sentences per line."""
    words = random.Random(seed).choices(VOCABULARY, k=num_words)
    separators = {0: ".\n", 10: ". ", 20: ". "}
    return (
        "".join(
            word + separators.get(position % 30, " ")
            for position, word in enumerate(words, 1)
        ).rstrip(". \n")
        + "."
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(
        [index for index, word in enumerate(words) if word.isalpha()], num_edits
    ):
        words[index] = f"other{rng.randrange(10**6)}"
    return " ".join(words)


def generate_random_texts(count: int) -> list[str]:
    """Generate short random strings from characters that tokenizers treat differently."""
    rng = random.Random(count)
    return [
        "".join(rng.choices("ab t's\n.,é  ▁1-=\t梦😀E", k=rng.randrange(50)))
        for _ in range(count)
    ]
