"""Small made-up documents for the tests, odd ones among them."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard string, size string"
SYLLABLES = ["ka", "lo", "mi", "té", "ru", "shen", "do", "va", "pel", "ist"]


def prose(seed: int, words: int) -> str:
    pick = random.Random(seed)
    made = ["".join(pick.choices(SYLLABLES, k=pick.randint(1, 4))) for _ in range(words)]
    return " ".join(w + (".\n" if pick.random() < 0.08 else "") for w in made)


def table(spark, texts: list, start: int = 0):
    """Documents with two columns whose names operators use inside, and with null fields."""
    rows = [
        (start + i, t, [None, "en", "fr"][i % 3], [None, "a", "b", "c"][i % 4], None, "x", None)
        for i, t in enumerate(texts)
    ]
    return spark.createDataFrame(rows, SCHEMA)


ODD = [
    None, "", " ", "\n\t ", "a", "a", "A", "a b", "one two three", " ", "x" * 5000, "日本語 テキスト 🙂 a",
    "same line\n" * 40, "word " * 3000, "<|endoftext|> and more", "\x1c\x85 odd spaces",
]
