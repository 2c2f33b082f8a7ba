"""Small tables made up for the tests, with the odd rows that real ones have."""

from __future__ import annotations

import random

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, words: int, stock: str = "river stone maple quiet engine paper signal garden window copper") -> str:
    """Invented prose; `the` and `of` occur as often as in real text."""
    pick = random.Random(seed)
    own = [w + pick.choice(["", "s", "ed", "ing", str(pick.randrange(50))]) for w in stock.split() for _ in range(8)]
    return " ".join(pick.choice(["the", "of", *[pick.choice(own)] * 4]) for _ in range(words))


def documents() -> list[tuple]:
    texts = [prose(i, 60 + 7 * i) for i in range(24)]
    texts += [None, "", "  \n\t ", "one", "two words", "　\x1c odd \xa0 blanks ", "Ça va? \U0001f600 ß İ Σ é",
              "<|endoftext|> in a text", "12 34 !!", prose(99, 40_000), "a" * 30_000]
    near = texts[9].split()
    near[5] = "changed"
    texts += [texts[3], texts[3], texts[3].upper(), " ".join(near), texts[4] + " " + texts[5]]
    rows = [(i, t, "en", "s", 0) for i, t in enumerate(texts)]
    return [*rows, rows[2], (7, "another text under a repeated id", "de", None, None), (None, texts[6], None, None, None)]


def frame(spark, rows: list[tuple] | None = None):
    return spark.createDataFrame(documents() if rows is None else rows, DOCS)


def folder(spark, path: str, **tables) -> str:
    for name, table in tables.items():
        table.write.parquet(f"{path}/{name}.parquet")
    return path
