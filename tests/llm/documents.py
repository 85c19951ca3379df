"""Small invented texts for the corpus operators, odd rows included."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, spans string, next string, document string, base string"


def prose(seed: int, n: int, syllables: str = "ta re mi lo su ven dor kal pim") -> str:
    """``n`` made-up words, some ending a line."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(syllables.split(), k=rng.randint(1, 4))) + rng.choice(["", "", "", ".\n"]) for _ in range(n)).replace("\n ", "\n")


def table(spark, texts: list[tuple[int | None, str | None]]):
    """A documents table with the given ids and texts, and columns whose names operators use themselves."""
    rows = [(i, text, "en", "web", None, "own", "own", "own", "own") for i, text in texts]
    return spark.createDataFrame(rows, SCHEMA)


#: Null and empty texts, blanks, one word, non-ASCII text, a repeated row and a very long word.
ODD = [(1, None), (2, ""), (3, " \n\t"), (4, "word"), (5, "élan Ünder 漢字 😀"), (6, prose(6, 80)), (6, prose(6, 80)), (7, "x" * 50_000), (None, "no id here at all")]
