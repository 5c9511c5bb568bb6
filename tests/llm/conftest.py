"""A small corpus of made-up words with copies, near copies, shared passages and odd rows."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def corpus() -> list[tuple]:
    draw = random.Random(5)
    words = ["".join(draw.choices("abcdefgéü", k=draw.randint(1, 7))) for _ in range(800)]

    def prose(n: int) -> list[str]:
        return draw.choices(words, k=n)

    texts: list[str | None] = []
    for _ in range(25):
        base = prose(draw.randint(3, 300))
        texts.append(" ".join(base))
        for _ in range(draw.choice([0, 0, 1, 3, 8])):
            near = list(base)
            for _ in range(draw.randint(0, 4)):
                near[draw.randrange(len(near))] = draw.choice(words)
            texts.append(draw.choice([" ", " ", "\n"]).join(near).replace("a", draw.choice("aaA")))
    passages = [prose(n) for n in (12, 13, 14, 60)]
    for _ in range(60):
        text = prose(draw.randint(0, 80)) + draw.choice(passages) + prose(draw.randint(0, 80))
        texts.append(" ".join(text))
    # Odd rows: no text, blank text, repeated lines, symbols, one long word, a long text, control characters.
    texts += [None, None, "", "", " \n\t ", "a", "a\nb c\na\n\n", "#$% <b> | &", "x" * 20_000, "a\x1cb c\x0bd",
              "<|endoftext|> a<|endoftext|>", " ".join(prose(9000)), " ".join(["same words again and"] * 40)]
    rows = [(i * 3 % 1009, t, draw.choice(["en", "fr", None]), draw.choice(["web", "web", "web", "books", "é", None]),
             len(t or "")) for i, t in enumerate(texts)]
    return rows


@pytest.fixture(scope="session")
def rows():
    return corpus()


@pytest.fixture(scope="session")
def docs(spark, rows):
    """The corpus in several partitions, with columns whose names clash with results."""
    extra = "kept string, size string, start string, cluster string, text_sha256 string"
    wide = [(*r, "k", "s", "t", "c", "h") for r in rows]
    return spark.createDataFrame(wide, f"{SCHEMA}, {extra}").repartition(5).cache()


@pytest.fixture(scope="session")
def odd_docs(spark, rows):
    """Rows that are repeated, with NULL in any column."""
    odd = rows[:20] + rows[:3] + [(None, rows[0][1], None, None, None), (None, None, None, None, None),
                                  (None, "only here", "en", "web", 9), (None, "only here", "en", "web", 9)]
    return spark.createDataFrame(odd, SCHEMA)
