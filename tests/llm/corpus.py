"""Small made-up documents with the odd cases that real tables have."""

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Columns named like the operators' own, to show that they don't clash.
SCHEMA = "doc_id long, text string, source string, id string, document string, size long, `class` string"


def words(text):
    return WORD.findall(text or "")


def documents(seed=1, n=60):
    rng = random.Random(seed)
    pool = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 4))) for _ in range(300)]
    passage = " ".join(rng.choices(pool, k=40))
    texts = [None, "", "  \n\t ", "one", "one", "Two words", "two WORDS", "a b c d e", "same " * 400, "▁ 日本語 😀\r\nx"]
    while len(texts) < n:
        kind, base = rng.random(), rng.choices(pool, k=rng.randint(5, 160))
        if kind < 0.4 and len(texts) > 12:  # a near copy
            base = words(rng.choice(texts[10:]))
            for _ in range(rng.randint(0, 3)):
                base[rng.randrange(len(base))] = rng.choice(pool)
        elif kind < 0.6:
            base = [*base, *words(passage), *rng.choices(pool, k=5)]
        texts.append(rng.choice([" ", "  ", "\n"]).join(base))
    rows = [(i * 3, t, f"s{i % 4}" if i % 9 else None, None, "x", 7, "y") for i, t in enumerate(texts)]
    return rows


def frame(spark, rows=None):
    rows = documents() if rows is None else rows
    return spark.createDataFrame(rows, SCHEMA)
