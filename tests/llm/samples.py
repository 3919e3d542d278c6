"""Made-up texts for the tests, with the odd rows that a corpus holds."""

from __future__ import annotations

import random
import re

SCHEMA = "doc_id long, text string, lang string, source string, id string, kept string, row int, `group` int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(rng: random.Random, n: int, syllables: str = "ta ko mi re su na lo pe vi du") -> str:
    parts = syllables.split()
    return " ".join("".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(n))


def odd_texts(seed: int = 1) -> list[str | None]:
    """Plain texts, near and exact copies, shared passages, repeated words, and empty, blank, null and long ones."""
    rng = random.Random(seed)
    plain = [prose(rng, rng.randint(5, 120)) for _ in range(25)]
    passage = prose(rng, 60)
    near = [" ".join(w if rng.random() > 0.01 else "other" for w in plain[0].split()) for _ in range(6)]
    shared = [f"{prose(rng, 20)} {passage} {prose(rng, 20)}" for _ in range(4)]
    rest = [None, "", " \n\t ", "a", "A b", "a  B", "é" * 150, "x" * 700, "again and " * 80, prose(rng, 9000), "line\n\nline\nother\nline", "▁ \x00 <&> ｆｕｌｌ 中文 \u00a0x"]
    return [*plain, *plain[:4], *near, *shared, *rest]


def odd_documents(spark, seed: int = 1):
    """The odd texts with columns whose names an operator might use itself; the last row stands twice."""
    rows = [(i, t, None if i % 7 == 0 else "xx", None if i % 5 == 0 else f"s{i % 3}", "?", "?", 1, 1) for i, t in enumerate(odd_texts(seed))]
    return spark.createDataFrame([*rows, rows[3]], SCHEMA).repartition(3)


def words(text: str | None) -> list[str]:
    return WORD.findall(text or "")
