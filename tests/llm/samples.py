"""Small texts made up for these tests, odd ones included."""

from __future__ import annotations

import random

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint, stats string, epoch int, removed int, leaf string"
_SYLLABLES = "ba ke lo mi nu ra se ti vo wu za che dro fil gan hop".split()


def prose(seed: int, words: int) -> str:
    """Invented sentences."""
    pick = random.Random(seed)
    out = ["".join(pick.choices(_SYLLABLES, k=pick.choice((1, 2, 2, 3, 4)))) for _ in range(words)]
    for i in range(0, words, 9):
        out[i] = ("" if i == 0 else "\n" if i % 27 == 0 else "") + out[i].capitalize()
    return " ".join(out) + "."


ODD_TEXTS = [None, "", " \t\n", "one", "ÀÉ ß 日本語 🎉   x", "\x00\x01 a\x00b", "# " * 50, "same words " * 400, "a" * 50_000, prose(1, 20_000)]


def documents(spark, texts, lang="en", source="web"):
    """Documents with extra columns whose names the operators use themselves."""
    rows = [(i, text, lang, source, len(text or ""), "s", 7, 8, "l") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, COLUMNS)


def odd_documents(spark):
    """Odd texts, a row without anything, and a row that repeats."""
    docs = documents(spark, ODD_TEXTS)
    nothing = spark.createDataFrame([(None,) * 9], COLUMNS)
    return docs.unionByName(nothing).unionByName(docs.where("doc_id = 3"))
