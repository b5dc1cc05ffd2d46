"""Small document tables with awkward rows, made up for the tests."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"
# Names that operators might use themselves.
CLASHING = ("training", "block", "fingerprint", "component_id", "good", "place", "quality", "row_key", "start", "label")


def documents(spark, texts, langs=None):
    """Rows numbered from 0, with extra columns that operators must neither use nor trip over."""
    rows = [
        (i, text, langs[i] if langs else "en", f"s{i % 3}", None if text is None else len(text)) + ("x",) * len(CLASHING)
        for i, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, SCHEMA + "".join(f", {c} string" for c in CLASHING))


def prose(seed: int, words: int, vocabulary=("the", "of", "river", "stone", "Garden", "walks", "été", "über", "light", "and")) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(vocabulary) + pick.choice(["", "", "", ",", str(pick.randrange(300))]) for _ in range(words))


ODD_TEXTS = [None, "", " \t\n", "one", "two words", prose(1, 40), prose(1, 40), prose(2, 9000), "ÀÉ İ ſ \x1c  x", "a " * 50, "a\nb\na\n\n \na"]
