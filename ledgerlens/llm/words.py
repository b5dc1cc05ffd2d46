"""Words and schemas shared by the text operators."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
from pyspark.sql import DataFrame


def split_words(text: str | None, fold: bool = True) -> list[bytes]:
    """UTF-8 words between ASCII white space (space and bytes 9 to 13).

    ``fold`` lower-cases A-Z only.  ``bytes.split`` and ``bytes.lower`` know
    ASCII alone, so letters and spaces beyond it stay part of their words.
    """
    if not text:
        return []
    raw = text.encode("utf-8", "surrogatepass")
    return (raw.lower() if fold else raw).split()


class Numbering(defaultdict):
    """Numbers words 0, 1, 2, ... as they first appear."""

    def __init__(self) -> None:
        super().__init__()
        self.default_factory = self.__len__

    def ids(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))


def type_of(df: DataFrame, column: str) -> str:
    """The column's type as text for a declared output schema."""
    return df.schema[column].dataType.simpleString()


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it in any case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
