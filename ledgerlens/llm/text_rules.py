"""Rules on how a text is written: counts of signs and repeats, and tokeniser fertility.

A public vocabulary cuts ordinary prose of a language into tokens of a typical
length.  Junk needs more tokens a character, falls back to single bytes, or
repeats few tokens.  Each language's bands are set around the quartiles of all
its documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.components import stored
from ledgerlens.llm.words import Numbering, split_words, type_of

SYMBOLS = re.compile(r"[#*$%&|<>]")
REPEAT_WINDOW = 8
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_tokens")
MEASURES = ("chars_per_token", "byte_share", "token_entropy")


@lru_cache(maxsize=2)
def piece_vocabulary(model_file: str) -> tuple[sentencepiece.SentencePieceProcessor, np.ndarray]:
    """The tokeniser, and which of its ids stand for single bytes."""
    pieces = sentencepiece.SentencePieceProcessor(model_file=model_file)
    return pieces, np.array([pieces.is_byte(i) or pieces.is_unknown(i) for i in range(pieces.vocab_size())])


def repeated_words(words: list[bytes], window: int = REPEAT_WINDOW) -> int:
    """Words inside runs of ``window`` words that occur more than once; ``window`` is a power of two.

    Runs are numbered by numbering pairs of runs of half the length, so equal
    numbers mean equal words.
    """
    if len(words) <= window:
        return 0
    ids = Numbering().ids(words)
    length = 1
    while length < window:
        _, ids = np.unique(ids[:-length] * (len(words) + 1) + ids[length:], return_inverse=True)
        length *= 2
    repeated = np.bincount(ids)[ids] > 1
    edges = np.zeros(len(words) + 1, np.int64)
    edges[: len(repeated)] += repeated
    edges[window : window + len(repeated)] -= repeated
    return int((np.cumsum(edges[:-1]) > 0).sum())


def repeated_lines(text: str) -> int:
    """Lines with a word that are equal to an earlier line."""
    lines = [line for line in text.split("\n") if split_words(line)] if "\n" in text else []
    return len(lines) - len(set(lines))


def text_counts(text: str | None, model_file: str) -> tuple[list[int], list[float | None]]:
    """Values of ``COUNTS`` and ``MEASURES``; all zero and null without words."""
    words = split_words(text, fold=False)
    if not words:
        return [0, 0, len(SYMBOLS.findall(text or "")), 0, 0, 0], [None, None, None]
    pieces, is_byte = piece_vocabulary(model_file)
    ids = np.array(pieces.encode(text), np.int64)
    word_chars = len(b"".join(words).decode("utf-8", "surrogatepass"))
    counts = [len(words), word_chars, len(SYMBOLS.findall(text)), repeated_lines(text), repeated_words(words), len(ids)]
    if not len(ids):
        return counts, [None, None, None]
    share = np.bincount(ids)
    share = share[share > 0] / len(ids)
    # Bits a token, as part of what as many different tokens would have.
    entropy = float(-(share * np.log2(share)).sum() / np.log2(max(len(ids), 2)))
    return counts, [word_chars / len(ids), float(is_byte[ids].mean()), entropy]


def judge_texts(
    docs: DataFrame,
    model_file: str,
    *,
    id_column: str = "doc_id",
    lang_column: str = "lang",
    least_words: int = 20,
    repeat_percent: int = 30,
    width: float = 3.0,
    least_width: float = 0.02,
) -> DataFrame:
    """Counts, measures and verdicts, one row per row of ``docs``.

    ``base_failed`` marks texts of fewer than ``least_words`` words or with
    over ``repeat_percent`` percent of them in repeated runs.  ``kept`` is
    false for these and for texts outside a band of their language: each
    measure may lie ``width`` interquartile ranges beyond the quartiles of the
    texts that pass the base rules, and ``least_width`` at least.  Bands of texts
    shorter than the median widen with the square root of how much shorter they
    are, as their measures scatter more.

    Null and empty texts have no words.  A null language is a group of its own.
    Repeated ids keep a row each.  An empty table gives no rows.
    """

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [text_counts(t.as_py(), model_file) for t in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    batch.column(1),
                    *(pa.array([c[i] for c, _ in rows], pa.int64()) for i in range(len(COUNTS))),
                    *(pa.array([m[i] for _, m in rows], pa.float64()) for i in range(len(MEASURES))),
                ],
                names=[id_column, lang_column, *COUNTS, *MEASURES],
            )

    schema = ", ".join(
        [f"`{c}` {type_of(docs, c)}" for c in (id_column, lang_column)]
        + [f"{c} long" for c in COUNTS]
        + [f"{c} double" for c in MEASURES]
    )
    base_failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > repeat_percent * F.col("n_words"))
    rows = stored(
        docs.select(id_column, lang_column, "text")
        .mapInArrow(measured, schema)
        .withColumn("base_failed", base_failed)
        .withColumn("band", F.coalesce(F.col(lang_column).cast("string"), F.lit("")))
    )
    bands = (
        rows.where(~F.col("base_failed"))
        .groupBy("band")
        .agg(
            F.percentile_approx("n_tokens", 0.5).alias("usual_tokens"),
            *(F.percentile_approx(m, [0.25, 0.75]).alias(f"{m}_quartiles") for m in MEASURES),
        )
    )
    scatter = F.greatest(F.lit(1.0), F.sqrt(F.col("usual_tokens") / F.greatest("n_tokens", F.lit(1))))

    def inside(measure: str) -> Column:
        low, high = (F.col(f"{measure}_quartiles")[i] for i in range(2))
        reach = F.greatest(width * (high - low), F.lit(least_width)) * scatter
        return F.coalesce(F.col(measure).between(low - reach, high + reach), F.lit(True))

    within = inside(MEASURES[0]) & inside(MEASURES[1]) & inside(MEASURES[2])
    # Bands have one row per language; documents of a frequent one stay where they are.
    return rows.join(F.broadcast(bands), "band", "left").select(
        id_column, *COUNTS, *MEASURES, "base_failed", (~F.col("base_failed") & within).alias("kept")
    )
