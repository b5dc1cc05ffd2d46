"""Language of a text by its nearest centroid.

A text is a vector of byte n-gram counts, damped, weighted by inverse document
frequency and scaled to length one.  Each language has several centroids, from
spherical k-means over a bounded sample.  The nearest by cosine decides; a
text farther from it than almost all sample texts of its cluster is marked as
doubtful.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.samples import sample_per_group

UNKNOWN = "und"
SIZE = 4096
# Keeps bytes of letters, folds A-Z and turns the rest of ASCII into space.
FOLD = bytes(
    b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256)
)


def ngram_counts(text: str | None) -> np.ndarray | None:
    """Hashed counts of all runs of one to three bytes; None without a letter."""
    if not text or not any(map(str.isalpha, text)):  # signs such as ² and Ⅷ are no letters
        return None
    letters = b" " + b" ".join(text.encode("utf-8", "surrogatepass").translate(FOLD).split()) + b" "
    one = np.frombuffer(letters, np.uint8).astype(np.uint32)
    two = one[:-1] * 257 + one[1:] + 1000
    three = two[:-1] * 257 + one[2:]
    hashed = (np.concatenate([one, two, three]) * np.uint32(2654435761)) >> np.uint32(20)
    return np.bincount(hashed, minlength=SIZE)


@dataclass
class LanguageModel:
    weights: np.ndarray  # inverse document frequency of each n-gram
    languages: list[str]  # one per centroid
    centroids: np.ndarray
    least: np.ndarray  # cosine below which a text is doubtful, per centroid

    def vector(self, counts: np.ndarray) -> np.ndarray:
        v = np.log1p(counts) * self.weights
        return v / (np.linalg.norm(v) or 1.0)

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, cosine to its nearest centroid, and whether that is doubtful."""
        counts = ngram_counts(text)
        if counts is None or not self.languages:
            return UNKNOWN, 0.0, True
        cosines = self.centroids @ self.vector(counts)
        best = int(cosines.argmax())
        return self.languages[best], float(np.clip(cosines[best], 0, 1)), bool(cosines[best] < self.least[best])


def cluster(vectors: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Spherical k-means from spread-out starts: centroids, and each vector's."""
    chosen = [int((vectors @ vectors.mean(axis=0)).argmax())]
    while len(chosen) < min(count, len(vectors)):
        chosen.append(int((vectors @ vectors[chosen].T).max(axis=1).argmin()))
    centroids = vectors[chosen]
    for _ in range(20):
        nearest = (vectors @ centroids.T).argmax(axis=1)
        sums = np.stack([vectors[nearest == j].sum(axis=0) if (nearest == j).any() else centroids[j] for j in range(len(centroids))])
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    return centroids, (vectors @ centroids.T).argmax(axis=1)


def fit_language_model(
    docs: DataFrame, *, rows_per_language: int = 300, centroids_per_language: int = 3, doubtful_share: float = 0.01
) -> LanguageModel:
    """Learn from columns doc_id, text and lang.

    Document frequencies cover all rows.  Centroids are fitted on at most
    ``rows_per_language`` whole texts of each language, picked by a hash of
    their id.  Rows without a language or letter teach nothing; repeated rows
    count each time.  Very long texts are read whole.
    """
    known = docs.where("lang is not null")

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, rows = np.zeros(SIZE, np.int64), 0
        for batch in batches:
            for text in batch.column(0):
                counts = ngram_counts(text.as_py())
                if counts is not None:
                    seen += counts > 0
                    rows += 1
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(-1, SIZE)), pa.array(np.append(rows, seen))], names=["ngram", "count"]
        )

    sums = known.select("text").mapInArrow(frequencies, "ngram long, count long").groupBy("ngram").agg(F.sum("count").alias("count"))
    table = {r["ngram"]: r["count"] for r in sums.collect()}
    total = table.get(-1, 0)
    weights = np.log((1 + total) / (1 + np.array([table.get(i, 0) for i in range(SIZE)]))) + 1e-3

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [ngram_counts(t.as_py()) for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([None if c is None else c.astype("<u4").tobytes() for c in counts], pa.binary()), batch.column(1)],
                names=["counts", "lang"],
            )

    picked = sample_per_group(known.select("doc_id", "lang"), "lang", "doc_id", rows_per_language)
    sample = (
        known.join(picked.select("doc_id", "lang").distinct(), ["doc_id", "lang"], "left_semi")
        .select("text", "lang")
        .mapInArrow(counted, "counts binary, lang string")
        .where("counts is not null")
        .toArrow()
        .sort_by([("lang", "ascending"), ("counts", "ascending")])
    )
    model = LanguageModel(weights, [], np.zeros((0, SIZE)), np.zeros(0))
    langs = np.array(sample["lang"].to_pylist(), object)
    vectors = [model.vector(np.frombuffer(c, "<u4")) for c in sample["counts"].to_pylist()]
    centroids, least = [], []
    for lang in sorted(set(langs)):
        own = np.array([v for v, other in zip(vectors, langs) if other == lang])
        centres, nearest = cluster(own, centroids_per_language)
        for j, centre in enumerate(centres):
            inside = own[nearest == j] @ centre
            centroids.append(centre)
            least.append(np.quantile(inside, doubtful_share) if len(inside) else 0.0)
            model.languages.append(lang)
    if centroids:
        model.centroids, model.least = np.array(centroids), np.array(least)
    return model


def language(model: LanguageModel) -> Column:
    """Struct (lang, score, doubtful) of column text.

    ``lang`` is ``und`` for a null text, a text without a letter, and where the
    model has learned nothing; its score is then 0.  Of centroids that are
    equally near, the first by language decides.
    """
    kind = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("doubtful", pa.bool_())])

    @F.arrow_udf("struct<lang string, score double, doubtful boolean>")
    def predict(text: pa.Array) -> pa.Array:
        return pa.array([dict(zip(("lang", "score", "doubtful"), model.predict(t.as_py()))) for t in text], kind)

    return predict.asNondeterministic()("text")
