"""Document quality by co-training two views.

One classifier sees the text, the other only metadata (source, language,
length).  Over a few rounds each labels unlabelled documents that it is sure
of, and the other learns from them.  Labelled rows that neither was fitted on
then calibrate both and weigh them against each other.

All labelled and unlabelled documents take part; only the choice of words to
look at comes from a bounded sample of labelled ones.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.components import stored
from ledgerlens.llm.words import split_words, type_of

PUNCTUATION = b".,;:!?\"'()[]#*$%&|<>"
CAPITALS = bytes(range(65, 91))
# Shares of words are compared with these, so that a fitted line can bend.
STEPS = (0.05, 0.15, 0.4)


def text_view(text: str | None) -> tuple[np.ndarray, list[float]]:
    """Hashes of the distinct words, and what share of the words has signs, capitals or repeats."""
    raw = split_words(text, fold=False)
    n = max(len(raw), 1)
    whole = b" ".join(raw)
    signs = sum(whole.count(c) for c in (b"#", b"*", b"$", b"%", b"&"))
    shapes = [
        min(signs / n, 1.0),
        min(whole.count(b"|") / n, 1.0),
        min(whole.count(b"!!") / n, 1.0),
        (len(whole) - len(whole.translate(None, CAPITALS))) / max(len(whole), 1),
        sum(a == b for a, b in zip(raw, raw[1:])) / n,
        1 - len(set(raw)) / n,
        1.0 if len(raw) < 5 else 0.0,
    ]
    words = {w.strip(PUNCTUATION) for w in set(whole.lower().split())}
    return np.array(sorted({zlib.crc32(w) for w in words if w}), np.uint32), shapes


METADATA_FLAGS = 113


def metadata_view(source: str | None, lang: str | None, n_chars: int | None) -> list[int]:
    """The flags that are set: one each for hashed source and language and for the order of magnitude of the length."""
    return [
        zlib.crc32((source or "").encode()) % 64,
        64 + zlib.crc32((lang or "").encode()) % 32,
        96 + min(int(math.log2(max(n_chars or 1, 1))), 16),
    ]


def spread_shapes(shapes: np.ndarray) -> np.ndarray:
    return np.hstack([shapes, *(shapes > step for step in STEPS)]).astype(float)


def probability(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -35, 35)))


def known_words(vocabulary: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Places in the sorted ``vocabulary`` of those ``words`` that it holds."""
    return np.flatnonzero(np.isin(vocabulary, words, assume_unique=True))


@dataclass
class QualityModel:
    """``vocabulary`` holds sorted word hashes; weights end with an intercept."""

    vocabulary: np.ndarray
    text_weights: np.ndarray
    metadata_weights: np.ndarray
    blend: np.ndarray  # of the two views' log-odds, and an intercept

    def text_odds(self, words: np.ndarray, shapes: np.ndarray) -> float:
        k, w = len(self.vocabulary), self.text_weights
        return float(w[:k][known_words(self.vocabulary, words)].sum() + spread_shapes(shapes[None, :])[0] @ w[k:-1] + w[-1])

    def score(self, text, source, lang, n_chars) -> tuple[float, float, float]:
        """Calibrated probability of good quality, then each view's own."""
        words, shapes = text_view(text)
        a = self.text_odds(words, np.array(shapes))
        b = float(self.metadata_weights[[*metadata_view(source, lang, n_chars), -1]].sum())
        both = self.blend @ np.array([a, b, 1.0])
        return tuple(float(p) for p in probability(np.array([both, a, b])))


def telling_words(words: list[np.ndarray], y: np.ndarray, most: int) -> np.ndarray:
    """Hashes whose presence depends on the label (likelihood ratio over 15), the strongest ``most``."""
    good, bad = (
        np.unique(np.concatenate([w for w, label in zip(words, y) if label == side] or [np.zeros(0, np.uint32)]), return_counts=True)
        for side in (1, 0)
    )
    every = np.union1d(good[0], bad[0])
    seen = np.zeros((2, len(every)))
    seen[0, np.searchsorted(every, good[0])] = good[1]
    seen[1, np.searchsorted(every, bad[0])] = bad[1]
    totals = np.array([[y.sum()], [len(y) - y.sum()]], float)
    share = seen.sum(axis=0) / totals.sum()

    def part(count: np.ndarray, expected: np.ndarray) -> np.ndarray:
        return np.where(count > 0, count * np.log(np.maximum(count, 1e-9) / np.maximum(expected, 1e-9)), 0)

    ratio = 2 * (part(seen, totals * share) + part(totals - seen, totals * (1 - share))).sum(axis=0)
    strongest = np.argsort(-ratio, kind="stable")[:most]
    return np.sort(every[strongest[ratio[strongest] > 15]])


VIEWS = ("text", "metadata")
ROWS_A_TASK = 20_000


def fit_view(rows: DataFrame, view: str, label: Column, penalty: float = 1.0) -> LogisticRegressionModel:
    """A penalised logistic regression on the rows with a label."""
    known = rows.select(F.col(view).alias("features"), label.alias("label")).where("label is not null")
    settings = {"regParam": penalty / max(known.count(), 1), "standardization": False, "maxIter": 30, "tol": 1e-4}
    return LogisticRegression(**settings).fit(known)


def with_odds(rows: DataFrame, models: dict[str, LogisticRegressionModel]) -> DataFrame:
    """Adds each view's log-odds of good quality as ``<view>_odds``."""
    for view, model in models.items():
        scored = model.setFeaturesCol(view).transform(rows)
        rows = scored.select(*rows.columns, vector_to_array("rawPrediction")[1].alias(f"{view}_odds"))
    return rows


def co_train(rows: DataFrame, rounds: int, sure: float) -> tuple[dict[str, LogisticRegressionModel], LogisticRegressionModel] | None:
    """Fit both views and their blend on ``rows`` (text, metadata, good, apart); None without both labels.

    ``good`` is null where unknown.  In each round a view passes on the labels
    of documents of which it is at least ``sure``, about the surest tenth at most.
    """
    seen = {(r["apart"], r["good"]) for r in rows.where("good is not null").select("apart", "good").distinct().collect()}
    if len({good for _, good in seen}) < 2:
        return None
    if len(seen) < 4:  # too few to set any apart
        rows = rows.withColumn("calibrates", F.lit(True)).withColumn("apart", F.lit(False))
    else:
        rows = rows.withColumn("calibrates", F.col("apart"))
    own = F.when(~F.col("apart"), F.col("good"))
    taught = rows.withColumns({f"{view}_taught": F.lit(None).cast("double") for view in VIEWS})
    for turn in range(rounds + 1):
        with ThreadPoolExecutor() as pool:  # neither fit needs the other, so Spark runs them side by side
            fits = {view: pool.submit(fit_view, taught, view, F.coalesce(own, f"{view}_taught")) for view in VIEWS}
            models = {view: fit.result() for view, fit in fits.items()}
        if turn == rounds:
            break
        scored = with_odds(taught, models)
        certainty = scored.where("good is null").select(*(F.abs(f"{view}_odds").alias(view) for view in VIEWS))
        surest = [q[0] if q else math.inf for q in certainty.approxQuantile(list(VIEWS), [0.9], 0.01)]
        for (me, other), tenth in zip((VIEWS, VIEWS[::-1]), surest):
            odds = F.col(f"{me}_odds")
            passed_on = F.col("good").isNull() & (F.abs(odds) >= max(tenth, math.log(sure / (1 - sure))))
            label = F.coalesce(f"{other}_taught", F.when(passed_on, (odds > 0).cast("double")))
            scored = scored.withColumn(f"{other}_next", label)
        taught = scored.select(*rows.columns, *(F.col(f"{view}_next").alias(f"{view}_taught") for view in VIEWS))
    odds = with_odds(rows.where("calibrates"), models).withColumn("odds", array_to_vector(F.array("text_odds", "metadata_odds")))
    return models, fit_view(odds, "odds", F.col("good"), penalty=0.01)


def weights_of(model: LogisticRegressionModel) -> np.ndarray:
    return np.append(model.coefficients.toArray(), model.intercept)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    rounds: int = 3,
    sure: float = 0.97,
    most_words: int = 500,
    vocabulary_rows: int = 8000,
) -> QualityModel | None:
    """Co-train on all documents, whole texts included.

    ``labels`` has doc_id, quality and toxic (0 or 1).  Good means quality 1
    and not toxic.  Rows without a quality or id are skipped; of repeated
    labels the worst counts.  The at most ``most_words`` words that the text view
    looks at are chosen from ``vocabulary_rows`` labelled documents, picked by a
    hash of their id.  Repeated documents all count.  None without good and bad
    labelled documents.
    """
    marks = (
        labels.where("quality is not null and doc_id is not null")
        .groupBy("doc_id")
        .agg(F.min(((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).cast("double")).alias("good"))
    )

    def words_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [text_view(t.as_py())[0].tobytes() for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.binary()), batch.column(1)], names=["words", "good"])

    picked = docs.select("doc_id").join(marks, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(vocabulary_rows)
    sample = docs.select("doc_id", "text").join(F.broadcast(picked.dropDuplicates(["doc_id"])), "doc_id")
    sample = sample.select("text", "good").mapInArrow(words_of, "words binary, good double").toArrow()
    good = sample["good"].to_numpy()
    if len(set(good)) < 2:
        return None
    vocabulary = telling_words([np.frombuffer(w, np.uint32) for w in sample["words"].to_pylist()], good, most_words)

    def views(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = [text_view(t.as_py()) for t in batch.column(1)]
            meta = zip(*(batch.column(i).to_pylist() for i in (2, 3, 4)))
            flags = pa.list_(pa.int32())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([known_words(vocabulary, words) for words, _ in seen], flags),
                    pa.array(list(spread_shapes(np.array([shapes for _, shapes in seen]))), pa.list_(pa.float64())),
                    pa.array([metadata_view(*m) for m in meta], flags),
                ],
                names=["doc_id", "words", "shapes", "flags"],
            )

    # Labels join what is left of a text, as the texts themselves would be shuffled whole.
    rows = docs.select("doc_id", "text", "source", "lang", F.col("n_chars").cast("long")).mapInArrow(
        views, f"doc_id {type_of(docs, 'doc_id')}, words array<int>, shapes array<double>, flags array<int>"
    )
    apart = F.coalesce(F.pmod(F.xxhash64("doc_id", F.lit("apart")), F.lit(5)) == 0, F.lit(False))
    rows = rows.join(marks, "doc_id", "left").withColumn("apart", apart)
    for source, size in (("words", max(len(vocabulary), 1)), ("flags", METADATA_FLAGS)):
        rows = rows.withColumn(source, F.col(source).cast("array<string>"))
        names = [str(i) for i in range(size)]
        rows = CountVectorizerModel.from_vocabulary(names, inputCol=source, outputCol=f"{source}_vector").transform(rows)
    rows = rows.withColumn("shapes_vector", array_to_vector("shapes"))
    rows = VectorAssembler(inputCols=["words_vector", "shapes_vector"], outputCol="text").transform(rows)
    rows = stored(rows.select("text", F.col("flags_vector").alias("metadata"), "good", "apart"))
    rows = rows.coalesce(1 + rows.count() // ROWS_A_TASK)  # every step of a fit is a job of its own
    fitted = co_train(rows, rounds, sure)
    if fitted is None:
        return None
    models, blend = fitted
    text = weights_of(models["text"])
    text = text if len(vocabulary) else text[1:]  # without words, one that no text has stood in for them
    return QualityModel(vocabulary, text, weights_of(models["metadata"]), weights_of(blend))


def quality_scores(model: QualityModel | None) -> Column:
    """Struct (score, text_score, metadata_score) from columns text, source, lang and n_chars.

    Each is a probability of good quality.  Nulls and empty texts are scored
    like any other value.  Without a model all three are null.
    """
    kind = pa.struct([(name, pa.float64()) for name in ("score", "text_score", "metadata_score")])

    @F.arrow_udf("struct<score double, text_score double, metadata_score double>")
    def score(text: pa.Array, source: pa.Array, lang: pa.Array, n_chars: pa.Array) -> pa.Array:
        if model is None:
            return pa.array([dict.fromkeys(("score", "text_score", "metadata_score"))] * len(text), kind)
        rows = [
            model.score(t.as_py(), *m) for t, m in zip(text, zip(*(c.to_pylist() for c in (source, lang, n_chars))))
        ]
        return pa.array([dict(zip(("score", "text_score", "metadata_score"), r)) for r in rows], kind)

    return score.asNondeterministic()("text", "source", "lang", F.col("n_chars").cast("long"))
