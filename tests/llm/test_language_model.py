import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerlens.llm.language_model import score_texts
from ledgerlens.llm.words import split_words
from tests.llm.rows import ODD_TEXTS, documents, prose


def slow(texts, strength):
    """Scores by dictionaries, one token after the other; even rows are for training."""
    streams = [split_words(t) + [None] for t in texts]
    train = [s for i, s in enumerate(streams) if i % 2 == 0]
    words = Counter(w for s in train for w in s)
    pairs = Counter(p for s in train for p in zip([None, *s], s))
    triples = Counter(t for s in train for t in zip([None, *s], s, s[1:]))
    total, distinct = words.total(), len(words)
    out = {}
    for i, stream in enumerate(streams):
        base = score = 0.0
        older, state = None, None
        for i_word, w in enumerate(stream):
            root = (words[w] + 0.5) / (total + 0.5 * (distinct + 1))
            base += math.log10(root)
            p = (pairs[state, w] + strength * root) / (words[state] + strength)
            if i_word:
                p = (triples[older, state, w] + strength * p) / (pairs[older, state] + strength)
            score += math.log10(p)
            older, state = state, w
        out[i] = (len(stream), sum(words[w] > 0 for w in stream), total, base, score)
    return out


@pytest.mark.parametrize("block_bytes", [2_000, 10_000_000])
def test_scores_equal_a_walk_over_dictionaries(spark, block_bytes):
    texts = ODD_TEXTS + [prose(i, 120) for i in range(60)]
    rows = score_texts(documents(spark, texts), F.col("doc_id") % 2 == 0, block_bytes=block_bytes, strength=20.0).collect()
    want = slow(texts, 20.0)
    assert len(rows) == len(texts)
    for r in rows:
        assert (r.n_tokens, r.n_known, r.train_tokens, r.base_score, r.score) == pytest.approx(want[r.doc_id], rel=1e-9)


def test_known_order_scores_above_words_alone(spark):
    texts = [prose(7, 300)] * 3 + [prose(7, 300)]
    last = score_texts(documents(spark, texts), F.col("doc_id") < 3).where("doc_id = 3").first()
    assert last.score > last.base_score


def test_two_words_of_context_count(spark):
    docs = documents(spark, ["a x b", "c x d"] * 20 + ["a x b", "a x d"])
    seen, unseen = score_texts(docs, F.col("doc_id") < 40).where("doc_id >= 40").orderBy("doc_id").collect()
    assert seen.score > unseen.score + 0.01


def test_no_training_rows_and_no_rows(spark):
    row = score_texts(documents(spark, ["a b"]), F.lit(None).cast("boolean")).first()
    assert (row.n_tokens, row.n_known, row.train_tokens) == (3, 0, 0)
    assert score_texts(documents(spark, []), F.lit(True)).count() == 0


def test_shuffles_of_summed_counts_do_not_pile_up(spark):
    """Only what the scores themselves shuffle may still lie on disk once the counts are summed."""
    tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    before = tracker.shuffleStatuses().size()
    scored = score_texts(documents(spark, [prose(i, 50) for i in range(20)]), F.lit(True))
    assert tracker.shuffleStatuses().size() <= before + 1  # the sum of training tokens, a single row
    assert scored.count() == 20
