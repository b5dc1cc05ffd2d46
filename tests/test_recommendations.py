import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import recommend as RC
from ledgerlens.operators.features import random_split
from ledgerlens.plans import studies as S


def made_up_ratings(spark, users=60, items=40, seed=3):
    """Made-up ratings from two tastes, so that a user's own ratings tell which items suit them."""
    pick = random.Random(seed)
    rows = [
        (u * 10**10, i, float(min(5, max(1, round((4.3 if u % 2 == i % 2 else 1.7) + pick.gauss(0, 0.4))))))
        for u in range(users) for i in range(items) if pick.random() < 0.5 or u == 0
    ]
    return spark.createDataFrame(rows, "user_id long, item_id long, label double")


@pytest.mark.parametrize("block", [8192, 7])
def test_recommendations_are_the_best_unrated_items(spark, monkeypatch, block):
    monkeypatch.setattr(RC, "ITEM_BLOCK", block)
    monkeypatch.setattr(RC, "USER_BLOCK", 25)
    ratings = made_up_ratings(spark).cache()
    model = RC.fit_rating_factors(ratings)
    got = {}
    for r in RC.recommend_items(model, ratings, 5).orderBy("user_id", "rank").collect():
        got.setdefault(r.user_id, []).append((r["rank"], r.item_id, r.predicted))
    users, items = ratings.select("user_id").distinct(), ratings.select("item_id").distinct()
    unrated = users.join(items).join(ratings, ["user_id", "item_id"], "left_anti")
    want = {}
    for r in RC.predicted_ratings(model, unrated).collect():
        want.setdefault(r.user_id, []).append((-r.prediction, r.item_id))
    assert 0 not in got and set(got) == set(want)  # user 0 has rated everything
    for user, rows in got.items():
        best = sorted(want[user])[:5]
        assert [r[0] for r in rows] == list(range(1, len(best) + 1))
        assert np.allclose([r[2] for r in rows], [-p for p, _ in best], atol=1e-5)
        assert not {r[1] for r in rows} - {i for _, i in want[user]}
    suits = [i % 2 == u // 10**10 % 2 for u, rows in got.items() for _, i, _ in rows]
    assert np.mean(suits) > 0.9


def test_factors_predict_held_out_ratings_better_than_means(spark):
    ratings = made_up_ratings(spark).withColumn("id", F.concat_ws(":", "user_id", "item_id"))
    ratings = ratings.join(random_split(ratings, "id"), "id")
    model = RC.fit_rating_factors(ratings.where("split = 'train'"))
    scored = RC.predicted_ratings(model, ratings.where("split = 'test'")).agg(F.avg(F.pow(F.col("label") - F.col("prediction"), 2)), F.var_pop("label"))
    error, spread = scored.first()
    assert error < 0.5 * spread


def test_held_out_labels_reach_neither_features_nor_choice(spark, monkeypatch, sf001):
    candidates = [("ridge", 0.1), ("ridge", 10.0)]

    def searched():
        search = S._search_rating_models(spark, sf001, folds=2, candidates=candidates)
        train, held_out = S._fitted_parts(search.train, search.holdout, search.edges)
        return search.errors, *({r["id"]: tuple(r[c] for c in S.RATING_FEATURES) for r in d.collect()} for d in (train, held_out))

    before, split = searched(), S._rating_split

    def with_other_labels(*args):
        train, held_out, edges = split(*args)
        return train, held_out.withColumn("label", 6 - F.col("label")), edges

    monkeypatch.setattr(S, "_rating_split", with_other_labels)
    after = searched()
    assert before[0] == pytest.approx(after[0])
    for own, other in zip(before[1:], after[1:]):
        assert own.keys() == other.keys() and all(own[i] == pytest.approx(other[i]) for i in own)


def test_own_rating_stays_out_of_an_example(spark):
    ratings = spark.createDataFrame([(1, 1, 5.0), (1, 2, 1.0), (2, 1, 3.0), (3, 3, 2.0)], "user_id long, item_id long, label double")
    edges = spark.createDataFrame([(1, 2, 1)], "user_id_trustor long, user_id_trustee long, trust_value int")
    pairs = ratings.withColumn("id", F.concat_ws(":", "user_id", "item_id"))
    got = {r.id: tuple(r)[1:] for r in S.RT.rating_features(pairs, ratings, edges, leave_out=True).collect()}
    assert got["1:1"] == (1.0, 1, 3.0, 1, 3.0)
    assert got["2:1"] == (None, 0, 5.0, 1, 5.0)
    assert got["3:3"] == (None, 0, None, 0, None)
