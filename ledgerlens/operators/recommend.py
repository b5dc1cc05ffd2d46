"""Predicted ratings and recommendations from a factorised rating matrix.

A rating is predicted as the overall mean, a bias for the user and the item, and
the product of their factors, which alternating least squares learns from what
the biases leave unexplained.  Biases are damped, so that an item with a single
good rating does not come first for everybody.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.ranking import global_rank

ITEM_BLOCK, USER_BLOCK = 8192, 20_000
USERS_AT_ONCE = 512  # whose scores for a block of items are held at the same time


@dataclass
class RatingFactors:
    """``users`` (user_id, user_bias, user_factors), ``items`` likewise, and the mean rating."""

    users: DataFrame
    items: DataFrame
    mean: float


def fit_rating_factors(
    ratings: DataFrame, rank: int = 10, penalty: float = 0.3, damping: float = 5.0, iterations: int = 10, seed: int = 42
) -> RatingFactors:
    """Learn from ``ratings`` (user_id, item_id, label), one row per pair and at least one in all."""
    mean = ratings.agg(F.avg("label")).first()[0]
    left = F.col("label") - mean
    items = ratings.groupBy("item_id").agg((F.sum(left) / (F.count("label") + damping)).alias("item_bias"))
    # the solver takes 32-bit ids only, so users and items are numbered
    items = global_rank(items, ["item_id"], "item_no")
    rated = ratings.join(items, "item_id").withColumn("left", left - F.col("item_bias"))
    users = rated.groupBy("user_id").agg((F.sum("left") / (F.count("label") + damping)).alias("user_bias"))
    users = global_rank(users, ["user_id"], "user_no")
    residuals = rated.join(users, "user_id").select("user_no", "item_no", (F.col("left") - F.col("user_bias")).cast("float").alias("left"))
    solver = ALS(
        rank=rank, regParam=penalty, maxIter=iterations, seed=seed, userCol="user_no", itemCol="item_no", ratingCol="left"
    )
    model = solver.fit(residuals)

    def with_factors(side: DataFrame, name: str, found: DataFrame) -> DataFrame:
        factors = found.select(F.col("id").alias(f"{name}_no"), F.col("features").alias(f"{name}_factors"))
        return side.join(factors, f"{name}_no").drop(f"{name}_no").checkpoint(eager=True)

    return RatingFactors(with_factors(users, "user", model.userFactors), with_factors(items, "item", model.itemFactors), mean)


def predicted_ratings(model: RatingFactors, pairs: DataFrame) -> DataFrame:
    """``pairs`` with ``prediction``; an unknown user or item counts as an average one."""
    products = F.zip_with("user_factors", "item_factors", lambda u, i: (u * i).cast("double"))
    personal = F.aggregate(products, F.lit(0.0), lambda total, x: total + x)
    parts = [F.coalesce(part, F.lit(0.0)) for part in (F.col("user_bias"), F.col("item_bias"), personal)]
    known = pairs.join(model.users, "user_id", "left").join(model.items, "item_id", "left")
    return known.select(*pairs.columns, (F.lit(model.mean) + parts[0] + parts[1] + parts[2]).alias("prediction"))


def matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    return vectors.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def recommend_items(model: RatingFactors, ratings: DataFrame, count: int = 5) -> DataFrame:
    """The ``count`` items with the greatest predicted ratings for each user, among those the user has not rated.

    Returns ``user_id``, ``rank`` from 1, ``item_id`` and ``predicted``.  Blocks
    of users meet blocks of items, and only the best of each block become rows.
    What a user has rated is split by item block too, so no list outgrows a block.
    """
    item_blocks = max(1, math.ceil(model.items.count() / ITEM_BLOCK))
    user_blocks = max(1, math.ceil(model.users.count() / USER_BLOCK))
    item_block = F.pmod(F.xxhash64("item_id"), F.lit(item_blocks)).alias("item_block")
    user_block = F.pmod(F.xxhash64("user_id"), F.lit(user_blocks)).alias("user_block")

    def every(blocks: int):
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))

    rated = ratings.groupBy("user_id", item_block).agg(F.collect_set("item_id").alias("rated"))
    users = model.users.select("*", user_block, every(item_blocks).alias("item_block")).join(rated, ["user_id", "item_block"], "left")
    items = model.items.select("*", item_block, every(user_blocks).alias("user_block"))

    def best(user_part: pa.Table, item_part: pa.Table) -> pa.Table:
        item_part = item_part.sort_by("item_id")
        ids, item_factors, item_bias = item_part["item_id"].to_numpy(), matrix(item_part["item_factors"]), item_part["item_bias"].to_numpy()
        found = []
        for start in range(0, len(user_part) if len(ids) else 0, USERS_AT_ONCE):
            part = user_part.slice(start, USERS_AT_ONCE)
            scores = matrix(part["user_factors"]) @ item_factors.T + item_bias + part["user_bias"].to_numpy()[:, None] + model_mean
            seen = part["rated"].combine_chunks()
            owner = np.repeat(np.arange(len(part)), seen.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
            scores[owner, np.searchsorted(ids, seen.flatten().to_numpy(zero_copy_only=False))] = -np.inf
            top = np.argpartition(-scores, min(count, len(ids)) - 1, axis=1)[:, :count]
            values = np.take_along_axis(scores, top, axis=1)
            row, place = np.nonzero(values > -np.inf)
            found.append((part["user_id"].to_numpy()[row], ids[top[row, place]], values[row, place]))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        return pa.table(columns, names=["user_id", "item_id", "predicted"])

    model_mean = model.mean  # the model itself holds tables, which tasks cannot carry
    pairs = users.groupBy("user_block", "item_block").cogroup(items.groupBy("user_block", "item_block"))
    order = Window.partitionBy("user_id").orderBy(F.desc("predicted"), "item_id")
    ranked = pairs.applyInArrow(best, "user_id long, item_id long, predicted double").withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= count).select("user_id", "rank", "item_id", "predicted")
