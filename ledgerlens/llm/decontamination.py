"""Test-set passages found in training documents through a positional inverted index.

Every run of ``window`` words of an item is a phrase.  Only its rarest word is
looked up: the index stores, for each position of such a word in any document,
the document, the position and the words around it.  A phrase is present
where its other words stand at their offsets from the rarest one.

All steps are DataFrame operations.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.components import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Everything in ASCII that is neither a digit nor a letter separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def passage_words(text: Column) -> Column:
    """Words of digits, letters and all characters beyond ASCII, with A-Z lower-cased; none for null."""
    ascii_only = F.length(text) == F.octet_length(text)
    folded = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    return F.array_remove(F.split(F.coalesce(folded, F.lit("")), SEPARATORS), "")


def text_key(id_column: str) -> Column:
    """Tells rows with the same id but other texts apart."""
    return F.xxhash64(id_column, "text")


def item_phrases(items: DataFrame, item_column: str, window: int) -> DataFrame:
    """(item, phrase): all runs of ``window`` words; an item with fewer words, but not none, is one phrase."""
    words = items.select(item_column, passage_words(F.col("text")).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - (window - 1), F.lit(1)))
    return (
        words.withColumn("start", F.explode(starts))
        .select(F.col(item_column), F.slice("words", F.col("start"), window).alias("phrase"))
        .distinct()
    )


def in_blocks(terms: DataFrame, block_terms: int) -> list[DataFrame]:
    """``terms`` in parts that are small enough to broadcast, marked so."""
    parts = -(-terms.count() // block_terms)
    return [F.broadcast(terms.where(F.pmod(F.xxhash64("term"), F.lit(parts)) == part)) for part in range(parts)]


def phrase_matches(
    docs: DataFrame,
    items: DataFrame,
    *,
    id_column: str = "doc_id",
    item_column: str = "item_id",
    window: int = 10,
    slack: int = 2,
    block_terms: int = 500_000,
) -> tuple[DataFrame, DataFrame]:
    """Where phrases of ``items`` occur in ``docs``.

    Returns two tables.  Matches have a row per document and place: the
    document's id and ``text_key``, the ``phrase``, ``start`` (words before
    it), ``length`` and ``exact``.  Where ``exact`` is false, all words of the
    phrase occur within ``slack`` more words than it has, in any order.  The
    other table lists the phrases of each item.

    Words looked up are broadcast in blocks of ``block_terms``; a larger test
    set takes more passes over the documents.  Null and empty texts have no
    words.  Repeated items, or items that share passages, are matched once per
    distinct phrase.  An empty table on either side gives no matches.
    """
    phrases = stored(item_phrases(items, item_column, window))
    distinct = phrases.select("phrase").distinct()
    words = docs.select(id_column, text_key(id_column).alias("text_key"), passage_words(F.col("text")).alias("words"))

    def union(parts: list[DataFrame]) -> DataFrame:
        return reduce(DataFrame.union, parts)

    terms = distinct.select(F.explode("phrase").alias("term")).distinct()
    blocks = in_blocks(terms, block_terms) or [terms]
    frequency = stored(
        union([words.select(F.explode("words").alias("term")).join(b, "term").groupBy("term").count() for b in blocks])
    )
    placed = distinct.select("phrase", F.posexplode("phrase").alias("offset", "term")).join(frequency, "term", "left")
    # A phrase with a word that no document has cannot occur exactly or nearly.
    anchored = stored(
        placed.groupBy("phrase")
        .agg(
            F.min(F.struct("count", "offset", "term")).alias("rarest"),
            F.count("count").alias("found"),
            F.count(F.lit(1)).alias("all"),
        )
        .where("found = all")
        .select("phrase", F.col("rarest.offset").alias("offset"), F.col("rarest.term").alias("term"))
    )

    reach = window - 1 + slack
    looked_up = anchored.select("term").distinct()
    index = stored(
        union(
            [
                words.select(id_column, "text_key", "words", F.posexplode("words").alias("at", "term"))
                .join(b, "term")
                .select(
                    id_column,
                    "text_key",
                    "term",
                    "at",
                    F.least("at", F.lit(reach)).alias("before"),
                    F.slice(
                        "words",
                        F.greatest(F.col("at") - reach, F.lit(0)) + 1,
                        F.least("at", F.lit(reach)) + 1 + reach,
                    ).alias("around"),
                )
                for b in in_blocks(looked_up, block_terms) or [looked_up]
            ]
        )
    )
    length = F.size("phrase")
    first = F.col("before") - F.col("offset")
    exact = (first >= 0) & (F.slice("around", F.greatest(first, F.lit(0)) + 1, length) == F.col("phrase"))
    near_first = F.greatest(first - slack, F.lit(0))
    nearby = F.slice("around", near_first + 1, first + length + slack - near_first)
    near = F.size(F.array_except("phrase", nearby)) == 0
    matches = (
        index.join(anchored, "term")
        .withColumn("exact", exact)
        .where(F.col("exact") | near)
        .select(
            id_column,
            "text_key",
            "phrase",
            F.greatest(F.col("at") - F.col("offset"), F.lit(0)).alias("start"),
            length.alias("length"),
            "exact",
        )
    )
    return matches, phrases


def contamination(
    docs: DataFrame,
    items: DataFrame,
    *,
    id_column: str = "doc_id",
    item_column: str = "item_id",
    window: int = 10,
) -> DataFrame:
    """What each document shares with the test items, one row per row of ``docs``.

    Returns the id, ``text_key``, ``n_words``, ``n_hit`` (words inside an exact
    match), ``item_ids`` (text, sorted) of the items matched exactly, and
    ``n_near`` (phrases found only nearly).  Items without an id count as hits
    but are not listed.  See :func:`phrase_matches` for nulls and repeats.
    """
    found, phrases = phrase_matches(docs, items, id_column=id_column, item_column=item_column, window=window)
    found = stored(found)
    key = [id_column, "text_key"]
    end = F.col("start") + F.col("length")
    spans = (
        found.groupBy(*key)
        .agg(
            F.array_sort(F.collect_set(F.when(F.col("exact"), F.struct("start", end.alias("end"))))).alias("spans"),
            F.count_distinct(F.when(~F.col("exact"), F.xxhash64("phrase"))).alias("n_near"),
        )
        .select(
            *key,
            "n_near",
            F.aggregate(
                "spans",
                F.struct(F.lit(0).alias("end"), F.lit(0).alias("covered")),
                lambda done, span: F.struct(
                    F.greatest(done["end"], span["end"]).alias("end"),
                    (done["covered"] + F.greatest(span["end"] - F.greatest(done["end"], span["start"]), F.lit(0))).alias(
                        "covered"
                    ),
                ),
            )["covered"].alias("n_hit"),
        )
    )
    listed = (
        found.where("exact")
        .select(*key, "phrase")
        .distinct()
        .join(phrases, "phrase")
        .groupBy(*key)
        .agg(F.array_sort(F.collect_set(F.col(item_column).cast("string"))).alias("item_ids"))
    )

    def same_text(left: str, right: str) -> Column:
        return F.col(f"{left}.{id_column}").eqNullSafe(F.col(f"{right}.{id_column}")) & (
            F.col(f"{left}.text_key") == F.col(f"{right}.text_key")
        )

    rows = docs.select(id_column, text_key(id_column).alias("text_key"), F.size(passage_words(F.col("text"))).alias("n_words"))
    return (
        rows.alias("d")
        .join(spans.alias("s"), same_text("d", "s"), "left")
        .join(listed.alias("i"), same_text("d", "i"), "left")
        .select(
            f"d.{id_column}",
            "d.text_key",
            F.col("d.n_words").cast("long").alias("n_words"),
            F.coalesce("s.n_hit", F.lit(0)).cast("long").alias("n_hit"),
            F.coalesce("i.item_ids", F.array().cast("array<string>")).alias("item_ids"),
            F.coalesce("s.n_near", F.lit(0)).cast("long").alias("n_near"),
        )
    )
