import random

from pyspark.sql import functions as F

from ledgerlens.llm.language_id import fit_language_model, language
from ledgerlens.llm.quality_classifier import fit_quality_model, quality_scores
from tests.llm.rows import ODD_TEXTS, documents, prose

SYLLABLES = {"aa": ["ta", "ko", "mi"], "bb": ["sch", "ung", "ver"], "cc": ["ção", "lho", "é"]}  # made-up languages


def spoken(lang, seed, words=40):
    pick = random.Random(seed)
    return " ".join("".join(pick.choices(SYLLABLES[lang], k=3)) for _ in range(words))


def test_held_out_languages_are_recognised(spark):
    langs = [list(SYLLABLES)[i % 3] for i in range(150)]
    texts = [spoken(lang, i) for i, lang in enumerate(langs)]
    docs = documents(spark, texts, langs)
    model = fit_language_model(docs.where("doc_id < 90"))
    rows = docs.where("doc_id >= 90").select("doc_id", language(model).alias("l")).collect()
    assert all(r.l.lang == langs[r.doc_id] and 0 <= r.l.score <= 1 for r in rows)


def test_texts_without_letters_have_no_language(spark):
    docs = documents(spark, [None, "", "12 + 3", "\n", spoken("aa", 1), "² ½ ① Ⅷ"], ["aa"] * 6)
    got = {r.doc_id: r.l.lang for r in docs.select("doc_id", language(fit_language_model(docs)).alias("l")).collect()}
    assert got == {0: "und", 1: "und", 2: "und", 3: "und", 4: "aa", 5: "und"}
    untaught = fit_language_model(docs.where("false"))
    assert {r.l.lang for r in docs.select(language(untaught).alias("l")).collect()} == {"und"}


def test_unlike_text_is_doubtful(spark):
    docs = documents(spark, [spoken("aa", i) for i in range(50)], ["aa"] * 50)
    model = fit_language_model(docs)
    assert model.predict(spoken("bb", 1))[2]


def quality_table(spark, count):
    """Every fifth text holds insults (invented here) or signs; labels cover two thirds."""
    texts, labels = [], []
    for i in range(count):
        text, quality, toxic = prose(i, 60), 1, 0
        if i % 10 == 0:
            text, toxic = text + " you blockhead you nincompoop", 1
        elif i % 10 == 5:
            text, quality = " ".join(w + "$$$" for w in text.split()), 0
        texts.append(text)
        if i % 3:
            labels.append((i, quality, toxic))
    return documents(spark, texts), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def test_bad_documents_are_told_from_good_ones(spark):
    docs, labels = quality_table(spark, 600)
    model = fit_quality_model(docs, labels)
    rows = docs.select("doc_id", quality_scores(model).alias("q")).collect()
    right = sum((r.q.score >= 0.5) == (r.doc_id % 5 != 0) for r in rows)
    assert right >= 0.98 * len(rows)


def test_awkward_rows_are_scored(spark):
    docs, labels = quality_table(spark, 200)
    model = fit_quality_model(docs, labels.union(labels.limit(5)).union(spark.createDataFrame([(None, 1, 0), (3, None, 0)], labels.schema)))
    odd = documents(spark, ODD_TEXTS).withColumn("source", F.lit(None).cast("string"))
    assert all(0 <= r.q.score <= 1 for r in odd.select(quality_scores(model).alias("q")).collect())


def test_nothing_to_learn_from(spark):
    docs, labels = quality_table(spark, 30)
    for unusable in (labels.where("false"), labels.where("quality = 1 and toxic = 0")):
        assert fit_quality_model(docs, unusable) is None
    assert docs.select(quality_scores(None).alias("q")).first().q.score is None
