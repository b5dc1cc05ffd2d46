import re

from ledgerlens.llm.decontamination import contamination, phrase_matches
from tests.llm.rows import ODD_TEXTS, documents, prose

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return WORD.findall((text or "").translate(FOLD))


def slow(texts, items, window=10):
    phrases = {}
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - window + 1) if w else 0):
            phrases.setdefault(tuple(w[i : i + window]), set()).add(item)
    out = {}
    for doc, text in enumerate(texts):
        w, hit, found = words(text), set(), set()
        for phrase, owners in phrases.items():
            for i in range(len(w) - len(phrase) + 1):
                if tuple(w[i : i + len(phrase)]) == phrase:
                    hit.update(range(i, i + len(phrase)))
                    found |= owners
        out[doc] = (len(w), len(hit), sorted(str(i) for i in found))
    return out


def test_overlap_equals_brute_force(spark):
    passage, other = prose(11, 25), prose(12, 14)
    texts = ODD_TEXTS + [
        f"{prose(3, 30)} {passage.upper().replace('É', 'é')} {prose(4, 5)}",
        f"{passage} {passage}",
        passage.replace(" ", "-"),
        " ".join(passage.split()[:9]),
        f"x {' '.join(other.split()[2:12])}",
        "short one here, twice: Short ONE here",
    ]
    items = [(1, passage), (2, other), (10, passage), (3, "short one here"), (4, None), (5, ""), (6, "a a"), (1, passage)]
    table = spark.createDataFrame(items, "item_id int, text string")
    rows = contamination(documents(spark, texts), table).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in rows} == slow(texts, items)


def test_reordered_passage_is_a_near_match(spark):
    passage = "alpha beta gamma delta epsilon zeta eta theta iota kappa"
    swapped = "so alpha beta delta gamma epsilon zeta eta theta iota kappa ends"
    items = spark.createDataFrame([(1, passage)], "item_id int, text string")
    found, _ = phrase_matches(documents(spark, [swapped, "alpha kappa"]), items)
    assert {(r.doc_id, r.exact) for r in found.collect()} == {(0, False)}


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id int, text string")
    assert [r.n_hit for r in contamination(documents(spark, ["a b"]), none).collect()] == [0]
    some = spark.createDataFrame([(1, "a b")], "item_id int, text string")
    assert contamination(documents(spark, []), some).count() == 0


def test_terms_in_many_blocks_find_the_same(spark):
    texts = [prose(i, 60) for i in range(12)]
    items = spark.createDataFrame([(i, t) for i, t in enumerate(texts[::3])], "item_id int, text string")
    few, _ = phrase_matches(documents(spark, texts), items, block_terms=20)
    all_at_once, _ = phrase_matches(documents(spark, texts), items)
    assert few.where("exact").count() == all_at_once.where("exact").count() > 0
