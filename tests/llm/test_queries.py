"""Every column that a text query promises, against a direct computation over the awkward tables."""

import base64
import hashlib
import math
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from ledgerlens.llm import queries as Q
from ledgerlens.sources.tables import read_table
from tests.llm.test_decontamination import words as passage_words
from tests.llm.test_near_duplicates import slow_simhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def texts_of(spark, base, table="documents", key="doc_id", text="text"):
    return {r[0]: r[1] for r in read_table(spark, base, table).select(key, text).collect()}


def test_packed_sequences(spark, odd):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {d: tokenizer.encode(t or "", add_special_tokens=False).ids + [0] for d, t in texts_of(spark, odd).items()}
    by_document, by_sequence = defaultdict(list), defaultdict(list)
    for r in Q.packed_sequences(spark, odd).collect():
        piece = ids[r.doc_id][r.start : r.start + r.length]
        assert (r.doc_tokens, r.ids_crc32) == (len(ids[r.doc_id]), zlib.crc32(np.array(piece, "<u4").tobytes()))
        by_document[r.doc_id].append((r.start, r.length))
        by_sequence[r.sequence_id].append((r.offset, r.length))

    def end(pieces):
        """Where pieces that follow each other without a gap end."""
        place = 0
        for start, length in sorted(pieces):
            assert start == place and length > 0
            place += length
        return place

    assert {d: end(pieces) for d, pieces in by_document.items()} == {d: len(i) for d, i in ids.items()}
    assert max(map(end, by_sequence.values())) <= 1024


def test_language_model_scores(spark, odd):
    tokens = {d: WORD.findall((t or "").translate(FOLD)) + [None] for d, t in texts_of(spark, odd).items()}
    held_out = {d: zlib.crc32(str(d).encode()) % 5 == 1 for d in tokens}
    counts = Counter(w for d, ws in tokens.items() if not held_out[d] for w in ws)
    total, smoothed = sum(counts.values()), sum(counts.values()) + 0.5 * (len(counts) + 1)
    rows = Q.language_model_scores(spark, odd).collect()
    assert sorted(r.doc_id for r in rows) == sorted(tokens)
    for r in rows:
        ws = tokens[r.doc_id]
        known = sum(w in counts for w in ws)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held_out[r.doc_id], len(ws), known, total)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 0.5) / smoothed) for w in ws), rel_tol=1e-9)
        assert r.score < 0 and math.isfinite(r.score)


def test_document_language(spark, odd):
    docs = {r.doc_id: r for r in read_table(spark, odd, "documents").collect()}
    held_out = {d: zlib.crc32(str(d).encode()) % 4 == 2 for d in docs}
    learned = {r.lang for d, r in docs.items() if not held_out[d] and r.lang is not None}
    rows = Q.document_language(spark, odd).collect()
    assert sorted(r.doc_id for r in rows) == sorted(docs)
    for r in rows:
        has_letters = any(c.isalpha() for c in docs[r.doc_id].text or "")
        assert r.held_out == held_out[r.doc_id] and 0 <= r.score <= 1
        assert r.lang_pred in learned if has_letters else r.lang_pred == "und"


def test_benchmark_overlap(spark, odd):
    owners = defaultdict(set)
    for item, text in texts_of(spark, odd, "benchmark", "item_id").items():
        w = passage_words(text)
        for i in range(max(1, len(w) - 9) if w else 0):
            owners[tuple(w[i : i + 10])].add(str(item))
    docs = texts_of(spark, odd)
    rows = Q.benchmark_overlap(spark, odd).collect()
    assert len(rows) == len(docs) and any(r.contaminated for r in rows)
    for r in rows:
        w, hit, items = passage_words(docs[r.doc_id]), set(), set()
        for length in {len(p) for p in owners}:
            for i in range(len(w) - length + 1):
                if found := owners.get(tuple(w[i : i + length])):
                    hit.update(range(i, i + length))
                    items |= found
        want = (len(w), len(hit), len(items), sha256(",".join(sorted(items))), bool(hit))
        assert (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) == want


def test_archived_pages(spark, odd):
    payloads = {p: (html or "").encode() for p, html in texts_of(spark, odd, "pages", "page_id", "html").items()}
    first = {}
    for page in sorted(payloads):
        first.setdefault(payloads[page], page)
    want = {}
    for page, payload in payloads.items():
        digest, original = base64.b32encode(hashlib.sha1(payload).digest()).decode(), first[payload]
        kind = ("response", None) if page == original else ("revisit", original)
        want[page] = (len(payload), digest, *kind)
    rows = Q.archived_pages(spark, odd).collect()
    got = {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in rows}
    assert got == want and len(rows) == len(want)


def test_near_duplicates(spark, odd):
    docs = texts_of(spark, odd)
    ids = sorted(docs)
    prints = np.array([slow_simhash(docs[d], 4) for d in ids], np.uint64)
    linked = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 4
    group = np.arange(len(ids))
    while True:  # each document takes the first group among its neighbours until nothing changes
        lower = np.where(linked, group[None, :], len(ids)).min(axis=1)
        if (lower == group).all():
            break
        group = lower
    rows = Q.near_duplicates(spark, odd).collect()
    want = [(d, f"{int(p):016x}", ids[g]) for d, p, g in zip(ids, prints, group)]
    assert sorted((r.doc_id, r.fingerprint, r.component_id) for r in rows) == want


def test_url_verdicts(spark, odd):
    rules = {("org", "/"): "allow", ("example.org", "/es/"): "block", ("example.org", "/en/1"): "block", ("com", "/fr/"): "allow", ("com", "/de/"): "block"}
    urls = texts_of(spark, odd, "pages", "page_id", "url")
    rows = Q.url_verdicts(spark, odd).collect()
    assert len(rows) == len(urls)
    for r in rows:
        _, mark, rest = (urls[r.page_id] or "").partition("://")
        host = re.match(r"[^/?#]*", rest)[0] if mark else ""
        path, host = re.match(r"[^?#]*", rest[len(host) :])[0] if mark else "", host.translate(FOLD)
        fits = [
            (len(h) + len(p), h + p, verdict)
            for (h, p), verdict in rules.items()
            if (host == h or host.endswith("." + h)) and path.startswith(p)
        ]
        assert (r.host, r.path, r.rule) == (host, path, max(fits)[1] if fits else None)
        assert r.verdict == max(fits)[2] if fits else r.verdict in ("allow", "block")


def test_written_quality(spark, odd):
    docs = texts_of(spark, odd)
    rows = Q.written_quality(spark, odd).collect()
    assert len(rows) == len(docs)
    for r in rows:
        text = docs[r.doc_id] or ""
        w, lines = WORD.findall(text), text.split("\n")
        windows = defaultdict(list)
        for i in range(len(w) - 7):
            windows[tuple(w[i : i + 8])].append(i)
        repeated = {j for at in windows.values() if len(at) > 1 for i in at for j in range(i, i + 8)}
        seen, copies = set(), 0
        for line in lines:
            copies += line in seen and bool(WORD.search(line))
            seen.add(line)
        want = (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), copies, len(repeated))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (len(w) < 20 or 100 * len(repeated) > 30 * len(w)) and not (r.base_failed and r.kept)


def test_nearest_vectors(spark, odd):
    rows = [(r.vec_id, r.embedding) for r in read_table(spark, odd, "embeddings").collect()]
    whole = [(i, v) for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    vectors = {i: [math.floor(1024 * x) for x in v] for i, v in whole}
    want = []
    for q in (i for i in vectors if i % 100 == 0):
        scores = sorted((-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q)
        want += [(q, rank, i, -score) for rank, (score, i) in enumerate(scores[:10], 1)]
    got = Q.nearest_vectors(spark, odd).select("query_id", "rank", "vec_id", "score").collect()
    assert sorted(map(tuple, got)) == sorted(want)
