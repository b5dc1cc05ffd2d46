import base64
import hashlib
import random

import pytest

from ledgerlens.llm.archives import LoserTree, capture_history, read_captures, write_archives
from ledgerlens.llm.url_filter import HostRule, judge_urls
from ledgerlens.session import scratch_path

# Invented pages; one payload looks like the end of a record, one like a new one.
PAGES = [
    (5, "http://b.example/x", "same"),
    (2, "http://a.b.example/y", "same"),
    (3, None, None),
    (4, "no address", ""),
    (6, "http://a.b.example/\r\nWARC-Type: request", "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"),
    (7, "http://é.example/", "é\r\n\r\n"),
    (8, "http://b.example/x", "x" * 300_000),
    (None, "http://c.example/", "same"),
]


def test_archives_round_trip(spark):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    folder = scratch_path(spark, "archives")
    write_archives(pages.repartition(3), folder, records_per_file=2)
    rows = capture_history(read_captures(spark, folder), run_rows=2, range_rows=3).collect()
    got = sorted((r.record_id or "", r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in rows)
    first = {"same": 2, "": 3}
    want = []
    for page, _, html in PAGES:
        payload = (html or "").encode()
        of = first.get(html or "", page)
        revisit = of != page
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        want.append((str(page or ""), len(payload), digest, "revisit" if revisit else "response", str(of) if revisit else None))
    assert got == sorted(want)
    ordered = sorted(rows, key=lambda r: (r.range, r.position))
    assert [r.url_key for r in ordered] == sorted(r.url_key for r in rows)


def test_no_pages(spark):
    folder = scratch_path(spark, "archives")
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), folder)
    assert capture_history(read_captures(spark, folder)).count() == 0


@pytest.mark.parametrize("count", [0, 1, 2, 3, 5, 8, 13])
def test_loser_tree_merges_any_number_of_runs(count):
    pick = random.Random(count)
    runs = [sorted(pick.choices(range(50), k=pick.randrange(9))) for _ in range(count)]
    assert list(LoserTree([iter(r) for r in runs])) == sorted(x for r in runs for x in r)


def test_url_verdicts(spark):
    rules = [HostRule("allow", "org"), HostRule("block", "shop.org", "/es/"), HostRule("block", "shop.org", "/es")]
    urls = {
        "https://A.ORG/x": ("a.org", "/x", "org/", "allow"),
        "https://notorg/x": ("notorg", "/x", None, "allow"),
        "http://m.shop.org/es/1?q": ("m.shop.org", "/es/1", "shop.org/es/", "block"),
        "http://org": ("org", "", None, "allow"),
        "http://www.bad.example/p/?utm_source=a&b=2&a=1#top": ("www.bad.example", "/p/", None, "block"),
        "https://bad.example/p?a=1&b=2": ("bad.example", "/p", None, "block"),
        "https://bad.example/p?a=1": ("bad.example", "/p", None, "allow"),
        "plain": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id int, url string, block string")
    listed = spark.createDataFrame([("https://bad.example/p?b=2&a=1",), ("http://m.shop.org/q",), (None,), ("x",)] * 2, "url string")
    for limit in (0, 1000):
        rows = judge_urls(pages, listed, rules, broadcast_blocks=limit).collect()
        assert {list(urls)[r.page_id]: (r.host, r.path, r.rule, r.verdict) for r in rows} == urls
    assert judge_urls(pages, listed.where("false"), []).where("verdict = 'block'").count() == 0
