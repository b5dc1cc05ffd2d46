import os

from ledgerlens.llm.queries import url_verdicts

# Invented hosts.
UNWANTED = [
    "m.casino-1.example.net", "free-bets.example.net", "pills.example.net",
    "ads-track.example.net", "spam-farm.example.net", "adult-x.example.net", "bestpornsite.example.net",
]
WANTED = [
    "downloads.example.net", "alphabets.example.net", "roads.example.net", "essex.example.net",
    "specialised.example.net", "anti-spam.example.net", "adulthood.example.net",
]


def test_list_covers_all_kinds_of_unwanted_hosts(spark, tmp_path):
    rows = [(i, f"http://{host}/page", "") for i, host in enumerate(UNWANTED + WANTED)]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(os.path.join(tmp_path, "pages.parquet"))
    verdicts = {r.host: r.verdict for r in url_verdicts(spark, str(tmp_path)).collect()}
    assert verdicts == dict.fromkeys(UNWANTED, "block") | dict.fromkeys(WANTED, "allow")
