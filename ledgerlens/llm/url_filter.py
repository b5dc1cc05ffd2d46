"""Allow and block verdicts for URLs by host rules and a list of URLs.

Rules decide first.  Other URLs are looked up in a list, compared in a
canonical form.  A blocked Bloom filter of the list, one 64-bit word per
block, discards nearly all URLs that are not on it; an exact join of the rest
removes its false positives.

All steps are DataFrame operations.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.components import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BITS_PER_URL = 16
PROBES = 4


@dataclass(frozen=True)
class HostRule:
    """Decides for ``host``, all of its subdomains and every path that starts with ``path``."""

    verdict: str  # allow or block
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, with A-Z lower-cased."""
    return F.translate(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical_url(url: Column) -> Column:
    """One form for links to the same page.

    Drops the scheme, a leading ``www.`` or ``m.``, closing slashes, the
    fragment and the parameters ``utm_*`` and ``ref``, and sorts the others.
    """
    host = F.regexp_replace(url_host(url), r"^(www|m)\.", "")
    query = F.split(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[^?#]*\?([^#]*)", 1), "&")
    kept = F.array_sort(F.filter(query, lambda p: (p != "") & ~p.rlike("^(utm_[^=]*|ref)(=|$)")))
    return F.concat(
        host, F.regexp_replace(url_path(url), "/+$", ""), F.when(F.size(kept) > 0, F.concat(F.lit("?"), F.array_join(kept, "&"))).otherwise("")
    )


def rule_for(host: Column, path: Column, rules: list[HostRule]) -> Column:
    """Struct (name, verdict) of the longest rule that fits; null if none does."""
    fitting = [
        F.when(
            ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
            F.struct(F.lit(r.name).alias("name"), F.lit(r.verdict).alias("verdict")),
        )
        for r in sorted(rules, key=lambda r: len(r.name), reverse=True)
    ]
    return F.coalesce(*fitting, F.lit(None).cast("struct<name string, verdict string>"))


def bloom_block(url: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(url), F.lit(blocks))


def bloom_mask(url: Column) -> Column:
    """The bits of a URL in its block, from a hash independent of the block's."""
    bits = F.xxhash64(url, F.lit("bits"))
    mask = F.lit(0).cast("long")
    for probe in range(PROBES):
        place = F.shiftrightunsigned(bits, 6 * probe).bitwiseAND(F.lit(63)).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), place))
    return mask


def judge_urls(
    pages: DataFrame,
    listed: DataFrame,
    rules: list[HostRule],
    *,
    id_column: str = "page_id",
    broadcast_blocks: int = 2_000_000,
) -> DataFrame:
    """Id, ``host``, ``path``, ``rule`` (its name or null) and ``verdict`` for each row of ``pages``.

    ``listed`` has the URLs to block in column url; they may repeat or be null.
    The filter takes 16 bits a listed URL.  It is broadcast up to
    ``broadcast_blocks`` words of 64 bits and joined by a shuffle beyond.

    A null URL or one without ``://`` has an empty host and path; it is allowed
    unless the list holds that very form.  Repeated ids keep a row each.
    """
    on_list = stored(
        listed.where(F.col("url").contains("://")).select(canonical_url(F.col("url")).alias("canonical")).distinct()
    )
    blocks = max(1, on_list.count() * BITS_PER_URL // 64)
    bloom = (
        on_list.groupBy(bloom_block(F.col("canonical"), blocks).alias("block"))
        .agg(F.bit_or(bloom_mask(F.col("canonical"))).alias("word"))
    )
    if blocks <= broadcast_blocks:
        bloom = F.broadcast(bloom)

    url = F.col("url")
    judged = (
        pages.select(id_column, "url")
        .select(id_column, url_host(url).alias("host"), url_path(url).alias("path"), canonical_url(url).alias("canonical"))
        .withColumn("rule", rule_for(F.col("host"), F.col("path"), rules))
        .withColumn("block", bloom_block(F.col("canonical"), blocks))
        .join(bloom, "block", "left")
        .withColumn("mask", bloom_mask(F.col("canonical")))
        .withColumn(
            "possible",
            F.col("rule").isNull() & F.coalesce(F.col("word").bitwiseAND(F.col("mask")) == F.col("mask"), F.lit(False)),
        )
    )

    def verdicts(rows: DataFrame, otherwise: Column) -> DataFrame:
        return rows.select(
            id_column, "host", "path", F.col("rule.name").alias("rule"), F.coalesce("rule.verdict", otherwise).alias("verdict")
        )

    found = judged.where("possible").join(on_list.withColumn("listed", F.lit("block")), "canonical", "left")
    return verdicts(judged.where(~F.col("possible")), F.lit("allow")).union(
        verdicts(found, F.coalesce("listed", F.lit("allow")))
    )
