"""Hosts whose names say that they hold gambling, pharmacy, advertising, spam or adult pages."""

from __future__ import annotations

from pyspark.sql import Column

from ledgerlens.llm.url_filter import url_host

# Words that mean an unwanted site anywhere in a host, and those that do so only as a whole part of it.
ANYWHERE = {
    "gambling": "casino|gambling|jackpot|sportsbet",
    "pharmacy": "viagra|cheapmeds|cheappills",
    "advertising": "adserver|adservice|adtrack|doubleclick|popunder|clickbait",
    "spam": "linkfarm|spamfarm",
    "adult": "porn|hentai|camgirl|xxx",
}
WHOLE = {
    "gambling": "bets?|betting|poker|slots|lotto",
    "pharmacy": "pills?|meds|cialis",
    "advertising": "ads?|adverts?|advertising|sponsored",
    "spam": "spam|scams?|warez",
    "adult": "adults?|sex|nudes?|erotic",
}
UNWANTED_HOST = "|".join([*ANYWHERE.values(), rf"(^|[.-])(?<!anti-)({'|'.join(WHOLE.values())})([.-]|$)"])


def names_unwanted_site(url: Column) -> Column:
    """Whether the URL's host names an unwanted kind of site; null and malformed URLs have no host."""
    return url_host(url).rlike(UNWANTED_HOST)
