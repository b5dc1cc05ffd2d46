"""Round-robin fixtures, head-to-head features and league standings.

Everything works on tables holding any number of groups; a group's pairs are
produced by a self-join on the group key (four teams give six pairs).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.ranking import global_rank

DIF_COLUMNS = [
    "dif_inter_match", "dif_inter_match_won", "dif_inter_match_lost", "dif_inter_match_tie",
    "dif_inter_goals_sco", "dif_inter_goals_con", "dif_wc_match", "dif_wc_match_won",
    "dif_wc_match_lost", "dif_wc_match_tied", "dif_wc_goals_sco", "dif_wc_goals_con",
]

POINTS = {"win": 3, "draw": 1, "loss": 0}


def round_robin_pairs(draw: DataFrame) -> DataFrame:
    """Each pair of teams in a group once, the earlier-listed team at home."""
    a = draw.select("group_name", F.col("team_name").alias("home_team"), F.col("draw_order").alias("ho"))
    b = draw.select("group_name", F.col("team_name").alias("away_team"), F.col("draw_order").alias("ao"))
    return a.join(b, "group_name").filter(F.col("ho") < F.col("ao")).select("group_name", "home_team", "away_team")


def _latest(matches: DataFrame, home: str, away: str, cols: list[str]) -> DataFrame:
    """Latest match (by date, then id) per (home, away) orientation."""
    latest = F.max_by(F.struct(*cols), F.struct("match_date", "match_id"))
    return matches.groupBy(F.col(home).alias("h"), F.col(away).alias("a")).agg(latest.alias("m"))


def matchup_features(pairs: DataFrame, matches: DataFrame, signed: list[str] = DIF_COLUMNS) -> DataFrame:
    """The latest direct match's features, else the latest reversed one negated (``wcm`` kept)."""
    cols = ["wcm", *signed]
    direct = _latest(matches, "home_team", "away_team", cols)
    rev = _latest(matches, "away_team", "home_team", cols)
    p = (
        pairs.join(direct.withColumnRenamed("m", "d"), (pairs.home_team == direct.h) & (pairs.away_team == direct.a), "left")
        .drop("h", "a")
    )
    p = p.join(rev.withColumnRenamed("m", "r"), (p.home_team == rev.h) & (p.away_team == rev.a), "left").drop("h", "a")
    source = F.when(F.col("d").isNotNull(), "direct").when(F.col("r").isNotNull(), "reversed")
    feats = [
        F.when(F.col("d").isNotNull(), F.col("d.wcm")).otherwise(F.col("r.wcm")).cast("int").alias("wcm")
    ] + [
        F.when(F.col("d").isNotNull(), F.col(f"d.{c}")).otherwise(-F.col(f"r.{c}")).alias(c) for c in signed
    ]
    return p.select("group_name", "home_team", "away_team", source.alias("source"), *feats)


def record_differences(matches: DataFrame) -> DataFrame:
    """The home team's record before each match less the away team's, under the names of ``DIF_COLUMNS``.

    A record counts the matches with a result on earlier days.  A team's
    matches are first summed by day, so a window over one team is as long as its
    calendar at most.  Repeated rows count once; an unknown team, or a match
    without a date, has an empty record.
    """
    games = matches.select(
        "match_id", "match_date", "home_team", "away_team", "status", "home_goals", "away_goals", "wcm"
    ).distinct()

    def side(team: str, won: int, scored: str, conceded: str) -> DataFrame:
        played = F.col("status").isNotNull()
        results = [played, F.col("status") == won, F.col("status") == 4 - won, F.col("status") == 2]
        goals = [F.when(played, F.col(c)) for c in (scored, conceded)]
        numbers = [F.when(c, 1) for c in results] + goals
        in_cup = [F.when(F.col("wcm") == 1, n) for n in numbers]
        named = [F.coalesce(n, F.lit(0)).cast("double").alias(c) for n, c in zip(numbers + in_cup, DIF_COLUMNS)]
        return games.select(F.col(team).alias("team"), "match_date", *named)

    sides = side("home_team", 1, "home_goals", "away_goals").unionByName(side("away_team", 3, "away_goals", "home_goals"))
    days = sides.where("match_date is not null").groupBy("team", "match_date").agg(*[F.sum(c).alias(c) for c in DIF_COLUMNS])
    earlier = Window.partitionBy("team").orderBy("match_date").rowsBetween(Window.unboundedPreceding, -1)
    records = days.select("team", "match_date", F.struct(*[F.sum(c).over(earlier).alias(c) for c in DIF_COLUMNS]).alias("record"))

    def of(team: str, name: str) -> DataFrame:
        return records.select(F.col("team").alias(team), "match_date", F.col("record").alias(name))

    both = games.join(of("home_team", "home"), ["home_team", "match_date"], "left").join(
        of("away_team", "away"), ["away_team", "match_date"], "left"
    )
    nothing = F.lit(0.0)
    return both.select(
        "match_id", *[(F.coalesce(f"home.{c}", nothing) - F.coalesce(f"away.{c}", nothing)).alias(c) for c in DIF_COLUMNS]
    )


def head_to_head_rates(pairs: DataFrame, matches: DataFrame) -> DataFrame:
    """Shares of home win, draw and away win over all meetings of each pair, either orientation."""
    played = matches.filter(F.col("status").isNotNull())
    same = pairs.join(
        played.select("home_team", "away_team", F.col("status").alias("s")), ["home_team", "away_team"]
    )
    swapped = pairs.join(
        played.select(
            F.col("away_team").alias("home_team"),
            F.col("home_team").alias("away_team"),
            (4 - F.col("status")).alias("s"),
        ),
        ["home_team", "away_team"],
    )
    rates = same.unionByName(swapped).groupBy("group_name", "home_team", "away_team").agg(
        F.avg((F.col("s") == 1).cast("double")).alias("p_home"),
        F.avg((F.col("s") == 2).cast("double")).alias("p_draw"),
        F.avg((F.col("s") == 3).cast("double")).alias("p_away"),
    )
    third = 1.0 / 3.0
    return pairs.join(rates, ["group_name", "home_team", "away_team"], "left").select(
        "group_name", "home_team", "away_team",
        *[F.coalesce(c, F.lit(third)).alias(c) for c in ("p_home", "p_draw", "p_away")],
    )


def resolve_outcome(probs: DataFrame) -> DataFrame:
    """Most probable of home, draw, away (first on ties); a knockout tie goes home only if p_home > p_away."""
    ph, pd_, pa = F.col("p_home"), F.col("p_draw"), F.col("p_away")
    group = F.when((ph >= pd_) & (ph >= pa), "home").when(pd_ >= pa, "draw").otherwise("away")
    knockout = F.when(ph > pa, "home").otherwise("away")
    return probs.withColumn("group_result", group).withColumn("knockout_result", knockout)


def _team_results(results: DataFrame) -> DataFrame:
    """One row per team and match from (home_team, away_team, status, home_goals, away_goals)."""
    home = results.select(
        F.col("home_team").alias("team"),
        (F.col("status") == 1).cast("int").alias("w"),
        (F.col("status") == 2).cast("int").alias("d"),
        (F.col("status") == 3).cast("int").alias("l"),
        F.coalesce("home_goals", F.lit(0)).alias("gf"),
        F.coalesce("away_goals", F.lit(0)).alias("ga"),
    )
    away = results.select(
        F.col("away_team").alias("team"),
        (F.col("status") == 3).cast("int").alias("w"),
        (F.col("status") == 2).cast("int").alias("d"),
        (F.col("status") == 1).cast("int").alias("l"),
        F.coalesce("away_goals", F.lit(0)).alias("gf"),
        F.coalesce("home_goals", F.lit(0)).alias("ga"),
    )
    return home.unionByName(away)


def team_standings(matches: DataFrame) -> DataFrame:
    """All-time table: results, goals and 3/1/0 points per team, ranked by points, wins, fewer losses, name."""
    per = _team_results(matches.filter(F.col("status").isNotNull())).groupBy("team").agg(
        F.count(F.lit(1)).alias("played"),
        F.sum("w").cast("long").alias("wins"),
        F.sum("d").cast("long").alias("draws"),
        F.sum("l").cast("long").alias("losses"),
        F.sum("gf").cast("long").alias("goals_for"),
        F.sum("ga").cast("long").alias("goals_against"),
    ).withColumn("points", 3 * F.col("wins") + F.col("draws"))
    return global_rank(per, [F.desc("points"), F.desc("wins"), F.asc("losses"), F.asc("team")], "position")


def group_standings(draw: DataFrame, results: DataFrame) -> DataFrame:
    """Group tables from pair results (home_team, away_team, status): points, position, two qualifiers."""
    per = _team_results(results.withColumn("home_goals", F.lit(0)).withColumn("away_goals", F.lit(0)))
    agg = per.groupBy("team").agg(
        F.sum("w").cast("long").alias("wins"),
        F.sum("d").cast("long").alias("draws"),
        F.sum("l").cast("long").alias("losses"),
    )
    t = draw.join(agg, draw.team_name == agg.team, "left").select(
        "group_name", "team_name", "draw_order",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("wins", "draws", "losses")],
    ).withColumn("points", 3 * F.col("wins") + F.col("draws"))
    w = Window.partitionBy("group_name").orderBy(
        F.desc("points"), F.desc("wins"), F.asc("losses"), F.asc("draw_order")
    )
    return t.withColumn("position", F.row_number().over(w).cast("int")).select(
        "group_name", "team_name", "wins", "draws", "losses", "points", "position",
        (F.col("position") <= 2).alias("qualified"),
    )


def latest_results(pairs: DataFrame, matches: DataFrame) -> DataFrame:
    """Each pair's latest real result mapped to its orientation; pairs never met are draws."""
    played = matches.filter(F.col("status").isNotNull())
    same = played.select("home_team", "away_team", "match_date", "match_id", F.col("status").alias("s"))
    swapped = played.select(
        F.col("away_team").alias("home_team"), F.col("home_team").alias("away_team"),
        "match_date", "match_id", (4 - F.col("status")).alias("s"),
    )
    both = same.unionByName(swapped)
    last = both.groupBy("home_team", "away_team").agg(
        F.max_by("s", F.struct("match_date", "match_id")).alias("status")
    )
    return pairs.join(last, ["home_team", "away_team"], "left").select(
        "group_name", "home_team", "away_team", F.coalesce("status", F.lit(2)).alias("status")
    )
