"""Match-history and tournament queries: outcome rates, fixtures, head-to-head and standings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import evaluation as E
from ledgerlens.operators import profiling as PR
from ledgerlens.operators import standings as ST
from ledgerlens.sources.tables import read_table

OUTCOME_CLASSES = [1, 2, 3]


def matches_table(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "matches")


def draw_table(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "tournament_draw")


def outcome_rates(spark: SparkSession, base: str) -> DataFrame:
    return PR.outcome_rates(matches_table(spark, base))


def round_robin_pairs(spark: SparkSession, base: str) -> DataFrame:
    return ST.round_robin_pairs(draw_table(spark, base))


def matchup_features(spark: SparkSession, base: str) -> DataFrame:
    return ST.matchup_features(ST.round_robin_pairs(draw_table(spark, base)), matches_table(spark, base))


def match_record_features(spark: SparkSession, base: str) -> DataFrame:
    """The features that the match model trains on, rebuilt from earlier results so that new matches can be added."""
    return ST.record_differences(matches_table(spark, base))


def resolve_outcome(spark: SparkSession, base: str) -> DataFrame:
    pairs = ST.round_robin_pairs(draw_table(spark, base))
    return ST.resolve_outcome(ST.head_to_head_rates(pairs, matches_table(spark, base)))


def team_standings(spark: SparkSession, base: str) -> DataFrame:
    return ST.team_standings(matches_table(spark, base))


def group_stage_from_history(spark: SparkSession, base: str) -> DataFrame:
    draw = draw_table(spark, base)
    results = ST.latest_results(ST.round_robin_pairs(draw), matches_table(spark, base))
    return ST.group_standings(draw, results)


def standin_forecast(matches: DataFrame) -> DataFrame:
    """Fixed stand-in forecast: home win if the inter record difference is positive, away if negative."""
    m = matches.filter(F.col("status").isNotNull())
    pred = F.when(F.col("dif_inter_match_won") > 0, 1).when(F.col("dif_inter_match_won") < 0, 3).otherwise(2)
    return m.select(F.col("status").alias("label"), pred.alias("prediction"))


def confusion_matrix(spark: SparkSession, base: str) -> DataFrame:
    return E.confusion_matrix(standin_forecast(matches_table(spark, base)), OUTCOME_CLASSES)


def classification_report(spark: SparkSession, base: str) -> DataFrame:
    cm = E.confusion_matrix(standin_forecast(matches_table(spark, base)), OUTCOME_CLASSES)
    return E.classification_report(cm)


# ---------------------------------------------------------------------------
# Equivalent DuckDB SQL

OUTCOME_RATES_SQL = """
SELECT count(*) AS matches, avg(CAST(status = 1 AS DOUBLE)) AS home_win_rate, avg(CAST(status = 2 AS DOUBLE)) AS draw_rate,
       avg(CAST(status = 3 AS DOUBLE)) AS away_win_rate, avg(home_goals) AS avg_home_goals, avg(away_goals) AS avg_away_goals
FROM matches WHERE status IS NOT NULL"""

_PAIRS = """
WITH pairs AS (
  SELECT a.group_name, a.team_name AS home_team, b.team_name AS away_team
  FROM tournament_draw a JOIN tournament_draw b ON a.group_name = b.group_name AND a.draw_order < b.draw_order
)
"""

ROUND_ROBIN_PAIRS_SQL = _PAIRS + "SELECT * FROM pairs"

_DIFS = ["dif_inter_match", "dif_inter_match_won", "dif_inter_match_lost", "dif_inter_match_tie",
         "dif_inter_goals_sco", "dif_inter_goals_con", "dif_wc_match", "dif_wc_match_won", "dif_wc_match_lost",
         "dif_wc_match_tied", "dif_wc_goals_sco", "dif_wc_goals_con"]

MATCHUP_FEATURES_SQL = _PAIRS + """
, d AS (SELECT * FROM matches QUALIFY row_number() OVER (PARTITION BY home_team, away_team ORDER BY match_date DESC, match_id DESC) = 1)
SELECT p.group_name, p.home_team, p.away_team,
  CASE WHEN d1.match_id IS NOT NULL THEN 'direct' WHEN d2.match_id IS NOT NULL THEN 'reversed' END AS source,
  CASE WHEN d1.match_id IS NOT NULL THEN d1.wcm ELSE d2.wcm END AS wcm,
""" + ",\n".join(
    f"  CASE WHEN d1.match_id IS NOT NULL THEN d1.{c} ELSE -d2.{c} END AS {c}" for c in _DIFS
) + """
FROM pairs p LEFT JOIN d d1 ON d1.home_team = p.home_team AND d1.away_team = p.away_team
LEFT JOIN d d2 ON d2.home_team = p.away_team AND d2.away_team = p.home_team"""

RESOLVE_OUTCOME_SQL = _PAIRS + """
, m AS (
  SELECT p.group_name, p.home_team, p.away_team, x.status AS s FROM pairs p
  JOIN matches x ON x.home_team = p.home_team AND x.away_team = p.away_team WHERE x.status IS NOT NULL
  UNION ALL
  SELECT p.group_name, p.home_team, p.away_team, 4 - x.status FROM pairs p
  JOIN matches x ON x.home_team = p.away_team AND x.away_team = p.home_team WHERE x.status IS NOT NULL
), r AS (
  SELECT group_name, home_team, away_team, avg(CAST(s = 1 AS DOUBLE)) AS ph, avg(CAST(s = 2 AS DOUBLE)) AS pd,
         avg(CAST(s = 3 AS DOUBLE)) AS pa FROM m GROUP BY 1, 2, 3
), f AS (
  SELECT p.*, coalesce(ph, 1.0 / 3) AS p_home, coalesce(pd, 1.0 / 3) AS p_draw, coalesce(pa, 1.0 / 3) AS p_away
  FROM pairs p LEFT JOIN r USING (group_name, home_team, away_team)
)
SELECT group_name, home_team, away_team, p_home, p_draw, p_away,
  CASE WHEN p_home >= p_draw AND p_home >= p_away THEN 'home' WHEN p_draw >= p_away THEN 'draw' ELSE 'away' END AS group_result,
  CASE WHEN p_home > p_away THEN 'home' ELSE 'away' END AS knockout_result
FROM f"""

TEAM_STANDINGS_SQL = """
WITH t AS (
  SELECT home_team AS team, CAST(status = 1 AS INTEGER) AS w, CAST(status = 2 AS INTEGER) AS d, CAST(status = 3 AS INTEGER) AS l,
         coalesce(home_goals, 0) AS gf, coalesce(away_goals, 0) AS ga FROM matches WHERE status IS NOT NULL
  UNION ALL
  SELECT away_team, CAST(status = 3 AS INTEGER), CAST(status = 2 AS INTEGER), CAST(status = 1 AS INTEGER),
         coalesce(away_goals, 0), coalesce(home_goals, 0) FROM matches WHERE status IS NOT NULL
), s AS (
  SELECT team, count(*) AS played, sum(w) AS wins, sum(d) AS draws, sum(l) AS losses, sum(gf) AS goals_for,
         sum(ga) AS goals_against, 3 * sum(w) + sum(d) AS points FROM t GROUP BY 1
)
SELECT team, played, CAST(wins AS BIGINT) AS wins, CAST(draws AS BIGINT) AS draws, CAST(losses AS BIGINT) AS losses,
  CAST(goals_for AS BIGINT) AS goals_for, CAST(goals_against AS BIGINT) AS goals_against, CAST(points AS BIGINT) AS points,
  CAST(row_number() OVER (ORDER BY points DESC, wins DESC, losses, team) AS INTEGER) AS position
FROM s"""

GROUP_STAGE_FROM_HISTORY_SQL = _PAIRS + """
, m AS (
  SELECT home_team, away_team, match_date, match_id, status AS s FROM matches WHERE status IS NOT NULL
  UNION ALL
  SELECT away_team, home_team, match_date, match_id, 4 - status FROM matches WHERE status IS NOT NULL
), last AS (SELECT home_team, away_team, s FROM m QUALIFY row_number() OVER (PARTITION BY home_team, away_team ORDER BY match_date DESC, match_id DESC) = 1),
res AS (SELECT p.*, coalesce(last.s, 2) AS status FROM pairs p LEFT JOIN last USING (home_team, away_team)),
t AS (
  SELECT home_team AS team, CAST(status = 1 AS INTEGER) AS w, CAST(status = 2 AS INTEGER) AS d, CAST(status = 3 AS INTEGER) AS l FROM res
  UNION ALL
  SELECT away_team, CAST(status = 3 AS INTEGER), CAST(status = 2 AS INTEGER), CAST(status = 1 AS INTEGER) FROM res
), s AS (SELECT team, sum(w) AS wins, sum(d) AS draws, sum(l) AS losses FROM t GROUP BY 1),
g AS (
  SELECT dr.group_name, dr.team_name, dr.draw_order, CAST(coalesce(wins, 0) AS BIGINT) AS wins,
         CAST(coalesce(draws, 0) AS BIGINT) AS draws, CAST(coalesce(losses, 0) AS BIGINT) AS losses
  FROM tournament_draw dr LEFT JOIN s ON s.team = dr.team_name
), q AS (
  SELECT *, 3 * wins + draws AS points,
    CAST(row_number() OVER (PARTITION BY group_name ORDER BY 3 * wins + draws DESC, wins DESC, losses, draw_order) AS INTEGER) AS position
  FROM g
)
SELECT group_name, team_name, wins, draws, losses, CAST(points AS BIGINT) AS points, position, position <= 2 AS qualified FROM q"""

_STANDIN = """
WITH s AS (SELECT status AS y, CASE WHEN dif_inter_match_won > 0 THEN 1 WHEN dif_inter_match_won < 0 THEN 3 ELSE 2 END AS p
           FROM matches WHERE status IS NOT NULL),
cm AS (SELECT CAST(a.c AS INTEGER) AS actual, CAST(b.c AS INTEGER) AS predicted,
              (SELECT count(*) FROM s WHERE y = a.c AND p = b.c) AS count
       FROM range(1, 4) a(c), range(1, 4) b(c))
"""

CONFUSION_MATRIX_SQL = _STANDIN + "SELECT * FROM cm"

CLASSIFICATION_REPORT_SQL = _STANDIN + """
, per AS (
  SELECT actual AS c, sum(count) FILTER (WHERE actual = predicted) AS tp, sum(count) AS support FROM cm GROUP BY 1
), pp AS (SELECT predicted AS c, sum(count) AS pn FROM cm GROUP BY 1),
m AS (
  SELECT CAST(per.c AS VARCHAR) AS label, CASE WHEN pn = 0 THEN 0 ELSE tp / pn END AS precision,
         CASE WHEN support = 0 THEN 0 ELSE tp / support END AS recall, support, tp FROM per JOIN pp USING (c)
), f AS (SELECT *, CASE WHEN precision + recall = 0 THEN 0 ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM m),
tot AS (SELECT sum(support) AS n, sum(tp) AS tp FROM f)
SELECT label, precision, recall, f1, CAST(support AS BIGINT) AS support FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, tp / n, CAST(n AS BIGINT) FROM tot
UNION ALL SELECT 'macro avg', avg(precision), avg(recall), avg(f1), CAST(sum(support) AS BIGINT) FROM f
UNION ALL SELECT 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
                 sum(f1 * support) / sum(support), CAST(sum(support) AS BIGINT) FROM f"""

_RECORD_NUMBERS = ["1", "CAST(result = 1 AS INT)", "CAST(result = 3 AS INT)", "CAST(result = 2 AS INT)", "coalesce(scored, 0)", "coalesce(conceded, 0)"]

MATCH_RECORD_FEATURES_SQL = """
WITH games AS (SELECT DISTINCT match_id, match_date, home_team, away_team, status, home_goals, away_goals, wcm FROM matches),
results AS (
  SELECT home_team AS team, match_date, status AS result, home_goals AS scored, away_goals AS conceded, wcm FROM games WHERE status IS NOT NULL
  UNION ALL
  SELECT away_team, match_date, 4 - status, away_goals, home_goals, wcm FROM games WHERE status IS NOT NULL
), sides AS (
  SELECT match_id, match_date, home_team AS team, 1 AS sign FROM games UNION ALL SELECT match_id, match_date, away_team, -1 FROM games
)
SELECT match_id,
""" + ",\n".join(
    f"  CAST(coalesce(sum(sign * {number}) FILTER (WHERE {kept}), 0) AS DOUBLE) AS {name}"
    for (kept, number), name in zip(
        [(kept, number) for kept in ("r.team IS NOT NULL", "wcm = 1") for number in _RECORD_NUMBERS], _DIFS
    )
) + """
FROM sides s LEFT JOIN results r ON s.team = r.team AND r.match_date < s.match_date GROUP BY match_id"""
