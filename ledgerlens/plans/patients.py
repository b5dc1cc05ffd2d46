"""Cancer-survival study queries: profiling, associations, encoders and features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.operators import evaluation as E
from ledgerlens.operators import features as FE
from ledgerlens.operators import profiling as PR
from ledgerlens.sources.csv import read_csv
from ledgerlens.sources.tables import read_table

CATEGORICAL = [
    "urban_rural", "occupation", "insurance_type", "family_history", "cancer_type", "stage_at_diagnosis",
    "immunotherapy", "targeted_therapy", "recurrence_status", "smoking_history", "alcohol_use",
]
ONE_HOT = ["urban_rural", "insurance_type", "cancer_type", "smoking_history", "alcohol_use"]
SPEARMAN = ["weight", "tumor_size", "radiation_sessions", "label"]


# The columns of the study's CSV file, after its row numbers.
STUDY_COLUMNS = """id long, birth_date string, diagnosis_date string, surgery_date string, weight double, height string,
    tumor_size double, radiation_sessions int, symptoms string, chemotherapy_drugs string, urban_rural string,
    occupation string, insurance_type string, family_history string, cancer_type string, stage_at_diagnosis string,
    immunotherapy string, targeted_therapy string, recurrence_status string, smoking_history string,
    alcohol_use string, label int"""


def load_patients_csv(spark: SparkSession, path: str) -> DataFrame:
    """The patient study from its CSV file or folder, without the column of row numbers."""
    return read_csv(spark, path, f"row_number long, {STUDY_COLUMNS}").drop("row_number")


def patients_table(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "patients")


def crosstab(spark: SparkSession, base: str) -> DataFrame:
    return PR.crosstab(patients_table(spark, base), "cancer_type", "label")


def spearman_matrix(spark: SparkSession, base: str) -> DataFrame:
    return PR.spearman_matrix(patients_table(spark, base), SPEARMAN)


def cramers_v(spark: SparkSession, base: str) -> DataFrame:
    return PR.cramers_v(patients_table(spark, base), CATEGORICAL, "label")


def describe_categorical(spark: SparkSession, base: str) -> DataFrame:
    p = patients_table(spark, base)
    text = [f.name for f in p.schema.fields if isinstance(f.dataType, T.StringType)]
    return PR.describe_categorical(p, text)


def missing_profile(spark: SparkSession, base: str) -> DataFrame:
    return PR.missing_profile(patients_table(spark, base))


def value_counts(spark: SparkSession, base: str) -> DataFrame:
    return PR.value_counts(patients_table(spark, base), "cancer_type")


def one_hot(spark: SparkSession, base: str) -> DataFrame:
    p = patients_table(spark, base)
    return FE.one_hot_long(p, p, "id", ONE_HOT)


def multi_hot(spark: SparkSession, base: str) -> DataFrame:
    p = patients_table(spark, base)
    return FE.multi_hot_long(p, p, "id", "chemotherapy_drugs")


def label_encode(spark: SparkSession, base: str) -> DataFrame:
    p = patients_table(spark, base)
    return FE.label_encode(p, p, "cancer_type", "cancer_type_code").select("id", "cancer_type_code")


def stratified_split(spark: SparkSession, base: str) -> DataFrame:
    return FE.stratified_split(patients_table(spark, base), "id", "label", 0.2, 42)


def patient_features(spark: SparkSession, base: str) -> DataFrame:
    return FE.patient_features(patients_table(spark, base))


def patient_distributions(spark: SparkSession, base: str) -> DataFrame:
    """Histogram and density of age, body-mass index and tumour size for surviving and deceased patients."""
    patients = patients_table(spark, base)
    derived = FE.patient_features(patients).select("id", "age_at_diagnosis", "bmi")
    measured = patients.select("id", "label", "tumor_size").join(derived, "id")
    return PR.distributions(measured, ["age_at_diagnosis", "bmi", "tumor_size"], "label")


def column_roles(spark: SparkSession, base: str) -> DataFrame:
    return FE.column_roles(
        patients_table(spark, base), multi=("chemotherapy_drugs",), exclude=("id", "label")
    )


def binary_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Metrics of the stand-in prediction 'stage III or IV means deceased'."""
    p = patients_table(spark, base)
    scored = p.select(
        "label",
        F.coalesce(F.col("stage_at_diagnosis").isin("III", "IV"), F.lit(False)).cast("int").alias("prediction"),
    )
    return E.binary_metrics(scored)


# ---------------------------------------------------------------------------
# Equivalent DuckDB SQL

CROSSTAB_SQL = """
WITH d AS (SELECT cancer_type, label FROM patients WHERE cancer_type IS NOT NULL),
t AS (SELECT cancer_type, count(*) AS tot FROM d GROUP BY 1),
l AS (SELECT DISTINCT label FROM d WHERE label IS NOT NULL),
o AS (SELECT cancer_type, label, count(*) AS c FROM d GROUP BY 1, 2)
SELECT t.cancer_type, l.label, coalesce(o.c, 0) AS count, coalesce(o.c, 0) / t.tot AS row_share
FROM t CROSS JOIN l LEFT JOIN o ON o.cancer_type = t.cancer_type AND o.label = l.label"""

_SP_PAIRS = [(a, b) for a in SPEARMAN for b in SPEARMAN]
SPEARMAN_MATRIX_SQL = "WITH p AS (SELECT CASE WHEN (lower(CAST(weight AS VARCHAR)) = 'nan') THEN NULL ELSE weight END AS weight, " \
    "CAST(tumor_size AS DOUBLE) AS tumor_size, CAST(radiation_sessions AS DOUBLE) AS radiation_sessions, " \
    "CAST(label AS DOUBLE) AS label FROM patients)\n" + " UNION ALL ".join(
        f"SELECT '{a}' AS col_a, '{b}' AS col_b, CASE WHEN stddev_samp(ra) = 0 OR stddev_samp(rb) = 0 THEN NULL "
        f"ELSE covar_samp(ra, rb) / (stddev_samp(ra) * stddev_samp(rb)) END AS correlation FROM ("
        f"SELECT rank() OVER (ORDER BY {a}) + (count(*) OVER (PARTITION BY {a}) - 1) / 2.0 AS ra, "
        f"rank() OVER (ORDER BY {b}) + (count(*) OVER (PARTITION BY {b}) - 1) / 2.0 AS rb "
        f"FROM p WHERE {a} IS NOT NULL AND {b} IS NOT NULL AND NOT (lower(CAST({a} AS VARCHAR)) = 'nan') AND NOT (lower(CAST({b} AS VARCHAR)) = 'nan'))"
        for a, b in _SP_PAIRS
    )

CRAMERS_V_SQL = "WITH l AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS feature, {c} AS v, label FROM patients WHERE {c} IS NOT NULL" for c in CATEGORICAL
) + """),
o AS (SELECT feature, v, label, count(*) AS o FROM l GROUP BY 1, 2, 3),
rt AS (SELECT feature, v, sum(o) AS r_tot FROM o GROUP BY 1, 2),
ct AS (SELECT feature, label, sum(o) AS c_tot FROM o GROUP BY 1, 2),
sz AS (SELECT feature, sum(o) AS n, count(DISTINCT v) AS r, count(DISTINCT label) AS k FROM o GROUP BY 1),
cells AS (
  SELECT rt.feature, sz.n, sz.r, sz.k, coalesce(o.o, 0) AS o, rt.r_tot * ct.c_tot / sz.n AS e
  FROM rt JOIN ct USING (feature) JOIN sz USING (feature)
  LEFT JOIN o ON o.feature = rt.feature AND o.v = rt.v AND o.label = ct.label
),
chi AS (
  SELECT feature, n, r, k, sum(pow(CASE WHEN r = 2 AND k = 2 THEN greatest(abs(o - e) - 0.5, 0) ELSE abs(o - e) END, 2) / e) AS chi2
  FROM cells GROUP BY 1, 2, 3, 4
)
SELECT feature, CASE WHEN least(r, k) - 1 > 0 THEN sqrt(chi2 / (n * (least(r, k) - 1))) END AS cramers_v FROM chi"""

_TEXT_COLS = [
    "birth_date", "diagnosis_date", "surgery_date", "height", "symptoms", "chemotherapy_drugs", *CATEGORICAL,
]
DESCRIBE_CATEGORICAL_SQL = "WITH l AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", {c} AS v FROM patients WHERE {c} IS NOT NULL" for c in _TEXT_COLS
) + """),
f AS (SELECT "column", v, count(*) AS n FROM l GROUP BY 1, 2),
t AS (SELECT "column", v, n, row_number() OVER (PARTITION BY "column" ORDER BY n DESC, v) AS rk FROM f)
SELECT "column", sum(n) AS count, count(*) AS distinct, max(v) FILTER (WHERE rk = 1) AS top,
       max(n) FILTER (WHERE rk = 1) AS freq
FROM t GROUP BY 1"""

VALUE_COUNTS_SQL = """
WITH c AS (SELECT cancer_type AS value, count(*) AS count FROM patients WHERE cancer_type IS NOT NULL GROUP BY 1)
SELECT value, count, count / sum(count) OVER () AS share FROM c"""

ONE_HOT_SQL = "WITH v AS (" + " UNION ALL ".join(
    f"SELECT DISTINCT '{c}' AS feature, {c} AS category FROM patients WHERE {c} IS NOT NULL" for c in ONE_HOT
) + "), p AS (" + " UNION ALL ".join(
    f"SELECT id, '{c}' AS feature, {c} AS val FROM patients" for c in ONE_HOT
) + """)
SELECT p.id, p.feature, v.category, CAST(coalesce(p.val = v.category, false) AS INTEGER) AS indicator
FROM p JOIN v USING (feature)"""

MULTI_HOT_SQL = """
WITH l AS (
  SELECT id, list_filter(list_transform(string_split(chemotherapy_drugs, ','), lambda x: upper(trim(x))), lambda x: x <> '') AS labels
  FROM patients
), v AS (SELECT DISTINCT unnest(labels) AS drug FROM l WHERE labels IS NOT NULL)
SELECT l.id, v.drug, CASE WHEN labels IS NULL OR len(labels) = 0 THEN NULL ELSE CAST(list_contains(labels, v.drug) AS INTEGER) END AS present
FROM l CROSS JOIN v"""

LABEL_ENCODE_SQL = """
WITH v AS (SELECT cancer_type, CAST(row_number() OVER (ORDER BY cancer_type COLLATE "C") - 1 AS INTEGER) AS code
           FROM (SELECT DISTINCT cancer_type FROM patients WHERE cancer_type IS NOT NULL))
SELECT p.id, v.code AS cancer_type_code FROM patients p LEFT JOIN v USING (cancer_type)"""

PATIENT_FEATURES_SQL = """
WITH d AS (
  SELECT id, weight, height, symptoms,
    CAST(try_strptime(split_part(trim(birth_date), ' ', 1), '%Y-%m-%d') AS DATE) AS b,
    CAST(try_strptime(split_part(trim(diagnosis_date), ' ', 1), '%Y-%m-%d') AS DATE) AS dg,
    CAST(try_strptime(split_part(trim(surgery_date), ' ', 1), '%Y-%m-%d') AS DATE) AS s
  FROM patients
), h AS (
  SELECT *, TRY_CAST(replace(replace(height, 'cm', ''), ' ', '') AS DOUBLE) / 100 AS hm,
         CASE WHEN (lower(CAST(weight AS VARCHAR)) = 'nan') THEN NULL ELSE weight END AS w, CAST(s - dg AS INTEGER) AS delay FROM d
)
SELECT id, b AS birth_date, dg AS diagnosis_date, s AS surgery_date,
  round_even(CAST(dg - b AS DOUBLE) / 365.25, 1) AS age_at_diagnosis,
  CASE WHEN hm IS NULL OR hm = 0 THEN NULL ELSE w / (hm * hm) END AS bmi,
  CAST(s IS NOT NULL AS INTEGER) AS has_surgery, delay AS surgery_delay_days,
  CASE WHEN delay IS NULL THEN 'no_surgery' WHEN delay <= 14 THEN 'early_surgery(<14d)'
       WHEN delay <= 30 THEN 'intermediate_surgery(14-30d)' WHEN delay <= 1000 THEN 'late_surgery(>30d)'
       ELSE 'no_surgery' END AS surgery_timing,
  coalesce(symptoms, 'No_Symptoms') AS symptoms_filled
FROM h"""

BINARY_METRICS_SQL = """
WITH s AS (SELECT label AS y, CASE WHEN stage_at_diagnosis IN ('III', 'IV') THEN 1 ELSE 0 END AS p FROM patients),
c AS (SELECT avg(CAST(y = p AS DOUBLE)) AS accuracy, count(*) FILTER (WHERE y = 1 AND p = 1) AS tp,
             count(*) FILTER (WHERE y = 0 AND p = 1) AS fp, count(*) FILTER (WHERE y = 1 AND p = 0) AS fn FROM s),
m AS (SELECT accuracy, CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS precision,
             CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS recall FROM c)
SELECT accuracy, precision, recall,
       CASE WHEN precision + recall = 0 THEN 0 ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM m"""
