import numpy as np
import pytest

from ledgerlens.operators import features as FE
from ledgerlens.operators import models as MD
from ledgerlens.operators import profiling as PR
from ledgerlens.plans import modeling as MO
from ledgerlens.plans import patients as PT
from ledgerlens.plans import payments as PY
from ledgerlens.sources.tables import read_table
from tests.test_summaries import is_near_rank


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_missing_values_and_roles_of_patient_columns(spark, request, folder):
    base = request.getfixturevalue(folder)
    table = read_table(spark, base, "patients")
    rows = table.collect()
    values = {c: [r[c] for r in rows if r[c] is not None and r[c] == r[c]] for c in table.columns}
    got = {r.column: (r.rows, r.null_count) for r in PT.missing_profile(spark, base).collect()}
    assert got == {c: (len(rows), len(rows) - len(v)) for c, v in values.items()}

    def role(name, kind):
        if name == "chemotherapy_drugs":
            return "multi"
        if kind in ("int", "bigint", "double", "float"):
            return "numeric"
        distinct = len(set(values[name])) if kind == "string" else 0
        return "binary" if distinct == 2 else "categorical" if 3 <= distinct <= 9 else None

    want = {name: role(name, kind) for name, kind in table.dtypes if name not in ("id", "label")}
    assert {r.column: r.role for r in PT.column_roles(spark, base).collect()} == want


def test_empty_text_is_not_missing(spark):
    df = spark.createDataFrame([("", float("nan"), None)], "a string, b double, c int")
    assert {r.column: r.null_count for r in PR.missing_profile(df).collect()} == {"a": 0, "b": 1, "c": 1}
    assert {r.column: r.role for r in FE.column_roles(df).collect()} == {"a": None, "b": "numeric", "c": "numeric"}


def test_votes_count_the_selectors(spark, sf001):
    chosen = [getattr(MO, f"select_by_{how}")(spark, sf001).collect() for how in ("correlation", "f_regression", "mutual_info")]
    votes = [r.feature for rows in chosen for r in rows]
    want = {f: votes.count(f) for f in votes if votes.count(f) >= 2}
    assert want and {r.feature: r.votes for r in MO.select_by_vote(spark, sf001).collect()} == want


def test_sketched_category_report_keeps_its_bounds(spark, sf001):
    rows = PY.report_window(spark, sf001, "customer_id", "merchant_category", "amount").toPandas()
    got = {r.merchant_category: r for r in PY.category_stats_approx(spark, sf001).collect()}
    assert set(got) == set(rows.merchant_category)
    for category, part in rows.groupby("merchant_category"):
        r, customers = got[category], part.customer_id.nunique()
        assert (r.transaction_count, r.total_amount) == (len(part), part.amount.sum())
        assert is_near_rank(r.approx_median_amount, part.amount.tolist(), 0.5)
        assert abs(r.approx_unique_customers - customers) <= 0.05 * customers


def test_fit_keeps_digits_of_a_large_offset(spark):
    rows = [(1e9 + i % 7, float(i % 7) * 2 + 1) for i in range(70)]
    found = dict(MD.least_squares(spark.createDataFrame(rows, "x double, y double"), ["x"], "y"))
    assert abs(found["x"] - 2) < 1e-9
