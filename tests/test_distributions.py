import math
from collections import defaultdict

import numpy as np

from ledgerlens.operators.profiling import distributions, kde
from ledgerlens.plans.patients import patient_distributions, patient_features, patients_table


def slow(values, points):
    """Direct sums over all values, at the given points."""
    h = np.std(values, ddof=1) * len(values) ** -0.2
    return [float(np.sum(np.exp(-(((x - values) / h) ** 2) / 2)) / (len(values) * h * math.sqrt(2 * math.pi))) for x in points]


def check(rows, groups):
    found = defaultdict(dict)
    for r in rows:
        found[r[0], r[1]][r.bin] = r
    assert found.keys() == {k for k, v in groups.items() if v}
    for key, bins in found.items():
        v = np.array(groups[key])
        lo, hi = v.min(), v.max()
        if lo == hi:
            only = bins.pop(0)
            assert not bins and (only.lower, only.upper, only["count"], only.density) == (lo, lo, len(v), None)
            continue
        own = np.minimum(np.floor(15 * (v - lo) / (hi - lo)), 14).astype(int)
        assert [bins[i]["count"] for i in range(15)] == np.bincount(own, minlength=15).tolist()
        edges = lo + np.arange(16) * (hi - lo) / 15
        assert np.allclose([(bins[i].lower, bins[i].upper) for i in range(15)], np.column_stack([edges[:-1], edges[1:]]))
        assert np.allclose([bins[i].density for i in range(15)], slow(v, (edges[:-1] + edges[1:]) / 2), rtol=1e-9)


def test_patient_distributions_equal_direct_sums(spark, odd):
    sizes = {r.id: r for r in patient_features(spark, odd).collect()}
    groups = defaultdict(list)
    for r in patients_table(spark, odd).collect():
        for name, value in (("tumor_size", r.tumor_size), ("bmi", sizes[r.id].bmi), ("age_at_diagnosis", sizes[r.id].age_at_diagnosis)):
            if value is not None and math.isfinite(value):
                groups[name, r.label].append(value)
    check(patient_distributions(spark, odd).collect(), groups)


def test_constant_and_missing_groups(spark):
    data = {"flat": [2.5] * 4, "one": [7.0], "none": [None, math.nan, math.inf], None: [1.0, 2.0, 2.0, 9.0]}
    rows = spark.createDataFrame([(g, v) for g, values in data.items() for v in values], "g string, x double")
    check(distributions(rows, ["x"], "g").collect(), {("x", g): [v for v in values if v is not None and math.isfinite(v)] for g, values in data.items()})
    dense = kde(rows, "x", 50, by="g").orderBy("point").collect()
    assert {r.g for r in dense} == {None}
    assert np.allclose([r.density for r in dense], slow(np.array(data[None]), np.linspace(1, 9, 50)))
