import math

from ledgerlens.plans.patients import STUDY_COLUMNS, load_patients_csv, patients_table
from ledgerlens.sources.csv import read_csv, write_csv

# Made-up values that a careless format would change.
TEXTS = [
    None, "", " ", "  both ends  ", 'say "hi"', '"', '""', "a,b", "back\\slash", "\\", "\\N", "\\\\N", "\\\\\\N", "N", "null", "NaN", "a\nb",
    "a\r\nb", "\n", "\r", "\t x", "été – 漢字 🙂", "2024-01-01", "007", "1.0", "#note", "\\\"", "'", "x\\", "\\N\n", ",", "\ufeffx",
]
NUMBERS = [None, math.nan, math.inf, -math.inf, 0.1 + 0.2, -0.0, 5e-324, 1.7976931348623157e308, 1e22, 3.0]


def test_every_value_comes_back(spark, tmp_path):
    rows = [(i, text, NUMBERS[i % len(NUMBERS)], text) for i, text in enumerate(TEXTS * 2)]
    schema = "i int, text string, x double, `last one` string"
    write_csv(spark.createDataFrame(rows, schema), str(tmp_path / "t"), rows_per_file=7)
    got = sorted(map(tuple, read_csv(spark, str(tmp_path / "t"), schema).collect()))
    assert [repr(r) for r in got] == [repr(r) for r in rows]


def test_patients_come_back_equal(spark, odd, tmp_path):
    patients = patients_table(spark, odd)
    write_csv(patients.selectExpr("id + 7 AS row_number", "*"), str(tmp_path / "p"))
    loaded = load_patients_csv(spark, str(tmp_path / "p"))
    assert loaded.schema.simpleString() == patients.schema.simpleString()
    assert loaded.columns == [c.split()[0] for c in STUDY_COLUMNS.split(",")]
    assert sorted(map(repr, loaded.collect())) == sorted(map(repr, patients.collect()))
