"""CSV files that give every value back as it was."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Stands for NULL.  A text that would read the same gets one more backslash in front.
NULL = r"\N"
FORMAT = {
    "header": True,
    "escape": '"',  # a quote within quotes is doubled; backslashes mean nothing
    "nullValue": NULL,
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _each_text(df: DataFrame, change) -> DataFrame:
    texts = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return df.withColumns({name: change(F.col(f"`{name}`")) for name in texts})


def write_csv(df: DataFrame, path: str, rows_per_file: int = 1_000_000) -> None:
    """Write ``df`` as UTF-8 CSV with a header line and every value in quotes.

    NULL, empty text and NaN stay apart, and text keeps its spaces, quotes and
    line breaks.  A reader cannot split files whose values hold line breaks, so
    their size is limited.
    """

    def marked(text: Column) -> Column:
        return F.regexp_replace(text, r"\A(\\+N)\z", r"\\$1")

    _each_text(df, marked).write.options(**FORMAT, quoteAll=True, maxRecordsPerFile=rows_per_file).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read a CSV file or folder with a header line and a declared schema.

    Fields may be quoted and hold line breaks.  ``\\N`` is NULL, and so is a value
    that does not fit its type; a field between quotes without any text is empty
    text.  The header must name the columns in their order.
    """

    def unmarked(text: Column) -> Column:
        return F.regexp_replace(text, r"\A\\(\\+N)\z", "$1")

    rows = spark.read.schema(schema).options(**FORMAT, multiLine=True, enforceSchema=False).csv(path)
    return _each_text(rows, unmarked)
