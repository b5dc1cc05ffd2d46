"""ledgerlens: payment analytics and tabular data science on Spark.

Every operator is a function over DataFrames.  Batch and streaming jobs are
compositions of those operators; fitted state (moments, vocabularies,
coefficients) is the only thing ever brought back to the driver.
"""

__version__ = "0.1.0"
