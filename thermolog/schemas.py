"""Schemas declared at every boundary of the engine."""

from pyspark.sql import types as T

# A raw feed landed as a table: one row per text line of a source file.
LINES = T.StructType([
    T.StructField("line_id", T.LongType(), False),
    T.StructField("file_name", T.StringType(), False),
    T.StructField("line", T.StringType(), False),
    T.StructField("loaded_at", T.TimestampNTZType(), False),
])

# A stored yearly series, as written to CSV.
SERIES = T.StructType([
    T.StructField("year", T.IntegerType(), True),
    T.StructField("avg_temp", T.DoubleType(), True),
])

# The spot-check report.
REPORT = T.StructType([
    T.StructField("year", T.IntegerType(), True),
    T.StructField("origin", T.StringType(), True),
    T.StructField("result", T.DoubleType(), True),
])

# A serving table row: the database keeps the mean as a 32-bit float.
SERVING = T.StructType([
    T.StructField("year", T.IntegerType(), True),
    T.StructField("avg_temp", T.FloatType(), True),
])
