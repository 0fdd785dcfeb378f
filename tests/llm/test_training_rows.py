"""Training rows are chosen by as many tasks as the table has partitions."""

from __future__ import annotations

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import functions as F

from thermolog.llm.toxicity import training_rows


def test_rows_are_read_by_their_own_tasks(spark):
    @F.pandas_udf("long")
    def task(ids: pd.Series) -> pd.Series:
        return ids * 0 + TaskContext.get().partitionId()

    rows = training_rows(spark.range(60, numPartitions=6).select(
        F.col("id").alias("doc_id"), task("id").alias("features"), F.lit(1).alias("toxic")))
    assert rows.select("features").distinct().count() == 6
    assert rows.rdd.getNumPartitions() == 2
