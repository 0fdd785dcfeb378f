"""Sinks: single-file CSV results and serving tables.

Single-file writes are only ever applied to results bounded by the number of
years (a few hundred rows), never to raw data.
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermolog.schemas import REPORT, SERIES, SERVING

log = logging.getLogger(__name__)


class EmptyResultError(RuntimeError):
    """A result has no row; the previous output is kept."""


def write_series(series: DataFrame, path: str) -> None:
    """Replace ``path`` with one headered CSV part file, in year order.

    Fails on an empty series *before* touching the folder, so a run that
    keeps no line leaves the previous output in place.  Pass a checkpointed
    series so the emptiness check does not recompute it.
    """
    if series.isEmpty():
        raise EmptyResultError(f"empty series; {path} left unchanged")
    (
        series.select("year", "avg_temp")
        .coalesce(1)
        .sortWithinPartitions("year")
        .write.mode("overwrite")
        .option("header", True)
        .csv(path)
    )


def read_written_series(spark: SparkSession, path: str) -> DataFrame:
    return (spark.read.schema(SERIES)
            .options(header=True, enforceSchema=False, pathGlobFilter="part-*.csv")
            .csv(path))


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    return jvm.org.apache.hadoop.fs.Path(path)


def _hadoop_conf(spark: SparkSession):
    return spark.sparkContext._jsc.hadoopConfiguration()


def write_report(report: DataFrame, path: str) -> None:
    """Write one headered CSV file at exactly ``path``, rows by year then origin.

    Spark writes a folder of part files, so the report is written to a fresh
    staging folder beside the target and its single part file is renamed
    onto ``path``, replacing an earlier report in one rename.  The staging
    folder, created by this call, is removed afterwards.
    """
    spark = report.sparkSession
    target = _jvm_path(spark, path)
    parent = target.getParent()
    staging = _jvm_path(spark, f"{parent.toString()}/.{target.getName()}.{uuid.uuid4().hex}")
    (
        report.select("year", "origin", "result")
        .coalesce(1)
        .sortWithinPartitions("year", "origin")
        .write.option("header", True)
        .csv(staging.toString())
    )
    fs = staging.getFileSystem(_hadoop_conf(spark))
    parts = [s.getPath() for s in fs.listStatus(staging)
             if s.getPath().getName().startswith("part-")]
    if len(parts) != 1:
        raise RuntimeError(f"expected one part file in {staging}, found {len(parts)}")
    jvm = spark.sparkContext._jvm
    fc = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        target.toUri(), _hadoop_conf(spark))
    overwrite = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    gateway = spark.sparkContext._gateway
    opts = gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    opts[0] = overwrite
    fs.mkdirs(parent)
    fc.rename(parts[0], target, opts)
    fs.delete(staging, True)


def read_report_file(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(REPORT).options(header=True, enforceSchema=False).csv(path)


# --- serving tables -----------------------------------------------------------

@dataclass(frozen=True)
class JdbcTarget:
    """A database reached over JDBC (for example MySQL).

    Credentials belong in ``properties`` supplied by the caller, never in code.
    """
    url: str
    properties: dict = field(default_factory=dict)
    batchsize: int = 1000


@dataclass(frozen=True)
class CatalogTarget:
    """A Spark catalog namespace whose tables live under ``location``."""
    database: str
    location: str


def serving_rows(series: DataFrame) -> DataFrame:
    """``(year INT, avg_temp FLOAT)``: the mean rounded to a 32-bit float."""
    return series.select(*[F.col(f.name).cast(f.dataType) for f in SERVING.fields])


def write_table(series: DataFrame, target, table: str) -> None:
    """Replace one serving table; see :func:`replace_tables`."""
    replace_tables({table: series}, target)


def replace_tables(named_series: dict[str, DataFrame], target) -> None:
    """Replace serving tables with series, as ``(year INT, avg_temp FLOAT)``.

    In a catalog every table's rows are first written to a folder of their own, and only
    when all of them are complete do the tables change over.  A failed load leaves every
    table as it was.  The folders of replaced rows stay, since readers may still be at
    work on them.

    Over JDBC the tables are dropped, recreated and filled one after another, in batches
    of ``batchsize``; there a failed load can leave a table incomplete.

    A series has one row per year, so it is written from one partition: one database
    connection, or one file, instead of one per shuffle partition.
    """
    if isinstance(target, JdbcTarget):
        props = dict(target.properties)
        props.setdefault("batchsize", str(target.batchsize))
        props["createTableColumnTypes"] = "year INT, avg_temp FLOAT"
        for table, series in named_series.items():
            serving_rows(series).coalesce(1).write.jdbc(target.url, table, mode="overwrite", properties=props)
        return
    if not isinstance(target, CatalogTarget):
        raise TypeError(f"unknown serving target {target!r}")
    complete = {}
    for table, series in named_series.items():
        complete[table] = f"{target.location}/{table}-{uuid.uuid4().hex[:8]}"
        serving_rows(series).coalesce(1).write.parquet(complete[table])
    for table, folder in complete.items():
        _show(next(iter(named_series.values())).sparkSession, target, table, folder)


def _show(spark: SparkSession, target: CatalogTarget, table: str, folder: str) -> None:
    """Let a catalog table show the rows of ``folder``."""
    name = f"{target.database}.{table}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {target.database} LOCATION '{target.location}'")
    if spark.catalog.tableExists(name):
        if [(f.name, f.dataType) for f in spark.table(name).schema] == [(f.name, f.dataType) for f in SERVING]:
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{folder}'")
            spark.catalog.refreshTable(name)
            return
        spark.sql(f"DROP TABLE {name}")
    spark.sql(f"CREATE TABLE {name} (year INT, avg_temp FLOAT) USING parquet LOCATION '{folder}'")


def read_table_back(spark: SparkSession, target, table: str) -> DataFrame:
    if isinstance(target, JdbcTarget):
        return spark.read.jdbc(target.url, table, properties=dict(target.properties))
    return spark.table(f"{target.database}.{table}")


def publish(named_series: dict[str, DataFrame], target) -> DataFrame:
    """Load each series, whole and unjoined, into its table.

    Returns ``(table_name, n_rows)``; ``n_rows`` is NULL when that load
    failed.  A database error is logged and does not stop the other loads.
    The counts come from the (small) series before the write.
    """
    spark = next(iter(named_series.values())).sparkSession
    status = []
    for table, series in named_series.items():
        n = series.count()  # a failed read is raised, before any table is dropped
        try:
            write_table(series, target, table)
            status.append((table, n))
        except Exception as e:  # a failed load is reported, not raised
            log.error("loading serving table %s failed: %s", table, e)
            status.append((table, None))
    return spark.createDataFrame(status, "table_name STRING, n_rows BIGINT")


def load_counts(named_series: dict[str, DataFrame]) -> DataFrame:
    """Rows each serving table would receive: one global count per series,
    stacked into one plan."""
    frames = [s.agg(F.count(F.lit(1)).alias("n_rows"))
              .select(F.lit(t).alias("table_name"), "n_rows")
              for t, s in named_series.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
