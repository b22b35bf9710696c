"""Plain text and table I/O.

Logs, stored counts, stored totals and reports are text files, one record per
line, read as a single ``value`` string column.  Writers produce exactly the
text (no header, quoting or escaping) and replace earlier output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType


def read_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read text files or folders, one row per line, column ``value``."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    return spark.read.text(paths)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """``(app_id, json)`` from report lines written by this library's jobs.

    Each line is one ``{"APP":{...}}`` document; the app id is its only key.
    Meant for the library's own output; stored reports of unknown quality go
    through :func:`clickshare.sources.reports.parse_reports`.
    """
    lines = spark.read.text(path)
    app = F.map_keys(F.from_json(F.col("value"), "map<string,string>"))[0]
    return lines.select(app.alias("app_id"), F.col("value").alias("json"))


def write_lines(df: DataFrame, path: str, column: str = "value") -> None:
    """Write one string column as text lines, replacing anything at ``path``.

    Spark's output committer publishes the files only when the whole job
    succeeds, and writes ``_SUCCESS`` last, so readers never see a partial
    result as complete.
    """
    df.select(F.col(column).alias("value")).write.mode("overwrite").text(path)


def write_report(report: DataFrame, path: str) -> None:
    """Write the ``json`` column of a report, one document per line and nothing else."""
    write_lines(report, path, "json")


def write_tsv(df: DataFrame, path: str, columns: Sequence[str]) -> None:
    """Write columns as TAB-separated lines with no header, quoting or escaping.

    NULL or empty text is written as an empty field, so two adjacent TABs
    survive (``concat_ws`` alone would skip NULLs and shift the columns).
    """
    fields = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns]
    write_lines(df.select(F.concat_ws("\t", *fields).alias("value")), path)


def write_table(df: DataFrame, path: str) -> None:
    """Write a typed result as Parquet, replacing anything at ``path``."""
    df.write.mode("overwrite").parquet(path)


def split_rows(rows: DataFrame, good: Column, path: str) -> tuple[DataFrame, DataFrame]:
    """Write ``rows`` once, parted by a condition; returns the rows that meet it and the others, as stored.

    So a job reads its input once for its result and for what it sets aside.  A
    condition that is NULL is not met.
    """
    rows.withColumn("good", F.coalesce(good, F.lit(False))).write.mode("overwrite").partitionBy("good").parquet(path)
    schema = StructType([*rows.schema.fields, StructField("good", BooleanType())])
    stored = rows.sparkSession.read.schema(schema).parquet(path)
    return stored.where("good").drop("good"), stored.where("NOT good").drop("good")


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when there is a file or folder at ``path``, on whatever file system it names."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath))


def path_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds the ``_SUCCESS`` marker of a finished write."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def complete_subfolders(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Names of the sub-folders of ``path`` starting with ``prefix`` that carry ``_SUCCESS``, sorted."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    names = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix) and fs.exists(
                jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            names.append(name)
    return sorted(names)
