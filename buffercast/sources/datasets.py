"""Named bundles of Parquet tables: write, read back, and list a folder.

A stored table is `<folder>/<name>.parquet` (a directory of part files), written
with overwrite so that writing twice leaves the same result as writing once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the table at `path` with the rows of `df`."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_datasets(tables: dict[str, DataFrame], out_dir: str) -> dict[str, str]:
    """Write each table under its own name, replacing earlier output."""
    paths = {}
    for name, df in tables.items():
        path = f"{out_dir.rstrip('/')}/{name}.parquet"
        write_table(df, path)
        paths[name] = path
    return paths


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder, [] if absent.

    Asks the file system that Spark itself uses for the path, so a path without a scheme
    means the cluster's default file system here too.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath))


def path_exists(spark: SparkSession, path: str) -> bool:
    parent, _, name = path.rstrip("/").rpartition("/")
    return name in list_dir(spark, parent)


def latest_version(spark: SparkSession, path: str) -> str | None:
    """Newest `v<number>` folder of a versioned table, or None if there is none."""
    versions = [n for n in list_dir(spark, path) if n.startswith("v") and n[1:].isdigit()
                and "_SUCCESS" in list_dir(spark, f"{path}/{n}")]
    return f"{path}/{max(versions, key=lambda n: int(n[1:]))}" if versions else None


def next_version(spark: SparkSession, path: str) -> str:
    """Folder for the next version of a versioned table; earlier versions stay readable."""
    numbers = [int(n[1:]) for n in list_dir(spark, path) if n.startswith("v") and n[1:].isdigit()]
    return f"{path}/v{(max(numbers) + 1 if numbers else 1):06d}"


def read_datasets(spark: SparkSession, in_dir: str) -> dict[str, DataFrame]:
    """Every Parquet table of a folder, named by its file or directory stem.

    Listing the folder is metadata only; the tables themselves are read lazily.
    """
    names = [e for e in list_dir(spark, in_dir)
             if e.endswith(".parquet") and not e.startswith((".", "_"))]
    return {name[: -len(".parquet")]: spark.read.parquet(f"{in_dir.rstrip('/')}/{name}")
            for name in names}


def dataset_inventory(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: name, rows (repeats included) and number of columns."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("table_name"), "row_count",
        F.lit(len(df.columns)).cast("int").alias("column_count"))
        for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def compare_rows(written: DataFrame, read: DataFrame) -> DataFrame:
    """One row: rows_written, rows_read, and same_content (equal rows, each as often).

    Equal rows of both tables are counted together in one aggregate, so each table
    is read once. Tables with different schemas hold different content.
    """
    same_schema = written.schema == read.schema
    sides = [df.select(F.struct(*df.columns).alias("row") if same_schema else F.lit(None).alias("row"),
                       F.lit(w).alias("w"), F.lit(1 - w).alias("r"))
             for df, w in ((written, 1), (read, 0))]
    counts = sides[0].unionAll(sides[1]).groupBy("row").agg(F.sum("w").alias("w"), F.sum("r").alias("r"))
    differing = F.count(F.when(F.col("w") != F.col("r"), F.lit(1)))
    return counts.agg(F.coalesce(F.sum("w"), F.lit(0)).alias("rows_written"),
                      F.coalesce(F.sum("r"), F.lit(0)).alias("rows_read"),
                      ((differing == 0) & F.lit(same_schema)).alias("same_content"))


def round_trip(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write every table, read it back, and compare rows and schema."""
    write_datasets(tables, out_dir)
    back = read_datasets(spark, out_dir)
    return reduce(DataFrame.unionByName, [
        compare_rows(df, back[name]).select(F.lit(name).alias("table_name"), "*")
        for name, df in tables.items()])
