"""Reading and writing the canonical tables.

The six canonical tables are subscribers, usage_monthly, recharges (required) and
network_market, contacts, campaigns (optional). A table whose file is absent is simply
absent from the returned dict, so jobs can degrade gracefully.
"""

from __future__ import annotations

import hashlib
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

REQUIRED_TABLES = ("subscribers", "usage_monthly", "recharges")
OPTIONAL_TABLES = ("network_market", "contacts", "campaigns")
CANONICAL_TABLES = REQUIRED_TABLES + OPTIONAL_TABLES


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists in the file system that Spark reads it from."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(found))


def move(spark: SparkSession, source: str, target: str) -> None:
    """Give a written folder its final name, which must be free."""
    paths = [spark.sparkContext._jvm.org.apache.hadoop.fs.Path(p) for p in (source, target)]
    files = paths[0].getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.exists(paths[1]) or not files.rename(*paths):
        raise FileExistsError(f"cannot move {source} to {target}")


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame | None:
    """Read one Parquet table; None when it is absent."""
    path = table_path(source_dir, name)
    if not path_exists(spark, path):
        return None
    return spark.read.parquet(path)


def load_tables(spark: SparkSession, source_dir: str, names=CANONICAL_TABLES) -> dict[str, DataFrame]:
    """Read the named tables that exist; absent ones are left out of the dict."""
    # each read waits for the footer of a file
    with ThreadPoolExecutor(len(names)) as pool:
        found = pool.map(lambda name: read_table(spark, source_dir, name), names)
        return {name: df for name, df in zip(names, found) if df is not None}


def fingerprint(spark: SparkSession, source_dir: str, names=CANONICAL_TABLES) -> str:
    """Changes when a file of one of the tables is added, removed or written anew; from the file system alone."""
    jvm, found = spark.sparkContext._jvm, hashlib.sha1()
    for name in names:
        path = jvm.org.apache.hadoop.fs.Path(table_path(source_dir, name))
        files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if files.exists(path):
            whole = files.getContentSummary(path)
            newest = max([files.getFileStatus(path).getModificationTime(), *(f.getModificationTime() for f in files.listStatus(path))])
            found.update(f"{name} {whole.getLength()} {whole.getFileCount()} {newest} ".encode())
    return found.hexdigest()


def require(tables: dict[str, DataFrame], *names: str) -> list[DataFrame]:
    missing = [n for n in names if n not in tables]
    if missing:
        raise ValueError(f"required tables absent: {', '.join(missing)}")
    return [tables[n] for n in names]


def write_partitioned(df: DataFrame, path: str, by: str | None = None, mode: str = "overwrite") -> None:
    """Write a table as Parquet, partitioned by one column (typically the month).

    Overwriting a partitioned table replaces the partitions that df has and leaves the others.
    """
    writer = df.write.mode(mode)
    if by:
        writer = writer.partitionBy(by).option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)
