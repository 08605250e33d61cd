"""Reading the warehouse's input tables, stored as one Parquet file per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from the folder ``root``."""
    return spark.read.parquet(table_path(root, name))


def write_table(df: DataFrame, path: str, mode: str = "append",
                partition_by: list[str] | None = None) -> None:
    """Append to or replace a Parquet table.

    With ``partition_by`` and mode 'overwrite' only the partitions present
    in ``df`` are replaced (dynamic partition overwrite), which is how a
    reloaded slice replaces its old rows without touching others.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
        if mode == "overwrite":
            writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def write_csv_by_key(df: DataFrame, path: str, key: str) -> None:
    """One CSV file with a header per value of ``key``, named by that value.

    ``path`` must be new, and the values safe as file names.  Each key goes to one
    task, which writes one file; that file then gets its name.
    """
    df.repartition(key).write.option("header", True).partitionBy(key).csv(path)
    context = df.sparkSession.sparkContext
    hadoop = context._jvm.org.apache.hadoop.fs
    system = hadoop.Path(path).getFileSystem(context._jsc.hadoopConfiguration())
    for file in system.globStatus(hadoop.Path(f"{path}/{key}=*/part-*")) or ():
        folder = file.getPath().getParent()
        name = folder.getName().split("=", 1)[1]
        if not system.rename(file.getPath(), hadoop.Path(path, name)):
            raise OSError(f"could not name the file {path}/{name}")
        system.delete(folder, True)
