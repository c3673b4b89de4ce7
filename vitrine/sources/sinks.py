"""Writers for the tables the jobs keep.

Tables are Parquet folders. A replaced table is overwritten in place; an
appended table gains files; an upserted table is written as a new numbered
snapshot (``v=000001``, ``v=000002``, ...) that readers pick up only once it
is complete, so a reader never sees a half-written merge and a failed write
leaves the previous snapshot current.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BinaryType, StructType

from vitrine.sources.csv import write_csv

_SNAPSHOT = "v="
_DONE = "_SUCCESS"
PHOTO_ROWS = 128  # rows of one Parquet row group in tables that hold photos


def _writer(df: DataFrame, mode: str, partition_by: list[str] | None, cluster: bool):
    if partition_by and cluster:
        # Small per-key tables (metrics per run): one file per key instead of
        # one per key and task.
        df = df.repartition(*partition_by)
    writer = df.write.mode(mode)
    if any(isinstance(f.dataType, BinaryType) for f in df.schema.fields):
        # Readers take up to 4096 rows of a row group at once: almost a gigabyte of 256-pixel squares.
        writer = writer.option("parquet.block.row.count.limit", PHOTO_ROWS)
    return writer.partitionBy(*partition_by) if partition_by else writer


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                  cluster: bool = False) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and return the table as written.

    ``cluster`` gathers each partition key's rows into one task before writing;
    use it for small tables partitioned by a many-valued key.
    """
    _writer(df, "overwrite", partition_by, cluster).parquet(path)
    return df.sparkSession.read.parquet(path)


def append_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                 cluster: bool = False) -> None:
    """Append ``df`` to the table at ``path`` (see ``replace_table`` for ``cluster``)."""
    _writer(df, "append", partition_by, cluster).parquet(path)


def append_text_per_run(lines: DataFrame, path: str, order: str = "epoch") -> None:
    """Append ``line`` text to one folder per ``run_id``, lines in ``order`` order within a run."""
    (lines.repartition("run_id").sortWithinPartitions("run_id", order)
     .select("run_id", "line").write.mode("append").partitionBy("run_id").text(path))


def write_training_csv(training: DataFrame, dictionary: DataFrame, path: str) -> None:
    """Write the training table as headed CSV and the label dictionary beside it."""
    write_csv(training, f"{path.rstrip('/')}/training")
    dictionary.write.mode("overwrite").parquet(f"{path.rstrip('/')}/dictionary")


def _fs(spark: SparkSession, root: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def read_saved(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The Parquet table at ``path``, or no rows where there is no table yet."""
    fs, folder = _fs(spark, path)
    return spark.read.schema(schema).parquet(path) if fs.exists(folder) else spark.createDataFrame([], schema)


def saved_rows(spark: SparkSession, path: str, schema: StructType | str, columns: list[str]) -> list:
    """The distinct values of ``columns`` in the small Parquet table at ``path``; none where there is no table yet."""
    fs, folder = _fs(spark, path)
    if not fs.exists(folder):
        return []
    return spark.read.schema(schema).parquet(path).select(*columns).distinct().collect()


def saved_values(spark: SparkSession, path: str, schema: StructType, column: str) -> list:
    """The distinct values of ``column`` in the Parquet table at ``path``; none where there is no table yet."""
    return [r[0] for r in saved_rows(spark, path, schema, [column])]


def snapshots(spark: SparkSession, root: str) -> list[int]:
    """Numbers of the complete snapshots of the table at ``root``, ascending."""
    fs, path = _fs(spark, root)
    if not fs.exists(path):
        return []
    found = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith(_SNAPSHOT) and fs.exists(status.getPath().suffix("/" + _DONE)):
            found.append(int(name[len(_SNAPSHOT):]))
    return sorted(found)


def read_current(spark: SparkSession, root: str) -> DataFrame | None:
    """The newest complete snapshot of the table at ``root``, or None when there is none."""
    versions = snapshots(spark, root)
    if not versions:
        return None
    return spark.read.parquet(f"{root.rstrip('/')}/{_SNAPSHOT}{versions[-1]:06d}")


def write_snapshot(df: DataFrame, root: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as the next snapshot of the table at ``root`` and return it."""
    versions = snapshots(df.sparkSession, root)
    nxt = (versions[-1] + 1) if versions else 1
    path = f"{root.rstrip('/')}/{_SNAPSHOT}{nxt:06d}"
    _writer(df, "overwrite", partition_by, False).parquet(path)
    return df.sparkSession.read.parquet(path)
