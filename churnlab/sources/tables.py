"""Parquet tables in and out, and the shared working folder of a session."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: A table up to this size (as text) may be sent to every task.
BROADCAST_BYTES = 32 << 20
WRITE_MODES = ("error", "errorifexists", "overwrite", "append", "ignore")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stream_source(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, StructType]:
    """A pattern by which a file stream finds the table ``name``, and its schema."""
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    # A file stream reads a folder or a pattern; a pattern also matches a table of one file.
    return f"{path[:-1]}[{path[-1]}]", read_table(spark, tables_dir, name).schema


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write ``df`` as Parquet; by default fail when ``path`` already exists."""
    if mode not in WRITE_MODES:
        raise ValueError(f"unknown write mode {mode!r}; use one of {WRITE_MODES}")
    df.write.mode(mode).parquet(path)
    return path


def write_parts(table: DataFrame, path: str, by: list[str]) -> None:
    """Write the table in parts, replacing only those that it has itself."""
    table.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(path)


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write intermediate tables, models and outputs below it, so every executor
    can read them and a lost executor costs no data.  Without that setting the
    context's checkpoint folder is used.  Only a local-mode session, which has no
    cluster, may fall back to a fresh folder on this machine.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if folder:
        return folder.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="churnlab-shared-")
        sc.setCheckpointDir(folder)
        return folder
    raise RuntimeError("spark.checkpoint.dir is not set; name a folder shared by the cluster")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has a folder to write to (see :func:`shared_folder`)."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_folder(spark))


def written_once(table: DataFrame) -> tuple[DataFrame, int]:
    """The table, read back from the checkpoint folder, and its size in bytes as text."""
    ensure_checkpoint_dir(table.sparkSession)
    table = table.checkpoint()
    return table, table.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0


def new_run_folder(spark: SparkSession, prefix: str) -> str:
    """A fresh folder name below the shared folder for one run of a job."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def rename_path(spark: SparkSession, source: str, target: str) -> None:
    """Move a finished folder into place in one file-system rename."""
    jvm = spark.sparkContext._jvm
    src = jvm.org.apache.hadoop.fs.Path(source)
    dst = jvm.org.apache.hadoop.fs.Path(target)
    fs = src.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.rename(src, dst):
        raise RuntimeError(f"could not move {source} to {target}")
