"""Helpers for writing result tables and managing scratch space shared by all executors."""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ratewright.session import is_local_mode

CHECKPOINT_DIR = "spark.checkpoint.dir"

WRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


def _get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path with its scheme and authority, so it resolves identically on every node."""
    fs, hadoop_path = _get_fs_and_path(spark, str(path))
    return fs.makeQualified(hadoop_path).toString()


def create_empty_dir(spark: SparkSession, path: str) -> str:
    """Create a directory, or reuse an existing empty one, and return its qualified path."""
    fs, hadoop_path = _get_fs_and_path(spark, str(path))
    if fs.exists(hadoop_path) and len(fs.listStatus(hadoop_path)):
        raise FileExistsError(f"{path} is not empty")
    fs.mkdirs(hadoop_path)
    return qualify_path(spark, path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching a glob pattern, fetched from the JVM in a single call."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    if not (statuses := fs.globStatus(hadoop_path)):
        return []
    jvm, count = spark._jvm, len(statuses)
    paths = spark.sparkContext._gateway.new_array(jvm.Object, count)
    jvm.System.arraycopy(
        jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses), 0, paths, 0, count
    )
    return jvm.org.apache.commons.lang3.StringUtils.joinWith("\n", paths).split("\n")


def list_committed_dirs(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of the subdirectories of ``path`` that have a ``_SUCCESS`` marker."""
    return sorted(
        marker.split("/")[-2] for marker in glob_paths(spark, f"{path}/*/_SUCCESS")
    )


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(f"set {CHECKPOINT_DIR} to a folder that all executors share")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ratewright-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a scratch directory under the shared checkpoint directory.

    It is deleted when the enclosing ``short_lived_scratch`` block ends, or on application exit if
    there is no such block.
    """
    path = f"{_get_checkpoint_root(spark)}/ratewright-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    if stack := _cleanup_stack.get():
        stack.callback(fs.delete, hadoop_path, True)
    else:
        fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def short_lived_scratch() -> Iterator[None]:
    """Delete this block's scratch directories on exit, so that streams do not accumulate them."""
    with ExitStack() as stack:
        stack.callback(_cleanup_stack.reset, _cleanup_stack.set(stack))
        yield


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if provided, otherwise a new scratch directory."""
    return str(output_dir).rstrip("/") if output_dir else create_scratch_dir(spark)


def create_empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame the optimizer knows is empty, so it can eliminate joins and unions."""
    columns = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    )
    return spark.sql(f"SELECT {', '.join(columns)} WHERE false")


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if it does not exist yet."""
    if not exists(spark, path):
        return create_empty_table(spark, schema)
    return spark.read.schema(schema).parquet(path)


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and return a DataFrame that reads it back."""
    df.write.options(**WRITE_OPTIONS).parquet(
        path, "overwrite", list(partition_by) or None
    )
    written_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return written_df.selectExpr(*df.columns) if partition_by else written_df


def stage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet in shared scratch space.

    This truncates the lineage and survives executor loss. Unlike a checkpoint, it also allows
    downstream column pruning and gives the optimizer accurate size statistics.
    """
    return write_table(df, f"{create_scratch_dir(df.sparkSession)}/staged")
