"""DataFrame utilities shared by the corpus operators."""

import os
from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from functools import partial
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    make_valid_utf8,
    min_by,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ratewright.llm.arrays import SLICE_BYTES, slice_batches
from ratewright.session import is_local_mode
from ratewright.sources.storage import (
    create_scratch_dir,
    short_lived_scratch,
    write_table,
)

# Applied while materializing a step: use small Arrow batches and clean up shuffle files afterwards.
STEP_SPARK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(16 * SLICE_BYTES),
}

# Limits for splitting groups into cells: minimum rows per cell and approximate maximum total cells.
MIN_CELL_ROWS = 256
MAX_CELLS = 1 << 16

Columns = Mapping[str, object]


def sanitize_text(column: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(column, lit("")))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and sanitized ``text`` to avoid collisions with operator columns."""
    return docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))


def deduplicate_by_id(rows: DataFrame, key: str = "doc_id") -> DataFrame:
    """Drop rows with a null id and deterministically keep one row per id.

    Checks for duplicates first, so full rows are not shuffled when the ids are already unique.
    """
    rows = rows.where(col(key).isNotNull())
    if rows.groupBy(key).count().where("count > 1").isEmpty():
        return rows
    packed_rows = rows.select(key, struct("*").alias("row"))
    min_hash_row = min_by("row", xxhash64(to_json("row")))
    return packed_rows.groupBy(key).agg(min_hash_row.alias("row")).select("row.*")


def bounded_sample(rows: DataFrame, key: str, size: int, seed: int = 0) -> DataFrame:
    """Sample the ``size`` rows with the smallest hash of the unique ``key``.

    The result is independent of partitioning. A hash threshold prefilters to about twice ``size``
    rows, so that no single task receives the top rows of every partition.
    """
    key_hash = shiftrightunsigned(xxhash64(lit(seed), key), 1)
    fraction = (2 * size + 100) / max(rows.count(), 1)
    return rows.where(key_hash <= fraction * 2.0**63).orderBy(key_hash).limit(size)


def with_text(row: Column, text: Column, columns: list[str]) -> Column:
    """Replace the text in a document struct, updating ``n_chars`` if it is in ``columns``."""
    row = row.withField("text", text)
    return (
        row.withField("n_chars", length(text).cast("long"))
        if "n_chars" in columns
        else row
    )


def compute_cell_size(total_rows: int) -> int:
    """Return the rows per cell for splitting groups, so that no window spans an entire group."""
    return max(MIN_CELL_ROWS, -(-total_rows // MAX_CELLS))


def materialize(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``rows`` to the shared checkpoint directory to avoid recomputation."""
    return materialize_step(
        rows, f"{folder or create_scratch_dir(rows.sparkSession)}/staged"
    )


def materialize_step(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as a table at ``path`` and clean up the upstream shuffle files."""
    spark = rows.sparkSession
    with ExitStack() as stack:
        for key, value in STEP_SPARK_CONF.items():
            stack.callback(spark.conf.set, key, spark.conf.get(key))
            spark.conf.set(key, value)
        return write_table(rows, path)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the tables materialized in this context on exit.

    Yields a function for materializing the one result that should outlive the context.
    """
    materialize_result = partial(materialize, folder=create_scratch_dir(spark))
    with short_lived_scratch():
        yield materialize_result


def ship_package_to_workers(spark: SparkSession) -> None:
    """Add this package to the workers' ``PYTHONPATH`` in local mode.

    On a cluster, the package must be installed or passed with ``--py-files``.
    """
    if is_local_mode(spark):
        environment = spark.sparkContext.environment
        root = str(Path(__file__).parents[2])
        paths = [*environment.get("PYTHONPATH", "").split(os.pathsep), root]
        environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))


def map_batches(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func``, which yields columns by name, to each partition's non-empty Arrow batches."""
    ship_package_to_workers(rows.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if len(batch)):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)
        pa.default_memory_pool().release_unused()

    return rows.mapInArrow(process_partition, spark_schema)


def map_texts(
    docs: DataFrame,
    func: Callable[[pa.Array], Columns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id`` with the columns that ``func`` computes from its text."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_batches(batches, slice_bytes):
            yield {"doc_id": batch["doc_id"], **func(batch["text"])}

    return map_batches(select_texts(docs), process_batches, f"doc_id long, {schema}")
