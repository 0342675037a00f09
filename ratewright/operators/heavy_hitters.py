"""Find the most frequent keys in high-cardinality data without shuffling the rare ones."""

import math
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ratewright.functions.sql import all_not_null
from ratewright.operators.frames import summarize
from ratewright.sources.storage import stage

# A task compacts its buffer into its summary whenever the buffer exceeds this many rows.
BUFFERED_ROWS = 1_000_000


def find_heavy_hitters(keys: DataFrame, share: float) -> DataFrame:
    """Return the keys that account for at least ``share`` of the rows, with their ``approx_rows``.

    Rows containing a null are ignored. Each task keeps a Misra-Gries summary of at most 2 / share
    keys, and the summaries are merged (Agarwal et al., "Mergeable Summaries", 2012). Counts are
    never overestimated, and are underestimated by less than share / 2 of all rows. No key with a
    frequency below share / 2 is returned.
    """
    key_cols = keys.columns
    max_counters = math.ceil(2 / share)
    max_buffered_rows = BUFFERED_ROWS

    def compact(buffer: pa.Table) -> pa.Table:
        sums = buffer.group_by(key_cols, use_threads=False).aggregate(
            [("tally", "sum")]
        )
        counts = sums["tally_sum"]
        if len(sums) > max_counters:
            counts = pc.subtract(counts, counts.sort("descending")[max_counters])
        return (
            sums.select(key_cols)
            .append_column("tally", counts)
            .filter(pc.field("tally") > 0)
        )

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, row_count = None, 0
        for batch in batches:
            row_count += len(batch)
            unit_counts = pa.table(
                [*batch.columns, pa.repeat(1, len(batch))], [*key_cols, "tally"]
            )
            buffer = (
                unit_counts
                if buffer is None
                else pa.concat_tables([buffer, unit_counts])
            )
            if len(buffer) > max_buffered_rows:
                buffer = compact(buffer)
        if row_count:
            yield from compact(buffer).to_batches()
            # A sentinel row with a null key carries the partition's total row count.
            yield pa.RecordBatch.from_pylist([{"tally": row_count}], buffer.schema)

    schema = ", ".join(
        f"{name} {dtype}" for name, dtype in [*keys.dtypes, ("tally", "bigint")]
    )
    summaries = keys.where(all_not_null(*key_cols)).mapInArrow(
        summarize_partition, schema
    )
    merged = stage(summarize(summaries, key_cols, approx_rows="sum(tally)"))
    total_rows = (
        merged.where(f"NOT {all_not_null(*key_cols)}").select("approx_rows").scalar()
    )
    return merged.where(all_not_null(*key_cols)).where(
        col("approx_rows") * max_counters >= total_rows
    )
