"""Column profiling to detect bad loads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ratewright.functions.sql import quoted
from ratewright.operators.frames import derive, summarize
from ratewright.sources.tables import Source, Tables

# 2^14 registers give a standard error of 0.8%.
SKETCH_BITS = 14

# Partition sketches are first merged into this many groups, so no single task merges them all. Each
# partition maps to one group because Spark falls back to sort-based aggregation once a task
# reaches 128 groups.
MERGE_GROUPS = 256


def approx_source_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Return the row count, null count and approximate distinct count of each shipment column."""
    return profile_columns(Tables.open(spark, source).shipment)


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile any table in one scan, shuffling one HyperLogLog sketch per column and partition."""
    # Hash the values because the sketch supports only a few types and ignores empty strings.
    hashes = df.selectExpr(
        *(
            f"nvl2(`{name}`, xxhash64(`{name}`), NULL) AS `{name}`"
            for name in df.columns
        )
    )
    summary_structs = ", ".join(
        f"struct({quoted(name)} AS column_name, count(*) AS total_rows, "
        f"count(`{name}`) AS filled_rows, hll_sketch_agg(`{name}`, {SKETCH_BITS}) AS sketch)"
        for name in df.columns
    )
    grouped = derive(hashes, _group=f"spark_partition_id() % {MERGE_GROUPS}")
    partial_aggs = summarize(grouped, ["_group"], summaries=f"array({summary_structs})")
    profile = summarize(
        partial_aggs.selectExpr("inline(summaries)"),
        ["column_name"],
        total_rows="sum(total_rows)",
        null_rows="sum(total_rows - filled_rows)",
        approx_distinct="hll_sketch_estimate(hll_union_agg(sketch))",
    )
    column_names = df.sparkSession.tvf.explode(lit(df.columns)).toDF("column_name")
    return column_names.join(profile, "column_name", "left").fillna(0)
