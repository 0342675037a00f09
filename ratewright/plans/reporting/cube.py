"""Revenue cube with all subtotals, for dashboards."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from ratewright.functions import charges, money, service, weights
from ratewright.operators.frames import derive, summarize
from ratewright.operators.rating import get_counted_lines
from ratewright.operators.volumes import find_busy_days
from ratewright.sources.tables import Source, Tables

DIMENSIONS = ["zone_code", "bucket_min_g", "value_band", "sla_bucket"]
AMOUNTS = {
    "freight": charges.FREIGHT,
    "vas": charges.VALUE_ADDED,
    "first_mile": charges.FIRST_MILE.amount,
}


def revenue_cube(spark: SparkSession, source: Source) -> DataFrame:
    """Build a cube of parcel counts and revenue by zone, weight bucket, value band and SLA bucket.

    ``rolled_up`` is the grouping ID: a bitmask of the rolled-up dimensions (8, 4, 2 and 1, in that
    order). It distinguishes subtotals from the actual null zone of shipments with no rate line.
    """
    tables = Tables.open(spark, source)
    parcel_cells = get_counted_lines(
        tables, find_busy_days(tables.shipment), _aggregate_parcel_cells
    )
    cells = summarize(
        parcel_cells,
        [*DIMENSIONS, "shared_id"],
        sole_parcels="count_if(shared_id IS NULL)",
        **{name: money.sum_amount(money.to_exact_decimal(name)) for name in AMOUNTS},
    )
    cube = cells.cube(*DIMENSIONS).agg(
        expr("INT(grouping_id()) AS rolled_up"),
        expr("sum(sole_parcels) + count(DISTINCT shared_id) AS parcels"),
        *(expr(f"DOUBLE(sum({name})) AS {name}") for name in AMOUNTS),
    )
    return cube.selectExpr(
        "rolled_up",
        "zone_code",
        f"{weights.BUCKET_LABEL} AS weight_bucket_label",
        "value_band",
        "sla_bucket",
        "parcels",
        *AMOUNTS,
    )


def _aggregate_parcel_cells(lines: DataFrame) -> DataFrame:
    """Aggregate amounts by parcel and cell, setting ``shared_id`` for parcels in multiple cells.

    Nearly all parcels fall in a single cell, so their counts are additive and can be
    pre-aggregated. The cube's 16x row expansion then applies to cells instead of parcels.
    """
    cells = summarize(
        derive(lines, value_band=service.VALUE_BAND, sla_bucket=service.SLA_BUCKET),
        ["tracking_id", *DIMENSIONS],
        **{name: money.parcel_sum(amount) for name, amount in AMOUNTS.items()},
    )
    in_multiple_cells = (
        "count(*) OVER (PARTITION BY xxhash64(tracking_id), tracking_id) > 1"
    )
    return derive(cells, shared_id=f"IF({in_multiple_cells}, tracking_id, NULL)")
