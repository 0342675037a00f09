"""Seller rankings by freight revenue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr

from ratewright.functions import charges, money, scope, times
from ratewright.functions.sql import all_of, case_when_label, all_not_null
from ratewright.operators.frames import derive, summarize
from ratewright.operators.ordering import over, with_running_total
from ratewright.operators.rating import get_counted_lines
from ratewright.sources.tables import Source, Tables

# ABC thresholds, as percentages of total freight. A seller gets the first class whose threshold
# exceeds the cumulative share of all higher-ranked sellers.
CLASS_LIMITS = {"A": 80, "B": 95}


def top_sellers_by_zone(
    spark: SparkSession, source: Source, places: int = 10
) -> DataFrame:
    """Return the top sellers by freight per zone and dispatch month, with their share of it."""
    lines = get_counted_lines(
        Tables.open(spark, source).where(all_not_null("seller_id", "dispatch_ts"))
    )
    partition_cols = ["zone_code", "dispatch_month"]
    group_cols = [*partition_cols, "seller_id"]
    seller_totals = summarize(
        derive(
            lines.where(all_not_null("zone_code")),
            dispatch_month=times.month_key("dispatch_ts"),
        ),
        group_cols,
        parcels="count(DISTINCT tracking_id)",
        freight=money.sum_weighted_by_copies(charges.FREIGHT),
    )
    # Include each zone-month subtotal as a row that sorts first (seller rank 0). Spark applies the
    # rank limit before the shuffle, so no task ever holds all sellers for a zone and month.
    with_subtotals = seller_totals.groupingSets(
        [group_cols, partition_cols], *group_cols
    ).agg(expr("sum(parcels) AS parcels"), expr("sum(freight) AS freight"))
    rank_window = over(
        partition_cols, ["seller_id IS NOT NULL", "freight DESC", "seller_id"]
    )
    top_rows = derive(with_subtotals, place=f"row_number() {rank_window}").where(
        f"place <= {places + 1:d}"
    )
    with_share = derive(
        top_rows, share=money.safe_divide("freight", f"first(freight) {rank_window}")
    )
    return with_share.where("place > 1").selectExpr(
        *partition_cols,
        "place - 1 AS seller_rank",
        "seller_id",
        "parcels",
        "DOUBLE(freight) AS freight",
        "share",
    )


def seller_concentration(spark: SparkSession, source: Source) -> DataFrame:
    """Rank sellers with positive freight and assign ABC classes by cumulative freight share."""
    tables = Tables.open(spark, source).where(
        all_of(scope.OWN_NETWORK, all_not_null("seller_id"))
    )
    seller_totals = summarize(
        get_counted_lines(tables),
        ["seller_id"],
        freight=money.sum_weighted_by_copies(charges.FREIGHT),
    )
    ranked = with_running_total(
        seller_totals.where("freight > 0"), [desc("freight"), "seller_id"], "freight"
    )
    class_conditions = {
        name: f"(running_total - freight) * 100 < grand_total * {percent}"
        for name, percent in CLASS_LIMITS.items()
    }
    return ranked.selectExpr(
        "seller_id",
        "position AS seller_rank",
        "DOUBLE(freight) AS freight",
        f"{money.safe_divide('running_total', 'grand_total')} AS cumulative_share",
        f"{case_when_label(class_conditions, otherwise='C')} AS abc_class",
    )
