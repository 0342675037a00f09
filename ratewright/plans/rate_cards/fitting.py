"""Least-squares fit of a linear tariff to billed amounts."""

from pyspark.sql import DataFrame, SparkSession

from ratewright.functions import charges, weights
from ratewright.operators.frames import derive, summarize
from ratewright.operators.rating import get_counted_lines
from ratewright.sources.tables import Source, Tables


def tariff_fit(spark: SparkSession, source: Source) -> DataFrame:
    """Fit a base fee and a price per kilogram to the forward revenue of each zone and month.

    Identical points are pre-aggregated, so the least-squares fit runs on a few thousand weights per
    zone and month. The fit is null when all parcels have the same weight.
    """
    lines = get_counted_lines(Tables.open(spark, source).where(charges.FORWARD.due))
    priced = derive(
        lines, kg=weights.BILLABLE_KG, price=f"DOUBLE({charges.FORWARD.amount})"
    )
    group_cols = ["zone_code", "rate_month"]
    points = summarize(
        priced.where("price > 0"), [*group_cols, "kg", "price"], n="sum(copies)"
    )

    def weighted_mean_expr(expr: str) -> str:
        window = f"OVER (PARTITION BY {', '.join(group_cols)})"
        return f"(sum(n * {expr}) {window} / sum(n) {window})"

    points = derive(
        points,
        dx=f"kg - {weighted_mean_expr('kg')}",
        dy=f"price - {weighted_mean_expr('price')}",
    )
    points = derive(
        points,
        slope=f"try_divide({weighted_mean_expr('dx * dy')}, {weighted_mean_expr('dx * dx')})",
    )
    fit_exprs = {
        "base_fee": "sum(n * (price - slope * kg)) / sum(n)",
        "per_kg": "max(slope)",
        "rmse": "sqrt(sum(n * pow(dy - slope * dx, 2)) / sum(n))",
    }
    return summarize(
        points,
        group_cols,
        rated_rows="sum(n)",
        **{
            name: f"IF(min(kg) < max(kg), {expr}, NULL)"
            for name, expr in fit_exprs.items()
        },
    )
