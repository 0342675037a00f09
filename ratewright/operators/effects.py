"""Decompose a measure into the effects of two crossed factors using alternating least squares."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from ratewright.functions.sql import quoted
from ratewright.operators.frames import derive, summarize
from ratewright.operators.joins import join_lookup
from ratewright.sources.storage import stage

# Maximum number of levels for which effects are broadcast, at 16 bytes per level.
BROADCAST_LEVELS = 100_000


def fit_additive_effects(
    df: DataFrame,
    high_card_col: str,
    low_card_col: str,
    measure: str,
    sweeps: int,
    damping: int,
) -> DataFrame:
    """Return the ``size`` and ``adjusted`` mean of the measure per ``factor`` and ``level``.

    The adjusted mean is the overall mean plus the level's effect. Each sweep fits the
    high-cardinality factor and then the low-cardinality factor to the other's residuals.
    ``damping`` is added to every size, shrinking levels with few rows towards the mean.

    Rows are pre-aggregated per pair of levels, and the pairs are shuffled once, by
    ``high_card_col``. Each sweep then transfers only the effects of ``low_card_col``.
    """
    pairs = stage(
        summarize(
            df, [high_card_col, low_card_col], size="count(*)", total=f"sum({measure})"
        )
    )
    stats = summarize(
        pairs,
        [],
        mean="sum(total) / sum(size)",
        levels=f"count(DISTINCT {low_card_col})",
    )
    mean, n_levels = stats.fillna(0).first()
    pairs = derive(pairs, excess=f"total - size * {mean}D")

    def build_effect_expr(other_effect: str, window: str = "") -> str:
        return f"sum(excess - size * {other_effect}) {window} / (sum(size) {window} + {damping})"

    def join_effects(effects: DataFrame) -> DataFrame:
        effects = effects.selectExpr(low_card_col, "effect AS few_effect")
        if n_levels <= BROADCAST_LEVELS:
            return pairs.repartition(high_card_col).join(
                broadcast(effects), low_card_col, "left"
            )
        return join_lookup(pairs, stage(effects), [low_card_col])

    def format_effects(effects: DataFrame, factor: str) -> DataFrame:
        labeled = derive(
            effects, factor=quoted(factor), level=factor, adjusted=f"{mean}D + effect"
        )
        return labeled.select("factor", "level", "size", "adjusted")

    low_card_fit = None
    for _ in range(sweeps):
        joined = (
            join_effects(low_card_fit)
            if low_card_fit
            else derive(pairs.repartition(high_card_col), few_effect="0")
        )
        fitted = derive(
            joined,
            effect=build_effect_expr(
                "few_effect", f"OVER (PARTITION BY {high_card_col})"
            ),
        )
        low_card_fit = summarize(
            fitted, [low_card_col], size="sum(size)", effect=build_effect_expr("effect")
        )
    high_card_fit = summarize(
        fitted, [high_card_col], size="sum(size)", effect="max(effect)"
    )
    return format_effects(high_card_fit, high_card_col).union(
        format_effects(low_card_fit, low_card_col)
    )
