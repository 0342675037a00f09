"""Segment sellers by shipping profile using k-means clustering."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession

from ratewright.functions import scope
from ratewright.operators.enrichment import filter_billable
from ratewright.operators.frames import cached, derive, summarize
from ratewright.sources.storage import resolve_output_dir, stage, write_table
from ratewright.sources.tables import Source, Tables

CENTRES_TABLE = "seller_segment_centres"

FEATURES = {
    "log_value": "avg(ln(shipment_value))",
    "log_weight": "avg(ln(booked_billable_g))",
    "cod_share": f"count_if({scope.PAY_ON_DELIVERY}) / count(*)",
}
MIN_SHIPMENTS = 10

# k-means can converge to a poor local optimum, so keep the best of several seeds.
NUM_KMEANS_RUNS = 3

# A standard deviation below this is floating-point noise, so the feature is treated as constant.
MIN_STDDEV = 1e-9


def seller_segments(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    segments: int = 5,
) -> DataFrame:
    """Cluster sellers by shipment value, parcel weight and pay-on-delivery share, for rate plans.

    Segments are numbered in ascending order of shipment value. Their centres and sizes are written
    to the ``seller_segment_centres`` table.
    """
    shipments = filter_billable(Tables.open(spark, source).shipment).where(
        "seller_id IS NOT NULL AND shipment_value > 0 AND booked_billable_g > 0"
    )
    profiles = summarize(shipments, ["seller_id"], shipments="count(*)", **FEATURES)
    sellers = _standardise_features(
        stage(profiles.where(f"shipments >= {MIN_SHIPMENTS}"))
    )
    assignments = derive(
        sellers, segment=_nearest_centre_index(_fit_centres(sellers, segments))
    )
    centres = summarize(
        assignments,
        ["segment"],
        sellers="count(*)",
        **{name: f"avg({name})" for name in FEATURES},
    )
    write_table(centres, f"{resolve_output_dir(spark, output_dir)}/{CENTRES_TABLE}")
    return assignments.select("seller_id", *FEATURES, "segment")


def _standardise_features(sellers: DataFrame) -> DataFrame:
    """Add ``z_<feature>`` columns with zero mean and unit variance across all sellers."""
    moments = summarize(
        sellers, [], **{name: f"(avg({name}), std({name}))" for name in FEATURES}
    )
    z_score_exprs = {
        f"z_{name}": (
            f"({name} - {mean}D) / {stddev}D" if (stddev or 0) > MIN_STDDEV else "0D"
        )
        for name, (mean, stddev) in moments.first().asDict().items()
    }
    return derive(sellers, **z_score_exprs)


def _fit_centres(sellers: DataFrame, count: int) -> list[list[float]]:
    feature_columns = [f"z_{name}" for name in FEATURES]
    sample_rows = sellers.select(feature_columns).take(count + 1)
    if len(sample_rows) <= count:
        return sorted(map(list, set(sample_rows))) or [[0.0] * len(feature_columns)]
    vectors = VectorAssembler(
        inputCols=feature_columns, outputCol="features"
    ).transform(sellers)
    k_means = KMeans(k=count, maxIter=50, tol=0.01)
    with cached(vectors.select("features")) as train_df:
        models = [
            k_means.setSeed(seed).fit(train_df) for seed in range(NUM_KMEANS_RUNS)
        ]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return sorted(centre.tolist() for centre in best_model.clusterCenters())


def _nearest_centre_index(centres: list[list[float]]) -> str:
    """Build a SQL expression for the index of the cluster centre nearest to a seller."""
    distances = ", ".join(
        " + ".join(
            f"pow(z_{name} - {coordinate}D, 2)"
            for name, coordinate in zip(FEATURES, centre)
        )
        for centre in centres
    )
    return f"INT(array_position(array({distances}), array_min(array({distances}))) - 1)"
