"""Location lookups deduplicated by pin, so duplicate geography rows cannot cause join fan-out."""

from pyspark.sql import DataFrame

from ratewright.operators.frames import derive, summarize
from ratewright.operators.joins import join_dimension

LOCATION_COLUMNS = ("city", "state", "zone")


def normalize_location_names(geo: DataFrame) -> DataFrame:
    return derive(geo, **{name: f"upper(trim({name}))" for name in LOCATION_COLUMNS})


def deduplicate_locations(geo: DataFrame, key: str) -> DataFrame:
    """Return one row per ``pin`` or ``pin_key``, with the minimum non-null city, state and zone."""
    return summarize(geo, [key], **{name: f"min({name})" for name in LOCATION_COLUMNS})


def with_source_and_dest(df: DataFrame, geo: DataFrame, key: str = "pin") -> DataFrame:
    """Add the location columns for ``source_<key>`` and ``dest_<key>``, such as ``source_city``."""
    locations = deduplicate_locations(geo, key)
    for prefix in ("source", "dest"):
        location_cols = [f"{prefix}_{name}" for name in LOCATION_COLUMNS]
        join_key = f"{prefix}_{key}"
        df = join_dimension(
            df.drop(*location_cols),
            locations.toDF(join_key, *location_cols),
            [join_key],
        )
    return df
