"""SparkSession setup for unattended batch runs. The jobs also work with any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession


def build_session(app_name: str, conf: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master and resources come from ``spark-submit`` or ``conf``."""
    options = {"spark.ui.enabled": "false", **(conf or {})}
    return SparkSession.builder.appName(app_name).config(map=options).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"
