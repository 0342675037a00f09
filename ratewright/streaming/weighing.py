"""Streaming join of shipments and scanner readings, regardless of which side arrives first."""

from pyspark.sql import DataFrame, SparkSession

from ratewright.functions import scope, times
from ratewright.functions.sql import all_not_null
from ratewright.operators.enrichment import PARCEL_KEY, filter_billable
from ratewright.operators.frames import derive
from ratewright.operators.joins import join_lookup, join_many_to_many
from ratewright.operators.sizing import find_hot_keys, materialize_summary
from ratewright.sources.storage import stage
from ratewright.sources.tables import Source, Tables
from ratewright.streaming.runner import StreamFolder

IN_MATCH_WINDOW = (
    "measured_ts - origin_ts BETWEEN INTERVAL -1 HOUR AND INTERVAL 48 HOUR"
)

# Time buckets are as wide as the match window, so each arrival joins to at most two buckets.
TIME_BUCKET_SECONDS = 49 * times.SECONDS_PER_HOUR

# The dates that can contain a match for a given arrival or reading.
CANDIDATE_MATCH_DAYS = (
    "IF(origin_ts IS NULL, sequence(day - 2, day + 1), sequence(day - 1, day + 2))"
)

EVENT_SCHEMA = (
    "tracking_id string, origin_ts timestamp_ntz, measured_ts timestamp_ntz, dead_weight_g int, "
    "volumetric_weight_g int, day date, batch bigint"
)
MATCH_SCHEMA = (
    "tracking_id string, origin_ts timestamp_ntz, matched boolean, measured_ts timestamp_ntz, "
    "dead_weight_g int, volumetric_weight_g int, arrival_batch bigint, reading_batch bigint"
)
ARRIVAL_KEY = ["tracking_id", "origin_ts", "arrival_batch"]

# Sentinel ``reading_batch`` for the placeholder row of a shipment that has no reading yet.
UNWEIGHED = "-1"


def stream_weight_match(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Join each shipment to the readings from 1 hour before to 48 hours after its arrival.

    An unmatched shipment is written immediately as unweighed, and that row is retracted when a
    reading arrives, however late. Spark's stream-stream outer join would require a watermark. Each
    match is written only once, in the batch that delivers the later of its two sides.
    """
    tables = Tables.open(spark, source)
    arrivals = filter_billable(tables.stream("shipment")).where(
        all_not_null("origin_ts")
    )
    readings = tables.stream("weight_estimate").where(all_not_null("measured_ts"))
    events = arrivals.select("tracking_id", "origin_ts").unionByName(
        readings.where(scope.HAS_PARCEL_ID), allowMissingColumns=True
    )
    stream_dir = StreamFolder(spark, output_dir, "weight_match")
    event_log = stream_dir.table("events", EVENT_SCHEMA, key=[], dated_by="day")
    matches = stream_dir.table(
        "matches", MATCH_SCHEMA, [*ARRIVAL_KEY, "reading_batch"], dated_by="origin_ts"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        event_date = times.to_date("coalesce(origin_ts, measured_ts)")
        new_events = event_log.update(
            batch_id, derive(batch_df, day=event_date, batch=f"{batch_id}L")
        )
        pairs = _match_arrivals_to_readings(new_events, new_events)
        if batch_id > 0:
            lookup_keys = new_events.selectExpr(
                *PARCEL_KEY, f"explode({CANDIDATE_MATCH_DAYS}) AS day"
            )
            prior_events = stage(event_log.read(before=batch_id, among=lookup_keys))
            pairs = pairs.unionByName(
                _match_arrivals_to_readings(new_events, prior_events)
            ).unionByName(_match_arrivals_to_readings(prior_events, new_events))
        pairs = materialize_summary(pairs)
        matched_keys = pairs.select(*ARRIVAL_KEY).distinct()
        unmatched_arrivals = derive(
            join_lookup(
                _select_arrivals(new_events), matched_keys, ARRIVAL_KEY, "anti"
            ),
            matched="false",
            reading_batch=UNWEIGHED,
        )
        matches.update(
            batch_id,
            pairs.unionByName(unmatched_arrivals, allowMissingColumns=True),
            cleared=derive(
                matched_keys.where(f"arrival_batch < {batch_id}"),
                reading_batch=UNWEIGHED,
            ),
        )

    stream_dir.run(events, process_batch)
    return matches.read().drop("arrival_batch", "reading_batch")


def _select_arrivals(events: DataFrame) -> DataFrame:
    arrivals = events.where(all_not_null("origin_ts"))
    return arrivals.withColumnRenamed("batch", "arrival_batch").select(*ARRIVAL_KEY)


def _match_arrivals_to_readings(
    arrival_events: DataFrame, reading_events: DataFrame
) -> DataFrame:
    first_bucket = _time_bucket("origin_ts - INTERVAL 1 HOUR")
    last_bucket = _time_bucket("origin_ts + INTERVAL 48 HOUR")
    arrivals = derive(
        _select_arrivals(arrival_events),
        slot=f"explode(sequence({first_bucket}, {last_bucket}))",
    )
    readings = derive(
        reading_events.where(all_not_null("measured_ts")),
        slot=_time_bucket("measured_ts"),
    )
    arrivals, readings = (
        derive(df, meeting="concat(slot, ' ', tracking_id)").drop("slot")
        for df in (arrivals, readings)
    )
    readings = readings.drop("tracking_id", "origin_ts", "day")
    hot_keys = find_hot_keys(arrivals, ["meeting"])
    pairs = join_many_to_many(arrivals, [readings], "meeting", "inner", hot_keys).where(
        IN_MATCH_WINDOW
    )
    return derive(
        pairs.drop("meeting").withColumnRenamed("batch", "reading_batch"),
        matched="true",
    )


def _time_bucket(timestamp_expr: str) -> str:
    seconds = times.elapsed_seconds("TIMESTAMP_NTZ '2000-01-01'", f"({timestamp_expr})")
    return f"{seconds} DIV {TIME_BUCKET_SECONDS}"
