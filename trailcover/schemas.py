"""Fixed schemas of the input and output tables.  Nothing is inferred."""

from pyspark.sql import types as T

POINT = T.StructType([
    T.StructField("lon", T.DoubleType()),
    T.StructField("lat", T.DoubleType()),
])
TRACK = T.ArrayType(POINT)

ATHLETES = T.StructType([T.StructField("id", T.LongType())])

ROUTES = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("track", TRACK),
])

ACTIVITIES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("athlete_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("distance", T.DoubleType()),
    T.StructField("moving_time", T.LongType()),
    T.StructField("elapsed_time", T.LongType()),
    T.StructField("total_elevation_gain", T.DoubleType()),
    T.StructField("activity_type", T.StringType()),
    T.StructField("start_date", T.TimestampType()),
    T.StructField("local_tz", T.StringType()),
    T.StructField("summary_track", TRACK),
    T.StructField("start_latlng", POINT),
    T.StructField("end_latlng", POINT),
    T.StructField("elev_high", T.DoubleType()),
    T.StructField("elev_low", T.DoubleType()),
    T.StructField("external_id", T.StringType()),
])
ACTIVITY_COLUMNS = [f.name for f in ACTIVITIES.fields]

PROCESSING = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("activity_id", T.LongType()),
    T.StructField("route_id", T.StringType()),
    T.StructField("processed", T.BooleanType()),
    T.StructField("processing_started_at", T.TimestampType()),
    T.StructField("created_at", T.TimestampType()),
])
PROCESSING_COLUMNS = [f.name for f in PROCESSING.fields]

WEBHOOK_EVENTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("body", T.StringType()),
])

ACTIVITY_DOCS = T.StructType([
    T.StructField("activity_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

INPUTS = {
    "athletes": ATHLETES,
    "routes": ROUTES,
    "activities": ACTIVITIES,
    "processing": PROCESSING,
    "webhook_events": WEBHOOK_EVENTS,
    "activity_docs": ACTIVITY_DOCS,
}

# Columns that must be filled in each input table.  Only an activity's
# track and a ledger row's claim time may be NULL.
REQUIRED = {
    name: [f.name for f in schema.fields
           if (name, f.name) not in {("activities", "summary_track"),
                                     ("processing", "processing_started_at")}]
    for name, schema in INPUTS.items()
}

# Derived tables written by the coverage run.
RELEVANT_ACTIVITIES = T.StructType([
    T.StructField("activity_id", T.LongType()),
    T.StructField("route_id", T.StringType()),
    T.StructField("relevant", T.BooleanType()),
])
INTERSECTIONS = T.StructType([
    T.StructField("activity_id", T.LongType()),
    T.StructField("route_id", T.StringType()),
    T.StructField("piece_idx", T.IntegerType()),
    T.StructField("piece_track", TRACK),
])
ROUTE_SECTIONS = T.StructType([
    T.StructField("activity_id", T.LongType()),
    T.StructField("route_id", T.StringType()),
    T.StructField("piece_idx", T.IntegerType()),
    T.StructField("start_frac", T.DoubleType()),
    T.StructField("end_frac", T.DoubleType()),
    T.StructField("section_track", TRACK),
    T.StructField("length_m", T.DoubleType()),
])
ROUTE_STATS = T.StructType([
    T.StructField("route_id", T.StringType()),
    T.StructField("athlete_id", T.LongType()),
    T.StructField("covered_length", T.DoubleType()),
])
