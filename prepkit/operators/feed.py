"""Station feed responses: failure triage, flattening, alerts and latest availability.

Bodies are parsed once into Spark's VARIANT type, which tolerates fields that drift over
time (a count sent as a string, a list that appears mid-season) without a fixed schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prepkit.functions.json import as_record_array, parse_complete_json
from prepkit.functions.times import epoch_to_ntz, parse_ride_time
from prepkit.operators.nearest import nearest
from prepkit.operators.rides import distinct_trips
from prepkit.operators.timelines import as_of_join

STATUS_PATH = "/v2/station_status.json"
ALERTS_PATH = "/v2/system_alerts.json"


def fetch_failure_reason() -> F.Column:
    """The first failing check of a response: timeout, http_error, empty_body, invalid_json."""
    status, body = F.col("http_status"), F.col("body")
    return (
        F.when(status.isNull(), F.lit("timeout"))
        .when(status != 200, F.lit("http_error"))
        .when(body.isNull() | (F.trim(F.regexp_replace(body, r"\s", " ")) == ""), F.lit("empty_body"))
        .when(parse_complete_json(body).isNull(), F.lit("invalid_json"))
    )


def fetch_failures(responses: DataFrame) -> DataFrame:
    r = responses.withColumn("reason", fetch_failure_reason())
    return r.where(F.col("reason").isNotNull()).select("response_id", "url", "fetched_at", "reason")


def usable_documents(responses: DataFrame, url_part: str) -> DataFrame:
    """Responses for ``url_part`` with status 200 and a complete JSON body, as ``doc``."""
    r = responses.where(F.col("url").contains(url_part) & (F.col("http_status") == 200))
    return r.withColumn("doc", parse_complete_json("body")).where(F.col("doc").isNotNull())


def station_reports(responses: DataFrame, with_place: bool = False) -> DataFrame:
    """One typed row per element of ``data.stations`` of every usable status page;
    ``with_place`` adds the element's ``place`` in its page."""
    docs = usable_documents(responses, STATUS_PATH)
    stations = F.try_variant_get("doc", "$.data.stations", "array<variant>")
    rows = docs.select("response_id", "fetched_at", F.posexplode(stations).alias("place", "s"))

    def get(path: str, typ: str) -> F.Column:
        return F.try_variant_get("s", path, typ)

    vehicles = get("$.vehicle_types_available", "array<variant>")
    ebike = F.filter(vehicles, lambda v: F.try_variant_get(v, "$.vehicle_type_id", "string") == "ebike")
    ebikes = F.when(
        vehicles.isNotNull(),
        F.aggregate(
            ebike, F.lit(None).cast("bigint"),
            lambda acc, v: F.coalesce(acc, F.lit(0)) + F.try_variant_get(v, "$.count", "bigint"),
        ),
    )
    return rows.select(
        "response_id",
        "fetched_at",
        get("$.station_id", "bigint").alias("station_id"),
        get("$.num_bikes_available", "bigint").alias("bikes"),
        get("$.num_bikes_disabled", "bigint").alias("disabled"),
        get("$.num_docks_available", "bigint").alias("docks"),
        (get("$.is_renting", "bigint") == 1).alias("is_renting"),
        epoch_to_ntz(get("$.last_reported", "bigint")).alias("last_reported"),
        ebikes.alias("ebikes"),
        *(["place"] if with_place else []),
    )


def station_empty_full(responses: DataFrame) -> DataFrame:
    """Per station: reports, reports without bikes, reports without free docks, empty share."""
    r = station_reports(responses)
    agg = r.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("reports"),
        F.count_if(F.col("bikes") == 0).alias("empty_reports"),
        F.count_if(F.col("docks") == 0).alias("full_reports"),
    )
    return agg.withColumn("empty_share", F.col("empty_reports") / F.col("reports"))


def station_availability_latest(responses: DataFrame, stations: DataFrame) -> DataFrame:
    """Per catalogue station, the report with the greatest last_reported (then fetched_at,
    then response_id); reports without last_reported rank below all others."""
    r = station_reports(responses)
    pick = F.max(
        F.struct(
            F.col("last_reported").isNotNull().alias("has"), "last_reported", "fetched_at", "response_id",
            "bikes", "docks",
        )
    ).alias("p")
    latest = r.groupBy("station_id").agg(pick)
    named = latest.join(stations.select("station_id", "station_name"), "station_id")
    return named.select(
        "station_id", "station_name", F.col("p.bikes").alias("bikes"), F.col("p.docks").alias("docks"),
        F.col("p.last_reported").alias("last_reported"), F.col("p.fetched_at").alias("fetched_at"),
    )


def alert_records(responses: DataFrame) -> DataFrame:
    """One row per alert object of every usable alerts response (object or array body)."""
    docs = usable_documents(responses, ALERTS_PATH)
    return docs.select("response_id", "fetched_at", F.explode(as_record_array("doc")).alias("a"))


def alert_station_impacts(responses: DataFrame) -> DataFrame:
    """One row per alert, affected station and alert window; repeats across fetches once."""
    alerts = alert_records(responses).select(
        F.try_variant_get("a", "$.alert_id", "string").alias("alert_id"),
        F.try_variant_get("a", "$.type", "string").alias("type"),
        F.try_variant_get("a", "$.station_ids", "array<string>").alias("station_ids"),
        F.try_variant_get("a", "$.times", "array<struct<start:bigint,end:bigint>>").alias("times"),
    )
    per_station = alerts.select("alert_id", "type", "times", F.explode("station_ids").alias("sid"))
    per_window = per_station.select("alert_id", "type", "sid", F.explode("times").alias("t"))
    out = per_window.select(
        "alert_id",
        F.col("sid").try_cast("bigint").alias("station_id"),
        "type",
        epoch_to_ntz(F.col("t.start")).alias("window_start"),
        epoch_to_ntz(F.col("t.end")).alias("window_end"),
    )
    return out.distinct()


ALERT_SCHEMA = (
    "alert_id string, type string, station_ids array<string>, "
    "times array<struct<end:bigint,start:bigint>>, summary string, last_updated bigint"
)


def alert_table_rows(docs: DataFrame, doc_col: str = "doc") -> DataFrame:
    """Alert objects of parsed documents typed to the alerts table schema."""
    recs = docs.select(F.explode(as_record_array(doc_col)).alias("a"))
    return recs.select(
        F.try_variant_get("a", "$.alert_id", "string").alias("alert_id"),
        F.try_variant_get("a", "$.type", "string").alias("type"),
        F.try_variant_get("a", "$.station_ids", "array<string>").alias("station_ids"),
        F.try_variant_get("a", "$.times", "array<struct<end:bigint,start:bigint>>").alias("times"),
        F.try_variant_get("a", "$.summary", "string").alias("summary"),
        F.try_variant_get("a", "$.last_updated", "bigint").alias("last_updated"),
    )


def inferred_status_schema(responses: DataFrame) -> DataFrame:
    """One row with the merged schema of every usable status body (``schema`` column).

    ``schema_of_variant_agg`` merges per-row schemas in a partial aggregate: fields seen in
    any body are kept, and a field whose type drifts (a count sent as a string) widens to a
    common type or VARIANT.
    """
    docs = usable_documents(responses, STATUS_PATH)
    return docs.agg(F.schema_of_variant_agg("doc").alias("schema"))


def typed_status_pages(responses: DataFrame) -> DataFrame:
    """Usable status pages typed with the schema inferred from all of them (no fields without pages)."""
    docs = usable_documents(responses, STATUS_PATH)
    schema = inferred_status_schema(responses).first()["schema"]
    if schema in (None, "VOID"):
        return docs.select("response_id", "fetched_at")
    ddl = schema.replace("OBJECT<", "STRUCT<")
    typed = docs.select("response_id", "fetched_at", F.try_variant_get("doc", "$", ddl).alias("d"))
    return typed.select("response_id", "fetched_at", "d.*")


def station_report_staleness(responses: DataFrame, stale_seconds: int = 600) -> DataFrame:
    """Per station: status reports, reports whose last_reported lags the fetch by more than
    ``stale_seconds``, and the largest lag in seconds (reports without last_reported count
    as reports only)."""
    r = station_reports(responses).withColumn(
        "lag", F.timestamp_diff("SECOND", F.col("last_reported"), F.col("fetched_at"))
    )
    return r.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("reports"),
        F.count_if(F.col("lag") > stale_seconds).alias("stale_reports"),
        F.max("lag").alias("max_lag_seconds"),
    )


def ride_start_availability(trips: DataFrame, responses: DataFrame) -> DataFrame:
    """Per ride whose start time parses: the bikes in its start station's latest report at or before
    the start, and when that was reported. Null without such a report or without a start station."""
    starts = distinct_trips(trips, "start_station_id", "starttime").select(
        "trip_id", "start_station_id", parse_ride_time("starttime").alias("started_at")
    )
    reports = station_reports(responses, with_place=True).select(
        "station_id", "last_reported", "fetched_at", "response_id", "place", "bikes"
    )
    matched = as_of_join(
        starts, reports, ("start_station_id", "station_id"), ("started_at", "last_reported"),
        newest_by=("fetched_at", "response_id", "place"),
    )
    return matched.select(
        "trip_id", "start_station_id", F.col("match.last_reported").alias("reported_at"), F.col("match.bikes").alias("bikes")
    )


def full_station_alternatives(stations: DataFrame, responses: DataFrame, k: int = 3) -> DataFrame:
    """For every active station whose latest report shows no free docks: the ``k`` nearest active
    stations whose latest report shows some, ties by smaller id."""
    newest = ("last_reported", "fetched_at", "response_id", "place")
    reports = station_reports(responses, with_place=True).groupBy("station_id").agg(
        F.max(F.struct(*newest, "docks")).alias("latest")
    )
    active = stations.where("status = 'active'").select("station_id", "latitude", "longitude")
    now = active.join(reports, "station_id").withColumn("docks", F.col("latest.docks")).drop("latest")
    free = now.where("docks > 0").withColumnRenamed("station_id", "free_station_id")
    found = nearest(now.where("docks = 0").drop("docks"), free, "station_id", "free_station_id", k)
    return found.join(free.select("free_station_id", "docks"), "free_station_id").select(
        "station_id", "rank", "free_station_id", "docks", "metres"
    )


def dock_utilisation(responses: DataFrame) -> DataFrame:
    """Per station and hour of the day: status reports, and how many of them show no free docks."""
    r = station_reports(responses).groupBy("station_id", F.hour("fetched_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("reports"), F.count_if(F.col("docks") == 0).alias("full_reports")
    )
    return r.withColumn("full_share", F.col("full_reports") / F.col("reports"))


def alert_days(responses: DataFrame) -> DataFrame:
    """One row per alert, affected station, alert window and day that the window touches."""
    return alert_station_impacts(responses).where("window_start < window_end").select(
        "alert_id", "station_id", "window_start", "window_end",
        F.explode(F.sequence(F.to_date("window_start"), F.to_date("window_end"))).alias("day"),
    )


def alert_ride_impact(responses: DataFrame, trips: DataFrame) -> DataFrame:
    """Per alert: rides that started at one of its stations during one of its windows.

    Windows are cut into days, so that a ride meets only the alerts of its station and day. A ride
    counts once per alert, however many windows cover it.
    """
    windows = alert_days(responses)
    rides = distinct_trips(trips, "start_station_id", "starttime").select(
        "trip_id", F.col("start_station_id").alias("station_id"), parse_ride_time("starttime").alias("ts")
    ).withColumn("day", F.to_date("ts"))
    hits = (
        rides.join(windows, ["station_id", "day"]).where("ts >= window_start and ts < window_end")
        .select("alert_id", "trip_id").distinct().select("alert_id", F.lit(1).alias("hit"))
    )
    alerts = alert_records(responses).select(F.try_variant_get("a", "$.alert_id", "string").alias("alert_id"))
    rows = hits.unionByName(alerts.distinct().withColumn("hit", F.lit(0)))
    return rows.groupBy("alert_id").agg(F.sum("hit").alias("rides"))


def feed_schema_drift(responses: DataFrame) -> DataFrame:
    """Every field delivered directly in a feed record, per JSON type, with the number of records
    and when it was first and last seen."""
    reports = usable_documents(responses, STATUS_PATH).select(
        F.lit("station_status").alias("feed"), "fetched_at",
        F.explode(F.try_variant_get("doc", "$.data.stations", "array<variant>")).alias("r"),
    )
    alerts = alert_records(responses).select(F.lit("system_alerts").alias("feed"), "fetched_at", F.col("a").alias("r"))
    fields = reports.unionByName(alerts).select(
        "feed", "fetched_at", F.explode(F.try_variant_get("r", "$", "map<string,variant>")).alias("field", "value")
    )
    shape = F.schema_of_variant("value")
    json_type = (
        F.when(shape.isNull() | (shape == "VOID"), "null")
        .when(shape == "STRING", "string").when(shape == "BOOLEAN", "boolean")
        .when(shape.startswith("ARRAY"), "array").when(shape.startswith("OBJECT"), "object").otherwise("number")
    )
    return fields.groupBy("feed", "field", json_type.alias("json_type")).agg(
        F.count(F.lit(1)).alias("records"), F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen")
    )
