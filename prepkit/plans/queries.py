"""Named queries over a folder of Parquet tables (``<base_dir>/<table>.parquet``).

Each function takes ``(spark, base_dir)`` and returns a lazy DataFrame whose work grows
with the tables; callers decide how to run or write it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from prepkit.functions.codes import normalise_user_id
from prepkit.operators import (
    accounts, audit, baskets, cleaning, customers, feed, graph, purchases, rides, station_history, text,
)
from prepkit.session import read_table
from prepkit.sources import any_csv


def _t(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)


# Rows and cleaning ----------------------------------------------------------------------

def filter_active_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Account rows whose status is exactly ``active``."""
    return cleaning.filter_active_users(_t(spark, base_dir, "user_accounts"))


def filter_even_numbers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Even purchase amounts, zero and negatives included."""
    values = _t(spark, base_dir, "purchases").select(F.col("purchase_amount").alias("value"))
    return cleaning.filter_even_numbers(values, "value")


def remove_null_or_empty(spark: SparkSession, base_dir: str) -> DataFrame:
    """Account rows whose name is not NULL, empty or spaces only."""
    return cleaning.remove_null_or_empty(_t(spark, base_dir, "user_accounts"), "name")


def explode_to_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """One ``(user_id, products)`` row per basket element."""
    return cleaning.explode_to_rows(_t(spark, base_dir, "baskets"), "products", "user_id", "products")


# Text -----------------------------------------------------------------------------------

def _lines(spark, base_dir):
    return _t(spark, base_dir, "text_lines")


def tokenize_space(spark: SparkSession, base_dir: str) -> DataFrame:
    return text.tokenize_space(_lines(spark, base_dir), "value", keep=("line_id",))


def tokenize_punct(spark: SparkSession, base_dir: str) -> DataFrame:
    return text.tokenize_punct(_lines(spark, base_dir), "value", keep=("line_id",))


def remove_stopwords(spark: SparkSession, base_dir: str) -> DataFrame:
    tokens = text.tokenize_punct(_lines(spark, base_dir), "value", keep=("line_id",))
    return text.remove_stopwords(tokens, "word", ["a", "an", "the", "in"])


def top_n_words(spark: SparkSession, base_dir: str) -> DataFrame:
    return text.top_n_words(_lines(spark, base_dir), "value", n=20)


def word_count_by_file(spark: SparkSession, base_dir: str) -> DataFrame:
    return text.word_count_by_file(_lines(spark, base_dir))


def document_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    return text.document_frequency(_lines(spark, base_dir))


def tfidf_top_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    return text.tfidf_top_terms(_lines(spark, base_dir), k=5)


def bigram_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return text.bigram_counts(_lines(spark, base_dir))


def top_words_per_file(spark: SparkSession, base_dir: str) -> DataFrame:
    return text.top_words_per_file(_lines(spark, base_dir), k=3)


def repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return text.repeated_lines(_lines(spark, base_dir))


def word_file_index(spark: SparkSession, base_dir: str) -> DataFrame:
    return text.word_file_index(_lines(spark, base_dir))


def file_text_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return text.file_text_profile(_lines(spark, base_dir))


def heavy_hitter_words(spark: SparkSession, base_dir: str) -> DataFrame:
    return text.heavy_hitter_words(_lines(spark, base_dir), share=0.001)


def approx_distinct_words(spark: SparkSession, base_dir: str) -> DataFrame:
    return text.approx_distinct_words(_lines(spark, base_dir))


# Purchases and accounts -----------------------------------------------------------------

def _purchases(spark, base_dir):
    return _t(spark, base_dir, "purchases")


def customer_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return purchases.customer_totals(_purchases(spark, base_dir))


def frequent_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return purchases.frequent_customers(_purchases(spark, base_dir), min_count=3, min_total=1000)


def customer_spend_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    return purchases.customer_spend_rank(_purchases(spark, base_dir), top=100)


def user_first_purchase(spark: SparkSession, base_dir: str) -> DataFrame:
    return purchases.user_first_purchase(_purchases(spark, base_dir))


def daily_channel_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return purchases.daily_channel_sales(_purchases(spark, base_dir))


def late_purchase_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchases more than an hour behind the newest earlier arrival (file order is arrival)."""
    p = _purchases(spark, base_dir).select(
        "purchase_id", "purchased_at", F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_row"),
    )
    late = purchases.late_arrivals(p, ["_file", "_row"], "purchased_at", 3600.0)
    return late.select("purchase_id", "purchased_at", "lateness_seconds")


def purchase_amount_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    p = purchases.distinct_purchases(_purchases(spark, base_dir), "channel", "purchase_amount")
    return purchases.amount_quantiles(p, "channel", "purchase_amount", (0.5, 0.95, 0.999))


def latest_user_status(spark: SparkSession, base_dir: str) -> DataFrame:
    return accounts.latest_user_status(_t(spark, base_dir, "user_accounts"))


def frequent_active_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return purchases.frequent_active_customers(_purchases(spark, base_dir), _t(spark, base_dir, "user_accounts"))


def spend_by_account_status(spark: SparkSession, base_dir: str) -> DataFrame:
    return purchases.spend_by_account_status(_purchases(spark, base_dir), _t(spark, base_dir, "user_accounts"))


def customer_channel_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per customer (normalised id): purchases, spend, and spend per sales channel."""
    return purchases.customer_channel_mix(_purchases(spark, base_dir))


# Baskets --------------------------------------------------------------------------------

def basket_product_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return baskets.basket_product_counts(_t(spark, base_dir, "baskets"))


def basket_size_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return baskets.basket_size_distribution(_t(spark, base_dir, "baskets"))


def product_pair_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return baskets.product_pair_counts(_t(spark, base_dir, "baskets"))


def frequent_itemsets(spark: SparkSession, base_dir: str) -> DataFrame:
    return baskets.frequent_itemsets(_t(spark, base_dir, "baskets"), min_share=0.01, min_baskets=2)


# Rides ----------------------------------------------------------------------------------

def _trips(spark, base_dir):
    return _t(spark, base_dir, "trips")


def trip_distance(spark: SparkSession, base_dir: str) -> DataFrame:
    return rides.add_distance(_trips(spark, base_dir), decimals=2)


def station_trip_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return rides.station_trip_stats(_trips(spark, base_dir))


def station_pair_flows(spark: SparkSession, base_dir: str) -> DataFrame:
    return rides.station_pair_flows(_trips(spark, base_dir))


def station_daily_net_flow(spark: SparkSession, base_dir: str) -> DataFrame:
    return rides.station_daily_net_flow(_trips(spark, base_dir))


def bike_daily_mileage(spark: SparkSession, base_dir: str) -> DataFrame:
    return rides.bike_daily_mileage(_trips(spark, base_dir))


def hourly_departures(spark: SparkSession, base_dir: str) -> DataFrame:
    return rides.hourly_departures(_trips(spark, base_dir))


def trip_distance_buckets(spark: SparkSession, base_dir: str) -> DataFrame:
    return rides.trip_distance_buckets(_trips(spark, base_dir), 0.5)


def usertype_trip_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return rides.usertype_trip_summary(_trips(spark, base_dir))


def trip_distance_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return rides.distance_quantiles(_trips(spark, base_dir), (0.5, 0.9, 0.99))


def approx_distinct_bikes_per_station(spark: SparkSession, base_dir: str) -> DataFrame:
    return rides.approx_distinct_bikes(_trips(spark, base_dir))


def bike_rebalancing_moves(spark: SparkSession, base_dir: str) -> DataFrame:
    return rides.bike_rebalancing_moves(_trips(spark, base_dir))


def implausible_speed_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    return rides.implausible_speed_trips(_trips(spark, base_dir), 25.0)


def station_name_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    return rides.station_name_variants(_trips(spark, base_dir))


def station_coordinate_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    return rides.station_coordinate_drift(_trips(spark, base_dir), _t(spark, base_dir, "stations"), 50.0)


def station_pagerank(spark: SparkSession, base_dir: str) -> DataFrame:
    return graph.station_pagerank(_trips(spark, base_dir), 0.85)


def station_components(spark: SparkSession, base_dir: str) -> DataFrame:
    return graph.station_components(_trips(spark, base_dir))


# Station feed ---------------------------------------------------------------------------

def _responses(spark, base_dir):
    return _t(spark, base_dir, "api_responses")


def api_fetch_failures(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed.fetch_failures(_responses(spark, base_dir))


def station_status_flatten(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed.station_reports(_responses(spark, base_dir)).drop("fetched_at")


def station_empty_full_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed.station_empty_full(_responses(spark, base_dir))


def station_availability_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed.station_availability_latest(_responses(spark, base_dir), _t(spark, base_dir, "stations"))


def alert_station_impacts(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed.alert_station_impacts(_responses(spark, base_dir))


def station_report_staleness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per station: feed reports, stale reports (over 10 minutes old when fetched), worst lag."""
    return feed.station_report_staleness(_responses(spark, base_dir), 600)


# Delivered files ------------------------------------------------------------------------


# Jobs that write their results; each call writes under a fresh scratch folder ------------

def trip_distance_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the distance job from the trips Parquet dataset and return the appended rows."""
    from prepkit.plans import jobs
    from prepkit.session import scratch_path

    out = scratch_path(spark, "trip-distance")
    jobs.trip_distance_job(spark, f"{base_dir.rstrip('/')}/trips.parquet", out)
    return spark.read.parquet(out)


def filter_by_distance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the distance filter job with ``min_miles = 2.0`` and return what it wrote."""
    from prepkit.plans import jobs
    from prepkit.session import scratch_path

    out = scratch_path(spark, "filtered-distances")
    jobs.filtered_distances(spark, f"{base_dir.rstrip('/')}/trips.parquet", out, 2.0)
    return spark.read.parquet(out)


def trips_partitioned_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export de-duplicated rides by ride date and return the dataset read back."""
    from prepkit.plans import jobs
    from prepkit.session import scratch_path

    out = scratch_path(spark, "trips-by-date")
    trips = _trips(spark, base_dir)
    jobs.trips_partitioned_export(spark, trips, out)
    columns = list(trips.columns)
    schema = StructType([*trips.schema.fields, StructField("ride_date", DateType())])
    return spark.read.schema(schema).parquet(out).select(*columns, "ride_date")


def trip_validation_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run ride validation with its clean and quarantine outputs; return the verdicts."""
    from prepkit.plans import jobs
    from prepkit.session import scratch_path

    out = scratch_path(spark, "trip-validation")
    jobs.trip_validation_quarantine(spark, _trips(spark, base_dir), out)
    return jobs.read_outcomes(spark, out).select("trip_id", "valid", "reason")


def purchases_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run purchase validation with its clean and quarantine outputs; return all rows."""
    from prepkit.plans import jobs
    from prepkit.session import scratch_path

    out = scratch_path(spark, "purchases-clean")
    jobs.purchases_clean(spark, _purchases(spark, base_dir), out)
    return jobs.read_outcomes(spark, out).select(
        "purchase_id", "user_id", "purchase_amount", "purchased_at", "channel", "reason"
    )


def inbox_csv_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parse delivered CSVs into typed purchases and quarantine; return the typed rows."""
    from prepkit.plans import jobs
    from prepkit.session import scratch_path

    out = scratch_path(spark, "inbox-parse")
    jobs.inbox_csv_parse(spark, _t(spark, base_dir, "inbox_files"), out)
    good = jobs.read_outcome(spark, out, True)
    return good.select("delivery_id", "line_no", "user_id", "purchase_amount")


def ride_report_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the monthly ride report through the table connector and return the table."""
    from prepkit.plans import jobs
    from prepkit.session import scratch_path
    from prepkit.sinks import published

    published.register(spark)
    out = scratch_path(spark, "ride-report")
    jobs.ride_report_export(_trips(spark, base_dir), published.FORMAT, path=out)
    return spark.read.format(published.FORMAT).load(out)


def json_schema_infer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status pages typed with one schema inferred from every usable body."""
    return feed.typed_status_pages(_responses(spark, base_dir))


# Models ---------------------------------------------------------------------------------


# History and customers ------------------------------------------------------------------

def _as_table(rows: DataFrame, name: str) -> DataFrame:
    """Save ``rows`` as a catalog table, replacing its contents, and return the table."""
    from prepkit.session import scratch_path, unique_table_name
    from prepkit.sinks.files import save_table_replace

    spark, table = rows.sparkSession, unique_table_name(name)
    save_table_replace(rows, table, scratch_path(spark, name))
    return spark.table(table)


def rides_table_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed ride table with accounts, distances and the station names of the time."""
    rows = station_history.ride_table(
        _trips(spark, base_dir), _t(spark, base_dir, "ride_accounts"), _t(spark, base_dir, "station_changes")
    )
    return _as_table(rows, "rides")


def customer_table_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per customer from accounts, purchases, baskets and rides."""
    names = ("user_accounts", "purchases", "baskets", "trips", "ride_accounts")
    return _as_table(customers.customer_table(*[_t(spark, base_dir, n) for n in names]), "customers")


def user_accounts_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return accounts.account_history(_t(spark, base_dir, "user_accounts"))


def rider_cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    return customers.cohort_retention(_t(spark, base_dir, "user_accounts"), _purchases(spark, base_dir))


def rider_monthly_churn(spark: SparkSession, base_dir: str) -> DataFrame:
    return customers.rider_monthly_churn(_trips(spark, base_dir), _t(spark, base_dir, "ride_accounts"))


def bike_idle_time(spark: SparkSession, base_dir: str) -> DataFrame:
    return rides.bike_idle_time(_trips(spark, base_dir))


def station_position_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return station_history.station_position_audit(_trips(spark, base_dir), _t(spark, base_dir, "station_changes"))


def station_dock_utilisation(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed.dock_utilisation(_responses(spark, base_dir))


def alert_ride_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed.alert_ride_impact(_responses(spark, base_dir), _trips(spark, base_dir))


def feed_schema_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed.feed_schema_drift(_responses(spark, base_dir))


# Rows matched by time and place ----------------------------------------------------------

def ride_start_availability(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed.ride_start_availability(_trips(spark, base_dir), _responses(spark, base_dir))


def daily_peak_rides(spark: SparkSession, base_dir: str) -> DataFrame:
    return rides.daily_peak_rides(_trips(spark, base_dir))


def purchase_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    return purchases.purchase_sessions(_purchases(spark, base_dir))


def full_station_alternatives(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed.full_station_alternatives(_t(spark, base_dir, "stations"), _responses(spark, base_dir))


def any_header_csv_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """All delivered CSV files as typed rows, whatever their headers."""
    files = _t(spark, base_dir, "inbox_files").where(F.col("file_name").endswith(".csv"))
    return any_csv.read_any_csv(files)


# Checks of the source tables --------------------------------------------------------------

SOURCE_TABLES = (
    "trips", "stations", "user_accounts", "purchases", "baskets", "text_lines", "inbox_files", "api_responses",
    "ride_accounts", "station_changes",
)


def orphan_reference_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ids in the source tables that point to no station, ride or account."""
    station, trip, user = ("stations", "station_id"), ("trips", "trip_id"), ("user_accounts", "user_id")
    references = {
        ("trips", "start_station_id"): station, ("trips", "end_station_id"): station,
        ("station_changes", "station_id"): station, ("ride_accounts", "trip_id"): trip,
        ("ride_accounts", "user_id"): user, ("purchases", "user_id"): user, ("baskets", "user_id"): user,
    }
    column = lambda table, name: _t(spark, base_dir, table).select(
        normalise_user_id(name).alias("value") if name == "user_id" else F.col(name).alias("value")
    )
    found = [
        audit.orphans(column(*source), column(*target), ".".join(source)) for source, target in references.items()
    ]
    return reduce(DataFrame.unionByName, found)


def source_data_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, nulls, blanks and different values of every column of the source tables."""
    return reduce(DataFrame.unionByName, [audit.profile(_t(spark, base_dir, name), name) for name in SOURCE_TABLES])
