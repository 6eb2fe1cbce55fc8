"""Flight queries over a folder of raw tables (``raw_flights``, ``raw_flights_legacy``).

Each function takes ``(spark, data_dir)``, reads the raw Parquet tables in
that folder and returns a DataFrame. Functions whose job includes writing a
table write it under a fresh folder inside ``spark.checkpoint.dir`` and
return the table as written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.operators import cleaning, data_quality, delay_levels, delay_model, enrichment, flight_analytics, flight_risk, marts, network, schedules, sketches
from flightdeck.plans import batch, incremental, refresh, reports
from flightdeck.schemas import ENRICHED_COLUMNS
from flightdeck.session import local_path, new_run_root
from flightdeck.sources import tables
from flightdeck.sources.warehouse import JdbcSettings
from flightdeck.sources.warehouse import publish_marts as publish_marts_to

RAW_TABLES = ("raw_flights", "raw_flights_legacy")


def raw_frames(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """The raw flight tables of both export layouts, as given (all text)."""
    return [spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet") for name in RAW_TABLES]


def raw_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """All raw rows of both layouts, combined by name."""
    frames = raw_frames(spark, data_dir)
    cleaning.require_flight_columns(frames)
    return cleaning.combine_raw(frames)


def typed_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """All raw rows of both layouts, combined by name and typed."""
    return cleaning.typed_flights(raw_input(spark, data_dir))


def cleaned_input(spark: SparkSession, data_dir: str, in_order_of: str | None = None) -> DataFrame:
    """Cleaned flights (valid, deduplicated) of both raw tables."""
    return cleaning.dedup_flights(cleaning.valid_flights(typed_input(spark, data_dir)), in_order_of=in_order_of)


def enriched_input(spark: SparkSession, data_dir: str, reason_mode: str = "argmax") -> DataFrame:
    """Enriched flights of both raw tables."""
    return enrichment.enrich_flights(cleaned_input(spark, data_dir), reason_mode)


def _write_by_month(spark: SparkSession, data_dir: str, path: str) -> None:
    """Write enriched flights by Year and Month; they are deduplicated in ranges of date, so no second shuffle is needed."""
    tables.write_partitioned(enrichment.enrich_flights(cleaned_input(spark, data_dir, in_order_of="FlightDate")), path, clustered=True)


def materialized_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched flights written once as Parquet, for jobs that read them several times; each reads only its own columns."""
    return _written(spark, enriched_input(spark, data_dir), "enriched")


def _written(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    path = f"{new_run_root(spark, purpose)}/{purpose}"
    tables.write_table(df, path)
    return tables.read_table(spark, path)


def clean_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned flights, written with their quarantine table under a fresh run folder."""
    return batch.clean_flights_job(spark, [raw_input(spark, data_dir)], new_run_root(spark, "clean"))


def quarantine_rejected_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows failing validity, typed and undeduplicated, written as the quarantine table."""
    return _written(spark, cleaning.rejected_flights(typed_input(spark, data_dir)), "rejected_flights")


def row_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw, valid, rejected and duplicate row counts of one cleaning run, in one row."""
    return cleaning.row_count_audit(typed_input(spark, data_dir))


def enrich_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched flights, written partitioned by Year and Month and read back (Year, Month last)."""
    path = f"{new_run_root(spark, 'enrich')}/{batch.ENRICHED_PATH}"
    _write_by_month(spark, data_dir, path)
    return tables.read_table(spark, path).select(*ENRICHED_COLUMNS)


def enriched_month_read(spark: SparkSession, data_dir: str, year: int = 2023, month: int = 7) -> DataFrame:
    """Enriched flights of one year and month, read from the partitioned table with partition pruning."""
    path = f"{new_run_root(spark, 'enriched_month')}/{batch.ENRICHED_PATH}"
    _write_by_month(spark, data_dir, path)
    return tables.read_partition(spark, path, Year=year, Month=month)


def airline_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airline mart, written as a Parquet table."""
    return _written(spark, marts.airline_performance(enriched_input(spark, data_dir)), "airline_performance")


def route_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route mart, written as a Parquet table."""
    return _written(spark, marts.route_performance(enriched_input(spark, data_dir)), "route_performance")


def departure_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departure figures per origin airport."""
    return marts.departure_stats(enriched_input(spark, data_dir))


def arrival_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival figures per destination airport."""
    return marts.arrival_stats(enriched_input(spark, data_dir))


def airport_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airport mart, written as a Parquet table."""
    return _written(spark, marts.airport_performance(enriched_input(spark, data_dir)), "airport_performance")


def monthly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly mart, written as a Parquet table."""
    return _written(spark, marts.monthly_trends(enriched_input(spark, data_dir)), "monthly_trends")


def delay_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay-cause mart, written as a Parquet table and returned in mart order."""
    written = _written(spark, marts.delay_reasons(enriched_input(spark, data_dir)), "delay_reasons")
    return marts.order_delay_reasons(written)


def delay_reasons_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay-cause mart with the legacy reason expression, which attributes delays only to Carrier."""
    return marts.delay_reasons(enriched_input(spark, data_dir, reason_mode="as_written"))


def attributed_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched flights with a primary delay cause, plus the minutes attributed to it."""
    return enrichment.attributed_delays(enriched_input(spark, data_dir))


def primary_delay_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per flight: primary delay cause and its minutes."""
    return enrichment.primary_delay_reason(enriched_input(spark, data_dir))


def delay_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per flight: delayed flag and delay category."""
    return enrichment.delay_classification(enriched_input(spark, data_dir))


def flight_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per flight: parsed date, calendar parts, weekend flag and season."""
    return enrichment.flight_calendar(enriched_input(spark, data_dir))


def build_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write all five marts from one enriched input; one row count per mart."""
    root = new_run_root(spark, "marts")
    _, counts = batch.build_marts_job(spark, materialized_enriched(spark, data_dir), root)
    return counts


def duplicate_flight_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flight keys held by two or more valid raw rows."""
    return cleaning.duplicate_flight_groups(typed_input(spark, data_dir))


def numeric_parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per numeric flight column: present raw values and those that are not a decimal number."""
    return data_quality.numeric_parse_failures(raw_input(spark, data_dir))


def schema_layout_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw layout, the flight columns it lacks."""
    return data_quality.schema_layout_check(spark, list(zip(RAW_TABLES, raw_frames(spark, data_dir))))


def file_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source file: rows, rejected rows, unparsable dates and late rows."""
    return data_quality.file_quality_report(raw_input(spark, data_dir))


def incremental_flight_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned table built from rows landed through 2022-12, then merged month by month."""
    raw = raw_input(spark, data_dir)
    return incremental.incremental_flight_merge(spark, raw, new_run_root(spark, "incremental"))


def enriched_partition_refresh(spark: SparkSession, data_dir: str, cutoff: int = 202406) -> DataFrame:
    """Store what landed up to ``cutoff`` (yyyymm), then merge in the rest; what changed in each month."""
    root = new_run_root(spark, "refresh")
    typed = cleaning.typed_flights(raw_input(spark, data_dir), carry=("source_file",))
    early = F.coalesce(incremental.landing_month(F.col("source_file")) <= cutoff, F.lit(False))
    refresh.refresh_enriched(spark, typed.where(early).drop("source_file"), root, f"upto-{cutoff}")
    return refresh.refresh_enriched(spark, typed.where(~early).drop("source_file"), root, f"after-{cutoff}")


def _enriched_report(report):
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        return report(enriched_input(spark, data_dir))

    run.__name__ = report.__name__
    run.__doc__ = report.__doc__
    return run


airline_month_delay_matrix = _enriched_report(flight_analytics.airline_month_delay_matrix)
route_delay_rank_per_origin = _enriched_report(flight_analytics.route_delay_rank_per_origin)
cause_minutes_by_airline = _enriched_report(flight_analytics.cause_minutes_by_airline)
cancellation_code_breakdown = _enriched_report(flight_analytics.cancellation_code_breakdown)
diverted_flights_by_route = _enriched_report(flight_analytics.diverted_flights_by_route)
weekday_delay_profile = _enriched_report(flight_analytics.weekday_delay_profile)
delay_category_distribution = _enriched_report(flight_analytics.delay_category_distribution)
airline_yoy_delay_change = _enriched_report(flight_analytics.airline_yoy_delay_change)
city_name_variants = _enriched_report(flight_analytics.city_name_variants)
route_distance_conflicts = _enriched_report(flight_analytics.route_distance_conflicts)
airline_origin_rollup = _enriched_report(flight_analytics.airline_origin_rollup)
tail_daily_utilization = _enriched_report(flight_analytics.tail_daily_utilization)
aircraft_delay_chain = _enriched_report(flight_analytics.aircraft_delay_chain)
tail_turnaround_minutes = _enriched_report(flight_analytics.tail_turnaround_minutes)
delay_propagation_by_airline = _enriched_report(flight_analytics.delay_propagation_by_airline)
route_on_time_streaks = _enriched_report(flight_analytics.route_on_time_streaks)
airport_busiest_day = _enriched_report(flight_analytics.airport_busiest_day)
airline_cumulative_flights = _enriched_report(flight_analytics.airline_cumulative_flights)
hourly_departure_delay = _enriched_report(flight_analytics.hourly_departure_delay)
airline_hub_concentration = _enriched_report(flight_analytics.airline_hub_concentration)
airline_delay_index = _enriched_report(flight_analytics.airline_delay_index)
approx_distinct_tails_per_airline = _enriched_report(sketches.approx_distinct_tails_per_airline)
approx_arrival_delay_percentiles = _enriched_report(sketches.approx_arrival_delay_percentiles)
approx_distinct_routes_by_month = _enriched_report(sketches.approx_distinct_routes_by_month)
airport_connectivity_components = _enriched_report(network.airport_components)
airport_rank = _enriched_report(network.airport_rank)
hub_min_hops = _enriched_report(network.hub_min_hops)
airport_disruption_days = _enriched_report(flight_risk.airport_disruption_days)
missed_connection_risk = _enriched_report(flight_risk.missed_connection_risk)
monthly_delay_forecast = _enriched_report(flight_risk.monthly_delay_forecast)
delay_level_shifts = _enriched_report(delay_levels.delay_level_shifts)
delay_risk_model = _enriched_report(delay_model.delay_risk_model)


def flight_report_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the enriched table, then build sixteen reports from it; each report's name and rows."""
    root = new_run_root(spark, "reports")
    _write_by_month(spark, data_dir, f"{root}/{batch.ENRICHED_PATH}")
    return reports.refresh_reports(spark, root)


def airports_disrupted_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of airports with common disruption days, and how much more often than chance these coincide."""
    return flight_risk.airports_disrupted_together(_written(spark, airport_disruption_days(spark, data_dir), "disruption_days"))


def earliest_arrival_by_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest scheduled arrival at every airport for a traveller who sets out from the busiest origin on 2024-07-01."""
    return schedules.earliest_arrivals(materialized_enriched(spark, data_dir))


def in_one_process(spark: SparkSession) -> bool:
    """Whether the driver and the executors share one JVM."""
    return spark.sparkContext.master.split("[")[0] == "local"


def local_warehouse(spark: SparkSession, root: str) -> JdbcSettings:
    """An embedded Derby database under ``root``, for single-machine runs only.

    Embedded Derby lives inside the JVM that opens it, so it is only a valid
    warehouse when the driver and executors share one JVM (local mode).
    """
    if not in_one_process(spark):
        raise RuntimeError("pass JDBC settings for a shared database when running on a cluster")
    # Keep the database's own log next to it rather than in the working directory.
    spark._jvm.java.lang.System.setProperty("derby.stream.error.file", f"{local_path(root)}/derby.log")
    return JdbcSettings(
        url=f"jdbc:derby:{local_path(root)}/warehouse;create=true",
        properties={"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"},
        read_options={"pushDownPredicate": "false"},
    )


def publish_marts(spark: SparkSession, data_dir: str, jdbc: JdbcSettings | None = None) -> DataFrame:
    """Build the five marts and replace the agg_<mart> warehouse tables; row count per table as loaded."""
    root = new_run_root(spark, "publish")
    built, _ = batch.build_marts_job(spark, materialized_enriched(spark, data_dir), root)
    return publish_marts_to(spark, built, jdbc or local_warehouse(spark, root))
