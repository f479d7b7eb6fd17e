"""Standalone history queries over a directory of landed tables.

A deployment builds the store once and serves from it. These functions are self-contained instead:
any query that needs a store first builds its own in the shared scratch directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from isotherm.plans.history import readings, reports, requests, serving, trends, yearly
from isotherm.plans.history.revisions import RevisableHistory
from isotherm.plans.history.store import history_table, read_history
from isotherm.sources.landed import read_table
from isotherm.sources.scratch import ScratchDir


def readings_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return readings that have a temperature, with parsed date, year and signed coordinates."""
    return readings.clean_readings(_read_raw_readings(spark, tables_dir))


def readings_quality_audit(
    spark: SparkSession, tables_dir: str, rejects_path: str | None = None
) -> DataFrame:
    """Quarantine rejected readings and return data quality counts per country."""
    raw_readings = _read_raw_readings(spark, tables_dir)
    rejects_path = rejects_path or ScratchDir(spark, "audit").path("rejected_readings")
    readings.rejected_readings(raw_readings).write.parquet(rejects_path)
    return readings.audit_data_quality(raw_readings)


def yearly_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the mean temperature for each place and year with at least six valid readings."""
    return yearly.compute_yearly_means(_read_raw_readings(spark, tables_dir))


def yearly_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute yearly means with z-scores and anomaly labels, without storing them."""
    return yearly.score_years(yearly_means(spark, tables_dir))


def history_revision_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the stored history after upserting corrected and late-arriving readings."""
    scratch = ScratchDir(spark, "revisions")
    store = RevisableHistory(spark, scratch.path("readings"), scratch.path("history"))
    store.load(_read_raw_readings(spark, tables_dir))
    store.merge(read_table(spark, tables_dir, "temperature_revisions"))
    return store.history()


def city_baselines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each place's long-term mean and standard deviation, used to score live readings."""
    return yearly.compute_baselines(yearly_means(spark, tables_dir))


def history_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the records, cities and years in the history."""
    return reports.history_profile(yearly_means(spark, tables_dir))


def anomaly_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count yearly records by anomaly status: normal, hot or cold."""
    return reports.anomaly_distribution(yearly_history(spark, tables_dir))


def extreme_years_top(
    spark: SparkSession, tables_dir: str, limit: int = 10
) -> DataFrame:
    """Return the top hot and cold city-year anomalies, ranked by z-score."""
    return reports.extreme_years(yearly_history(spark, tables_dir), limit)


def anomaly_year_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarize anomalies by year and city."""
    return reports.anomaly_year_summary(yearly_history(spark, tables_dir))


def hemisphere_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the temperature mean and standard deviation for each hemisphere."""
    return reports.hemisphere_stats(yearly_means(spark, tables_dir))


def hemisphere_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count yearly records by hemisphere and anomaly status."""
    return reports.hemisphere_anomalies(yearly_history(spark, tables_dir))


def city_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each city's warming rate per decade and its latitude band."""
    return trends.compute_city_trends(yearly_means(spark, tables_dir))


def warming_by_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare warming rates across latitude bands."""
    return trends.warming_by_band(yearly_means(spark, tables_dir))


def hemisphere_warming(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the mean city warming rate for each hemisphere."""
    return trends.hemisphere_warming(yearly_means(spark, tables_dir))


def trend_extremes_top(
    spark: SparkSession, tables_dir: str, limit: int = 10
) -> DataFrame:
    """Return the cities with the highest and lowest warming rates."""
    return trends.trend_extremes(yearly_means(spark, tables_dir), limit)


def trend_projection(
    spark: SparkSession, tables_dir: str, to_year: int = 2050
) -> DataFrame:
    """Return each city's trend, its uncertainty and its projection to ``to_year``."""
    return trends.project_trends(yearly_means(spark, tables_dir), to_year)


def warming_cooling_top(
    spark: SparkSession, tables_dir: str, limit: int = 20
) -> DataFrame:
    """Return the fastest-warming and fastest-cooling cities; cooling requires a negative trend."""
    return trends.warming_and_cooling(_stored(spark, tables_dir), limit)


def hemisphere_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the serving layer's hemisphere comparison, with anomaly counts."""
    return serving.hemisphere_summary(_stored(spark, tables_dir))


def band_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the serving layer's temperature statistics for each latitude band."""
    return serving.band_summary(_stored(spark, tables_dir))


def city_stats(
    spark: SparkSession, tables_dir: str, city: str | None = None
) -> DataFrame:
    """Return each city's temperature range, year range and anomaly count."""
    return serving.city_stats(_stored(spark, tables_dir), city)


def history_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return sorted lists of the distinct cities, countries and years."""
    return serving.catalog(_stored(spark, tables_dir))


def anomalies_top(spark: SparkSession, tables_dir: str, limit: int = 100) -> DataFrame:
    """Return the top yearly anomalies by absolute z-score: overall, hot only and cold only."""
    return serving.anomaly_lists(_stored(spark, tables_dir), limit)


def history_by_city(
    spark: SparkSession,
    tables_dir: str,
    city: str | None = "Ostrevane",
    limit: int = 100,
) -> DataFrame:
    """Return one city's rows, newest years first."""
    return serving.rows_of_city(_stored(spark, tables_dir), city, limit)


def history_by_year(
    spark: SparkSession, tables_dir: str, year: int = 2000, limit: int = 1000
) -> DataFrame:
    """Return one year's rows, ordered by city."""
    return serving.rows_of_year(_stored(spark, tables_dir), year, limit)


def history_by_country(
    spark: SparkSession, tables_dir: str, country: str = "Velmoria", limit: int = 1000
) -> DataFrame:
    """Return one country's rows, newest years first, using partition pruning."""
    path = ScratchDir(spark, "history").path("history")
    history_table(spark, path).replace(_build_serving_history(spark, tables_dir))
    return serving.rows_of_country(read_history(spark, path), country, limit)


def city_search(
    spark: SparkSession, tables_dir: str, text: str = "OR", limit: int = 50
) -> DataFrame:
    """Return the cities whose name contains ``text``, ignoring case."""
    return serving.search_cities(_stored(spark, tables_dir), text, limit)


def latest_year_rows(
    spark: SparkSession, tables_dir: str, limit: int = 100
) -> DataFrame:
    """Return the rows for the most recent year."""
    return serving.latest_year(_stored(spark, tables_dir), limit)


def recent_years_rows(
    spark: SparkSession, tables_dir: str, years: int = 5, limit: int = 500
) -> DataFrame:
    """Return the rows for the last ``years`` years, newest first."""
    return serving.recent_years(_stored(spark, tables_dir), years, limit)


def recent_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute temperature statistics and anomaly counts for each of the last ten years."""
    return serving.recent_summary(_stored(spark, tables_dir))


def recent_anomalies(
    spark: SparkSession, tables_dir: str, years: int = 5, limit: int = 50
) -> DataFrame:
    """Return the top anomalies by absolute z-score in the last ``years`` years."""
    return serving.recent_anomalies(_stored(spark, tables_dir), years, limit)


def city_period_comparison(
    spark: SparkSession, tables_dir: str, city: str | None = None
) -> DataFrame:
    """Compare each city's last twenty years with all its earlier years."""
    return serving.period_comparison(yearly_means(spark, tables_dir), city)


def serve_city_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build responses to pending city lookups, applying each caller's limit and role cap."""
    return requests.build_city_responses(
        *_prepare_request_inputs(spark, tables_dir, requests.DATA_ENDPOINT)
    )


def serve_search_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build responses to pending name searches, applying each caller's limit and role cap."""
    return requests.build_search_responses(
        *_prepare_request_inputs(spark, tables_dir, requests.SEARCH_ENDPOINT)
    )


def serve_stats_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build responses to pending statistics requests, applying each caller's role cap."""
    return requests.build_stats_responses(
        *_prepare_request_inputs(spark, tables_dir, requests.STATS_ENDPOINT)
    )


def refused_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the pending requests that fail validation, with their rejection reasons."""
    return requests.get_rejected_requests(
        read_table(spark, tables_dir, "query_requests")
    )


def _read_raw_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "city_temperatures")


def _build_serving_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw_readings = read_table(spark, tables_dir, "city_temperatures", missing_ok=True)
    return yearly.score_years(yearly.compute_yearly_means(raw_readings))


def _stored(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the history for a single query and read it back; empty if no readings have landed.

    A full scan does not benefit from partitioning by country, so this copy is unpartitioned.
    """
    path = ScratchDir(spark, "history").path("history")
    _build_serving_history(spark, tables_dir).write.parquet(path)
    return read_history(spark, path)


def _prepare_request_inputs(
    spark: SparkSession, tables_dir: str, endpoint: requests.Endpoint
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Write an endpoint's rejected requests; return all requests, role limits and the history."""
    pending_requests = read_table(spark, tables_dir, "query_requests")
    requests.write_rejected_requests(
        pending_requests, endpoint, ScratchDir(spark, "requests").path("refused")
    )
    return (
        pending_requests,
        read_table(spark, tables_dir, "role_limits"),
        _stored(spark, tables_dir),
    )
