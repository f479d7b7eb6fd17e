from isotherm.plans.current import forecasts, queries, serving
from isotherm.plans.current.snapshot import read_snapshot, refresh_snapshot
from isotherm.plans.history.queries import yearly_means
from isotherm.sources.landed import read_table
from tests.odd_rows import make_forecast_body, make_response
from tests.support import assert_rows_equal, make_df, run_reference_sql


def test_snapshot_is_replaced_unless_no_response_is_usable(spark, odd_dir, tmp_path):
    places_df = read_table(spark, odd_dir, "watched_places")
    yearly_df = yearly_means(spark, odd_dir)

    def refresh_and_get_place_ids(response):
        steps_df = forecasts.parse_first_forecast_steps(
            make_df(spark, "forecast_responses", [response]), places_df
        )
        return [
            row.place_id
            for row in refresh_snapshot(steps_df, yearly_df, str(tmp_path)).collect()
        ]

    assert refresh_and_get_place_ids(make_response(1, 1, make_forecast_body())) == [1]
    assert refresh_and_get_place_ids(make_response(2, 2, make_forecast_body())) == [2]
    assert refresh_and_get_place_ids(
        make_response(3, 3, make_forecast_body(), status=503)
    ) == [2]


def test_each_skipped_response_is_reported_with_its_reason(spark, odd_dir, tmp_path):
    queries.forecast_extract(spark, odd_dir, f"{tmp_path}/skipped")
    skipped_df = spark.read.parquet(f"{tmp_path}/skipped")
    assert_rows_equal(skipped_df, run_reference_sql("forecast_skips", odd_dir))
    assert skipped_df.select("skip_reason").distinct().count() == 5


def test_missing_snapshot_returns_empty_results(spark, tmp_path):
    snapshot_df = read_snapshot(spark, str(tmp_path / "absent"))
    serving_queries = [serving.by_location, serving.anomalies, serving.locations]
    serving_queries += [serving.by_hemisphere, serving.by_band]
    assert all(query(snapshot_df).isEmpty() for query in serving_queries)
