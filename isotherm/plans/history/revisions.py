"""Incremental updates to the stored history from corrected and late-arriving readings."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.operators.joins import null_safe_join
from isotherm.operators.ranking import first_per_group
from isotherm.plans.history.readings import CITY_KEY, PLACE_KEY, parse_readings
from isotherm.plans.history.store import history_table, read_history
from isotherm.plans.history.yearly import (
    yearly_means_from_totals,
    reading_aggregates,
    score_years,
)
from isotherm.schemas import DATE, TIMESTAMP, LONG, DOUBLE, STRING, build_schema
from isotherm.sources.scratch import materialize
from isotherm.sources.table import ParquetTable

# Original readings have a null revision_id. A null-temperature revision is a tombstone for its month.
STORED_READINGS_SCHEMA = build_schema(
    city=STRING,
    country=STRING,
    latitude_numeric=DOUBLE,
    longitude_numeric=DOUBLE,
    reading_date=DATE,
    average_temperature=DOUBLE,
    received_at=TIMESTAMP,
    revision_id=LONG,
)


class RevisableHistory:
    """The stored readings and the history derived from them, both partitioned by country.

    A revision is upserted by appending a new version of its month, and only the latest version
    is used. The readings table, by far the larger of the two, is therefore never rewritten, and
    batches can be merged in any order with the same result.
    """

    def __init__(self, spark: SparkSession, readings_path: str, history_path: str):
        self._readings = ParquetTable(
            spark, readings_path, STORED_READINGS_SCHEMA, ("country",)
        )
        self._history = history_table(spark, history_path)

    def load(self, raw_readings: DataFrame) -> None:
        """Run a full load from raw readings, overwriting all existing readings and revisions."""
        null_revision_columns = {
            "received_at": F.lit(None).cast(TIMESTAMP),
            "revision_id": F.lit(None).cast(LONG),
        }
        self._readings.replace(
            parse_readings(raw_readings).withColumns(null_revision_columns)
        )
        by_place_year = self._readings.read().groupBy(
            *PLACE_KEY, F.year("reading_date").alias("year")
        )
        yearly_totals = by_place_year.agg(
            *(expr.alias(name) for name, expr in reading_aggregates().items())
        )
        self._history.replace(score_years(yearly_means_from_totals(yearly_totals)))

    def merge(self, raw_revisions: DataFrame) -> None:
        """Upsert a batch of revisions and rewrite the history's affected country partitions.

        Affected cities are recomputed from their readings, and the other rows in those partitions
        are copied. The merge is idempotent: after a failure at any point, rerun the same batch.
        """
        if not self._readings.exists():
            raise FileNotFoundError(
                f"no readings at {self._readings.path}; load them first"
            )
        parsed_revisions = parse_readings(raw_revisions).dropna(subset="reading_date")
        revisions = materialize(parsed_revisions.select(*STORED_READINGS_SCHEMA.names))
        self._readings.append_new(revisions, ["revision_id"])

        affected_cities = revisions.select(*CITY_KEY).distinct()
        partition_readings = self._readings.read().filter(
            self._readings.partitions_of(affected_cities)
        )
        yearly = _revised_yearly_means(
            null_safe_join(partition_readings, affected_cities, CITY_KEY, "left_semi")
        )
        unchanged_rows = null_safe_join(
            self._history.rows_beside(affected_cities),
            affected_cities,
            CITY_KEY,
            "left_anti",
        )
        refreshed = materialize(
            score_years(yearly).unionByName(unchanged_rows.dropna(subset="year"))
        )
        # Spark only overwrites partitions that receive rows, so emptied ones get a placeholder row.
        empty_partitions = affected_cities.select("country").subtract(
            refreshed.select("country").distinct()
        )
        self._history.rewrite(
            refreshed.unionByName(empty_partitions, allowMissingColumns=True)
        )

    def history(self) -> DataFrame:
        return read_history(self._history.spark, self._history.path)


def _revised_yearly_means(stored_readings: DataFrame) -> DataFrame:
    """Compute yearly means, with a month's latest revision superseding all its original readings.

    Original readings are aggregated per month, and the totals of revised months are then
    excluded. This avoids joining revisions to readings, which would shuffle every reading.
    """
    is_revision = F.col("revision_id").isNotNull()
    month = F.col("month")
    readings = stored_readings.withColumns(
        {"year": F.year("reading_date"), "month": F.month("reading_date")}
    )
    newest_first = [F.desc("received_at"), F.desc("revision_id")]
    latest_revisions = first_per_group(
        readings.filter(is_revision), [*PLACE_KEY, "year", "month"], newest_first
    )
    revised_months_mask = F.bit_or(
        F.when(is_revision, F.expr("shiftleft(1, month)")).otherwise(0)
    )

    def aggregate_current(agg_func: Callable[[Column], Column]) -> Column:
        def aggregate_where(condition: Column) -> Column:
            return F.coalesce(
                agg_func(F.when(condition, F.col("average_temperature"))), F.lit(0)
            )

        def aggregate_unrevised_month(month_number: int) -> Column:
            is_revised = F.getbit(revised_months_mask, F.lit(month_number)) == 1
            return F.when(is_revised, 0).otherwise(
                aggregate_where(~is_revision & (month == month_number))
            )

        return sum(
            map(aggregate_unrevised_month, range(1, 13)), aggregate_where(is_revision)
        )

    return yearly_means_from_totals(
        readings.filter(~is_revision)
        .unionByName(latest_revisions)
        .groupBy(*PLACE_KEY, "year")
        .agg(
            aggregate_current(F.sum).alias("temperature_sum"),
            aggregate_current(F.count).alias("months_count"),
        )
    )
