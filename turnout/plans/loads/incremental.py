"""Incrementally maintain a summary by ZIP and year as loads and corrections arrive.

State is stored in two tables. `counted_incidents` holds each incident's current version and the
version it replaced. `zip_year_sums` holds exact sums and is updated from the first table one batch
at a time, by adding new versions and retracting replaced ones. A failure between the two writes
loses no data, because the next run first applies any pending batches to the sums.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, struct

from turnout.catalog import job
from turnout.functions import clock
from turnout.functions.moments import EXACT_DECIMAL_TYPE, Moments
from turnout.operators.cleaning import filter_positive, filter_not_null
from turnout.operators.times import DURATIONS, with_durations
from turnout.plans.loads.revisions import VERSIONED_COLUMNS
from turnout.sources.intake import BATCHES, IngestionLedger
from turnout.sources.layouts import SF, City
from turnout.sources.stored import KeyedTable, key_range_partition_expr
from turnout.sources.tables import read_source, table_location
from turnout.workspace import resolve_output_folder

# Fields of the version struct, in comparison order.
_VERSION_COLUMN_TYPES = {
    "loaded_at": "timestamp_ntz",
    "cleared_at": "bigint",
    "arrival_at": "bigint",
    "alarm_at": "bigint",
    "zipcode": "string",
}
_GROUP_KEYS = ["zipcode", "year"]
_SUM_COLUMNS = [
    f"{prefix}_{duration}" for duration in DURATIONS for prefix in ("total", "squares")
]


class IncrementalZipSummary:
    """An incrementally maintained summary by ZIP and year, persisted under one folder."""

    def __init__(self, spark: SparkSession, folder: str, city: City) -> None:
        self.spark = spark
        self.city = city
        self.intake = IngestionLedger(spark, f"{folder}/counted_files")
        version_type = f"struct<{', '.join(f'{name}: {data_type}' for name, data_type in _VERSION_COLUMN_TYPES.items())}>"
        self.counted = KeyedTable(
            spark,
            f"{folder}/counted_incidents",
            f"incident_id bigint, version {version_type}, replaced {version_type}",
            ["incident_id"],
            zone=key_range_partition_expr("incident_id"),
        )
        sums_ddl = ", ".join(f"{name} {EXACT_DECIMAL_TYPE}" for name in _SUM_COLUMNS)
        self.sums = KeyedTable(
            spark,
            f"{folder}/zip_year_sums",
            f"zipcode string, year int, incident_count bigint, {sums_ddl}",
            _GROUP_KEYS,
        )

    def apply_loads(self, location: str, batches: int = BATCHES) -> None:
        """Apply the files at `location` that are new since the last run, in load order.

        Handles loads that are split across files, duplicated or older than those already applied.
        """

        def parse(df: DataFrame) -> DataFrame:
            parsed = with_durations(filter_not_null(df, ["incident_id"]), self.city)
            return parsed.select("incident_id", *_VERSION_COLUMN_TYPES)

        self._advance_sums()
        scan = partial(
            read_source, self.spark, location, self.city.incidents, VERSIONED_COLUMNS
        )
        committed_ids = self.counted.batch_ids()
        for batch_id, batch in self.intake.pending_batches(
            location, scan, parse, committed_ids, batches
        ):
            self.counted.upsert(self._newer_versions(batch), batch_id)
            self._advance_sums()

    def read(self) -> DataFrame:
        """Return each duration's mean and stddev, and the incident count, per ZIP and year."""
        statistics: list[Column] = []
        for duration in DURATIONS:
            moments = Moments(
                "incident_count", f"total_{duration}", f"squares_{duration}"
            )
            statistics.append(moments.mean().alias(f"mean_{duration}"))
            statistics.append(moments.stddev().alias(f"stddev_{duration}"))
        groups = self.sums.read().filter("incident_count > 0")
        return groups.select(*_GROUP_KEYS, *statistics, "incident_count")

    def _newer_versions(self, batch: DataFrame) -> DataFrame:
        """Return each incident's latest version in the batch, if newer than any stored version."""
        stored = self.counted.read(matching=batch.select("incident_id").distinct())
        return (
            batch.groupBy("incident_id")
            .agg(F.max(struct(*_VERSION_COLUMN_TYPES)).alias("version"))
            .join(
                stored.selectExpr("incident_id", "version AS replaced"),
                "incident_id",
                "left",
            )
            .filter("replaced IS NULL OR version > replaced")
        )

    def _advance_sums(self) -> None:
        last_applied_id = max(self.sums.batch_ids(), default=-1)
        for batch_id in [i for i in self.counted.batch_ids() if i > last_applied_id]:
            deltas = _compute_aggregate_deltas(
                self.counted.changes.read_batches([batch_id])
            )
            updated = (
                deltas.unionByName(self.sums.read(), allowMissingColumns=True)
                .groupBy(*_GROUP_KEYS)
                .agg(
                    *(
                        F.sum(name).alias(name)
                        for name in ["changes", "incident_count", *_SUM_COLUMNS]
                    )
                )
            )
            self.sums.upsert(updated.filter("changes > 0").drop("changes"), batch_id)


def _compute_aggregate_deltas(changes: DataFrame) -> DataFrame:
    """Compute each group's net change in sums, adding new versions and retracting replaced ones."""
    signed_versions = changes.selectExpr(
        "stack(2, 1, version, -1, replaced) AS (sign, v)"
    ).select(
        "sign",
        "v.zipcode",
        clock.year_of("v.alarm_at").alias("year"),
        clock.elapsed_seconds("v.alarm_at", "v.arrival_at").alias("response_s"),
        clock.elapsed_seconds("v.arrival_at", "v.cleared_at").alias("handling_s"),
    )
    sum_exprs = []
    for duration in DURATIONS:
        moments = Moments.weighted(duration, "sign")
        sum_exprs.append(expr(f"{moments.total} AS total_{duration}"))
        sum_exprs.append(expr(f"{moments.squares} AS squares_{duration}"))
    return (
        filter_positive(filter_not_null(signed_versions, ["zipcode"]), DURATIONS)
        .groupBy(*_GROUP_KEYS)
        .agg(
            count("*").alias("changes"),
            F.sum("sign").alias("incident_count"),
            *sum_exprs,
        )
    )


@job
def zip_summary_incremental(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply new loads to San Francisco's stored summary by ZIP and year."""
    summary = IncrementalZipSummary(spark, resolve_output_folder(spark, output_dir), SF)
    summary.apply_loads(table_location(spark, data_dir, SF.incidents))
    return summary.read()
