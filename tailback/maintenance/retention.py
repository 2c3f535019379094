"""An archive that keeps recent observations as raw rows and rolls up older ones into hourly summaries."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, try_divide, when

from tailback.functions.times import HOUR, floor_time, utc_date
from tailback.functions.traffic import has_valid_speed, is_slow
from tailback.operators.groups import union_by_name
from tailback.schemas import (
    COMMUNE,
    DATE,
    DOUBLE,
    LONG,
    OBSERVATION,
    STREET,
    STRING,
    schema_of,
)
from tailback.sinks.tables import AppendTable, CommitsByPart

# Aggregate columns of a summary row; null in raw rows.
_TOTALS_SCHEMA = schema_of(observations=LONG, slow=LONG, speeds=LONG, speed_sum=DOUBLE)
# Tag prefix for a commit whose day partitions supersede the same partitions in all earlier commits.
_REWRITTEN = "rewritten"


class TieredArchive:
    """Observations from both topics, partitioned by day, with a ``tier`` of 'raw' or 'summary'.

    Each retention run rewrites only the affected partitions in a single commit, so every observation
    is counted exactly once even if the run is interrupted.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = AppendTable(
            spark,
            path,
            schema_of(OBSERVATION, _TOTALS_SCHEMA, tier=STRING, utc_day=DATE),
            ["utc_day"],
        )

    def add(self, observations: DataFrame, tag: str) -> None:
        """Append raw observations. Idempotent for a given ``tag``."""
        if not self._table.find(f"added-{tag}"):
            metadata_columns = {"tier": lit("raw"), "utc_day": utc_date("timestamp")}
            self._table.append(
                observations.withColumns(metadata_columns), f"added-{tag}"
            )

    def retain(self, keep_from: date) -> None:
        """Roll up days before ``keep_from`` and compact days with new data. Rows with a null timestamp stay raw."""
        partitions = self._current_parts()
        is_expired = col("utc_day") < keep_from
        expired_days = (
            self.read()
            .filter(is_expired & (col("tier") == "raw"))
            .select(col("utc_day").cast("string"))
        )
        days_to_rewrite = {day for (day,) in expired_days.distinct().collect()}
        days_to_rewrite |= {
            day
            for day, commits in partitions.items()
            if not commits[-1].tag.startswith(_REWRITTEN)
        }
        if not days_to_rewrite:
            return
        df = self._table.read_parts({day: partitions[day] for day in days_to_rewrite})
        hour = floor_time("timestamp", HOUR).alias("timestamp")
        summaries = (
            df.filter(is_expired)
            .groupBy("utc_day", "topic", *STREET, "typealert", hour)
            .agg(*_summary_aggregates())
        )
        retained = union_by_name(
            df.filter(~is_expired | is_expired.isNull()),
            summaries.withColumn("tier", lit("summary")),
        )
        self._table.append(
            retained.hint("rebalance", "utc_day"),
            f"{_REWRITTEN}-{self._table.next_number()}",
        )

    def read(self) -> DataFrame:
        return self._table.read_parts(self._current_parts()).drop("commit")

    def daily_totals(self) -> DataFrame:
        """Return stored row counts and observation metrics per kind, commune, day and tier."""
        keys = ["kind", *COMMUNE, "utc_day", "tier"]
        df = self.read().withColumnRenamed("topic", "kind")
        totals = df.groupBy(keys).agg(
            count("*").alias("stored_rows"), *_summary_aggregates()
        )
        mean_speed = try_divide("speed_sum", "speeds").alias("mean_speed")
        return totals.select(*keys, "stored_rows", "observations", "slow", mean_speed)

    def obsolete_folders(self) -> list[str]:
        """Return the folders superseded by retention runs. Delete them only once no reader is using them."""
        current = self._current_parts()
        return self._table.paths_of(
            {
                day: commits[: -len(current[day])]
                for day, commits in self._table.parts().items()
            }
        )

    def _current_parts(self) -> CommitsByPart:
        current = {}
        for day, commits in self._table.parts().items():
            rewrite_indices = [
                index
                for index, commit in enumerate(commits)
                if commit.tag.startswith(_REWRITTEN)
            ]
            current[day] = commits[max(rewrite_indices, default=0) :]
        return current


def _summary_aggregates() -> list[Column]:
    """Build aggregate expressions that work on any mix of raw and summary rows."""
    raw_row_values = {
        "observations": lit(1),
        "slow": is_slow().cast("int"),
        "speeds": has_valid_speed().cast("int"),
        "speed_sum": when(has_valid_speed(), col("speedkmh")),
    }
    return [
        F.sum(coalesce(name, raw_value, lit(0))).alias(name)
        for name, raw_value in raw_row_values.items()
    ]
