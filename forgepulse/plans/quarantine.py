"""Pre-load validation: parse valid lines into events and quarantine the rest with a reason."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.functions.archive_names import hourly_file_date
from forgepulse.functions.json_text import is_blank
from forgepulse.sources.events import EVENT_FIELDS, unpack_record, with_parsed_record

OK = "ok"


@dataclass(frozen=True)
class ValidationResult:
    """DataFrames that read back the valid events and quarantined lines of a validation run."""

    events: DataFrame
    quarantine: DataFrame

    def verdict_counts(self) -> DataFrame:
        """Return ``line_count`` per ``file_name`` and ``verdict``."""
        valid_lines = self.events.select("file_name", F.lit(OK).alias("verdict"))
        lines = valid_lines.union(self.quarantine.select("file_name", "verdict"))
        return lines.groupBy("file_name", "verdict").agg(
            F.count("*").alias("line_count")
        )


def with_validation_verdict(lines: DataFrame) -> DataFrame:
    """Add the event fields and the first matching ``verdict`` to (file_name, line) rows."""
    validated = with_parsed_record(lines).withColumn(
        "verdict",
        F.when(hourly_file_date(F.col("file_name")).isNull(), "bad_file_name")
        .when(is_blank(F.col("line")), "blank")
        .when(F.col("record").isNull(), "malformed")
        .when(F.col("record.created_at").isNull(), "missing_time"),
    )
    timestamp_verdict = F.when(F.col("created_at").isNull(), "bad_time").otherwise(OK)
    return unpack_record(validated).withColumn(
        "verdict", F.coalesce("verdict", timestamp_verdict)
    )


def validate_lines(lines: DataFrame, root: str) -> ValidationResult:
    """Write typed events to ``<root>/output=events`` and invalid lines to ``output=quarantine``.

    A single write produces both outputs, so each line is parsed once with no caching or shuffle.
    Quarantined lines are stored unchanged and can be reprocessed once they are fixed.
    """
    is_valid = F.col("verdict") == OK
    routed = with_validation_verdict(lines).select(
        "file_name",
        "verdict",
        F.when(~is_valid, F.col("line")).alias("line"),
        *[F.when(is_valid, F.col(name)).alias(name) for name in EVENT_FIELDS],
        F.when(is_valid, "events").otherwise("quarantine").alias("output"),
    )
    routed.write.partitionBy("output").parquet(root)

    written = lines.sparkSession.read.schema(routed.schema).parquet(root)
    return ValidationResult(
        events=written.filter("output = 'events'").select("file_name", *EVENT_FIELDS),
        quarantine=written.filter("output = 'quarantine'").select(
            "file_name", "line", "verdict"
        ),
    )
