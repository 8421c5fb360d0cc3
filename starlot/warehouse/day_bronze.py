"""Bronze ingestion with row count reconciliation, for sources tracked only by date code."""

import json
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_if, lit, mode, unix_date, when

from starlot.errors import ReconciliationError
from starlot.functions.dates import date_code_number
from starlot.functions.sales import sale_date
from starlot.schemas import INT, SALE_FIELDS_SCHEMA, TEXT, struct_of
from starlot.sources.folders import overwrite_folder, read_folder
from starlot.sources.scratch import stage, staging_scope
from starlot.warehouse.bronze import EXTRACTION, DateCodeBronze

# Sale dates are often off by a day or two, so allow a code to be this many days ahead of its date.
TOLERATED_DAYS = 3


class RowCounts(NamedTuple):
    """Source row counts by outcome. `skipped` rows belong to days loaded by an earlier run."""

    landed: int
    quarantined: int
    skipped: int


class DayBronze(DateCodeBronze):
    """Ingests days above the watermark, quarantines invalid date codes and counts skipped rows.

    Codes increase by at most one per day, so the offset between a code and its date is nearly
    constant. The first run stores the most common offset with the watermark, as `usual_lead`. The
    watermark advances only to the highest code that is consistent with some row's sale date, so one
    mistyped code cannot cause all earlier days to be skipped. Rows above the new watermark are
    quarantined as 'unconfirmed_code' and re-evaluated by the next run.
    """

    marks_schema = struct_of(high_code=INT, usual_lead=INT)

    def __init__(self, spark: SparkSession, location: str, quarantine: str):
        super().__init__(spark, location, SALE_FIELDS_SCHEMA)
        self._quarantine = quarantine

    def counts(self, run: int) -> RowCounts:
        """Return the row counts of a completed extraction."""
        return RowCounts(**json.loads(self._receipt(run).read_text()))

    def quarantined(self, run: int) -> DataFrame:
        """Return the rows quarantined by an extraction, with their `reason`."""
        schema = struct_of(self.schema, reason=TEXT)
        return read_folder(self.spark, f"{self._quarantine}/{EXTRACTION}={run}", schema)

    @staging_scope()
    def _land(self, source_df: DataFrame, watermarks_df: DataFrame, run: int) -> str:
        date_code = date_code_number("date_id")
        is_loaded_day = coalesce(
            date_code <= self._high_code(watermarks_df), lit(False)
        )
        new_df = stage(source_df.filter(~is_loaded_day))
        next_watermarks_df = overwrite_folder(
            self._next_marks(new_df), self._bounds_folder(run)
        )
        is_unconfirmed = date_code > self._high_code(next_watermarks_df)
        reason = when(date_code.isNull(), "unreadable_code").when(
            is_unconfirmed, "unconfirmed_code"
        )
        landed_df = overwrite_folder(
            new_df.filter(reason.isNull()), self._folder(run).location
        )
        quarantined_df = new_df.withColumn("reason", reason).dropna(subset="reason")
        quarantined_df = overwrite_folder(
            quarantined_df, f"{self._quarantine}/{EXTRACTION}={run}"
        )

        source_count, skipped_count = source_df.agg(
            count("*"), count_if(is_loaded_day)
        ).first()
        counts = RowCounts(landed_df.count(), quarantined_df.count(), skipped_count)
        if sum(counts) != source_count:
            raise ReconciliationError(
                f"the source has {source_count} rows, but {counts} were seen"
            )
        return json.dumps(counts._asdict())

    def _next_marks(self, new_df: DataFrame) -> DataFrame:
        (expected_offset,) = self.marks.read().agg(F.max("usual_lead")).first()
        if expected_offset is None:
            (expected_offset,) = new_df.agg(
                mode(_date_code_offset(), deterministic=True)
            ).first()
        if expected_offset is not None:
            new_df = new_df.filter(
                _date_code_offset() <= expected_offset + TOLERATED_DAYS
            )
        return (
            super()
            ._next_marks(new_df)
            .withColumn("usual_lead", lit(expected_offset).cast(INT))
        )


def _date_code_offset() -> Column:
    return date_code_number("date_id") - unix_date(sale_date())
