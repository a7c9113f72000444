"""Recover quarantined readings that were rejected only because of formatting errors."""

from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    left,
    lit,
    regexp_replace,
    size,
    substring,
    translate,
    unix_date,
    when,
)

from towerlake import tasks
from towerlake.functions import utc
from towerlake.operators import cleaning
from towerlake.operators.joins import broadcast_if_small
from towerlake.plans import stages
from towerlake.schemas import BATCH_COLUMN, BATCH_KEY
from towerlake.settings import DEFAULT_SETTINGS, Settings
from towerlake.sources.lake import Lake
from towerlake.sources.scratch import intermediate_tables, materialize
from towerlake.sources.tables import collect_batch_dates

_ISO_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"
_ROW_KEY = [BATCH_COLUMN, "source_order"]


def recover_quarantined_rows(
    lake: Lake,
    dates: Iterable[date] | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    now: datetime | None = None,
) -> list[date]:
    """Move rows that are valid after `repair_rows` to silver, rebuild gold, and return the affected batch dates.

    Existing silver readings are never overwritten. Rows are deleted from quarantine last, so a retry completes a failed
    run and further runs are no-ops. Quality reports are not updated and still describe the batch as delivered.
    """
    quarantined_df = lake.quarantine.read(dates)
    quarantined_count = quarantined_df.count()
    with intermediate_tables():
        unparsed_df = tasks.with_small_shuffle_partitions(
            quarantined_df, quarantined_count
        ).filter(col("reason") == "null_value")
        repaired_df = repair_rows(unparsed_df.drop("reason", "kept_source_order"))
        candidates_df = materialize(
            cleaning.deduplicate_readings(cleaning.valid_rows(repaired_df, settings))
        )
        keys_df = broadcast_if_small(candidates_df.select(*BATCH_KEY))
        batch_dates = collect_batch_dates(candidates_df)
        existing_df = lake.silver.read(batch_dates).join(
            keys_df, list(BATCH_KEY), "semi"
        )
        existing_df = existing_df.select(
            *BATCH_KEY, col("source_order").alias("held_order")
        )
        is_new = col("held_order").isNull()
        # If there are too many keys to broadcast, this job shuffles every silver row in their batches.
        shuffle_row_count = quarantined_count + sum(
            lake.silver.row_counts(batch_dates).values()
        )
        recovered_df = tasks.with_small_shuffle_partitions(
            candidates_df, shuffle_row_count
        ).join(existing_df, list(BATCH_KEY), "left")
        recovered_df = materialize(
            recovered_df.filter(is_new | (col("held_order") == col("source_order")))
        )
        if affected_dates := collect_batch_dates(recovered_df):
            lake.silver.append(recovered_df.filter(is_new))
            stages.build_gold_hourly(lake, affected_dates, now)
            stages.build_gold_daily(lake, affected_dates, now, settings)
            recovered_keys_df = broadcast_if_small(recovered_df.select(*_ROW_KEY))
            lake.quarantine.rewrite(
                affected_dates,
                lambda df: tasks.with_small_shuffle_partitions(
                    df, quarantined_count
                ).join(recovered_keys_df, _ROW_KEY, "anti"),
            )
    return affected_dates


def repair_rows(raw_df: DataFrame) -> DataFrame:
    """Fix known formatting errors and return only the changed rows, listing the fixed columns in ``repaired_columns``.

    Strips the ``T`` prefix from tower IDs and the unit suffix from signals and volumes, parses ISO timestamps as UTC,
    and replaces the Unicode minus sign in signals with a hyphen.
    """
    repairs = {
        "tower_id": regexp_replace("tower_id", r"\AT", ""),
        "timestamp": coalesce(
            _iso_to_epoch_seconds(col("timestamp")).cast("string"), "timestamp"
        ),
        "signal_strength": translate(
            regexp_replace("signal_strength", r"dBm\z", ""), "−", "-"
        ),
        "data_volume_mb": regexp_replace("data_volume_mb", r"MB\z", ""),
    }
    repaired_columns = array_compact(
        array(*(when(expr != col(name), name) for name, expr in repairs.items()))
    )
    return raw_df.withColumns({**repairs, "repaired_columns": repaired_columns}).filter(
        size("repaired_columns") > 0
    )


def _iso_to_epoch_seconds(text: Column) -> Column:
    hours, minutes, seconds = (
        substring(text, start, 2).try_cast("bigint") for start in (12, 15, 18)
    )
    days = unix_date(left(text, lit(10)).try_cast("date")).cast("bigint")
    return when(
        text.rlike(_ISO_TIMESTAMP_PATTERN),
        days * utc.SECONDS_PER_DAY + hours * 3600 + minutes * 60 + seconds,
    )
