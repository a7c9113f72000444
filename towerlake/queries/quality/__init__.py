"""Data quality queries on files, batches and towers."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from towerlake.operators import cleaning, gold
from towerlake.plans import gate, quality_records
from towerlake.quality import batches, columns, drift, files, outliers, report, senders
from towerlake.quality.tables import TableCheck
from towerlake.queries.dataset import Dataset
from towerlake.schemas import BATCH_COLUMN, REQUIRED_COLUMNS
from towerlake.settings import Settings
from towerlake.sources.lake import Lake


def audit_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expected file for each run request, and whether it exists and is non-empty.

    This distinguishes a mistyped date from an undelivered file before any load starts.
    """
    dataset = Dataset(spark, data_dir)
    return files.audit_requests(dataset.run_requests(), dataset.landing_files())


def dq_filename_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every landing file's name against the daily file pattern.

    A misnamed file is never loaded, so it has to be caught here.
    """
    return files.check_file_names(Dataset(spark, data_dir).landing_files())


def dq_missing_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the required columns missing from each daily file's header.

    A file with missing columns is ingested, but cannot be cleaned.
    """
    return files.check_headers(Dataset(spark, data_dir).landing_files())


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema changes between consecutive daily files.

    Each file is parsed using its own header, so upstream schema drift would otherwise go undetected.
    """
    return files.detect_schema_drift(Dataset(spark, data_dir).landing_files())


def malformed_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the blank lines, short lines, overlong lines and repeated headers in each daily file.

    The position of the first malformed line shows where to look in the export.
    """
    return files.count_malformed_lines(Dataset(spark, data_dir).landing())


def dq_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all checks on each requested day's file and return one quality gate result per day.

    A missing, empty or incomplete file fails the gate. Unparseable values, high null rates and stale data only warn.
    """
    dataset = Dataset(spark, data_dir)
    return gate.run_quality_gate(
        Lake.fresh(spark),
        dataset.landing(),
        files.get_requested_dates(dataset.run_requests()),
    ).verdicts


def dq_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each batch's quality report, and return its counts and the positions of its first volume anomalies."""
    return report.summarize_reports(
        quality_records.write_quality_reports(
            Lake.fresh(spark), _read_raw_readings(spark, data_dir)
        )
    )


def dq_metrics_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each batch's quality metrics and return their change from the previous batch.

    A sudden jump indicates a change at the source even when no threshold is crossed.
    """
    return batches.compute_metric_trend(
        quality_records.write_quality_metrics(
            Lake.fresh(spark), _read_raw_readings(spark, data_dir)
        )
    )


def quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every rejected row with its raw values and rejection reason, and return the stored rows.

    Every bronze row ends up in either silver or quarantine, so none is silently dropped.
    """
    quarantined = quality_records.write_quarantine(
        Lake.fresh(spark), _read_raw_readings(spark, data_dir)
    )
    return quarantined.select(
        "source_order", BATCH_COLUMN, "reason", "kept_source_order", *REQUIRED_COLUMNS
    )


def quarantine_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a uniform, deterministic sample of up to twenty rejected rows per batch and reason.

    The sample is small enough for manual review, and its weights extrapolate the findings to all rejected rows.
    """
    return senders.sample_for_review(
        senders.get_rejection_reasons(_read_raw_readings(spark, data_dir))
    )


def dq_null_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the null rate of each required column per batch, after casting."""
    return columns.compute_null_rates(_read_raw_readings(spark, data_dir))


def dq_null_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null rates, with a warning for those above 5%."""
    return columns.check_null_rates(_read_raw_readings(spark, data_dir))


def dq_type_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report values that are present but cannot be parsed, per batch and numeric column.

    These indicate a format error at the source, whereas plain nulls indicate missing data.
    """
    return columns.check_type_conformance(_read_raw_readings(spark, data_dir))


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw string values of each required column per batch.

    This exposes padding, placeholders and overlong strings that casting would hide.
    """
    return columns.profile_raw_text(_read_raw_readings(spark, data_dir))


def region_spelling_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every raw region spelling with its normalized value.

    A misspelt region passes validation and is aggregated separately, so it has to be caught here.
    """
    return columns.profile_region_spellings(_read_raw_readings(spark, data_dir))


def dq_signal_out_of_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null or out-of-range signal values per batch."""
    signals = cleaning.typed(
        _read_raw_readings(spark, data_dir).select(BATCH_COLUMN, "signal_strength")
    )
    return signals.groupBy(BATCH_COLUMN).agg(batches.out_of_range_signal_count())


def dq_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of each batch's rows that remain after cleaning."""
    return batches.compute_quality_scores(
        batches.row_counts(_read_raw_readings(spark, data_dir))
    )


def dq_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each batch's readings are fresh or stale.

    A collector that resends old data delivers a file that passes every other check.
    """
    return batches.check_freshness(_read_raw_readings(spark, data_dir))


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each batch's duplicate readings, and how many of them have conflicting values.

    Deduplication keeps the first occurrence, a choice that only matters when the duplicates conflict.
    """
    return batches.count_duplicates(_read_raw_readings(spark, data_dir))


def reconcile_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each batch's row counts and data volume (MB) from bronze to gold.

    The categories sum to the bronze row count, so any discrepancy between layers can be explained.
    """
    return batches.reconcile_batches(_read_raw_readings(spark, data_dir))


def gold_region_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the regions in each batch's hourly gold, and the known regions that are missing.

    An entire region can be missing from a file even when every row is valid.
    """
    silver = Dataset(spark, data_dir).reading_history()
    return batches.check_region_coverage(gold.aggregate_hourly(silver), silver)


def dq_iqr_fence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each batch's exact volume quartiles and IQR outlier fence."""
    return outliers.compute_batch_fences(_read_raw_readings(spark, data_dir))


def approx_iqr_fence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each batch's volume quartiles and IQR outlier fence in a single pass.

    This is the cheaper option when an approximate fence is enough.
    """
    return outliers.estimate_batch_fences(_read_raw_readings(spark, data_dir))


def dq_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows whose volume is null, negative or above their batch's IQR fence.

    High volumes are valid and stay in silver; they are listed here for manual review.
    """
    input_columns = ("source_order", BATCH_COLUMN, "tower_id", "data_volume_mb")
    return outliers.find_volume_anomalies(
        _read_raw_readings(spark, data_dir).select(*input_columns)
    ).select(*input_columns, "kind", "upper_fence")


def dq_anomaly_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five volume anomalies in each batch's file as full, typed rows."""
    sample = outliers.sample_anomalies(_read_raw_readings(spark, data_dir))
    return sample.select(
        BATCH_COLUMN, "position", "source_order", *REQUIRED_COLUMNS, "kind"
    )


def iterative_fence_trimming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batch's traffic after iteratively trimming outliers until the IQR fence converges.

    Outliers inflate the fence used to detect them, so a single pass misses some.
    """
    return outliers.trim_to_fence(
        cleaning.silver_rows(_read_raw_readings(spark, data_dir).drop("region"))
    )


def signal_drift_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift of each new batch's signal distribution from the historical baseline.

    A miscalibration shifts all signals slightly while leaving each within the valid range.
    """
    dataset = Dataset(spark, data_dir)
    raw = dataset.raw_readings()
    drift_metrics = drift.compute_signal_drift(
        cleaning.silver_rows(raw.drop("region")), dataset.reading_history()
    )
    return batches.fill_missing_batches(drift_metrics, raw).fillna({"readings": 0})


def tower_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each tower's kept rows, and its rejected rows by reason.

    This shows which towers' equipment to inspect first.
    """
    return senders.build_tower_scorecard(_read_raw_readings(spark, data_dir))


def approx_flooding_towers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter towers that account for a disproportionate share of a batch's rows.

    A frequent-items sketch avoids keeping a counter for every tower.
    """
    return senders.find_heavy_hitter_towers(_read_raw_readings(spark, data_dir))


def dq_named_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing columns, null rates and outliers for two tables, each with its own columns and thresholds.

    The checks used for daily files also apply to any other table.
    """
    dataset = Dataset(spark, data_dir)
    checks = {
        "events": TableCheck(
            dataset.events(),
            required=("user_id", "event_type", "value", "Props", "region"),
            outlier_column="value",
            settings=Settings(iqr_multiplier=1.5, null_threshold_pct=1),
        ),
        "reading_history": TableCheck(
            dataset.reading_history(),
            ("tower_id", "event_time", "data_volume_mb", "hour"),
            outlier_column="data_volume_mb",
        ),
    }
    reports = (
        check.report().select(lit(name).alias("table_name"), "*")
        for name, check in checks.items()
    )
    return reduce(DataFrame.unionByName, reports)


def _read_raw_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).raw_readings()
