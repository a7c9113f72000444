"""Per-tower data quality metrics and sampling of rejected rows for manual review."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    least,
    lit,
    row_number,
    when,
    xxhash64,
)

from towerlake.operators import cleaning
from towerlake.operators.joins import per_day
from towerlake.operators.verdicts import RowValidation
from towerlake.schemas import BATCH_COLUMN
from towerlake.settings import DEFAULT_SETTINGS, Settings
from towerlake.sources.scratch import materialize

# A frequent-items sketch that tracks this many towers has a count error below 0.2% of the batch size.
MAX_TRACKED_TOWERS = 1_000
# Minimum share of a batch for a tower to be reported: the 5% heavy-hitter threshold, less 0.5 points for sketch error.
HEAVY_HITTER_SHARE = 0.045


def build_tower_scorecard(
    bronze: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count each tower's kept rows, and its rejected rows by reason.

    Deduplication keeps one valid row per reading, so a distinct count gives kept and duplicate counts without ranking.
    """
    reason = col("reason")
    invalid_reasons = [name for name in cleaning.REJECT_REASONS if name != "duplicate"]
    counts = (
        cleaning.typed(bronze)
        .filter(col("tower_id").isNotNull())
        .withColumn("reason", cleaning.invalid_reason(settings))
        .groupBy("tower_id")
        .agg(
            count("*").alias("readings"),
            *(count_if(reason == name).alias(name) for name in invalid_reasons),
            count_if(reason.isNull()).alias("valid"),
            count_distinct(when(reason.isNull(), col("timestamp")), BATCH_COLUMN).alias(
                "kept"
            ),
        )
    )
    duplicate_count = col("valid") - col("kept")
    kept_pct = col("kept") * 100.0 / col("readings")
    return counts.select(
        "tower_id",
        "readings",
        *invalid_reasons,
        duplicate_count.alias("duplicate"),
        "kept",
        kept_pct.alias("kept_pct"),
    )


def find_heavy_hitter_towers(bronze: DataFrame) -> DataFrame:
    """Find towers that sent roughly 5% or more of a batch's rows, using one fixed-size sketch per batch."""
    max_heavy_hitters = int(1 / HEAVY_HITTER_SHARE) + 1
    top_towers = call_function(
        "approx_top_k", col("tower_id"), lit(max_heavy_hitters), lit(MAX_TRACKED_TOWERS)
    )
    return (
        cleaning.typed(bronze.select(BATCH_COLUMN, "tower_id"))
        .filter(col("tower_id").isNotNull())
        .groupBy(BATCH_COLUMN)
        .agg(top_towers.alias("frequent"), count("*").alias("batch_rows"))
        .select(
            BATCH_COLUMN,
            inline("frequent").alias("tower_id", "estimated_rows"),
            "batch_rows",
        )
        .filter(col("estimated_rows") >= col("batch_rows") * HEAVY_HITTER_SHARE)
    )


def get_rejection_reasons(
    bronze: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Materialize and return the ``reason`` for every rejected row, keyed by batch and ``source_order``."""
    validated = RowValidation(bronze, settings).rows()
    return materialize(
        validated.filter(col("reason").isNotNull()).select(
            BATCH_COLUMN, "source_order", "reason"
        )
    )


def sample_for_review(rejected: DataFrame, size: int = 20, seed: int = 0) -> DataFrame:
    """Return a uniform sample of up to ``size`` rejected rows per batch and reason, with sampling weights.

    The rows with the lowest hashes are selected, so the sample does not depend on partitioning or row order.

    Args:
        rejected: The quarantine table, or the output of `get_rejection_reasons`.
    """
    group_keys = [BATCH_COLUMN, "reason"]
    hash_window = Window.partitionBy(*group_keys).orderBy(
        xxhash64("source_order", BATCH_COLUMN, lit(seed)), "source_order"
    )
    sampled = rejected.withColumn("draw", row_number().over(hash_window)).filter(
        col("draw") <= size
    )
    group_sizes = rejected.groupBy(*group_keys).agg(count("*").alias("group_rows"))
    weight = col("group_rows") / least("group_rows", lit(size))
    return sampled.join(per_day(group_sizes), group_keys).select(
        "source_order", *group_keys, "group_rows", weight.alias("weight")
    )
