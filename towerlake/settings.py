"""Thresholds for validation, anomaly detection and freshness checks."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Settings:
    """Thresholds for cleaning and data quality checks.

    Attributes:
        min_signal: Minimum valid signal strength in dBm, inclusive.
        max_signal: Maximum valid signal strength in dBm, inclusive.
        null_threshold_pct: Warn when a required column's null percentage is strictly above this value.
        iqr_multiplier: The outlier threshold is this many interquartile ranges above the third quartile.
        max_lag_days: A batch is stale when its latest reading is more than this many days old.
        anomaly_sample_size: Number of volume anomalies to include per batch in a quality report.
    """

    min_signal: float = -150.0
    max_signal: float = 50.0
    null_threshold_pct: float = 5.0
    iqr_multiplier: float = 3.0
    max_lag_days: int = 1
    anomaly_sample_size: int = 5

    def __post_init__(self) -> None:
        if not self.min_signal <= self.max_signal:
            raise ValueError(
                f"min_signal {self.min_signal} must not exceed max_signal {self.max_signal}"
            )
        for name in (
            "null_threshold_pct",
            "iqr_multiplier",
            "max_lag_days",
            "anomaly_sample_size",
        ):
            if not getattr(self, name) >= 0:
                raise ValueError(f"{name} must not be negative")


DEFAULT_SETTINGS = Settings()
