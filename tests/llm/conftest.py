import pytest

COALESCE_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.enabled"


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing, since a single shuffle partition would hide ordering and aggregation bugs."""
    spark.conf.set(COALESCE_PARTITIONS_KEY, "false")
    yield
    spark.conf.unset(COALESCE_PARTITIONS_KEY)
