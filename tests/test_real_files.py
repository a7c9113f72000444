"""Test the full sample extract as real CSV files through all layers and compaction. The remarks are synthetic."""

import csv
from itertools import groupby

from pyspark.sql.functions import col

from tests.compare import collect_sorted_rows
from towerlake.operators import bronze
from towerlake.plans.compaction import compact
from towerlake.queries import loads, steps
from towerlake.queries.dataset import Dataset
from towerlake.schemas import BATCH_KEY, REQUIRED_COLUMNS


def test_compaction_preserves_all_sample_values(spark, lake, data_dir):
    bronze_df = bronze.to_bronze_schema(Dataset(spark, data_dir).raw_readings())
    for increment in range(3):
        lake.bronze.append(bronze_df.filter(col("source_order") % 3 == increment))
    assert compact(lake.bronze) == lake.bronze.partitions()
    assert {
        len(lake.bronze.file_sizes(batch)) for batch in lake.bronze.partitions()
    } == {1}
    assert collect_sorted_rows(lake.bronze.read()) == collect_sorted_rows(bronze_df)
