"""Test that partitioned and unpartitioned input tables produce the same results."""

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, physical_plan, collect_rows
from wardlight.functions.clock import utc_date
from wardlight.plans.catalog import QUERIES
from wardlight.sources.tables import read_table


@pytest.fixture(scope="module")
def partitioned_dir(spark, awkward_dir, tmp_path_factory):
    """Write the alerts partitioned by ``day`` (not in the table schema) and ``rule`` (in the schema)."""
    data_dir = tmp_path_factory.mktemp("partitioned")
    alerts_df = read_table(spark, awkward_dir, "alerts").withColumn(
        "day", utc_date("detected_at")
    )
    alerts_df.write.partitionBy("day", "rule").parquet(f"{data_dir}/alerts.parquet")
    return str(data_dir)


@pytest.mark.parametrize("name", ["alert_volume_rollup", "alert_routing"])
def test_batch_and_streaming_queries_read_partition_columns(
    spark, awkward_dir, partitioned_dir, name
):
    assert_same_rows(
        collect_rows(QUERIES[name](spark, partitioned_dir)),
        collect_rows(QUERIES[name](spark, awkward_dir)),
    )


def test_partitions_are_pruned(spark, partitioned_dir):
    falls_df = read_table(spark, partitioned_dir, "alerts").filter(
        F.col("rule") == "FALL_DETECTED"
    )
    assert (
        "FALL_DETECTED"
        in physical_plan(falls_df).partition("PartitionFilters:")[2].splitlines()[0]
    )
