"""Tests for the query plan properties needed to scale to large and skewed inputs."""

import re
from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, format_string, lit, spark_partition_id, when

from sirenlake import session
from sirenlake.analytics import areas, distributions, time_of_day
from sirenlake.operators.ordering import with_row_number
from sirenlake.operators.star import StarSchema
from sirenlake.plans import la, merges, nyc
from sirenlake.schemas import LA_RAW, NYC_RAW
from sirenlake.sources.store import Snapshot
from sirenlake.streaming import ingest
from tests.comparison import get_physical_plan


def test_period_means_prune_columns_push_down_filters_and_shuffle_once(
    spark, empty_tables
):
    plan = get_physical_plan(time_of_day.avg_response_by_period(spark, empty_tables))
    assert "EqualTo(incident_classification_group,Structural Fires)" in plan
    assert re.search(r"ReadSchema: (.*)", plan)[1].count(":string") == 4
    assert plan.count("hashpartitioning") == 1


def test_row_numbering_avoids_single_partition(spark):
    assert "SinglePartition" not in get_physical_plan(
        with_row_number(spark.range(100_000), ["id"], "number")
    )


@pytest.mark.parametrize(
    "query", [la.limit_before_validation, nyc.limit_after_validation]
)
def test_limits_are_applied_per_partition(spark, empty_tables, query):
    assert "TakeOrderedAndProject" in get_physical_plan(query(spark, empty_tables))


@pytest.mark.parametrize(
    "query", [areas.slowest_responses_per_area, distributions.period_stratified_sample]
)
def test_top_k_is_applied_before_shuffle(spark, empty_tables, query):
    assert re.search(
        r"row_number\(\), \d+, Partial", get_physical_plan(query(spark, empty_tables))
    )


def test_links_of_skewed_incident_are_spread_across_partitions(spark):
    incident_id = when(col("id") >= 2000, 0).otherwise(col("id")).alias("incident_id")
    links_df = spark.range(0, 40_000, 1, 8).select(incident_id, lit(1).alias("area_id"))
    joined_df = StarSchema(
        spark.range(40_000).toDF("incident_id"), links_df, areas=None
    ).linked_incidents()
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 40_000 and max(partition_sizes) <= 40_000 / 8


def count_scanned_and_shuffled_rows(df) -> tuple[int, int]:
    """Execute ``df`` and return the number of rows scanned from Parquet and the number written to shuffles."""
    df.collect()
    totals = Counter()
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        nodes += [
            node.children().apply(index) for index in range(node.children().size())
        ]
        for node_type, metric in (
            ("Scan parquet", "numOutputRows"),
            ("Exchange", "shuffleRecordsWritten"),
        ):
            totals[node_type] += (
                node.metrics().apply(metric).value()
                if node.nodeName().startswith(node_type)
                else 0
            )
    return totals["Scan parquet"], totals["Exchange"]


@pytest.mark.parametrize(
    "raw_table", [NYC_RAW, LA_RAW], ids=["versions", "distinct records"]
)
def test_small_batch_avoids_full_scan_and_shuffle_of_stored_table(
    spark, store, tmp_path, configure, monkeypatch, raw_table
):
    def ingest_batch(ids_df, first_seq):
        column_exprs = dict.fromkeys(raw_table.columns, lit(1))
        column_exprs |= {
            "seq": col("id") + first_seq,
            "incident_number": format_string("%07d", "id"),
        }
        raw_df = raw_table.conform(ids_df.withColumns(column_exprs))
        if raw_table is NYC_RAW:
            merges.merge_versions(store, raw_df)
        else:
            raw_df.write.parquet(str(tmp_path / "inbox" / str(first_seq)))
            ingest.start_distinct_records(
                str(tmp_path / "inbox"), store
            ).awaitTermination()

    def instrumented_read(snapshot, *args):
        read_metrics.append(
            count_scanned_and_shuffled_rows(original_read(snapshot, *args))
        )
        return original_read(snapshot, *args)

    n_stored = 1_200_000
    read_metrics = []
    original_read = Snapshot.read
    configure({"spark.sql.adaptive.enabled": "false"})
    ingest_batch(spark.range(n_stored), 0)
    ingest_batch(spark.range(10), n_stored)
    monkeypatch.setattr(Snapshot, "read", instrumented_read)
    ingest_batch(spark.range(n_stored - 5, n_stored + 5), 2 * n_stored)
    n_scanned, n_shuffled = map(sum, zip(*read_metrics))
    assert 0 < n_scanned < n_stored / 6 and n_shuffled < 100


def test_count_by_area_pre_aggregates_links_before_shuffle(spark, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    links_df = spark.range(0, 40_000, 1, 8).select(
        lit(0).alias("incident_id"), lit(1).alias("area_id")
    )
    areas_df = spark.sql("SELECT 1 AS area_id, 'NORTH' AS area")
    counts_df = StarSchema(
        spark.range(10).toDF("incident_id"), links_df, areas_df
    ).count_by_area()
    assert (
        count_scanned_and_shuffled_rows(counts_df)[1] < 50
        and counts_df.first().num_incidents == 40_000
    )


def test_scratch_path_is_under_configured_checkpoint_dir(spark):
    assert session.new_scratch_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_cloned_session_inherits_config_without_modifying_original(spark, configure):
    configure({"spark.sql.files.maxPartitionBytes": "1m"})
    cloned_session = session.clone_session(spark, {"spark.sql.shuffle.partitions": "3"})
    assert cloned_session.conf.get("spark.sql.files.maxPartitionBytes") == "1m"
    assert [
        s.conf.get("spark.sql.shuffle.partitions") for s in (spark, cloned_session)
    ] == ["8", "3"]
