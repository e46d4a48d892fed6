"""Tests for the physical plan properties that jobs rely on to scale."""

import re

import pytest
from pyspark.sql import functions as F

from tarnhouse.jobs.events.stages import summarize_stages
from tarnhouse.jobs.events.tasks import estimate_run_times
from tarnhouse.jobs.logs.entries import assemble_entries, count_root_causes
from tarnhouse.jobs.staff.ages import compute_mean_ages
from tarnhouse.jobs.staff.feed import get_latest_changes
from tarnhouse.jobs.text.frequency import top_words
from tarnhouse.jobs.text.vocabulary import summarize_vocabularies
from tarnhouse.operators import changes
from tarnhouse.operators.joins import filter_by_key_ranges
from tarnhouse.plans.order_ranking import ORDER_RANKING_STEPS
from tarnhouse.sources.datasets import REPARTITION_SETTING, load, load_for_parsing
from tarnhouse.streaming.staff import ChangePromotion
from tarnhouse.tables import Delivery
from tarnhouse.workspace import materialize
from tests.comparison import get_final_plan


@pytest.fixture
def as_if_large(settings):
    """Simulate large inputs by disabling auto-broadcast and lowering the AQE skew thresholds."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        }
    )


def test_top_words_reads_one_column_with_one_shuffle_and_no_global_sort(
    spark, data_dir
):
    plan = get_final_plan(top_words(load(spark, data_dir, "book_lines")))
    assert plan.count("Exchange ") == 1
    assert (
        "TakeOrderedAndProject" in plan and "ReadSchema: struct<value:string>" in plan
    )


def test_mean_ages_prunes_unused_columns(spark, data_dir):
    plan = get_final_plan(compute_mean_ages(load(spark, data_dir, "employees")))
    assert "ReadSchema: struct<department:string,age:int>" in plan


def test_events_are_parsed_once_before_any_shuffle(spark, data_dir):
    plan = get_final_plan(summarize_stages(load(spark, data_dir, "event_log_lines")))
    assert plan.count("from_json") == 1
    assert plan.rindex("Exchange ") < plan.index("from_json")


@pytest.mark.parametrize(
    ("job", "dataset"),
    [
        (assemble_entries, "service_log_lines"),
        (count_root_causes, "service_log_lines"),
        (summarize_vocabularies, "book_lines"),
    ],
)
def test_reused_text_input_is_scanned_once(spark, data_dir, job, dataset):
    assert get_final_plan(job(load(spark, data_dir, dataset))).count("FileScan") == 1


def test_key_range_filter_prunes_row_groups(spark, settings):
    settings({"spark.sql.adaptive.enabled": "false"})
    materialized_df = materialize(spark.range(1000, numPartitions=10))
    filtered_df = filter_by_key_ranges(materialized_df, spark.range(420, 430), ["id"])
    assert len(filtered_df.collect()) == 10
    scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() == 100


@pytest.mark.parametrize("keys", [[], [None], [5, 990], [5, *range(900, 1000, 2)]])
def test_key_range_filter_retains_all_keys_and_skips_gap_after_outlier(
    spark, frame, keys
):
    filtered_df = filter_by_key_ranges(
        spark.range(1000), frame("id bigint", *zip(keys)), ["id"]
    )
    retained_ids = {row.id for row in filtered_df.collect()}
    assert set(keys) - {None} <= retained_ids <= {5, *range(900, 1000)}


def test_repartition_setting_balances_duplicate_lines_across_partitions(
    spark, tmp_path, settings
):
    settings({REPARTITION_SETTING: "true"})
    duplicates_df = spark.range(16_000, numPartitions=1).selectExpr("-1L AS line_no")
    unique_df = spark.range(4_000, numPartitions=8)
    duplicates_df.union(unique_df).write.parquet(f"{tmp_path}/audit_log_lines.parquet")
    lines_df = load_for_parsing(spark, str(tmp_path), "audit_log_lines")
    partition_sizes = [
        n for _, n in lines_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 20_000
    assert max(partition_sizes) < 2 * 20_000 / spark.sparkContext.defaultParallelism


def test_load_for_parsing_does_not_shuffle_by_default(spark, tmp_path):
    spark.range(4_000).toDF("line_no").write.parquet(
        f"{tmp_path}/audit_log_lines.parquet"
    )
    assert "Exchange" not in get_final_plan(
        load_for_parsing(spark, str(tmp_path), "audit_log_lines")
    )


def test_latest_changes_applies_window_group_limit_before_shuffle(spark, data_dir):
    plan = get_final_plan(get_latest_changes(load(spark, data_dir, "employee_changes")))
    assert re.search("WindowGroupLimit .* Partial", plan)


def test_order_ranking_applies_window_group_limit_before_shuffle(lake, frame):
    lake.create_layers()
    schema = "n_nationkey int, n_name string, c_custkey bigint, amount int"
    lake.save("com.orders", frame(schema, (0, "North", 1, 1), (0, "North", 2, 1)))
    plan = get_final_plan(lake.sql(ORDER_RANKING_STEPS[-1].sql, {"customers": 10}))
    assert re.search("WindowGroupLimit .* Partial", plan)


def test_application_name_join_splits_skewed_partitions(spark, data_dir, as_if_large):
    skewed_app_id = F.when(F.col("line_no") > 40, "busy").otherwise(F.col("app_id"))
    lines_df = load(spark, data_dir, "event_log_lines").withColumn(
        "app_id", skewed_app_id
    )
    assert "skew=true" in get_final_plan(estimate_run_times(lines_df))


def test_region_join_splits_skewed_partitions_before_writing_changes(
    spark, lake, data_root, as_if_large, monkeypatch
):
    job = ChangePromotion(lake, load(spark, f"{data_root}/sf0.01", "region_rows"))
    plans = []
    monkeypatch.setattr(
        job.accepted, "_append", lambda df: plans.append(get_final_plan(df))
    )
    changes_df = load(spark, f"{data_root}/sf0.1", "employee_changes")
    skewed_region_id = F.when(F.col("change_id") % 3 > 0, F.col("region_id"))
    job.apply(changes_df.withColumn("region_id", skewed_region_id), Delivery("feed", 0))
    assert re.search(r"SortMergeJoin\(skew=true\) \[region_id", plans[0])


def test_merge_splits_skewed_partitions_in_both_joins(spark, as_if_large):
    target = spark.range(30_000).selectExpr(
        "IF(id % 3 = 0, 1, id) AS k", "md5(string(id)) AS v"
    )
    source = target.selectExpr("IF(k = 1, -1, k) AS k", "v")
    assert (
        get_final_plan(changes.merge(target, source, changes.Merge(["k"]))).count(
            "skew=true"
        )
        == 2
    )
