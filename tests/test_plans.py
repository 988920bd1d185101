"""Physical plans: one parse per message, no shuffle in the routing job,
pushed-down filters, pruned columns and bounded broadcasts."""

import re

from conftest import table_dir
from eventsieve.plans import catalog
from eventsieve.plans.job import run_error_routing, run_many_launches


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _exchanges(plan):
    return re.findall(r"Exchange (\w+)", plan)


def test_routing_job_parses_once_and_never_shuffles_by_key(spark):
    dump = f"{table_dir('sf0.01')}/topic_records.parquet"
    plan = _plan(run_error_routing(spark, dump, catalog.standard_options(spark)))  # what the sinks are written from
    # One parse of every message, plus the one kept for texts containing ']'.
    assert plan.count("parseJson(") == 2
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    # A single-file dump is dealt out round-robin; nothing is shuffled by key.
    assert all(kind == "RoundRobinPartitioning" for kind in _exchanges(plan))
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,err-events)]" in plan
    # The producer key and the timestamp type are never read.
    assert "ReadSchema: struct<value:binary,topic:string,partition:int,offset:bigint,timestamp:timestamp>" in plan


def test_filters_on_reason_do_not_repeat_the_parse(spark):
    for query in (catalog.parse_events, catalog.filter_by_code, catalog.serialize_events):
        plan = _plan(query(spark, table_dir("sf0.01")))
        assert plan.count("parseJson(") == 2, query.__name__


def test_filters_on_flags_and_reports_do_not_repeat_the_parse(spark):
    from pyspark.sql import functions as F

    base = table_dir("sf0.01")
    malformed = catalog.flag_malformed(spark, base).where(F.col("malformed"))
    assert _plan(malformed).count("parseJson(") == 2
    invalid = catalog.validation_report(spark, base).where(~F.col("is_valid"))
    assert _plan(invalid).count("parseJson(") == 2
    dead = catalog.validate_contract(spark, base).where(F.col("reason") == "malformed")
    assert _plan(dead).count("parseJson(") == 2


def test_offsets_read_only_the_columns_they_need(spark):
    plan = _plan(catalog.checkpoint_offsets(spark, table_dir("sf0.01")))
    assert "ReadSchema: struct<topic:string,partition:int,offset:bigint>" in plan


def _resumed_plan(spark, starts):
    from eventsieve.plans.job import JobOptions, run_resumed_routing

    options = JobOptions("e503", "err-events", "err-503", "err-dead")
    resumed = run_resumed_routing(spark, f"{table_dir('sf0.01')}/topic_records.parquet", starts, options)
    resumed.collect()
    return _plan(resumed)


def test_few_resume_points_are_filtered_in_the_scan(spark):
    from eventsieve.operators.offsets import resume_points

    commits = spark.read.parquet(f"{table_dir('sf0.01')}/committed_offsets.parquet")
    plan = _resumed_plan(spark, resume_points(commits, 7000000001, "err-events"))
    assert "Filter" in plan and "Join" not in plan


def test_many_resume_points_are_broadcast(spark):
    starts = spark.range(150).selectExpr("'err-events' AS topic", "cast(id AS int) AS partition", "0L AS start_offset")
    plan = _resumed_plan(spark, starts)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_launches_are_broadcast(spark):
    base = table_dir("sf0.01")
    launches = run_many_launches(spark, f"{base}/topic_records.parquet", spark.read.parquet(f"{base}/job_launches.parquet"))
    launches.collect()
    assert "BroadcastHashJoin" in _plan(launches) and "SortMergeJoin" not in _plan(launches)


def test_messages_are_parsed_once_for_all_contracts(spark):
    base = table_dir("sf0.01")
    for report in (catalog.contract_comparison, catalog.dead_letter_replay):
        assert _plan(report(spark, base)).count("parseJson(") == 2


def test_records_meet_only_the_contracts_of_their_day(spark):
    plan = _plan(catalog.verdict_in_force(spark, table_dir("sf0.01")))
    assert "BroadcastHashJoin" in plan and "CartesianProduct" not in plan and "NestedLoop" not in plan


def test_codes_are_paired_within_their_span(spark):
    plan = _plan(catalog.producer_reach(spark, table_dir("sf0.01")))
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan
