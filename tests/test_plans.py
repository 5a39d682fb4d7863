"""Tests for physical plan properties that matter at scale but are not visible in results on small tables."""

import re

import pytest

from parqline.operators import components, skew
from parqline.operators.job_state import build_job_state
from parqline.operators.job_views import create_job_ids_df
from parqline.operators.job_writes import to_event_schema
from parqline.operators.outputs import locate_outputs, reconcile_counts
from parqline.operators.stores import audit_uploads
from parqline.plans.upload_parts import read_parts, verify_parts
from parqline.queries import (
    conversion,
    history,
    jobs,
    output_text,
    outputs,
    streams,
    uploads,
)
from parqline.scratch import materialize
from parqline.session import session_setting
from parqline.sources import line_files
from parqline.sources.batch_table import BatchTable
from parqline.sources.job_log import JobLog
from parqline.sources.tables import load_table
from parqline.sources.tasks import repartition_small_scan
from tests.support import (
    make_arrow_table,
    collect_by_key,
    data_dir,
    frame,
    write_file,
    write_parquet,
)

# Maximum number of shuffles per query when no table is small enough to broadcast.
SHUFFLE_COUNTS = {
    conversion.json_encode: 0,
    jobs.job_state: 1,
    jobs.job_report: 1,
    jobs.job_lookup: 3,
    history.job_runs: 1,
    history.job_status_at_lookup: 1,
    history.job_transitions: 2,
    history.run_cost_monthly: 2,
    uploads.payload_profile: 1,
    uploads.payload_distinct_approx: 1,
    uploads.json_size_estimate: 1,
    uploads.storage_usage: 1,
    outputs.hot_jobs_approx: 2,
    outputs.output_parts: 4,
    output_text.output_validate: 2,
    output_text.output_field_census: 2,
}


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df):
        with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
            df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("query", SHUFFLE_COUNTS, ids=lambda query: query.__name__)
def test_queries_run_in_jvm_within_shuffle_limit(spark, plan_of, query):
    operators = re.findall(
        r"^\(\d+\) (\w+)", plan_of(query(spark, data_dir("sf0.001"))), re.MULTILINE
    )
    assert operators and operators.count("Exchange") <= SHUFFLE_COUNTS[query]
    assert not [
        name
        for name in operators
        if re.search("Python|Arrow|Cartesian|NestedLoop|Broadcast", name)
    ]


def test_joins_salt_skewed_output_keys_and_null_input_keys(
    spark, plan_of, split_small_groups
):
    skewed_events = spark.range(200).selectExpr(
        "string(id) AS job_id",
        "1L AS seq",
        "now() AS event_at",
        "'FAILED' AS status",
        "'shared' AS output_key",
    )
    skewed_jobs = build_job_state(to_event_schema(skewed_events))
    folder = data_dir("sf0.001")
    for join, table in [
        (locate_outputs, "output_objects"),
        (reconcile_counts, "output_text"),
        (audit_uploads, "input_objects"),
    ]:
        joined = join(skewed_jobs, load_table(spark, folder, table))
        assert (
            re.search(r"hashpartitioning\(\w+_key#\d+, _salt", plan_of(joined))
            and joined.count() == 200
        )


def test_job_lookup_uses_predicate_pushdown_and_column_pruning(spark, plan_of):
    plan = plan_of(
        jobs.job_state(spark, data_dir("sf0.001"))
        .filter("job_id = 'a'")
        .select("status")
    )
    assert "EqualTo(job_id,a)" in plan
    assert "ReadSchema: struct<job_id:string,seq:bigint,status:string>" in plan


def test_count_queries_prune_payload_and_text_columns(spark, plan_of):
    assert (
        plan_of(uploads.record_count(spark, data_dir("sf0.001"))).count(
            "ReadSchema: struct<input_key:string>"
        )
        == 2
    )
    assert "ReadSchema: struct<object_key:string>" in plan_of(
        outputs.output_count_reconcile(spark, data_dir("sf0.001"))
    )


@pytest.mark.parametrize(
    "query", [output_text.output_validate, output_text.output_field_census]
)
def test_each_line_is_parsed_once(spark, plan_of, query):
    assert plan_of(query(spark, data_dir("sf0.001"))).count("from_json(") == 1


def test_scan_at_default_parallelism_is_not_repartitioned(spark):
    scan = spark.range(1000, numPartitions=spark.sparkContext.defaultParallelism)
    assert repartition_small_scan(scan) is scan


def assert_filters_before_aggregation(plan):
    """Assert that the semi join precedes the aggregation. Formatted plans list operators in data flow order."""
    assert plan.index("Join type: LeftSemi") < plan.index("max_by(")


def test_log_is_filtered_to_requested_jobs_before_aggregation(spark, plan_of):
    log = JobLog(spark, f"{data_dir('sf0.001')}/job_events.parquet")
    job_ids = create_job_ids_df(spark, "a")
    for plan in map(
        plan_of, [log.jobs(among=job_ids), log.with_next_seq(job_ids, "status")]
    ):
        assert_filters_before_aggregation(plan)
        assert plan.count("ReadSchema") == 1


def test_batch_table_lookup_uses_bucket_pruning(spark, plan_of, tmp_path):
    table = BatchTable(
        spark, tmp_path, "job_id string, value int", keys=["job_id"], bucket_by="job_id"
    )
    for batch_id in range(2):
        table.commit(
            batch_id,
            spark.range(1000).selectExpr(
                "string(id) AS job_id", f"{batch_id} AS value"
            ),
        )
    single_job = table.read(among=create_job_ids_df(spark, "7"))
    assert len(single_job.inputFiles()) == 2 < len(table.read().inputFiles())
    assert_filters_before_aggregation(plan_of(single_job))
    assert "EqualTo(job_id,7)" in plan_of(single_job) and collect_by_key(
        single_job, "job_id", "value"
    ) == {"7": 1}
    many_jobs = table.read(
        among=spark.range(300, 2000).selectExpr("string(id) AS job_id")
    )
    assert collect_by_key(many_jobs, "job_id", "value") == dict.fromkeys(
        map(str, range(300, 1000)), 1
    )


def test_lines_are_read_and_counted_without_python_udfs(
    spark, plan_of, tmp_path, monkeypatch
):
    write_file(tmp_path / "a b/part", b"1\r2\n\n3")
    lines = read_parts(frame(spark, "input_key string", [("a b",)]), tmp_path)
    assert not re.search("Python|Arrow", plan_of(lines)) and lines.count() == 3
    monkeypatch.delattr(line_files, "summarize_blocks")
    files = frame(
        spark, "path string, size_bytes bigint", [(f"{tmp_path}/a b/part", 6)]
    )
    assert line_files.count_lines(files).first().line_count == 3


@pytest.fixture
def hot_key_searches(plan_of, monkeypatch):
    """Capture the plan of each DataFrame checked for hot keys, since each check costs an extra pass."""
    plans, find_hot_keys = [], skew.find_hot_keys

    def find_hot_keys_spy(rows, keys):
        plans.append(plan_of(rows))
        return find_hot_keys(rows, keys)

    monkeypatch.setattr(skew, "find_hot_keys", find_hot_keys_spy)
    return plans


def assert_lines_scanned_once_without_shuffle(*plans):
    plan_text = "\n".join(plans)
    assert len(re.findall(r"^\(\d+\) Scan text", plan_text, re.MULTILINE)) == 1
    shuffle_inputs = re.findall(
        r"^\(\d+\) Exchange\nInput (.*)", plan_text, re.MULTILINE
    )
    assert shuffle_inputs and not re.search(
        r"\b(line|value)#", " ".join(shuffle_inputs)
    )


def test_verify_parts_scans_lines_once_without_shuffling_them(
    spark, plan_of, hot_key_searches, tmp_path
):
    write_file(tmp_path / "a/part", b'{"v":1}\n')
    plan = plan_of(
        verify_parts(frame(spark, "input_key string, v int", [("a", 1)]), tmp_path)
    )
    assert_lines_scanned_once_without_shuffle(plan, *hot_key_searches)
    assert plan.count("from_json(") == 1 and re.search(
        r"hashpartitioning\(folder#\d+, payload#", plan
    )


def test_convert_stream_scans_lines_once_without_shuffling_them(
    spark, plan_of, hot_key_searches, tmp_path
):
    write_parquet(
        tmp_path / "trip_records.parquet",
        make_arrow_table("trip_records", [("a", 1), ("a", 2)]),
    )
    plan = plan_of(streams.convert_stream(spark, tmp_path))
    assert_lines_scanned_once_without_shuffle(plan, *hot_key_searches)


def test_connected_components_runs_without_python_udfs(spark, plan_of, monkeypatch):
    def check_plan_and_materialize(rows, purpose):
        assert not re.search("Python|Arrow", plan_of(rows))
        return materialize(rows, purpose)

    monkeypatch.setattr(components, "materialize", check_plan_and_materialize)
    edges = spark.range(1, 5).selectExpr("id AS node", "id - 1 AS root")
    assert collect_by_key(
        components.connected_components(edges), "node", "root"
    ) == dict.fromkeys(range(1, 5), 0)
