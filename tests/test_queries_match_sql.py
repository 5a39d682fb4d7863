"""Verify that every query with a SQL equivalent matches DuckDB on typical, edge-case and empty tables."""

import pytest

from parqline.queries import (
    conversion,
    history,
    job_updates,
    jobs,
    outputs,
    streams,
    uploads,
)
from tests.support import assert_matches_sql

SQL_DEFINITIONS = {
    conversion.parquet_scan: conversion.PARQUET_SCAN_SQL,
    conversion.convert_dataset: conversion.CONVERT_DATASET_SQL,
    conversion.json_sink: conversion.JSON_SINK_SQL,
    conversion.json_sink_nested: conversion.JSON_SINK_NESTED_SQL,
    conversion.json_sink_sized_parts: conversion.JSON_SINK_SIZED_PARTS_SQL,
    jobs.job_state: jobs.JOB_STATE_SQL,
    jobs.job_list: jobs.JOB_LIST_SQL,
    jobs.job_lookup: jobs.JOB_LOOKUP_SQL,
    jobs.jobs_startable: jobs.JOBS_STARTABLE_SQL,
    jobs.jobs_with_output: jobs.JOBS_WITH_OUTPUT_SQL,
    jobs.job_input_resolve: jobs.JOB_INPUT_RESOLVE_SQL,
    jobs.job_report: jobs.JOB_REPORT_SQL,
    job_updates.job_start: job_updates.JOB_START_SQL,
    job_updates.job_mark_running: job_updates.JOB_MARK_RUNNING_SQL,
    job_updates.job_mark_completed: job_updates.JOB_MARK_COMPLETED_SQL,
    job_updates.job_mark_failed: job_updates.JOB_MARK_FAILED_SQL,
    job_updates.job_items_import: job_updates.JOB_ITEMS_IMPORT_SQL,
    job_updates.job_table_upsert: job_updates.JOB_TABLE_UPSERT_SQL,
    job_updates.job_log_compact: job_updates.JOB_LOG_COMPACT_SQL,
    job_updates.job_timeout_sweep: job_updates.JOB_TIMEOUT_SWEEP_SQL,
    job_updates.job_status_repair: job_updates.JOB_STATUS_REPAIR_SQL,
    job_updates.retention_purge: job_updates.RETENTION_PURGE_SQL,
    outputs.output_parts: outputs.OUTPUT_PARTS_SQL,
    outputs.output_first_part: outputs.OUTPUT_FIRST_PART_SQL,
    outputs.output_resolve: outputs.OUTPUT_RESOLVE_SQL,
    outputs.output_download: outputs.OUTPUT_DOWNLOAD_SQL,
    outputs.output_export: outputs.OUTPUT_EXPORT_SQL,
    outputs.output_count_reconcile: outputs.OUTPUT_COUNT_RECONCILE_SQL,
    outputs.output_stale_parts: outputs.OUTPUT_STALE_PARTS_SQL,
    outputs.output_compact: outputs.OUTPUT_COMPACT_SQL,
    outputs.output_usage: outputs.OUTPUT_USAGE_SQL,
    uploads.parquet_name_filter: uploads.PARQUET_NAME_FILTER_SQL,
    uploads.record_count: uploads.RECORD_COUNT_SQL,
    uploads.upload_audit: uploads.UPLOAD_AUDIT_SQL,
    uploads.duplicate_uploads: uploads.DUPLICATE_UPLOADS_SQL,
    uploads.orphan_objects: uploads.ORPHAN_OBJECTS_SQL,
    uploads.storage_usage: uploads.STORAGE_USAGE_SQL,
    uploads.payload_profile: uploads.PAYLOAD_PROFILE_SQL,
    uploads.overlapping_upload_groups: uploads.OVERLAPPING_UPLOAD_GROUPS_SQL,
    history.job_runs: history.JOB_RUNS_SQL,
    history.job_status_history: history.JOB_STATUS_HISTORY_SQL,
    history.job_status_at_lookup: history.JOB_STATUS_AT_LOOKUP_SQL,
    history.redundant_lookups_hourly: history.REDUNDANT_LOOKUPS_HOURLY_SQL,
    history.job_transitions: history.JOB_TRANSITIONS_SQL,
    history.job_outcomes_daily: history.JOB_OUTCOMES_DAILY_SQL,
    history.job_backlog_daily: history.JOB_BACKLOG_DAILY_SQL,
    history.failure_reasons: history.FAILURE_REASONS_SQL,
    history.job_retry_queue: history.JOB_RETRY_QUEUE_SQL,
    history.run_concurrency: history.RUN_CONCURRENCY_SQL,
    history.run_cost_monthly: history.RUN_COST_MONTHLY_SQL,
    streams.job_state_stream: jobs.JOB_STATE_SQL,
    streams.job_status_counts_stream: streams.STATUS_TOTALS_SQL,
    streams.job_activity_stream: streams.HOURLY_ACTIVITY_SQL,
    streams.jobs_ready_stream: streams.READY_JOBS_SQL,
    streams.convert_stream: streams.CONVERTED_UPLOADS_SQL,
    streams.job_notifications_stream: streams.NOTIFICATIONS_SQL,
    streams.job_timeouts_stream: streams.TIMEOUT_ALERTS_SQL,
}


@pytest.mark.parametrize("query", SQL_DEFINITIONS, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(runs, query):
    assert_matches_sql(runs.result(query), SQL_DEFINITIONS[query], runs.folder)
