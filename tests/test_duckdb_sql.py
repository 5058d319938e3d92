"""Every job with DuckDB SQL returns exactly what DuckDB computes from the tables."""

import pytest

from tidemark.plans import activity, alerts, imports, lake, lake_log, stages, state, streams, topic, trends
from tidemark.plans.duckdb_sql import BY_JOB

from .compare import duck, mismatch
from .conftest import data_dir

JOBS = {
    "ingest_changes_to_lake": lake.batch_lake,
    "lake_status_summary": lake.lake_status_summary,
    "lake_null_profile": lake.lake_null_profile,
    "lake_duplicate_versions": lake.lake_duplicate_versions,
    "unparsable_prices": topic.unparsable_prices,
    "current_orders": state.current_orders,
    "current_status_summary": state.current_status_summary,
    "product_totals": state.product_totals,
    "daily_order_value": state.daily_order_value,
    "top_products": state.top_products,
    "deleted_orders": state.deleted_orders,
    "status_transitions": state.status_transitions,
    "price_change_audit": state.price_change_audit,
    "orders_as_of": state.orders_as_of,
    "status_durations": state.status_durations,
    "order_lifecycle_funnel": state.order_lifecycle_funnel,
    "hot_keys": topic.hot_keys,
    "partition_skew": topic.partition_skew,
    "change_counts_by_op": topic.change_counts_by_op,
    "tombstone_pairs": topic.tombstone_pairs,
    "compacted_topic_view": topic.compacted_topic_view,
    "dedupe_redeliveries": topic.dedupe_redeliveries,
    "replay_start_offsets": topic.replay_start_offsets,
    "late_records": topic.late_records,
    "select_tables": topic.select_tables,
    "consumer_lag": alerts.consumer_lag,
    "consumer_group_resets": alerts.consumer_group_resets,
    "alert_reconciliation": alerts.alert_reconciliation,
    "alert_gaps": alerts.alert_gaps,
    "alert_latency": alerts.alert_latency,
    "ingest_freshness": topic.ingest_freshness,
    "check_contract": imports.check_contract,
    "apply_defaults": imports.apply_defaults,
    "import_conflicts": imports.import_conflicts,
    "snapshot_status_counts": imports.snapshot_status_counts,
    "snapshot_changes": imports.snapshot_changes,
    "before_image_breaks": state.before_image_breaks,
    "order_history_scd2": state.order_history_scd2,
    "incremental_extract": state.incremental_extract,
    "reconcile_stream_with_snapshots": state.reconcile_stream_with_snapshots,
    "customer_totals": state.customer_totals,
    "customer_name_variants": state.customer_name_variants,
    "schema_drift_fields": topic.schema_drift_fields,
    "change_rate_anomalies": topic.change_rate_anomalies,
    "order_alerts_stream": streams.order_alerts_stream,
    "backfill_missing_alerts": alerts.backfill_missing_alerts,
    "resume_alerts_after_commit": streams.resume_alerts_after_commit,
    "alert_sla_stream": streams.alert_sla_stream,
    "changes_per_minute_stream": streams.changes_per_minute_stream,
    "hourly_insert_value_stream": streams.hourly_insert_value_stream,
    "customer_sessions": activity.customer_sessions,
    "diff_snapshots": imports.diff_snapshots,
    "bootstrap_lake_from_snapshot": imports.bootstrap_lake_from_snapshot,
    "order_notes_counts": state.order_notes_counts,
    "upsert_order_mirror": streams.upsert_order_mirror,
    "compact_lake": lake.compact_lake,
    "serve_orders_table": lake.serve_orders_table,
    "rejected_records": streams.rejected_records_stream,
    "prepare_import_load": imports.prepare_import_load,
    "status_daily_trend": trends.status_daily_trend,
    "lake_versions_per_order": trends.lake_versions_per_order,
    "after_image": stages.after_images,
    "clean_price": stages.price_texts,
    "alert_backlog_by_partition": alerts.alert_backlog_by_partition,
    "order_value_changes_daily": trends.order_value_changes_daily,
    "lake_time_travel": lake_log.lake_time_travel,
    "backfill_skipped_changes": lake_log.backfill_skipped_changes,
    "purge_deleted_orders": lake.purge_deleted_orders,
    "lake_freshness_lag": lake_log.lake_freshness_lag,
    "unpaid_orders_stream": streams.unpaid_orders_stream,
    "restore_source_orders": state.restore_source_orders,
    "recommend_companion_products": activity.recommend_companion_products,
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(BY_JOB))
def test_job_matches_sql(spark, name, scale):
    folder = data_dir(scale) if scale != "odd" else data_dir("odd")
    got = JOBS[name](spark, folder).collect()
    want = duck(folder).execute(BY_JOB[name]).fetchall()
    diff = mismatch(got, want)
    assert not diff, diff
