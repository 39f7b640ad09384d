"""Map each job whose result can be expressed in plain SQL to the name of its reference query."""

from motionfeed.analytics import (
    activity,
    calibration,
    drift,
    motion,
    places,
    rhythm,
    sharing,
)
from motionfeed.plans import (
    archive,
    browse,
    consume,
    daily,
    deployment,
    end_to_end,
    export,
    follow,
    ingest,
    layers,
    mirror,
    recovery,
    relay,
    retention,
    subscriptions,
    upsert,
)
from motionfeed.quality import (
    consistency,
    files,
    json_fields,
    sensors,
    tables,
    timing,
    topic,
)
from motionfeed.streaming import (
    baselines,
    dedupe,
    device_state,
    impacts,
    matching,
    silence,
    totals,
    windows,
)

SQL_CASES = {
    ingest.ingest_sensor_files: "clean_sensor_readings",
    ingest.query_live_view: "clean_sensor_readings",
    consume.consume_topic_to_table: "consumed_readings",
    export.load_warehouse: "appended_warehouse",
    end_to_end.topic_to_warehouse: "warehouse_after_topic",
    end_to_end.files_to_warehouse: "warehouse_after_files",
    ingest.ingest_resume_after_stop: "sensor_readings_by_run",
    recovery.consume_resume_after_failure: "positioned_readings",
    subscriptions.consume_from_start_positions: "subscription_deliveries",
    browse.sorted_sensor_readings: "ranked_sensor_readings",
    browse.preview_latest_readings: "latest_readings",
    follow.follow_table_appends: "followed_readings",
    relay.relay_topic_continuously: "consumed_readings",
    json_fields.infer_file_schema: "inferred_fields",
    archive.flatten_archive_exact_times: "exact_archive_readings",
    json_fields.schema_drift_report: "schema_drift",
    files.audit_landed_files: "file_audit",
    tables.profile_reading_columns: "column_profile",
    upsert.upsert_topic_into_table: "upserted_readings",
    export.merge_into_warehouse: "merged_warehouse",
    daily.reload_changed_warehouse_days: "reloaded_days",
    tables.reconcile_warehouse: "warehouse_differences",
    export.dedupe_warehouse: "repaired_warehouse",
    archive.backfill_from_archive: "backfilled_readings",
    topic.topic_sequence_gaps: "sequence_gaps",
    topic.topic_hourly_throughput: "hourly_throughput",
    timing.delivery_delay_by_model: "delay_percentiles",
    timing.device_clock_skew: "clock_skew",
    timing.lateness_by_allowance: "lateness",
    sensors.lost_samples_by_device: "lost_samples",
    sensors.stuck_sensor_runs: "frozen_runs",
    activity.activity_summary: "user_activities",
    places.location_rollup: "place_totals",
    activity.activity_bouts: "bouts",
    activity.activity_transitions: "transitions",
    motion.motion_window_features: "motion_windows",
    motion.resample_to_seconds: "resampled_seconds",
    motion.motion_spikes: "spikes",
    places.device_location_history: "location_history",
    places.locate_file_readings: "located_lines",
    totals.stream_activity_totals: "activity_totals",
    totals.stream_hourly_activity: "hourly_activity",
    windows.stream_sliding_motion: "sliding_motion",
    windows.stream_device_sessions: "device_sessions",
    dedupe.stream_dedupe_messages: "distinct_readings",
    device_state.stream_latest_device_state: "latest_device_readings",
    silence.stream_silence_alerts: "silence_alerts",
    baselines.stream_baseline_alerts: "baseline_alerts",
    matching.stream_match_feeds: "matched_feeds",
    impacts.stream_impact_alerts: "impact_alerts",
    sharing.linked_user_groups: "user_groups",
    calibration.robust_device_baselines: "rest_baselines",
    deployment.run_configured_deployment: "deployed_streams",
    layers.refine_topic_in_layers: "refined_totals",
    recovery.recover_lost_checkpoint: "recovered_readings",
    mirror.mirror_topic_for_replay: "mirrored_messages",
    retention.expire_old_readings: "retention_tiers",
    drift.motion_distribution_shift: "distribution_distances",
    rhythm.motion_dominant_frequency: "dominant_frequencies",
    export.export_new_readings: "stored_readings",
    topic.topic_outages: "outages",
    timing.correct_device_clocks: "corrected_readings",
    sensors.device_sampling_rates: "sampling_rates",
    consistency.label_corrections: "label_corrections",
    consistency.standardize_city_names: "standard_cities",
}
