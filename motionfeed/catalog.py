"""Registry of queries that run on a data directory. Each takes (spark, data_dir) and returns a DataFrame."""

from motionfeed.analytics import (
    activity,
    calibration,
    drift,
    motion,
    places,
    rhythm,
    sharing,
    sketches,
)
from motionfeed.learning import clusters, recognition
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
    publish,
    recovery,
    relay,
    rescue,
    retention,
    star,
    subscriptions,
    upsert,
    validate,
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
    heavy_senders,
    impacts,
    matching,
    silence,
    totals,
    windows,
)

_QUERIES = (
    # ETL from files to the warehouse
    ingest.ingest_sensor_files,
    ingest.query_live_view,
    ingest.ingest_resume_after_stop,
    ingest.report_batch_progress,
    publish.stage_json_bodies,
    publish.publish_readings_to_topic,
    publish.republish_after_reset,
    consume.consume_topic_to_table,
    consume.decode_message_bodies,
    deployment.run_configured_deployment,
    layers.refine_topic_in_layers,
    recovery.recover_lost_checkpoint,
    mirror.mirror_topic_for_replay,
    star.load_star_schema,
    retention.expire_old_readings,
    consume.consume_rate_limited,
    export.load_warehouse,
    export.merge_into_warehouse,
    export.dedupe_warehouse,
    export.export_new_readings,
    end_to_end.topic_to_warehouse,
    end_to_end.files_to_warehouse,
    recovery.consume_resume_after_failure,
    subscriptions.consume_from_start_positions,
    validate.quarantine_corrupt_lines,
    validate.dead_letter_messages,
    browse.sorted_sensor_readings,
    browse.preview_latest_readings,
    follow.follow_table_appends,
    relay.relay_topic_continuously,
    archive.encode_archive_as_messages,
    archive.flatten_archive_exact_times,
    archive.backfill_from_archive,
    upsert.upsert_topic_into_table,
    daily.reload_changed_warehouse_days,
    daily.compact_readings_by_day,
    rescue.consume_keeping_extra_fields,
    rescue.repair_dead_letters,
    # Data quality
    json_fields.infer_file_schema,
    json_fields.schema_drift_report,
    files.audit_landed_files,
    tables.profile_reading_columns,
    tables.reconcile_warehouse,
    topic.topic_sequence_gaps,
    topic.topic_hourly_throughput,
    topic.topic_outages,
    timing.delivery_delay_by_model,
    timing.device_clock_skew,
    timing.lateness_by_allowance,
    timing.correct_device_clocks,
    sensors.lost_samples_by_device,
    sensors.stuck_sensor_runs,
    sensors.device_sampling_rates,
    consistency.label_corrections,
    consistency.standardize_city_names,
    # Analytics
    activity.activity_summary,
    activity.activity_bouts,
    activity.activity_transitions,
    places.location_rollup,
    places.device_location_history,
    places.locate_file_readings,
    motion.motion_window_features,
    motion.resample_to_seconds,
    motion.motion_spikes,
    drift.motion_distribution_shift,
    rhythm.motion_dominant_frequency,
    sketches.approx_daily_distincts,
    sketches.approx_weekly_active_devices,
    sketches.approx_magnitude_quantiles,
    sharing.linked_user_groups,
    calibration.robust_device_baselines,
    # Stateful streaming
    totals.stream_activity_totals,
    totals.stream_hourly_activity,
    windows.stream_sliding_motion,
    windows.stream_device_sessions,
    dedupe.stream_dedupe_messages,
    device_state.stream_latest_device_state,
    silence.stream_silence_alerts,
    baselines.stream_baseline_alerts,
    matching.stream_match_feeds,
    impacts.stream_impact_alerts,
    heavy_senders.approx_heavy_senders,
    # Machine learning
    clusters.cluster_motion_windows,
    recognition.train_activity_classifier,
    recognition.evaluate_across_device_models,
    recognition.stream_score_activity,
    recognition.find_mislabelled_windows,
)

QUERIES = {query.__name__: query for query in _QUERIES}
