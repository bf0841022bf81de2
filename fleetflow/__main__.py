"""Run a batch job from the command line.

    python -m fleetflow speed_alarm_job /data/tables --show 20
    python -m fleetflow rule_table_sync /data/tables --out /data/out/rules
    python -m fleetflow --list

The job reads the tables folder (one Parquet dataset per table).  ``--out``
writes its result as Parquet to a folder that must not exist yet; ``--show``
prints the first rows.  Stream jobs take live inputs and are started from
Python (see ``fleetflow.streaming``).
"""

from __future__ import annotations

import argparse
import sys

from fleetflow.plans import alarms, messages, queues, readings, registry, reports, rules

JOBS = {
    "speed_alarm_job": alarms.speed_alarm_job,
    "band_matches": alarms.band_matches,
    "band_match_alarms": alarms.band_match_alarms,
    "global_overspeed_matches": alarms.global_overspeed_matches,
    "due_alarm_release": alarms.due_alarm_release,
    "daily_alarm_load": alarms.daily_alarm_load,
    "fixed_limit_alarm_job": alarms.fixed_limit_alarm_job,
    "project_alarm_job": alarms.project_alarm_job,
    "rule_refresh_alarm_job": alarms.rule_refresh_alarm_job,
    "json_alarm_job": alarms.json_alarm_job,
    "json_project_alarm_job": alarms.json_project_alarm_job,
    "device_report_ingest": reports.device_report_ingest,
    "device_report_rejects": reports.device_report_rejects,
    "topic_text_scan": reports.topic_text_scan,
    "route_by_field": reports.route_reports_by_field,
    "table_insert_with_keys": reports.new_report_devices,
    "speed_band_filter": readings.speed_band_readings,
    "overspeed_filter": readings.overspeed_readings,
    "project_limit_lookup": readings.reading_limits,
    "reading_event_time": readings.reading_event_times,
    "encode_alarms": readings.alarm_encodings,
    "encode_messages": readings.reading_messages,
    "reading_archive_job": readings.reading_archive,
    "queue_scan": messages.queue_scan_job,
    "decode_messages": messages.decoded_addresses,
    "decode_messages_nonnull": messages.decoded_alarms,
    "extract_province": messages.address_provinces,
    "route_static": messages.static_routes,
    "validate_outbound_messages": messages.outbound_check,
    "delay_messages": messages.due_messages,
    "event_time_assignment": messages.message_event_times,
    "tag_filter": messages.subscribed_messages,
    "queue_write": messages.write_validated,
    "province_relay_job": messages.province_relay_job,
    "tagged_province_relay": messages.tagged_province_relay,
    "queue_start_earliest": queues.queue_start_earliest,
    "queue_start_latest": queues.queue_start_latest,
    "queue_start_at_time": queues.queue_start_at_time,
    "queue_resume": queues.unread_messages,
    "queue_progress": queues.next_positions,
    "consumer_lag": queues.consumer_lag,
    "incremental_relay_run": queues.incremental_relay_run,
    "rule_join": rules.readings_over_rule,
    "rule_table_scan": rules.rule_snapshot,
    "rule_snapshot_as_of": rules.rule_snapshot_as_of,
    "rule_change_outcome": rules.rule_change_outcome,
    "rule_table_sync": rules.rule_table_sync,
    "jdbc_query": registry.project_devices,
    "scalar_query": registry.project_max_key,
    "register_new_devices": registry.register_new_devices,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m fleetflow", description="Run a fleetflow batch job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables_dir", nargs="?", help="folder with one Parquet dataset per table")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=0, help="print this many rows of the result")
    parser.add_argument("--master", help="Spark master, such as local[8]; default: from spark-submit")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(sorted(JOBS)))
        return 0
    if args.job not in JOBS or not args.tables_dir:
        parser.error("give a job from --list and a tables folder")

    from fleetflow.session import build_session
    spark = build_session(f"fleetflow-{args.job}", args.master)
    result = JOBS[args.job](spark, args.tables_dir)
    if args.out:
        result.write.parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.out and not args.show:
        print(result.count())
    return 0


if __name__ == "__main__":
    sys.exit(main())
