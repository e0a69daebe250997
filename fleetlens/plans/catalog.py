"""Every named query of the library, by name, for the command line and for tools."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from fleetlens.plans import history, jobs, live, streams, topic

QUERIES: dict[str, Callable[..., DataFrame]] = {
    "ping_decode": topic.ping_decode,
    "ping_validate": topic.ping_validate,
    "ping_rejects": topic.ping_rejects,
    "ping_dedup": topic.ping_dedup,
    "previous_fix": topic.previous_fix,
    "vehicle_speed": topic.vehicle_speed,
    "geofence_flag": topic.geofence_flag,
    "point_geometry": topic.point_geometry_rows,
    "latest_per_vehicle": topic.latest_per_vehicle,
    "vehicle_route_changes": topic.vehicle_route_changes,
    "geofence_entries": topic.geofence_entries,
    "late_ping_report": topic.late_ping_report,
    "speed_outliers": topic.speed_outliers,
    "vehicle_daily_summary": topic.vehicle_daily_summary,
    "hourly_fleet_activity": topic.hourly_fleet_activity,
    "feed_latency": topic.feed_latency,
    "route_delayed_share": topic.route_delayed_share,
    "reject_summary": topic.reject_summary,
    "route_speed_from_topic": topic.route_speed_from_topic,
    "route_speed_without_repeats": topic.route_speed_without_repeats,
    "approx_top_vehicles": topic.approx_top_vehicles,
    "vehicle_reporting_gaps": topic.vehicle_reporting_gaps,
    "fence_visits": topic.fence_visits,
    "avg_speed_per_route": history.avg_speed_per_route,
    "live_bus_map": history.live_bus_map,
    "bus_geometries": history.bus_geometries,
    "history_range_scan": history.history_range_scan,
    "history_write_partitioned": history.history_write_partitioned,
    "history_bbox_lookup": history.history_bbox_lookup,
    "history_dedup": history.history_dedup,
    "last_known_positions": history.last_known_positions,
    "vehicle_tracks": history.vehicle_tracks,
    "simplified_tracks": history.simplified_tracks,
    "route_speed_by_weather": history.route_speed_by_weather,
    "fence_share_per_route": history.fence_share_per_route,
    "vehicles_per_route_bucket": history.vehicles_per_route_bucket,
    "geom_consistency": history.geom_consistency,
    "approx_vehicles_per_route": history.approx_vehicles_per_route,
    "approx_speed_quantiles": history.approx_speed_quantiles,
    "approx_fence_vehicles": history.approx_fence_vehicles,
    "route_speed_by_hour_of_day": history.route_speed_by_hour_of_day,
    "route_speed_changes": history.route_speed_changes,
    "live_view_as_of": live.live_view_as_of,
    "live_view_export": live.live_view_export,
    "live_snapshot_read": live.live_snapshot_read,
    "live_snapshot_upsert": live.live_snapshot_upsert,
    "process_ping_topic": jobs.process_ping_topic,
    "history_rows_conform": jobs.history_rows_conform,
    "history_extend": jobs.history_extend,
    "history_backfill_dates": jobs.history_backfill_dates,
    "resume_speed_after_stop": jobs.resume_speed_after_stop,
    "stream_vehicle_flatten": streams.stream_vehicle_flatten,
    "stream_poll_counts": streams.stream_poll_counts,
    "stream_rejects": streams.stream_rejects,
    "stream_reject_rate": streams.stream_reject_rate,
    "stream_route_speed": streams.stream_route_speed,
    "stream_vehicle_speed": streams.stream_vehicle_speed,
    "stream_process_ping_topic": streams.stream_process_ping_topic,
    "stream_live_view": streams.stream_live_view,
    "stream_trip_status": streams.stream_trip_status,
    "stream_silent_vehicles": streams.stream_silent_vehicles,
    "stream_service_periods": streams.stream_service_periods,
    "stream_weather_enrich": streams.stream_weather_enrich,
    "stream_feed_to_topic": streams.stream_feed_to_topic,
    "stream_landed_feed_to_history": streams.stream_landed_feed_to_history,
}
