"""The named jobs of the command line, each a function of ``(spark, root)``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from farebox.plans import (anomalies, demand, fares, fleet, flow, hotspots, lake, links, pooling, profiles, quotes,
                           travel_times, unified, yellow, zones)
from farebox.streaming import daily_stream, silence, zone_board

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    "daily_summary": demand.daily_summary,
    "daily_event_counts": demand.daily_event_counts,
    "daily_average_miles": demand.daily_average_miles,
    "daily_miles_and_count": demand.daily_miles_and_count,
    "join_daily_metrics": demand.join_daily_metrics,
    "daily_summary_by_year": demand.daily_summary_by_year,
    "scan_summary_csv": demand.scan_summary_csv,
    "yearly_trip_totals": demand.yearly_trip_totals,
    "yearly_trip_report": demand.yearly_trip_report,
    "weekday_average_miles": demand.weekday_average_miles,
    "weekday_average_trips": demand.weekday_average_trips,
    "weekday_profile_report": demand.weekday_profile_report,
    "weekday_profile_by_year": demand.weekday_profile_by_year,
    "service_daily_summary": demand.service_daily_summary,
    "service_weekday_profile": demand.service_weekday_profile,
    "daily_summary_by_service_year": demand.daily_summary_by_service_year,
    "scan_service": profiles.scan_service,
    "scan_year": profiles.scan_year,
    "scan_service_year": profiles.scan_service_year,
    "preview_rows": profiles.preview_rows,
    "null_counts": profiles.null_counts,
    "month_day_counts": profiles.month_day_counts,
    "legacy_pickup_calendar": profiles.legacy_pickup_calendar,
    "valid_month_days": profiles.valid_month_days,
    "calendar_preview": profiles.calendar_preview,
    "pickup_calendar_by_year": profiles.pickup_calendar_by_year,
    "guarded_date_parts": profiles.guarded_date_parts,
    "lake_null_profile": profiles.lake_null_profile,
    "yellow_null_profile_by_year": profiles.yellow_null_profile_by_year,
    "write_null_profile": profiles.write_null_profile,
    "file_inventory": lake.file_inventory,
    "file_row_counts": lake.file_row_counts,
    "service_row_counts": lake.service_row_counts,
    "total_row_count": lake.total_row_count,
    "service_yearly_totals": lake.service_yearly_totals,
    "out_of_month_rows": lake.out_of_month_rows,
    "pickup_day_gaps": lake.pickup_day_gaps,
    "yellow_normalize": yellow.yellow_normalize,
    "normalized_null_counts": yellow.normalized_null_counts,
    "legacy_date_quarantine": yellow.legacy_date_quarantine,
    "extract_links": links.extract_links,
    "service_year_links": links.service_year_links,
    "year_section_headers": links.year_section_headers,
    "download_manifest": links.download_manifest,
    "latest_download_targets": links.latest_download_targets,
    "pending_downloads": links.pending_downloads,
    "daily_summary_stream": daily_stream.daily_summary_stream,
    "zone_daily_pickups": demand.zone_daily_pickups,
    "base_daily_trips": demand.base_daily_trips,
    "hourly_demand_profile": demand.hourly_demand_profile,
    "fare_daily_summary": fares.fare_daily_summary,
    "unified_trips": unified.unified_trips,
    "company_monthly_report": fleet.company_monthly_report,
    "peak_active_trips": fleet.peak_active_trips,
    "zone_market_share": zones.zone_market_share,
    "zone_travel_times": zones.zone_travel_times,
    "zone_demand_forecast": zones.zone_demand_forecast,
    "live_zone_board": zone_board.live_zone_board,
    "silent_bases": silence.silent_bases,
    "shareable_trips": pooling.shareable_trips,
    "travel_time_sketches": travel_times.travel_time_sketches,
    "zone_flow_rank": flow.zone_flow_rank,
    "legacy_hotspots": hotspots.legacy_hotspots,
    "demand_anomalies": anomalies.demand_anomalies,
    "fare_estimates": quotes.fare_estimates,
}

# Jobs whose rows come back in a stated order.
ORDERED = {"file_inventory", "legacy_pickup_calendar", "calendar_preview",
           "weekday_profile_report"}
