"""Jobs whose result SQL can state exactly agree with their DuckDB statement on the small tables."""

from __future__ import annotations

import pytest

from farcover.queries import clustering, fixed_centers, points, streams
from tests.conftest import duck, same_rows

CASES = {
    "trip_points": (points.trip_points, points.TRIP_POINTS_SQL),
    "trips_quarantine": (points.trips_quarantine, points.TRIPS_QUARANTINE_SQL),
    "demand_points": (points.demand_points, points.DEMAND_POINTS_SQL),
    "events_points": (points.events_points, points.EVENTS_POINTS_SQL),
    "lineitem_weighted_points": (points.lineitem_weighted_points, points.LINEITEM_WEIGHTED_POINTS_SQL),
    "duplicate_delivery_report": (points.duplicate_delivery_report, points.DUPLICATE_DELIVERY_REPORT_SQL),
    "parse_point_lines": (points.parse_point_lines, points.PARSE_POINT_LINES_SQL),
    "quarantine_point_lines": (points.quarantine_point_lines, points.QUARANTINE_POINT_LINES_SQL),
    "point_file_profile": (points.point_file_profile, points.POINT_FILE_PROFILE_SQL),
    "vector_points": (points.vector_points, points.VECTOR_POINTS_SQL),
    "count_points": (points.count_points, points.COUNT_POINTS_SQL),
    "trips_current_upsert": (points.trips_current_upsert, points.TRIPS_CURRENT_UPSERT_SQL),
    "stream_nearest_depot": (streams.stream_nearest_depot, streams.STREAM_NEAREST_DEPOT_SQL),
    "stream_depot_hourly_counts": (streams.stream_depot_hourly_counts, streams.STREAM_DEPOT_HOURLY_COUNTS_SQL),
    "stream_outlier_alerts": (streams.stream_outlier_alerts, streams.STREAM_OUTLIER_ALERTS_SQL),
    "shard_points": (clustering.shard_points, clustering.SHARD_POINTS_SQL),
    "shard_sizes": (clustering.shard_sizes, clustering.SHARD_SIZES_SQL),
    "center_distances": (fixed_centers.center_distances, fixed_centers.CENTER_DISTANCES_SQL),
    "assign_nearest": (fixed_centers.assign_nearest, fixed_centers.ASSIGN_NEAREST_SQL),
    "center_weights": (fixed_centers.center_weights, fixed_centers.CENTER_WEIGHTS_SQL),
    "demand_center_weights": (fixed_centers.demand_center_weights, fixed_centers.DEMAND_CENTER_WEIGHTS_SQL),
    "farthest_points": (fixed_centers.farthest_points, fixed_centers.FARTHEST_POINTS_SQL),
    "objective_fixed_centers": (fixed_centers.objective_fixed_centers, fixed_centers.OBJECTIVE_FIXED_CENTERS_SQL),
    "objective_by_plan": (fixed_centers.objective_by_plan, fixed_centers.OBJECTIVE_BY_PLAN_SQL),
    "objective_z_sweep": (fixed_centers.objective_z_sweep, fixed_centers.OBJECTIVE_Z_SWEEP_SQL),
    "uncovered_demand": (fixed_centers.uncovered_demand, fixed_centers.UNCOVERED_DEMAND_SQL),
    "residual_weight_by_plan": (fixed_centers.residual_weight_by_plan, fixed_centers.RESIDUAL_WEIGHT_BY_PLAN_SQL),
    "cluster_extents": (fixed_centers.cluster_extents, fixed_centers.CLUSTER_EXTENTS_SQL),
    "distance_histogram": (fixed_centers.distance_histogram, fixed_centers.DISTANCE_HISTOGRAM_SQL),
    "center_separation": (fixed_centers.center_separation, fixed_centers.CENTER_SEPARATION_SQL),
    "ball_weights": (fixed_centers.ball_weights, fixed_centers.BALL_WEIGHTS_SQL),
    "densest_point": (fixed_centers.densest_point, fixed_centers.DENSEST_POINT_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, small_tables, name):
    job, sql = CASES[name]
    got = job(spark, small_tables).collect()
    expected = duck(small_tables).execute(sql).fetchall()
    assert len(got) == len(expected)
    assert same_rows(got, expected)
