"""Report jobs: goal rates by shot type, distance and angle, and shot histograms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from puckframe.operators import reports
from puckframe.plans import common


def shot_type_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.shot_type_breakdown(common.shots(spark, data_dir))


def goal_rate_by_distance(spark: SparkSession, data_dir: str, width: int = 1) -> DataFrame:
    return reports.goal_rate_by_distance(common.shots_with_geometry(spark, data_dir), width)


def goal_rate_by_angle(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.goal_rate_by_angle(common.shots_with_geometry(spark, data_dir))


def goal_rate_by_type_distance(spark: SparkSession, data_dir: str, width: int = 3) -> DataFrame:
    return reports.goal_rate_by_type_distance(common.shots_with_geometry(spark, data_dir), width)


def shot_histogram(spark: SparkSession, data_dir: str, n_bins: int = 50) -> DataFrame:
    return reports.shot_histogram(common.shots_with_geometry(spark, data_dir), n_bins)


def joint_histogram(spark: SparkSession, data_dir: str, n_bins: int = 20) -> DataFrame:
    return reports.joint_histogram(common.shots_with_geometry(spark, data_dir), n_bins)


def goal_distance_by_net(spark: SparkSession, data_dir: str, n_bins: int = 50) -> DataFrame:
    return reports.goal_distance_by_net(common.shots_with_geometry(spark, data_dir), n_bins)
