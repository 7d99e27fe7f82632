"""Queries that train and apply the models on a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub

from fleetsnap.models import (
    error_templates,
    install_outcomes,
    profiles,
    recommendations,
)
from fleetsnap.sources.tables import Tables


def predict_install_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the failure probability of each install attempt in the last three days, training on earlier attempts."""
    return install_outcomes.backtest_failures(
        Tables(spark, data_dir).read("install_polls")
    )


def predict_install_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the duration of each install attempt in the last three days, training on earlier attempts."""
    return install_outcomes.backtest_durations(
        Tables(spark, data_dir).read("install_polls")
    )


def recommend_libraries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five libraries to preinstall on each cluster. The last week is held out for evaluation."""
    documents = Tables(spark, data_dir).read("status_docs")
    cutoff = documents.agg(date_sub(F.max("snapshot_date"), 7)).scalar()
    return recommendations.recommend(documents.filter(col("snapshot_date") <= cutoff))


def cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the fleet into up to eight library usage profiles, as a basis for standard configurations."""
    return profiles.learn_profiles(Tables(spark, data_dir).read("status_docs"))


def failure_message_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group install and copy errors by learned message template, ignoring the specific names they contain."""
    tables = Tables(spark, data_dir)
    errors = error_templates.extract_errors(
        tables.read("status_docs"), tables.read("export_log")
    )
    return error_templates.learn_templates(errors)
