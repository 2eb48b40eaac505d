"""Learned jobs: hospital clusters, wait forecasts and reject scores for landed lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from waitlens.operators.clustering import hospital_profiles, kmeans
from waitlens.operators.forecasting import forecast_waits
from waitlens.operators.scoring import suspect_submission_scores
from waitlens.plans.model import fact_of
from waitlens.sources.tables import Landing

# Forecast set-up: train on months up to TRAIN_UNTIL, forecast the six months after.
TRAIN_UNTIL, FORECAST_FROM, FORECAST_TO = "202506", "202507", "202512"
# Reviews of lines received before this day train the reject score; later ones are scored.
REVIEW_SPLIT = "2024-01-01"


def hospital_wait_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four k-means clusters of hospitals by mean hours on the four indicators."""
    return kmeans(hospital_profiles(fact_of(spark, data_dir)), k=4)


def wait_forecast_next_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each eligible hospital's wait to physician for the last six months, trained on earlier months."""
    return forecast_waits(fact_of(spark, data_dir), TRAIN_UNTIL, FORECAST_FROM, FORECAST_TO)


def suspect_submission_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that reviewers reject each later-reviewed landed line."""
    land = Landing(spark, data_dir)
    return suspect_submission_scores(land.reviews, land.extract, land.aliases, land.labels, REVIEW_SPLIT)
