"""Queries that train and evaluate models for imputing missing values."""

import logging

from pyspark.sql import DataFrame, SparkSession

from starclean.domain import DAILY_JOB
from starclean.functions.text import match_key
from starclean.models.category import CategoryModel, category_label, is_holdout
from starclean.models.spread import SpreadModel, median_errors
from starclean.operators.facts import is_after_watermark
from starclean.plans.facts import read_raw_watermark
from starclean.schemas import PRICE_COLUMNS
from starclean.sources.raw import read_table

log = logging.getLogger(__name__)


def learn_type_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each product's category from its name, holding out 20% of the names for evaluation."""
    types = read_table(spark, data_dir, "type_dim")
    labeled_names = types.select(
        "id",
        match_key("type_name").alias("name"),
        category_label("category").alias("label"),
    )
    examples = labeled_names.withColumn("held_out", is_holdout("name"))
    model = CategoryModel.fit(examples.filter("NOT held_out"))
    predictions = model.predict(examples).drop("name")
    log.info(
        "held-out accuracy: model %s, baseline %s",
        *model.accuracies(predictions.filter("held_out"))
    )
    return predictions


def learn_sell_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on facts up to the daily job's watermark and predict sell prices for the facts after it."""
    facts = read_table(spark, data_dir, "price_fact")
    is_new = is_after_watermark(read_raw_watermark(spark, data_dir, DAILY_JOB))
    predictions = SpreadModel.fit(facts.filter(~is_new)).predict(
        facts.filter(is_new).filter("buy_price > 0")
    )
    log.info(
        "median relative error: model %s, baseline %s", *median_errors(predictions)
    )
    return predictions.select("id", *PRICE_COLUMNS, "predicted_sell")
