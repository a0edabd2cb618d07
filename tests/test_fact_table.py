"""Tests for fact table deduplication and file split size configuration."""

import random

import pytest
from starclean.operators.facts import get_current_quotes
from starclean.operators.versions import get_latest_records
from starclean.schemas import PRICE_FACT_SCHEMA
from starclean.session import use_small_splits
from tests.compare import collect_sorted_rows
from tests.warehouses import make_fact


def test_deduplication_distinguishes_keys_differing_only_in_high_bits(frame):
    rows = [
        make_fact(id, type=type_id)
        for id, type_id in enumerate((1, 1 + 2**24, 1 - 2**63, 1))
    ]
    assert (
        collect_sorted_rows(get_latest_records(frame(rows, **PRICE_FACT_SCHEMA)))
        == rows[1:]
    )


def test_use_small_splits_restores_config_and_respects_session_override(
    spark, configure
):
    key = "spark.sql.files.maxPartitionBytes"
    original_value = spark.conf.get(key)
    with use_small_splits(spark, spark):
        assert spark.conf.get(key) != original_value
    assert spark.conf.get(key) == original_value
    configure(key, "1g")
    with use_small_splits(spark):
        assert spark.conf.get(key) == "1g"
