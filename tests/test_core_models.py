"""The staging, intermediate and mart models agree with their reference SQL."""

import pytest

from ridelake.jobs import layers
from tests.conftest import assert_matches_reference

CORE = [
    "stg_cities", "stg_drivers", "stg_riders", "stg_trips", "stg_payments",
    "stg_driver_status_events_full", "ephemeral_drivers", "int_trips", "int_payments",
    "int_trips_enriched", "int_driver_metrics", "int_rider_metrics", "facts_trips",
    "dim_drivers", "dim_riders", "dim_cities", "top_drivers_by_revenue",
    "fraud_detection_insights",
]


@pytest.mark.parametrize("name", CORE)
def test_core_model_matches_reference_sf001(spark, sf01, name):
    df = getattr(layers, name)(spark, sf01)
    assert_matches_reference(df, sf01, name)


@pytest.mark.parametrize("name", CORE)
def test_core_model_matches_reference_odd(spark, odd, name):
    df = getattr(layers, name)(spark, odd)
    assert_matches_reference(df, odd, name)
