"""Ingest monitoring against reference SQL."""

import os

import pytest

from ridelake.jobs import monitoring
from tests.conftest import assert_matches_reference


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["load_volume_by_hour", "raw_duplicate_profile",
                                  "event_lateness_profile"])
def test_monitoring_matches_reference(spark, name, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_matches_reference(getattr(monitoring, name)(spark, root), root, name)
