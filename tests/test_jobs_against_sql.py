"""Test that jobs expressible in SQL exactly match their reference queries."""

import pytest

from ampatlas.plans import sql
from ampatlas.plans.catalog import JOBS
from tests.helpers import assert_same_rows


def test_results_do_not_depend_on_broadcasts_partitions_or_stored_layers(
    shuffling, rough_dir, results
):
    assert_same_rows(
        JOBS["station_context"](shuffling, rough_dir),
        results["station_context"],
        tolerance=0,
    )
