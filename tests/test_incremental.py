"""Tests for incremental jobs with stored tables: reruns, interruptions and new data."""

import json
import re
from datetime import date

import pytest

from haulmail import FolderWarehouse
from haulmail.jobs.routing import candidate_monthly_refresh
from haulmail.sources.flat_files import write_csv
from tests.brute_force import EXPECTED
from tests.helpers import (
    assert_same_rows,
    column,
    collect_rows,
)

LOAD = 70_000_001


def test_routing_table_refresh_is_resumable_and_idempotent(
    spark, odd_folder, odd_model, tmp_path
):
    warehouse = FolderWarehouse(spark, odd_folder)

    def refresh(month):
        month_start = date(2026, month, 1)
        return candidate_monthly_refresh(
            spark, warehouse, month=month_start, output=str(tmp_path)
        )

    march_rows = collect_rows(refresh(3))
    assert_same_rows(refresh(3), march_rows)
    next(tmp_path.glob("*2026-03/_SUCCESS")).unlink()
    assert_same_rows(refresh(5), EXPECTED["candidate_monthly_refresh"](odd_model))
    assert set(column(refresh(5), "status")) == {"active", "removed"}
    with pytest.raises(ValueError, match="after the end date"):
        refresh(6)
