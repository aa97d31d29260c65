"""Extraction queries compared with their reference SQL on two table sets."""

from __future__ import annotations

import pytest

from fieldlog.plans import extraction, extraction_sql
from tests.compare import assert_same

CASES = [
    (extraction.run_series_windows, extraction_sql.SERIES_WINDOWS),
    (extraction.run_extract_observations, extraction_sql.EXTRACT_OBSERVATIONS),
    (extraction.run_series_row_counts, extraction_sql.SERIES_ROW_COUNTS),
    (extraction.run_drop_empty_series, extraction_sql.DROP_EMPTY_SERIES),
    (extraction.run_trim_to_window, extraction_sql.TRIM_TO_WINDOW),
    (extraction.run_assign_readings_to_series, extraction_sql.ASSIGN_READINGS_TO_SERIES),
    (extraction.run_distinct_readings, extraction_sql.DISTINCT_READINGS),
    (extraction.run_correct_clock_drift, extraction_sql.CORRECT_CLOCK_DRIFT),
    (extraction.run_localize_series, extraction_sql.LOCALIZE_SERIES),
    (extraction.run_encode_logger_clock, extraction_sql.ENCODE_LOGGER_CLOCK),
    (extraction.run_decode_logger_clock, extraction_sql.DECODE_LOGGER_CLOCK),
    (extraction.run_normalize_clocks, extraction_sql.NORMALIZE_CLOCKS),
    (extraction.run_series_overlapping, extraction_sql.SERIES_OVERLAPPING),
    (extraction.run_clamp_series_window, extraction_sql.CLAMP_SERIES_WINDOW),
    (extraction.run_select_series, extraction_sql.SELECT_SERIES),
    (extraction.run_publishable_sites, extraction_sql.PUBLISHABLE_SITES),
    (extraction.run_series_with_sites, extraction_sql.SERIES_WITH_SITES),
    (extraction.run_unpivot_readings, extraction_sql.UNPIVOT_READINGS),
    (extraction.run_order_observations, extraction_sql.ORDER_OBSERVATIONS),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, which, run, sql):
    tables = request.getfixturevalue(which)
    assert_same(run(spark, tables), sql, tables)
