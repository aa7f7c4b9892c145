"""Test that sketch-based approximate aggregates stay within their error bounds."""

from collections import defaultdict

import numpy as np
import pytest

from beltline.plans import changes, changes_sql, history, history_sql
from tests.support import collect_dicts, to_sorted_tuples


@pytest.fixture(params=["large", "awkward"])
def tables(request, sample, awkward):
    """Return the largest sample (sketches are exact on small inputs) or the edge-case dataset."""
    return sample("sf0.1") if request.param == "large" else awkward


def values_by_group(dataset, statement):
    groups = defaultdict(list)
    for row in dataset.rows(statement):
        group, value = row.values()
        groups[group].append(value)
    return {group: np.array(values) for group, values in groups.items()}


def assert_quantile(values, estimate, quantile):
    assert estimate in values
    assert np.mean(values < estimate) <= quantile + 0.01
    assert np.mean(values <= estimate) >= quantile - 0.01


def test_active_counts(tables):
    estimated = to_sorted_tuples(tables.run(history.approx_active_counts))
    exact = to_sorted_tuples(tables.sql(history_sql.EXACT_ACTIVE_COUNTS_SQL))
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    for estimated_row, exact_row in zip(estimated, exact):
        assert estimated_row[2:] == pytest.approx(exact_row[2:], rel=0.05)


def test_utilization_quantiles(tables):
    ratios = values_by_group(tables, history_sql.UTILIZATION_RATIOS_SQL)
    rows = collect_dicts(tables.run(history.approx_utilization_quantiles))
    assert sorted(row["product"] for row in rows) == sorted(ratios)
    for row in rows:
        assert row["samples"] == len(ratios[row["product"]])
        for percentile in (10, 50, 90):
            assert_quantile(
                ratios[row["product"]], row[f"p{percentile}"], percentile / 100
            )


def test_ingest_lag(tables):
    lags_by_hour = values_by_group(tables, changes_sql.INGEST_LAGS_SQL)
    rows = collect_dicts(tables.run(changes.approx_ingest_lag))
    assert sorted(row["hour_start"] for row in rows) == sorted(lags_by_hour)
    for row in rows:
        lags = lags_by_hour[row["hour_start"]]
        assert (row["messages"], row["max_lag_ms"]) == (len(lags), lags.max())
        for percentile in (50, 95):
            assert_quantile(lags, row[f"p{percentile}_ms"], percentile / 100)
