"""Test that sketch-based estimates stay within their error bounds of the exact values."""

import pytest

from shoprelay.reports import profiles
from tests.helpers import SPECS, run_duckdb_query, run_reference_sql
from tests.shops import ShopRows


@pytest.fixture(scope="module", params=["large", "awkward", "empty"])
def source(request, data_dir, awkward, tmp_path_factory):
    if request.param == "empty":
        return ShopRows(tmp_path_factory.mktemp("empty")).order(1).write()
    return str(data_dir / "sf0.1") if request.param == "large" else awkward


def get_exact_values(source, query):
    results = [
        tuple(row.values()) for row in run_duckdb_query(source, query).to_pylist()
    ]
    return {row[:2]: row[2:] for row in results}


def collect_estimates(df):
    return {row[:2]: row[2:] for row in df.collect()}


def close(count):
    return pytest.approx(count, rel=0.05, abs=3)


def test_changed_keys(spark, source):
    exact = get_exact_values(
        source,
        """
        SELECT table_name, coalesce(month, '(all)'), count(*), count(DISTINCT id)
        FROM (SELECT *, strftime(created_at, '%Y-%m') AS month FROM trigger_table)
        GROUP BY table_name, ROLLUP (month)
        """,
    )
    expected = {
        group: (n_changes, close(n_keys))
        for group, (n_changes, n_keys) in exact.items()
    }
    assert collect_estimates(profiles.approx_changed_keys(spark, source)) == expected


def test_hot_keys(spark, source):
    exact = get_exact_values(
        source,
        """
        SELECT table_name, id, count(*), (sum(count(*)) OVER (PARTITION BY table_name))::BIGINT
        FROM trigger_table GROUP BY table_name, id
        """,
    )
    estimates = collect_estimates(profiles.approx_hot_keys(spark, source))
    assert estimates.keys() >= {
        key for key, (count, total) in exact.items() if count >= 0.01 * total
    }
    for key, estimate in estimates.items():
        count, total = exact[key]
        assert count >= 0.005 * total
        assert estimate == (pytest.approx(count, abs=0.005 * total), total)


def test_meta_profile(spark, source):
    exact = get_exact_values(
        source,
        f"""
        SELECT meta_table, meta_key, count(*), count(*) FILTER (coalesce(meta_value, '') = ''),
            max(length(meta_value)), count(DISTINCT owner_id), count(DISTINCT meta_value)
        FROM ({SPECS.statement("meta_rows")}) WHERE meta_key IS NOT NULL GROUP BY ALL
        """,
    )
    expected = {key: (*row[:3], *map(close, row[3:])) for key, row in exact.items()}
    assert collect_estimates(profiles.approx_meta_profile(spark, source)) == expected


def test_order_total_quantiles(spark, source):
    totals = {}
    for order in run_reference_sql(source, "rebuild_orders"):
        if order["order_total_value"] is not None:
            totals.setdefault(order["order_status"], []).append(
                order["order_total_value"]
            )
    estimates = profiles.approx_order_total_quantiles(spark, source).collect()
    assert {row.order_status for row in estimates} == totals.keys()
    for row in estimates:
        values = totals[row.order_status]
        assert row[1:4] == (len(values), min(values), max(values))
        for name, quantile in {"p50": 0.5, "p90": 0.9, "p99": 0.99}.items():
            assert row[name] in values
            assert sum(value < row[name] for value in values) <= (
                quantile + 0.005
            ) * len(values)
            assert sum(value <= row[name] for value in values) >= (
                quantile - 0.005
            ) * len(values)
