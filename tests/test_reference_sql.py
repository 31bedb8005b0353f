"""Each query that has reference SQL returns the same rows as DuckDB on the sf0.01 tables."""

import pytest

from ecograph.plans import queries
from ecograph.plans.oracle import reference_sql
from tests.compare import assert_same, duck

SQL = reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, sf001, name):
    cols, rows = duck(sf001, SQL[name])
    df = getattr(queries, name)(spark, sf001)
    assert_same(df, cols, rows)


@pytest.mark.parametrize("name", ["parse_compact_time", "species_richness_at_places", "theme_daily_counts"])
def test_matches_reference_sql_on_odd_rows(spark, data_root, name):
    odd = f"{data_root}/../odd" if not __import__("os").path.isdir(f"{data_root}/odd") else f"{data_root}/odd"
    cols, rows = duck(odd, SQL[name])
    df = getattr(queries, name)(spark, odd)
    assert_same(df, cols, rows)
