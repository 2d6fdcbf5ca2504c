"""Jobs whose result a SQL statement can state, compared with that statement run by DuckDB."""

import math

import duckdb
import pytest

from tessera.plans import  inventory, wine


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _rows(records):
    return sorted((tuple(_norm(x) for x in r) for r in records), key=repr)


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def views(request, data_root):
    data_dir = f"{data_root}/{request.param}"
    con = duckdb.connect()
    for t in inventory.INPUT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return data_dir, con


def test_column_profile_matches_sql_within_rounding(spark, views):
    # Means of short decimals can sit exactly half-way at the sixth decimal, so compare with a tolerance.
    data_dir, con = views
    got = {r.column_name: r for r in wine.profile(spark, data_dir).collect()}
    want = {r[0]: r for r in con.execute(wine.COLUMN_PROFILE_SQL).fetchall()}
    assert set(got) == set(want)
    for name, w in want.items():
        g = got[name]
        assert (g.n_rows, g.n_null, g.n_distinct) == tuple(w[1:4])
        for a, b in zip((g.min_value, g.max_value, g.mean, g.std_pop, g.mode), w[4:]):
            assert (a is None and b is None) or a == pytest.approx(b, rel=1e-9, abs=1e-12)
