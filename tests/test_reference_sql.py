"""Every job that has reference SQL returns the same rows as that SQL run by DuckDB."""

import os

import duckdb
import pytest

from bindery.operators import sql
from bindery.plans import accounts, activity, carts, catalog, commands, quality, replay

from .conftest import as_rows

PLANS = [catalog, carts, commands, accounts, activity, replay, quality]
TABLES = ["books", "users", "carts", "cart_items", "cart_commands", "account_events", "web_requests"]


def job(name):
    for module in PLANS:
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


def duck_rows(base, query):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    rel = con.sql(query)
    return rel.columns, rel.fetchall()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sql.names())
def test_job_matches_reference_sql(spark, data_dir, name, scale):
    base = os.path.join(data_dir, scale)
    columns, expected = duck_rows(base, sql.load(name))
    frame = job(name)(spark, base)
    assert frame.columns == list(columns)
    assert as_rows(frame.collect()) == as_rows(expected)
