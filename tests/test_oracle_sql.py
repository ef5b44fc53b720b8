"""Jobs whose result plain SQL states, against DuckDB running that SQL on the same tables."""

import duckdb
import pytest

from dockline.plans import landing

from .compare import assert_rows_match

TABLES = ["feed_fetches", "feed_manifests", "station_messages"]


@pytest.fixture(scope="module")
def duck(sf_query):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_query}/{t}.parquet')")
    return con


def rows_of(con, sql):
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()]


@pytest.mark.parametrize("job,sql,key", [
    (landing.fetch_cadence, landing.FETCH_CADENCE_SQL, ("source_name", "api_url")),
    (landing.payload_size_trend, landing.PAYLOAD_SIZE_TREND_SQL, ("source_name", "feed_name", "day")),
    (landing.duplicate_payloads, landing.DUPLICATE_PAYLOADS_SQL, ("api_url", "first_fetch_id")),
])
def test_job_matches_sql(spark, sf_query, duck, job, sql, key):
    expected = {tuple(r[k] for k in key): r for r in rows_of(duck, sql)}
    assert_rows_match(job(spark, sf_query).collect(), expected, lambda d: tuple(d[k] for k in key))
