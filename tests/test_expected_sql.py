"""Jobs against expected-result SQL run by DuckDB over the same tables."""

import os

import duckdb
import pytest

from tickloom.plans import cdc, feeds, maintenance

CASES = {
    "cdc_topic_route": (cdc.cdc_topic_route, cdc.CDC_TOPIC_ROUTE_SQL),
    "cdc_schema_filter": (cdc.cdc_schema_filter, cdc.CDC_SCHEMA_FILTER_SQL),
    "feed_epoch_date": (cdc.feed_epoch_date, cdc.FEED_EPOCH_DATE_SQL),
    "cdc_message_key": (cdc.cdc_message_key, cdc.CDC_MESSAGE_KEY_SQL),
    "feed_replay_duplicates": (feeds.feed_replay_duplicates, feeds.FEED_REPLAY_DUPLICATES_SQL),
    "feed_constraint_check": (maintenance.feed_constraint_check, maintenance.FEED_CONSTRAINT_CHECK_SQL),
    "profile_constraint_check": (maintenance.profile_constraint_check, maintenance.PROFILE_CONSTRAINT_CHECK_SQL),
}

TABLES = ["change_log", "feed_records", "price_feed", "volume_feed", "company_profile"]


def _norm(rows):
    return sorted(tuple(str(v) for v in r) for r in rows)


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_job_matches_expected_sql(spark, data_dir, name, scale):
    root = os.path.join(data_dir, scale)
    if not os.path.isdir(root):
        pytest.skip(f"{root} not present")
    job, sql = CASES[name]
    got = job(spark, root)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t + '.parquet')}')")
    want = con.execute(sql).fetchall()
    assert _norm(got.collect()) == _norm(want)
