"""Jobs against the DuckDB SQL that states their result, on the smallest tables
and on the copy with nulls, repeated rows and repeated keys."""

import os

import duckdb
import pytest

from clickwise.plans import user_features

TABLES = ("profile_train", "profile_test", "flag_train", "submit_sample", "log_train", "log_test")


def _duck(folder, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).df()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_user_event_counts_matches_sql(spark, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = user_features.user_event_counts(spark, path).toPandas().sort_values("usrid").reset_index(drop=True)
    want = _duck(path, user_features.USER_EVENT_COUNTS_SQL).sort_values("usrid").reset_index(drop=True)
    assert list(got["usrid"]) == list(want["usrid"])
    assert list(got["n_events"]) == list(want["n_events"])
