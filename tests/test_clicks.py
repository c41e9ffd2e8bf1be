"""Click parsing and per-user gap statistics, checked against plain Python."""

import math
import statistics
from datetime import datetime, timedelta, timezone

from clickwise.operators.clicks import parse_log, valid_clicks
from clickwise.operators.ordering import epoch_runs, gap_stats_from_runs

SCHEMA = "usrid BIGINT, evt_lbl STRING, occ_tim STRING, tch_typ INT"

# Made-up clicks for the test, with odd rows: a bad path, a null path, a bad
# time, a null time, an exact repeat and clicks out of time order.
ROWS = [
    (1, "10-2-3", "2018-03-05 10:00:00", 0),
    (1, "10-2-3", "2018-03-05 10:00:00", 0),
    (1, "12-1-1", "2018-03-05 09:59:30", 1),
    (1, "7-4-4", "2018-03-06 00:00:00", 2),
    (2, "x-1-1", "2018-03-05 10:00:00", 0),
    (2, None, "2018-03-05 10:00:00", 0),
    (2, "3-1-1", "2018-13-05 10:00:00", 0),
    (2, "3-1-1", None, 0),
    (2, "3-1-1", "2018-03-10 23:59:59", 3),
    (3, "5-5-5", "2018-03-01 00:00:01", 1),
    (3, "5-5-6", "2018-03-01 00:00:11", 1),
]


def _epoch(text):
    wall = datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    return int((wall - timedelta(hours=8)).replace(tzinfo=timezone.utc).timestamp())


def test_parse_marks_invalid_rows(spark):
    parsed = parse_log(spark.createDataFrame(ROWS, SCHEMA)).toPandas()
    assert len(parsed) == len(ROWS)
    assert sorted(parsed["reason"].dropna()) == ["bad_path", "bad_time", "null_path", "null_time"]
    ok = parsed[parsed["is_valid"]]
    assert len(ok) == len(ROWS) - 4
    for _, row in ok.iterrows():
        assert row["category"] == int(row["evt_lbl"].split("-")[0])
        assert row["epoch"] == _epoch(row["occ_tim"])
        assert row["hour"] == int(row["occ_tim"][11:13])
        assert row["day"] == int(row["occ_tim"][8:10])


def test_gap_stats_match_brute_force(spark):
    valid = valid_clicks(parse_log(spark.createDataFrame(ROWS, SCHEMA)))
    got = {r["usrid"]: r for r in gap_stats_from_runs(epoch_runs(valid)).collect()}
    by_user = {}
    for user, path, text, _ in ROWS:
        try:
            epoch = _epoch(text)
            int(path.split("-")[0])
        except (TypeError, ValueError, AttributeError):
            continue
        by_user.setdefault(user, []).append(epoch)
    assert set(got) == set(by_user)
    for user, epochs in by_user.items():
        epochs.sort()
        gaps = [b - a for a, b in zip(epochs, epochs[1:])]
        row = got[user]
        if not gaps:
            assert row["gap_mean"] is None
            continue
        assert math.isclose(row["gap_mean"], statistics.fmean(gaps))
        assert row["gap_min"] == min(gaps) and row["gap_max"] == max(gaps)
        if len(gaps) > 1:
            assert math.isclose(row["gap_std"], statistics.stdev(gaps), rel_tol=1e-9)
        else:
            assert row["gap_std"] is None
