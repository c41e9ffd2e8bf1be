"""Every per-user feature job against a plain reading of the same files, row by row."""

import math
import os
import re
import statistics
import unicodedata
from collections import Counter, defaultdict
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from clickwise.plans import feature_table, reports, user_features

WEEKS = {1: range(4, 11), 2: range(11, 18), 3: range(18, 25), 4: range(25, 32)}
PAIRS = ((1, 2), (2, 3), (3, 4))


def parsed(row):
    """(category, seconds since 1970 at UTC+8, time) of a valid click, else None."""
    parts = (row["evt_lbl"] or "").split("-")
    first = parts[0].strip()
    if len(parts) < 3 or not first or any(unicodedata.category(c) != "Nd" for c in first):
        return None
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", row["occ_tim"] or ""):
        return None
    try:
        time = datetime.strptime(row["occ_tim"], "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    return int(first), int((time - datetime(1970, 1, 1)).total_seconds()) - 8 * 3600, time


def top(counts):
    return min(counts, key=lambda v: (-counts[v], v)) if counts else None


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def plain(request):
    """(folder, features by user): what each profile user's clicks come to."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    table = {n: pq.read_table(f"{folder}/{n}.parquet").to_pylist() for n in ("profile_train", "profile_test", "log_train", "log_test")}
    clicks, seen = defaultdict(list), set()
    for row in table["log_train"] + table["log_test"]:
        seen.add(row["usrid"])
        if parsed(row):
            clicks[row["usrid"]].append((*parsed(row), row["tch_typ"]))
    users = {}
    for user in {r["usrid"] for r in table["profile_train"] + table["profile_test"]}:
        mine = clicks[user]
        epochs = sorted(c[1] for c in mine)
        gaps = [b - a for a, b in zip(epochs, epochs[1:])]
        hours, categories = Counter(c[2].hour for c in mine), Counter(c[0] for c in mine)
        days = [c[2].day for c in mine]
        u = dict(n=len(mine), active=int(user in seen), hours=hours, categories=categories, epochs=epochs,
                 channels=[sum(c[3] == k for c in mine) or None for k in range(3)],
                 bounds=(min(days), max(days)) if days else (None, None), last=epochs[-1] if epochs else None,
                 gaps=(statistics.fmean(gaps), statistics.stdev(gaps) if len(gaps) > 1 else None, min(gaps), max(gaps)) if gaps else (None,) * 4)
        for week, span in WEEKS.items():
            inside = Counter(c[0] for c in mine if c[2].day in span)
            count = sum(inside.values())
            u[week] = (count or None, count / len(mine) if count else None, max(inside.values()) if inside else None)
        users[user] = u
    return folder, users


def same(got, want):
    if isinstance(want, float) and got is not None:
        return math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-9)
    return got == want


def check(df, want):
    """``df`` holds exactly the rows ``want``, compared in the order of their first two columns."""
    rows = sorted((tuple(r) for r in df.collect()), key=lambda r: r[:2] if r[1] is not None else (r[0], -1))
    want = sorted(want, key=lambda r: r[:2] if r[1] is not None else (r[0], -1))
    assert len(rows) == len(want)
    wrong = [(g, w) for g, w in zip(rows, want) if len(g) != len(w) or not all(map(same, g, w))]
    assert not wrong, wrong[:3]


def zeros(values):
    return [v or 0 for v in values]


def due(last, gap):
    """The projected next click falls in the week after the month."""
    return int(last is not None and gap is not None and 1522512000 < last + gap < 1523116800)


PER_USER = {
    "activity_flags": lambda u: [u["active"]],
    "user_event_counts": lambda u: [u["n"]],
    "user_gap_stats": lambda u: u["gaps"],
    "user_activity_summary": lambda u: [u["n"], *zeros(u["gaps"])],
    "user_channel_counts": lambda u: u["channels"],
    "top_hour": lambda u: [top(u["hours"]), max(u["hours"].values(), default=None)],
    "top_category": lambda u: [top(u["categories"]), max(u["categories"].values(), default=None)],
    "user_day_bounds": lambda u: u["bounds"],
    "user_last_event_time": lambda u: [u["last"]],
    "user_week_counts": lambda u: [u[w][0] for w in WEEKS],
    # A user without clicks has shares of 0; an active user's empty week has none.
    "user_week_shares": lambda u: [u[w][1] if u["n"] else 0.0 for w in WEEKS],
    "user_week_max_repeat": lambda u: [u[w][2] for w in WEEKS],
    "user_week_deltas": lambda u: [(u[a][m] or 0) - (u[b][m] or 0) for a, b in PAIRS for m in range(3)],
    "next_event_due_flags": lambda u: [due(u["last"], u["gaps"][3]), due(u["last"], u["gaps"][0])],
}


@pytest.mark.parametrize("job", PER_USER)
def test_one_row_per_user(spark, plain, job):
    folder, users = plain
    check(getattr(user_features, job)(spark, folder), [(i, *PER_USER[job](u)) for i, u in users.items()])


@pytest.mark.parametrize("job, key", [("user_hour_counts", "hours"), ("user_category_counts", "categories")])
def test_long_counts(spark, plain, job, key):
    folder, users = plain
    check(getattr(user_features, job)(spark, folder), [(i, v, n) for i, u in users.items() for v, n in u[key].items()])


@pytest.mark.parametrize("job, key", [("top_hour_ties", "hours"), ("top_category_ties", "categories")])
def test_ties(spark, plain, job, key):
    folder, users = plain
    want = []
    for i, u in users.items():
        best = [(v, n) for v, n in u[key].items() if n == max(u[key].values())]
        want += [(i, v, n, len(best)) for v, n in best]
    check(getattr(user_features, job)(spark, folder), want)


def test_filled_week_counts_take_the_nearest_earlier_user(spark, plain):
    folder, users = plain
    want, last = [], [None] * 4
    for i in sorted(users):
        last = [users[i][w][0] or old for w, old in zip(WEEKS, last)]
        want.append((i, *last))
    check(user_features.forward_fill_week_counts(spark, folder), want)


def test_feature_table_holds_the_same_values_filled(spark, plain):
    folder, users = plain
    table = feature_table.build_feature_table(spark, folder).select(
        "usrid", "n_events", "is_active", "top_hour", "gap_mean", "gap_std", "gap_min", "gap_max", "channel_0", "channel_1", "channel_2",
        "p4_count", "p4_share", "p4_max_repeat", "first_day", "last_day", "top_category", "last_epoch", "category_counts")
    check(table, [(i, u["n"], u["active"], *zeros([top(u["hours"]), *u["gaps"], *u["channels"], *u[4], *u["bounds"], top(u["categories"])]),
                   u["last"], dict(u["categories"])) for i, u in users.items()])


def test_ordered_log_numbers_every_click(spark, plain):
    folder, users = plain
    log = user_features.sort_user_events(spark, folder).select("usrid", "seq", "epoch", "n_user").toPandas()
    log = log[log.usrid.isin(users)].sort_values(["usrid", "seq"])
    want = [(i, k, e, u["n"]) for i, u in sorted(users.items()) for k, e in enumerate(u["epochs"], 1)]
    assert list(log.itertuples(index=False, name=None)) == want


def test_user_table(spark, plain):
    folder, users = plain
    got = {r["usrid"]: (r["is_active"], r["top_hour"]) for r in reports.prepare_user_table(spark, folder).collect()}
    assert got == {i: (u["active"], top(u["hours"])) for i, u in users.items()}
