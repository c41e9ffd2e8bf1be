"""Visits, moves between categories and features as of a date, against plain versions written out here."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from clickwise.operators import point_in_time
from clickwise.operators.clicks import parse_log, valid_clicks
from clickwise.operators.sessions import category_moves, number_sessions, session_table

START = dt.datetime(2018, 3, 1)


@pytest.fixture(scope="module")
def clicks():
    """Made-up clicks (user, category, second): exact half hours, midnights, repeats, and one user who hardly ever stops."""
    pick = random.Random(5)
    rows = [(1, 10, 0), (1, 10, 1800), (1, 9, 3601), (1, 9, 3601), (1, 12, 3601), (2, 5, 86_399), (2, 5, 86_400), (2, 7, 5 * 86_400)]
    at = 0
    for _ in range(3000):
        at += pick.choice([0, 1, 60, 600, 1800, 1801 if pick.random() < 0.2 else 5])
        rows.append((3, pick.choice([10, 10, 2, 33]), at))
    rows += [(pick.randint(4, 9), pick.randint(1, 3), pick.randint(0, 33 * 86_400)) for _ in range(800)]
    pick.shuffle(rows)
    return rows


@pytest.fixture(scope="module")
def valid(spark, clicks):
    rows = [(u, f"{c}-1-1", str(START + dt.timedelta(seconds=s)), 0) for u, c, s in clicks]
    rows += [(1, "x", "2018-03-02 00:00:00", 0), (77, None, None, None)]
    return valid_clicks(parse_log(spark.createDataFrame(rows, "usrid long, evt_lbl string, occ_tim string, tch_typ int").repartition(3)))


def visits(clicks):
    by_user, out = defaultdict(list), []
    for user, category, second in clicks:
        by_user[user].append((second, category))
    for user, rows in by_user.items():
        rows.sort()
        runs = [[rows[0]]]
        for row in rows[1:]:
            if row[0] - runs[-1][-1][0] > 1800:
                runs.append([])
            runs[-1].append(row)
        out += [(user, number, run) for number, run in enumerate(runs, 1)]
    return out


def test_visits_match_a_plain_scan(valid, clicks):
    start = int((START - dt.datetime(1970, 1, 1)).total_seconds()) - 8 * 3600
    want = {(u, k, start + run[0][0], start + run[-1][0], len(run), len({c for _, c in run})) for u, k, run in visits(clicks)}
    got = [tuple(r) for r in session_table(number_sessions(valid)).collect()]
    assert len(got) == len(want) and set(got) == want


def test_moves_match_a_plain_scan(valid, clicks):
    moves, users = Counter(), defaultdict(set)
    for user, _, run in visits(clicks):
        path = [-1, *[c for _, c in run], -1]
        for step in zip(path, path[1:]):
            moves[step] += 1
            users[step].add(user)
    leaving = Counter()
    for (origin, _), n in moves.items():
        leaving[origin] += n
    got = {(r["from_category"], r["to_category"]): (r["moves"], r["users"], r["share"]) for r in category_moves(number_sessions(valid)).collect()}
    assert got == {step: (n, len(users[step]), n / leaving[step[0]]) for step, n in moves.items()}


def test_past_features_see_only_earlier_clicks(spark, valid, clicks):
    users = spark.createDataFrame([(u,) for u in (1, 2, 3, 4, 5, 99)], "usrid long")
    days = defaultdict(list)
    for user, category, second in clicks:
        days[user].append(((START + dt.timedelta(seconds=second)).date(), category))
    want = set()
    for user in (1, 2, 3, 4, 5, 99):
        for day in point_in_time.CUTOFFS:
            seen = [(d, c) for d, c in days[user] if d < day]
            week = dt.timedelta(days=7)
            top = sorted(Counter(c for _, c in seen).items(), key=lambda x: (-x[1], x[0]))
            want.add((user, day, len(seen), sum(d >= day - week for d, _ in seen), len({d for d, _ in seen}),
                      (day - max(seen)[0]).days if seen else None, top[0][0] if top else None,
                      None if day == dt.date(2018, 4, 1) else sum(day <= d < day + week for d, _ in days[user])))
    got = [tuple(r) for r in point_in_time.features_as_of(users, valid).collect()]
    assert len(got) == len(want) and set(got) == want
