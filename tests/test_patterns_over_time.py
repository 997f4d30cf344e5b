"""Bursts, sessions, phrases and communities against plain computations."""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import Counter, defaultdict
from itertools import product
from math import isclose, log

import pytest

from postlens import schemas
from postlens.functions.text import counting_tokens
from postlens.plans import bursts, influence, sessions
from postlens.sources.tables import read_table

DAY = dt.date(2024, 1, 1)


def all_day_choices(own, total, share, cost):
    """The best choice of days in bursts, among all of them."""
    best = None
    for chosen in product((0, 1), repeat=len(own)):
        gain = sum(r * log(2) + (n - r) * log((1 - 2 * share) / (1 - share)) for on, r, n in zip(chosen, own, total) if on)
        starts = sum(on and not (i and chosen[i - 1]) for i, on in enumerate(chosen))
        key = (round(gain - cost * starts, 9), -sum(chosen))
        best = max(best, (key, chosen)) if best else (key, chosen)
    return best


@pytest.mark.parametrize("seed", range(60))
def test_bursts_are_the_best_of_all_choices(seed):
    rng = random.Random(seed)
    total = [rng.randint(1, 60) for _ in range(rng.randint(1, 9))]
    own = [min(n, rng.choice([0, 0, 1, 2, 9, 20])) for n in total]
    share, cost = sum(own) / sum(total), log(len(total))
    days = [(i, r, n, sum(total[:i])) for i, (r, n) in enumerate(zip(own, total)) if r]
    found = bursts.best_periods(days, share, cost)
    if share >= 0.5 or not days:
        assert found == []
        return
    (value, negative_days), _ = all_day_choices(own, total, share, cost)
    assert isclose(sum(f[3] for f in found), value, abs_tol=1e-6)
    assert sum(days[b][0] - days[a][0] + 1 for a, b, *_ in found) == -negative_days
    assert all(n == sum(own[days[a][0]:days[b][0] + 1]) for a, b, n, _ in found)


def test_burst_rows(spark):
    rows = [(DAY + dt.timedelta(days=i), "#event", n) for i, n in enumerate([2, 2, 30, 40, 2, 2])] + [(DAY + dt.timedelta(days=i), "#all", 200) for i in range(6)]
    got = bursts.hashtag_bursts(spark.createDataFrame(rows, "day date, token string, occurrences long")).collect()
    assert [tuple(r)[:4] for r in got] == [("#event", DAY + dt.timedelta(days=2), DAY + dt.timedelta(days=3), 70)]


def test_sessions_equal_a_plain_loop(spark):
    # Made-up posts around midnight, with copies, late arrivals and one post without a time.
    rng = random.Random(3)
    start, rows = dt.datetime(2024, 1, 1, 20, tzinfo=dt.timezone.utc), []
    for i in range(400):
        at = start + dt.timedelta(minutes=rng.choice([rng.randrange(600), 30 * rng.randrange(20)]))
        value = {"id": i, "text": "x"} | ({} if i % 9 == 0 else {"timestamp_ms": str(int(at.timestamp() * 1000))})
        rows.append((i, at if i % 9 == 0 else start, rng.choice(["ann", "Ann", "bob"]), json.dumps(value)))
    rows += [(400 + i, start + dt.timedelta(days=9), r[2], r[3]) for i, r in enumerate(rows[:50])] + [(999, start, None, '{"text":"x"}'), (1000, start, "ann", "{}")]
    times = defaultdict(list)
    for _, arrived, author, value in rows[:400]:
        ms = json.loads(value).get("timestamp_ms")
        times[author].append(dt.datetime.fromtimestamp(int(ms) / 1000, dt.timezone.utc) if ms else arrived)
    want = []
    for author, own in times.items():
        for at in sorted(own):
            if want and want[-1][0] == author and at - want[-1][2] <= dt.timedelta(minutes=30):
                want[-1][2:] = at, want[-1][3] + 1
            else:
                want.append([author, at, at, 1])
    got = sessions.author_sessions(spark.createDataFrame(rows, schemas.STATUS_STREAM)).collect()
    assert {tuple(r) for r in got} == {(a, b.replace(tzinfo=None), c.replace(tzinfo=None), n) for a, b, c, n in want}
    assert len(got) == len(want)


def plain_communities(links):
    near = defaultdict(Counter)
    for a, b, n in links:
        if a != b:
            near[a][b] += n
            near[b][a] += n
    labels = {a: a for a in near}
    for _ in range(20):
        votes = {a: Counter({labels[a]: max(near[a].values())}) for a in near}
        for a in near:
            for b, n in near[a].items():
                votes[a][labels[b]] += n
        labels = {a: min(v, key=lambda label: (-v[label], label)) for a, v in votes.items()}
    return labels


def test_communities(spark):
    group = lambda names: [(a, b, 1) for a in names for b in names if a < b]
    two = group("abcd") + group("wxyz") + [("d", "w", 1), ("q", "q", 5)]
    rng = random.Random(8)
    mixed = [(f"u{rng.randrange(40)}", f"u{rng.randrange(40)}", rng.randint(1, 3)) for _ in range(90)]
    for links in (two, mixed):
        got = dict(map(tuple, influence.account_communities(spark.createDataFrame(links, "source string, target string, links long")).collect()))
        assert got == plain_communities(links)
        if links is two:
            assert len({got[n] for n in "abcd"}) == len({got[n] for n in "wxyz"}) == 1 and got["a"] != got["z"] and "q" not in got


def test_scores_of_accounts_are_not_broadcast(spark):
    """Their number grows with the feed, so no step may collect them on the driver."""
    links = spark.createDataFrame([("a", "b", 2), ("b", "c", 1), ("c", "a", 1)], "source string, target string, links long")
    scored = influence.influential_accounts(links)
    assert "Broadcast" not in scored._jdf.queryExecution().executedPlan().toString()
    assert abs(sum(r["score"] for r in scored.collect()) - 1) < 1e-9
