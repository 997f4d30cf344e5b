"""Periods in which a hashtag was used far more than usual.

On each day a hashtag is either at its usual share of all hashtag occurrences or at twice
that share. The periods at twice the share are those that explain its daily counts best,
where each period has to outweigh a fixed cost; one pass over a token's days finds them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from math import log

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_BURSTS = "token string, first_day date, last_day date, occurrences long, weight double"
Day = tuple[int, int, int, int]  # number of the day, occurrences of the token, of all tokens, of all on earlier days


def best_periods(days: Sequence[Day], share: float, cost: float) -> list[tuple[int, int, int, float]]:
    """First and last position in ``days``, occurrences and weight of each burst, in order.

    ``days`` are those on which the token occurs. A burst starts and ends on such days, since
    any other day speaks against it. Of equally good sets the one with fewest days counts.
    """
    if share >= 0.5:
        return []
    other = log((1 - 2 * share) / (1 - share))  # what an occurrence of another token adds
    gain = lambda own, all_: own * log(2) + (all_ - own) * other
    usual, burst = (0.0, 0, None), None  # sum, days in bursts less than 0, periods so far
    for k, (number, own, total, before) in enumerate(days):
        opened = (usual[0] - cost + gain(own, total), usual[1] - 1, (usual[2], k))
        if burst:
            last, _, last_total, last_before = days[k - 1]
            between = before - last_before - last_total
            going_on = (burst[0] + gain(0, between) + gain(own, total), burst[1] - number + last, burst[2])
            opened = max(going_on, opened, key=lambda s: s[:2])
        burst = opened
        ended = (burst[0], burst[1], (*burst[2], k))
        usual = max(usual, ended, key=lambda s: s[:2])
    found, periods = [], usual[2]
    while periods:
        periods, first, last = periods
        own = sum(day[1] for day in days[first:last + 1])
        found.append((first, last, own, gain(own, days[last][3] + days[last][2] - days[first][3]) - cost))
    return found[::-1]


def hashtag_bursts(counts: DataFrame) -> DataFrame:
    """The bursts of every token in daily counts (``day``, ``token``, ``occurrences``)."""
    totals = counts.groupBy("day").agg(F.sum("occurrences").alias("total"))
    n_days, everything = totals.agg(F.count("day"), F.sum("total")).first()
    earlier = Window.orderBy("day")  # one row per calendar day
    days = totals.select("day", F.row_number().over(earlier).alias("number"), "total", (F.sum("total").over(earlier) - F.col("total")).alias("before"))
    per_token = counts.join(days, "day").groupBy("token").agg(F.sort_array(F.collect_list(F.struct("number", "occurrences", "total", "before", "day"))).alias("days"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for token, days in zip(batch["token"].to_pylist(), batch["days"].to_pylist()):
                counted = [(d["number"], d["occurrences"], d["total"], d["before"]) for d in days]
                share = sum(d[1] for d in counted) / everything
                rows += [(token, days[a]["day"], days[b]["day"], own, weight) for a, b, own, weight in best_periods(counted, share, log(n_days))]
            kinds = pa.string(), pa.date32(), pa.date32(), pa.int64(), pa.float64()
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], [c.split()[0] for c in _BURSTS.split(", ")])

    return per_token.mapInArrow(find, _BURSTS)
