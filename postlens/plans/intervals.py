"""One keyword under every lookback label at once."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions.dates import INTERVAL_LABELS, lookback_range, resolve_as_of
from postlens.plans import search as S
from postlens.plans.report import report_sections


def interval_reports(archive: DataFrame, keyword: S.Keywords, as_of: dt.date | str | None = None,
                     regex: bool = False) -> DataFrame:
    """The topic report for each label, with the label in ``interval_label``.

    The widest lookback is searched once; each matched row is then tagged with
    every label whose days include its day.
    """
    as_of = resolve_as_of(as_of)
    widest = S.search_posts(archive, keyword, "Last week", as_of, regex)
    covering = F.filter(
        F.array(*[F.struct(F.lit(label).alias("label"), F.lit(lookback_range(label, as_of)[0]).alias("first"))
                  for label in INTERVAL_LABELS]),
        lambda s: F.col("day") >= s["first"],
    )
    tagged = (widest.select(F.explode(covering).alias("c"), "text")
              .select(F.col("c.label").alias("interval_label"), "text"))
    labels = archive.sparkSession.range(1).select(
        F.explode(F.array(*[F.lit(label) for label in INTERVAL_LABELS])).alias("interval_label"))
    return report_sections(tagged, labels, ["interval_label"])
