"""Text columns and storage shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.session import work_folder

SPACES = r"[ \t-\r]+"  # ASCII white space: space, tab, LF, VT, FF, CR
ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words(text: Column) -> Column:
    """Words of a text between ASCII white space, in order; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def stored(df: DataFrame, name: str, **options: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder, with Parquet ``options``, and read it back.

    What follows starts from these files, so a lost executor repeats only its own
    share of the later work, and rows cannot change between two uses.
    """
    path = work_folder(df.sparkSession, name)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_groups(df: DataFrame, groups: DataFrame, same: Column, row_id: str, salts: int = 32) -> DataFrame:
    """Join each row to its group's row in ``groups``; a large group is spread over many tasks.

    ``same`` states when a row belongs to a group. ``groups`` has one row per group.
    """
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(F.lit("salt"), row_id), F.lit(salts)))
    copies = groups.withColumn("_salt_of_group", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(salts - 1).cast("long"))))
    return salted.join(copies, same & (F.col("_salt") == F.col("_salt_of_group"))).drop("_salt", "_salt_of_group")


def join_counted(rows: DataFrame, keys: DataFrame, on: list[str], total: int, most: int = 10_000) -> DataFrame:
    """Inner join of ``rows`` to ``keys``, which has one row per key and in ``n`` the number of its rows.

    At most ``most`` keys hold more than one in ``most`` of all ``total`` rows. Only these
    are broadcast, so no task of the shuffle for the others meets a hot key.
    """
    common = F.col("n") * most > total
    often = keys.where(common)
    others = rows.join(F.broadcast(often.select(on)), on, "left_anti").join(keys.where(~common), on)
    return rows.join(F.broadcast(often), on).unionByName(others)
