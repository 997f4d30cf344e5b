"""Secrets, byte-pair encoding, sharding, mixing and quality rules against plain versions.

All texts and credentials here are made up for the tests.
"""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from postlens.llm import bpe, jobs, mixing, quality_rules, secrets, sharding

from ..conftest import data_dir

ODD = [None, "", " \n\t ", "one", "don't  stop now \U0001F600 <|endoftext|> é 12345", "a b c a b c a b c",
       "word " * 30_000, "x" * 5000, "\n\n# $ %\nsame line\nsame line\n", "a b c a b c a b c"]
DOCS = "doc_id long, text string, lang string, source string, size string, shard string, kept string, target string"


def odd_documents(spark):
    """Odd texts with repeated rows, null groups and columns named like results."""
    rows = [(i, t, [None, "en"][i % 2], [None, "web", "é"][i % 3], "x", "x", "x", "x") for i, t in enumerate(ODD)]
    return spark.createDataFrame(rows + rows[-2:], DOCS)


# Secrets.

def test_base_spans():
    # Made-up credentials: a short value, a quoted one, two keys in a run, and a long hexadecimal string.
    text = 'token=abc PASSWORD: "hunter22x" AKIA' + "B" * 16 + " AKIAB é " + "0f" * 12
    got = [(s["kind"], text[s["start"]:s["end"]]) for s in secrets.find_spans(text) if s["kind"] in secrets.BASE_KINDS]
    assert got == [("assign", 'PASSWORD: "hunter22x'), ("access", "AKIA" + "B" * 16), ("hex", "0f" * 12)]


def test_weak_parts_count_only_together():
    key = "Ab1" * 12  # made up
    assert secrets.find_spans(f"see {key} there") == []
    assert secrets.find_spans("user=anna at https://db.example") == []
    kinds = [s["kind"] for s in secrets.find_spans(f"user=anna {key} https://db.example")]
    assert kinds == ["identity", "secret_key", "endpoint"]
    assert secrets.find_spans(f"user=anna {' ' * 300} {key}") == []


def test_masking_leaves_everything_else(spark):
    docs = odd_documents(spark)
    assert sorted(map(str, secrets.mask_secrets(docs).collect())) == sorted(map(str, docs.collect()))
    one = spark.createDataFrame([("a secret=abcdefgh b",)], "text string")  # made up
    assert secrets.mask_secrets(one).first()[0] == "a [SECRET] b"
    assert secrets.mask_secrets(one.limit(0)).collect() == []


# Byte-pair encoding.

def test_ids_match_the_tokenizers_library(spark):
    path = jobs.vocabulary_path()
    other = Tokenizer.from_file(path)
    docs = spark.read.parquet(os.path.join(data_dir("sf0.001"), "documents.parquet")).select("text")
    columns = bpe.BytePairColumns(spark, path)
    texts = docs.unionByName(odd_documents(spark).select("text"))
    rows = texts.select("text", columns.encode(F.col("text")).alias("ids"), columns.round_trip(F.col("text")).alias("both"))
    for row in rows.withColumn("decoded", columns.decode(F.col("ids"))).collect():
        want = other.encode(row["text"] or "", add_special_tokens=False).ids
        assert row["ids"] == want == row["both"]["ids"]
        assert row["decoded"] == row["both"]["text"] == (row["text"] or "")


# Sharding.

@pytest.mark.parametrize("shards", [1, 7])
def test_shards_hold_equal_bytes_and_gapless_slots(spark, shards):
    docs = spark.read.parquet(os.path.join(data_dir("sf0.01"), "documents.parquet"))
    # A third of all rows repeat one text.
    docs = docs.withColumn("text", F.when(F.col("doc_id") % 3 == 0, F.lit("one text " * 40)).otherwise(F.col("text")))
    rows = sharding.shard_documents(docs, shards).collect()
    assert len(rows) == docs.count()
    sizes, slots = Counter(), defaultdict(list)
    for row in rows:
        assert row["size"] == 16 + len((row["text"] or "").encode())
        sizes[row["shard"]] += row["size"]
        slots[row["shard"]].append(row["slot"])
    assert set(sizes) == set(range(shards))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) - min(sizes.values()) <= 2 * max(r["size"] for r in rows)


def test_sharding_odd_and_empty_tables(spark):
    docs = odd_documents(spark)
    rows = sharding.shard_documents(docs, 3).collect()
    assert len(rows) == docs.count() and {r["shard"] for r in rows} <= {0, 1, 2}
    assert sharding.shard_documents(docs.limit(0), 3).collect() == []


def test_texts_move_to_their_shards(spark):
    plan = jobs.document_shards(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan()
    while not plan.nodeName().startswith("Repartition"):
        plan = plan.children().head()
    assert "text#" in plan.output().mkString(" ")


# Mixing.

def plain_targets(sizes: dict, weights=(5, 2, 1), most=3) -> dict:
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    full: set = set()
    while True:
        left = sum(sizes.values()) - sum(most * sizes[s] for s in full)
        rest = [s for s in order if s not in full]
        targets = {s: left * weight[s] / sum(weight[r] for r in rest) for s in rest} | {s: most * sizes[s] for s in full}
        above = {s for s in rest if targets[s] > most * sizes[s]}
        if not above:
            return targets
        full |= above


def test_source_targets(spark):
    sizes = {"a": 10, "b": 500, "c": 900, "é": 40, None: 7, "z": 0}
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r["source"]: r["target"] for r in mixing.source_targets(table).collect()}
    assert got == pytest.approx(plain_targets(sizes))


def test_mix_takes_whole_passes_then_a_sample(spark):
    docs = spark.range(4000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, "big").when(F.col("id") % 2 == 0, "small").alias("source"),
        (F.col("id") % 50).alias("size"), F.lit(0.5).alias("weight"), F.lit("x").alias("target"))
    rows = mixing.mix_sources(docs).collect()
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix_sources(docs.repartition(5)).collect()))
    for source in ("big", "small", None):
        own = [r for r in rows if r["source"] == source]
        passes = own[0]["target"] // own[0]["source_size"]
        assert {r["copies"] for r in own} <= {passes, passes + 1} and max(r["copies"] for r in own) <= 3
        assert abs(sum(r["copies"] * r["size"] for r in own) - own[0]["target"]) <= 50


def test_empty_documents_are_taken_no_more_often_than_others(spark):
    docs = spark.range(900).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 90, "a").otherwise("b").alias("source"),
                                   (F.col("id") % 2 * 10).alias("size"), F.lit(0.5).alias("weight"))
    copies = [r["copies"] for r in mixing.mix_sources(docs).where("source = 'a'").collect()]
    assert copies == [3] * 90


def test_heavier_documents_are_taken_more_often(spark):
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 2 == 0, "a").otherwise("b").alias("source"),
                                    F.lit(10).alias("size"), F.when(F.col("id") % 4 < 2, 1.0).otherwise(0.2).alias("weight"))
    taken = {r["weight"]: r["n"] for r in mixing.mix_sources(docs, weights=(1, 3)).where("source = 'a'")
             .groupBy("weight").agg(F.sum("copies").alias("n")).collect()}
    assert taken[1.0] > 2 * taken[0.2]


def test_mixing_odd_and_empty_tables(spark):
    docs = odd_documents(spark).withColumn("size", mixing.word_count(F.col("text"))).withColumn("weight", mixing.text_weight(F.col("text")))
    assert mixing.mix_sources(docs).count() == docs.count()
    assert mixing.mix_sources(docs.limit(0)).collect() == []


# Quality rules.

def plain_counts(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_text_counts_match_a_plain_version(spark):
    docs = spark.read.parquet(os.path.join(data_dir("sf0.001"), "documents.parquet")).select("text")
    rows = quality_rules.with_text_counts(docs.unionByName(odd_documents(spark).select("text"))).collect()
    for r in rows:
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == plain_counts(r["text"])


def test_thresholds_follow_the_group(spark):
    # In source "code" many signs are usual, in source "news" they are not.
    text = F.concat_ws(" ", F.transform(F.sequence(F.lit(1), F.lit(80)), lambda i: F.concat(F.lit("w"), i * 1000 + F.col("id"))))
    docs = spark.range(1200).select(F.col("id").alias("doc_id"), F.lit("en").alias("lang"),
                                    F.when(F.col("id") % 2 == 0, "code").otherwise("news").alias("source"),
                                    F.when((F.col("id") % 2 == 0) | (F.col("id") == 1), F.concat(text, F.repeat(F.lit(" #"), F.lit(60)))).otherwise(text).alias("text"))
    # The added signs repeat, so the fixed rule is left out by looking at the measures alone.
    counted = quality_rules.with_text_counts(docs).withColumn("n_repeat_words", F.lit(0).cast("long"))
    failed = {r["doc_id"] for r in quality_rules.judge(counted).where("NOT kept").collect()}
    assert failed == {1}


def test_thresholds_change_little_with_each_document(spark):
    def limit(n: int) -> float:
        own = F.col("id") < n
        rows = spark.range(n + 1000).select(
            F.lit("en").alias("lang"), F.when(own, "small").otherwise("large").alias("source"),
            *[F.when(own, 0.0).otherwise(F.col("id") % 997 / 997).alias(m) for m in quality_rules.MEASURES])
        return quality_rules.adaptive_thresholds(rows).where("_source = 'small'").first()["max_symbols_per_word"]

    limits = [limit(n) for n in (2, 199, 200, 5000)]
    assert abs(limits[1] - limits[2]) < 0.05
    assert limits[0] > 1.5 and limits[3] < 0.15


def test_thresholds_are_reproducible_and_near_exact_quartiles(spark):
    rows = spark.range(20_000).select(F.when(F.col("id") % 3 == 0, None).otherwise("en").alias("lang"), F.lit("web").alias("source"), "id",
                                      *[(F.pmod(F.xxhash64("id", F.lit(m)), F.lit(5000)) / 1000).alias(m) for m in quality_rules.MEASURES])
    results = [sorted(map(tuple, quality_rules.adaptive_thresholds(rows.repartition(n, "id")).collect()), key=str) for n in (1, 3, 8)]
    assert results[0] == results[1] == results[2] and len(results[0]) == 2
    # Values spread evenly from 0 to 5: quartiles at 1.25 and 3.75.
    assert all(abs(limit - (3.75 + 3 * 2.5)) < 0.4 for row in results[0] for limit in row[2:])


def plain_verdicts(counted):
    """``base_failed`` and ``kept`` from exact quartiles of each group."""
    measure = {"symbols_per_word": ("n_symbols", "n_words"), "capital_share": ("n_capitals", "word_chars"), "repeated_line_share": ("n_dup_lines", "n_lines")}
    value = lambda r, m: r[measure[m][0]] / max(1, r[measure[m][1]])

    def fence(rows, m):
        ordered = sorted(value(r, m) for r in rows)
        low, high = (ordered[max(0, -(-len(ordered) * q // 4) - 1)] for q in (1, 3))
        return high + max(quality_rules.MEASURES[m], 3 * (high - low))

    groups, langs = defaultdict(list), defaultdict(list)
    for r in counted:
        groups[r["lang"], r["source"]].append(r)
        langs[r["lang"]].append(r)
    verdicts = {}
    for (lang, _), rows in groups.items():
        own = len(rows) / (len(rows) + quality_rules.EVEN_GROUP)
        limits = {m: own * fence(rows, m) + (1 - own) * fence(langs[lang], m) for m in measure}
        for r in rows:
            failed = r["n_words"] < 50 or 100 * r["n_repeat_words"] > 50 * r["n_words"]
            near = any(abs(value(r, m) - limits[m]) < 0.03 * limits[m] for m in measure)
            verdicts[r["doc_id"]] = failed, None if near and not failed else not failed and all(value(r, m) <= limits[m] for m in measure)
    return verdicts


def test_verdicts_equal_those_of_exact_quartiles(spark):
    docs = spark.read.parquet(os.path.join(data_dir("sf0.01"), "documents.parquet"))
    counted = quality_rules.with_text_counts(docs).drop("text").cache()
    want = plain_verdicts(counted.collect())
    got = {r["doc_id"]: (r["base_failed"], r["kept"]) for r in quality_rules.judge(counted).collect()}
    clear = {i for i, (_, kept) in want.items() if kept is not None}
    assert len(clear) > 0.95 * len(want) and {i: got[i] for i in clear} == {i: want[i] for i in clear}
    assert {kept for _, kept in got.values()} == {True, False}


def test_rules_on_odd_and_empty_tables(spark):
    counted = quality_rules.with_text_counts(odd_documents(spark))
    judged = quality_rules.judge(counted)
    assert judged.count() == counted.count() and judged.where("kept AND base_failed").count() == 0
    assert quality_rules.judge(counted.limit(0)).collect() == []
