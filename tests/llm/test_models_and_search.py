"""Classifiers, vector search, near duplicates, page text and the pipeline.

All texts here are made up for the tests.
"""

from __future__ import annotations

import os
import time
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from postlens.llm import jobs, near_duplicates, page_text, quality_model, toxicity, vector_search

from ..conftest import data_dir


def table(spark, scale, name):
    return spark.read.parquet(os.path.join(data_dir(scale), f"{name}.parquet"))


def area(labels: np.ndarray, scores: np.ndarray) -> float:
    """Chance that a positive scores above a negative."""
    good, bad = scores[labels == 1], scores[labels == 0]
    return float(((good[:, None] > bad) + 0.5 * (good[:, None] == bad)).mean())


@pytest.mark.parametrize("job,label,least", [(jobs.toxicity_scores, "toxic", 0.93), (jobs.quality_scores, "quality", 0.97)])
def test_held_out_accuracy(spark, job, label, least):
    scored = job(spark, data_dir("sf0.1")).select("doc_id", "held_out", "score")
    rows = scored.join(table(spark, "sf0.1", "labels").dropna(), "doc_id").where("held_out").select(label, "score").toPandas()
    assert rows["score"].between(0, 1).all()
    assert area(rows[label].to_numpy(), rows["score"].to_numpy()) >= least


def test_classifiers_on_odd_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, None, None, 5.0), (2, "", "en", 5.0), (2, "", "en", 5.0), (3, "word " * 30_000, "xx", 5.0)],
                                 "doc_id long, text string, lang string, score double")
    labels = spark.createDataFrame([(1, 1, 0), (3, 0, 1), (9, None, None)], "doc_id long, toxic int, quality int")
    for rows in (docs, docs.limit(0)):
        toxic = toxicity.score_toxicity(rows, toxicity.fit_toxicity(rows, labels))
        good = quality_model.score_quality(rows, quality_model.fit_quality(rows, labels.where("quality = 1")))
        assert toxic.where("score BETWEEN 0 AND 1").count() == good.where("score BETWEEN 0 AND 1").count() == rows.count()


def test_toxicity_does_not_depend_on_the_size_of_the_sample(spark):
    # Made-up texts: one in ten is toxic, and half of the words say nothing about it.
    word = F.when(F.col("id") % 10 == 0, F.lit("vile")).otherwise(F.lit("kind"))
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("en").alias("lang"),
                                    F.when(F.xxhash64("id") % 4 == 0, word).otherwise(F.lit("plain")).alias("text"))
    labels = docs.select("doc_id", (F.col("doc_id") % 10 == 0).cast("int").alias("toxic"))
    for sample in (4000, 900):
        model = toxicity.fit_toxicity(docs, labels, sample)
        scores = toxicity.score_toxicity(docs, model)
        assert abs(scores.agg(F.avg("score")).first()[0] - 0.1) < 0.04, sample
        assert scores.where("text = 'plain' AND toxic").count() == 0, sample


def test_scoring_takes_memory_for_known_words_only():
    model = toxicity.ConvolutionalClassifier(np.arange(10, dtype=np.int32))
    tracemalloc.start()
    model.score([np.array([3, 99], np.int32)])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 1_000_000


def test_few_labels_meet_their_texts_as_many_do(spark, capsys):
    docs = spark.createDataFrame([(1, "en", "a word"), (2, None, None)], "doc_id long, lang string, text string")
    texts = toxicity.labelled_texts(docs, spark.createDataFrame([(2, 1), (3, 0)], "doc_id long, toxic int"))
    texts.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert [(r["toxic"], r["lang"], r["hashes"]) for r in texts.collect()] == [(1, None, [])]


def test_toxicity_learns_from_all_labelled_texts(spark):
    # Made-up texts: every word stands in two toxic texts only.
    word = F.translate(F.lpad(F.floor(F.col("id") / 2).cast("string"), 5, "0"), "0123456789", "abcdefghij")
    toxic = F.col("id") < 7000
    docs = spark.range(14_000).select(F.col("id").alias("doc_id"), F.lit("en").alias("lang"), F.when(toxic, word).otherwise("kind").alias("text"))
    model = toxicity.fit_toxicity(docs, docs.select("doc_id", (F.col("doc_id") < 7000).cast("int").alias("toxic")))
    assert len(model.known) > 2000  # words of which neither text was held back


def test_errors_weigh_as_much_as_their_label():
    counts = np.array([20, 10, 12, 10]) * 100
    scores, labels = np.repeat([0.2, 0.4, 0.4, 0.8], counts), np.repeat([0, 0, 1, 1], counts)
    assert toxicity.calibrate(scores, labels, 0.3) <= 0.4
    assert toxicity.calibrate(scores, labels, 0.3, 1.3, 0.3) > 0.4


def test_share_of_good_texts_comes_from_all_documents(spark, monkeypatch):
    priors, fit = [], quality_model.PositiveUnlabelledClassifier.fit
    monkeypatch.setattr(quality_model.PositiveUnlabelledClassifier, "fit",
                        lambda model, good, web, prior: priors.append(prior) or fit(model, good, web, prior))
    text = F.when(F.col("id") % 3 == 0, "A calm and well made sentence, with a few words.").otherwise("$$ ## BUY || NOW !!")
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), text.alias("text"))
    quality_model.fit_quality(docs, docs.where("doc_id % 3 = 0"), sample=40)
    assert priors == [0.5, pytest.approx(1 / 3)]


def plain_top(vectors: dict[int, list[int]], k: int) -> set:
    out = set()
    for q, v in vectors.items():
        if q % 5 == 0:
            hits = sorted((-int(np.dot(v, w)), i) for i, w in vectors.items() if i != q and len(w) == len(v))
            out |= {(q, rank + 1, i, -score) for rank, (score, i) in enumerate(hits[:k])}
    return out


def test_search_equals_brute_force_over_many_shards(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 150)
    monkeypatch.setattr(vector_search, "BLOCK_QUERIES", 40)
    random = np.random.default_rng(3)
    vectors = {i: random.integers(-9, 10, 6).tolist() for i in range(600)}
    vectors |= {i: [3, 3, 3, 3, 3, 3] for i in range(600, 800)}  # ties
    vectors |= {800: [1, 2], 805: [2, 1]}
    rows = [(i, v, "x") for i, v in vectors.items()] + [(900, None, "x"), (None, [1] * 6, "x")]
    found = vector_search.search_top_k(spark.createDataFrame(rows, "vec_id long, vector array<long>, score string"), F.col("vec_id") % 5 == 0, 7)
    assert {tuple(r) for r in found.collect()} == plain_top(vectors, 7)


def test_vectors_that_cannot_be_scaled(spark):
    rows = [([0.5, -0.01],), ([1.0, None],), ([float("nan")],), ([float("inf")],), (None,), ([],)]
    df = spark.createDataFrame(rows, "v array<float>")
    assert [r[0] for r in df.select(vector_search.scaled_vector(F.col("v"))).collect()] == [[32, -1], None, None, None, None, []]
    empty = spark.createDataFrame([], "vec_id long, vector array<long>")
    assert vector_search.search_top_k(empty, F.lit(True)).collect() == []


def test_connected_ids_need_few_jobs(spark):
    chain = [(k, k + 1) for k in range(40)]
    star = [(100, k) for k in range(101, 160)]
    links = spark.createDataFrame([*chain, *star, (159, 200), (7, 7)], "a long, b long")
    spark.sparkContext.setJobGroup("connected", "connected")
    found = {r["id"]: r["least"] for r in near_duplicates.connected(links).collect()}
    jobs_run = len(spark.sparkContext.statusTracker().getJobIdsForGroup("connected"))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert found == {k: 0 for k in range(1, 41)} | {k: 100 for k in [*range(101, 160), 200]}
    assert jobs_run <= 60


def plain_groups(texts: dict[int, str | None], width: int, percent: int) -> dict[int, int]:
    sets = {}
    for i, text in texts.items():
        words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").replace("\t", " ").replace("\n", " ").split(" ")
        words = [w for w in words if w]
        n = min(width, len(words))
        sets[i] = {tuple(words[k:k + n]) for k in range(len(words) - n + 1)} if words else set()
    group = {i: i for i in texts}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    ids = sorted(texts)
    for a in ids:
        for b in ids:
            if a < b and sets[a] and sets[b]:
                common = len(sets[a] & sets[b])
                if 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common):
                    x, y = sorted((root(a), root(b)))
                    group[y] = x
    return {i: root(i) for i in ids}


@pytest.mark.parametrize("width,percent", [(3, 85), (5, 80)])
def test_groups_equal_brute_force(spark, monkeypatch, width, percent):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 60)  # the large group spans several blocks
    random = np.random.default_rng(5)
    vocabulary = [f"w{i}" for i in range(3000)]
    base = random.choice(vocabulary, 120)
    texts = {r["doc_id"]: r["text"] for r in table(spark, "sf0.001", "documents").select("doc_id", "text").collect()}
    for k in range(150):  # near copies of one text, some within the threshold and some beyond
        words = base.copy()
        words[random.integers(0, 120, k % 7)] = random.choice(vocabulary)
        texts[10_000 + k] = " ".join(words)
    texts |= {20_000: None, 20_001: "", 20_002: " \n ", 20_003: "two words", 20_004: "Two\tWORDS", 20_005: "two"}
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, component_id string")
    got = {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicates(docs, width=width, percent=percent).collect()}
    assert got == plain_groups(texts, width, percent)
    assert near_duplicates.near_duplicates(docs.limit(0)).collect() == []


def test_texts_from_one_form_are_not_compared_pair_by_pair(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 50)
    random = np.random.default_rng(3)
    form = [f"form{i}" for i in range(110)]
    fill = lambda: [f"w{i}" for i in random.integers(0, 100_000, 30)]

    def compared(n: int) -> int:
        """Pairs that met in blocks for ``n`` texts that are about 65% alike, two of which are near copies."""
        texts = [form + fill() for _ in range(n)]
        texts[n - 1] = texts[0][:-1] + ["other"]
        docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
        met, compare = [], near_duplicates.links_in_blocks

        def counted(blocks, percent):
            sizes = blocks.groupBy("cluster", "block").count()
            met.append(sizes.agg(F.coalesce(F.sum(F.expr("count * (count - 1) / 2")), F.lit(0))).first()[0])
            return compare(blocks, percent)

        with monkeypatch.context() as patched:
            patched.setattr(near_duplicates, "links_in_blocks", counted)
            found = near_duplicates.near_duplicates(docs).where("doc_id <> component_id").collect()
        assert [(r["doc_id"], r["component_id"]) for r in found] == [(n - 1, 0)]
        return sum(met)

    few, many = compared(300), compared(600)
    assert many <= 3 * max(few, 600)


def test_one_more_text_hardly_moves_a_threshold():
    scores, labels = np.tile([0.5, 0.9], 40), np.tile([0.0, 1.0], 40)  # 0.6 would suit best
    found = [toxicity.calibrate(scores[:n], labels[:n], 0.3) for n in range(81)]
    assert found[0] == found[1] == 0.3 and found[80] > 0.4
    assert np.abs(np.diff(found)).max() < 0.01


def test_page_text_keeps_the_article(spark):
    page = """<html><head><title>T</title><script>var a = "</p>";</script></head><body><nav><a href=/>Home</a></nav>
      <div class="cookie-notice">We use cookies</div><article><h1>Birds &amp; bees</h1><p>They  fly
      over the <b>green</b> hills.</p><!-- <p>hidden</p> --><div class="comments"><p>First!</p></div></article>
      <footer>About us</footer></body></html>"""
    df = spark.createDataFrame([(page,), (None,), ("",), ("<p>",), ("<nav><a>x</a></nav>",)], "html string")
    got = [r[0] for r in df.select(page_text.extract_text(F.col("html"))).collect()]
    assert got == ["Birds & bees\n\nThey fly over the green hills.", "", "", "", ""]


@pytest.mark.parametrize("hidden", [
    "<script>for(i=0;i<n;i++){f(i)}</script>",
    "<SCRIPT>if(a<b)f('</p>')</Script >",
    "<script><!-- document.write('<script>i<n</script>') --></script>",
    "<script><!-- if(i<n)f() </script>",
    "<style>a::after{content:'<b'}</style>",
    "<textarea>i<n</textarea>",
    "<template><script>i<n</script></template>",
    "<script src=a.js />",
])
def test_page_text_goes_on_after_raw_text(hidden):
    blocks = page_text.text_blocks(f"<article><p>One.</p>{hidden}<p>Two.</p></article>")
    assert [b.text for b in blocks] == ["One.", "Two."]


LONG = "The birds fly over the green hills and rest by the lake until the evening comes. " * 3


@pytest.mark.parametrize("start,kept", [
    ('<div class="content-sidebar-wrap">', True),
    ('<div class="page has-sidebar">', True),
    ('<div class="with-comments">', True),
    ('<div class="elementor-widget elementor-widget-text"><div class="elementor-widget-container">', True),
    ('<div class="content-sidebar-wrap"><article>', True),
    ('<div class="content sidebar"><article>', True),
    ('<div class="content sidebar"><article></article><article>', True),
    ('<div id="search"><main>', True),
    ('<div class="sidebar">', False),
    ('<div class="cookie-bar">', False),
    ('<div id="comments" class="comments-area"><article class="comment-body">', False),
    ('<main><article><div class="sidebar"><article>', False),
    ('<article></article><div class="sidebar"><article>', False),
    ('<aside class="widget"><article>', False),
    ('<div class="sidebar"><nav><main>', False),
])
def test_names_of_layout_containers_do_not_hide_the_main_text(start, kept):
    page = f"{start}<p>{LONG}</p><p>{LONG}</p><ul><li><a href=/>Home</a></li><li><a href=/>News</a></li></ul>"
    assert page_text.main_text(page) == (f"{LONG.strip()}\n\n{LONG.strip()}" if kept else "")


SHORT = "The lake was calm and cold."
MENU = "<ul><li><a href=/>Home</a></li><li><a href=/>News</a></li><li><a href=/>About us</a></li></ul>"


@pytest.mark.parametrize("page,blocks", [
    (f"<body><p>{LONG}</p></body>", [LONG]),
    (f"<p>{LONG}</p><p>{SHORT}</p>{MENU}", [LONG, SHORT]),
    (f"{MENU}<h1>Birds</h1><p>{LONG}</p><a href=/>more</a>", ["Birds", LONG]),
    (f"<p>{LONG}</p>{MENU}", [LONG]),
    (f"<article><p class='lead'\">{LONG}</p><p title=it's>{SHORT}</p></article>", [LONG, SHORT]),
    (f"<form action=x><main><article><p>{LONG}</p></article></main></form>", [LONG]),
    (f"<form><article><p>{LONG}</p></article></form>", [LONG]),
    (f"<p>{LONG}</p><form><p>{SHORT}</p></form>", [LONG]),
    (f"<nav><form><main><p>{LONG}</p></main></form></nav>", []),
])
def test_page_text_without_marked_regions(page, blocks):
    assert page_text.main_text(page) == "\n\n".join(b.strip() for b in blocks)


def test_link_density_alone_decides_an_unmarked_block():
    verdict = lambda share: page_text.is_main(page_text.trained_tree(), np.array([30, share, 40, 0.0, 20, 0.0, 0]))
    assert verdict(0.1) and not verdict(0.9)


@pytest.mark.parametrize("part", ["<a ", '<a "', '<a title="', "<a b='x\" ", "<!-- ", "<", "</", "<p class ", "<script>"])
def test_unclosed_markup_is_read_once(part):
    started = time.perf_counter()
    page_text.main_text(part * (1_000_000 // len(part)) + '"')
    assert time.perf_counter() - started < 1


def test_pipeline_stages_keep_columns_and_clean_documents(spark):
    folder = data_dir("sf0.001")
    docs = table(spark, "sf0.001", "documents").withColumns({"toxic": F.lit("x"), "target": F.lit(None).cast("string"), "size": F.lit(1)})
    odd = docs.limit(3).withColumns({"doc_id": F.col("doc_id") + 10_000, "text": F.lit(None).cast("string"), "lang": F.lit(None).cast("string"),
                                     "source": F.lit(None).cast("string")})
    docs = docs.unionByName(odd)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns, name
        assert kept.count() > docs.count() / 2, name
        assert stage(spark, docs.limit(0), folder).count() == 0, name
    last = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert last.count() == docs.count() and last.where("NOT round_trip").count() == 0
