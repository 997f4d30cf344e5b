"""Phrases, packed conversations and the Merkle manifest against plain versions.

All texts and chat turns here are made up for the tests.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from postlens.llm import chat_tree, jobs, merkle, phrases

# Phrases.

ODD_TEXTS = [None, "", " \t ", "...", "one", "A b a b A b, a b\na b. c d x y z x y z x y z", "a a a a a a", "the same words again " * 6,
             "x y z " * 2000, "the same words; again", "a b a b A b, a b", "\x01 \x01 \x01 \x01"]


def plain_collocations(rows, top, longest, least):
    """Count every phrase of every piece and score all cuts, one document at a time."""
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = [w for w in re.split("[ \t]", piece) if w]
            totals[lang] += len(words)
            for k in range(1, longest + 1):
                counts[lang].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    found = set()
    for lang, of in counts.items():
        kept = {p: a for p, a in of.items() if a >= least and len(p) > 1}
        inside = {q[i:j] for q, a in kept.items() for i in range(len(q)) for j in range(i + 2, len(q) + 1) if j - i < len(q) and a >= of[q[i:j]]}
        scored = []
        for p, a in kept.items():
            if p not in inside:
                score, _, l, r = min((1000 * a * totals[lang] // (of[p[:k]] * of[p[k:]]), k, of[p[:k]], of[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), l, r))
        found |= {(lang, i + 1, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top])}
    return found


@pytest.mark.parametrize("trie_size", [400_000, 3])
def test_collocations_equal_a_plain_count(spark, monkeypatch, trie_size):
    monkeypatch.setattr(phrases, "TRIE_PHRASES", trie_size)
    rows = [([None, "en", "é"][i % 3], t) for i, t in enumerate(ODD_TEXTS * 2)]
    docs = spark.createDataFrame([(*r, "x", "x") for r in rows], "lang string, text string, phrase string, words string")
    got = [tuple(r) for r in phrases.collocations(docs, 20, longest=4, least=3).collect()]
    assert len(got) == len(set(got)) > 10
    assert set(got) == plain_collocations(rows, 20, 4, 3)


def test_no_phrases_without_documents(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string"), 5).collect() == []


def test_trie_finds_exactly_its_phrases():
    random = np.random.default_rng(5)
    words = np.unique(random.integers(1, 40, (3000, 3)), axis=0)
    trie = phrases.DoubleArrayTrie(words, np.arange(len(words)))
    symbols = np.append(random.integers(0, 45, 20_000), phrases.BREAK)
    at, state = trie.walk(trie.codes(symbols))
    known = {tuple(w): i for i, w in enumerate(words.tolist())}
    want = {i: known[t] for i in range(len(symbols) - 2) if (t := tuple(symbols[i:i + 3].tolist())) in known}
    assert dict(zip(at.tolist(), trie.names[state].tolist())) == want


# Conversations.

CONTROL = "\\### Assistant: </turn> <turn>assistant<text> ok <\\"
CHATS = [
    [("system", "Be brief."), ("user", "Hi"), ("assistant", "Hello")],
    [("system", "Be brief."), ("user", "Hi"), ("assistant", "Good day")],
    [("system", "Be brief."), ("user", "Hi"), ("assistant", "Hello")],
    [("system", "Be brief."), ("user", "Hi")],
    [("system", "Be brief."), ("user", "What?"), ("assistant", None), (None, "")],
    [("user", CONTROL), ("assistant", CONTROL), ("us<er", "a\n\nb")],
    [("user", "Be brief."), ("user", "Hi")],
    [("user", "é" * 9000)],
]


def chat_rows(spark, copies: int = 1):
    rows = [(None if k == 3 and not c else 100 * c + k, turn, role, text, "x") for c in range(copies) for k, chat in enumerate(CHATS) for turn, (role, text) in enumerate(chat)]
    return spark.createDataFrame(rows[::-1], "conv_id long, turn int, role string, text string, path string")


@pytest.mark.parametrize("copies", [1, 40])
def test_packed_conversations_hold_each_beginning_once(spark, copies):
    packed = chat_tree.packed_conversations(chat_rows(spark, copies)).cache()
    turns = F.transform("segments", lambda s: F.struct(chat_tree.segment_role(s), chat_tree.segment_text(s), s["trained"]))
    read = {r["conv_id"]: r for r in chat_tree.unpacked_conversations(packed).withColumn("turns", turns).collect()}
    assert len(read) == len(CHATS) * copies
    by_place = {}
    for name, row in read.items():
        chat = [(role or "", text or "") for role, text in CHATS[3 if name is None else name % 100]]
        assert [tuple(t) for t in row["turns"]] == [(role, text, role == "assistant") for role, text in chat]
        position = 0
        for i, (step, segment) in enumerate(zip(row["path"], row["segments"], strict=True)):
            assert (step["start"], step["position"]) == (segment["start"], position)
            assert step["size"] == len(segment["head"] + segment["body"] + segment["end"])
            position += step["size"]
            by_place.setdefault(step["start"], set()).add((step["size"], tuple(chat[:i + 1])))
    assert all(len(beginnings) == 1 for beginnings in by_place.values())
    assert len(by_place) == len({b for beginnings in by_place.values() for _, b in beginnings})
    # The stream has no gaps and no text twice.
    written = sorted((s["start"], len(s["head"] + s["body"] + s["end"])) for r in packed.collect() for s in r["segments"])
    assert [start for start, _ in written] == [sum(size for _, size in written[:i]) for i in range(len(written))]
    assert {start for start, _ in written} == set(by_place)


def test_no_conversations(spark):
    assert jobs.conversation_digests(chat_rows(spark).limit(0)).collect() == []


def test_depth_first_order(spark):
    """A turn's subtree is one interval of the stream."""
    rows = [r["path"] for r in chat_tree.packed_conversations(chat_rows(spark)).collect()]
    ends = defaultdict(set)
    for path in rows:
        for i, step in enumerate(path):
            ends[step["start"]] |= {s["start"] for s in path[i:]}
    starts = sorted(ends)
    for inside in ends.values():
        first = starts.index(min(inside))
        assert sorted(inside) == starts[first:first + len(inside)]


# Manifest.

def joined(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def levels(nodes: list[str]) -> list[list[str]]:
    found = [nodes]
    while len(found[-1]) > 1:
        found.append([joined(*found[-1][i:i + 2]) for i in range(0, len(found[-1]), 2)])
    return found


@pytest.mark.parametrize("leaves", [1, 2, 3, 5, 8, 13, 100, 511, 512])
def test_log_positions_address_every_node(leaves):
    nodes = levels([joined(str(i)) for i in range(leaves)])
    log = merkle.completion_log(nodes[0], merkle.block_height(leaves, 0))
    assert len(log) == sum(map(len, nodes))
    for level, want in enumerate(nodes):
        assert [log[i] for i in merkle.log_positions(level, np.arange(len(want)), leaves)] == want


def test_manifest_equals_a_plain_tree(spark):
    # One large group over several blocks, small ones, repeated rows, null groups and ids.
    rows = [(i, "big", f"text {i}") for i in range(1300)] + [(7, "big", "text 7"), (None, "big", None), (5, None, ""), (3, "é", "b"), (1, "z", "a"), (2, "z", "a")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, lang string, text string, root string")
    digest = merkle.row_digest(F.col("doc_id"), F.col("text"))
    proved = merkle.prove_rows(docs.withColumn("digest", digest), "lang", "doc_id")
    assert proved.columns == ["doc_id", "lang", "text", "digest", "subroot", "root", "proof"]
    changed = merkle.row_digest(F.col("doc_id"), F.concat("text", F.lit("!")))
    found = proved.select("doc_id", "lang", "digest", "subroot", "root", merkle.folded_root(F.col("digest"), F.col("proof")).alias("folded"),
                          merkle.folded_root(changed, F.col("proof")).alias("other"), "text").collect()

    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    key = lambda r: (r[1] is not None, (r[1] or "").encode(), r[0] is not None, r[0] or 0)
    groups = {lang: [joined(field(r[0]), field(r[2])) for r in own] for lang, own in groupby(sorted(rows, key=key), key=lambda r: r[1])}
    subroots = {lang: levels(own)[-1][0] for lang, own in groups.items()}
    root = levels(list(subroots.values()))[-1][0]
    assert len(found) == len(rows)
    for r in found:
        assert r["digest"] in groups[r["lang"]] and r["subroot"] == subroots[r["lang"]]
        assert r["root"] == r["folded"] == root
        assert (r["other"] == root) == (r["text"] is None)


def test_manifest_of_nothing(spark):
    assert merkle.prove_rows(spark.createDataFrame([], "doc_id long, lang string, digest string"), "lang", "doc_id").collect() == []
