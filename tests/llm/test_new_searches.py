"""Hard negatives, conversation prefixes and languages on small rows made up for the tests."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from paylake.llm import hard_negatives, language, prefix_trie


@pytest.mark.parametrize(("dims", "bits"), [(2, 3), (3, 2), (5, 1)])
def test_hilbert_neighbours_touch(dims, bits):
    cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dims), -1).reshape(-1, dims)
    keys = [k.tobytes() for k in hard_negatives.hilbert_keys(cells, bits)]
    assert len(set(keys)) == len(cells)
    walk = cells[sorted(range(len(keys)), key=keys.__getitem__)]
    assert (np.abs(np.diff(walk, axis=0)).sum(1) == 1).all()


def _plain_negatives(rows, anchors):
    rows = sorted({i: (label, tuple(np.floor(256 * np.array(v, float)).astype(int))) for i, label, v in rows}.items())
    found = set()
    for i, (label, v) in rows:
        if i not in anchors:
            continue
        scored = sorted((-int(np.dot(v, w)), j, other) for j, (other, w) in rows if j != i)
        for p, j, _ in [s for s in scored if s[2] == label][:5]:
            near = [s for s in scored if s[2] != label and 80 * -p <= 100 * -s[0] <= 100 * -p]
            found |= {(i, j, rank, k, -p, -n) for rank, (n, k, _) in enumerate(near[:5], 1)}
    return found


def test_hard_negatives_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK", 16)
    monkeypatch.setattr(hard_negatives, "GROUP", 7)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 6))
    rows = [(i, int(rng.integers(3)), [float(x) for x in centres[i % 12] + rng.normal(size=6) * 0.03]) for i in range(400)]
    rows += [(1000 + i, i % 3, [1.0, 0.0, 0.0, 0.0, 0.0, 0.0]) for i in range(60)]  # ties
    usable = list(rows)
    rows += [(2000, None, [1.0] * 6), (2001, 1, None), (2002, 1, [None] * 6), (2003, 1, [float("nan")] * 6), (2004, 1, [float("inf")] * 6), (None, 1, [1.0] * 6), rows[0]]
    vectors = spark.createDataFrame([(*r, "x", 1) for r in rows], "vec_id long, label int, embedding array<double>, block string, rank int")
    result = hard_negatives.hard_negatives(vectors, F.col("vec_id") % 20 == 0).collect()
    assert {tuple(r) for r in result} == _plain_negatives(usable, {r[0] for r in usable if r[0] % 20 == 0}) and len(result) == len(set(result))
    assert hard_negatives.hard_negatives(vectors.limit(0), F.lit(True)).count() == 0


def test_far_blocks_are_not_read(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK", 32)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(16, 8)) * 200
    rows = [(i, 1, i % 50 == 0, [int(x) for x in centres[i % 16] + rng.normal(size=8)]) for i in range(1600)]
    blocks = hard_negatives.curve_blocks(spark.createDataFrame(rows, "vec_id long, label long, anchor boolean, vector array<int>"))
    anchors = hard_negatives._first_look(blocks, 5)
    groups = anchors.groupBy(F.col("vec_id").alias("group")).agg(F.collect_list(F.struct("vec_id", "label", "vector", "low", "high", "targets")).alias("anchors"))
    assert hard_negatives.blocks_to_read(groups, blocks).count() < 0.3 * groups.count() * blocks.count()


def _plain_trie(talks):
    nodes, children, below = defaultdict(list), defaultdict(list), {}
    for c, turns in talks.items():
        for d in range(len(turns) + 1):
            nodes[turns[:d]].append(c)
    for path in nodes:
        if path:
            children[path[:-1]].append(path)
    found = set()
    for path in sorted(nodes, key=len, reverse=True):
        inner = [below[k] for k in children[path]]
        below[path] = sum(x[0] for x in inner) or 1, sum(x[1] for x in inner) + ((len(nodes[path]) - 1) * len(path[-1][1].encode()) if path else 0)
        ends = ",".join(str(c) for c in sorted(nodes[path]) if talks[c] == path)
        found.add((min(nodes[path]), len(path), min(nodes[path[:-1]]) if path else None, len(nodes[path]), len(children[path]), *below[path], hashlib.sha256(ends.encode()).hexdigest()))
    return found


def test_prefix_trie_matches_plain_trie(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "IDS", 3)
    rng = random.Random(4)
    talks = {c: tuple((rng.choice(["user", "", "bot"]), rng.choice(["", "é", "same text"])) for _ in range(rng.choice([0, 1, 2, 3, 5, 9]))) for c in range(200)}
    long = tuple(("user", f"{k % 7}") for k in range(700))  # more turns than one task solves at once
    talks |= {300: long, 301: long, 302: long[:600] + (("bot", "x"),), 303: long[:256], 304: long[:257]}
    rows = [(c, k or None, role or None, text or None, "n", 1) for c, turns in talks.items() for k, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "x", "n", 1)], "conv_id long, turn long, role string, text string, name string, total long")
    everyone = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    found = prefix_trie.prefix_trie(turns, everyone).collect()
    wanted = _plain_trie(talks)
    assert {tuple(r) for r in found} == wanted and len(found) == len(wanted)
    assert prefix_trie.prefix_trie(turns.limit(0)).count() == 0


def test_filters_respond_as_written():
    rng = np.random.default_rng(5)
    windows = rng.integers(0, 256, (3, language.WINDOW)).astype(np.uint8)
    filters = [rng.normal(size=(w, 256, language.FILTERS)).astype(np.float32) for w in language.WIDTHS]
    for table, found in zip(filters, language.responses(windows, language._pair_tables(filters)), strict=True):
        plain = [[sum(table[k, row[i + k]] for k in range(len(table))) for i in range(len(row) - len(table) + 1)] for row in windows]
        assert np.allclose(found, plain, atol=1e-4)


def test_languages_of_unseen_texts(spark):
    rng = random.Random(6)
    sounds = {"aa": ["ka", "to", "ri", "mo"], "bb": ["sch", "ung", "ein", "ver"], "cc": ["был", "что", "как", "это"]}

    def text(lang: str, n: int) -> str:
        return " ".join("".join(rng.choices(sounds[lang], k=3)) for _ in range(n))

    rows = [(i, lang, text(lang, rng.choice([2, 10, 60, 300]))) for i, lang in enumerate(list(sounds) * 100)]
    odd = [(1000, "aa", None), (1001, "aa", ""), (1002, "bb", "12 !?"), (1003, None, text("bb", 20_000)), (1004, None, "ка " * 5 + text("cc", 30)), (None, None, text("aa", 9))]
    docs = spark.createDataFrame([(*r, "s", 0.0) for r in [*rows, *odd, rows[0]]], "doc_id long, lang string, text string, lang_pred string, score double")
    result = language.identify_language(docs, F.col("doc_id") % 4 != 1).collect()
    found = {r.doc_id: r for r in result}
    assert len(result) == len(rows) + len(odd) + 1 and all(0 <= r.score <= 1 for r in result)
    assert all((found[i].lang_pred, found[i].score) == ("und", 0) for i in (1000, 1001, 1002))
    assert (found[1003].lang_pred, found[1004].lang_pred, found[None].lang_pred) == ("bb", "cc", "aa")
    held_out = [(lang, found[i].lang_pred) for i, lang, _ in rows if i % 4 == 1]
    assert sum(a == b for a, b in held_out) >= 0.97 * len(held_out)
    assert {r.lang_pred for r in language.identify_language(docs, F.lit(False)).collect()} == {"und"}
    assert language.identify_language(docs.limit(0), F.lit(True)).count() == 0
