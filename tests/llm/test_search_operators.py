"""Vector search, ranked search and the conversation trie against plain
versions on small made-up tables."""

import hashlib
import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickloom.llm.conversation_trie import gather_turns, prefix_trie
from tickloom.llm.nearest_vectors import cosine_bounds, nearest_vectors, rounded
from tickloom.llm.ranked_search import best_documents

ODD_VECTORS = [None, [], [0.0] * 8, [1.0, None] + [0.0] * 6, [float("nan")] * 8, [float("inf")] * 8, [1.0, 2.0]]


def vectors():
    rng = np.random.default_rng(5)
    rows = rng.normal(size=(300, 8)).tolist()
    rows += [rows[3]] * 40 + [[2 * x for x in rows[4]]] * 3  # crowds of copies, and copies of another length
    rows += (np.array(rows[5]) + rng.normal(size=(30, 8)) * 1e-4).tolist()
    rows += [[1e300 * x for x in rows[6]], [1e-300 * x for x in rows[6]]]
    return ODD_VECTORS + rows


def plain_neighbours(rows, step, k):
    usable = {}
    for i, v in enumerate(rows):
        if v and len(v) == 8 and None not in v and np.isfinite(v).all() and any(v):
            usable[i] = np.array(v) / np.abs(v).max()
    out = {}
    for q in usable:
        if q % step == 0:
            near = [(-(v @ usable[q]) / math.sqrt((v @ v) * (usable[q] @ usable[q])), i) for i, v in usable.items() if i != q]
            out[q] = [round(-score, 9) for score, _ in sorted(near)[:k]]
    return out


@pytest.mark.parametrize("block, strip", [(16_384, 1_000_000), (7, 50)])
def test_nearest_vectors(spark, block, strip):
    rows = vectors()
    table = spark.createDataFrame([(i, v, "x", 1) for i, v in enumerate(rows)], "vec_id bigint, embedding array<double>, strip string, value int")
    table = table.union(table.where("vec_id = 20"))
    found = defaultdict(list)
    for r in sorted(nearest_vectors(table, F.col("vec_id") % 10 == 0, block=block, strip=strip).collect(), key=lambda r: (r.query_id, r["rank"])):
        found[r.query_id].append(r)
    assert {q: [round(r.score, 9) for r in rs] for q, rs in found.items()} == plain_neighbours(rows, 10, 5)
    for q, rs in found.items():
        assert [r["rank"] for r in rs] == list(range(1, 6)) and q not in [r.vec_id for r in rs]
        assert [(-r.score, r.vec_id) for r in rs] == sorted((-r.score, r.vec_id) for r in rs)
    # Of the copies of vector 10 (row 3 of the random ones) the smallest ids count.
    copies = [i for i, v in enumerate(rows) if v == rows[10]]
    assert [r.vec_id for r in found[10]] == [i for i in copies if i != 10][:5]


def test_few_or_no_vectors(spark):
    schema = "vec_id bigint, embedding array<float>"
    ask = F.col("vec_id") == 1
    assert nearest_vectors(spark.createDataFrame([], schema), ask).collect() == []
    assert nearest_vectors(spark.createDataFrame([(1, None), (2, [1.0])], schema), ask).collect() == []
    two = nearest_vectors(spark.createDataFrame([(1, [1.0, 0.0]), (2, [1.0, 0.0]), (None, [1.0, 1.0])], schema), ask)
    assert [tuple(r) for r in two.collect()] == [(1, 1, 2, 1.0)]


@pytest.mark.parametrize("size", [1, 64, 1500])
def test_rounding_bounds_hold(size):
    rng = np.random.default_rng(size)
    a, b = rng.standard_cauchy((50, size)), rng.standard_cauchy((60, size))
    cosine, off = cosine_bounds(rounded(a), rounded(b))
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    assert (np.abs(cosine - unit(a) @ unit(b).T) <= off).all()


TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def plain_ranking(items, docs, k):
    fold = lambda text: TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    counted = {i: Counter(fold(t)) for i, t in docs}
    n, words = sum(map(bool, counted.values())), sum(map(Counter.total, counted.values()))
    holding = Counter(t for c in counted.values() for t in c)
    out = set()
    for item in {i for i, _ in items}:
        scores = []
        for doc, c in counted.items():
            size = 50 + 50 * c.total() * n // words
            terms = {t for i, text in items if i == item for t in fold(text)} & set(c)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * size)) for t in terms)
            scores.append((-score, doc))
        out |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1) if score < 0}
    return out


@pytest.mark.parametrize("block_terms", [500_000, 40])
def test_best_documents(spark, block_terms):
    rng = np.random.default_rng(7)
    words = np.array([f"W{i}" for i in range(150)] + ["été", "É", "中文", "x1"])
    # Two topics, so that whole branches can be settled at once.
    text = lambda size, topic: " ".join(rng.choice(words[topic * 75 : topic * 75 + 79], size))
    docs = [(i, text(int(rng.integers(1, 60)), i % 2)) for i in range(400)]
    docs += [(400 + i, docs[3][1]) for i in range(60)] + [(500, None), (501, ""), (502, " .,\n"), (503, "w1-W1_w1/" * 3000), (504, "only here")]
    items = [(i, text(8, i % 2)) for i in range(40)] + [(40, None), (41, "nowhere"), (42, docs[3][1]), (42, "W1"), (42, "W1"), (43, "W1 " * 50)]
    found = best_documents(
        spark.createDataFrame([(*i, 0) for i in items], "item_id bigint, text string, rank int"),
        spark.createDataFrame([(*d, 0) for d in docs], "doc_id bigint, text string, score int").repartition(5),
        k=10,
        block_terms=block_terms,
    )
    assert {tuple(r) for r in found.collect()} == plain_ranking(items, docs, 10)


def test_ranking_without_documents_or_items(spark):
    items, docs = spark.createDataFrame([(1, "a")], "item_id bigint, text string"), spark.createDataFrame([(1, "a")], "doc_id bigint, text string")
    assert best_documents(items, docs.limit(0)).collect() == []
    assert best_documents(items.limit(0), docs).collect() == []


def plain_trie(conversations):
    members, children = defaultdict(list), defaultdict(set)
    for i, turns in conversations:
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(i)
            if depth:
                children[turns[: depth - 1]].add(turns[:depth])
    leaves, saved = {}, {}
    for path in sorted(members, key=len, reverse=True):
        leaves[path] = sum(leaves[c] for c in children[path]) or 1
        words = len(re.findall(r"[^\x20\x09-\x0D]+", path[-1][1])) if path else 0
        saved[path] = sum(saved[c] for c in children[path]) + (len(members[path]) - 1) * words
    ends = lambda path: ",".join(map(str, sorted(i for i, turns in conversations if turns == path)))
    return sorted(
        (min(m), len(p), min(members[p[:-1]]) if p else -1, len(m), len(children[p]), leaves[p], saved[p], hashlib.sha256(ends(p).encode()).hexdigest())
        for p, m in members.items()
    )


def test_prefix_trie(spark):
    # Turns made up for the test: shared beginnings, whole copies, odd rows.
    said = [("user", "hello there"), ("assistant", "hi"), ("user", " a\tb\n c "), ("", ""), ("user", "more " * 5000)]
    rng = np.random.default_rng(3)
    plain = [(i, tuple(said[j] for j in rng.integers(0, 5, rng.integers(1, 6)))) for i in range(150)] + [(200 + i, tuple(said)) for i in range(90)]
    # Long ones: alone with copies, and two that part late.
    long = tuple((role, f"{text} {i}") for i in range(9) for role, text in said)
    plain += [(300, long), (301, long), (302, long[:9]), (303, long[:20] + long[5:30]), (304, long[:20] + long[6:9]), (305, long[2:])]
    rows = [(i, None if at == 0 else at, role or None, text or None, "x") for i, turns in plain for at, (role, text) in enumerate(turns)]
    rows.append((None, 0, "user", "of no conversation", "x"))
    gathered = gather_turns(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, depth string").repartition(4))
    silent = spark.createDataFrame([(900, None), (901, [])], "conv_id bigint, turns array<struct<role:string,text:string>>")
    found = prefix_trie(gathered.union(silent)).collect()
    got = sorted(tuple(-1 if v is None else v for v in r) for r in found)
    assert got == plain_trie(plain + [(900, ()), (901, ())])


def test_trie_without_conversations(spark):
    rows = spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")
    assert prefix_trie(gather_turns(rows)).collect() == []
