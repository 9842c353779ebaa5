"""Fingerprints, periodic runs and prefix tries against plain answers, on small tables made up for the tests."""

import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from fleetlearn.llm import minhash, runs, trie

TEXTS = [None, "", " \t\n", "one", "one one", "a b " * 40, "x " * 6, "x " * 5, "Ünï çödé " * 9 + "end", "p q r s " * 3 + "p q r"]
SCHEMA = "doc_id long, text string, runs string, near double"


@pytest.fixture(scope="module")
def docs(spark):
    table = [(i, t, "kept", 0.5) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*table, table[5], (None, "a b " * 40, None, None)], SCHEMA).repartition(3)


def shingles(text):
    words = text.lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}


def test_likeness_estimates_shared_shingles():
    rng = random.Random(1)
    off = []
    for share in (0, 50, 150, 300, 390, 400):
        for _ in range(20):
            one = [f"w{rng.randrange(10**6)}" for _ in range(400)]
            other = one[:share] + [f"v{rng.randrange(10**6)}" for _ in range(400 - share)]
            a, b = shingles(" ".join(one)), shingles(" ".join(other))
            prints = [minhash.fingerprint(" ".join(t).encode()) for t in (one, other)]
            off.append(minhash.likeness(*prints) - len(a & b) / len(a | b))
    assert abs(np.mean(off)) < 0.01 and np.abs(off).max() < 0.15


def test_short_texts_fill_empty_bins_alike():
    rng = random.Random(2)
    texts = [" ".join(f"w{rng.randrange(99)}" for _ in range(n)) for n in (1, 2, 5, 6, 9, 20) for _ in range(5)]
    for text in texts:
        found = minhash.fingerprint(text.encode())
        assert len(found) == minhash.BINS and minhash.likeness(found, minhash.fingerprint(text.upper().encode())) == 1.0
        # One shingle more or less moves the estimate about as much as the true share.
        longer = text + " tail"
        true = len(shingles(text) & shingles(longer)) / len(shingles(text) | shingles(longer))
        assert abs(minhash.likeness(found, minhash.fingerprint(longer.encode())) - true) < 0.2


def test_fingerprint_columns(spark, docs):
    out = minhash.add_fingerprints(docs.withColumnRenamed("text", "body"), {"print": "body"}, {"near": ("print", "print")})
    assert out.columns == ["doc_id", "runs", "print", "near"]
    rows = out.collect()
    assert len(rows) == len(TEXTS) + 2 and all(r["near"] == 1.0 for r in rows)
    assert {r["doc_id"] for r in rows if r["print"] == ""} == {0, 1, 2}
    assert minhash.likeness("", minhash.fingerprint(b"one")) == 0.0
    assert minhash.add_fingerprints(spark.createDataFrame([], SCHEMA), {"print": "text"}).count() == 0


def plain_runs(words, exponent, least):
    found = {}
    for p in range(1, len(words) // exponent + 1):
        i = 0
        while i + p < len(words):
            j = i
            while j + p < len(words) and words[j] == words[j + p]:
                j += 1
            if j + p - i >= max(least, exponent * p):
                found.setdefault((i, j + p - i), p)
            i = max(j, i + 1)
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("exponent, least", [(4, 6), (2, 2), (3, 5)])
def test_runs_match_plain_search(exponent, least):
    rng = random.Random(exponent)
    for _ in range(150):
        texts = []
        for _ in range(rng.randrange(1, 6)):
            n, letters, loop = rng.randrange(80), rng.choice([1, 2, 3, 6]), rng.randrange(1, 9)
            text = [rng.randrange(letters) for _ in range(n)]
            at = rng.randrange(n + 1)
            texts.append(text[:at] + [text[at:][i % min(loop, n - at)] for i in range(n - at)])
        found = runs.find_runs([np.array(t, dtype=np.int64) for t in texts], exponent, least)
        assert [list(map(tuple, f.tolist())) for f in found] == [plain_runs(t, exponent, least) for t in texts]


def test_long_text_in_parts(monkeypatch):
    rng = np.random.default_rng(5)
    text = np.concatenate([rng.integers(0, 9, 3000), np.tile(np.arange(50), 30), rng.integers(0, 9, 500)])
    whole = runs.find_runs([text])[0]
    monkeypatch.setattr(runs, "PAIRS", 500)
    assert np.array_equal(whole, runs.find_runs([text])[0]) and [3000, 1500, 50] in whole.tolist()


def test_collapse_rows(spark, docs):
    out = runs.collapse_runs(docs)
    assert out.columns == ["doc_id", "near", "text", "n_words", "runs"]
    found = Counter((r["doc_id"], r["text"], r["n_words"], len(r["runs"])) for r in out.collect())
    expected = {0: ("", 0, 0), 1: ("", 0, 0), 2: ("", 0, 0), 3: ("one", 1, 0), 4: ("one one", 2, 0), 5: ("a b", 80, 1), 6: ("x", 6, 1), 7: ("x x x x x", 5, 0), 8: ("Ünï çödé end", 19, 1), 9: (TEXTS[9], 15, 0)}
    assert found == Counter([(i, *e) for i, e in expected.items()] + [(5, *expected[5]), (None, *expected[5])])
    assert runs.collapse_runs(spark.createDataFrame([], SCHEMA)).count() == 0


def plain_trie(conversations):
    nodes = {}
    for c, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:d]), []).append(c)
    out = {}
    for node, members in nodes.items():
        under = [n for n in nodes if n[: len(node)] == node]
        inner = {n[:-1] for n in nodes if n}
        saved = sum((len(nodes[n]) - 1) * len(n[-1][1].encode()) for n in under if n)
        ends = ",".join(str(c) for c in members if len(conversations[c]) == len(node))
        parent = nodes[node[:-1]][0] if node else None
        children = sum(len(n) == len(node) + 1 for n in under)
        out[members[0], len(node)] = (parent, len(members), children, sum(n not in inner for n in under), saved, sha256(ends.encode()).hexdigest())
    return out


@pytest.mark.parametrize("piece, shard", [(trie.PIECE_TURNS, trie.SHARD_ROWS), (3, 20)])
def test_prefix_trie(spark, piece, shard):
    """Also with pieces and shards so small that conversations are summed in parts."""
    rng = random.Random(4)
    # Chat turns made up for the test, with many common beginnings.
    talk = {c: [(rng.choice(["user", ""]), rng.choice(["hi", "né", ""])) for _ in range(rng.randrange(1, 9))] for c in range(60)}
    talk |= {c: list(talk[3]) for c in range(100, 130)} | {-7: [("user", "hi")] * 12, 500: []}
    rows = [(c, None if i == 0 else i, role or None, text or None, "extra") for c, turns in talk.items() for i, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 0, "user", "no conversation", "")], "conv_id long, turn long, role string, text string, depth string").repartition(4)
    found = trie.prefix_trie(turns, spark.createDataFrame([(500,), (3,), (None,)], "conv_id long"), shard, piece).collect()
    assert {(r[0], r[1]): tuple(r)[2:] for r in found} == plain_trie(talk) and len(found) == len(plain_trie(talk))


def test_empty_trie(spark):
    assert trie.prefix_trie(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_node_table_tells_strangers_apart():
    rng = np.random.default_rng(6)
    keys = rng.integers(-(2**62), 2**62, (5000, 2))
    nodes = trie.NodeTable(np.concatenate([keys, keys[:100]]))
    assert sorted(nodes.slots(keys)) == list(range(5000)) == list(range(len(nodes)))
    assert (nodes.slots(keys + [[0, 1]]) == -1).all()
