"""The corpus jobs and the pipeline over whole small tables with nulls and copies, against plain Python."""

import os
from collections import Counter, defaultdict
from hashlib import sha256
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest
import tiktoken
from tiktoken.load import load_tiktoken_bpe
from tokenizers import Tokenizer

import corpus_pipeline
from fleetlearn.llm import bpe, jobs


@pytest.fixture(scope="module")
def base(data_dir):
    return os.path.join(data_dir, "odd")


def table(base, name):
    return pq.read_table(os.path.join(base, f"{name}.parquet")).to_pylist()


@pytest.fixture(scope="module")
def texts(base):
    found = {r["doc_id"]: r["text"] for r in table(base, "documents")}
    assert None in found.values()
    return found


def by_id(df, texts):
    found = {r["doc_id"]: r for r in df.collect()}
    assert df.count() == len(found) and found.keys() == texts.keys()
    return found


def digest(data):
    return sha256(data).hexdigest()


def word_tokenizer():
    found = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    found.encode_special_tokens = True
    return found


def near(prints):
    """Pairs of positions whose fingerprints differ in at most 3 bits."""
    prints = np.array(prints, dtype=np.uint64)
    return np.argwhere(np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 3)


def without_repeats(texts, size=35):
    """Each text's words that no window found twice covers, and how many words it had."""
    words = [(t or "").encode().split() for t in texts]
    windows = [[b" ".join(w[i : i + size]) for i in range(len(w) - size + 1)] for w in words]
    count = Counter(x for of in windows for x in of)
    for w, of in zip(words, windows):
        gone = {i + k for i, x in enumerate(of) if count[x] > 1 for k in range(size)}
        yield [x for i, x in enumerate(w) if i not in gone], len(w)


def test_quality_scores(spark, base, texts):
    found = by_id(jobs.quality_scores(spark, base), texts)
    for i, r in found.items():
        assert r["held_out"] == (crc32(str(i).encode()) % 3 == 1)
        assert 0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.5)
    held = [found[r["doc_id"]]["predicted"] == r["quality"] for r in table(base, "labels") if r["quality"] is not None and found[r["doc_id"]]["held_out"] and texts[r["doc_id"]]]
    assert len(held) > 50 and np.mean(held) > 0.9


def test_quality_rules(spark, base, texts):
    found = by_id(jobs.quality_rules(spark, base), texts)
    for i, text in texts.items():
        text, r = text or "", found[i]
        words = text.encode().split()
        lines = [x for x in text.encode().split(b"\n") if x.strip()]
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        count = Counter(windows)
        repeated = len({k + j for k, w in enumerate(windows) if count[w] > 1 for j in range(3)})
        expected = (len(words), sum(len(w.decode()) for w in words), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), repeated)
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == expected
        assert r["base_failed"] == (len(words) < 50 or 100 * repeated > 50 * len(words))
        assert not (r["base_failed"] and r["kept"])
    assert any(r["kept"] for r in found.values())


def test_language_ids(spark, base, texts):
    found = by_id(jobs.language_ids(spark, base), texts)
    known = {r["doc_id"]: r["lang"] for r in table(base, "documents") if r["lang"] is not None}
    for i, r in found.items():
        assert r["held_out"] == (crc32(str(i).encode()) % 4 == 2) and 0 <= r["score"] <= 1
        assert (r["lang_pred"] == "und") == (not any(c.isalpha() for c in texts[i] or "")) and r["lang_pred"] in {"und", *known.values()}
    assert np.mean([found[i]["lang_pred"] == lang for i, lang in known.items() if found[i]["held_out"] and texts[i]]) > 0.95


def test_repeated_passages(spark, base, texts):
    found = by_id(jobs.repeated_passages(spark, base), texts)
    for i, (kept, n) in zip(texts, without_repeats(texts.values())):
        r = found[i]
        assert (r["n_words"], r["n_removed"], r["kept_sha256"]) == (n, n - len(kept), digest(b" ".join(kept)))


def test_nearest_vectors(spark, base):
    whole = {}
    for r in table(base, "embeddings"):
        v = r["embedding"]
        if v is not None and all(x is not None and np.isfinite(x) for x in v):
            whole[r["vec_id"]] = np.floor(np.array(v, float) * 1024).astype(int)
    expected = set()
    for q in (i for i in whole if i % 100 == 0):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q and len(v) == len(whole[q]))[:10]
        expected |= {(q, n, i, -s) for n, (s, i) in enumerate(best, 1)}
    found = jobs.nearest_vectors(spark, base).select("query_id", "rank", "vec_id", "score").collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_packed_sequences(spark, base, texts):
    own, pieces, places = word_tokenizer(), defaultdict(dict), defaultdict(list)
    for r in jobs.packed_sequences(spark, base).collect():
        pieces[r["doc_id"]][r["piece"]] = (r["start"], r["length"], r["ids_crc32"])
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text in texts.items():
        ids = np.array([*own.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        parts = {n: ids[at : at + 2048] for n, at in enumerate(range(0, len(ids), 2048))}
        assert pieces.pop(i) == {n: (2048 * n, len(p), crc32(p.tobytes())) for n, p in parts.items()}
    assert not pieces
    for parts in places.values():
        ends = np.cumsum([0, *(n for _, n in sorted(parts))])
        assert [at for at, _ in sorted(parts)] == ends[:-1].tolist() and ends[-1] <= 2048


def test_byte_pair_round_trip(spark, base, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    own = tiktoken.Encoding("own", pat_str=bpe.SPLIT, mergeable_ranks=load_tiktoken_bpe(path), special_tokens={})
    found = by_id(jobs.byte_pair_round_trip(spark, base), texts)
    for i, text in texts.items():
        ids, r = own.encode_ordinary(text or ""), found[i]
        assert (r["n_tokens"], r["ids_sha256"], r["decoded_sha256"]) == (len(ids), digest(" ".join(map(str, ids)).encode()), digest((text or "").encode()))


def test_line_dedup_keeps_only_lines_of_the_document(spark, base, texts):
    for i, r in by_id(jobs.line_dedup(spark, base), texts).items():
        assert (r["text"] is None) == (texts[i] is None)
        assert not Counter((r["text"] or "").split("\n")) - Counter(["", *(texts[i] or "").split("\n")])


def test_license_scan_returns_documents_with_a_licence(spark, base, texts):
    found = {r["doc_id"]: r["licenses"] for r in jobs.license_scan(spark, base).collect()}
    assert all(found.values()) and found.keys() <= texts.keys()
    apache = {i for i, t in texts.items() if "licensed under the apache license, version 2.0" in " ".join((t or "").lower().split())}
    assert apache and {i for i, names in found.items() if "Apache-2.0" in names} == apache
