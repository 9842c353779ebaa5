"""Language identification by averaged subword embeddings and a linear softmax."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlearn.llm.common import map_texts

#: Buckets of hashed subwords.
BUCKETS = 4096
#: Labelled documents that the model learns from, at most, shared evenly by the languages.
SAMPLE = 2400
#: Parts of a language in which its sample is drawn first.
PARTS = 64
#: What a text without a letter is called.
UNDETERMINED = "und"

# ASCII letters in lower case, other ASCII as a word's edge, bytes of other letters as they are.
_FOLD = np.array([ord(chr(i).lower()) if chr(i).isalpha() else 32 for i in range(128)] + list(range(128, 256)), dtype=np.uint32)


def subword_shares(text: bytes) -> np.ndarray:
    """Share of each bucket among the text's subwords: three bytes in a row inside a word or over its edge."""
    codes = _FOLD[np.frombuffer(b" " + text + b" ", dtype=np.uint8)]
    grams = (codes[:-2] << 16 | codes[1:-1] << 8 | codes[2:])[codes[1:-1] != 32]
    counts = np.bincount(grams * np.uint32(2654435761) >> np.uint32(20), minlength=BUCKETS)
    return (counts / max(1, len(grams))).astype(np.float32)


def has_letter(text: bytes) -> bool:
    return any(map(str.isalpha, text.decode())) if text else False


@dataclass
class LanguageModel:
    """``table`` holds each bucket's embedding times the output layer; ``heat`` tempers the softmax."""

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    heat: float
    least: float

    def chances(self, shares: np.ndarray) -> np.ndarray:
        logits = (shares @ self.table + self.bias) / self.heat
        powers = np.exp(logits - logits.max(axis=-1, keepdims=True))
        return powers / powers.sum(axis=-1, keepdims=True)


def fit_language(shares: np.ndarray, truth: np.ndarray, languages: list[str], size: int = 16, epochs: int = 60, batch: int = 32, rate: float = 5.0, sure: float = 0.99, seed: int = 5) -> LanguageModel:
    """Train embeddings and output layer together by stochastic gradient descent.

    Every fifth document is kept from training to calibrate: the softmax
    temperature with the least log loss on them, and the least chance from
    which on a share ``sure`` of the answers is right.
    """
    draw, kinds = np.random.default_rng(seed), len(languages)
    keep = np.arange(len(truth)) % 5 == 4
    train = np.flatnonzero(~keep)
    embed, out, bias = draw.normal(0, 1, (shares.shape[1], size)), draw.normal(0, 0.3, (size, kinds)), np.zeros(kinds)
    for epoch in range(epochs):
        step, order = rate * (1 - epoch / epochs), draw.permutation(train)
        for start in range(0, len(train), batch):
            some = order[start : start + batch]
            hidden = shares[some] @ embed
            logits = hidden @ out + bias
            error = np.exp(logits - logits.max(axis=1, keepdims=True))
            error /= error.sum(axis=1, keepdims=True)
            error[np.arange(len(some)), truth[some]] -= 1
            error /= len(some)
            back = error @ out.T
            out -= step / 10 * hidden.T @ error
            bias -= step / 10 * error.sum(axis=0)
            embed -= step * 10 * shares[some].T @ back
    model = LanguageModel(languages, (embed @ out).astype(np.float32), bias, 1.0, 0.0)
    held = np.flatnonzero(keep)
    if len(held):
        losses = {}
        for heat in np.geomspace(0.25, 8, 21):
            model.heat = float(heat)
            losses[heat] = -np.log(model.chances(shares[held])[np.arange(len(held)), truth[held]] + 1e-12).mean()
        model.heat = float(min(losses, key=losses.get))
        chances = model.chances(shares[held])
        top = chances.max(axis=1)
        order = np.argsort(-top)
        right = np.cumsum(chances.argmax(axis=1)[order] == truth[held][order]) / np.arange(1, len(held) + 1)
        good = np.flatnonzero(right >= sure)
        model.least = float(top[order][good[-1]]) if len(good) else 1.0
    return model


def learn_language(docs: DataFrame, sample: int = SAMPLE) -> LanguageModel:
    """Fit on ``text`` and ``lang`` of ``docs``; null languages and texts without letters are left out.

    The sample holds at most ``sample`` documents, the same number for each
    language, chosen by a hash of the text.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").rlike("\\p{L}")).select("lang", "text", F.xxhash64("text").alias("order"))
    kinds = max(1, known.select("lang").distinct().count())
    # Hashes first, so that no text is moved but the chosen ones; within parts of a
    # language, then over these, so that one task sees a bounded number however many there are.
    share, chosen = -(-sample // kinds), known.select("lang", "order").distinct()
    for part in ([F.pmod("order", F.lit(PARTS))], []):
        turn = F.row_number().over(Window.partitionBy("lang", *part).orderBy("order"))
        chosen = chosen.withColumn("turn", turn).where(F.col("turn") <= share).select("lang", "order")
    rows = map_texts(known.join(F.broadcast(chosen), ["lang", "order"]).dropDuplicates(["lang", "order"]), lambda batch: {"shares": pa.array([subword_shares(t).tobytes() for t in batch], pa.binary())}, "shares binary").orderBy("order", "lang").collect()
    if not rows:
        return LanguageModel([UNDETERMINED], np.zeros((BUCKETS, 1), np.float32), np.zeros(1), 1.0, 1.0)
    languages = sorted({r["lang"] for r in rows})
    shares = np.array([np.frombuffer(r["shares"], np.float32) for r in rows])
    return fit_language(shares, np.array([languages.index(r["lang"]) for r in rows]), languages)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` without ``text``, with ``lang_pred``, ``score`` (its chance) and ``accepted``.

    Null texts and texts without a letter are ``und`` with score 0. Answers
    whose chance is below the calibrated least one are not ``accepted``.
    """

    def compute(texts: list[bytes]) -> dict:
        names, scores = [], []
        for text in texts:
            chances = model.chances(subword_shares(text)) if has_letter(text) else np.zeros(1)
            scores.append(float(chances.max()))
            names.append(model.languages[int(chances.argmax())] if scores[-1] else UNDETERMINED)
        return {"lang_pred": pa.array(names, pa.string()), "score": pa.array(scores, pa.float64()), "accepted": pa.array([x > 0 and x >= model.least for x in scores], pa.bool_())}

    return map_texts(docs.drop("lang_pred", "score", "accepted"), compute, "lang_pred string, score double, accepted boolean")
