"""Rule-based quality filter: clean a document line by line, then judge what is left."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fleetlearn.llm.common import map_texts

#: Characters that count as symbols rather than text.
SYMBOLS = b"#*$%&|<>"
#: What a finished line ends with, closing quotes and brackets aside.
TERMINAL = (".", "!", "?", ":", ";", "…", "。", "！", "？", "।", "॥", "؟", "۔", "։", "።")
#: Marks that part the entries of menus and breadcrumbs.
SEPARATORS = ("|", "»", "›", "•", "·", ">")
#: Phrases of page furniture, in lower case.
BOILERPLATE = (
    "accept cookies", "all rights reserved", "click here", "cookie policy", "enable javascript", "follow us on",
    "forgot your password", "lorem ipsum", "powered by", "privacy policy", "read more", "sign in", "sign up",
    "skip to content", "subscribe to our newsletter", "terms of service", "terms of use",
)

_BOILERPLATE = re.compile("|".join(map(re.escape, BOILERPLATE)))


def line_fails(line: str, few_words: int = 10) -> bool:
    """Whether a line with a word is furniture rather than text.

    Punctuation: a short line that is not finished, or one in which every
    second word ends in a run of marks. Navigation: a separator for every three
    words. Boilerplate: a short line with a phrase of ``BOILERPLATE``.
    """
    words = line.split()
    short = len(words) < few_words
    marked = sum(not w[-1].isalnum() and len(w) > 1 and not w[-2].isalnum() for w in words)
    return (
        short and not line.rstrip(" \t\r\"'”’»)]").endswith(TERMINAL)
        or 2 * marked > len(words)
        or 3 * sum(w in SEPARATORS for w in words) >= len(words)
        or (short and _BOILERPLATE.search(line.lower()) is not None)
    )


def repeated_window_words(words: list[bytes], width: int = 3) -> int:
    """Words inside windows of ``width`` words that occur twice or more, the first occurrence included."""
    if len(words) <= width:
        return 0
    seen: dict[bytes, int] = {}
    ids = np.array([seen.setdefault(w, len(seen)) for w in words], dtype=np.int64)
    codes = ids[: len(ids) - width + 1]
    for i in range(1, width):
        codes = np.unique(codes * len(seen) + ids[i : len(ids) - width + 1 + i], return_inverse=True)[1]
    again = np.bincount(codes)[codes] > 1
    inside = np.zeros(len(words), dtype=bool)
    for i in range(width):
        inside[i : i + len(again)] |= again
    return int(inside.sum())


def measure(text: bytes) -> tuple[int, int, int, int, int]:
    """``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` of a text."""
    words = text.split()
    lines = [x for x in text.split(b"\n") if x.strip()]
    return len(words), len(b"".join(words).decode()), len(text) - len(text.translate(None, SYMBOLS)), len(lines) - len(set(lines)), repeated_window_words(words)


def clean_lines(text: str) -> str:
    """The text without the lines that fail; lines without a word stay."""
    return "\n".join(x for x in text.split("\n") if not x.strip() or not line_fails(x))


def filter_documents(docs: DataFrame, min_words: int = 50, max_repeat: float = 0.5, max_loss: float = 0.5) -> DataFrame:
    """``docs`` with cleaned ``text``, its measures, ``base_failed``, ``lost`` and ``kept``.

    Measures are of the text as it came: ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``. A document fails the
    base rules with fewer than ``min_words`` words or more than a share
    ``max_repeat`` of them in repeated three-word windows. Otherwise it is kept
    unless line cleaning takes more than a share ``max_loss`` of its characters
    (``lost``). A null text counts as empty.
    """
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def compute(texts: list[bytes]) -> dict:
        measures = np.array([measure(t) for t in texts], dtype=np.int64).reshape(-1, 5)
        failed = (measures[:, 0] < min_words) | (measures[:, 4] > max_repeat * measures[:, 0])
        cleaned = [clean_lines(t.decode()) for t in texts]
        lost = np.array([1 - len(c.encode()) / max(1, len(t)) if t else 0.0 for c, t in zip(cleaned, texts)], dtype=np.float64)
        columns = {n: measures[:, i] for i, n in enumerate(names)}
        return {"text": pa.array(cleaned, pa.string()), **columns, "base_failed": failed, "lost": lost, "kept": ~failed & (lost <= max_loss)}

    made = [*names, "base_failed", "lost", "kept"]
    out = map_texts(docs.drop(*made), compute, "text string, " + "".join(f"{n} long, " for n in names) + "base_failed boolean, lost double, kept boolean")
    return out.select(*(c for c in docs.columns if c not in made), *made)
