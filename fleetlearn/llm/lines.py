"""Removal of lines that repeat, exactly or nearly, anywhere in a corpus. DataFrame functions only."""

from __future__ import annotations

import string
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlearn.llm.common import row_keys, written
from fleetlearn.llm.components import connected_components

#: Classes that the words of a line are dealt into by their hash. Each print covers some neighbouring ones.
CLASSES = 15
#: Lines of fewer words have prints of their beginning, middle and end instead: one change leaves some of these whole.
SHORT_WORDS = 16
#: Words that a print covers, at least and about; in long lines only one word in 2, 4, 8 ... is dealt.
PRINT_WORDS = 4
#: Removed rows that may be broadcast (a few hundred bytes each); more are joined by a shuffle.
BROADCAST_ROWS = 500_000

# White space other than the space itself, that of other scripts included.
_SPACES = "\t\r\v\f\x85\xa0     　" + "".join(map(chr, range(0x2000, 0x200B)))
# What is dropped from words.
_MARKS = ".,;:!?\"'()[]{}<>|*#$%&_-"
# One letter for each remainder of a word's hash: two bytes each.
_LETTERS = "".join(map(chr, range(0x80, 0x800)))


def _words(line: str) -> Column:
    """Hashes of the line's words, in lower case (A to Z) and without marks."""
    plain = F.translate(line, string.ascii_uppercase + _SPACES + _MARKS, string.ascii_lowercase + " " * len(_SPACES))
    return F.array_remove(F.transform(F.split(plain, " "), lambda w: F.xxhash64(w)), F.xxhash64(F.lit("")))


def _simhash(words: Column) -> Column:
    """A fingerprint of 32 bits: those set in over half of ``words``, at most 127 hashes.

    Four sums count eight bits each, in lanes of eight; adding the same number to
    every lane then carries into a lane's top bit where the count is high enough.
    """
    lanes = sum(1 << start for start in range(0, 64, 8))
    half = F.floor(F.size(words) / 2).cast("long")
    found = F.lit(0).cast("long")
    for shift in range(0, 8, 2):
        count = F.aggregate(words, F.lit(0).cast("long"), lambda n, w: n + F.shiftrightunsigned(w, 8 + shift).bitwiseAND(F.lit(lanes >> 8)))
        found = found.bitwiseOR(F.shiftrightunsigned((count + (127 - half) * F.lit(lanes >> 8)).bitwiseAND(F.lit((lanes >> 8) * 128)), shift))
    return found


def line_table(docs: DataFrame, min_words: int = 5) -> DataFrame:
    """One row for each line of each document.

    ``place`` tells where it stands, ``line`` hashes its words, ``size`` counts
    them, and ``letters`` has one of 1,920 letters for each. ``bag`` has a bit for
    each of 256 kinds of words, set if the line has an odd number of them.
    ``prints`` has a SimHash for each class of its words and those next to it, or
    for each part of a short line; lines of fewer than ``min_words`` words have none.
    """
    rows = docs.select("doc_id", *row_keys(), F.posexplode(F.split("text", "\n")).alias("at", "text"))
    rows = rows.select("doc_id", "key1", "key2", "at", _words("text").alias("words"))
    size = F.greatest(F.size("words"), F.lit(1))
    short = size < SHORT_WORDS
    rarity = F.greatest(F.lit(0), F.floor(F.log2(size / (CLASSES * PRINT_WORDS)))).cast("int")
    rows = rows.withColumns({
        "classes": CLASSES * F.call_function("shiftleft", F.lit(1).cast("long"), rarity),
        "more": F.greatest(F.lit(0), F.ceil(CLASSES * PRINT_WORDS / size) - 1).cast("int"),
        "end": F.when(size < 10, 3).otherwise(F.floor(size / 4) + 1).cast("int"),
    })
    dealt = F.array_distinct(F.filter("words", lambda w: F.pmod(w, "classes") < CLASSES))
    rows = rows.withColumn("dealt", F.when(~short, dealt))
    covered = lambda c: F.filter("dealt", lambda w: F.pmod(F.pmod(w, "classes") - c, F.lit(CLASSES)) <= F.col("more"))
    parts = [
        F.slice("words", 1, F.col("end")),
        F.slice("words", -F.col("end"), F.col("end")),
        F.concat(F.slice("words", 1, 2), F.slice("words", -2, 2)),
        F.when(size >= 10, F.slice("words", F.col("end") + 1, size - 2 * F.col("end"))),
    ]
    parts = [F.when(size >= max(min_words, PRINT_WORDS), p) for p in parts] + [F.lit(None)] * (CLASSES - len(parts))
    rows = rows.withColumns({f"class{c}": F.when(short, parts[c]).otherwise(covered(c)) for c in range(CLASSES)})
    prints = [F.when(F.size(f"class{c}").between(1, 127), F.xxhash64(F.lit(c), "classes", _simhash(F.col(f"class{c}")))) for c in range(CLASSES)]
    letters = F.array_join(F.transform("words", lambda w: F.get(F.split(F.lit(_LETTERS), ""), F.pmod(w, F.lit(len(_LETTERS))).cast("int"))), "")
    place = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "key1", "key2", "at").alias("place")
    bit = lambda w, part: F.call_function("shiftleft", (w.bitwiseAND(F.lit(192)) == 64 * part).cast("long"), w.bitwiseAND(F.lit(63)).cast("int"))
    odd = lambda part: F.aggregate("words", F.lit(0).cast("long"), lambda b, w: b.bitwiseXOR(bit(w, part)))
    return rows.select(
        place, F.xxhash64("words").alias("line"), F.size("words").alias("size"), F.array(*map(odd, range(4))).alias("bag"),
        letters.alias("letters"), F.array_compact(F.array(*prints)).alias("prints"),
    )


def similar_lines(lines: DataFrame, similarity: float) -> DataFrame:
    """Links ``(src, dst)`` that connect all lines alike in words that have the SimHash of a class of words in common.

    Two lines are alike if the edit distance between their word sequences is at
    most ``1 - similarity`` of the longer. The lines of a print stand in an order
    of its own, and each is compared with the first and with the one before it;
    that joins thousands of variants without their pairs. Every two lines of a
    print that are not connected by then are compared too, so no link between
    groups is missed.
    """
    # Folded to 64 bits, a bag still tells most lines apart and is light to move with every print.
    fold = F.aggregate("bag", F.lit(0).cast("long"), lambda a, b: a.bitwiseXOR(b))
    prints = lines.select("line", "size", fold.alias("bag"), F.explode("prints").alias("print"))
    order = Window.partitionBy("print").orderBy(F.xxhash64("print", "line"), "line")
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    this = F.struct("line", "size", "bag")
    met = prints.withColumns({"first": F.first(this).over(order), "before": F.lag(this).over(order), "last": F.last("line").over(whole)})
    met = met.where("first.line <> last AND (before IS NULL OR before.line <> line)")
    near = [F.when(_may_be_alike(F.col, F.col(c).getField, similarity), F.col(c)["line"]) for c in ("first", "before")]
    shared = written(met.select("print", "line", F.array_compact(F.array(*near)).alias("near")), "shared-prints")
    found = _alike(lines, shared.select("line", F.explode("near").alias("other")), similarity)
    groups = connected_components(found)

    # Of a print's groups the largest isn't compared with itself, however many lines it has.
    rest = shared.join(groups, F.col("line") == F.col("node"), "left").select("print", "line", F.coalesce("component", "line").alias("group"))
    within = Window.partitionBy("print")
    rest = rest.withColumns({"main": F.mode("group").over(within), "least": F.min("group").over(within), "most": F.max("group").over(within)})
    rest = rest.where("least <> most").select("print", "line", "group", (F.col("group") == F.col("main")).alias("main"))
    bags = lines.select("line", "size", *(F.get("bag", k).alias(f"bag{k}") for k in range(4))).dropDuplicates(["line"])
    rest = written(rest.join(bags, "line"), "unlinked-lines")
    a, b = rest.where("NOT main").alias("a"), rest.alias("b")
    once = F.col("b.main") | (F.col("a.line") < F.col("b.line"))
    alike = _may_be_alike(lambda c: F.col(f"a.{c}"), lambda c: F.col(f"b.{c}"), similarity, [f"bag{k}" for k in range(4)])
    pairs = a.join(b, (F.col("a.print") == F.col("b.print")) & (F.col("a.group") != F.col("b.group")) & once & alike)
    across = _alike(lines, pairs.select("a.line", F.col("b.line").alias("other")), similarity)
    return groups.select(F.col("node").alias("src"), F.col("component").alias("dst")).where("src <> dst").unionByName(across)


def _most_edits(x: Column, y: Column, similarity: float) -> Column:
    """Edits that two lines of ``x`` and ``y`` words may be apart."""
    return F.floor(F.greatest(x, y) * (1 - similarity) + 1e-9).cast("int")


def _may_be_alike(x: Callable[[str], Column], y: Callable[[str], Column], similarity: float, bags: Sequence[str] = ("bag",)) -> Column:
    """False only for lines that are equal or cannot be alike, by their ``size`` and ``bags``.

    ``x`` and ``y`` give a line's column by its name. A word put in or left out
    changes one bit of a bag, a replaced one at most two.
    """
    apart, most = F.abs(x("size") - y("size")), _most_edits(x("size"), y("size"), similarity)
    changed = sum((F.bit_count(x(bag).bitwiseXOR(y(bag))) for bag in bags), F.lit(0))
    return (x("line") != y("line")) & (apart <= most) & (changed <= 2 * most - apart)


def _alike(lines: DataFrame, pairs: DataFrame, similarity: float) -> DataFrame:
    """Those of the pairs ``(line, other)`` that are alike, as ``(src, dst)``."""
    pairs = written(pairs.select(F.least("line", "other").alias("src"), F.greatest("line", "other").alias("dst")).distinct(), "line-pairs")
    ends = pairs.select(F.explode(F.array("src", "dst")).alias("line")).distinct()
    texts = written(lines.select("line", "letters").join(ends, "line", "left_semi").dropDuplicates(["line"]), "line-letters")
    side = lambda end: texts.select(F.col("line").alias(end), F.col("letters").alias(f"{end}_letters"))
    x, y = F.col("src_letters"), F.col("dst_letters")
    most = _most_edits(F.length(x), F.length(y), similarity)
    both = pairs.join(side("src"), "src").join(side("dst"), "dst")
    return written(both.where(F.call_function("levenshtein", x, y, most) >= 0).select("src", "dst"), "similar-lines")


def drop_repeated_lines(docs: DataFrame, min_words: int = 5, similarity: float = 0.8) -> DataFrame:
    """``docs`` with one occurrence of each group of similar lines.

    Lines are compared by their words, without marks and the case of A to Z. Lines
    of fewer than ``min_words`` words go only if their words are all equal, as do
    lines of scripts without spaces. Lines without words always stay.
    Of a group linked by similarity the occurrence in the smallest ``doc_id``
    stays (nulls last), there the first. Adds ``n_lines`` and ``n_dropped``
    (int). Null texts stay null with zero lines; rows that repeat a document
    whole keep the same lines as it does.
    """
    lines = written(line_table(docs, min_words), "lines").where("letters <> ''")
    groups = connected_components(similar_lines(lines, similarity))
    firsts = lines.groupBy("line").agg(F.min("place").alias("first"), F.count("*").alias("copies"))
    firsts = firsts.join(groups, F.col("line") == F.col("node"), "left").select("line", "first", "copies", F.col("component"))
    firsts = written(firsts.where("copies > 1 OR component IS NOT NULL").withColumn("component", F.coalesce("component", "line")), "line-groups")
    kept = firsts.groupBy("component").agg(F.min("first").alias("kept"))
    kept = firsts.join(kept, "component").select("line", "kept")
    gone = lines.select("line", "place").join(kept, "line").where("place <> kept")
    gone = written(gone.groupBy("place.key1", "place.key2").agg(F.collect_set("place.at").alias("gone")), "gone-lines")
    if gone.count() <= BROADCAST_ROWS:
        gone = F.broadcast(gone)

    names = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    rows = docs.select(F.struct(*names).alias("row"), *row_keys()).join(gone, ["key1", "key2"], "left")
    parts = F.split("row.text", "\n")
    left = F.array_join(F.filter(parts, lambda _, i: ~F.array_contains("gone", i)), "\n")
    text = F.when(F.col("gone").isNull(), F.col("row.text")).otherwise(left).alias("text")
    return rows.select(
        *(text if c == "text" else F.col("row")[c].alias(c) for c in names),
        F.when(F.col("row.text").isNull(), 0).otherwise(F.size(parts)).alias("n_lines"),
        F.coalesce(F.when(F.col("gone").isNotNull(), F.size("gone")), F.lit(0)).alias("n_dropped"),
    )
