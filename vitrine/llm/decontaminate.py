"""Find benchmark items in documents by SimHash windows and exact similarity.

A document window as long as an item is compared with the items of that length.
Documents are cut into short runs of words, and a window is placed wherever an
item has such a run at any offset.  Two texts as similar as a match must share
a stretch of nearly twice a run's length, which holds a whole run wherever the
cuts fall, so no match is lost.

Fingerprints within ``RADIUS`` bits, fewer than two for each of ``BLOCKS`` blocks,
have a block that differs in one bit at most.  Items are listed under every value
within one bit of each block and joined with the blocks of the windows.  What is
within the radius is then verified by the exact similarity of its weighted shingles.

All steps are DataFrame expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.sizes import hint_by_size
from vitrine.session import shared_dir

SHINGLE_WORDS = 5
SIMILARITY = 0.8
RADIUS = 15
BLOCKS = 8  # more than half of the radius
BLOCK_BITS = 64 // BLOCKS


def words_of(text: Column) -> Column:
    """Lower-cased runs of letters and digits."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def _runs(words: str, length: int = SHINGLE_WORDS, step: int = 1) -> Column:
    """A hash of every ``length`` words, ``step`` apart; empty for shorter texts."""
    parts = ", ".join(f"{words}[i + {k}]" for k in range(length))
    return F.expr(
        f"if(size({words}) < {length}, array(), transform("
        f"sequence(0, size({words}) - {length}, {step}), i -> xxhash64({parts})))"
    )


def _shingles(words: str) -> Column:
    """Hashes of all shingles; a text shorter than one is a shingle as a whole."""
    return F.when(F.size(words) < SHINGLE_WORDS, F.array(F.xxhash64(words))).otherwise(_runs(words))


def _weighted(shingles: str) -> Column:
    """Shingles numbered by occurrence, so that comparing sets compares counts."""
    return F.expr(
        f"transform({shingles}, (s, i) -> "
        f"xxhash64(s, size(filter(slice({shingles}, 1, i), t -> t = s))))"
    )


def _once(df: DataFrame, *keep: str, **columns: Column) -> DataFrame:
    """``df`` with ``columns`` worked out once a row.

    In a plain projection Spark would copy them into the lambdas that use them
    next, and so repeat them for every element.
    """
    row = F.struct(*(c.alias(name) for name, c in columns.items()))
    return df.select(*keep, F.inline(F.array(row)))


def _signed(df: DataFrame, *keep: str) -> DataFrame:
    """``print``, the 64-bit SimHash of the column ``words``, and its weighted ``shingles``.

    A bit of the fingerprint is 1 if most words' hashes have it.  Every sixteenth
    bit is counted in one number, in lanes of 16 bits.
    """
    counts = (
        f"aggregate(hashes, 0L, (n, h) -> n + (shiftrightunsigned(h, {k}) & {0x0001000100010001}L))"
        for k in range(16)
    )
    count = "shiftrightunsigned(lanes[b % 16], 16 * int(b / 16)) & 65535L"
    bits = F.expr(
        "aggregate(sequence(0, 63), 0L, (print, b) -> print | "
        f"if(2 * ({count}) > size, shiftleft(1L, b), 0L))"
    )
    hashed = _once(df, *keep, hashes=F.expr("transform(words, w -> xxhash64(w))"), runs=_shingles("words"))
    lanes = F.expr(f"array({', '.join(counts)})")
    counted = _once(hashed, *keep, lanes=lanes, size=F.size("hashes"), shingles=_weighted("runs"))
    return _once(counted, *keep, print=bits, shingles=F.col("shingles"))


def _block_of(fingerprint: str) -> str:
    """SQL for block ``k`` of a fingerprint."""
    return f"(shiftrightunsigned({fingerprint}, k * {BLOCK_BITS}) & {(1 << BLOCK_BITS) - 1}L)"


def _blocks() -> Column:
    """Every block of the fingerprint with its number."""
    return F.expr(
        f"inline(transform(sequence(0, {BLOCKS - 1}), k -> struct(k as block, {_block_of('print')} as value)))"
    )


def _window_starts(cut: DataFrame, items: DataFrame) -> DataFrame:
    """``id, length, start`` of every window of ``cut`` that may hold an item of that length.

    Runs are as long as the length of an item allows.  An item shorter than a
    shingle is looked for whole, at every word.
    """
    short = F.col("length") < SHINGLE_WORDS
    run = F.when(short, F.col("length")).otherwise(F.least(F.lit(SHINGLE_WORDS), F.expr("(length + 1) div 2")))
    sized = items.withColumns({"run": run.cast("int"), "step": F.when(short, 1).otherwise(run).cast("int")})
    parts = []
    for run, step in sized.select("run", "step").distinct().collect() or [(SHINGLE_WORDS, SHINGLE_WORDS)]:
        anchors = (
            sized.where((F.col("run") == run) & (F.col("step") == step))
            .select("length", F.posexplode(_runs("words", run)).alias("offset", "hash"))
            .distinct()
            .checkpoint()
        )
        start = F.col("at") * step - F.col("offset")
        parts.append(
            cut.select("id", F.posexplode(_runs("words", run, step)).alias("at", "hash"))
            .join(hint_by_size(anchors), "hash")
            .select("id", "length", F.greatest(start, F.lit(0)).alias("start"))
        )
    return reduce(DataFrame.unionByName, parts).distinct().checkpoint()


def benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    similarity: float = SIMILARITY,
) -> DataFrame:
    """One row per document and benchmark item that it holds, whole or nearly so.

    Returns the ids, the best ``similarity`` and ``start_word``, where that window
    starts.  Items of fewer than five words match where exactly these words stand, so
    leave out those too common to tell anything.  Null texts and items without words
    match nothing; rows that repeat an id count as one document.  Either table may be
    empty.
    """
    shared_dir(docs.sparkSession)
    items = (
        benchmark.select(F.col(item_col).alias("item"), words_of(F.col(item_text_col)).alias("words"))
        .withColumn("length", F.size("words"))
        .where("length > 0")
    )
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    starts = _window_starts(texts.select("id", words_of(F.col("text")).alias("words")), items)
    places = starts.groupBy("id").agg(F.collect_list(F.struct("start", "length")).alias("places"))
    held = _once(texts.join(hint_by_size(places), "id"), "id", "places", words=words_of(F.col("text")))
    windows = held.select("id", "words", F.inline("places")).select(
        "id", "start", "length", F.expr("slice(words, start + 1, length)").alias("words")
    )
    windows = _signed(windows, "id", "start", "length").checkpoint()
    known = _signed(items, "item", "length").checkpoint().withColumnsRenamed(
        {"print": "item_print", "shingles": "item_shingles"}
    )
    near = F.expr(f"concat(array(value), transform(sequence(0, {BLOCK_BITS - 1}), b -> value ^ shiftleft(1L, b)))")
    item_blocks = (
        known.withColumn("print", F.col("item_print"))
        .select("*", _blocks())
        .drop("print")
        .withColumn("value", F.explode(near))
    )
    apart = F.col("print").bitwiseXOR(F.col("item_print"))
    first_near = F.expr(  # a pair that meets in several blocks is verified once
        f"array_position(transform(sequence(0, {BLOCKS - 1}), k -> "
        f"bit_count({_block_of('(print ^ item_print)')}) <= 1), true) - 1"
    )
    common = F.size(F.array_intersect("shingles", "item_shingles"))
    alike = common / (F.size("shingles") + F.size("item_shingles") - common)
    return (
        windows.select("*", _blocks())
        .join(item_blocks, ["length", "block", "value"])
        .where((F.bit_count(apart) <= RADIUS) & (F.col("block") == first_near))
        .select("id", "item", "start", alike.alias("similarity"))
        .where(F.col("similarity") >= similarity)
        .groupBy("id", "item")
        .agg(F.max(F.struct("similarity", -F.col("start"))).alias("best"))
        .select(
            F.col("id").alias(id_col),
            F.col("item").alias(item_col),
            F.col("best.similarity").alias("similarity"),
            (-F.col("best.col2")).alias("start_word"),
        )
    )
