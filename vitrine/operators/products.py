"""Group listings that describe one product, by how alike their names are."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions import fold_case
from vitrine.operators.components import connected_components
from vitrine.operators.search import words_of
from vitrine.session import shared_dir

# Names match when they share at least this many tenths of their words.
SHARED_TENTHS = 9
# Two matching names can differ by two words only if both have this many.
FREE_WORDS = -(-2 * SHARED_TENTHS // (10 - SHARED_TENTHS))


def _alike(shared: Column, a: Column, b: Column) -> Column:
    return 10 * shared >= SHARED_TENTHS * (a + b - shared)


def _name_key(brand: Column, words: Column) -> Column:
    """A digest that stands for a brand and its sorted words."""
    return F.unhex(F.md5(F.concat(F.array_join(words, " "), F.lit("\n"), brand)))


def _one_word_more(groups: DataFrame) -> DataFrame:
    """``a, b``: names that match and differ by one word, which only ``b`` has.

    Names too short to differ by two words match in no other way.  Every name
    looks up what is left of it without each of its words, so no names are
    compared that don't match.
    """
    size = F.size("words")
    near = _alike(size - 1, size - 1, size)
    without = F.transform(
        F.sequence(F.lit(1), size),
        lambda i: _name_key(F.col("brand"), F.concat(F.slice("words", F.lit(1), i - 1), F.slice("words", i + 1, size))),
    )
    longer = groups.where(near & (size <= FREE_WORDS)).select(F.col("first").alias("b"), F.explode(without).alias("key"))
    shorter = groups.where(size < FREE_WORDS).select(F.col("first").alias("a"), "key")
    return shorter.join(longer, "key").select("a", "b")


def _long_names_alike(groups: DataFrame) -> DataFrame:
    """``a, b``: matching names that are long enough to differ by two words or more.

    Names as alike as this must share one of their few rarest words, so only
    names that do are compared.
    """
    # Each word gets its number among its equals, so that repeats become distinct.
    each = (
        groups.where(F.size("words") >= FREE_WORDS)
        .select("brand", "first", F.explode("words").alias("word"))
        .groupBy("brand", "first", "word")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("number", F.explode(F.sequence(F.lit(1), F.col("n"))))
        .select("brand", "first", F.concat_ws(" ", "word", "number").alias("word"))
    )
    uses = each.groupBy("brand", "word").agg(F.count(F.lit(1)).alias("uses")).where("uses > 1")
    # Two such names share one of the first words in any fixed order, if those are one more than may differ.
    first_words = F.floor(F.col("size") * (10 - SHARED_TENTHS) / 10).cast("int") + 1
    rarest = (
        each.join(uses, ["brand", "word"], "left")
        .groupBy("brand", "first")
        .agg(F.array_sort(F.collect_list(F.struct(F.coalesce("uses", F.lit(1)).alias("uses"), "word"))).alias("by_use"))
        .select("brand", "first", F.size("by_use").alias("size"), F.col("by_use.word").alias("words"))
        .withColumn("rare", F.slice("words", F.lit(1), first_words))
        .withColumn("words", F.array_join(F.array_sort("words"), ","))  # as one text, long names take half the space
        .withColumn("word", F.explode("rare"))
        .join(uses, ["brand", "word"], "left_semi")
    )
    a, b = (
        rarest.select("brand", "word", *(F.col(c).alias(f"{c}_{side}") for c in ("first", "words", "size", "rare")))
        for side in "ab"
    )
    near = _alike(F.least("size_a", "size_b"), F.col("size_a"), F.col("size_b"))
    return (
        a.join(b, ["brand", "word"])
        .where((F.col("first_a") < F.col("first_b")) & near)
        # A pair that shares several of these words is compared at the first one only.
        .where(F.array_intersect("rare_a", "rare_b")[0] == F.col("word"))
        .where(_alike(F.size(F.array_intersect(F.split("words_a", ","), F.split("words_b", ","))), F.col("size_a"), F.col("size_b")))
        .select(F.col("first_a").alias("a"), F.col("first_b").alias("b"))
    )


def same_products(named: DataFrame) -> DataFrame:
    """``id, product_id, listings`` for every listing that matches another one.

    Two listings match when their brands are equal without outer spaces and
    case, and their names share nine tenths of their words, repeats counted.
    Matches carry on from listing to listing; ``product_id`` is the smallest id
    of a product.  A name without words matches nothing.

    Listings with the same words are taken together first, so a product that is
    listed very often costs one row.
    """
    shared_dir(named.sparkSession)
    words = F.array_sort(words_of(F.col("name")))
    members = (
        named.select("id", fold_case(F.trim("brand")).alias("brand"), words.alias("words"))
        .where(F.size("words") > 0)
        .withColumn("key", _name_key(F.col("brand"), F.col("words")))
    )
    groups = (
        members.groupBy("key")
        .agg(F.min(F.struct("id", "brand", "words")).alias("least"), F.count(F.lit(1)).alias("ids"))
        .select("key", F.col("least.id").alias("first"), "least.brand", "least.words", "ids")
        .checkpoint()
    )
    linked = connected_components(_one_word_more(groups).unionByName(_long_names_alike(groups)))
    product = F.coalesce("component", "first")
    products = (
        groups.select("key", "first", "ids")
        .join(linked, F.col("first") == F.col("node"), "left")
        .select("key", "ids", product.alias("product_id"))
    )
    sizes = products.groupBy("product_id").agg(F.sum("ids").alias("listings")).where("listings > 1")
    return (
        members.select("id", "key")
        .join(products.join(sizes, "product_id").select("key", "product_id", "listings"), "key")
        .select("id", "product_id", "listings")
    )
