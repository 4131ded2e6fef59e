"""Colour tags: tokens, filters and the newest items per tag.

A row's tags are its ``colors`` text split at every comma: untrimmed, case
kept, empty tokens and repeats kept.  Items are ordered newest first by
``dateAdded``, ties by ``id`` ascending (code-point order).

Top-k for every tag is one job: ``row_number() <= k`` over a window
partitioned by tag, which Spark plans as a partial ``WindowGroupLimit`` before
the shuffle and a final one after it, so a tag carried by a third of all rows
ships at most k rows per map task.

Substring and "not followed by a space" matching for every tag would
naively compare every row with every tag.  Tags never contain a comma, so an
occurrence of tag ``t`` in a colour text lies inside one of the text's own
tokens ``u``; the relation ``t occurs in u`` is computed once over the tag
vocabulary with an n-gram equi-join, and rows reach their matching tags
through an equi-join on ``u``.  No cross or nested-loop join is planned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions import color_key, fold_case, split_tags


def _newest_first(ts: str = "dateAdded", key: str = "id") -> list[Column]:
    return [F.desc(ts), F.asc(key)]


def color_tokens(clean: DataFrame) -> DataFrame:
    """``id, pos, color``: one row per token occurrence, ``pos`` from 0."""
    return clean.select("id", F.posexplode(split_tags("colors")).alias("pos", "color")).select(
        "id", F.col("pos").cast("int").alias("pos"), "color"
    )


def tag_entries(clean: DataFrame, normalize=None, distinct_per_row: bool = False) -> DataFrame:
    """One row per (token occurrence, clean row): ``color`` plus the row.

    ``normalize`` maps each token (e.g. case folding or trimming) before
    matching; tokens empty after it are dropped.  With ``distinct_per_row``
    each row counts at most once per tag.
    """
    tokens = split_tags("colors")
    if normalize is not None:
        tokens = F.transform(tokens, normalize)
    if distinct_per_row:
        tokens = F.array_distinct(tokens)
    return clean.select("*", F.explode(tokens).alias("color")).where(F.col("color") != "")


def distinct_colors(clean: DataFrame) -> DataFrame:
    """``color``: every distinct token, the empty token included."""
    return color_tokens(clean).select("color").distinct()


def color_keys(clean: DataFrame) -> DataFrame:
    """``color, color_key``: the stored result key of each non-empty token."""
    return (
        color_tokens(clean)
        .where(F.col("color") != "")
        .select("color")
        .distinct()
        .select("color", color_key("color").alias("color_key"))
    )


def distinct_color_lists(clean: DataFrame) -> DataFrame:
    """``colors``: every distinct token list; order and repeats significant."""
    return clean.select(split_tags("colors").alias("colors")).distinct()


def filter_exact(clean: DataFrame, color: str | None) -> DataFrame:
    """``id, colors`` once per token occurrence equal to ``color``.

    Case-sensitive and untrimmed; ``Blue,Blue`` gives two rows.  The colour
    is a literal value, never spliced into SQL text.  Rows without the tag
    are dropped before their tokens are expanded.
    """
    having = filter_exact_distinct(clean, color).select("id", "colors")
    return tag_entries(having).where(F.col("color") == F.lit(color)).select("id", "colors")


def filter_exact_distinct(clean: DataFrame, color: str | None) -> DataFrame:
    """``id, colors`` once per row having ``color`` as an exact token.

    Neither a missing nor an empty colour is a token; both give no rows.
    """
    wanted = F.lit(color or None).cast("string")
    return clean.where(F.array_contains(split_tags("colors"), wanted)).select("id", "colors")


def filter_contains(clean: DataFrame, color: str | None) -> DataFrame:
    """``id, colors`` of rows whose whole colour text contains ``color``."""
    return clean.where(F.col("colors").contains(F.lit(color))).select("id", "colors")


def java_regex_literal(text: str) -> str:
    """Quote ``text`` for a Java regular expression, character by character.

    Every ASCII character that is not a letter or digit is preceded by a
    backslash, which Java reads as that literal character.
    """
    return "".join(
        "\\" + ch if ord(ch) < 128 and not ch.isalnum() else ch for ch in text
    )


def filter_not_before_space(clean: DataFrame, color: str | None) -> DataFrame:
    """``id, colors`` of rows where ``color`` occurs, taken literally, followed
    by the end of the text or by a character other than a space."""
    if color is None:
        return clean.where(F.lit(False)).select("id", "colors")
    pattern = java_regex_literal(color) + "(?! )"
    return clean.where(F.col("colors").rlike(pattern)).select("id", "colors")


def top_k_per_tag(entries: DataFrame, k: int = 10, tag: str | list[str] = "color") -> DataFrame:
    """Keep the first ``k`` entries of every tag, newest first, with ``pos`` 1..k.

    ``tag`` names the column, or the columns, that entries are grouped by.
    """
    w = Window.partitionBy(tag).orderBy(*_newest_first())
    return entries.withColumn("pos", F.row_number().over(w).cast("int")).where(F.col("pos") <= k)


def top_items_all_tags(clean: DataFrame, k: int = 10, normalize=None, distinct_per_row: bool = False) -> DataFrame:
    """``color, pos, id, dateAdded`` (plus brand and colors) for every tag."""
    entries = tag_entries(clean, normalize=normalize, distinct_per_row=distinct_per_row)
    return top_k_per_tag(entries, k)


def fold_tag(token: Column) -> Column:
    """Case folding of a tag, spaces kept."""
    return fold_case(token)


def trim_tag(token: Column) -> Column:
    """Drop leading and trailing U+0020 spaces of a tag."""
    return F.btrim(token, F.lit(" "))


def items_for_tag(clean: DataFrame, color: str | None, k: int = 10, ignore_case: bool = False) -> DataFrame:
    """The first ``k`` entries for one tag: ``pos, id, brand, colors[], dateAdded``.

    Planned as a filter under ``TakeOrderedAndProject``: each task keeps its
    own top k and only those reach the final merge.  An empty or missing
    colour matches nothing.
    """
    if not color:
        has, match = F.lit(False), F.lit(False)
    elif ignore_case:
        wanted = fold_case(F.lit(color))
        has = F.exists(split_tags("colors"), lambda t: fold_case(t) == wanted)
        match = fold_case("color") == wanted
    else:
        has = F.array_contains(split_tags("colors"), F.lit(color))
        match = F.col("color") == F.lit(color)
    # Rows without the tag are dropped before their tokens are expanded.
    entries = tag_entries(clean.where(has))
    top = entries.where(match).orderBy(*_newest_first()).limit(k)
    w = Window.orderBy(*_newest_first())
    return top.select(
        F.row_number().over(w).cast("int").alias("pos"),
        "id",
        "brand",
        split_tags("colors").alias("colors"),
        "dateAdded",
    )


def tag_vocabulary(clean: DataFrame) -> DataFrame:
    """``color``: distinct non-empty tokens."""
    return tag_entries(clean).select("color").distinct()


def tag_containment(vocab: DataFrame, not_before_space: bool = False) -> DataFrame:
    """``token, color`` pairs where tag ``color`` occurs inside tag ``token``.

    Each tag is anchored by its longest prefix of 1, 2, 4, 8, ... characters,
    which covers more than half of it, so tags with a common beginning seldom
    meet.  Every token emits its grams of those lengths at every position; an
    equi-join on gram = anchor finds candidate positions, which
    are then verified exactly with ``substring``.  With
    ``not_before_space`` the occurrence must end the token or be followed
    by a character other than a space (a token is always followed by a
    comma or the end of the text, neither a space).
    """

    def doublings(length: Column) -> Column:
        """How often 1 can be doubled without exceeding ``length``."""
        return F.length(F.bin(length)) - 1

    def doubled(times: Column) -> Column:
        return F.pow(F.lit(2), times).cast("int")

    tokens = vocab.select(F.col("color").alias("token"))
    n = F.length("token")
    grams = tokens.select(
        "token",
        F.explode(
            F.flatten(
                F.transform(
                    F.sequence(F.lit(1), n),
                    lambda p: F.transform(
                        F.sequence(F.lit(0), doublings(n - p + 1)),
                        lambda j: F.struct(p.alias("at"), F.substring("token", p, doubled(j)).alias("gram")),
                    ),
                )
            )
        ).alias("g"),
    ).select("token", "g.at", "g.gram")
    anchors = vocab.select("color", F.substring("color", 1, doubled(doublings(F.length("color")))).alias("gram"))
    cand = grams.join(anchors, "gram")
    tlen = F.length("color")
    found = F.substring(F.col("token"), F.col("at"), tlen) == F.col("color")
    if not_before_space:
        end = F.col("at") + tlen
        found = found & ((end > F.length("token")) | (F.substring(F.col("token"), end, F.lit(1)) != " "))
    return cand.where(found).select("token", "color").distinct()


def top_items_all_tags_by_occurrence(
    clean: DataFrame, k: int = 10, not_before_space: bool = False
) -> DataFrame:
    """For every tag, the first ``k`` clean rows whose colour text contains it
    (optionally not followed by a space), each row once per tag.

    A row among the first ``k`` of a tag is also among the first ``k`` of the
    token in which the tag occurs, so the rows are limited per token before
    they meet the tags; that limit has a partial step before its shuffle.  A
    row can still reach a tag through several tokens, so the few (tag, row)
    pairs left are de-duplicated before the final ranking.
    """
    vocab = tag_vocabulary(clean)
    contained = tag_containment(vocab, not_before_space=not_before_space)
    row_tokens = clean.select(
        "id", "dateAdded", F.explode(F.array_distinct(split_tags("colors"))).alias("token")
    ).where(F.col("token") != "")
    newest = top_k_per_tag(row_tokens.withColumnRenamed("token", "color"), k).select(
        F.col("color").alias("token"), "id", "dateAdded"
    )
    entries = newest.join(contained, "token").select("color", "id", "dateAdded").distinct()
    return top_k_per_tag(entries, k)


def items_array(top: DataFrame, with_pos: bool = False, by: tuple[str, ...] = ("color",)) -> DataFrame:
    """``color, n_items, items``: each tag's entries as an array in ``pos`` order.

    ``by`` names the columns that stand for the tag.

    Each array holds at most k entries, so the regrouping is bounded.
    """
    fields = [F.col("pos")] if with_pos else []
    entry = F.struct(
        F.col("pos").alias("_order"),
        *fields,
        F.col("id"),
        F.col("brand"),
        split_tags("colors").alias("colors"),
        F.col("dateAdded"),
    )
    grouped = top.groupBy(*by).agg(F.sort_array(F.collect_list(entry)).alias("e"))
    keep = (["pos"] if with_pos else []) + ["id", "brand", "colors", "dateAdded"]
    items = F.transform("e", lambda x: F.struct(*[x[c].alias(c) for c in keep]))
    return grouped.select(*by, F.size("e").cast("int").alias("n_items"), items.alias("items"))

