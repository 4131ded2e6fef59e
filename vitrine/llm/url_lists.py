"""Judge captures of web pages by the host lists in force when they were fetched.

A list is a history of dated entries.  Each entry holds until the next one for
the same name, so the history becomes validity intervals, and a capture is joined
with the intervals that hold at its fetch time.  An entry covers a host and all
names below it; of the entries in force, the one for the longest name decides.

All steps are DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.sizes import hint_by_size
from vitrine.session import shared_dir

ACTIONS = ("block", "allow", "remove")


def host_of(url: Column) -> Column:
    """Lower-case host of a URL, without user, port or a final dot; null if there is none."""
    host = F.regexp_extract(F.lower(F.trim(url)), r"^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1)
    return F.nullif(F.rtrim(host, F.lit(".")), F.lit(""))


def names_above(host: Column) -> Column:
    """The host and every name above it: a.b.c, b.c and c."""
    parts = F.split(host, r"\.")
    return F.transform(
        F.sequence(F.lit(1), F.size(parts)),
        lambda k: F.array_join(F.slice(parts, k, F.size(parts)), "."),
    )


def validity_intervals(entries: DataFrame) -> DataFrame:
    """``name``, ``action``, ``valid_from`` and ``valid_until`` (open: null) of list entries.

    ``entries`` has ``name``, ``action`` (block, allow or remove) and ``listed_at``.
    Of entries for one name at one time the last in alphabetical order of action
    counts, so that removing wins over blocking and blocking over allowing.  Rows
    with a null or with another action are no entries.
    """
    latest = (
        entries.select(F.lower(F.trim("name")).alias("name"), "action", "listed_at")
        .where(F.col("action").isin(*ACTIONS) & F.col("listed_at").isNotNull() & (F.col("name") != ""))
        .groupBy("name", F.col("listed_at").alias("valid_from"))
        .agg(F.max("action").alias("action"))
    )
    following = F.lead("valid_from").over(Window.partitionBy("name").orderBy("valid_from"))
    return latest.withColumn("valid_until", following).where("action <> 'remove'")


def judge_captures(
    captures: DataFrame,
    entries: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    time_col: str = "fetched_at",
) -> DataFrame:
    """One row per capture: id, URL, ``blocked``, and the entry that decided, if any.

    ``matched_name`` and ``listed_at`` are null where no entry was in force, as for
    captures without a host or a fetch time.  Rows that are repeated are judged alike.
    """
    shared_dir(captures.sparkSession)
    intervals = validity_intervals(entries).checkpoint()
    rows = captures.select(
        F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(time_col).alias("at")
    ).withColumn("host", host_of(F.col("url")))
    seen = rows.where("host is not null and at is not null").select("host", "at").distinct()
    in_force = (F.col("at") >= F.col("valid_from")) & (
        F.col("valid_until").isNull() | (F.col("at") < F.col("valid_until"))
    )
    verdicts = (
        seen.select("host", "at", F.explode(names_above(F.col("host"))).alias("name"))
        .join(hint_by_size(intervals), "name")
        .where(in_force)
        .groupBy("host", "at")
        .agg(F.max(F.struct(F.length("name").alias("length"), "name", "action", "valid_from")).alias("entry"))
    )
    return rows.join(verdicts, ["host", "at"], "left").select(
        F.col("id").alias(id_col),
        F.col("url").alias(url_col),
        F.coalesce(F.col("entry.action") == "block", F.lit(False)).alias("blocked"),
        F.col("entry.name").alias("matched_name"),
        F.col("entry.valid_from").alias("listed_at"),
    )
