"""Jobs that compare the catalogue and its answers at different instants."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions import ITEM_JSON_OPTIONS, brand_pairs_json, parse_day_text, utc_day
from vitrine.operators import history as H
from vitrine.operators import lookup as Q
from vitrine.plans.catalog import catalog
from vitrine.plans.colors import TOP_K
from vitrine.plans.days import requests_of
from vitrine.plans.store import publish_snapshot
from vitrine.schema import CLEAN_SCHEMA
from vitrine.session import new_run_dir
from vitrine.sources.store import ResultStore

# The instant that divides the two snapshots of ``answer_diff_between_snapshots``.
SNAPSHOT_BEFORE = "2017-07-01 00:00:00+00:00"

# Key columns of each answer table of a snapshot.
ANSWER_KEYS = {"recent": ["day"], "counts": ["day"], "colors": ["color", "pos"]}

# DuckDB: the survivor after each arrival of an id, by comparing it with all earlier ones.
CATALOG_HISTORY_SQL = """
WITH arrivals AS (SELECT DISTINCT id, ingestedAt AS arrived FROM catalog_rows WHERE id IS NOT NULL),
state AS (
  SELECT a.id, a.arrived, r.brand, r.colors, r.dateAdded
  FROM arrivals a JOIN catalog_rows r ON r.id = a.id AND r.ingestedAt <= a.arrived
  QUALIFY row_number() OVER (PARTITION BY a.id, a.arrived
    ORDER BY r.dateAdded DESC NULLS LAST, r.brand NULLS LAST, r.colors NULLS LAST) = 1),
marked AS (
  SELECT *, row_number() OVER w = 1 OR brand IS DISTINCT FROM lag(brand) OVER w
    OR colors IS DISTINCT FROM lag(colors) OVER w OR dateAdded IS DISTINCT FROM lag(dateAdded) OVER w AS starts
  FROM state WINDOW w AS (PARTITION BY id ORDER BY arrived)),
spans AS (SELECT *, lead(arrived) OVER (PARTITION BY id ORDER BY arrived) AS until FROM marked WHERE starts)
SELECT id, brand, colors, dateAdded, arrived AS valid_from, until AS valid_to
FROM spans WHERE brand IS NOT NULL AND colors IS NOT NULL AND dateAdded IS NOT NULL
"""
# DuckDB: the clean catalogue over all rows and over those of the other deliveries.
_CLEAN_OF = """
  SELECT * FROM (
    SELECT id, brand, colors, dateAdded FROM {rows}
    QUALIFY row_number() OVER (PARTITION BY id
      ORDER BY dateAdded DESC NULLS LAST, brand NULLS LAST, colors NULLS LAST) = 1)
  WHERE brand IS NOT NULL AND colors IS NOT NULL AND dateAdded IS NOT NULL"""
DELIVERY_WITHDRAWAL_SQL = f"""
WITH largest AS (SELECT feedFile FROM catalog_rows GROUP BY feedFile ORDER BY count(*) DESC, feedFile LIMIT 1),
others AS (SELECT * FROM catalog_rows WHERE feedFile NOT IN (SELECT feedFile FROM largest)),
before AS ({_CLEAN_OF.format(rows="catalog_rows")}),
after AS ({_CLEAN_OF.format(rows="others")})
SELECT coalesce(a.id, b.id) AS id,
  CASE WHEN a.id IS NULL THEN 'removed' WHEN b.id IS NULL THEN 'restored' ELSE 'changed' END AS change,
  a.brand, a.colors, a.dateAdded
FROM before b FULL JOIN after a ON a.id = b.id
WHERE a.id IS NULL OR b.id IS NULL OR (a.brand, a.colors, a.dateAdded) <> (b.brand, b.colors, b.dateAdded)
"""


def catalog_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each clean listing with the time span in which it was current."""
    return H.catalog_history(catalog(spark, data_dir))


def outdated_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged requests whose answer changed after they were asked, with both answers."""
    store = ResultStore.create(spark, "history")
    store.publish("history", catalog_history(spark, data_dir))
    return changed_answers(store.read("history", schema=H.HISTORY_SCHEMA), requests_of(spark, data_dir))


def changed_answers(history: DataFrame, requests: DataFrame, k: int = TOP_K) -> DataFrame:
    """``request_id, route, arg, answer_then, answer_now`` of requests whose answers differ.

    Only a request whose day or colour had a listing come or go after it was
    asked can have a new answer; the others are set aside before any answer is
    made.  Requests between two changes of their day or colour share an answer.
    """
    since = requests.agg(F.min(F.unix_micros("requested_at"))).first()[0] or 0
    until = history.agg(F.max(F.unix_micros(F.greatest("valid_from", "valid_to")))).first()[0] or 0
    by_day = history.withColumn("key", utc_day("dateAdded"))
    by_color = H.color_entries(history)

    def winners(asked: DataFrame) -> DataFrame:
        item = F.col("items")[0]
        answer = F.to_json(F.struct(*[item[c].alias(c) for c in ("id", "brand", "colors")]))
        return H.newest_at(by_day, asked, since, until, 1).select("key", "at", answer.alias("answer"))

    def brands(asked: DataFrame) -> DataFrame:
        lists = H.brand_lists_at(history, asked.withColumnRenamed("key", "day"), since)
        return lists.select(F.col("day").alias("key"), "at", brand_pairs_json("brands").alias("answer"))

    def items(asked: DataFrame) -> DataFrame:
        found = H.newest_at(by_color, asked, since, until, k)
        return found.select("key", "at", F.to_json("items", ITEM_JSON_OPTIONS).alias("answer"))

    day_changes, color_changes = H.changes_after(by_day, since), H.changes_after(by_color, since)
    asked_day, asked_color = parse_day_text("arg"), F.col("arg")
    return (
        _differing(requests, Q.ROUTE_RECENT, asked_day, day_changes, since, winners, "{}")
        .unionByName(_differing(requests, Q.ROUTE_BRANDS, asked_day, day_changes, since, brands, None))
        .unionByName(_differing(requests, Q.ROUTE_COLOR, asked_color, color_changes, since, items, "[]"))
    )


def _differing(
    requests: DataFrame, route: str, key: Column, changes: DataFrame, since: int,
    answers: Callable[[DataFrame], DataFrame], miss: str | None,
) -> DataFrame:
    """Requests of one route whose answer when asked differs from that after the last change."""
    asked = Q.requests_for(requests, route).select(
        "request_id", "route", "arg", key.alias("key"), F.col("requested_at").alias("at")
    )
    last = changes.groupBy("key").agg(F.max("changed").alias("last"))
    touched = H.with_last_change(
        asked.join(last, "key").where(F.col("last") > F.col("at")), changes, since
    ).drop("at").withColumnRenamed("changed", "at")
    wanted = touched.select("key", "at", "last").distinct()
    told = answers(wanted.select("key", "at").unionByName(wanted.select("key", F.col("last").alias("at"))).distinct())
    then = told.withColumnRenamed("answer", "answer_then")
    now = told.select("key", F.col("at").alias("last"), F.col("answer").alias("answer_now"))
    missing = F.lit(miss).cast("string")
    differing = (
        wanted.join(then, ["key", "at"], "left")
        .join(now, ["key", "last"], "left")
        .select(
            "key", "at",
            F.coalesce("answer_then", missing).alias("answer_then"),
            F.coalesce("answer_now", missing).alias("answer_now"),
        )
        .where(~F.col("answer_then").eqNullSafe(F.col("answer_now")))
    )
    return touched.join(differing, ["key", "at"]).select("request_id", "route", "arg", "answer_then", "answer_now")


def answer_diff_between_snapshots(
    spark: SparkSession, data_dir: str, before: str = SNAPSHOT_BEFORE
) -> DataFrame:
    """Answers added, removed or changed between a snapshot over the rows that
    arrived before an instant and one over all rows."""
    raw = catalog(spark, data_dir)
    root = new_run_dir(spark, "snapshots")
    publish_snapshot(spark, raw.where(F.col("ingestedAt") < F.lit(before).cast("timestamp")), f"{root}/old")
    publish_snapshot(spark, raw, f"{root}/new")
    return snapshot_changes(spark, f"{root}/old", f"{root}/new")


def snapshot_changes(spark: SparkSession, old_dir: str, new_dir: str) -> DataFrame:
    """``table_name, day, color, pos, change, before, after`` for every answer that differs.

    ``before`` and ``after`` hold the columns beside the key as a JSON object,
    null where the snapshot lacks the key.  Both snapshots are only read.
    """
    parts = []
    for name, keys in ANSWER_KEYS.items():
        old, new = (
            table.select(*keys, F.to_json(F.struct(*[c for c in table.columns if c not in keys]), ITEM_JSON_OPTIONS)
                         .alias(side))
            for side, table in (("before", spark.read.parquet(f"{old_dir}/{name}")),
                                ("after", spark.read.parquet(f"{new_dir}/{name}")))
        )
        change = (
            F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed").otherwise("changed")
        )
        unused = {"day": "date", "color": "string", "pos": "int"}
        parts.append(
            old.join(new, keys, "full_outer").where(~F.col("before").eqNullSafe(F.col("after"))).select(
                F.lit(name).alias("table_name"),
                *[F.col(c) if c in keys else F.lit(None).cast(t).alias(c) for c, t in unused.items()],
                change.alias("change"), "before", "after",
            )
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def delivery_withdrawal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take the largest delivery out of a published snapshot; returns every listing that this changes."""
    raw = catalog(spark, data_dir)
    root = new_run_dir(spark, "snapshots")
    publish_snapshot(spark, raw, f"{root}/with")
    sizes = raw.groupBy("feedFile").agg(F.count(F.lit(1)).alias("rows"))
    largest = sizes.orderBy(F.desc("rows"), "feedFile").first()
    withdraw_delivery(spark, raw, largest and largest["feedFile"], f"{root}/without")
    return changed_listings(spark, f"{root}/with", f"{root}/without")


def withdraw_delivery(spark: SparkSession, raw: DataFrame, delivery: str | None, snapshot_dir: str) -> DataFrame:
    """Publish a new snapshot as if ``delivery`` had never arrived; returns its manifest.

    Earlier snapshots are left as they are, so they can still be gone back to.
    """
    return publish_snapshot(spark, raw.where(~F.col("feedFile").eqNullSafe(F.lit(delivery))), snapshot_dir)


def changed_listings(spark: SparkSession, old_dir: str, new_dir: str) -> DataFrame:
    """``id, change, brand, colors, dateAdded`` of listings that differ between two snapshots.

    ``change`` is ``removed``, ``restored`` or ``changed``; the values are those
    of the new snapshot, null where it lacks the listing.
    """
    old, new = (spark.read.schema(CLEAN_SCHEMA).parquet(f"{d}/clean") for d in (old_dir, new_dir))
    values = F.struct("brand", "colors", "dateAdded")
    both = old.select("id", values.alias("old")).join(new.select("id", values.alias("new")), "id", "full")
    change = F.when(F.col("new").isNull(), "removed").when(F.col("old").isNull(), "restored").otherwise("changed")
    return both.where(~F.col("old").eqNullSafe(F.col("new"))).select("id", change.alias("change"), "new.*")
