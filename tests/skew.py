"""A generated catalogue where single keys hold about a third of all rows.

One id, one brand, one colour and one second of one day each carry about a
third of the rows; exact repeats, nulls and odd colour texts are mixed in.
The rows are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from vitrine.session import new_run_dir

N_ROWS = 6000


def write_skewed_tables(spark) -> str:
    folder = new_run_dir(spark, "test-skew")
    x = F.col("x")
    base = F.lit("2020-03-01 00:00:00").cast("timestamp")
    rows = spark.range(N_ROWS).withColumnRenamed("id", "x").select(
        F.when(x % 3 == 0, F.lit("HOTID")).otherwise(F.concat(F.lit("i"), (x % 1700).cast("string"))).alias("id"),
        F.when(x % 4 == 0, F.lit("2020-03-02 23:59:59").cast("timestamp"))
        .when(x % 97 == 0, F.lit(None).cast("timestamp"))
        .otherwise(base + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), (x * 7919) % (86400 * 9)))
        .alias("dateAdded"),
        F.when(x % 3 == 1, F.lit("Mega")).when(x % 23 == 0, F.lit(None)).otherwise(
            F.concat(F.lit("Brand "), (x % 41).cast("string"))
        ).alias("brand"),
        F.when(x % 3 == 2, F.lit("Black"))
        .when(x % 19 == 0, F.lit(None))
        .when(x % 5 == 0, F.lit("Black, Blue,,BLUE"))
        .otherwise(F.concat(F.lit("Tone"), (x % 13).cast("string"), F.lit(",Black Suede,Blue")))
        .alias("colors"),
        F.concat(F.lit("feed_"), (x % 17).cast("string"), F.lit(".csv")).alias("feedFile"),
        (base + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), x)).alias("ingestedAt"),
        F.when(x % 11 == 0, F.lit(None)).otherwise(
            F.concat(F.lit("Soft Black shoe No "), (x % 700).cast("string"), F.repeat(F.lit(" with laces"), x % 7))
        ).alias("name"),
        F.concat(
            F.date_format(base + F.make_dt_interval((x * 31) % 400), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
            F.lit(", 2020-02-30T00:00:00Z,n/a,"),
            F.date_format(base + F.make_dt_interval((x * 17) % 90, x % 24), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        ).alias("dateSeen"),
        F.when(x % 29 == 0, F.lit("nan").cast("double")).otherwise(10.0 + x % 40).alias("priceMin"),
        (12.0 + x % 40).alias("priceMax"),
        F.when(x % 13 > 0, F.lit("EUR")).alias("currency"),
        F.when(x % 7 > 0, F.concat(F.lit("Shop "), (x % 5).cast("string"))).alias("merchant"),
        (x % 6 == 0).alias("isSale"),
    )
    repeats = rows.where(F.col("id") == "HOTID").limit(200)
    rows.unionByName(repeats).write.parquet(f"{folder}/catalog_rows.parquet")
    requests = spark.range(300).withColumnRenamed("id", "x").select(
        (F.col("x") + 1).alias("request_id"),
        (base + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.col("x"))).alias("requested_at"),
        F.element_at(F.array(*[F.lit(r) for r in ("getRecentItem", "getBrandsCount", "getItemsbyColor")]),
                     (F.col("x") % 3 + 1).cast("int")).alias("route"),
        F.when(F.col("x") % 3 == 2, F.when(F.col("x") % 2 == 0, F.lit("Black")).otherwise(F.lit("Blue")))
        .otherwise(F.lit("2020-03-02")).alias("arg"),
    )
    requests.write.parquet(f"{folder}/api_requests.parquet")
    return folder
