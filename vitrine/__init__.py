"""vitrine: product-catalogue analytics on Spark.

Loads a raw catalogue feed, cleans it to one row per listing id and answers
three families of questions for every key at once:

* the latest item added on each calendar day,
* how many items each brand added on each day, largest first,
* the newest items carrying each colour tag.

Every operator is a lazy ``DataFrame -> DataFrame`` function built from
Spark's own relational operators, so Catalyst plans the work and the caller's
action is the only trigger.  Answers can be published as keyed Parquet tables,
looked up in bulk, filled incrementally, and kept current from a stream.
"""

__version__ = "0.1.0"
