"""Scalar column expressions.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation and never starts a Python worker.  Results do not
depend on the session time zone: days and instants are computed from epoch
seconds, and JSON timestamps are rendered with an explicit UTC zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest long: sorts missing timestamps after every real one.
_LONG_MAX = 2**63 - 1

# Result-key prefix for stored colour answers.
COLOR_KEY_PREFIX = "color:"

# JSON rendering of item timestamps: UTC, millisecond precision, 'Z' suffix.
ITEM_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'",
    "timeZone": "UTC",
}

# The two timestamp layouts a delivered feed may use for dateAdded.
FEED_TIMESTAMP_LAYOUTS = (
    r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z",      # yyyy-MM-dd HH:mm:ss
    r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z\z",     # yyyy-MM-ddTHH:mm:ssZ
)

_DAY_TEXT = r"^\d{4}-\d{2}-\d{2}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day(ts) -> Column:
    """Calendar day of an instant in UTC, as a ``date``."""
    seconds = F.unix_seconds(_col(ts))
    return F.date_from_unix_date(F.floor(seconds / F.lit(86400)).cast("int"))


def parse_day_text(text) -> Column:
    """Parse a day key given as text; null unless it is exactly ``yyyy-MM-dd``.

    The text must be zero-padded, carry no spaces and name a real date, so
    ``2016-5-31``, `` 2016-05-31`` and ``2017-02-30`` are all misses.
    """
    t = _col(text)
    parsed = F.try_to_date(t, "yyyy-MM-dd")
    valid = (
        t.rlike(_DAY_TEXT)
        & parsed.isNotNull()
        & (F.year(parsed) >= 1)
        & (F.date_format(parsed, "yyyy-MM-dd") == t)
    )
    return F.when(valid, parsed)


def parse_feed_timestamp(text) -> Column:
    """Read a feed timestamp as a UTC instant, or null.

    Accepts ``yyyy-MM-dd HH:mm:ss`` and ``yyyy-MM-ddTHH:mm:ssZ`` naming a
    real instant; anything else (other layouts, epoch numbers, impossible
    dates, ``n/a``) is null.  The explicit ``+00:00`` offset keeps the result
    independent of the session time zone.
    """
    t = _col(text)
    well_formed = t.rlike(FEED_TIMESTAMP_LAYOUTS[0]) | t.rlike(FEED_TIMESTAMP_LAYOUTS[1])
    normal = F.concat(F.substring(t, 1, 10), F.lit(" "), F.substring(t, 12, 8), F.lit("+00:00"))
    return F.when(well_formed, F.try_to_timestamp(normal, F.lit("yyyy-MM-dd HH:mm:ssxxx")))


def split_tags(text) -> Column:
    """Split a comma-separated tag text into its tokens.

    Tokens are not trimmed, case is kept, and empty tokens (``a,,b`` or a
    trailing comma) are kept, so the array round-trips with ``array_join``.
    """
    return F.split(_col(text), ",", -1)


def fold_case(text) -> Column:
    """Lower-case by Unicode case mapping."""
    return F.lower(_col(text))


def color_key(color) -> Column:
    """The stored result key of a colour: ``color:`` plus the lower-cased tag."""
    return F.concat(F.lit(COLOR_KEY_PREFIX), fold_case(color))


def survivor_order_key(ts="dateAdded", *tiebreak) -> Column:
    """A struct whose ascending order is: newest ``ts`` first, then each
    tie-break column ascending, nulls last everywhere.

    ``min`` over this struct picks the survivor of a group with a hash or sort
    aggregate, which combines map-side, so a hot key never lands whole in one
    task.
    """
    parts = [F.coalesce(-F.unix_micros(_col(ts)), F.lit(_LONG_MAX)).alias("k_ts")]
    for i, c in enumerate(tiebreak):
        parts.append(_col(c).isNull().alias(f"k_null{i}"))
        parts.append(_col(c).alias(f"k_val{i}"))
    return F.struct(*parts)


def survivor_order_values(key: str, ts="dateAdded", *tiebreak) -> dict[str, Column]:
    """The columns that went into the ``survivor_order_key`` named ``key``, by name."""
    micros = F.col(f"{key}.k_ts")
    values = {ts: F.when(micros != _LONG_MAX, F.timestamp_micros(-micros))}
    return values | {c: F.col(f"{key}.k_val{i}") for i, c in enumerate(tiebreak)}


def item_struct(id_col="id", brand="brand", colors="colors", ts="dateAdded") -> Column:
    """The item object the colour route returns: colours as a token list."""
    return F.struct(
        _col(id_col).alias("id"),
        _col(brand).alias("brand"),
        split_tags(colors).alias("colors"),
        _col(ts).alias("dateAdded"),
    )


def brand_pairs_json(pairs) -> Column:
    """Render ``array<struct<brand, cnt>>`` as ``[["brand", cnt], ...]``.

    Mixed-type inner arrays are built from variants, which JSON-encode as
    their natural types; non-ASCII text stays as characters.
    """
    return F.to_json(
        F.transform(
            _col(pairs),
            lambda p: F.array(p["brand"].cast("variant"), p["cnt"].cast("variant")),
        )
    )


def decode_brand_pairs(text) -> Column:
    """Parse ``[["brand", cnt], ...]`` back into ``array<struct<brand, cnt>>``.

    The inverse of ``brand_pairs_json``: each inner array is read as text,
    the count cast to a whole number (null when it is not one).
    """
    rows = F.from_json(_col(text), "array<array<string>>")
    return F.transform(
        rows,
        lambda p: F.struct(p[0].alias("brand"), p[1].try_cast("bigint").alias("cnt")),
    )
