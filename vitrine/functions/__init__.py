"""Column expressions: pure, JVM-side building blocks for the operators."""

from vitrine.functions.columns import (
    COLOR_KEY_PREFIX,
    FEED_TIMESTAMP_LAYOUTS,
    ITEM_JSON_OPTIONS,
    brand_pairs_json,
    color_key,
    decode_brand_pairs,
    fold_case,
    item_struct,
    parse_day_text,
    parse_feed_timestamp,
    split_tags,
    survivor_order_key,
    survivor_order_values,
    utc_day,
)

__all__ = [
    "COLOR_KEY_PREFIX",
    "FEED_TIMESTAMP_LAYOUTS",
    "ITEM_JSON_OPTIONS",
    "brand_pairs_json",
    "color_key",
    "decode_brand_pairs",
    "fold_case",
    "item_struct",
    "parse_day_text",
    "parse_feed_timestamp",
    "split_tags",
    "survivor_order_key",
    "survivor_order_values",
    "utc_day",
]
