"""Column names and layouts shared across the package."""

from pyspark.sql import types as T

# The four catalogue columns every answer reads.
SERVICE_COLUMNS = ("id", "brand", "colors", "dateAdded")

# Header of a delivered catalogue CSV file, in file order.
FEED_COLUMNS = (
    "id", "dateAdded", "dateUpdated", "brand", "colors", "name", "categories",
    "manufacturer", "sizes", "upc", "priceMin", "priceMax", "currency", "merchant",
)

CLEAN_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("colors", T.StringType()),
    T.StructField("dateAdded", T.TimestampType()),
])

ITEM_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("colors", T.ArrayType(T.StringType())),
    T.StructField("dateAdded", T.TimestampType()),
])

RANKED_ITEM_SCHEMA = T.StructType(
    [T.StructField("pos", T.IntegerType())] + ITEM_SCHEMA.fields
)
