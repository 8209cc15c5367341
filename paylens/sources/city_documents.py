"""Parse and build nested price documents: ``{city: [{category: [{"Type": ..., "Cost": ..., "Range": ...}]}]}``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_position,
    col,
    collect_list,
    create_map,
    flatten,
    from_json,
    lit,
    lower,
    map_entries,
    posexplode,
    regexp_extract,
    schema_of_variant,
    sort_array,
    struct,
    to_json,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
)

from paylens.functions.pay import recode
from paylens.sources.files import Folder
from paylens.sources.price_pages import CATEGORY_ROW_COUNTS
from paylens.sources.tables import TABLE_SUFFIX, read_table

DOCUMENT_TABLE = "city_docs"

# Maps each category used in price comparisons to its basket.
BASKETS = {
    "Restaurants": "consumer",
    "Markets": "consumer",
    "Clothing And Shoes": "consumer",
    "Transportation": "consumer",
    "Sports And Leisure": "consumer",
    "Utilities (Monthly)": "consumer",
    "Childcare": "consumer",
    "Rent Per Month": "rent",
}

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read (city, doc) rows from the folder's document table, falling back to ``city_docs/<city>.json`` files."""
    if Folder(spark, folder).exists(DOCUMENT_TABLE + TABLE_SUFFIX):
        return read_table(spark, folder, DOCUMENT_TABLE)
    return read_document_files(spark, f"{folder}/{DOCUMENT_TABLE}")


def read_document_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read (city, doc) rows from ``<city>.json`` files, which may be multiline."""
    files_df = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.json").load(folder)
    )
    return files_df.select(
        lower(regexp_extract("path", r"([^/]*)\.json\z", 1)).alias("city"),
        col("content").cast("string").alias("doc"),
    )


def _parse_sections() -> Column:
    """Parse the array under the row's city key into JSON strings, or return null if there is no such array.

    The document is parsed one level at a time, so a malformed section does not affect the others.
    """
    sections_json = try_element_at(
        from_json("doc", "map<string, string>", STRICT_JSON_OPTIONS), col("city")
    )
    return from_json(sections_json, "array<string>")


def find_unreadable_documents(documents_df: DataFrame) -> DataFrame:
    """Return the cities whose document is invalid JSON or has no array under the city key."""
    return documents_df.filter(_parse_sections().isNull()).select("city")


def _parse_entries(category: Column) -> Column:
    entries = try_parse_json(category.value).try_cast("array<variant>")
    return transform(
        entries,
        lambda entry: struct(category.key.alias("category"), entry.alias("entry")),
    )


def parse_city_prices(documents_df: DataFrame) -> DataFrame:
    """Return one row per basket category entry, numbered in document order. Cost is null unless it is a JSON number."""
    categories = transform(
        _parse_sections(),
        lambda section: map_entries(from_json(section, "map<string, string>")),
    )
    basket_categories = F.filter(
        flatten(array_compact(categories)), lambda category: category.key.isin(*BASKETS)
    )
    entries = flatten(array_compact(transform(basket_categories, _parse_entries)))
    entry = col("col.entry")
    is_number = schema_of_variant(try_variant_get(entry, "$.Cost", "variant")).rlike(
        "^(BIGINT|DECIMAL|DOUBLE)"
    )
    return documents_df.select("city", posexplode(entries)).select(
        "city",
        (col("pos") + 1).alias("entry_no"),
        recode(col("col.category"), BASKETS).alias("basket"),
        "col.category",
        try_variant_get(entry, "$.Type", "string").alias("item_type"),
        when(is_number, try_variant_get(entry, "$.Cost", "double")).alias("cost"),
        try_variant_get(entry, "$.Range", "string").alias("price_range"),
    )


def nest_by_category(prices_df: DataFrame) -> DataFrame:
    """Collect each page's price rows into one array per category. The page layout bounds the array size."""
    indexed_price = struct(
        "row_no", struct("item_type", "cost", "price_range").alias("price")
    )
    prices = sort_array(collect_list(indexed_price)).getField("price")
    return prices_df.groupBy("city", "category", "page_id").agg(prices.alias("prices"))


def to_documents(cities_df: DataFrame, categories_df: DataFrame) -> DataFrame:
    """Build a (city, doc) row per city in ``cities_df`` from ``nest_by_category`` output, with categories in page order."""
    entries = col("prices").cast(
        "array<struct<Type: string, Cost: double, Range: string>>"
    )
    position = array_position(lit(list(CATEGORY_ROW_COUNTS)), col("category"))
    section = when(
        col("category").isNotNull(),
        struct(position, "category", entries.alias("entries")),
    )
    sections = transform(
        sort_array(collect_list(section)), lambda x: create_map(x.category, x.entries)
    )
    return (
        cities_df.select("city")
        .join(categories_df, "city", "left")
        .groupBy("city")
        .agg(to_json(create_map("city", sections)).alias("doc"))
    )
