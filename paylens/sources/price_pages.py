"""Extract prices from stored web pages and select one page per city. No pages are fetched here."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    count,
    get,
    inline,
    lit,
    lower,
    posexplode,
    size,
    struct,
    transform,
    when,
)

from paylens.functions.markup import (
    cell_text,
    has_heading,
    extract_page_title,
    pounds,
    row_cells,
    split_at_rows,
    strip_non_rendered_markup,
)
from paylens.operators.cleaning import filter_allowed_values
from paylens.runtime import checkpoint

# The number of table rows in each section of a price page.
CATEGORY_ROW_COUNTS = {
    "Restaurants": 8,
    "Markets": 19,
    "Transportation": 8,
    "Utilities (Monthly)": 3,
    "Sports And Leisure": 8,
    "Childcare": 2,
    "Clothing And Shoes": 4,
    "Rent Per Month": 4,
    "Buy Apartment Price": 2,
    "Salaries And Financing": 2,
}

# The title keyword that marks an unknown-city error page, and the URL suffix of the fallback request.
ERROR_TITLE_MARKER = "Cannot"
FALLBACK_URL_SUFFIX = "-United-Kingdom"


def is_valid_page(html: Column) -> Column:
    """Return whether the page has a title that does not contain the error marker."""
    return coalesce(~extract_page_title(html).contains(ERROR_TITLE_MARKER), lit(False))


def _section(category: str, row_count: int) -> Column:
    heading_position = array_position(
        transform("pieces", lambda fragment: has_heading(fragment, category)), True
    )
    return struct(
        lit(category).alias("category"),
        heading_position.alias("heading_at"),
        lit(row_count).alias("rows"),
    )


def extract_price_rows(pages_df: DataFrame) -> DataFrame:
    """Return one row per price on each valid page, deduplicating pages by ``page_id``.

    Deduplication runs after pages are reduced to their price cells, to avoid shuffling the full HTML.
    """
    sections = F.filter(
        array(
            *[
                _section(category, row_count)
                for category, row_count in CATEGORY_ROW_COUNTS.items()
            ]
        ),
        lambda section: section.heading_at > 0,
    )
    section_cells = transform(
        sections,
        lambda section: struct(
            section.category.alias("category"),
            transform(
                F.slice("pieces", (section.heading_at + 1).cast("int"), section.rows),
                row_cells,
            ).alias("rows"),
        ),
    )
    item_type, cost, price_range = (
        cell_text(get("cells", index)) for index in range(3)
    )
    return (
        pages_df.filter(is_valid_page(col("html")))
        .select(
            "page_id",
            lower("city").alias("city"),
            split_at_rows(strip_non_rendered_markup(col("html"))).alias("pieces"),
        )
        .select("page_id", "city", section_cells.alias("sections"))
        .dropDuplicates(["page_id"])
        .select("page_id", "city", inline("sections"))
        .select(
            "page_id", "city", "category", posexplode("rows").alias("place", "cells")
        )
        .filter(size("cells") > 0)
        .withColumns(
            {
                "row_no": col("place") + 1,
                "item_type": item_type,
                "cost": cost,
                "price_range": price_range,
            }
        )
        .withColumn("cost", pounds(col("cost")))
        .select(
            "page_id", "city", "category", "row_no", "item_type", "cost", "price_range"
        )
    )


def _is_fallback_url() -> Column:
    return col("url").endswith(FALLBACK_URL_SUFFIX)


def get_latest_pages(pages_df: DataFrame) -> DataFrame:
    """Return the latest page for each city's primary and fallback URL, deduplicated. Ranking does not read the HTML."""
    grouped_pages = pages_df.groupBy(lower("city"), _is_fallback_url())
    latest_ids_df = grouped_pages.agg(
        F.max(struct("fetched_at", "page_id")).alias("fetch")
    ).select("fetch.page_id")
    return filter_allowed_values(
        pages_df, "page_id", checkpoint(latest_ids_df), spread_by="page_id"
    ).dropDuplicates(["page_id"])


def get_fetch_metadata(pages_df: DataFrame) -> DataFrame:
    """Return the fetch metadata needed to select each city's page, without the HTML."""
    return pages_df.select(
        "page_id",
        "fetched_at",
        lower("city").alias("city"),
        _is_fallback_url().alias("second_address"),
        is_valid_page(col("html")).alias("usable"),
    )


def select_usable_pages(fetches_df: DataFrame) -> DataFrame:
    """Select each city's latest primary URL fetch if usable, else its latest fallback URL fetch. Supports streaming.

    Older fetches are never used: once the site returns an error page for a city, its earlier prices count as withdrawn.
    """
    fetch = struct("fetched_at", "page_id", "usable")
    latest_df = fetches_df.groupBy("city").agg(
        count("*").alias("fetches"),
        F.max(when(~col("second_address"), fetch)).alias("first"),
        F.max(when(col("second_address"), fetch)).alias("second"),
    )
    primary = col("first")
    fallback = col("second")
    selected_fetch = when(primary.usable, primary).when(fallback.usable, fallback)
    return latest_df.select(
        "city",
        "fetches",
        when(primary.usable, "first")
        .when(fallback.usable, "second")
        .otherwise("not_found")
        .alias("outcome"),
        selected_fetch.page_id.alias("page_id"),
        selected_fetch.fetched_at.alias("fetched_at"),
    )
