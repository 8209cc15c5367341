"""Cost-of-living jobs: build price documents from fetched pages, compare cities and adjust salaries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from paylens.operators.cleaning import filter_allowed_values
from paylens.operators.cost_of_living import (
    compare_cities,
    compare_items,
    adjust_salary,
    with_price_differences,
)
from paylens.operators.lookup import join_lookup
from paylens.plans.studies import MONTHLY_PAY, read_prices
from paylens.runtime import checkpoint, repartition_small_scan
from paylens.settings import BASE_CITY
from paylens.sources.city_documents import (
    DOCUMENT_TABLE,
    parse_city_prices,
    nest_by_category,
    read_documents,
    to_documents,
    find_unreadable_documents,
)
from paylens.sources.outputs import Outputs
from paylens.sources.price_pages import (
    select_usable_pages,
    get_fetch_metadata,
    get_latest_pages,
    extract_price_rows,
)
from paylens.sources.tables import TABLE_SUFFIX, read_table


def page_price_rows(spark: SparkSession, source: str) -> DataFrame:
    """Extract the prices from every usable page in the archive."""
    return extract_price_rows(
        repartition_small_scan(read_table(spark, source, "price_pages"), "page_id")
    )


def _load_fetched_prices(
    spark: SparkSession, source: str, writer: Outputs
) -> tuple[DataFrame, DataFrame]:
    """Return each city's selected page and its prices by category, and report cities with no usable page."""
    latest_pages = checkpoint(
        get_latest_pages(read_table(spark, source, "price_pages"))
    )
    cities = checkpoint(select_usable_pages(get_fetch_metadata(latest_pages)))
    writer.table(
        "cities_not_found", cities.filter(col("page_id").isNull()).select("city")
    )
    found_cities = cities.dropna(subset=["page_id"])
    selected_pages = filter_allowed_values(
        repartition_small_scan(latest_pages, "page_id"),
        "page_id",
        found_cities.select("page_id"),
        spread_by="page_id",
    )
    return found_cities, checkpoint(
        nest_by_category(extract_price_rows(selected_pages))
    )


def build_city_documents(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Return each city's current prices by category and write them as JSON Lines, one document per city.

    Only the selected page for each city is parsed. Cities for which both URLs were rejected are reported. The
    documents are also written as a table, so the output directory can be used as the source for city comparisons.
    """
    writer = Outputs(spark, output, "build_city_documents")
    found_cities, category_prices = _load_fetched_prices(spark, source, writer)
    documents = writer.table(
        DOCUMENT_TABLE + TABLE_SUFFIX, to_documents(found_cities, category_prices)
    )
    writer.lines("documents", documents.select("doc"))
    return category_prices


def _report_unreadable(spark: SparkSession, source: str, writer: Outputs) -> None:
    writer.table(
        "unreadable_documents", find_unreadable_documents(read_documents(spark, source))
    )


def city_price_table(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Flatten the city documents into one table of consumer and rent prices, and report unreadable documents."""
    _report_unreadable(spark, source, Outputs(spark, output, "city_price_table"))
    return read_prices(spark, source)


def compare_all_cities(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    cities: Sequence[str] = (),
) -> DataFrame:
    """Compute the percentage difference in consumer, rent and combined prices for each pair of cities.

    Pass ``cities`` to restrict the comparison, e.g. to the origin and destination of a relocation.
    """
    _report_unreadable(spark, source, Outputs(spark, output, "compare_all_cities"))
    prices = read_prices(spark, source)
    return compare_cities(
        prices.filter(col("city").isin([city.lower() for city in cities]))
        if cities
        else prices
    )


def compare_city_items(
    spark: SparkSession, source: str, base_city: str = BASE_CITY
) -> DataFrame:
    """Compare item prices between the base city and every other city."""
    return compare_items(read_prices(spark, source), base_city.lower())


def _compute_adjusted_salaries(
    spark: SparkSession, source: str, prices: DataFrame, base_city: str, writer: Outputs
) -> DataFrame:
    staff = read_table(spark, source, "staff_a").select(
        "employee", "location", col(MONTHLY_PAY).alias("salary")
    )
    staff_with_diffs = with_price_differences(staff, prices, base_city)
    staff_missing_prices = staff_with_diffs.filter(
        col("consumer_diff").isNull() | col("rent_diff").isNull()
    )
    missing_by_location = staff_missing_prices.groupBy("location", "city_key").agg(
        count("*").alias("employees")
    )
    writer.table("locations_without_prices", missing_by_location)
    return staff_with_diffs.select(
        "employee",
        "city_key",
        "salary",
        "consumer_diff",
        "rent_diff",
        adjust_salary(col("salary"), col("consumer_diff")).alias("consumer_salary"),
        adjust_salary(col("salary"), col("rent_diff")).alias("rent_salary"),
    )


def cost_of_living_salary(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    base_city: str = BASE_CITY,
) -> DataFrame:
    """Adjust client a's monthly salaries to the base city's price level, separately for consumer prices and rent.

    Locations with missing prices are reported and their salaries are left unadjusted.
    """
    writer = Outputs(spark, output, "cost_of_living_salary")
    return _compute_adjusted_salaries(
        spark, source, read_prices(spark, source), base_city, writer
    )


def refresh_cost_of_living(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    base_city: str = BASE_CITY,
) -> DataFrame:
    """Upsert the city documents from the stored pages, then adjust client a's salaries using the new prices.

    A city's document is fully replaced if its page has prices and retained otherwise; ``price_source`` records which.
    Writes the refreshed documents and reports cities with no usable page and locations with missing prices.
    """
    writer = Outputs(spark, output, "refresh_cost_of_living")
    _, category_prices = _load_fetched_prices(spark, source, writer)
    city_pages = category_prices.groupBy("city").agg(F.max("page_id").alias("page_id"))
    fetched_documents = to_documents(city_pages, category_prices).join(
        city_pages, "city"
    )
    unchanged_documents = (
        read_documents(spark, source)
        .select("city", "doc")
        .join(city_pages, "city", "left_anti")
    )
    documents = writer.table(
        DOCUMENT_TABLE + TABLE_SUFFIX,
        fetched_documents.unionByName(unchanged_documents, allowMissingColumns=True),
    )

    price_source = (
        when(col("page_id").isNull(), "stored")
        .otherwise("fetched")
        .alias("price_source")
    )
    lineage = documents.select(col("city").alias("city_key"), price_source, "page_id")
    salaries = _compute_adjusted_salaries(
        spark,
        source,
        parse_city_prices(repartition_small_scan(documents, "city")),
        base_city,
        writer,
    )
    salaries_with_lineage = join_lookup(
        salaries, lineage, ["city_key"], "employee"
    ).fillna({"price_source": "none"})
    return salaries_with_lineage.select(
        "employee", *lineage.columns, *salaries.columns[2:]
    )
