"""Lookups against the serving table. Names and prefixes match literally, without wildcards.

Serving keys are unique, so a brand has one row per month and per-brand operations stay small.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.dates import to_date_key
from forecourt.operators.joins import join_null_safe
from forecourt.operators.ranking import add_row_numbers_distributed, add_row_numbers
from forecourt.schemas import SERVING

LIST_ROUTE = "GET /sales"
NOT_FOUND_MESSAGE = "No sales data found for manufacturer: "
_LOOKUP_KEY = ["manufacturer", "prefix"]


def get_brand_history(
    serving: DataFrame, brand: str, prefix: str | None = None
) -> DataFrame:
    """Return a brand's monthly rows in order, optionally filtered by a ``year_month`` prefix."""
    history = serving.filter(F.col("manufacturer") == brand)
    if prefix:
        history = history.filter(F.col("year_month").startswith(prefix))
    return add_row_numbers(history, ["year_month"])


def get_brand_history_by_prefix(
    serving: DataFrame, brand: str, prefixes: Sequence[str]
) -> DataFrame:
    """Look up several prefixes for one brand in a single scan, numbering rows per prefix."""
    prefix_array = F.lit(sorted(set(prefixes))).cast("array<string>")
    row_no = F.row_number().over(Window.partitionBy("prefix").orderBy("year_month"))
    return (
        serving.filter(F.col("manufacturer") == brand)
        .withColumn("prefix", F.explode(prefix_array))
        .filter(F.col("year_month").startswith(F.col("prefix")))
        .select("prefix", row_no.cast("long").alias("row_no"), *serving.columns)
    )


def filter_by_brands(df: DataFrame, brands: DataFrame | Sequence[str]) -> DataFrame:
    """Keep rows whose ``manufacturer`` is in a list or DataFrame of brands. Nulls never match."""
    if isinstance(brands, DataFrame):
        return df.join(brands.select("manufacturer"), "manufacturer", "left_semi")
    return df.filter(F.col("manufacturer").isin(list(brands)))


def list_manufacturers(serving: DataFrame) -> DataFrame:
    """Return all brands in code point order, with row numbers and the total brand count."""
    brands = add_row_numbers_distributed(
        serving.select("manufacturer").distinct(), ["manufacturer"]
    )
    return brands.withColumn("manufacturer_count", brands.agg(F.count("*")).scalar())


def build_brand_documents(serving: DataFrame) -> DataFrame:
    """Build each brand's lookup response, with its sorted history as a struct array and as JSON."""
    history = F.sort_array(F.collect_list(F.struct(*SERVING.names)))
    item_count = F.size("sales").cast("long")
    response = F.struct("manufacturer", item_count.alias("count"), "sales")
    document = F.to_json(response, {"ignoreNullFields": "false"})
    return (
        serving.groupBy("manufacturer")
        .agg(history.alias("sales"))
        .select(
            "manufacturer",
            item_count.alias("item_count"),
            "sales",
            document.alias("document"),
        )
    )


def build_full_responses(
    serving: DataFrame, brands: DataFrame, prefixes: Sequence[str]
) -> DataFrame:
    """Build the full response for each brand and prefix pair: the sorted items, or a 404 error."""
    history = F.sort_array(F.collect_list(F.struct(*SERVING.names))).alias("history")
    histories = filter_by_brands(serving, brands).groupBy("manufacturer").agg(history)
    sales = F.filter(
        "history", lambda item: item["year_month"].startswith(F.col("prefix"))
    )
    is_found = F.size("sales") > 0
    return (
        brands.join(histories, "manufacturer", "left")
        .withColumn("prefix", F.explode(F.lit(list(prefixes))))
        .withColumn("sales", F.coalesce(sales, F.array()))
        .select(
            *_LOOKUP_KEY,
            F.when(is_found, 200).otherwise(404).cast("long").alias("status_code"),
            F.size("sales").cast("long").alias("item_count"),
            "sales",
            F.when(~is_found, F.concat(F.lit(NOT_FOUND_MESSAGE), "manufacturer")).alias(
                "error"
            ),
        )
    )


def flatten_requests(requests: DataFrame) -> DataFrame:
    """Flatten logged requests. Requests that list all brands get a null ``manufacturer``."""
    brand = F.col("path_parameters.manufacturer")
    return requests.select(
        "request_id",
        to_date_key(F.col("requested_at")).alias("request_date"),
        F.when((F.col("route_key") != LIST_ROUTE) & (brand != ""), brand).alias(
            "manufacturer"
        ),
        F.coalesce("query_parameters.year", F.lit("")).alias("prefix"),
    )


def _summarize_by_prefix(lookups: DataFrame, serving: DataFrame) -> DataFrame:
    """Aggregate serving rows by brand and prefix, for the requested prefix lengths only.

    Joining requests directly to months would fan out a popular brand's requests by its history.
    Pre-aggregating computes each result once and lets requests find it with an equi-join.
    """
    lengths = lookups.groupBy("manufacturer").agg(
        F.collect_set(F.length("prefix")).alias("lengths")
    )
    return (
        serving.join(lengths, "manufacturer")
        .withColumn("length", F.explode("lengths"))
        .filter(F.col("length") <= F.length("year_month"))
        .groupBy("manufacturer", F.left("year_month", "length").alias("prefix"))
        .agg(
            F.count("*").alias("item_count"),
            F.sum("quantity").alias("total_units"),
            F.min("year_month").alias("first_month"),
            F.max("year_month").alias("last_month"),
        )
    )


def build_request_responses(requests: DataFrame, serving: DataFrame) -> DataFrame:
    """Summarize the lookup service's response to each logged request, ignoring duplicate entries."""
    lookups = flatten_requests(requests).drop("request_date")
    is_list_request = F.col("manufacturer").isNull()
    is_found = is_list_request | F.col("item_count").isNotNull()
    brand_count = serving.agg(F.count_distinct("manufacturer")).scalar()
    item_count = F.when(is_list_request, brand_count).otherwise(
        F.coalesce("item_count", F.lit(0))
    )
    return join_null_safe(
        lookups.distinct(), _summarize_by_prefix(lookups, serving), _LOOKUP_KEY
    ).select(
        "request_id",
        F.when(is_list_request, "list").otherwise("brand").alias("kind"),
        F.when(is_found, 200).otherwise(404).cast("long").alias("status_code"),
        item_count.alias("item_count"),
        "total_units",
        "first_month",
        "last_month",
    )


def served_months(serving: DataFrame) -> DataFrame:
    """Collect each brand's ``months``, which is enough to classify a lookup as a hit or a miss."""
    return serving.groupBy("manufacturer").agg(
        F.collect_list("year_month").alias("months")
    )


def compute_daily_traffic(lookups: DataFrame, served_months: DataFrame) -> DataFrame:
    """Count requests and misses per day and brand.

    ``lookups`` holds deduplicated brand lookups from :func:`flatten_requests`. ``served_months``
    comes from :func:`served_months` and is never broadcast: its files are tiny, but in
    memory it holds every serving key.
    """
    request_counts = lookups.groupBy("request_date", *_LOOKUP_KEY).agg(
        F.count("*").alias("calls")
    )
    is_found = F.exists("months", lambda month: month.startswith(F.col("prefix")))
    return (
        join_null_safe(request_counts, served_months.hint("merge"), ["manufacturer"])
        .groupBy("request_date", "manufacturer")
        .agg(
            F.sum("calls").alias("request_count"),
            F.sum(F.when(is_found, 0).otherwise(F.col("calls"))).alias("miss_count"),
        )
    )
