"""Reports on purchase price history and the impact of pending price files."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    exp,
    explode,
    lag,
    lead,
    lit,
    log,
    nullif,
    sequence,
    struct,
    when,
)

from stockgap.functions.days import (
    TimestampLike,
    as_date,
    as_datetime,
    timestamp_ntz_lit,
)
from stockgap.functions.numbers import zero_if_null, sum_or_zero
from stockgap.operators.asof import asof_left_join
from stockgap.operators.pick import max_row_per_key
from stockgap.operators.running import running_totals
from stockgap.plans.prices import (
    PRICE_COLUMNS,
    daily_prices,
    to_price_history,
    is_valid_price_row,
    latest_prices,
)
from stockgap.rules import NO_ITEM_PLACEHOLDER
from stockgap.sinks.warehouse import Warehouse
from stockgap.sources import xlsx
from stockgap.sources.landing import (
    FolderLanding,
    LandingZone,
    parse_archived_load_time,
    get_candidate_files,
)
from stockgap.sources.workbooks import decode_price_sheets, to_stored_prices

ONE_WEEK = timedelta(weeks=1)


def validity_periods(price_history: DataFrame) -> DataFrame:
    """Build SCD Type 2 price validity periods per item, each with its net price change."""
    item_window = Window.partitionBy("i_code").orderBy("price_date")
    prices = struct(*PRICE_COLUMNS)
    net_price = col("price_buy_nonds")
    return (
        daily_prices(price_history)
        .withColumn("unchanged", prices.eqNullSafe(lag(prices).over(item_window)))
        .where(~col("unchanged"))
        .select(
            "i_code",
            col("price_date").alias("valid_from"),
            lead("price_date").over(item_window).alias("valid_to"),
            *PRICE_COLUMNS,
            (net_price - lag(net_price).over(item_window)).alias("net_change"),
        )
    )


def weekly_price_index(
    price_history: DataFrame,
    product_master: DataFrame,
    first_week_end: TimestampLike,
    last_week_end: TimestampLike,
) -> DataFrame:
    """Compute a weekly chained net price index for each manufacturer.

    The index is 100 one week before ``first_week_end``. Each weekly link is the geometric mean of
    the price ratios of items priced at both the start and the end of the week.
    """
    start = as_date(first_week_end) - ONE_WEEK
    end = as_date(last_week_end)
    item_weeks = (
        product_master.where(col("concerns").isNotNull())
        .select("concerns", nullif("i_code", lit(NO_ITEM_PLACEHOLDER)).alias("i_code"))
        .distinct()
        .withColumn("week_end", explode(sequence(lit(start), lit(end), lit(ONE_WEEK))))
    )
    weekly_prices = asof_left_join(
        item_weeks, daily_prices(price_history), ["i_code"], "week_end", "price_date"
    )
    # The log of a non-positive price is null, which excludes the item from the mean.
    log_price = log("price_buy_nonds")
    item_window = Window.partitionBy("concerns", "i_code").orderBy("week_end")
    manufacturer_window = Window.partitionBy("concerns").orderBy("week_end")
    return (
        weekly_prices.withColumn(
            "log_ratio", log_price - lag(log_price).over(item_window)
        )
        .where(col("week_end") > start)
        .groupBy("concerns", "week_end")
        .agg(
            count("log_ratio").alias("item_count"),
            zero_if_null(avg("log_ratio")).alias("link"),
        )
        .withColumn("week_ratio", exp("link"))
        .withColumn("price_index", 100 * exp(F.sum("link").over(manufacturer_window)))
        .drop("link")
    )


def staleness(priced_demand: DataFrame, stale_days: int = 14) -> DataFrame:
    """Count demand rows whose price is missing or older than ``stale_days``, by day and management."""
    price_age = col("price_age_days")
    return priced_demand.groupBy("ddate", "management").agg(
        count("*").alias("demand_rows"),
        count_if(price_age.isNull()).alias("unpriced_rows"),
        count_if(price_age > stale_days).alias("stale_rows"),
        avg(price_age).alias("mean_age_days"),
        F.max(price_age).alias("max_age_days"),
    )


def pending_files(landing: LandingZone) -> DataFrame:
    """List pending files with their load order and their row, item and price conflict counts."""
    valid_net_price = when(is_valid_price_row(), col("price_no_vat"))
    file_stats = (
        landing.waiting_rows()
        .groupBy("file_id", "item_code")
        .agg(
            count("*").alias("all"),
            count(valid_net_price).alias("clean"),
            (F.min(valid_net_price) < F.max(valid_net_price)).alias("conflicting"),
        )
        .groupBy("file_id")
        .agg(
            F.sum("all").alias("sheet_rows"),
            F.sum("clean").alias("clean_rows"),
            count_if(col("clean") > 0).alias("item_count"),
            count_if("conflicting").alias("conflicting_items"),
        )
    )
    queue = _rank_pending_files(landing)
    counts = [
        zero_if_null(name).alias(name)
        for name in file_stats.columns
        if name != "file_id"
    ]
    return queue.join(file_stats, "file_id", "left").select(
        "file_id", "file_name", col("queue_place").cast("int"), *counts
    )


def summarize_price_files(landing: FolderLanding, warehouse: Warehouse) -> DataFrame:
    """Summarize each price file in the landing and archive folders.

    ``price_rows`` and ``net_sum`` cover the rows stored in the history for an archived file, or the
    rows a pending file would add. Only pending files have a ``queue_place``, ranked newest first.
    """
    valid_net_price = when(is_valid_price_row(), col("price_no_vat"))
    workbook_stats = (
        to_stored_prices(decode_price_sheets(landing.workbooks()))
        .groupBy(col("workbook_id").alias("file_id"), "status")
        .agg(
            count(valid_net_price).alias("price_rows"),
            sum_or_zero(valid_net_price).alias("net_sum"),
        )
    )
    pending = _rank_pending_files(warehouse.remaining(landing)).join(
        workbook_stats, "file_id"
    )
    by_load_date = warehouse.prices.read().groupBy("load_date")
    load_stats = by_load_date.agg(
        count("*").alias("price_rows"), F.sum("price_buy_nonds").alias("net_sum")
    )
    archived = (
        landing.archived_files()
        .withColumns({"load_date": parse_archived_load_time(), "status": lit(xlsx.OK)})
        .join(load_stats, "load_date", "left")
        .fillna(0)
    )
    return (
        pending.withColumn("folder", lit("landing"))
        .unionByName(
            archived.withColumn("folder", lit("archive")), allowMissingColumns=True
        )
        .select("folder", "file_name", "status", "price_rows", "net_sum", "queue_place")
    )


def _rank_pending_files(landing: LandingZone) -> DataFrame:
    newest_first = [desc("modified_at"), desc("file_id")]
    return running_totals(landing.files(), [], newest_first, {"queue_place": lit(1)})


def rows_to_load(landing: LandingZone, run_time: TimestampLike) -> DataFrame:
    """Return the cleaned, timestamped rows of the file that a run at ``run_time`` would load."""
    file_ids = [
        file.file_id
        for file in get_candidate_files(landing.files(), [as_datetime(run_time)])
    ]
    timestamped_rows = landing.sheet_rows(file_ids).withColumn(
        "run_time", timestamp_ntz_lit(run_time)
    )
    return to_price_history(timestamped_rows, "run_time")


def preview_load(
    landing: LandingZone, price_history: DataFrame, run_time: TimestampLike
) -> DataFrame:
    """Compare each item's latest net price before the run date with the file the run would load."""
    incoming_prices = max_row_per_key(
        rows_to_load(landing, run_time), ["i_code"], PRICE_COLUMNS
    )
    current_prices = latest_prices(
        price_history.where(col("ddate") < as_date(run_time))
    )
    net_price = col("price_buy_nonds")
    old_price = col("old_net")
    new_price = col("new_net")
    change_kind = (
        when(old_price.isNull(), "new")
        .when(new_price.isNull(), "unlisted")
        .when(new_price > old_price, "up")
        .when(new_price < old_price, "down")
        .otherwise("same")
    )
    return (
        current_prices.select("i_code", net_price.alias("old_net"))
        .join(
            incoming_prices.select("i_code", net_price.alias("new_net")),
            "i_code",
            "full",
        )
        .withColumn("change_kind", change_kind)
    )
