"""The out-of-stock mart: targets versus stock, with manufacturer, buyer flag and as-of price.

Each target row fans out by region, item, item-master row and same-day purchase-list line, and
again by item where the region reported stock. Downstream consumers rely on these duplicates, so
they are preserved. Exact duplicates are carried through the joins as a count, ``copies``, and
expanded into rows only in the last step; reports that only aggregate the mart never expand them.

Stock, purchase lists and priced targets are co-partitioned once into date-based slices, then
aggregated, joined and written without reshuffling. If a single code and day is too large for one
task, each join falls back to its own shuffle so that Spark can split the skewed partitions.
"""

from collections.abc import Collection
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count_if,
    greatest,
    inline,
    lit,
    pmod,
    spark_partition_id,
    struct,
    unix_date,
    when,
)

from stockgap.functions.days import on_days
from stockgap.functions.labels import is_short
from stockgap.functions.numbers import (
    zero_if_null,
    sum_or_zero,
    cast_decimals_to_double,
)
from stockgap.operators.joins import skew_aware_join
from stockgap.operators.repeat import replicate_rows_without_shuffle, replicate_rows
from stockgap.operators.slices import (
    SLICE_COLUMN,
    SMALL_TASK_ROWS,
    SlicePartitioner,
    is_sliced,
)
from stockgap.plans.catalog import items_with_counts
from stockgap.plans.demand import TARGET_COLUMNS, unpivot_regional_targets
from stockgap.plans.prices import daily_prices, join_priced_items, fill_missing_prices
from stockgap.plans.purchases import count_lines_by_flag, join_lists
from stockgap.plans.stock import (
    SERIES_KEYS,
    channel_amount,
    aggregate_channel_components,
    with_closing_stock,
    aggregate_half_days,
)
from stockgap.rules import DYNAMIC_LABEL, PHARMACY_SUFFIX, DEFAULT_RULES, ShortageRules
from stockgap.schemas import MART_SCHEMA, STORED_MART_SCHEMA
from stockgap.session import get_shuffle_partitions
from stockgap.sources.tables import Sources


def build_mart(
    sources: Sources,
    days: Collection[date] | None = None,
    rules: ShortageRules = DEFAULT_RULES,
) -> DataFrame:
    """Build the mart for ``days`` (default: all days) with the stored mart's schema."""
    return expand_mart(build_compact_mart(sources, days, rules), len(days or ()))


def build_compact_mart(
    sources: Sources,
    days: Collection[date] | None = None,
    rules: ShortageRules = DEFAULT_RULES,
) -> DataFrame:
    """Build the compact mart, in which each row represents ``copies`` identical rows."""
    if days is not None:
        sources = sources.where_daily(on_days(days))
    return _build_mart_with_prices(
        sources, daily_prices(sources.price_history, days), rules
    )


def build_unpriced_mart(
    sources: Sources,
    rules: ShortageRules = DEFAULT_RULES,
    half_day_stock: DataFrame | None = None,
) -> DataFrame:
    """Build the compact mart with all prices 0, which is cheaper and has the same rows and flags.

    Pass ``half_day_stock`` to reuse a precomputed ``aggregate_half_days`` result for the snapshots.
    """
    return _build_mart_with_prices(
        sources, daily_prices(sources.price_history.limit(0)), rules, half_day_stock
    )


def _build_mart_with_prices(
    sources: Sources,
    prices: DataFrame,
    rules: ShortageRules,
    half_day_stock: DataFrame | None = None,
) -> DataFrame:
    targets = sources.buffer_targets.withColumn("copies", lit(1))
    flags = count_lines_by_flag(sources.purchase_lists)
    stock = sources.stock_snapshots if half_day_stock is None else half_day_stock
    if partitioner := mart_slices(targets, stock.select("ddate"), flags):
        stock = partitioner.deal(stock)
    return assemble_mart(
        targets=targets,
        places=with_closing_stock(
            aggregate_half_days(stock, rules) if half_day_stock is None else stock,
            rules,
        ),
        flags=flags,
        products=mart_products(sources.product_dictionary, sources.product_master),
        prices=prices,
        rules=rules,
        slices=partitioner,
    )


def mart_slices(*inputs: DataFrame) -> SlicePartitioner | None:
    """Return a partitioner sized for the mart, or None if one code and day would exceed a slice.

    Rows with ``copies`` are targets, rows with ``lines`` are flags, and all others are stock, so a
    table containing all three record types is scanned only once.
    """
    combined = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), inputs)
    is_stock = col("copies").isNull() & col("lines").isNull()
    # Stock rows are only counted per day, so they can be grouped under an arbitrary code.
    code = when(is_stock, 0).otherwise(col("similars_code"))
    estimated_rows = (
        sum_or_zero("copies") * greatest(F.sum("lines"), lit(1)) * len(TARGET_COLUMNS)
    )
    daily_stats = (
        combined.groupBy("ddate", code)
        .agg(estimated_rows.alias("rows"), count_if(is_stock).alias("stock_rows"))
        .groupBy("ddate")
        .agg(
            (F.sum("rows") + F.sum("stock_rows")).alias("rows"),
            F.max("rows").alias("heaviest"),
        )
        .collect()
    )
    daily_row_counts = [day.rows for day in daily_stats]
    partitioner = SlicePartitioner.for_days(combined.sparkSession, daily_row_counts)
    max_rows_per_key = max(sum(daily_row_counts) / partitioner.width, SMALL_TASK_ROWS)
    return (
        partitioner
        if all(day.heaviest <= max_rows_per_key for day in daily_stats)
        else None
    )


def mart_products(dictionary: DataFrame, master: DataFrame) -> DataFrame:
    """Join each private-label item to every item-master row with the same code."""
    master_items = master.withColumnRenamed("i_code", "shown_item")
    has_blank_item = bool_or(col("i_code") == "").alias("has_blank_item")
    return items_with_counts(dictionary, has_blank_item).join(
        master_items, "similars_code"
    )


def assemble_mart(
    targets: DataFrame,
    places: DataFrame,
    flags: DataFrame,
    products: DataFrame,
    prices: DataFrame,
    rules: ShortageRules = DEFAULT_RULES,
    slices: SlicePartitioner | None = None,
) -> DataFrame:
    """Join the prepared inputs into the compact mart. Shared by the batch and streaming paths.

    Args:
        targets: Rows of ``buffer_targets``, each representing ``copies`` rows.
        places: Closing stock from ``daily_stock_by_location``.
        flags: Purchase-list line counts from ``count_lines_by_flag``.
        products: Output of ``mart_products``.
        prices: Output of ``daily_prices``.
        slices: Partitioner from ``mart_slices``. If given, ``places`` must already be partitioned
            by it, and the result has the same partitioning.
    """
    stock = aggregate_channel_components(places, rules).withColumn("stocked", lit(True))
    if slices:
        join_keys = ["similars_code", "ddate", SLICE_COLUMN]
        joined = (
            unpivot_regional_targets(
                slices.deal(join_priced_items(targets, products, prices))
            )
            .join(stock, [*join_keys, "region"], "left")
            .join(slices.deal(flags), join_keys, "left")
        )
    else:
        demand = unpivot_regional_targets(join_lists(targets, flags))
        joined = join_priced_items(
            skew_aware_join(demand, stock, [*SERIES_KEYS, "ddate"]), products, prices
        )
    return (
        _with_stock_item_counts(fill_missing_prices(joined), rules)
        .withColumns(
            {
                "amount": zero_if_null(_stock_for_target(rules)),
                "sign_defecture": zero_if_null("sign_defecture"),
                "copies": col("copies")
                * coalesce("lines", lit(1))
                * col("stock_items"),
                "priced_item": col("i_code"),
                "i_code": col("shown_item"),
            }
        )
        .withColumn(
            "no_product", is_short(col("amount"), col("buffer"), rules).cast("int")
        )
        .select(
            *STORED_MART_SCHEMA.names, "copies", *([SLICE_COLUMN] if slices else [])
        )
    )


def _with_stock_item_counts(df: DataFrame, rules: ShortageRules) -> DataFrame:
    """Add ``stock_items``, the row's fan-out factor, and ``times``, its location stock multiplier."""
    item_count = col("item_count")
    one = lit(1).cast("long")
    stock_items = when(col("stocked"), item_count).otherwise(one)
    if not rules.blank_item_lost:
        return df.withColumns({"stock_items": stock_items, "times": item_count})

    def to_struct_array(*pairs: tuple[Column, Column]) -> Column:
        return array(
            *[struct(n.alias("stock_items"), t.alias("times")) for n, t in pairs]
        )

    has_mixed_items = col("has_blank_item") & (stock_items > 1)
    split_counts = when(
        has_mixed_items, to_struct_array((one, one), (item_count - 1, item_count + 1))
    )
    return df.select(
        "*", inline(split_counts.otherwise(to_struct_array((stock_items, item_count))))
    )


def _stock_for_target(rules: ShortageRules) -> Column:
    """Return the stock quantity for the target's sales channel."""
    pharmacy, wholesale, total = (
        channel_amount(groups, "times")
        for groups in (
            rules.pharmacy_groups,
            rules.wholesale_groups,
            rules.total_groups,
        )
    )
    if rules.pharmacy_stock_only:
        return when(col("management").endswith(PHARMACY_SUFFIX), pharmacy)
    return when(col("sign_db") == DYNAMIC_LABEL, wholesale).otherwise(total)


def expand_mart(
    compact_mart: DataFrame, n_partitions: int = 1, partition_expr: Column | None = None
) -> DataFrame:
    """Expand a compact mart into duplicate rows, partitioned so that writing needs no shuffle.

    Tasks are divided among the ``n_partitions`` table partitions, indexed by ``partition_expr``
    (default: the day), so each gets few files. Within a table partition, a hot code stays spread
    across tasks as it was after the joins. A mart that is already sliced needs no repartitioning.
    """
    if is_sliced(compact_mart):
        return replicate_rows_without_shuffle(compact_mart.drop(SLICE_COLUMN), "copies")
    tasks_per_partition = -(
        -get_shuffle_partitions(compact_mart.sparkSession) // max(n_partitions, 1)
    )
    partition_index = unix_date("ddate") if partition_expr is None else partition_expr
    salt = pmod(F.hash("similars_code", spark_partition_id()), lit(tasks_per_partition))
    return replicate_rows(
        compact_mart,
        "copies",
        task=partition_index.cast("long") * tasks_per_partition + salt,
    )


def to_dashboard_view(mart: DataFrame) -> DataFrame:
    """Select the mart's fifteen dashboard columns and cast decimals to doubles."""
    return cast_decimals_to_double(mart.select(*MART_SCHEMA.names))
