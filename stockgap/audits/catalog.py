"""Consistency checks across the product dictionary, product master and price history."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, bool_or, col, count, explode, lit, when

from stockgap.functions.numbers import sum_or_zero
from stockgap.operators.joins import skew_aware_join
from stockgap.plans.catalog import private_label_items
from stockgap.rules import PRIVATE_LABEL
from stockgap.sources.tables import Sources


def find_catalog_conflicts(sources: Sources) -> DataFrame:
    """Return one row per code and ``issue`` that drops, duplicates or misprices mart rows."""
    private_label_checks = {
        "several_items": col("items") > 1,
        "shared_item": col("shared_items") > 0,
        "mixed_label": col("other_labels") > 0,
        "not_in_master": col("master_rows") == 0,
        "several_master_rows": col("master_rows") > 1,
        "master_item_differs": col("master_rows") > col("agreeing_master_rows"),
        "never_priced": col("priced_items") == 0,
    }
    checks = {
        "not_in_dictionary": (col("daily_rows") > 0) & (col("dictionary_rows") == 0),
        **{
            name: (col("items") > 0) & check
            for name, check in private_label_checks.items()
        },
    }
    issues = array(*[when(check, name) for name, check in checks.items()])
    return (
        _aggregate_code_counts(sources)
        .select("similars_code", explode(issues).alias("issue"))
        .dropna()
    )


def _aggregate_code_counts(sources: Sources) -> DataFrame:
    """Compute per-code counts across the source tables in a single aggregation."""
    one = lit(1)
    is_other_label = ~col("stm").eqNullSafe(PRIVATE_LABEL)
    count_dfs = [
        _select_code_counts(sources.buffer_targets, daily_rows=one),
        _select_code_counts(sources.stock_snapshots, daily_rows=one),
        _select_code_counts(
            sources.product_dictionary, dictionary_rows=one, other_labels=is_other_label
        ),
        _select_code_counts(sources.product_master, master_rows=one),
        _select_code_counts(
            _enrich_private_label_items(sources),
            items=one,
            shared_items=col("codes") > 1,
            priced_items=col("priced"),
            agreeing_master_rows=col("count"),
        ),
    ]
    union_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), count_dfs
    )
    aggs = [
        sum_or_zero(name).alias(name)
        for name in union_df.columns
        if name != "similars_code"
    ]
    return union_df.groupBy("similars_code").agg(*aggs)


def _select_code_counts(df: DataFrame, **counts: Column) -> DataFrame:
    columns = [value.cast("long").alias(name) for name, value in counts.items()]
    return df.select("similars_code", *columns)


def _enrich_private_label_items(sources: Sources) -> DataFrame:
    """Add ``codes``, ``priced`` and the master-row ``count`` to private-label code/item pairs."""
    join_keys = ["similars_code", "i_code"]
    items_df = private_label_items(sources.product_dictionary)
    prices_df = sources.price_history.select("i_code", lit(True).alias("priced"))
    item_stats_df = (
        items_df.unionByName(prices_df, allowMissingColumns=True)
        .groupBy("i_code")
        .agg(count("similars_code").alias("codes"), bool_or("priced").alias("priced"))
    )
    master_counts_df = sources.product_master.groupBy(*join_keys).count()
    return skew_aware_join(
        items_df.join(master_counts_df, join_keys, "left"), item_stats_df, ["i_code"]
    )
