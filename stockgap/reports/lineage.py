"""Catalogue graphs: code families linked by shared items, and manufacturer ownership hierarchies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, trunc, when

from stockgap.functions.labels import is_short
from stockgap.functions.numbers import sum_or_zero
from stockgap.operators.graph import connected_components, resolve_roots
from stockgap.operators.joins import skew_aware_join
from stockgap.operators.pick import mode_per_key
from stockgap.plans.positions import shortfall, is_flagged
from stockgap.rules import NO_ITEM_PLACEHOLDER, DEFAULT_RULES, ShortageRules
from stockgap.session import checkpoint


def code_families(product_dictionary: DataFrame) -> DataFrame:
    """Assign each code to a family: the connected component of codes linked by shared items.

    Each code is linked only to the anchor (smallest code) of each of its items, so an item with
    ``n`` codes produces ``n`` edges instead of all pairs. Each item is counted once, at its anchor.
    """
    code = col("similars_code")
    item = col("i_code")
    code_item_pairs = (
        product_dictionary.where(code.isNotNull())
        .select(code, when(~item.isin("", NO_ITEM_PLACEHOLDER), item).alias("i_code"))
        .distinct()
    )
    anchors = code_item_pairs.groupBy("i_code").agg(F.min(code).alias("anchor"))
    edges = checkpoint(
        skew_aware_join(code_item_pairs, anchors, ["i_code"]).select(code, "anchor")
    )
    components = connected_components(edges.toDF("a", "b")).toDF(
        "similars_code", "component"
    )
    members = checkpoint(
        edges.groupBy(code)
        .agg(count_if(col("anchor") == code).alias("items"))
        .join(components, "similars_code", "left")
        .withColumn("component", coalesce("component", code))
    )
    families = members.groupBy("component").agg(
        F.min(code).alias("family_code"),
        count("*").alias("family_size"),
        F.sum("items").alias("family_items"),
    )
    return skew_aware_join(members, families, ["component"], "inner").drop(
        "component", "items"
    )


def pooled_shortages(
    daily_balance: DataFrame,
    product_dictionary: DataFrame,
    rules: ShortageRules = DEFAULT_RULES,
) -> DataFrame:
    """Re-evaluate shortages in multi-code families against family totals, per day and region.

    ``no_product`` is 0 when stock under another code in the family covers the shortage. That code
    does not need a target, since the old code of a recoded product has none. It must be private
    label, like every code in ``daily_balance``.
    """
    families = code_families(product_dictionary).where(col("family_size") > 1)
    return (
        daily_balance.join(families, "similars_code")
        .groupBy("ddate", "region", "family_code")
        .agg(
            count("buffer").alias("planned_codes"),
            count_if(is_flagged()).alias("short_codes"),
            F.sum("buffer").alias("buffer"),
            F.sum("amount").alias("amount"),
        )
        .where(col("short_codes") > 0)
        .withColumn(
            "no_product", is_short(col("amount"), col("buffer"), rules).cast("int")
        )
    )


def resolve_ultimate_owners(product_master: DataFrame) -> DataFrame:
    """Return each manufacturer's ultimate owner and hop count, or null if ownership is cyclic.

    If a manufacturer's rows list conflicting owners, the most frequent one is used.
    """
    manufacturers = product_master.select("concern_name").dropna().distinct()
    owners = mode_per_key(product_master, ["concern_name"], "main_concern_name")
    roots = resolve_roots(
        manufacturers.join(owners, "concern_name", "left").toDF("node", "parent")
    )
    return roots.select(
        col("node").alias("concern_name"),
        col("root").alias("top_owner"),
        col("hops").cast("int"),
    )


def shortages_by_owner(
    priced_positions: DataFrame, product_master: DataFrame
) -> DataFrame:
    """Aggregate position counts, shortage counts and shortfall value by month and ultimate owner.

    A code with several manufacturer names is assigned to the one that sorts first. Codes with no
    manufacturer or with cyclic ownership get a null owner, so the totals cover all positions.
    """
    shortfall_value = when(
        is_flagged() & (col("net_price") > 0), shortfall() * col("net_price")
    )
    manufacturers = product_master.groupBy("similars_code").agg(
        F.min("concern_name").alias("concern_name")
    )
    return (
        priced_positions.groupBy(
            trunc("ddate", "month").alias("month_start"), "similars_code"
        )
        .agg(
            count("*").alias("position_count"),
            count_if(is_flagged()).alias("short_count"),
            sum_or_zero(shortfall_value).alias("gap_value"),
        )
        .join(
            skew_aware_join(
                manufacturers, resolve_ultimate_owners(product_master), ["concern_name"]
            ),
            "similars_code",
            "left",
        )
        .groupBy("month_start", "top_owner")
        .agg(
            count("*").alias("code_count"),
            *[
                F.sum(name).alias(name)
                for name in ("position_count", "short_count", "gap_value")
            ],
        )
        .withColumn("shortage_rate", col("short_count") / col("position_count"))
    )
