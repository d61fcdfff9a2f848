"""Check that approximate reports match the exact results within their error bounds."""

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, length, lit

from stockgap import specs
from stockgap.reports import assortment, queries
from tests.compare import assert_same_rows, collect_rows, run_sql, to_pandas
from tests.tables import DAY


@pytest.mark.parametrize("tables", ["sample_dir", "messy_dir"])
def test_low_cardinality_sketches_are_exact(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact_counts = run_sql(specs.load_statement("stocked_codes"), data_dir)
    assert_same_rows(queries.approx_stocked_codes(spark, data_dir), exact_counts)


def test_high_cardinality_sketches_are_accurate_compact_and_ignore_duplicates(
    spark, output
):
    snapshots_df = spark.range(600_000).select(
        date_add(lit(DAY), (col("id") % 3).cast("int")).alias("ddate"),
        (col("id") % 400_000).alias("similars_code"),
        lit(10).alias("depts"),
        lit(31).alias("storage_code"),
        lit(7).alias("goods_groups"),
        lit(1).alias("amount"),
        lit(0).alias("reserve"),
    )
    sketches_df = assortment.write_daily_sketches(snapshots_df, output / "once").read()
    estimates = collect_rows(assortment.estimate_weekly_stocked_codes(sketches_df))
    assert [row[2] for row in estimates] == pytest.approx([400_000] * 4, rel=0.03)
    assert sketches_df.agg(F.max(length("sketch"))).first()[0] < 140_000

    duplicated_df = snapshots_df.union(
        snapshots_df.where("similars_code > 1000")
    ).repartition(5)
    recomputed_sketches_df = assortment.write_daily_sketches(
        duplicated_df, output / "repeated"
    ).read()
    assert (
        collect_rows(assortment.estimate_weekly_stocked_codes(recomputed_sketches_df))
        == estimates
    )


@pytest.mark.parametrize("tables", ["sample_dir", "messy_dir"])
def test_fill_quantile_rank_error_is_within_one_percent(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    positions = to_pandas(run_sql(specs.load_statement("positions"), data_dir))
    week_start = positions.ddate - pd.to_timedelta(positions.ddate.dt.weekday, unit="D")
    fill_ratios = (
        (positions.amount / positions.buffer)
        .groupby([week_start, positions.region])
        .agg(sorted)
    )

    estimates = to_pandas(queries.approx_fill_quantiles(spark, data_dir))
    assert list(estimates.percent_point) == [5, 25, 50, 75, 95] * len(fill_ratios)
    for row in estimates.itertuples():
        sorted_ratios = fill_ratios[row.week_start, row.region]
        lower_bound = sorted_ratios[
            math.floor((row.percent_point - 1) / 100 * (len(sorted_ratios) - 1))
        ]
        upper_bound = sorted_ratios[
            math.ceil((row.percent_point + 1) / 100 * (len(sorted_ratios) - 1))
        ]
        assert row.position_count == len(sorted_ratios)
        assert lower_bound <= row.fill_ratio <= upper_bound
