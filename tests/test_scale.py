"""Query plan tests for scalability: scan pruning, no Cartesian joins and skew handling."""

import re
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, explode, lit, sequence, spark_partition_id, udf

from stockgap import specs
from stockgap.audits.deliveries import daily_quality_metrics
from stockgap.audits.prices import find_vat_anomalies
from stockgap.jobs.mart_refresh import rebuild, restate_prices
from stockgap.models.anomalies import score_snapshots
from stockgap.operators.slices import SlicePartitioner, ensure_sliced
from stockgap.plans.mart import (
    build_mart,
    build_compact_mart,
    mart_slices,
    to_dashboard_view,
)
from stockgap.plans.prices import with_net_price
from stockgap.registry import QUERIES
from stockgap.sinks.journal import BatchJournal
from stockgap.sources.landing import read_workbook_folder
from stockgap.sources.tables import Sources
from stockgap.streaming.alerts import ShortageAlerts
from stockgap.streaming.mart import StreamingMart
from stockgap.streaming.stock import ClosingStock
from tests.compare import assert_same_rows, collect_rows, run_sql
from tests.files import Stop, list_data_files
from tests.tables import (
    DAY,
    entry,
    january,
    purchase_row,
    snapshot_row,
    price_row,
    product,
    price_feed_rows,
    target_row,
    write_tables,
)

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
}

# Lower the AQE skew thresholds so that test-sized data triggers skew handling.
LOW_SKEW_THRESHOLD_CONF = NO_BROADCAST_CONF | {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


@pytest.fixture
def plan_of(capsys):
    """Return a function that gets a DataFrame's physical plan (the final plan once collected)."""

    def explain(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return explain


@pytest.fixture
def metered(spark):
    """Return a function that instruments DataFrames and an accumulator of rows read from them."""
    rows_read = spark.sparkContext.accumulator(0)

    def count_row():
        rows_read.add(1)
        return True

    count_row_udf = udf(count_row, "boolean").asNondeterministic()
    return lambda df: df.where(count_row_udf()), rows_read


def replicate_row(df, count):
    """Replicate a single row ``count`` times across eight partitions, numbered in column ``n``."""
    return df.withColumn("n", explode(sequence(lit(1), lit(count)))).repartition(8)


@pytest.mark.parametrize(
    "name",
    [
        "shortage_mart_literal",
        "shortage_positions",
        "shortage_rule_sweep",
        "shortage_causes",
        "late_data_drift",
        "days_of_cover",
        "purchase_reaction_time",
        "transfer_suggestions",
        "snapshot_gaps",
        "buffer_recommendation",
    ],
)
def test_query_scans_snapshots_once_and_avoids_bottleneck_operators(
    spark, sample_dir, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, sample_dir))
    assert len(re.findall(r"FileScan parquet \[snapshot_ts", plan)) == 1
    assert not re.search("Cartesian|NestedLoop|SinglePartition|Python", plan)


def test_refresh_pushes_date_filter_down_to_daily_scans(
    spark, configure, sample_dir, plan_of
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = plan_of(build_mart(Sources.from_folder(spark, sample_dir), [DAY]))
    for column in ("snapshot_ts", "ddate", "create_date"):
        assert f"GreaterThanOrEqual({column},2024-01-10" in plan
    assert "loaded_at" not in plan and "item_name" not in plan


def test_refresh_prunes_snapshot_date_partitions(spark, sources_of, tmp_path, plan_of):
    snapshots = [
        snapshot_row(amount, day=DAY + timedelta(amount)) for amount in range(3)
    ]
    sources = sources_of(
        stock_snapshots=snapshots,
        buffer_targets=[target_row(30)],
        product_dictionary=[entry()],
        product_master=[product()],
    )
    writer = sources.stock_snapshots.write.partitionBy("ddate")
    writer.parquet(f"{tmp_path}/stock_snapshots.parquet")
    partitioned_df = Sources.from_folder(spark, str(tmp_path)).stock_snapshots
    mart = build_mart(sources.replacing(stock_snapshots=partitioned_df), [DAY])
    assert re.search(r"PartitionFilters: \[[^]]*ddate#\d+ >= 2024-01-10", plan_of(mart))
    assert_same_rows(mart, build_mart(sources))


def test_mart_matches_reference_sql_with_broadcast_disabled(
    spark, configure, messy_dir
):
    configure(LOW_SKEW_THRESHOLD_CONF)
    mart = to_dashboard_view(build_mart(Sources.from_folder(spark, messy_dir)))
    assert_same_rows(mart, run_sql(specs.load_statement("shortage_mart"), messy_dir))


def test_mart_uses_skew_joins_for_hot_key_in_targets(configure, sources_of, plan_of):
    configure(LOW_SKEW_THRESHOLD_CONF)
    sources = sources_of(
        stock_snapshots=[snapshot_row(1)],
        buffer_targets=[target_row(30)],
        purchase_lists=[purchase_row()],
        product_dictionary=[entry()],
        product_master=[product()],
        price_history=[price_row(1)],
    )
    targets = replicate_row(sources.buffer_targets, 100_000).withColumn(
        "buffer_cfo", col("n")
    )
    mart = build_compact_mart(sources.replacing(buffer_targets=targets))
    assert mart.toArrow().num_rows == 100_000
    assert plan_of(mart).count("skew=true") == 3


def test_hot_key_in_purchase_lines_is_spread_across_all_partitions(sources_of):
    sources = sources_of(
        buffer_targets=[target_row(30)],
        purchase_lists=[purchase_row()],
        product_dictionary=[entry()],
        product_master=[product()],
    )
    mart = build_mart(
        sources.replacing(purchase_lists=replicate_row(sources.purchase_lists, 400_000))
    )
    partition_sizes = [
        count for _, count in mart.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 400_000
    assert max(partition_sizes) < 400_000 / 7


def test_vat_audit_uses_skew_join_for_hot_key_in_prices(configure, sources_of, plan_of):
    configure(LOW_SKEW_THRESHOLD_CONF)
    history = replicate_row(
        sources_of(price_history=[price_row(1, gross=1)]).price_history, 100_000
    )
    audit = find_vat_anomalies(
        history.withColumn("price_buy_snds", col("n").cast("decimal(18, 2)"))
    )
    assert audit.toArrow().num_rows == 99_999
    assert "skew=true" in plan_of(audit)


def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir, plan_of):
    plan = plan_of(QUERIES["top_shortage_codes"](spark, sample_dir))
    assert re.search("WindowGroupLimit .* Partial", plan)
    assert not re.search("Filter .*_since", plan)


def test_mart_is_not_shuffled_after_exploding_duplicates(
    spark, sample_dir, plan_of, warehouse
):
    sources = Sources.from_folder(spark, sample_dir)
    plan = plan_of(build_mart(sources))
    assert "Exchange" not in plan[: plan.index("explode(array_repeat")]
    rebuild(sources, warehouse.mart)
    files = list_data_files(warehouse.mart.location)
    assert not warehouse.mart.rebalance
    assert len(files) == len({file.parent for file in files})


def test_price_lookup_avoids_shuffled_hash_join_and_regrouping_positions(
    spark, configure, sample_dir, plan_of
):
    configure(NO_BROADCAST_CONF)
    plan = plan_of(QUERIES["shortage_positions"](spark, sample_dir))
    assert not re.search(
        r"ShuffledHashJoin|LeftSemi|hashpartitioning\([^)]*buffer", plan
    )


@pytest.mark.parametrize("name", ["heavy_stock_codes", "mart_migration_diff"])
def test_comparison_audits_reuse_one_snapshot_scan(spark, messy_dir, name):
    assert "stock_snapshots" not in "".join(
        QUERIES[name](spark, messy_dir).inputFiles()
    )


def test_slice_size_stays_bounded_as_input_grows(sources_of, small_tasks):
    for n_codes in (250, 1000):
        snapshots = [
            snapshot_row(1, day=DAY + timedelta(d), code=n)
            for d in (0, 1)
            for n in range(n_codes)
        ]
        sliced_df = ensure_sliced(sources_of(stock_snapshots=snapshots).stock_snapshots)
        partition_sizes = [
            count
            for _, count in sliced_df.groupBy(spark_partition_id()).count().collect()
        ]
        assert sum(partition_sizes) == len(snapshots)
        assert max(partition_sizes) < 100


def test_unskewed_mart_reuses_stock_partitioning_to_aggregate_join_and_explode(
    spark, configure, messy_dir, plan_of, small_tasks
):
    configure(NO_BROADCAST_CONF)
    mart = build_mart(Sources.from_folder(spark, messy_dir))
    plan = plan_of(mart)
    assert not re.search(r"Exchange hashpartitioning\([^)]*(region|depts|_slice)", plan)
    assert plan[: plan.index("Exchange")].count("Join") == 2
    assert_same_rows(
        to_dashboard_view(mart),
        run_sql(specs.load_statement("shortage_mart"), messy_dir),
    )


def test_mart_rewrite_publishes_partitions_without_shuffle(
    spark, messy_dir, plan_of, warehouse, monkeypatch
):
    sources = Sources.from_folder(spark, messy_dir)
    writes = []
    rebuild(sources, warehouse.mart)

    def record_write_and_crash(df, location, partition_by, rebalance=True):
        writes.append((rebalance, "Exchange" in plan_of(df)))
        raise Stop

    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(
            "stockgap.sinks.partitioned.overwrite_partitions", record_write_and_crash
        )
        warehouse.mart.rewrite(
            warehouse.mart.read().withColumn("replenishment", lit(2))
        )
    warehouse.mart.recover()
    assert writes == [(False, False)]
    expected = build_mart(sources).withColumn("replenishment", lit(2))
    assert_same_rows(
        to_dashboard_view(warehouse.mart.read()), to_dashboard_view(expected)
    )


def test_restate_prices_does_not_shuffle_unaffected_items(
    configure, sources_of, plan_of, warehouse, monkeypatch
):
    configure(NO_BROADCAST_CONF)
    sources = sources_of(
        buffer_targets=[target_row(30, code=n) for n in (1, 1, 2, 3)],
        product_dictionary=[entry(n, f"I{n}") for n in (1, 2, 3)],
        product_master=[product(n) for n in (1, 2, 3)],
        price_history=[price_row(n, item=f"I{n}") for n in (1, 2, 3)],
    )
    rebuild(sources, warehouse.mart)
    plans = []

    def spy_rewrite(df, original_rewrite=warehouse.mart.rewrite):
        plans.append(plan_of(df))
        original_rewrite(df)

    monkeypatch.setattr(warehouse.mart, "rewrite", spy_rewrite)
    history = sources_of(
        price_history=[price_row(9, item="I1"), price_row(2, item="I2")]
    ).price_history
    assert restate_prices(history, warehouse.mart, DAY) == [DAY]
    stored = collect_rows(warehouse.mart.read(), "similars_code", "price_buy_nonds")
    assert stored == [(1, 9), (1, 9), (2, 2), (3, 0)]
    unaffected_items_plan = plans[0].partition("FileScan")[0]
    assert (
        "LeftAnti" in unaffected_items_plan and "Exchange" not in unaffected_items_plan
    )


def test_rebuild_scans_targets_once_for_sizing_and_once_for_build(
    sources_of, warehouse, metered
):
    track_reads, rows_read = metered
    sources = sources_of(
        buffer_targets=[target_row(30)],
        product_dictionary=[entry()],
        product_master=[product()],
    )
    rebuild(
        sources.replacing(buffer_targets=track_reads(sources.buffer_targets)),
        warehouse.mart,
    )
    assert rows_read.value == 2
    assert collect_rows(warehouse.mart.read(), "ddate", "buffer") == [(DAY, 30)]


def test_restate_prices_sizes_partitions_without_extra_scan(
    sources_of, warehouse, metered, monkeypatch, small_tasks
):
    track_reads, rows_read = metered
    next_day = DAY + timedelta(1)
    sources = sources_of(
        buffer_targets=[target_row(30)] * 100 + [target_row(30, day=next_day)] * 200,
        product_dictionary=[entry()],
        product_master=[product()],
    )
    rebuild(sources, warehouse.mart)
    used_partitioners = set()

    def spy_deal(partitioner, *args, original_deal=SlicePartitioner.deal):
        used_partitioners.add(partitioner)
        return original_deal(partitioner, *args)

    price_sources = sources_of(price_history=[price_row(9, day=next_day)])
    original_read = warehouse.mart.read
    monkeypatch.setattr(SlicePartitioner, "deal", spy_deal)
    monkeypatch.setattr(
        warehouse.mart, "read", lambda *days: track_reads(original_read(*days))
    )
    assert restate_prices(price_sources.price_history, warehouse.mart, DAY) == [
        next_day
    ]
    assert used_partitioners == {SlicePartitioner(width=4, per_day=4)}
    assert rows_read.value <= 300 + 300 + 200
    assert (
        collect_rows(original_read(), "price_buy_nonds") == [(0,)] * 100 + [(9,)] * 200
    )


def test_restate_prices_preserves_duplicates_and_rows_with_null_item_or_date(
    spark, sources_of, warehouse
):
    days = [DAY + timedelta(n) for n in range(4)]
    history = sources_of(
        price_history=[price_row(5), price_row(5), price_row(7, item=None)]
    ).price_history
    assert restate_prices(history, warehouse.mart, DAY) == []

    columns = ["ddate", "priced_item", "price_buy_snds", "price_buy_nonds"]
    unchanged_rows = [
        (days[1], None, None, None),
        (days[2], None, 0, 0),
        (days[3], "A", 0, 5),
    ]
    unchanged_rows += [(None, "A", 0, 1)]

    def make_mart_df(*rows):
        partial_df = spark.createDataFrame(rows, columns)
        return partial_df.unionByName(warehouse.mart.read([]), True).to(
            warehouse.mart.schema
        )

    warehouse.mart.replace(make_mart_df(*unchanged_rows, *[(DAY, "A", None, None)] * 2))
    assert restate_prices(history, warehouse.mart, DAY) == days[:2]
    assert_same_rows(
        warehouse.mart.read(), make_mart_df(*unchanged_rows, *[(DAY, "A", 0, 5)] * 2)
    )


def test_consecutive_digests_scan_source_stock_and_prices_once(
    spark, tmp_path, metered, monkeypatch
):
    track_reads, rows_read = metered
    snapshots = [
        snapshot_row(2),
        snapshot_row(2),
        snapshot_row(None),
        snapshot_row(9, code=None),
    ]
    history = [
        price_row(1, day=january(1)),
        price_row(1, day=january(1)),
        price_row(8, item=None),
    ]
    data_dir = write_tables(
        tmp_path,
        stock_snapshots=snapshots,
        buffer_targets=[
            target_row(30),
            target_row(30),
            target_row(30, code=2),
            target_row(30, code=None),
        ],
        product_dictionary=[
            entry(),
            entry(),
            entry(2, "B"),
            entry(None),
            entry(2, None),
        ],
        price_history=history,
        price_files=[(1, "p.xlsx", january(9))],
        price_feed=price_feed_rows(1, ("A", 0, 2)),
    )
    sources = Sources.from_folder(spark, data_dir)
    tracked_tables = {
        name: track_reads(sources.table(name))
        for name in ("stock_snapshots", "price_history")
    }
    monkeypatch.setattr(
        Sources, "from_folder", lambda *_: sources.replacing(**tracked_tables)
    )
    digests = QUERIES["daily_run_reports"](spark, data_dir, DAY, january(11))
    assert collect_rows(digests) == [(january(11), DAY, "ЦС", 2, 2, 52, 1, 1)]
    # The price history is scanned a second time to initialize the warehouse's copy.
    assert rows_read.value == len(snapshots) + 2 * len(history)


def test_date_filtered_price_lookup_matches_full_history_lookup(
    spark, messy_dir, sources_of
):
    sources = Sources.from_folder(spark, messy_dir)
    days = [january(29), january(31)]
    rows_with_nulls = [
        price_row(None, day=january(30)),
        price_row(9, item=None),
        (None, None, "B", 0, 99),
    ]
    history = sources.price_history.union(
        sources_of(price_history=rows_with_nulls).price_history
    )
    inputs = (
        sources.buffer_targets.where(col("ddate").isin(days)),
        sources.product_dictionary,
    )
    assert_same_rows(
        with_net_price(*inputs, history, days), with_net_price(*inputs, history)
    )


def test_folder_listing_avoids_per_file_jvm_calls(spark, tmp_path, monkeypatch):
    client = spark.sparkContext._gateway._gateway_client
    calls = []

    def spy_send_command(command, *args, original_send=client.send_command, **kwargs):
        calls.append(command)
        return original_send(command, *args, **kwargs)

    # Dummy contents are enough: these files are read but never parsed.
    contents = {f"_{n} 100%.xlsx": b"x" * n for n in range(1000)}
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    monkeypatch.setattr("stockgap.sources.landing._BYTES_PER_BATCH", 5000)
    with monkeypatch.context() as patch:
        patch.setattr(client, "send_command", spy_send_command)
        workbooks = read_workbook_folder(spark, str(tmp_path))
    assert sum(call.startswith("c\n") for call in calls) < len(contents)
    assert dict(collect_rows(workbooks, "file_name", "file_bytes")) == contents


def test_cube_scales_code_count_partitions_with_group_count(
    spark, messy_dir, plan_of, small_tasks
):
    cube = QUERIES["shortage_rate_cube"](spark, messy_dir)
    _, code_shuffle = find_hash_shuffles(plan_of(cube))[:2]
    assert code_shuffle[0] == ["similars_code"] and code_shuffle[1] > 8
    assert_same_rows(
        cube, run_sql(specs.load_statement("shortage_rate_cube"), messy_dir)
    )


def find_hash_shuffles(plan):
    """Return the keys and partition count of each hash shuffle, in reverse execution order."""
    matches = re.findall(r"Exchange hashpartitioning\((.*), (\d+)\), [A-Z]", plan)
    return [
        (re.findall(r"(\w+)#", keys), int(num_partitions))
        for keys, num_partitions in matches
    ]


def test_score_snapshots_uses_two_shuffles_and_no_join(
    sources_of, plan_of, small_tasks
):
    snapshots = [
        snapshot_row(10, day=DAY + timedelta(d), code=n)
        for d in range(30)
        for n in range(20)
    ]
    anomaly_day = DAY + timedelta(5)
    snapshots += [
        snapshot_row(-1, "08:00:00", anomaly_day),
        snapshot_row(None, "17:00:00", anomaly_day),
        snapshot_row(90, "19:00:00", anomaly_day),
    ]
    scores = score_snapshots(sources_of(stock_snapshots=snapshots).stock_snapshots)
    plan = plan_of(scores)
    assert [num_partitions for _, num_partitions in find_hash_shuffles(plan)] == [
        13,
        13,
    ]
    assert not re.search("Join|ExistingRDD", plan)
    assert collect_rows(
        scores.where("score > 0"), "finding", "expected", "usual_step"
    ) == [
        ("missing_quantity", None, 1),
        ("negative_amount", -1, None),
        ("spike", 10, 1),
    ]


def test_alerts_scale_partitions_with_position_count(
    configure, sources_of, output, plan_of, monkeypatch, small_tasks
):
    configure(NO_BROADCAST_CONF)
    codes = range(150)
    amounts = {DAY: 20, DAY + timedelta(1): 5}
    sources = sources_of(
        stock_snapshots=[
            snapshot_row(amounts[day], day=day, code=n)
            for day in amounts
            for n in codes
        ],
        buffer_targets=[
            target_row(30, day=day, code=n) for day in amounts for n in codes
        ],
        product_dictionary=[entry(n) for n in codes],
    )
    job = ShortageAlerts(output, sources)
    written_dfs = []
    monkeypatch.setattr(
        job.table, "replace", lambda df, partitions: written_dfs.append(df)
    )
    job.apply(sources.stock_snapshots, 0)
    assert find_hash_shuffles(plan_of(written_dfs[0]))[0] == (["similars_code"], 12)
    assert collect_rows(written_dfs[0], "similars_code", "amount") == [
        (n, 5) for n in codes
    ]


def test_large_batch_is_journaled_and_joined_in_slices(sources_of, output, small_tasks):
    codes = range(300)
    sources = sources_of(
        stock_snapshots=[snapshot_row(n, code=n) for n in codes],
        buffer_targets=[target_row(30, code=n) for n in codes],
        product_dictionary=[entry(n) for n in codes],
        product_master=[product(n) for n in codes],
    )
    job = StreamingMart(output, sources)
    stock, targets, purchases = (
        sources.table(n).withColumn("source", lit(n)) for n in job.inputs
    )
    job.apply(stock.unionByName(targets, True).unionByName(purchases, True), 0)
    assert len(list_data_files(output / "journal/slot-0")) == 12
    assert len(list_data_files(job.table.location)) == 18
    assert collect_rows(job.table.read(), "similars_code", "amount") == [
        (n, n) for n in codes
    ]


def test_closing_stock_aggregates_large_day_in_slices(sources_of, output, small_tasks):
    job, codes = ClosingStock(output), range(600)
    job.apply(
        sources_of(
            stock_snapshots=[snapshot_row(n, code=n) for n in codes]
        ).stock_snapshots,
        0,
    )
    assert len(list_data_files(output / "journal/slot-0")) == 12
    assert len(list_data_files(job.table.location)) == 48
    assert collect_rows(job.table.read(), "similars_code", "amount") == [
        (n, n) for n in codes
    ]


def test_duplicate_count_scales_partitions_with_table_size(
    sources_of, plan_of, small_tasks
):
    report = daily_quality_metrics(
        sources_of(stock_snapshots=[snapshot_row(n % 500) for n in range(600)])
    )
    assert [
        num_partitions
        for keys, num_partitions in find_hash_shuffles(plan_of(report))
        if "reserve" in keys
    ] == [12]
    assert collect_rows(report, "row_count", "repeated_rows") == [(600, 100)]


def test_streaming_mart_sizes_journal_in_one_scan_and_sorts_it_by_source(
    spark, messy_dir, output, metered, monkeypatch
):
    track_reads, rows_read = metered
    sources = Sources.from_folder(spark, messy_dir)
    original_read = BatchJournal.read
    rows_read_after_sizing = []

    def spy_mart_slices(*inputs):
        partitioner = mart_slices(*inputs)
        rows_read_after_sizing.append(rows_read.value)
        return partitioner

    monkeypatch.setattr(
        BatchJournal, "read", lambda *args: track_reads(original_read(*args))
    )
    monkeypatch.setattr("stockgap.streaming.mart.mart_slices", spy_mart_slices)
    job = StreamingMart(output, sources)
    stock, targets, purchases = (
        sources.table(n).withColumn("source", lit(n)) for n in job.inputs
    )
    job.apply(stock.unionByName(targets, True).unionByName(purchases, True), 0)
    sources_per_file = [
        pq.read_table(f)["source"].to_pylist()
        for f in list_data_files(output / "journal/slot-0")
    ]
    assert rows_read_after_sizing == [sum(map(len, sources_per_file))]
    assert all(names == sorted(names) for names in sources_per_file)
    expected = run_sql(specs.load_statement("mart_update_stream"), messy_dir)
    assert_same_rows(to_dashboard_view(job.table.read()), expected)


def test_stock_rows_increase_slice_count_without_counting_as_skew(
    sources_of, small_tasks
):
    sources = sources_of(
        stock_snapshots=[snapshot_row(1, code=0), snapshot_row(1, code=None)],
        buffer_targets=[
            target_row(30, code=0),
            target_row(30, code=0),
            target_row(30, code=None),
        ],
        purchase_lists=[
            purchase_row(code=0),
            purchase_row(code=None),
            purchase_row(code=2),
        ],
    )
    targets = sources.buffer_targets.withColumn("copies", lit(5))
    purchase_flags = sources.purchase_lists.withColumn("lines", lit(10))
    num_partitions = (2 * 60_000 + 3 * 5 * 10 * 2) // 50
    inputs = (targets, replicate_row(sources.stock_snapshots, 60_000), purchase_flags)
    assert mart_slices(*inputs) == SlicePartitioner(
        num_partitions, per_day=num_partitions
    )
    assert mart_slices(*(df.limit(0) for df in inputs)) == SlicePartitioner(1, 1)
