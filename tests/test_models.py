"""Model tests: holdout accuracy, absence of look-ahead leakage, and determinism."""

import random
from dataclasses import replace
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from stockgap import specs
from stockgap.models import queries
from stockgap.models.anomalies import score_snapshots
from stockgap.models.buyers import predict_flag_probabilities
from stockgap.models.logistic import fit_logistic_regression
from stockgap.models.outflow import forecast_outflow
from stockgap.models.risk import shortage_risk
from stockgap.models.segments import FEATURE_COLUMNS, segment_profiles
from stockgap.models.targets import DEFAULT_ECONOMICS, recommend_targets
from stockgap.models.vat import estimate_gross
from stockgap.plans.positions import build_daily_balance
from stockgap.plans.stock import daily_flows, daily_stock_by_location
from stockgap.sources.tables import Sources
from tests.compare import collect_rows, run_sql, to_pandas
from tests.tables import (
    entry,
    purchase_row,
    snapshot_row,
    price_row,
    product,
    target_row,
)

SERIES_KEYS = ["region", "similars_code"]
POSITION_KEYS = ["ddate", *SERIES_KEYS]
ALTERNATE_PARTITIONING_CONF = {
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
DAYS = [date(2024, 1, 1) + timedelta(n) for n in range(60)]


@pytest.fixture(scope="module")
def sample(spark, sample_dir):
    return Sources.from_folder(spark, sample_dir)


@pytest.fixture(scope="module")
def positions(sample_dir):
    return to_pandas(run_sql(specs.load_statement("positions"), sample_dir))


@pytest.fixture(scope="module")
def flows(sample_dir):
    return to_pandas(run_sql(specs.load_statement("stock_daily_outflow"), sample_dir))


def assert_frames_close(left, right):
    left, right = (frame.reset_index(drop=True) for frame in (left, right))
    pd.testing.assert_frame_equal(left, right, check_dtype=False, rtol=1e-9, atol=1e-9)


def mean_squared_error(predicted, actual):
    return ((predicted - actual) ** 2).mean()


@pytest.mark.parametrize(
    ("labels", "expected"),
    [
        ([0, 0, 1, 1], [0, 0, 1, 1]),
        ([0, 0, None, None], [0.25] * 4),
        ([None] * 4, [0.5] * 4),
    ],
)
def test_logistic_regression_on_separable_single_class_and_unlabeled_data(
    spark, labels, expected
):
    rows = [(label, [float(n), 1.0]) for n, label in enumerate(labels)]
    examples = spark.createDataFrame(rows, "label int, features array<double>")
    probabilities = [
        p for (p,) in examples.select(fit_logistic_regression(examples)).collect()
    ]
    assert probabilities == pytest.approx(expected, abs=0.01)


def test_shortage_risk_beats_base_rate_without_leakage(
    spark, configure, sample, positions
):
    risks = to_pandas(shortage_risk(build_daily_balance(sample), "2024-02-19"))
    in_stock = positions[positions.no_product == 0]
    assert_frames_close(
        risks[POSITION_KEYS],
        in_stock.loc[in_stock.ddate >= "2024-02-19", POSITION_KEYS],
    )
    assert risks.risk.between(0, 1).all()

    outcomes = positions[POSITION_KEYS].assign(short=positions.no_product)
    outcomes["ddate"] -= pd.Timedelta(days=1)
    base_rate = in_stock[in_stock.ddate < "2024-02-18"].merge(outcomes).short.mean()
    labeled = risks.merge(outcomes)
    assert mean_squared_error(labeled.risk, labeled.short) < 0.9 * mean_squared_error(
        base_rate, labeled.short
    )

    configure(ALTERNATE_PARTITIONING_CONF)
    truncated_balance = build_daily_balance(
        sample.where_daily(col("ddate") <= "2024-02-19")
    )
    recomputed = to_pandas(shortage_risk(truncated_balance, "2024-02-19"))
    assert_frames_close(recomputed, risks[risks.ddate == "2024-02-19"])


def test_flag_probability_beats_base_rate_without_leakage(sample, positions):
    predictions = to_pandas(
        predict_flag_probabilities(
            build_daily_balance(sample), sample.purchase_lists, "2024-02-19"
        )
    )
    planned = positions.loc[positions.ddate >= "2024-02-19", ["ddate", "similars_code"]]
    assert len(predictions) == len(planned.drop_duplicates())
    assert predictions.flag_chance.between(0, 1).all()
    labeled = predictions.dropna()
    assert (
        mean_squared_error(labeled.flag_chance, labeled.buyer_flag)
        < 0.7 * labeled.buyer_flag.var()
    )

    truncated_balance = build_daily_balance(
        sample.where_daily(col("ddate") <= "2024-02-19")
    )
    train_lists = sample.purchase_lists.where(col("ddate") < "2024-02-19")
    recomputed = to_pandas(
        predict_flag_probabilities(truncated_balance, train_lists, "2024-02-19")
    )
    assert_frames_close(
        recomputed,
        predictions[predictions.ddate == "2024-02-19"].assign(buyer_flag=np.nan),
    )


def test_forecast_beats_historical_mean_without_leakage(
    spark, sample_dir, sample, flows
):
    forecasts = to_pandas(queries.outflow_forecast(spark, sample_dir))
    history = (
        flows[flows.ddate < "2024-02-26"]
        .groupby(SERIES_KEYS)
        .outflow.agg(["size", "mean"])
    )
    means = (
        history.loc[history["size"] >= 14, "mean"].rename("history_mean").reset_index()
    )
    assert list(forecasts.ddate.unique()) == list(
        pd.date_range("2024-02-26", "2024-03-03")
    )
    for _, daily_forecast in forecasts.groupby("ddate"):
        assert_frames_close(daily_forecast[[*SERIES_KEYS, "history_mean"]], means)
    assert (forecasts.forecast >= 0).all()

    log_values = np.log1p(
        forecasts.merge(flows)[["forecast", "history_mean", "outflow"]]
    )
    errors = log_values.sub(log_values.outflow, axis=0).abs().mean()
    assert errors.forecast < 0.8 * errors.history_mean

    train_snapshots = sample.stock_snapshots.where(col("ddate") < "2024-02-26")
    recomputed = forecast_outflow(
        daily_flows(daily_stock_by_location(train_snapshots)), "2024-02-26"
    )
    assert_frames_close(to_pandas(recomputed), forecasts)


def test_gross_estimates_are_accurate_without_leakage(sample):
    history = sample.price_history
    master = sample.product_master
    estimates = to_pandas(estimate_gross(history, master, "2024-02-01"))
    assert (
        len(estimates)
        == history.where("ddate >= '2024-02-01' and price_buy_nonds > 0").count()
    )
    labeled = estimates[estimates.price_buy_snds > 0]
    assert (labeled.gross_estimate / labeled.price_buy_snds - 1).abs().mean() < 0.005

    masked_gross = when(col("ddate") < "2024-02-01", col("price_buy_snds")).otherwise(0)
    recomputed = estimate_gross(
        history.withColumn("price_buy_snds", masked_gross), master, "2024-02-01"
    )
    assert sorted(to_pandas(recomputed).gross_estimate) == sorted(
        estimates.gross_estimate
    )


def test_new_item_vat_falls_back_to_manufacturer_then_global_mode(sources_of):
    gross_prices = {"A": 110, "B": 120, "C": 120}
    train_rows = [
        price_row(100, gross, DAYS[0], item) for item, gross in gross_prices.items()
    ]
    test_rows = [
        price_row(10, 0, DAYS[9], item) for item in ("A", "sibling", "stranger")
    ]
    sources = sources_of(
        price_history=[*train_rows, *test_rows, price_row(0, 0, DAYS[9])],
        product_master=[product(1, "A"), product(2, "sibling")],
    )
    estimates = estimate_gross(sources.price_history, sources.product_master, DAYS[9])
    actual = collect_rows(estimates, "i_code", "gross_estimate")
    assert actual == [("A", 11), ("sibling", 11), ("stranger", 12)]


def test_segments_are_compact_ordered_and_deterministic(
    spark, configure, sample_dir, positions
):
    clusters = to_pandas(queries.stock_behaviour_clusters(spark, sample_dir))
    daily = positions[SERIES_KEYS].assign(
        short_share=positions.no_product,
        over_share=positions.amount > positions.buffer,
        mean_fill=(positions.amount / positions.buffer).clip(0, 1),
    )
    profiles = daily.groupby(SERIES_KEYS).mean()[
        daily.groupby(SERIES_KEYS).size() >= 14
    ]
    assert_frames_close(clusters.drop(columns="segment"), profiles.reset_index())

    features = clusters[list(FEATURE_COLUMNS)]
    within_variance = mean_squared_error(
        features.groupby(clusters.segment).transform("mean"), features
    ).sum()
    assert within_variance < 0.3 * mean_squared_error(features.mean(), features).sum()
    assert list(clusters.groupby("segment").mean_fill.mean().sort_values().index) == [
        0,
        1,
        2,
        3,
    ]

    configure(ALTERNATE_PARTITIONING_CONF)
    assert_frames_close(
        to_pandas(queries.stock_behaviour_clusters(spark, sample_dir)), clusters
    )


def test_fewer_distinct_profiles_than_segments(spark):
    rows = [
        ("ЦС", 1, 0.0, 0.0, 0.9),
        ("ЦС", 2, 1.0, 0.0, 0.1),
        ("РС", 2, 1.0, 0.0, 0.1),
    ]
    segmented = segment_profiles(
        spark.createDataFrame(rows, [*SERIES_KEYS, *FEATURE_COLUMNS])
    )
    assert collect_rows(segmented, "mean_fill", "segment") == [
        (0.1, 0),
        (0.1, 0),
        (0.9, 1),
    ]


def test_flags_injected_anomalies_but_not_deliveries(sources_of):
    rng = random.Random(1)
    anomaly_by_factor = {1000: "spike", 3: "spike", 0: "dip", -1: "negative_amount"}
    snapshots, expected = [], {}
    for code in range(40):
        stock = 300
        for step, (day, at) in enumerate(
            (d, at) for d in DAYS for at in ("08:00:00", "18:00:00")
        ):
            stock = 300 if stock < 120 else stock - rng.randrange(12)
            # Inject corrupted snapshots, each with valid snapshots on either side.
            factor = rng.choice(list(anomaly_by_factor)) if step % 25 == 10 else 1
            snapshots.append(snapshot_row(stock * factor, at, day, code))
            if factor != 1:
                expected[code, f"{day} {at}"] = anomaly_by_factor[factor]
    scores = score_snapshots(
        sources_of(stock_snapshots=snapshots).stock_snapshots
    ).collect()
    assert len(scores) == len(snapshots)
    actual = {
        (r.similars_code, str(r.snapshot_ts)): r.finding for r in scores if r.finding
    }
    assert actual == expected


def test_every_messy_snapshot_gets_a_finite_score(spark, messy_dir):
    scores = to_pandas(queries.stock_anomaly_scores(spark, messy_dir))
    snapshots_sql = (
        "SELECT DISTINCT * EXCLUDE (amount, reserve, loaded_at) FROM stock_snapshots"
    )
    assert len(scores) == run_sql(snapshots_sql, messy_dir).num_rows
    assert np.isfinite(scores.score).all()


def make_replenishment_rows(code, daily_outflow, lead_days):
    """Build snapshots and purchases: reorder at half stock, restock ``lead_days`` days later."""
    snapshots = []
    purchases = []
    max_stock = 40 * daily_outflow
    for day_index, day in enumerate(DAYS):
        opening_stock = max_stock - day_index % (19 + lead_days) * daily_outflow
        snapshots.append(snapshot_row(opening_stock, "08:00:00", day, code))
        snapshots.append(
            snapshot_row(opening_stock - daily_outflow, "18:00:00", day, code)
        )
        if opening_stock - daily_outflow == max_stock / 2:
            purchases.append(purchase_row(day=day, code=code))
    return snapshots, purchases


def test_targets_depend_on_outflow_lead_time_and_cost(sources_of):
    baseline, high_outflow, long_lead, expensive, new = range(5)
    scenarios = {
        baseline: (10, 2),
        high_outflow: (30, 2),
        long_lead: (10, 8),
        expensive: (10, 8),
    }
    generated = [
        make_replenishment_rows(code, *params) for code, params in scenarios.items()
    ]
    targets = [
        target_row(40 * n, day=day, code=code)
        for code, (n, _) in scenarios.items()
        for day in DAYS
    ]
    sources = sources_of(
        stock_snapshots=[row for snapshots, _ in generated for row in snapshots],
        purchase_lists=[row for _, purchases in generated for row in purchases],
        buffer_targets=[*targets, target_row(77, code=new)],
        product_dictionary=[
            entry(code, "dear" if code == expensive else "A") for code in range(5)
        ],
        price_history=[price_row(1), price_row(5000, item="dear")],
    )
    result = to_pandas(recommend_targets(sources)).set_index("similars_code")
    buffers = result.recommended_buffer
    assert list(result.daily_outflow[:4]) == [10, 30, 10, 10]
    assert list(result.refill_days[:4]) == [2, 2, 6, 6]
    assert buffers[baseline] == 10 * (7 + 2) * 3 / 2
    assert (
        buffers[high_outflow]
        > buffers[long_lead]
        > buffers[expensive]
        > buffers[baseline]
    )
    assert result.action[baseline] == "lower"
    assert (result.action[new], buffers[new]) == ("too_little_history", 77)

    high_holding_targets = recommend_targets(
        sources, replace(DEFAULT_ECONOMICS, yearly_holding=3)
    )
    assert (
        to_pandas(high_holding_targets).recommended_buffer[long_lead]
        < buffers[long_lead]
    )


def test_recommended_targets_reduce_holdout_shortages_at_equal_budget(sample, flows):
    train_sources = sample.where_daily(col("ddate") < "2024-02-12")
    targets = (
        to_pandas(recommend_targets(train_sources)).dropna().set_index(SERIES_KEYS)
    )
    holdout_outflow = (
        flows[flows.ddate >= "2024-02-12"].groupby(SERIES_KEYS).outflow.mean()
    )
    demand = holdout_outflow.reindex(targets.index) * (
        DEFAULT_ECONOMICS.review_days + targets.refill_days
    )
    budget = (targets.current_buffer * targets.net_price).sum()

    def shortage_rate(buffers):
        scaled_buffers = buffers * budget / (buffers * targets.net_price).sum()
        return (scaled_buffers - demand < scaled_buffers / 3).mean()

    assert shortage_rate(targets.recommended_buffer) < 0.75 * shortage_rate(
        targets.current_buffer
    )


def make_sales_snapshots(code, sales_fn):
    """Build snapshots for a code that restocks to 1000 nightly and sells ``sales_fn(day)``."""
    daily_readings = [
        (("08:00:00", 1000), ("18:00:00", 1000 - sales_fn(day)), day) for day in DAYS
    ]
    return [
        snapshot_row(amount, at, day, code)
        for *readings, day in daily_readings
        for at, amount in readings
    ]


def test_outflow_includes_lumpy_demand_and_excludes_recording_errors(sources_of):
    lumpy, steady, corrupted = range(3)
    snapshots = make_sales_snapshots(
        lumpy, lambda day: 500 * (DAYS.index(day) % 14 == 13)
    )
    snapshots += make_sales_snapshots(steady, lambda day: 10) + make_sales_snapshots(
        corrupted, lambda day: 10
    )
    errors = [snapshot_row(999_000, "08:00:00", DAYS[20], corrupted)]
    errors += [snapshot_row(1000, "09:00:00", DAYS[9], corrupted)]
    sources = sources_of(
        stock_snapshots=[*snapshots, *errors],
        buffer_targets=[
            target_row(1000, day=day, code=code) for day in DAYS for code in range(3)
        ],
        product_dictionary=[entry(code) for code in range(3)],
    )
    result = to_pandas(recommend_targets(sources)).set_index("similars_code")
    assert list(result.daily_outflow) == pytest.approx(
        [500 * (len(DAYS) // 14) / len(DAYS), 10, 10]
    )
    assert list(result.error_days) == [0, 0, 2]
    assert result.recommended_buffer[lumpy] > 1000
    assert result.recommended_buffer[corrupted] == result.recommended_buffer[steady]


def test_forecast_preserves_weekly_seasonality_per_series(sources_of):
    snapshots = [
        row
        for code in range(3, 9)
        for row in make_sales_snapshots(code, lambda day: 10)
    ]
    snapshots += make_sales_snapshots(1, lambda day: 200 if day.weekday() == 0 else 10)
    snapshots += make_sales_snapshots(2, lambda day: 200 * (day.weekday() in (0, 3)))
    flows = daily_flows(
        daily_stock_by_location(sources_of(stock_snapshots=snapshots).stock_snapshots)
    )
    forecasts = (
        to_pandas(forecast_outflow(flows, "2024-02-19"))
        .groupby("similars_code")
        .forecast
    )
    assert list(forecasts.get_group(1)) == pytest.approx([200, 10, 10, 10, 10, 10, 10])
    assert list(forecasts.get_group(2)) == pytest.approx([200, 0, 0, 200, 0, 0, 0])
    assert list(forecasts.get_group(3)) == pytest.approx([10] * 7)
