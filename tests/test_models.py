"""Compare models with baselines on held-out data and with brute-force reference fits."""

import math
import os
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, randn, timestamp_millis, unix_millis, when

from tests.awkward import INVALID_NUMBERS
from tests.support import (
    T0,
    assert_rows,
    to_utc_datetime,
    collect_rows,
    run_sql,
    table,
    write_tables,
)
from tickweave.jobs import learning, sql
from tickweave.jobs.common import read_price_series, read_trades
from tickweave.models import direction, factor, garch, regimes, taker_side, volume
from tickweave.models.training import PoorFitWarning, compute_training_cutoff
from tickweave.plans.sizing import BROADCAST_LIMIT_SETTING


def generate_synthetic_market() -> dict[str, list[dict]]:
    """Generate market data with autocorrelated order flow and volume, where flow drives price."""
    rng, trades, points = random.Random(9), [], []
    for symbol in ("AAA", "BBB", ""):
        price, buy_pressure, log_volume = 100.0, 0.0, 0.0
        for minute_ms in range(T0 - 200 * 60_000, T0 + 200 * 60_000, 60_000):
            buy_pressure = 0.9 * buy_pressure + rng.gauss(0, 0.4)
            log_volume = 0.7 * log_volume + rng.gauss(0, 0.5)
            for ts in range(minute_ms, minute_ms + 60_000, 15_000):
                is_sell = rng.gauss(buy_pressure, 1) < 0
                price += rng.gauss(0, 0.02)
                for _ in range(rng.choice([1, 2])):
                    price += -0.01 if is_sell else 0.01
                    fields = {
                        "price": price,
                        "quantity": 1.0,
                        "is_buyer_market": is_sell,
                    }
                    trades.append(
                        {"symbol": symbol, "event_time": ts, "trade_time": ts, **fields}
                    )
            metrics = {"total_quantity": math.exp(log_volume), "average_price": price}
            points.append(
                {"symbol": symbol, "point_time": to_utc_datetime(minute_ms), **metrics}
            )
    for invalid_value in INVALID_NUMBERS:
        trades += [
            rng.choice(trades) | {name: invalid_value} for name in ("price", "quantity")
        ]
        points.append(rng.choice(points) | {"total_quantity": invalid_value})
    trades += [rng.choice(trades) | {name: None} for name in trades[0]]
    trades = [row | {"receipt_id": receipt_id} for receipt_id, row in enumerate(trades)]
    return {
        "trades": trades + rng.sample(trades, 50),
        "series_points": [
            row | {"write_id": write_id, "measurement": "trades_summary"}
            for write_id, row in enumerate(points)
        ],
    }


@pytest.fixture(params=["planted", "sf0.01", "sf0.1"])
def realistic_dir(request, tmp_path):
    if request.param == "planted":
        return write_tables(tmp_path, **generate_synthetic_market())
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def training_cutoff_sql(source: str) -> str:
    return f"""(SELECT minute_ms FROM (SELECT DISTINCT minute_ms FROM {source})
                QUALIFY row_number() OVER (ORDER BY minute_ms) = count(*) OVER () * 4 // 5 + 1)"""


def check_and_join_expected(
    result_df, expected, columns: list[str], keys: list[str]
) -> pd.DataFrame:
    """Assert that ``columns`` match, then join the other result columns to the expected rows."""
    assert_rows(result_df.select(columns), expected.select(columns))
    result_pdf = result_df.toArrow().to_pandas().sort_values(keys, ignore_index=True)
    expected_pdf = expected.to_pandas().sort_values(keys, ignore_index=True)
    return expected_pdf.join(result_pdf.drop(columns=columns))


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


@pytest.mark.parametrize(
    "n_minutes, n_training", [(1, 0), (4, 3), (5, 4), (7, 5), (4_000, 3_200)]
)
def test_training_cutoff_counts_distinct_minutes(spark, n_minutes, n_training):
    minutes_df = spark.range(3 * n_minutes).withColumn(
        "minute_ms", col("id") % n_minutes * 60_000
    )
    assert compute_training_cutoff(minutes_df) == n_training * 60_000


def test_volume_forecast_rmse_matches_or_beats_baselines(spark, realistic_dir):
    query = f"""
        WITH {sql.PRICE_SERIES},
        minutes AS (SELECT symbol, point_us // 60000000 * 60000 AS minute_ms,
                           ln(sum(total_quantity)) AS actual FROM points GROUP BY ALL),
        split AS (SELECT *, minute_ms < {training_cutoff_sql("minutes")} AS is_training FROM minutes)
        SELECT symbol, epoch_ms(minute_ms) AS minute_start, actual,
               avg(actual) FILTER (is_training) OVER (PARTITION BY symbol) AS usual,
               lag(actual) OVER (PARTITION BY symbol ORDER BY minute_ms) AS latest
        FROM split QUALIFY NOT is_training AND usual IS NOT NULL"""
    keys = ["symbol", "minute_start"]
    result_df = learning.volume_forecast(spark, realistic_dir)
    pdf = check_and_join_expected(
        result_df, run_sql(realistic_dir, query), [*keys, "actual"], keys
    )
    model_rmse, *baseline_rmses = (
        np.sqrt(np.mean((forecast - pdf.actual).to_numpy() ** 2))
        for forecast in (
            pdf.predicted,
            pdf.usual,
            pdf.latest,
            (pdf.usual + pdf.latest) / 2,
        )
    )
    assert model_rmse <= 1.02 * min(baseline_rmses)


def test_direction_model_auc_matches_or_beats_lagged_buy_share(spark, realistic_dir):
    query = f"""
        WITH {sql.MINUTE_RETURNS},
        flow AS (SELECT symbol, minute_ms + 60000 AS minute_ms,
                        avg((is_buyer_market IS FALSE)::INT) AS last_share FROM used GROUP BY ALL)
        SELECT symbol, minute_ms, r > 0 AS went_up, last_share
        FROM minute_returns JOIN flow USING (symbol, minute_ms)
        WHERE r <> 0 AND minute_ms >= {training_cutoff_sql("used")}"""
    keys = ["symbol", "minute_ms"]
    result_df = learning.price_direction_model(spark, realistic_dir)
    pdf = check_and_join_expected(
        result_df, run_sql(realistic_dir, query), [*keys, "went_up"], keys
    )
    assert pdf.p_up.between(0, 1).all()
    baseline_auc = roc_auc(pdf.went_up, pdf.last_share)
    assert roc_auc(pdf.went_up, pdf.p_up) >= baseline_auc - 0.02


def test_taker_side_model_beats_tick_rule(spark, realistic_dir):
    query = f"""
        WITH {sql.RECEIPTS},
        changes AS (
            SELECT *,
                   nullif(price - lag(price) OVER (PARTITION BY symbol ORDER BY trade_no), 0) AS d
            FROM receipts)
        SELECT receipt_id, symbol, is_buyer_market,
               (last_value(d IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY trade_no) < 0) IS TRUE
                   AS tick_rule
        FROM changes QUALIFY is_buyer_market IS NULL OR minute_ms >= {training_cutoff_sql("used")}"""
    result_df = learning.taker_side_model(spark, realistic_dir)
    columns = ["receipt_id", "symbol", "is_buyer_market"]
    pdf = check_and_join_expected(
        result_df, run_sql(realistic_dir, query), columns, ["receipt_id"]
    )
    assert pdf.predicted.notna().all()
    labeled = pdf.dropna(subset="is_buyer_market")
    n_correct = {
        name: (labeled[name] == labeled.is_buyer_market).sum()
        for name in labeled.columns[-2:]
    }
    assert n_correct["predicted"] > n_correct["tick_rule"]


def test_forecast_features_have_no_lookahead_leakage(spark, awkward_dir):
    def perturb_future_values(df, time_ms, *columns):
        noise = F.abs(F.hash(*df.columns) % 7) + 2
        return df.withColumns(
            {
                name: when(time_ms >= T0, noise).otherwise(1) * col(name)
                for name in columns
            }
        )

    def select_features_through_cutoff(examples_df):
        return examples_df.where(col("minute_ms") <= T0).drop(
            "went_up", "actual", "log_size"
        )

    trades_df = read_trades(spark, awkward_dir)
    event_time = col("event_time")
    perturbed_df = perturb_future_values(trades_df, event_time, "price", "quantity")
    perturbed_df = perturbed_df.withColumn(
        "is_buyer_market", col("is_buyer_market") != (event_time >= T0)
    )
    assert_rows(
        *(
            select_features_through_cutoff(direction.examples(df))
            for df in (trades_df, perturbed_df)
        )
    )

    points_df = read_price_series(spark, awkward_dir)
    perturbed_df = perturb_future_values(
        points_df, unix_millis("point_time"), "total_quantity"
    )
    assert_rows(
        *(
            select_features_through_cutoff(volume.examples(df))
            for df in (points_df, perturbed_df)
        )
    )


def test_taker_side_features_are_independent_of_labels_and_block_size(
    spark, awkward_dir, many_partitions
):
    trades_df = read_trades(spark, awkward_dir)
    unlabeled_df = trades_df.withColumn("is_buyer_market", lit(None).cast("boolean"))
    assert_rows(
        taker_side.examples(trades_df).drop("is_buyer_market"),
        taker_side.examples(unlabeled_df, block_trades=3).drop("is_buyer_market"),
    )


def test_regime_clusters_are_compact_and_match_nearest_centroid(spark, data_dir):
    query = f"""
        WITH {sql.USABLE_TRADES}
        SELECT symbol, minute_ms, ln(count(*)) AS log_trades,
               ln(max(price) / min(price)) AS log_range,
               avg((is_buyer_market IS FALSE)::INT) AS buy_share
        FROM used GROUP BY ALL"""
    keys = ["symbol", "minute_ms"]
    features = list(regimes.FEATURES)
    result_df = learning.market_regimes(spark, data_dir)
    pdf = check_and_join_expected(
        result_df, run_sql(data_dir, query), keys + features, keys
    )
    scaled = (pdf[features] - pdf[features].mean()) / pdf[features].std(ddof=0)
    centroids = scaled.groupby(pdf.regime).mean()
    assert list(centroids.index) == [0, 1, 2, 3]
    distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == pdf.regime).mean() >= 0.98
    assert (
        distances[pdf.index, pdf.regime].sum() <= 0.6 * (scaled.to_numpy() ** 2).sum()
    )


def assert_first_principal_component(
    loadings: pd.DataFrame, returns: pd.DataFrame
) -> None:
    matrix = returns.pivot(index="minute_ms", columns="symbol", values="log_return")
    matrix = matrix.loc[:, (matrix.count() >= 20) & (matrix.abs().sum() > 0)]
    loadings = loadings.set_index("symbol")
    assert loadings.n_returns.to_dict() == matrix.count().to_dict()
    normalized = matrix.fillna(0) / np.sqrt((matrix**2).sum())
    assert (loadings.loading**2).sum() == pytest.approx(
        1
    ) and loadings.loading.sum() >= 0
    assert ((normalized @ loadings.loading) ** 2).sum() == pytest.approx(
        np.linalg.norm(normalized, 2) ** 2
    )


def test_market_factor_is_top_singular_vector(spark, data_dir):
    query = f"WITH {sql.MINUTE_RETURNS} SELECT *, r AS log_return FROM minute_returns"
    loadings = learning.market_factor(spark, data_dir).toPandas()
    assert_first_principal_component(loadings, run_sql(data_dir, query).to_pandas())


@pytest.mark.parametrize("n_symbols, width", [(1, 24), (2, 24), (130, 24), (12, 1)])
def test_factor_converges_on_pure_noise_across_dimensions(spark, n_symbols, width):
    grid = pd.MultiIndex.from_product([map(str, range(n_symbols)), range(40)])
    returns = grid.to_frame(index=False, name=["symbol", "minute_ms"])
    returns["log_return"] = np.random.default_rng(1).normal(size=len(returns))
    loadings_df = factor.compute_factor_loadings(
        spark.createDataFrame(returns), width=width
    )
    assert_first_principal_component(loadings_df.toPandas(), returns)


def test_factor_converges_with_broadcast_disabled(spark, configure):
    configure(BROADCAST_LIMIT_SETTING, 0)
    rng = np.random.default_rng(2)
    log_returns = np.outer([1, 2, -1, 3], rng.normal(size=30)) + rng.normal(
        0, 0.2, size=(4, 30)
    )
    grid = pd.MultiIndex.from_product([list("ABCD"), range(30)])
    returns = grid.to_frame(index=False, name=["symbol", "minute_ms"])
    returns = returns.assign(log_return=log_returns.ravel()).drop(index=[3, 40])
    assert_first_principal_component(
        factor.compute_factor_loadings(spark.createDataFrame(returns)).toPandas(),
        returns,
    )


def test_dominant_factor_is_found_with_small_eigengap_and_mixed_signs(spark):
    log_returns = np.random.default_rng(3).normal(size=30)
    same_sign_rows = [
        (f"T{n}", minute, log_returns[minute])
        for n in range(200)
        for minute in range(30)
    ]
    mixed_sign_rows = [
        (f"O{n}", 30 + m, (-1) ** n * log_returns[m])
        for n in range(201)
        for m in range(30)
    ]
    returns = pd.DataFrame(
        same_sign_rows + mixed_sign_rows, columns=["symbol", "minute_ms", "log_return"]
    )
    assert_first_principal_component(
        factor.compute_factor_loadings(spark.createDataFrame(returns)).toPandas(),
        returns,
    )
    with pytest.raises(RuntimeError, match="not converged"):
        factor.compute_factor_loadings(spark.createDataFrame(returns), max_passes=1)


def test_models_warn_on_poor_fit(spark, tmp_path, empty_dir):
    with pytest.warns(PoorFitWarning, match="too few"):
        learning.volume_forecast(spark, empty_dir)
    noise_df = (
        spark.range(500).select([randn(n) for n in range(3)]).toDF(*regimes.FEATURES)
    )
    with pytest.warns(PoorFitWarning, match="of the variance"):
        regimes.fit(noise_df, f"{tmp_path}/model", k=2, max_starts=1)


def reference_garch(returns: list[float], alpha: np.ndarray, beta: np.ndarray):
    target_variance = np.mean(np.square(returns))
    variance = np.full_like(alpha, target_variance)
    loss = 0
    for r in returns:
        loss = loss + np.log(variance) + r * r / variance
        variance = (
            target_variance * (1 - alpha - beta) + alpha * r * r + beta * variance
        )
    return loss / len(returns), variance


@pytest.mark.parametrize("block_us", [garch.BLOCK_US, 600_000_000])
def test_garch_fit_matches_or_beats_grid_search(spark, data_dir, block_us):
    query = f"""
        WITH {sql.POINT_RETURNS} SELECT symbol, list(r ORDER BY point_us) FROM point_returns
        GROUP BY symbol HAVING count(*) >= 20 AND avg(r * r) > 1e-20"""
    returns_by_symbol = dict(collect_rows(run_sql(data_dir, query)))
    fits = collect_rows(
        garch.forecast_volatility(read_price_series(spark, data_dir), block_us=block_us)
    )
    assert {fit[0]: fit[1] for fit in fits} == {
        key: len(value) for key, value in returns_by_symbol.items()
    }
    grid = [(a / 20, b / 20) for a in range(20) for b in range(20 - a)]
    for symbol, _, alpha, beta, next_variance in fits:
        alphas, betas = np.array([(alpha, beta), *grid]).T
        losses, variances = reference_garch(returns_by_symbol[symbol], alphas, betas)
        assert alpha >= 0 and beta >= 0 and alpha + beta <= 0.999
        assert losses[0] <= losses.min() + 1e-9
        assert next_variance == pytest.approx(variances[0], rel=1e-9, abs=0)


@pytest.mark.parametrize("n_minutes", [1, 30])
def test_models_handle_single_symbol_with_constant_labels(spark, tmp_path, n_minutes):
    fields = {"symbol": "A", "quantity": 1}
    trades = [
        fields | {"receipt_id": n, "event_time": T0 + 60_000 * n, "price": n + 1}
        for n in range(n_minutes)
    ]
    points_df = table(spark, "trades", trades).select(
        col("receipt_id").alias("write_id"),
        lit("trades_summary").alias("measurement"),
        "symbol",
        timestamp_millis("event_time").alias("point_time"),
        col("quantity").alias("total_quantity"),
        col("price").alias("average_price"),
    )
    data_dir = write_tables(
        tmp_path, trades=trades, series_points=points_df.toArrow().to_pylist()
    )
    assert {
        row.regime for row in learning.market_regimes(spark, data_dir).collect()
    } == {0}
    side_predictions = learning.taker_side_model(spark, data_dir).collect()
    assert {row.predicted for row in side_predictions} == {False}
    assert all(
        row.p_up > 0.9
        for row in learning.price_direction_model(spark, data_dir).collect()
    )
    assert all(
        row.predicted == 0
        for row in learning.volume_forecast(spark, data_dir).collect()
    )
