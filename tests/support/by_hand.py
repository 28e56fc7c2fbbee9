"""Simple, unoptimized reference implementations of the library's distributed computations."""

import numpy as np
import pandas as pd

from closebook.queries.common_sql import BY_TICKER, FEATURES, log_return_sql
from closebook.schemas import FEATURE_COLUMNS
from tests.support.compare import run_sql


def reference_backtest(
    prices: pd.DataFrame,
    weights: pd.DataFrame,
    cost_bps: float = 5,
    capital: float = 1e5,
    every_day: bool = False,
) -> pd.DataFrame:
    """Backtest a date-by-ticker weight matrix one day at a time, tracking cash and shares.

    With ``every_day``, holdings are also marked to market between and after the rebalance dates.
    """
    dates = prices.loc[weights.index[0] :].index if every_day else weights.index
    quotes = prices.ffill().reindex(dates, method="ffill").fillna(0).to_numpy()
    targets = weights.reindex(index=dates, columns=prices.columns).fillna(0).to_numpy()
    cash = capital
    shares = np.zeros(prices.shape[1])
    rows = []
    for price, weight, is_rebalance in zip(
        quotes, targets, dates.isin(weights.index), strict=True
    ):
        value = cash + shares @ price
        target_shares = shares
        if is_rebalance:
            target_shares = np.divide(
                weight * value, price, out=np.zeros_like(shares), where=price > 0
            )
        traded_notional = np.abs((target_shares - shares) * price).sum()
        equity = value - traded_notional * cost_bps / 1e4
        cash = equity - target_shares @ price
        shares = target_shares
        exposure = shares @ price / equity if equity > 0 else np.nan
        rows.append((equity, traded_notional / value if value > 0 else 0, exposure))
    ledger = pd.DataFrame(rows, dates, ["equity", "turnover", "exposure"])
    return ledger.assign(net_ret=ledger.equity.pct_change().fillna(0))


def reference_equal_weight_backtest(
    panel: pd.DataFrame, is_selected: pd.Series, start: pd.Timestamp
) -> pd.DataFrame:
    """Backtest an equal-weight portfolio of each date's selected tickers, beginning at ``start``."""
    weight = is_selected / is_selected.groupby(panel.date).transform("sum")
    long_df = panel.assign(weight=weight)
    wide_df = long_df.pivot(index="date", columns="ticker", values=["close", "weight"])
    return reference_backtest(wide_df["close"], wide_df["weight"].loc[start:])


def sharpe(returns: pd.Series) -> float:
    """Return the annualized Sharpe ratio, or 0 if the returns are constant."""
    return (
        np.sqrt(252) * returns.mean() / returns.std() if returns.nunique() > 1 else 0.0
    )


def build_labelled_panel(data_dir: str) -> pd.DataFrame:
    """Return all bars with features, label, quarter and ``is_sample``, computed using DuckDB."""
    query = f"""
        SELECT *, {log_return_sql(-5, 0)} AS label, lead(date, 5) OVER ({BY_TICKER}) AS label_end,
               date_trunc('quarter', date)::DATE AS quarter
        FROM {FEATURES} ORDER BY ticker, date"""
    panel = run_sql(data_dir, query).to_pandas(date_as_object=False)
    return panel.assign(is_sample=panel[list(FEATURE_COLUMNS)].notna().all(axis=1))


def reference_ridge_forecasts(
    panel: pd.DataFrame,
    features=FEATURE_COLUMNS,
    penalty: float = 0.1,
    months: int | None = None,
) -> pd.DataFrame:
    """Predict each quarter with a ridge model fitted by least squares on earlier samples."""
    panel = panel.assign(prediction=np.nan, n_train=0, mean_label=np.nan)
    samples = panel[panel.is_sample]
    for quarter, test in samples.groupby("quarter"):
        train = samples[samples.label.notna() & (samples.label_end < quarter)]
        if months:
            train = train[train.date >= quarter - pd.DateOffset(months=months)]
        if len(train) < 100:
            continue
        predictors = [name for name in features if train[name].nunique() > 1]
        mean = train[predictors].mean()
        std = train[predictors].std(ddof=0)
        intercept = train.label.mean()
        shrinkage = np.sqrt(penalty * len(train)) * np.eye(len(predictors))
        design = np.vstack([(train[predictors] - mean) / std, shrinkage])
        coefs = np.linalg.lstsq(
            design, np.append(train.label - intercept, [0] * len(predictors))
        )[0]
        panel.loc[test.index, "prediction"] = (
            intercept + ((test[predictors] - mean) / std) @ coefs
        )
        panel.loc[test.index, ["n_train", "mean_label"]] = len(train), intercept
    return panel
