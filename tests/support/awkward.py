"""Generate edge-case input tables. All data, including the corrupted text, is synthetic."""

import datetime
import math
import random
from collections.abc import Iterator
from pathlib import Path

from tests.support.tables import timestamp_at, day, write

N_DAYS = 500
NON_FINITE = (None, math.nan, math.inf, -math.inf)
# Two of these sort differently by code point than by UTF-16 code unit.
EDGE_CASE_TICKERS = ("zzmarket", " PAD ", "", "Ａ", "\U0001f4c8")
STEADY_TICKERS = ("ZZMARKET", "ZZTECH", "ZZBOND", *EDGE_CASE_TICKERS)
TICKERS = (
    *STEADY_TICKERS,
    "FLAT",
    "CRASH",
    "HOLES",
    "THIN",
    "HALTED",
    "LATE",
    "GONE",
    "ONCE",
    "BLANK",
)

DOWNLOADS = (
    "﻿Date,Open,High,Low,Close,Adj Close,Volume\r\n2023-01-03,1,2.5,-0.5,2,1.9,1200.0\r\n",
    "Price,Close,Volume\nTicker,A,A\nDate,,\n2023-01-03 00:00:00+09:00,5,7\n\n2023-01-03,5,7",
    "index,Volume,Close,Close\n2023-01-04,12.5,1,2\n2023-02-30,1,1,1\n2023-01-05,1,1\n",
    "date,Close,Volume\n2023-01-04,1e3,9223372036854775808\n2023-01-05,.5,9223372036854775807",
    "Date,close,Open,Low,High,Volume\n2023-01-04x,1,NaN, 2,3.,-007\n2023-1-05,1,1,1,1,1\n",
    "Close,Open,Volume\n2023-01-04,+1,5\r",
    "2023-01-02\n2023-01-03\n2023-01-04,1",
    "Date,Close\n",
    "<html>Too many requests</html>",
    "",
    None,
)


def write_input_tables(output_dir: Path, seed: int = 0) -> str:
    """Write all input tables, with their rows in random order."""
    rng = random.Random(seed)
    bars = list(_generate_daily_bars(rng))
    tables = {
        "daily_bars": _add_duplicates(rng, bars),
        "vendor_bars": _add_duplicates(rng, list(_generate_vendor_bars(rng, bars))),
        "vendor_files": [
            *(
                (n, f"F{n}", timestamp_at(day(0)), body)
                for n, body in enumerate(DOWNLOADS)
            ),
            *(
                (100 + n, "ZZTECH", timestamp_at(day(n % 2)), body)
                for n, body in enumerate(DOWNLOADS)
            ),
            *(
                (200 - n, "ZZBOND", timestamp_at(day(0)), body)
                for n, body in enumerate(DOWNLOADS)
            ),
        ],
        "universe": [
            (ticker, rng.choice(["equity", "bond", "Equity", "", None]), None)
            for ticker in (
                *TICKERS[:-3],
                *STEADY_TICKERS,
                "NEW",
                "ABSENT",
                "ABSENT",
                "ANCIENT",
                None,
            )
        ],
        "portfolios": list(_generate_portfolios()),
        "target_weights": _add_duplicates(rng, list(_generate_target_weights(rng))),
        "signal_scores": _add_duplicates(rng, list(_generate_signal_scores(rng))),
        "runs": list(_generate_runs()),
        "run_equity": list(_generate_run_equity(rng)),
        "macro_releases": _add_duplicates(rng, list(_generate_macro_releases(rng))),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        write(output_dir / f"{name}.parquet", name, rows)
    return str(output_dir)


def _add_duplicates(rng: random.Random, rows: list) -> list:
    return rows + rng.sample(rows, len(rows) // 10) + rows[:1] * (len(rows) // 2)


def _inject_non_finite(
    rng: random.Random, value: float | None, probability: float
) -> float | None:
    return rng.choice(NON_FINITE) if rng.random() < probability else value


def _generate_daily_bars(rng: random.Random) -> Iterator[tuple]:
    missing_days = {
        "HALTED": range(290, 330),
        "LATE": range(130),
        "GONE": range(380, N_DAYS),
        "ONCE": range(1, N_DAYS),
        "BLANK": range(12, N_DAYS),
        "THIN": set(rng.sample(range(N_DAYS), 150)),
    }
    close_overrides = {
        "FLAT": dict.fromkeys(range(N_DAYS), 100.1),
        "CRASH": {230: 9000.0, 260: 0.0, 261: 0.0, 340: -4.0},
        "HOLES": {
            n: NON_FINITE[n % 4] for n in (*range(8), 250, *range(N_DAYS - 7, N_DAYS))
        },
        "BLANK": dict.fromkeys(range(N_DAYS)),
    }
    for ticker in TICKERS:
        price, volatility = rng.uniform(20, 200), rng.uniform(0.005, 0.03)
        for n in range(N_DAYS):
            price *= math.exp(rng.gauss(0.0004, volatility))
            if n in missing_days.get(ticker, ()) or n % 97 == 50:
                continue
            close = close_overrides.get(ticker, {}).get(n, round(price, 2))
            open_price, high, low = (
                _inject_non_finite(rng, price * x, 0.02) for x in (1, 1.01, 0.99)
            )
            volume = (
                500 if ticker == "FLAT" else rng.choice([None, -1, 0, *range(100, 200)])
            )
            yield ticker, day(n), open_price, high, low, close, (
                None if n % 2 else close
            ), volume


def _generate_vendor_bars(rng: random.Random, bars: list[tuple]) -> Iterator[tuple]:
    suffixes = ("", " 00:00:00+09:00", "T23:30:00-05:00", "?")
    malformed_times = (
        None,
        "",
        "NaT",
        "2023-02-30",
        "2023-1-05",
        " 2023-01-05",
        "0000-01-01",
    )
    boundary_dates = (
        "1970-01-01",
        "2014-12-31",
        "2015-01-01",
        "2023-12-31",
        "2024-01-01",
    )
    rows = [
        ("ZZTECH", bar_time, 5.0, 4.0, 6.0, 7.0, 0.0, -1)
        for bar_time in (*malformed_times, *boundary_dates)
    ]
    rows.append(("ANCIENT", "2010-05-05", 1.0, 1.0, 1.0, 1.0, 1.0, 1))
    for ticker, date, *prices, volume in bars:
        is_recent = date > day(N_DAYS - 60)
        for _ in range(rng.choice([0, 1, 2, 3]) if is_recent else 1):
            revision_factor = (
                rng.choice([1, 1, 1.01]) if is_recent and ticker != "FLAT" else 1
            )
            values = [
                _inject_non_finite(rng, p and p * revision_factor, 0.1 * is_recent)
                for p in prices
            ]
            vendor_ticker = "NEW" if ticker == "HALTED" else ticker
            rows.append(
                (vendor_ticker, f"{date}{rng.choice(suffixes)}", *values, volume)
            )
    for bar_id, row in zip(
        rng.sample(range(-100, len(rows)), len(rows)), rows, strict=True
    ):
        yield bar_id, *row, timestamp_at(
            day(N_DAYS - 5), rng.choice([0, 0.99, 1, 23.5, 170])
        )


def _generate_portfolios() -> Iterator[tuple]:
    configs = [
        (None, None),
        (0.0, 1e3),
        (100.0, 5e4),
        (math.nan, math.inf),
        (20.0, 0.0),
    ]
    configs += [(5.0, -1e3), (50.0, 1e3), (-2.0, 1e4), (5.0, 1e5), (5.0, 1e5)]
    for portfolio_id, (cost_bps, capital) in enumerate(configs):
        yield portfolio_id, None, cost_bps, capital
    yield 99, "without weights", 5.0, 1e5


def _generate_target_weights(rng: random.Random) -> Iterator[tuple]:
    for portfolio_id in (0, 1, 2, 3, 4, 5, 7, 50):
        tickers = rng.sample((*TICKERS, "UNKNOWN"), rng.randint(3, len(TICKERS)))
        start = day(rng.randint(-5, 440))
        stride = rng.choice([1, 3, 7, 30])
        for step in range(rng.randint(10, 40)):
            date = start + datetime.timedelta(days=step * stride)
            for ticker in rng.sample(tickers, rng.randint(1, len(tickers))):
                random_weight = round(rng.gauss(0.1, 0.2), 3)
                weight = rng.choice([0, 0.005, 0.01, 0.25, 0.6, random_weight])
                yield portfolio_id, date, ticker, _inject_non_finite(rng, weight, 0.05)
    # Leverage makes portfolio 6 insolvent, and it keeps trading with negative equity.
    for n in range(255, 470, 5):
        yield 6, day(n), "CRASH", 2.5
        yield 6, day(n), "ZZBOND", -0.5
    yield 8, day(N_DAYS - 1), "ZZTECH", 1.0
    yield from ((9, day(n), "FLAT", 0.0) for n in range(450, 460))


def _generate_signal_scores(rng: random.Random) -> Iterator[tuple]:
    for signal in ("analyst_tone", "crowd_buzz", "quality_grade", "Analyst_Tone"):
        for offset in (-9, *rng.sample(range(690), 25), 11, 12, 13, 720):
            date = day(0) + datetime.timedelta(days=offset)
            levels = rng.choice(
                [[0.1], [-1.0, -2.0], [None], [x / 4 for x in range(-8, 9)]]
            )
            for ticker in rng.choices((*TICKERS, "UNKNOWN"), k=rng.choice([1, 12, 30])):
                published_at = timestamp_at(
                    date, rng.choice([-1, 0, 18, 18, 18, 24, 72, 500])
                )
                yield signal, ticker, date, _inject_non_finite(
                    rng, rng.choice(levels), 0.1
                ), published_at


def _generate_runs() -> Iterator[tuple]:
    names = ("trend", "Trend", "", "007", "a/b=c: 10%", "élan β", "x" * 300)
    capital_overrides = {3: 0.0, 4: -5.0, 5: math.nan, 6: math.inf}
    baseline_overrides = {0: None, 1: 1, 2: 3, 7: 777, 8: 29}
    for run_id in range(30):
        finished_at = None if run_id % 9 == 8 else timestamp_at(day(600), run_id % 2)
        baseline_id = baseline_overrides.get(run_id, 10 + run_id % 3)
        yield run_id, names[run_id % 7], 5.0, capital_overrides.get(
            run_id, 1e3
        ), baseline_id, finished_at, None


def _generate_run_equity(rng: random.Random) -> Iterator[tuple]:
    curve_overrides = {
        11: [1000.0] * 200,
        13: [990.0],
        14: [-5.0, -2.0, 0.0, 3.0, 1.0, 1.0, 3.0, 0.0, -1.0, 4.0, 2.0],
        15: [1000.0] * 200,
        16: [-1.0, -2.0],
    }
    for run_id in range(29):
        equity, curve = 1000.0, []
        for _ in range(rng.randint(40, 300)):
            equity *= rng.choice([1, math.exp(rng.gauss(0, 0.02))])
            curve.append(_inject_non_finite(rng, round(equity, 1), 0.02))
        start = rng.randint(0, 150)
        for n, value in enumerate(curve_overrides.get(run_id, curve)):
            gap_days = 140 if run_id == 20 and n > 70 else 0
            yield run_id, day(start + n + gap_days), value, _inject_non_finite(
                rng, rng.random(), 0.01
            )


def _generate_macro_releases(rng: random.Random) -> Iterator[tuple]:
    for series in (
        "price_index",
        "jobless_rate",
        "output_growth",
        "credit_spread",
        "other",
    ):
        for month in rng.choices(range(1, 24), k=40):
            period = datetime.date(2022 + month // 12, month % 12 + 1, 1)
            released_at = timestamp_at(period, 24 * rng.choice([35, 35, 35.5, 120]))
            yield series, period, released_at, _inject_non_finite(
                rng, round(rng.gauss(0, 3), 1), 0.1
            )
