"""Tests for backtest jobs: persisted results, resumed backtests and restartable research runs."""

import dataclasses
import json
import logging

import pytest
from pyspark.sql.functions import lit

from closebook import cli
from closebook.errors import MissingInputError
from closebook.operators.curves import HEADLINE_METRICS
from closebook.operators.features import with_features
from closebook.operators.strategies import STRATEGIES, equal_weight, trend_following
from closebook.plans import research
from closebook.plans.backtests import resume_portfolios, run_strategies
from closebook.plans.research import ResearchConfig, ResearchRun
from closebook.queries.backtests_sql import VOLATILITY_TARGETED_RESULTS
from closebook.queries.common import create_feature_table
from closebook.queries.portfolios_sql import UNINTERRUPTED_RESULTS
from closebook.sources.inputs import load
from closebook.sources.results import ResultStore
from closebook.sources.table import Table
from tests.support.compare import assert_same_rows, collect_column, run_sql
from tests.support.tables import closes, day, make_vendor_bar, write


def test_baseline_strategies_weight_selected_tickers_equally(spark):
    panel = closes(spark, A=[1.1], B=[1.0], C=[0.9], D=[None])
    ratios = panel.withColumnRenamed("close", "sma_ratio_20_200")
    assert collect_column(equal_weight(ratios), "target_weight", "ticker") == [
        1 / 3,
        1 / 3,
        1 / 3,
        0,
    ]
    assert collect_column(trend_following(ratios), "target_weight", "ticker") == [
        1,
        0,
        0,
        0,
    ]


def test_constant_price_is_never_bullish(spark):
    signals = trend_following(with_features(closes(spark, A=[100.1] * 205))).toPandas()
    assert (signals.is_eligible.sum(), signals.is_bullish.sum()) == (5, 0)


def test_backtest_raises_on_unknown_strategy_or_missing_features(spark, tmp_path):
    paths = (str(tmp_path / "features"), str(tmp_path / "results"))
    with pytest.raises(ValueError, match="Unknown strategy"):
        run_strategies(spark, *paths, "astrology")
    with pytest.raises(MissingInputError, match="features stage"):
        run_strategies(spark, *paths)


def test_runs_all_strategies_and_overwrites_only_rerun_strategy(
    spark, awkward_dir, tmp_path, caplog
):
    features_path = create_feature_table(spark, awkward_dir)
    store = ResultStore(spark, str(tmp_path))
    first_run = run_strategies(
        spark, features_path, str(tmp_path), list(STRATEGIES)
    ).daily
    expected = run_sql(awkward_dir, VOLATILITY_TARGETED_RESULTS).drop_columns(
        "realized_volatility"
    )
    assert_same_rows(
        store.read("volatility_targeted").select(*expected.column_names), expected
    )

    cash_only = {"trend": lambda df: df.withColumn("target_weight", lit(0.0))}
    with caplog.at_level(logging.INFO, "closebook"):
        run_strategies(spark, features_path, str(tmp_path), cash_only, capital=7)
    assert "'sharpe': 0.0" in caplog.text
    assert set(collect_column(store.read("trend"), "equity")) == {7}
    assert_same_rows(
        store.read().where("strategy != 'trend'"),
        first_run.where("strategy != 'trend'"),
    )


def test_resumed_backtest_matches_uninterrupted_run(
    spark, awkward_dir, tmp_path, monkeypatch
):
    inputs = [
        load(spark, awkward_dir, n)
        for n in ("portfolios", "target_weights", "daily_bars")
    ]
    resume_portfolios(*inputs, str(tmp_path), through=day(262))

    def fail_on_state_upsert(table, df, original_upsert=Table.upsert):
        if table.path.endswith("state"):
            raise InterruptedError
        return original_upsert(table, df)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "upsert", fail_on_state_upsert)
        resume_portfolios(*inputs, str(tmp_path), through=day(400))

    expected = run_sql(awkward_dir, UNINTERRUPTED_RESULTS).drop_columns("is_resumed")
    for _ in range(2):
        assert_same_rows(
            resume_portfolios(*inputs, str(tmp_path)).drop("is_resumed"), expected
        )


@pytest.fixture
def config(tmp_path):
    rows = [make_vendor_bar(n, "A", n, 10.0 + n) for n in range(210)]
    write(tmp_path / "landing" / "first.parquet", "vendor_bars", rows)
    return ResearchConfig(
        str(tmp_path / "landing"), str(tmp_path / "out"), tickers=["A"]
    )


def test_completed_stages_are_reused_until_inputs_change(
    spark, config, tmp_path, monkeypatch
):
    def raise_interrupted(*_, **__):
        raise InterruptedError

    def get_latest_versions():
        return [
            table.versions()[-1][7]
            for table in (job.panel, job.features, job.results.table)
        ]

    job = ResearchRun(spark, config)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(research, "run_strategies", raise_interrupted)
        job.run()
    result = ResearchRun(spark, config).run()
    assert_same_rows(ResearchRun(spark, config).run(), result)
    assert get_latest_versions() == ["1", "1", "1"]

    ResearchRun(spark, dataclasses.replace(config, cost_bps=20.0)).run()
    assert get_latest_versions() == ["1", "1", "2"]

    write(
        tmp_path / "landing" / "second.parquet",
        "vendor_bars",
        [make_vendor_bar(999, "A", 210, 1.0)],
    )
    assert collect_column(job.run(), "n_days", "strategy") == [211, 211]
    assert get_latest_versions() == ["2", "2", "3"]


def test_reports_are_written_when_logging_is_disabled(spark, config, caplog):
    caplog.set_level(logging.CRITICAL, "closebook")
    job = ResearchRun(spark, dataclasses.replace(config, tickers=["A", "B", "C"]))
    metrics = job.run().select("strategy", *HEADLINE_METRICS)
    assert collect_column(
        job.panel.report("tickers").read(), "is_skipped", "ticker"
    ) == [False, True, True]
    assert job.panel.report("summary").read().first()[:5] == (
        1,
        2,
        day(0),
        day(209),
        210,
    )
    assert job.features.report("size").read().collect() == [(210, 13)]
    assert_same_rows(job.results.table.report("metrics").read(), metrics)


def test_cli_runs_individual_stages(
    spark, config, tmp_path, capsys, caplog, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    caplog.set_level(logging.INFO, "closebook")
    path = tmp_path / "study.json"
    path.write_text(json.dumps(dataclasses.asdict(config), default=str))
    options = ["--config", str(path), "--strategy", "trend", "--capital", "500"]

    assert cli.main(["backtest", *options]) == 1
    assert "Run the features stage first" in capsys.readouterr().err
    for stage in ("ingest", "features", "backtest", "summary"):
        assert cli.main([stage, *options]) == 0
    assert "final_equity     | 521.1" in capsys.readouterr().out


def test_cli_runs_query(spark, awkward_dir, tmp_path, caplog, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    caplog.set_level(logging.INFO, "closebook")
    output = str(tmp_path / "rows")
    assert (
        cli.main(
            ["query", "missing_tickers", "--data", awkward_dir, "--output", output]
        )
        == 0
    )
    assert dict(spark.read.parquet(output).collect()) == {
        "ABSENT": 2,
        "ANCIENT": 1,
        "HALTED": 1,
    }


def test_config_loads_from_yaml_and_requires_tickers_or_universe_path(tmp_path):
    pytest.importorskip("yaml")
    path = tmp_path / "study.yaml"
    path.write_text(
        "landing_path: in\noutput_dir: out\ntickers: [A]\nstart_date: 2022-01-03\n"
    )
    assert ResearchConfig.from_file(path) == ResearchConfig(
        "in", "out", ["A"], start_date=day(0)
    )
    with pytest.raises(ValueError, match="tickers or universe_path"):
        ResearchConfig("in", "out")
