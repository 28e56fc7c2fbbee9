"""Config-driven pipeline from vendor deliveries to summary metrics, restartable at every stage."""

import datetime
import hashlib
import json
import logging
from collections.abc import Sequence
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import aggregate, expr, lit, map_values

from closebook.operators.curves import HEADLINE_METRICS, summarize_runs
from closebook.operators.deliveries import HISTORY_END, HISTORY_START
from closebook.operators.ledger import DEFAULT_CAPITAL, DEFAULT_COST_BPS
from closebook.operators.quality import profile_by_key
from closebook.operators.strategies import get_strategy
from closebook.plans.backtests import run_strategies
from closebook.plans.features import store_features
from closebook.plans.ingestion import ingest, ingest_download_panel
from closebook.sources.exports import export
from closebook.sources.files import Location
from closebook.sources.inputs import read_with_schema
from closebook.sources.results import ResultStore
from closebook.sources.table import Table

log = logging.getLogger(__name__)

SUMMARY_METRICS = (
    *("n_days", "first_date", "last_date", "final_equity"),
    *HEADLINE_METRICS,
    "max_drawdown_pct",
)

_SPAN_COLUMNS = ("first_date", "last_date")


@dataclass(frozen=True)
class ResearchConfig:
    """Inputs, backtest settings and output location for a research run.

    The universe is either a list of ``tickers`` or a table at ``universe_path``. The date range is
    ``[start_date, end_date)``. ``landing_path`` contains vendor bars as Parquet or, if
    ``landing_format`` is ``csv``, downloads named ``<ticker>.csv``.
    """

    landing_path: str
    output_dir: str
    tickers: Sequence[str] = ()
    universe_path: str | None = None
    start_date: datetime.date = HISTORY_START
    end_date: datetime.date = HISTORY_END
    strategies: Sequence[str] = ("trend", "equal_weight")
    cost_bps: float = DEFAULT_COST_BPS
    capital: float = DEFAULT_CAPITAL
    schedule: str = "daily"
    landing_format: str = "parquet"

    def __post_init__(self) -> None:
        if bool(self.tickers) == bool(self.universe_path):
            raise ValueError("Give either tickers or universe_path.")
        if self.landing_format not in ("parquet", "csv"):
            raise ValueError("The landing_format is either parquet or csv.")
        for name in self.strategies:
            get_strategy(name)

    @classmethod
    def from_file(cls, path: str | Path) -> "ResearchConfig":
        """Load the config from a JSON file, or a YAML file if PyYAML is installed."""
        text = Path(path).read_text(encoding="utf-8")
        if Path(path).suffix == ".json":
            settings = json.loads(text)
        else:
            import yaml

            settings = yaml.safe_load(text)
        for name in settings.keys() & {"start_date", "end_date"}:
            settings[name] = datetime.date.fromisoformat(str(settings[name]))
        return cls(**settings)


class ResearchRun:
    """The pipeline for one configuration. Each stage reads the previous stage's stored output.

    A stage tags its output with a digest of its settings and input. :meth:`run` skips stages
    whose stored tag matches the current digest.
    """

    def __init__(self, spark: SparkSession, config: ResearchConfig):
        self.spark = spark
        self.config = config
        self.panel = Table(spark, f"{config.output_dir}/panel", made_by="ingestion")
        self.features = Table(
            spark, f"{config.output_dir}/features", made_by="features"
        )
        self.results = ResultStore(spark, f"{config.output_dir}/results")

    def ingest(self) -> None:
        """Build and store the clean panel for the configured universe."""
        config = self.config
        universe = config.tickers or read_with_schema(
            self.spark, config.universe_path, "universe"
        )
        source_args = (self.spark, config.landing_path, universe)
        options = (config.start_date, config.end_date, self._panel_tag())
        if config.landing_format == "csv":
            ingest_download_panel(*source_args, config.output_dir, *options)
        else:
            ingest(*source_args, self.panel.path, *options)

    def build_features(self) -> None:
        """Compute and write features from the stored panel."""
        store_features(
            self.spark, self.panel.path, self.features.path, tag=self._features_tag()
        )

    def backtest(self) -> None:
        """Backtest each strategy on the stored features and write its daily results."""
        paths = (self.features.path, self.results.table.path)
        run_strategies(
            self.spark, *paths, **self._backtest_options(), tag=self._results_tag()
        )

    def summary(self) -> DataFrame:
        """Return one row of metrics per strategy from the stored results."""
        results = self.results.read(*self.config.strategies)
        return summarize_runs(results, ["strategy"], SUMMARY_METRICS)

    def export(self) -> DataFrame:
        """Export panel, features and results as plain Parquet, and return their manifest.

        All four are written to ``output_dir/export``, with results partitioned by strategy. The
        manifest has exported row counts for each ``member`` (a ticker or a strategy) and also
        lists the tickers skipped during ingestion.
        """
        export_dir = f"{self.config.output_dir}/export"
        strategies = self.config.strategies
        skipped = self.panel.report("tickers").read().where("is_skipped")
        manifest = skipped.selectExpr(
            "'skipped' AS dataset",
            "ticker AS member",
            "0L AS n_rows",
            *_SPAN_COLUMNS,
            "0L AS n_missing",
        )
        n_missing = aggregate(
            map_values("n_missing"), expr("0L"), lambda acc, n: acc + n
        )
        for name, df, key_col, partition_cols in (
            ("panel", self.panel.read(), "ticker", []),
            ("features", self.features.read(), "ticker", []),
            ("results", self.results.read(*strategies), "strategy", ["strategy"]),
        ):
            profile = profile_by_key(
                export(df, export_dir, name, partition_cols), key_col
            )
            profile = profile.select(
                lit(name), key_col, "n_rows", *_SPAN_COLUMNS, n_missing
            )
            manifest = manifest.union(profile)
        return export(manifest, export_dir, "manifest")

    def run(self) -> DataFrame:
        """Run any incomplete or stale stages, and return the summary."""
        stages = (
            (self.ingest, self.panel, self._panel_tag),
            (self.build_features, self.features, self._features_tag),
            (self.backtest, self.results.table, self._results_tag),
        )
        for stage, output, compute_tag in stages:
            if output.tag() == compute_tag():
                log.info("Reusing %s", output.path)
            else:
                stage()
        return self.summary()

    def _backtest_options(self) -> dict:
        names = ("strategies", "cost_bps", "capital", "schedule")
        return {name: getattr(self.config, name) for name in names}

    def _panel_tag(self) -> str:
        config = self.config
        paths = filter(None, (config.landing_path, config.universe_path))
        input_signatures = {
            path: Location(self.spark, path).signature() for path in paths
        }
        date_range = (config.start_date, config.end_date)
        return _digest(
            input_signatures, config.landing_format, config.tickers, date_range
        )

    def _features_tag(self) -> str:
        return _digest(self.panel.tag(), self.panel.versions())

    def _results_tag(self) -> str:
        return _digest(
            self.features.tag(), self.features.versions(), self._backtest_options()
        )


def _digest(*parts: object) -> str:
    return hashlib.sha256(json.dumps(parts, default=str).encode()).hexdigest()
