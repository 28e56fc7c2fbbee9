"""Point-in-time versions of the clean panel as of each month end, for reproducing past studies."""

import datetime
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    isnull,
    lag,
    lead,
    lit,
    struct,
    to_date,
    trunc,
)

from closebook.functions.rolling import history
from closebook.operators import deliveries
from closebook.operators.joins import force_shuffle_join
from closebook.operators.keys import get_latest_rows
from closebook.operators.panel import fill_short_gaps, nullify_non_finite
from closebook.plans.ingestion import as_universe
from closebook.schemas import BAR_COLUMNS, BAR_KEY, VALUE_COLUMNS
from closebook.sources.files import Location
from closebook.sources.layouts import Buckets
from closebook.sources.scratch import materialize, materialize_with_layout
from closebook.sources.table import Table

_SNAPSHOT_SCHEMA = (
    "version_month date, ticker string, n_rows bigint, n_missing_closes bigint, last_date date, "
    "n_added bigint, n_revised bigint, first_changed_date date"
)


class PanelVersions:
    """A directory containing one complete, immutable panel per month.

    Any date in a month identifies it. :meth:`path` works with every job that takes a panel path.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def path(self, month: datetime.date) -> str:
        """Return the path of the panel for ``month``."""
        return f"{self.folder}/{month.isoformat()[:7]}"

    def months(self) -> list[datetime.date]:
        """Return the first day of each published month, in ascending order."""
        names = Location(self.spark, self.folder).names_descending(
            "[0-9]" * 4 + "-[01][0-9]"
        )
        candidate_months = (datetime.date.fromisoformat(f"{name}-01") for name in names)
        return sorted(
            month for month in candidate_months if self._table(month).exists()
        )

    def read(self, month: datetime.date) -> DataFrame:
        """Read the panel as of the end of ``month``."""
        return self._table(month).read()

    def snapshots(self) -> DataFrame:
        """Return total, added and revised bar counts for each ticker and version."""
        stored = [
            self._table(month).report("snapshot").read() for month in self.months()
        ]
        return reduce(
            DataFrame.union,
            stored or [self.spark.createDataFrame([], _SNAPSHOT_SCHEMA)],
        )

    def publish(
        self,
        vendor_bars: DataFrame,
        universe: DataFrame | Sequence[str],
        start: datetime.date = deliveries.HISTORY_START,
        end: datetime.date = deliveries.HISTORY_END,
        through: datetime.date = datetime.date.max,
    ) -> list[datetime.date]:
        """Publish a version for each month with deliveries after the last published month.

        Each version matches what ingestion would produce from the rows fetched by month end, and
        may be empty. Versions are immutable, so ``through`` should be the last completed month.
        Late-arriving rows are included in the next version. Returns the newly published months;
        an interrupted job resumes at the first missing month.
        """
        bars = vendor_bars.withColumn("month", trunc(to_date("fetched_at"), "month"))
        previous = max(self.months(), default=None)
        fetch_months = sorted(bars.agg(collect_set("month")).first()[0])
        pending = [
            month
            for month in fetch_months
            if (previous or datetime.date.min) < month <= through
        ]
        if not pending:
            return pending

        universe = as_universe(self.spark, universe)
        buckets = Buckets.for_tickers(universe)
        filtered = deliveries.filter_to_universe(
            deliveries.filter_by_date_range(bars, start, end), universe
        )
        revisions = materialize_with_layout(
            buckets,
            _forward_fill_revisions(
                _get_monthly_revisions(filtered, buckets), pending, buckets
            ),
        )
        later_snapshots = (
            materialize(_build_snapshots(revisions, pending[1:]))
            if pending[1:]
            else None
        )
        for month in pending:
            is_current = (col("month") <= month) & (col("replaced_in") > month)
            panel = revisions.where(is_current).select(*BAR_COLUMNS)
            # Late rows may have arrived since the last run, so diff against that run's stored panel.
            snapshot = (
                None
                if month == pending[0]
                else later_snapshots.where(col("version_month") == month)
            )
            self._store(panel, buckets, month, previous, snapshot)
            previous = month
        return pending

    def _store(
        self,
        panel: DataFrame,
        buckets: Buckets,
        month: datetime.date,
        previous: datetime.date | None,
        snapshot: DataFrame | None,
    ) -> None:
        """Write a version, committing it only after its snapshot is written.

        If ``snapshot`` is ``None``, it is computed by diffing against the ``previous`` version.
        """
        table = Table(self.spark, self.path(month), layout=buckets)

        def compute_snapshot(staged: DataFrame) -> DataFrame:
            changes = _count_changes(
                staged, self.read(previous) if previous else staged.limit(0)
            )
            return changes.select(lit(month).alias("version_month"), "*")

        def write_snapshot(staged: DataFrame) -> None:
            table.report("snapshot").overwrite(
                compute_snapshot(staged) if snapshot is None else snapshot
            )

        table.overwrite(panel, check=write_snapshot)

    def _table(self, month: datetime.date) -> Table:
        return Table(self.spark, self.path(month), made_by="publishing")


def _get_monthly_revisions(bars: DataFrame, buckets: Buckets) -> DataFrame:
    """Return each bar's latest delivery per month, valid over ``[month, replaced_in)``."""
    latest_bars = get_latest_rows(
        bars.drop("bar_time"), [*BAR_KEY, "month"], deliveries.VERSION_ORDER
    )
    valid_to = lead("month").over(Window.partitionBy(*BAR_KEY).orderBy("month"))
    return buckets.partition(nullify_non_finite(latest_bars)).select(
        *BAR_COLUMNS,
        "month",
        coalesce(valid_to, lit(datetime.date.max)).alias("replaced_in"),
    )


def _forward_fill_revisions(
    revisions: DataFrame, months: list[datetime.date], buckets: Buckets
) -> DataFrame:
    """Forward-fill revisions, returning a row for each of the ``months`` that adds or changes a bar.

    The partition count is buckets times months, so task size does not grow with more months.
    """
    versions = _expand_to_versions(
        revisions.repartition(buckets.count * len(months), "ticker"), months
    )
    filled = fill_short_gaps(versions, along=history("ticker", "version_month"))
    bar_window = Window.partitionBy(*BAR_KEY).orderBy("version_month")
    values = struct(*VALUE_COLUMNS)
    valid_to = lead("version_month").over(bar_window)
    return (
        filled.withColumn("earlier", lag(values).over(bar_window))
        .where(~values.eqNullSafe(col("earlier")))
        .select(
            *BAR_COLUMNS,
            col("version_month").alias("month"),
            coalesce(valid_to, lit(datetime.date.max)).alias("replaced_in"),
            isnull("earlier").alias("is_first"),
        )
    )


def _expand_to_versions(revisions: DataFrame, months: list[datetime.date]) -> DataFrame:
    """Explode each revision into one row per ``version_month`` in ``months`` where it is valid."""
    exploded = revisions.withColumn("version_month", explode(lit(months)))
    return exploded.where("month <= version_month AND version_month < replaced_in")


def _build_snapshots(revisions: DataFrame, months: list[datetime.date]) -> DataFrame:
    """Build snapshots for all ``months`` in one pass over the forward-filled revisions."""
    df = _expand_to_versions(revisions, months).withColumn(
        "is_changed", expr("month = version_month")
    )
    return _aggregate_snapshot_stats(df, "version_month", "ticker")


def _count_changes(panel: DataFrame, previous_panel: DataFrame) -> DataFrame:
    values = struct(*VALUE_COLUMNS)
    previous_panel = force_shuffle_join(
        previous_panel.select(*BAR_KEY, values.alias("earlier"))
    )
    flags = {
        "is_first": isnull("earlier"),
        "is_changed": ~values.eqNullSafe(col("earlier")),
    }
    return _aggregate_snapshot_stats(
        panel.join(previous_panel, [*BAR_KEY], "left").withColumns(flags), "ticker"
    )


def _aggregate_snapshot_stats(df: DataFrame, *group_cols: str) -> DataFrame:
    return df.groupBy(*group_cols).agg(
        count("*").alias("n_rows"),
        count_if(isnull("close")).alias("n_missing_closes"),
        F.max("date").alias("last_date"),
        expr("count_if(is_changed AND is_first) AS n_added"),
        expr("count_if(is_changed AND NOT is_first) AS n_revised"),
        expr("min(if(is_changed, date, NULL)) AS first_changed_date"),
    )
