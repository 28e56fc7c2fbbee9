"""Walk-forward gradient-boosted trees.

Each fold is fitted on all of its training rows. Candidate splits and label winsorization limits
are computed from the same rows, so they adapt to any market and do not leak future data.

Choosing a split requires only the row count and residual sum in each bin of each feature. The
rows are therefore binned once, and one aggregation computes these histograms for the next level
of every fold and variant, so additional models need no additional passes. The trees follow the
algorithm of MLlib's ``GBTRegressor``, which would read and cache the rows again for each model.
"""

import datetime
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    lit,
    percentile_approx,
    pmod,
    when,
    xxhash64,
)

from closebook.models.walk_forward import training_sizes
from closebook.operators.joins import broadcast_date_table
from closebook.schemas import BAR_KEY, FEATURE_COLUMNS
from closebook.sources.scratch import materialize

_BLOCK_ROWS = 250_000
_MIN_QUANTILE_ROWS = 10_000
_N_FEATURES = len(FEATURE_COLUMNS)

_BOUNDS_TYPE = pa.list_(pa.float64())
_LEAF_TYPE = pa.struct(
    {"above": _BOUNDS_TYPE, "through": _BOUNDS_TYPE, "value": pa.float64()}
)
_MODEL_SCHEMA = pa.schema(
    {
        "variant": pa.string(),
        "quarter": pa.date32(),
        "n_train": pa.int64(),
        "leaves": pa.list_(_LEAF_TYPE),
    }
)

# Root-to-node path: (feature index, last bin of the left child, is right child) for each split.
_Path = tuple[tuple[int, int, bool], ...]


@dataclass(frozen=True)
class BoostedTreesConfig:
    """Hyperparameters of one boosted model. Returns are mostly noise, so leaves are kept large.

    A feature can be split at any of ``n_bins`` quantiles. Training labels are winsorized by
    ``extreme_share`` in each tail, so that a bad tick or a stock split cannot dominate a leaf;
    0 disables winsorization.
    """

    n_trees: int = 5
    depth: int = 2
    step: float = 0.5
    min_leaf_share: float = 0.1
    n_bins: int = 128
    extreme_share: float = 0.005

    def __post_init__(self) -> None:
        has_valid_shape = self.n_trees >= 1 and self.depth >= 0 and self.n_bins >= 2
        if not (
            has_valid_shape and 0 < self.step <= 1 and 0 <= self.min_leaf_share < 0.5
        ):
            raise ValueError(f"Invalid settings: {self}.")


@dataclass
class _TrainingState:
    """Training state of one model: its finished ``leaves`` and the open ``nodes`` left to split."""

    variant: str
    quarter: datetime.date
    n_train: int
    settings: BoostedTreesConfig
    limits: Sequence[float]
    splits: Sequence[Sequence[float]]
    n_trees: int = 0
    leaves: list[tuple[_Path, float]] = field(default_factory=list)
    current_leaves: list[tuple[_Path, float]] = field(default_factory=list)
    nodes: list[_Path] = field(default_factory=lambda: [()])

    def histograms(self, bins: Sequence[np.ndarray], labels: np.ndarray) -> np.ndarray:
        """Compute the count and residual sum of the given rows by feature, node and bin."""

        def build_node_mask(path: _Path) -> np.ndarray:
            mask = np.ones(len(labels), bool)
            for feature, split_bin, is_right in path:
                mask &= (
                    (bins[feature] > split_bin)
                    if is_right
                    else (bins[feature] <= split_bin)
                )
            return mask

        residuals = labels.clip(*self.limits)
        for path, value in self.leaves:
            residuals -= build_node_mask(path) * value
        # Rows outside every open node get offset 0, and those first n_bins bins are dropped.
        n_bins = self.settings.n_bins
        offsets = sum(
            build_node_mask(path) * (n * n_bins) for n, path in enumerate(self.nodes, 1)
        )
        size = (len(self.nodes) + 1) * n_bins
        indices = [offsets + feature_bins for feature_bins in bins]
        return np.array(
            [
                [np.bincount(idx, w, size)[n_bins:] for idx in indices]
                for w in (None, residuals)
            ]
        )

    def grow(self, histograms: np.ndarray) -> None:
        """Split each open node to minimize the squared error, or make it a leaf."""
        config = self.settings
        # The first tree fits the labels, and later ones the gradient, which is twice the residual.
        scale = 2 * config.step if self.n_trees else 1.0
        min_leaf_rows = max(config.min_leaf_share * self.n_train, 1)
        cumulative = histograms.reshape(2, _N_FEATURES, len(self.nodes), -1).cumsum(
            axis=-1
        )
        nodes, self.nodes = self.nodes, []
        for node, path in enumerate(nodes):
            n_left, sum_left = cumulative[:, :, node]
            n_right = n_left[:, -1:] - n_left
            sum_right = sum_left[:, -1:] - sum_left
            mean_diff = sum_left / np.maximum(n_left, 1) - sum_right / np.maximum(
                n_right, 1
            )
            gains = np.where(
                np.minimum(n_left, n_right) >= min_leaf_rows,
                mean_diff**2 * n_left * n_right,
                0,
            )
            best = divmod(int(gains.argmax()), config.n_bins)
            if gains[best] <= 0 or not config.depth:
                self.current_leaves.append(
                    (path, scale * sum_left[0, -1] / n_left[0, -1])
                )
                continue
            means = sum_left[best] / n_left[best], sum_right[best] / n_right[best]
            for is_right, mean in zip((False, True), means, strict=True):
                child = (*path, (*best, is_right))
                if len(child) < config.depth:
                    self.nodes.append(child)
                else:
                    self.current_leaves.append((child, scale * mean))
        if not self.nodes:
            self.leaves, self.current_leaves = self.leaves + self.current_leaves, []
            self.n_trees += 1
            self.nodes = [()] if self.n_trees < config.n_trees else []

    def as_row(self) -> dict:
        """Serialize the model to a row, storing each leaf as its feature bounds and value."""
        leaves = []
        for path, value in self.leaves:
            lower = [-np.inf] * _N_FEATURES
            upper = [np.inf] * _N_FEATURES
            for feature, split_bin, is_right in path:
                (lower if is_right else upper)[feature] = self.splits[feature][
                    split_bin
                ]
            leaves.append({"above": lower, "through": upper, "value": value})
        values = self.variant, self.quarter, self.n_train, leaves
        return dict(zip(_MODEL_SCHEMA.names, values, strict=True))


def fit_trees(
    samples: DataFrame, variants: Mapping[str, BoostedTreesConfig] | None = None
) -> DataFrame:
    """Fit a model for each ``variant`` and ``quarter`` that has enough earlier samples."""
    variants = variants or {"trees": BoostedTreesConfig()}
    states = []
    if sizes := training_sizes(samples):
        train_df = samples.where(col("end_quarter") < max(sizes))
        limits = _label_limits(
            train_df, sizes, {v.extreme_share for v in variants.values()}
        )
        splits = _candidate_splits(
            train_df, sizes, {v.n_bins for v in variants.values()}
        )
        states = [
            _TrainingState(
                name,
                quarter,
                n,
                v,
                limits[quarter, v.extreme_share],
                splits[quarter, v.n_bins],
            )
            for (name, v), (quarter, n) in product(variants.items(), sizes.items())
        ]
        edges = [
            np.unique(np.concatenate(feature_splits))
            for feature_splits in zip(*splits.values(), strict=True)
        ]
        blocks = materialize(_bin_features(train_df, edges))
        while active := [state for state in states if state.nodes]:
            for state, histograms in zip(
                active, _compute_histograms(blocks, edges, active), strict=True
            ):
                state.grow(histograms)
    models = pa.Table.from_pylist([state.as_row() for state in states], _MODEL_SCHEMA)
    return samples.sparkSession.createDataFrame(models)


def predict_trees(samples: DataFrame, models: DataFrame) -> DataFrame:
    """Add each variant's ``prediction`` from the model for the row's quarter; null without one."""
    # Small enough to collect: a few models per quarter. Rows get a model ID, not all of its leaves.
    table = models.toArrow()
    leaves = table["leaves"].to_pylist()
    model_lookup = table.drop_columns("leaves").append_column(
        "_model", [np.arange(len(table))]
    )

    @arrow_udf("double")
    def forecast(model: pa.Array, *features: pa.Array) -> pa.Array:
        model_ids = model.fill_null(-1).to_numpy()
        values = np.array(
            [column.to_numpy(zero_copy_only=False) for column in features], float
        )
        predictions = np.zeros(len(model_ids))
        for model_id in np.unique(model_ids[model_ids >= 0]):
            mask = model_ids == model_id
            rows, total = values.compress(mask, axis=1), 0.0
            for leaf in leaves[model_id]:
                lower, upper = np.array([leaf["above"], leaf["through"]])[:, :, None]
                total += ((rows > lower) & (rows <= upper)).all(axis=0) * leaf["value"]
            predictions[mask] = total
        return pa.array(predictions, mask=model_ids < 0)

    model_lookup = broadcast_date_table(
        samples.sparkSession.createDataFrame(model_lookup)
    )
    return (
        samples.join(model_lookup, "quarter", "left")
        .withColumn("prediction", forecast("_model", *FEATURE_COLUMNS))
        .drop("_model")
    )


def _label_limits(
    train_df: DataFrame,
    quarters: Iterable[datetime.date],
    extreme_shares: Iterable[float],
) -> dict:
    """Compute the label winsorization limits for each quarter and ``extreme_share``."""
    keys = list(product(quarters, extreme_shares))
    percentiles = (
        percentile_approx(
            when(col("end_quarter") < quarter, col("label")),
            [float(share), 1.0 - share],
        )
        for quarter, share in keys
    )
    return dict(zip(keys, train_df.agg(*percentiles).first(), strict=True))


def _candidate_splits(
    train_df: DataFrame, sizes: Mapping[datetime.date, int], bin_counts: Iterable[int]
) -> dict:
    """Compute each feature's candidate split thresholds for each quarter and bin count.

    As in MLlib, the quantiles of a large fold are estimated from about ``n_bins`` squared of its
    rows. Sampling is hash-based, so the result does not depend on partitioning.
    """
    folds = [
        {
            "quarter": quarter,
            "n_bins": n_bins,
            "share": max(n_bins**2, _MIN_QUANTILE_ROWS) / n,
        }
        for (quarter, n), n_bins in product(sizes.items(), bin_counts)
    ]
    folds = broadcast_date_table(
        train_df.sparkSession.createDataFrame(pa.Table.from_pylist(folds))
    )

    def compute_fold_splits(rows: pa.Table) -> pa.Table:
        n_bins = rows["n_bins"][0].as_py()
        splits = [
            _equal_frequency_splits(rows[name].to_numpy(), n_bins)
            for name in FEATURE_COLUMNS
        ]
        splits = pa.array([splits], pa.list_(_BOUNDS_TYPE))
        return rows.select(["quarter", "n_bins"])[:1].append_column("splits", splits)

    uniform_hash = pmod(xxhash64(*BAR_KEY), lit(2**40)) / 2**40
    splits_df = (
        train_df.select(*FEATURE_COLUMNS, "end_quarter", uniform_hash.alias("draw"))
        .join(folds, expr("draw < share AND end_quarter < quarter"))
        .groupBy("quarter", "n_bins")
        .applyInArrow(
            compute_fold_splits,
            "quarter date, n_bins long, splits array<array<double>>",
        )
    )
    return {
        (quarter, n_bins): splits for quarter, n_bins, splits in splits_df.collect()
    }


def _equal_frequency_splits(values: np.ndarray, n_bins: int) -> list[float]:
    """Return the midpoints between adjacent values that give roughly equal-frequency bins."""
    distinct, counts = np.unique(values, return_counts=True)
    midpoints = ((distinct[:-1] + distinct[1:]) / 2).tolist()
    if len(distinct) <= n_bins:
        return midpoints
    splits, cum_counts = [], counts.cumsum().tolist()
    target = stride = len(values) / n_bins
    for midpoint, count, next_count in zip(
        midpoints, cum_counts[:-1], cum_counts[1:], strict=True
    ):
        if abs(count - target) < abs(next_count - target):
            splits.append(midpoint)
            target += stride
    return splits


def _bin_features(train_df: DataFrame, edges: Sequence[np.ndarray]) -> DataFrame:
    """Bin the features by ``edges`` and pack the rows into blocks of one ``end_quarter`` each."""

    def encode_blocks(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        quarters, labels, *features = (column.to_numpy() for column in rows.columns)
        for quarter in np.unique(quarters):
            mask = quarters == quarter
            bins = [
                e.searchsorted(x[mask]) for e, x in zip(edges, features, strict=True)
            ]
            block = (
                quarter.item(),
                np.array(bins, np.int32).tobytes(),
                labels[mask].tobytes(),
            )
            yield pa.record_batch(
                [[part] for part in block], ["end_quarter", "places", "labels"]
            )

    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= _BLOCK_ROWS:
                yield from encode_blocks(pa.Table.from_batches(buffer))
                buffer = []
        if buffer:
            yield from encode_blocks(pa.Table.from_batches(buffer))

    rows = train_df.selectExpr("end_quarter", "double(label)", *FEATURE_COLUMNS)
    return rows.mapInArrow(
        encode_partition, "end_quarter date, places binary, labels binary"
    )


def _compute_histograms(
    blocks: DataFrame, edges: Sequence[np.ndarray], states: Sequence[_TrainingState]
) -> list[np.ndarray]:
    """Sum each model's :meth:`_TrainingState.histograms` over its training rows in one pass."""

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        bin_dtype = np.min_scalar_type(max(state.settings.n_bins for state in states))
        upper_edges = [np.append(feature_edges, np.inf) for feature_edges in edges]
        bin_lookups = [
            [b.astype(bin_dtype) for b in map(np.searchsorted, s.splits, upper_edges)]
            for s in states
        ]
        totals = {}
        for batch in batches:
            for end_quarter, global_bins, labels in zip(*batch.columns, strict=True):
                global_bins = np.frombuffer(global_bins.as_py(), np.int32).astype(
                    np.intp
                )
                global_bins = global_bins.reshape(_N_FEATURES, -1)
                labels = np.frombuffer(labels.as_py())
                for model_id, state in enumerate(states):
                    if end_quarter.as_py() < state.quarter:
                        bins = list(map(np.take, bin_lookups[model_id], global_bins))
                        totals[model_id] = totals.get(model_id, 0) + state.histograms(
                            bins, labels
                        )
        for model_id, sums in totals.items():
            columns = [np.full(sums.size, model_id), np.arange(sums.size), sums.ravel()]
            yield pa.record_batch(columns, ["model", "cell", "total"])

    # Small enough to collect: a few thousand sums per model, regardless of the sample count.
    sums = (
        blocks.mapInArrow(aggregate_partition, "model long, cell long, total double")
        .groupBy("model", "cell")
        .agg(F.sum("total").alias("total"))
        .toArrow()
        .sort_by("cell")
    )
    model_ids = sums["model"].to_numpy()
    totals = sums["total"].to_numpy()
    return [totals[model_ids == model_id] for model_id in range(len(states))]
