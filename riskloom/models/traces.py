"""Exact per-iteration metrics for a boosted model, without materialising a row per application and tree."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.models.ensembles import TreeEnsemble
from riskloom.operators.frames import aggregate
from riskloom.operators.tiles import points_to_matrix
from riskloom.runtime import broadcast_with_code
from riskloom.schema import LABEL

_ROWS_PER_BAND = 2**20
_SAMPLE_PER_BAND = 32
_MARGINS_PER_TASK = 2**22


def _compute_batch_losses(
    ensemble: Broadcast, default_weight: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        is_default = batch[LABEL].to_numpy() == 1
        weights, signs = np.where(is_default, default_weight, 1.0), np.where(
            is_default, -1.0, 1.0
        )
        losses = [
            weights
            @ (np.maximum(signs * margins, 0) + np.log1p(np.exp(-np.abs(margins))))
            for margins in ensemble.value.running_margins(
                points_to_matrix(batch["point"])
            )
        ]
        tree_nos = np.arange(1, len(losses) + 1, dtype=np.int32)
        yield pa.record_batch(
            {
                "tree_no": tree_nos,
                "loss": losses,
                "weight": np.full(len(tree_nos), weights.sum()),
            }
        )


def losses_by_tree(
    ensemble: TreeEnsemble, rows: DataFrame, default_weight: float
) -> DataFrame:
    """Return the weighted mean logistic `loss` of the model truncated at each `tree_no`."""
    compute_losses = partial(
        _compute_batch_losses,
        broadcast_with_code(rows.sparkSession, ensemble),
        default_weight,
    )
    partial_sums_df = rows.select(LABEL, "point").mapInArrow(
        compute_losses, "tree_no int, loss double, weight double"
    )
    return aggregate(partial_sums_df, ["tree_no"], loss="sum(loss) / sum(weight)")


def _bucket_margins(
    ensemble: Broadcast, cuts: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Summarise each batch by tree, band and class: distinct margins, their counts and the row count in higher bands."""
    for batch in filter(len, batches):
        class_indices = [
            np.flatnonzero(batch[LABEL].to_numpy() == label) for label in (0, 1)
        ]
        records = []
        for tree_idx, margins in enumerate(
            ensemble.value.running_margins(points_to_matrix(batch["point"]))
        ):
            for label, row_indices in enumerate(class_indices):
                values, counts = np.unique(margins[row_indices], return_counts=True)
                offsets = values.searchsorted(cuts[tree_idx])
                rows_above = len(row_indices)
                for band, (band_margins, band_counts) in enumerate(
                    zip(np.split(values, offsets), np.split(counts, offsets))
                ):
                    rows_above -= int(band_counts.sum())
                    records.append(
                        (
                            tree_idx + 1,
                            band,
                            label,
                            rows_above,
                            band_margins.tobytes(),
                            band_counts.astype(np.int32).tobytes(),
                        )
                    )
        yield pa.record_batch(
            list(map(pa.array, zip(*records))),
            ["tree", "band", LABEL, "above", "margins", "counts"],
        )


def _compute_partial_auc(band: pa.Table) -> pa.Table:
    """Compute one margin band's class counts and partial ROC and PR AUC sums, as in `curves.RANKING_METRICS`."""
    class_data = [
        band.filter(band[LABEL].to_numpy() == label).to_pydict() for label in (0, 1)
    ]
    margins = [np.frombuffer(b"".join(data["margins"])) for data in class_data]
    negated_thresholds, inverse_indices = np.unique(
        -np.concatenate(margins), return_inverse=True
    )
    negatives, positives = (
        np.bincount(
            indices,
            np.frombuffer(b"".join(data["counts"]), np.int32),
            len(negated_thresholds),
        )
        for indices, data in zip(
            np.split(inverse_indices, [len(margins[0])]), class_data
        )
    )
    fp, tp = (
        sum(data["above"]) + counts.cumsum()
        for data, counts in zip(class_data, (negatives, positives))
    )
    rows_above = tp - positives + fp - negatives
    prev_precision = np.divide(
        tp - positives, rows_above, out=np.ones(len(tp)), where=rows_above > 0
    )
    sums = {
        "positives": positives.sum(),
        "negatives": negatives.sum(),
        "roc": negatives @ (tp - positives / 2),
        "pr": math.fsum(
            (positives * (tp / (tp + fp) + prev_precision) / 2)[positives > 0]
        ),
    }
    return pa.table(
        {
            "tree_no": band["tree"][:1].cast(pa.int32()),
            **{name: [float(sums[name])] for name in sums},
        }
    )


def auc_by_tree(ensemble: TreeEnsemble, rows: DataFrame) -> DataFrame:
    """Return `auc_roc` and `auc_pr` of the model truncated at each `tree_no`.

    Each tree's margins are range-partitioned into bands of about a million rows and sorted within each band.
    Band boundaries are estimated from a sample and do not affect the results.
    """
    spark = rows.sparkSession
    num_rows = rows.count()
    num_trees = len(ensemble.nodes)
    cuts = np.empty((num_trees, 0))
    if (num_bands := math.ceil(num_rows / _ROWS_PER_BAND)) > 1:
        sample = (
            rows.select("point")
            .orderBy(F.rand(0))
            .limit(_SAMPLE_PER_BAND * num_bands)
            .toArrow()
        )
        margins = np.sort(
            list(ensemble.running_margins(points_to_matrix(sample["point"])))
        )
        cuts = margins[:, _SAMPLE_PER_BAND::_SAMPLE_PER_BAND]
    banded_df = rows.select(LABEL, "point").mapInArrow(
        partial(_bucket_margins, broadcast_with_code(spark, ensemble), cuts),
        f"tree long, band long, {LABEL} long, above long, margins binary, counts binary",
    )
    grouped = banded_df.repartition(
        1 + num_rows * num_trees // _MARGINS_PER_TASK, "tree", "band"
    ).groupBy("tree", "band")
    return aggregate(
        grouped.applyInArrow(
            _compute_partial_auc,
            "tree_no int, positives double, negatives double, roc double, pr double",
        ),
        ["tree_no"],
        auc_roc="try_divide(sum(roc), sum(positives) * sum(negatives))",
        auc_pr="try_divide(sum(pr), sum(positives))",
    )
