"""Classify the slots in shelf photos with a model trained on manually labelled slots.

The classifier is a one-vs-rest ridge regression. Its normal equations are sums over all labelled
slots, so a single pass gives the exact solution without an iterative solver.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, collect_list, expr, struct

from cratewise.functions.text import normalize_spelling
from cratewise.operators.dedup import keep_last
from cratewise.plans.shelves.pictures import (
    NUM_FEATURES,
    decode_png,
    extract_slot_features,
)
from cratewise.sources.schemas import EMPTY, OTHER

_PHOTO_COLUMNS = ("image", "shelves", "slots_per_shelf")
_RIDGE_PENALTY = 1.0


class SlotClassifier(NamedTuple):
    """A linear classifier with one column of ``weights`` per class in ``labels``."""

    labels: Sequence[str]
    weights: np.ndarray

    def recognise(self, photos: DataFrame) -> DataFrame:
        """Replace ``image`` with ``seen``, the predicted label per slot (null for unreadable photos)."""

        def predict_batch(*photo_columns: pa.Array) -> pa.Array:
            batch_scores = (
                None if features is None else features @ self.weights
                for features in _extract_features(*photo_columns)
            )
            predictions = [
                (
                    None
                    if scores is None
                    else [self.labels[index] for index in scores.argmax(axis=1)]
                )
                for scores in batch_scores
            ]
            return pa.array(predictions, pa.list_(pa.string()))

        # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for a filter on its result.
        predicted_labels = arrow_udf(
            predict_batch, "array<string>"
        ).asNondeterministic()(*_PHOTO_COLUMNS)
        return photos.withColumn("seen", predicted_labels).drop("image")


def slot_labels(photos: DataFrame, labels: DataFrame) -> DataFrame:
    """Return labelled photos, with the latest label of each in-bounds ``slot`` in ``marks``.

    Slots are numbered from 0 in row-major order, starting at the top left.
    """
    latest_labels = keep_last(labels, ["photo_id", "shelf_no", "slot_no"], "label_id")
    labelled_photos = photos.join(
        latest_labels.groupBy("photo_id").agg(collect_list(struct("*")).alias("marks")),
        "photo_id",
    )
    in_bounds_sql = "filter(marks, m -> m.shelf_no BETWEEN 1 AND shelves AND m.slot_no BETWEEN 1 AND slots_per_shelf)"
    slot_label_sql = "struct((m.shelf_no - 1) * slots_per_shelf + m.slot_no - 1 AS slot, m.label AS label)"
    return labelled_photos.withColumn(
        "marks", expr(f"transform({in_bounds_sql}, m -> {slot_label_sql})")
    )


def prepare_training_photos(
    photos: DataFrame, labels: DataFrame, brands: Sequence[str]
) -> DataFrame:
    """Return ``slot_labels`` with label spelling normalized and unknown labels dropped."""
    normalized_labels = labels.withColumn(
        "label", normalize_spelling("label", [*brands, OTHER, EMPTY])
    )
    return slot_labels(photos, normalized_labels).withColumn(
        "marks", expr("filter(marks, m -> m.label IS NOT NULL)")
    )


def train_slot_classifier(
    training_photos: DataFrame, brands: Sequence[str]
) -> SlotClassifier:
    """Fit on the output of ``prepare_training_photos``; raise ValueError if no labelled slot is readable."""
    labels = [*brands, OTHER, EMPTY]

    def accumulate_normal_equations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((NUM_FEATURES, NUM_FEATURES + len(labels)))
        for batch in batches:
            for slot_features, annotations in zip(
                _extract_features(*batch.select(_PHOTO_COLUMNS).columns),
                batch["marks"].to_pylist(),
            ):
                if slot_features is not None:
                    features = slot_features[
                        [annotation["slot"] for annotation in annotations]
                    ].astype(float)
                    targets = np.eye(len(labels))[
                        [
                            labels.index(annotation["label"])
                            for annotation in annotations
                        ]
                    ]
                    sums += features.T @ np.hstack([features, targets])
        flat_indices = np.flatnonzero(np.triu(sums))
        yield pa.record_batch(
            {"cell": flat_indices, "product": sums.flat[flat_indices]}
        )

    partial_sums = training_photos.select(*_PHOTO_COLUMNS, "marks").mapInArrow(
        accumulate_normal_equations, "cell long, product double"
    )
    flat_indices, totals = partial_sums.groupBy("cell").sum("product").toArrow().columns
    if not len(flat_indices):
        raise ValueError(
            "no label belongs to a readable slot, so there is nothing to learn from"
        )
    sums = np.zeros((NUM_FEATURES, NUM_FEATURES + len(labels)))
    sums.flat[flat_indices.to_numpy()] = totals.to_numpy()
    gram_upper, moments = np.hsplit(sums, [NUM_FEATURES])
    return SlotClassifier(
        labels,
        np.linalg.solve(
            gram_upper
            + np.triu(gram_upper, 1).T
            + _RIDGE_PENALTY * np.eye(NUM_FEATURES),
            moments,
        ),
    )


def _extract_features(
    images: pa.Array, num_shelves: pa.Array, slots_per_shelf: pa.Array
) -> Iterator[np.ndarray | None]:
    for image, *layout in zip(
        images.to_pylist(), num_shelves.to_pylist(), slots_per_shelf.to_pylist()
    ):
        pixels = decode_png(image)
        yield None if pixels is None else extract_slot_features(pixels, *layout)
