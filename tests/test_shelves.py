"""Tests for shelf image recognition and stockout loss estimates. The small test images are synthetic."""

import struct
import zlib
from datetime import date, datetime

import numpy as np
import pytest

from cratewise.plans.shelves.availability import (
    shelf_image_recognition,
    shelf_recognition_accuracy,
)
from cratewise.plans.shelves.pictures import decode_png
from cratewise.plans.shelves.stockouts import shelf_stockout_losses
from cratewise.sources.schemas import PHOTOS, PURCHASES, SALES, SLOT_LABELS
from tests.awkward_tables import make_records
from tests.support import collect_sorted_tuples

COLOURS = {
    "Ámbar": (200, 30, 30),
    "H2-Pop": (30, 200, 30),
    "OTHER": (30, 30, 200),
    "EMPTY": (40, 40, 40),
}


def encode_png(pixels, kinds=(0,)):
    """Encode RGB pixels as PNG bytes, cycling through the scanline filter types in `kinds`."""

    def encode_chunk(chunk_type, data):
        return (
            struct.pack(">I", len(data))
            + chunk_type
            + data
            + struct.pack(">I", zlib.crc32(chunk_type + data))
        )

    height, width, _ = pixels.shape
    padded = np.pad(pixels.reshape(height, -1).astype(int), [(1, 0), (3, 0)]).tolist()
    scanlines = bytearray()
    for row in range(height):
        scanlines.append(kinds[row % len(kinds)])
        for offset in range(3 * width):
            left, above, upper_left = (
                padded[row + 1][offset],
                padded[row][offset + 3],
                padded[row][offset],
            )
            paeth = min(
                (left, above, upper_left),
                key=lambda x, estimate=left + above - upper_left: abs(estimate - x),
            )
            predicted = (0, left, above, (left + above) // 2, paeth)[
                kinds[row % len(kinds)]
            ]
            scanlines.append((padded[row + 1][offset + 3] - predicted) % 256)
    header = struct.pack(">IIBBBBB", width, height, 8, 2, 0, 0, 0)
    compressed = zlib.compress(scanlines)
    chunks = [
        (b"IHDR", header),
        (b"IDAT", compressed[:9]),
        (b"IDAT", compressed[9:]),
        (b"IEND", b""),
    ]
    return b"\x89PNG\r\n\x1a\n" + b"".join(encode_chunk(*chunk) for chunk in chunks)


def make_shelf_image(slot_labels, rgb_gain=(1, 1, 1), slot_size=8):
    pixels = (
        np.array([COLOURS[label] for label in slot_labels])
        .reshape(2, 2, 3)
        .repeat(slot_size, 0)
        .repeat(slot_size, 1)
    )
    pixels[slot_size - 1 :: slot_size] = 250
    return encode_png(
        np.pad(pixels, [(3, 1), (1, 2), (0, 0)], constant_values=120) * rgb_gain
    )


def test_decode_png_supports_all_filter_types_and_returns_none_for_invalid_files():
    pixels = np.random.default_rng(0).integers(0, 256, (15, 7, 3))
    png = encode_png(pixels, kinds=(4, 0, 1, 2, 3))
    assert (decode_png(png) == pixels).all()
    assert all(
        decode_png(invalid_png) is None
        for invalid_png in (None, b"", b"not a picture", png[:60], png[:-1])
    )


def test_holdout_accuracy_meets_threshold_on_sample_data(spark, sample_dir):
    rows = (
        shelf_recognition_accuracy(spark, sample_dir)
        .filter("labelled_slots > 0")
        .collect()
    )
    assert (
        sum(row.recall * row.labelled_slots for row in rows)
        >= 0.93 * sum(row.labelled_slots for row in rows)
        > 0
    )


def test_recognition_tolerates_lighting_changes_and_counts_unreadable_photos(
    spark, data_folder
):
    training_layouts = [
        ("Ámbar", "H2-Pop", "EMPTY", "OTHER"),
        ("EMPTY", "OTHER", "H2-Pop", "Ámbar"),
    ]
    large_dark_image = make_shelf_image(
        ("Ámbar", "Ámbar", "EMPTY", "OTHER"), (0.3, 0.3, 0.3), 13
    )
    photos = [
        *((None, None, make_shelf_image(layout)) for layout in training_layouts),
        *[("North", ["Ámbar", "Ámbar", "H2-Pop"], large_dark_image)] * 2,
        (
            "North",
            ["H2-Pop", "Té Ñu"],
            make_shelf_image(("H2-Pop", "EMPTY", "EMPTY", "Ámbar"), (0.4, 1, 0.7)),
        ),
        ("North", ["Ámbar"], b"cut off"),
    ]
    labels = [
        (4 * photo_id + slot, photo_id, slot // 2 + 1, slot % 2 + 1, label.lower())
        for photo_id, layout in enumerate(training_layouts)
        for slot, label in enumerate(layout)
    ]
    superseded = (-1, 0, 1, 1, "EMPTY")
    out_of_bounds = (9, 0, 3, 1, "OTHER")
    photo_rows = ((photo_id, 2, 2, *photo) for photo_id, photo in enumerate(photos))
    tables = {
        PHOTOS: make_records(
            "photo_id shelves slots_per_shelf region listed_brands image", *photo_rows
        ),
        SLOT_LABELS: make_records(
            "label_id photo_id shelf_no slot_no label",
            *labels,
            superseded,
            out_of_bounds,
        ),
    }
    result_df = shelf_image_recognition(spark, data_folder(**tables))
    assert collect_sorted_tuples(
        result_df.filter("region = 'North'").drop("region")
    ) == [
        ("H2-Pop", 3, 1, 1, 2, 1, 0.2, 0.5),
        ("Té Ñu", 3, 1, 0, 1, 1, 0.0, 0.0),
        ("Ámbar", 3, 1, 3, 1, 0, 0.6, 1.0),
    ]


def test_training_fails_without_labelled_slots(spark, empty_dir):
    with pytest.raises(ValueError, match="nothing to learn from"):
        shelf_image_recognition(spark, empty_dir)


def test_stockout_loss_uses_four_week_lookback_before_photo(spark, data_folder):
    taken_at = datetime(2026, 1, 29, 9)
    listed_brands = ["Ámbar", "Ámbar", "H2-Pop", "Té Ñu", "unknown"]
    tables = {
        PHOTOS: make_records(
            "photo_id pos_id taken_at shelves slots_per_shelf listed_brands",
            *((photo_id, "P", taken_at, 1, 2, listed_brands) for photo_id in (1, 2)),
        ),
        SLOT_LABELS: make_records(
            "label_id photo_id shelf_no slot_no label",
            (1, 1, 1, 1, "Ámbar"),
            (2, 1, 1, 1, "EMPTY"),
            (3, 1, 1, 2, "H2-Pop"),
            (4, 1, 2, 1, "Té Ñu"),
            (5, 2, 1, 1, "EMPTY"),
            (6, 2, 1, 2, "empty"),
        ),
        PURCHASES: make_records(
            "pos_id brand activity_date dc_id units_purchased ticket_value_cop",
            ("P", "Ámbar", date(2025, 12, 31), "A", 1, 999),
            ("P", "Ámbar", date(2026, 1, 1), "A", 1, 56),
            ("P", "Ámbar", date(2026, 1, 1), "B", 1, None),
            ("P", "Ámbar", date(2026, 1, 9), "C", 0, 999),
            ("P", "Ámbar", date(2026, 1, 29), "C", 1, 999),
        ),
        SALES: make_records(
            "dc_id sale_date fill_rate_pct",
            ("B", date(2026, 1, 1), 0.1),
            ("B", date(2026, 1, 1), 1),
        ),
    }
    assert collect_sorted_tuples(
        shelf_stockout_losses(spark, data_folder(**tables))
    ) == [
        (1, "Té Ñu", 0, None, None, None),
        (1, "Ámbar", 2, date(2026, 1, 1), "B", 1),
    ]
