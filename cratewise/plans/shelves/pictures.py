"""Decode PNG photos of racks and extract one feature vector per slot."""

import struct
import zlib
from itertools import product

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"
# Bit depth, colour type, compression, filter method and interlacing of a plain 8-bit RGB file.
_RGB8_HEADER = bytes([8, 2, 0, 0, 0])
_FRAME_WIDTHS = (1, 2, 3)
_SLOT_HEIGHT, _SLOT_WIDTH, _PATCH = 11, 8, 3
_BANDS, _FILTERS = 3, 192
_FILTER_BANK = (
    np.random.default_rng(0)
    .normal(size=(3 * _PATCH**2 + 1, _FILTERS))
    .astype(np.float32)
)
NUM_FEATURES = _BANDS * _FILTERS


def decode_png(png_bytes: bytes | None) -> np.ndarray | None:
    """Decode a complete, non-interlaced 8-bit RGB PNG to (height, width, 3); otherwise return None."""
    chunks, offset = {}, len(_PNG_SIGNATURE)
    try:
        while png_bytes.startswith(_PNG_SIGNATURE) and b"IEND" not in chunks:
            size, chunk_type = struct.unpack_from(">I4s", png_bytes, offset)
            payload, _ = struct.unpack_from(f">{size}sI", png_bytes, offset + 8)
            chunks[chunk_type], offset = (
                chunks.get(chunk_type, b"") + payload,
                offset + size + 12,
            )
        width, height, encoding = struct.unpack(">II5s", chunks[b"IHDR"])
        lines = np.frombuffer(zlib.decompress(chunks[b"IDAT"]), np.uint8).reshape(
            height, 1 + 3 * width
        )
        return (
            _unfilter_scanlines(lines[:, 0], lines[:, 1:].reshape(height, width, 3))
            if encoding == _RGB8_HEADER
            else None
        )
    except (AttributeError, KeyError, ValueError, struct.error, zlib.error):
        return None


def extract_slot_features(
    pixels: np.ndarray, num_shelves: int, slots_per_shelf: int
) -> np.ndarray | None:
    """Return one feature vector per slot in row-major order, or None if the image is too small.

    The frame is cropped and colours are normalized against the shelf boards to correct for
    lighting. Features are the responses of fixed random filters, average-pooled per band of a slot.
    """
    if pixels.shape[0] < 2 * num_shelves + 6 or pixels.shape[1] < slots_per_shelf + 6:
        return None
    rack = _crop_frame(
        _crop_frame(pixels.astype(np.float32), num_shelves).swapaxes(0, 1),
        slots_per_shelf,
    ).swapaxes(0, 1)
    boards = rack[np.arange(1, num_shelves + 1) * len(rack) // num_shelves - 1]
    rack = np.sqrt(rack / np.maximum(np.median(boards, axis=(0, 1)), 16)) - 0.6
    row_indices = _sample_positions(len(rack), num_shelves, _SLOT_HEIGHT + 1)[
        :, None, :-1, None
    ]
    slot_pixels = rack[
        row_indices,
        _sample_positions(rack.shape[1], slots_per_shelf, _SLOT_WIDTH)[
            None, :, None, :
        ],
    ]
    patches = sliding_window_view(slot_pixels, (_PATCH, _PATCH), axis=(2, 3)).reshape(
        -1, 3 * _PATCH**2
    )
    responses = np.maximum(patches @ _FILTER_BANK[:-1] + _FILTER_BANK[-1], 0)
    return np.sqrt(
        responses.reshape(num_shelves * slots_per_shelf, _BANDS, -1, _FILTERS).mean(
            axis=2
        )
    ).reshape(-1, NUM_FEATURES)


def _unfilter_scanlines(filter_types: np.ndarray, residuals: np.ndarray) -> np.ndarray:
    """Reverse the PNG filters by diagonal, since each pixel depends on its left and upper neighbours."""
    if not filter_types.any():
        return residuals
    height, width, _ = residuals.shape
    pixels = np.zeros((height + 1, width + 1, 3), np.int16)
    for diagonal in range(height + width - 1):
        row = np.arange(max(0, diagonal - width + 1), min(height, diagonal + 1))
        column = diagonal - row
        left, above, upper_left = neighbours = np.stack(
            [pixels[row + 1, column], pixels[row, column + 1], pixels[row, column]]
        )
        paeth = np.choose(
            np.abs(left + above - upper_left - neighbours).argmin(axis=0), neighbours
        )
        predicted = np.choose(
            filter_types[row, None], [0, left, above, (left + above) // 2, paeth]
        )
        pixels[row + 1, column + 1] = (residuals[row, column] + predicted) % 256
    return pixels[1:, 1:].astype(np.uint8)


def _crop_frame(pixels: np.ndarray, num_segments: int) -> np.ndarray:
    """Crop the top and bottom frame at the strongest edges, preferring crops that divide evenly."""
    top_gradient, bottom_gradient = (
        np.diff(np.abs(side[:4] - side[0]).mean(axis=(1, 2)))
        for side in (pixels, pixels[::-1])
    )
    top_margin, bottom_margin = max(
        product(_FRAME_WIDTHS, repeat=2),
        key=lambda crop: (
            (len(pixels) - sum(crop)) % num_segments == 0,
            top_gradient[crop[0] - 1] + bottom_gradient[crop[1] - 1],
        ),
    )
    return pixels[top_margin:-bottom_margin]


def _sample_positions(length: int, num_segments: int, num_samples: int) -> np.ndarray:
    """Split ``length`` into equal segments and return ``num_samples`` evenly spaced indices in each."""
    return (
        (
            (np.arange(num_segments * num_samples) + 0.5)
            * length
            / (num_segments * num_samples)
        )
        .astype(int)
        .reshape(num_segments, num_samples)
    )
