"""Encode documents as SentencePiece ids and decode ids back to text, without a shuffle."""

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce

from cratewise.llm.batches import MEGABYTE, annotate, sanitized_text
from cratewise.llm.piece_model import BYTE, CONTROL, NORMAL, UNKNOWN, Piece, PieceModel
from cratewise.llm.piece_transducer import PieceTransducer
from cratewise.llm.ragged import (
    to_binary_array,
    flatten_bytes,
    to_list_array,
    lengths_to_offsets,
    segment_sum,
)

_ESCAPED_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


def encode_documents(
    docs: DataFrame, model: PieceModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Encode each row's full text, returning ``ids``, ``n_tokens`` and a ``lossless`` flag.

    The ids match the SentencePiece library's output, without BOS and EOS tokens. They are lossless
    if decoding them reproduces the text; normalisation or a literal space marker in the text can
    prevent that. Null text is treated as empty and has no ids. Duplicate rows are each encoded, and
    empty input returns an empty result.
    """
    transducer = PieceTransducer(model)
    decoder = _PieceDecoder(model)

    def encode(texts: pa.Array) -> list:
        ids, counts = transducer.encode(texts)
        return [
            counts,
            to_list_array(ids, counts),
            pc.equal(decoder.decode(ids, counts), texts),
        ]

    return annotate(
        docs,
        sanitized_text(),
        encode,
        "n_tokens long, ids array<int>, lossless boolean",
        keep,
        2 * MEGABYTE,
    )


def decode_documents(
    encoded_df: DataFrame, model: PieceModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode each row's ``ids`` into a ``text`` column.

    Control ids produce no output, and a null list is treated as empty. Null or out-of-range ids
    decode as the unknown piece. Each fallback byte outside a valid UTF-8 sequence becomes U+FFFD.
    """
    decoder = _PieceDecoder(model)

    def decode(id_lists: pa.Array) -> list:
        return [
            decoder.decode(
                id_lists.flatten().fill_null(-1).to_numpy(),
                id_lists.value_lengths().to_numpy(),
            )
        ]

    return annotate(encoded_df, coalesce("ids", array()), decode, "text string", keep)


class _PieceDecoder:
    """A deterministic inverse transducer that maps each id to its bytes."""

    def __init__(self, model: PieceModel) -> None:
        def to_bytes(piece: Piece) -> bytes:
            if piece.kind == BYTE:
                return bytes.fromhex(piece.text[3:5])
            return {NORMAL: piece.text, UNKNOWN: model.unknown_surface, CONTROL: ""}[
                piece.kind
            ].encode()

        # The second half of the lookup table is for a text's first piece, with the added leading space removed.
        prefix = b" " if model.dummy_prefix or model.squeeze_spaces else b""
        initial_surfaces = [
            to_bytes(piece).removeprefix(prefix if piece.kind == NORMAL else b"")
            for piece in model.pieces
        ]
        self._surfaces = pa.array(
            [*map(to_bytes, model.pieces), *initial_surfaces], pa.large_binary()
        )
        self._kinds = np.array([piece.kind for piece in model.pieces], np.int8)
        [self._unknown] = np.flatnonzero(self._kinds == UNKNOWN)

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> pa.Array:
        lookup_ids = np.where((ids >= 0) & (ids < len(self._kinds)), ids, self._unknown)
        offsets = lengths_to_offsets(counts)
        non_control = np.append(
            np.flatnonzero(self._kinds[lookup_ids] != CONTROL), len(ids)
        )
        first_positions = non_control[non_control.searchsorted(offsets[:-1])]
        lookup_ids[first_positions[first_positions < offsets[1:]]] += len(self._kinds)
        data, lengths = flatten_bytes(self._surfaces.take(lookup_ids))
        decoded = to_binary_array(data, segment_sum(lengths, counts))
        try:
            return decoded.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [
                    _ESCAPED_BYTE_PATTERN.sub("�", raw.decode(errors="surrogateescape"))
                    for raw in decoded.to_pylist()
                ]
            )
