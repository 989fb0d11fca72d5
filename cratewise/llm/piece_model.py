"""Read the vocabulary and normaliser settings from a SentencePiece model file."""

import struct
from collections.abc import Iterator, Mapping, Sequence
from pathlib import Path
from typing import NamedTuple

from sentencepiece import SentencePieceNormalizer

SPACE_MARK = "▁"

# Enum values and field numbers from the public SentencePiece protobuf schema.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
_UNIGRAM, _BPE = 1, 2
_PIECES, _TRAINER, _NORMALISER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5


class Piece(NamedTuple):
    """A vocabulary entry, with space markers in its text replaced by plain spaces."""

    text: str
    score: float
    kind: int


class PieceModel(NamedTuple):
    """A unigram or BPE vocabulary. A piece's id is its index in ``pieces``."""

    pieces: Sequence[Piece]
    is_bpe: bool
    byte_fallback: bool
    unknown_surface: str
    rewrites: Mapping[str, str]
    dummy_prefix: bool
    squeeze_spaces: bool


def read_piece_model(path: str) -> PieceModel:
    """Read a local ``.model`` file, raising ``ValueError`` if its encoding cannot be reproduced exactly."""
    raw = Path(path).read_bytes()
    fields = list(_iter_proto_fields(raw))
    trainer, normaliser = (
        dict(_iter_proto_fields(dict(fields).get(spec_field, b"")))
        for spec_field in (_TRAINER, _NORMALISER)
    )
    pieces = [
        _parse_piece(dict(_iter_proto_fields(value)))
        for field_number, value in fields
        if field_number == _PIECES
    ]
    if trainer.get(_MODEL_TYPE, _UNIGRAM) not in (_UNIGRAM, _BPE):
        raise ValueError(f"{path} is neither a unigram nor a BPE model")
    if trainer.get(_SPACE_AS_SUFFIX) or not normaliser.get(_ESCAPE_SPACES, True):
        raise ValueError(f"{path} does not mark spaces at the start of pieces")
    if any(piece.kind not in (NORMAL, UNKNOWN, CONTROL, BYTE) for piece in pieces):
        raise ValueError(
            f"{path} has user-defined or unused pieces, which are not supported"
        )
    rewrites = (
        SentencePieceNormalizer(model_proto=raw).decompile()
        if normaliser.get(_CHARACTER_MAP)
        else []
    )
    return PieceModel(
        pieces,
        is_bpe=trainer.get(_MODEL_TYPE) == _BPE,
        byte_fallback=bool(trainer.get(_BYTE_FALLBACK)),
        unknown_surface=trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode()).decode(),
        rewrites=dict(rewrites),
        dummy_prefix=bool(normaliser.get(_DUMMY_PREFIX, True)),
        squeeze_spaces=bool(normaliser.get(_SQUEEZE_SPACES, True)),
    )


def _parse_piece(fields: Mapping[int, int | bytes]) -> Piece:
    [score] = struct.unpack("<f", fields.get(_SCORE, bytes(4)))
    return Piece(
        fields[_TEXT].decode().replace(SPACE_MARK, " "),
        score,
        fields.get(_KIND, NORMAL),
    )


def _iter_proto_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield each field number in a protobuf message with its integer or bytes value."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        value, offset = (
            _read_varint(message, offset)
            if wire_type in (0, 2)
            else ({1: 8, 5: 4}[wire_type], offset)
        )
        if wire_type != 0:
            value, offset = message[offset : offset + value], offset + value
        yield field_number, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] & 0x80:
        value = value | (message[offset] & 0x7F) << shift
        shift = shift + 7
        offset = offset + 1
    return value | message[offset] << shift, offset + 1
