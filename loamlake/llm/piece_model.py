"""Parse the fields needed for encoding with offsets from a SentencePiece model protobuf."""

from collections.abc import Iterator
from typing import NamedTuple

# Field numbers and piece types of the model format.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE_TEXT, _PIECE_TYPE = 1, 3
_MODEL_TYPE, _SPACE_AS_SUFFIX = 3, 24
_CHARACTER_MAP = 2
_DUMMY_SPACE = 3
_TRIM_SPACES = 4
_ESCAPE_SPACES = 5
_BPE = 2
_USER_DEFINED, _BYTE = 4, 6

_VARINT, _DELIMITED = 0, 2
_FIXED_WIDTHS = {1: 8, 5: 4}


class PieceModel(NamedTuple):
    """The vocabulary and normalisation settings of a SentencePiece model."""

    pieces: list[bytes]
    # Number of bytes of normalised text that each piece represents.
    widths: list[int]
    user_symbols: list[bytes]
    is_bpe: bool
    has_byte_pieces: bool
    character_map: bytes
    adds_dummy_space: bool
    space_is_suffix: bool
    trims_spaces: bool
    escapes_spaces: bool


def parse_model(model_proto: bytes) -> PieceModel:
    """Parse a serialised SentencePiece model."""
    entries = []
    specs = {_TRAINER: {}, _NORMALIZER: {}}
    for field_number, value in _fields(model_proto):
        if field_number == _PIECES:
            entry = dict(_fields(value))
            entries.append((entry[_PIECE_TEXT], entry.get(_PIECE_TYPE)))
        elif field_number in specs:
            specs[field_number].update(_fields(value))
    trainer_spec = specs[_TRAINER]
    normalizer_spec = specs[_NORMALIZER]
    return PieceModel(
        pieces=[text for text, _ in entries],
        widths=[
            1 if piece_type == _BYTE else len(text) for text, piece_type in entries
        ],
        user_symbols=[
            text for text, piece_type in entries if piece_type == _USER_DEFINED
        ],
        is_bpe=trainer_spec.get(_MODEL_TYPE) == _BPE,
        has_byte_pieces=any(piece_type == _BYTE for _, piece_type in entries),
        character_map=normalizer_spec.get(_CHARACTER_MAP, b""),
        adds_dummy_space=bool(normalizer_spec.get(_DUMMY_SPACE, True)),
        space_is_suffix=bool(trainer_spec.get(_SPACE_AS_SUFFIX, False)),
        trims_spaces=bool(normalizer_spec.get(_TRIM_SPACES, True)),
        escapes_spaces=bool(normalizer_spec.get(_ESCAPE_SPACES, True)),
    )


def with_normalizer(
    model_proto: bytes, character_map: bytes, adds_dummy_space: bool, trims_spaces: bool
) -> bytes:
    """Return the model with new normalisation settings appended. Later protobuf fields override earlier ones."""
    flags = bytes(
        [_DUMMY_SPACE << 3, adds_dummy_space, _TRIM_SPACES << 3, trims_spaces]
    )
    return model_proto + _encode_length_delimited(
        _NORMALIZER, _encode_length_delimited(_CHARACTER_MAP, character_map) + flags
    )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == _VARINT:
            value, pos = _read_varint(message, pos)
        else:
            length, pos = (
                _read_varint(message, pos)
                if wire_type == _DELIMITED
                else (_FIXED_WIDTHS[wire_type], pos)
            )
            value = message[pos : pos + length]
            pos = pos + length
        yield field_number, value


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while message[pos] & 0x80:
        value = value | (message[pos] & 0x7F) << shift
        shift = shift + 7
        pos = pos + 1
    return value | message[pos] << shift, pos + 1


def _encode_length_delimited(field_number: int, value: bytes) -> bytes:
    header = [field_number << 3 | _DELIMITED]
    length = len(value)
    while length > 0x7F:
        header.append(length & 0x7F | 0x80)
        length >>= 7
    return bytes([*header, length]) + value
