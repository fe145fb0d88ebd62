"""Read the vocabulary from a SentencePiece model file."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

SPACE_MARK = "▁"

# Enum values for piece types and model types, as stored in the model file.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2


@dataclass(frozen=True)
class Vocabulary:
    """A model's ``pieces``, ``scores`` and ``kinds`` by token id. ``dummy_prefix`` prepends a space to each text."""

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    kinds: tuple[int, ...]
    model_kind: int
    dummy_prefix: bool

    def surfaces(self) -> list[bytes]:
        """Return the bytes that each token id decodes to."""
        special_surfaces = {CONTROL: b"", UNKNOWN: " ⁇ ".encode()}
        return [
            (
                bytes.fromhex(piece[3:5])
                if kind == BYTE
                else special_surfaces.get(kind, piece.replace(SPACE_MARK, " ").encode())
            )
            for piece, kind in zip(self.pieces, self.kinds)
        ]


def read_vocabulary(model_file: str) -> Vocabulary:
    """Read a lossless unigram or BPE model: one with byte fallback and no normalisation or user-defined pieces.

    This is the configuration language models use. Any other raises ``ValueError`` to avoid producing mismatched ids.
    """
    model_fields = list(_iter_protobuf_fields(Path(model_file).read_bytes()))
    entries = [
        dict(_iter_protobuf_fields(value))
        for field_number, value in model_fields
        if field_number == 1
    ]
    trainer_spec, normalizer_spec = (
        dict(_iter_protobuf_fields(dict(model_fields).get(field_number, b"")))
        for field_number in (2, 3)
    )
    vocabulary = Vocabulary(
        pieces=tuple(entry[1].decode() for entry in entries),
        scores=tuple(
            struct.unpack("<f", entry.get(2, bytes(4)))[0] for entry in entries
        ),
        kinds=tuple(entry.get(3, NORMAL) for entry in entries),
        model_kind=trainer_spec.get(3, UNIGRAM),
        dummy_prefix=bool(normalizer_spec.get(3, True)),
    )
    unsupported_conditions = {
        "is neither unigram nor BPE": vocabulary.model_kind not in (UNIGRAM, BPE),
        "has no byte fallback": vocabulary.kinds.count(BYTE) != 256,
        "has user-defined or unused pieces": {USER_DEFINED, UNUSED}
        & set(vocabulary.kinds),
        "normalises characters": normalizer_spec.get(2),
        "rearranges white space": normalizer_spec.get(4, True)
        or not normalizer_spec.get(5, True)
        or trainer_spec.get(24),
    }
    if reasons := [
        reason for reason, applies in unsupported_conditions.items() if applies
    ]:
        raise ValueError(f"{model_file} {' and '.join(reasons)}.")
    return vocabulary


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs from a protobuf message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        if tag & 7 == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if tag & 7 == 2
                else ({1: 8, 5: 4}[tag & 7], offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        yield tag >> 3, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] & 0x80:
        value = value | (message[offset] & 0x7F) << shift
        shift = shift + 7
        offset = offset + 1
    return value | message[offset] << shift, offset + 1
