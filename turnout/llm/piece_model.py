"""Load the vocabulary from a SentencePiece model file."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

# Enum values for piece types and model types, as defined by the file format.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
_UNIGRAM, _BPE = 1, 2

SPACE_MARK = "▁"


@dataclass(frozen=True)
class PieceModel:
    """The text, score and type of each token id, with whitespace markers replaced by spaces.

    For a unigram model, scores are log probabilities. If `merges` is set, the model uses byte-pair
    encoding (BPE) and the scores define the merge order.
    """

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    kinds: tuple[int, ...]
    merges: bool = False
    leading_space: bool = True

    @classmethod
    def load(cls, path: str | Path) -> PieceModel:
        """Load a `.model` file. Models that normalise input cannot round-trip and are rejected."""
        fields = list(_fields(Path(path).read_bytes()))
        entries = [
            dict(_fields(value)) for field_number, value in fields if field_number == 1
        ]
        trainer, normaliser = (
            dict(_fields(dict(fields).get(field_number, b"")))
            for field_number in (2, 3)
        )
        kinds = tuple(entry.get(3, NORMAL) for entry in entries)
        model_type = trainer.get(3, _UNIGRAM)
        whitespace_as_suffix = trainer.get(24)
        normalisation_rules = normaliser.get(2)
        remove_extra_whitespace = normaliser.get(4, True)
        if normalisation_rules or remove_extra_whitespace:
            raise ValueError(f"{path} normalises its input, which loses text")
        if (
            model_type not in (_UNIGRAM, _BPE)
            or whitespace_as_suffix
            or USER_DEFINED in kinds
        ):
            raise ValueError(f"{path} is not a plain unigram or byte-pair model")
        return cls(
            pieces=tuple(
                entry[1].decode().replace(SPACE_MARK, " ") for entry in entries
            ),
            scores=tuple(
                struct.unpack("<f", entry.get(2, bytes(4)))[0] for entry in entries
            ),
            kinds=kinds,
            merges=model_type == _BPE,
            leading_space=bool(normaliser.get(3, True)),
        )

    def ids_of_kind(self, kind: int) -> dict[str, int]:
        """Return a piece-to-id mapping for all pieces of the given type."""
        return {
            self.pieces[id_]: id_
            for id_, piece_kind in enumerate(self.kinds)
            if piece_kind == kind
        }

    def surfaces(self) -> list[bytes]:
        """Return each id's decoded bytes: empty for control pieces, U+FFFD for the unknown piece."""
        special = {CONTROL: "", UNKNOWN: "�"}
        return [
            (
                bytes.fromhex(piece[3:5])
                if kind == BYTE
                else special.get(kind, piece).encode()
            )
            for piece, kind in zip(self.pieces, self.kinds)
        ]


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        offset += 1
        byte = message[offset - 1]
        return byte if byte < 0x80 else byte & 0x7F | read_varint() << 7

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            length = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            offset += length
            yield field_number, message[offset - length : offset]
