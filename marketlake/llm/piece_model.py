"""Pieces and scores of a SentencePiece model file."""

from __future__ import annotations

from dataclasses import dataclass

import regex
from sentencepiece import sentencepiece_model_pb2

SPACE = "▁"

_NORMAL, _BYTE = 1, 6
#: White space goes with what follows it; letters and other characters are apart.
_BY_LETTERS = r"▁*(?:[\p{L}\p{M}]+|[^\p{L}\p{M}▁]+)|▁+"
_BY_SPACES = r"▁*[^▁]+|▁+"


@dataclass
class PieceModel:
    """Score and id of each piece, the id of byte 0, and the bytes that every id stands for."""

    scores: dict[str, float]
    ids: dict[str, int]
    first_byte: int
    spelled: list[bytes]

    @property
    def units(self) -> str:
        """Pattern that cuts a text where no piece can lie across the cut."""
        by_letters = regex.compile(_BY_LETTERS)
        return _BY_LETTERS if all(by_letters.fullmatch(p) for p in self.scores) else _BY_SPACES


def read_model(model_file: str) -> PieceModel:
    """Reads a model that merges pairs of pieces, the best score first.

    The model must keep texts as they are but for one added leading space, and spell
    unknown characters in bytes.
    """
    proto = sentencepiece_model_pb2.ModelProto()
    with open(model_file, "rb") as file:
        proto.ParseFromString(file.read())
    rules, kinds = proto.normalizer_spec, [p.type for p in proto.pieces]
    if proto.trainer_spec.model_type != proto.trainer_spec.BPE or kinds.count(_BYTE) != 256:
        raise ValueError("only merging models with byte pieces are supported")
    if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.add_dummy_prefix:
        raise ValueError("only models without normalisation and with an added leading space are supported")
    first_byte = kinds.index(_BYTE)
    normal = [(i, p) for i, p in enumerate(proto.pieces) if p.type == _NORMAL]
    spelled = [b""] * len(kinds)
    for i, piece in normal:
        spelled[i] = piece.piece.replace(SPACE, " ").encode("utf-8")
    spelled[first_byte:first_byte + 256] = [bytes([b]) for b in range(256)]
    return PieceModel({p.piece: p.score for _, p in normal}, {p.piece: i for i, p in normal}, first_byte, spelled)
