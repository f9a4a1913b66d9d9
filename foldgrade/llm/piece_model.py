"""The vocabulary and settings of a SentencePiece BPE model."""

from __future__ import annotations

from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import sentencepiece_model_pb2

# SentencePiece's whitespace marker. The library also treats this character as a space in input text.
SPACE_MARK = "▁"

# Sentinel rank for symbol pairs that don't merge; greater than any real rank.
NO_MERGE = 1 << 30


@dataclass(frozen=True)
class PieceModel:
    """A BPE vocabulary with pieces stored using plain spaces. Lower ranks merge first; ties go leftmost."""

    ids: dict[str, int]
    ranks: dict[str, int]
    byte_ids: list[int]
    surfaces: list[bytes]
    leading_space: bool

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Load a ``.model`` file. Raises ``ValueError`` for unsupported models that would yield wrong IDs."""
        proto = sentencepiece_model_pb2.ModelProto.FromString(Path(path).read_bytes())
        trainer = proto.trainer_spec
        normaliser = proto.normalizer_spec
        piece_types = proto.SentencePiece
        ids, scores, byte_ids, surfaces = {}, {}, {}, []
        for piece_id, entry in enumerate(proto.pieces):
            if entry.type == piece_types.NORMAL:
                piece = entry.piece.replace(SPACE_MARK, " ")
                ids[piece], scores[piece] = piece_id, entry.score
                surfaces.append(piece.encode())
            elif entry.type == piece_types.BYTE:
                surfaces.append(bytes.fromhex(entry.piece[3:5]))
                byte_ids[surfaces[-1][0]] = piece_id
            else:
                surfaces.append(
                    trainer.unk_surface.encode()
                    if entry.type == piece_types.UNKNOWN
                    else b""
                )
        requirements = {
            "BPE with byte fallback": trainer.model_type == trainer.BPE
            and len(byte_ids) == 256,
            "no character rules": not (
                normaliser.precompiled_charsmap
                or proto.denormalizer_spec.precompiled_charsmap
            ),
            "white space kept": normaliser.escape_whitespaces
            and not normaliser.remove_extra_whitespaces,
            "no user-defined or unused pieces": all(
                entry.type not in (piece_types.USER_DEFINED, piece_types.UNUSED)
                for entry in proto.pieces
            ),
            "no pieces across words": all(
                " " not in piece.lstrip(" ") for piece in ids
            ),
            "a piece for every character in a piece": set("".join(ids)) <= ids.keys(),
        }
        if unmet := [
            requirement for requirement, is_met in requirements.items() if not is_met
        ]:
            raise ValueError(f"{path} is not supported; needed: {', '.join(unmet)}")
        score_to_rank = {
            score: rank
            for rank, score in enumerate(sorted(set(scores.values()), reverse=True))
        }
        ranks = {piece: score_to_rank[score] for piece, score in scores.items()}
        return cls(
            ids,
            ranks,
            [byte_ids[byte] for byte in range(256)],
            surfaces,
            normaliser.add_dummy_prefix,
        )

    def merges(self) -> list[tuple[str, str]]:
        """Return every pair of pieces whose concatenation is also in the vocabulary."""
        return [
            (piece[:i], piece[i:])
            for piece in self.ids
            for i in range(1, len(piece))
            if piece[:i] in self.ids and piece[i:] in self.ids
        ]

    def normalise(self, texts: pa.Array) -> pa.Array:
        """Replace whitespace markers with spaces and add the dummy prefix, if enabled, to non-empty texts."""
        texts = pc.replace_substring(texts, SPACE_MARK, " ")
        if not self.leading_space:
            return texts
        return pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
        )
