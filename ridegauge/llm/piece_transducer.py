"""A SentencePiece model compiled into a cascade of weighted finite-state transducers.

- The normalizer rewrites whitespace and prepends the dummy prefix.
- The lexicon is the closure of a trie of the pieces. An out-of-vocabulary character takes a
  fallback arc, which emits its UTF-8 bytes.
- The grammar weights a piece given its predecessor. For a unigram model, the weight is the piece's
  negated score. BPE scores only rank merges, so the BPE grammar accepts only adjacent pairs that
  BPE leaves unchanged. The BPE segmentation is the only one made up entirely of such pairs
  (Berglund, Martens and van der Merwe, 2024).

An input is composed with the cascade lazily, and its encoding is the shortest path in the tropical
semiring: weights are summed along a path, and the minimum-weight path is selected.
"""

import math
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from ridegauge.llm.common import arrays

SPACE_MARK = "▁"

# SentencePiece scores an unknown character as the minimum piece score minus this penalty.
UNKNOWN_PENALTY = 10.0

_FALLBACK = -1
_PAIR_CACHE_SIZE = 500_000
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = (
    ModelProto.SentencePiece.Type.Value(name)
    for name in ("NORMAL", "UNKNOWN", "CONTROL", "BYTE")
)


def compile_model(model_file: str) -> "PieceTransducer":
    """Compile a BPE or unigram model with byte fallback and the identity character map."""
    model = ModelProto.FromString(Path(model_file).read_bytes())
    trainer = model.trainer_spec
    normalizer = model.normalizer_spec
    pieces = [(entry.piece, entry.score, entry.type) for entry in model.pieces]
    violations = {
        "BPE or unigram pieces": trainer.model_type
        not in (TrainerSpec.BPE, TrainerSpec.UNIGRAM),
        "byte fallback": not trainer.byte_fallback,
        "the identity character map": bool(normalizer.precompiled_charsmap),
        "spaces marked before words": trainer.treat_whitespace_as_suffix
        or not normalizer.escape_whitespaces,
        "no user-defined or unused pieces": any(
            kind not in (_NORMAL, _UNKNOWN, _CONTROL, _BYTE) for _, _, kind in pieces
        ),
    }
    if any(violations.values()):
        raise ValueError(
            f"the model must have {', '.join(filter(violations.get, violations))}"
        )

    # The cascade treats the space marker as a space, to avoid rewriting every space in the input.
    trim_rules = [("^ +", ""), (" {2,}", " "), (f"[ {SPACE_MARK}]+$", "")]
    rewrites = [
        *(trim_rules if normalizer.remove_extra_whitespaces else []),
        (SPACE_MARK, " "),
    ]
    add_prefix = normalizer.add_dummy_prefix
    is_bpe = trainer.model_type == TrainerSpec.BPE
    return PieceTransducer(pieces, rewrites, add_prefix, is_bpe, trainer.unk_surface)


class PieceTransducer:
    """The compiled transducer cascade and its inverse. See :func:`compile_model`."""

    def __init__(
        self, pieces: list, rewrites: list, add_prefix: bool, is_bpe: bool, unknown: str
    ):
        self._rewrites = rewrites
        self._prefixed = add_prefix
        self._is_bpe = is_bpe
        self._spellings = [piece.replace(SPACE_MARK, " ") for piece, _, _ in pieces]
        self._kinds = np.array([kind for _, _, kind in pieces])
        self._scores = {}
        self._byte_ids = {}
        self._pairs = {}
        # A lexicon state is [arcs by character, id of the piece ending here, final weight].
        self._root = [{}, None, 0.0]
        self._joined = np.zeros((256, 256), bool)
        self._joined[:, 0x80:0xC0] = True

        outputs = []
        for piece_id, (surface, (_, score, kind)) in enumerate(
            zip(self._spellings, pieces)
        ):
            if kind == _NORMAL:
                self._add_piece(surface, piece_id, score)
                outputs.append(surface.encode())
            elif kind == _BYTE:
                self._byte_ids[byte := int(surface[1:-1], 16)] = piece_id
                outputs.append(bytes([byte]))
            else:
                outputs.append(unknown.encode() if kind == _UNKNOWN else b"")
        self._outputs = pa.array(outputs, pa.binary())
        self._fallback_weight = UNKNOWN_PENALTY - min(self._scores.values())

    def _add_piece(self, surface: str, piece_id: int, score: float) -> None:
        state = self._root
        for character in surface:
            state = state[0].setdefault(character, [{}, None, 0.0])
        state[1:] = piece_id, -score
        self._scores[surface] = score
        for left_byte, right_byte in pairwise(surface.encode()):
            self._joined[left_byte, right_byte] = True

    def segments(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Normalize and split texts, returning the segments and each text's offset into them.

        Splits fall on boundaries that no piece can span. Every path returns to the root state
        there, so the segments can be searched independently.
        """
        for pattern, replacement in self._rewrites:
            texts = pc.replace_substring_regex(texts, pattern, replacement)
        if self._prefixed:
            prefixed = pc.binary_replace_slice(texts, 0, 0, " ")
            texts = pc.if_else(pc.equal(texts, ""), texts, prefixed)
        data, offsets = arrays.join_bytes(texts)
        byte_pairs = np.ndarray(len(data) + 1, ">u2", b"\0" + data + b"\0", strides=1)
        is_boundary = ~self._joined.reshape(-1)[byte_pairs]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return arrays.split_bytes(data, boundaries), np.searchsorted(
            boundaries, offsets
        )

    def shortest_paths(self, segments: list[str]) -> pa.ListArray:
        """Return the token ids on the minimum-weight path for each normalized segment."""
        return pa.array(
            [self._shortest_path(text) for text in segments], pa.list_(pa.int32())
        )

    def _shortest_path(self, text: str) -> list[int]:
        """Relax arcs by input position, which is a topological order of the composition.

        One backpointer per position is enough: the unigram grammar ignores the predecessor, and
        the BPE grammar accepts only one path to each position.
        """
        size = len(text)
        root = self._root
        fallback_weight = self._fallback_weight
        distance = [0.0] + [math.inf] * size
        backpointers = [(0, _FALLBACK)] * (size + 1)
        for start in range(size):
            previous_id = backpointers[start][1]
            path_weight = distance[start]
            is_unconstrained = not self._is_bpe or previous_id == _FALLBACK
            state, end = root[0].get(text[start]), start + 1
            if (
                state is None or state[1] is None
            ) and path_weight + fallback_weight < distance[end]:
                distance[end], backpointers[end] = path_weight + fallback_weight, (
                    start,
                    _FALLBACK,
                )
            while state:
                arcs, piece_id, weight = state
                if piece_id is not None and path_weight + weight < distance[end]:
                    if is_unconstrained or self._may_follow(previous_id, piece_id):
                        distance[end], backpointers[end] = path_weight + weight, (
                            start,
                            piece_id,
                        )
                state, end = end < size and arcs.get(text[end]), end + 1

        ids, end = [], size
        while end:
            end, piece_id = backpointers[end]
            if piece_id == _FALLBACK:
                ids.extend(
                    self._byte_ids[byte] for byte in reversed(text[end].encode())
                )
            else:
                ids.append(piece_id)
        return ids[::-1]

    def _may_follow(self, left: int, right: int) -> bool:
        """Check if the BPE grammar allows ``right`` after ``left``; computed lazily and cached."""
        key = left << 32 | right
        allowed = self._pairs.get(key)
        if allowed is None:
            if len(self._pairs) >= _PAIR_CACHE_SIZE:
                self._pairs.clear()
            pair = [self._spellings[left], self._spellings[right]]
            allowed = self._pairs[key] = self._merged("".join(pair)) == pair
        return allowed

    def _merged(self, text: str) -> list[str]:
        """Apply BPE merges to a short text, highest score first and leftmost on ties."""
        symbols = list(text)
        while scores := [
            self._scores.get(a + b, -math.inf) for a, b in pairwise(symbols)
        ]:
            if (best_score := max(scores)) == -math.inf:
                break
            index = scores.index(best_score)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        return symbols

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode token ids to text. A null list, or one with an invalid id, decodes to null."""
        row_indices, flat_ids = arrays.unnest(ids)
        flat_ids = flat_ids.fill_null(-1).to_numpy()
        is_valid_id = (flat_ids >= 0) & (flat_ids < len(self._kinds))
        is_valid_row = ids.is_valid().to_numpy(zero_copy_only=False)
        is_valid_row[row_indices[~is_valid_id]] = False
        emits_text = is_valid_id & (self._kinds.take(flat_ids, mode="clip") != _CONTROL)
        flat_ids = flat_ids[emits_text]
        offsets = np.searchsorted(row_indices[emits_text], np.arange(len(ids) + 1))
        joined = pc.binary_join(
            arrays.to_list_array(self._outputs.take(flat_ids), offsets), b""
        )

        texts = []
        for data, start in zip(joined.to_pylist(), offsets.tolist()):
            if (
                self._prefixed
                and data[:1] == b" "
                and self._kinds[flat_ids[start]] == _NORMAL
            ):
                data = data[1:]
            texts.append(data.decode(errors="replace"))
        return pa.array(texts, pa.string(), mask=~is_valid_row)
