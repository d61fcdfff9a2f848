"""SentencePiece segmentation as a chunked Viterbi search over a lattice.

A path is a sequence of pieces. For a unigram model, a transition scores its piece's log probability.
For a BPE model, it scores 0 if encoding the two adjacent pieces in isolation yields the same two
pieces, and is disallowed otherwise. This leaves exactly one path, the one the BPE merges produce
(Berglund and van der Merwe, 2023).

The state at a chunk boundary is the piece covering the preceding character, represented by how far
it extends before and after the boundary. A chunk's transfer matrix holds the best score from each
start state to each end state. Matrices are combined with the max-plus product, which is associative.
"""

from __future__ import annotations

import functools
import itertools
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import sentencepiece
from sentencepiece import sentencepiece_model_pb2 as model_format

State = tuple[int, int]
Matrix = dict[tuple[State, State], float]

SPACE_MARK = "▁"

_UNKNOWN_PENALTY = 10.0


@dataclass(frozen=True)
class Chunk:
    """``text[begin:end]`` of a normalised document, with one max piece length of context per side."""

    text: str
    begin: int
    end: int


class PieceModel:
    """A unigram or BPE model with byte fallback and without user-defined symbols."""

    def __init__(self, serialized: bytes):
        proto = model_format.ModelProto.FromString(serialized)
        spec = proto.trainer_spec
        self._merges = spec.model_type == spec.BPE
        if (
            spec.model_type not in (spec.BPE, spec.UNIGRAM)
            or spec.treat_whitespace_as_suffix
            or not spec.byte_fallback
            or any(
                piece.type in (piece.USER_DEFINED, piece.UNUSED)
                for piece in proto.pieces
            )
        ):
            raise ValueError(
                "Need a unigram or BPE model with byte fallback and no added symbols."
            )
        self.adds_space = proto.normalizer_spec.add_dummy_prefix
        self.surfaces = [
            _surface_bytes(piece, spec.unk_surface) for piece in proto.pieces
        ]
        self.unknown_surface = spec.unk_surface.encode()
        self._pieces = {
            piece.piece.replace(SPACE_MARK, " "): (piece_id, piece.score)
            for piece_id, piece in enumerate(proto.pieces)
            if piece.type == piece.NORMAL
        }
        self._reach = max(map(len, self._pieces))
        self._unknown_score = (
            min(score for _, score in self._pieces.values()) - _UNKNOWN_PENALTY
        )
        embedded_seps = {
            sep for piece in self._pieces for sep in re.findall(r"(?<=\S)[ \n]", piece)
        }
        self.separators = "".join(sep for sep in " \n" if sep not in embedded_seps)
        self._whole = sentencepiece.SentencePieceProcessor(model_proto=serialized)
        proto.normalizer_spec.precompiled_charsmap = b""
        proto.normalizer_spec.add_dummy_prefix = False
        proto.normalizer_spec.remove_extra_whitespaces = False
        self._plain = sentencepiece.SentencePieceProcessor(
            model_proto=proto.SerializeToString()
        )
        self._step = functools.lru_cache(1 << 18)(self._score_step)

    def normalize(self, text: str) -> str:
        """Apply the model's normalisation and replace space markers with plain spaces."""
        return self._whole.normalize(text).replace(SPACE_MARK, " ")

    def encode_closed(self, texts: list[str]) -> pa.ListArray:
        """Encode normalised texts that start and end on guaranteed piece boundaries."""
        return pa.array(self._plain.encode(texts, num_threads=1), pa.list_(pa.int32()))

    def chunks(self, text: str, size: int) -> Iterator[Chunk]:
        """Split normalised text into chunks of ``size`` characters, ignoring piece boundaries."""
        for begin in range(0, len(text), size):
            offset = max(begin - self._reach, 0)
            end = min(begin + size, len(text))
            yield Chunk(text[offset : end + self._reach], begin - offset, end - offset)

    def transfer_matrix(self, chunk: Chunk) -> Matrix:
        """Compute the chunk's transfer matrix, up to an additive constant."""
        reduced, _, _ = self._without_closed_part(chunk)
        paths = self._forward(reduced, list(self._entries(reduced)))
        return {
            (
                _state_at_boundary(entry, reduced.begin),
                _state_at_boundary(span, reduced.end),
            ): score
            for span, best in paths.items()
            if span[1] >= reduced.end
            for entry, (score, _) in best.items()
        }

    def backtrace(
        self, chunk: Chunk, first: State, last: State
    ) -> tuple[list, str, list]:
        """Return the best path between two states: (head ids, ``encode_closed`` input, tail ids)."""
        reduced, splice_pos, interior_text = self._without_closed_part(chunk)
        entry = (reduced.begin - first[0], reduced.begin + first[1])
        paths = self._forward(reduced, [entry])
        span = (reduced.end - last[0], reduced.end + last[1])
        head: list[int] = []
        tail: list[int] = []
        while span != entry:
            (head if span[0] < splice_pos else tail).extend(
                self._ids(reduced.text[slice(*span)])[::-1]
            )
            span = paths[span][entry][1]
        return head[::-1], interior_text, tail[::-1]

    def _without_closed_part(self, chunk: Chunk) -> tuple[Chunk, int, str]:
        """Remove the text between the first and last guaranteed boundary, where all paths agree."""
        text = chunk.text

        def is_boundary(pos: int) -> bool:
            return text[pos] in self.separators and not text[pos - 1].isspace()

        positions = range(max(chunk.begin, 1), chunk.end)
        first = next(filter(is_boundary, positions), chunk.end)
        last = next(filter(is_boundary, reversed(positions)), chunk.end)
        reduced = Chunk(
            text[:first] + text[last:], chunk.begin, chunk.end - (last - first)
        )
        return reduced, first, text[first:last]

    def _entries(self, chunk: Chunk) -> Iterator[tuple[int, int]]:
        if chunk.begin == 0:
            yield 0, 0
        for start in range(chunk.begin):
            yield from (
                (start, stop)
                for stop in self._stops(chunk, start)
                if stop >= chunk.begin
            )

    def _stops(self, chunk: Chunk, start: int) -> list[int]:
        candidates = range(start + 2, min(start + self._reach, len(chunk.text)) + 1)
        return [
            start + 1,
            *(stop for stop in candidates if chunk.text[start:stop] in self._pieces),
        ]

    def _forward(self, chunk: Chunk, entries: list[tuple[int, int]]) -> dict:
        """Compute the best score and backpointer for each reachable span and entry span."""
        paths = {entry: {entry: (0.0, None)} for entry in entries}
        spans_by_end = defaultdict(list)
        for entry in entries:
            spans_by_end[entry[1]].append(entry)
        for start in range(chunk.begin, chunk.end):
            for stop in self._stops(chunk, start) if start in spans_by_end else ():
                best = {}
                for prev_span in spans_by_end[start]:
                    step_score = self._step(
                        chunk.text[slice(*prev_span)], chunk.text[start:stop]
                    )
                    for entry, (score, _) in (
                        paths[prev_span].items() if step_score is not None else ()
                    ):
                        if entry not in best or score + step_score > best[entry][0]:
                            best[entry] = (score + step_score, prev_span)
                if best:
                    paths[start, stop] = best
                    spans_by_end[stop].append((start, stop))
        return paths

    def _score_step(self, prev_piece: str, piece: str) -> float | None:
        if not self._merges:
            return (
                self._pieces[piece][1] if piece in self._pieces else self._unknown_score
            )
        is_valid_pair = self._plain.encode(prev_piece + piece) == self._ids(
            prev_piece
        ) + self._ids(piece)
        return 0.0 if is_valid_pair else None

    def _ids(self, piece: str) -> list[int]:
        return (
            [self._pieces[piece][0]]
            if piece in self._pieces
            else self._plain.encode(piece)
        )


def multiply(left: Matrix, right: Matrix) -> Matrix:
    """Compute the max-plus product, taking the best score over all intermediate states."""
    transitions = defaultdict(list)
    for (middle, last), score in right.items():
        transitions[middle].append((last, score))
    product: Matrix = {}
    for (first, middle), left_score in left.items():
        for last, score in transitions[middle]:
            product[first, last] = max(
                left_score + score, product.get((first, last), float("-inf"))
            )
    return product


def boundary_states(matrices: list[Matrix]) -> list[State]:
    """Return the best path's state at every boundary, using a recursive pairwise scan."""
    if len(matrices) == 1:
        return list(max(matrices[0], key=matrices[0].get))
    pairs = [matrices[i : i + 2] for i in range(0, len(matrices), 2)]
    outer_states = boundary_states([functools.reduce(multiply, pair) for pair in pairs])
    states = outer_states[:1]
    for pair, (first, last) in zip(
        pairs, itertools.pairwise(outer_states), strict=True
    ):
        if len(pair) == 2:
            left, right = pair
            middle_states = [
                m for start, m in left if start == first and (m, last) in right
            ]
            states.append(
                max((left[first, m] + right[m, last], m) for m in middle_states)[1]
            )
        states.append(last)
    return states


def _state_at_boundary(span: tuple[int, int], boundary: int) -> State:
    return boundary - span[0], span[1] - boundary


def _surface_bytes(
    piece: model_format.ModelProto.SentencePiece, unknown_surface: str
) -> bytes:
    if piece.type == piece.BYTE:
        return bytes([int(piece.piece[1:-1], 16)])
    special_surfaces = {piece.CONTROL: "", piece.UNKNOWN: unknown_surface}
    return special_surfaces.get(
        piece.type, piece.piece.replace(SPACE_MARK, " ")
    ).encode()
