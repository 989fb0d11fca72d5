"""A SentencePiece model compiled to a cascade of weighted finite-state transducers.

    text  o  normaliser  o  (pieces | fallback)*  o  merge order

The cascade is composed with the input on the fly, and the encoding is the shortest path through the
resulting lattice in the tropical semiring (min, +). A unigram piece's weight is its negated score.
BPE scores are merge priorities and are not additive. However, a sequence is the BPE encoding of its
text if and only if every adjacent pair is the BPE encoding of that pair's text (Berglund, Martens and
van der Merwe, "Constructing a BPE Tokenization DFA", 2024). For BPE, the last stage therefore uses
the previous piece as its state, and assigns weight 0 to valid transitions and infinity to all others.
"""

import math
from collections.abc import Iterable, Mapping
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from cratewise.llm.piece_model import BYTE, NORMAL, SPACE_MARK, UNKNOWN, PieceModel
from cratewise.llm.ragged import (
    to_binary_array,
    flatten_bytes,
    to_code_points,
    lengths_to_offsets,
    spans,
    segment_sum,
)

_CODE_POINT_BITS = 21
_END_SENTINEL = 0x110000
_UNKNOWN_PENALTY = 10.0
_PAIR_CACHE_SIZE = 1_048_573


class Trie:
    """A deterministic acceptor of labelled strings, vectorised over all start positions in the input."""

    def __init__(self, labels: Mapping[str, int]) -> None:
        arcs, final_labels = {}, {}
        for string, label in labels.items():
            state = 0
            for character in string:
                state = arcs.setdefault(
                    state << _CODE_POINT_BITS | ord(character), len(arcs) + 1
                )
            final_labels[state] = label
        self._arcs = pd.Index(np.fromiter(arcs, np.int64))
        self._labels = np.array(
            [final_labels.get(state, -1) for state in range(len(arcs) + 1)], np.int32
        )

    def matches(self, code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and label of every match, shortest first. Strings must end with ``_END_SENTINEL``."""
        starts = np.arange(len(code_points))
        states = np.zeros(len(code_points), np.int64)
        results = []
        while not results or len(starts):
            states = (
                self._arcs.get_indexer(
                    states << _CODE_POINT_BITS | code_points[starts + len(results)]
                )
                + 1
            )
            active = np.flatnonzero(states)
            starts, states = starts[active], states[active]
            labels = self._labels[states]
            accepted = np.flatnonzero(labels >= 0)
            results.append((starts[accepted], labels[accepted]))
        return tuple(map(np.concatenate, zip(*results)))


class Normaliser:
    """The unweighted first stage: leftmost-longest rewrite rules, followed by whitespace normalisation."""

    def __init__(self, model: PieceModel) -> None:
        self._rules = [
            (len(source), target) for source, target in model.rewrites.items()
        ]
        self._sources = Trie(
            {source: rule_id for rule_id, source in enumerate(model.rewrites)}
        )
        self._squeeze = model.squeeze_spaces
        self._prefix = " " * model.dummy_prefix

    def apply(self, texts: pa.Array) -> pa.Array:
        """Normalise texts to the form used by the vocabulary."""
        normalised = self._rewrite(texts) if self._rules else texts
        if self._squeeze:
            normalised = pc.utf8_ltrim(
                pc.replace_substring_regex(normalised, "  +", " "), " "
            )
        normalised = pc.replace_substring(
            pc.binary_replace_slice(normalised, 0, 0, self._prefix), SPACE_MARK, " "
        )
        normalised = pc.utf8_rtrim(normalised, " ") if self._squeeze else normalised
        return pc.if_else(pc.equal(texts, ""), texts, normalised)

    def _rewrite(self, texts: pa.Array) -> pa.Array:
        code_points, offsets, _ = _to_terminated_code_points(texts)
        longest_match = np.full(len(code_points), -1)
        starts, rule_ids = self._sources.matches(code_points)
        longest_match[starts] = rule_ids
        rewritten = []
        for text, offset in zip(texts.to_pylist(), offsets):
            parts, cursor = [], 0
            for start in np.flatnonzero(
                longest_match[offset : offset + len(text)] >= 0
            ):
                if start >= cursor:
                    length, target = self._rules[longest_match[offset + start]]
                    parts += [text[cursor:start], target]
                    cursor = start + length
            rewritten.append("".join(parts) + text[cursor:])
        return pa.array(rewritten, texts.type)


class BpeAcceptor:
    """An acceptor of valid BPE encodings, with lazily computed and cached transitions.

    Stores each piece's merge sequence: the cost and the leftmost and rightmost symbols at each step.
    """

    def __init__(self, model: PieceModel, ids: Mapping[str, int]) -> None:
        if not set("".join(ids)) <= ids.keys():
            raise ValueError("every character of a BPE piece must be a piece itself")
        costs = {text: -model.pieces[piece_id].score for text, piece_id in ids.items()}
        self._size = len(model.pieces)
        self.buildable = {}
        offsets = []
        steps = []
        for piece_id, piece in enumerate(model.pieces):
            offsets.append(len(steps))
            symbols = list(piece.text) if piece.kind == NORMAL else []
            while len(symbols) > 1:
                cost, i = min(
                    (costs.get(a + b, math.inf), i)
                    for i, (a, b) in enumerate(pairwise(symbols))
                )
                if cost == math.inf:
                    break
                steps.append((cost, ids[symbols[0]], ids[symbols[-1]]))
                symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
            steps.append((math.inf, piece_id, piece_id))
            if len(symbols) == 1:
                self.buildable[piece.text] = piece_id
        self._firsts = np.array(offsets)
        self._costs, self._left_edges, self._right_edges = map(np.array, zip(*steps))
        merges = {
            ids[text[:split]] * self._size + ids[text[split:]]: cost
            for text, cost in costs.items()
            for split in range(1, len(text))
            if text[:split] in ids and text[split:] in ids
        }
        self._merges = pd.Index(np.fromiter(merges, np.int64))
        self._merge_costs = np.array([*merges.values(), math.inf])
        self._remembered: np.ndarray | None = None

    def weights(self, prev_ids: np.ndarray, next_ids: np.ndarray) -> np.ndarray:
        """Return 0 where the next piece may follow the previous one, and infinity otherwise."""
        if self._remembered is None:
            self._remembered = np.full(_PAIR_CACHE_SIZE, -1)
        pair_keys = prev_ids.astype(np.int64) * self._size + next_ids
        entries = self._remembered[pair_keys % _PAIR_CACHE_SIZE]
        cache_misses = np.flatnonzero(entries >> 1 != pair_keys)
        if len(cache_misses):
            codes, new_keys = pd.factorize(pair_keys[cache_misses])
            new_entries = new_keys << 1 | self._merge_across(
                *np.divmod(new_keys, self._size)
            )
            self._remembered[new_keys % _PAIR_CACHE_SIZE], entries[cache_misses] = (
                new_entries,
                new_entries[codes],
            )
        return np.where(entries & 1, math.inf, 0.0)

    def _merge_across(self, prev_ids: np.ndarray, next_ids: np.ndarray) -> np.ndarray:
        """Return whether a merge crosses the boundary between each pair of pieces.

        Replays both pieces' merges, lowest cost first, breaking ties by leftmost position.
        """
        has_crossing = np.zeros(len(prev_ids), bool)
        pending = np.arange(len(prev_ids))
        left = self._firsts[prev_ids]
        right = self._firsts[next_ids]
        while len(pending):
            boundary_keys = (
                self._right_edges[left] * self._size + self._left_edges[right]
            )
            boundary_cost = self._merge_costs[self._merges.get_indexer(boundary_keys)]
            left_cost = self._costs[left]
            right_cost = self._costs[right]
            has_crossing[pending] = crosses = (boundary_cost < left_cost) & (
                boundary_cost <= right_cost
            )
            active = ~crosses & (np.minimum(left_cost, right_cost) < math.inf)
            advance_left = left_cost <= right_cost
            pending = pending[active]
            left = (left + advance_left)[active]
            right = (right + ~advance_left)[active]
        return has_crossing


class PieceTransducer:
    """The full transducer cascade, which encodes texts as piece ids."""

    def __init__(self, model: PieceModel) -> None:
        ids = {
            piece.text: piece_id
            for piece_id, piece in enumerate(model.pieces)
            if piece.kind == NORMAL
        }
        kinds = np.array([piece.kind for piece in model.pieces])
        [self._unknown] = np.flatnonzero(kinds == UNKNOWN)
        self._byte_ids = np.flatnonzero(kinds == BYTE) if model.byte_fallback else None
        self._normaliser = Normaliser(model)
        self._separates = _boundary_byte_pairs(ids)
        self._merge_order = BpeAcceptor(model, ids) if model.is_bpe else None
        self._pieces = Trie(self._merge_order.buildable if model.is_bpe else ids)
        self._lengths = np.where(
            kinds == NORMAL, [len(piece.text) for piece in model.pieces], 1
        )
        self._weights = np.array(
            [1.0 if model.is_bpe else -piece.score for piece in model.pieces]
        )
        self._weights[self._unknown] = (
            self._weights[kinds == NORMAL].max() + _UNKNOWN_PENALTY
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened ids and the id count per text. Duplicate segments are encoded only once."""
        segments, segments_per_text = self._stretches(self._normaliser.apply(texts))
        encoded = segments.dictionary_encode()
        ids, counts = self._shortest_paths(encoded.dictionary)
        codes = encoded.indices.to_numpy()
        ids = ids[spans(lengths_to_offsets(counts)[codes], counts[codes])]
        counts = segment_sum(counts[codes], segments_per_text)
        if self._byte_ids is None:
            # Collapse consecutive unknown characters into a single id.
            keep_mask = (ids != self._unknown) | (np.roll(ids, 1) != self._unknown)
            keep_mask[lengths_to_offsets(counts)[:-1][counts > 0]] = True
            return ids[keep_mask], segment_sum(keep_mask, counts)
        return ids, counts

    def _stretches(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into segments at character boundaries that no piece spans, where all paths converge."""
        data, lengths = flatten_bytes(texts)
        is_start = np.ones(len(data), bool)
        is_start[1:] = self._separates.take(data[:-1].astype(np.uint16) << 8 | data[1:])
        is_start[lengths_to_offsets(lengths)[:-1][lengths > 0]] = True
        starts = np.flatnonzero(is_start)
        return to_binary_array(data, np.diff(starts, append=len(data))), np.diff(
            starts.searchsorted(lengths_to_offsets(lengths))
        )

    def _shortest_paths(self, segments: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Run Viterbi over all lattices at once: relax arcs position by position, then backtrack.

        Each prefix has a unique BPE encoding, so only the best incoming piece per position is stored.
        """
        code_points, offsets, lengths = _to_terminated_code_points(segments)
        depths = np.arange(len(code_points)) - np.repeat(offsets, lengths + 1)
        starts, labels = self._arcs(code_points)
        order = np.argsort(
            depths.astype(np.min_scalar_type(lengths.max(initial=0)))[starts],
            kind="stable",
        )
        starts, labels = starts[order], labels[order]
        distances = np.where(depths == 0, 0.0, math.inf)
        best_labels = np.full(len(code_points), self._unknown, np.int32)
        for low, high in pairwise(lengths_to_offsets(np.bincount(depths[starts]))):
            start, label = starts[low:high], labels[low:high]
            end = start + self._lengths[label]
            distance = distances[start] + self._weights[label]
            if self._merge_order:
                distance += self._merge_order.weights(best_labels[start], label)
            improved = np.flatnonzero(distance < distances[end])
            distances[end[improved]], best_labels[end[improved]] = (
                distance[improved],
                label[improved],
            )

        id_counts = np.zeros(len(code_points), np.int64)
        positions = offsets + lengths
        while len(positions):
            id_counts[positions] = 1
            positions = positions - self._lengths[best_labels[positions]]
            positions = positions[depths[positions] > 0]
        if self._byte_ids is None:
            return np.repeat(best_labels, id_counts), segment_sum(
                id_counts, lengths + 1
            )
        fallbacks = np.flatnonzero((id_counts > 0) & (best_labels == self._unknown))
        fallback_chars = code_points[fallbacks - 1]
        id_counts[fallbacks] = np.searchsorted(
            [0, 0x80, 0x800, 0x10000], fallback_chars, "right"
        )
        ids = np.repeat(best_labels, id_counts)
        ids[ids == self._unknown] = self._byte_ids[
            np.frombuffer(fallback_chars.tobytes().decode("utf-32-le").encode(), "u1")
        ]
        return ids, segment_sum(id_counts, lengths + 1)

    def _arcs(self, code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each matching piece's start and label, plus fallbacks where no single-character piece matches."""
        starts, labels = self._pieces.matches(code_points)
        needs_fallback = code_points != _END_SENTINEL
        needs_fallback[starts[self._lengths[labels] == 1]] = False
        fallbacks = np.flatnonzero(needs_fallback)
        return np.append(starts, fallbacks), np.append(
            labels, np.full(len(fallbacks), self._unknown)
        )


def _to_terminated_code_points(
    strings: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the code points with ``_END_SENTINEL`` after each string, plus each string's offset and length."""
    code_points, lengths = to_code_points(strings)
    return (
        np.insert(code_points, lengths_to_offsets(lengths)[1:], _END_SENTINEL),
        lengths_to_offsets(lengths + 1)[:-1],
        lengths,
    )


def _boundary_byte_pairs(pieces: Iterable[str]) -> np.ndarray:
    """Return a mask of byte pairs that are safe to split, indexed by ``first * 256 + second``.

    A pair is safe to split if its second byte starts a character and no piece contains the pair.
    """
    is_boundary = np.arange(1 << 16) & 0xC0 != 0x80
    is_boundary[
        [
            first << 8 | second
            for piece in pieces
            for first, second in pairwise(piece.encode())
        ]
    ] = False
    return is_boundary
