"""Edit-distance join routines for a single line, a pair of lines, or one tile of a large candidate block.

Blocking keys and sketches are computed from `code_point_low_bytes`, which truncates each code point to
one byte. Truncation never increases the edit distance, so these filters produce no false negatives.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
from xxhash import xxh3_64_intdigest

from sheetpanel.llm.texts import HASH_MULTIPLIER, window_hashes

# Segment widths are rounded down to this many significant bits, so that lines of similar length share an index.
_WIDTH_BITS = 3

# In a large block, nearly every pair is pruned within this many code points of its first mismatch.
_PAIR_BATCH_SIZE = 12
_PAIRS_AT_ONCE = 1 << 14


def code_point_low_bytes(line: bytes) -> bytes:
    """Return the low byte of each code point in a UTF-8 line."""
    return line if line.isascii() else _code_points(line).astype(np.uint8).tobytes()


class LineBlockingKeys:
    """Generates 63-bit blocking keys. Any two lines within edit distance `edits` share at least one key."""

    def __init__(self, edits: int):
        self._edits = edits
        self._layouts = {}
        num_classes = 2 * edits + 1
        self._outside = [
            bytes(byte for byte in range(256) if byte % num_classes != i)
            for i in range(num_classes)
        ]

    def segments(self, line: bytes) -> list[int]:
        """Return the keys of a line's `edits` + 1 segments, followed by the keys of its probe substrings.

        For two similar lines, the longer line's keys include one of the shorter line's segment keys.
        """
        if len(line) not in self._layouts:
            self._layouts[len(line)] = _key_slices(len(line), self._edits)
        return [
            xxh3_64_intdigest(line[span], index) >> 1
            for span, index in self._layouts[len(line)]
        ]

    def classes(self, line: bytes) -> list[int]:
        """Hash the line's subsequence for each of 2 * `edits` + 1 byte classes. An edit changes at most two keys."""
        return [
            xxh3_64_intdigest(line.translate(None, excluded), i) >> 1
            for i, excluded in enumerate(self._outside)
        ]


def bigram_sketch(line: bytes) -> int:
    """Return a 64-bit sketch in which each bigram flips one bit. An edit changes at most four bits."""
    bigram_hashes = window_hashes(np.frombuffer(line, np.uint8), 2)
    bit_offsets = (
        bigram_hashes ^ bigram_hashes >> np.uint64(32)
    ) * HASH_MULTIPLIER >> np.uint64(58)
    return int(np.bitwise_xor.reduce(np.uint64(1) << bit_offsets).view(np.int64))


def is_within(one: bytes, other: bytes, edits: int) -> bool:
    """Return whether the code point Levenshtein distance between two UTF-8 lines is at most `edits` (up to 30)."""
    shorter, longer = sorted(map(_code_points, (one, other)), key=len)
    length_diff = len(longer) - len(shorter)
    if length_diff > edits:
        return False
    for _ in ("start", "end"):
        prefix_length = _common_prefix_length(shorter, longer)
        shorter = shorter[prefix_length:][::-1]
        longer = longer[prefix_length:][::-1]
    match_masks = _matches(
        shorter, np.concatenate([np.full(edits, -1), longer, np.full(edits, -1)]), edits
    )
    return all(
        distance <= edits
        for distance in _iter_distance_bounds(match_masks.tolist(), length_diff, edits)
    )


def find_lines_with_earlier_match(
    lines: list[bytes], sketches: np.ndarray, query_mask: np.ndarray, edits: int
) -> set[int]:
    """Return the indices of lines selected by `query_mask` that are within edit distance `edits` of an earlier line."""
    code_points = [_code_points(line) for line in lines]
    lengths = np.array([len(line) for line in code_points], np.int32)
    is_candidate = abs(lengths[:, None] - lengths) <= edits
    is_candidate &= (
        np.bitwise_count((sketches[:, None] ^ sketches).view(np.uint64)) <= 4 * edits
    )
    later, earlier = np.nonzero(np.tril(is_candidate, -1) & query_mask[:, None])
    pairs = np.stack(
        [later, earlier, _common_prefix_lengths(lines, code_points, later, earlier)]
    )
    concatenated = np.concatenate(code_points)
    matched_indices = set()
    for start in range(0, len(later), _PAIRS_AT_ONCE):
        batch = pairs[:, start : start + _PAIRS_AT_ONCE]
        for i, j, _ in batch.T[
            _distance_lower_bound(concatenated, lengths, *batch, edits) <= edits
        ].tolist():
            if i not in matched_indices and is_within(lines[i], lines[j], edits):
                matched_indices.add(i)
    return matched_indices


def _distance_lower_bound(
    concatenated: np.ndarray,
    lengths: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    prefix_lengths: np.ndarray,
    edits: int,
) -> np.ndarray:
    """Return a lower bound on each line pair's edit distance, using the code points after its common prefix."""
    offsets = lengths.cumsum() - lengths

    def extract_window(indices: np.ndarray, margin: int) -> np.ndarray:
        pos = prefix_lengths + np.arange(-margin, _PAIR_BATCH_SIZE + margin)[:, None]
        return np.where(
            (pos >= prefix_lengths) & (pos < lengths[indices]),
            concatenated.take(offsets[indices] + pos, mode="clip"),
            -1,
        )

    shorter, longer = np.where(
        lengths[left] <= lengths[right], [left, right], [right, left]
    )
    match_masks = _matches(
        extract_window(shorter, 0), extract_window(longer, edits), edits
    )
    *_, lower_bound = _iter_distance_bounds(
        match_masks, lengths[longer] - lengths[shorter], edits
    )
    return lower_bound


def _matches(shorter: np.ndarray, padded_longer: np.ndarray, edits: int) -> np.ndarray:
    """Return a bitmask per code point of the shorter line, marking its matches within the longer line's band."""
    return sum(
        (padded_longer[bit : bit + len(shorter)] == shorter) << bit
        for bit in range(2 * edits + 1)
    )


def _iter_distance_bounds(
    match_masks: Iterable, length_diff: int | np.ndarray, edits: int
) -> Iterator:
    """Yield a lower bound on the edit distance after each code point, for one pair or an array of pairs.

    Uses Hyyrö's bit-vector algorithm (2003) on a band of 2 * `edits` + 1 diagonals. Bit t represents the
    row that is t - `edits` below the main diagonal, and the vectors hold the deltas between rows.
    The distance is read from the diagonal where both lines end, offset from the main one by `length_diff`.
    """
    band_mask = (2 << 2 * edits) - 1
    vert_neg = (1 << edits) - 1
    vert_pos = band_mask ^ vert_neg
    distance = length_diff
    for match_mask in match_masks:
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        ) & band_mask
        distance = distance + (~diag_zero >> (edits + length_diff) & 1)
        yield distance
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        vert_pos = (diag_zero & vert_pos | ~(diag_zero >> 1 | horiz_pos)) & band_mask
        vert_neg = diag_zero >> 1 & horiz_pos


def _key_slices(length: int, edits: int) -> list[tuple[slice, int]]:
    """Return the slice and index ID for each of a line's blocking keys, with one index per segment and width.

    Half of the segments are anchored to the start of the line and half to its end. One half must have
    fewer edits than segments, so it contains an unchanged segment with no more edits than segments
    between it and its anchor. Probes therefore shift by up to that many positions in either direction.
    """

    def build_slice(width: int, segment: int, shift: int) -> tuple[slice, int]:
        depth, from_end = divmod(segment, 2)
        start = (
            length - (depth + 1) * width - shift if from_end else depth * width + shift
        )
        return slice(start, start + width), width * (edits + 1) + segment

    segments = [
        (_segment_width(length, edits), segment, 0) for segment in range(edits + 1)
    ]
    probes = [
        (_segment_width(candidate_length, edits), segment, shift)
        for candidate_length in range(length - edits, length + 1)
        for segment in range(edits + 1)
        for shift in range(-(segment // 2), segment // 2 + 1)
    ]
    return [build_slice(*spec) for spec in dict.fromkeys(segments + probes)]


def _segment_width(length: int, edits: int) -> int:
    width = length // (edits + 1)
    dropped_bits = max(width.bit_length() - _WIDTH_BITS, 0)
    return width >> dropped_bits << dropped_bits


def _code_points(line: bytes) -> np.ndarray:
    return np.frombuffer(line.decode(errors="replace").encode("utf-32-le"), "<i4")


def _common_prefix_length(one: np.ndarray, other: np.ndarray) -> int:
    return np.append(one[: len(other)] != other[: len(one)], True).argmax()


def _common_prefix_lengths(
    lines: list[bytes],
    code_points: list[np.ndarray],
    left: np.ndarray,
    right: np.ndarray,
) -> np.ndarray:
    """Return each pair's longest common prefix (LCP) length as a range minimum over the sorted lines' LCP array."""
    order = sorted(range(len(lines)), key=lines.__getitem__)
    positions = np.arange(len(order))
    lcp = np.array(
        [
            0,
            *(
                _common_prefix_length(code_points[i], code_points[j])
                for i, j in pairwise(order)
            ),
        ],
        np.int32,
    )
    range_min = np.minimum.accumulate(
        np.where(positions > positions[:, None], lcp, lcp.max()), axis=1
    )
    ranks = np.argsort(order)
    return range_min[
        np.minimum(ranks[left], ranks[right]), np.maximum(ranks[left], ranks[right])
    ]
