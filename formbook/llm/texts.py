"""Text batches stored as a single byte array, and their word spans. Tasks process text in this representation."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from formbook.llm.arrays import (
    from_binary_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    iter_batch_slices,
    segment_sum,
    to_binary_array,
)
from formbook.llm.hashing import xxh64

BLOCK_BYTES = 2**20
SPACE = ord(" ")


class TextBatch(NamedTuple):
    """A batch of UTF-8 texts, where text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array) -> TextBatch:
        return cls(*from_binary_array(strings))

    @property
    def count(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.Array:
        return to_binary_array(self.data, self.offsets)

    def lower_ascii(self) -> TextBatch:
        """Lowercase ASCII letters, leaving all other bytes unchanged."""
        is_upper = self.data - np.uint8(ord("A")) < 26
        return TextBatch(self.data + is_upper * np.uint8(32), self.offsets)

    def without(self, removal_mask: np.ndarray) -> TextBatch:
        """Return the texts without the bytes selected by ``removal_mask``."""
        return TextBatch(
            self.data[~removal_mask],
            self.offsets - lengths_to_offsets(segment_sum(removal_mask, self.offsets)),
        )

    def between(self, start: int, end: int) -> TextBatch:
        """Return the portion of each text that falls within ``data[start:end]``."""
        sliced_data = self.data[start:end]
        return TextBatch(
            sliced_data, np.clip(self.offsets - start, 0, len(sliced_data))
        )

    def stretches(
        self, window_size: int, of_characters: bool = False
    ) -> Iterator[TextSegment]:
        """Yield segments of about ``BLOCK_BYTES`` bytes to bound array sizes for very long texts.

        Segments overlap so that every window of ``window_size`` words (or characters) is in exactly one segment.
        """
        start_mask_fn = starts_character if of_characters else _word_start_mask
        start = 0
        segment_size = BLOCK_BYTES
        while start + segment_size < len(self.data):
            boundaries = (
                start
                + 1
                + np.flatnonzero(
                    start_mask_fn(self.data[start : start + segment_size])[1:]
                )
            )
            if len(boundaries) < 2 * window_size:
                segment_size *= 2
            else:
                yield TextSegment(
                    self.between(start, boundaries[-1]),
                    boundaries[-window_size] - start,
                )
                start = boundaries[-window_size]
                segment_size = BLOCK_BYTES
        yield TextSegment(self.between(start, len(self.data)), len(self.data) - start)

    def words(self) -> Spans:
        """Split each text into words on ASCII whitespace (space, and tab through carriage return)."""
        return self.split(is_space(self.data))

    def split(self, separator_mask: np.ndarray) -> Spans:
        """Split each text into maximal runs of bytes not selected by ``separator_mask``."""
        is_content = ~separator_mask
        is_boundary = np.zeros(len(is_content) + 1, bool)
        is_boundary[1:-1] = is_content[1:] != is_content[:-1]
        is_boundary[self.offsets] = True
        starts = np.flatnonzero(is_boundary[:-1] & is_content)
        ends = np.flatnonzero(is_boundary[1:] & is_content) + 1
        return Spans(self.data, starts, ends, np.searchsorted(starts, self.offsets))


class TextSegment(NamedTuple):
    """A byte range of a text batch. The next segment starts ``own_bytes`` bytes into this one."""

    texts: TextBatch
    own_bytes: int


class Spans(NamedTuple):
    """Sorted, non-overlapping byte ranges of ``data``, such as words. Text ``i``'s spans start at index ``offsets[i]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def per_text(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def text_numbers(self) -> np.ndarray:
        return parent_indices(self.per_text)

    def hashes(self) -> np.ndarray:
        return xxh64(self.data, self.starts, self.ends)

    def to_arrow(self) -> pa.Array:
        with_gaps = to_binary_array(
            self.data,
            np.append(np.column_stack([self.starts, self.ends]), len(self.data)),
        )
        return with_gaps.take(np.arange(0, len(with_gaps), 2))

    def where(self, mask: np.ndarray) -> Spans:
        return Spans(
            self.data,
            self.starts[mask],
            self.ends[mask],
            lengths_to_offsets(mask)[self.offsets],
        )

    def windows(self, window_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of each window of ``window_size`` spans within a text, and the window count per text."""
        window_counts = np.maximum(self.per_text - window_size + 1, 0)
        return concat_ranges(self.offsets[:-1], window_counts), window_counts

    def spaced(self) -> Spans:
        """Copy the spans into a new buffer, with exactly one space after each."""
        span_bytes, _ = from_binary_array(self.to_arrow())
        span_offsets = lengths_to_offsets(self.ends - self.starts + 1)
        is_content = np.ones(span_offsets[-1], bool)
        is_content[span_offsets[1:] - 1] = False
        data = np.full(span_offsets[-1], SPACE, np.uint8)
        data[is_content] = span_bytes
        return Spans(data, span_offsets[:-1], span_offsets[1:] - 1, self.offsets)

    def joined(self) -> TextBatch:
        """Join each text's spans with single spaces."""
        spaced = self.spaced()
        has_spans = self.per_text > 0
        offsets = np.append(spaced.starts, len(spaced.data))[self.offsets]
        return TextBatch(
            np.delete(spaced.data, offsets[1:][has_spans] - 1),
            offsets - lengths_to_offsets(has_spans),
        )


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == SPACE) | (data - np.uint8(ord("\t")) <= ord("\r") - ord("\t"))


def starts_character(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 != 0x80


def casefold_code_points(
    strings: Iterable[str],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Case-fold the strings and return their code points, string offsets and an alphanumeric mask."""
    casefolded = [string.casefold() for string in strings]
    code_points = np.frombuffer("".join(casefolded).encode("utf-32-le"), np.uint32)
    is_alphanumeric = np.zeros(sys.maxunicode + 1, bool)
    is_alphanumeric[code_points] = True
    distinct_code_points = np.flatnonzero(is_alphanumeric)
    is_alphanumeric[distinct_code_points] = [
        chr(code_point).isalnum() for code_point in distinct_code_points
    ]
    return (
        code_points,
        lengths_to_offsets(
            np.fromiter(map(len, casefolded), np.int64, len(casefolded))
        ),
        is_alphanumeric[code_points],
    )


def block_slices(strings: pa.Array, target_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Group whole texts into slices of about ``target_bytes`` bytes to bound a task's intermediate arrays."""
    return iter_batch_slices(from_binary_array(strings)[1], target_bytes)


def _word_start_mask(data: np.ndarray) -> np.ndarray:
    is_whitespace = is_space(data)
    return np.append(True, is_whitespace[:-1]) & ~is_whitespace
