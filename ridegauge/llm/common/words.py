"""Vectorized word tokenization of text batches into flat arrays, with rolling n-gram hashes."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from ridegauge.llm.common import arrays

WHITE_SPACE = b" \t\n\v\f\r"

# Half-open ranges of word positions within a text.
SPANS_SCHEMA = "array<struct<start:int,end:int>>"


class HashSets(NamedTuple):
    """Flattened sets of 64-bit hashes: set ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def split(self) -> list[np.ndarray]:
        return [self.values[start:end] for start, end in pairwise(self.bounds.tolist())]

    def digests(self) -> list[bytes]:
        """Return a 128-bit digest per set. Equal sets have equal digests."""
        return [xxhash.xxh3_128_digest(members) for members in self.split()]


class TokenizedTexts:
    """A batch of texts split into words on ``separators``, which must include the line feed.

    Words are indexed across the whole batch and compared with A-Z lowercased. Text ``i`` contains
    the words from ``bounds[i]`` up to ``bounds[i + 1]`` (exclusive). A null text has no words.
    """

    def __init__(self, texts: pa.Array, separators: bytes = WHITE_SPACE):
        self._texts = texts
        self.data, self.byte_bounds = arrays.join_bytes(texts, b"\n")
        word_byte_table = bytes(byte not in separators for byte in range(256))
        is_word_byte = np.frombuffer(self.data.translate(word_byte_table), bool)
        edges = np.flatnonzero(np.diff(is_word_byte, prepend=False, append=False))
        self.starts, self.ends = edges[::2], edges[1::2]
        self.bounds = np.searchsorted(self.starts, self.byte_bounds)
        self.counts = np.diff(self.bounds)
        self.owners = np.repeat(np.arange(len(texts)), self.counts)

        words_and_gaps = arrays.split_bytes(
            self.data.lower(), np.append(edges, len(self.data))
        )
        self.folded = words_and_gaps.take(np.arange(0, len(edges), 2))
        encoded = self.folded.dictionary_encode()
        vocab_hashes = map(
            xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)
        )
        hashes = np.fromiter(vocab_hashes, np.uint64)[encoded.indices.to_numpy()]

        # Prefix sums of a polynomial hash give the hash of any n-gram in constant time.
        base = int(arrays.random_keys(0, 1)[0]) | 1
        powers = np.cumprod(np.full(len(hashes), base, np.uint64))
        self._inverses = np.cumprod(
            np.full(len(hashes), pow(base, -1, 2**64), np.uint64)
        )
        self._sums = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(hashes * powers)]
        )

    def __len__(self) -> int:
        return len(self.starts)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of ``width`` words that fits within one text."""
        return arrays.concat_ranges(
            self.bounds[:-1], np.maximum(self.counts - width + 1, 0)
        )

    def hashes(self, starts: np.ndarray, widths: np.ndarray | int) -> np.ndarray:
        """Return a 64-bit hash for each n-gram defined by ``starts`` and ``widths``."""
        sums = self._sums[starts + widths] - self._sums[starts]
        return arrays.mix64(sums * self._inverses[starts])

    def shingle_sets(
        self, starts: np.ndarray, counts: np.ndarray, width: int
    ) -> HashSets:
        """Return the sorted, distinct shingle hashes of each word span.

        Spans must be non-empty. A span shorter than ``width`` produces a single shingle.
        """
        sizes = np.maximum(counts - width + 1, 1)
        widths = np.repeat(np.minimum(counts, width), sizes)
        multisets = HashSets(
            self.hashes(arrays.concat_ranges(starts, sizes), widths),
            arrays.sizes_to_offsets(sizes),
        )
        for multiset in multisets.split():
            multiset.sort()
        is_first = np.ones(len(multisets.values), bool)
        is_first[1:] = multisets.values[1:] != multisets.values[:-1]
        is_first[multisets.bounds[:-1]] = True
        return HashSets(
            multisets.values[is_first],
            arrays.sizes_to_offsets(is_first)[multisets.bounds],
        )

    def marked(self, spans: pa.ListArray) -> np.ndarray:
        """Return a boolean mask of the words covered by each text's spans (``SPANS_SCHEMA``)."""
        text_indices, flat_spans = arrays.unnest(spans)
        starts, ends = (
            self.bounds[text_indices] + field.to_numpy()
            for field in flat_spans.flatten()
        )
        return arrays.coverage_mask(starts, ends, len(self))

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the words selected by ``mask`` in each text."""
        return np.bincount(self.owners[mask], minlength=len(self.counts))

    def spans(self, mask: np.ndarray) -> pa.ListArray:
        """Convert a word mask to the maximal contiguous spans of each text (``SPANS_SCHEMA``)."""
        first_words, last_words = self._runs(mask)
        offsets = self.bounds[self.owners[first_words]]
        fields = [
            (first_words - offsets).astype(np.int32),
            (last_words + 1 - offsets).astype(np.int32),
        ]
        flat_spans = pa.StructArray.from_arrays(fields, ["start", "end"])
        return arrays.to_list_array(
            flat_spans, np.searchsorted(first_words, self.bounds)
        )

    def without(self, mask: np.ndarray) -> pa.Array:
        """Return the texts with each masked word span removed, keeping surrounding separators."""
        first_words, last_words = self._runs(mask)
        sizes = self.ends[last_words] - self.starts[first_words]
        drop_indices = np.concatenate(
            [
                self.byte_bounds[:-1],
                arrays.concat_ranges(self.starts[first_words], sizes),
            ]
        )
        drop_indices.sort()
        data = np.delete(np.frombuffer(self.data, np.uint8), drop_indices)
        texts = arrays.split_bytes(
            data, self.byte_bounds - np.searchsorted(drop_indices, self.byte_bounds)
        )
        return pc.if_else(self._texts.is_valid(), texts.view(pa.large_string()), None)

    def _runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        positions = np.flatnonzero(mask)
        # Adding the text index leaves a gap between texts, so runs never cross a text boundary.
        shifted_positions = positions + self.owners[positions]
        is_run_start = np.diff(shifted_positions, prepend=-2) > 1
        return positions[is_run_start], positions[np.roll(is_run_start, -1)]
