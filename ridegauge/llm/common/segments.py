"""Encode each distinct text segment once and reuse the result for repeated occurrences."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from ridegauge.llm.common.tasks import get_sizes

_SEGMENTS_PER_CALL = 256


class SegmentEncoder:
    """Caching wrapper for an encoder of context-independent segments, such as words.

    Token ids are cached for the first ``capacity`` bytes of distinct segments, which quickly cover
    all frequent ones. Each Python worker has its own cache.
    """

    def __init__(
        self, encode: Callable[[list[str]], pa.ListArray], capacity: int = 6_000_000
    ):
        self._encode, self._capacity = encode, capacity
        self._segments = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, segments: pa.Array, offsets: np.ndarray) -> pa.ListArray:
        """Return token ids per text, where consecutive ``offsets`` delimit each text's segments."""
        n_cached = len(self._segments)
        combined = pa.concat_arrays([self._segments, segments.cast(pa.large_binary())])
        encoded = combined.dictionary_encode()
        id_chunks = [self._ids]
        for start in range(n_cached, len(encoded.dictionary), _SEGMENTS_PER_CALL):
            uncached = encoded.dictionary.slice(start, _SEGMENTS_PER_CALL).to_numpy(
                zero_copy_only=False
            )
            id_chunks.append(
                self._encode([segment.decode(errors="replace") for segment in uncached])
            )
        ids = pa.concat_arrays(id_chunks)
        n_to_cache = int(
            np.count_nonzero(get_sizes(encoded.dictionary).cumsum() <= self._capacity)
        )
        self._segments, self._ids = encoded.dictionary[:n_to_cache], ids[:n_to_cache]
        token_ids = ids.take(encoded.indices[n_cached:])
        return pa.ListArray.from_arrays(
            token_ids.offsets.take(offsets), token_ids.values
        )
