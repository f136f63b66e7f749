"""Word-by-word text encoding with a cache of frequent words."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# About 80 MB per Python worker. A slightly higher limit would double the dict's hash table.
MAX_CACHED_WORDS = 690_000

_RETAINED_FRACTION = 0.48
_MAX_CACHED_WORD_LENGTH = 48


def _split_words(
    texts: list[bytes], boundary_table: np.ndarray
) -> tuple[pa.BinaryArray, pa.Int32Array]:
    """Return a flat array of the words in all texts, and the index of each text's first word."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    text_offsets = np.cumsum([0, *map(len, texts)])
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = boundary_table.ravel()[
        data[:-1].astype(np.uint16) << 8 | data[1:]
    ]
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
    words = pa.Array.from_buffers(pa.binary(), len(word_offsets) - 1, buffers)
    return words, pa.array(np.searchsorted(word_offsets, text_offsets), pa.int32())


class WordCache(dict):
    """Bounded cache where ``cache[word]`` returns ``compute(word)``, memoized for short words.

    When full, it evicts roughly the newest half, since frequent words tend to be inserted first.
    """

    def __init__(self, compute: Callable[[bytes], bytes], size: int = MAX_CACHED_WORDS):
        super().__init__()
        self._compute = compute
        self._size = size

    def __missing__(self, word: bytes) -> bytes:
        result = self._compute(word)
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            if len(self) >= self._size:
                for _ in range(len(self) - int(_RETAINED_FRACTION * self._size)):
                    self.popitem()
            self[word] = result
        return result

    def encode(self, texts: list[bytes], boundary_table: np.ndarray) -> list[bytes]:
        """Encode each text by concatenating the encodings of its words.

        Texts are split between bytes a and b wherever ``boundary_table[a, b]`` is true. Only the
        distinct words in the batch are processed in Python.
        """
        words, text_offsets = _split_words(texts, boundary_table)
        dict_array = words.dictionary_encode()
        distinct_words = dict_array.dictionary.to_numpy(zero_copy_only=False)
        results = pa.array(
            list(map(self.__getitem__, distinct_words)), pa.binary()
        ).take(dict_array.indices)
        return pc.binary_join(
            pa.ListArray.from_arrays(text_offsets, results), b""
        ).to_pylist()
