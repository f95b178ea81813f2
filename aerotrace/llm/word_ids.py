"""Token ids of words, each different word encoded once for as long as a task remembers it."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

#: Different words that a task remembers before it starts afresh, which bounds its memory.
MOST_WORDS = 500_000


class WordIds:
    """Looks up words' ids, and asks ``encode`` for those of new words: it gives the ids of all its
    words end to end, and how many each word has."""

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], id_type: type):
        self._encode, self._type = encode, id_type
        self._forget()

    def _forget(self) -> None:
        self._numbers: dict[str, int] = {}
        self._bounds, self._ids = np.zeros(1, np.int64), np.empty(0, self._type)
        self._used = 0

    @staticmethod
    def _room(array: np.ndarray, size: int) -> np.ndarray:
        """``array``, or a copy of twice the room if ``size`` doesn't fit."""
        if size <= len(array):
            return array
        return np.concatenate([array, np.zeros(max(size - len(array), len(array)), array.dtype)])

    def __call__(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``words`` end to end, and how many each has."""
        if len(self._numbers) > MOST_WORDS:
            self._forget()
        coded = words.dictionary_encode()
        vocabulary = coded.dictionary.to_pylist()
        numbers = [self._numbers.get(w, -1) for w in vocabulary]
        new = [w for w, n in zip(vocabulary, numbers) if n < 0]
        if new:
            ids, sizes = self._encode(new)
            n = len(self._numbers)
            self._bounds = self._room(self._bounds, n + len(new) + 1)
            self._bounds[n + 1 : n + len(new) + 1] = self._used + np.cumsum(sizes)
            self._ids = self._room(self._ids, self._used + len(ids))
            self._ids[self._used : self._used + len(ids)] = ids
            self._used += len(ids)
            self._numbers.update(zip(new, range(n, n + len(new))))
            numbers = [self._numbers[w] for w in vocabulary]
        number = np.array(numbers, np.int64)[coded.indices.to_numpy(zero_copy_only=False)]
        first = self._bounds[number]
        each = self._bounds[number + 1] - first
        shift = first - np.cumsum(each) + each
        places = np.repeat(shift, each)
        places += np.arange(len(places))
        return self._ids[places], each
