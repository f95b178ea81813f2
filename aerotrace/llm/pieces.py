"""Texts to SentencePiece ids and back, with the merges of byte-pair models done on numpy arrays.

A model's pieces say which neighbouring symbols may merge, best score first and leftmost first. All
new words of a slice lie end to end in one array of symbols. Each round finds every word's best
pair, merges all places where it stands, from the left, and closes the gaps, until no pair is left.
The ids are those that the library gives. It normalises the texts and decodes the ids.
"""

import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from aerotrace.llm.word_ids import WordIds

#: Bytes of text, and ids, that a task works on at a time, which bounds its memory.
SLICE_BYTES, SLICE_IDS = 4 << 20, 1 << 20
_SPACE = "▁"
#: The rank of pairs that don't merge, and a symbol that is merged into the one before it.
_NONE, _GONE = (1 << 31) - 1, -(1 << 31)


class Merges:
    """The merges of one model: pairs of symbols, the symbol they make and its rank (0 first).
    Symbols are numbered like pieces; characters that only stand inside pieces come after them."""

    def __init__(self, model: SentencePieceProcessor):
        size = model.get_piece_size()
        normal = [i for i in range(size) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        if any(model.is_unused(i) for i in normal):
            raise ValueError("models with unused pieces are not supported")
        pieces = {model.id_to_piece(i): i for i in normal}
        self._symbols = pieces | {c: size + i for i, c in enumerate(sorted({c for p in pieces for c in p} - pieces.keys()))}
        self._size, self._all = size, size + len(self._symbols)
        scores = {p: model.get_score(i) for p, i in pieces.items()}
        rank_of = {s: i for i, s in enumerate(sorted(set(scores.values()), reverse=True))}
        made = sorted(
            (self._symbols[p[:k]] * self._all + self._symbols[p[k:]], i, rank_of[scores[p]])
            for p, i in pieces.items()
            for k in range(1, len(p))
            if p[:k] in self._symbols and p[k:] in self._symbols
        )
        self._pairs, self._made, self._ranks = (np.array(x, t) for x, t in zip(zip(*made), (np.int64, np.int32, np.int32)))
        unknown = [model.unk_id()]
        byte = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self._spelled = lambda c: [byte[b] for b in c.encode()] if model.is_byte(byte[0]) else unknown
        #: No piece goes on from a word into the blank after it, so words can be encoded one by one.
        self.by_word = all(_SPACE not in p.lstrip(_SPACE) for p in pieces)

    def _ranked(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rank and the result of merging each pair; no rank where they don't merge."""
        pairs = np.where((left < 0) | (right < 0), -1, left.astype(np.int64) * self._all + right)
        at = np.minimum(np.searchsorted(self._pairs, pairs), len(self._pairs) - 1)
        return np.where(self._pairs[at] == pairs, self._ranks[at], np.int32(_NONE)), self._made[at]

    def _one_by_one(self, symbols: list[int]) -> list[int]:
        """The merges of one word in their order, from a heap."""
        after, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
        heap: list[tuple[int, int, int, int, int]] = []

        def add(places: list[int]) -> None:
            left = np.array([symbols[i] for i in places], np.int32)
            right = np.array([symbols[after[i]] for i in places], np.int32)
            for i, rank, made in zip(places, *(x.tolist() for x in self._ranked(left, right))):
                if rank < _NONE:
                    heapq.heappush(heap, (rank, i, symbols[i], symbols[after[i]], made))

        add(list(range(len(symbols) - 1)))
        while heap:
            _, i, left, right, made = heapq.heappop(heap)
            j = after[i]
            if symbols[i] != left or j >= len(symbols) or symbols[j] != right:
                continue
            symbols[i], symbols[j], after[i] = made, _GONE, after[j]
            if after[j] < len(symbols):
                before[after[j]] = i
            add([k for k in (before[i], i) if k >= 0 and after[k] < len(symbols)])
        return [s for s in symbols if s != _GONE]

    def __call__(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all ``words``, end to end, and how many each has."""
        codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        letters, at = np.unique(codes, return_inverse=True)
        # characters that are in no piece are below zero, and never merge
        known = np.array([self._symbols.get(chr(c), -1 - i) for i, c in enumerate(letters)], np.int32)
        symbols, word = known[at], np.repeat(np.arange(len(words), dtype=np.int32), [len(w) for w in words])
        done_symbols, done_words = [], []
        rank, made = np.full(len(symbols), _NONE, np.int32), np.zeros(len(symbols), np.int32)
        fresh = np.ones(len(symbols), bool)
        while len(symbols):
            # a symbol's rank is that of merging it with the next one; only those beside merges are new
            inside = np.append(word[:-1] == word[1:], False)
            at = np.flatnonzero(inside & (fresh | np.append(fresh[1:], False)))
            rank[at], made[at] = self._ranked(symbols[at], symbols[at + 1])
            rank[~inside] = _NONE
            if not fresh.all():
                # a new pair as good as the one just merged may come before other places of that one
                odd = np.unique(word[at[rank[at] <= best[at]]])
                if len(odd):
                    for w in odd:
                        ordered = self._one_by_one(known[np.searchsorted(letters, [ord(c) for c in words[w]])].tolist())
                        done_symbols.append(np.array(ordered, np.int32))
                        done_words.append(np.full(len(ordered), w, np.int32))
                    stay = ~np.isin(word, odd)
                    symbols, word, rank, made = symbols[stay], word[stay], rank[stay], made[stay]
                    if not len(symbols):
                        break
            starts = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            best = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.append(starts, len(word))))
            open_ = best < _NONE
            done_symbols.append(symbols[~open_])
            done_words.append(word[~open_])
            # of overlapping places every second one merges, counted from the left
            places = np.flatnonzero(open_ & (rank == best))
            run = np.diff(places, prepend=-2) > 1
            places = places[(places - places[run][np.cumsum(run) - 1]) % 2 == 0]
            symbols[places] = made[places]
            fresh = np.zeros(len(symbols), bool)
            fresh[places] = True
            open_[places + 1] = False
            symbols, word, rank, made, best, fresh = (x[open_] for x in (symbols, word, rank, made, best, fresh))
        symbols = np.concatenate([*done_symbols, np.empty(0, np.int32)])
        word = np.concatenate([*done_words, np.empty(0, np.int32)])
        order = np.argsort(word, kind="stable")
        return self._as_ids(symbols[order], word[order], letters, len(words))

    def _as_ids(self, symbols: np.ndarray, word: np.ndarray, letters: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Spell out symbols that are no pieces."""
        strange = (symbols < 0) | (symbols >= self._size)
        odd, which = np.unique(symbols[strange], return_inverse=True)
        inner = {i: c for c, i in self._symbols.items() if i >= self._size}
        spelled = [self._spelled(inner[s] if s >= 0 else chr(letters[-1 - s])) for s in odd.tolist()]
        each = np.array([len(s) for s in spelled], np.int64)
        sizes = np.ones(len(symbols), np.int64)
        sizes[strange] = each[which]
        ids = np.repeat(symbols, sizes)
        first, count = (np.cumsum(each) - each)[which], each[which]
        flat = np.array([i for s in spelled for i in s], np.int32)
        ids[np.repeat(strange, sizes)] = flat[np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())]
        return ids, np.bincount(word, sizes, n).astype(np.int64)


def _words(texts: list[str], by_word: bool) -> tuple[np.ndarray, pa.Array]:
    """Each text's first word, and the number of words at the end; and the words. A word goes from
    its leading blanks to the next ones."""
    joined = pa.array(texts, pa.large_string())
    _, offsets, data = joined.buffers()
    ends = np.frombuffer(offsets, np.int64)[: len(texts) + 1]
    raw = np.frombuffer(data, np.uint8)[: ends[-1]] if data else np.empty(0, np.uint8)
    start = np.zeros(len(raw) + 1, bool)
    if by_word and len(raw):
        blank = np.zeros(len(raw) + 3, bool)
        mark = _SPACE.encode()
        blank[3 : len(raw) + 1] = (raw[:-2] == mark[0]) & (raw[1:-1] == mark[1]) & (raw[2:] == mark[2])
        start[: len(raw)] = blank[3:] & ~blank[:-3]
    start[ends] = True
    start[-1] = False
    places = np.flatnonzero(start)
    bounds = np.append(places, len(raw))
    words = pa.LargeStringArray.from_buffers(len(places), pa.py_buffer(bounds), data) if len(places) else pa.array([], pa.large_string())
    return np.searchsorted(places, ends), words


def _slices(sizes: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Bounds of runs of rows with about ``most`` in all, one row at least."""
    ends, first = np.cumsum(sizes), 0
    while first < len(sizes):
        last = max(first + 1, int(np.searchsorted(ends, (ends[first - 1] if first else 0) + most, "right")))
        yield first, last
        first = last


def piece_ids(text: Column, model_bytes: bytes) -> Column:
    """The ids of ``text`` (array of int) by the SentencePiece byte-pair model in ``model_bytes``,
    without begin and end ids; none for null and empty texts."""

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = SentencePieceProcessor(model_proto=model_bytes)
        merges = Merges(model)
        known = WordIds(merges, np.int32)
        for batch in batches:
            texts = batch.fill_null("")
            lengths = pa.compute.binary_length(texts).to_numpy(zero_copy_only=False)
            ids, sizes = [np.empty(0, np.int32)], [np.zeros(1, np.int64)]
            for first, last in _slices(lengths, SLICE_BYTES):
                starts, words = _words(model.normalize(texts.slice(first, last - first).to_pylist()), merges.by_word)
                found, each = known(words)
                ids.append(found)
                sizes.append(np.diff(np.concatenate([[0], np.cumsum(each)])[starts]))
            yield pa.ListArray.from_arrays(np.cumsum(np.concatenate(sizes)).astype(np.int32), np.concatenate(ids))

    return encode(text)


def piece_text(ids: Column, model_bytes: bytes) -> Column:
    """The text that the SentencePiece model in ``model_bytes`` decodes from ``ids``; null for null."""

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = SentencePieceProcessor(model_proto=model_bytes)
        for batch in batches:
            sizes = batch.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            texts = []
            for first, last in _slices(sizes, SLICE_IDS):
                rows = batch.slice(first, last - first).to_pylist()
                texts += [None if r is None else t for r, t in zip(rows, model.decode([r or [] for r in rows], num_threads=1))]
            yield pa.array(texts, pa.string())

    return decode(ids)


def document_pieces(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode all documents and decode them again; digests of both. ``tokenizer_dir`` defaults to
    the environment variable TOKENIZER_DIR."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", piece_ids(F.col("text"), model).alias("ids"))
    return docs.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(piece_text(F.col("ids"), model).cast("binary"), 256).alias("decoded_sha256"),
    )
