"""Toxicity scores of whole texts by a small recurrent network.

Every word has two kinds of input: how surprisingly often the word itself, and the character
sequences in it, stand in toxic training texts. A bidirectional gated recurrent network reads
windows of words, attention pools its states, and a text scores as its worst window. Windows
overlap by half and cover the whole text. Only labelled training texts reach the driver, in a
sample of bounded size; all else runs in tasks over slices of documents.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotrace.llm.words import mixed, split_texts, text_slices

LENGTH, STEP = 32, 16
HIDDEN = 6
GRAM = 5
#: Most labelled texts of each label that the network learns from.
MOST_TEXTS = 1200


class Scores(NamedTuple):
    """Sorted hashes of words or character sequences, and how strongly each tells toxic texts."""

    keys: np.ndarray
    values: np.ndarray

    def of(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.keys):
            return np.zeros(len(hashes), np.float32)
        at = np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)
        return np.where(self.keys[at] == hashes, self.values[at], 0).astype(np.float32)


def _hashed(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A hash of each word, the hashes of all byte sequences of ``GRAM`` in the words (with
    marks at both ends), and each sequence's word."""
    marked = pc.binary_join_element_wise("<", vocabulary, ">  ", "").cast(pa.binary())
    offsets, data = (np.frombuffer(b, t) for b, t in zip(marked.buffers()[1:], ("<i4", np.uint8)))
    offsets = offsets[marked.offset : marked.offset + len(marked) + 1].astype(np.int64)
    data = mixed(data[: offsets[-1]].astype(np.uint64) + np.uint64(1))
    odd = np.uint64(0x9E3779B97F4A7C15)
    grams = np.zeros(max(0, len(data) - GRAM + 1), np.uint64)
    for k in range(GRAM):
        grams = grams * odd + data[k : k + len(grams)]
    owner = np.repeat(np.arange(len(marked)), np.diff(offsets))
    grams, inside = mixed(grams), owner[: len(grams)] == owner[GRAM - 1 :]
    grams, owner = grams[inside], owner[: len(inside)][inside]
    place = np.arange(len(owner)) - np.searchsorted(owner, owner)
    words = np.zeros(len(marked), np.uint64)
    np.add.at(words, owner, mixed(grams + place.astype(np.uint64) * odd))
    return words, grams, owner


def _features(hashed, words: Scores, grams: Scores) -> np.ndarray:
    """Per word: its own score, the highest and the mean of its character sequences, and 1."""
    own, parts, owner = hashed
    out = np.ones((len(own), 4), np.float32)
    found = grams.of(parts)
    first = np.searchsorted(owner, np.arange(len(own)))
    out[:, 0] = words.of(own)
    if len(own):
        out[:, 1] = np.maximum.reduceat(found, first)
        out[:, 2] = np.add.reduceat(found, first) / np.diff(np.append(first, len(owner)))
    return out


def _windows(starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word places of every window, one row each, and its text. Places past the text's end are
    -1; a text without words has one window of these."""
    sizes = np.diff(starts)
    n = np.maximum(1, -(-(sizes - LENGTH) // STEP) + 1)
    text = np.repeat(np.arange(len(sizes)), n)
    first = (np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n)) * STEP
    places = first[:, None] + np.arange(LENGTH)
    return np.where(places < sizes[text, None], places + starts[text, None], -1), text


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Network:
    """Two gated recurrent layers (forward and backward), attention, and a logistic output."""

    def __init__(self, inputs: int = 4, hidden: int = HIDDEN, seed: int = 1):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        self.p = {"v": draw(2 * hidden), "u": draw(2 * hidden), "b": np.full(1, -1, np.float32)}
        for d in "fb":
            self.p |= {f"W{d}": draw(inputs, 3 * hidden), f"U{d}": draw(hidden, 3 * hidden)}

    def _layer(self, x: np.ndarray, places: np.ndarray, d: str, keep: list | None) -> np.ndarray:
        """States after each step, (step, window, hidden), for the words at ``places``."""
        given = (x @ self.p[f"W{d}"])[places.T]
        u, k = self.p[f"U{d}"], self.p[f"U{d}"].shape[0]
        state, out = np.zeros((len(places), k), np.float32), np.empty((LENGTH, len(places), k), np.float32)
        for t in range(LENGTH) if d == "f" else reversed(range(LENGTH)):
            past = state @ u
            gates = _sigmoid(given[t][:, : 2 * k] + past[:, : 2 * k])
            update, reset = gates[:, :k], gates[:, k:]
            new = np.tanh(given[t][:, 2 * k :] + reset * past[:, 2 * k :])
            if keep is not None:
                keep.append((t, state, update, reset, new, past[:, 2 * k :]))
            state = new + update * (state - new)
            out[t] = state
        return out

    def logits(self, x: np.ndarray, places: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """One number per window. ``x`` has the features of each word and, last, of a blank."""
        kept = {d: [] if keep is not None else None for d in "fb"}
        states = np.concatenate([self._layer(x, places, d, kept[d]) for d in "fb"], axis=2)
        weight = states @ self.p["v"]
        weight = np.exp(weight - weight.max(axis=0))
        weight /= weight.sum(axis=0)
        pooled = np.einsum("tw,twh->wh", weight, states)
        if keep is not None:
            keep |= {"steps": kept, "states": states, "weight": weight, "pooled": pooled}
        return pooled @ self.p["u"] + self.p["b"]

    def gradients(self, x: np.ndarray, places: np.ndarray, target: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean logistic loss of the windows."""
        keep: dict = {}
        error = ((_sigmoid(self.logits(x, places, keep)) - target) / len(target)).astype(np.float32)
        states, weight, k = keep["states"], keep["weight"], HIDDEN
        pooled = error[:, None] * self.p["u"]
        by_weight = np.einsum("twh,wh->tw", states, pooled)
        by_score = weight * (by_weight - (weight * by_weight).sum(axis=0))
        by_state = weight[:, :, None] * pooled + by_score[:, :, None] * self.p["v"]
        g = {"u": keep["pooled"].T @ error, "b": error.sum(keepdims=True), "v": np.einsum("tw,twh->h", by_score, states)}
        for d, part in (("f", slice(0, k)), ("b", slice(k, 2 * k))):
            w, u = np.zeros_like(self.p[f"W{d}"]), np.zeros_like(self.p[f"U{d}"])
            back = np.zeros((len(places), k), np.float32)
            for t, state, update, reset, new, past in reversed(keep["steps"][d]):
                back = back + by_state[t][:, part]
                by_new = back * (1 - update) * (1 - new * new)
                gates = np.concatenate([back * (state - new) * update * (1 - update), by_new * past * reset * (1 - reset)], axis=1)
                w += x[places[:, t]].T @ np.concatenate([gates, by_new], axis=1)
                through = np.concatenate([gates, by_new * reset], axis=1)
                u += state.T @ through
                back = back * update + through @ self.p[f"U{d}"].T
            g |= {f"W{d}": w, f"U{d}": u}
        return g


class Model(NamedTuple):
    words: Scores
    grams: Scores
    network: Network

    def score(self, texts: pa.Array) -> np.ndarray:
        """From 0 to 1, for every text its worst window."""
        words = split_texts(texts, folded=True)
        x = _features(_hashed(words.vocabulary), self.words, self.grams)
        x = np.vstack([x, np.zeros((1, x.shape[1]), np.float32)])
        codes = np.append(words.codes, len(x) - 1)
        places, text = _windows(words.starts)
        logits = np.concatenate([self.network.logits(x, codes[places[i : i + 8192]]) for i in range(0, len(places), 8192)])
        worst = np.full(len(texts), -np.inf)
        np.maximum.at(worst, text, logits)
        return _sigmoid(worst)


def _tell(toxic: np.ndarray, others: np.ndarray, share: float) -> np.ndarray:
    """How far the number of toxic texts with a feature exceeds chance, in standard errors."""
    chance = np.maximum(toxic + others, 0) * share
    return (np.clip((np.maximum(toxic, 0) - chance) / np.sqrt(chance + 1), -3, 9) / 3).astype(np.float32)


def train(texts: pa.Array, toxic: np.ndarray, rounds: int = 60, seed: int = 1) -> Model:
    """Learn from whole ``texts`` labelled ``toxic`` (1) or not (0).

    A text's own words don't count when its features are made, so that words seen once tell
    nothing. Each round learns from the window that now scores highest in every text.
    """
    words = split_texts(texts, folded=True)
    hashed, owner = _hashed(words.vocabulary), words.owners()
    own, parts, part_owner = hashed
    pairs = np.unique(owner * np.int64(len(own)) + words.codes)
    text, code = pairs // max(1, len(own)), pairs % max(1, len(own))
    share = float(np.mean(toxic)) if len(toxic) else 0.0

    def counted(keys: np.ndarray, label: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        found, at = np.unique(keys, return_inverse=True)
        return found, np.bincount(at, label, len(found)), np.bincount(at, 1 - label, len(found))

    first = np.searchsorted(part_owner, np.arange(len(own) + 1))
    n = np.diff(first)[code]
    grams = parts[np.repeat(first[code] - np.cumsum(n) + n, n) + np.arange(n.sum())]
    gram_text = np.repeat(text, n)
    order = np.lexsort((gram_text, grams))
    grams, gram_text = grams[order], gram_text[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (gram_text[1:] != gram_text[:-1])
    counts = [counted(own[code], toxic[text]), counted(grams[new], toxic[gram_text[new]])]
    scores = lambda a, b: [Scores(k, _tell(t - a, o - b, share)) for k, t, o in counts]
    blank = np.zeros((1, 4), np.float32)
    x = np.vstack([_features(hashed, *scores(0, 1)), _features(hashed, *scores(1, 0)), blank])
    codes = np.append(words.codes + len(own) * toxic[owner].astype(np.int64), len(x) - 1)
    places, window_text = _windows(words.starts)
    places = codes[places]
    network, rng = Network(seed=seed), np.random.default_rng(seed)
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in network.p.items()}
    step = 0
    # windows without any telling word teach little: start from those that have most
    value = x[:, :2].max(axis=1)[places].max(axis=1)
    for turn in range(rounds):
        if turn and turn % 15 == 0:
            value = np.concatenate([network.logits(x, places[i : i + 8192]) for i in range(0, len(places), 8192)])
        order = np.lexsort((-value, window_text))
        chosen = order[np.flatnonzero(np.diff(window_text[order], prepend=-1))]
        for part in np.array_split(rng.permutation(chosen), max(1, len(chosen) // 256)):
            step += 1
            for k, g in network.gradients(x, places[part], toxic[window_text[part]]).items():
                m, s = moments[k]
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                network.p[k] -= 0.02 * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-6)
    telling = [Scores(k[np.abs(v) > 0.3], v[np.abs(v) > 0.3]) for k, v in scores(0, 0)]
    return Model(*telling, network)


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, by their ids, that never serves for training."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit(docs: DataFrame, labels: DataFrame, most_texts: int = MOST_TEXTS) -> Model:
    """Learn from documents with a ``toxic`` label that aren't held out, ``most_texts`` of each
    label at most, drawn by a hash of their ids. Scores are corrected for the share of each
    label that was drawn, so they mean the same however many labels there are."""
    usable = labels.where(F.col("toxic").isin(0, 1) & ~held_out(F.col("doc_id"))).select("doc_id", "toxic")
    counts = {int(r["toxic"]): r["count"] for r in usable.groupBy("toxic").count().collect()}
    draw = lambda label: usable.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_texts)
    found = docs.select("doc_id", "text").join(F.broadcast(draw(1).unionByName(draw(0))), "doc_id").where("text is not null").orderBy("doc_id").toArrow()
    if not found.num_rows:
        return train(pa.array([""]), np.zeros(1))
    model = train(found["text"].combine_chunks(), found["toxic"].to_numpy().astype(np.float64))
    # labelled texts for each one drawn; their ratio is how far the sample's odds are off
    toxic, others = (max(1, counts.get(label, 0) / most_texts) for label in (1, 0))
    model.network.p["b"] += np.float32(np.log(toxic / others))
    return model


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id of every row of ``docs`` with its score. Texts alone decide; null and empty texts
    score as a window without words."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches, 2 << 20):
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(shared.value.score(rows.column("text")))], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scored, "doc_id long, score double")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is toxic, learned from the labelled ones."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model = fit(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
