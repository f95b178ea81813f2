"""Removing passages that an earlier document already holds, found by difference-cover anchors.

Looking up every window of 50 words would shuffle a row for every word. Instead, short anchor
windows are hashed only where the word's place modulo 31 lies in a difference cover: for any
two places some common step leads both into the cover, so two equal passages always share an
anchor, wherever they start. Only windows around shared anchors are then extended to full
length and compared.

Each slice of documents first settles what it can by itself, so that a passage in a third of all
documents sends one question per slice, not one per document, to the task that answers it.
"""

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerotrace.llm.words import as_long, mixed, plain_words, split_texts, text_slices, window_hashes

WINDOW = 50
PERIOD = 31
#: Every difference modulo 31 is one between two of these.
COVER = np.array([0, 1, 3, 8, 12, 18])
ANCHOR = WINDOW - PERIOD + 1
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def _windows(starts: np.ndarray, hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all ``width``-word windows, and which of them lie within one text."""
    found = window_hashes(hashes, width)
    ends = np.repeat(starts[1:], np.diff(starts))[: len(found)]
    return found, np.arange(len(found)) + width <= ends


def _anchors(starts: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the anchor windows, places counted in their own text."""
    found, whole = _windows(starts, hashes, ANCHOR)
    own = np.arange(len(found)) - np.repeat(starts[:-1], np.diff(starts))[: len(found)]
    places = np.flatnonzero(whole & np.isin(own % PERIOD, COVER))
    return places, found[places]


def _table(**columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns.values()], names=list(columns))


def _shared_anchors(docs: DataFrame) -> DataFrame:
    """(doc_id, anchors): the anchors, as (tag, hash), that other documents hold as well."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches):
            words = split_texts(rows.column("text"))
            places, found = _anchors(words.starts, words.hashes())
            owner = words.owners()[places]
            ids = rows.column("doc_id").to_numpy()[owner]
            order = np.lexsort((owner, ids, found))
            found, owner, ids = found[order], owner[order], ids[order]
            new = np.ones(len(found), bool)
            new[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
            found, owner, ids = found[new], owner[new], ids[new]
            group = np.cumsum(np.concatenate([[True], found[1:] != found[:-1]])) - 1 if len(found) else np.empty(0, int)
            first = np.searchsorted(group, np.arange(group[-1] + 1 if len(group) else 0))
            last = np.append(first[1:], len(group)) - 1 if len(first) else first
            known = (ids[first] != ids[last])[group] if len(group) else np.empty(0, bool)
            tags = rows.column("tag").to_numpy()[owner]
            # an anchor known to be shared goes its own way; one row tells the other slices of it
            key = np.where(known, mixed(found ^ mixed(ids.view(np.uint64))), found)
            told = first[known[first]] if len(first) else first
            # by document, and with the hash only where the key is another, rows compress best
            by_text = np.argsort(owner, kind="stable")
            join = lambda own, more: np.concatenate([own[by_text], more])
            yield _table(
                key=as_long(join(key, found[told])),
                doc_id=join(ids, ids[told]),
                tag=join(tags, tags[told]),
                hash=as_long(join(np.where(known, found, np.uint64(0)), np.zeros(len(told), np.uint64))),
                state=join(known.astype(np.int8), np.full(len(told), 2, np.int8)),
            )

    asked = docs.mapInArrow(ask, "key long, doc_id long, tag int, hash long, state byte")
    same = Window.partitionBy("key")
    shared = asked.withColumn("other", F.min("doc_id").over(same) != F.max("doc_id").over(same)).where(
        (F.col("state") == 1) | ((F.col("state") == 0) & F.col("other"))
    )
    anchor = F.when(F.col("state") == 1, F.col("hash")).otherwise(F.col("key"))
    return shared.groupBy("doc_id").agg(F.collect_list(F.struct("tag", anchor.alias("hash"))).alias("anchors"))


def _opened(batch: pa.RecordBatch) -> pa.RecordBatch:
    """doc_id, anchors, text and tag of rows that come whole, as ``_row`` with the tag last."""
    row = batch.column("_row")
    return _table(doc_id=batch.column("doc_id"), anchors=batch.column("anchors"), text=row.field("text"), tag=row.field(row.type.num_fields - 1))


def _repeated_windows(docs: DataFrame) -> DataFrame:
    """(doc_id, runs): runs (tag, first, last) of starts of windows that a smaller doc_id holds.
    ``docs`` has doc_id, the anchors of every document that shares any, and ``_row`` with its
    text and tag."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(map(_opened, batches)):
            words = split_texts(rows.column("text"))
            hashes, owners = words.hashes(), words.owners()
            places, found = _anchors(words.starts, hashes)
            lists = rows.column("anchors")
            shared = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
            salt = lambda texts: mixed(texts.astype(np.uint64) + np.uint64(1))
            known = lists.flatten().to_numpy().view(np.uint64) ^ salt(shared)
            anchored = places[np.isin(found ^ salt(owners[places]), known)]
            # a window holds an anchor that starts up to PERIOD - 1 words after it
            near = np.zeros(len(hashes) + 1, np.int64)
            np.add.at(near, np.maximum(anchored - PERIOD + 1, words.starts[owners[anchored]]), 1)
            np.add.at(near, anchored + 1, -1)
            windows, whole = _windows(words.starts, hashes, WINDOW)
            at = np.flatnonzero((np.cumsum(near)[: len(windows)] > 0) & whole)
            windows, owner = windows[at], owners[at]
            ids = rows.column("doc_id").to_numpy()[owner]
            order = np.lexsort((ids, windows))
            new = np.ones(len(order), bool)
            new[1:] = windows[order][1:] != windows[order][:-1]
            least = np.empty(len(order), ids.dtype)
            least[order] = ids[order][np.flatnonzero(new)[np.cumsum(new) - 1]] if len(order) else 0
            repeated = ids > least
            own = at - words.starts[owner]
            # runs of windows settled here, and single windows that other slices must settle
            r_own, r_owner = own[repeated], owner[repeated]
            starts = np.ones(len(r_own), bool)
            starts[1:] = (r_own[1:] != r_own[:-1] + 1) | (r_owner[1:] != r_owner[:-1])
            first = np.flatnonzero(starts)
            last = np.append(first[1:], len(r_own))[: len(first)] - 1
            tags, all_ids = rows.column("tag").to_numpy(), rows.column("doc_id").to_numpy()
            join = lambda a, b: np.concatenate([a, b])
            open_ = ~repeated
            owner = join(r_owner[first], owner[open_])
            yield _table(
                key=as_long(join(mixed(all_ids[r_owner[first]].view(np.uint64) ^ mixed(r_own[first].astype(np.uint64))), windows[open_])),
                doc_id=all_ids[owner],
                tag=tags[owner],
                first=join(r_own[first], own[open_]).astype(np.int32),
                more=join(r_own[last] - r_own[first], np.zeros(int(open_.sum()), np.int64)).astype(np.int32),
                known=join(np.ones(len(first), bool), np.zeros(int(open_.sum()), bool)),
            )

    asked = docs.mapInArrow(ask, "key long, doc_id long, tag int, first int, more int, known boolean")
    least = F.min("doc_id").over(Window.partitionBy("key"))
    repeated = asked.withColumn("least", least).where(F.col("known") | (F.col("least") < F.col("doc_id")))
    return repeated.groupBy("doc_id").agg(F.collect_list(F.struct("tag", "first", (F.col("first") + F.col("more")).alias("last"))).alias("runs"))


def _cut(text: pd.Series, first: pd.Series, last: pd.Series) -> pd.DataFrame:
    """The text without the words of windows that start from ``first`` to ``last``."""
    out = []
    for t, a, b in zip(text, first, last):
        if t is None:
            out.append((None, 0, 0))
            continue
        data = t.encode()
        if a is None or not len(a):
            out.append((t, len(data.split()), 0))
            continue
        bounds = np.array([m.start() for m in _WORD.finditer(data)] + [len(data)])
        n = len(bounds) - 1
        cover = np.zeros(n + 1, np.int64)
        np.add.at(cover, np.asarray(a), 1)
        np.add.at(cover, np.asarray(b) + WINDOW, -1)
        gone = np.cumsum(cover[:-1]) > 0
        edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8)))
        kept, at = [], 0
        for i, j in zip(edges[::2], edges[1::2]):
            kept.append(data[at : bounds[i]])
            at = bounds[j]
        out.append((b"".join([*kept, data[at:]]).decode(), n, int(gone.sum())))
    return pd.DataFrame(out, columns=["text", "n_words", "n_removed"])


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with ``text`` less every word in a passage of 50 words or more that also stands
    in a document with a smaller doc_id, and with n_words and n_removed (replaced if present).

    Passages are judged on the texts as given. Rows with the same doc_id don't remove words
    from each other, rows without one stay whole, and so do null texts and texts of fewer
    words. Windows are told apart by 64-bit hashes.
    """
    docs = docs.drop("n_words", "n_removed")
    tag = "_".join(["tag", *docs.columns])  # longer than any column's name, so none has it
    read = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text", F.hash("text").alias("tag"))
    # both joins below read this one exchange of the texts: they need the same columns, and an id in
    # every row, for which rows without one take a hash that spreads them
    id_ = F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text", F.lit("no id")))
    dealt = docs.select(id_.alias("_id"), F.struct(*docs.columns, F.hash("text").alias(tag)).alias("_row")).repartition("_id")
    shared = _shared_anchors(read)
    near = dealt.join(shared, dealt["_id"] == shared["doc_id"], "left").where("anchors is not null")
    mine = F.transform(F.filter("anchors", lambda a: a["tag"] == F.col("_row")[tag]), lambda a: a["hash"])
    runs = _repeated_windows(near.select("doc_id", "_row", mine.alias("anchors")))
    own = F.filter("runs", lambda r: r["tag"] == F.col("_row")[tag])
    cut_words = F.pandas_udf(_cut, "text string, n_words long, n_removed long")
    cut = cut_words(F.col("_row.text"), F.transform(own, lambda r: r["first"]), F.transform(own, lambda r: r["last"]))
    joined = dealt.join(runs, dealt["_id"] == runs["doc_id"], "left").select("_row", cut.alias("_cut"))
    return joined.select(
        *[F.col("_cut.text") if c == "text" else F.col("_row")[c].alias(c) for c in docs.columns], "_cut.n_words", "_cut.n_removed"
    )


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document once passages of earlier documents are removed."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.array_join(plain_words(F.col("text")), " ").cast("binary"), 256).alias("kept_sha256")
    )
