"""Piece ids against the library's own, on made-up texts."""

import os
import random

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from aerotrace.llm import pieces


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def test_ids_and_texts_are_those_of_the_library(spark, model):
    r = random.Random(7)
    signs = ["a", "b", "c", " ", " ", "\n", ".", "e", "漢", "字", "😀", "é", "\0", "▁", " the", "in", "<s>", "\t"]
    texts = ["", " ", "a  b   c" + " " * 40 + "d", "a" * 1000, " " * 3000, "ab" * 300, "é" * 50, "word " * 3000]
    texts += ["".join(r.choice(signs) for _ in range(r.randint(0, 60))) for _ in range(600)]
    made = spark.createDataFrame([*enumerate(texts), (-1, None)], "id long, text string").repartition(4)
    ids = made.select("id", pieces.piece_ids(F.col("text"), model).alias("ids"))
    found = {r["id"]: (r["ids"], r["text"]) for r in ids.withColumn("text", pieces.piece_text(F.col("ids"), model)).collect()}
    library = SentencePieceProcessor(model_proto=model)
    expected = {i: library.encode(t) for i, t in [*enumerate(texts), (-1, "")]}
    assert found == {i: (e, library.decode(e)) for i, e in expected.items()}


def test_slices_and_forgotten_words_change_nothing(spark, model, monkeypatch):
    texts = [f"word{i} and other{i % 7} words, twice word{i}" for i in range(200)]
    library = SentencePieceProcessor(model_proto=model)
    known = pieces.WordIds(pieces.Merges(library), "int32")
    monkeypatch.setattr("aerotrace.llm.word_ids.MOST_WORDS", 50)
    for first in range(0, 200, 20):
        part = texts[first : first + 20]
        starts, words = pieces._words(library.normalize(part), True)
        ids, each = known(words)
        assert ids.tolist() == [i for t in part for i in library.encode(t)] and len(starts) == 21


def test_no_rows(spark, model):
    made = spark.createDataFrame([], "text string").select(pieces.piece_ids(F.col("text"), model).alias("ids"))
    assert made.select(pieces.piece_text(F.col("ids"), model)).count() == 0
