"""Collocations against plain counting, on made-up texts."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from aerotrace.llm import phrases


def plain(rows, min_count, max_words, top):
    counts, totals = Counter(), Counter()
    for text, lang in rows:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update((lang, tuple(words[i : i + n])) for n in range(1, max_words + 1) for i in range(len(words) - n + 1))
    found = {k: a for k, a in counts.items() if len(k[1]) > 1 and a >= min_count}
    gone = set()
    for (lang, p), a in found.items():
        for m in range(2, len(p)):
            gone |= {(lang, p[s : s + m]) for s in range(len(p) - m + 1) if 100 * a >= 50 * counts[lang, p[s : s + m]]}
    out = []
    for lang in totals:
        scored = []
        for (own, p), a in found.items():
            if own == lang and (own, p) not in gone:
                score, k = min((phrases.SCALE * a * a // (counts[lang, p[:k]] * counts[lang, p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), counts[lang, p[:k]], counts[lang, p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top])]
    return sorted(out)


@pytest.mark.parametrize("min_count,max_words,top", [(10, 3, 2000), (5, 4, 30), (3, 2, 2000)])
def test_collocations_equal_plain_counting(spark, min_count, max_words, top):
    r = random.Random(4)
    common = ["The", "of", "a", "new", "york", "city", "é", "漢", "😀x", "\0", "und", "Å"]
    rows = [(None, "en"), ("", None), (" . ,", "en"), ("one\vtwo", "de"), ("New York City " * 200, "en"), ("a " * 500, None)]
    for _ in range(400):
        words = [r.choice(common) if r.random() < 0.8 else f"w{r.randint(0, 400)}" for _ in range(r.randint(0, 60))]
        rows.append(("".join(w + r.choice([" "] * 8 + ["\t ", ". ", ",", "\n"]) for w in words), r.choice(["en", "en", "de", None, "und"])))
    made = spark.createDataFrame([(t, l, "own", 1) for t, l in rows], "text string, lang string, phrase string, n int").repartition(7)
    found = phrases.collocations(made, min_count, max_words, top).collect()
    assert sorted(tuple(x) for x in found) == plain(rows, min_count, max_words, top)


def test_scores_of_large_counts_are_exact(spark, monkeypatch):
    """Made-up counts whose products pass 64 bits."""
    a, l, r, n = 3_000_000_019, 3_000_000_021, 9_000_000_011, 10**13
    rows = [("en", "x y", 2, a), ("en", "x", 1, l), ("en", "y", 1, r), ("en", "", 0, n)]
    made = spark.createDataFrame(rows, "lang string, phrase string, size int, f long")
    monkeypatch.setattr(phrases, "phrase_counts", lambda *_: made)
    (found,) = phrases.collocations(made).collect()
    assert tuple(found) == ("en", 1, "x y", a, l, r, n, phrases.SCALE * a * a // (l * r))


def test_phrases_are_exchanged_once_to_judge_and_compare_them(spark, monkeypatch):
    """Made-up counts; joined as large tables are, without broadcasts."""
    made = spark.createDataFrame([("en", "x y", 2, 20)], "lang string, phrase string, size int, f long")
    monkeypatch.setattr(phrases, "phrase_counts", lambda *_: made)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = phrases.collocations(made)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    # one exchange for all phrases, and one for those within longer ones
    assert len(re.findall(r"Exchange hashpartitioning\(lang#\d+, phrase#\d+", plan)) == 2


def test_no_rows(spark):
    assert phrases.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
    empty = spark.createDataFrame([(None, None)], "text string, lang string").select(F.col("text"), "lang")
    assert phrases.collocations(empty).count() == 0


@pytest.mark.parametrize("made", [[0, 0, 1, (1 << 32) - 1, 1 << 22, (1 << 22) - 1, 0], np.random.default_rng(3).integers(0, 1 << 32, 1 << 21)])
def test_hashes_are_exchanged_whole_and_small(made):
    """Made-up hashes; a row for each would take eleven bytes when compressed."""
    made = np.array(made, np.uint32)
    packed = phrases._packed(made)
    steps = packed["steps"].to_pylist()
    assert np.array_equal(np.concatenate([phrases._unpacked(s) for s in steps]), np.sort(made))
    assert packed["part"].to_pylist() == sorted(set((made >> 22).tolist()))
    assert len(pa.compress(b"".join(steps), "lz4")) < 2.5 * len(made) + 100
