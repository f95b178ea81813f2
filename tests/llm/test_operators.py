"""The text operators on small made-up documents, odd ones included, against plain versions."""

import os
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from aerotrace.llm import decontaminate, licenses, lines, mixing, near_copies, passages, quality, sharding, token_files, toxicity
from aerotrace.llm.words import _folded, split_texts, text_slices

SCHEMA = "doc_id long, text string, lang string, source string, kept string, shard string, size string, _text string, _tag string"


def words(first, n, prefix="w"):
    return " ".join(f"{prefix}{i}" for i in range(first, first + n))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: copies, near copies, passages, junk, nulls, repeated rows and ids."""
    texts = [
        (1, words(0, 80)), (2, words(0, 80)), (3, words(0, 79) + " other"), (4, words(500, 30) + "\n" + words(10, 55) + "\n" + words(600, 30)),
        (5, None), (6, ""), (None, words(900, 60)), (7, "short text"), (7, "short text"), (8, "same " * 300),
        (9, "a line\nb line\nc line\nown line"), (10, "new line\na line\n\nb line\nc line"), (11, "Released under the MIT License."),
    ]
    rows = [(i, t, None if i == 3 else "en", None if i == 4 else "s", "x", "y", "z", "v", "t") for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def test_every_row_operator_takes_odd_and_no_rows(spark, docs):
    items = spark.createDataFrame([(1, words(20, 12)), (2, None), (3, "")], "item_id long, text string")
    for operator in (
        quality.keep_good_documents,
        near_copies.keep_one_of_each,
        mixing.mix_sources,
        lambda d: decontaminate.drop_contaminated(d, items),
    ):
        assert operator(docs).columns == docs.columns
        assert operator(docs.limit(0)).count() == 0
    assert set(docs.columns) <= set(sharding.into_shards(docs).columns)
    assert sharding.into_shards(docs.limit(0)).count() == 0


def test_different_windows_of_long_texts_are_no_repeats(spark):
    """Made-up text; its first and last windows have hashes that agree in the upper 46 bits."""
    text = "x545384 y z " + words(0, 140_000) + " x17602364 y z"
    made = spark.createDataFrame([(1, text), (2, "a b c d a b c")], "doc_id long, text string")
    found = quality.measure(made).orderBy("doc_id").select("measures.n_repeat_words").collect()
    assert [r[0] for r in found] == [0, 6]


def test_near_copies_keep_the_smallest_id_and_every_other_text(docs):
    kept = sorted(str(r["doc_id"]) for r in near_copies.keep_one_of_each(docs).select("doc_id").collect())
    assert kept == sorted(map(str, [1, 4, 5, 6, None, 7, 8, 9, 10, 11]))


def test_documents_that_surely_stay_are_not_exchanged(spark, docs):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = near_copies.keep_one_of_each(docs)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.index("Scan") < plan.index("Exchange")


def test_texts_are_picked_and_split_into_shingles_in_different_tasks(docs, monkeypatch):
    plans, listed = [], near_copies._shingle_sets

    def watched(picked):
        plans.append(picked._jdf.queryExecution().executedPlan().toString())
        return listed(picked)

    monkeypatch.setattr(near_copies, "_shingle_sets", watched)
    near_copies.near_copy_classes(docs)
    assert len(plans) == 1 and "SortMergeJoin" in plans[0] and "Broadcast" not in plans[0]


def test_splitting_a_slice_copies_only_its_own_texts():
    texts = [None, "", "Some Words, \u00c4 42! " * 2000, None, "x" * 50_000, *["More of THEM. " * 1000] * 40]
    batch = pa.RecordBatch.from_arrays([pa.array(texts)], names=["text"])
    used, found = [], []
    for rows in text_slices(iter([batch]), 50_000):
        folded = _folded(rows.column("text"))
        used.append(folded.buffers()[2].size if folded.buffers()[2] else 0)
        split = split_texts(rows.column("text"), folded=True)
        ends = zip(split.starts[:-1], split.starts[1:])
        found += [split.vocabulary.take(pa.array(split.codes[a:b])).to_pylist() for a, b in ends]
    assert max(used) <= 50_000
    assert found == [re.findall("[0-9a-z\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) for t in texts]


@pytest.mark.parametrize("cell", [64, 1 << 17])
def test_near_copies_of_a_loose_group_are_linked_as_by_brute_force(spark, monkeypatch, cell):
    """Made-up variants of one text, many of them alike by less than the least similarity."""
    monkeypatch.setattr(near_copies, "CELL", cell)
    rng = np.random.default_rng(11)
    texts = []
    for i in range(90):
        made = words(0, 100).split()
        for at in rng.integers(0, 100, rng.integers(1, 5)):
            made[at] = f"new{i}_{at}"
        texts.append(" ".join(made))
    bags = [{tuple(t.split()[k : k + 5]) for k in range(96)} for t in texts]
    expected = list(range(90))
    for i in range(90):
        for j in range(i):
            if len(bags[i] & bags[j]) >= 0.8 * len(bags[i] | bags[j]) and expected[i] != expected[j]:
                low, high = sorted((expected[i], expected[j]))
                expected = [low if c == high else c for c in expected]
    assert 1 < len(set(expected)) < 90
    made = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = near_copies.near_copy_classes(made).groupBy("class").agg({"doc_id": "collect_set"}).collect()
    assert sorted(sorted(r[1]) for r in found) == sorted([i for i in range(90) if expected[i] == c] for c in set(expected))


def test_signatures_estimate_the_similarity_of_bags():
    rng = np.random.default_rng(3)
    shingles = rng.integers(1, 1 << 62, 60).astype(np.uint64)
    a, b = rng.integers(1, 6, 60), rng.integers(1, 6, 60)
    owner = np.repeat([0, 1], 60)
    found = near_copies.signatures(owner, np.tile(shingles, 2), np.concatenate([a, b]), 2, 4096)
    assert abs((found[0] == found[1]).mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.04


def test_passages_of_smaller_ids_go(docs):
    left = {r["doc_id"]: r for r in passages.remove_repeated_passages(docs).collect()}
    assert (left[1]["n_removed"], left[2]["n_removed"], left[3]["n_removed"], left[4]["n_removed"]) == (0, 80, 79, 55)
    assert left[3]["text"] == "other" and left[4]["text"] == words(500, 30) + "\n" + words(600, 30)
    assert left[5]["text"] is None and left[None]["n_removed"] == 0 and {r["_tag"] for r in left.values()} == {"t"}


def test_runs_of_three_lines_go(docs):
    left = {r["doc_id"]: r["text"] for r in lines.remove_repeated_runs(docs).collect()}
    assert left[9] == "a line\nb line\nc line\nown line" and left[10] == "new line"
    assert left[5] is None and left[6] == "" and left[7] == "short text"


def test_short_runs_go_with_many_words_or_as_whole_documents(spark):
    """Made-up documents of one to four lines."""
    long, half = words(0, 50), words(100, 25)
    texts = [
        long, "short text", "own\n" + long + "\nend", "short text", "short text\nmore", half + "\n\n" + half + " x", "new\n" + half + "\n" + half + " x",
        half + "\nnew", "two\nlines", "two\nlines\n", long + "\n" + long,
    ]
    made = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    left = [r["text"] for r in lines.remove_repeated_runs(made).orderBy("doc_id").collect()]
    assert left == [long, "short text", "own\nend", "", "short text\nmore", texts[5], "new", half + "\nnew", "two\nlines", "", ""]


def test_contaminated_texts_go_and_clean_ones_stay(spark, docs):
    items = spark.createDataFrame([("a", words(20, 12))], "item_id string, text string")
    kept = {r["doc_id"] for r in decontaminate.drop_contaminated(docs, items).collect()}
    assert kept == {None, 5, 6, 7, 8, 9, 10, 11}


def test_searching_documents_once_writes_no_index_of_them(spark, monkeypatch):
    """Made-up documents of some 2 MB, one of which holds an item; items are searched in two blocks."""
    monkeypatch.setattr(decontaminate, "BLOCK_CHARS", 50)
    written = []

    class Watched(decontaminate.WorkTables):
        def write(self, df, *options):
            written.append(super().write(df, *options))
            return written[-1]

    monkeypatch.setattr(decontaminate, "WorkTables", Watched)
    made = spark.createDataFrame([(i, words(1000 * i, 1000)) for i in range(300)], "doc_id long, text string").coalesce(2)
    items = spark.createDataFrame([("a", words(7100, 12)), ("b", words(20, 12, "x"))], "item_id string, text string")
    assert {r["doc_id"] for r in decontaminate.drop_contaminated(made, items).select("doc_id").collect()} == set(range(300)) - {7}
    assert len(written) == 2 and sum(os.path.getsize(f.removeprefix("file://")) for table in written for f in table.inputFiles()) < 20_000


def test_words_in_another_order_are_found_as_by_brute_force(spark):
    """Made-up texts of few different words, so that each stands in many places."""
    rng = np.random.default_rng(7)
    draw = lambda n, kinds: " ".join(f"w{i}" for i in rng.zipf(1.4, n) % kinds)
    texts, items = [draw(n, 40) for n in (5, 60, 60, 120, 200)], [draw(n, 40) for n in (2, 3, 4, 5, 6, 7, 8, 9, 10, 12) * 4]
    expected = set()
    for d, text in enumerate(texts):
        split = text.split()
        held = [set(split[i : i + 20]) for i in range(len(split))]
        for k, item in enumerate(items):
            own = item.split()
            windows = [set(own[i : i + 10]) for i in range(max(1, len(own) - 9))]
            if any(w <= h for w in windows for h in held):
                expected.add((d, str(k)))
    index = decontaminate.build_index(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1))
    found = decontaminate.find_items(index, spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).where("not exact").collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == expected and 20 < len(expected) < 180
    for r in found:
        held = texts[r["doc_id"]].split()[r["start"] : r["start"] + r["length"]]
        own = items[int(r["item_id"])].split()
        assert any(set(own[i : i + 10]) <= set(held) for i in range(max(1, len(own) - 9))) and held[0] in own


def test_shards_are_gapless_and_even(spark):
    made = spark.range(500).selectExpr("id as doc_id", "repeat('x', cast(id % 50 as int)) as text")
    found = sharding.into_shards(made, 5).selectExpr("shard", "slot", "length(text) + 16 as size").toPandas()
    for _, shard in found.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))
    sizes = found.groupby("shard")["size"].sum()
    assert len(sizes) == 5 and sizes.max() - sizes.min() < 0.05 * sizes.mean() + 200


def test_equal_texts_share_a_shard_unless_larger_than_one(spark):
    """Made-up texts in groups of up to a tenth of a shard, and one group of two shards."""
    groups = [(f"text {i} " * 20, 1 + i % 40) for i in range(400)] + [("hot " * 45, 3500)]
    rows = [(t,) for t, n in groups for _ in range(n)]
    made = spark.createDataFrame(rows, "text string").withColumn("doc_id", F.monotonically_increasing_id()).repartition(6)
    found = sharding.into_shards(made, 8).groupBy("text").agg(F.count_distinct("shard").alias("shards"), F.count("*").alias("n")).collect()
    assert [r["shards"] for r in found if r["n"] < 3500] == [1] * 400
    sizes = [r[0] for r in sharding.into_shards(made, 8).groupBy("shard").agg(F.sum(F.length("text") + 16)).select("sum((length(text) + 16))").collect()]
    assert len(sizes) == 8 and max(sizes) - min(sizes) < 0.05 * sum(sizes) / 8


def test_targets_stop_at_three_times_the_source(spark):
    sizes = spark.createDataFrame([("a", 1000), ("b", 10), (None, 500)], "source string, source_size long")
    found = {r["source"]: r["target"] for r in mixing.source_targets(sizes).collect()}
    assert found["b"] == 30 and abs(found["a"] - 370) < 1e-6 and abs(found[None] - 1110) < 1e-6


def test_notices_match_by_most_of_their_words(spark):
    notice = "This work is licensed under the GNU General Public License version three."
    made = spark.createDataFrame([(1, "text\n" + notice), (2, "the general public"), (3, None)], "doc_id long, text string")
    found = licenses.matching_blocks(licenses.scan_texts(made)).select("document.doc_id", "line", "label").collect()
    assert [tuple(r) for r in found] == [(1, 1, "gpl-3")]


def test_notices_match_across_lines_but_not_from_far_apart(spark):
    """Made-up source files with a notice at different places, and its words scattered."""
    notice = licenses.TEMPLATES[0][1].split()
    wrapped = "\n".join(" * " + " ".join(notice[i : i + 5]) for i in range(0, len(notice), 5))
    texts = [words(0, n) + "\n" + wrapped + "\n" + words(0, 90) for n in (1, 30, 60, 95)] + [" ".join(w + " " + words(0, 9) for w in notice)]
    made = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = licenses.matching_blocks(licenses.scan_texts(made)).where("containment = 1").select("document.doc_id", "line", "label").collect()
    assert sorted(map(tuple, found)) == [(i, 1, "mit") for i in range(4)]
    assert licenses.matching_blocks(licenses.scan_texts(made.where("doc_id = 4"))).count() == 0


@pytest.mark.parametrize("values", [[], [0], [5], [1, 1, 1], [0, 3, 3, 900_000], list(range(0, 90_000, 7))])
def test_elias_fano_gives_back_every_number(values):
    coded = token_files.EliasFano(token_files.EliasFano.encode(np.array(values, np.int64)))
    assert coded.all().tolist() == values
    assert [coded.select(i) for i in range(0, len(values), 501)] == values[::501]


def test_pieces_of_words_have_the_ids_of_whole_texts():
    """Made-up texts with special tokens, contractions, digits and signs side by side."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        tokenizer = token_files.Tokenizer.from_str(f.read())
    rng = np.random.default_rng(9)
    signs = ["<|endoftext|>", "<|startoftext|>", "<|EndOfText|>", "don't", "I'LL", "'s", "'", "<", "|", ">", "12", "7", "ab", "Z", ".", "),", "-", " ", "\n", "\xa0", "é", "e\u0301", "漢", "=\u0338", "İ", "½", "ÀÉß", "ÿ", "Þx", "×", "ª"]
    for strange in (3, 0):
        texts = ["".join(signs[i] for i in rng.integers(3 - strange, len(signs), rng.integers(0, 30))) for _ in range(800)]
        ids, sizes = token_files._WordEncoder(tokenizer)(pa.array(texts))
        whole = [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
        assert sizes.tolist() == [len(w) for w in whole] and ids.tolist() == [i for w in whole for i in w]


def test_token_files_give_back_the_ids(spark, docs, tmp_path):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        definition = f.read()
    tokenizer = token_files.Tokenizer.from_str(definition)
    token_files.write_token_files(docs, f"{tmp_path}/tokens", definition, end_id=1, by_word=True)
    found = token_files.read_token_files(spark, f"{tmp_path}/tokens").orderBy("start").collect()
    texts = {(r["doc_id"]): r["text"] for r in docs.collect()}
    assert [r["doc_id"] for r in found] == [None, 1, 2, 3, 4, 5, 6, 7, 7, 8, 9, 10, 11]
    start = 0
    for r in found:
        ids = tokenizer.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids + [1]
        assert (r["start"], np.frombuffer(r["ids"], "<u4").tolist()) == (start, ids)
        start += len(ids)


def test_network_gradients_match_differences():
    rng = np.random.default_rng(5)
    x, places = rng.standard_normal((20, 4)), rng.integers(0, 20, (3, toxicity.LENGTH))
    network, target = toxicity.Network(), np.array([1.0, 0.0, 1.0])
    network.p = {k: v.astype(np.float64) for k, v in network.p.items()}

    def loss():
        p = toxicity._sigmoid(network.logits(x, places))
        return -np.mean(target * np.log(p) + (1 - target) * np.log(1 - p))

    for name, g in network.gradients(x, places, target).items():
        old = network.p[name].flat[0]
        network.p[name].flat[0] = old + 1e-2
        up = loss()
        network.p[name].flat[0] = old - 1e-2
        down = loss()
        network.p[name].flat[0] = old
        assert abs((up - down) / 2e-2 - g.flat[0]) < 2e-3, name


def test_scores_of_odd_texts_are_probabilities():
    """The insult is made up for the test."""
    texts = pa.array([f"plain text number {i} of words" + (" you grumbleton" if i % 2 else "") for i in range(60)])
    model = toxicity.train(texts, np.arange(60) % 2.0)
    scores = model.score(pa.array(["", " ", "x", "you grumbleton of words", "plain text number of words " * 2000]))
    assert ((scores >= 0) & (scores <= 1)).all() and scores[3] > 0.5 > scores[4]


def test_scores_mean_the_same_however_few_texts_are_drawn(spark):
    """Made-up texts that tell nothing of their labels; a tenth are toxic."""
    made = spark.range(600).selectExpr("id as doc_id", "concat('plain text of words ', id % 7) as text", "cast(id % 10 = 0 as int) as toxic")
    for most in (1200, 40):
        assert toxicity.fit(made, made, most).score(pa.array(["plain text of words 3"]))[0] < 0.3
