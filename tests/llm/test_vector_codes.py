"""Vector codes against a plain k-means over whole numbers, on made-up vectors."""

import hashlib

import numpy as np

from aerotrace.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def plain(rows, parts, entries, rounds):
    """Codes, errors and codebooks by trying every entry."""
    whole = {i: [int(np.floor(256 * float(x))) for x in v] for i, v in rows.items()}
    width = len(next(iter(whole.values()))) // parts
    cut = lambda v, p: v[p * width : (p + 1) * width]
    books = [[cut(whole[i], p) for i in sorted(whole)[:entries]] for p in range(parts)]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    best = lambda v, book: min((distance(v, e), i) for i, e in enumerate(book))
    for _ in range(rounds):
        for p, book in enumerate(books):
            own = [[] for _ in book]
            for v in whole.values():
                own[best(cut(v, p), book)[1]].append(cut(v, p))
            books[p] = [[sum(x) // len(mine) for x in zip(*mine)] if mine else e for mine, e in zip(own, book)]
    found = {i: [best(cut(v, p), books[p]) for p in range(parts)] for i, v in whole.items()}
    digest = hashlib.sha256(",".join(str(x) for book in books for e in book for x in e).encode()).hexdigest()
    return {i: ("".join(f"{n:02x}" for _, n in f), sum(d for d, _ in f)) for i, f in found.items()}, digest


def test_codes_equal_those_of_a_full_search(spark):
    rng = np.random.default_rng(5)
    # few different values, so that entries repeat and distances tie
    rows = {i: [float(x) for x in rng.integers(-3, 4, 32) / 128] for i in range(300)}
    rows |= {i: [float(x) for x in rng.normal(0, 0.3, 32).astype(np.float32)] for i in range(300, 500)}
    rows[7] = rows[3]
    odd = [(900, None), (901, []), (902, [None] * 32), (903, [float("nan")] * 32), (-4, [float("inf")] * 32), (904, [1.0] * 16)]
    made = spark.createDataFrame([(i, v, i % 3, "own") for i, v in [*rows.items(), *odd]], SCHEMA).repartition(5)
    coded, books = vector_codes.compress_vectors(made, parts=8, entries=20)
    expected, digest = plain(rows, 8, 20, vector_codes.ROUNDS)
    assert {r["vec_id"]: (r["code"], r["error"]) for r in coded.collect()} == expected
    assert books.sha256() == digest and coded.columns == ["vec_id", "label", "code", "error"]
    near = np.abs(books.decode(expected[3][0]) - np.array(rows[3])).max()
    assert near < 0.1


def test_no_vectors_and_one(spark):
    made = spark.createDataFrame([(1, [0.5] * 16, None, "")], SCHEMA)
    coded, _ = vector_codes.compress_vectors(made)
    assert [(r["code"], r["error"]) for r in coded.collect()] == [("00" * 16, 0)]
    coded, books = vector_codes.compress_vectors(made.limit(0))
    assert coded.count() == 0 and books is None


def test_errors_add_up_by_label(spark, tmp_path):
    rng = np.random.default_rng(6)
    rows = [(i, [float(x) for x in rng.normal(0, 1, 16)], None if i % 4 == 0 else i % 4, "") for i in range(200)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "embeddings.parquet"))
    found = vector_codes.embedding_codes(spark, str(tmp_path)).collect()
    label = {r[0]: r[2] for r in rows}
    for r in found:
        assert r["label_error"] == sum(o["error"] for o in found if label[o["vec_id"]] == label[r["vec_id"]])
    assert len(found) == 200 and any(r["error"] for r in found)
