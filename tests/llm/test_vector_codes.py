"""Vector codes equal those of plain Lloyd rounds."""

from __future__ import annotations

import numpy as np

from cohortlens.llm import queries, vector_codes


def brute(vectors: dict[int, list[float]]) -> tuple[dict, np.ndarray]:
    order = sorted(vectors)
    parts = np.floor(np.array([vectors[i] for i in order]) * 1024).astype(np.int64).reshape(len(order), 4, -1)
    books = parts[:256].transpose(1, 0, 2).copy()

    def distances() -> np.ndarray:
        return np.stack([((parts[:, p, None] - books[p]) ** 2).sum(axis=2) for p in range(4)], axis=1)

    for _ in range(4):
        codes = distances().argmin(axis=2)
        for p in range(4):
            for entry in set(codes[:, p]):
                books[p, entry] = parts[codes[:, p] == entry, p].sum(axis=0) // (codes[:, p] == entry).sum()
    last = distances()
    return {i: (last[at].argmin(axis=1).tolist(), int(last[at].min(axis=1).sum())) for at, i in enumerate(order)}, books


def rows(vectors: dict) -> list:
    return [(i, v, i % 3 if i % 7 else None, "x", 1) for i, v in vectors.items()]


SCHEMA = "vec_id long, embedding array<double>, label int, codes string, error int"


def test_codes_with_ties_copies_and_odd_vectors(spark):
    pick = np.random.default_rng(4)
    # Coarse values make many distances equal.
    usable = {i: (pick.integers(-3, 4, 8) / 1024).tolist() for i in range(900)}
    usable |= {i: usable[5] for i in range(900, 1300)}
    usable[1300] = [100_000.5, -100_000.5, *[0.0] * 6]
    odd = {2000: None, 2001: [None, *[0.0] * 7], 2002: [float("nan")] * 8, 2003: [float("inf")] * 8, 2004: [1.0], 2005: [1e30] * 8}
    table = spark.createDataFrame(rows(usable | odd), SCHEMA).repartition(5)
    got, books = vector_codes.compress(table, keep=("label",))
    want, entries = brute(usable)
    assert {r.vec_id: (r.codes, r.error) for r in got.collect()} == want
    assert (books == entries).all()


def test_reassigning_equals_a_full_scan():
    pick = np.random.default_rng(8)
    parts, before = pick.integers(-4, 5, (5000, 3)), pick.integers(-4, 5, (40, 3))
    codes, far = vector_codes.nearest(parts, before)
    moved = pick.random(40) < 0.3
    after = np.where(moved[:, None], pick.integers(-4, 5, (40, 3)), before)
    for got, want in zip(vector_codes.reassign(parts, codes, far, after, moved), vector_codes.nearest(parts, after), strict=True):
        assert (got == want).all()


def test_few_and_no_vectors(spark, tmp_path):
    few = spark.createDataFrame(rows({3: [0.5] * 8, 1: [0.25] * 8, 7: [0.5] * 8}), SCHEMA)
    assert {r.vec_id: (r.codes, r.error) for r in vector_codes.compress(few)[0].collect()} == {1: ([0] * 4, 0), 3: ([1] * 4, 0), 7: ([1] * 4, 0)}
    assert vector_codes.compress(few.limit(0))[0].count() == 0
    few.write.parquet(f"{tmp_path}/embeddings.parquet")
    report = queries.compressed_vectors(spark, str(tmp_path)).collect()
    assert {(r.vec_id, r.code, r.error, r.label_error) for r in report} == {(1, "00000000", 0, 0), (3, "01010101", 0, 0), (7, "01010101", 0, 0)}
