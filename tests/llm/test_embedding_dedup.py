"""Near-duplicate embeddings against comparison of every pair."""

from __future__ import annotations

import numpy as np
import pytest
from support import data_dir

from ridelake.llm import embedding_dedup, queries

SCHEMA = "vec_id long, embedding array<float>, label int, links string"


def _plain(rows, min_cosine=0.93):
    """Links and groups of (id, vector, label) rows, pair by pair."""
    vectors = [v if v is not None and all(x is not None and np.isfinite(x) for x in v) and any(v) else None for _, v, _ in rows]
    near = np.zeros((len(rows), len(rows)), bool)
    for i, (_, _, label) in enumerate(rows):
        for j in range(i):
            a, b = vectors[i], vectors[j]
            if label is None or label != rows[j][2] or a is None or b is None or len(a) != len(b):
                continue
            a, b = np.array(a, np.float32).astype(float), np.array(b, np.float32).astype(float)
            near[i, j] = near[j, i] = a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= min_cosine
    group = [r[0] for r in rows]
    for _ in rows:
        low = [min([group[i], *(group[j] for j in np.flatnonzero(near[i]))]) for i in range(len(rows))]
        if low == group:
            break
        group = low
    return sorted((r[0], int(near[i].sum()), group[i], group[i] == r[0]) for i, r in enumerate(rows))


def _found(df):
    return sorted(tuple(r) for r in df.select("vec_id", "n_links", "component_id", "kept").collect())


def _made(seed, size=16, hubs=12, each=25):
    """Made-up vectors around hubs, some at the very limit of the cosine, with odd ones between."""
    rng = np.random.default_rng(seed)
    rows = []
    for hub in rng.normal(size=(hubs, size)):
        for noise in rng.choice([0.0, 0.1, 0.25, 0.4], each):
            rows.append([float(x) for x in (hub + rng.normal(size=size) * noise) * rng.choice([1e-3, 1, 50])])
    rows += [None, [], [0.0] * size, [float("nan")] + [1.0] * (size - 1), [float("inf")] * size, [None] * size, [1.0], [2.0]]
    return [(n, v, [1, 1, 1, 2, None][rng.integers(5)] if n < hubs * each else 1) for n, v in enumerate(rows)]


@pytest.mark.parametrize("cell_rows, block_rows", [(4096, 8192), (20, 8192), (8, 7)])
def test_every_link_is_found_in_cells_and_blocks_of_any_size(spark, cell_rows, block_rows):
    rows = _made(cell_rows)
    df = spark.createDataFrame([(*r, "clashing name") for r in rows], SCHEMA)
    found = embedding_dedup.near_duplicate_vectors(df, cell_rows=cell_rows, block_rows=block_rows)
    expected = _plain(rows)
    assert sum(r[1] for r in expected) > 1000
    assert _found(found) == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_query_matches_comparison_of_all_pairs(spark, folder):
    table = queries.table(spark, data_dir(folder), "embeddings")
    rows = [tuple(r) for r in table.select("vec_id", "embedding", "label").collect()]
    assert _found(queries.embedding_duplicates(spark, data_dir(folder))) == _plain(rows)


def test_empty_table(spark):
    assert _found(embedding_dedup.near_duplicate_vectors(spark.createDataFrame([], SCHEMA))) == []


def test_cells_lose_no_pair_at_the_border():
    rng = np.random.default_rng(3)
    a = embedding_dedup.unit(rng.normal(size=(4000, 8)))
    side = rng.normal(size=a.shape)
    side = embedding_dedup.unit(side - (side * a).sum(axis=1, keepdims=True) * a)
    b = 0.9301 * a + np.sqrt(1 - 0.9301**2) * side
    centres = embedding_dedup.spherical_kmeans(a, 40)
    cells_a, cells_b = (embedding_dedup.cells_of(v, centres, 0.93) for v in (a, b))
    meet = ((cells_a == 2) & (cells_b > 0)) | ((cells_b == 2) & (cells_a > 0))
    assert meet.any(axis=1).all() and (cells_a > 0).sum(axis=1).mean() < 20
