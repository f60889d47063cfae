"""Near-duplicate embeddings: spherical k-means cells, cosines in blocks, one row kept per group."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyspark.sql.functions as F
from pyspark.sql import DataFrame

from ridelake.llm.common import components, saved
from ridelake.llm.simhash import Groups

MIN_COSINE = 0.93
#: Vectors of one label that a cell holds on average, and the most cells there are.
CELL_ROWS, MAX_CELLS = 4096, 1024
#: Vectors per cell that the cells' centres are learnt from.
SAMPLE_PER_CELL = 64
#: Rows compared at a time: a task holds two such blocks at most.
BLOCK_ROWS, STRIP_ROWS = 8192, 512
ROUNDS = 20


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors scaled to length one in double precision, however large or small."""
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def spherical_kmeans(sample: np.ndarray, cells: int, seed: int = 0) -> np.ndarray:
    """Unit centres that ``sample``'s vectors gather around by cosine."""
    rng = np.random.default_rng(seed)
    centres = sample[rng.permutation(len(sample))[:cells]]
    for _ in range(ROUNDS):
        nearest = (sample @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 1e-9, sums / np.maximum(length, 1e-9), centres)
    return centres


def cells_of(vectors: np.ndarray, centres: np.ndarray, min_cosine: float) -> np.ndarray:
    """The cells (columns) in which each vector has to be compared, its own marked 2, others 1.

    Partners are at most ``sqrt(2 - 2 * min_cosine)`` apart.  If the plane halfway between
    two centres parts them, one of the two lies within half of that from it, so sending such
    vectors to both cells loses no pair.
    """
    scores = vectors @ centres.T
    own = scores.argmax(axis=1)
    apart = np.sqrt(np.maximum(2 - 2 * (centres @ centres.T), 0))[own]
    reach = np.sqrt(2 - 2 * min_cosine) / 2
    found = (scores.max(axis=1, keepdims=True) - scores <= reach * apart + 1e-7).astype(np.int8)  # with room for rounding
    found[np.arange(len(vectors)), own] = 2
    return found


def _compare(tile: pd.DataFrame, min_cosine: float, cells: int) -> pd.DataFrame:
    """Links between a tile's owners and guests: how many each row has, and one to its group."""
    owners = np.flatnonzero(tile["home"].to_numpy() & (tile["owner_block"] == tile["tile_owner"]).to_numpy())
    guests = np.flatnonzero((tile["guest_block"] == tile["tile_guest"]).to_numpy())
    vectors = unit(np.stack(tile["vector"].to_list()))
    ids, weight = tile["first_id"].to_numpy(), tile["copies"].to_numpy()
    home, cell = tile["own_cell"].to_numpy(), int(tile["cell"].iat[0])
    visits = np.zeros((len(tile), cells), bool)
    for row, seen in enumerate(tile["cells"]):
        visits[row, seen] = True
    links, groups = np.zeros(len(tile), np.int64), Groups(len(tile))
    for at in range(0, len(guests), STRIP_ROWS):
        strip = guests[at : at + STRIP_ROWS]
        g, o = np.nonzero(vectors[strip] @ vectors[owners].T >= min_cosine)
        g, o = strip[g], owners[o]
        # Pairs of one cell are met from both sides, pairs of two cells perhaps in both.
        inside = home[g] == cell
        here = np.where(inside, ids[o] < ids[g], ~visits[o, home[g]] | (cell < home[g]))
        g, o = g[here], o[here]
        np.add.at(links, g, weight[o])
        np.add.at(links, o, weight[g])
        groups.link(g, o)
    linked = np.flatnonzero(links)
    return pd.DataFrame({"id": ids[linked], "links": links[linked], "to": ids[groups.of[linked]]})


def near_duplicate_vectors(
    embeddings: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    min_cosine: float = MIN_COSINE,
    cell_rows: int = CELL_ROWS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Link vectors of one label whose cosine is ``min_cosine`` or more, and keep one per group.

    Returns one row per input row: the id, ``n_links`` (other rows linked directly),
    ``component_id`` (smallest id that links lead to, its own included) and ``kept``.

    Equal vectors are compared as one.  Centres learnt from a bounded sample divide the rest
    into cells; vectors near a border are compared in the cells beyond it too, so every pair
    is found.  Cells of any size are compared in blocks of ``block_rows``, and a block
    returns one row per linked vector, not its pairs.

    Null, zero and empty vectors, those with null or non-finite parts and those without a
    label link with nothing and are kept.  Vectors of different lengths never link.  Repeated
    rows link like other equal vectors and share ``kept``.  Rows with a null id count as
    links of others but name no group.
    """
    spark = embeddings.sparkSession
    kind = "array<float>" if dict(embeddings.dtypes)[vector_col] == "array<float>" else "array<double>"
    vector = F.col(vector_col).cast(kind)
    sound = (
        F.col(label_col).isNotNull() & vector.isNotNull()
        & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists(vector, lambda x: x != 0)
    )
    # Two hashes of 64 bits stand for label and vector.
    keys = [F.when(sound, F.xxhash64(F.lit(salt), label_col, vector)).alias(f"key_{salt}") for salt in (0, 1)]
    rows = embeddings.select(F.col(id_col).alias("id"), F.col(label_col).cast("string").alias("label"), vector.alias("vector"), *keys)
    distinct = saved(
        rows.where("key_0 IS NOT NULL").groupBy("key_0", "key_1").agg(
            F.min("id").alias("first_id"), F.count("*").alias("copies"), F.any_value("label").alias("label"), F.any_value("vector").alias("vector")
        )
    ).withColumn("size", F.size("vector"))
    largest = distinct.groupBy("label", "size").count().orderBy(F.desc("count"), F.desc("size")).first()
    cells = max(1, min(MAX_CELLS, -(-(largest["count"] if largest else 0) // cell_rows)))
    centres = None
    if cells > 1:
        sample = distinct.where(F.col("size") == largest["size"]).orderBy("key_0", "key_1").limit(cells * SAMPLE_PER_CELL)
        centres = spherical_kmeans(unit(np.stack(sample.select("vector").toPandas()["vector"].to_list())), cells)

    def assign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            seen = np.full((len(frame), 1), 2, np.int8)
            if centres is not None:
                seen = np.zeros((len(frame), cells), np.int8)
                fits = (frame["size"] == centres.shape[1]).to_numpy()
                seen[~fits, 0] = 2
                if fits.any():
                    seen[fits] = cells_of(unit(np.stack(frame["vector"][fits].to_list())), centres, min_cosine)
            yield frame.assign(own_cell=seen.argmax(axis=1), cells=[np.flatnonzero(s) for s in seen])

    placed = distinct.where("first_id IS NOT NULL").mapInPandas(
        assign,
        f"key_0 long, key_1 long, first_id long, copies long, label string, vector {kind}, size int, own_cell int, cells array<int>",
    )
    group = ["label", "size", "cell"]
    met = saved(placed.withColumn("cell", F.explode("cells")).withColumn("home", F.col("cell") == F.col("own_cell")))
    blocks = met.groupBy(*group).agg(
        F.ceil(F.count_if("home") / block_rows).cast("int").alias("owner_blocks"),
        F.ceil(F.count("*") / block_rows).cast("int").alias("guest_blocks"),
    ).where("owner_blocks > 0")
    dealt = met.join(blocks, group).withColumns(
        {name: F.pmod("key_1", name + "s").cast("int") for name in ("owner_block", "guest_block")}
    )
    # As a guest a row meets every block of owners, and as an owner every block of guests.
    as_guest = F.transform(
        F.sequence(F.lit(0), F.col("owner_blocks") - 1), lambda n: F.struct(n.alias("tile_owner"), F.col("guest_block").alias("tile_guest"))
    )
    as_owner = F.transform(
        F.sequence(F.lit(0), F.col("guest_blocks") - 1), lambda n: F.struct(F.col("owner_block").alias("tile_owner"), n.alias("tile_guest"))
    )
    tiles = F.when(F.col("home"), F.array_union(as_guest, as_owner)).otherwise(as_guest)
    links = saved(
        dealt.withColumn("tile", F.explode(tiles)).select("*", "tile.*").drop("tile", "key_0", "key_1")
        .groupBy(*group, "tile_owner", "tile_guest")
        .applyInPandas(lambda tile: _compare(tile, min_cosine, cells), "id long, links long, to long")
    )
    counted = links.groupBy("id").agg(F.sum("links").alias("links"))
    named = (
        distinct.select("key_0", "key_1", "first_id", "copies")
        .join(counted, F.col("first_id") == counted["id"], "left").drop("id")
        .join(components(links.select("id", "to")), F.col("first_id") == F.col("id"), "left").drop("id")
    )
    return rows.drop("label", "vector").join(named, ["key_0", "key_1"], "left").select(
        F.col("id").alias(id_col),
        (F.coalesce("links", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))).cast("long").alias("n_links"),
        F.coalesce("component_id", "first_id", "id").alias("component_id"),
    ).withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id")))
