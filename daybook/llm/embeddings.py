"""Near-duplicate embeddings by tiled exact comparison in PCA order.

All pairs are compared, in tiles, but few of them in full.  Vectors are rotated
so that the leading dimensions carry most of the variance.  A pair's products
are added up over those, and what the remaining dimensions can still add is
at most the product of the two suffix norms; only pairs that can reach the
threshold with it are compared in full.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import ceil, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.components import connected_components
from daybook.llm.storage import read_table, stored
from daybook.session import share_code

#: Distance from the threshold within which a cosine is worked out again from the vectors as given.
DOUBT = 1e-9
#: Room for rounding in the bounds that exclude pairs; they are in single precision.
SLACK = 1e-5
#: Share of the coordinates that sifts the pairs.
LEADING = 0.36
#: Vectors of a block, in bytes.
BLOCK_BYTES = 32 * 1024 * 1024
#: Vectors of either side that are compared at once, and links that are held before they are summed up.
STRIP, LINKS = (256, 1024), 1 << 20


def unit_vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """(vec_id, key, vector) with the vector as unit-length doubles; key and vector are null where nothing can link."""
    for batch in batches:
        keys, vectors = [], []
        for values in batch["embedding"]:
            vector = np.asarray([np.nan] if values is None or not len(values) else values, dtype="f8")
            top = np.abs(vector).max()
            usable = np.isfinite(vector).all() and top > 0
            vector = vector / top if usable else vector
            keys.append(hashlib.md5(vector.tobytes()).digest() if usable else None)
            vectors.append((vector / np.sqrt(vector @ vector)).tobytes() if usable else None)
        yield pd.DataFrame({"vec_id": batch["vec_id"], "key": keys, "vector": vectors})


def principal_axes(vectors: DataFrame) -> np.ndarray:
    """Axes of the second moments of all vectors, strongest first; only sums over tasks reach the driver."""

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for size, some in batch.groupby(batch["vector"].str.len()):
                rows = np.frombuffer(b"".join(some["vector"]), dtype="f8").reshape(-1, size // 8)
                sums[size // 8] = sums.get(size // 8, 0) + rows.T @ rows
        for size, total in sums.items():
            yield pd.DataFrame({"size": size, "at": np.arange(size * size), "total": total.ravel()})

    totals = vectors.select("vector").mapInPandas(products, "size int, at int, total double").groupBy("size", "at").agg(F.sum("total").alias("total"))
    rows = totals.toPandas()
    axes = {}
    for size, some in rows.groupby("size"):
        _, found = np.linalg.eigh(some.sort_values("at")["total"].to_numpy().reshape(size, size))
        axes[int(size)] = np.ascontiguousarray(found[:, ::-1])
    return axes


def leading_part(turned: np.ndarray) -> np.ndarray:
    """The strongest coordinates of each vector and the norm of its others, in single precision.

    By the Cauchy-Schwarz inequality, the product of two such parts is no less than that of the whole vectors.
    """
    lead = ceil(LEADING * turned.shape[1])
    return np.column_stack([turned[:, :lead], np.linalg.norm(turned[:, lead:], axis=1)]).astype("f4")


def close_pairs(parts: tuple[np.ndarray, np.ndarray], given: tuple[np.ndarray, np.ndarray], threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Indexes of the pairs with cosine at or above ``threshold``, strip by strip.

    ``parts`` are the leading parts of the ``given`` unit vectors.  Pairs are
    sifted by these in pieces that stay in a core's cache; the cosines of those left come from the vectors as given.
    """
    rows, columns = STRIP
    for start in range(0, len(parts[0]), rows):
        for across in range(0, len(parts[1]), columns):
            bound = parts[0][start : start + rows] @ parts[1][across : across + columns].T
            possible = np.flatnonzero(bound >= np.float32(threshold - SLACK))
            if not len(possible):
                continue
            a, b = np.divmod(possible, bound.shape[1])
            a, b = a + start, b + across
            if len(possible) > bound.size // 32:
                # many alike: one product of the two strips costs less than picking pairs
                sums = (given[0][start : start + rows] @ given[1][across : across + columns].T).ravel()[possible]
                a, b, sums = (found[sums >= threshold - DOUBT] for found in (a, b, sums))
                doubtful = np.nonzero(sums < threshold + DOUBT)[0]
                sums[doubtful] = np.einsum("ij,ij->i", given[0][a[doubtful]], given[1][b[doubtful]])
            else:
                sums = np.einsum("ij,ij->i", given[0][a], given[1][b])
            yield a[sums >= threshold], b[sums >= threshold]


def spanning_links(links: list[tuple[np.ndarray, np.ndarray]], root: np.ndarray) -> np.ndarray:
    """For each node the smallest one that it is connected to, by ``links`` and by what ``root`` says so far."""
    a, b = (np.concatenate(ends) for ends in zip(*links, (np.arange(len(root)), root), strict=True))
    while True:
        before = root.copy()
        least = np.minimum(root[a], root[b])
        np.minimum.at(root, a, least)
        np.minimum.at(root, b, least)
        root = root[root]
        if (root == before).all():
            return root


def link_embeddings(vectors: DataFrame, threshold: float = 0.95, block: int | None = None) -> DataFrame:
    """Links between vectors whose cosine reaches ``threshold``, summed up per vector.

    ``vectors`` has ``vec_id`` (long) and ``embedding`` (array of numbers).  Result,
    a row per input row: ``vec_id, n_links, component_id, kept``.  ``n_links``
    counts other rows linked directly, ``component_id`` is the smallest id
    reachable by links, and ``kept`` marks the row with that id.

    Null, empty and zero vectors and those with null or non-finite components
    link with nothing, nor do vectors of different length.  Equal vectors are
    compared once.  A tile holds two blocks of about ``block`` vectors (by default
    ``BLOCK_BYTES``, less where that leaves cores idle); tiles whose first coordinates are too far apart are never made.  Work still grows
    with the square of the number of different vectors.
    """
    spark = vectors.sparkSession
    share_code(spark)
    rows = stored(
        vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
        .mapInPandas(unit_vectors, "vec_id long, key binary, vector binary"),
        "unit-vectors",
    )
    # vectors that differ only in length or not at all; node ids are fixed by being written
    distinct = stored(
        rows.filter("key is not null").groupBy("key")
        .agg(F.count("*").alias("copies"), F.min("vec_id").alias("first_id"), F.first("vector").alias("vector"))
        .withColumn("node", F.monotonically_increasing_id()),
        "distinct-vectors",
    )
    axes = principal_axes(distinct)

    def angles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            first = [np.frombuffer(v) @ axes[len(v) // 8][:, 0] for v in batch["vector"]]
            yield batch.assign(angle=np.arccos(np.clip(first, -1, 1)))

    placed = stored(distinct.mapInPandas(angles, "key binary, copies long, first_id long, vector binary, node long, angle double"), "placed-vectors")
    count, size = placed.agg(F.count("*"), F.coalesce(F.max(F.length("vector")), F.lit(1))).first()
    # few large blocks copy each vector to few tiles; this many give every core several tiles
    least_parts = ceil(sqrt(8 * spark.sparkContext.defaultParallelism))
    parts = ceil(count / block) if block else max(ceil(count * size / BLOCK_BYTES), min(least_parts, ceil(count / 2048)))
    cuts = placed.approxQuantile("angle", [i / parts for i in range(1, parts)], 0.1 / parts) if parts > 1 else []
    cuts = sorted(set(cuts))
    reach = float(np.arccos(min(1.0, threshold))) + SLACK

    def tiles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Each vector once for every tile that it takes part in."""
        low, high = np.array([-np.inf, *cuts]), np.array([*cuts, np.inf])
        for batch in batches:
            own = np.searchsorted(cuts, batch["angle"], side="right")
            for of, some in batch.groupby(own):
                others = np.nonzero((low <= high[of] + reach) & (high >= low[of] - reach))[0]
                for other in others:
                    yield some[["node", "copies", "vector"]].assign(low=min(of, other), high=max(of, other), own=of)

    def compare(tile: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, same in tile.groupby(tile["vector"].str.len()):
            same = same.sort_values("node")
            given = np.frombuffer(b"".join(same["vector"]), dtype="f8").reshape(len(same), -1)
            part = leading_part(given @ axes[given.shape[1]])
            is_left = (same["own"] == same["low"]).to_numpy()
            diagonal = bool((same["low"] == same["high"]).all())
            left, right = np.nonzero(is_left)[0], np.nonzero(is_left if diagonal else ~is_left)[0]
            copies, node = same["copies"].to_numpy(), same["node"].to_numpy()
            links, root, held, waiting = np.zeros(len(same), dtype="i8"), np.arange(len(same)), [], 0
            for a, b in close_pairs((part[left], part[right]), (given[left], given[right]), threshold):
                a, b = left[a], right[b]
                a, b = a[a != b], b[a != b]
                np.add.at(links, a, copies[b])
                if not diagonal:
                    np.add.at(links, b, copies[a])
                held.append((a, b))
                waiting += len(a)
                if waiting > LINKS:
                    root, held, waiting = spanning_links(held, root), [], 0
            root = spanning_links(held, root)
            linked = links > 0
            found.append(pd.DataFrame({"node": node[linked], "links": links[linked], "root": node[root[linked]]}))
        return pd.concat(found)

    compared = stored(
        placed.select("node", "copies", "vector", "angle").mapInPandas(tiles, "node long, copies long, vector binary, low int, high int, own int")
        .groupBy("low", "high").applyInPandas(compare, "node long, links long, root long"),
        "embedding-links",
    )
    roots = connected_components(compared.select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = compared.groupBy("node").agg(F.sum("links").alias("links"))
    members = (
        distinct.select("key", "copies", "first_id", "node").join(links, "node", "left").join(roots, "node", "left")
        .withColumn("root", F.coalesce("root", "node"))
    )
    members = stored(members, "embedding-members")
    components = stored(members.groupBy("root").agg(F.min("first_id").alias("component_id")), "embedding-components")
    classes = stored(
        members.join(components, "root").select(
            F.col("key").alias("_key"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id"
        ),
        "embedding-classes",
    )
    single = rows.filter("key is null").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    linked = rows.filter("key is not null").join(classes, F.col("key") == F.col("_key")).select("vec_id", "n_links", "component_id")
    return linked.unionAll(single).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def embedding_links_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links, component and whether it stays, for each embedding."""
    return link_embeddings(read_table(spark, tables_dir, "embeddings"))
