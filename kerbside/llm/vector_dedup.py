"""Near-duplicate vectors by product quantisation.

Coarse centres split the vectors into inverted lists. What is left of a vector after
its list's centre is coded by subspaces, a byte for each. A vector looks into every list
in which a near neighbour may stand, and table lookups give its similarity to the coded
vectors there. A code's own error is known, so no neighbour among them is missed; exact
cosines then decide.

Copies of one vector would all find each other. So close vectors of a list are first put
into bundles, small enough for all of their members to be linked. Bundles are searched
in place of vectors, and two bundles near enough are linked as wholes.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.config import new_run_dir
from kerbside.llm.components import components
from kerbside.operators.custom import map_cogroups

# Most vectors that are compared at once to form bundles, and bundles in one step of the search.
BUNDLE_ROWS, QUERY_ROWS, ENTRY_ROWS = 1024, 4096, 16384
_SUBSPACES = 8
# Room for rounding, in radians or as a cosine.
_SLACK = 1e-6


def _squares(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances of all rows to all centres, less the rows' own squares."""
    return (centres**2).sum(1) - 2 * x @ centres.T


def _means(x: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """At most k centres of x, started far apart so that many copies do not take many centres."""
    rng, own = np.random.default_rng(0), (x**2).sum(1)
    centres = x[:1]
    away = np.maximum(_squares(x, centres)[:, 0] + own, 0)
    while len(centres) < k and away.sum() > _SLACK * len(x):
        centres = np.vstack([centres, x[rng.choice(len(x), p=away / away.sum())]])
        away = np.minimum(away, np.maximum(_squares(x, centres[-1:])[:, 0] + own, 0))
    for _ in range(rounds):
        nearest = _squares(x, centres).argmin(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, x)
        n = np.bincount(nearest, minlength=len(centres))[:, None]
        centres = np.where(n > 0, sums / np.maximum(n, 1), centres)
    return centres


class Quantiser:
    """Centres of the inverted lists and codebooks of the subspaces, from a sample of unit vectors."""

    def __init__(self, sample: np.ndarray, lists: int):
        self.size = sample.shape[1]
        self.centres = _means(sample, lists)
        rest = sample - self.centres[self.home(sample)]
        self.parts = [p for p in np.array_split(np.arange(self.size), _SUBSPACES) if len(p)]
        self.books = [_means(rest[:, p], 256) for p in self.parts]

    def home(self, units: np.ndarray) -> np.ndarray:
        return _squares(units, self.centres).argmin(1)

    def codes(self, units: np.ndarray, home: int) -> tuple[np.ndarray, np.ndarray]:
        """A byte for each subspace of what the list's centre leaves, and the distance to what they stand for."""
        rest = units - self.centres[home]
        codes = np.stack([_squares(rest[:, p], b).argmin(1) for p, b in zip(self.parts, self.books, strict=True)], 1)
        stands_for = np.hstack([b[codes[:, m]] for m, b in enumerate(self.books)])
        return codes.astype("u1"), np.linalg.norm(rest - stands_for, axis=1)

    def similarities(self, queries: np.ndarray, codes: np.ndarray, home: int) -> np.ndarray:
        """Products of exact queries with the coded vectors of a list, summed from one table for each subspace."""
        found = np.repeat((queries @ self.centres[home])[:, None], len(codes), 1)
        for m, (part, book) in enumerate(zip(self.parts, self.books, strict=True)):
            found += (queries[:, part] @ book.T)[:, codes[:, m]]
        return found

    def lists_near(self, units: np.ndarray, home: int, chord: float, deviates: float) -> np.ndarray:
        """For each row, which lists may hold a vector within ``chord`` of it.

        Such a vector stands in another list only if its offset, taken along the line
        between the two centres, is long enough. For offsets in any direction that part
        has a standard deviation of chord / sqrt(dimensions).
        """
        squares = _squares(units, self.centres)
        between = np.linalg.norm(self.centres - self.centres[home], axis=1)
        part = min(1.0, deviates / math.sqrt(self.size))
        return squares - squares[:, [home]] <= 2 * chord * part * between + _SLACK


def _matrix(vectors: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    """Rows scaled to length one."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    x = vectors.flatten().to_numpy(zero_copy_only=False).astype("f8").reshape(-1, size)
    x = x / np.abs(x).max(1, keepdims=True, initial=1e-300)  # squares of very long or short vectors overflow
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _bundles(units: np.ndarray, reach: float) -> list[tuple[np.ndarray, np.ndarray, float]]:
    """(members, centre, radius) of groups in which any two vectors lie within the angle ``reach``."""
    near = units @ units.T >= math.cos(reach)
    degree, left, found = near.sum(1), np.ones(len(units), bool), []
    for i in np.argsort(-degree, kind="stable"):
        if not left[i]:
            continue
        members, centre, radius = np.array([i]), units[i], 0.0
        others = np.flatnonzero(near[i] & left) if degree[i] > 1 else members
        if len(others) > 1:
            middle = units[others].sum(0)
            middle /= np.linalg.norm(middle)
            angles = np.arccos(np.clip(units[others] @ middle, -1, 1)) + _SLACK
            close = angles <= reach / 2 - _SLACK
            if close[others == i].all():
                members, centre, radius = others[close], middle, float(angles[close].max())
        left[members] = False
        found.append((members, centre, radius))
    return found


def _usable(vector: Column) -> Column:
    """Finite components, not all of them zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _in_blocks(rows: DataFrame, most: int, block: str) -> tuple[DataFrame, DataFrame]:
    """``rows`` dealt to blocks of about ``most`` rows of a list, and all blocks of each list.

    There are no more lists than the fitted sample allows, whatever the number of rows.
    """
    numbers = rows.groupBy("home").agg(F.ceil(F.count("*") / most).alias("n"))
    placed = rows.join(F.broadcast(numbers), "home").withColumn(block, F.pmod(F.xxhash64("key"), F.col("n"))).drop("n")
    return placed, numbers.select("home", F.sequence(F.lit(0).cast("long"), F.col("n") - 1).alias("blocks"))


def _stored(df: DataFrame, label: str) -> DataFrame:
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _bundled(rows: DataFrame, quantiser: Quantiser, reach: float, deviates: float) -> DataFrame:
    """Bundles of the lists' vectors, with what is needed to find and to search them."""
    kind = rows.schema["id"].dataType.simpleString()

    def bundle(block: pa.Table) -> pa.Table:
        home = block["home"][0].as_py()
        units = _matrix(block["vector"], quantiser.size)
        found = _bundles(units, reach)
        lists = quantiser.lists_near(units, home, 2 * math.sin(reach / 2), deviates)
        codes, errors = quantiser.codes(np.array([centre for _, centre, _ in found]), home)
        ids = block["id"].combine_chunks()
        return pa.table({
            "key": pa.array([block["key"][int(m[0])].as_py() for m, _, _ in found], pa.int64()),
            "home": pa.array([home] * len(found), pa.int32()),
            "ids": pa.array([ids.take(pa.array(m)).to_pylist() for m, _, _ in found], pa.list_(ids.type)),
            "units": [units[m].tobytes() for m, _, _ in found],
            "centre": [c.tobytes() for _, c, _ in found],
            "radius": [r for _, _, r in found],
            "lists": pa.array([np.flatnonzero(lists[m].any(0)).tolist() for m, _, _ in found], pa.list_(pa.int32())),
            "code": [c.tobytes() for c in codes],
            "error": errors,
        })

    schema = f"key long, home int, ids array<{kind}>, units binary, centre binary, radius double, lists array<int>, code binary, error double"
    placed, _ = _in_blocks(rows, BUNDLE_ROWS, "block")
    return _stored(placed.groupBy("home", "block").applyInArrow(bundle, schema), "vector-bundles")


def _candidates(bundles: DataFrame, quantiser: Quantiser, reach: float) -> DataFrame:
    """Pairs (a, b) of bundles that may hold linked vectors, by the codes in the lists."""

    def search(queries: pa.Table, entries: pa.Table) -> pa.Table:
        pairs = [np.empty((0, 2), "i8")]
        if queries.num_rows and entries.num_rows:
            home = entries["home"][0].as_py()
            own, others = queries["key"].to_numpy(), entries["entry_key"].to_numpy()
            centres = np.frombuffer(b"".join(queries["centre"].to_pylist())).reshape(-1, quantiser.size)
            codes = np.frombuffer(b"".join(entries["code"].to_pylist()), "u1").reshape(len(others), -1)
            angle, radius = reach + queries["radius"].to_numpy()[:, None], entries["entry_radius"].to_numpy()
            error = entries["error"].to_numpy() + _SLACK
            for at in range(0, len(own), 256):
                part = slice(at, at + 256)
                least = np.cos(angle[part]) * np.cos(radius) - np.sin(angle[part]) * np.sin(radius)
                i, j = np.nonzero(quantiser.similarities(centres[part], codes, home) >= least - error)
                pairs.append(np.stack([own[part][i], others[j]], 1))
        found = np.sort(np.vstack(pairs), axis=1)
        found = found[found[:, 0] < found[:, 1]]
        return pa.table({"a": found[:, 0], "b": found[:, 1]})

    looked_for = bundles.select("key", "centre", "radius", F.explode("lists").alias("home"))
    queries, query_blocks = _in_blocks(looked_for, QUERY_ROWS, "query")
    entries, entry_blocks = _in_blocks(bundles.select("key", "home", "code", "error", "radius"), ENTRY_ROWS, "entry")
    # Every block of queries meets every block of its list.
    queries = queries.join(F.broadcast(entry_blocks), "home").withColumn("entry", F.explode("blocks")).drop("blocks")
    entries = entries.join(F.broadcast(query_blocks), "home").withColumn("query", F.explode("blocks")).select(
        "home", "query", "entry", F.col("key").alias("entry_key"), "code", "error", F.col("radius").alias("entry_radius")
    )
    return map_cogroups(queries, entries, ["home", "query", "entry"], search, "a long, b long").distinct()


def _links(pairs: DataFrame, bundles: DataFrame, size: int, least: float) -> DataFrame:
    """Of candidate ``pairs`` those with links, by exact cosines.

    whole: every member of a is linked with every one of b. Otherwise a_links and b_links
    count the links of each member.
    """
    reach = math.acos(least)
    kind = "whole boolean, a_links array<int>, b_links array<int>"
    made = pa.struct([("whole", pa.bool_()), ("a_links", pa.list_(pa.int32())), ("b_links", pa.list_(pa.int32()))])

    @F.arrow_udf(kind)
    def compare(a: pa.Array, a_centre: pa.Array, a_radius: pa.Array, b: pa.Array, b_centre: pa.Array, b_radius: pa.Array) -> pa.Array:
        found = []
        centres = (np.frombuffer(c.as_py()) @ np.frombuffer(d.as_py()) for c, d in zip(a_centre, b_centre, strict=True))
        for i, cosine in enumerate(centres):
            angle, radii = math.acos(max(-1.0, min(1.0, cosine))), a_radius[i].as_py() + b_radius[i].as_py()
            if radii and angle + radii <= reach - _SLACK:
                found.append({"whole": True})
                continue
            linked = np.zeros((0, 0), bool)
            if angle - radii <= reach + _SLACK:
                linked = np.frombuffer(a[i].as_py()).reshape(-1, size) @ np.frombuffer(b[i].as_py()).reshape(-1, size).T >= least
            found.append({"whole": False, "a_links": linked.sum(1), "b_links": linked.sum(0)} if linked.any() else None)
        return pa.array(found, made)

    sides = [
        bundles.select(F.col("key").alias(s), *(F.col(c).alias(f"{s}_{c}") for c in ("units", "centre", "radius", "ids")))
        for s in "ab"
    ]
    both = pairs.join(sides[0], "a").join(sides[1], "b")
    found = compare(*(f"{s}_{c}" for s in "ab" for c in ("units", "centre", "radius")))
    sizes = (F.size(f"{s}_ids").cast("long").alias(f"{s}_size") for s in "ab")
    return _stored(both.select("a", "b", *sizes, found.alias("found")).filter("found is not null").select("*", "found.*").drop("found"), "vector-links")


def _unlinked(rows: DataFrame) -> DataFrame:
    return rows.select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))


def near_vectors(
    vectors: DataFrame,
    least_cosine: float = 0.95,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    sample_rows: int = 20_000,
    deviates: float = 4.0,
) -> DataFrame:
    """One row per input row: ``id_col``, n_links and component_id.

    n_links counts the other rows whose vector has a cosine of at least ``least_cosine``
    (above 0) with this one, copies included. component_id is the least id reachable over
    such links, itself included. Vectors that are null, zero, or hold null or non-finite
    components link with nothing; neither do those of another length than most vectors of
    the sample. Null ids are kept as rows and name no component. Repeated rows link with
    each other.

    Centres and codebooks are fitted on ``sample_rows`` vectors, chosen by a hash; every
    vector is indexed and searched. ``deviates`` sets how many lists are searched: a link
    is missed only if its offset, in standard deviations of a random direction, points
    further than this towards another list. All lists that can matter are searched from
    the square root of the vectors' length on.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    rows = _stored(rows.withColumn("key", F.monotonically_increasing_id()), "vectors")
    usable = rows.filter(_usable(F.col("vector")))
    sample = [r.vector for r in usable.orderBy(F.xxhash64("key")).limit(sample_rows).select("vector").collect()]
    if not sample:
        return _unlinked(rows).withColumnRenamed("id", id_col)
    lengths = [len(v) for v in sample]
    size = max(sorted(set(lengths)), key=lengths.count)
    right = F.coalesce(_usable(F.col("vector")) & (F.size("vector") == size), F.lit(False))
    units = _matrix(pa.array([v for v in sample if len(v) == size]), size)
    lists = max(1, min(math.isqrt(rows.count()), len(units) // 20))
    quantiser = Quantiser(units, lists)

    @F.arrow_udf("int")
    def home(found: pa.Array) -> pa.Array:
        return pa.array(quantiser.home(_matrix(found, size)), pa.int32())

    reach = math.acos(least_cosine)
    bundles = _bundled(rows.filter(right).withColumn("home", home("vector")), quantiser, reach, deviates)
    links = _links(_candidates(bundles, quantiser, reach), bundles, size, least_cosine)

    both = [links.select(F.col(a).alias("key"), F.col(f"{b}_size").alias("others"), "whole", F.col(f"{a}_links").alias("links")) for a, b in ("ab", "ba")]
    both = both[0].union(both[1])
    wholes = both.filter("whole").groupBy("key").agg(F.sum("others").alias("wholes"))
    singles = both.filter("not whole").select("key", F.posexplode("links").alias("at", "n")).groupBy("key", "at").agg(F.sum("n").alias("singles"))
    roots = components(links.select("a", "b")).withColumnRenamed("node", "key")
    named = bundles.select("key", "ids").join(roots, "key", "left").withColumn("root", F.coalesce("root", "key"))
    names = named.groupBy("root").agg(F.min(F.array_min("ids")).alias("component_id"))
    members = named.join(names, "root").join(wholes, "key", "left").select(
        "key", "component_id", (F.size("ids") - 1 + F.coalesce("wholes", F.lit(0))).alias("sure"), F.posexplode("ids").alias("at", "id")
    )
    found = members.join(singles, ["key", "at"], "left").select(
        "id", (F.col("sure") + F.coalesce("singles", F.lit(0))).alias("n_links"), "component_id"
    )
    return found.union(_unlinked(rows.filter(~right))).withColumnRenamed("id", id_col)
