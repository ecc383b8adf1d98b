"""Exact vector joins: nearest catalog entry and all pairs within a distance.

Distances are squared Euclidean distances between float vectors, summed in double precision and
rounded to six decimals; ties go to the lowest entry id. Both joins are exact: every candidate is
compared or provably too far. The NumPy kernel first bounds distances with a matrix product and then recomputes the
few candidates near the bound by summing squared differences, so results agree with a plain sum.
Many candidates are first dealt to the nearest of a few of them, the landmarks. A vector skips the
candidates of a landmark that can't lie near enough, which geometry proves without looking at them.

Two physical forms:

* **broadcast**: when the candidate side's size, checked by counting it, stays under
  ``broadcast_limit_bytes``, it is shipped once to every executor and the query side is scanned
  partition by partition with ``mapInPandas``. No shuffle of the query side.
* **blocked**: otherwise both sides are hashed into blocks and every pair of blocks meets in one
  task, whose memory is bounded by the block sizes; a final ``min`` picks the winner across candidate
  blocks. Near pairs leave a task a bounded number at a time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from itemflow.config import DISTANCE_DECIMALS
from itemflow.functions import vectors
from itemflow.operators.cells import sorted_groups
from itemflow.session import ship_package

BROADCAST_LIMIT_BYTES = 64 << 20
# Block sizes of the blocked form. Each row is sent once per block of the other side, so larger
# blocks mean less shuffle; the kernel walks a block pair in chunks of _CHUNK_CELLS distances, so a
# task's memory stays near (block rows x dimension) doubles per side.
QUERY_BLOCK_ROWS = 65_536
CANDIDATE_BLOCK_ROWS = 32_768
# Rows of a block of near pairs, a plain matrix in single precision.
PAIR_BLOCK_ROWS = 131_072
_CHUNK_CELLS = 4_000_000
# Pairs whose vector differences are held at a time.
_EXACT_PAIRS = 65_536
# Most bands the pivot-distance prune of the blocked self-join uses.
MAX_BANDS = 4_096
# Error of a squared distance from which on single precision is not used.
_COARSE = 1e-3
# Pairs that are handed on at a time.
_PAIRS = 262_144
# Landmarks, the candidates from which on they pay, and the rows that are measured against them at a time.
_LANDMARKS = 64
_LANDMARK_ROWS = 4_096
_MEASURED_ROWS = 8_192
# Width of the band above the bounded minimum in which exact distances are recomputed.
_BAND = 2.0 * 10 ** (-DISTANCE_DECIMALS)


class NonFiniteVector(ValueError):
    """Raised when a catalog holds a vector that has no distance to anything."""


class DimensionMismatch(ValueError):
    """Raised when query and candidate vectors differ in length."""


def _matrix(values) -> np.ndarray:
    if len(values) == 0:
        return np.zeros((0, 0), dtype=np.float32)
    return np.stack([np.asarray(v, dtype=np.float32) for v in values])


def _exact(q: np.ndarray, c: np.ndarray, qi: np.ndarray, ci: np.ndarray) -> np.ndarray:
    distance = np.empty(len(qi))
    for s in range(0, len(qi), _EXACT_PAIRS):
        part = slice(s, s + _EXACT_PAIRS)
        diff = q[qi[part]].astype(np.float64) - c[ci[part]]
        distance[part] = np.einsum("ij,ij->i", diff, diff)
    return np.round(distance, DISTANCE_DECIMALS)


def _factors(q: np.ndarray, c: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """Two matrices whose product is minus half of every squared distance, and how far it can be off.

    They are in single precision, which is faster, unless long vectors would make that too coarse.
    """
    qn, cn = (np.einsum("ij,ij->i", x, x, dtype=np.float64) for x in (q, c))
    longest = sum(float(n[np.isfinite(n)].max(initial=0)) for n in (qn, cn))
    terms = q.shape[1] + 4
    kind = np.float32 if terms * np.finfo(np.float32).eps * longest < _COARSE else np.float64
    left, right = (np.empty((len(x), x.shape[1] + 2), kind) for x in (q, c))
    left[:, :-2], left[:, -2], left[:, -1] = q, -qn / 2, 1
    right[:, :-2], right[:, -2], right[:, -1] = c, 1, -cn / 2
    return left, right, float(terms * np.finfo(kind).eps * longest)


class Landmarks:
    """Candidates dealt to their nearest landmark, and which of these a vector has to look at.

    A candidate lies on its landmark's side of the plane halfway to any other landmark. A vector on the
    far side is thus at least as far from the candidate as from that plane.
    """

    def __init__(self, c: np.ndarray):
        # Any rows will do as landmarks, so some of them are enough to choose from.
        self.points = self._spread_out(c[::max(1, len(c) // _MEASURED_ROWS)].astype(np.float64))
        own = np.zeros(len(c), np.int64)
        if len(self.points):
            for s in range(0, len(c), _MEASURED_ROWS):
                own[s:s + _MEASURED_ROWS] = self._distances(c[s:s + _MEASURED_ROWS]).argmin(1)
        order = np.argsort(own, kind="stable")
        self.members = np.split(order, np.searchsorted(own[order], np.arange(1, max(1, len(self.points)))))

    @staticmethod
    def _spread_out(rows: np.ndarray) -> np.ndarray:
        """Up to ``_LANDMARKS`` rows, each the farthest from those before it, none close to another."""
        norms = np.einsum("ij,ij->i", rows, rows)
        rows, norms = rows[np.isfinite(norms)], norms[np.isfinite(norms)]
        chosen, gap = [], np.full(len(rows), np.inf)
        while len(chosen) < min(_LANDMARKS, len(rows)):
            i = gap.argmax()
            if gap[i] <= 1e-6 * norms.max():
                break
            chosen.append(i)
            gap = np.minimum(gap, ((rows - rows[i]) ** 2).sum(1))
        return rows[chosen]

    def _distances(self, x: np.ndarray) -> np.ndarray:
        x = x.astype(np.float64)
        return (np.einsum("ij,ij->i", x, x)[:, None] + np.einsum("ij,ij->i", self.points, self.points)
                - 2 * x @ self.points.T)

    def least_distances(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest landmark of each row, and how near the candidates of every landmark can be at best."""
        if len(self.points) < 2:
            return np.zeros(len(x), np.int64), np.zeros((len(x), 1))
        to, between = self._distances(x), np.sqrt(np.maximum(self._distances(self.points), 0))
        own = to.argmin(1)
        apart = between[own]
        apart[np.arange(len(x)), own] = 1
        # Rounding moves the planes by far less than this.
        slack = 1e-9 * np.sqrt(np.einsum("ij,ij->i", self.points, self.points).max())
        return own, np.maximum((to - to[np.arange(len(x)), own][:, None]) / (2 * apart) - slack, 0)


def nearest_kernel(q: np.ndarray, ids: np.ndarray, c: np.ndarray, q_groups=None, c_groups=None,
                   landmarks: Landmarks | None = None):
    """Best (entry id, rounded distance) per query row, ties to the lowest id; id -1 if there is none.

    With groups, a query row does not see the candidates of its own group. ``landmarks`` of ``c`` can be
    given where they serve more than one call.
    """
    if len(q) == 0 or len(c) < _LANDMARK_ROWS:
        return _nearest_of_all(q, ids, c, q_groups, c_groups)
    landmarks = landmarks or Landmarks(c)
    if len(q) > _MEASURED_ROWS:
        parts = [slice(s, s + _MEASURED_ROWS) for s in range(0, len(q), _MEASURED_ROWS)]
        found = [nearest_kernel(q[p], ids, c, None if q_groups is None else q_groups[p], c_groups, landmarks) for p in parts]
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))
    own, least = landmarks.least_distances(q)
    best_id, best_d = np.full(len(q), -1, dtype=np.int64), np.full(len(q), np.inf)

    def look(rows, members):
        if len(rows) == 0:
            return
        seen = (None, None) if q_groups is None else (q_groups[rows], c_groups[members])
        found, d = _nearest_of_all(q[rows], ids[members], c[members], *seen)
        better = (found >= 0) & ((d < best_d[rows]) | ((d == best_d[rows]) & (found < best_id[rows])))
        best_id[rows[better]], best_d[rows[better]] = found[better], d[better]

    for k, members in enumerate(landmarks.members):
        look(np.flatnonzero(own == k), members)
    for k, members in enumerate(landmarks.members):
        look(np.flatnonzero((own != k) & (least[:, k] <= np.sqrt(best_d + _BAND))), members)
    return best_id, best_d


def _nearest_of_all(q: np.ndarray, ids: np.ndarray, c: np.ndarray, q_groups=None, c_groups=None):
    n = q.shape[0]
    best_id = np.full(n, -1, dtype=np.int64)
    best_d = np.full(n, np.inf)
    if n == 0 or c.shape[0] == 0:
        return best_id, best_d
    if q_groups is not None:
        codes = pd.factorize(np.concatenate([q_groups, c_groups]))[0]
        q_groups, c_groups = codes[:n], codes[n:]
    left, right, slack = _factors(q, c)
    step = max(1, _CHUNK_CELLS // max(1, c.shape[0]))
    for s in range(0, n, step):
        qs = q[s:s + step]
        close = left[s:s + step] @ right.T
        if q_groups is not None:
            close[q_groups[s:s + step, None] == c_groups[None, :]] = -np.inf
        best = close.max(1)
        qi, ci = np.nonzero((close >= (best - 2 * slack - _BAND)[:, None]) & (best > -np.inf)[:, None])
        d = _exact(qs, c, qi, ci)
        order = np.lexsort((ids[ci], d, qi))
        qi, ci, d = qi[order], ci[order], d[order]
        first = np.ones(len(qi), dtype=bool)
        first[1:] = qi[1:] != qi[:-1]
        best_id[s + qi[first]] = ids[ci[first]]
        best_d[s + qi[first]] = d[first]
    return best_id, best_d


def near_pairs(a: np.ndarray, b: np.ndarray, max_distance: float,
               landmarks: Landmarks | None = None) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Index pairs (i, j) with rounded distance <= ``max_distance`` and that distance, a bounded number at a time.

    ``landmarks`` of ``b`` can be given where they serve more than one call.
    """
    if len(a) == 0 or len(b) < _LANDMARK_ROWS:
        yield from _near_of_all(a, b, max_distance)
        return
    landmarks = landmarks or Landmarks(b)
    for start in range(0, len(a), _MEASURED_ROWS):
        part = a[start:start + _MEASURED_ROWS]
        close = landmarks.least_distances(part)[1] <= math.sqrt(max_distance + _BAND)
        for k, members in enumerate(landmarks.members):
            rows = np.flatnonzero(close[:, k])
            for i, j, d in _near_of_all(part[rows], b[members], max_distance):
                yield rows[i] + start, members[j], d


def _near_of_all(a: np.ndarray, b: np.ndarray, max_distance: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    if a.shape[0] == 0 or b.shape[0] == 0:
        return
    left, right, slack = _factors(a, b)
    least = -(max_distance + _BAND) / 2 - slack
    step = max(1, _CHUNK_CELLS // b.shape[0])
    for s in range(0, a.shape[0], step):
        ii, jj = np.divmod(np.flatnonzero(left[s:s + step] @ right.T >= least), b.shape[0])
        for part in range(0, len(ii), _PAIRS):
            i, j = ii[part:part + _PAIRS] + s, jj[part:part + _PAIRS]
            d = _exact(a, b, i, j)
            keep = d <= max_distance
            if keep.any():
                yield i[keep], j[keep], d[keep]


def _profile(df: DataFrame, column: str = "embedding") -> tuple[int, set]:
    """Row count and the set of vector lengths of one side, in a single aggregation."""
    length = F.when(F.col(column).isNotNull(), F.size(column))
    row = df.agg(F.count(F.lit(1)).alias("n"), F.min(length).alias("lo"), F.max(length).alias("hi")).first()
    lengths = {v for v in (row["lo"], row["hi"]) if v is not None}
    return row["n"], lengths


def _common_dimension(*lengths: set) -> int | None:
    sizes = set().union(*lengths)
    if len(sizes) > 1:
        raise DimensionMismatch(f"vectors of different lengths: {sorted(sizes)}")
    return next(iter(sizes)) if sizes else None


def nearest_entry(queries: DataFrame, catalog: DataFrame, key_cols: list[str],
                  broadcast_limit_bytes: int = BROADCAST_LIMIT_BYTES,
                  query_block_rows: int = QUERY_BLOCK_ROWS,
                  candidate_block_rows: int = CANDIDATE_BLOCK_ROWS, other_than: str | None = None) -> DataFrame:
    """For every query row (``key_cols`` + ``embedding``) the nearest ``catalog`` row.

    ``other_than`` names a column of both sides whose value has to differ between a row and its nearest entry;
    query rows that no entry differs from are left out.

    ``catalog`` has ``entry_id`` and ``embedding``. Returns ``key_cols`` + ``entry_id`` +
    ``distance``; both are null when the catalog is empty. Fails on a dimension mismatch.
    """
    spark = queries.sparkSession
    group = [] if other_than is None else [F.col(other_than).alias("_group")]
    queries = queries.select(*key_cols, "embedding", *group).where(F.col("embedding").isNotNull())
    # An entry without a vector cannot be anyone's nearest entry.
    catalog = catalog.select(F.col("entry_id").cast("long"), "embedding", *group).where(F.col("embedding").isNotNull())
    if not catalog.where(~vectors.finite_elements(F.col("embedding"))).isEmpty():
        raise NonFiniteVector("catalog entries have vectors that are not finite; run check_catalog_consistency")
    n_q, q_lengths = _profile(queries)
    n_cat, c_lengths = _profile(catalog)
    dim = _common_dimension(q_lengths, c_lengths)
    key_fields = [queries.schema[c] for c in key_cols]
    out_schema = T.StructType(key_fields + [T.StructField("entry_id", T.LongType()),
                                            T.StructField("distance", T.DoubleType())])
    if n_cat == 0:
        return queries.select(*key_cols, F.lit(None).cast("long").alias("entry_id"),
                              F.lit(None).cast("double").alias("distance"))
    grouped = other_than is not None

    def groups(side):
        return side["_group"].to_numpy(dtype=object) if grouped else None

    ship_package(spark)
    if n_cat * (dim or 1) * 12 <= broadcast_limit_bytes:
        rows = catalog.collect()
        ids = np.array([r["entry_id"] for r in rows], dtype=np.int64)
        mat = _matrix([r["embedding"] for r in rows])
        own = np.array([r["_group"] for r in rows], dtype=object) if grouped else None
        shared = spark.sparkContext.broadcast((ids, mat, own))

        def scan(batches):
            c_ids, c_mat, c_groups = shared.value
            landmarks = Landmarks(c_mat) if len(c_mat) >= _LANDMARK_ROWS else None
            for pdf in batches:
                best_id, best_d = nearest_kernel(_matrix(pdf["embedding"].tolist()), c_ids, c_mat, groups(pdf), c_groups,
                                                 landmarks)
                out = pdf[key_cols].copy()
                out["entry_id"] = pd.array(best_id, dtype="Int64")
                out["distance"] = best_d
                yield out[best_id >= 0] if grouped else out

        return queries.mapInPandas(scan, out_schema)

    qblocks = max(1, math.ceil(n_q / query_block_rows))
    cblocks = max(1, math.ceil(n_cat / candidate_block_rows))
    left = (queries.withColumn("qb", F.pmod(F.xxhash64(*key_cols), F.lit(qblocks)))
            .withColumn("cb", F.explode(F.sequence(F.lit(0), F.lit(cblocks - 1)))))
    right = (catalog.withColumn("cb", F.pmod(F.xxhash64("entry_id"), F.lit(cblocks)))
             .withColumn("qb", F.explode(F.sequence(F.lit(0), F.lit(qblocks - 1)))))

    def block(lp: pd.DataFrame, rp: pd.DataFrame) -> pd.DataFrame:
        best_id, best_d = nearest_kernel(_matrix(lp["embedding"].tolist()),
                                         rp["entry_id"].to_numpy(dtype=np.int64),
                                         _matrix(rp["embedding"].tolist()), groups(lp), groups(rp))
        out = lp[key_cols].copy()
        out["entry_id"] = pd.array(np.where(best_id >= 0, best_id, 0), dtype="Int64")
        out.loc[best_id < 0, "entry_id"] = pd.NA
        out["distance"] = np.where(best_id >= 0, best_d, np.nan)
        return out[best_id >= 0]

    found = (left.groupBy("qb", "cb").cogroup(right.groupBy("qb", "cb"))
             .applyInPandas(block, out_schema))
    if cblocks == 1:
        return found
    best = found.groupBy(*key_cols).agg(F.min(F.struct("distance", "entry_id")).alias("b"))
    return best.select(*key_cols, "b.entry_id", "b.distance")


def pairs_within(left: DataFrame, right: DataFrame | None, key: str, max_distance: float,
                 broadcast_limit_bytes: int = BROADCAST_LIMIT_BYTES,
                 block_rows: int = PAIR_BLOCK_ROWS) -> DataFrame:
    """All pairs within ``max_distance`` (rounded squared distance).

    With ``right=None`` this is a self-join of ``left`` returning each unordered pair once as
    ``key_a < key_b``. Otherwise returns (``key_a`` from left, ``key_b`` from right). Columns:
    ``key_a``, ``key_b``, ``distance``.
    """
    spark = left.sparkSession
    self_join = right is None
    a = left.select(key, "embedding").where(F.col("embedding").isNotNull())
    b = a if self_join else right.select(key, "embedding").where(F.col("embedding").isNotNull())
    n_a, a_lengths = _profile(a)
    n_b, b_lengths = (n_a, a_lengths) if self_join else _profile(b)
    dim = _common_dimension(a_lengths, b_lengths)
    key_type = a.schema[key].dataType
    out_schema = T.StructType([T.StructField("key_a", key_type), T.StructField("key_b", key_type),
                               T.StructField("distance", T.DoubleType())])
    ship_package(spark)
    if n_b == 0 or n_a == 0:
        return spark.createDataFrame([], out_schema)
    if n_b * (dim or 1) * 12 <= broadcast_limit_bytes:
        rows = b.collect()
        b_keys = np.array([r[key] for r in rows], dtype=object)
        b_mat = _matrix([r["embedding"] for r in rows])
        shared = spark.sparkContext.broadcast((b_keys, b_mat))

        def scan(batches):
            keys_b, mat_b = shared.value
            landmarks = Landmarks(mat_b) if len(mat_b) >= _LANDMARK_ROWS else None
            for pdf in batches:
                ka = pdf[key].to_numpy(dtype=object)
                for ii, jj, d in near_pairs(_matrix(pdf["embedding"].tolist()), mat_b, max_distance, landmarks):
                    out = pd.DataFrame({"key_a": ka[ii], "key_b": keys_b[jj], "distance": d})
                    if self_join:
                        out = out[out["key_a"] < out["key_b"]]
                    yield out

        return a.mapInPandas(scan, out_schema)

    if self_join:
        lhs, rhs = _banded_self_blocks(a, key, max_distance, block_rows)
    else:
        lhs, rhs = _cross_blocks(a, b, key, *(max(1, math.ceil(n / block_rows)) for n in (n_a, n_b)))

    def compare(batches):
        for rows in sorted_groups(batches, ["bi", "bj"]):
            table = pa.Table.from_batches(rows)
            keys = table[key].to_numpy()
            vectors = table["embedding"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
            vectors = vectors.reshape(len(keys), -1).astype(np.float32, copy=False)
            same = table["bi"][0] == table["bj"][0]
            rhs_rows = int(np.count_nonzero(~table["is_left"].to_numpy()))  # they come first
            for ii, jj, d in near_pairs(vectors[rhs_rows:], vectors[:rhs_rows], max_distance):
                ka, kb = keys[rhs_rows + ii], keys[jj]
                if self_join and same:  # the same block meets itself
                    # Within one block every pair is seen in both directions: keep one.
                    keep = ka < kb
                    ka, kb, d = ka[keep], kb[keep], d[keep]
                elif self_join:
                    # Across blocks i < j each pair is seen once: order its keys.
                    swap = ka > kb
                    ka, kb = np.where(swap, kb, ka), np.where(swap, ka, kb)
                yield pa.RecordBatch.from_arrays([pa.array(ka, table[key].type), pa.array(kb, table[key].type), pa.array(d)],
                                                 out_schema.names)

    met = lhs.withColumn("is_left", F.lit(True)).unionByName(rhs.withColumn("is_left", F.lit(False)))
    return met.repartition("bi", "bj").sortWithinPartitions("bi", "bj", "is_left").mapInArrow(compare, out_schema)


def _cross_blocks(a: DataFrame, b: DataFrame, key: str, a_blocks: int, b_blocks: int) -> tuple[DataFrame, DataFrame]:
    """Each side once for every block of the other, so that a small side costs the large one little."""
    def visits(df, own, other, blocks, others):
        every = F.sequence(F.lit(0), F.lit(others - 1)).cast("array<long>")
        return df.withColumn(own, F.pmod(F.xxhash64(key), F.lit(blocks))).withColumn(other, F.explode(every))

    return visits(a, "bi", "bj", a_blocks, b_blocks), visits(b, "bj", "bi", b_blocks, a_blocks)


def _banded_self_blocks(a: DataFrame, key: str, max_distance: float, block_rows: int):
    """Block pairs for a self-join that skip pairs the triangle inequality rules out.

    Every vector gets its Euclidean distance ``e`` to one pivot vector. Two vectors within radius
    ``r`` differ in ``e`` by at most ``r``, so with bands of width at least ``r`` a pair lies in the
    same band or in adjacent bands. Each band is split into hash sub-blocks of about ``block_rows``
    rows; only sub-blocks of the same or adjacent bands meet. Block ids are encoded as
    ``band * stride + sub`` so the group keys stay two integers.
    """
    pivot = a.orderBy(key).select("embedding").first()["embedding"]
    width = math.sqrt(max_distance + 10 ** (-DISTANCE_DECIMALS)) + 1e-9
    p = F.array(*[F.lit(float(x)) for x in pivot])
    diffs = F.zip_with(F.col("embedding"), p, lambda x, y: (x.cast("double") - y) * (x.cast("double") - y))
    e = F.sqrt(F.aggregate(diffs, F.lit(0.0), lambda acc, x: acc + x))
    # Wider bands keep their count bounded for widely spread vectors; adjacency still holds.
    lo, hi = a.select(e.alias("e")).agg(F.min("e"), F.max("e")).first()
    width = max(width, (hi - lo) / MAX_BANDS)
    banded = a.withColumn("band", F.floor((e - F.lit(lo)) / F.lit(width)).cast("long"))
    counts = {r["band"]: r["n"] for r in banded.groupBy("band").agg(F.count("*").alias("n")).collect()}
    subs = {b: max(1, math.ceil(n / block_rows)) for b, n in counts.items()}
    stride = max(subs.values())
    sub_map = F.create_map(*[F.lit(x) for b, n in subs.items() for x in (b, n)])
    banded = banded.withColumn("sub", F.pmod(F.xxhash64(key), F.element_at(sub_map, F.col("band"))))

    def ids(band, lo, hi):
        """Block ids band*stride + (lo..hi), empty when the band has no rows."""
        return F.when(hi >= lo, F.transform(F.sequence(lo, hi), lambda j: band * stride + j)).otherwise(
            F.array().cast("array<long>"))

    band, sub = F.col("band"), F.col("sub")
    next_subs = F.coalesce(F.element_at(sub_map, band + 1), F.lit(0))
    prev_subs = F.coalesce(F.element_at(sub_map, band - 1), F.lit(0))
    own = band * stride + sub
    # Left copies: this block against same-band blocks at or after it, and every block of the next band.
    lhs = banded.withColumn("bi", own).withColumn("bj", F.explode(F.concat(
        ids(band, sub, F.element_at(sub_map, band) - 1), ids(band + 1, F.lit(0), next_subs - 1))))
    # Right copies: this block against same-band blocks at or before it, and every block of the previous band.
    rhs = banded.withColumn("bj", own).withColumn("bi", F.explode(F.concat(
        ids(band, F.lit(0), sub), ids(band - 1, F.lit(0), prev_subs - 1))))
    return lhs.drop("band", "sub"), rhs.drop("band", "sub")
