"""Customer segmentation: multi-start k-means, sample-based k-medoids and Gaussian mixtures.

The feature matrix is a DataFrame ``key, features`` (``features`` an array of doubles).  Each
iteration of every algorithm is one distributed aggregate; only model parameters (centres,
medoids, mixture parameters: a few numbers per cluster) travel to the driver.  Multi-start and
multi-k searches advance all candidates in the same pass, so a sweep over 7 values of k with 10
starts costs one scan per iteration, not 70.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import materialize
from .sampling import hash_sample


# --------------------------------------------------------------------------- matrix


def feature_array(columns: Sequence[str]) -> Column:
    return F.array(*[F.col(c).cast("double") for c in columns])


def persist_matrix(matrix: DataFrame) -> DataFrame:
    """Materialise the matrix in the session's reliable checkpoint folder.

    Iterative fits re-read it once per iteration; checkpointing cuts the lineage back to the
    raw tables, so a lost executor re-reads the checkpoint instead of recomputing the features.
    The rows are spread over the cluster's parallelism first, because each pass is CPU-bound work
    per row and candidate.
    """
    return materialize(matrix.repartition(matrix.sparkSession.sparkContext.defaultParallelism))


def _waits(row_keys: np.ndarray, salt: int) -> np.ndarray:
    """One exponential waiting time per row, fixed by its key and ``salt`` whatever its partition."""
    x = row_keys ^ np.uint64(salt)
    for factor in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
        x = (x ^ (x >> np.uint64(31))) * np.uint64(factor)
    return -np.log(((x >> np.uint64(11)) + np.uint64(1)).astype(float) / float(1 << 53))


def spread_centres(matrix: DataFrame, starts: Sequence[tuple[int, int]], seed: int, key: str = "customer_id") -> list[np.ndarray]:
    """k-means++ centres for every ``(k, start)``, drawn from all rows in one pass per centre.

    A row waits for an exponential time divided by its squared distance to the centres so far, and the
    first to arrive is the next centre: a draw in proportion to that distance.  Each task returns only
    its first arrival per start.  With fewer distinct rows than ``k``, centres repeat.
    """
    rows = matrix.select(F.xxhash64(key).alias("row_key"), "features")
    found: list[list[list[float]]] = [[] for _ in starts]
    for step in range(max(k for k, _ in starts)):
        active = [i for i, (k, _) in enumerate(starts) if step < k]
        salts = [int(np.random.default_rng([seed, *starts[i], step]).integers(1 << 63)) for i in active]
        chosen = [np.array(found[i]) for i in active]

        def first_arrivals(batches):
            for pdf in batches:
                if pdf.empty:
                    continue
                x = np.array(pdf["features"].tolist(), dtype=float)
                row_keys = pdf["row_key"].to_numpy().view(np.uint64)
                best = []
                for i, salt, centres in zip(active, salts, chosen):
                    wait = _waits(row_keys, salt)
                    if len(centres):
                        d2 = ((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2).min(axis=1)
                        wait = np.divide(wait, d2, out=np.full(len(x), np.inf), where=d2 > 0)
                    at = int(wait.argmin())
                    best.append((i, float(wait[at]), x[at].tolist()))
                yield pd.DataFrame(best, columns=["i", "wait", "features"])

        arrivals = rows.mapInPandas(first_arrivals, "i long, wait double, features array<double>")
        first = arrivals.groupBy("i").agg(F.min(F.struct("wait", "features")).alias("first")).collect()
        if not first:
            raise ValueError("the feature matrix is empty")
        for r in first:
            found[r["i"]].append(list(r["first"]["features"]))
    return [np.array(c) for c in found]


# --------------------------------------------------------------------------- k-means


def _nearest(centres: Column, x: Column) -> Column:
    """1-based index of the centre nearest to ``x`` (first on ties) and its squared distance."""
    d2 = F.transform(
        centres,
        lambda c: F.aggregate(F.zip_with(c, x, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, v: acc + v),
    )
    best = F.array_min(d2)
    return F.struct(F.array_position(d2, best).cast("int").alias("cluster"), best.alias("d2"))


@dataclass
class KMeansResult:
    k: int
    centres: np.ndarray
    cost: float
    sizes: np.ndarray
    converged: bool
    iterations: int
    start: int = 0
    history: list = field(default_factory=list)


def kmeans_candidates(
    matrix: DataFrame,
    ks: Sequence[int],
    starts: int = 10,
    max_iter: int = 50,
    seed: int = 2022,
    key: str = "customer_id",
    tol: float = 1e-12,
) -> list[KMeansResult]:
    """Lloyd's algorithm for every (k, start) candidate, all advanced in one pass per iteration.

    Returns one result per candidate.  A candidate is converged when no centre moves more than
    ``tol`` (relative), i.e. its assignment is a fixed point: every row is nearest to the mean
    of its own cluster.
    """
    runs = [(k, s) for k in ks for s in range(starts)]
    seeds = spread_centres(matrix, runs, seed, key)
    cands = [KMeansResult(k, c, math.inf, np.zeros(k), False, 0, s) for (k, s), c in zip(runs, seeds)]
    d = seeds[0].shape[1]
    active = list(range(len(cands)))
    for it in range(max_iter + 1):
        stats = _lloyd_pass(matrix, [cands[i].centres for i in active], d)
        still = []
        for j, ci in enumerate(active):
            c = cands[ci]
            counts, sums, cost = stats[j]
            new = c.centres.copy()
            nonempty = counts > 0
            new[nonempty] = sums[nonempty] / counts[nonempty, None]
            scale = max(1.0, float(np.abs(c.centres).max()))
            moved = float(np.abs(new - c.centres).max()) / scale
            c.cost, c.sizes, c.iterations = cost, counts, it
            if moved <= tol or it == max_iter:
                c.converged = moved <= tol
                c.centres = new if not c.converged else c.centres
            else:
                c.centres = new
                still.append(ci)
        active = still
        if not active:
            break
    return cands


def _lloyd_pass(matrix: DataFrame, centre_sets: list[np.ndarray], d: int):
    """One assignment pass for every candidate: per cluster, row count, coordinate sums and cost.

    Each partition assigns its rows to the nearest centre of every candidate with NumPy and
    emits only partial sums (a few numbers per candidate and cluster); one small aggregate
    combines them.  Ties go to the lower-numbered centre.
    """
    sets = [np.asarray(c, dtype=float) for c in centre_sets]
    sizes = [c.shape[0] for c in sets]
    width = sum(k * (d + 2) for k in sizes)

    def partial(batches):
        acc = np.zeros(width)
        seen = False
        for pdf in batches:
            if pdf.empty:
                continue
            seen = True
            x = np.array(pdf["features"].tolist(), dtype=float)
            pos = 0
            for c in sets:
                k = c.shape[0]
                d2 = ((x[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
                near = d2.argmin(axis=1)
                best = d2[np.arange(x.shape[0]), near]
                counts = np.bincount(near, minlength=k).astype(float)
                cost = np.bincount(near, weights=best, minlength=k)
                sums = np.zeros((k, d))
                np.add.at(sums, near, x)
                acc[pos : pos + k] += counts
                acc[pos + k : pos + 2 * k] += cost
                acc[pos + 2 * k : pos + 2 * k + k * d] += sums.ravel()
                pos += k * (d + 2)
        if seen:
            yield pd.DataFrame({"i": np.arange(width, dtype=np.int64), "v": acc})

    vec = np.zeros(width)
    reduced = matrix.select("features").mapInPandas(partial, "i long, v double").groupBy("i").agg(F.sum("v").alias("v"))
    for r in reduced.collect():
        vec[r["i"]] = r["v"]
    out, pos = [], 0
    for k in sizes:
        counts = vec[pos : pos + k]
        cost = float(vec[pos + k : pos + 2 * k].sum())
        sums = vec[pos + 2 * k : pos + 2 * k + k * d].reshape(k, d)
        out.append((counts, sums, cost))
        pos += k * (d + 2)
    return out


def best_candidate(cands: list[KMeansResult], k: int) -> KMeansResult:
    """The cheapest candidate for ``k`` without an empty cluster, if any is; it may need ``polish``."""
    pool = [c for c in cands if c.k == k]
    return min([c for c in pool if (c.sizes > 0).all()] or pool, key=lambda c: c.cost)


def polish(matrix: DataFrame, result: KMeansResult) -> KMeansResult:
    """Continue Lloyd iterations of one candidate until its assignment is a fixed point.

    Every iteration lowers the cost and there are finitely many assignments, so this ends.
    """
    d = result.centres.shape[1]
    while not result.converged:
        counts, sums, cost = _lloyd_pass(matrix, [result.centres], d)[0]
        new = result.centres.copy()
        nonempty = counts > 0
        new[nonempty] = sums[nonempty] / counts[nonempty, None]
        moved = float(np.abs(new - result.centres).max()) / max(1.0, float(np.abs(result.centres).max()))
        result.cost, result.sizes = cost, counts
        if moved <= 1e-12:
            result.converged = True
        else:
            result.centres = new
    return result


def size_order(sizes: np.ndarray, centres: np.ndarray) -> list[int]:
    """Cluster numbers 1..k by size, largest first; ties by the smaller first coordinate."""
    order = sorted(range(len(sizes)), key=lambda j: (-sizes[j], centres[j][0]))
    mapping = [0] * len(sizes)
    for new, old in enumerate(order, start=1):
        mapping[old] = new
    return mapping


def assign(matrix: DataFrame, centres: np.ndarray, mapping: list[int], key: str = "customer_id") -> DataFrame:
    """Label every row with its nearest centre (renumbered) and the distance to it."""
    near = _nearest(F.array(*[F.array(*[F.lit(float(v)) for v in c]) for c in centres]), F.col("features"))
    relabel = F.array(*[F.lit(m) for m in mapping])
    return matrix.select(key, near.alias("a")).select(
        key,
        F.element_at(relabel, F.col("a.cluster")).cast("int").alias("cluster"),
        F.sqrt(F.col("a.d2")).alias("dist_to_centre"),
    )


def kmeans_fit(
    matrix: DataFrame, k: int = 3, starts: int = 10, max_iter: int = 50, seed: int = 2022, key: str = "customer_id"
) -> tuple[DataFrame, KMeansResult]:
    """Best of ``starts`` k-means runs; rows labelled 1..k by cluster size."""
    best = polish(matrix, best_candidate(kmeans_candidates(matrix, [k], starts, max_iter, seed, key), k))
    return assign(matrix, best.centres, size_order(best.sizes, best.centres), key), best


def kmeans_sweep(
    matrix: DataFrame, ks: Sequence[int], starts: int = 10, max_iter: int = 50, seed: int = 2022, key: str = "customer_id"
) -> DataFrame:
    """Within, between and total sums of squares of the best fit per k.

    The total sum of squares is computed from the matrix (it equals (n − 1)·d after
    standardization).
    """
    spark = matrix.sparkSession
    cands = kmeans_candidates(matrix, ks, starts, max_iter, seed, key)
    d = len(cands[0].centres[0])
    tot = matrix.select(*[F.col("features")[i].alias(f"x{i}") for i in range(d)]).agg(
        *[(F.var_samp(f"x{i}") * (F.count(F.lit(1)) - 1)).alias(f"ss{i}") for i in range(d)]
    ).first()
    totss = float(sum(tot[f"ss{i}"] or 0.0 for i in range(d)))
    rows = []
    for k in ks:
        best = polish(matrix, best_candidate(cands, k))
        rows.append((int(k), float(best.cost), totss - float(best.cost), totss, (totss - best.cost) / totss if totss else None))
    return spark.createDataFrame(rows, "k int, tot_withinss double, betweenss double, totss double, between_ratio double")


# --------------------------------------------------------------------------- k-medoids (CLARA)


def _pam(points: np.ndarray, k: int, max_swaps: int = 200) -> list[int]:
    """Partitioning around medoids on a small sample: greedy build, then best-improvement swaps."""
    n = points.shape[0]
    dist = np.sqrt(((points[:, None, :] - points[None, :, :]) ** 2).sum(axis=2))
    medoids = [int(np.argmin(dist.sum(axis=1)))]
    while len(medoids) < min(k, n):
        nearest = dist[:, medoids].min(axis=1)
        gains = np.maximum(nearest[:, None] - dist, 0).sum(axis=0)
        gains[medoids] = -1
        medoids.append(int(np.argmax(gains)))
    cost = dist[:, medoids].min(axis=1).sum()
    for _ in range(max_swaps):
        best = (cost, None, None)
        for mi in range(len(medoids)):
            for h in range(n):
                if h in medoids:
                    continue
                trial = medoids.copy()
                trial[mi] = h
                c = dist[:, trial].min(axis=1).sum()
                if c < best[0] - 1e-12:
                    best = (c, mi, h)
        if best[1] is None:
            break
        medoids[best[1]] = best[2]
        cost = best[0]
    return medoids


def clara_fit(
    matrix: DataFrame, k: int = 3, samples: int = 5, sample_size: int | None = None, seed: int = 2022, key: str = "customer_id"
) -> tuple[DataFrame, np.ndarray, float]:
    """CLARA: medoids found on ``samples`` disjoint hash samples of 40 + 2k rows, each searched
    in parallel (``applyInPandas``), then scored over **all** rows in one pass; the set with the
    lowest mean distance labels every row.
    """
    m = sample_size or 40 + 2 * k
    drawn = hash_sample(matrix, key, samples * m, seed)
    # The drawn rows are bounded (samples × m), so numbering them in one window is cheap.
    order = Window.orderBy(F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string"))))
    drawn = drawn.withColumn("_sid", ((F.row_number().over(order) - 1) % samples).cast("long"))

    def search(pdf: pd.DataFrame) -> pd.DataFrame:
        pts = np.array(pdf["features"].tolist(), dtype=float)
        med = _pam(pts, k)
        return pd.DataFrame({"_sid": [int(pdf["_sid"].iloc[0])], "medoids": [[pts[i].tolist() for i in med]]})

    schema = T.StructType(
        [T.StructField("_sid", T.LongType()), T.StructField("medoids", T.ArrayType(T.ArrayType(T.DoubleType())))]
    )
    sets = drawn.select("_sid", "features").groupBy("_sid").applyInPandas(search, schema).orderBy("_sid").collect()
    medoid_sets = [np.array(r["medoids"], dtype=float) for r in sets]
    lit = F.array(*[F.array(*[F.array(*[F.lit(float(v)) for v in row]) for row in c]) for c in medoid_sets])
    scored = matrix.select(F.posexplode(F.transform(lit, lambda cs: _nearest(cs, F.col("features")))).alias("s", "a"))
    totals = scored.groupBy("s").agg(F.avg(F.sqrt("a.d2")).alias("mean_dist")).collect()
    best = min(totals, key=lambda r: (r["mean_dist"], r["s"]))
    medoids = medoid_sets[best["s"]]
    near = _nearest(F.array(*[F.array(*[F.lit(float(v)) for v in c]) for c in medoids]), F.col("features"))
    labelled = matrix.select(key, "features", near.alias("a"))
    sizes = labelled.groupBy("a.cluster").count().collect()
    size_arr = np.zeros(len(medoids))
    for r in sizes:
        size_arr[r["cluster"] - 1] = r["count"]
    mapping = size_order(size_arr, medoids)
    relabel = F.array(*[F.lit(v) for v in mapping])
    out = labelled.select(
        key,
        F.element_at(relabel, F.col("a.cluster")).cast("int").alias("cluster"),
        F.sqrt("a.d2").alias("dist_to_medoid"),
    )
    return out, medoids, float(best["mean_dist"])


def medoid_silhouette(medoids: np.ndarray) -> Column:
    """Mean of (b − a) / max(a, b) with a, b the distances to the nearest and second-nearest medoid."""
    lit = F.array(*[F.array(*[F.lit(float(v)) for v in c]) for c in medoids])
    d = F.transform(
        lit,
        lambda c: F.sqrt(
            F.aggregate(F.zip_with(c, F.col("features"), lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, v: acc + v)
        ),
    )
    s = F.array_sort(d)
    a, b = s[0], s[1]
    return F.avg(F.when(F.greatest(a, b) > 0, (b - a) / F.greatest(a, b)).otherwise(F.lit(0.0)))


# --------------------------------------------------------------------------- Gaussian mixtures

FAMILIES = ("EII", "VII", "EEI", "VVI", "EEE", "VVV")


def n_parameters(k: int, d: int, family: str) -> int:
    cov = {
        "EII": 1,
        "VII": k,
        "EEI": d,
        "VVI": k * d,
        "EEE": d * (d + 1) // 2,
        "VVV": k * d * (d + 1) // 2,
    }[family]
    return (k - 1) + k * d + cov


@dataclass
class Mixture:
    k: int
    family: str
    weights: np.ndarray
    means: np.ndarray
    covs: np.ndarray
    loglik: float = -math.inf
    converged: bool = False
    iterations: int = 0


def _log_densities(x: np.ndarray, mix: Mixture) -> np.ndarray:
    n, d = x.shape
    out = np.empty((n, mix.k))
    for j in range(mix.k):
        cov = mix.covs[j]
        chol = np.linalg.cholesky(cov)
        diff = np.linalg.solve(chol, (x - mix.means[j]).T)
        maha = (diff**2).sum(axis=0)
        logdet = 2 * np.log(np.diag(chol)).sum()
        out[:, j] = np.log(mix.weights[j]) - 0.5 * (d * math.log(2 * math.pi) + logdet + maha)
    return out


def _logsumexp(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    m = a.max(axis=1, keepdims=True)
    s = np.log(np.exp(a - m).sum(axis=1, keepdims=True)) + m
    return s[:, 0], np.exp(a - s)


def _m_step(mix: Mixture, n_total: float, nk: np.ndarray, s1: np.ndarray, s2: np.ndarray, reg: float = 1e-6) -> Mixture:
    d = s1.shape[1]
    nk = np.maximum(nk, 1e-12)
    means = s1 / nk[:, None]
    scatter = np.array([s2[j] - nk[j] * np.outer(means[j], means[j]) for j in range(mix.k)])
    eye = np.eye(d)
    f = mix.family
    if f == "VVV":
        covs = scatter / nk[:, None, None]
    elif f == "EEE":
        covs = np.repeat((scatter.sum(axis=0) / n_total)[None], mix.k, axis=0)
    elif f == "VVI":
        covs = np.array([np.diag(np.diag(scatter[j]) / nk[j]) for j in range(mix.k)])
    elif f == "EEI":
        covs = np.repeat(np.diag(np.diag(scatter.sum(axis=0)) / n_total)[None], mix.k, axis=0)
    elif f == "VII":
        covs = np.array([np.trace(scatter[j]) / (d * nk[j]) * eye for j in range(mix.k)])
    else:
        covs = np.repeat((np.trace(scatter.sum(axis=0)) / (d * n_total) * eye)[None], mix.k, axis=0)
    covs = covs + reg * eye[None]
    return Mixture(mix.k, f, nk / n_total, means, covs, mix.loglik, mix.converged, mix.iterations)


def _em_pass(matrix: DataFrame, mixtures: list[Mixture], d: int) -> list[tuple[float, np.ndarray, np.ndarray, np.ndarray, float]]:
    """One E-step over all rows for every mixture: partial sums per partition, then one reduce."""
    params = [(m.k, m.weights, m.means, m.covs) for m in mixtures]

    def partial(batches):
        acc = None
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.array(pdf["features"].tolist(), dtype=float)
            parts = []
            for k, w, mu, cov in params:
                mix = Mixture(k, "", w, mu, cov)
                ll, resp = _logsumexp(_log_densities(x, mix))
                nk = resp.sum(axis=0)
                s1 = resp.T @ x
                s2 = np.einsum("ij,ik,il->jkl", resp, x, x)
                parts.append(np.concatenate([[ll.sum(), x.shape[0]], nk, s1.ravel(), s2.ravel()]))
            vec = np.concatenate(parts)
            acc = vec if acc is None else acc + vec
        if acc is not None:
            yield pd.DataFrame({"i": np.arange(acc.size, dtype=np.int64), "v": acc})

    sums = matrix.select("features").mapInPandas(partial, "i long, v double").groupBy("i").agg(F.sum("v").alias("v"))
    vec = np.zeros(sum(2 + k + k * d + k * d * d for k, *_ in params))
    for r in sums.collect():
        vec[r["i"]] = r["v"]
    out, pos = [], 0
    for k, *_ in params:
        ll, n = vec[pos], vec[pos + 1]
        pos += 2
        nk = vec[pos : pos + k]
        pos += k
        s1 = vec[pos : pos + k * d].reshape(k, d)
        pos += k * d
        s2 = vec[pos : pos + k * d * d].reshape(k, d, d)
        pos += k * d * d
        out.append((ll, nk, s1, s2, n))
    return out


def gmm_candidates(
    matrix: DataFrame,
    ks: Sequence[int],
    families: Sequence[str] = FAMILIES,
    max_iter: int = 100,
    tol: float = 1e-8,
    seed: int = 2022,
    key: str = "customer_id",
) -> list[Mixture]:
    """EM for every (k, covariance family), all advanced in one pass per iteration.

    Starts from k-means++ centres with the covariance of all rows.
    """
    seeds = spread_centres(matrix, [(k, 0) for k in ks], seed, key)
    d = seeds[0].shape[1]
    whole = Mixture(1, "VVV", np.ones(1), np.zeros((1, d)), np.eye(d)[None])
    _, nk, s1, s2, n = _em_pass(matrix, [whole], d)[0]
    pooled = _m_step(whole, n, nk, s1, s2).covs[0]
    mixes = []
    for k, centres in zip(ks, seeds):
        for f in families:
            base = Mixture(k, f, np.full(k, 1.0 / k), centres.copy(), np.repeat(pooled[None], k, axis=0))
            mixes.append(base)
    active = list(range(len(mixes)))
    for it in range(max_iter):
        stats = _em_pass(matrix, [mixes[i] for i in active], d)
        still = []
        for j, mi in enumerate(active):
            ll, nk, s1, s2, n = stats[j]
            old = mixes[mi]
            new = _m_step(old, n, nk, s1, s2)
            new.loglik, new.iterations = ll, it + 1
            done = abs(ll - old.loglik) <= tol * max(1.0, abs(ll))
            new.converged = done
            mixes[mi] = new
            if not done:
                still.append(mi)
        active = still
        if not active:
            break
    # The last update changed the parameters after their log-likelihood was measured: measure again.
    final = _em_pass(matrix, mixes, d)
    for mix, (ll, *_rest) in zip(mixes, final):
        mix.loglik = ll
    return mixes


PER_COMPONENT_COVARIANCE = ("VII", "VVI", "VVV")


def is_degenerate(mix: Mixture, n: int, d: int) -> bool:
    """A component too small to estimate its own covariance (fewer than d + 1 members).

    Such a fit has an unbounded likelihood; like a singular fit, it is not a candidate model.
    """
    return mix.family in PER_COMPONENT_COVARIANCE and float(np.min(mix.weights)) * n < d + 1


def bic(mix: Mixture, n: int, d: int) -> float:
    """2·loglik − p·ln n (higher is better)."""
    return float(2 * mix.loglik - n_parameters(mix.k, d, mix.family) * math.log(n))


def best_mixture(mixes: list[Mixture], n: int, d: int) -> Mixture:
    """The non-degenerate mixture with the highest BIC; fewer components win ties."""
    pool = [m for m in mixes if not is_degenerate(m, n, d)] or mixes
    return max(pool, key=lambda m: (bic(m, n, d), -m.k))


def gmm_table(mixes: list[Mixture], n: int, d: int, spark) -> DataFrame:
    rows = []
    for m in mixes:
        rows.append(
            (m.k, m.family, float(m.loglik), n_parameters(m.k, d, m.family), bic(m, n, d), bool(m.converged),
             m.iterations, is_degenerate(m, n, d))
        )
    df = spark.createDataFrame(
        rows,
        "k int, family string, loglik double, n_params int, bic double, converged boolean, iterations int, "
        "degenerate boolean",
    )
    best = best_mixture(mixes, n, d)
    return df.withColumn("best", (F.col("k") == best.k) & (F.col("family") == best.family))


def gmm_assign(matrix: DataFrame, mix: Mixture, key: str = "customer_id") -> DataFrame:
    """Likeliest component per row (numbered by component size) and its posterior probability."""
    params = (mix.k, mix.weights, mix.means, mix.covs)

    def label(batches):
        k, w, mu, cov = params
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.array(pdf["features"].tolist(), dtype=float)
            _, resp = _logsumexp(_log_densities(x, Mixture(k, "", w, mu, cov)))
            yield pd.DataFrame(
                {key: pdf[key].to_numpy(), "component": resp.argmax(axis=1) + 1, "probability": resp.max(axis=1)}
            )

    out = matrix.select(key, "features").mapInPandas(label, f"{key} long, component int, probability double")
    order = size_order(mix.weights, mix.means)
    relabel = F.array(*[F.lit(v) for v in order])
    return out.select(key, F.element_at(relabel, F.col("component")).cast("int").alias("cluster"), "probability")
