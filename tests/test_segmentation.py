"""Segmentation on planted clusters, and profiles on fixed labels."""

from __future__ import annotations

import numpy as np
import pytest
from ledgerlens.operators import quality as q
from ledgerlens.operators import segment as sg


@pytest.fixture(scope="module")
def blobs(spark):
    rng = np.random.default_rng(42)
    centres = np.array([[0, 0, 0], [6, 6, 0], [0, 7, 7]], dtype=float)
    rows = []
    for truth, c in enumerate(centres):
        for i in range(120 + 40 * truth):
            rows.append((len(rows) + 1, truth, (c + rng.normal(0, 1, 3)).tolist()))
    df = spark.createDataFrame(rows, "customer_id long, truth int, features array<double>")
    return sg.persist_matrix(df.repartition(4))


def _agreement(pdf, label):
    # Every planted group maps to one found cluster and vice versa.
    pairs = pdf.groupby(["truth", label]).size().reset_index()
    return pairs.groupby("truth").size().max() == 1 and pairs.groupby(label).size().max() == 1


def test_kmeans_recovers_planted_clusters_and_is_a_fixed_point(blobs):
    labels, best = sg.kmeans_fit(blobs.select("customer_id", "features"), k=3, starts=4, seed=2022)
    pdf = labels.join(blobs, "customer_id").toPandas()
    assert _agreement(pdf, "cluster")
    # Cluster 1 is the largest.
    sizes = pdf["cluster"].value_counts()
    assert sizes.idxmax() == 1
    x = np.array(pdf["features"].tolist())
    means = np.array([x[pdf["cluster"] == c].mean(axis=0) for c in (1, 2, 3)])
    d2 = ((x[:, None, :] - means[None]) ** 2).sum(axis=2)
    own = d2[np.arange(len(x)), pdf["cluster"] - 1]
    assert (own <= d2.min(axis=1) * (1 + 1e-9) + 1e-12).all()
    assert best.cost == pytest.approx(d2.min(axis=1).sum(), rel=1e-9)


def test_any_row_can_become_a_centre_in_proportion_to_its_distance(spark):
    rows = [(i, [0.0 if i % 2 else 1.0]) for i in range(1, 7_001)] + [(9_999, [1_000.0])]
    matrix = spark.createDataFrame(rows, "customer_id long, features array<double>").repartition(5)
    starts = [(2, s) for s in range(20)]
    found = sg.spread_centres(matrix, starts, seed=3)
    # The far row outweighs all others together by more than 100 to 1, so it is nearly always drawn second.
    assert sum(1_000.0 in c for c in found) >= 18
    assert {c[0, 0] for c in found} >= {0.0, 1.0}
    again = sg.spread_centres(matrix.repartition(3), starts, seed=3)
    assert all((a == b).all() for a, b in zip(found, again))


def test_medoid_silhouette_of_hand_worked_rows(spark):
    matrix = spark.createDataFrame([(1, [0.0]), (2, [1.0]), (3, [10.0])], "customer_id long, features array<double>")
    width = matrix.agg(sg.medoid_silhouette(np.array([[0.0], [10.0]])).alias("w")).first().w
    assert width == pytest.approx((1 + 8 / 9 + 1) / 3)


def test_standardize_drops_constant_and_infinite_columns(spark):
    rows = [(1, 1.0, 5.0, 1.0), (2, 2.0, 5.0, float("inf")), (3, 3.0, 5.0, 2.0)]
    df = spark.createDataFrame(rows, "customer_id long, a double, b double, c double")
    assert [tuple(r) for r in q.standardize(df, ["a", "b", "c"]).orderBy("customer_id").collect()] == [(1, -1.0), (2, 0.0), (3, 1.0)]
    assert q.to_long(q.drop_degenerate(df, ["b"]), []).count() == 0


def test_kmeans_sweep_sums_of_squares(blobs):
    sweep = sg.kmeans_sweep(blobs.select("customer_id", "features"), [2, 3, 4], starts=3).orderBy("k").toPandas()
    assert (sweep["tot_withinss"] + sweep["betweenss"]).to_numpy() == pytest.approx(sweep["totss"].to_numpy())
    assert sweep["tot_withinss"].is_monotonic_decreasing


def test_clara_medoids_are_rows_and_recover_clusters(blobs):
    labels, medoids, _ = sg.clara_fit(blobs.select("customer_id", "features"), k=3, samples=3, seed=1)
    x = np.array(blobs.toPandas()["features"].tolist())
    for m in medoids:
        assert np.min(np.abs(x - m).sum(axis=1)) == 0
    pdf = labels.join(blobs, "customer_id").toPandas()
    assert _agreement(pdf, "cluster")


def test_gmm_recovers_planted_clusters(blobs):
    matrix = blobs.select("customer_id", "features")
    mixes = sg.gmm_candidates(matrix, [3], families=("VVV", "EII"))
    best = max(mixes, key=lambda m: m.loglik)
    pdf = sg.gmm_assign(matrix, best).join(blobs, "customer_id").toPandas()
    assert _agreement(pdf, "cluster")
    vvv = next(m for m in mixes if m.family == "VVV")
    eii = next(m for m in mixes if m.family == "EII")
    assert vvv.loglik >= eii.loglik - 1e-6
