"""Scoring and metric jobs against NumPy scores of the same examples and checkpoint."""

import collections
import hashlib
import math
import os

import duckdb
import numpy as np
import pytest

from digitspark.operators import network
from digitspark.plans import scoring
from digitspark.plans.reference_sql import reference_sql


@pytest.fixture(scope="module")
def truth(sf001):
    con = duckdb.connect()
    for f in os.listdir(sf001):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{sf001}/{f}')")
    ex = con.execute(reference_sql()["examples_build"]).df()
    usable = con.execute(reference_sql()["latest_usable_checkpoint"]).df().sort_values("run_id")
    run, epoch = int(usable.iloc[0].run_id), int(usable.iloc[0].epoch)
    params = con.execute(
        f"SELECT layer, out_idx, in_idx, value FROM param_checkpoints WHERE run_id={run} AND epoch={epoch} AND rank=0"
    ).df()
    net = network.from_frame(params)
    x = np.stack([np.frombuffer(bytes(p), np.uint8) for p in ex.pixels]) / 256.0
    y = ex.label.to_numpy().astype(int)
    p, pred, loss = network.score(net, x, y)
    keys = list(zip(ex.image_set, ex.record_no))
    return {"ex": ex, "keys": keys, "p": p, "pred": pred, "loss": loss, "y": y, "net": net, "x": x, "run": run}


def test_score_images(spark, sf001, truth):
    got = {(r.image_set, r.record_no): r for r in scoring.score_images(spark, sf001).collect()}
    assert len(got) == len(truth["keys"])
    for i, k in enumerate(truth["keys"]):
        r = got[k]
        np.testing.assert_allclose(r.probability, truth["p"][i], rtol=1e-9, atol=1e-15)
        assert r.prediction == truth["pred"][i] and r.label == truth["y"][i]
        assert r.loss == pytest.approx(truth["loss"][i], rel=1e-9)


def test_accuracy_and_by_class(spark, sf001, truth):
    ok = truth["pred"] == truth["y"]
    rows = {r.image_set: r for r in scoring.accuracy(spark, sf001).collect()}
    assert rows[None].n == len(ok) and rows[None].n_correct == int(ok.sum())
    for s in set(truth["ex"].image_set):
        sel = (truth["ex"].image_set == s).to_numpy()
        assert rows[s].n_correct == int(ok[sel].sum())
    by = {r.label: r for r in scoring.accuracy_by_class(spark, sf001).collect()}
    for c in set(truth["y"]):
        sel = truth["y"] == c
        assert by[c].n == int(sel.sum()) and by[c].n_correct == int(ok[sel].sum())
        assert by[c].mean_loss == pytest.approx(truth["loss"][sel].mean(), rel=1e-9)


def test_confusion_precision_recall(spark, sf001, truth):
    cells = collections.Counter(zip(truth["y"].tolist(), truth["pred"].tolist()))
    got = {(r.label, r.prediction): r.n for r in scoring.confusion_matrix(spark, sf001).collect()}
    assert got == dict(cells)
    pr = {r.class_id: r for r in scoring.precision_recall(spark, sf001).collect()}
    assert sorted(pr) == list(range(10))
    for c in range(10):
        tp = cells[(c, c)]
        fp = sum(v for (a, b), v in cells.items() if b == c and a != c)
        fn = sum(v for (a, b), v in cells.items() if a == c and b != c)
        assert (pr[c].tp, pr[c].fp, pr[c].fn) == (tp, fp, fn)
        prec = tp / (tp + fp) if tp + fp else None
        rec = tp / (tp + fn) if tp + fn else None
        assert pr[c].precision == (pytest.approx(prec) if prec is not None else None)
        assert pr[c].recall == (pytest.approx(rec) if rec is not None else None)


def test_top_errors_and_calibration(spark, sf001, truth):
    conf = truth["p"].max(axis=1)
    wrong = [i for i in range(len(conf)) if truth["pred"][i] != truth["y"][i]]
    order = sorted(wrong, key=lambda i: (-conf[i], truth["keys"][i]))[:20]
    top = scoring.top_confident_errors(spark, sf001).orderBy("rank").collect()
    assert [(r.image_set, r.record_no) for r in top] == [truth["keys"][i] for i in order]
    bins = {r.bin: r for r in scoring.calibration_bins(spark, sf001).collect()}
    b = np.minimum(9, np.floor(conf * 10)).astype(int)
    ok = truth["pred"] == truth["y"]
    for k in set(b.tolist()):
        sel = b == k
        assert bins[k].n == int(sel.sum())
        assert bins[k].accuracy == pytest.approx(ok[sel].mean())
        assert bins[k].weighted_gap == pytest.approx(abs(ok[sel].mean() - conf[sel].mean()) * sel.sum() / len(b))


def test_sampled_estimate(spark, sf001, truth):
    ids = truth["ex"].image_id.tolist()
    sel = np.array([hashlib.md5(f"10:{i}".encode()).hexdigest().startswith("0") for i in ids])
    ok = truth["pred"] == truth["y"]
    row = scoring.sampled_accuracy_estimate(spark, sf001).first()
    assert row.sample_n == int(sel.sum())
    est = ok[sel].mean()
    assert row.estimate == pytest.approx(est)
    n, z = sel.sum(), 1.96
    centre = (est + z * z / (2 * n)) / (1 + z * z / n)
    half = z * math.sqrt(est * (1 - est) / n + z * z / (4 * n * n)) / (1 + z * z / n)
    assert (row.low, row.high) == (pytest.approx(centre - half), pytest.approx(centre + half))


def test_dead_units_and_layers(spark, sf001, truth):
    zs, _ = network.forward(truth["net"], truth["x"])
    got = {(r.layer, r.out_idx): r.n_active for r in scoring.dead_hidden_units(spark, sf001).collect()}
    for layer, z in enumerate(zs[:-1], start=1):
        for o in range(z.shape[1]):
            assert got[(layer, o)] == int((z[:, o] > 0).sum())
    dense = {(r.image_set, r.record_no): r.z for r in scoring.dense_layer(spark, sf001).collect()}
    i = 7
    np.testing.assert_allclose(dense[truth["keys"][i]], zs[0][i], rtol=1e-9, atol=1e-12)
    soft = {(r.image_set, r.record_no): r.probability for r in scoring.softmax_layer(spark, sf001).collect()}
    np.testing.assert_allclose(soft[truth["keys"][i]], truth["p"][i], rtol=1e-9, atol=1e-15)


def test_leaderboard_builds_no_model_on_the_driver(spark, sf001, monkeypatch):
    monkeypatch.setattr(scoring.network, "from_frame", None)
    assert scoring.checkpoint_leaderboard(spark, sf001).count() == 1


def test_compared_copies_are_dealt_by_number_of_rows(spark, monkeypatch):
    from pyspark.sql import functions as F

    from digitspark.operators import checkpoints

    # Invented copies of 50 parameters by two workers.
    rows = spark.range(100).selectExpr("1L run_id", "1 epoch", "int(id % 2) rank", "1 layer", "int(id div 2) out_idx", "-1 in_idx", "double(id) value")
    monkeypatch.setattr(checkpoints, "PART_ROWS", 20, raising=False)
    copies = checkpoints.worker_copies(rows, rows.limit(0))
    assert copies.select(F.spark_partition_id()).distinct().count() > 2 and copies.count() == 100


def test_default_run_reads_candidates_by_pages(spark, tmp_path, monkeypatch):
    # Made-up checkpoints of one parameter: (run, epoch, value); a NaN makes one unusable.
    import datetime

    from digitspark.plans import scoring

    nan, day = float("nan"), datetime.datetime(2026, 3, 1)
    saved = [(1, 1, nan), (1, 2, nan), (1, 3, nan), (2, 1, nan), (3, 1, 1.0), (4, 1, 1.0), (4, 2, 1.0), (5, 1, 1.0), (5, 2, 1.0), (5, 3, nan), (6, 1, 1.0)]
    spark.createDataFrame([(r, e, 0, 1, 0, 0, v) for r, e, v in saved], "run_id long, epoch int, rank int, layer int, out_idx int, in_idx int, value double").write.parquet(f"{tmp_path}/param_checkpoints.parquet")
    files = [(k, r, e, 0, "p", day, True, 1) for k, (r, e, _) in enumerate(saved)]
    spark.createDataFrame(files, "file_id long, run_id long, epoch int, rank int, path string, written_at timestamp, committed boolean, n_params long").write.parquet(f"{tmp_path}/checkpoint_files.parquet")
    for size in (1, 2, 16):
        monkeypatch.setattr(scoring, "CANDIDATE_RUNS", size)
        assert scoring.default_run(spark, str(tmp_path)) == [3]
        assert scoring.default_run(spark, str(tmp_path), n=3) == [3, 4, 5]
        assert scoring.default_run(spark, str(tmp_path), most_checkpoints=True) == [4]
