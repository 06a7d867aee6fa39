import numpy as np
from pyspark.sql import functions as F

from orderlens.operators import models as M
from orderlens.plans import models
from orderlens.sources import tables


def _pav(x, y, w):
    """Weighted pool-adjacent-violators over points sorted by x (brute force)."""
    blocks = []
    for xi, yi, wi in sorted(zip(x, y, w)):
        blocks.append([yi * wi, wi, [xi]])
        while len(blocks) > 1 and blocks[-2][0] / blocks[-2][1] > blocks[-1][0] / blocks[-1][1]:
            s, n, xs = blocks.pop()
            blocks[-1][0] += s
            blocks[-1][1] += n
            blocks[-1][2] += xs
    return {xi: s / n for s, n, xs in blocks for xi in xs}


def test_calibration_matches_brute_force(spark, odd_dir):
    got = {r.score: r.taxa for r in models.fraud_score_calibration(spark, odd_dir).collect()}
    rows = (
        tables.payments(spark, odd_dir)
        .where("avaliacao_fraude.fraude is not null and avaliacao_fraude.score is not null")
        .groupBy(F.col("avaliacao_fraude.score").alias("s"))
        .agg(F.count(F.lit(1)).alias("n"), F.avg(F.col("avaliacao_fraude.fraude").cast("double")).alias("y"))
        .collect()
    )
    want = _pav([r.s for r in rows], [r.y for r in rows], [r.n for r in rows])
    assert set(got) == set(want)
    assert max(abs(got[k] - want[k]) for k in want) < 1e-9


def test_calibration_laws(spark, sf_small):
    rows = models.fraud_score_calibration(spark, sf_small).orderBy("score").collect()
    taxa = np.array([r.taxa for r in rows])
    n = np.array([r.n for r in rows])
    assert np.all(np.diff(taxa) >= -1e-12) and taxa.min() >= 0 and taxa.max() <= 1
    flags = tables.payments(spark, sf_small).where(
        "avaliacao_fraude.fraude is not null and avaliacao_fraude.score is not null"
    )
    rate = flags.where("avaliacao_fraude.fraude").count() / flags.count()
    assert abs(float((taxa * n).sum() / n.sum()) - rate) < 1e-9


def test_classifier_holdout(spark, odd_dir, tmp_path):
    model, predictions, auc = M.train_fraud_classifier(tables.payments(spark, odd_dir), tables.orders(spark, odd_dir))
    assert auc >= 0.8
    labelled = tables.payments(spark, odd_dir).where(
        "avaliacao_fraude.fraude is not null and data_processamento >= timestamp'2026-01-01 00:00:00'"
    )
    assert predictions.count() == labelled.count()
    assert predictions.where("probabilidade < 0 or probabilidade > 1").count() == 0
    out = models.fraud_flag_classifier(spark, odd_dir, output_path=str(tmp_path / "clf"))
    assert (tmp_path / "clf" / "modelo").exists() and out.count() == labelled.count()
