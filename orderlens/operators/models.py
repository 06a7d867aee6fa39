"""Fraud-score calibration and a fraud-flag classifier, with Spark ML.

Both fit distributed Spark ML estimators on features built with DataFrame
expressions; no rows are collected to the driver.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.utc import utc_hour
from orderlens.operators.lines import strip_ws
from orderlens.operators.report import order_total

HOLDOUT_START = datetime(2026, 1, 1, tzinfo=timezone.utc)


def fraud_score_calibration(payments: DataFrame) -> DataFrame:
    """Isotonic fit of the fraud flag on the score: the best non-decreasing map score -> rate.

    Rows are first reduced to one per distinct score (its count and fraud rate),
    and the fit is weighted by the count, which gives the same least-squares fit
    as fitting every row.
    """
    assessed = payments.where(F.col("avaliacao_fraude.fraude").isNotNull() & F.col("avaliacao_fraude.score").isNotNull())
    per_score = assessed.groupBy(F.col("avaliacao_fraude.score").alias("score")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.col("avaliacao_fraude.fraude").cast("double")).alias("rate")
    )
    model = IsotonicRegression(featuresCol="score", labelCol="rate", weightCol="n", isotonic=True).fit(
        per_score.withColumn("n", F.col("n").cast("double"))
    )
    fitted = model.transform(per_score)
    return fitted.select("score", "n", F.least(F.greatest(F.col("prediction"), F.lit(0.0)), F.lit(1.0)).alias("taxa"))


def fraud_features(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per payment attempt with model features; order facts come from exactly matching ids.

    Orders are reduced to one row per id before the join, so repeated order rows
    never multiply attempts.
    """
    per_order = orders.where(F.col("id_pedido").isNotNull()).groupBy("id_pedido").agg(
        F.max(order_total()).alias("total_pedido"), F.max("quantidade").alias("quantidade"), F.count(F.lit(1)).alias("linhas_pedido")
    )
    p = payments.select(
        "id_pedido",
        "data_processamento",
        F.col("avaliacao_fraude.fraude").alias("fraude"),
        F.col("avaliacao_fraude.score").alias("score"),
        "valor_pagamento",
        "status",
        F.coalesce(F.lower(strip_ws(F.col("forma_pagamento"))), F.lit("desconhecida")).alias("metodo"),
    )
    j = p.join(per_order, "id_pedido", "left")
    hour = utc_hour("data_processamento")
    return j.select(
        "id_pedido",
        "data_processamento",
        "fraude",
        "metodo",
        F.col("score").alias("f_score"),
        F.col("score").isNull().cast("double").alias("f_sem_score"),
        F.log1p(F.greatest(F.col("valor_pagamento"), F.lit(0.0))).alias("f_log_valor"),
        ((hour >= 0) & (hour < 6)).cast("double").alias("f_madrugada"),
        F.coalesce(F.col("status").cast("double"), F.lit(0.5)).alias("f_status"),
        F.log1p(F.greatest(F.col("total_pedido"), F.lit(0.0))).alias("f_log_total"),
        (F.col("valor_pagamento") / F.when(F.col("total_pedido") > 0, F.col("total_pedido"))).alias("f_razao"),
        F.col("total_pedido").isNull().cast("double").alias("f_sem_pedido"),
        F.col("quantidade").cast("double").alias("f_quantidade"),
    )


_NUMERIC = ["f_score", "f_log_valor", "f_log_total", "f_razao", "f_quantidade"]
_FLAGS = ["f_sem_score", "f_madrugada", "f_status", "f_sem_pedido"]


def fraud_model_stages() -> Pipeline:
    imputed = [f"{c}_i" for c in _NUMERIC]
    return Pipeline(
        stages=[
            Imputer(inputCols=_NUMERIC, outputCols=imputed, strategy="median"),
            StringIndexer(inputCol="metodo", outputCol="metodo_i", handleInvalid="keep"),
            OneHotEncoder(inputCols=["metodo_i"], outputCols=["metodo_v"], handleInvalid="keep"),
            VectorAssembler(inputCols=[*imputed, *_FLAGS, "metodo_v"], outputCol="raw", handleInvalid="keep"),
            StandardScaler(inputCol="raw", outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.001),
        ]
    )


def train_fraud_classifier(payments: DataFrame, orders: DataFrame, holdout_start: datetime = HOLDOUT_START):
    """Fit on labelled attempts processed before ``holdout_start``; score those from it on.

    Returns (fitted model, hold-out predictions, hold-out ROC AUC). Hold-out
    labels play no part in the fit: the imputer medians, method index and scaling
    are all learnt from training rows.
    """
    data = fraud_features(payments, orders).where(F.col("fraude").isNotNull() & F.col("data_processamento").isNotNull())
    data = data.withColumn("label", F.col("fraude").cast("double"))
    train = data.where(F.col("data_processamento") < F.lit(holdout_start))
    holdout = data.where(F.col("data_processamento") >= F.lit(holdout_start))
    model: PipelineModel = fraud_model_stages().fit(train)
    scored = model.transform(holdout)
    auc = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label").evaluate(scored)
    predictions = scored.select(
        "id_pedido", "data_processamento", "fraude", vector_to_array("probability")[1].alias("probabilidade")
    )
    return model, predictions, auc
