"""Model-based queries: score calibration and the fraud-flag classifier."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import models as M
from orderlens.operators.forecast import forecast_demand, forecast_error
from orderlens.sources import tables
from orderlens.sources.files import write_parquet
from orderlens.storage import new_output_dir


def fraud_score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Isotonic map from each distinct fraud score to the observed fraud rate."""
    return M.fraud_score_calibration(tables.payments(spark, data_dir))


def fraud_flag_classifier(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Train on attempts before 2026, save the model and hold-out AUC, return hold-out probabilities."""
    path = output_path or new_output_dir(spark, "fraud_classifier")
    model, predictions, auc = M.train_fraud_classifier(tables.payments(spark, data_dir), tables.orders(spark, data_dir))
    model.write().overwrite().save(f"{path}/modelo")
    write_parquet(spark.createDataFrame([(float(auc),)], "auc_holdout double"), f"{path}/metricas")
    write_parquet(predictions, f"{path}/previsoes")
    return spark.read.parquet(f"{path}/previsoes")


def product_demand_forecast(
    spark: SparkSession, data_dir: str, start: date = date(2026, 4, 6), weeks: int = 12, output_path: str | None = None
) -> DataFrame:
    """Forecast the units ordered per product and week, for purchasing.

    Writes the forecast (``previsao``) and its error beside that of repeating last year (``erro``)
    under ``output_path``, and returns the forecast.
    """
    path = output_path or new_output_dir(spark, "demand_forecast")
    write_parquet(forecast_demand(tables.orders(spark, data_dir), start, weeks), f"{path}/previsao")
    made = spark.read.parquet(f"{path}/previsao")
    write_parquet(forecast_error(made), f"{path}/erro")
    return made.select("produto", "semana", "unidades", "previsao")
