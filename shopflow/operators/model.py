"""A model of delivery failure: the chance that a dispatched order ends
Unsuccessful, from its dispatch hour, product, customer age and quantity.

Trained and scored with Spark ML (logistic regression), so both run as
distributed jobs. The hour enters both as a one-hot category and as the
early-dispatch flag (at or before 04:59:59), where failures concentrate.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FINAL_OUTCOMES = ("Delivered", "Unsuccessful")


def settled_dispatches(orders: DataFrame) -> DataFrame:
    """Dispatched orders with a final outcome, with model features and label."""
    rows = orders.where(
        (F.col("dispatch_status") == "Dispatched") & F.col("delivery_status").isin(*FINAL_OUTCOMES)
    )
    hour = F.hour("dispatch_date")
    return rows.select(
        "order_number",
        hour.cast("int").alias("dispatch_hour"),
        F.when(hour <= 4, 1.0).otherwise(0.0).alias("early"),
        F.coalesce(F.col("product_type"), F.lit("")).alias("product"),
        F.coalesce(F.col("customer_age"), F.lit(0)).cast("double").alias("age"),
        F.col("customer_age").isNull().cast("double").alias("age_missing"),
        F.coalesce(F.col("order_quantity"), F.lit(0)).cast("double").alias("quantity"),
        F.col("delivery_status").alias("actual"),
        (F.col("delivery_status") == "Unsuccessful").cast("double").alias("label"),
    )


def failure_pipeline() -> Pipeline:
    return Pipeline(
        stages=[
            StringIndexer(inputCol="product", outputCol="product_idx", handleInvalid="keep"),
            OneHotEncoder(
                inputCols=["product_idx", "dispatch_hour"],
                outputCols=["product_vec", "hour_vec"],
                handleInvalid="keep",
                dropLast=False,
            ),
            VectorAssembler(
                inputCols=["early", "hour_vec", "product_vec", "age", "age_missing", "quantity"],
                outputCol="features",
            ),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=1e-4),
        ]
    )


def train_failure_model(training_orders: DataFrame) -> PipelineModel:
    return failure_pipeline().fit(settled_dispatches(training_orders))


def score_failures(model: PipelineModel, orders: DataFrame) -> DataFrame:
    """order_number, dispatch_hour, actual, p_unsuccessful for the settled
    dispatched rows of ``orders``."""
    scored = model.transform(settled_dispatches(orders))
    return scored.select(
        "order_number",
        "dispatch_hour",
        "actual",
        vector_to_array("probability")[1].alias("p_unsuccessful"),
    )
