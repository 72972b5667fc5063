"""Card clients: the attrition label and each client's risk of leaving."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.models import cross_fitted
from quarry.operators.prep import encode_mapping
from quarry.session import right_size
from quarry.sources.tables import Tables

ATTRITION = {"Existing Customer": 0, "Attrited Customer": 1}
NUMERIC = ["age", "months_on_book", "months_inactive", "contacts", "credit_limit", "balance", "purchases", "spend"]
LEVELS = ["card_category", "income_band"]

ENCODE_MAPPING_SQL = """
SELECT client_id, attrition_flag,
       CAST(CASE attrition_flag WHEN 'Existing Customer' THEN 0 WHEN 'Attrited Customer' THEN 1 END
            AS INTEGER) AS label
FROM card_clients
"""


def attrition_labels(spark: SparkSession, root: str) -> DataFrame:
    """Each client's flag as a 0/1 label; anything but the two known values gives NULL."""
    flag = F.col("attrition_flag")
    return Tables(spark, root).card_clients.select("client_id", flag, encode_mapping(flag, ATTRITION).alias("label"))


def churn_pipeline() -> Pipeline:
    """Medians for missing numbers, a level of its own for missing text, and a logistic model."""
    filled, codes, flags = ([f"{c}_{end}" for c in cols] for cols, end in (
        (NUMERIC, "filled"), (LEVELS, "code"), (LEVELS, "flags")))
    return Pipeline(stages=[
        Imputer(inputCols=NUMERIC, outputCols=filled, strategy="median"),
        StringIndexer(inputCols=LEVELS, outputCols=codes, handleInvalid="keep"),
        OneHotEncoder(inputCols=codes, outputCols=flags, handleInvalid="keep"),
        VectorAssembler(inputCols=filled + flags, outputCol="vec"),
        LogisticRegression(featuresCol="vec", labelCol="label", regParam=0.01, maxIter=30)])


def churn_risk(spark: SparkSession, root: str) -> DataFrame:
    """Probability of leaving for every client, labelled or not, from a model that never saw the client."""
    clients = Tables(spark, root).card_clients
    rows = right_size(clients.select("client_id", encode_mapping(F.col("attrition_flag"), ATTRITION).alias("label"),
                                     *[F.col(c).cast("double").alias(c) for c in NUMERIC], *LEVELS))
    return cross_fitted(rows, "client_id", "label", churn_pipeline()).select("client_id", "label", "probability")
