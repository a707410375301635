"""A column-name PII classifier learned from model-labelled columns.

Model answers label the columns they saw; a multinomial logistic regression
over hashed character trigrams and word tokens of the column name
generalises those labels to every database column, so the whole catalog
gets a prediction without a model call per column. Training and scoring are
Spark ML stages.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString, NGram, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward.operators.classify import distinct_columns
from lakeward.operators.model import _truthy_sql

NO_PII = "none"


def labelled_columns(latest: DataFrame) -> DataFrame:
    """(column_name, label) from settled PII answers: the type of PII columns, else 'none'."""
    a = latest.where((F.col("request_kind") == "pii_classification") & (F.col("status") == "ok"))
    span = F.regexp_extract(F.coalesce("response_text", F.lit("")), r"(?s)\{.*\}", 0)
    cols = a.select(span.alias("s")).select(F.expr("try_parse_json(s)").alias("v"))
    cols = cols.select(F.expr(
        "explode(coalesce(try_variant_get(get(try_variant_get(v, '$.classifications', 'array<variant>'), 0), "
        "'$.columns', 'array<variant>'), array()))").alias("c"))
    truthy = _truthy_sql("try_variant_get(c, '$.has_pii')")
    return (cols.select(F.expr("try_variant_get(c, '$.column_name', 'string')").alias("column_name"),
                        F.expr(f"CASE WHEN {truthy} AND coalesce(try_variant_get(c, '$.pi_classification_type', "
                               f"'string'), 'other') <> 'not_pii' THEN coalesce(try_variant_get(c, "
                               f"'$.pi_classification_type', 'string'), 'other') ELSE '{NO_PII}' END")
                        .alias("label"))
            .where(F.col("column_name").isNotNull()))


def _features(df: DataFrame) -> DataFrame:
    chars = F.split(F.concat(F.lit("^"), F.lower("column_name"), F.lit("$")), "")
    words = F.split(F.lower(F.regexp_replace("column_name", "([a-z])([A-Z])", "$1_$2")), "[^a-z0-9]+")
    return df.withColumn("chars", chars).withColumn("words", words)


def fit_classifier(labelled: DataFrame, num_features: int = 1 << 16, reg: float = 0.01):
    """Fit the trigram-and-word logistic regression pipeline on (column_name, label) rows."""
    stages = [
        StringIndexer(inputCol="label", outputCol="y", handleInvalid="keep"),
        NGram(n=3, inputCol="chars", outputCol="grams"),
        HashingTF(inputCol="grams", outputCol="gram_features", numFeatures=num_features),
        HashingTF(inputCol="words", outputCol="word_features", numFeatures=1 << 12),
        VectorAssembler(inputCols=["gram_features", "word_features"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="y", maxIter=50, regParam=reg),
    ]
    return Pipeline(stages=stages).fit(_features(labelled))


def predict(model, columns: DataFrame) -> DataFrame:
    """Predicted type and confidence per row of ``columns`` (which needs ``column_name``)."""
    labels = model.stages[0].labels
    scored = model.transform(_features(columns))
    scored = IndexToString(inputCol="prediction", outputCol="predicted_type", labels=labels).transform(scored)
    return scored.withColumn("confidence", F.array_max(vector_to_array("probability")))


def learn_pii_column_classifier(latest: DataFrame, db_columns: DataFrame) -> DataFrame:
    """Predicted PII type of every database column from a classifier trained on model labels."""
    model = fit_classifier(labelled_columns(latest))
    cols = distinct_columns(db_columns).select("column_qn", "table_qn", F.col("name").alias("column_name"))
    scored = predict(model, cols)
    return scored.select("column_qn", "table_qn", "column_name", "predicted_type",
                         (F.col("predicted_type") != NO_PII).alias("has_pii"),
                         F.col("confidence").cast("double"))
