"""A learned category classifier (Spark ML), trained on labelled rows and applied to unlabelled ones.

Features are the normalised product name (indexed and one-hot encoded) and the absolute unit price; the
model is a multinomial logistic regression fitted with Spark's distributed optimiser. A fixed fifth of the
labelled rows, chosen by a hash of the row key, is held out to measure accuracy.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IndexToString, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def features(df: DataFrame, product: str = "product", price: str = "unit_price") -> DataFrame:
    return df.withColumn("_product_key", F.coalesce(F.lower(F.trim(F.col(product))), F.lit("(none)")))\
             .withColumn("_price", F.coalesce(F.abs(F.col(price).cast("double")), F.lit(0.0)))


def holdout_mask(key: str, folds: int = 5) -> F.Column:
    return F.pmod(F.xxhash64(F.col(key)), F.lit(folds)) == 0


def train_category_model(labelled: DataFrame, label: str = "label", key: str = "order_id",
                         max_iter: int = 50) -> tuple[PipelineModel, float]:
    """Fit on labelled rows outside the held-out fifth; return the model and its held-out accuracy."""
    data = features(labelled)
    train = data.where(~holdout_mask(key))
    test = data.where(holdout_mask(key))
    label_idx = StringIndexer(inputCol=label, outputCol="_y", handleInvalid="skip").fit(train)
    pipe = Pipeline(stages=[
        StringIndexer(inputCol="_product_key", outputCol="_pidx", handleInvalid="keep"),
        OneHotEncoder(inputCols=["_pidx"], outputCols=["_pvec"], handleInvalid="keep"),
        VectorAssembler(inputCols=["_pvec", "_price"], outputCol="_x"),
        LogisticRegression(featuresCol="_x", labelCol="_y", maxIter=max_iter, family="multinomial"),
        IndexToString(inputCol="prediction", outputCol="predicted", labels=label_idx.labels),
    ])
    model = pipe.fit(label_idx.transform(train))
    scored = model.transform(test).agg(F.count(F.lit(1)).alias("n"),
                                       F.count_if(F.col("predicted") == F.col(label)).alias("ok")).first()
    accuracy = (scored["ok"] / scored["n"]) if scored["n"] else 0.0
    return model, float(accuracy)


def predict_category(model: PipelineModel, rows: DataFrame, keep: list[str]) -> DataFrame:
    """predicted label and its probability (confidence) for each row."""
    out = model.transform(features(rows))
    return out.select(*[F.col(c) for c in keep], "predicted",
                      F.array_max(vector_to_array("probability")).alias("confidence"))
