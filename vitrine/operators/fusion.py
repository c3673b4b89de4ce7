"""Classifying listed items by photo and text together with a shallow network.

A listing's words are hashed into a sparse vector and weighted by how rare they
are among the training listings. It is scaled to length 1 and joined to the photo's
vector, and a network with one hidden layer learns the label from both. The solver's
passes are distributed; only the weights reach Spark's driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.feature import IDF, HashingTF, Normalizer, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.operators.sampling import stratified_split
from vitrine.operators.text_search import words


@dataclass
class FusionConfig:
    """Settings of the text vector, the network and its solver."""

    text_width: int = 512
    hidden: int = 32
    iterations: int = 60
    seed: int = 42


def split_by_listing(examples: DataFrame, seed: int = 42) -> DataFrame:
    """``examples`` with a column ``split``: all photos of a listing are in one, 60/20/20 of each label's listings."""
    listings = stratified_split(examples.select("product_id", "label").distinct(), "label", seed, key_cols=["product_id"])
    return examples.join(listings.select("product_id", "split"), "product_id")


def text_features(examples: DataFrame, config: FusionConfig) -> PipelineModel:
    """The steps that turn ``words`` and ``photo`` into ``features``, fitted on the training examples."""
    steps = [HashingTF(inputCol="words", outputCol="counts", numFeatures=config.text_width), IDF(inputCol="counts", outputCol="weighted"),
             Normalizer(inputCol="weighted", outputCol="text_vector"), VectorAssembler(inputCols=["photo", "text_vector"], outputCol="features")]
    return Pipeline(stages=steps).fit(examples.filter("split = 'train'"))


def join_vectors(examples: DataFrame, config: FusionConfig, model_dir: str) -> DataFrame:
    """The examples with ``features``: photo vector and text vector in one.

    ``examples`` has ``image_id``, ``product_id``, ``label``, ``split``, ``embedding`` and ``text``. The fitted
    steps are saved below ``model_dir``, to prepare new listings in the same way.
    """
    photo = array_to_vector(F.transform("embedding", lambda x: F.greatest(x, F.lit(0.0))))
    ready = examples.withColumn("words", words(F.col("text"))).withColumn("photo", photo)
    steps = text_features(ready, config)
    steps.write().save(f"{model_dir}/features")
    return steps.transform(ready).select("image_id", "product_id", "split", "label", "features")


def train_network(vectors: DataFrame, classes: int, config: FusionConfig, model_dir: str) -> DataFrame:
    """Fit the network on the 'train' rows, save it below ``model_dir`` and predict the label of every row."""
    width = vectors.first()["features"].size
    network = MultilayerPerceptronClassifier(layers=[width, config.hidden, classes], maxIter=config.iterations, seed=config.seed)
    fitted = network.fit(vectors.filter("split = 'train'").withColumn("label", F.col("label").cast("double")))
    fitted.write().save(f"{model_dir}/network")
    return fitted.transform(vectors).select("image_id", "product_id", "split", "label", F.col("prediction").cast("int").alias("predicted_label"))
