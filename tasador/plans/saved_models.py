"""Price models that are fitted once, saved, and used for later listings.

A saved model is a folder with the statistics of its cleaning recipe, the category codes and
the fitted trees.  Scoring reads nothing else, so a new export is priced without the training
listings, and each listing's price depends on its own fields alone.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from uuid import uuid4

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasador.functions.hashing import in_hashed_share
from tasador.operators import trees as TR
from tasador.operators.encoders import EncoderModel
from tasador.plans import model_jobs as M
from tasador.plans import recipes as R
from tasador.session import checkpointed, scratch_dir
from tasador.sources import csv_records as CR
from tasador.sources import tables as T
from tasador.sources.sinks import write_submission

# For each recipe: how it is fitted, its fitted state, the name of its cleaning step, and the
# features that models on it use.
RECIPES = {
    "rebased": (R.fit_rebased, R.RebasedCleanerModel, "transform", M.REBASED_FEATURES),
    "standard": (R.fit_standard, R.StandardCleanerModel, "transform", M.STANDARD_FEATURES),
    "compact": (R.fit_standard, R.StandardCleanerModel, "compact", M.COMPACT_FEATURES),
}


@dataclass
class PriceModel:
    """Cleaning statistics, category codes and a fitted regressor."""

    recipe: str
    cleaner: object
    prices: M.PricePipeline

    def price(self, listings: DataFrame, keys: list[str]) -> DataFrame:
        """``keys`` and ``target``, the predicted price, of each row of ``listings``.

        No row is dropped and prices in ``listings`` are not read.  ``keys`` may repeat.
        """
        rows = listings.withColumns({
            "id": F.struct(*keys), "precio": F.lit(None).cast("double"), "is_train": F.lit(False)})
        clean = getattr(self.cleaner, RECIPES[self.recipe][2])(rows)
        return self.prices.predict(clean).select("id.*", "target")

    def save(self, folder: str) -> None:
        """Write the model to a new folder."""
        self.cleaner.save(f"{folder}/cleaner")
        self.prices.encoder.save(f"{folder}/codes")
        PipelineModel([self.prices.model]).save(f"{folder}/{self.recipe}")

    @classmethod
    def load(cls, spark: SparkSession, folder: str, recipe: str) -> "PriceModel":
        codes = EncoderModel.load(spark, f"{folder}/codes", "target", M.CATS, "_target", True)
        model, = PipelineModel.load(f"{folder}/{recipe}").stages
        _, cleaner, _, features = RECIPES[recipe]
        return cls(recipe, cleaner.load(spark, f"{folder}/cleaner"),
                   M.PricePipeline(codes, features, model))


def fit_price_model(train: DataFrame, recipe: str, estimator) -> PriceModel:
    """Fit a recipe, target codes and ``estimator`` on distinct labelled listings."""
    fit, _, step, features = RECIPES[recipe]
    rows = train.withColumn("is_train", F.lit(True))
    cleaner = fit(rows)
    return PriceModel(recipe, cleaner, M.fit_price_pipeline(
        checkpointed(getattr(cleaner, step)(rows)), features, estimator))


@dataclass
class StackedModel:
    """Base models and a regressor on their predictions, bound by the models' names."""

    bases: Mapping[str, PriceModel]
    meta: object

    def price(self, listings: DataFrame, key: str = "id") -> DataFrame:
        """``key`` and ``target`` of each listing; ``key`` must be unique."""
        return self.meta.transform(base_prices(self.bases, listings, key)).select(
            key, F.col("prediction").alias("target"))

    def save(self, folder: str) -> None:
        """Write all models to a new folder."""
        for name, model in self.bases.items():
            model.save(f"{folder}/{name}")
        PipelineModel([self.meta]).save(f"{folder}/meta")

    @classmethod
    def load(cls, spark: SparkSession, folder: str, recipes: Mapping[str, str]) -> "StackedModel":
        """Read a model whose bases have these names and recipes."""
        meta, = PipelineModel.load(f"{folder}/meta").stages
        return cls({name: PriceModel.load(spark, f"{folder}/{name}", recipe)
                    for name, recipe in recipes.items()}, meta)


def base_prices(bases: Mapping[str, PriceModel], listings: DataFrame, key: str) -> DataFrame:
    """Each listing's predictions by all base models, in the order of their names."""
    tables = [bases[name].price(listings, [key]).withColumnRenamed("target", name)
              for name in sorted(bases)]
    return VectorAssembler(inputCols=sorted(bases), outputCol="features").transform(
        reduce(lambda a, b: a.join(b, key), tables))


def fit_stacked(train: DataFrame, estimators: Mapping[str, tuple[str, object]], meta,
                share: float = 70, seed: int = 0) -> StackedModel:
    """Fit the base models (recipe and estimator by name) on a hashed ``share`` percent of the
    listings and ``meta`` on their predictions for the others."""
    own = in_hashed_share(F.col("id"), share, seed)
    bases = {name: fit_price_model(train.where(own), recipe, estimator)
             for name, (recipe, estimator) in estimators.items()}
    rest = train.where(~own)
    rows = base_prices(bases, rest, "id").join(rest.select("id", "precio"), "id")
    return StackedModel(bases, meta.fit(checkpointed(rows.select("features", "precio"))))


def labelled_listings(spark: SparkSession, folder: str) -> DataFrame:
    return T.train_listings(spark, folder, R.NUMERIC_RECIPE_COLUMNS)


def price_new_export(spark: SparkSession, folder: str, out: str | None = None,
                     n_trees: int | None = None) -> DataFrame:
    """Price every valid record of a raw export with a model that was saved and loaded again.

    Under ``out`` (a new folder; by default one in the session's shared folder) go ``model``,
    ``prices`` (the submission) and ``quarantine`` (invalid records with the reason).  Returns
    ``file_name``, ``record_no``, ``id``, ``precio`` as read and ``target`` per valid record.
    """
    out = out or scratch_dir(spark, f"export-{uuid4().hex}")
    preset = M._trees(TR.BOOSTING_PRESET, n_trees)
    fit_price_model(labelled_listings(spark, folder), "rebased",
                    M._estimator("boosting", preset)).save(f"{out}/model")
    model = PriceModel.load(spark, f"{out}/model", "rebased")
    scan = CR.scan_typed(T.read_table(spark, folder, "raw_records"))
    scan.quarantine.write.parquet(f"{out}/quarantine")
    records = checkpointed(scan.rows.withColumn("asked", F.col("precio")))
    priced = checkpointed(model.price(
        records.withColumnRenamed("id", "listing"), ["file_name", "record_no", "listing", "asked"]))
    priced = priced.withColumnsRenamed({"listing": "id", "asked": "precio"})
    write_submission(priced, f"{out}/prices")
    return priced
