"""Price models on cleaned listings: baselines, linear models, trees, forests, boosting,
AdaBoost and ensembles.

Tree counts: the ``*_PRESET`` dictionaries in ``tasador.operators.trees`` hold the full
settings (e.g. 500 boosting rounds).  The pricing jobs fit them unless ``n_trees`` names
another number of trees.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasador.operators import deep_trees as DT
from tasador.operators import encoders as E
from tasador.operators import evaluation as Ev
from tasador.operators import linear as L
from tasador.operators import trees as TR
from tasador.plans import recipes as R
from tasador.session import checkpointed
from tasador.sources import tables as T
from tasador.sources.sinks import write_submission

CATS = T.CATEGORY_COLUMNS

REBASED_FEATURES = ["tipodepropiedad", "ciudad", "provincia", "idzona", "antiguedad",
                    "habitaciones", "garages", "banos", "metroscubiertos", "metrostotales",
                    *T.FLAG_COLUMNS, "anio", "habitable", "metros"]
STANDARD_FEATURES = ["tipodepropiedad", "ciudad", "provincia", "antiguedad", "habitaciones",
                     "garages", "banos", "metroscubiertos", "metrostotales", *T.FLAG_COLUMNS,
                     "extras", "dia", "mes", "anio"]
COMPACT_FEATURES = ["tipodepropiedad", "ciudad", "provincia", "antiguedad", "habitaciones",
                    "banos", "metroscubiertos", "metrostotales", "escuelascercanas",
                    "centroscomercialescercanos", "extras", "anio"]
LINEAR_FEATURES = ["antiguedad", "habitaciones", "garages", "banos", "metroscubiertos",
                   "metrostotales", *T.FLAG_COLUMNS]


def _trees(preset: dict, n_trees: int | None) -> dict:
    p = dict(preset)
    if n_trees is not None:
        p["n_trees"] = n_trees
    return p


@dataclass
class PricePipeline:
    """Fitted encoder and model; ``predict`` scores cleaned rows."""

    encoder: E.EncoderModel
    features: list[str]
    model: object
    label: str = "precio"

    def design(self, cleaned: DataFrame) -> DataFrame:
        x = self.encoder.transform(cleaned, replace=True)
        x = x.withColumns({f: F.col(f).cast("double") for f in self.features})
        return TR.assemble(x, self.features)

    def predict(self, cleaned: DataFrame, name: str = "target") -> DataFrame:
        x = self.model.transform(self.design(cleaned))
        return x.withColumnRenamed(self.model.getPredictionCol(), name)


def fit_price_pipeline(train: DataFrame, features: list[str], estimator,
                       label: str = "precio") -> PricePipeline:
    """Fit a target encoder on the cleaned training rows, then the estimator."""
    enc = E.fit_target_encoder(train, CATS, label)
    pipe = PricePipeline(enc, features, None, label)
    pipe.model = estimator.fit(pipe.design(train))
    return pipe


def cleaned(spark: SparkSession, folder: str, recipe: str) -> DataFrame:
    """Cleaned training and test rows of a recipe, checkpointed.

    Model fits read their input many times; the checkpoint (in the session's
    checkpoint folder) computes the recipe once and cuts its lineage, so each fit's
    jobs plan over a small leaf instead of the whole recipe."""
    both = R.listing_frame(spark, folder)
    return checkpointed({"rebased": R.clean_rebased_frame, "standard": R.clean_standard_frame,
                         "compact": R.clean_compact_frame}[recipe](both))


def _estimator(kind: str, params: dict):
    if kind == "boosting":
        return TR.boosting("precio", params["n_trees"], params["max_depth"], params["step"],
                           params["subsample"], params["colsample"])
    if kind == "forest":
        return TR.forest("precio", params["n_trees"], params["max_depth"],
                         params["features"], params["bootstrap"], params["min_leaf"])
    if kind == "tree":
        return TR.single_tree("precio", params.get("max_depth"), params.get("min_leaf", 1))
    raise ValueError(kind)


def _predicted(rows: DataFrame, fit: str, features: list[str], kind: str, params: dict,
               keep: list[str]) -> DataFrame:
    """Columns ``keep`` of all rows and ``target``, by a model fitted on those where ``fit``
    holds.  A deep tree of a large table is grown in branches."""
    fit_rows = rows.where(fit)
    if kind == "tree" and (params.get("max_depth") or TR.MAX_DEPTH) > DT.TOP_DEPTH \
            and fit_rows.count() > DT.WHOLE_ROWS:
        pipe = PricePipeline(E.fit_target_encoder(fit_rows, CATS, "precio"), features, None)
        return DT.predict_by_tree(
            pipe.design(rows), F.expr(fit), "precio", features, keep, params.get("max_depth"),
            params.get("min_leaf", 1)).withColumnRenamed("prediction", "target")
    pipe = fit_price_pipeline(fit_rows, features, _estimator(kind, params))
    return pipe.predict(rows).select(*keep, "target")


def _price_job(spark, folder, recipe, features, kind, params, out=None) -> DataFrame:
    rows = cleaned(spark, folder, recipe)
    pred = _predicted(rows, "is_train", features, kind, params, ["id", "is_train"]).where(
        ~F.col("is_train")).select("id", "target")
    if out:
        write_submission(pred, out)
    return pred


def predict_prices_boosting(spark: SparkSession, folder: str,
                            n_trees: int | None = None, out: str | None = None) -> DataFrame:
    """Boosted trees on rebased-recipe features with target-encoded categories; one
    prediction per test listing (written as a submission when ``out`` is given)."""
    return _price_job(spark, folder, "rebased", REBASED_FEATURES, "boosting",
                      _trees(TR.BOOSTING_PRESET, n_trees), out)


def predict_prices_forest(spark: SparkSession, folder: str, preset: str = "A",
                          n_trees: int | None = None, out: str | None = None) -> DataFrame:
    """Random forest: preset A on standard-recipe features, preset B on compact ones."""
    if preset == "A":
        return _price_job(spark, folder, "standard", STANDARD_FEATURES, "forest",
                          _trees(TR.FOREST_PRESET_A, n_trees), out)
    return _price_job(spark, folder, "compact", COMPACT_FEATURES, "forest",
                      _trees(TR.FOREST_PRESET_B, n_trees), out)


def decision_tree(spark: SparkSession, folder: str, max_depth: int | None = None) -> DataFrame:
    """One regression tree on standard-recipe features, as deep as MLlib allows."""
    return _price_job(spark, folder, "standard", STANDARD_FEATURES, "tree",
                      {"max_depth": max_depth, "min_leaf": 1})


def holdout_errors(spark: SparkSession, folder: str, kind: str = "tree", recipe: str = "standard",
                   features: list[str] | None = None, params: dict | None = None,
                   percent: float = 20, seed: int = 0) -> DataFrame:
    """Training and holdout MAE/RMSE of a model next to the training-mean baseline.

    Fits on the training side of a hashed split of the cleaned training rows and
    reports rows ``(model, side, mae, rmse, n)``.
    """
    feats = features or STANDARD_FEATURES
    rows = cleaned(spark, folder, recipe).where("is_train")
    rows = Ev.split_side(rows, percent, seed)
    scored = checkpointed(_predicted(rows, "side = 'train'", feats, kind, params or {},
                                     ["side", "precio"]))
    mean = rows.where("side = 'train'").agg(F.avg("precio").alias("_m"))
    scored = scored.crossJoin(F.broadcast(mean))
    a = Ev.regression_metrics(scored, ["side"], "precio", "target").withColumn("model", F.lit(kind))
    b = Ev.regression_metrics(scored, ["side"], "precio", "_m").withColumn("model", F.lit("mean"))
    return a.unionByName(b).select("model", "side", "mae", "rmse", "n")


def adaboost_regression(spark: SparkSession, folder: str, rounds: int = 50,
                        max_depth: int = 3, learning_rate: float = 1.0) -> DataFrame:
    """AdaBoost.R2 with depth-3 trees on standard-recipe features; weighted-median
    prediction per test listing."""
    rows = cleaned(spark, folder, "standard")
    train = rows.where("is_train")
    enc = E.fit_target_encoder(train, CATS, "precio")
    pipe = PricePipeline(enc, STANDARD_FEATURES, None)
    model = TR.fit_adaboost(pipe.design(train), "precio", rounds, max_depth, learning_rate)
    test = pipe.design(rows.where(~F.col("is_train")))
    return model.transform(test, name="target").select("id", "target")


def mean_baseline(spark: SparkSession, folder: str, constant: float | None = None) -> DataFrame:
    """The mean training price (or ``constant``) for every test listing."""
    test = T.test_listings(spark, folder, ["id"])
    if constant is not None:
        return test.select("id", F.lit(float(constant)).alias("target"))
    mean = T.train_listings(spark, folder, ["id", "precio"]).agg(F.avg("precio").alias("target"))
    return test.crossJoin(F.broadcast(mean)).select("id", "target")


MEAN_BASELINE_SQL = """
SELECT DISTINCT t.id, (SELECT avg(precio) FROM (SELECT DISTINCT id, precio FROM listings_train))
  AS target FROM listings_test t"""


def linear_regression(spark: SparkSession, folder: str,
                      features: list[str] | None = None) -> DataFrame:
    """Least squares of price on ``features`` (default covered area), nulls filled with
    training means; one prediction per test listing."""
    feats = features or ["metroscubiertos"]
    train = T.train_listings(spark, folder, ["id", "precio"] + feats)
    model = L.fit_least_squares(train, feats, "precio", fill=L.fill_means(train, feats))
    test = T.test_listings(spark, folder, ["id"] + feats)
    return model.transform(test, "target").select("id", "target")


LINEAR_REGRESSION_SQL = """
WITH t AS (SELECT DISTINCT id, metroscubiertos, precio FROM listings_train),
m AS (SELECT avg(metroscubiertos) AS mx FROM t),
f AS (SELECT coalesce(metroscubiertos, mx) AS x, precio AS y FROM t, m),
c AS (SELECT regr_slope(y, x) AS b, regr_intercept(y, x) AS a FROM f)
SELECT DISTINCT s.id, a + b * coalesce(s.metroscubiertos, mx) AS target
FROM listings_test s, c, m"""


def _log_unit_price_rows(spark, folder) -> DataFrame:
    rows = cleaned(spark, folder, "rebased").where("is_train")
    y = F.log1p(F.try_divide(F.col("precio"), F.col("metros")))
    rows = rows.withColumn("y", y).where(F.col("y").isNotNull() & ~F.isnan("y")
                                         & (F.abs(F.col("y")) != F.lit(float("inf"))))
    return rows.withColumns({"metroscubiertos": F.coalesce("metroscubiertos", F.lit(0.0)),
                             "metrostotales": F.coalesce("metrostotales", F.lit(0.0))}).select(
        "id", "y", *[F.col(c).cast("double").alias(c) for c in LINEAR_FEATURES])


def ridge_regression(spark: SparkSession, folder: str, alpha: float = 5.0) -> DataFrame:
    """Ridge of log unit price on rebased-recipe numeric features; named coefficients."""
    rows = _log_unit_price_rows(spark, folder)
    model = L.fit_least_squares(rows, LINEAR_FEATURES, "y", alpha=alpha)
    return model.coefficient_table(spark)


def lasso_regression(spark: SparkSession, folder: str, alpha: float | None = 0.01,
                     alphas: tuple = (1.0, 0.1, 0.001, 0.0005), folds: int = 5) -> DataFrame:
    """Lasso of log unit price on rebased-recipe numeric features; named coefficients.

    With ``alpha=None`` the penalty is chosen from ``alphas`` by hashed k-fold
    cross-validation on moments.
    """
    rows = _log_unit_price_rows(spark, folder)
    if alpha is None:
        rows = Ev.assign_fold(rows, folds)
        alpha, _ = L.choose_lasso_alpha(rows, LINEAR_FEATURES, "y", list(alphas), "fold")
    model = L.fit_lasso(rows, LINEAR_FEATURES, "y", alpha)
    return model.coefficient_table(spark)


def coefficient_report(spark: SparkSession, folder: str, alpha: float = 0.01,
                       report: int = 10) -> DataFrame:
    """Lasso coefficients with kept flags, ascending rank and the lowest/highest ten."""
    coefs = lasso_regression(spark, folder, alpha).where(F.col("feature") != "intercept")
    rows = sorted(((r.feature, r.coefficient) for r in coefs.collect()),
                  key=lambda fc: (fc[1], fc[0]))
    n = len(rows)
    out = [(f, c, c != 0.0, i + 1, (i < report) or (i >= n - report))
           for i, (f, c) in enumerate(rows)]
    return spark.createDataFrame(
        out, "feature string, coefficient double, kept boolean, rank int, in_report boolean")


def kept_and_zeroed(spark: SparkSession, folder: str, alpha: float = 0.01) -> DataFrame:
    """One row: how many lasso coefficients were kept and how many zeroed."""
    rep = coefficient_report(spark, folder, alpha)
    return rep.agg(F.count_if("kept").alias("n_kept"), F.count_if(~F.col("kept")).alias("n_zeroed"))


def cross_validate(spark: SparkSession, folder: str, folds: int = 5, seed: int = 0) -> DataFrame:
    """RMSE per hashed fold of least squares of price on covered area (nulls take the
    fitting rows' mean), and their mean as fold -1."""
    rows = T.train_listings(spark, folder, ["id", "metroscubiertos", "precio"])
    rows = Ev.assign_fold(rows, folds, seed).persist()
    stats = {r.fold: r for r in rows.groupBy("fold").agg(
        F.sum("metroscubiertos").alias("sx"), F.count("metroscubiertos").alias("nx")).collect()}
    fits = []
    for f in range(folds):
        others = [stats[g] for g in stats if g != f]
        nx = sum(o.nx for o in others)
        mean = sum((o.sx or 0.0) for o in others) / nx if nx else 0.0
        fit_rows = rows.where(F.col("fold") != f)
        m = L.fit_least_squares(fit_rows, ["metroscubiertos"], "precio",
                                fill={"metroscubiertos": mean})
        fits.append((f, float(m.intercept), float(m.coefficients[0]), float(mean)))
    coef = spark.createDataFrame(fits, "fold int, b0 double, b1 double, fill double")
    pred = rows.join(F.broadcast(coef), "fold").withColumn(
        "p", F.col("b0") + F.col("b1") * F.coalesce(F.col("metroscubiertos"), F.col("fill")))
    per = pred.groupBy("fold").agg(Ev.rmse_expr("precio", "p").alias("rmse"),
                                   F.count(F.lit(1)).alias("n"))
    total = per.agg(F.lit(-1).alias("fold"), F.avg("rmse").alias("rmse"),
                    F.sum("n").alias("n"))
    return per.unionByName(total).select(F.col("fold").cast("int"), "rmse",
                                         F.col("n").cast("long"))


CROSS_VALIDATE_SQL = """
WITH t AS (SELECT DISTINCT id, metroscubiertos, precio,
             ('0x' || substr(md5('0:' || CAST(id AS VARCHAR)), 1, 8))::BIGINT % 5 AS fold
           FROM listings_train),
f AS (SELECT DISTINCT fold AS f FROM t),
m AS (SELECT f, avg(metroscubiertos) AS mx FROM f JOIN t ON t.fold <> f.f GROUP BY f),
c AS (SELECT f.f, regr_slope(precio, coalesce(metroscubiertos, mx)) AS b,
             regr_intercept(precio, coalesce(metroscubiertos, mx)) AS a
      FROM f JOIN t ON t.fold <> f.f JOIN m ON m.f = f.f GROUP BY f.f),
r AS (SELECT t.fold, sqrt(avg((a + b * coalesce(metroscubiertos, mx) - precio)^2)) AS rmse,
             count(*) AS n
      FROM t JOIN c ON c.f = t.fold JOIN m ON m.f = t.fold GROUP BY t.fold)
SELECT fold::INT AS fold, rmse, n FROM r
UNION ALL SELECT -1, avg(rmse), sum(n) FROM r"""


SVR_FEATURES = ["antiguedad", "habitaciones", "garages", "banos", "metroscubiertos",
                "metrostotales", *T.FLAG_COLUMNS, "extras", "dia", "mes", "anio"]


def linear_svr(spark: SparkSession, folder: str, c: float = 1.0) -> DataFrame:
    """Linear regression with epsilon-insensitive loss (epsilon 0, C = 1) on standardized
    standard-recipe numeric features; one prediction per test listing."""
    from tasador.operators.features import apply_standardizer, fit_standardizer
    rows = cleaned(spark, folder, "standard")
    train = rows.where("is_train")
    stats = fit_standardizer(train, SVR_FEATURES)
    scaled = apply_standardizer(rows, stats, SVR_FEATURES).withColumns(
        {f: F.coalesce(F.col(f), F.lit(0.0)) for f in SVR_FEATURES})
    fit_rows = scaled.where("is_train").select(*SVR_FEATURES, "precio").checkpoint()
    model, _ = L.fit_linear_svr(fit_rows, SVR_FEATURES, "precio", c)
    return model.transform(scaled.where(~F.col("is_train")), "target").select("id", "target")


def segmented_regression(spark: SparkSession, folder: str, alpha: float = 1.0) -> DataFrame:
    """Price every test listing from a per (type, age band) cubic ridge of the median
    price per metre against age, times the listing's metres.

    Missing rebased ages take the training mode; units are ``precio / metros``; a
    segment with one age point prices at that point's median; listings without a curve
    take the median of the other test units.
    """
    from tasador.functions.dates import age_segment
    from tasador.functions.quantiles import exact_median
    from tasador.operators.segmented import curve, fit_segments
    both = R.listing_frame(spark, folder)
    model = R.fit_rebased(both.where("is_train"), age_from_mode=True)
    rows = model.transform(both).withColumn("band", age_segment(F.col("antiguedad"))).checkpoint()
    train = rows.where("is_train").withColumn("unit", F.try_divide("precio", "metros")).where(
        F.col("unit").isNotNull() & ~F.isnan("unit")
        & (F.abs(F.col("unit")) != F.lit(float("inf"))))
    keys = ["tipodepropiedad", "band"]
    coef = fit_segments(train.where(F.col("tipodepropiedad").isNotNull()), keys,
                        "antiguedad", "unit", alpha)
    test = rows.where(~F.col("is_train")).join(coef, keys, "left").withColumn("unit", curve())
    fill = exact_median(test, [], "unit", "_fill").select("_fill")
    test = test.crossJoin(F.broadcast(fill)).withColumn(
        "unit", F.coalesce(F.col("unit"), F.col("_fill")))
    return test.select("id", (F.col("unit") * F.col("metros")).alias("target"))
