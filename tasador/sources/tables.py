"""Listing tables as Spark reads them.

Every table is read from Parquet by name inside a folder.  Listing exports repeat some
rows verbatim (same id, same values), so most jobs start from the distinct listings.
Deduplicating a projection (``select(cols).distinct()``) lets Catalyst prune the scan to
the columns a job needs and keeps the aggregation hash-based with map-side combine.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Columns of a listing, in export order.
LISTING_COLUMNS = [
    "id", "titulo", "descripcion", "tipodepropiedad", "direccion", "ciudad", "provincia",
    "antiguedad", "habitaciones", "garages", "banos", "metroscubiertos", "metrostotales",
    "idzona", "lat", "lng", "fecha", "gimnasio", "usosmultiples", "piscina",
    "escuelascercanas", "centroscomercialescercanos", "precio",
]
TEXT_COLUMNS = ["titulo", "descripcion", "direccion"]
CATEGORY_COLUMNS = ["tipodepropiedad", "ciudad", "provincia"]
# Whole-number quantities that the export holds as doubles.
COUNT_COLUMNS = ["antiguedad", "habitaciones", "garages", "banos", "metroscubiertos",
                 "metrostotales", "idzona"]
FLAG_COLUMNS = ["gimnasio", "usosmultiples", "piscina", "escuelascercanas",
                "centroscomercialescercanos"]
# Numeric columns profiled by the statistics jobs (counts, coordinates, flags, price).
PROFILE_COLUMNS = COUNT_COLUMNS + ["lat", "lng"] + FLAG_COLUMNS + ["precio"]
LABEL = "precio"

LISTING_TYPES = {
    "id": "bigint", "titulo": "string", "descripcion": "string", "tipodepropiedad": "string",
    "direccion": "string", "ciudad": "string", "provincia": "string",
    "antiguedad": "double", "habitaciones": "double", "garages": "double", "banos": "double",
    "metroscubiertos": "double", "metrostotales": "double", "idzona": "double",
    "lat": "double", "lng": "double", "fecha": "timestamp_ntz",
    "gimnasio": "int", "usosmultiples": "int", "piscina": "int", "escuelascercanas": "int",
    "centroscomercialescercanos": "int", "precio": "double",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def nan_to_null(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Turn floating NaN into SQL NULL, the only missing marker the jobs use."""
    cols = columns or [c for c, t in df.dtypes if t in ("double", "float")]
    return df.withColumns({c: F.nanvl(F.col(c), F.lit(None).cast(dict(df.dtypes)[c]))
                           for c in cols})


def distinct_rows(df: DataFrame, columns: Sequence[str] | None = None,
                  task_rows: int | None = None) -> DataFrame:
    """Distinct rows of a projection.  Rows equal in id are copies, so this keeps one
    row per listing as long as ``id`` is among the columns.

    Spark sizes the partitions of the result by their bytes.  With ``task_rows`` they have
    about so many rows at most, for work that takes long on a short row.
    """
    cols = list(columns) if columns else df.columns
    rows = df.select(*cols)
    if task_rows:
        tasks = max(df.sparkSession.sparkContext.defaultParallelism,
                    math.ceil(df.count() / task_rows))
        rows = rows.repartition(tasks, *cols)  # serves distinct() too
    return rows.distinct()


def listings(spark: SparkSession, folder: str, table: str = "listings_train",
             columns: Sequence[str] | None = None, task_rows: int | None = None) -> DataFrame:
    """Distinct listings of one table, restricted to ``columns`` (all by default)."""
    df = read_table(spark, folder, table)
    cols = list(columns) if columns else df.columns
    if "id" not in cols:
        cols = ["id"] + cols
    return distinct_rows(df, cols, task_rows)


def train_listings(spark: SparkSession, folder: str,
                   columns: Sequence[str] | None = None,
                   task_rows: int | None = None) -> DataFrame:
    return listings(spark, folder, "listings_train", columns, task_rows)


def test_listings(spark: SparkSession, folder: str,
                  columns: Sequence[str] | None = None,
                  task_rows: int | None = None) -> DataFrame:
    return listings(spark, folder, "listings_test", columns, task_rows)


def both_listings(spark: SparkSession, folder: str,
                  columns: Sequence[str] | None = None,
                  task_rows: int | None = None) -> DataFrame:
    """Distinct training and test listings stacked by name, with ``is_train``.

    Test rows have no price; when ``precio`` is requested it is null for them.
    """
    cols = list(columns) if columns else list(LISTING_COLUMNS)
    test_cols = [c for c in cols if c != LABEL]
    train = train_listings(spark, folder, cols, task_rows).withColumn("is_train", F.lit(True))
    test = test_listings(spark, folder, test_cols, task_rows).withColumn("is_train", F.lit(False))
    return stack_train_test(train, test)


def stack_train_test(train: DataFrame, test: DataFrame) -> DataFrame:
    """Union by column name; columns missing on one side are null there."""
    if "is_train" not in train.columns:
        train = train.withColumn("is_train", F.lit(True))
    if "is_train" not in test.columns:
        test = test.withColumn("is_train", F.lit(False))
    out = train.unionByName(test, allowMissingColumns=True)
    if LABEL in train.columns:
        out = out.withColumn(LABEL, F.col(LABEL).cast("double"))
    return out


def col_or_null(df: DataFrame, name: str, dtype: str) -> Column:
    """``df[name]`` if present, else a typed null."""
    return F.col(name) if name in df.columns else F.lit(None).cast(dtype)
