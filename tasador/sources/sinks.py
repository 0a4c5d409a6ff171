"""Writers for submissions and intermediate tables."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_submission(predictions: DataFrame, path: str, header: bool = True,
                     target: str = "target") -> None:
    """Write ``(id, target)`` as CSV with a header (or ``(id, precio)`` without one)."""
    out = predictions.select("id", target)
    if not header:
        out = out.withColumnRenamed(target, "precio")
    out.write.option("header", str(header).lower()).csv(path)


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write an intermediate table (Parquet by default, or CSV with a header)."""
    w = df.write
    if fmt == "csv":
        w.option("header", "true").csv(path)
    else:
        w.parquet(path)
