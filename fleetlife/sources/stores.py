"""Stores of derived tables: features, windows, reports and models.

Everything is written with the DataFrame writer, partitioned by the keys a
reader filters on, so a reader of one dataset scans only its folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from fleetlife import config

WINDOW_SCHEMA = "unit_id bigint, end_cycle int, window array<array<double>>, rul int, dataset string, split string"
LABELS_SCHEMA = "Sample_Index bigint, Actual_RUL int, Predicted_RUL double, Condition_Label string"
SCALER_SCHEMA = "feature string, feature_index int, data_min double, data_max double, dataset string"
WEIGHTS_SCHEMA = "kind string, name string, position int, shape array<int>, values array<double>, dataset string"


# A window shares all rows but one with the next. This codec finds the repeats over
# a whole page, here one of some hundred windows, and values take a sixth of the space
# if no dictionary comes between.
WINDOW_FILES = {"compression": "zstd", "parquet.enable.dictionary": "false", "parquet.page.size": str(8 << 20)}


class MissingModelError(LookupError):
    """No stored model exists for the requested dataset."""


def write_features(df: DataFrame, path: str, fmt: str = "csv") -> None:
    """Save a feature table as gzip CSV with a header, or as Parquet, per dataset and split."""
    writer = df.write.mode("overwrite").partitionBy("dataset", "split")
    if fmt == "csv":
        writer.option("header", True).option("compression", "gzip").csv(path)
    elif fmt == "parquet":
        writer.option("compression", "zstd").parquet(path)
    else:
        raise ValueError(f"unknown format {fmt!r}")


def write_windows(train: DataFrame, test: DataFrame, path: str, carry=()) -> None:
    """Save train and test windows with their labels and the columns `carry`, partitioned by dataset and split.

    Training windows are built in the order of their folders. Written on their own
    they need no sort, which would put every window on disk once more.
    """
    for windows, mode in ((train, "overwrite"), (test, "append")):
        rows = windows.select("dataset", "split", "unit_id", "end_cycle", "window", "rul", *carry)
        rows.write.mode(mode).options(**WINDOW_FILES).partitionBy("dataset", "split").parquet(path)


def read_windows(spark: SparkSession, path: str, dataset: str | None = None, split: str | None = None) -> DataFrame:
    """Read stored windows back; filters on dataset and split prune folders."""
    df = spark.read.schema(WINDOW_SCHEMA).parquet(path)
    if dataset is not None:
        df = df.where(F.col("dataset") == dataset)
    if split is not None:
        df = df.where(F.col("split") == split)
    return df.select("dataset", "split", "unit_id", "end_cycle", "window", "rul")


def write_report(df: DataFrame, path: str, headers: dict[str, str], per: str | None = None) -> None:
    """Export a report table as CSV with the given header names (column -> header).

    Every task writes its own part file with the header, so a report of many
    units never funnels through one task; readers read the folder. `per` names
    a column whose values (runs, datasets, requests) get a folder each.
    """
    columns = [F.col(c).alias(h) for c, h in headers.items()]
    if per is None:
        df.select(*columns).write.mode("overwrite").option("header", True).csv(path)
    else:
        df.select(per, *columns).hint("rebalance", per).write.mode("overwrite").option("header", True).partitionBy(per).csv(path)


def write_and_read(df: DataFrame, path: str, **options) -> DataFrame:
    """Write `df` once as Parquet and return it read back.

    Exports and the caller then share one computation, and the lineage is cut
    at a folder every executor can read. `options` are those of the writer.
    """
    df.write.mode("overwrite").options(**options).parquet(path)
    return df.sparkSession.read.parquet(path).select(*df.columns)


def read_labels_report(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported labels report back with its declared schema."""
    return spark.read.schema(LABELS_SCHEMA).option("header", True).option("enforceSchema", False).csv(path)


class ModelStore:
    """One model per dataset with its scaler and feature order.

    Layout: `scaler/dataset=D/` (bounds in feature order) and `weights/dataset=D/`
    (named weight arrays with their shapes). MLlib models are saved with their
    own writer under `mllib/dataset=D/`.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def save_scaler(self, scaler: DataFrame) -> None:
        scaler.select("dataset", "feature", "feature_index", "data_min", "data_max").write.mode("overwrite").partitionBy("dataset").parquet(f"{self.root}/scaler")

    def save_weights(self, weights: DataFrame) -> None:
        """Save rows of (dataset, kind, name, position, shape, values)."""
        weights.select("dataset", "kind", "name", "position", "shape", "values").write.mode("overwrite").partitionBy("dataset").parquet(f"{self.root}/weights")

    def mllib_path(self, dataset: str) -> str:
        return f"{self.root}/mllib/dataset={dataset}"

    def scaler(self, datasets=None) -> DataFrame:
        df = self.spark.read.schema(SCALER_SCHEMA).parquet(f"{self.root}/scaler")
        if datasets is not None:
            df = df.where(F.col("dataset").isin(*datasets))
        return df.select("dataset", "feature", "feature_index", "data_min", "data_max")

    def weights(self, dataset: str) -> DataFrame:
        """Weight rows of one dataset's model; raises MissingModelError if none is stored."""
        try:
            df = self.spark.read.schema(WEIGHTS_SCHEMA).parquet(f"{self.root}/weights").where(F.col("dataset") == dataset)
            found = df.limit(1).count() > 0
        except AnalysisException:
            found = False
        if not found:
            raise MissingModelError(f"no stored model for dataset {dataset}")
        return df

    def load(self, dataset: str) -> dict:
        """One dataset's model: its kind, and its weights as NumPy arrays by name, or a fitted tree model.

        Both are bounded by the size of a model. Raises MissingModelError if none is stored.
        """
        import numpy as np

        from fleetlife.models import mllib

        if has_path(self.spark, f"{self.mllib_path(dataset)}/metadata"):
            return {"kind": "gbt", "model": mllib.load("gbt", self.mllib_path(dataset))}
        rows = self.weights(dataset).orderBy("position").collect()
        return {"kind": rows[0].kind, "arrays": {r.name: np.asarray(r.values, dtype=np.float64).reshape(r.shape) for r in rows}}


def has_path(spark: SparkSession, path: str) -> bool:
    """Whether something is stored under a path, in any file system that Spark reads."""
    try:
        spark.read.text(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
    return True
