"""One-hot feature vectors for categorical columns of any cardinality.

The layout matches :func:`daypanel.models.one_hot.build_one_hot_encoder`. MLlib's indexer collects
all labels in one process; here they are ranked in a DataFrame and joined.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    array_repeat,
    broadcast,
    col,
    concat,
    count_if,
    desc,
    ifnull,
    least,
    lit,
    stddev_samp,
    struct,
    when,
)
from pyspark.sql.types import StructType

from daypanel.columns import NUMERIC_FEATURES, CATEGORICAL_FEATURES
from daypanel.errors import StageError
from daypanel.functions.scores import varies
from daypanel.operators.ordered import add_row_number
from daypanel.operators.skew import join_lookup
from daypanel.sources.storage import materialize, read_json, save_table, write_json

# Type tag of a sparse vector in MLlib's storage format.
_SPARSE_VECTOR_TYPE = 0


def index_labels(
    df: DataFrame,
    is_train: Column,
    categorical_cols: Sequence[str] = CATEGORICAL_FEATURES,
) -> DataFrame:
    """Index each column's labels from 0 by descending training frequency, breaking ties by label.

    ``width`` is the number of labels seen in training, and also the index of all unseen labels.
    """
    labels = df.unpivot(
        [is_train.alias("early")], list(categorical_cols), "column_name", "label"
    )
    counts = labels.groupBy("column_name", "label").agg(
        count_if("early").alias("n_train"), count_if(~col("early")).alias("n_test")
    )
    counts = counts.withColumn("seen", col("n_train") > 0)
    ranked = add_row_number(counts, ["column_name"], [desc("n_train"), "label"], "rank")
    widths = ranked.groupBy("column_name").agg(
        count_if("seen").cast("int").alias("width")
    )
    label_index = least(col("rank") - 1, col("width")).cast("int").alias("label_index")
    # Safe to broadcast: one row per categorical column, regardless of data size.
    return ranked.join(broadcast(widths), "column_name").select(
        *counts.columns, label_index, "width"
    )


def read_vectors(spark: SparkSession, path: str) -> DataFrame:
    """Read the saved output of :meth:`VectorLayout.apply`, with ``features`` as MLlib vectors."""
    other_fields = [
        field for field in spark.read.parquet(path).schema if field.name != "features"
    ]
    return spark.read.schema(
        StructType(other_fields).add("features", VectorUDT())
    ).parquet(path)


@dataclass(frozen=True)
class VectorLayout:
    """Numeric feature scales (None if constant), one-hot block widths and label indices."""

    scales: dict[str, float | None]
    widths: dict[str, int]
    labels: DataFrame

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        numeric_cols: Sequence[str] = NUMERIC_FEATURES,
        categorical_cols: Sequence[str] = CATEGORICAL_FEATURES,
    ) -> VectorLayout:
        """Fit scales and label indices on ``train``, which is scanned twice."""
        scales = train.agg(
            *(when(varies(c), stddev_samp(c)).alias(c) for c in numeric_cols)
        ).first()
        labels = index_labels(train, lit(True), categorical_cols)
        labels = materialize(labels.select("column_name", "label", "label_index"))
        widths = labels.agg(
            *(count_if(col("column_name") == c).alias(c) for c in categorical_cols)
        ).first()
        return cls(scales.asDict(), widths.asDict(), labels)

    def apply(self, df: DataFrame) -> DataFrame:
        """Add ``features``, plus scalar columns for its scaled values, one-hot indices and size.

        The vector is built as a struct in MLlib's storage format, which needs neither a Python
        worker nor a collected list of labels. Once saved, :func:`read_vectors` loads it as an
        MLlib vector.
        """
        size = len(self.scales)
        for column, width in self.widths.items():
            lookup_df = self.labels.filter(col("column_name") == column).select(
                col("label").alias(column),
                (col("label_index") + size).alias(f"{column}_slot"),
            )
            df = join_lookup(df, lookup_df, [column], "left")
            size += width
        scaled_cols = {
            f"scaled_{name}": col(name) / scale if scale else lit(0.0)
            for name, scale in self.scales.items()
        }
        label_indices = [ifnull(f"{column}_slot", lit(-1)) for column in self.widths]
        active_indices = array_remove(array(label_indices), -1)
        vector = struct(
            lit(_SPARSE_VECTOR_TYPE).cast("byte").alias("type"),
            lit(size).alias("size"),
            concat(lit(list(range(len(scaled_cols)))), active_indices).alias("indices"),
            concat(
                array(*scaled_cols), array_repeat(lit(1.0), F.size(active_indices))
            ).alias("values"),
        )
        scaled_df = df.withColumns(scaled_cols | {"vector_size": lit(size)})
        return scaled_df.withColumn("features", vector)

    @property
    def plain_columns(self) -> list[str]:
        """Names of the scalar columns that :meth:`apply` adds alongside the vector."""
        scaled_names = [f"scaled_{name}" for name in self.scales]
        return [
            *scaled_names,
            *(f"{column}_slot" for column in self.widths),
            "vector_size",
        ]

    def save(self, path: str) -> None:
        """Overwrite the layout at ``path``. An interrupted save leaves no loadable layout."""
        spark = self.labels.sparkSession
        write_json(spark, f"{path}/layout.json", None)
        save_table(self.labels, f"{path}/labels")
        write_json(
            spark, f"{path}/layout.json", {"scales": self.scales, "widths": self.widths}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> VectorLayout:
        layout = read_json(spark, f"{path}/layout.json")
        if layout is None:
            raise StageError(f"there is no saved vector layout at {path}")
        return cls(
            layout["scales"], layout["widths"], spark.read.parquet(f"{path}/labels")
        )
