"""A bounded, repeatable sample of labelled texts, on which a classifier is fitted."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    create_map,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from daypanel.llm.expressions import select_id_and_text
from daypanel.sources.storage import create_small_df


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> pa.Table:
    """At most ``max_rows`` distinct whole texts of at most ``max_bytes`` together, shuffled.

    ``labels`` holds ``doc_id``, ``label`` and any further columns to carry along; rows without an
    id or a label are not drawn. Labels get about equal shares of the sample, as far as they have
    texts. Copies of a text count once, under their greatest label. The draw depends on the texts
    and not on their order, and no text is shuffled except the drawn ones.
    """
    labels = labels.filter(col("label").isNotNull())
    carried = [name for name in labels.columns if name != "doc_id"]
    texts = select_id_and_text(docs).withColumn("digest", xxhash64("text"))

    sizes = dict(labels.groupBy("label").count().collect())
    label_size = create_map(*(lit(value) for entry in sizes.items() for value in entry))
    chance = pmod(xxhash64("digest"), lit(2**52)) / 2**52
    candidates = (
        texts.select("doc_id", "digest", octet_length("text").alias("n_bytes"))
        .join(labels.distinct(), "doc_id")
        .groupBy("digest", "n_bytes")
        .agg(*(F.max(name).alias(name) for name in carried))
        .withColumn("draw", chance * label_size[col("label")] if sizes else chance)
    )

    drawn, room = [], max_bytes
    for row in candidates.orderBy("draw", "digest").take(max_rows):
        if row.n_bytes <= room:
            drawn.append(tuple(row))
            room -= row.n_bytes
    chosen = create_small_df(docs.sparkSession, drawn, candidates.schema.toDDL())
    sample = (
        texts.join(broadcast(chosen), "digest")
        .select("draw", "text", *carried)
        .distinct()
    )
    return sample.toArrow().sort_by("draw").drop_columns("draw")
