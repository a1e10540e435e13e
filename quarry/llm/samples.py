"""Bounded samples of labelled texts to fit classifiers on."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

MAX_CHARS = 100_000


def _draw(docs: DataFrame, labels: DataFrame, id_col: str, label_col: str, per_class: int) -> tuple[DataFrame, dict]:
    """The rows ``(id, text, label)`` of a sample, and each label value's row count."""
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label")).dropna().distinct()
    sizes = {r[0]: r[1] for r in known.groupBy("label").count().collect()}
    chosen = known.limit(0)
    if sizes:
        draws = (known.filter(F.col("label") == value).orderBy(F.xxhash64("id"), "id").limit(per_class) for value in sorted(sizes))
        chosen = reduce(DataFrame.unionByName, draws)
    texts = docs.select(F.col(id_col).alias("id"), "text").filter(F.length("text") <= MAX_CHARS)
    return texts.join(F.broadcast(chosen), "id"), sizes


def labelled_sample(
    docs: DataFrame, labels: DataFrame, id_col: str, label_col: str, per_class: int
) -> tuple[pa.Table, dict]:
    """Up to ``per_class`` texts of every label value, and each value's row count.

    The ids with the smallest hashes are taken, so a rerun gets the same
    rows.  Only texts of up to ``MAX_CHARS`` characters are used, which bounds
    what reaches the Spark driver.  Rows without id, text or label are left out.
    Returns a table ``(text, label)`` in hash order.
    """
    sample, sizes = _draw(docs, labels, id_col, label_col, per_class)
    if not sizes:
        return pa.table({"text": pa.array([], pa.string()), "label": pa.array([], pa.int64())}), {}
    return sample.orderBy(F.xxhash64("id"), "id", "text").select("text", "label").toArrow(), sizes


def fit_in_task(
    docs: DataFrame, labels: DataFrame, id_col: str, label_col: str, per_class: int,
    fit: Callable[[pa.Table, dict], dict | None], kinds: str,
) -> tuple[Row | None, dict]:
    """What ``fit`` learns from the rows that ``labelled_sample`` would return, and each label value's row count.

    One task holds the sample, so only the result, a row of ``kinds``, reaches
    the Spark driver.  There is none where the sample is empty or ``fit``
    returns None.
    """
    sample, sizes = _draw(docs, labels, id_col, label_col, per_class)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = list(batches)
        found = fit(pa.Table.from_batches(rows), sizes) if any(map(len, rows)) else None
        if found is not None:
            yield pa.RecordBatch.from_pylist([found])

    ordered = sample.repartition(1).sortWithinPartitions(F.xxhash64("id"), "id", "text").select("text", "label")
    return (ordered.mapInArrow(learn, kinds).first() if sizes else None), sizes
