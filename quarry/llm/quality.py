"""Text quality from how well good and bad example text compresses a document.

Two zstandard dictionaries are trained, one on pieces of texts labelled good
and one on pieces labelled bad.  A document is cut into pieces, each piece is
compressed with both, and the difference of the compressed sizes per byte says
which examples it resembles.  Short pieces keep the dictionary decisive over
the whole text.  A logistic curve fitted on labelled texts that the
dictionaries have not seen turns the difference into a probability.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.samples import fit_in_task

PIECE_BYTES = 512
DICTIONARY_BYTES = 256 << 10
TEXTS_PER_CLASS = 4000


def _pieces(text: bytes) -> list[bytes]:
    return [text[i : i + PIECE_BYTES] for i in range(0, len(text), PIECE_BYTES)]


def train_dictionary(texts: list[bytes], size: int = DICTIONARY_BYTES) -> bytes:
    """A zstandard dictionary of typical content; plain example text when there is too little to train on."""
    pieces = [piece for text in texts for piece in _pieces(text)]
    try:
        return zstandard.train_dictionary(size, pieces, level=1).as_bytes()
    except zstandard.ZstdError:
        return b"".join(pieces)[-size:]


class _Sizer:
    """Compressed size of texts with one dictionary."""

    def __init__(self, dictionary: bytes):
        content = zstandard.ZstdCompressionDict(dictionary)
        if dictionary:
            content.precompute_compress(level=1)
        self.compress = zstandard.ZstdCompressor(
            level=1, dict_data=content, write_content_size=False, write_dict_id=False
        ).compress

    def __call__(self, text: bytes) -> int:
        return sum(len(self.compress(piece)) for piece in _pieces(text))


def size_differences(texts: Iterable[bytes], good: bytes, bad: bytes) -> np.ndarray:
    """Bytes saved per byte of text by the good dictionary over the bad one; 0 for empty texts."""
    with_good, with_bad = _Sizer(good), _Sizer(bad)
    return np.array([(with_bad(t) - with_good(t)) / max(len(t), 1) for t in texts], float)


def fit_curve(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a weighted logistic regression with a light ridge penalty."""
    design = np.column_stack([x / 0.1, np.ones(len(x))])
    beta, ridge = np.zeros(2), np.diag([1e-3, 1e-6]) * max(weight.sum(), 1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        slope = design.T @ (weight * (p - y)) + ridge @ beta
        curve = (design * (weight * p * (1 - p))[:, None]).T @ design + ridge
        step = np.linalg.solve(curve, slope)
        beta -= np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-9:
            break
    return float(beta[0] / 0.1), float(beta[1])


def _fit(sample: pa.Table, sizes: dict) -> dict | None:
    """Dictionaries and curve from a labelled sample; None without two texts of each kind."""
    texts = [text.as_buffer() for text in sample["text"]]
    good = np.array(sample["label"].to_pylist(), float) == 1
    of_class = {True: np.flatnonzero(good), False: np.flatnonzero(~good)}
    if min(map(len, of_class.values())) < 2:
        return None
    dictionaries = [train_dictionary([texts[i].to_pybytes() for i in of_class[kind][::2]]) for kind in (True, False)]
    rest = np.concatenate([of_class[True][1::2], of_class[False][1::2]])
    # Weights restore the labels' own proportions.
    share = {True: sizes[1] / len(of_class[True]), False: (sum(sizes.values()) - sizes[1]) / len(of_class[False])}
    slope, offset = fit_curve(
        size_differences([texts[i] for i in rest], *dictionaries), good[rest], np.array([share[bool(g)] for g in good[rest]])
    )
    return {"good": dictionaries[0], "bad": dictionaries[1], "slope": slope, "offset": offset}


def score_quality(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", label_col: str = "quality", per_class: int = TEXTS_PER_CLASS
) -> DataFrame:
    """Probability that each text is labelled 1, from its text alone.

    Fitted on at most ``per_class`` texts of each label: half of them make the
    dictionaries, the other half the curve.  Returns ``docs`` with a column
    ``quality_score`` between 0 and 1 (it replaces one of that name).  NULL
    counts as an empty text and scores where the dictionaries tie.  With
    labels of one kind only, or none, every text scores their share.
    """
    fitted, sizes = fit_in_task(
        docs, labels, id_col, label_col, per_class, _fit, "good binary, bad binary, slope double, offset double"
    )
    if fitted is None:
        total = sum(sizes.values())
        return docs.withColumn("quality_score", F.lit(sizes.get(1, 0) / total if total else 0.5))
    dictionaries = bytes(fitted["good"]), bytes(fitted["bad"])
    slope, offset = fitted["slope"], fitted["offset"]

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            texts = (text.as_buffer() if text.is_valid else b"" for text in column)
            x = size_differences(texts, *dictionaries)
            yield pa.array(1 / (1 + np.exp(-np.clip(slope * x + offset, -30, 30))))

    return docs.withColumn("quality_score", score("text"))
