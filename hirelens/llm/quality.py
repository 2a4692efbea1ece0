"""Text quality by compression: which dictionary, good or bad, makes a text smaller."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.llm.common import drawn
from hirelens.plans.workspace import stored

LEVEL = 3
# Labelled texts of each kind to learn from, at most about this many.
MAX_TEXTS = 8_000


def compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    content = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    content.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(
        level=LEVEL, dict_data=content, write_content_size=False, write_checksum=False, write_dict_id=False
    )


@dataclass
class CompressionClassifier:
    """Two dictionaries and the curve that turns a size difference into a score."""

    good: bytes
    bad: bytes
    block: int
    slope: float = 1.0
    middle: float = 0.0

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "_compressors"}

    @cached_property
    def _compressors(self) -> tuple[zstandard.ZstdCompressor, zstandard.ZstdCompressor]:
        return compressor(self.good), compressor(self.bad)

    def difference(self, text: str | None) -> float:
        """Bytes that the good dictionary saves over the bad one, per byte of text.

        The text is compressed in blocks, so that the dictionaries matter as much
        at the end of a long text as at its start. An empty or null text gives 0.
        """
        data = (text or "").encode("utf-8", "replace")
        good, bad = self._compressors
        saved = 0
        for start in range(0, len(data), self.block):
            piece = data[start : start + self.block]
            saved += len(bad.compress(piece)) - len(good.compress(piece))
        return saved / len(data) if data else 0.0


def calibrate(differences: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and middle of the logistic curve that fits the labels best (Newton's method)."""
    scale = float(differences.std()) or 1.0
    x = np.column_stack((differences / scale, np.ones(len(differences))))
    weights = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        gradient = x.T @ (labels - p) - 1e-3 * weights
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + 1e-3 * np.eye(2), gradient)
        weights += step
        if np.abs(step).max() < 1e-8:
            break
    slope = weights[0] / scale
    return (float(slope), float(-weights[1] / slope)) if slope else (0.0, 0.0)


def fit_quality(
    labelled: DataFrame,
    max_rows: int = MAX_TEXTS,
    snippet: int = 256,
    dictionary_bytes: int = 400_000,
    block: int = 2048,
    good_share: float | None = None,
) -> CompressionClassifier:
    """Learn from labelled texts: columns ``text`` and ``label`` (1 good, 0 bad).

    At most about ``max_rows`` texts of each label are used, drawn by a hash of
    the text. Half of them fill the dictionaries with one snippet each of at most
    ``snippet`` characters, from a place in the text that depends on its hash; the
    whole texts of the other half calibrate the score. Without texts of both
    labels, every score is 0.5. Repeated rows count as often as they occur.

    Drawing by label changes the shares of the labels. ``good_share`` is the share of
    good texts among those to be scored (by default, that in ``labelled``); the score is
    calibrated for it, so it means the same however many texts there are.
    """
    rows = labelled.where(F.col("text").isNotNull()).select("text", "label")
    if good_share is None:
        good_share = rows.agg(F.avg("label")).first()[0]
    chosen = drawn(rows.where("label = 1"), max_rows, "text").union(drawn(rows.where("label = 0"), max_rows, "text"))
    # Stored once, as the texts are read several times from here on.
    chosen = stored(chosen, "quality-sample")
    order = F.xxhash64("text")
    for_dictionary = F.pmod(F.shiftright(order, 20), F.lit(2)) == 0

    start = F.pmod(F.shiftright(order, 24), F.greatest(F.length("text") - snippet, F.lit(1))).cast("int") + 1
    pieces = (
        chosen.where(for_dictionary)
        .select("label", F.substring("text", start, F.lit(snippet)).alias("piece"), order.alias("place"))
        .toPandas()
        .sort_values(["place", "piece"])
    )
    good, bad = (
        "\n".join(pieces["piece"][pieces["label"] == label]).encode()[-dictionary_bytes:] for label in (1, 0)
    )
    model = CompressionClassifier(good or b"\n" * 8, bad or b"\n" * 8, block)
    known = chosen.where(~for_dictionary).select("label", size_difference(model, F.col("text")).alias("x")).toPandas()
    if good and bad and known["label"].nunique() == 2:
        model.slope, model.middle = calibrate(known["x"].to_numpy(), known["label"].to_numpy(float))
        drawn_share = known["label"].mean()
        if model.slope and 0 < good_share < 1:
            odds = good_share / (1 - good_share) / (drawn_share / (1 - drawn_share))
            model.middle -= float(np.log(odds)) / model.slope
    else:
        model.slope = 0.0
    return model


def size_difference(model: CompressionClassifier, text: Column) -> Column:
    @F.pandas_udf("double")
    def difference(texts: pd.Series) -> pd.Series:
        return texts.map(model.difference, na_action=None).astype(float)

    return difference(text)


def score_quality(docs: DataFrame, model: CompressionClassifier, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher for better text) for every row.

    Whole texts are compressed. Null and empty texts save nothing with either
    dictionary and get the score of a difference of 0.
    """
    x = size_difference(model, F.col(text_column))
    slope, middle = F.lit(model.slope), F.lit(model.middle)
    return docs.select(F.col(id_column).alias("doc_id"), (1 / (1 + F.exp(-slope * (x - middle)))).alias("score"))
