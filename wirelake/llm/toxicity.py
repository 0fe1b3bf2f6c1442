"""Toxicity scores from a classifier that is indifferent to which group a text mentions.

A logistic regression over the words and word beginnings that occur in a text. Each labelled text
that names a group is also read with the name swapped for another group's, and training penalises
any change that the swap makes to the score. So a word such as "muslim" or "gay" cannot become a
sign of toxicity merely because toxic texts mention it more often.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wirelake.llm.grams import TextSlice, text_slices
from wirelake.llm.language_id import held_out

FEATURES = 1 << 18
SAMPLE = 12_000
BEGINNINGS = (4, 5, 6)
#: Names of groups; a name is swapped for the next one of its line.
IDENTITY_TERMS = (
    ("women", "men"),
    ("woman", "man"),
    ("girls", "boys"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("black", "white", "asian", "latino", "indigenous"),
    ("immigrants", "citizens", "refugees"),
    ("disabled", "deaf", "blind", "elderly"),
)

_MARK = np.zeros(256, bool)
_MARK[list(b".,;:!?\"')]}|")] = True


def text_features(part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words and word beginnings as (text number, feature) pairs; they may repeat."""
    ends = part.ends.copy()
    for _ in range(2):
        ends -= _MARK[part.data[ends - 1]] & (ends - part.starts > 1)
    rows = np.repeat(np.arange(len(part)), np.diff(part.first))
    spans = [part.spans(part.starts, ends)]
    spans += [part.spans(part.starts, np.minimum(part.starts + n, ends)) + np.uint64(n) for n in BEGINNINGS]
    found = np.concatenate(spans) >> np.uint64(20)
    return np.tile(rows, len(spans)), (found % np.uint64(FEATURES)).astype(np.int64)


def swap_terms(text: str, groups: Sequence[Sequence[str]] = IDENTITY_TERMS) -> str | None:
    """The text with every group's name swapped for the next one, or None if it names no group."""
    following = {a: b for names in groups for a, b in zip(names, [*names[1:], names[0]], strict=True)}
    swapped, count = re.subn(
        r"\b(" + "|".join(following) + r")\b", lambda m: following[m[0].lower()], text, flags=re.IGNORECASE
    )
    return swapped if count else None


@dataclass
class Examples:
    """The features present in each text: those of text ``i`` are ``features[bounds[i]:bounds[i + 1]]``."""

    features: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, rows: list[np.ndarray]) -> Examples:
        return cls(np.concatenate([np.zeros(0, np.int64), *rows]), np.cumsum([0, *map(len, rows)]))

    def sums(self, weights: np.ndarray) -> np.ndarray:
        total = np.concatenate(([0.0], np.cumsum(weights[self.features])))
        return total[self.bounds[1:]] - total[self.bounds[:-1]]

    def spread(self, values: np.ndarray) -> np.ndarray:
        """For each feature the sum of ``values`` over the texts that have it."""
        return np.bincount(self.features, np.repeat(values, np.diff(self.bounds)), FEATURES)

    def only(self, wanted: np.ndarray) -> Examples:
        kept = wanted[self.features]
        return Examples(self.features[kept], np.concatenate(([0], np.cumsum(kept)))[self.bounds])


def fit(
    texts: Examples, labels: np.ndarray, swapped: Examples, original: np.ndarray, swap_penalty: float = 10.0, steps: int = 300
) -> tuple[np.ndarray, float]:
    """Weights per feature and a bias.

    ``swapped`` holds counterfactual texts and ``original`` the number of the text each was made
    from. Features that tell the labels apart no better than chance get no weight.
    """
    toxic, n = labels.astype(float), max(len(labels), 1)
    share = toxic.mean() if len(labels) else 0.0
    if not 0 < share < 1:
        return np.zeros(FEATURES), -8.0 if not share else 8.0
    seen, hits = texts.spread(np.ones(len(toxic))), texts.spread(toxic)
    chance = np.abs(hits - seen * share) / np.sqrt(np.maximum(seen * share * (1 - share), 1e-9))
    wanted = (seen >= 2) & (seen < n) & (chance > 3)
    texts, swapped = texts.only(wanted), swapped.only(wanted)
    weights, bias = np.zeros(FEATURES), np.log(share / (1 - share))
    pace, momentum = np.zeros(FEATURES + 1), np.zeros(FEATURES + 1)
    for step in range(1, steps + 1):
        raw = texts.sums(weights) + bias
        error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - toxic) / n
        slope = texts.spread(error) + 1e-4 * weights
        if len(original):
            change = 2 * swap_penalty / len(original) * (swapped.sums(weights) + bias - raw[original])
            slope += swapped.spread(change) - texts.spread(np.bincount(original, change, len(raw)))
        slope = np.append(slope, error.sum())
        momentum = 0.9 * momentum + 0.1 * slope
        pace = 0.99 * pace + 0.01 * slope**2
        move = 0.05 * momentum / (1 - 0.9**step) / (np.sqrt(pace / (1 - 0.99**step)) + 1e-8)
        weights, bias = weights - move[:-1], bias - move[-1]
    return np.where(wanted, weights, 0), float(bias)


def train(labelled: DataFrame, sample: int = SAMPLE) -> tuple[np.ndarray, float]:
    """Learn from rows with ``doc_id``, ``text`` and ``toxic`` (1 or 0; null rows are left out).

    Learns from a seeded sample of about ``sample`` rows at most; only their hashed features
    reach the driver.
    """
    labelled = labelled.where("toxic in (0, 1)").select("doc_id", "text", F.col("toxic").cast("int").alias("toxic"))
    total = labelled.count()
    draw = F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1_000_000)) / 1_000_000
    drawn = labelled.where(draw < min(1.0, sample / max(total, 1)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            swapped = pa.array([swap_terms(t or "") for t in batch["text"].to_pylist()], pa.string())
            columns = [[f.astype(np.int32).tobytes() for f in _present(texts)] for texts in (batch["text"], swapped)]
            swaps = [f if s else None for f, s in zip(columns[1], swapped.is_valid().to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch["toxic"], pa.array(columns[0], pa.binary()), pa.array(swaps, pa.binary())], ["toxic", "own", "swapped"]
            )

    found = drawn.select("toxic", "text").mapInArrow(run, "toxic int, own binary, swapped binary").toArrow()
    own, swapped = ([None if f is None else np.frombuffer(f, np.int32) for f in found[c].to_pylist()] for c in ("own", "swapped"))
    original = np.array([i for i, f in enumerate(swapped) if f is not None], np.int64)
    return fit(Examples.of(own), found["toxic"].to_numpy(), Examples.of([swapped[i] for i in original]), original)


def _present(texts: pa.Array) -> Iterator[np.ndarray]:
    """The distinct features of each text."""
    for part in text_slices(texts):
        rows, features = text_features(part)
        cells = np.unique(rows * FEATURES + features)
        yield from np.split(cells % FEATURES, np.searchsorted(cells, np.arange(1, len(part)) * FEATURES))


def score(documents: DataFrame, weights: np.ndarray, bias: float) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: more likely toxic) of every whole text.

    Null and empty texts get the score of a text without any telling word.
    """
    used = np.flatnonzero(weights)
    values = weights[used]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(FEATURES)
        table[used] = values
        for batch in batches:
            raw = np.full(len(batch), bias)
            for part in text_slices(batch["text"]):
                rows, features = text_features(part)
                telling = table[features] != 0
                cells = np.unique(rows[telling] * FEATURES + features[telling])
                raw[part.row : part.row + len(part)] += np.bincount(cells // FEATURES, table[cells % FEATURES], len(part))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(1 / (1 + np.exp(-np.clip(raw, -30, 30))))], ["doc_id", "score"]
            )

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learned from three quarters of the labelled ones."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out()).select("doc_id", "toxic")
    weights, bias = train(documents.select("doc_id", "text").join(labels, "doc_id"))
    return score(documents, weights, bias).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )
