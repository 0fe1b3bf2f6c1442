"""Language identification by error-correcting output codes.

Every language gets a codeword of +1 and -1. One binary classifier per position, over hashed
byte n-grams of a text, predicts that bit. Decoding sums each language's loss over all bits,
weighted by how sure the classifiers are, and the language with the least loss wins. A small lead
over the second language marks the text as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wirelake.llm.grams import TextSlice, text_slices

UNDETERMINED = "und"
FEATURES = 2048
SAMPLE = 8_000
FITTED_TOGETHER = 1_000
_GRAM_STEPS = np.array([40503, 2654435761, 2246822519], np.uint32)


def gram_profile(part: TextSlice) -> np.ndarray:
    """One row per text: square roots of the shares of its hashed one- to three-byte n-grams."""
    data = part.data.astype(np.uint32)
    data += ((data >= 65) & (data <= 90)) * np.uint32(32)
    rows = np.repeat(np.arange(len(part)), np.diff(part.bounds))
    found = np.zeros((len(part), FEATURES), np.float32)
    grams = np.zeros(len(data), np.uint32)
    for size, step in enumerate(_GRAM_STEPS, 1):
        shifted = data[size - 1 :]
        grams = grams[: len(shifted)] + shifted * step
        inside = rows[: len(shifted)] == rows[size - 1 :]
        place = ((grams + np.uint32(size)) * np.uint32(2654435761)) >> np.uint32(32 - FEATURES.bit_length() + 1)
        cells = rows[: len(shifted)][inside] * FEATURES + place[inside]
        found += np.bincount(cells, minlength=found.size).reshape(found.shape)
    total = found.sum(axis=1, keepdims=True)
    return np.sqrt(found / np.maximum(total, 1))


def codewords(classes: int, draws: int = 500) -> np.ndarray:
    """A +1/-1 matrix with one row per class: of some seeded draws, the one whose rows differ most."""
    bits = 15 if classes <= 16 else int(np.ceil(8 * np.log2(classes)))
    random = np.random.default_rng(classes)
    best, most = None, -1
    for _ in range(draws):
        code = random.choice(np.array([-1, 1], np.int8), (classes, bits))
        code[:, np.abs(code.sum(axis=0)) == classes] = 0  # a constant bit tells nothing
        apart = bits if classes < 2 else min((code[i] != code[:i]).sum(axis=1).min() for i in range(1, classes))
        if apart > most:
            best, most = code, apart
    return best.astype(np.float32)


@dataclass
class LanguageModel:
    """Languages, their codewords, and the classifiers' weights (one column per bit, last row: bias)."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, profiles: np.ndarray, labels: list[str], penalty: float = 1e-4) -> LanguageModel:
        """Fit all bits at once by ridge regression on the codewords; every language weighs the same."""
        languages = sorted(set(labels))
        if not languages:
            return cls([], np.zeros((0, 1), np.float32), np.zeros((FEATURES + 1, 1), np.float32))
        code = codewords(len(languages))
        which = np.searchsorted(languages, labels)
        weight = (1 / np.bincount(which)[which] / len(languages)).astype(np.float32)
        gram = penalty * np.eye(profiles.shape[1] + 1)
        moments = np.zeros((profiles.shape[1] + 1, code.shape[1]))
        for at in range(0, len(profiles), FITTED_TOGETHER):  # so that only a few rows are held in full precision
            some = slice(at, at + FITTED_TOGETHER)
            x = np.ones((len(which[some]), profiles.shape[1] + 1), np.float32)
            x[:, :-1] = profiles[some]
            weighted = x.T * weight[some]
            gram += weighted @ x
            moments += weighted @ code[which[some]]
        return cls(languages, code, np.linalg.solve(gram, moments).astype(np.float32))

    def decode(self, profiles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest codeword for each text, and how sure that is (0 to 1)."""
        outputs = profiles @ self.weights[:-1] + self.weights[-1]
        loss = np.exp(-outputs[:, None, :] * self.code[None]).mean(axis=2)
        chances = np.exp(-4 * (loss - loss.min(axis=1, keepdims=True)))
        return loss.argmin(axis=1), 1 / chances.sum(axis=1)


def train(documents: DataFrame, sample: int = SAMPLE) -> LanguageModel:
    """Learn from rows with a ``text`` and a non-null ``lang``.

    Rows are a seeded sample of at most about ``sample`` in all, drawn evenly over the languages;
    only their profiles reach the driver. Texts without a letter are left out.
    """
    labelled = documents.where(F.col("lang").isNotNull()).select("doc_id", F.col("lang").cast("string"), "text")
    counts = {row["lang"]: row["n"] for row in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    each = sample / max(len(counts), 1)
    if not counts:
        return LanguageModel.fit(np.zeros((0, FEATURES), np.float32), [])
    shares = F.create_map(*(F.lit(v) for lang, n in counts.items() for v in (lang, min(1.0, each / n))))
    draw = F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1_000_000)) / 1_000_000
    drawn = labelled.where((draw < shares[F.col("lang")]) & has_letter("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [p.astype(np.float16).tobytes() for part in text_slices(batch["text"]) for p in gram_profile(part)]
            yield pa.RecordBatch.from_arrays([batch["lang"], pa.array(rows, pa.binary())], ["lang", "profile"])

    found = drawn.select("lang", "text").mapInArrow(run, "lang string, profile binary").toArrow()
    profiles = np.frombuffer(found["profile"].combine_chunks().buffers()[2] or b"", np.float16).reshape(-1, FEATURES)
    return LanguageModel.fit(profiles, found["lang"].to_pylist())


def has_letter(text: str) -> Column:
    return F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))


def predict(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """The language of every whole text: ``doc_id``, ``lang_pred`` and ``score`` (0 to 1).

    A text that is null or has no letter, or any text when no language was learned, is ``und``
    with score 0. A score near 0.5 or below means that another language is as likely.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, UNDETERMINED], object)
        for batch in batches:
            best, score = np.zeros(len(batch), np.int64), np.zeros(len(batch))
            if model.languages:
                for part in text_slices(batch["text"]):
                    rows = slice(part.row, part.row + len(part))
                    best[rows], score[rows] = model.decode(gram_profile(part))
            unknown = ~batch["readable"].to_numpy(zero_copy_only=False) | (not model.languages)
            best[unknown], score[unknown] = len(model.languages), 0
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(names[best], pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"]
            )

    texts = documents.select("doc_id", "text", has_letter("text").alias("readable"))
    return texts.mapInArrow(run, "doc_id long, lang_pred string, score double")


def in_a_known_language(documents: DataFrame, model: LanguageModel, least: float = 0.35) -> DataFrame:
    """The documents whose language can be told: those with a letter and a score of at least ``least``.

    All columns stay as they are. If no language was learned, every document with a letter stays.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = np.ones(len(batch), bool)
            for part in text_slices(batch["text"]) if model.languages else ():
                kept[part.row : part.row + len(part)] = model.decode(gram_profile(part))[1] >= least
            yield batch.filter(pa.array(kept))

    return documents.where(has_letter("text")).mapInArrow(run, documents.schema)


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training, by a checksum of its id: about a quarter are."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, learned from three quarters of the labelled ones."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = train(documents.where(~held_out()))
    return predict(documents, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
