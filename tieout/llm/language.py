"""Language identification using a string kernel and kernel ridge regression.

Texts are compared with a blended spectrum kernel: the number of distinct character n-grams they
share, up to a maximum length, normalized so that self-similarity is 1. Using the Nystrom
approximation, each text is represented by its kernel values against a small set of landmark
passages. A one-vs-rest ridge regression is fitted on these features for each language.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    length,
    lit,
    make_valid_utf8,
    pmod,
    substring,
    when,
    xxhash64,
)

from tieout.llm.arrays import (
    GOLDEN_RATIO_64,
    changes,
    lengths_to_offsets,
    lengths_to_parent_indices,
    find_runs,
)
from tieout.llm.documents import pack_rows, apply_text_udf, unpack_rows
from tieout.llm.texts import Texts, iter_text_chunks, to_struct_array
from tieout.sources.workspace import ScratchSpace

UNDETERMINED = "und"

# A batch holds 64 texts, so a text's index can be packed into the low bits of an n-gram hash.
_BATCH_BITS = 6
_BATCH_SIZE = 1 << _BATCH_BITS
_NGRAMS_PER_PRODUCT = 1 << 13


@dataclass(frozen=True)
class TrainingSettings:
    """Training sample limits and model hyperparameters.

    Attributes:
        max_examples: Maximum number of training examples, split evenly across languages.
        n_landmarks: Maximum number of landmarks, split evenly across languages. Must be at least
            the number of languages.
        landmark_chars: Maximum length of a landmark, which is a passage from one example. This
            limits the broadcast model to ``n_landmarks * landmark_chars * max_ngram`` rows.
        max_ngram: Maximum n-gram length, in characters.
        ridge: Regularization strength.
    """

    max_examples: int = 20_000
    n_landmarks: int = 256
    landmark_chars: int = 2_000
    max_ngram: int = 4
    ridge: float = 1.0

    def __post_init__(self) -> None:
        if not 1 <= self.n_landmarks <= self.max_examples:
            raise ValueError(
                "need at least one landmark, and no more landmarks than examples"
            )


class Landmarks(NamedTuple):
    """An inverted index of the n-grams in the landmark passages.

    Attributes:
        ngrams: The sorted, distinct n-gram hashes.
        holders: For each n-gram, a bitset of the landmarks that contain it.
        norms: The square root of each landmark's distinct n-gram count.
    """

    ngrams: np.ndarray
    holders: np.ndarray
    norms: np.ndarray
    max_ngram: int

    @classmethod
    def of(cls, passages: Texts, max_ngram: int) -> Landmarks:
        """Build the index from ``passages``, each of which must be non-empty."""
        batches = list(_extract_ngram_batches(passages, max_ngram))
        landmark_indices = np.concatenate(
            [
                text_indices + i * _BATCH_SIZE
                for i, (_, text_indices, _) in enumerate(batches)
            ]
        )
        ngrams, ngram_indices = np.unique(
            np.concatenate([batch[0] for batch in batches]), return_inverse=True
        )
        bitsets = np.zeros((len(ngrams), -(-len(passages) // 8)), np.uint8)
        np.bitwise_or.at(
            bitsets,
            (ngram_indices, landmark_indices // 8),
            (128 >> landmark_indices % 8).astype(np.uint8),
        )
        return cls(ngrams, bitsets, np.sqrt(np.bincount(landmark_indices)), max_ngram)

    def kernels(self, texts: Texts) -> Iterator[np.ndarray]:
        """Yield the text-by-landmark kernel matrix for each batch of texts."""
        for ngrams, text_indices, n_texts in _extract_ngram_batches(
            texts, self.max_ngram
        ):
            norms = np.sqrt(np.maximum(np.bincount(text_indices, minlength=n_texts), 1))
            yield self._count_shared(ngrams, text_indices, n_texts) / np.outer(
                norms, self.norms
            )

    def _count_shared(
        self, ngrams: np.ndarray, text_indices: np.ndarray, n_texts: int
    ) -> np.ndarray:
        """Count shared n-grams per text and landmark by multiplying presence matrices in blocks."""
        run_starts, counts = find_runs(changes(ngrams))
        ngram_indices = np.searchsorted(self.ngrams, ngrams[run_starts])
        is_shared = self.ngrams.take(ngram_indices, mode="clip") == ngrams[run_starts]
        ngram_indices = ngram_indices[is_shared]
        text_indices = text_indices[np.repeat(is_shared, counts)]
        counts = counts[is_shared]
        offsets = lengths_to_offsets(counts)
        shared_counts = np.zeros((n_texts, len(self.norms)))
        for start in range(0, len(ngram_indices), _NGRAMS_PER_PRODUCT):
            end = min(start + _NGRAMS_PER_PRODUCT, len(ngram_indices))
            text_presence = np.zeros((end - start, n_texts), np.float32)
            text_presence[
                lengths_to_parent_indices(counts[start:end]),
                text_indices[offsets[start] : offsets[end]],
            ] = 1
            landmark_presence = np.unpackbits(
                self.holders[ngram_indices[start:end]], axis=1, count=len(self.norms)
            )
            shared_counts += text_presence.T @ landmark_presence.astype(np.float32)
        return shared_counts


class LanguageModel(NamedTuple):
    """A trained language classifier: labels, landmarks and landmark-by-language coefficients."""

    languages: list[str]
    landmarks: Landmarks | None = None
    coefficients: np.ndarray | None = None


def train_language_model(
    labelled_df: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> LanguageModel:
    """Train a language classifier using only the ``text`` and ``lang`` columns of ``labelled_df``.

    Rows with a null language or no letters are dropped, and the rest are deduplicated. Whole texts
    are sampled by hash, so the sample is deterministic. If there are no valid examples, the
    returned model has no languages.
    """
    valid_df = labelled_df.filter(col("lang").isNotNull() & _has_letter()).select(
        col("lang").cast("string"),
        _valid_text().alias("text"),
        xxhash64("text").alias("draw"),
    )
    scratch = ScratchSpace(labelled_df.sparkSession, "languages")
    text_hashes = scratch.table("draws", valid_df.drop("text"))
    language_rows = text_hashes.select("lang").distinct().take(settings.n_landmarks + 1)
    languages = sorted(row.lang for row in language_rows)
    if len(languages) > settings.n_landmarks:
        raise ValueError(
            f"more than {settings.n_landmarks} languages: raise n_landmarks"
        )
    if not languages:
        return LanguageModel([])

    sampled_keys = _sample_per_language(
        text_hashes, settings.max_examples // len(languages)
    )
    examples = valid_df.join(broadcast(sampled_keys), ["lang", "draw"], "left_semi")
    examples = scratch.table("examples", examples.dropDuplicates(["lang", "draw"]))
    passages = _select_landmark_passages(
        examples, settings.n_landmarks // len(languages), settings
    )
    landmarks = Landmarks.of(passages, settings.max_ngram)
    gram_matrix, moments = _build_normal_equations(examples, landmarks, languages)
    scratch.discard("draws", "examples")

    penalty = settings.ridge * np.concatenate(list(landmarks.kernels(passages)))
    coefficients = np.linalg.lstsq(gram_matrix + penalty, moments, rcond=1e-10)[0]
    return LanguageModel(languages, landmarks, coefficients)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to ``docs``, based only on each document's full ``text``.

    The prediction is the language with the highest regression output, with ties going to the first
    in model order. The score is that output clipped to [0, 1]. Null texts and texts without letters
    get ``und`` and 0, as do all texts if the model has no languages. Duplicate rows get the same
    result.
    """
    if not model.languages:
        return docs.withColumns({"lang_pred": lit(UNDETERMINED), "score": lit(0.0)})
    broadcast_landmarks = docs.sparkSession.sparkContext.broadcast(
        tuple(model.landmarks)
    )
    languages = model.languages
    coefficients = model.coefficients

    def predict(texts: Texts) -> pa.StructArray:
        kernels = Landmarks(*broadcast_landmarks.value).kernels(texts)
        scores = np.concatenate([kernel @ coefficients for kernel in kernels])
        predicted_languages = pa.array(languages).take(scores.argmax(axis=1))
        return to_struct_array(
            lang=predicted_languages, score=scores.max(axis=1).clip(0, 1).round(6)
        )

    prediction = apply_text_udf(predict, "lang string, score double", _valid_text())
    has_letter = col("has_letter")
    return unpack_rows(
        pack_rows(docs, best=prediction, has_letter=_has_letter()),
        lang_pred=when(has_letter, col("best.lang")).otherwise(UNDETERMINED),
        score=when(has_letter, col("best.score")).otherwise(0.0),
    )


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _valid_text() -> Column:
    return make_valid_utf8("text")


def _extract_ngram_batches(
    texts: Texts, max_ngram: int
) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Yield the n-gram hashes, their text indices and the number of texts for each batch.

    The (hash, text index) pairs are distinct and sorted. Texts are lowercased and padded with a
    space at each end, so the first and last words also have both word boundaries.
    """
    lowercased = pc.utf8_lower(texts.to_arrow().cast(pa.string()))
    for start in range(0, len(texts), _BATCH_SIZE):
        batch = [
            f" {text} " for text in lowercased[start : start + _BATCH_SIZE].to_pylist()
        ]
        code_points = np.frombuffer("".join(batch).encode("utf-32-le"), "<u4")
        text_indices = lengths_to_parent_indices(
            np.array(list(map(len, batch)))
        ).astype(np.uint8)
        hashes = np.ones(len(code_points) + 1, np.uint64)
        pairs = []
        for n in range(min(max_ngram, len(code_points))):
            hashes = (hashes[:-1] + code_points[n:]) * np.uint64(GOLDEN_RATIO_64)
            start_text_indices = text_indices[: len(hashes)]
            sorted_pairs = np.sort(
                (hashes << _BATCH_BITS | start_text_indices)[
                    start_text_indices == text_indices[n:]
                ]
            )
            pairs.append(sorted_pairs[changes(sorted_pairs)])
        pairs = np.sort(np.concatenate(pairs))
        yield pairs >> _BATCH_BITS, (pairs & (_BATCH_SIZE - 1)).view(np.int64), len(
            batch
        )


def _sample_per_language(df: DataFrame, max_per_language: int) -> DataFrame:
    """Sample each language by taking the minimum ``draw`` in each of ``max_per_language`` buckets.

    Unlike ranking within each language, this allows map-side aggregation before the shuffle.
    """
    bucket = pmod(xxhash64("draw", lit(max_per_language)), lit(max_per_language))
    return (
        df.groupBy("lang", bucket)
        .agg(F.min("draw").alias("draw"))
        .select("lang", "draw")
    )


def _select_landmark_passages(
    examples: DataFrame, max_per_language: int, settings: TrainingSettings
) -> Texts:
    """Sample examples and extract one landmark passage from each, at a hash-derived offset."""
    n_starts = greatest(length("text") - settings.landmark_chars + 1, lit(1))
    start = (pmod("draw", n_starts) + 1).cast("int")
    sampled_df = examples.join(
        broadcast(_sample_per_language(examples, max_per_language)), ["lang", "draw"]
    )
    passages = sampled_df.select(
        substring("text", start, settings.landmark_chars)
    ).toArrow()
    return Texts.of(passages[0].sort())


def _build_normal_equations(
    examples: DataFrame, landmarks: Landmarks, languages: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``K'K`` and ``K'Y`` over all examples, for kernel ``K`` and one-hot labels ``Y``."""
    broadcast_landmarks = examples.sparkSession.sparkContext.broadcast(tuple(landmarks))
    n_landmarks = len(landmarks.norms)
    shape = (n_landmarks, n_landmarks + len(languages))

    def compute_partial_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch, texts in iter_text_chunks(batches):
            kernel = np.concatenate(
                list(Landmarks(*broadcast_landmarks.value).kernels(texts))
            )
            labels = pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
            sums += kernel.T @ np.hstack([kernel, np.eye(len(languages))[labels]])
        yield pa.record_batch({"cell": np.arange(sums.size), "value": sums.ravel()})

    partial_sums = examples.mapInArrow(compute_partial_sums, "cell long, value double")
    totals = (
        partial_sums.groupBy("cell")
        .sum("value")
        .toArrow()
        .sort_by("cell")[1]
        .to_numpy()
    )
    broadcast_landmarks.destroy()
    return tuple(np.hsplit(totals.reshape(shape), [n_landmarks]))
