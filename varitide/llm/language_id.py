"""Language identification using averaged hashed subword embeddings and a linear softmax layer.

Executors convert a bounded sample of labelled texts into fixed-size examples, on which the model is
trained by stochastic gradient descent. Prediction reads each text in full and needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, arrow_udf, col, lit, xxhash64

from varitide.functions.hashing import splitmix64
from varitide.llm.arrays import iter_chunks, lengths_to_offsets, lengths_to_segment_ids
from varitide.llm.documents import valid_utf8_text
from varitide.llm.words import LETTERS, tokenize_normalized

UNDETERMINED = "und"
MAX_LANGUAGES = 256
# The first buckets are reserved for single characters; longer subwords are hashed into the rest.
_CHARACTER_BUCKETS, _BUCKETS = 2**16, 2**17
_MAX_SUBWORD_LENGTH = 4
_DIMENSIONS = 16
_EPOCHS = 4
_BATCH = 32
_LEARNING_RATE = 0.4
_MIN_TRAINING_STEPS = 2000
_EXCERPTS_PER_TEXT, _SUBWORDS_PER_EXCERPT = 4, 64
_CALIBRATION_SHARE = 0.2
_SAMPLING_HASH_RANGE = 2**62
_PREDICTION_SCHEMA = "language string, score double, rejected boolean"


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier.

    Attributes:
        weights: Product of the embeddings and the softmax layer, indexed by language and bucket.
            Averaging these gives the same logits as averaging the embeddings first, but is much
            cheaper.
        alphabet: Mask of the single characters seen in the training texts.
        sharpness, growth: The logits of ``n`` subwords are scaled by ``sharpness * n ** growth``,
            since a mean over more subwords is more reliable.
        threshold: Minimum calibrated probability for a prediction to be accepted.
    """

    languages: tuple[str, ...]
    weights: np.ndarray
    log_priors: np.ndarray
    alphabet: np.ndarray
    sharpness: float = 1.0
    growth: float = 0.0
    threshold: float = 0.5

    def predict(self, text: Column) -> Column:
        """Return a struct of ``language``, ``score`` and ``rejected``; see `identify_languages`."""

        def classify(texts: pa.Array) -> pa.Array:
            chunks = iter_chunks([pa.record_batch({"text": texts})], "text")
            return pa.concat_arrays([self._classify(chunk["text"]) for chunk in chunks])

        return arrow_udf(classify, _PREDICTION_SCHEMA)(text)

    def _classify(self, texts: pa.Array) -> pa.StructArray:
        words = tokenize_normalized(texts, LETTERS)
        buckets, word_ids = _hash_subwords(words.vocabulary)
        text_ids = lengths_to_segment_ids(np.diff(words.offsets))

        def sum_per_text(bucket_values: np.ndarray) -> np.ndarray:
            word_sums = np.bincount(
                word_ids, bucket_values[buckets], len(words.vocabulary)
            )
            return np.bincount(text_ids, word_sums[words.ids], len(texts))

        subword_counts = np.maximum(sum_per_text(np.ones(_BUCKETS)), 1)[:, None]
        logits = (
            np.stack([sum_per_text(row) for row in self.weights], axis=1)
            / subword_counts
        )
        probs = _softmax(
            logits * self.sharpness * subword_counts**self.growth + self.log_priors
        )
        known_minus_unknown = np.zeros(_BUCKETS)
        known_minus_unknown[:_CHARACTER_BUCKETS] = np.where(self.alphabet, 1, -1)
        has_letter = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
            zero_copy_only=False
        )
        labels = np.where(
            has_letter, np.take(self.languages, probs.argmax(axis=1)), UNDETERMINED
        )
        scores = np.where(labels == UNDETERMINED, 0.0, probs.max(axis=1))
        rejected = (scores < self.threshold) | (sum_per_text(known_minus_unknown) <= 0)
        return pa.StructArray.from_arrays(
            [labels, scores, rejected], ["language", "score", "rejected"]
        )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id``, predicted ``language``, ``score`` and ``rejected`` flag.

    The score is a calibrated probability. A text is rejected if its score is below the model's
    threshold, or if most of its letters were not seen in training. Text that is null, empty or has
    no letters is labelled ``und`` with score 0 and rejected. Predictions depend only on the text,
    which is never truncated, so duplicate rows get the same result regardless of ids or extra
    columns. Ties between languages are broken in code point order. Empty input returns no rows.
    """
    predictions = docs.select(
        "doc_id", model.predict(valid_utf8_text()).alias("prediction")
    )
    return predictions.select("doc_id", "prediction.*")


def drop_rejected(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return the rows accepted by `identify_languages`, with all input columns."""
    return docs.filter(~model.predict(valid_utf8_text())["rejected"])


def fit_language_model(
    labelled_docs: DataFrame, sample_size: int = 8000, precision: float = 0.98
) -> LanguageModel:
    """Train a classifier on ``text`` and ``lang``, skipping rows with no label or no letters.

    If no valid rows remain, the model predicts only ``und`` and rejects every text.

    Args:
        sample_size: Maximum number of distinct texts to sample, split evenly across languages.
            Sampling is hash-based, so the model doesn't depend on partitioning.
        precision: Target precision of accepted predictions, used to set the threshold. It is
            measured on excerpts of held-out texts, as short as a single word.
    """
    valid_docs = labelled_docs.select("lang", valid_utf8_text().alias("text"))
    valid_docs = valid_docs.filter(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    )
    valid_docs = valid_docs.withColumn(
        "lot", xxhash64("text", "lang").bitwiseAND(_SAMPLING_HASH_RANGE - 1)
    )
    language_stats = (
        valid_docs.groupBy("lang")
        .agg(F.count("*"), F.min("lot"))
        .take(MAX_LANGUAGES + 1)
    )
    counts = {language: count for language, count, _ in sorted(language_stats)}
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(
            f"there are more than {MAX_LANGUAGES} different language labels"
        )
    alphabet = np.zeros(_CHARACTER_BUCKETS, bool)
    if not counts:
        return LanguageModel(
            (UNDETERMINED,), np.zeros((1, _BUCKETS)), np.zeros(1), alphabet
        )

    # Stratify the sample by language. Each cutoff admits at least the text with the lowest hash.
    hash_cutoffs = {
        language: max(
            min_hash,
            int(_SAMPLING_HASH_RANGE * min(sample_size / len(counts) / count, 1)),
        )
        for language, count, min_hash in sorted(language_stats)
    }
    subwords, lengths, labels = _sample_examples(valid_docs, hash_cutoffs, sample_size)
    alphabet[subwords[subwords < _CHARACTER_BUCKETS]] = True
    n_holdout = _EXCERPTS_PER_TEXT * int(
        _CALIBRATION_SHARE * len(labels) / _EXCERPTS_PER_TEXT
    )
    weights = _descend(subwords[n_holdout:], labels[n_holdout:], len(counts))
    logits = np.stack(
        [row[subwords[:n_holdout]].mean(axis=1) for row in weights], axis=1
    )
    calibration = _calibrate(logits, lengths[:n_holdout], labels[:n_holdout], precision)
    # Correct the class priors: the sample is balanced but the corpus is not.
    sample_counts = np.maximum(np.bincount(labels, minlength=len(counts)), 1)
    log_priors = np.log(np.array(list(counts.values())) / sample_counts)
    return LanguageModel(tuple(counts), weights, log_priors, alphabet, *calibration)


def _hash_subwords(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and word id of every subword.

    Multi-character subwords include the padding spaces around a word.
    """
    padded = "".join(f" {word} " for word in vocabulary.to_numpy(zero_copy_only=False))
    code_points = np.frombuffer(padded.encode("utf-32-le"), np.uint32).astype(np.uint64)
    char_word_ids = lengths_to_segment_ids(pc.utf8_length(vocabulary).to_numpy() + 2)
    is_letter = code_points != ord(" ")
    buckets = [code_points[is_letter] % _CHARACTER_BUCKETS]
    word_ids = [char_word_ids[is_letter]]
    hashes = splitmix64(code_points, 0)
    for offset in range(1, _MAX_SUBWORD_LENGTH):
        hashes = splitmix64(hashes[:-1] + code_points[offset:], offset)
        same_word = char_word_ids[:-offset] == char_word_ids[offset:]
        buckets.append(
            _CHARACTER_BUCKETS
            + (hashes[same_word] & (_BUCKETS - _CHARACTER_BUCKETS - 1))
        )
        word_ids.append(char_word_ids[offset:][same_word])
    return np.concatenate(buckets).view(np.int64), np.concatenate(word_ids)


def _sample_examples(
    valid_docs: DataFrame, hash_cutoffs: dict[str, int], sample_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sampled subwords, subword count and label of each excerpt, grouped by text."""
    label = array_position(lit(list(hash_cutoffs)), col("lang")) - 1
    sampled_docs = valid_docs.filter(
        col("lot") <= lit(list(hash_cutoffs.values()))[label]
    )
    schema = "lot long, label long, lengths array<long>, subwords array<int>"
    examples = (
        sampled_docs.select("lot", label.alias("label"), "text")
        .mapInArrow(_sample_excerpts, schema)
        .dropDuplicates(["lot"])
        .orderBy(xxhash64("lot"))
        .limit(sample_size)
        .toArrow()
    )
    return (
        pc.list_flatten(examples["subwords"])
        .to_numpy()
        .reshape(-1, _SUBWORDS_PER_EXCERPT),
        pc.list_flatten(examples["lengths"]).to_numpy(),
        np.repeat(examples["label"].to_numpy(), _EXCERPTS_PER_TEXT),
    )


def _sample_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sample excerpts ranging from one word to the full text, then sample subwords from each."""
    for chunk in iter_chunks(batches, "text"):
        words = tokenize_normalized(chunk["text"], LETTERS)
        buckets, word_ids = _hash_subwords(words.vocabulary)
        buckets = buckets[np.argsort(word_ids, kind="stable")]
        subword_counts = np.bincount(word_ids)
        vocab_offsets = lengths_to_offsets(subword_counts)
        lengths = []
        subwords = []
        for sample_hash, (start, stop) in zip(
            chunk["lot"].to_pylist(), pairwise(words.offsets)
        ):
            rng = np.random.default_rng(sample_hash)
            for _ in range(_EXCERPTS_PER_TEXT if stop > start else 0):
                n_words = round((stop - start) ** rng.random())
                excerpt = words.ids[rng.integers(start, stop - n_words + 1) :][:n_words]
                excerpt_offsets = lengths_to_offsets(subword_counts[excerpt])
                subword_idx = rng.integers(
                    excerpt_offsets[-1], size=_SUBWORDS_PER_EXCERPT
                )
                word_idx = (
                    np.searchsorted(excerpt_offsets, subword_idx, side="right") - 1
                )
                subwords.append(
                    buckets[
                        vocab_offsets[excerpt[word_idx]]
                        + subword_idx
                        - excerpt_offsets[word_idx]
                    ]
                )
                lengths.append(excerpt_offsets[-1])
        if n_texts := len(lengths) // _EXCERPTS_PER_TEXT:
            examples = chunk.drop_columns("text").filter(np.diff(words.offsets) > 0)
            examples = examples.append_column(
                "lengths", list(np.reshape(lengths, (n_texts, -1)))
            )
            yield examples.append_column(
                "subwords", list(np.int32(subwords).reshape(n_texts, -1))
            )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _descend(subwords: np.ndarray, labels: np.ndarray, n_languages: int) -> np.ndarray:
    """Train the embeddings and softmax layer with mini-batch SGD, and return their product."""
    rng = np.random.default_rng(0)
    # Initialise to zero so that subwords unseen in training contribute nothing.
    embeddings = np.zeros((_BUCKETS, _DIMENSIONS), np.float32)
    output_layer = rng.normal(size=(_DIMENSIONS, n_languages)).astype(np.float32)
    epochs = max(_EPOCHS, _MIN_TRAINING_STEPS * _BATCH // len(labels))
    order = np.concatenate([rng.permutation(len(labels)) for _ in range(epochs)])
    for start in range(0, len(order), _BATCH):
        batch = order[start : start + _BATCH]
        learning_rate = _LEARNING_RATE * (1 - start / len(order))
        hidden = embeddings[subwords[batch]].mean(axis=1)
        logit_grads = _softmax(hidden @ output_layer)
        logit_grads[np.arange(len(batch)), labels[batch]] -= 1
        update = logit_grads @ output_layer.T * (-learning_rate / _SUBWORDS_PER_EXCERPT)
        flat_idx = subwords[batch][:, :, None] * _DIMENSIONS + np.arange(_DIMENSIONS)
        np.add.at(
            embeddings.ravel(),
            flat_idx.ravel(),
            np.tile(update, _SUBWORDS_PER_EXCERPT).ravel(),
        )
        output_layer -= learning_rate * hidden.T @ logit_grads / len(batch)
    return np.ascontiguousarray((embeddings @ output_layer).T)


def _calibrate(
    logits: np.ndarray, lengths: np.ndarray, labels: np.ndarray, precision: float
) -> tuple[float, ...]:
    """Fit sharpness and growth by log loss, then find the lowest threshold meeting `precision`."""
    if not len(labels):
        return ()

    def predict_probs(scaling: tuple[float, float]) -> np.ndarray:
        return _softmax(logits * scaling[0] * lengths[:, None] ** scaling[1])

    def log_loss(scaling: tuple[float, float]) -> float:
        return -np.log(
            predict_probs(scaling)[np.arange(len(labels)), labels] + 1e-6
        ).mean()

    best_scaling = min(
        product(np.geomspace(1 / 16, 16, 17), np.linspace(0, 0.75, 7)), key=log_loss
    )
    probs = predict_probs(best_scaling)
    order = np.argsort(-probs.max(axis=1))
    cumulative_correct = np.cumsum(probs.argmax(axis=1)[order] == labels[order])
    valid_cutoffs = np.flatnonzero(
        cumulative_correct >= precision * np.arange(1, len(order) + 1)
    )
    rejected_scores = probs.max(axis=1)[order][valid_cutoffs.max(initial=-1) + 1 :]
    return *map(float, best_scaling), float(rejected_scores.max(initial=0.5))
