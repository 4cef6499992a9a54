"""Language identification with a linear softmax over averaged hashed subword embeddings (Joulin et al., 2017).

The model is trained by stochastic gradient descent on a bounded sample. A held-out fold of that sample is used to
calibrate the scores and to set the threshold below which a prediction is rejected.

A softmax can be overconfident on an unseen language, so a text is also rejected if too few of its subwords are common
in any known language. This vocabulary coverage threshold is calibrated by leaving out one language at a time.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.llm.arrays import (
    group_sums,
    counts_to_offsets,
    concat_ranges,
    release_memory,
    row_slices,
    to_utf8_buffer,
)
from tallymill.llm.frames import (
    Columns,
    to_valid_utf8,
    training_sample,
    with_computed_columns,
)

UNDETERMINED = "und"
BUCKET_BITS = 18
DIMENSIONS = 16
# Subwords are byte n-grams, from length 2 up to this length, of a lower-cased word padded with a space at each end.
MAX_SUBWORD_LENGTH = 4
# Training excerpt lengths in characters. Short excerpts let the model learn its uncertainty on short texts.
EXCERPT_LENGTHS = (8, 20, 50, 120, 300)
CALIBRATION_FOLDS = 5
TRAINING_SLICE_BYTES = 1 << 16
EPOCHS, BATCH_SIZE, LEARNING_RATE = 3, 32, 0.5
# A language's vocabulary consists of its most frequent subwords, which together cover this fraction of its text.
VOCABULARY_COVERAGE = 0.97
# In-vocabulary subwords added to every text's count, so that a short text is not rejected by chance.
COVERAGE_PSEUDOCOUNT = 10
# Target rejection rate for unknown-language excerpts, subject to a maximum rejection rate for known-language ones.
UNKNOWN_REJECTED, KNOWN_REJECTED = 0.95, 0.002


def hash_subwords(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of the subwords starting at each byte, and each text's offset. Bucket 0 is no subword."""
    data, offsets = to_utf8_buffer(
        pc.utf8_lower(pc.binary_join_element_wise("", texts.cast(pa.string()), "", " "))
    )
    is_letter = np.pad(
        (data >= 128) | (data - np.uint8(ord("a")) < 26), (0, MAX_SUBWORD_LENGTH)
    )
    symbols = np.where(is_letter, np.pad(data, (0, MAX_SUBWORD_LENGTH)), 32).astype(
        np.uint32
    )
    n_bytes = len(data)
    buckets = np.empty((n_bytes, MAX_SUBWORD_LENGTH - 1), np.int32)
    packed = symbols[:n_bytes]
    inside_word = is_letter[:n_bytes] | is_letter[1 : n_bytes + 1]
    for shift in range(1, MAX_SUBWORD_LENGTH):
        packed = packed << 8 | symbols[shift : n_bytes + shift]
        buckets[:, shift - 1] = (
            (packed * np.uint32(0x9E3779B1) >> (32 - BUCKET_BITS)) + 1
        ) * inside_word
        inside_word = inside_word & is_letter[shift : n_bytes + shift]
    return buckets, offsets


def _subword_means(
    table: Iterable[np.ndarray], texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean of each row of ``table`` over each text's subwords, and each text's subword count."""
    buckets, offsets = hash_subwords(texts)
    buckets, offsets = buckets.ravel().astype(np.intp), offsets * buckets.shape[1]
    counts = group_sums(buckets > 0, offsets, np.int64)
    sums = np.column_stack([group_sums(row.take(buckets), offsets) for row in table])
    return sums / np.maximum(counts, 1)[:, None], counts


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _apply_temperature_scaling(
    logits: np.ndarray, counts: np.ndarray, scale: float, power: float
) -> np.ndarray:
    """Convert logits to probabilities with a temperature that decreases as the subword count grows."""
    return _softmax(logits * (scale * counts**power)[:, None])


def _smoothed_coverage(coverage: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return (coverage * counts + COVERAGE_PSEUDOCOUNT) / (counts + COVERAGE_PSEUDOCOUNT)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. Both layers are linear, so ``table`` holds their product: a logit per language and bucket.

    ``familiar`` is the vocabulary mask: 1 for buckets that are common in at least one language.
    """

    languages: tuple[str, ...]
    table: np.ndarray
    familiar: np.ndarray
    min_familiarity: float = 0.0
    scale: float = 1.0
    power: float = 0.0
    threshold: float = 0.5

    def predict(self, texts: pa.Array) -> Columns:
        """Compute the columns that ``identify_language`` adds."""
        best_index = np.zeros(len(texts), int)
        score = np.zeros(len(texts))
        is_low_coverage = False
        if self.languages:
            has_letters = (
                pc.match_substring_regex(texts, r"\pL")
                .fill_null(False)
                .to_numpy(zero_copy_only=False)
            )
            means, counts = _subword_means([*self.table, self.familiar], texts)
            probabilities = _apply_temperature_scaling(
                means[:, :-1], counts, self.scale, self.power
            )
            is_low_coverage = (
                _smoothed_coverage(means[:, -1], counts) < self.min_familiarity
            )
            best_index = (probabilities.argmax(axis=1) + 1) * has_letters
            score = probabilities.max(axis=1) * has_letters
        predictions = pa.array([UNDETERMINED, *self.languages]).take(best_index)
        return {
            "lang_pred": predictions,
            "score": score,
            "rejected": (score <= self.threshold) | is_low_coverage,
        }


def _collect_subword_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return all subword buckets and each text's subword count. Works in small slices to limit driver memory use."""
    bucket_chunks, count_chunks = [], []
    for buckets, offsets in (
        hash_subwords(texts[rows]) for rows in row_slices(texts, TRAINING_SLICE_BYTES)
    ):
        bucket_chunks.append(buckets[buckets > 0])
        count_chunks.append(
            group_sums(buckets.ravel() > 0, offsets * buckets.shape[1], np.int64)
        )
    return np.concatenate(bucket_chunks), np.concatenate(count_chunks)


def _fit_sgd(
    texts: pa.Array, labels: np.ndarray, n_classes: int, seed: int
) -> np.ndarray:
    """Fit embeddings and softmax weights with mini-batch SGD, and return their product."""
    buckets, counts = _collect_subword_buckets(texts)
    starts = counts_to_offsets(counts)[:-1]
    rng = np.random.default_rng(seed)
    # Unseen subwords keep a zero embedding, which pushes text in an unknown script towards uniform probabilities.
    embeddings = np.zeros(((1 << BUCKET_BITS) + 1, DIMENSIONS), np.float32)
    weights = rng.normal(0, 1, (DIMENSIONS, n_classes)).astype(np.float32)
    order = np.concatenate(
        [rng.permutation(np.flatnonzero(counts)) for _ in range(EPOCHS)]
    )
    for batch_start in range(0, len(order), BATCH_SIZE):
        batch = order[batch_start : batch_start + BATCH_SIZE]
        learning_rate = LEARNING_RATE * (1 - batch_start / len(order))
        active_buckets, column_indices = np.unique(
            buckets[concat_ranges(starts[batch], counts[batch])], return_inverse=True
        )
        flat_indices = (
            np.repeat(np.arange(len(batch)) * len(active_buckets), counts[batch])
            + column_indices
        )
        frequencies = (
            np.bincount(
                flat_indices, minlength=len(batch) * len(active_buckets)
            ).reshape(len(batch), -1)
            / counts[batch, None]
        )
        frequencies = frequencies.astype(np.float32)
        hidden = frequencies @ embeddings[active_buckets]
        error = _softmax(hidden @ weights)
        error[np.arange(len(batch)), labels[batch]] -= 1
        embeddings[active_buckets] -= (
            learning_rate * frequencies.T @ (error @ weights.T)
        )
        weights -= learning_rate / BATCH_SIZE * hidden.T @ error
    return np.ascontiguousarray((embeddings @ weights).T)


def _fit_calibration(
    table: np.ndarray, texts: pa.Array, labels: np.ndarray, precision: float
) -> tuple[float, float, float]:
    """Return the maximum-likelihood scale and power, and the score threshold that achieves ``precision``."""
    logits, counts = _subword_means(table, texts)

    def log_loss(params: tuple[float, float]) -> float:
        return -np.log(
            _apply_temperature_scaling(logits, counts, *params)[
                np.arange(len(labels)), labels
            ]
            + 1e-9
        ).sum()

    param_grid = [
        (2 ** (step / 2), power) for power in (0.0, 0.25, 0.5) for step in range(-10, 3)
    ]
    scale, power = min(param_grid, key=log_loss)
    probabilities = _apply_temperature_scaling(logits, counts, scale, power)
    order = np.argsort(-probabilities.max(axis=1), kind="stable")
    precision_at_k = np.cumsum(
        (probabilities.argmax(axis=1) == labels)[order]
    ) / np.arange(1, len(order) + 1)
    n_accepted = np.flatnonzero(precision_at_k >= precision).max(initial=-1) + 1
    # Floor the threshold at 0.5: even with few errors, a language must be more likely than all others combined.
    return scale, power, float(probabilities[order[n_accepted:]].max(initial=0.5))


def _common_subword_mask(texts: pa.Array) -> np.ndarray:
    """Return a mask of the most frequent buckets, which together cover ``VOCABULARY_COVERAGE`` of the subwords."""
    counts = np.bincount(
        _collect_subword_buckets(texts)[0], minlength=(1 << BUCKET_BITS) + 1
    )
    counts_desc = np.sort(counts)[::-1]
    return counts >= max(
        1,
        counts_desc[
            np.searchsorted(counts_desc.cumsum(), VOCABULARY_COVERAGE * counts.sum())
        ],
    )


def _fit_coverage_threshold(
    texts: pa.Array, labels: np.ndarray, is_holdout: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the vocabulary mask and the minimum coverage.

    The threshold is fitted on long held-out excerpts, scored with and without their own language's vocabulary.
    """
    vocab_masks = [
        _common_subword_mask(texts.filter(~is_holdout & (labels == label)))
        for label in np.unique(labels)
    ]
    languages_per_bucket = sum(vocab_masks)
    scores = []
    is_long_holdout = is_holdout & (
        pc.utf8_length(texts).to_numpy() >= np.median(EXCERPT_LENGTHS)
    )
    for label in np.unique(labels[is_long_holdout]):
        tables = np.array(
            [languages_per_bucket > 0, languages_per_bucket > vocab_masks[label]],
            np.float32,
        )
        coverage, counts = _subword_means(
            tables, texts.filter(is_long_holdout & (labels == label))
        )
        scores.append(
            np.column_stack(
                [_smoothed_coverage(coverage[:, 0], counts), coverage[:, 1]]
            )
        )
    known_coverage, unknown_coverage = np.concatenate(scores or [np.zeros((1, 2))]).T
    min_coverage = min(
        np.quantile(unknown_coverage, UNKNOWN_REJECTED),
        np.quantile(known_coverage, KNOWN_REJECTED),
    )
    return (languages_per_bucket > 0).astype(np.float32), float(min_coverage)


def fit_language_model(
    labelled: DataFrame,
    documents_per_language: int = 1_500,
    max_excerpts: int = 100_000,
    precision: float = 0.97,
    seed: int = 0,
) -> LanguageModel:
    """Fit a model on ``(doc_id, text, lang)``. ``doc_id`` is only used for sampling and fold assignment.

    About ``documents_per_language`` rows are sampled per language. Each yields one excerpt of each length in
    ``EXCERPT_LENGTHS``, taken at a random position; languages with fewer rows yield more excerpts per row. At most
    ``max_excerpts`` are used. Rows with no language or no letters are ignored; if no rows remain, the model has no
    languages and rejects every text.
    """
    docs = labelled.select("doc_id", to_valid_utf8(), F.col("lang").cast("string"))
    sample = training_sample(docs, "doc_id", "lang", documents_per_language)
    extra_draws = F.least(
        F.greatest(F.col("_share") - 1, F.lit(0)),
        F.length("text") / sum(EXCERPT_LENGTHS),
    )
    excerpts = (
        sample.withColumn("size", F.explode(F.lit(list(EXCERPT_LENGTHS))))
        .withColumn("turn", F.explode(F.sequence(F.lit(0), F.floor(extra_draws))))
        .withColumn("draw", F.xxhash64("doc_id", "size", "turn", F.lit(seed)))
        .selectExpr(
            "draw",
            "lang",
            "substring(text, 1 + int(pmod(draw, greatest(length(text) - size + 1, 1))), size) AS text",
            f"pmod(xxhash64(doc_id), {CALIBRATION_FOLDS}) = 0 AS set_aside",
        )
        .filter(F.col("text").rlike(r"\p{L}"))
    )
    examples = excerpts.orderBy("draw", "lang", "text").limit(max_excerpts).toArrow()
    if not len(examples):
        return LanguageModel((), np.empty(0), np.empty(0))
    languages, labels = np.unique(examples["lang"].to_numpy(), return_inverse=True)
    texts = examples["text"].combine_chunks()
    is_holdout = examples["set_aside"].to_numpy()
    is_holdout = is_holdout & np.isin(labels, labels[~is_holdout])
    table = _fit_sgd(
        texts.filter(~is_holdout), labels[~is_holdout], len(languages), seed
    )
    calibration = (
        _fit_calibration(table, texts.filter(is_holdout), labels[is_holdout], precision)
        if is_holdout.any()
        else ()
    )
    coverage_params = _fit_coverage_threshold(texts, labels, is_holdout)
    release_memory()
    return LanguageModel(tuple(languages), table, *coverage_params, *calibration)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its calibrated probability ``score``, and ``rejected`` (low confidence or unknown language).

    A prediction depends only on the full ``text``, so duplicate rows get the same result. A text that is null or has
    no letters is labelled ``und`` with score 0 and is rejected. Ties resolve to the first language by name and are
    rejected. Empty input returns no rows. Other columns pass through unless they share a name with a new column.
    """
    return with_computed_columns(
        docs, "lang_pred string, score double, rejected boolean", model.predict
    )
