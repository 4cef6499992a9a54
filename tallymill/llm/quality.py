"""Document quality filtering using word count and repetition heuristics plus a line-level boilerplate classifier.

A linear-chain conditional random field (CRF) labels each line as content or boilerplate. It takes neighbouring lines
into account, so a heading between paragraphs can be classified differently from the same words in a menu.
"""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.llm import arrays
from tallymill.llm.arrays import (
    Words,
    combine_hashes,
    change_mask,
    group_sums,
    list_array,
    counts_to_group_ids,
)
from tallymill.llm.crf import LinearChainCRF, fit_crf
from tallymill.llm.frames import Columns, training_sample, with_computed_columns

SYMBOLS = "#*$%&|<>"
REPEAT_NGRAM_SIZE = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
# Common legal notice and site navigation phrases. By default, only matched in lines of up to MAX_NOTICE_WORDS words.
NOTICE_PATTERN = (
    r"(?i)all rights reserved|copyright|©|(licensed|released) under|privacy policy|terms of (use|service)"
    r"|uses? cookies|cookie (policy|settings)|click here|read more|sign (in|up)\b|log ?in\b|subscribe|skip to"
    r"|share (this|on)|follow us|enable javascript"
)
MAX_NOTICE_WORDS = 25

# Line features and their prior weights, used before fitting. Positive weights indicate boilerplate.
PRIOR_WEIGHTS = {
    "always": -1.0,
    "length": -2.0,
    "ends_sentence": -2.0,
    "capitals": 4.0,
    "digits": 2.0,
    "symbols": 10.0,
    "exclamations": 8.0,
    "letterless_words": 6.0,
    "stuttered_words": 6.0,
    "repeated_words": 1.0,
    "repeated_line": 4.0,
    "notice": 7.0,
}
PRIOR_MODEL = LinearChainCRF(np.array(list(PRIOR_WEIGHTS.values())), np.eye(2))
# Training sequences concatenate runs of RUN_LINES lines so the model sees transitions from content to boilerplate.
RUN_LINES, CHAIN_LINES = 4, 16


def _byte_lookup_table(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), list(characters.encode()))


def _repeated_word_mask(words: Words, word_hashes: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by an n-gram that occurs more than once in the same document."""
    ngram_starts, doc_indices = words.windows(REPEAT_NGRAM_SIZE)
    ngram_keys = combine_hashes(
        doc_indices.astype(np.uint64),
        arrays.ngram_hashes(word_hashes, REPEAT_NGRAM_SIZE)[ngram_starts],
    )
    order = np.argsort(ngram_keys)
    is_group_start = change_mask(ngram_keys[order])
    repeat_starts = ngram_starts[order[~(is_group_start & np.roll(is_group_start, -1))]]
    return arrays.interval_mask(
        repeat_starts, repeat_starts + REPEAT_NGRAM_SIZE, len(word_hashes)
    )


class Lines(NamedTuple):
    """Counts and features of non-blank lines. Document ``i`` spans lines ``offsets[i]`` to ``offsets[i + 1]``."""

    offsets: np.ndarray
    numbers: np.ndarray
    counts: dict[str, np.ndarray]
    features: dict[str, np.ndarray]

    @classmethod
    def of(cls, texts: pa.Array, notice_words: int = MAX_NOTICE_WORDS) -> "Lines":
        """Split on line feeds and featurize each line. ``numbers`` is 0-based per document and counts blank lines."""
        words, (data, text_starts) = Words.of(texts), arrays.to_utf8_buffer(texts)
        line_starts = np.union1d(np.flatnonzero(data == 10) + 1, text_starts)
        first_word_indices = np.searchsorted(words.starts, line_starts)
        nonblank_lines = np.flatnonzero(np.diff(first_word_indices))
        starts = line_starts[nonblank_lines]
        ends = line_starts[nonblank_lines + 1]
        word_offsets = np.append(first_word_indices[nonblank_lines], len(words.starts))
        offsets = np.searchsorted(starts, text_starts)
        doc_indices = counts_to_group_ids(np.diff(offsets))
        n_words = np.diff(word_offsets)

        def count_bytes(mask: np.ndarray) -> np.ndarray:
            return group_sums(mask, line_starts, np.int32)[nonblank_lines].astype(
                np.int64
            )

        def sum_over_words(values: np.ndarray) -> np.ndarray:
            return group_sums(values, word_offsets, np.int64)

        word_hashes = words.hashes()
        line_hashes = combine_hashes(
            doc_indices.astype(np.uint64),
            arrays.hash_spans(data, starts, ends - (data[ends - 1] == 10)),
        )
        is_duplicate_line = np.ones(len(starts), np.int64)
        is_duplicate_line[np.unique(line_hashes, return_index=True)[1]] = 0
        counts = {
            "n_words": n_words,
            "word_chars": sum_over_words(words.ends - words.starts)
            - count_bytes(data & 0xC0 == 0x80),
            "n_symbols": count_bytes(_byte_lookup_table(SYMBOLS)[data]),
            "n_dup_lines": is_duplicate_line,
            "n_repeat_words": sum_over_words(_repeated_word_mask(words, word_hashes)),
        }
        is_letter = _byte_lookup_table(string.ascii_letters) | (np.arange(256) >= 128)
        first_bytes = data[words.starts]
        last_bytes = data[words.ends - 1]
        middle_bytes = data[(words.starts + words.ends) // 2]
        is_short = n_words <= notice_words
        is_notice = np.zeros(len(starts))
        short_lines = (
            arrays.binary_array(data, line_starts)
            .take(nonblank_lines[is_short])
            .view(pa.large_string())
        )
        is_notice[is_short] = pc.match_substring_regex(
            short_lines, NOTICE_PATTERN
        ).to_numpy(zero_copy_only=False)
        features = {
            "always": np.ones(len(starts)),
            "length": np.minimum(np.log(counts["word_chars"]) / 5, 1),
            "ends_sentence": _byte_lookup_table(".?!\"')")[
                last_bytes[word_offsets[1:] - 1]
            ],
            "capitals": count_bytes(data - np.uint8(ord("A")) < 26)
            / (counts["word_chars"] + 5),
            "digits": count_bytes(data - np.uint8(ord("0")) < 10)
            / (counts["word_chars"] + 5),
            "symbols": counts["n_symbols"] / counts["word_chars"],
            "exclamations": count_bytes(data == ord("!")) / (counts["word_chars"] + 5),
            "letterless_words": sum_over_words(
                ~(
                    is_letter[first_bytes]
                    | is_letter[middle_bytes]
                    | is_letter[last_bytes]
                )
            )
            / n_words,
            "stuttered_words": sum_over_words(
                ~change_mask(counts_to_group_ids(n_words), word_hashes)
            )
            / n_words,
            "repeated_words": counts["n_repeat_words"] / n_words,
            "repeated_line": is_duplicate_line,
            "notice": is_notice,
        }
        return cls(
            offsets,
            nonblank_lines - np.searchsorted(line_starts, text_starts)[doc_indices],
            counts,
            features,
        )

    def matrix(self) -> np.ndarray:
        """Return the feature matrix, with one row per line and columns in ``PRIOR_WEIGHTS`` order."""
        return np.column_stack([self.features[name] for name in PRIOR_WEIGHTS])


def fit_line_model(
    docs: DataFrame,
    labels: DataFrame,
    documents_per_label: int = 1_000,
    max_runs: int = 6_000,
    notice_words: int = MAX_NOTICE_WORDS,
) -> LinearChainCRF:
    """Fit the line classifier on ``(doc_id, text)`` and document labels ``(doc_id, quality)``, where 1 means good.

    All lines of low-quality documents are labelled boilerplate, as are notices and duplicate lines in good ones.
    Training samples about ``documents_per_label`` documents per label and at most ``max_runs`` runs of consecutive
    lines. Returns ``PRIOR_MODEL`` if there are no labelled lines. Use the same ``notice_words`` in ``judge_quality``.
    """

    def extract_features(texts: pa.Array) -> Columns:
        lines = Lines.of(texts, notice_words)
        return {
            "features": list_array(
                lines.matrix().ravel(), np.diff(lines.offsets) * len(PRIOR_WEIGHTS)
            )
        }

    sampled_labels = training_sample(
        labels.selectExpr("doc_id", "quality = 0 AS bad"),
        "doc_id",
        "bad",
        documents_per_label,
    )
    sampled_labels = sampled_labels.orderBy(F.xxhash64("doc_id"), "bad").limit(max_runs)
    sampled_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    run_size = RUN_LINES * len(PRIOR_WEIGHTS)
    explode_runs_expr = f"posexplode(transform(sequence(0, size(features), {run_size}), i -> slice(features, i + 1, {run_size})))"
    runs = with_computed_columns(
        sampled_docs, "features array<double>", extract_features
    ).selectExpr("doc_id", "bad", explode_runs_expr)
    runs = (
        runs.filter("size(col) > 0")
        .orderBy(F.xxhash64("doc_id", "pos"), "bad")
        .limit(max_runs)
        .toArrow()
    )

    run_features = runs["col"].combine_chunks()
    features = run_features.flatten().to_numpy().reshape(-1, len(PRIOR_WEIGHTS))
    features_by_name = dict(zip(PRIOR_WEIGHTS, features.T))
    is_low_quality = np.repeat(
        runs["bad"].to_numpy(), arrays.list_sizes(run_features) // len(PRIOR_WEIGHTS)
    )
    is_boilerplate = (
        is_low_quality
        | (features_by_name["notice"] > 0)
        | (features_by_name["repeated_line"] > 0)
    ).astype(int)
    chain_indices = np.arange(len(features) - len(features) % CHAIN_LINES).reshape(
        -1, CHAIN_LINES
    )
    return fit_crf(features[chain_indices], is_boilerplate[chain_indices], PRIOR_MODEL)


def judge_quality(
    docs: DataFrame,
    model: LinearChainCRF = PRIOR_MODEL,
    min_content_share: float = 0.5,
    notice_words: int = MAX_NOTICE_WORDS,
) -> DataFrame:
    """Compute quality metrics over the full ``text`` and flag passing documents as ``kept``.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an earlier line),
    ``n_repeat_words`` (words in a repeated 5-gram), ``base_failed`` (fewer than ``MIN_WORDS`` words, or more than
    ``MAX_REPEAT_PERCENT`` percent in repeated 5-grams), ``boilerplate_lines`` (0-based line numbers),
    ``content_share`` (fraction of word characters in content lines) and ``kept`` (not ``base_failed``, and a content
    share of at least ``min_content_share``). Null, empty or blank text gets zero for every metric and fails. Ties
    between line labellings resolve to content. Rows are scored independently, without truncation or deduplication.
    Empty input gives empty output. Other columns are preserved unless their names collide with the added columns.

    A ``NOTICE_PATTERN`` match only indicates boilerplate in lines of at most ``notice_words`` words; in longer lines
    it is treated as ordinary prose.
    """

    def score_batch(texts: pa.Array) -> Columns:
        lines = Lines.of(texts, notice_words)
        is_boilerplate = model.decode(
            lines.matrix(), change_mask(counts_to_group_ids(np.diff(lines.offsets)))
        )
        totals = {
            name: group_sums(counts, lines.offsets)
            for name, counts in lines.counts.items()
        }
        content_share = group_sums(
            lines.counts["word_chars"] * ~is_boilerplate, lines.offsets
        ) / totals["word_chars"].clip(1)
        is_repetitive = (
            100 * totals["n_repeat_words"] > MAX_REPEAT_PERCENT * totals["n_words"]
        )
        base_failed = (totals["n_words"] < MIN_WORDS) | is_repetitive
        n_boilerplate_lines = group_sums(is_boilerplate, lines.offsets, np.int64)
        return totals | {
            "base_failed": base_failed,
            "boilerplate_lines": list_array(
                lines.numbers[is_boilerplate], n_boilerplate_lines
            ),
            "content_share": content_share,
            "kept": ~base_failed & (content_share >= min_content_share),
        }

    schema = (
        "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
        "base_failed boolean, boilerplate_lines array<bigint>, content_share double, kept boolean"
    )
    return with_computed_columns(docs, schema, score_batch)
