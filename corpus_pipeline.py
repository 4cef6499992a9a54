"""Prepare raw documents for training: language identification, deduplication, PII redaction, mixing and tokenization.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
return the columns of ``documents`` and drop any others. No stage truncates texts, however long they are, and every
stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.llm import jaccard, language, mixing, pieces, pii
from tallymill.llm.queries import build_language_mixture, read_corpus_table
from tallymill.llm.vocabulary import load_vocabulary
from tallymill.scratch import releasing_scratch

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the language ID model and fill null ``lang`` values with the prediction.

    The model is trained on the documents that have a ``lang``. Texts that are null, contain no letters or tie between
    languages are always rejected. If no document has a ``lang``, all are rejected. Duplicate rows are kept or dropped
    together.
    """
    predictions = language.identify_language(docs, language.fit_language_model(docs))
    accepted = predictions.filter("NOT rejected")
    return accepted.withColumn("lang", F.coalesce("lang", "lang_pred")).select(
        *DOCUMENT_COLUMNS
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each cluster of near-duplicates.

    The similarity threshold of 0.75 is inclusive. Documents with no words or no id are kept. Duplicate rows share an
    id, so they are kept or dropped together.
    """
    return jaccard.drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Put markers such as ``[EMAIL]`` in place of personal data and correct ``n_chars``. Other rows are unchanged.

    Null and empty texts stay, repeated rows are redacted alike, and spans that overlap become the marker of the first.
    Passwords and keys are no personal data and stay in the text; ``secret_scan.scan_secrets`` redacts those.
    """
    n_chars = F.when(F.size("spans") > 0, F.length("redacted")).otherwise(
        F.col("n_chars")
    )
    scanned = pii.find_personal_data(docs)
    return scanned.withColumns({"text": F.col("redacted"), "n_chars": n_chars}).select(
        *DOCUMENT_COLUMNS
    )


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents to match the target language proportions. Texts without words are dropped.

    A language without a target weight keeps its current token share. A text that matches several languages equally
    counts fractionally towards each. Duplicate rows all count, and each is sampled the same number of times.
    """
    return build_language_mixture(docs.select(*DOCUMENT_COLUMNS)).corpus


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each text into SentencePiece ids (null for a null text) and verify the decoding round trip.

    Duplicate rows, such as those from upsampling, are numbered from 1 in ``copy``. The key is ``(doc_id, copy)``.
    """
    numbered = mixing.with_copy_number(docs.select("doc_id", "lang", "source", "text"))
    encoded = pieces.encode(numbered, load_vocabulary(), verify=True)
    return encoded.select(
        "doc_id", "copy", "lang", "source", "n_tokens", "ids", "round_trip"
    )


STAGES = [
    ("language_id", keep_identified),
    ("near_duplicates", keep_one_of_each_group),
    ("personal_data", redact_personal_data),
    ("mixing", mix_to_targets),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run ``STAGES`` on the dataset's documents, materializing intermediate results in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = releasing_scratch(stage)(spark, docs, sf_dir)
    return docs
