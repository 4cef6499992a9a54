"""Named queries that run each corpus operator on a full dataset table with its production settings."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.llm import (
    embeddings,
    extraction,
    jaccard,
    language,
    merkle,
    mixing,
    pieces,
    pii,
    quality,
    secret_scan,
    spans,
    spelling,
    substrings,
    token_files,
)
from tallymill.llm.tokenizer_files import tokenizer_path
from tallymill.llm.vocabulary import load_vocabulary
from tallymill.scratch import scratch_folder
from tallymill.sources.dataset import table_path

# Target split of tokens among these languages in the mixed corpus. Other languages keep their existing share.
TARGET_WEIGHTS = {"en": 0.4, "de": 0.2, "es": 0.2, "fr": 0.2}

# Tokenizer and end-of-document token ID used for the token files.
WORD_TOKENIZER, END_ID = "word_bpe_49k.json", 2
# Shorter words are too often within edit distance 1 by chance.
MIN_WORD_LENGTH = 6

_WORD = r"[^\x20\x09-\x0D]+"
# Connected components CTEs: the minimum ID reachable from each linked ID. ``links`` must hold edges in both directions.
_LOWEST_VIEWS = """
reached AS (SELECT src AS id, src AS other FROM links UNION SELECT id, dst FROM reached JOIN links ON src = other),
lowest AS (SELECT id, min(other) AS lowest FROM reached GROUP BY id)"""


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the ``documents``, ``labels``, ``embeddings`` or ``pages`` table."""
    return spark.read.parquet(table_path(data_dir, name))


def build_language_mixture(docs: DataFrame) -> mixing.Mixture:
    """Compute sampling rates for ``TARGET_WEIGHTS``, training the classifier on documents that have a ``lang``."""
    model = mixing.fit_domain_model(docs.selectExpr("doc_id", "text", "lang AS domain"))
    return mixing.mix_domains(docs, model, TARGET_WEIGHTS)


def domain_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's domain posterior, plus the sampling rate and copy count that meet the target weights."""
    mixture_df = build_language_mixture(
        read_corpus_table(spark, data_dir, "documents")
    ).documents
    posterior_cols = [
        F.coalesce(F.col("posterior")[name], F.lit(0.0)).alias(f"p_{name}")
        for name in TARGET_WEIGHTS
    ]
    return mixture_df.select(
        "doc_id", "source", "n_tokens", *posterior_cols, "rate", "n_copies"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents are marked ``held_out`` and excluded from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    docs = docs.withColumn("held_out", F.expr("crc32(string(doc_id)) % 3 <=> 1"))
    predictions_df = language.identify_language(
        docs, language.fit_language_model(docs.filter("NOT held_out"))
    )
    return predictions_df.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token IDs and whether they round-trip to the original text."""
    encoded_df = pieces.encode(
        read_corpus_table(spark, data_dir, "documents"), load_vocabulary(), verify=True
    )
    return encoded_df.select("doc_id", "n_tokens", "ids", "round_trip")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans: addresses, card and phone numbers, and identifiers detected by context."""
    scanned_df = pii.find_personal_data(read_corpus_table(spark, data_dir, "documents"))
    return scanned_df.select("doc_id", *spans.summary(F.col("spans"), pii.RULES))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans: credential assignments, access keys, long hex and high-entropy strings."""
    scanned_df = secret_scan.scan_secrets(
        read_corpus_table(spark, data_dir, "documents")
    )
    return scanned_df.select(
        "doc_id", *spans.summary(F.col("spans"), secret_scan.SECRET_RULES)
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count (same label, cosine similarity >= 0.98) and connected component."""
    components_df = embeddings.embedding_near_duplicates(
        read_corpus_table(spark, data_dir, "embeddings")
    )
    return components_df.select("vec_id", "n_links", "component_id", "kept")


EMBEDDING_DUPLICATES_SQL = f"""
WITH RECURSIVE usable AS (
    SELECT vec_id AS id, label, embedding::DOUBLE[] AS v FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN v]) AND list_bool_or([x <> 0 FOR x IN v])),
links AS (
    SELECT a.id AS src, b.id AS dst FROM usable a JOIN usable b ON a.label = b.label AND len(a.v) = len(b.v)
    WHERE a.id <> b.id AND list_cosine_similarity(a.v, b.v) >= 0.98),
{_LOWEST_VIEWS}
SELECT vec_id, (SELECT count(*) FROM links WHERE src = vec_id) AS n_links, coalesce(lowest, vec_id) AS component_id,
       component_id = vec_id AS kept
FROM embeddings LEFT JOIN lowest ON id = vec_id"""


def shingle_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking pairs with Jaccard similarity >= 0.75 on five-word shingles."""
    return jaccard.jaccard_components(read_corpus_table(spark, data_dir, "documents"))


SHINGLE_DUPLICATES_SQL = f"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(translate(text, '{ascii_uppercase}', '{ascii_lowercase}'), '{_WORD}') AS w
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest([array_to_string(w[i:i + 4], ' ') FOR i IN range(1, greatest(len(w) - 3, 2))]) AS s
    FROM texts WHERE len(w) > 0),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS n FROM shingles),
links AS (
    SELECT a.doc_id AS src, b.doc_id AS dst FROM sized a JOIN sized b USING (s)
    GROUP BY src, dst, a.n, b.n HAVING 100 * count(*) >= 75 * (a.n + b.n - count(*))),
{_LOWEST_VIEWS}
SELECT doc_id, count(s) AS n_shingles, coalesce(min(lowest), doc_id) AS component_id
FROM texts LEFT JOIN shingles USING (doc_id) LEFT JOIN lowest ON id = doc_id GROUP BY doc_id"""


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in an earlier document; return removed word counts and a digest of what remains."""
    deduplicated_df = substrings.remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents")
    )
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


REPEATED_PASSAGES_SQL = f"""
WITH texts AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '{_WORD}') AS w FROM documents),
windows AS (
    SELECT doc_id, unnest(range(1, len(w) - 48)) AS start,
           unnest([md5(array_to_string(w[i:i + 49], ' ')) FOR i IN range(1, len(w) - 48)]) AS content
    FROM texts),
repeats AS (FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY content)),
kept AS (
    FROM (SELECT doc_id, unnest(w) AS word, generate_subscripts(w, 1) AS place FROM texts)
    ANTI JOIN (SELECT doc_id, unnest(range(start, start + 50)) AS place FROM repeats) USING (doc_id, place)),
rests AS (SELECT doc_id, count(*) AS n, string_agg(word, ' ' ORDER BY place) AS rest FROM kept GROUP BY doc_id)
SELECT doc_id, len(w) AS n_words, len(w) - coalesce(n, 0) AS n_removed, sha256(coalesce(rest, '')) AS kept_sha256
FROM texts LEFT JOIN rests USING (doc_id)"""


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and ``kept`` flag, using a line model fitted on the ``labels`` table."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored_df = quality.judge_quality(
        docs, quality.fit_line_model(docs, read_corpus_table(spark, data_dir, "labels"))
    )
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return scored_df.select(
        "doc_id", *metric_cols, "base_failed", "kept", "content_share"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read_corpus_table(spark, data_dir, "pages")
    extracted_df = extraction.extract_main_text(pages, extraction.fit_extractor(pages))
    return extracted_df.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write binary token files, then read back each document's offset, token count and checksum."""
    path = scratch_folder(spark, "tokens")
    docs = read_corpus_table(spark, data_dir, "documents")
    token_files.write_token_files(docs, path, tokenizer_path(WORD_TOKENIZER), END_ID)
    tokens_df = token_files.read_token_files(spark, path, as_bytes=True)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each word to its candidate spelling correction: a much more frequent word at edit distance 1."""
    words_df = spelling.extract_words(
        read_corpus_table(spark, data_dir, "documents"), MIN_WORD_LENGTH
    )
    return spelling.group_spellings(words_df, MIN_WORD_LENGTH)


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's digest and its inclusion proof against the dataset's Merkle root."""
    return merkle.build_manifest(read_corpus_table(spark, data_dir, "documents"))
