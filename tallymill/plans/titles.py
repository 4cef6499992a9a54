"""Queries over page titles and documents."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.jobs import links as link_jobs
from tallymill.jobs import titles as jobs
from tallymill.operators import links, sketches, words
from tallymill.scratch import scratch_path
from tallymill.sources.dataset import read_table, table_path
from tallymill.sources.lines import read_delimiters, read_stop_words

# Delimiters and stop words for tokenizing document text.
DOCUMENT_DELIMITERS = " \t,;.?!-:@[](){}_*/"
DOCUMENT_STOP_WORDS = ("the", "and", "of", "a", "to")


def load_tokenization_rules(
    spark: SparkSession, data_dir: str
) -> tuple[str, DataFrame]:
    """Load the dataset's delimiters and stop words for tokenizing titles."""
    delimiters = read_delimiters(spark, table_path(data_dir, "delimiter_lines"))
    return delimiters, read_stop_words(spark, table_path(data_dir, "stop_words"))


def _read_title_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    titles_df = read_table(spark, data_dir, "page_titles")
    return words.word_sequences(
        titles_df, "page_id", "title", *load_tokenization_rules(spark, data_dir)
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def _job_paths(spark: SparkSession, data_dir: str) -> list[str]:
    tokenizer_paths = [
        table_path(data_dir, name) for name in ("stop_words", "delimiter_lines")
    ]
    return [
        table_path(data_dir, "page_titles"),
        scratch_path(spark, "report"),
        *tokenizer_paths,
    ]


_TITLE_WORDS = r"""
delimiters AS (SELECT coalesce(string_agg(line, ''), '') || chr(13) AS chars FROM delimiter_lines),
pieces AS (
    SELECT page_id, string_split(translate(title, chars, repeat(chr(10), length(chars))), chr(10)) AS pieces
    FROM page_titles, delimiters),
all_words AS (
    SELECT page_id, generate_subscripts(pieces, 1) AS piece,
           lower(regexp_replace(unnest(pieces), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS word
    FROM pieces),
words AS (
    SELECT page_id, word, row_number() OVER (PARTITION BY page_id ORDER BY piece)::INT AS place
    FROM all_words WHERE word <> '' AND word NOT IN (SELECT word FROM stop_words)),
counts AS (SELECT word, count(*) AS n FROM words GROUP BY word)"""

_DOCUMENT_WORDS = r"""
all_words AS (
    SELECT doc_id, lang,
           lower(regexp_replace(unnest(string_split_regex(text, '[ \t\r\n,;.?!\-:@\[\](){}_*/]')),
                                '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS word
    FROM documents),
words AS (SELECT * FROM all_words WHERE word NOT IN ('', 'the', 'and', 'of', 'a', 'to'))"""


def title_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize titles into one row per token, excluding stop words."""
    return words.tokenize_without_stopwords(
        read_table(spark, data_dir, "page_titles"),
        "title",
        *load_tokenization_rules(spark, data_dir),
    )


TITLE_TOKENS_SQL = f"WITH {_TITLE_WORDS} SELECT page_id, word FROM words"


def title_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each title word."""
    return jobs.title_word_count(spark, *_job_paths(spark, data_dir)).table


TITLE_WORD_COUNT_SQL = f"WITH {_TITLE_WORDS} SELECT word, n FROM counts"


def top_title_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 title words by frequency."""
    return jobs.top_title_words(spark, *_job_paths(spark, data_dir)).table


TOP_TITLE_WORDS_SQL = f"""
WITH {_TITLE_WORDS}
SELECT word, n, row_number() OVER (ORDER BY n DESC, word)::INT AS position FROM counts QUALIFY position <= 10"""


def top_title_word_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return integer summary statistics for the counts of the top 10 title words."""
    return jobs.top_title_word_stats(spark, *_job_paths(spark, data_dir)).table


TOP_TITLE_WORD_STATS_SQL = f"""
WITH {_TITLE_WORDS},
best AS (SELECT n, sum(n) OVER () // count(*) OVER () AS mean FROM (SELECT n FROM counts ORDER BY n DESC LIMIT 10))
SELECT unnest(['Mean', 'Sum', 'Min', 'Max', 'Var']) AS stat,
       unnest([min(mean), sum(n), min(n), max(n), sum((n - mean) * (n - mean)) // count(*)])::BIGINT AS value
FROM best HAVING count(*) > 0"""


def key_value_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the titles as tab-separated key-value text and read them back."""
    return jobs.title_export(
        spark, table_path(data_dir, "page_titles"), scratch_path(spark, "key-value")
    ).table


KEY_VALUE_RELOAD_SQL = r"""
SELECT page_id::VARCHAR AS key, coalesce(regexp_replace(title, '[\r\n]', ' ', 'g'), '') AS value FROM page_titles"""


def title_word_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an inverted index from title words to pages and write it as a table."""
    return jobs.title_word_index(spark, *_job_paths(spark, data_dir)).table


TITLE_WORD_INDEX_SQL = f"""
WITH {_TITLE_WORDS}
SELECT word, page_id, count(*) AS n, min(place) AS first_position, count(*) OVER (PARTITION BY word) AS n_pages
FROM words GROUP BY word, page_id"""


def title_word_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return title bigram counts along with the unigram count of each word."""
    return words.count_bigrams(_read_title_sequences(spark, data_dir))


TITLE_WORD_PAIRS_SQL = f"""
WITH {_TITLE_WORDS},
pairs AS (
    SELECT a.word, b.word AS next_word, count(*) AS n
    FROM words a JOIN words b ON a.page_id = b.page_id AND a.place + 1 = b.place GROUP BY ALL)
SELECT pairs.*, a.n AS n_word, b.n AS n_next_word
FROM pairs JOIN counts a ON a.word = pairs.word JOIN counts b ON b.word = pairs.next_word"""


def title_word_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each title word, count the pages containing it, their incoming links and the orphans among them."""
    in_degree_df = links.link_counts(read_table(spark, data_dir, "page_links")).select(
        "page", "n_in"
    )
    return words.word_popularity(_read_title_sequences(spark, data_dir), in_degree_df)


TITLE_WORD_POPULARITY_SQL = f"""
WITH {_TITLE_WORDS},
linked AS (SELECT dst AS page_id, count(*) AS n FROM page_links GROUP BY dst)
SELECT word, count(*) AS n_pages, coalesce(sum(n), 0)::BIGINT AS n_links,
       count(*) FILTER (n IS NULL AND page_id IN (SELECT src FROM page_links)) AS n_orphans
FROM (SELECT DISTINCT word, page_id FROM words) LEFT JOIN linked USING (page_id) GROUP BY word"""


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which words account for at least 0.1% of title tokens, using a fixed-size sketch."""
    return sketches.estimate_frequent_words(title_tokens(spark, data_dir))


def document_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total count and document frequency of each word in the documents."""
    return words.document_frequencies(
        _read_documents(spark, data_dir),
        "text",
        DOCUMENT_DELIMITERS,
        DOCUMENT_STOP_WORDS,
    )


DOCUMENT_WORD_COUNT_SQL = f"""
WITH {_DOCUMENT_WORDS}
SELECT word, count(*) AS n, count(DISTINCT doc_id) AS n_documents FROM words GROUP BY word"""


def top_words_per_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 words per language by frequency."""
    tokens_df = words.tokenize_without_stopwords(
        _read_documents(spark, data_dir),
        "text",
        DOCUMENT_DELIMITERS,
        DOCUMENT_STOP_WORDS,
    )
    return words.top_words_per_group(tokens_df, "lang")


TOP_WORDS_PER_LANGUAGE_SQL = f"""
WITH {_DOCUMENT_WORDS}
SELECT lang, word, count(*) AS n, n / sum(n) OVER (PARTITION BY lang) AS share,
       row_number() OVER (PARTITION BY lang ORDER BY n DESC, word)::INT AS position
FROM words GROUP BY lang, word QUALIFY position <= 10"""


def title_word_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules from frequent itemsets of title words."""
    return jobs.title_word_rules(spark, *_job_paths(spark, data_dir)).table


TITLE_WORD_RULES_SQL = f"""
WITH RECURSIVE {_TITLE_WORDS},
total AS (SELECT count(*) AS t, greatest(5, t / 2000) AS needed FROM page_titles),
holds AS (SELECT DISTINCT page_id, word FROM words),
sets AS (
    SELECT [word] AS members, list(page_id) AS pages FROM holds, total GROUP BY word, needed HAVING count(*) >= needed
    UNION ALL
    SELECT list_append(members, word), list(page_id)
    FROM (SELECT members, unnest(pages) AS page_id FROM sets) JOIN holds USING (page_id), total
    WHERE word > members[-1] GROUP BY members, word, needed HAVING count(*) >= needed),
rules AS (
    SELECT [other FOR other IN members IF other <> consequent] AS antecedent, consequent, n
    FROM (SELECT members, unnest(members) AS consequent, len(pages) AS n FROM sets))
SELECT rules.*, n / len(given.pages) AS confidence, confidence * t / len(alone.pages) AS lift
FROM rules JOIN sets given ON given.members = antecedent JOIN sets alone ON alone.members = [consequent], total"""


def orphan_link_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each orphan page, return the top 3 non-orphan pages by title similarity."""
    paths = (
        table_path(data_dir, name)
        for name in ("page_links", "page_titles", "stop_words", "delimiter_lines")
    )
    return link_jobs.orphan_link_suggestions(
        spark, *paths, scratch_path(spark, "report")
    ).table


ORPHAN_LINK_SUGGESTIONS_SQL = f"""
WITH {_TITLE_WORDS},
weights AS (
    SELECT *, ln(1 + (SELECT count(*) FROM page_titles) / count(*) OVER (PARTITION BY word)) AS weight
    FROM (SELECT DISTINCT page_id, word FROM words)),
units AS (
    SELECT page_id, word, weight / sqrt(sum(weight * weight) OVER (PARTITION BY page_id)) AS part,
           page_id IN (SELECT dst FROM page_links WHERE dst IS NOT NULL) AS linked
    FROM weights WHERE page_id IN (SELECT src FROM page_links))
SELECT a.page_id AS page, b.page_id AS source, sum(a.part * b.part) AS similarity,
       row_number() OVER (PARTITION BY a.page_id ORDER BY round(similarity, 9) DESC, b.page_id)::INT AS position
FROM units a JOIN units b USING (word) WHERE b.linked AND NOT a.linked GROUP BY 1, 2 QUALIFY position <= 3"""
