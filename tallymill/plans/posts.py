"""Queries over questions and answers."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.jobs import posts as jobs
from tallymill.jobs import upserts
from tallymill.operators import posts
from tallymill.operators.variants import find_spelling_variants
from tallymill.scratch import scratch_path
from tallymill.sources.dataset import read_table, table_path
from tallymill.sources.posts import read_posts

_EXPORT_VIEW = """
export AS (
    SELECT line_id,
           CASE WHEN regexp_full_match(f[1], '-?[0-9]{1,9}') THEN f[1]::INT END AS post_type,
           CASE WHEN regexp_full_match(f[2], '-?[0-9]{1,18}') THEN f[2]::BIGINT END AS post_id,
           CASE WHEN regexp_full_match(f[3], '-?[0-9]{1,18}') THEN f[3]::BIGINT END AS accepted_id,
           CASE WHEN regexp_full_match(f[4], '-?[0-9]{1,18}') THEN f[4]::BIGINT END AS parent_id,
           CASE WHEN regexp_full_match(f[5], '-?[0-9]{1,9}') THEN f[5]::INT END AS score,
           nullif(f[6], '') AS tag
    FROM (SELECT line_id, string_split(line, ',') AS f FROM post_lines))"""


def _questions_view_sql(table: str) -> str:
    return f"""
asked AS (
    SELECT post_id AS question_id, tag, accepted_id IS NOT NULL AS solved,
           max(score) OVER (PARTITION BY post_id) AS score
    FROM {table} WHERE post_type = 1 AND post_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY tag DESC NULLS LAST, solved DESC) = 1),
questions AS (
    SELECT asked.*, count(reply.post_type) AS n_replies, count(*) FILTER (reply.post_type = 2) AS n_answers
    FROM asked LEFT JOIN {table} reply ON reply.parent_id = question_id AND reply.post_type <> 1 GROUP BY ALL)"""


def _tag_columns_sql(count_col: str) -> str:
    return f"""
    tag, count(*) FILTER (solved) AS n_solved, avg({count_col}) FILTER (solved) AS mean_answers_solved,
    count(*) FILTER (NOT solved) AS n_unsolved, avg({count_col}) FILTER (NOT solved) AS mean_answers_unsolved"""


_TAG_POSITION = (
    "row_number() OVER (ORDER BY n_solved DESC, tag NULLS FIRST) AS position"
)


def _read_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "qa_posts")


def _job_paths(spark: SparkSession, data_dir: str) -> list[str]:
    return [table_path(data_dir, "post_lines"), scratch_path(spark, "report")]


def posts_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line of the latest export into typed columns and classify it by post kind."""
    return jobs.posts_load(spark, *_job_paths(spark, data_dir)).table


POSTS_LOAD_SQL = f"""
WITH {_EXPORT_VIEW}
SELECT line_id,
       CASE WHEN post_type IS NULL OR post_id IS NULL THEN 'rejected'
            WHEN post_type = 1 THEN 'question' WHEN post_type = 2 THEN 'answer' ELSE 'other' END AS kind,
       * EXCLUDE (line_id),
       CASE kind WHEN 'question' THEN post_id WHEN 'rejected' THEN NULL ELSE parent_id END AS question_id,
       CASE kind WHEN 'question' THEN accepted_id IS NOT NULL END AS solved
FROM export"""


def tag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize solved and unsolved questions per tag in the latest export, counting all replies as answers."""
    return jobs.tag_report(spark, *_job_paths(spark, data_dir)).table


TAG_REPORT_SQL = f"""
WITH {_EXPORT_VIEW}, {_questions_view_sql("export")}
SELECT {_tag_columns_sql("n_replies")}, {_TAG_POSITION},
       concat_ws(chr(9), coalesce(tag, ''),
                 n_solved, coalesce(round(mean_answers_solved::DECIMAL(28, 12), 2)::VARCHAR, 'NaN'), '|',
                 n_unsolved, coalesce(round(mean_answers_unsolved::DECIMAL(28, 12), 2)::VARCHAR, 'NaN')) AS report_line
FROM questions GROUP BY tag"""


def tag_report_type_2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize solved and unsolved questions per tag in the latest export, counting only post_type 2 as answers."""
    return jobs.tag_report_type_2(spark, *_job_paths(spark, data_dir)).table.drop(
        "report_line"
    )


TAG_REPORT_TYPE_2_SQL = f"""
WITH {_EXPORT_VIEW}, {_questions_view_sql("export")}
SELECT {_tag_columns_sql("n_answers")}, {_TAG_POSITION} FROM questions GROUP BY tag"""


def tag_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize solved and unsolved questions per tag in the stored posts."""
    return posts.tag_stats(posts.question_answer_counts(_read_posts(spark, data_dir)))


TAG_STATS_SQL = f"WITH {_questions_view_sql('qa_posts')} SELECT {_tag_columns_sql('n_replies')} FROM questions GROUP BY tag"


def posts_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest export into the stored posts and return the current row for each post."""
    target_path = scratch_path(spark, "posts")
    upserts.posts_store(spark, table_path(data_dir, "qa_posts"), target_path)
    return upserts.posts_upsert(
        spark, table_path(data_dir, "post_lines"), target_path, delivery="newest"
    ).table


POSTS_UPSERT_SQL = f"""
WITH {_EXPORT_VIEW},
versions AS (
    SELECT *, false AS is_new FROM qa_posts
    UNION ALL BY NAME SELECT *, true AS is_new FROM export WHERE post_type IS NOT NULL AND post_id IS NOT NULL)
SELECT post_id, post_type, accepted_id, parent_id, score, tag,
       CASE WHEN NOT is_new THEN 'kept' WHEN bool_and(is_new) OVER (PARTITION BY post_id) THEN 'inserted'
            ELSE 'replaced' END AS action
FROM versions
QUALIFY row_number() OVER (
    PARTITION BY post_id ORDER BY is_new DESC, tag DESC NULLS LAST, accepted_id DESC NULLS LAST, score DESC NULLS LAST,
                                  parent_id DESC NULLS LAST, post_type DESC) = 1"""


def question_answer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each question with its tag, solved flag, reply count and answer count."""
    return posts.question_answer_counts(_read_posts(spark, data_dir))


QUESTION_ANSWER_COUNTS_SQL = (
    f"WITH {_questions_view_sql('qa_posts')} SELECT * EXCLUDE (score) FROM questions"
)


def dangling_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parent ids of replies that have no matching question."""
    return posts.dangling_answers(_read_posts(spark, data_dir))


DANGLING_ANSWERS_SQL = """
SELECT parent_id, count(*) AS n_refs, count(*) FILTER (post_type = 2) AS n_answers
FROM qa_posts reply
WHERE post_type <> 1 AND NOT EXISTS (FROM qa_posts WHERE post_type = 1 AND post_id = reply.parent_id)
GROUP BY parent_id"""


def top_scored_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 posts by score."""
    return posts.top_scored_posts(_read_posts(spark, data_dir))


TOP_SCORED_POSTS_SQL = """
SELECT post_id, max(score) AS score, row_number() OVER (ORDER BY max(score) DESC, post_id)::INT AS position
FROM qa_posts WHERE score IS NOT NULL GROUP BY post_id QUALIFY position <= 100"""


def accepted_answer_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each accepted answer exists, belongs to its question and is its highest-scoring answer."""
    return posts.accepted_answer_audit(_read_posts(spark, data_dir))


ACCEPTED_ANSWER_AUDIT_SQL = """
WITH claims AS (
    SELECT DISTINCT post_id AS question_id, accepted_id, accepted_id IN (SELECT post_id FROM qa_posts) AS known
    FROM qa_posts WHERE post_type = 1 AND accepted_id IS NOT NULL)
SELECT question_id, claims.accepted_id, max(score) FILTER (post_id = claims.accepted_id) AS accepted_score,
       max(score) AS best_score,
       CASE WHEN NOT known THEN 'missing' WHEN count(*) FILTER (post_id = claims.accepted_id) = 0 THEN 'foreign'
            WHEN accepted_score < best_score THEN 'outscored' ELSE 'ok' END AS status
FROM claims LEFT JOIN qa_posts ON post_type = 2 AND parent_id = question_id
GROUP BY question_id, claims.accepted_id, known"""


def tag_answer_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of answers per question for each tag."""
    return posts.tag_answer_distribution(question_answer_counts(spark, data_dir))


TAG_ANSWER_DISTRIBUTION_SQL = f"""
WITH {_questions_view_sql("qa_posts")}
SELECT tag, n_answers, count(*) AS n_questions, count(*) FILTER (solved) AS n_solved, max(share) AS cumulative_share
FROM (SELECT *, cume_dist() OVER (PARTITION BY tag ORDER BY n_answers) AS share FROM questions)
GROUP BY tag, n_answers"""


def tag_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tags that differ from another only in case or spacing, with their question counts."""
    return find_spelling_variants(question_answer_counts(spark, data_dir), "tag")


TAG_NAME_VARIANTS_SQL = f"""
WITH {_questions_view_sql("qa_posts")},
spellings AS (
    SELECT tag, count(*) AS n, trim(regexp_replace(lower(tag), ' +', ' ', 'g'), ' ') AS normal
    FROM questions GROUP BY tag)
SELECT tag, first_value(tag) OVER (PARTITION BY normal ORDER BY n DESC, tag) AS preferred, n,
       sum(n) OVER (PARTITION BY normal)::BIGINT AS n_total
FROM spellings QUALIFY count(*) OVER (PARTITION BY normal) > 1"""


def tag_export_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the questions per tag that were added, solved, reopened, retagged or answered in the latest export."""
    return posts.tag_export_changes(
        _read_posts(spark, data_dir),
        read_posts(spark, table_path(data_dir, "post_lines")),
    )


TAG_EXPORT_CHANGES_SQL = f"""
WITH {_EXPORT_VIEW},
earlier AS (WITH {_questions_view_sql("qa_posts")} FROM questions),
newest AS (WITH {_questions_view_sql("export")} FROM questions)
SELECT newest.tag, count(*) AS n_questions, count(*) - count(earlier.question_id) AS n_new,
       count(*) FILTER (newest.solved > earlier.solved) AS n_newly_solved,
       count(*) FILTER (newest.solved < earlier.solved) AS n_reopened,
       count(earlier.question_id) FILTER (newest.tag IS DISTINCT FROM earlier.tag) AS n_retagged,
       count(*) FILTER (newest.n_answers > earlier.n_answers) AS n_more_answers
FROM newest LEFT JOIN earlier ON newest.question_id = earlier.question_id GROUP BY newest.tag"""


def top_unanswered_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 unsolved, unanswered questions per tag by score."""
    return posts.top_unanswered_questions(_read_posts(spark, data_dir))


TOP_UNANSWERED_QUESTIONS_SQL = f"""
WITH {_questions_view_sql("qa_posts")}
SELECT tag, question_id, score,
       row_number() OVER (PARTITION BY tag ORDER BY score DESC NULLS LAST, question_id)::INT AS position,
       count(*) OVER (PARTITION BY tag) AS n_open
FROM questions WHERE NOT solved AND n_answers = 0 QUALIFY position <= 10"""
