"""Aggregations and audits for questions, answers and tags."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.operators.integrity import find_dangling_references
from tallymill.operators.joins import salted_join
from tallymill.operators.ranking import top_k, top_k_per_group, with_position
from tallymill.scratch import checkpoint

# ``post_type`` codes. Any other code is treated as a non-answer reply.
QUESTION = 1
ANSWER = 2

# Maps each rule for what counts as an answer to its count column in ``aggregate_threads``.
ANSWER_COLUMN_BY_RULE = {"non_question": "n_replies", "type_2": "n_answers"}

TAG_STATS_COLUMNS = [
    "tag",
    "n_solved",
    "mean_answers_solved",
    "n_unsolved",
    "mean_answers_unsolved",
]

_IS_QUESTION = f"post_type = {QUESTION}"
_IS_ANSWER = f"post_type = {ANSWER}"
_THREAD_ID = f"if({_IS_QUESTION}, post_id, parent_id)"


def classify_posts(posts: DataFrame) -> DataFrame:
    """Add ``kind``, the ``question_id`` of the post's thread and, for questions, ``solved``.

    Posts with a null type or id are ``rejected``. A question is solved if ``accepted_id`` is set, even if that post
    does not exist.
    """
    is_rejected = F.expr("post_type IS NULL OR post_id IS NULL")
    kind = (
        F.when(is_rejected, "rejected")
        .when(F.expr(_IS_QUESTION), "question")
        .when(F.expr(_IS_ANSWER), "answer")
    )
    return posts.withColumns(
        {
            "kind": kind.otherwise("other"),
            "question_id": F.when(~is_rejected, F.expr(_THREAD_ID)),
            "solved": F.when(
                ~is_rejected & F.expr(_IS_QUESTION), F.expr("accepted_id IS NOT NULL")
            ),
        }
    )


def to_thread_rows(posts: DataFrame) -> DataFrame:
    """Map each post to a single-post thread row: ``(question_id, asked, tag, solved, n_replies, n_answers)``."""
    is_valid_question = f"post_type <=> {QUESTION} AND post_id IS NOT NULL"
    return posts.selectExpr(
        f"{_THREAD_ID} AS question_id",
        f"{is_valid_question} AS asked",
        f"if({is_valid_question}, tag, NULL) AS tag",
        f"{is_valid_question} AND accepted_id IS NOT NULL AS solved",
        f"if(post_type != {QUESTION}, 1L, 0L) AS n_replies",
        f"if({_IS_ANSWER}, 1L, 0L) AS n_answers",
    )


def aggregate_threads(posts: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return ``(question_id, asked, tag, solved, n_replies, n_answers, *extra_aggs)`` for every thread.

    Questions and replies are combined in one aggregation instead of a join, so posts are scanned once, large threads
    are partially aggregated before the shuffle, and streaming input is supported. ``asked`` is false if the thread has
    only replies. Duplicate question rows resolve to the greatest tag, with ties going to the solved row.
    """
    question = f"if({_IS_QUESTION} AND post_id IS NOT NULL, struct(tag, accepted_id IS NOT NULL AS solved), NULL)"
    threads = posts.groupBy(F.expr(_THREAD_ID).alias("question_id")).agg(
        F.expr(f"max({question}) AS question"),
        F.expr(f"count_if(post_type != {QUESTION}) AS n_replies"),
        F.expr(f"count_if({_IS_ANSWER}) AS n_answers"),
        *extra_aggs,
    )
    return threads.selectExpr(
        "question_id",
        "question IS NOT NULL AS asked",
        "question.*",
        *threads.columns[2:],
    )


def scored_questions(posts: DataFrame) -> DataFrame:
    """Return each question's thread row with its ``score`` and its answers' ``best_score`` and ``mean_score``."""
    score_exprs = [
        f"max(if({_IS_QUESTION}, score, NULL)) AS score",
        f"max(if({_IS_ANSWER}, score, NULL)) AS best_score",
        f"avg(if({_IS_ANSWER}, score, NULL)) AS mean_score",
    ]
    return (
        aggregate_threads(posts, *map(F.expr, score_exprs))
        .filter("asked")
        .drop("asked")
    )


def question_answer_counts(posts: DataFrame) -> DataFrame:
    """Return ``(question_id, tag, solved, n_replies, n_answers)``. Replies to unknown questions are ignored."""
    return aggregate_threads(posts).filter("asked").drop("asked")


def answer_count_column(answers: str) -> str:
    """Return the ``aggregate_threads`` column that counts answers for a rule in ``ANSWER_COLUMN_BY_RULE``."""
    if answers not in ANSWER_COLUMN_BY_RULE:
        raise ValueError(
            f"answers must be one of {sorted(ANSWER_COLUMN_BY_RULE)}, not {answers!r}"
        )
    return ANSWER_COLUMN_BY_RULE[answers]


def tag_totals(
    questions: DataFrame, answers: str = "non_question", *group_cols: Column | str
) -> DataFrame:
    """Return additive question and answer counts per tag, split into solved and unsolved."""
    count_col = answer_count_column(answers)
    return questions.groupBy("tag", *group_cols).agg(
        F.expr("count_if(solved) AS n_solved"),
        F.expr(f"sum(if(solved, {count_col}, 0)) AS answers_solved"),
        F.expr("count_if(NOT solved) AS n_unsolved"),
        F.expr(f"sum(if(solved, 0, {count_col})) AS answers_unsolved"),
    )


def with_tag_means(totals: DataFrame) -> DataFrame:
    """Add the mean answers per solved and unsolved question to ``tag_totals``. With no questions, a mean is null."""
    statuses = ("solved", "unsolved")
    return totals.withColumns(
        {f"mean_answers_{s}": F.try_divide(f"answers_{s}", f"n_{s}") for s in statuses}
    )


def tag_stats(questions: DataFrame, answers: str = "non_question") -> DataFrame:
    """Return ``TAG_STATS_COLUMNS`` for each tag. Null tags form their own group."""
    return with_tag_means(tag_totals(questions, answers)).select(*TAG_STATS_COLUMNS)


def tags_and_missing_questions(
    posts: DataFrame, answers: str = "non_question"
) -> DataFrame:
    """Compute tag statistics and find missing questions in a single scan.

    Rows where ``asked`` is true hold ``TAG_STATS_COLUMNS``; the rest hold a missing question's ``parent_id`` and
    ``n_answers``.
    """
    totals = tag_totals(
        aggregate_threads(posts),
        answers,
        "asked",
        F.expr("if(asked, NULL, question_id) AS parent_id"),
    )
    stats = with_tag_means(totals.filter("asked OR answers_unsolved > 0"))
    return stats.selectExpr(
        *TAG_STATS_COLUMNS,
        "asked",
        "parent_id",
        "if(asked, 0, answers_unsolved) AS n_answers",
    )


def rank_tags(stats: DataFrame) -> DataFrame:
    """Add each tag's ``position``, ordering by ``n_solved`` descending, then by tag with nulls first."""
    return with_position(stats, [F.desc("n_solved"), F.asc_nulls_first("tag")])


def tag_report(posts: DataFrame, answers: str = "non_question") -> DataFrame:
    """Return sorted and ranked ``tag_stats`` for all questions in ``posts``."""
    return rank_tags(tag_stats(question_answer_counts(posts), answers))


def dangling_answers(posts: DataFrame, strict: bool = False) -> DataFrame:
    """Return ``(parent_id, n_refs, n_answers)`` for missing questions that are referenced by replies."""
    replies = posts.filter(f"post_type != {QUESTION}")
    questions = posts.filter(_IS_QUESTION)
    n_answers = F.expr(f"count_if({_IS_ANSWER}) AS n_answers")
    return find_dangling_references(
        replies, "parent_id", questions, "post_id", n_answers, strict=strict
    )


def top_scored_posts(posts: DataFrame, k: int = 100) -> DataFrame:
    """Return ``(post_id, score, position)`` for the top ``k`` posts, using each post's maximum score."""
    max_scores = (
        posts.filter("score IS NOT NULL")
        .groupBy("post_id")
        .agg(F.max("score").alias("score"))
    )
    return top_k(max_scores, "score", k, ["post_id"])


def deduplicate_posts(posts: DataFrame) -> DataFrame:
    """Deduplicate on ``post_id``, keeping the greatest row ordered by tag, accepted answer, score, parent and type."""
    max_version = F.max(
        F.struct("tag", "accepted_id", "score", "parent_id", "post_type")
    ).alias("version")
    fields = ["post_type", "accepted_id", "parent_id", "score", "tag"]
    return (
        posts.groupBy("post_id")
        .agg(max_version)
        .select("post_id", *(f"version.{name}" for name in fields))
    )


def accepted_answer_audit(posts: DataFrame) -> DataFrame:
    """Return ``(question_id, accepted_id, accepted_score, best_score, status)`` for every accepted answer.

    ``status`` is ``missing`` if the accepted post does not exist, ``foreign`` if it is not an answer to this question,
    ``outscored`` if another answer has a higher score, and ``ok`` otherwise.
    """
    # A question and its accepted answer share the key (question id, answer id), so one aggregation matches them.
    solved_questions_and_answers = posts.filter(
        f"{_IS_QUESTION} AND accepted_id IS NOT NULL OR {_IS_ANSWER}"
    )
    key_exprs = (
        f"{_THREAD_ID} AS question_id",
        f"if({_IS_QUESTION}, accepted_id, post_id) AS accepted_id",
    )
    acceptances = solved_questions_and_answers.groupBy(*map(F.expr, key_exprs)).agg(
        F.expr(f"bool_or({_IS_QUESTION}) AS claimed"),
        F.expr(f"bool_or({_IS_ANSWER}) AS answered"),
        F.expr(f"max(if({_IS_ANSWER}, score, NULL)) AS accepted_score"),
    )
    acceptances = checkpoint(acceptances.filter("claimed"))
    answers = posts.filter(_IS_ANSWER).selectExpr("parent_id AS question_id", "score")
    best_scores = answers.groupBy("question_id").agg(F.max("score").alias("best_score"))
    known_ids = posts.selectExpr("post_id AS accepted_id", "true AS known").distinct()

    audited = salted_join(acceptances, best_scores, "question_id", "left")
    audited = salted_join(audited, known_ids, "accepted_id", "left")
    status = (
        F.when(F.col("known").isNull(), "missing")
        .when(~F.col("answered"), "foreign")
        .when(F.expr("accepted_score < best_score"), "outscored")
        .otherwise("ok")
    )
    return audited.select(
        "question_id",
        "accepted_id",
        "accepted_score",
        "best_score",
        status.alias("status"),
    )


def tag_answer_distribution(questions: DataFrame) -> DataFrame:
    """Return ``(tag, n_answers, n_questions, n_solved, cumulative_share)``.

    Each window partition holds a tag's distinct answer counts: at most sqrt(2A) + 1 rows for A answers.
    """
    tag_window = Window.partitionBy("tag")
    share = F.sum("n_questions").over(tag_window.orderBy("n_answers")) / F.sum(
        "n_questions"
    ).over(tag_window)
    histogram = questions.groupBy("tag", "n_answers").agg(
        F.count("*").alias("n_questions"), F.count_if("solved").alias("n_solved")
    )
    return histogram.withColumn("cumulative_share", share)


def tag_export_changes(old_posts: DataFrame, new_posts: DataFrame) -> DataFrame:
    """For each tag in the new export, count its questions and each type of change since the old export."""
    old = question_answer_counts(old_posts).alias("old")
    new = question_answer_counts(new_posts).alias("new")
    conditions = {
        "n_questions": "true",
        "n_new": "old.solved IS NULL",
        "n_newly_solved": "new.solved AND NOT old.solved",
        "n_reopened": "old.solved AND NOT new.solved",
        "n_retagged": "old.solved IS NOT NULL AND new.tag IS DISTINCT FROM old.tag",
        "n_more_answers": "new.n_answers > old.n_answers",
    }
    by_tag = new.join(old, "question_id", "left").groupBy("new.tag")
    return by_tag.agg(
        *(
            F.expr(f"count_if({condition}) AS {name}")
            for name, condition in conditions.items()
        )
    )


def top_unanswered_questions(posts: DataFrame, k: int = 10) -> DataFrame:
    """Return ``(tag, question_id, score, position, n_open)``: each tag's top ``k`` unsolved, unanswered questions."""
    unanswered = (
        scored_questions(posts)
        .filter("NOT solved AND n_answers = 0")
        .select("tag", "question_id", "score")
    )
    unanswered = checkpoint(unanswered)
    totals = unanswered.groupBy(F.col("tag").alias("_tag")).agg(
        F.count("*").alias("n_open")
    )
    top_questions = top_k_per_group(
        unanswered, ["tag"], [F.desc_nulls_last("score"), "question_id"], k
    )
    return top_questions.join(totals, F.expr("tag <=> _tag")).drop("_tag")
