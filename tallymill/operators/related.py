"""Find pages related to each league member by co-citation.

For an *ordinary* source, which links to few members, each member is paired with the source's other targets. For a
*directory*, which links to many members, that would be quadratic. Instead, each page gets a ``signature``: the
directories that link to it. Scoring a few seed candidates gives a lower bound on the number of directories that a
member shares with its top targets, and prefix filtering then generates only the candidates that could reach that
bound (Bayardo, Ma and Srikant, 2007).
"""

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.operators.joins import salted_join
from tallymill.operators.links import drop_linkless_rows, with_league_flag
from tallymill.operators.ranking import top_k_per_group
from tallymill.scratch import (
    checkpoint,
    releasing_scratch,
    save_and_measure,
    scratch_table,
)
from tallymill.session import choose_partition_count, sql_settings

# A source that links to more members than this is a directory. Other sources yield at most this many pairs per link.
ORDINARY_MEMBERS = 64
# Target rows (links or pairs) processed and table bytes read per task, regardless of crawl size.
TASK_ROWS, TASK_BYTES = 1_000_000, 16 << 20


def _limit_task_rows(spark: SparkSession, n_rows: int) -> AbstractContextManager[None]:
    """Size partitions by row count. AQE would coalesce them by input bytes, ignoring the fan-out into pairs."""
    settings = {
        "spark.sql.shuffle.partitions": choose_partition_count(
            spark, n_rows, TASK_ROWS
        ),
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.files.maxPartitionBytes": TASK_BYTES,
    }
    return sql_settings(spark, settings)


@releasing_scratch
def related_pages(edges: DataFrame, league: DataFrame, k: int = 5) -> DataFrame:
    """Return ``(page, related, n_shared, position)`` for each member's top ``k`` targets by number of shared sources.

    Counts are exact. Ties are broken by ascending target.
    """
    spark = edges.sparkSession
    edges = drop_linkless_rows(edges).select("src", "dst")
    n_links = edges.count()
    is_directory = f"n_members > {ORDINARY_MEMBERS}"
    with _limit_task_rows(spark, n_links):
        links = checkpoint(with_league_flag(edges.distinct(), league))
        sources = links.groupBy("src").agg(
            F.count("*").alias("size"), F.count_if("to_member").alias("n_members")
        )
        sources, metrics = save_and_measure(
            sources.filter("n_members > 0"),
            directories=f"count_if({is_directory})",
            pairs=f"coalesce(sum(if({is_directory}, 0, size * n_members)), 0)",
        )
    enriched_links = salted_join(
        links, sources, "src", sizes=sources.select("src", "size")
    )
    ordinary_pairs = _count_ordinary_pairs(
        links, enriched_links.filter(f"to_member AND NOT {is_directory}"), sources
    )
    with _limit_task_rows(spark, max(n_links, metrics["pairs"])):
        if not metrics["directories"]:
            return scratch_table(_best(ordinary_pairs, "page", k))
        signature_expr = F.expr(
            "sort_array(collect_list(struct(size, src))).src AS signature"
        )
        by_target = enriched_links.filter(is_directory).groupBy(
            F.col("dst").alias("page"), "to_member"
        )
        listed, ordinary_pairs = checkpoint(by_target.agg(signature_expr)), checkpoint(
            ordinary_pairs
        )
        top_pairs = scratch_table(_best(ordinary_pairs, "page", k).drop("position"))
        viable_pairs = _prune_by_upper_bound(ordinary_pairs, top_pairs, listed, k)
    with _limit_task_rows(spark, n_links):
        # A pair can appear in several candidate sets with partial counts; the maximum is the complete count.
        candidates = top_pairs.unionByName(
            _with_directories(viable_pairs, listed)
        ).unionByName(_top_directory_pairs(listed, k))
        counts = candidates.groupBy("page", "related").agg(
            F.max("n_shared").alias("n_shared")
        )
        return scratch_table(_best(counts, "page", k))


def _best(pairs: DataFrame, group: str, k: int) -> DataFrame:
    return top_k_per_group(pairs, [group], [F.desc("n_shared"), "related"], k)


def _count_ordinary_pairs(
    links: DataFrame, member_links: DataFrame, sources: DataFrame
) -> DataFrame:
    """Return ``(page, related, n_shared)``, counting only ordinary sources."""
    targets = links.selectExpr("src", "dst AS related")
    members = member_links.selectExpr("src", "dst AS page")
    join_sizes = sources.selectExpr(
        "src", f"size * least(n_members, {ORDINARY_MEMBERS})"
    )
    pairs = salted_join(
        targets, members, "src", sizes=join_sizes, salt="hash(related)"
    ).filter("page != related")
    return pairs.groupBy("page", "related").agg(F.count("*").alias("n_shared"))


def _prune_by_upper_bound(
    pairs: DataFrame, top_pairs: DataFrame, listed: DataFrame, k: int
) -> DataFrame:
    """Keep ordinary pairs that could reach their member's k-th count in ``top_pairs`` once directories are added.

    Only signature lengths are joined. A heavily linked member has both the most pairs and the longest signature, so
    copying the signature to every pair would be quadratic.
    """
    lengths = listed.selectExpr("page", "size(signature) AS n_listed")
    thresholds = (
        top_pairs.groupBy("page")
        .agg(F.expr(f"if(count(*) < {k}, 0, min(n_shared)) AS need"))
        .join(lengths, "page")
    )
    for join_key, lookup in (
        ("page", thresholds),
        ("related", lengths.withColumnRenamed("page", "related")),
    ):
        viable_pairs = salted_join(pairs, lookup, join_key).filter(
            "n_shared + n_listed >= need"
        )
        pairs = scratch_table(viable_pairs.drop("n_listed"))
    return pairs.drop("need")


def _with_directories(pairs: DataFrame, listed: DataFrame) -> DataFrame:
    """Add the number of shared directories to ``n_shared`` in ``(page, related, n_shared)``."""
    joined = pairs
    for join_key in ("page", "related"):
        signatures = listed.selectExpr(
            f"page AS {join_key}", f"signature AS of_{join_key}"
        )
        joined = salted_join(
            joined, signatures, join_key, "left", sizes=pairs.groupBy(join_key).count()
        )
    n_shared = "n_shared + coalesce(array_size(array_intersect(of_page, of_related)), 0) AS n_shared"
    return joined.selectExpr("page", "related", n_shared)


def _scored(candidates: DataFrame, listed: DataFrame) -> DataFrame:
    """Return ``(page, related, n_shared)`` for each distinct candidate pair, counting only directories."""
    return _with_directories(
        checkpoint(
            candidates.selectExpr("page", "related", "0L AS n_shared").distinct()
        ),
        listed,
    )


def _find_candidate_targets(
    representatives: DataFrame, top_pairs: DataFrame, entries: DataFrame
) -> DataFrame:
    """Find targets that could share as many directories with a representative as its lowest count in ``top_pairs``.

    Such a target is in at least that many directories, and the prefixes of the two signatures (ordered by ascending
    directory size) must overlap. The join key, ``shelf``, also includes a log-scale bucket of the target's remaining
    signature length, so the long tail of targets in few directories is never paired.
    """
    thresholds = top_pairs.groupBy("page").agg(
        F.expr("int(greatest(min(n_shared), 2)) AS need")
    )
    prefixes = representatives.join(thresholds, "page").filter(
        "size(signature) >= need"
    )
    prefixes = prefixes.selectExpr(
        "page",
        "need",
        "explode(slice(signature, 1, size(signature) - need + 1)) AS directory",
    )
    buckets = checkpoint(entries.groupBy("shelf").count())
    probes = salted_join(
        prefixes, buckets.select("shelf.directory", "shelf"), "directory"
    )
    probes = checkpoint(
        probes.filter("shelf.magnitude >= floor(2 * log2(need))").drop("directory")
    )
    bucket_counts = buckets.toDF("shelf", "n").join(
        probes.groupBy("shelf").count(), "shelf"
    )
    join_sizes = bucket_counts.selectExpr("shelf", "double(n) * count")
    return salted_join(
        entries, probes, "shelf", sizes=join_sizes, salt="hash(related)"
    ).filter("n_left >= need")


def _top_directory_pairs(listed: DataFrame, k: int) -> DataFrame:
    """Return each member's top targets, counting only directories.

    Pages with the same signature have the same scores, so the ranking is computed for one representative member per
    signature, and only the smallest target ids per signature are considered. ``k + 1`` rows are kept because one may
    be the member itself. The seed candidates are each directory's targets with the longest signatures, plus its
    smallest target ids, which win all ties at a count of 1.
    """
    members = listed.filter("to_member").select("page", "signature")
    representatives = checkpoint(
        members.groupBy("signature").agg(F.min("page").alias("page"))
    )
    targets = top_k_per_group(listed, ["signature"], ["page"], k + 1)
    explode_expr = "posexplode(signature) AS (place, directory)"
    entries = targets.selectExpr(
        "page AS related", "size(signature) AS n", explode_expr
    )
    bucket_key = F.expr("struct(directory, floor(2 * log2(n - place)) AS magnitude)")
    entries = checkpoint(
        entries.withColumns({"n_left": F.expr("n - place"), "shelf": bucket_key})
    )

    sort_orders = [F.desc("n"), "related"], ["related"]
    top_by_length, top_by_id = (
        top_k_per_group(entries, ["directory"], order, k + 1) for order in sort_orders
    )
    memberships = representatives.selectExpr("page", "explode(signature) AS directory")
    seed_pairs = salted_join(
        memberships,
        top_by_length.union(top_by_id).select("directory", "related"),
        "directory",
    )
    top_seeds = checkpoint(
        _best(_scored(seed_pairs, listed), "page", k + 1).drop("position")
    )
    top_pairs = _best(
        top_seeds.union(
            _scored(
                _find_candidate_targets(representatives, top_seeds, entries), listed
            )
        ).distinct(),
        "page",
        k + 1,
    )

    top_by_signature = (
        top_pairs.groupBy("page")
        .agg(F.expr("collect_list(struct(related, n_shared)) AS best"))
        .join(representatives, "page")
    )
    member_results = salted_join(members, top_by_signature.drop("page"), "signature")
    return member_results.selectExpr("page", "inline(best)").filter("page != related")
