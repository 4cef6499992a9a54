"""Entity resolution for the visitor log: match name spellings that refer to the same person."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.names import (
    fold_name,
    is_one_edit_apart,
    deletion_neighborhood_keys,
)
from tallymill.operators.joins import salted_join
from tallymill.operators.visits import visitor_name
from tallymill.scratch import checkpoint, scratch_table

_NAME_PARTS = ["last_name", "first_name", "middle_name"]


@dataclass(frozen=True)
class MatchingConfig:
    """Thresholds for correcting a spelling. They use frequency ratios, so matching is independent of log size.

    A deletion, insertion or transposition is corrected to a spelling at least ``slip_ratio`` times as frequent, and a
    substitution to one at least ``dominance`` times as frequent. A name without a middle name is merged into the
    matching full name that is at least ``dominance`` times as frequent as all others combined. The corrected name
    must have at least ``min_length`` letters, because one edit to a shorter name usually gives a different valid
    name; set it to 1 to match names of any length.
    """

    slip_ratio: float = 1.0
    dominance: float = 5.0
    min_length: int = 5


def resolve_identities(
    visits: DataFrame, config: MatchingConfig = MatchingConfig()
) -> DataFrame:
    """Return ``(row_id, visitor, person_id, person_name)`` for every row of the log.

    Names are first normalised to remove case, accents, spaces and punctuation. Each spelling is then mapped to a
    more frequent one that is one edit away, and each name without a middle name to the dominant matching full
    name. Each step remaps a spelling at most once, and only to a target that is not itself remapped, so chains of
    similar names cannot merge unrelated people.

    ``person_id`` is the person's smallest ``row_id`` and ``person_name`` their most frequent spelling. A row
    missing both last and first name is treated as a separate person. All matching runs on distinct spellings.
    """
    normalised_name = F.concat_ws(" ", *map(fold_name, _NAME_PARTS))
    rows = checkpoint(
        visits.select("row_id", visitor_name(), normalised_name.alias("name"))
    )
    raw_spellings = rows.filter("NOT startswith(name, '  ')").groupBy("name", "visitor")
    raw_spellings = raw_spellings.agg(
        F.expr("count(*) AS n"), F.expr("min(row_id) AS first_row")
    )
    name_stats = raw_spellings.groupBy("name").agg(
        F.expr("sum(n) AS n"),
        F.expr("min(first_row) AS first_row"),
        F.expr("min(struct(-n, visitor)).visitor AS usual"),
    )
    name_mapping = checkpoint(name_stats.withColumn("person", F.col("name")))
    name_mapping = _apply_corrections(
        name_mapping, _find_typo_corrections(_split_names(name_mapping), config)
    )
    spellings = name_mapping.groupBy("person").agg(F.sum("n").alias("n"))
    name_mapping = _apply_corrections(
        name_mapping, _find_middle_name_corrections(_split_names(spellings), config)
    )

    person_window = Window.partitionBy("person")
    identities = name_mapping.select(
        "name",
        F.min("first_row").over(person_window).alias("person_id"),
        F.max(F.expr("struct(n, name = person, usual)"))
        .over(person_window)["usual"]
        .alias("person_name"),
    )
    return salted_join(
        rows, identities, "name", "left", sizes=name_mapping.select("name", "n")
    ).selectExpr(
        "row_id",
        "visitor",
        "coalesce(person_id, row_id) AS person_id",
        "coalesce(person_name, visitor) AS person_name",
    )


def _split_names(spellings: DataFrame) -> DataFrame:
    """Return ``(person, n, last, first, middle)``, given one row per normalised name."""
    parts = (
        f"split_part(person, ' ', {i}) AS {part}"
        for i, part in enumerate(("last", "first", "middle"), 1)
    )
    return spellings.selectExpr("person", "n", *parts)


def _apply_corrections(name_mapping: DataFrame, corrections: DataFrame) -> DataFrame:
    """Apply ``(person, target)`` corrections. The join is not skewed: a person has only typo variants of two names."""
    joined = name_mapping.join(scratch_table(corrections), "person", "left")
    return checkpoint(
        joined.withColumn("person", F.coalesce("target", "person")).drop("target")
    )


def _find_similar_spellings(spellings: DataFrame, min_length: int) -> DataFrame:
    """Pair each spelling with every higher-ranked candidate, ``meant``, that differs slightly in one ``part``.

    Spellings are ranked by frequency first. Names one edit apart become equal after deleting at most one letter from
    each, so these deletion variants are the blocking keys. With the rest of the name fixed, a block's size is bounded
    by the number of single-letter insertions into its key.
    """
    stack_args = "last, array(NULL, first, middle), first, array(last, NULL, middle), middle, array(last, first, NULL)"
    parts = spellings.selectExpr(
        "person", "n", f"stack(3, {stack_args}) AS (part, rest)"
    )
    parts = parts.filter(F.length("part") >= max(1, min_length - 1))
    part_counts = checkpoint(parts.groupBy("part").count())
    blocking_keys = part_counts.select(
        "part", F.explode(deletion_neighborhood_keys(F.col("part"))).alias("block")
    )
    shared_blocks = blocking_keys.withColumn(
        "size", F.count("*").over(Window.partitionBy("block"))
    ).filter("size > 1")
    block_members = scratch_table(
        salted_join(parts, shared_blocks.drop("size"), "part", sizes=part_counts)
    )
    rank_key = F.expr("struct(n, length(part) AS length, part, person)")
    candidates = block_members.select("block", "rest", rank_key.alias("meant"))
    return block_members.join(candidates, ["block", "rest"]).filter(
        rank_key < F.col("meant")
    )


def _find_typo_corrections(spellings: DataFrame, config: MatchingConfig) -> DataFrame:
    """Return ``(person, target)`` for spellings with a single typo.

    A spelling without a middle name represents everyone with that first and last name, so it can also match people
    who always gave their middle name.
    """
    base_names = spellings.groupBy("last", "first").agg(F.sum("n").alias("n"))
    base_names = base_names.selectExpr(
        "*", "concat(last, ' ', first, ' ') AS person", "'' AS middle"
    )
    candidate_pairs = _find_similar_spellings(
        checkpoint(spellings.filter("middle != ''").unionByName(base_names)),
        config.min_length,
    )
    source_part = F.col("part")
    target_part = F.col("meant.part")
    is_substitution = (F.length(source_part) == F.length(target_part)) & (
        F.levenshtein(source_part, target_part, 1) == 1
    )
    min_ratio = F.when(is_substitution, config.dominance).otherwise(config.slip_ratio)
    typos = candidate_pairs.filter(
        (F.length(target_part) >= config.min_length)
        & is_one_edit_apart(source_part, target_part)
    )
    corrections = typos.filter(F.col("meant.n") >= min_ratio * F.col("n")).selectExpr(
        "person", "meant", "meant.person AS target"
    )
    corrections = scratch_table(corrections)
    unchained_corrections = corrections.join(
        corrections.selectExpr("person AS target"), "target", "left_anti"
    )
    return unchained_corrections.groupBy("person").agg(
        F.expr("max(meant).person AS target")
    )


def _find_middle_name_corrections(
    spellings: DataFrame, config: MatchingConfig
) -> DataFrame:
    """Return ``(person, target)``, mapping names without a middle name to the dominant matching full name."""
    name_groups = spellings.groupBy("last", "first").agg(
        F.expr("max(if(middle = '', person, NULL)) AS bare"),
        F.expr("max(if(middle != '', struct(n, person), NULL)) AS best"),
        F.expr("sum(if(middle != '', n, 0)) AS n_full"),
    )
    unambiguous_groups = name_groups.filter(
        f"bare IS NOT NULL AND best.n >= {config.dominance}D * (n_full - best.n)"
    )
    return unambiguous_groups.selectExpr("bare AS person", "best.person AS target")
