"""Test entity resolution of name variants. All names are fictional, and the typos are deliberate."""

import random
from collections import defaultdict
from string import ascii_uppercase

import pytest

from tallymill.operators.identity import MatchingConfig, resolve_identities

SCHEMA = "row_id bigint, last_name string, first_name string, middle_name string"

# Each list holds one person's rows, with the canonical spelling first.
PEOPLE = [
    [("VELZOR", "ANNIKA", "B")] * 6
    + [
        ("Velzor ", "annika", "b"),
        ("VÉŁZÖR", "ANNIKA", "B"),
        ("VELOR", "ANNIKA", "B"),
        ("VELZOR", "ANINKA", "B"),
    ]
    + [
        ("VELZUR", "ANNIKA", "B"),
        ("VELZORR", "ANNIKA", "B"),
        ("VELZOR", "ANNIKA", None),
    ],
    [("ORM", "UI", "THALORA")] * 2 + [("ORM", "UI", "THALOA")],
    # A typo matches the closest name, even when a more frequent name is nearly as close.
    [("BRANDT", "UWE", "K")] * 5 + [("BRANXT", "UWE", "K")],
    [("BRANTS", "UWE", "K")] * 9,
    # A missing middle name is filled in regardless of how often it is missing, even if the row also has a typo.
    [("QUELNYR", "IDA", "B")] * 10 + [("QUELNYR", "IDA", "")] * 3,
    [("SULFAL", "OTTO", "M")] * 4 + [("SULFL", "OTTO", "")],
    # Two frequent names at edit distance 1 are not merged.
    [("TALBRA", "JO", "")] * 4,
    [("TALBRO", "JO", "")] * 3,
    # Short names at edit distance 1 are not merged either.
    [("ROE", "AL", "")] * 9,
    [("RO", "AL", "")],
    # A name with no middle name stays unmatched when it has two candidates of similar frequency.
    [("NYRMOX", "ED", "A")] * 3,
    [("NYRMOX", "ED", "C")] * 2,
    [("NYRMOX", "ED", "")],
]
# Rows with null or empty names have nothing to match on, so each resolves to a separate person.
NAMELESS_PEOPLE = [[(None, None, None)], [("", "", "")]]


def run_entity_resolution(spark, people, config=MatchingConfig()):
    """Return the predicted clusters and the expected clusters, each as sets of row IDs, and the resolved rows."""
    labeled_names = [
        (label, name) for label, spellings in enumerate(people) for name in spellings
    ]
    log_df = spark.createDataFrame(
        [(row_id, *name) for row_id, (_, name) in enumerate(labeled_names)], SCHEMA
    )
    resolved_rows = sorted(resolve_identities(log_df, config).collect())
    assert [row.row_id for row in resolved_rows] == list(range(len(labeled_names)))
    predicted = defaultdict(set)
    expected = defaultdict(set)
    for row, (label, _) in zip(resolved_rows, labeled_names):
        predicted[row.person_id].add(row.row_id)
        expected[label].add(row.row_id)
    assert all(person_id == min(row_ids) for person_id, row_ids in predicted.items())
    return (
        set(map(frozenset, predicted.values())),
        set(map(frozenset, expected.values())),
        resolved_rows,
    )


@pytest.mark.parametrize("repeats", [1, 3])
def test_resolves_known_cases_regardless_of_row_duplication(
    spark, tiny_slices, repeats
):
    predicted, expected, resolved_rows = run_entity_resolution(
        spark, [spellings * repeats for spellings in PEOPLE] + NAMELESS_PEOPLE * repeats
    )
    assert predicted == expected
    assert {row.person_name for row in resolved_rows if row.person_id == 0} == {
        "VELZOR ANNIKA B"
    }


def test_short_names_match_when_min_length_is_lowered(spark):
    predicted, expected, _ = run_entity_resolution(
        spark,
        [[("ROE", "AL", "")] * 9 + [("RO", "AL", "")]],
        MatchingConfig(min_length=1),
    )
    assert predicted == expected


def test_cluster_recall_is_high_with_random_typos(spark):
    rng = random.Random(4)

    def generate_names(n):
        return [
            "".join(rng.choices(ascii_uppercase, k=rng.randint(5, 9))) for _ in range(n)
        ]

    def corrupt_name(last, first, middle):
        i = rng.randrange(4)
        last_with_deletion = last[:i] + last[i + 1 :]
        first_with_transposition = first[:i] + first[i + 1] + first[i] + first[i + 2 :]
        variants = [
            (last_with_deletion, first, middle),
            (last, first_with_transposition, middle),
            (last, first, ""),
            (last.lower(), first, middle),
        ]
        return rng.choice(variants)

    last_names = generate_names(400)
    first_names = generate_names(60)
    canonical_names = {
        (rng.choice(last_names), rng.choice(first_names), rng.choice("ABCDEFG"))
        for _ in range(1000)
    }
    predicted, expected, _ = run_entity_resolution(
        spark,
        [
            [name] * rng.randint(1, 5) + [corrupt_name(*name)]
            for name in sorted(canonical_names)
        ],
    )
    assert len(predicted & expected) >= 0.97 * len(expected)
