"""Input columns whose names collide with an operator's internal columns pass through unchanged. The texts and email address are synthetic."""

import pytest

from tallymill.llm import (
    embeddings,
    jaccard,
    mixing,
    pii,
    quality,
    secret_scan,
    substrings,
)
from tests.llm.corpora import make_documents_df, generate_text

INTERNAL_COLUMN_NAMES = "_slice _slices _HOT _word _bits _computed _row _row_ _later _content _first _repeats _links row count".split()


def build_domain_mixture(docs_df):
    return mixing.mix_domains(
        docs_df,
        mixing.fit_domain_model(docs_df.selectExpr("doc_id", "text", "'en' AS domain")),
        {},
    )


OPERATORS = {
    "embeddings": embeddings.embedding_near_duplicates,
    "rated documents": lambda docs_df: build_domain_mixture(docs_df).documents,
    "mixed corpus": lambda docs_df: mixing.with_copy_number(
        build_domain_mixture(docs_df).corpus
    ),
    "near duplicates": jaccard.drop_near_duplicates,
    "passages": substrings.remove_repeated_passages,
    "quality": quality.judge_quality,
    "personal data": pii.find_personal_data,
    "secrets": secret_scan.scan_secrets,
}


@pytest.mark.parametrize("operator", OPERATORS)
def test_preserves_rows_and_columns_on_name_collision(spark, operator):
    docs_df = make_documents_df(
        spark,
        [
            f"{generate_text(0, 60)} {generate_text(seed, 60)} anna@post.example"
            for seed in range(1, 11)
        ],
    )
    embedding_exprs = (
        "doc_id AS vec_id",
        "array(1F, float(doc_id)) AS embedding",
        "0 AS label",
    )
    docs_df = docs_df.selectExpr(
        "*", *embedding_exprs, *(f"doc_id AS {name}" for name in INTERNAL_COLUMN_NAMES)
    )
    rows = (
        OPERATORS[operator](docs_df).select("doc_id", *INTERNAL_COLUMN_NAMES).collect()
    )
    assert sorted(rows) == [(i,) * (1 + len(INTERNAL_COLUMN_NAMES)) for i in range(10)]
