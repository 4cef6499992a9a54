import json

from tallymill.llm.__main__ import QUERIES, main
from tests.llm.corpora import make_documents_df


def test_writes_query_result_as_parquet(spark, odd_dir, out, capsys):
    assert len(QUERIES) == 13
    main(["document_secrets", odd_dir, out])
    assert (
        spark.read.parquet(out).count()
        == json.loads(capsys.readouterr().out)["rows"]
        == 15
    )


def test_spelling_groups_maps_variants_to_root_word(spark, tmp_path, out):
    # The misspelling is intentional test data.
    make_documents_df(
        spark, ["Harbour, harbour. " * 13, "harbor " * 5, None]
    ).write.parquet(str(tmp_path / "documents.parquet"))
    main(["spelling_groups", str(tmp_path), out])
    actual = sorted(spark.read.parquet(out).select("word", "root", "n").collect())
    assert actual == [("harbor", "harbour", 5), ("harbour", "harbour", 26)]
