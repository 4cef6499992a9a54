"""Tests for writing and reading token files. The texts are synthetic and file corruption is simulated."""

from collections import Counter
from itertools import accumulate, chain
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tallymill.errors import JobError, OutputExistsError
from tallymill.llm import queries, vbyte, word_encoder
from tallymill.llm.token_files import TokenFormat, read_token_files, write_token_files
from tallymill.llm.tokenizer_files import tokenizer_path
from tallymill.llm.word_encoder import WordEncoder
from tallymill.session import sql_settings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_table_records,
)


@pytest.fixture(scope="module")
def tokenizer_file() -> str:
    return tokenizer_path(queries.WORD_TOKENIZER)


@pytest.fixture(scope="module")
def library_ids(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


@pytest.fixture(
    scope="module",
    params=[(queries.WORD_TOKENIZER, True), ("byte_bpe_50k.json", False)],
)
def encoder(request):
    instance = WordEncoder(Path(tokenizer_path(request.param[0])).read_text("utf-8"))
    assert instance.splits_at_white_space == request.param[1]
    return instance


def list_token_files(output_dir: str) -> list[Path]:
    return sorted(Path(output_dir).glob("tokens/*/part-*"))


def test_vbyte_encoding_matches_hand_computed_example():
    encoded = vbyte.encode(np.array([1, 0x0302, 0x060504, 0x0A090807, 255]))
    assert encoded == bytes([0b11_10_01_00, 0, *range(1, 11), 255, 0, 0, 0])


@given(
    st.lists(
        st.sampled_from([8, 16, 24, 32]).flatmap(
            lambda bits: st.integers(0, 2**bits - 1)
        )
    )
)
@settings(deadline=None, database=None)
def test_vbyte_uses_minimal_byte_widths_and_round_trips(numbers):
    encoded = vbyte.encode(np.array(numbers, np.uint32))
    padded = numbers + [0] * (-len(numbers) % 4)
    assert len(encoded) == len(padded) // 4 + sum(
        max(1, (number.bit_length() + 7) // 8) for number in padded
    )
    assert vbyte.decode(encoded, len(numbers)).tolist() == numbers


@given(
    st.lists(
        st.none() | st.text() | st.text("aΣİ's1.\u0301\u00a0\u1100\u1161\x1c \t\n"),
        max_size=5,
    )
)
@settings(deadline=None, database=None, max_examples=200)
def test_cached_word_encoding_matches_whole_text_encoding(encoder, texts):
    texts = [*texts, "an <|endoftext|>inside"]
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        encoder.tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in texts
    ]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def test_word_cache_size_is_bounded(tokenizer_file, library_ids, monkeypatch):
    monkeypatch.setattr(word_encoder, "MEMO_BYTES", 5_000)
    encoder = WordEncoder(Path(tokenizer_file).read_text("utf-8"))
    for seed in range(30):
        assert (
            encoder.encode(pa.array([generate_text(seed, 50)]))[0].tolist()
            == library_ids(generate_text(seed, 50))[:-1]
        )
        assert len(encoder._words) < 300


def test_edge_case_rows_round_trip_in_doc_id_order(
    spark, out, tokenizer_file, library_ids
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 200_000),
        "twice",
        "twice",
        "one id",
        "two texts",
        "no id",
    ]
    doc_ids = [*range(2**62, 2**62 - len(EDGE_CASE_TEXTS), -1), -4, 7, 7, 9, 9, None]
    docs_df = make_documents_df(
        spark, texts, doc_ids, content=texts, origin=texts, first=texts
    )
    token_format = write_token_files(docs_df, out, tokenizer_file, 2)
    rows = read_token_files(spark, out).orderBy("start").collect()
    assert [row.doc_id for row in rows] == [None, *sorted(doc_ids[:-1])]
    actual = ((row.doc_id, *row.ids) for row in rows)
    expected = ((i, *library_ids(t)) for i, t in zip(doc_ids, texts))
    assert Counter(actual) == Counter(expected)
    assert [*(row.start for row in rows), token_format.n_tokens] == list(
        accumulate((len(r.ids) for r in rows), initial=0)
    )
    with pytest.raises(OutputExistsError):
        write_token_files(docs_df, out, tokenizer_file, 2)


def test_duplicate_doc_ids_are_written_in_deterministic_order(
    spark, tmp_path, tokenizer_file
):
    texts = [generate_text(seed, 5) for seed in range(20)]
    results = []
    for name, input_texts in (("forward", texts), ("backward", texts[::-1])):
        write_token_files(
            make_documents_df(spark, input_texts, [1] * 20),
            str(tmp_path / name),
            tokenizer_file,
            2,
        )
        results.append(
            read_token_files(spark, str(tmp_path / name)).orderBy("start").collect()
        )
    assert results[0] == results[1]


def test_files_are_ordered_by_name_frequency_ranked_and_splittable(
    spark, out, tokenizer_file, library_ids
):
    texts = [generate_text(seed, seed % 90) for seed in range(600)]
    with sql_settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        write_token_files(
            make_documents_df(spark, texts),
            out,
            tokenizer_file,
            2,
            file_tokens=4_000,
            block_bytes=2_000,
        )
    expected = list(chain.from_iterable(map(library_ids, texts)))
    token_format = TokenFormat.from_json(Path(out, "format.json").read_text())
    token_counts = Counter(expected)
    blocks = [
        block
        for path in list_token_files(out)
        for block in token_format.blocks(path.read_bytes())
    ]
    assert len(blocks) > 2 * len(list_token_files(out)) > 20
    assert np.concatenate([block.ids for block in blocks]).tolist() == expected
    assert token_format.ids_by_rank.tolist() == sorted(
        token_counts, key=lambda i: (-token_counts[i], i)
    )
    assert sum(path.stat().st_size for path in list_token_files(out)) < 1.7 * len(
        expected
    )
    with sql_settings(spark, {"spark.sql.files.maxPartitionBytes": 2_500}):
        rows = read_token_files(spark, out).collect()
    assert [i for row in sorted(rows) for i in row.ids] == expected


def test_read_fails_on_corrupt_block(spark, out, tmp_path, tokenizer_file):
    write_token_files(
        make_documents_df(spark, [generate_text(1, 100)]), out, tokenizer_file, 2
    )
    content = bytearray(list_token_files(out)[0].read_bytes())
    corrupt_dir = tmp_path / "damaged"
    content[100] ^= 1
    (corrupt_dir / "tokens").mkdir(parents=True)
    (corrupt_dir / "tokens/part-0").write_bytes(content)
    (corrupt_dir / "format.json").write_bytes(Path(out, "format.json").read_bytes())
    with pytest.raises(PythonException, match="damaged"):
        read_token_files(spark, str(corrupt_dir)).collect()


@pytest.mark.parametrize("fault", ["missing", "cut after a block", "doubled"])
def test_read_rejects_missing_truncated_or_duplicated_file(
    spark, out, tmp_path, tokenizer_file, fault
):
    docs_df = make_documents_df(spark, [generate_text(seed, 40) for seed in range(30)])
    copy_dir = tmp_path / "copy"
    sync_marker = write_token_files(
        docs_df, out, tokenizer_file, 2, file_tokens=800, block_bytes=500
    ).marker.encode()
    first_part, *other_parts = (path.read_bytes() for path in list_token_files(out))
    parts_by_fault = {
        "missing": [],
        "cut after a block": [first_part.split(sync_marker)[0] + sync_marker],
        "doubled": [first_part, first_part],
    }
    (copy_dir / "tokens").mkdir(parents=True)
    (copy_dir / "format.json").write_bytes(Path(out, "format.json").read_bytes())
    for part_index, content in enumerate(parts_by_fault[fault] + other_parts):
        (copy_dir / f"tokens/part-{part_index}").write_bytes(content)
    with pytest.raises(JobError, match="were written"):
        read_token_files(spark, str(copy_dir))


def test_empty_input_writes_no_token_files(spark, out, tokenizer_file):
    assert (
        write_token_files(make_documents_df(spark, []), out, tokenizer_file, 2).n_tokens
        == 0
    )
    assert read_token_files(spark, out).collect() == list_token_files(out) == []


def test_unset_tokenizer_dir_raises_descriptive_error(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(JobError, match="set TOKENIZER_DIR"):
        tokenizer_path("any.json")


def test_query_matches_tokenizers_library(spark, data_dir, library_ids):
    expected, start = [], 0
    for doc in sorted(
        read_table_records(data_dir, "documents"), key=lambda doc: doc["doc_id"]
    ):
        ids = np.array(library_ids(doc["text"]), "<u4")
        expected.append((doc["doc_id"], start, len(ids), crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(queries.token_file_digests(spark, data_dir).collect()) == expected
