import os
import random
import time
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from tallymill.llm import pieces, queries
from tallymill.llm.vocabulary import DEFAULT_MODEL, UNKNOWN_PENALTY, load_vocabulary
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_text,
    read_table_records,
)


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )


@pytest.fixture(scope="module")
def unigram(vocabulary):
    """Return a unigram vocabulary with the same pieces and synthetic log probabilities, many of them tied."""
    scores = np.random.default_rng(0).integers(-40, -20, len(vocabulary.scores)) / 4
    return replace(vocabulary, merges=None, scores=scores)


@pytest.fixture(scope="module")
def full_viterbi(unigram, library):
    """Return a reference segmenter that runs Viterbi over the whole text, without windowing."""
    piece_to_id = {
        library.id_to_piece(i).replace("▁", " "): i
        for i in unigram.node_pieces.tolist()
        if i >= 0
    }
    unknown_score = unigram.scores.min() - UNKNOWN_PENALTY

    def segment(text: str) -> list[int]:
        text = " " + text if text else ""
        best = [(0.0, 0, [])]
        for end in range(1, len(text) + 1):
            byte_fallback_ids = [
                library.piece_to_id(f"<0x{byte:02X}>")
                for byte in text[end - 1].encode()
            ]
            candidates = [(best[-1][0] + unknown_score, 1, byte_fallback_ids)]
            for n in range(1, min(end, unigram.longest) + 1):
                if (i := piece_to_id.get(text[end - n : end])) is not None:
                    candidates.append((best[end - n][0] + unigram.scores[i], n, [i]))
            best.append(max(candidates))
        path, end = [], len(text)
        while end:
            path, end = best[end][2] + path, end - best[end][1]
        return path

    return segment


@settings(deadline=None, database=None, max_examples=60)
@given(
    st.lists(st.text(max_size=30) | st.text("the ring=-▁\n", max_size=200), max_size=4)
)
def test_arbitrary_text_matches_reference_ids_and_round_trips(
    vocabulary, unigram, library, full_viterbi, texts
):
    column = pa.array(texts, pa.string())
    assert pieces.encode_texts(unigram, column).to_pylist() == list(
        map(full_viterbi, texts)
    )
    ids = pieces.encode_texts(vocabulary, column)
    assert pieces.decode_texts(vocabulary, ids).to_pylist() == texts
    # SentencePiece treats its whitespace marker (U+2581) as a space, so it cannot round-trip texts that contain it.
    assert all(
        actual == library.encode(text)
        for actual, text in zip(ids.to_pylist(), texts)
        if "▁" not in text
    )


def test_runs_longer_than_window_match_whole_text_segmentation(
    vocabulary, unigram, library, full_viterbi
):
    texts = [
        generate_text(1, 600).replace(" ", ""),
        "a" * 1001,
        "=" * 777,
        " " * 333,
        "ab" * 400 + "c",
    ]
    texts += [
        "".join(random.Random(0).choices("日本語の文章😀", k=500)),
        *(" " * n + "x" for n in range(70)),
    ]
    assert pieces.encode_texts(unigram, pa.array(texts)).to_pylist() == list(
        map(full_viterbi, texts)
    )
    assert pieces.encode_texts(
        vocabulary, pa.array(texts)
    ).to_pylist() == library.encode(texts)


@pytest.fixture(scope="module", params=["bpe", "unigram"])
def model(request, library, tmp_path_factory):
    """Load one model file with tallymill and SentencePiece. The unigram variant has the same pieces, with synthetic scores that sum without rounding error."""
    proto = ModelProto.FromString(library.serialized_model_proto())
    rng = random.Random(0)
    if request.param == "unigram":
        proto.trainer_spec.model_type = TrainerSpec.UNIGRAM
        for piece in proto.pieces:
            piece.score = rng.randrange(-40, -20) / 4 * (piece.type == piece.NORMAL)
    path = tmp_path_factory.mktemp("model") / "pieces.model"
    path.write_bytes(proto.SerializeToString())
    return load_vocabulary(str(path)), SentencePieceProcessor(model_file=str(path))


def generate_periodic_text(seed: int, n_runs: int) -> str:
    """Generate periodic runs of random length, separated by a few other letters."""
    rng = random.Random(seed)
    units = rng.choices(["=", "-", "a", "ab", "ing", "0", "の", "😀"], k=n_runs)
    return "".join(
        unit * rng.randrange(400) + generate_text(i, i % 9).replace(" ", "")
        for i, unit in enumerate(units)
    )


@pytest.mark.parametrize(
    "make_text",
    [
        lambda: "".join(
            random.Random(0).choices("etaoinshrdlucmfwypvbgkqjxz", k=1_000_000)
        ),
        lambda: "".join(
            random.Random(0).choices(
                "日本語の文章をここに書きます。東京大学とアイス", k=340_000
            )
        ),
        lambda: "x" + "a" * 1_000_000,
        lambda: generate_periodic_text(0, 1_000),
    ],
    ids=["letters", "japanese", "one letter", "stretches"],
)
def test_large_text_without_spaces_encodes_within_time_limit_and_matches_sentencepiece(
    model, make_text
):
    (vocabulary, library), text, start_time = model, make_text(), time.process_time()
    ids = pieces.encode_texts(vocabulary, pa.array([text]))
    assert time.process_time() - start_time < 40
    assert ids[0].as_py() == library.encode(text)
    assert pieces.decode_texts(vocabulary, ids)[0].as_py() == text


def test_runs_ending_at_any_window_offset_match_sentencepiece(model):
    vocabulary, library = model
    texts = [generate_periodic_text(n, 6)[:n] for n in range(130, 500)]
    texts += [generate_text(n, 200).replace(" ", "")[:n] for n in range(130, 500)]
    assert pieces.encode_texts(
        vocabulary, pa.array(texts)
    ).to_pylist() == library.encode(texts)


def test_viterbi_tie_break_prefers_longer_last_piece(vocabulary):
    uniform_vocabulary = replace(
        vocabulary, merges=None, prefix="", scores=np.full(len(vocabulary.scores), -1.0)
    )
    assert {"ab", "bc"} <= vocabulary.ids.keys()
    uniform_vocabulary.scores[vocabulary.ids["abc"]] = -3.0
    assert pieces.encode_texts(uniform_vocabulary, pa.array(["abc"])).to_pylist() == [
        [vocabulary.ids["a"], vocabulary.ids["bc"]]
    ]


def test_bpe_merges_of_random_piece_sequences_match_sentencepiece(vocabulary, library):
    rng = random.Random(1)
    texts = [
        library.decode(rng.choices(range(259, rng.choice([600, len(library)])), k=5))
        for _ in range(20_000)
    ]
    assert pieces.encode_texts(
        vocabulary, pa.array(texts)
    ).to_pylist() == library.encode(texts)


def test_edge_case_rows_round_trip(spark, vocabulary):
    texts = [*EDGE_CASE_TEXTS, "<s> ▁ <0x41>", "x", generate_text(2, 200_000)]
    encoded_df = pieces.encode(
        make_documents_df(spark, texts, ids=None, n_tokens=texts), vocabulary
    )
    rows = collect_by_id(pieces.decode(encoded_df.drop("text"), vocabulary))
    assert [rows[i].text for i in range(len(texts))] == texts
    assert [(rows[i].ids, rows[i].n_tokens) for i in (0, 1)] == [(None, 0), ([], 0)]


def test_handles_invalid_ids_invalid_utf8_and_empty_input(spark, vocabulary, library):
    ids = [
        1,
        library.piece_to_id("▁a"),
        None,
        -5,
        10**6,
        library.piece_to_id("<0xFF>"),
        2,
    ]
    assert (
        pieces.decode(spark.createDataFrame([(ids,)], "ids array<int>"), vocabulary)
        .first()
        .text
        == "a�"
    )
    invalid_utf8_df = pieces.encode(
        spark.sql("SELECT string(x'61FF') AS text"), vocabulary
    )
    assert pieces.decode(invalid_utf8_df, vocabulary).first().text == "a�"
    assert pieces.encode(make_documents_df(spark, []), vocabulary).collect() == []


def test_query_ids_match_sentencepiece(spark, data_dir, library):
    rows = collect_by_id(queries.document_pieces(spark, data_dir))
    expected = {
        doc["doc_id"]: library.encode(doc["text"])
        for doc in read_table_records(data_dir, "documents")
    }
    assert {i: row.ids for i, row in rows.items()} == expected
    assert all(row.round_trip and row.n_tokens == len(row.ids) for row in rows.values())
