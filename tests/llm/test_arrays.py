import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallymill.llm.arrays import Words, ngram_hashes, row_slices
from tests.llm.corpora import words

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("ab\x00é😀 \t\n\x0b\x1c ", max_size=40), max_size=8
)


@settings(deadline=None, database=None)
@given(TEXTS_STRATEGY)
def test_tokenize_hash_and_join_match_python_reference(texts):
    tokenized = Words.of(pa.array(["skipped", *texts], pa.string())[1:])
    tokens = [word for text in texts for word in words(text)]
    assert tokenized.join(np.arange(len(tokens)), tokenized.counts).to_pylist() == [
        " ".join(words(text)) for text in texts
    ]
    for n in (1, 2, 3, 7):
        ngrams = [tuple(tokens[i : i + n]) for i in range(len(tokens) - n + 1)]
        hashes = ngram_hashes(tokenized.hashes(), n).tolist()
        assert (
            len(set(zip(ngrams, hashes, strict=True)))
            == len(set(ngrams))
            == len(set(hashes))
        )


def test_row_slices_cover_all_rows_without_splitting_texts():
    texts = pa.array(["a" * 6, None, "b" * 30, "c", "d"])
    assert list(row_slices(texts, 10)) == [slice(0, 3), slice(3, 5)]
    assert not list(row_slices(texts[:0]))
