"""Load the vocabulary of a SentencePiece model into arrays for vectorised search over many texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from tallymill.llm.merges import NO_PIECE, MergeHistory
from tallymill.llm.tokenizer_files import tokenizer_path

DEFAULT_MODEL = "piece_bpe_32k.model"
# As in SentencePiece, an out-of-vocabulary character scores this much below the lowest-scoring piece.
UNKNOWN_PENALTY = 10.0
CODE_POINT_BITS = 21


@dataclass(frozen=True)
class Vocabulary:
    """Pieces indexed by id, plus a trie of the reversed pieces in which ``edges[i]`` leads to node ``i + 1``."""

    ids: dict[str, int]
    surfaces: pa.Array
    scores: np.ndarray
    merges: MergeHistory | None
    byte_ids: np.ndarray
    prefix: str
    longest: int
    edges: np.ndarray
    node_pieces: np.ndarray

    @property
    def unknown_score(self) -> float:
        """The score of an out-of-vocabulary character."""
        return float(self.scores.min()) - UNKNOWN_PENALTY


def _build_reverse_trie(pieces: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted edges ``parent << CODE_POINT_BITS | character`` and each node's piece id, or ``NO_PIECE``."""
    nodes, edges = {"": 0}, []
    for depth in range(1, max(map(len, pieces)) + 1):
        suffixes = {piece[-depth:] for piece in pieces if len(piece) >= depth}
        for edge, suffix in sorted(
            (nodes[s[1:]] << CODE_POINT_BITS | ord(s[0]), s) for s in suffixes
        ):
            edges.append(edge)
            nodes[suffix] = len(edges)
    return np.array([*edges, np.iinfo(np.int64).max]), np.array(
        [pieces.get(suffix, NO_PIECE) for suffix in nodes]
    )


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load a SentencePiece model file, defaulting to ``DEFAULT_MODEL`` in the ``TOKENIZER_DIR`` directory.

    The model must be lossless: byte fallback, no normalisation, and no piece that spans two words.
    """
    model = SentencePieceProcessor(model_file=path or tokenizer_path(DEFAULT_MODEL))
    surfaces, pieces, byte_ids = [b""] * len(model), {}, {}
    for i in range(len(model)):
        piece_text = model.id_to_piece(i).replace("▁", " ")
        if model.is_byte(i):
            surfaces[i] = bytes([int(piece_text[1:-1], 16)])
            byte_ids[surfaces[i]] = i
        elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
            surfaces[i], pieces[piece_text] = piece_text.encode(), i
    test_text = "A ﬁ  b\t "
    if (
        len(byte_ids) < 256
        or model.decode(model.encode(test_text)) != test_text
        or any(" " in p.lstrip(" ") for p in pieces)
    ):
        raise ValueError(
            "the model needs byte fallback, no normalisation and pieces that stay within a word"
        )

    # Sums of single-precision scores are exact in double precision, so tie-breaking is independent of the window start.
    scores, merges = np.array([model.get_score(i) for i in range(len(model))]), None
    # BPE models store negated merge ranks as scores, whereas unigram models store log probabilities.
    if np.all(scores == np.round(scores)):
        scores, merges = np.zeros_like(scores), MergeHistory(pieces, scores)
        pieces = {piece: i for piece, i in pieces.items() if merges.can_form(i)}
    prefix = " " if model.normalize("a") != "a" else ""
    ids_by_byte = np.array([byte_ids[key] for key in sorted(byte_ids)], np.int32)
    surface_array = pa.array(surfaces, pa.large_binary())
    return Vocabulary(
        pieces,
        surface_array,
        scores,
        merges,
        ids_by_byte,
        prefix,
        max(map(len, pieces)),
        *_build_reverse_trie(pieces)
    )
