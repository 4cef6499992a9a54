"""Score DOM elements by their class names, ids and roles, using a model trained on labelled pages.

Each word yields a bag-of-words feature and a positional feature. This lets the model learn that ``sidebar`` and
``sidebar-left`` indicate boilerplate, while ``has-sidebar`` and ``category-social`` only describe an article container.
"""

import re
from collections import Counter
from collections.abc import Container, Sequence
from dataclasses import dataclass

import numpy as np

from tallymill.llm.arrays import counts_to_group_ids

NAME_WORD_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Words on fewer than MIN_PAGES training pages map to UNKNOWN, whose weight then applies to out-of-vocabulary words.
MIN_PAGES, UNKNOWN = 3, "?"
STEPS, LEARNING_RATE = 300, 1.0
# Positional features are much sparser than word features, so they get stronger L2 regularisation.
WORD_RIDGE, PLACE_RIDGE = 0.02, 5.0


def name_words(name: str) -> list[str]:
    """Split a name such as ``topMenu``, ``top-menu`` or ``TOP_MENU`` into lowercase words."""
    return [word.lower() for word in NAME_WORD_RE.findall(name)]


def _tokenize_name(name: str, vocab: Container[str]) -> list[str]:
    """Return the word and positional tokens for a name that starts with its type prefix (e.g. ``#`` for an id)."""
    unknown = name[0] + UNKNOWN
    words = [word if word in vocab else unknown for word in name_words(name)] or [
        unknown
    ]
    positional = (
        [f"only{name[0]} {words[0]}"]
        if len(words) == 1
        else [f"first {words[0]}", f"last {words[-1]}"]
    )
    return [*dict.fromkeys(words), *positional]


@dataclass(frozen=True)
class NameModel:
    """Two logistic regression models that predict from a name whether its element contains main text.

    One is fitted on all elements and the other only on prose elements. For example, ``navigation`` is strong negative
    evidence for a list of links but weak evidence for a prose section, whereas ``comments`` is negative for both.
    """

    numbers: dict[str, int]
    weights: np.ndarray

    def log_odds(self, name: str) -> np.ndarray:
        """Return both models' log odds for one prefixed name."""
        tokens = _tokenize_name(name, self.numbers)
        return self.weights[
            [self.numbers[token] for token in tokens if token in self.numbers]
        ].sum(axis=0)

    def evidence(self, elements: Sequence[str]) -> np.ndarray:
        """Return one feature column per element.

        The features are each model's minimum and maximum log odds over the element's names, the number of names, and
        whether the lowest-scoring name is an id.
        """
        distinct = {names: index for index, names in enumerate(dict.fromkeys(elements))}
        odds = {
            name: self.log_odds(name).tolist()
            for name in set(" ".join(distinct).split())
        }
        columns = np.zeros((len(distinct), 6))
        for column, names in zip(columns, map(str.split, distinct)):
            if names:
                by_model = list(zip(*map(odds.get, names)))
                column[:] = (
                    *map(min, by_model),
                    *map(max, by_model),
                    len(names),
                    min(names, key=odds.get)[0] == "#",
                )
        return columns[[distinct[names] for names in elements]].T


def fit_name_model(
    elements: Sequence[str], pages: np.ndarray, labels: np.ndarray, is_prose: np.ndarray
) -> NameModel:
    """Fit a ``NameModel`` from each element's names, page index, main-text label and prose flag."""
    word_pages = {
        (word, page)
        for names, page in zip(elements, pages.tolist())
        for word in name_words(names)
    }
    known_words = {
        word
        for word, n_pages in Counter(word for word, _ in word_pages).items()
        if n_pages >= MIN_PAGES
    }
    element_ids = counts_to_group_ids([len(names.split()) for names in elements])
    examples = [
        _tokenize_name(name, known_words)
        for names in elements
        for name in names.split()
    ]
    vocab = {}
    tokens = np.array(
        [
            vocab.setdefault(token, len(vocab))
            for example in examples
            for token in example
        ],
        np.intp,
    )
    rows = counts_to_group_ids(
        np.array([len(example) for example in examples], np.intp)
    )
    ridge = np.array([PLACE_RIDGE if " " in token else WORD_RIDGE for token in vocab])

    def fit_adagrad(mask: np.ndarray) -> np.ndarray:
        weights = np.zeros(len(vocab))
        sum_sq_grads = np.full(len(vocab), 1e-9)
        for _ in range(STEPS):
            probs = (
                1 + np.tanh(np.bincount(rows, weights[tokens], len(examples)) / 2)
            ) / 2
            grads = (
                np.bincount(
                    tokens, ((probs - labels[element_ids]) * mask)[rows], len(vocab)
                )
                + ridge * weights
            )
            sum_sq_grads += grads**2
            weights -= LEARNING_RATE * grads / np.sqrt(sum_sq_grads)
        return weights

    return NameModel(
        vocab,
        np.column_stack(
            [fit_adagrad(np.ones(len(element_ids))), fit_adagrad(is_prose[element_ids])]
        ),
    )
