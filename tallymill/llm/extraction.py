"""Main-text extraction from web pages: boosted trees score each DOM node, then decoding makes the labels consistent.

There are no hard rules based on a single tag or word. The first-stage ensemble scores each node conditioned on its
parent containing main text. Those scores locate the likely headline and body, which the second-stage ensemble uses as
context to score every node.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.llm import dom
from tallymill.llm.boosting import ObliviousTree, fit_trees, log_odds
from tallymill.llm.dom_features import HEADING, HEADLINE, PARAGRAPH, DomNodes
from tallymill.llm.dom_names import NameModel, fit_name_model
from tallymill.llm.frames import (
    Columns,
    to_valid_utf8,
    training_sample,
    with_computed_columns,
)
from tallymill.llm.layouts import SyntheticPage

FIRST_STAGE_ODDS_NOISE = 2.0


def _with_context_features(
    nodes: DomNodes, features: np.ndarray, stage1_odds: np.ndarray | None = None
) -> np.ndarray:
    """Append page-context features to ``features``. Without first-stage log odds, all text is weighted equally."""
    odds = np.zeros(len(nodes.texts)) if stage1_odds is None else stage1_odds
    return np.concatenate([features, nodes.context(odds)])


@dataclass(frozen=True)
class Extractor:
    """The fitted extraction models, in the order they are applied."""

    names: NameModel
    first_trees: list[ObliviousTree]
    final_trees: list[ObliviousTree]

    def main_blocks(self, pages: Sequence[str | None]) -> list[list[str]]:
        """Return the main-text blocks of each page, in document order."""
        nodes = DomNodes(pages)
        features = nodes.features(self.names)
        stage1_odds = log_odds(
            self.first_trees, _with_context_features(nodes, features)
        )
        scores = log_odds(
            self.final_trees, _with_context_features(nodes, features, stage1_odds)
        )
        selected = np.flatnonzero(nodes.decode(scores, stage1_odds) & nodes.is_text)
        blocks = [[] for _ in pages]
        for node, page in zip(selected.tolist(), nodes.pages[selected].tolist()):
            blocks[page].append(nodes.texts[node])
        return blocks


def _weak_labels_from_tags(nodes: DomNodes) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the nodes that tags alone label as main text and the nodes they leave ambiguous.

    Labels are only derived for pages with exactly one ``article`` element, which must contain a heading. A nested
    container with a name or cue could be either an advert or an article section, so its text is ambiguous.
    """
    is_article = nodes.cues & dom.ARTICLE > 0
    has_one_article = nodes.in_subtree(is_article)[nodes.roots][nodes.pages] == 1
    is_main = (
        is_article
        & has_one_article
        & (nodes.in_subtree(np.isin(nodes.groups, (HEADLINE, HEADING))) > 0)
    )
    inside = nodes.inherited(is_main)
    has_hint = (nodes.cues > 0) | np.fromiter(map(bool, nodes.names), bool)
    ambiguous = nodes.inherited(inside & has_hint & ~is_main) | (
        nodes.in_subtree(is_main)[nodes.roots][nodes.pages] == 0
    )
    return inside & ~ambiguous, ambiguous


def _label_nodes(
    nodes: DomNodes, main_texts: Sequence[str | None]
) -> tuple[np.ndarray, np.ndarray]:
    """Return whether each node's subtree contains main text, and a mask of the nodes whose label is known."""
    has_truth = np.array([text is not None for text in main_texts], bool)[nodes.pages]
    padded = [f" {text} " for text in main_texts]
    in_truth = np.array(
        [f" {text} " in padded[page] for text, page in zip(nodes.texts, nodes.pages)],
        bool,
    )
    weak_labels, ambiguous = _weak_labels_from_tags(nodes)
    labels = (
        nodes.in_subtree(nodes.is_text & np.where(has_truth, in_truth, weak_labels)) > 0
    )
    return labels, has_truth | labels | (
        nodes.in_subtree(nodes.is_text & ambiguous) == 0
    )


def fit_on_pages(pages: Sequence[str], main_texts: Sequence[str | None]) -> Extractor:
    """Fit an extractor on pages and their main texts. Pages whose main text is None get weak labels from their tags."""
    nodes = DomNodes(pages)
    labels, has_label = _label_nodes(nodes, main_texts)
    has_label &= nodes.in_subtree(nodes.chars) > 0
    indices = np.flatnonzero(has_label & labels[nodes.parents] & (nodes.depths > 0))
    paragraph_chars = (nodes.chars - nodes.link_chars) * (nodes.groups == PARAGRAPH)
    is_prose = nodes.in_subtree(2 * paragraph_chars - nodes.chars) > 0
    names = fit_name_model(
        [nodes.names[i] for i in indices],
        nodes.pages[indices],
        labels[indices],
        is_prose[indices],
    )

    features = nodes.features(names)
    stage1_features = _with_context_features(nodes, features)
    first_trees = fit_trees(stage1_features.take(indices, axis=1), labels[indices])
    # The first stage is less accurate on unseen pages than on training data. Noise teaches the second to correct it.
    noise = np.random.default_rng(0).laplace(0, FIRST_STAGE_ODDS_NOISE, len(labels))
    stage2_features = _with_context_features(
        nodes, features, log_odds(first_trees, stage1_features) + noise
    )
    return Extractor(
        names,
        first_trees,
        fit_trees(stage2_features.compress(has_label, axis=1), labels[has_label]),
    )


def fit_extractor(
    pages: DataFrame,
    main_text: str | None = None,
    sample_pages: int = 200,
    max_sample_bytes: int = 200_000,
    generated_pages: int = 3_000,
) -> Extractor:
    """Fit an extractor on a sample of the ``html`` column plus ``generated_pages`` synthetic pages.

    ``main_text`` optionally names a column with the ground-truth text of some pages. The sample has at most
    ``sample_pages`` pages of at most ``max_sample_bytes`` each, and prioritises pages with ground truth. If the input
    is empty, only the synthetic pages are used.
    """
    truth = F.col(main_text) if main_text else F.lit(None).cast("string")
    df = pages.filter(F.octet_length("html") <= max_sample_bytes).select(
        to_valid_utf8("html"), truth.alias("truth")
    )
    sampled_df = training_sample(
        df.withColumn("unknown", F.isnull("truth")), "html", "unknown", sample_pages
    )
    sample_rows = sampled_df.orderBy("unknown", F.xxhash64("html")).take(sample_pages)
    examples = [(row["html"], row["truth"]) for row in sample_rows]
    examples += [
        (page.html, page.main_text)
        for page in map(SyntheticPage, range(generated_pages))
    ]
    return fit_on_pages(*zip(*examples))


def extract_main_text(
    pages: DataFrame, extractor: Extractor, separator: str = " "
) -> DataFrame:
    """Add a ``text`` column with the main text of ``html``, removing boilerplate (menus, adverts, forms, comments).

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with ``separator``
    in document order. Null or empty HTML, or a page without main text, yields an empty string. Unclosed and stray tags
    are tolerated, with no limit on page length or nesting depth. A subtree with log odds of exactly zero is excluded.
    Rows are processed independently, including duplicates, and empty input returns no rows. Other columns pass
    through; an existing ``text`` column is replaced.
    """

    def extract(html: pa.Array) -> Columns:
        return {
            "text": [
                separator.join(blocks)
                for blocks in extractor.main_blocks(html.to_pylist())
            ]
        }

    return with_computed_columns(pages, "text string", extract, text="html")
