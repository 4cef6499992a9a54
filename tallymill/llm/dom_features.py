"""Array representation of parsed DOM nodes, with feature extraction and tree-consistent label decoding."""

from collections.abc import Iterable

import numpy as np

from tallymill.llm import dom
from tallymill.llm.arrays import change_mask
from tallymill.llm.dom_names import NameModel, name_words

TAG_GROUPS = (
    {"p", "pre", "blockquote"},
    {"h1"},
    dom.HEADING_TAGS - {"h1"},
    {"ul", "ol", "dl"},
    {"li", "dd", "dt"},
    {"table", "thead", "tbody", "tr", "td", "th", "caption"},
    {"figure", "figcaption"},
    {"div"},
    {"section"},
)
TAG_TO_GROUP = {tag: group for group, tags in enumerate(TAG_GROUPS) for tag in tags}
PARAGRAPH, HEADLINE, HEADING = range(3)
# Log odds assigned to root nodes, which always contain any main text on their page.
CERTAIN_LOG_ODDS = 20.0


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


class DomNodes:
    """DOM nodes for a batch of pages, in document order. Each root is its own parent."""

    def __init__(self, pages: Iterable[str | None]):
        forest = dom.DomForest()
        for html in pages:
            forest.add_page((html or "").removeprefix("\ufeff"))
        self.texts = forest.texts
        self.names = forest.names
        self.cues = np.array(forest.cues, np.int64)
        self.depths = np.array(forest.depths, np.int64)
        self.link_chars = np.array(forest.link_chars, np.int64)
        self.chars = np.fromiter(map(len, self.texts), np.int64)
        self.numbers, self.is_text = np.arange(len(self.texts)), self.chars > 0
        self.parents = np.where(
            self.depths > 0, np.array(forest.parents, np.int64), self.numbers
        )
        self.roots, self.pages = (
            np.flatnonzero(self.depths == 0),
            np.cumsum(self.depths == 0) - 1,
        )
        # Text nodes inherit the tag of their enclosing element.
        self.elements = np.where(self.is_text, self.parents, self.numbers)
        self.groups = np.array(
            [TAG_TO_GROUP.get(tag, -1) for tag in forest.tags], np.int64
        )[self.elements]
        by_depth = np.argsort(self.depths, kind="stable")
        self.levels = np.split(
            by_depth, np.flatnonzero(change_mask(self.depths[by_depth]))
        )[2:]

    def in_subtree(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its descendants."""
        sums = values.astype(np.float64)
        for level in reversed(self.levels):
            np.add.at(sums, self.parents[level], sums[level])
        return sums

    def inherited(
        self, values: np.ndarray, combine: np.ufunc = np.bitwise_or
    ) -> np.ndarray:
        """Reduce ``values`` over each node and its ancestors with ``combine`` (bitwise OR by default)."""
        values = values.copy()
        for level in self.levels:
            values[level] = combine(values[level], values[self.parents[level]])
        return values

    def nearest(self, mask: np.ndarray) -> np.ndarray:
        """Return each node's nearest ancestor-or-self selected by ``mask``, falling back to the root."""
        ancestors = self.numbers.copy()
        for level in self.levels:
            ancestors[level] = np.where(
                mask[level], level, ancestors[self.parents[level]]
            )
        return ancestors

    def best_of_page(self, scores: np.ndarray) -> np.ndarray:
        """Return the first highest-scoring node of each page, or its root if no score is positive."""
        return np.lexsort((-np.maximum(scores, 0), self.pages))[self.roots]

    def decode(
        self, log_odds: np.ndarray, conditional_odds: np.ndarray | float = 0.0
    ) -> np.ndarray:
        """Return a mask of the most likely main-text nodes, such that every selected node's parent is also selected.

        The bottom-up pass scores each node as its own log odds plus its children's positive scores. The top-down pass
        selects a node if its parent is selected and its score is positive after adding ``conditional_odds``, the log
        odds conditioned on the parent containing main text.
        """
        scores = log_odds.copy()
        for level in reversed(self.levels):
            np.add.at(scores, self.parents[level], np.maximum(scores[level], 0))
        return ~self.inherited(scores + conditional_odds * (self.depths > 0) <= 0)

    def _relations(self, anchors: np.ndarray) -> list[np.ndarray]:
        """Compute each node's position relative to its page's anchor node. Pages without an anchor use their root."""
        is_anchor = np.zeros(len(self.numbers), bool)
        is_anchor[anchors] = True
        contains_anchor = self.in_subtree(is_anchor) > 0
        anchor = anchors[self.pages]
        lca_depth = self.depths[self.nearest(contains_anchor)]
        is_inside = self.inherited(is_anchor)
        is_before = self.numbers < anchor
        depth = self.depths[anchor]
        return [
            contains_anchor,
            is_inside,
            is_before,
            depth > 0,
            self.depths - lca_depth,
            depth - lca_depth,
        ]

    def _among_siblings(
        self, chars: np.ndarray, n_texts: np.ndarray
    ) -> list[np.ndarray]:
        """Compute sibling counts (all and same-shaped), adjacent siblings' text lengths and repeated-item features."""
        order = np.lexsort((self.depths, self.parents))
        is_first = change_mask(self.parents[order], self.depths[order])
        sizes = chars[order]
        prev_chars = np.empty_like(chars)
        next_chars = np.empty_like(chars)
        prev_chars[order], next_chars[order] = np.roll(sizes, 1) * ~is_first, np.roll(
            sizes * ~is_first, -1
        )
        shape_keys = (self.parents * 16 + self.groups + 1) * 8 + np.minimum(
            n_texts, 7
        ).astype(np.int64)
        shape_keys[self.roots] = ~self.roots
        _, shape_ids, shape_counts = np.unique(
            shape_keys, return_inverse=True, return_counts=True
        )
        is_item = (shape_counts[shape_ids] > 1) & (n_texts > 1)
        columns = [
            np.bincount(self.parents)[self.parents],
            shape_counts[shape_ids],
            prev_chars,
            next_chars,
        ]
        return [
            *(column[self.elements] for column in columns),
            self.inherited(is_item),
            self.in_subtree(is_item),
        ]

    def _flanks(self, chars: np.ndarray) -> list[np.ndarray]:
        """Sum ``chars`` over each element's preceding and following siblings; return both sums and their minimum."""
        order = np.argsort(self.parents, kind="stable")
        totals = np.bincount(self.parents, chars, len(chars))
        cumulative = np.empty_like(totals)
        cumulative[order] = np.cumsum(chars[order])
        following = np.cumsum(totals)[self.parents] - cumulative
        preceding = totals[self.parents] - following - chars
        return [
            column[self.elements]
            for column in (preceding, following, np.minimum(preceding, following))
        ]

    def _namesakes(self, chars: np.ndarray) -> list[np.ndarray]:
        """Count siblings with the same tag group and names, and compute their share of the parent's text.

        Class names vary between sites, but a site typically uses the same ones for all of its paragraphs.
        """
        name_ids = {
            names: index for index, names in enumerate(dict.fromkeys(self.names))
        }
        keys = (
            np.fromiter(map(name_ids.get, self.names), np.int64) * 16 + self.groups + 1
        )
        _, group_ids = np.unique(
            np.where(self.depths > 0, keys, -1) * len(keys) + self.parents,
            return_inverse=True,
        )
        shares = np.bincount(group_ids, chars)[group_ids] / chars[self.parents].clip(1)
        return [np.bincount(group_ids)[group_ids][self.elements], shares[self.elements]]

    def _openings(self, chars: np.ndarray) -> list[np.ndarray]:
        """Flag nodes that start with a heading, and count the words in their longest name that prefixes it."""
        first_texts = np.append(np.flatnonzero(self.is_text), 0)[
            np.cumsum(self.is_text) - self.is_text
        ]
        is_titled = np.isin(self.groups[first_texts], (HEADLINE, HEADING)) & (chars > 0)
        overlap = np.zeros(len(chars))
        for node in np.flatnonzero(is_titled).tolist():
            if names := self.names[node]:
                title = name_words(self.texts[first_texts[node]][: 2 * len(names)])
                overlap[node] = max(
                    len(name) * (name == title[: len(name)])
                    for name in map(name_words, names.split())
                )
        return [is_titled, overlap]

    def features(self, model: NameModel) -> np.ndarray:
        """Build the ``(n_features, n_nodes)`` matrix of subtree density, tag, depth, sibling and name features."""
        punctuation = np.array(
            [text.count(".") + text.count(",") for text in self.texts], np.int64
        )
        node_counts = (
            self.chars,
            self.link_chars,
            self.is_text,
            np.ones(len(punctuation)),
        )
        chars, link_chars, n_texts, n_nodes = map(self.in_subtree, node_counts)
        link_ratio = link_chars / chars.clip(1)
        root = self.roots[self.pages]
        container = self.parents[self.elements]
        share = chars / chars[root].clip(1)
        offsets = np.cumsum(self.chars) - self.chars
        columns = [
            self.is_text,
            self.depths,
            chars,
            n_texts,
            chars / n_texts.clip(1),
            chars / n_nodes,
            link_ratio,
            share,
        ]
        columns += [
            self.in_subtree(punctuation) / chars.clip(1),
            (offsets - offsets[root]) / chars[root].clip(1),
        ]
        columns += [
            chars / chars[container].clip(1),
            link_ratio[container],
            share[container],
            n_texts[container],
        ]
        columns += [self.groups == group for group in range(len(TAG_GROUPS))]
        columns += [
            self.in_subtree(self.is_text & (self.groups == group))
            for group in (PARAGRAPH, HEADLINE, HEADING)
        ]
        columns += self._among_siblings(chars, n_texts) + self._namesakes(chars)
        columns += self._flanks((chars - link_chars) * (self.groups == PARAGRAPH))

        ancestor_cues = self.inherited(self.cues)[self.parents]
        articles = self.in_subtree(self.cues & dom.ARTICLE > 0)
        columns += [self.cues & cue > 0 for cue in dom.CUES]
        columns += [ancestor_cues & cue > 0 for cue in (dom.ARTICLE, dom.CONTENT)]
        columns += [
            self.cues & ~(dom.ARTICLE | dom.CONTENT) > 0,
            articles,
            articles / articles[root].clip(1),
        ]
        columns += [self.in_subtree(self.cues & dom.CONTROL > 0) / n_texts.clip(1)]
        columns += self._openings(chars)

        evidence = model.evidence(self.names)
        columns += [
            *evidence,
            *(evidence[:2] + evidence[2:4]),
            self.inherited(evidence[2], np.maximum)[self.parents],
        ]
        columns += [self.in_subtree(evidence[0].clip(max=0)) - evidence[0].clip(max=0)]
        return np.array(columns, np.float32)

    def context(self, log_odds: np.ndarray) -> np.ndarray:
        """Build page-context features from the ``log_odds`` that a node contains main text given that its parent does.

        Text is weighted by its lowest-confidence ancestor and used to locate three anchors per page: the container
        with the most body text, the first heading, and that heading's nearest ancestor with non-heading text. The size
        of the last distinguishes a complete article, which little main text follows, from a headline and its lead.
        """
        root = self.roots[self.pages]
        container = self.parents[self.elements]
        non_link = self.chars - self.link_chars
        expected = non_link.astype(np.float64)
        max_child_odds = np.full(len(non_link), -CERTAIN_LOG_ODDS)
        for level in reversed(self.levels):
            np.add.at(
                expected,
                self.parents[level],
                expected[level] * _sigmoid(log_odds[level]),
            )
            np.maximum.at(max_child_odds, self.parents[level], log_odds[level])
        gap = log_odds - max_child_odds[self.parents]
        # If a node contains main text, at least one child must too, even when every child has low odds.
        min_odds = self.inherited(
            np.where(self.depths > 0, np.maximum(log_odds, gap), CERTAIN_LOG_ODDS),
            np.minimum,
        )
        weights = non_link * _sigmoid(min_odds)
        is_main = self.is_text & (min_odds >= 0)
        in_article = self.in_subtree(
            weights * (self.inherited(self.cues) & dom.ARTICLE > 0)
        )
        shares = [
            x / expected[root].clip(1)
            for x in (expected, expected[container], in_article, in_article[root])
        ]

        rank = 2 * (self.groups == HEADLINE) + (self.groups == HEADING)
        body_weights = weights * (1 + (self.groups == PARAGRAPH)) * (rank == 0)
        body = self.best_of_page(np.bincount(container, body_weights, len(weights)))
        headline = self.best_of_page(rank * is_main)
        article = self.nearest(self.in_subtree(is_main & (rank == 0)) > 0)[headline]
        relations = (
            column
            for anchors in (body, headline, article)
            for column in self._relations(anchors)
        )
        is_after = ~self.inherited(self.numbers == article[self.pages]) & (
            self.numbers > article[self.pages]
        )
        sizes = (
            self.in_subtree(x * (rank == 0))[article][self.pages] * is_after
            for x in (weights, is_main)
        )
        return np.array(
            [
                log_odds,
                log_odds[self.elements],
                gap,
                min_odds,
                *shares,
                *relations,
                *sizes,
            ],
            np.float32,
        )
