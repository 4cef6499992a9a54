"""Tests for main-text extraction, using synthetic HTML pages."""

import html
import re
from itertools import product

import numpy as np
import pytest

from tallymill.llm import queries
from tallymill.llm.boosting import RIDGE, fit_trees, log_odds
from tallymill.llm.dom_features import DomNodes
from tallymill.llm.extraction import extract_main_text, fit_extractor, fit_on_pages
from tallymill.llm.layouts import SyntheticPage
from tests.llm import site_styles
from tests.llm.corpora import collect_by_id, generate_text, read_table_records

FIRST_PARAGRAPH = "The ferry left at dawn, and by noon the island was a grey line behind it. Nobody on deck spoke of going back."
SECOND_PARAGRAPH = "On the mainland, the harbour office had closed for the winter, so the crew tied up beside the old crane."
COMMENT_TEXT = (
    "Readers have plenty to say, and some of them say it at length, with commas, full stops and all. "
    * 2
)
MENU_HTML = '<a href="/">Home</a> <a href="/n">News</a> <a href="/c">Contact us</a>'
ARTICLE_HTML = f"<h1>Last ferry</h1><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
SITE_PAGES = {
    "semantic": f"<header><h1>Coast Post</h1><nav>{MENU_HTML}</nav></header><main><article>{ARTICLE_HTML}</article>"
    f'<section id="comments"><h2>Replies</h2><article><p>{COMMENT_TEXT}</p></article></section></main>'
    f"<aside><p>{COMMENT_TEXT}</p></aside><footer>Printed by the sea.</footer>",
    "named boxes": f'<div class="cookie-bar">{COMMENT_TEXT}<button>OK</button></div><div id="topMenu">{MENU_HTML}</div>'
    f'<div class="post-body"><h1>Last ferry</h1><p>{FIRST_PARAGRAPH}<div class="ad-slot">{COMMENT_TEXT}</div><p>{SECOND_PARAGRAPH}</div>'
    f'<div class="user-comments">{f"<div><p>{COMMENT_TEXT}</p></div>" * 9}</div><div class="site-footer">Imprint</div>',
    "nameless boxes": f"<div><div>{MENU_HTML}</div><div><div>{ARTICLE_HTML}</div><div><h3>More</h3><ul><li>{MENU_HTML}</ul></div></div>"
    "<div>Printed by the sea, since 1901.</div></div>",
    "table": f"<table><tr><td colspan=2>{MENU_HTML}<tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<tr><td>Printed by the sea.</table>",
    "page in a form": f'<form><div class="with-sidebar"><nav>{MENU_HTML}</nav><article>{ARTICLE_HTML}'
    f'<form><label>Your address, please.</label></form><p style="display: none">{COMMENT_TEXT}</p></article></div></form>',
    "bare": ARTICLE_HTML,
}
BODY_HTML = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
COMMENTS_HTML = f'<div class="comments">{f"<div class=comment><p>{COMMENT_TEXT}</p></div>" * 3}</div>'
# Page templates that wrap an article in boilerplate.
BOILERPLATE_TEMPLATES = [
    f"<nav>{MENU_HTML}</nav>{{}}<footer>Printed by the sea.</footer>",
    f"<header><h1>Coast Post</h1></header><nav>{MENU_HTML}</nav>{{}}{COMMENTS_HTML}<footer>Printed by the sea.</footer>",
    f'<div id="menu">{MENU_HTML}</div>{{}}<div class="sidebar"><h3>About us</h3><p>{COMMENT_TEXT}</p></div>',
]
# Article templates with a class or id placeholder, mapped to values that falsely suggest boilerplate.
MISLEADING_ATTRIBUTES = {
    f'<article class="{{}}">{ARTICLE_HTML}</article>': [
        "post category-social",
        "post tag-cookies tag-baking",
        "entry category-advertising",
        "story topic-legal comments-open",
        "hentry section-search",
    ],
    f'<div class="{{}}"><article><h2>Last ferry</h2>{BODY_HTML}</article></div>': [
        "layout has-sidebar",
        "page with-comments",
        "no-ads",
        "site menu-open",
        "contains-sidebar",
        "twoColumnSidebarLeft",
    ],
    f'<form id="{{}}"><nav>{MENU_HTML}</nav><article><h2>Last ferry</h2>{BODY_HTML}</article></form>': [
        "",
        "form1",
        "mainForm",
    ],
    f'<form><div class="{{}}"><h2>Last ferry</h2>{BODY_HTML}</div></form>': [
        "content",
        "story has-share-buttons",
    ],
    f'<article><h1>Last ferry</h1><div class="{{}}">{BODY_HTML}</div></article>': [
        "article-body paywall",
        "entry-content subscription",
        "story-text ads-enabled",
        "content has-newsletter",
        "post-body share-selection",
    ],
}


@pytest.fixture(scope="module")
def extractor(spark):
    return fit_extractor(spark.createDataFrame([], "html string"))


@pytest.mark.parametrize(
    ("markup", "runs"),
    [
        (
            "<p>a <b>b</b>c<br>d\n\t e<p>&lt;f&gt; &amp;amp; &#x1F600;",
            ["a bc d e", "<f> &amp; 😀"],
        ),
        (
            '<title>t</title><script>"</p>"</script><style>p{}</style><!-- <p>c -->x<svg/>y',
            ["xy"],
        ),
        (
            '<DIV title="a > b">1 < 2</div></div></p><ul><li>a<li>b</ul>',
            ["1 < 2", "a", "b"],
        ),
        (
            '<h1><span class="side">T</span>he <i class="ad"><i>end</i></i></h1>',
            ["The end"],
        ),
        ("a<script>never closed", ["a"]),
        ('a<p class="never closed', ["a"]),
    ],
)
def test_parses_html_into_text_runs(markup, runs):
    assert [text for text in DomNodes([markup]).texts if text] == runs


def test_boosting_learns_feature_interaction():
    features = np.random.default_rng(0).normal(size=(5, 6000))
    labels = (features[0] > 0.3) ^ (features[1] > -0.2)
    trees = fit_trees(features[:, :4000], labels[:4000], n_trees=20, depth=3)
    assert np.mean((log_odds(trees, features[:, 4000:]) > 0) == labels[4000:]) > 0.95


def test_each_tree_split_maximises_gain_given_previous_splits():
    rng = np.random.default_rng(0)
    features = rng.integers(0, 6, size=(5, 800))
    labels = features[0] * features[1] + rng.normal(0, 4, 800) > 2 * features[2]
    (tree,), leaves = fit_trees(features, labels, n_trees=1, depth=4), np.zeros(
        800, int
    )

    def split_gain(feature: int, threshold: int) -> float:
        split = 2 * leaves + (features[feature] > threshold)
        return (
            np.bincount(split, labels - 0.5) ** 2 / (np.bincount(split) / 4 + RIDGE)
        ).sum()

    for feature, threshold in tree.questions:
        assert split_gain(feature, threshold) == pytest.approx(
            max(split_gain(*pair) for pair in product(range(5), repeat=2))
        )
        leaves = 2 * leaves + (features[feature] > threshold)


def test_page_features_are_independent_of_other_pages_in_batch(extractor):
    def compute_features(pages: list[str | None]) -> np.ndarray:
        nodes = DomNodes(pages)
        return np.concatenate(
            [nodes.features(extractor.names), nodes.context(np.zeros(len(nodes.texts)))]
        )

    pages = [
        ARTICLE_HTML,
        None,
        "<div></div>",
        *SITE_PAGES.values(),
        *(SyntheticPage(seed).html for seed in range(20)),
    ]
    assert np.array_equal(
        compute_features(pages),
        np.concatenate([compute_features([page]) for page in pages], axis=1),
    )


def test_decode_returns_highest_scoring_consistent_labelling():
    nodes = DomNodes(["<div><p>a<p>b</div><div>c<div>d</div></div>"])
    rng = np.random.default_rng(0)
    labellings = np.array(list(product((False, True), repeat=len(nodes.texts))))
    consistent = labellings[(labellings <= labellings[:, nodes.parents]).all(axis=1)]
    for scores in rng.normal(size=(50, len(nodes.texts))):
        assert (
            nodes.decode(scores) == consistent[(consistent @ scores).argmax()]
        ).all()


def test_decode_excludes_subtree_with_zero_total_score():
    nodes = DomNodes(["<p>a<p>b"])
    assert nodes.decode(np.array([1.0, -1.0, 1.0, -1.0, 1.5])).tolist() == [
        True,
        False,
        False,
        True,
        True,
    ]


@pytest.mark.parametrize("site", SITE_PAGES)
def test_extracts_article_from_hand_written_sites(extractor, site):
    assert extractor.main_blocks([SITE_PAGES[site]]) == [
        ["Last ferry", FIRST_PARAGRAPH, SECOND_PARAGRAPH]
    ]


def find_extraction_mismatches(extractor, pages: dict) -> list:
    extracted = extractor.main_blocks([markup for markup, _ in pages.values()])
    return [key for key, blocks in zip(pages, extracted) if blocks != pages[key][1]]


def test_extracts_article_from_site_builder_templates(extractor):
    assert (
        find_extraction_mismatches(
            extractor,
            site_styles.build_site_pages(
                site_styles.PAGE_TEMPLATES,
                site_styles.IN_ARTICLE_FRAGMENTS,
                site_styles.AFTER_ARTICLE_FRAGMENTS,
            ),
        )
        == []
    )


def test_generalises_to_held_out_templates(extractor):
    pages = site_styles.build_site_pages(
        site_styles.HOLDOUT_PAGE_TEMPLATES,
        site_styles.HOLDOUT_IN_ARTICLE_FRAGMENTS,
        site_styles.HOLDOUT_AFTER_ARTICLE_FRAGMENTS,
    )
    assert len(find_extraction_mismatches(extractor, pages)) <= 0.05 * len(pages)


@pytest.mark.parametrize(
    ("article", "name"),
    [
        (template, name)
        for template in MISLEADING_ATTRIBUTES
        for name in MISLEADING_ATTRIBUTES[template]
    ],
)
def test_misleading_class_or_id_does_not_drop_text(extractor, article, name):
    pages = [
        template.format(article.format(name)) for template in BOILERPLATE_TEMPLATES
    ]
    assert extractor.main_blocks(pages) == [
        ["Last ferry", FIRST_PARAGRAPH, SECOND_PARAGRAPH]
    ] * len(pages)


@pytest.mark.parametrize(
    "heading",
    ["Social history", "The search", "Legal background", "A new menu", "Navigation"],
)
@pytest.mark.parametrize(
    "chapter",
    ['<section id="{}"><h2>{}</h2><p>{}</p></section>', '<h2 id="{}">{}</h2><p>{}</p>'],
)
def test_keeps_sections_with_boilerplate_keywords_in_heading(
    extractor, chapter, heading
):
    chapter = chapter.format(
        heading.lower().replace(" ", "-"), heading, SECOND_PARAGRAPH
    )
    pages = [
        template.format(
            f"<article><h1>Last ferry</h1><p>{FIRST_PARAGRAPH}</p>{chapter}</article>"
        )
        for template in BOILERPLATE_TEMPLATES
    ]
    assert extractor.main_blocks(pages) == [
        ["Last ferry", FIRST_PARAGRAPH, heading, SECOND_PARAGRAPH]
    ] * len(pages)


@pytest.mark.parametrize(
    "first_item", ["Two crates of salt", '<a href="/s">Two crates of salt</a>']
)
def test_keeps_link_only_list_items(extractor, first_item):
    list_html = f'<ul><li>{first_item}</li><li><a href="/t">The timetable</a></li></ul>'
    article = f"<article><h1>Last ferry</h1><p>{FIRST_PARAGRAPH}</p>{list_html}<p>{SECOND_PARAGRAPH}</p></article>"
    expected = [
        "Last ferry",
        FIRST_PARAGRAPH,
        "Two crates of salt",
        "The timetable",
        SECOND_PARAGRAPH,
    ]
    assert extractor.main_blocks(
        [template.format(article) for template in BOILERPLATE_TEMPLATES]
    ) == [expected] * len(BOILERPLATE_TEMPLATES)


@pytest.mark.parametrize(
    "furniture",
    [
        COMMENTS_HTML,
        f'<section id="comments"><h2>Comments</h2><p>{COMMENT_TEXT}</p><p>{COMMENT_TEXT}</p></section>',
        f'<div class="social-share">{MENU_HTML}</div>',
        f'<div class="related-posts"><h3>More to read</h3><ul><li>{MENU_HTML}</li></ul></div>',
        f'<div class="sidebar"><p>{COMMENT_TEXT}</p></div>',
        f'<div class="inline-ad leaderboard"><p>{COMMENT_TEXT}</p></div>',
        '<p class="sponsored">Boats for hire, from nine until dusk.</p>',
        '<span class="advert">Boats for hire, from nine until dusk.</span>',
        "<site-ad><div>Boats for hire, from nine until dusk.</div></site-ad>",
        '<div class="newsletter-signup"><p>Get our letter every Friday.</p><input><button>Join</button></div>',
        f"<aside><p>{COMMENT_TEXT}</p></aside>",
        f"<nav>{MENU_HTML}</nav>",
    ],
)
def test_removes_boilerplate_inside_article(extractor, furniture):
    articles = [
        f"<article>{ARTICLE_HTML}{furniture}</article>",
        f'<div class="post has-ads">{ARTICLE_HTML}{furniture}</div>',
    ]
    pages = [
        template.format(article)
        for template in BOILERPLATE_TEMPLATES
        for article in articles
    ]
    assert extractor.main_blocks(pages) == [
        ["Last ferry", FIRST_PARAGRAPH, SECOND_PARAGRAPH]
    ] * len(pages)


@pytest.mark.parametrize("word", ["sidebar", "comments", "ads", "social"])
def test_name_model_distinguishes_roles_from_modifiers(extractor, word):
    def score_selectors(*templates: str) -> list[float]:
        return [
            extractor.names.log_odds(template.format(word))[0] for template in templates
        ]

    assert (
        max(score_selectors(".{}", "#site-{}", ".{}Wrapper"))
        < 0
        < min(score_selectors(".has-{}", ".category-{}", ".{}_enabled"))
    )


def test_learns_site_specific_class_names_from_labelled_pages():
    def make_labelled_page(seed: int) -> tuple[str, str]:
        texts = [f"{seed}{n} {generate_text(10 * seed + n, 30)}." for n in range(4)]
        ad_index = 1 + seed % 3
        divs = (
            f'<div class="{"reklame" if n == ad_index else "absatz"}">{text}</div>'
            for n, text in enumerate(texts)
        )
        return f"<article>{''.join(divs)}</article>", " ".join(
            texts[:ad_index] + texts[ad_index + 1 :]
        )

    synthetic_examples = [
        (layout.html, layout.main_text) for layout in map(SyntheticPage, range(100))
    ]
    site_extractor = fit_on_pages(
        *zip(*map(make_labelled_page, range(40)), *synthetic_examples)
    )
    pages, expected = zip(*map(make_labelled_page, range(100, 106)))
    assert tuple(map(" ".join, site_extractor.main_blocks(pages))) == expected


def test_generalises_to_unseen_layouts(extractor):
    layouts = list(map(SyntheticPage, range(10_000, 10_300)))
    actual_words = [
        set(" ".join(blocks).split())
        for blocks in extractor.main_blocks([layout.html for layout in layouts])
    ]
    expected_words = [set(layout.main_text.split()) for layout in layouts]
    assert (
        np.mean(
            [
                (len(a & b) + 1) / (len(a | b) + 1)
                for a, b in zip(actual_words, expected_words)
            ]
        )
        > 0.95
    )


def test_handles_edge_case_pages(spark, extractor):
    paragraphs = [generate_text(seed, 30) + "." for seed in range(5_000)]
    cases = {
        None: "",
        "": "",
        "<": None,
        "<<<>>>&#;\x00": None,
        f"<nav>{MENU_HTML}</nav>": "",
        FIRST_PARAGRAPH: FIRST_PARAGRAPH,
    }
    cases["<article><p>" + "<p>".join(paragraphs)] = " ".join(paragraphs)
    cases["<div>" * 3_000 + ARTICLE_HTML] = (
        f"Last ferry {FIRST_PARAGRAPH} {SECOND_PARAGRAPH}"
    )
    pages_df = spark.createDataFrame(
        [(markup, 7) for markup in [*cases, *cases]], "html string, text int"
    )
    rows = extract_main_text(pages_df, extractor).collect()
    assert len(rows) == 2 * len(cases) and all(
        cases[row.html] in (None, row.text) for row in rows
    )
    assert extract_main_text(pages_df.limit(0), extractor).collect() == []


def test_query_returns_article_element_text(spark, data_dir):
    def extract_article_text(markup: str) -> str:
        element = re.search("(?s)<article>.*</article>", markup)[0]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", element)).split())

    expected = {
        page["page_id"]: extract_article_text(page["html"])
        for page in read_table_records(data_dir, "pages")
    }
    rows = collect_by_id(queries.page_texts(spark, data_dir), "page_id")
    assert {i: row.text for i, row in rows.items()} == expected
    assert all(row.n_chars == len(row.text) for row in rows.values())
