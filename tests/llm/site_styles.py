"""Synthetic HTML pages in the markup styles of common site builders. Main content is marked ``[[like this]]``."""

import re
from itertools import product

TITLE = "Harbour towns count the cost of a quiet winter"
ARTICLE_PARAGRAPHS = (
    "The last boat of the season came in on a Tuesday, and by Friday most of the shops along the quay had put up their "
    "shutters. Those who stay through the winter say that it has never been this quiet.",
    "Takings fell by a fifth in two years, according to the traders' association, which blames the new timetable.",
    "Not everyone agrees. The harbour master points out that freight has grown, and that the town has always had to "
    "find a new trade every thirty years or so: first salt, then herring, and then visitors.",
    "A decision on the summer service is expected in March.",
)
USER_COMMENTS = (
    "I grew up there and it was just the same in my day, nobody came after October and we managed well enough.",
    "Good piece, but you left out the bridge, which is the real reason. Once that opened, nobody needed the boat, and "
    "the council knew it perfectly well when they voted for it. I wrote to them three times and never had an answer.",
    "Does anybody know if the chip shop by the crane is still open?",
    "We went last summer and loved it. Such a shame, and I do hope that they find a way to keep the boats going.",
)
AD_TEXT = "Sail to the islands this spring and save a third on every cabin, with breakfast included. Book by Friday."
ABOUT_TEXT = "We are a small paper, run by volunteers, and we have reported on life along this coast since 1901."
NAV_LINKS = "".join(
    f'<li><a href="/">{name}</a></li>'
    for name in ("Home", "News", "Sport", "Weather", "Contact us")
)


def _render_paragraphs(*indices: int, attributes: str = "") -> str:
    return "".join(f"<p{attributes}>[[{ARTICLE_PARAGRAPHS[i]}]]</p>" for i in indices)


def _render_comments(template: str, repeats: int = 1) -> str:
    return "".join(template.format(comment) for comment in USER_COMMENTS * repeats)


# Full-page templates with one placeholder inside the article and one after it.
PAGE_TEMPLATES = {
    "blog": '<div id="page" class="site"><header id="masthead" class="site-header"><p class="site-title">Coast Post</p>'
    f'<nav class="main-navigation"><ul>{NAV_LINKS}</ul></nav></header><div id="primary" class="content-area"><main>'
    '<article id="post-81" class="post-81 post type-post status-publish hentry"><header class="entry-header">'
    f'<h1 class="entry-title">[[{TITLE}]]</h1></header><div class="entry-content">{_render_paragraphs(0, 1)}{{inside}}'
    f'{_render_paragraphs(3)}</div></article>{{after}}</main></div><div id="secondary" class="widget-area">'
    f'<section class="widget widget_text"><h2>About</h2><p>{ABOUT_TEXT}</p></section></div>'
    '<footer id="colophon"><div class="site-info">Made by the sea.</div></footer></div>',
    "grid": f'<div class="navbar navbar-expand-lg"><ul class="navbar-nav">{NAV_LINKS}</ul></div><div class="container">'
    f'<div class="row"><div class="col-md-8"><div class="blog-post"><h2 class="display-5">[[{TITLE}]]</h2>'
    f'{_render_paragraphs(0, 1)}{{inside}}{_render_paragraphs(3)}</div>{{after}}</div><aside class="col-md-4"><div class="p-4 mb-3">'
    f'<h4>About</h4><p>{ABOUT_TEXT}</p></div></aside></div></div><footer class="py-5"><p>Made by the sea.</p></footer>',
    "utility classes": f'<div class="min-h-screen flex flex-col"><header class="border-b"><ul class="flex">{NAV_LINKS}</ul>'
    '</header><main class="mx-auto max-w-3xl px-4"><article class="space-y-4">'
    f'<h1 class="text-3xl font-bold">[[{TITLE}]]</h1>{_render_paragraphs(0, 1, attributes=" class=leading-7")}{{inside}}'
    f'{_render_paragraphs(3, attributes=" class=leading-7")}</article>{{after}}</main>'
    '<footer class="mt-auto text-sm">Made by the sea.</footer></div>',
    "hashed classes": f'<div id="root"><div class="css-1dbjc4n"><nav class="css-x9f2k"><ul>{NAV_LINKS}</ul></nav>'
    f'<div class="css-901oao"><article class="css-7tq1wz"><div class="css-kd8e3"><h1>[[{TITLE}]]</h1></div>'
    f'<section class="css-1r7ky0e">{_render_paragraphs(0, 1, attributes=" class=css-at9mc1")}{{inside}}'
    f'{_render_paragraphs(3, attributes=" class=css-at9mc1")}</section></article>{{after}}</div>'
    '<footer class="css-8xl60i">Made by the sea.</footer></div></div>',
    "newspaper": f'<div class="c-header"><ul class="c-nav__list">{NAV_LINKS}</ul></div><div class="l-page">'
    f'<div class="c-story"><h1 class="c-story__headline">[[{TITLE}]]</h1><div class="c-story__body">'
    f"{_render_paragraphs(0, 1)}{{inside}}{_render_paragraphs(3)}</div></div>{{after}}</div>"
    f'<div class="c-footer"><p>{ABOUT_TEXT}</p></div>',
    "foreign names": f'<div id="kopf"><ul>{NAV_LINKS}</ul></div><div id="inhalt"><article class="beitrag">'
    f"<h1>[[{TITLE}]]</h1>{_render_paragraphs(0, 1)}{{inside}}{_render_paragraphs(3)}</article>{{after}}</div>"
    '<div id="fuss">Made by the sea.</div>',
}
# Main content and boilerplate fragments inserted between the article's paragraphs.
IN_ARTICLE_FRAGMENTS = {
    "chapter named for its heading": f'<div class="market-share"><h2>[[Market share]]</h2>{_render_paragraphs(2)}</div>',
    "chapter named for its subject": f'<section class="social-costs"><h2>[[Who pays]]</h2>{_render_paragraphs(2)}</section>',
    "chapter with an unknown name": f'<div class="hintergrund"><h3>[[Looking back]]</h3>{_render_paragraphs(2)}</div>',
    "heading in a box": f'<div class="mw-heading"><h2 id="History">[[History]]</h2></div>{_render_paragraphs(2)}',
    "paragraph in a box": f'<div class="wp-block-group"><div class="wp-block-inner">{_render_paragraphs(2)}</div></div>',
    "code": '<div class="highlight"><pre><code>[[fare = base * miles + 2]]</code></pre></div>',
    "definitions": "<dl><dt>[[Berth]]</dt><dd>[[The place where a boat ties up.]]</dd>"
    "<dt>[[Draught]]</dt><dd>[[How deep a boat lies in the water.]]</dd></dl>",
    "table": '<div class="table-responsive"><table><caption>[[Crossings]]</caption><thead><tr><th>[[Year]]<th>[[Boats]]'
    "</thead><tbody><tr><td>[[2021]]<td>[[410]]<tr><td>[[2022]]<td>[[362]]</tbody></table></div>",
    "nested list": "<ul><li>[[Weekdays]]<ul><li>[[Seven in the morning]]</li><li>[[Noon]]</li></ul></li>"
    "<li><p>[[Sundays, when the tide allows it.]]</p></li></ul>",
    "details": f"<details><summary>[[Why not freight?]]</summary>{_render_paragraphs(2)}</details>",
    "small heading": f"<h4>[[Another view]]</h4>{_render_paragraphs(2)}",
    "advert": f'<div class="ad-container"><span>Advertisement</span><p>{AD_TEXT}</p></div>',
    "advert with a heading": f'<div class="sponsored-content"><h3>Spring sale</h3><p>{AD_TEXT}</p></div>',
    "sign-up": '<div class="cta"><h3>Like this?</h3>'
    "<form><p>Get our mail.</p><input><button>Join</button></form></div>",
}
# Boilerplate fragments inserted after the article.
AFTER_ARTICLE_FRAGMENTS = {
    "embedded discussion": f'<div id="forum_thread">{_render_comments("<div><p>{}</p></div>", 3)}</div>',
    "discussion with an unknown name": f'<div id="leserbriefe">{_render_comments("<p>{}</p>", 3)}</div>',
    "signed remarks": '<div class="x1k"><h3>4 thoughts</h3>'
    f'{_render_comments("<div><b>Pat</b> 2 days ago<p>{}</p></div>")}</div>',
    "threaded comments": '<div id="comments"><ol class="comment-list">'
    + _render_comments(
        '<li><article class="comment-body"><footer>Pat says:</footer><div class="comment-content"><p>{}</p>'
        '</div><a href="/">Reply</a></article></li>',
        2,
    )
    + "</ol></div>",
    "author": f'<div class="author-bio"><h4>About the author</h4><p>{ABOUT_TEXT}</p></div>',
    "teasers": "<section><h2>Read next</h2>"
    + _render_comments(
        '<div class="card"><h3><a href="/">More from the coast</a></h3><p>{}</p></div>'
    )
    + "</section>",
    "notice": f'<div id="privacy-prompt"><p>{ABOUT_TEXT} We store your choices.</p><button>Agree</button></div>',
}

# Holdout set for measuring accuracy. Never tune the generated layouts against it.
HOLDOUT_PAGE_TEMPLATES = {
    "wiki": f'<div id="mw-panel"><ul>{NAV_LINKS}</ul></div><div id="content" class="mw-body" role="main">'
    f'<h1 id="firstHeading">[[{TITLE}]]</h1><div id="bodyContent"><div class="mw-parser-output">{_render_paragraphs(1, 0)}'
    f'{{inside}}</div></div></div>{{after}}<div id="footer"><ul><li>Last edited in May.</li></ul></div>',
    "manual": f'<div class="wy-grid-for-nav"><nav class="wy-nav-side"><ul>{NAV_LINKS}</ul></nav>'
    '<div class="rst-content"><div role="main" class="document"><div itemprop="articleBody"><section id="harbour">'
    f"<h1>[[{TITLE}]]</h1>{_render_paragraphs(3)}{{inside}}{_render_paragraphs(0)}</section></div></div>{{after}}"
    "<footer><p>Built by the sea.</p></footer></div></div>",
    "magazine": f'<div class="gh-viewport"><header id="gh-head"><ul class="nav">{NAV_LINKS}</ul></header>'
    f'<main class="gh-main"><article class="gh-article"><header class="gh-canvas"><h1>[[{TITLE}]]</h1>{_render_paragraphs(3)}'
    f'</header><section class="gh-content gh-canvas">{_render_paragraphs(0)}{{inside}}{_render_paragraphs(1)}</section></article>'
    '</main>{after}<footer class="gh-foot">Coast Post, 2024</footer></div>',
    "portal": f'<div class="region region-header"><ul class="menu">{NAV_LINKS}</ul></div><div class="layout-container">'
    f'<div class="node node--type-article"><h1 class="page-title">[[{TITLE}]]</h1><div class="node__content">'
    f'<div class="field field--name-body">{_render_paragraphs(0)}{{inside}}{_render_paragraphs(1, 3)}</div></div></div>{{after}}'
    f'<div class="region region-sidebar-first"><div class="block"><h2>Who we are</h2><p>{ABOUT_TEXT}</p></div></div></div>',
    "diary": f'<div id="cabecera"><ul>{NAV_LINKS}</ul></div><div id="cuerpo"><div class="nota"><h2>[[{TITLE}]]</h2>'
    f'{_render_paragraphs(0, 1)}{{inside}}{_render_paragraphs(3)}</div>{{after}}</div><div id="pie">Coast Post, 2024</div>',
}
HOLDOUT_IN_ARTICLE_FRAGMENTS = {
    "chapter on law": f'<section class="legal-history"><h2>[[Legal history]]</h2>{_render_paragraphs(2)}</section>',
    "chapter on side effects": f'<div id="side-effects"><h3>[[What else changed]]</h3>{_render_paragraphs(2)}</div>',
    "quotation": '<figure class="kg-card"><blockquote><p>[[We will still be here in spring.]]</p></blockquote>'
    "<figcaption>[[The harbour master]]</figcaption></figure>",
    "steps": '<div class="howto"><ol><li>[[Buy a ticket.]]</li><li>[[Wait by the crane until called.]]</li></ol></div>',
    "admonition": f'<div class="admonition tip"><p class="admonition-title">[[Tip]]</p>{_render_paragraphs(2)}</div>',
    "picture": '<div class="thumb"><div><img><div class="thumbcaption">[[The quay in January.]]</div></div></div>',
    "advert": f'<div id="div-gpt-ad-1234" class="dfp"><p>{AD_TEXT}</p></div>',
    "share buttons": f'<div class="sharedaddy"><h3>Share this:</h3><div class="sd-share"><ul>{NAV_LINKS}</ul></div></div>',
    "appeal": f'<aside class="epic"><h2>Support us</h2><p>{ABOUT_TEXT}</p><a href="/">Give</a></aside>',
}
HOLDOUT_AFTER_ARTICLE_FRAGMENTS = {
    "guest book": f'<section id="opiniones">{_render_comments("<div class=op><i>Sam</i><div>{}</div></div>", 2)}</section>',
    "talk": f'<div id="talk_stream"><h2>Join in</h2><ul>{_render_comments("<li><h5>Sam</h5><p>{}</p></li>", 4)}</ul></div>',
    "previous and next": '<div class="adjacent"><a href="/">An older story</a> <a href="/">A newer story</a></div>',
    "reply form": '<div id="respond"><h3>Leave a reply</h3><form><p>We never show your address.</p></form></div>',
    "small print": f'<div class="disclosure"><p>{ABOUT_TEXT}</p></div>',
}


def build_site_pages(
    templates: dict, in_article: dict, after_article: dict
) -> dict[tuple[str, str], tuple[str, list[str]]]:
    """Return the HTML and expected main content blocks for every combination of template and fragment."""
    fragments = {
        name: {"inside": html, "after": ""} for name, html in in_article.items()
    }
    fragments |= {
        name: {"inside": "", "after": html} for name, html in after_article.items()
    }
    pages = {
        (style, name): templates[style].format(**fragments[name])
        for style, name in product(templates, fragments)
    }
    return {
        key: (re.sub(r"\[\[|]]", "", page), re.findall(r"\[\[(.*?)]]", page))
        for key, page in pages.items()
    }
