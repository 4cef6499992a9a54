"""Synthetic page layouts with known main text, used to train the extractor on a variety of page structures.

A crawl's own markup only provides labels for well-structured pages. These layouts add the messy cases: unnamed
containers, table layouts, misleading names and wrappers, adverts inside the article and comment threads longer than
the article. All text is random filler.
"""

import random
import string

from tallymill.llm.layout_names import MAIN_ROLES, AttributeGenerator

# Semantic HTML tag for each page role.
SEMANTIC_TAGS = {
    "article": "article",
    "content": "main",
    "navigation": "nav",
    "notice": "dialog",
}
SEMANTIC_TAGS |= {tag: tag for tag in ("header", "footer", "aside", "form")}

# Markup variants for each part of a page, with their sampling weights.
BRAND_TEMPLATES = {
    "<div>{}</div>": 4,
    "<h1>{}</h1>": 2,
    '<h1><a href="/">{}</a></h1>': 1,
}
GRID_TEMPLATES = {
    "{top}{left}{right}{bottom}": 10,
    "{top}<div{names}>{left}{right}</div>{bottom}": 8,
    "{top}<table{names}><tr><td>{left}<td>{right}</table>{bottom}": 1,
    "<table><tr><td>{top}<tr><td>{left}<td>{right}<tr><td>{bottom}</table>": 3,
}
PARAGRAPH_TEMPLATES = {
    "<p{1}>{0}</p>": 16,
    "<div{1}>{0}</div>": 3,
    "{0}<br><br>": 2,
    "<div{1}><p>{0}</p></div>": 1,
}
QUOTATION_TEMPLATES = {
    "<blockquote><p>{}</p></blockquote>": 1,
    "<blockquote>{}</blockquote>": 1,
    "<pre>{}</pre>": 1,
}
TEASER_TEMPLATES = {"<article>{}</article>": 1, "<div>{}</div>": 2}
INSERT_WEIGHTS = {
    "advert": 4,
    "notice": 3,
    "form": 4,
    "links": 1,
    "aside": 4,
    "line": 4,
    "hidden": 2,
    "navigation": 1,
}
PASSAGE_WEIGHTS = {
    "plain": 11,
    "short": 2,
    "linked": 2,
    "heading": 3,
    "list": 3,
    "quotation": 1,
    "table": 1,
    "figure": 1,
}
PASSAGE_WEIGHTS |= {"grouped": 2, "definitions": 1}
AUTHOR_TEMPLATES = {
    "<div>{}</div>": 1,
    '<div><a href="/">{}</a></div>': 1,
    "<b>{}</b>": 1,
    "<h4>{}</h4>": 1,
    "": 3,
}
# Per-site probabilities that a container's role is indicated by (a semantic tag, a descriptive name).
MARKUP_PROFILES = [
    (0.9, 1.0),
    (0.9, 1.0),
    (0.9, 0.9),
    (0.5, 0.9),
    (0.9, 0),
    (0, 1.0),
    (0, 0.5),
    (0, 0),
]


class SyntheticPage:
    """A randomly generated page. ``html`` is its markup and ``main_text`` is the expected extraction result."""

    def __init__(self, seed: int):
        self._random = random.Random(seed)
        self._filler = [
            "".join(self._random.choices(string.ascii_lowercase, k=4 + i % 6))
            for i in range(24)
        ]
        self._tagged, role_name_prob = self._random.choice(MARKUP_PROFILES)
        self._namer = AttributeGenerator(self._random, self._filler, role_name_prob)
        self._named = role_name_prob
        self._blocks: list[str] = []
        self.html = self._page()
        for _ in range(self._random.choice([0, 0, 0, 1, 1, 2, 6])):
            self.html = self._framed(self.html)
        self.main_text = " ".join(self._blocks)

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _pick(self, weights: dict[str, int]) -> str:
        return self._random.choices(list(weights), list(weights.values()))[0]

    def _some(self, min_count: int, max_count: int) -> range:
        return range(self._random.randint(min_count, max_count))

    def _words(self, min_words: int, max_words: int) -> str:
        """Generate filler text that starts with a unique token, so that no block is a substring of another."""
        count = round(min_words * (max_words / min_words) ** self._random.random())
        words = [
            str(self._random.getrandbits(24)),
            *self._random.choices(self._filler, k=count - 1),
        ]
        punctuate = max_words > 12 or self._chance(0.2)
        return (
            " ".join(words).replace(
                " ", ", ", punctuate * self._random.randint(0, count // 5)
            )
            + "." * punctuate
        )

    def _kept(self, text: str) -> str:
        self._blocks.append(text)
        return text

    def _main(self, min_words: int, max_words: int, link_prob: float = 0.0) -> str:
        text = self._kept(self._words(min_words, max_words))
        return f'<a href="/">{text}</a>' if self._chance(link_prob) else text

    def _box(self, role: str, inner_html: str) -> str:
        """Build a container whose role may be indicated by its tag, its attributes, both or neither."""
        tag = self._pick({"div": 5, "section": 1})
        attrs = self._namer.of_box(role, role in MAIN_ROLES)
        if role in SEMANTIC_TAGS and self._chance(self._tagged):
            tag = SEMANTIC_TAGS[role]
            attrs = attrs * self._chance(0.5)
        return f"<{tag}{attrs}>{inner_html}</{tag}>"

    def _wrapped(self, inner_html: str, probability: float) -> str:
        return (
            f"<div{self._namer.of_box(None)}>{inner_html}</div>"
            if self._chance(probability)
            else inner_html
        )

    def _grouped(self, inner_html: str, probability: float) -> str:
        """Optionally wrap article blocks in one or more nested containers, as a CMS editor would."""
        attrs = (
            self._namer.of_embedded() if self._chance(0.6) else self._namer.of_box(None)
        )
        return (
            self._grouped(f"<div{attrs}>{inner_html}</div>", 0.3)
            if self._chance(probability)
            else inner_html
        )

    def _framed(self, inner_html: str) -> str:
        """Wrap the article in a container that has no role, although its tag and attributes may suggest one."""
        tag = self._pick({"div": 5, "form": 2})
        role = self._namer.ambiguous_role()
        return f"<{tag}{self._namer.of_box(role if self._chance(0.2) else None, True)}>{inner_html}</{tag}>"

    def _titled_box(self, role: str, inner_html: str) -> str:
        """Build a boilerplate container with an optional heading, which may match its id or class."""
        heading_tag = self._random.choice(["h2", "h3", "h4"])
        if self._chance(0.35 * self._named):
            name = (
                self._namer.role_word(role)
                if self._chance(0.7)
                else self._namer.role_name(role)
            )
            tag = self._pick({"div": 1, "section": 1})
            attribute = self._pick({"id": 2, "class": 1})
            return f'<{tag} {attribute}="{name}"><{heading_tag}>{name.upper()}</{heading_tag}>{inner_html}</{tag}>'
        return self._box(
            role,
            f"<{heading_tag}>{self._words(1, 4)}</{heading_tag}>" * self._chance(0.45)
            + inner_html,
        )

    def _blurb(self, max_words: int = 45) -> str:
        text = self._words(2, max_words) + (
            f' <a href="/">{self._words(1, 3)}</a>' if self._chance(0.3) else ""
        )
        return f"<p>{text}</p>" if self._chance(0.6) else text

    def _links(self, max_words: int) -> str:
        links = [
            f'<a href="/">{self._words(1, max_words)}</a>' for _ in self._some(2, 7)
        ]
        list_html = f"<ul>{''.join(f'<li>{link}</li>' for link in links)}</ul>"
        return (
            list_html
            if self._chance(0.6)
            else self._random.choice([" | ", " "]).join(links)
        )

    def _teaser(self, template: str) -> str:
        return template.format(
            f'<h3><a href="/">{self._words(3, 9)}</a></h3>{self._blurb()}'
        )

    def _teasers(self) -> str:
        template = self._pick(TEASER_TEMPLATES)
        return self._titled_box(
            "aside", "".join(self._teaser(template) for _ in self._some(2, 5))
        )

    def _comments(self, embedded: bool = False) -> str:
        author_template = self._pick(AUTHOR_TEMPLATES)
        wrapper = self._pick({"box": 4, "li": 3, "div": 2, "article": 1, "": 2})
        entries = ""
        if self._chance(0.3 * self._named**4):
            # Comments made of plain paragraphs differ from an article section only in their container's name.
            author_template = wrapper = ""
        for _ in self._some(1, 14 if self._chance(0.25) else 5):
            entry = (
                author_template.format(self._words(1, 4))
                + f"<p>{self._words(5, 160)}</p>"
            )
            wrapped_entry = f"<{wrapper}>{entry}</{wrapper}>" if wrapper else entry
            entries += (
                self._box("comments", entry) if wrapper == "box" else wrapped_entry
            )
        thread = f"<ol>{entries}</ol>" if wrapper == "li" else entries
        return (
            f"<div{self._namer.of_embedded()}>{thread}</div>"
            if embedded
            else self._titled_box("comments", thread)
        )

    def _insert(self) -> str:
        """Generate a boilerplate element that can appear anywhere, including between paragraphs."""
        button = f"<button>{self._words(1, 2)}</button>" * self._chance(0.6)
        match self._pick(INSERT_WEIGHTS):
            case "advert":
                return self._box("advert", self._blurb(70))
            case "notice":
                return self._box("notice", self._blurb(70) + button)
            case "form" if self._chance(0.3):
                form = f"<form>{self._blurb(30)}<input>{button}</form>"
                return f"<div{self._namer.of_embedded()}><h3>{self._words(1, 5)}</h3>{form}</div>"
            case "form":
                return self._titled_box("form", f"{self._blurb(30)}<input>{button}")
            case "links":
                return self._titled_box("aside", self._links(9))
            case "aside" if self._named == 1 and self._chance(0.25):
                return self._box(
                    "aside", f"<h3>{self._words(1, 4)}</h3>{self._blurb(70)}"
                )
            case "aside":
                return self._box(
                    "aside",
                    (
                        self._blurb(70)
                        if self._chance(0.7 * self._named)
                        else self._links(2)
                    ),
                )
            case "line" if self._named == 1:
                tag = self._pick({"p": 3, "span": 2})
                attrs = self._namer.of_box(self._pick({"advert": 3, "notice": 1}))
                return (
                    f"<div></div><{tag}{attrs}>{self._words(2, 50)}</{tag}><div></div>"
                )
            case "hidden":
                tag = self._pick({"div": 1, "p": 1})
                return f"<{tag} hidden>{self._words(2, 70)}</{tag}>"
            case _:
                return self._box("navigation", self._links(2))

    def _heading(self) -> tuple[str, str]:
        """Return the text and slug of an article heading, often containing a boilerplate role word."""
        words = self._words(1, 6).strip(".").replace(",", "").split()
        if self._chance(0.5):
            word = self._namer.role_word(
                None if len(words) > 1 else self._namer.ambiguous_role()
            )
            words.insert(self._random.randint(1, len(words)), word)
        return (
            self._kept(" ".join(words)) if self._chance(0.7) else self._main(1, 9)
        ), "-".join(words)

    def _list(self) -> str:
        tag = self._pick({"ul": 3, "ol": 1})
        link_prob = self._random.choice([0.0, 0.0, 0.3, 0.6, 1.0])
        return f"<{tag}>{''.join(f'<li>{self._main(1, 25, link_prob)}</li>' for _ in self._some(1, 5))}</{tag}>"

    def _passage(self, template: str) -> str:
        def render_paragraph(text: str) -> str:
            return template.format(text, self._namer.of_paragraph())

        match self._pick(PASSAGE_WEIGHTS):
            case "heading":
                tag, (text, slug) = self._pick({"h2": 3, "h3": 1}), self._heading()
                anchor = f' id="{slug}"' * self._chance(0.6)
                return self._grouped(
                    f"<{tag}{anchor}>{text}</{tag}>", 0.25
                ) + render_paragraph(self._main(5, 150))
            case "grouped":
                return self._grouped(
                    "".join(
                        render_paragraph(self._main(5, 150)) for _ in self._some(1, 2)
                    ),
                    1,
                )
            case "definitions":
                entries = (
                    f"<dt>{self._main(1, 4)}</dt><dd>{self._main(3, 30)}</dd>"
                    for _ in self._some(1, 3)
                )
                return f"<dl>{''.join(entries)}</dl>"
            case "list":
                return self._list()
            case "quotation":
                return self._grouped(
                    self._pick(QUOTATION_TEMPLATES).format(self._main(3, 60)), 0.4
                )
            case "table":
                rows = (
                    f"<tr><td>{self._main(1, 4, 0.2)}<td>{self._main(1, 10)}"
                    for _ in self._some(1, 4)
                )
                return self._wrapped(
                    f"<table{self._namer.of_paragraph()}>{''.join(rows)}</table>", 0.2
                )
            case "figure":
                return f"<figure{self._namer.of_paragraph()}><img><figcaption>{self._main(3, 15)}</figcaption></figure>"
            case "linked":
                return render_paragraph(
                    f"{self._main(1, 40)} {self._main(1, 10, 1.0)} {self._main(1, 30)}"
                )
            case "short":
                return render_paragraph(self._main(1, 13, 0.15))
            case _:
                return render_paragraph(self._main(5, 200))

    def _run_of_text(self, template: str, max_blocks: int) -> str:
        first_paragraph = template.format(
            self._main(2, 200), self._namer.of_paragraph()
        )
        # Keep unnamed inline boilerplate rare: it looks like a paragraph and would train the model to drop main text.
        insert_prob = 0.02 + 0.23 * self._named**4
        blocks = (
            self._insert() if self._chance(insert_prob) else self._passage(template)
            for _ in self._some(0, max_blocks)
        )
        return first_paragraph + "".join(blocks)

    def _chapter(self, template: str) -> str:
        """Generate an additional article section, with a heading or in its own content container."""
        if self._chance(0.3):
            return f"<div{self._namer.of_box('content', True)}>{self._run_of_text(template, 3)}</div>"
        tag, heading_tag, (text, slug) = (
            self._pick({"section": 2, "div": 1}),
            self._pick({"h2": 4, "h3": 1}),
            self._heading(),
        )
        attrs = self._pick(
            {
                f' id="{slug}"': 5,
                f' class="{slug}"': 1,
                self._namer.of_chapter(): 3,
                "": 2,
            }
        )
        section = f"<{tag}{attrs}><{heading_tag}>{text}</{heading_tag}>{self._run_of_text(template, 2)}</{tag}>"
        return section + (self._run_of_text(template, 1) if self._chance(0.2) else "")

    def _article(self, bare: bool = False) -> str:
        tag = self._pick({"h1": 12, "h2": 6, "h3": 1, "": 2})
        template = self._pick(PARAGRAPH_TEMPLATES)
        headline = (
            f"<{tag}{self._namer.of_paragraph()}>{self._main(1, 14, 0.06)}</{tag}>"
            if tag
            else ""
        )
        if tag and self._chance(0.15):
            headline += f"<p{self._namer.of_paragraph()}>{self._main(2, 40)}</p>"
        n_sections = self._random.choice([0, 0, 0, 0, 1, 2, 3])
        max_blocks = 2 if n_sections or self._chance(0.3) else 7
        body = (
            self._run_of_text(template, max_blocks)
            if not n_sections or self._chance(0.8)
            else ""
        )
        body += "".join(self._chapter(template) for _ in range(n_sections))
        if self._chance(0.35):
            body = f"<div{self._namer.of_box(self._random.choice(MAIN_ROLES), True)}>{body}</div>"
        body += self._box(
            "footer", self._links(2) if self._chance(0.7) else self._blurb(15)
        ) * self._chance(0.15)
        body += self._comments() if self._chance(0.35 * self._named**4) else ""
        if bare:
            return headline + body
        if self._chance(0.08):
            return headline + self._box("article", body)
        if tag:
            headline = (
                self._box("header", headline)
                if self._chance(0.25)
                else self._grouped(headline, 0.15)
            )
        return self._box("article", headline + body)

    def _maybe(self, probability: float, fragment: str) -> str:
        return self._wrapped(fragment, 0.15) if self._chance(probability) else ""

    def _centre(self) -> str:
        """Generate the main column: the article, if any, and the boilerplate that follows it."""
        has_content_wrapper = self._chance(0.5)
        bare = has_content_wrapper and self._chance(0.3)
        article = self._article(bare) if self._chance(0.985) else ""
        if article and self._chance(0.4):
            article = self._framed(
                self._maybe(0.3, self._box("navigation", self._links(2))) + article
            )
        # Without a descriptive name, comments can only be identified by being outside the article container.
        comments = self._comments(
            embedded=bool(article) and not bare and self._chance(0.3)
        )
        boilerplate = (
            self._maybe(0.25, self._insert())
            + self._maybe(0.1, self._teasers())
            + self._maybe(0.5, comments)
        )
        if not has_content_wrapper:
            return article + boilerplate
        return (
            self._box("content", article + boilerplate)
            if self._chance(0.7)
            else self._box("content", article) + boilerplate
        )

    def _page(self) -> str:
        if self._chance(0.08):
            return self._article(bare=self._chance(0.5))
        maybe, (density, insert_prob) = self._maybe, self._random.choice(
            [(0.3, 0), (1, 0.05), (1, self._named**2)]
        )
        brand = self._pick(BRAND_TEMPLATES).format(self._words(1, 4))
        header = self._box(
            "header", brand + maybe(0.3, self._blurb(15)) + maybe(0.4, self._links(2))
        )
        top = maybe(0.3 * density, self._insert()) + maybe(0.7 * density, header)
        top += maybe(0.7, self._box("navigation", self._links(2))) + maybe(
            0.3 * density, self._insert()
        )
        sidebar = maybe(0.6, self._blurb(120)) + maybe(0.15, self._blurb(120))
        sidebar += maybe(0.65, self._links(9)) + maybe(
            0.2 * self._tagged, self._teaser("<article>{}</article>")
        )
        footer = maybe(0.4, self._links(3)) + self._blurb()
        grid = self._pick(GRID_TEMPLATES)
        if grid.startswith("<table>") and self._chance(0.6):
            main_column = self._article(bare=True)
        else:
            main_column = self._centre()
            sidebar = self._titled_box("aside", sidebar)
            footer = self._box("footer", footer)
        left, right = self._random.sample(
            [main_column, maybe(0.7 * density, sidebar)], 2
        )
        bottom = maybe(0.85, footer) + "".join(
            self._insert() for _ in self._some(0, 12) if self._chance(insert_prob)
        )
        return grid.format(
            top=top,
            left=left,
            right=right,
            bottom=bottom,
            names=self._namer.of_box(None, True),
        )
