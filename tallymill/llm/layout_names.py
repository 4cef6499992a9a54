"""Class, id and role attributes for synthetic layouts: descriptive, generic or misleading, as on real sites.

These word lists are only used to generate training pages. The extractor has no hard-coded keywords and relies on the
weights it learns from those pages.
"""

import random

# Words that sites use for each page role.
ROLE_WORDS = {
    "article": "article entry hentry news post story",
    "content": "articlebody body content copy main maincontent prose text",
    "navigation": "breadcrumb breadcrumbs crumbs menu nav navbar navigation pager pagination skip tags toolbar topnav",
    "header": "branding head header logo masthead topbar",
    "footer": "colophon contentinfo copyright foot footer legal",
    "aside": "aside complementary popular rail recommended related share sharing side sidebar social trending widget",
    "advert": "ad ads adv advert advertisement advertising adverts banner promo promoted sponsor sponsored",
    "notice": "alert consent cookie cookies dialog disclaimer gdpr modal notice notification overlay paywall popup",
    "form": "contact form login newsletter search signup subscribe subscription",
    "comments": "comment comment comments comments commentlist discussion feedback replies reply respond responses",
}
MAIN_ROLES = ("article", "content")
BOILERPLATE_ROLES = tuple(role for role in ROLE_WORDS if role not in MAIN_ROLES)
# Prefixes and suffixes that can be attached to any role word.
PREFIXES = "article bottom entry global inline js left main page post primary reader right site story top user"
SUFFIXES = "area bar block body box container content inner left links list panel right section slot text unit wrapper"
# Generic container names that do not indicate a role, and names for article paragraphs.
GENERIC_WORDS = "active block box card cell clearfix col container flex grid inner item layout module page row wide wrap"
PARAGRAPH_WORDS = "byline caption dropcap intro lead note paragraph quote standfirst subtitle summary text title"
# Templates that mention a page role or a topic in the name of an unrelated element.
MODIFIERS = (
    "has-{} has-{} with-{} with-{} without-{} no-{} is-{} show-{} hide-{} allow-{} layout-{} layout-{}-right "
    "{}-open {}-closed {}-enabled {}-disabled {}-visible {}-collapsed {}-free {}-only {}-layout"
)
TAXONOMY_TEMPLATES = "category-{} category-{} tag-{} tag-{} topic-{} type-{} format-{} theme-{} channel-{}"


class AttributeGenerator:
    """Generates one site's HTML attributes. ``role_name_prob`` is the probability of naming a container for its role.

    ``filler_words`` are meaningless tokens. Some sites use them to name their other containers, simulating hashed or
    foreign-language names, and some apply a single class to all their paragraphs.
    """

    def __init__(
        self, rng: random.Random, filler_words: list[str], role_name_prob: float
    ):
        self._random = rng
        self._filler = " ".join(filler_words)
        self._telling = role_name_prob
        self._opaque = rng.choice([0, 0, 0.3, 1])
        paragraph_class = (
            self._unknown_name() if self._opaque else self._one_of(PARAGRAPH_WORDS)
        )
        self._house_classes = self._sometimes(0.1 + 0.4 * self._opaque, paragraph_class)

    def _one_of(self, words: str) -> str:
        return self._random.choice(words.split())

    def _sometimes(self, probability: float, name: str) -> list[str]:
        return [name] if self._random.random() < probability else []

    def _unknown_name(self) -> str:
        words = [
            self._one_of(self._filler) for _ in range(self._random.choice([1, 1, 2, 3]))
        ]
        return "-".join(words + self._sometimes(0.25, self._one_of(SUFFIXES)))

    def role_word(self, role: str | None = None) -> str:
        """Return a random word for ``role``, which defaults to a random boilerplate role."""
        return self._one_of(ROLE_WORDS[role or self._random.choice(BOILERPLATE_ROLES)])

    def ambiguous_role(self) -> str:
        """Return a boilerplate role whose words could also name main content, e.g. "navigation" but not "advert"."""
        return self._one_of("navigation header footer aside " * 3 + "notice form")

    def role_name(self, role: str) -> str:
        """Return a word for ``role``, often with a prefix or suffix."""
        prefixes = self._random.choices([PREFIXES, self._filler], [3, 1])[0]
        suffixes = self._random.choices(
            [SUFFIXES, self._filler, ROLE_WORDS[role]], [6, 2, 2]
        )[0]
        prefixes = self._sometimes(0.25, self._one_of(prefixes))
        suffixes = self._sometimes(0.3, self._one_of(suffixes))
        return "-".join([*prefixes, self.role_word(role), *suffixes])

    def _subject(self, word: str) -> str:
        return self._one_of("{0} {0} {0}-{1} {1}-{0}").format(
            word, self._one_of(self._filler)
        )

    def _misleading_name(self) -> str:
        modifier_name = self._one_of(MODIFIERS).format(self.role_word())
        taxonomy_name = self._one_of(TAXONOMY_TEMPLATES).format(
            self._subject(self.role_word())
        )
        topic_name = self._subject(self.role_word(self.ambiguous_role()))
        return self._random.choices(
            [modifier_name, taxonomy_name, topic_name], [2, 2, 1]
        )[0]

    def _attributes(self, names: list[str]) -> str:
        id_or_role_attr = ""
        if names and self._random.random() < 0.25:
            id_or_role_attr = (
                f' {self._random.choices(["id", "role"], [5, 1])[0]}="{names.pop(0)}"'
            )
        return id_or_role_attr + (f' class="{" ".join(names)}"' if names else "")

    def of_box(self, role: str | None, contains_article: bool = False) -> str:
        """Return attributes for a container with an optional role. Article containers may get boilerplate words too."""
        names = self._sometimes(self._telling, self.role_name(role)) if role else []
        # Main text with only a boilerplate name would be indistinguishable from boilerplate, unlike an outer wrapper.
        allow_misleading = contains_article and (names or role not in MAIN_ROLES)
        names = names or self._sometimes(self._opaque, self._unknown_name())
        names = names + self._sometimes(
            0.2 if names else 0.5, self._one_of(GENERIC_WORDS)
        )
        names += self._sometimes(0.08, self._one_of(self._filler))
        if allow_misleading:
            names += self._sometimes(0.3, self._misleading_name()) + self._sometimes(
                0.05, self._misleading_name()
            )
        elif names:
            names += self._sometimes(
                0.04, self._one_of(MODIFIERS).format(self._one_of(self._filler))
            )
        return self._attributes(names)

    def of_embedded(self) -> str:
        """Return attributes for a plugin or third-party container with a vendor-specific name."""
        return f' {self._one_of("id class")}="{self._unknown_name()}"'

    def of_chapter(self) -> str:
        """The attributes of a chapter that is named for its subject, which may sound like furniture."""
        words = [
            self.role_word(self._one_of("navigation header footer aside aside")),
            self._one_of(self._filler),
        ]
        name = (
            "-".join(self._random.sample(words, 2))
            if self._random.random() < 0.7
            else self._unknown_name()
        )
        return f' {self._one_of("id class class")}="{name}"'

    def of_paragraph(self) -> str:
        """Return attributes, usually empty, for a block of article text."""
        if self._house_classes:
            return f' class="{self._house_classes[0]}"'
        names = self._sometimes(0.08, self._one_of(PARAGRAPH_WORDS)) + self._sometimes(
            0.03, self._one_of(self._filler)
        )
        return self._attributes(
            names
            + self._sometimes(0.02, self._one_of(MODIFIERS).format(self.role_word()))
        )
