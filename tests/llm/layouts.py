"""Synthetic web pages in varied layouts, each with its ground-truth main text.

A seed determines the markup of every part of a page: semantic tags, class names or plain divs,
misleading class names around the article, boilerplate inside it, and comments and teasers after it.
"""

import random

from modelyard.llm.html_blocks import Page

WRAPPERS = (
    "div",
    "div",
    "main",
    "section",
    "form",
    "div class='layout-sidebar'",
    "div id='content'",
    "div class='widget Blog'",
    "div class='page social-layout'",
    "td",
)
STORY_CONTAINERS = (
    "article",
    "article",
    "article",
    "div",
    "div",
    "div class='post'",
    "section",
    "main",
    "article class='post comments-open'",
    "div class='post sharing-on'",
    "div class='widget'",
)
BODY_CONTAINERS = (
    "div",
    "div class='entry-content'",
    "div class='entry-content share-enabled'",
    "div itemprop='articleBody'",
    "section",
)
BOILERPLATE_CONTAINERS = (
    "aside",
    "form",
    "div class='ad'",
    "div class='newsletter'",
    "div class='share-bar'",
    "div class='promo box'",
    "div class='related'",
    "div role='complementary'",
    "footer",
    "div class='widget'",
    "span class='ad'",
    "p class='disclaimer'",
)


def tag(start_tag: str, *content: str) -> str:
    return f"<{start_tag}>{''.join(content)}</{start_tag.split()[0]}>"


class Layout:
    """A generated page's `html` and expected main `text`. Only main-text words start with "s"."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.style = self.pick("tags", "tags", "classes", "classes", "bare")
        self.html = self.page()
        blocks = (block.text for block in Page(self.html).blocks)
        self.text = "\n\n".join(
            text for text in blocks if text.lstrip("123456789 ")[0] == "s"
        )

    def pick(self, *options):
        return self.random.choice(options)

    def maybe(self, probability: float, html: str) -> str:
        return html * (self.random.random() < probability)

    def some(self, min_count: int, max_count: int, factory) -> str:
        return "".join(
            factory() for _ in range(self.random.randint(min_count, max_count))
        )

    def words(self, min_words: int, max_words: int, prefix: str = "b") -> str:
        return self.some(
            min_words, max_words, lambda: f"{prefix}{self.random.randrange(10**4)} "
        ).strip()

    def link(self, prefix: str = "b") -> str:
        return tag("a href='/'", self.words(1, 5, prefix))

    def links(self) -> str:
        return tag("ul", self.some(2, 7, lambda: tag("li", self.link())))

    def blurb(self, max_words: int = 25) -> str:
        return tag("p", self.words(4, max_words), ".")

    def named(self, semantic_tag: str, *classes: str) -> str:
        named_div = f"div {self.pick('class', 'id')}='{self.pick(*classes)}'"
        return {"tags": semantic_tag or named_div, "classes": named_div, "bare": "div"}[
            self.style
        ]

    def paragraph(self) -> str:
        words = self.words(8, self.pick(16, 70), "s")
        return tag("p", words, self.maybe(0.2, " " + self.link("s")), ".")

    def insert(self) -> str:
        """Generate optional content or boilerplate to insert between two paragraphs."""
        container = self.pick(*BOILERPLATE_CONTAINERS)
        boilerplate = self.pick(
            self.blurb(), self.blurb(), self.links(), tag("p", self.words(1, 4))
        )
        return self.pick(
            *[""] * 6,
            tag(
                self.pick("p", "p", "pre", "h3"),
                self.words(1, 5, "s"),
                self.maybe(0.4, "."),
            ),
            tag("p", self.link("s")),
            tag("ul", self.some(2, 5, lambda: tag("li", self.words(1, 9, "s")))),
            tag("blockquote", self.paragraph()),
            tag(
                "table",
                tag("tr", self.some(2, 4, lambda: tag("td", self.words(1, 2, "s")))),
            ),
            *[
                tag(
                    container,
                    self.words(3, 16) + "." if container[0] in "sp" else boilerplate,
                )
            ]
            * 3,
            tag(
                "div",
                tag("h4", self.pick("Advertisement", "Anzeige", "Share this")),
                boilerplate,
            ),
        )

    def passage(self, max_extra_paragraphs: int = 5) -> str:
        return self.paragraph() + self.some(
            0, max_extra_paragraphs, lambda: self.insert() + self.paragraph()
        )

    def body(self) -> str:
        def make_section() -> str:
            id_attr = self.maybe(
                0.4, f" id='{self.pick('cookies', 'menu', 'social', 'history')}'"
            )
            heading = tag("h2", self.maybe(0.1, "3 "), self.words(2, 4, "s"))
            return tag("section" + id_attr, self.maybe(0.8, heading), self.passage(2))

        container = self.pick(*BODY_CONTAINERS)
        return self.pick(
            *[self.paragraph() + self.passage(self.pick(0, 5))] * 4,
            *[tag(container, self.paragraph(), self.passage())] * 3,
            self.some(2, 3, lambda: tag(container, self.passage(2))),
            *[self.maybe(0.5, self.paragraph()) + self.some(1, 3, make_section)] * 2,
        )

    def comments(self) -> str:
        item_tag = self.pick(
            "li", "div", "article", "div class='comment'", "li class='comment'"
        )
        author_tag = self.pick("", "h4", "div", "cite")
        container = self.pick(
            "ol class='commentlist'", "div id='comments'", "section id='comments'"
        )
        heading = tag(
            "h3", self.pick("3 Responses", "Comments", "9 Comments", "2 notes on “b”")
        )

        def make_comment() -> str:
            comment_body = self.blurb(self.pick(20, 150))
            return tag(
                item_tag, author_tag and tag(author_tag, self.words(1, 2)), comment_body
            )

        comment_list = self.some(1, 5, make_comment)
        return self.pick(
            *[tag(container, comment_list)] * 2,
            tag(container, heading, comment_list),
            tag("div", heading, comment_list),
            heading + self.pick(comment_list, self.blurb()),
        )

    def story(self) -> str:
        title = self.pick(*[self.words(1, 9, "s")] * 5, self.link("s"))
        title = tag(self.pick("h1", "h1", "h1", "h2", "h3"), title)
        byline = tag("p", self.words(2, 4))
        related_links = self.some(1, 3, lambda: tag("p", self.link()))
        header_tag = self.pick("header", "header", "div class='entry-header'")
        header = tag(
            header_tag, self.pick(title, tag("div", title)), self.maybe(0.6, byline)
        )
        title = self.pick(title, title, header)
        container = self.pick(*STORY_CONTAINERS)
        tail = self.maybe(0.2, self.links()) + self.maybe(0.3, related_links)
        tail += self.maybe(
            0.25, self.pick(self.comments(), tag("article", self.blurb()))
        )
        lines = self.some(1, 9, lambda: tag("p", self.words(1, 6, "s")))
        return self.pick(
            *[tag(container, title, self.body(), tail)] * 9,
            tag("main", title, tag("article", self.body())),
            tag("article", title, lines),
        )

    def page(self) -> str:
        def make_teaser() -> str:
            heading = tag(
                self.pick("h2", "h3"), self.pick(self.link(), self.words(1, 6))
            )
            return tag(card_tag, self.maybe(0.8, heading), self.blurb(14))

        def make_widget() -> str:
            return tag("h3", self.words(1, 2)) + self.pick(self.links(), self.blurb())

        card_tag = self.pick("article", "article", "div")
        site_title = tag(self.pick("h1", "div"), self.words(1, 2))
        teasers = self.some(1, 3, make_teaser)
        teasers = self.pick(
            teasers, tag(self.named("aside", "related", "more"), teasers)
        )
        notice = tag(
            self.named("", "cookie-notice", "consent", "ad", "popup"), self.blurb()
        )
        sidebar = self.some(1, 3, make_widget)
        comments = self.maybe(0.4, self.comments())
        columns = [
            tag(self.pick(*WRAPPERS), self.story(), self.maybe(0.3, teasers), comments),
            self.maybe(
                0.5, tag(self.named("aside", "sidebar", "widget-area"), sidebar)
            ),
        ]
        return tag(
            "body",
            self.maybe(
                0.7, tag(self.named("header", "header", "masthead"), site_title)
            ),
            self.maybe(0.8, tag(self.named("nav", "menu", "navbar"), self.links())),
            self.maybe(0.4, notice),
            tag(self.pick(*WRAPPERS), *columns[:: self.pick(1, 1, -1)]),
            self.maybe(
                0.8, tag(self.named("footer", "footer", "copyright"), self.footer())
            ),
        )

    def footer(self) -> str:
        return self.pick(
            self.words(1, 6), self.blurb(), self.links() + tag("p", self.words(2, 6))
        )
