"""Generate training pages for the block labeller without manual annotation.

Pages whose markup identifies the article are labelled from that markup. Their texts are also placed in synthetic
layouts, where the article is known by construction. These layouts mix semantic tags, descriptive class names and plain
containers, and use the same texts inside and outside the article, so the labeller must learn structure and context.
"""

import random
from collections.abc import Sequence
from html import escape
from itertools import takewhile
from string import ascii_lowercase

from curbflow.llm.html_blocks import Block, Element, extract_leaf_blocks

# Maps each kind of boilerplate section to its HTML tag, typical class names and typical phrases.
BOILERPLATE_SECTIONS = {
    "menu": (
        "nav",
        "nav navbar navigation menu main-menu topnav breadcrumb pagination",
        "Home|About|Contact|Log in",
    ),
    "header": (
        "header",
        "header site-header masthead top topbar branding logo",
        "Welcome to|Skip to content",
    ),
    "footer": (
        "footer",
        "footer site-footer bottom foot copyright legal",
        "© 2020|All rights reserved.|Privacy Terms",
    ),
    "sidebar": (
        "aside",
        "sidebar side widget rail related recommended popular teaser",
        "Related|Most read|Read more",
    ),
    "notice": (
        "div",
        "cookie cookie-banner consent gdpr notice alert popup modal",
        "We use cookies.|Accept|Notice:",
    ),
    "advert": (
        "div",
        "ad ads advert advertisement ad-slot banner sponsor sponsored promo",
        "Advertisement|Sponsored",
    ),
    "form": (
        "form",
        "newsletter subscribe signup search login form respond",
        "Subscribe|Newsletter|Email|Search",
    ),
    "sharing": (
        "div",
        "share social sharing tags tools",
        "Share|Tweet|Print|Tags:|Follow us",
    ),
    "comments": (
        "section",
        "comments comment-list discussion replies responses",
        "Comments|3 comments|Leave a reply",
    ),
    "comment": ("div", "comment comment-body reply", "says:|wrote:|Reply|2 days ago"),
}
ARTICLE_NAMES = "article post entry story content main main-content post-content entry-content article-body text".split()
WRAPPER_NAMES = "wrapper wrap container page site row col inner layout box grid".split()

_BOILERPLATE_TAGS = {"nav", "aside", "footer", "form"}
_BOILERPLATE_NAMES = {
    name
    for kind, (_, names, _) in BOILERPLATE_SECTIONS.items()
    if kind != "header"
    for name in names.split()
}
# Marks article blocks so that their labels can be recovered when a synthetic page is parsed.
_LABEL_MARKER = "\ue000"

Example = tuple[list[Block], list[bool]]


def labelled_by_markup(html: str) -> Example | None:
    """Return the page's blocks and a label for each indicating whether it is main content.

    Returns None unless the page has a single ``article`` (or ``main``, if there is none) containing most of its prose.
    """
    blocks = extract_leaf_blocks(html)
    lineages = [block.element.lineage() for block in blocks]
    articles, mains = (
        {e for lineage in lineages for e in lineage if e.tag == tag}
        for tag in ("article", "main")
    )
    containers = articles or mains
    if (
        len(containers) != 1
        or 2 * (container := containers.pop()).prose <= lineages[0][-1].prose
    ):
        return None

    def is_main_content(lineage: list[Element]) -> bool:
        nested = takewhile(lambda element: element is not container, lineage)
        return container in lineage and not any(
            e.tag in _BOILERPLATE_TAGS or _BOILERPLATE_NAMES & {*e.names}
            for e in nested
        )

    return blocks, list(map(is_main_content, lineages))


def generate_synthetic_example(texts: Sequence[str], seed: str) -> Example:
    """Generate a labelled page with a random layout, filled from ``texts``, or with random letters if it is empty."""
    blocks = extract_leaf_blocks(_LayoutGenerator(texts, random.Random(seed)).page())
    clean_blocks = [
        block._replace(text=block.text.replace(_LABEL_MARKER, "")) for block in blocks
    ]
    return clean_blocks, [_LABEL_MARKER in block.text for block in blocks]


class _LayoutGenerator:
    def __init__(self, texts: Sequence[str], rng: random.Random) -> None:
        self.texts, self.dice = texts, rng
        self.semantic = rng.choice((0, 0, 0.6, 1))
        self.named = rng.choice((0, 0.6, 1))
        self.worded = rng.random()

    def page(self) -> str:
        article = self.article()
        comments = self.some(comments=0.5, form=0.2, sidebar=0.2, advert=0.15)
        column = self.wrapped(
            self.some(advert=0.25, menu=0.1) + article + comments, "main"
        )
        content = self.wrapped(
            self.some(sidebar=0.3) + column + self.some(sidebar=0.4, advert=0.2)
        )
        body = (
            self.some(notice=0.3, header=0.6, menu=0.8)
            + content
            + self.some(footer=0.85, notice=0.2, menu=0.1)
        )
        if self.chance(0.04):
            body = self.dice.choice((article, self.passages()))
        return (
            f"<html><body>{self.wrapped(body)}</body></html>"
            if self.chance(0.9)
            else body
        )

    def article(self) -> str:
        tag = self.dice.choice(("h1", "h1", "h1", "h2"))
        title = (
            f"<{tag}>{_LABEL_MARKER}{self.text(14)}</{tag}>"
            if self.chance(0.85)
            else ""
        )
        if self.chance(0.2):
            title = self.box(
                "header", ("entry-header", "post-title", "headline", "title"), title
            )
        sections = [
            self.passages() for _ in range(self.dice.choice((1, 1, 1, 1, 2, 3)))
        ]
        if self.chance(0.35):
            sections = [
                self.box("section", ARTICLE_NAMES, section) for section in sections
            ]
        body = self.some(advert=0.6, sidebar=0.15, form=0.1).join(sections)
        body += self.some(
            sharing=0.2, comments=0.1, sidebar=0.07, footer=0.05, form=0.05, notice=0.04
        )
        container_tag = self.dice.choice(
            ("article", "article", "article", "main", "section")
        )
        if self.chance(0.1):
            return title + self.box(container_tag, ARTICLE_NAMES, body)
        return self.box(
            container_tag,
            ARTICLE_NAMES,
            self.some(menu=0.06) + title + self.some(sharing=0.08) + body,
        )

    def passages(self) -> str:
        default = self.dice.choice(("<p>{}</p>",) * 8 + ("<div>{}</div>", "{}<br><br>"))
        variants = (
            "<blockquote>{}</blockquote>",
            "<blockquote><p>{}</p></blockquote>",
            "<pre>{}</pre>",
        )
        headings = (
            "<h2>{}</h2>",
            "<h3>{}</h3>",
            "<figure><figcaption>{}</figcaption></figure>",
        )
        lists = (
            ("ul", "<li>{}</li>"),
            ("ol", "<li>{}</li>"),
            ("table", "<tr><td>{0}<td>{0}</tr>"),
            ("dl", "<dd>{}"),
        )
        parts = []
        for _ in range(self.dice.choice((1, 1, 2, 3, 4, 6, 9, 16))):
            link = (
                f' <a href="/">{self.text(3)}</a> {self.text(20)}'
                if self.chance(0.15)
                else ""
            )
            parts.append(
                (self.dice.choice(variants) if self.chance(0.07) else default).format(
                    _LABEL_MARKER + self.text() + link
                )
            )
            if self.chance(0.12):
                parts.insert(
                    -1, self.dice.choice(headings).format(_LABEL_MARKER + self.text(8))
                )
            if self.chance(0.07):
                tag, item = self.dice.choice(lists)
                parts.append(
                    f"<{tag}>{''.join(item.format(_LABEL_MARKER + self.text(25)) for _ in self.times(2, 5))}</{tag}>"
                )
            parts.append(self.some(advert=0.03, sidebar=0.01, notice=0.01))
        return "".join(parts)

    def part(self, kind: str) -> str:
        tag, names, _ = BOILERPLATE_SECTIONS[kind]
        if kind in ("comments", "sidebar", "advert", "notice") and self.chance(
            0.3 * self.named
        ):
            # Use plain paragraphs, so that only the name distinguishes this from an article section.
            paragraphs = "".join(f"<p>{self.text(90)}</p>" for _ in self.times(1, 4))
            tag = tag if self.chance(self.semantic) else "div"
            return f'<{tag} class="{self.dice.choice(names.split())} {self.letters()}">{paragraphs}</{tag}>'
        if kind in ("menu", "sharing"):
            inner = self.links(kind)
        elif kind == "comments":
            thread = "".join(self.part("comment") for _ in self.times(1, 5))
            inner = (
                self.line(kind, 3, "h2 h3 h4") * self.chance(0.6)
                + thread
                + self.some(form=0.3)
            )
        elif kind == "comment":
            tag = self.dice.choice(("div", "div", "li", "article"))
            inner = self.line(kind, 3, "span b div p h4") * self.chance(
                0.8
            ) + self.line("", 90, "p p p div")
            inner += '<a href="/">Reply</a>' * self.chance(0.3)
        elif kind == "header":
            inner = (
                self.line(kind, 4, "h1 div a p")
                + self.line(kind, 14) * self.chance(0.4)
                + self.some(menu=0.5)
            )
        else:
            parts = [
                self.line(kind, self.dice.choice((6, 20, 60)))
                for _ in self.times(1, 2 + (kind == "sidebar"))
            ]
            parts += [self.links(kind)] * self.chance(
                0.6 if kind in ("sidebar", "footer") else 0.1
            )
            sampled = self.dice.sample(parts, self.dice.randint(1, len(parts)))
            inner = self.line(kind, 3, "h2 h3 h4") * self.chance(
                0.5 if kind == "sidebar" else 0.1
            ) + "".join(sampled)
        return (
            f"<form>{inner}</form>"
            if kind == "form" and self.chance(0.7)
            else self.box(tag, names.split(), inner)
        )

    def links(self, kind: str) -> str:
        max_words = 9 if kind == "sidebar" else 2
        links = [self.line(kind, max_words, "a") for _ in self.times(2, 7)]
        return (
            f"<ul><li>{'<li>'.join(links)}</ul>"
            if self.chance(0.65)
            else self.dice.choice((" ", " | ")).join(links)
        )

    def line(self, kind: str, max_words: int, tags: str = "p p div span span a") -> str:
        tag = self.dice.choice(tags.split())
        words = self.text(max_words)
        if kind and self.chance(self.worded):
            words = self.dice.choice(
                BOILERPLATE_SECTIONS[kind][2].split("|")
            ) + f" {words}" * self.chance(0.6)
        return f'<{tag} href="/">{words}</{tag}>'

    def box(self, semantic_tag: str, class_names: Sequence[str], inner: str) -> str:
        tag = semantic_tag if self.chance(self.semantic) else "div"
        classes = [self.dice.choice(class_names)] * self.chance(self.named) + [
            self.letters()
        ] * self.chance(0.4)
        if tag == "div" and self.chance(0.04):
            return (
                f'<table><tr><td class="{" ".join(classes)}">{inner}</td></tr></table>'
            )
        return f'<{tag} class="{" ".join(classes)}">{inner}</{tag}>'

    def wrapped(self, inner: str, semantic_tag: str = "div") -> str:
        class_names = WRAPPER_NAMES + ["content", "main"]
        return (
            self.wrapped(self.box(semantic_tag, class_names, inner))
            if self.chance(0.35)
            else inner
        )

    def some(self, **probabilities: float) -> str:
        parts = [
            self.part(kind)
            for kind, probability in probabilities.items()
            if self.chance(probability)
        ]
        return "".join(self.dice.sample(parts, len(parts)))

    def text(self, max_words: int | None = None) -> str:
        words = (
            self.dice.choice(self.texts).split()
            if self.texts
            else [self.letters() for _ in self.times(1, 60)]
        )
        return escape(
            " ".join(
                words[: max_words and self.dice.randint(1 + max_words // 4, max_words)]
            )
        )

    def letters(self) -> str:
        return "".join(self.dice.choices(ascii_lowercase, k=self.dice.randint(1, 7)))

    def times(self, min_count: int, max_count: int) -> range:
        return range(self.dice.randint(min_count, max_count))

    def chance(self, probability: float) -> bool:
        return self.dice.random() < probability
