"""Data augmentation for the block labeller: synthetic page layouts filled with corpus text.

A crawl sample covers few layouts and provides labels only where the markup identifies the article.
Synthetic pages have known labels, even when their markup is uninformative or misleading: real sites
put articles inside "widgets" and forms, and mark their comments as "content".
"""

from collections.abc import Callable, Sequence
from html import escape
from random import Random

from twinsight.llm.kernels.html_blocks import ZONE_KEYWORDS, Block, parse_leaf_blocks

# Private-use character that marks article blocks. It is stripped after the page is parsed.
_MARKER = "\ue000"

_ZONE_TAGS = {
    "article": "article",
    "main": "main",
    "header": "header",
    "menu": "nav",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form",
}

_CONTENT_ZONES = ("article", "main")
_BOILERPLATE_ZONES = tuple(zone for zone in ZONE_KEYWORDS if zone not in _CONTENT_ZONES)


def generate_synthetic_page(
    words: Sequence[str], rng: Random
) -> tuple[list[Block], list[bool]]:
    """Generate a random page from spans of ``words``; return its blocks and is-article labels."""
    blocks = parse_leaf_blocks(_LayoutGenerator(words, rng).page())
    labels = [_MARKER in block.text for block in blocks]
    for block in blocks:
        block.text = block.text.replace(_MARKER, "")
    return blocks, labels


class _LayoutGenerator:
    def __init__(self, words: Sequence[str], rng: Random):
        self.words, self.rng = words, rng
        self.named_share = rng.choice([0.0, 0.7, 1.0, 1.0, 1.0])
        self.semantic_share = rng.choice([0.0, 0.5, 1.0])
        self.misleading_share = rng.choice([0.0, 0.3, 0.5]) * (self.named_share == 1)
        self.short_share = rng.choice([0.1, 0.2, 0.9])
        self.paragraph_tag = rng.choice(["p", "p", "p", "div", "br"])

    def page(self) -> str:
        article_html = self.article() if self.chance(0.95) else ""
        main_column = self.some(0.15, self.menu, self.advert) + article_html
        main_column += self.some(
            0.3, self.related, self.comments, self.form, self.advert
        )
        if self.chance(0.5):
            main_column = self.zone("main", main_column + self.some(0.2, self.sidebar))
        body = (
            self.some(0.5, self.masthead, self.menu, self.notice, self.advert)
            + self.some(0.2, self.sidebar)
            + self.disguised(main_column)
            + self.some(0.25, self.sidebar, self.comments, self.form)
            + self.some(0.8, self.footer)
            + self.some(0.2, self.notice)
        )
        if self.chance(0.12):
            return self.rng.choice(
                [article_html, self.passages(), self.paragraph(), self.kept(1, 60)]
            )
        wrappers = ["{}"] * 6 + ["<div>{}</div>"] * 4 + ["<table><tr><td>{}</table>"]
        return self.disguised(self.rng.choice(wrappers).format(body))

    def article(self) -> str:
        title = f"<h1>{self.kept(2, 14)}</h1>" if self.chance(0.7) else ""
        if self.named_share == 1 and self.chance(0.3):
            title += self.zone("byline", self.text(2, 8))
        if self.chance(0.25):
            title = self.zone("header", title)
        body = self.passages()
        if self.chance(self.misleading_share / 2):
            body = f'<div class="{self.words_for(_BOILERPLATE_ZONES)}">{body}</div>'
        elif self.named_share == 1:
            boilerplate_generators = (
                self.advert,
                self.related,
                self.sidebar,
                self.form,
                self.notice,
                self.menu,
            )
            body += self.some(0.1, *boilerplate_generators) + self.some(
                0.6, self.passages
            )
            body += self.some(0.25, self.footer, self.comments, self.related)
        if self.chance(0.3):
            body = self.zone(self.rng.choice(["main", "article"]), body)
        article_html = self.disguised(title + body)
        return self.zone(self.rng.choice(["article", "article", "main"]), article_html)

    def passages(self) -> str:
        generators = [self.paragraph] * 14 + [
            lambda: "<{0}>{1}</{0}>".format(
                f"h{self.rng.randint(2, 6)}", self.kept(1, 9)
            ),
            lambda: f"<ul>{self.times(2, 5, lambda: f'<li>{self.kept(1, 25)}')}</ul>",
            lambda: f"<dl>{self.times(1, 3, lambda: f'<dd>{self.kept(1, 25)}')}</dl>",
            lambda: f"<table><tr>{self.times(2, 4, lambda: f'<td>{self.kept(1, 9)}')}</table>",
            lambda: f"<blockquote>{self.paragraph()}</blockquote>",
            lambda: f"<section>{self.times(1, 3, self.paragraph)}</section>",
            lambda: f"<figure><figcaption>{self.kept(2, 20)}</figcaption></figure>",
            lambda: f"<pre>{self.kept(3, 60)}</pre>",
        ]
        return self.times(
            1, self.rng.choice([1, 6, 12]), lambda: self.rng.choice(generators)()
        )

    def paragraph(self) -> str:
        text = self.kept(1, 12) if self.chance(self.short_share) else self.kept(12, 200)
        if self.chance(0.2):
            text += f" {self.link(4)} {self.text(1, 30)}."
        tag = self.paragraph_tag
        return f"{text}<br>" if tag == "br" else f"<{tag}>{text}</{tag}>"

    def masthead(self) -> str:
        site_name = "<{0}>{1}</{0}>".format(
            self.rng.choice(["h1", "div", "a"]), self.text(1, 5)
        )
        return self.zone("header", site_name + self.some(0.5, self.remark, self.menu))

    def menu(self) -> str:
        return self.zone("menu", self.some(0.15, self.remark) + self.links(2))

    def notice(self) -> str:
        return self.zone("notice", self.remark() + self.some(0.4, lambda: self.link(3)))

    def advert(self) -> str:
        return self.zone("advert", self.link(12) if self.chance(0.4) else self.remark())

    def form(self) -> str:
        fields = self.times(
            0, 3, lambda: f"<div><label>{self.text(1, 4)}</label><input></div>"
        )
        return self.zone("form", self.some(0.6, self.heading, self.remark) + fields)

    def sidebar(self) -> str:
        parts = self.some(
            0.7, self.heading, self.remark, self.remark, lambda: self.links(8)
        )
        return self.zone("sidebar", parts)

    def related(self) -> str:
        def generate_teaser() -> str:
            return self.item(f"<h3>{self.link(9)}</h3>{self.remark()}")

        entries = (
            self.times(2, 4, generate_teaser) if self.chance(0.4) else self.links(9)
        )
        return self.zone("links", self.some(0.6, self.heading) + entries)

    def comments(self) -> str:
        def generate_comment() -> str:
            author = self.some(0.7, lambda: self.zone("byline", self.text(1, 4)))
            body = self.times(1, 2, lambda: f"<p>{self.text(4, 150)}.</p>")
            return self.item(
                author + (self.zone("main", body) if self.chance(0.2) else body)
            )

        return self.zone(
            "comments",
            self.some(0.7, self.heading) + self.times(1, 5, generate_comment),
        )

    def footer(self) -> str:
        wrapper = self.rng.choice(
            ["{}", "{}", "<small>{}</small>", "<address>{}</address>"]
        )
        return self.zone(
            "footer", wrapper.format(self.remark()) + self.some(0.4, self.menu)
        )

    def zone(self, name: str, inner_html: str) -> str:
        """Wrap ``inner_html`` in an element whose zone is given by its tag, its class, or neither."""
        if not self.chance(self.named_share):
            return f"<div>{inner_html}</div>"
        misleading_zones = (
            _BOILERPLATE_ZONES if name in _CONTENT_ZONES else _CONTENT_ZONES
        )
        classes = (
            self.words_for(misleading_zones)
            if self.chance(self.misleading_share)
            else ""
        )
        if name in _ZONE_TAGS and self.chance(self.semantic_share):
            tag = _ZONE_TAGS[name]
        else:
            tag = self.rng.choice(["div", "div", "section"])
            classes += f" {self.words_for([name])}"
        return f'<{tag} class="{classes}">{inner_html}</{tag}>'

    def disguised(self, inner_html: str) -> str:
        """Randomly wrap ``inner_html`` in zero or more elements that look like boilerplate."""
        while self.chance(self.misleading_share):
            wrapper = f'<div class="{self.words_for(_BOILERPLATE_ZONES)}">{{}}</div>'
            inner_html = ("<form>{}</form>" if self.chance(0.2) else wrapper).format(
                inner_html
            )
        return inner_html

    def words_for(self, zones: Sequence[str]) -> str:
        sampled_zones = self.rng.choices(zones, k=self.rng.choice([1, 1, 2, 3]))
        return " ".join(ZONE_KEYWORDS[zone].split()[0] for zone in sampled_zones)

    def item(self, inner_html: str) -> str:
        tags = ["div", "li", "article"] if self.named_share == 1 else ["div", "li"]
        return "<{0}>{1}</{0}>".format(self.rng.choice(tags), inner_html)

    def heading(self) -> str:
        return "<{0}>{1}</{0}>".format(f"h{self.rng.randint(2, 4)}", self.text(1, 4))

    def remark(self) -> str:
        return self.rng.choice(["{}", "{}.", "<p>{}</p>", "<p>{}.</p>"]).format(
            self.text(3, 45)
        )

    def links(self, max_words: int) -> str:
        if self.chance(0.3):
            return (
                f"<div>{self.times(2, 7, lambda: self.link(max_words) + ' | ')}</div>"
            )
        return (
            f"<ul>{self.times(2, 7, lambda: f'<li>{self.link(max_words)}</li>')}</ul>"
        )

    def link(self, max_words: int) -> str:
        return f"<a>{self.text(1, max_words)}</a>"

    def kept(self, least: int, most: int) -> str:
        return (
            _MARKER
            + self.text(least, most)
            + "." * self.chance(0.8 if most > 20 else 0.3)
        )

    def text(self, least: int, most: int) -> str:
        length = round(least * (most / least) ** self.rng.random())
        start = self.rng.randrange(max(len(self.words) - length, 1))
        return escape(" ".join(self.words[start : start + length])).replace(
            _MARKER, "?"
        )

    def some(self, probability: float, *parts: Callable[[], str]) -> str:
        return "".join(
            part()
            for part in self.rng.sample(parts, len(parts))
            if self.chance(probability)
        )

    def times(self, least: int, most: int, part: Callable[[], str]) -> str:
        return "".join(part() for _ in range(self.rng.randint(least, most)))

    def chance(self, probability: float) -> bool:
        return self.rng.random() < probability
