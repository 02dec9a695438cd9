"""Generate labelled synthetic HTML pages for training.

Crawled pages are unlabelled, and training on those with good markup does not generalise to those
with poor markup. Each synthetic page randomly combines an article with typical boilerplate, marked
by semantic tags, class names, or neither. The features ignore wording, so the text is filler.
"""

import random
from collections.abc import Callable

from barograph.llm.html.dom import LABEL_ATTRIBUTE
from barograph.llm.html.hints import ROLE_KEYWORDS

_SEMANTIC_TAGS = {
    "content": "article",
    "header": "header",
    "navigation": "nav",
    "sidebar": "aside",
    "form": "form",
    "footer": "footer",
}
# Paragraph markup templates and their sampling weights.
_PARAGRAPH_STYLES = {
    "<p>{}</p>": 7,
    "<div>{}</div>": 2,
    "<div><p>{}</p></div>": 1,
    "{}<br><br>": 1,
}


def labelled_page(seed: int) -> str:
    """Generate a page whose main text is labelled with ``data-main``."""
    return _PageGenerator(seed).page()


class _PageGenerator:
    def __init__(self, seed: int) -> None:
        self._random = random.Random(seed)
        markup_probs = [
            (1.0, 1.0),
            (0.7, 0.8),
            (0.0, 1.0),
            (0.0, 0.7),
            (0.0, 0.0),
            (0.0, 0.0),
        ]
        self._tagged, self._named = self._random.choice(markup_probs)
        self._classed = self._chance(0.7)
        self._wordiness = self._random.uniform(1.8, 4.2)

    def page(self) -> str:
        above = self._some(0.6, self._header, self._menu, self._notice, self._advert)
        below = self._some(0.4, self._related, self._comments, self._form, self._advert)
        article = self._loose_article() if self._chance(0.1) else self._article()
        columns = [self._wrapped(self._some(0.2, self._menu) + article + below)]
        for _ in range(self._random.choice([0, 1, 1, 2])):
            columns.insert(self._random.choice([0, len(columns)]), self._sidebar())
        if self._chance(0.15):
            columns = [
                "<table><tr>",
                *(f"<td>{column}</td>" for column in columns),
                "</table>",
            ]
        footer = self._some(0.85, self._footer) + self._some(0.2, self._notice)
        return self._wrapped(above + self._wrapped("".join(columns)) + footer)

    def _article(self) -> str:
        template = self._random.choices(
            list(_PARAGRAPH_STYLES), _PARAGRAPH_STYLES.values()
        )[0]
        insert_prob = self._random.choice([0, 0.15, 0.4])
        blocks = []
        for _ in range(self._count(1.7, 40)):
            if self._chance(insert_prob):
                blocks.append(self._insert())
            blocks.append(template.format(self._paragraph()))
            blocks.append(self._some(0.02, self._advert, self._related, self._form))
        body = self._in_sections(blocks) if self._chance(0.25) else "".join(blocks)
        if self._chance(0.3):
            body = f"<div{self._name('content')}>{body}</div>"

        tag = self._random.choices(["h1", "h2"], [6, 1])[0]
        title = f"<{tag}>{self._words(self._count(2, 16))}</{tag}>" * self._chance(0.9)
        if self._chance(0.15):
            title = self._part("header", title, main=True)
        boilerplate = self._some(0.08, self._related, self._comments)
        return self._part("content", title + body + boilerplate, main=True)

    def _loose_article(self) -> str:
        """Generate a title and paragraphs without an enclosing element."""
        blocks = [("h1", self._words(self._count(2, 16)))]
        blocks += [("p", self._paragraph()) for _ in range(self._count(1.7, 40))]
        return "".join(
            f'<{tag} {LABEL_ATTRIBUTE}="1">{text}</{tag}>' for tag, text in blocks
        )

    def _in_sections(self, blocks: list[str]) -> str:
        tag = self._random.choice(["section", "div"])
        size = self._random.randint(4, 16)
        heading_prob, advert_prob = self._random.choice([(1, 0), (0, 0), (0, 0.7)])
        sections = [
            "".join(blocks[start : start + size])
            for start in range(0, len(blocks), size)
        ]
        return "".join(
            f"<{tag}>{self._some(heading_prob, self._heading)}{section}</{tag}>"
            + self._some(advert_prob, self._advert)
            for section in sections
        )

    def _insert(self) -> str:
        """Generate a block to insert between paragraphs, such as a heading, list or table."""
        rows = range(self._random.randint(2, 5))
        return self._random.choice(
            [
                self._heading(),
                self._heading(),
                f"<ul>{''.join(f'<li>{self._prose(1.8)}</li>' for _ in rows)}</ul>",
                f"<blockquote><p>{self._paragraph()}</p></blockquote>",
                f"<blockquote>{self._paragraph()}</blockquote>",
                f"<pre>{self._words(self._count(2.5, 60))}</pre>",
                f"<figure><img><figcaption>{self._prose(2)}</figcaption></figure>",
                f"<table>{''.join('<tr>' + f'<td>{self._words(2)}' * 2 for _ in rows)}</table>",
            ]
        )

    def _header(self) -> str:
        site_name = self._random.choice([self._link(), self._words(2)])
        tag = self._random.choice(["div", "div", "p", "h1"])
        extras = self._some(0.4, self._menu, self._blurb, self._form)
        return self._part("header", f"<{tag}>{site_name}</{tag}>{extras}")

    def _menu(self) -> str:
        return self._part("navigation", self._links(0.2))

    def _related(self) -> str:
        return self._part("related", self._some(0.5, self._heading) + self._links(1.3))

    def _sidebar(self) -> str:
        widgets = self._some(
            0.5, self._related, self._blurb, self._blurb, self._advert, self._form
        )
        return self._part(
            "sidebar", self._some(0.5, self._heading) + (widgets or self._links(1))
        )

    def _advert(self) -> str:
        return self._part(
            "advert", self._random.choice([self._prose(2.3), self._link(2)])
        )

    def _notice(self) -> str:
        text = self._random.choice([self._blurb(), self._prose(3)])
        return self._part(
            "notice", text + self._random.choice(["", "<input>", self._link()])
        )

    def _form(self) -> str:
        fields = f"{self._some(0.5, self._blurb)}<label>{self._words(2)}</label><input>"
        return f'<form {LABEL_ATTRIBUTE}="0">{fields}</form>'

    def _footer(self) -> str:
        text = self._random.choice([self._blurb(), self._prose(2.3)])
        return self._part("footer", self._some(0.4, self._menu, self._blurb) + text)

    def _comments(self) -> str:
        author = self._random.choice(
            ["", *["<b>{}</b>", "<div>{}</div>", "<a href>{}</a>"] * 3]
        )
        reply = self._random.choice(["", self._link()])
        start_tag = self._random.choice(
            [f"<div{self._name('comments')}>"] * 4 + ["<li>", ""]
        )
        end_tag = {"": "", "<li>": "</li>"}.get(start_tag, "</div>")
        comments = "".join(
            f"{start_tag}{author.format(self._words(2))}<p>{self._paragraph()}</p>{reply}{end_tag}"
            for _ in range(self._count(1.2, 15))
        )
        return self._part("comments", self._some(0.6, self._heading) + comments)

    def _part(self, role: str, inner_html: str, main: bool = False) -> str:
        is_semantic = role in _SEMANTIC_TAGS and self._chance(self._tagged)
        tag, class_attr = (
            (_SEMANTIC_TAGS[role], "") if is_semantic else ("div", self._name(role))
        )
        return f'<{tag}{class_attr} {LABEL_ATTRIBUTE}="{main:d}">{inner_html}</{tag}>'

    def _name(self, role: str) -> str:
        if self._chance(self._named):
            prefix = "post-" * self._chance(0.1)
            return (
                f' class="{prefix}{self._random.choice(ROLE_KEYWORDS[role].split())}"'
            )
        return f' class="x{self._random.randrange(100)}"' * self._classed

    def _wrapped(self, inner_html: str) -> str:
        while self._chance(0.35):
            misleading_class = self._name(
                self._random.choice(["content", "content", "sidebar"])
            )
            inner_html = (
                f"<div{misleading_class * self._chance(0.4)}>{inner_html}</div>"
            )
        return f"<form>{inner_html}</form>" if self._chance(0.01) else inner_html

    def _links(self, log_median_words: float) -> str:
        links = [self._link(log_median_words) for _ in range(1 + self._count(1.2, 10))]
        list_html = f"<ul>{''.join(f'<li>{link}</li>' for link in links)}</ul>"
        return self._random.choice(
            [list_html, list_html, " | ".join(links), "<br>".join(links)]
        )

    def _link(self, log_median_words: float = 0.5) -> str:
        return f'<a href="#">{self._words(self._count(log_median_words, 14))}</a>'

    def _heading(self) -> str:
        level = self._random.randint(2, 4)
        return f"<h{level}>{self._words(self._count(1.2, 10))}</h{level}>"

    def _blurb(self) -> str:
        return f"<p>{self._prose(2.8)}</p>"

    def _paragraph(self) -> str:
        link = f"{self._words(2)} {self._link()} " * self._chance(0.2)
        return link + self._prose(self._wordiness)

    def _prose(self, log_median_words: float) -> str:
        return self._words(self._count(log_median_words, 600)) + "." * self._chance(
            0.85
        )

    def _words(self, count: int) -> str:
        return " ".join(["x" * self._random.randint(3, 8)] * count)

    def _some(self, probability: float, *builders: Callable[[], str]) -> str:
        """Call each builder with the given probability, in random order, and join the results."""
        shuffled = self._random.sample(builders, len(builders))
        return "".join(builder() for builder in shuffled if self._chance(probability))

    def _count(self, log_median: float, max_count: int) -> int:
        return min(
            max_count, max(1, round(self._random.lognormvariate(log_median, 0.8)))
        )

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
