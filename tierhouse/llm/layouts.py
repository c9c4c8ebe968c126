"""Generate synthetic pages with random layouts and known main content to train the block labeller.

Labels can only be inferred for crawled pages that have descriptive markup. Synthetic pages augment
them with common boilerplate in varied layouts, often with meaningless class names for some or all
regions, so that the labeller also learns from position and context.
"""

from __future__ import annotations

import string
from functools import partial
from random import Random

_STYLES = ("semantic", "named", "opaque")

# Maps each region to its HTML5 tag and commonly used class names.
_REGIONS = {
    "header": ("header", "site-header masthead topbar"),
    "menu": ("nav", "menu navbar breadcrumbs"),
    "notice": ("div", "notice cookie-banner alert"),
    "advert": ("div", "ad advert sponsored promo"),
    "article": ("article", "post story entry-content"),
    "related": ("aside", "related share"),
    "comments": ("section", "comments discussion"),
    "sidebar": ("aside", "sidebar widget"),
    "wrapper": ("main", "main content wrap page"),
    "footer": ("footer", "footer copyright"),
}


class SyntheticPage:
    """A randomly generated page. ``article`` holds the text of each main content block."""

    def __init__(self, rng: Random):
        self._random = rng
        self._style = rng.choice([*_STYLES, None])
        self._all_named = self._style in ("semantic", "named")
        self._paragraph_tag = rng.choice(["p", "p", "p", "p", "div"])
        self._region_tag = rng.choice(["div", "div", "div", "section", "td"])
        self._one_table = self._region_tag == "td" and rng.random() < 0.5
        self.article: set[str] = set()

        top_html = self._some(
            self._header, self._menu, self._notice, self._advert, self._sidebar
        )
        bottom_html = self._some(
            self._comments, self._related, self._advert, self._form, self._sidebar
        )
        main_html = self._article()
        if rng.random() < 0.5:
            main_html = self._region("wrapper", main_html + bottom_html)
            bottom_html = ""
        prefix = rng.choice(["<html><body>", ""]) + (
            "<table><tr>" if self._one_table else ""
        )
        self.html = (
            prefix
            + top_html
            + main_html
            + bottom_html
            + self._some(self._footer, self._notice)
        )

    def _some(self, *builders) -> str:
        fragments = [builder() for builder in builders if self._random.random() < 0.6]
        return "".join(self._random.sample(fragments, len(fragments)))

    def _several(self, builder, max_count: int) -> str:
        return "".join(builder() for _ in range(self._random.randint(1, max_count)))

    def _words(self, min_words: int, max_words: int) -> str:
        letters = self._random.choices(string.ascii_lowercase, k=5 * max_words)
        count = round(min_words * (max_words / min_words) ** self._random.random())
        return " ".join("".join(letters[5 * i : 5 * i + 5]) for i in range(count))

    def _prose(self, min_words: int, max_words: int) -> str:
        return self._words(min_words, max_words) + self._random.choice(
            [".", ".", ".", ".", ""]
        )

    def _region(self, name: str, inner_html: str) -> str:
        tag, class_names = _REGIONS[name]
        class_names = self._random.choice(class_names.split())
        style = self._style or self._random.choice(_STYLES)
        if style == "opaque" or style == "semantic" and tag != "div":
            class_names = ""
        tag = tag if style == "semantic" else self._region_tag
        if class_names and "<" not in inner_html:
            tag = self._random.choice([tag, tag, "p", "span"])
        random_classes = self._words(1, 3) if self._random.random() < 0.5 else ""
        region = f'<{tag} class="{class_names} {random_classes}">{inner_html}</{tag}>'
        needs_table = tag == "td" and not self._one_table
        return f"<table><tr>{region}</tr></table>" if needs_table else region

    def _text(self, min_words: int, max_words: int) -> str:
        return self._random.choice(["{}", "<p>{}</p>"]).format(
            self._prose(min_words, max_words)
        )

    def _links(self, max_words: int) -> str:
        item, container = self._random.choice(
            [("<li>{}</li>", "<ul>{}</ul>"), ("{} ", "<p>{}</p>")]
        )
        links = self._several(
            lambda: item.format(f"<a>{self._words(1, max_words)}</a>"), 7
        )
        return container.format(links)

    def _heading(self) -> str:
        return "<{0}>{1}</{0}>".format(
            self._random.choice(["h2", "h3", "h4"]), self._words(1, 3)
        )

    def _header(self) -> str:
        name = "<{0}>{1}</{0}>".format(
            self._random.choice(["div", "a", "h1"]), self._words(1, 3)
        )
        return self._region(
            "header", name + self._some(lambda: self._text(3, 12), self._menu)
        )

    def _menu(self) -> str:
        return self._region("menu", self._links(2))

    def _notice(self) -> str:
        return self._region(
            "notice", self._text(6, 50) + self._some(lambda: " <a>accept</a>")
        )

    def _advert(self) -> str:
        return self._region(
            "advert", self._text(3, 30) + self._some(lambda: " <a>buy now</a>")
        )

    def _related(self) -> str:
        return self._region("related", self._some(self._heading) + self._links(10))

    def _sidebar(self) -> str:
        body = self._some(lambda: self._text(5, 60), lambda: self._links(8))
        return self._region("sidebar", self._some(self._heading) + body)

    def _form(self) -> str:
        return f"<form>{self._text(2, 20)}<label>email</label><input><button>send</button></form>"

    def _comments(self) -> str:
        author = self._random.choice(["<div>{}</div>", "<a>{}</a>", "<b>{}</b>", ""])
        template = self._random.choice(
            ["<div>{}</div>", "<li>{}</li>", "<div><div>{}</div></div>"]
        )
        if self._all_named:
            template = self._random.choice([template, "<article>{}</article>", "{}"])

        def build_comment() -> str:
            return template.format(
                f"{author.format(self._words(1, 4))}<p>{self._prose(4, 150)}</p>"
            )

        thread = self._several(build_comment, 30 if self._random.random() < 0.08 else 6)
        return self._region("comments", self._some(self._heading) + thread)

    def _footer(self) -> str:
        copyright_html = f"<p>{self._random.choice(['©', ''])} {self._prose(3, 30)}</p>"
        return self._region(
            "footer", self._some(lambda: self._links(3)) + copyright_html
        )

    def _main(self, tag: str, text: str) -> str:
        self.article.add(text)
        words = text.split()
        if len(words) > 8 and self._random.random() < 0.25:
            words[2:5] = ["<a>" + " ".join(words[2:5]) + "</a>"]
        return f"<{tag}>{' '.join(words)}</{tag}>"

    def _paragraph(self) -> str:
        return self._main(
            self._paragraph_tag, self._prose(self._random.choice([1, 20, 20]), 200)
        )

    def _passage(self) -> str:
        def build_items(tag: str, max_words: int) -> str:
            max_count = 12 if tag == "li" else 4
            return self._several(
                lambda: self._main(tag, self._prose(1, max_words)), max_count
            )

        extra_builders = [
            lambda: self._main(self._random.choice(["h2", "h3"]), self._words(1, 8)),
            lambda: "<{0}>{1}</{0}>".format(
                self._random.choice(["ul", "ol"]), build_items("li", 25)
            ),
            lambda: f"<table><tr>{build_items('td', 4)}</tr><tr>{build_items('td', 4)}</tr></table>",
            lambda: f"<blockquote>{build_items('p', 40)}</blockquote>",
            lambda: self._main(
                self._random.choice(["pre", "blockquote"]), self._prose(3, 40)
            ),
            self._related,
        ]
        extra_html = (
            self._random.choice(extra_builders)()
            if self._random.random() < 0.25
            else ""
        )
        if self._all_named and self._random.random() < 0.15:
            extra_html += self._random.choice(
                [self._advert, self._notice, self._sidebar]
            )()
        return "".join(self._random.sample([extra_html, self._paragraph()], 2))

    def _section(self, template: str, has_heading: bool) -> str:
        heading = self._main("h2", self._words(1, 8)) if has_heading else ""
        return template.format(
            heading + self._several(self._passage, self._random.choice([1, 3]))
        )

    def _body(self) -> str:
        if self._random.random() < 0.7:
            return self._several(self._passage, self._random.choice([2, 6, 14]))
        templates = "<section>{}</section>", "<div>{}</div>", "<div><div>{}</div></div>"
        build_section = partial(
            self._section, self._random.choice(templates), self._random.random() < 0.5
        )
        return self._several(build_section, 8)

    def _article(self) -> str:
        title = (
            self._main("h1", self._prose(2, 14)) if self._random.random() < 0.85 else ""
        )
        if self._style == "semantic" and self._random.random() < 0.3:
            title = f'<header>{title}<p class="byline">{self._words(2, 6)}</p></header>'
        body = self._body()
        body = self._random.choice(
            [body, body, f"<div>{body}</div>", f"<section>{body}</section>"]
        )
        if self._all_named and self._random.random() < 0.3:
            trailing_builders = (
                self._related,
                self._comments,
                self._form,
                self._advert,
                self._footer,
            )
            body += self._some(*trailing_builders)
        return self._region("article", title + body)
