"""Synthetic training pages for when no labelled data is available: placeholder articles in random site layouts.

The model relies on text structure far more than on wording, so it needs varied markup: semantic tags, named divs,
meaningless class names and layout tables, with boilerplate before, beside and inside the article.
"""

import random
import string

# The semantic tag and common class names for each part of a page.
PARTS = {
    "article": ("article", "article post entry story content main-content"),
    "body": ("section", "article-body entry-content post-text prose"),
    "title": ("header", "entry-header article-header title"),
    "main": ("main", "main content page-content primary"),
    "wrapper": (
        "div",
        "wrapper container page row layout has-sidebar content-sidebar-wrap",
    ),
    "masthead": ("header", "header site-header masthead top"),
    "menu": ("nav", "menu nav navbar breadcrumbs main-menu pagination"),
    "sidebar": ("aside", "sidebar widget rail side-content"),
    "footer": ("footer", "footer site-footer copyright bottom"),
    "notice": ("div", "cookie-notice consent alert banner"),
    "advert": ("div", "ad advert promo sponsored text-ad"),
    "links": ("aside", "related share post-tags related-content"),
    "form": ("form", "newsletter subscribe search login"),
    "thread": ("section", "comments discussion responses post-comments"),
    "comment": ("article", "comment comment-body reply item"),
}


def labelled_page(seed: int) -> str:
    """Generate a labelled HTML page deterministically from ``seed``."""
    return _PageGenerator(seed).page()


class _PageGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.markup = self.random.choice(
            ["semantic", "semantic", "named", "named", "opaque", "opaque", "bare"]
        )
        self.opaque_names = {part: self.word() for part in PARTS}
        self.wordiness = self.random.choice([3, 12, 30, 50, 80])
        self.punctuated = self.random.choice([0.0, 0.9, 0.9, 1.0, 1.0])

    def page(self) -> str:
        title = self.words(2, 10)
        body = (
            self.article(title)
            if self.chance(0.06)
            else self.sentence() if self.chance(0.01) else self.site(title)
        )
        head = self.maybe(
            0.9, f"<title>{title if self.chance(0.7) else self.words(2, 5)}</title>"
        )
        return f'{head}<body data-label="content">{body}</body>'

    def site(self, title: str) -> str:
        suffix = self.some(
            (0.45, self.thread()),
            (0.3, self.links()),
            (0.15, self.form()),
            (0.2, self.advert()),
        )
        column = (
            self.maybe(0.3, self.advert())
            + self.maybe(0.2, self.menu())
            + self.article(title)
            + suffix
        )
        column = self.part("main", column) if self.chance(0.5) else column
        columns = self.random.sample([column, self.maybe(0.55, self.sidebar())], 2)
        middle = "".join(columns)
        if self.chance(0.12):
            row_template = '<tr data-label="boilerplate"><td>{}</td></tr>'
            top_row, bottom_row = (
                self.maybe(0.5, row_template.format(self.line(cue)))
                for cue in ("", "Copyright ")
            )
            middle = f"<table>{top_row}<tr><td>{columns[0]}</td><td>{columns[1]}</td></tr>{bottom_row}</table>"
        elif self.chance(0.4):
            middle = self.part("wrapper", middle)
        top = self.some(
            (0.3, self.notice()),
            (0.6, self.masthead()),
            (0.8, self.menu()),
            (0.2, self.advert()),
        )
        body = (
            top
            + middle
            + self.maybe(0.85, self.footer())
            + self.maybe(0.15, self.notice())
        )
        return (
            self.part("wrapper", body)
            if self.chance(0.3)
            else f"<form>{body}</form>" if self.chance(0.05) else body
        )

    def article(self, title: str) -> str:
        tag = self.random.choice(["h1"] * 6 + ["h2"])
        headline = self.maybe(0.85, f"<{tag}>{title}</{tag}>")
        if headline and self.chance(0.25):
            headline = self.part(
                "title", headline + self.maybe(0.3, f"<p>{self.sentence()}</p>")
            )
        body = self.blocks()
        if self.chance(0.4):
            sections = [
                self.maybe(0.6, f"<h2>{self.words(1, 6)}</h2>") + self.blocks()
                for _ in self.times(0, 2)
            ]
            separator = self.maybe(0.3, self.advert())
            body = separator.join(
                self.part("body", section) for section in [body, *sections]
            )
        suffix = self.some(
            (0.15, self.links()), (0.12, self.thread()), (0.06, self.footer())
        )
        if self.chance(0.2):
            return headline + self.random.choice(
                [body, self.part("article", body + suffix)]
            )
        return self.part(
            "article", headline + self.maybe(0.1, self.links()) + body + suffix
        )

    def blocks(self) -> str:
        template = self.random.choice(
            ["<p>{}</p>"] * 6 + ["<div>{}</div>", "{}<br><br>", "<div><p>{}</p></div>"]
        )
        weights = {
            lambda: template.format(self.sentence()): 30,
            lambda: f"<p>{self.words(1, 4)}{self.maybe(0.7, '.')}</p>": 3,
            lambda: f"<h2>{self.words(1, 7)}</h2>{template.format(self.sentence())}": 4,
            lambda: f"<ul>{''.join(f'<li>{self.sentence(10)}</li>' for _ in self.times(2, 4))}</ul>": 2,
            lambda: f"<blockquote><p>{self.sentence()}</p></blockquote>": 1,
            lambda: f"<pre>{self.words(4, 20)}</pre>": 1,
            lambda: f"<figure><figcaption>{self.words(3, 12)}</figcaption></figure>": 1,
            lambda: f"<table>{f'<tr><td>{self.words(1, 3)}</td><td>{self.words(1, 5)}</td></tr>' * 2}</table>": 1,
            self.advert: 2,
            lambda: self.random.choice(
                [self.links, self.form, self.sidebar, self.notice]
            )(): 2,
        }
        builders = self.random.choices(
            list(weights), list(weights.values()), k=self.random.choice([0, 1, 2, 4, 7])
        )
        return template.format(self.sentence()) + "".join(
            build_block() for build_block in builders
        )

    def masthead(self) -> str:
        template = self.random.choice(
            [
                "<h1>{}</h1>",
                "<h1><a href=/>{}</a></h1>",
                "<div>{}</div>",
                "<a href=/>{}</a>",
            ]
        )
        slogan = self.maybe(0.5, f"<p>{self.sentence(12)}</p>")
        return self.boilerplate(
            "masthead",
            template.format(self.words(1, 3)) + slogan + self.maybe(0.4, self.menu()),
        )

    def menu(self) -> str:
        return self.boilerplate("menu", self.link_list(2))

    def links(self) -> str:
        heading = self.maybe(
            0.6, f"<h3>{self.maybe(0.4, 'Related ')}{self.words(1, 2)}</h3>"
        )
        return self.boilerplate(
            "links", heading + self.link_list(self.random.choice([1, 9]))
        )

    def sidebar(self) -> str:
        teasers = "".join(
            f"<div><h3>{self.link(7)}</h3><p>{self.sentence(20)}</p></div>"
            for _ in self.times(1, 3)
        )
        about = (
            self.maybe(0.6, f"<h3>{self.words(1, 3)}</h3>")
            + f"<p>{self.sentence(50)}</p>"
        )
        return self.boilerplate(
            "sidebar",
            self.some((0.5, self.link_list(6)), (0.3, teasers), (0.4, about)) or about,
        )

    def footer(self) -> str:
        return self.boilerplate(
            "footer", self.maybe(0.4, self.link_list(2)) + self.line("&copy; ")
        )

    def notice(self) -> str:
        return self.boilerplate(
            "notice", self.line("Cookies ") + self.maybe(0.5, "<button>OK</button>")
        )

    def line(self, cue: str) -> str:
        text = self.maybe(0.6, cue) + self.sentence(self.random.choice([4, 30]))
        return self.random.choice([text, f"<p>{text}</p>"])

    def advert(self) -> str:
        ad_body = self.random.choice(
            [
                self.sentence(40),
                self.link(12),
                f"<p>{self.sentence(25)}</p>{self.link(3)}",
            ]
        )
        return self.boilerplate("advert", self.maybe(0.2, "Advertisement ") + ad_body)

    def form(self) -> str:
        fields = f"<p>{self.maybe(0.4, 'Subscribe ')}{self.sentence(20)}</p><input><button>OK</button>"
        return self.boilerplate(
            "form", self.random.choice([fields, f"<form>{fields}</form>"])
        )

    def thread(self) -> str:
        author = self.random.choice(
            ["<div>{}</div>", "<p><a href=/>{}</a></p>", "<b>{}</b>", "<h4>{}</h4>", ""]
        )
        reply = self.maybe(0.4, "<a href=/>Reply</a>")
        length = self.random.choice([15, 40, 90])
        bodies = [
            f"{author.format(self.words(1, 4))}<p>{self.sentence(length)}</p>{reply}"
            for _ in self.times(1, 5)
        ]
        comments = "".join(self.part("comment", body) for body in bodies)
        if self.chance(0.2):
            comments = f"<ol>{''.join(f'<li>{body}</li>' for body in bodies)}</ol>"
        heading = self.maybe(
            0.6, f"<h3>{self.random.choice(['Comments', self.words(1, 2)])}</h3>"
        )
        return self.boilerplate(
            "thread", heading + comments + self.maybe(0.3, self.form())
        )

    def boilerplate(self, part: str, inner_html: str) -> str:
        return self.part(part, inner_html, ' data-label="boilerplate"')

    def part(self, part: str, inner_html: str, label_attr: str = "") -> str:
        (tag, classes), markup = PARTS[part], self.markup
        if self.chance(0.12):
            markup = self.random.choice(["semantic", "named", "opaque"])
        class_name = {"opaque": self.opaque_names[part], "bare": ""}.get(
            markup, self.random.choice(classes.split())
        )
        if markup != "semantic":
            tag = "div"
        elif tag not in ("div", "section") and self.chance(0.6):
            class_name = ""
        return f'<{tag} class="{class_name}"{label_attr}>{inner_html}</{tag}>'

    def link_list(self, max_words: int) -> str:
        links = [self.link(max_words) for _ in self.times(1, 4)]
        return (
            " | ".join(links)
            if self.chance(0.35)
            else f"<ul>{''.join(f'<li>{link}</li>' for link in links)}</ul>"
        )

    def link(self, max_words: int) -> str:
        return f"<a href=/>{self.words(1, max_words)}</a>"

    def sentence(self, typical_words: int | None = None) -> str:
        n_words = typical_words or self.wordiness
        text = self.words(max(1, n_words // 4), n_words * 3 // 2) + self.maybe(
            0.02, " comments"
        )
        return (
            text
            + self.maybe(0.15, f" {self.link(max(1, n_words // 4))}")
            + self.maybe(self.punctuated, ".")
        )

    def words(self, min_words: int, max_words: int) -> str:
        return " ".join(self.word() for _ in self.times(min_words, max_words))

    def word(self) -> str:
        return self.random.choice(string.ascii_lowercase) * self.random.randint(2, 8)

    def some(self, *options: tuple[float, str]) -> str:
        return "".join(
            self.maybe(*option) for option in self.random.sample(options, len(options))
        )

    def maybe(self, probability: float, markup: str) -> str:
        return markup if self.chance(probability) else ""

    def times(self, min_count: int, max_count: int) -> range:
        return range(self.random.randint(min_count, max_count))

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability
