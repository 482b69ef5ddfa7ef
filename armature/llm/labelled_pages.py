"""Labelled pages, made by rule, from which the model of page content learns.

Each page puts parts such as menus, notices and comments around and into its main
text, under tags and names that sites commonly use, or under names that say nothing.
``data-content`` marks what belongs to the main text ("yes") and what does not ("no").
"""

from __future__ import annotations

import random

#: Tag and attributes under which sites place each part.
MAIN = """article|article|article|article|article|article|main|main|main|div class="content"|div id="content"|div class="post-content"|div class="article-body"|div class="entry"
section class="story"|div itemprop="articleBody"|article class="post"|div class="main-text"|div role="main"|td class="text"|div""".replace("\n", "|").split("|")
PARTS = {
    "menu": """nav|ul class="menu"|div class="navbar"|div id="navigation"|nav class="breadcrumb"|div class="top-nav"|div role="navigation"|ol class="breadcrumbs"|div class="pagination" """,
    "header": """header|div class="header"|div id="masthead"|header class="site-header"|div class="topbar"|div role="banner"|div class="logo" """,
    "footer": """footer|div class="footer"|div id="footer"|footer class="site-footer"|div class="copyright"|div role="contentinfo"|div class="legal imprint" """,
    "sidebar": """aside|div class="sidebar"|div id="sidebar"|aside class="widget"|div class="related"|div class="right-column"|section class="recommended"|div class="most-read popular"|div role="complementary" """,
    "notice": """div class="notice"|div class="cookie-banner"|div id="cookie-notice"|div class="consent gdpr"|div role="alert"|div class="alert"|div role="dialog"|div class="paywall"|div class="popup modal"|div class="warning message"|div class="privacy-notice" """,
    "advert": """div class="ad"|div class="ads"|div class="advert"|div class="advertisement"|div id="ad-top"|div class="sponsored"|div class="promo"|div class="banner"|ins class="adsbygoogle"|aside class="ad"|section class="promotion" """,
    "form": """form|form class="search"|div class="newsletter"|form id="subscribe"|div class="signup"|form class="contact-form"|div class="login" """,
    "comments": """section class="comments"|div id="comments"|div class="comment-list"|ol class="commentlist"|section id="discussion"|div class="responses"|div class="reader-comments"|div class="reviews"|aside class="comments" """,
    "sharing": """div class="share"|ul class="social"|div class="tags"|div class="share-buttons"|div class="author-bio"|div class="toolbar" """,
    "hidden": """div hidden|div style="display:none"|div aria-hidden="true"|p hidden|span hidden""",
}
PARTS = {part: names.strip().split("|") for part, names in PARTS.items()}
AROUND = ["menu", "header", "notice", "advert", "form", "sidebar", "hidden"]
INSIDE = ["advert", "form", "sidebar", "notice", "sharing", "comments", "menu", "hidden", "footer"]
AFTER = ["comments", "sidebar", "advert", "form", "footer", "footer", "notice"]
WRAPPERS = ["", "", "div", 'div class="container"', 'div id="page"', 'div class="row"', "table><tr><td"]


class PageMaker:
    """Draws labelled pages from a seed."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def words(self, least: int, most: int) -> str:
        count = min(most, max(least, int(self.random.lognormvariate(0.5, 1) * (least + most) / 4)))
        found = ["".join(self.random.choices("abdeginorstuй日é", k=self.random.randint(1, 9))) for _ in range(count)]
        end = self.random.choice([".", ".", ".", "!", "?", ":", "", "&amp;", " ***"])
        return ", ".join([" ".join(found[:7]).capitalize(), " ".join(found[7:])]) + end if count > 7 else " ".join(found) + end

    def element(self, opening: str, inner: str, label: str = "", nameless: float = 0.15) -> str:
        """An element whose name is at times replaced by one that says nothing."""
        tag = opening.split(" ")[0]
        if " " in opening and "hidden" not in opening and "none" not in opening and self.random.random() < nameless:
            opening = f'{tag} class="{"".join(self.random.choices("bcdfghjkqxz", k=5))}"'
        return f"<{opening}{label and f' data-content={label}'}>{inner}</{tag}>"

    def links(self) -> str:
        form = self.random.choice(["<li><a href='/x'>{}</a></li>", "<a href='/x'>{}</a> ", "<div><a href='/x'>{}</a></div>"])
        return "".join(form.format(self.words(1, 4)) for _ in range(self.random.randint(1, 9)))

    def paragraphs(self, most: int, longest: int = 120) -> str:
        forms = ["<p>{}</p>"] * 6 + ["<p>{}", "<h2>{}</h2><p>{}</p>", "<ul><li>{}</li><li>{}</li></ul>", "<blockquote>{}</blockquote>",
                 "<p><b>{}<br>{}</p>", "<div>{}</div>", "<pre>{}</pre>", "<p>{} <a href='/x'>{}</a> {}</p>", "{}<br>{}<br>",
                 "<table><tr><td>{}</td><td>{}</td></tr></table>", "<figure><img src='x'><figcaption>{}</figcaption></figure>"]
        found = ""
        for _ in range(self.random.randint(1, most)):
            form = self.random.choice(forms)
            found += form.format(*[self.words(1, longest) for _ in range(form.count("{}"))])
        return found

    def part(self, kind: str) -> str:
        opening = self.random.choice(PARTS[kind])
        if kind in ("menu", "sharing"):
            inner = self.links()
        elif kind == "form":
            inner = f"<label>{self.words(1, 6)}</label><input name='x'><button>{self.words(1, 2)}</button>"
        elif kind == "comments":
            one = self.random.choice(["div class='comment'", "div class='comment'", "article class='comment'", "li", "li", "div"])
            inner = f"<h3>{self.words(1, 3)}</h3>" + "".join(self.element(one, self.paragraphs(2, 60)) for _ in range(self.random.randint(1, 4)))
        else:
            inner = self.random.choice([self.words(1, 25), self.links(), f"<p>{self.words(2, 40)}</p>", f"<h3>{self.words(1, 4)}</h3>{self.links()}",
                                        f"<div>{self.words(2, 40)} <a href='/x'>{self.words(1, 3)}</a></div>"])
            if kind == "header":
                inner = self.random.choice([inner, f"<h1>{self.words(1, 4)}</h1>", f"<h1><a href='/'>{self.words(1, 4)}</a></h1>"])
        return self.element(opening, inner, "no", nameless=0.1)

    def some(self, kinds: list[str], most: int) -> str:
        return "".join(self.part(self.random.choice(kinds)) for _ in range(self.random.randint(0, most)))

    def page(self) -> str:
        title = f"<h1>{self.words(1, 12)}</h1>"
        title = self.random.choice([title, title, title, "", f"<header>{title}</header>"])
        if self.random.random() < 0.25:
            main = title + self.paragraphs(2, 6)
        else:
            main = title + self.paragraphs(8) + self.some(INSIDE, 2) + self.random.choice(["", self.paragraphs(4)]) + self.some(INSIDE, 1)
        opening = self.random.choice(MAIN)
        main = f"<table><tr>{self.element(opening, main, 'yes')}</tr></table>" if opening.startswith("td") else self.element(opening, main, "yes")
        wrapper = self.random.choice(WRAPPERS)
        inner = self.some(AROUND, 2) + main + self.some(AFTER, 2)
        if wrapper:
            inner = f"<{wrapper}>{inner}</{wrapper.split(' ')[0].split('>')[0]}>"
        return f"<html><body>{self.some(AROUND, 4)}{inner}{self.some(AFTER, 3)}</body></html>"


def labelled_pages(count: int, seed: int = 1) -> list[str]:
    """Made-up pages with ``data-content`` marks."""
    maker = PageMaker(seed)
    return [maker.page() for _ in range(count)]
