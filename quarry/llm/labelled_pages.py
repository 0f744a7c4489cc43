"""Labelled web pages for training: invented text in common page layouts.

Every piece of main text begins with MAIN, so labels come with the page and no page needs to be
labelled by hand.
"""

from __future__ import annotations

import random

MAIN = "\ue000"
SYLLABLES = "an ba ce di en fo gu hi in jo ka le mi no or pe qui ra so tu un ve wi xa yo zu".split()

MAIN_FRAMES = (
    "<article>{}</article>",
    "<main><article class='post'>{}</article></main>",
    "<main>{}</main>",
    "<div class='content'>{}</div>",
    "<div id='main-content'><div class='entry-content'>{}</div></div>",
    "<section class='article-body'>{}</section>",
    "<div class='story text'>{}</div>",
    "<div class='page'>{}</div>",
)
# What stands around the main text: frame, and whether it holds links, sentences, or both.
BEFORE = (
    ("<nav><ul>{}</ul></nav>", "links"),
    ("<div class='menu'><ul>{}</ul></div>", "links"),
    ("<ul id='navigation'>{}</ul>", "links"),
    ("<header>{}</header>", "text"),
    ("<div id='header' class='top banner'>{}</div>", "text"),
    ("<div class='ad'>{}</div>", "text"),
    ("<div class='advert sponsored'>{}</div>", "text"),
    ("<div class='cookie notice'>{}</div>", "text"),
    ("<div role='alert' class='consent'>{}</div>", "text"),
    ("<div class='breadcrumb'><ul>{}</ul></div>", "links"),
    ("<form action='/search'>{}</form>", "text"),
)
AFTER = (
    ("<aside>{}</aside>", "text"),
    ("<div class='sidebar'>{}</div>", "both"),
    ("<div class='related'><ul>{}</ul></div>", "links"),
    ("<section id='comments'>{}</section>", "talk"),
    ("<div class='comments'>{}</div>", "talk"),
    ("<ol class='comment-list'>{}</ol>", "talk"),
    ("<form>{}</form>", "text"),
    ("<form class='newsletter subscribe'>{}</form>", "text"),
    ("<div class='ad promo'>{}</div>", "text"),
    ("<div class='share social'><ul>{}</ul></div>", "links"),
    ("<footer>{}</footer>", "text"),
    ("<div id='footer' class='copyright'>{}</div>", "text"),
)
# Frames that also stand between the paragraphs of an article.
WITHIN = tuple(frame for frame in BEFORE + AFTER if "header" not in frame[0])


class Writer:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def words(self, least: int, most: int) -> str:
        r = self.random
        found = ["".join(r.choices(SYLLABLES, k=r.randint(1, 4))) for _ in range(r.randint(least, most))]
        return " ".join(found).capitalize()

    def sentences(self, most: int) -> str:
        return " ".join(self.words(1, 18) + "." for _ in range(self.random.randint(1, most)))

    def links(self) -> str:
        return "".join(f"<li><a href='/x'>{self.words(1, 4)}</a></li>" for _ in range(self.random.randint(2, 8)))

    def surrounding(self, kind: str) -> str:
        if kind == "links":
            return self.links()
        if kind == "talk":
            item = self.random.choice(("<p>{}</p>", "<div class='comment'><p>{}</p></div>", "<li>{}</li>"))
            return "".join(item.format(self.sentences(5)) for _ in range(self.random.randint(1, 6)))
        text = self.random.choice(("{}", "<p>{}</p>", "<div>{}</div>", "<h3>{}</h3>")).format(self.sentences(3))
        return text + (f"<ul>{self.links()}</ul>" if kind == "both" else "")

    def main_text(self) -> str:
        r = self.random
        out = [f"<{h}>{MAIN}{self.words(1, 12)}</{h}>" for h in r.choices(("h1", "h2"), k=r.randint(0, 1))]
        for _ in range(r.randint(1, 14)):
            kind = r.choices(("p", "open", "h2", "li", "blockquote", "td", "link"), (60, 12, 6, 6, 4, 2, 6))[0]
            text = MAIN + (self.words(1, 3) + "." if r.random() < 0.15 else self.sentences(9))
            if kind == "open":
                out.append(f"<p><b>{text}<br>")
            elif kind == "link":
                out.append(f"<p>{text} <a href='/y'>{self.words(1, 5)}</a></p>")
            elif kind == "li":
                out.append("<ul>" + "".join(f"<li>{MAIN}{self.words(2, 15)}</li>" for _ in range(3)) + "</ul>")
            elif kind == "td":
                out.append(f"<table><tr><td>{text}</td><td>{MAIN}{self.words(1, 3)}</td></tr></table>")
            else:
                out.append(f"<{kind}>{text}</{kind}>")
            if r.random() < 0.15:
                frame, inside = r.choice(WITHIN)
                out.append(frame.format(self.surrounding(inside)))
        return "\n".join(out)

    def page(self) -> str:
        r = self.random
        before = [frame.format(self.surrounding(kind)) for frame, kind in r.sample(BEFORE, r.randint(0, 4))]
        after = [frame.format(self.surrounding(kind)) for frame, kind in r.sample(AFTER, r.randint(0, 4))]
        inside = r.choice(MAIN_FRAMES).format(self.main_text())
        if r.random() < 0.15:  # a table lays the page out, with the menu in its first cell
            plain = "<br>".join(f"<a href='/x'>{self.words(1, 4)}</a>" for _ in range(r.randint(2, 8)))
            menu = r.choice((f"<ul>{self.links()}</ul>", plain))
            text = self.main_text() if r.random() < 0.5 else inside
            inside = f"<table><tr><td>{menu}</td><td>{text}</td></tr></table>"
        return f"<html><body>{''.join(before)}{inside}{''.join(after)}</body></html>"


def labelled_pages(count: int, seed: int = 7) -> list[str]:
    """``count`` different pages, the same for the same seed."""
    writer = Writer(seed)
    return [writer.page() for _ in range(count)]
