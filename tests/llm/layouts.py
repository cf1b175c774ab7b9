"""A synthetic article rendered in hand-written examples of common website layouts."""

from __future__ import annotations

from tests.llm.corpus import prose

TITLE = "How the harbour got its wall"
BLOCKS = [
    prose(1, 55),
    prose(2, 31),
    "The second winter",
    prose(3, 72),
    "Stone",
    "Lime and sand",
]
BLOCKS += [prose(4, 24), prose(5, 44)]
ARTICLE = "\n".join([TITLE, *BLOCKS])

_H1 = f"<h1>{TITLE}</h1>"
_PARTS = "<p>{}</p><p>{}</p>|<h2>{}</h2><p>{}</p><ul><li>{}</li><li>{}</li></ul>"
_START, _REST = (
    (_PARTS + "<blockquote><p>{}</p></blockquote><p>{}</p>").format(*BLOCKS).split("|")
)
_TEXT = _START + _REST
_LINKS = "<ul><li><a href=/>Home</a></li><li><a href=/n>News</a></li><li><a href=/c>Shop</a></ul>"
_REPLY = f"<p>{prose(6, 90)}</p>"
_BLURB = f"<p>{prose(7, 35)}</p>"
_COPYRIGHT_NOTICE = "&copy; 2024 Harbour Gazette. All rights reserved."


def _build_basic_page(
    inside: str = "", after: str = "", article: str = "<article>"
) -> str:
    return (
        f"<nav>{_LINKS}</nav>{article}{_H1}{_START}{inside}{_REST}</article>{after}"
        f"<footer>{_COPYRIGHT_NOTICE}</footer>"
    )


LAYOUTS = {
    "blog": (
        f"<div id=page class=site><header class=site-header><p>Harbour Gazette</p>{_LINKS}</header>"
        "<div id=content class=site-content><main class=site-main><article class='post hentry'>"
        f"<header class=entry-header>{_H1}</header><div class=entry-content>{_TEXT}</div>"
        "<footer class=entry-footer>Posted in <a href=/h>History</a></footer></article>"
        f"<div id=comments class=comments-area><h2>2 thoughts</h2><ol><li><article>{_REPLY}"
        f"</article><li><article>{_REPLY}</article></ol></div></main>"
        f"<aside class=widget-area>{_BLURB}</aside></div><footer>{_COPYRIGHT_NOTICE}</footer></div>"
    ),
    "wrapper named for its sidebar": f"<div class='layout with-sidebar'>{_build_basic_page()}</div>",
    "wrapper named for its adverts": f"<div class='page ads-enabled sticky-nav'>{_build_basic_page()}</div>",
    "whole page in a form": f"<form method=post>{_build_basic_page()}</form>",
    "whole page in a form, no landmarks": (
        f"<form><div id=menu>{_LINKS}</div><div id=content>{_H1}{_TEXT}</div>"
        f"<div id=sidebar>{_BLURB}</div><div id=footer>{_COPYRIGHT_NOTICE}</div></form>"
    ),
    "content and sidebar share a wrapper": (
        f"<div class=menu>{_LINKS}</div><div class=content-sidebar-wrap><div class=content>"
        f"{_H1}{_TEXT}</div><div class=sidebar>{_BLURB}</div></div>"
    ),
    "topics among the classes": _build_basic_page(
        article="<article class='post category-legal tag-social'>"
    ),
    "states among the classes": _build_basic_page(
        article="<article class='story has-comments no-sidebar'>"
    ),
    "tables": (
        f"<table><tr><td colspan=2><a href=/>Harbour Gazette</a></td></tr><tr><td>{_LINKS}</td>"
        f"<td>{_H1}{_TEXT}</td></tr><tr><td colspan=2>{_COPYRIGHT_NOTICE}</td></tr></table>"
    ),
    "generated class names": (
        f"<div id=root><div class=x1f><div class=k9>{_LINKS}</div></div><div class=q2><div>"
        f"<div class=z7>{_H1}{_TEXT}</div></div></div><div class=b4>{_LINKS}{_COPYRIGHT_NOTICE}</div>"
    ),
    "roles": (
        f"<div role=banner>Harbour Gazette</div><div role=navigation>{_LINKS}</div>"
        f"<div role=main>{_H1}{_TEXT}</div><div role=complementary>{_BLURB}</div>"
        f"<div role=contentinfo>{_COPYRIGHT_NOTICE}</div>"
    ),
    "names run together": (
        f"<div id=topnav>{_LINKS}</div><div id=maincontent>{_H1}{_TEXT}"
        f"<div class=commentlist>{_REPLY * 2}</div></div><div id=rightsidebar>{_BLURB}</div>"
        f"<div id=cookiebar>{_BLURB}</div><div id=pagefooter>{_COPYRIGHT_NOTICE}</div>"
    ),
    "custom elements": (
        f"<site-header>Harbour Gazette {_LINKS}</site-header><main>{_H1}{_START}"
        f"<ad-slot>Boats at half price.</ad-slot>{_REST}<comment-thread>{_REPLY}</comment-thread>"
        f"</main><site-footer>{_COPYRIGHT_NOTICE}</site-footer>"
    ),
    "sections": (
        f"<nav>{_LINKS}</nav><main><div><div><section>{_H1}<div>{_START}</div></section>"
        f"<section><div><div>{_REST}</div></div></section></div></div></main>"
    ),
    "far more comments than text": _build_basic_page(
        after=f"<section class=comments>{f'<article>{_REPLY}</article>' * 60}</section>"
    ),
    "comments inside the article": _build_basic_page(
        f"<div id=comments>{_REPLY * 12}</div>"
    ),
    "aside inside the article": _build_basic_page(
        f"<aside><h3>Read also</h3>{_BLURB}</aside>"
    ),
    "form inside the article": _build_basic_page(
        f"<form>{_BLURB}<label>Mail <input></label></form>"
    ),
    "inline advert": _build_basic_page(
        "<ins class=adsbygoogle>Boats at half price.</ins>"
    ),
    "sponsored link": _build_basic_page(
        "<a class=sponsored href=/x>Boats at half price, this week only.</a>"
    ),
    "hidden inline text": _build_basic_page(
        "<span hidden>Loading</span><i style='display: none'>Error</i>"
    ),
    "media fallback": _build_basic_page(
        "<video><source src=a><p>Your browser cannot play this.</p></video>"
    ),
    "consent dialog": _build_basic_page(
        after=f"<div role=dialog><h2>Your choices</h2>{_BLURB * 9}</div>"
    ),
    "wiki": (
        f"<div id=content class=body role=main>{_H1}<div id=bodyContent><div class=parser-output>"
        f"{_TEXT}<div role=navigation class=navbox>{_LINKS}</div></div></div></div>"
        f"<div id=site-navigation><h2>Menu</h2>{_LINKS * 4}</div><footer>{_COPYRIGHT_NOTICE}</footer>"
    ),
    "manual": (
        f"<div class=grid-for-nav><nav class=side>{_LINKS * 9}</nav><div class=nav-content>"
        f"<div role=main><section>{_H1}{_START}<section>{_REST}</section></section></div>"
        f"<footer><a href=/p>Previous</a> <a href=/n>Next</a><p>{_COPYRIGHT_NOTICE}</footer></div></div>"
    ),
    "grid": (
        f"<div class='navbar fixed-top'>{_LINKS}</div><div class=container><div class=row>"
        f"<div class=col-8>{_H1}{_TEXT}</div><div class=col-4><h4>About</h4>{_BLURB}{_LINKS}</div>"
        f"</div></div><div class='py-5 footer'>{_COPYRIGHT_NOTICE}</div>"
    ),
    "site name as a headline": f"<header><h1>Harbour Gazette</h1>{_BLURB}</header>{_build_basic_page()}",
    "teasers as articles": _build_basic_page(
        after="<section><h2>More stories</h2>"
        + f"<article><h3><a href=/s>{prose(8, 7)}</a></h3></article>" * 4
        + "</section>"
    ),
    "notice before the article": f"<div class=notice>{_BLURB}</div>{_build_basic_page()}",
    "upper case": _build_basic_page()
    .replace("<p>", "<P ALIGN=left>")
    .replace("nav>", "NAV>"),
    "unclosed paragraphs and items": _build_basic_page()
    .replace("</p>", "")
    .replace("</li>", ""),
    "sharing buttons": _build_basic_page(
        "<div class=share-buttons>Share this: <a href=/m>Mail</a></div>"
    ),
    "advert as a paragraph": _build_basic_page(
        f"<p class=advertisement>{prose(9, 30)}</p>"
    ),
    "unnamed comments": _build_basic_page(
        after=f"<section><h2>Comments</h2><div>{_REPLY}</div></section>"
    ),
    "nothing but the article": f"<html><body>{_H1}{_TEXT}</body></html>",
}
