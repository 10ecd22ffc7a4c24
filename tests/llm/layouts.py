"""A synthetic article embedded in hand-written HTML layouts not seen during training."""

from tests.llm import corpora

ARTICLE_BLOCKS = [
    "Harbour reopens",
    *(" ".join(corpora.generate_text(n, 60).split()) + "." for n in range(3)),
]

MENU_HTML = "<ul>" + "<li><a href=/>Section</a>" * 5 + "</ul>"
COMMENT_TEXT = "I could not agree more, and have said so to the council for years."

_TEMPLATES = {
    "semantic": """<header><h1>Daily</h1><nav>{menu}</nav></header>
        <div id=cookieNotice>We use cookies.</div>
        <main><article><h1>{0}</h1><p>{1}<div class="ad-slot">Buy now.</div><p>{2}<p>{3}</article>
        <section id=comments><h3>Replies</h3><article><p>{2}</p></article></section></main>
        <aside><p>About us and all that we do.</aside><footer>&copy; Daily</footer>""",
    "classes": """<div class=topbar>{menu}</div><div class="content has-sidebar">
        <div class=post-body><h2>{0}</h2><div>{1}</div><div>{2}</div><div>{3}</div></div>
        <form><p>Sign up today.</form><div class=comment-list><div><p>{1}</div></div></div>
        <div class=site-footer>Contact us.""",
    "table": """<div>{menu}</div><table><tr><td>{menu}<td><h1>{0}</h1><p>{1}<p>{2}<p>{3}</table>
        <div>Daily Ltd, 1 Quay Street</div>""",
    "all in a form": """<form id=pageForm method=post><input type=hidden name=state>
        <div id=topNav>{menu}</div><div id=mainContent><h1>{0}</h1><p>{1}<p>{2}<p>{3}</div>
        <div id=pageFooter>Daily Ltd. All rights reserved.</div></form>""",
    "page builder": """<nav>{menu}</nav><article><div class=section-wrap>
        <div class="widget widget-heading"><div class=widget-container><h1>{0}</h1></div></div>
        <div class="widget widget-text"><div class=widget-container><p>{1}<p>{2}<p>{3}</div></div>
        </div></article><aside class=widget-area><p>About us.</aside><footer>Daily</footer>""",
    "stacked states": """<div class=menu>{menu}</div>
        <article class="post status-publish author-jane comments-open sponsored share-enabled">
        <h1>{0}</h1><div class=entry-meta>By Jane, on Monday</div><p>{1}<p>{2}<p>{3}</article>
        <ol class=commentlist><li class=comment>
        <article class=comment-body><p>{reply}</article></ol>""",
    "sidebar layout": """<div class="layout sidebar-right"><header>{menu}</header>
        <div class=content-sidebar-wrap><main><h1>{0}</h1><p>{1}<p>{2}<p>{3}</main>
        <aside class=sidebar><h3>About</h3><p>{reply}</aside></div></div><footer>Daily</footer>""",
    "blog widget": """<div class=navbar>{menu}</div><div class="widget Blog"><div class=post-outer>
        <h3 class=post-title>{0}</h3><div class="post-body entry-content">{1}<br>{2}<br>{3}</div>
        <div class=post-footer>Posted by Jane</div></div>
        <div class=comments><h4>1 comment</h4><p class=comment-content>{reply}</div></div>""",
    "off-canvas menu": """<div class=nav-pusher><nav class=drawer>{menu}</nav>
        <div class="page menu-closed"><h1>{0}</h1><p>{1}<p>{2}<p>{3}</div>
        <footer><p>Daily Ltd, 1 Quay Street.</footer></div>""",
    "paywall": """<header><a href=/>Daily</a></header><main><article><h1>{0}</h1>
        <div class="subscribe-gate ads-enabled"><p>{1}<p>{2}<p>{3}</div></article>
        <section class=related-content><h2>More</h2>{menu}</section></main>""",
    "in a dialog": """<nav class=main-menu>{menu}</nav><div class=modal role=dialog>
        <div class=modal-content><article><header><h1>{0}</h1></header><p>{1}<p>{2}<p>{3}
        <footer>Filed under news.</footer></article></div></div>""",
    "sticky footer": """<div class=sticky-footer-wrapper><div class=masthead>{menu}</div>
        <div class=story><h1>{0}</h1><p>{1}<blockquote>{2}</blockquote><p>{3}</div>
        <div id=disqus_thread><div class=post><p>{reply}</div><div class=post><p>{1}</div></div>
        </div><div class=footer-content><p>Daily Ltd.</div>""",
    "long discussion": """<nav>{menu}</nav><article class="post comments-open"><h1>{0}</h1>
        <p>{1}<p>{2}<p>{3}<section class=comments><h2>Replies</h2>"""
    + "<div class=comment><p>{reply} {1}</div>" * 8,
}

PAGES = {
    name: page.format(*ARTICLE_BLOCKS, menu=MENU_HTML, reply=COMMENT_TEXT)
    for name, page in _TEMPLATES.items()
}

# Alternative (opening, closing) article tags that must not change the extracted text.
ARTICLE_WRAPPERS = [
    ('<article><div class="widget-container">', "</div></article>"),
    ('<article class="post comments-open">', "</article>"),
    ('<article class="post author-jane">', "</article>"),
]
