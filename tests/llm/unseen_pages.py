"""Synthetic pages modeled on common site builders, with their expected main text. Held out from model training."""

import re

A = "Sourdough needs little more than flour, water and time. Feed the starter the evening before you plan to bake."
B = "By morning it should have doubled. If a spoonful floats in a glass of water, it is ready for the dough."
C = "Bake in a covered pot for twenty minutes, then take off the lid and let the crust darken for twenty more."
COMMENT_TEXT = "I tried this last weekend and the loaf came out flat, although my starter was very lively. Any idea why?"
MENU = "".join(
    f'<li class="menu-item"><a href="/{name}">{name}</a></li>'
    for name in ("Home", "Recipes", "About")
)

# Double brackets mark the expected main text.
_ANNOTATED_PAGES = [
    f'<div id="page" class="site"><header id="masthead"><p class="site-title"><a>Crumb</a></p><nav><ul>{MENU}</ul>'
    f'</nav></header><main id="primary"><article class="post-17 post hentry category-social tag-sharing"><header '
    f'class="entry-header">[[<h1 class="entry-title">A first loaf</h1>]]</header><div class="entry-content">[[<p>{A}'
    f'</p><p>{B}</p>]]<div class="sharedaddy share"><h3>Share this:</h3><ul>{MENU}</ul></div></div></article><div '
    f'id="comments" class="comments-area"><h2>1 thought</h2><ol class="comment-list"><li class="comment"><p>{COMMENT_TEXT}'
    '</p></li></ol></div></main><footer id="colophon">Proudly baked at home</footer></div>',
    f'<div class="related" role="navigation"><ul>{MENU}</ul></div><div class="document"><div class="body" role="main">'
    f'<section id="cookie-recipes">[[<h1>Cookie recipes</h1><p>{A}</p><section id="side-dishes"><h2>Side dishes</h2>'
    f'<p>{B}</p></section><section id="search-for-flour"><h2>Search for flour</h2><p>{C}</p></section>]]</section>'
    f'</div><div class="sidebar" role="navigation"><h3>Contents</h3><ul>{MENU}</ul></div></div><div class="footer">'
    "© Copyright, the bakers.</div>",
    f'<a class="skip-link" href="#main">Skip to content</a><div class="consent-banner"><p>We and our partners store '
    f"cookies on your device.</p><button>Agree</button></div><header><ul>{MENU}</ul></header><main><article>[[<h1>"
    f'Bread prices rise</h1><p>{A}</p>]]<div class="ad-container"><span>Advertisement</span></div>[[<p>{B}</p><p>{C}'
    f'</p>]]</article><section class="more-stories"><h2>More stories</h2><ul>{MENU}</ul></section></main><footer><ul>'
    f"{MENU}</ul></footer>",
    f'<div id="mw-navigation"><ul>{MENU}</ul></div><div id="content">[[<h1 id="firstHeading">Sourdough</h1>]]<div '
    f'id="bodyContent">[[<p>{A}</p><h2><span id="Social_history">Social history</span></h2><p>{B}</p><h2><span '
    f'id="Related_breads">Related breads</span></h2><p>{C}</p>]]</div></div><div id="footer"><ul><li>This page was '
    "last edited on Monday.</li></ul></div>",
    f'<nav class="navbar navbar-dark"><ul>{MENU}</ul></nav><div class="container"><div class="row"><div '
    f'class="col-md-8">[[<h2>Baking day</h2><p>{A}</p><ul><li>500 g flour</li><li>350 g water</li></ul><p>{C}</p>]]'
    f'</div><div class="col-md-4"><h4>Archives</h4><ul>{MENU}</ul></div></div></div><footer>Crumb</footer>',
    f"<table><tr><td colspan=2><a>Home</a> | <a>Links</a> | <a>Guest book</a></td></tr><tr><td><ul>{MENU}</ul></td><td>"
    f"[[<h1>My bread</h1><p>{A}</p><p>{B}</p><p>{C}</p>]]</td></tr></table><center>Copyright by me</center>",
    f'<div id="root"><div class="css-1x2y"><a>Crumb</a><a>Sign in</a></div><article><div class="css-9k"><section>[[<h1>'
    f"What bread taught me</h1><p>{A}</p><blockquote>Patience is the main ingredient.</blockquote><p>{B}</p>]]"
    f'</section></div></article><div class="css-7q"><h2>Recommended</h2><ul>{MENU}</ul></div></div>',
    f'<header class="site-header"><ul>{MENU}</ul></header><main class="page-content"><article class="post">[[<h1>Oven '
    f'control</h1><p>{A}</p><h2 id="http-header-fields">HTTP header fields</h2><pre><code>Heat: 250</code></pre><p>{B}'
    f'</p><h2 id="login-flow">Login flow</h2><table><tr><th>Step</th><th>Minutes</th></tr><tr><td>Preheat</td><td>45'
    "</td></tr></table>]]</article></main><footer><p>Notes on baking, written on weekends.</p></footer>",
    f'<div class="topbar"><ul>{MENU}</ul></div><div class="wrapper"><div class="article-body">[[<h1>Rye</h1><p>{A}</p>'
    f'<p>{B}</p>]]<div class="newsletter-signup"><p>Get our best recipes in your inbox every Friday.</p><form><input>'
    f'</form></div>[[<p>{C}</p>]]</div><div id="disqus_thread"><div class="post"><p>{COMMENT_TEXT}</p></div></div></div>',
    f'<header><h1><a>Crumb</a></h1></header><div id="main"><div class="post">[[<h3 class="post-title">Sunday loaf</h3>'
    f'<div class="post-body">{A}<br><br>{B}</div>]]<div class="post-footer">Posted by <a>Kim</a></div></div><div '
    f'class="comments"><h4>2 comments:</h4><p>{COMMENT_TEXT}</p><p>{COMMENT_TEXT}</p></div></div><aside><ul>{MENU}</ul></aside>',
    f'<nav aria-label="Breadcrumb"><ol>{MENU}</ol></nav><main>[[<h1>Help: a flat loaf</h1><p>{A}</p><details><summary>'
    f"Is my starter ready?</summary><p>{B}</p></details><dl><dt>Crust</dt><dd>{C}</dd></dl>]]</main><div role="
    '"dialog" class="modal"><p>Was this page helpful? Tell us in a short survey.</p></div><footer>Imprint</footer>',
    f'<div class="layout layout-sidebar"><aside><ul>{MENU}</ul></aside><article class="story sponsored-off">[[<h1>Mill '
    f'shares fall</h1><p>Shares of <span class="share-ticker">MILL</span> fell. {A}</p><p>{B}</p>]]<aside class='
    f'"related"><h3>Read also</h3><p>{COMMENT_TEXT}</p></aside>[[<p>{C}</p>]]</article></div>',
]


def _extract_main_text(annotated_html):
    return " ".join(
        re.sub(
            "<.*?>", " ", " ".join(re.findall(r"\[\[(.*?)]]", annotated_html))
        ).split()
    )


UNSEEN_PAGES = {
    re.sub(r"\[\[|]]", "", page): _extract_main_text(page) for page in _ANNOTATED_PAGES
}
