"""Synthetic test pages modelled on common publishing systems.

Main content is uppercase and boilerplate is lowercase.
"""

from __future__ import annotations

from random import Random
from string import Formatter

from tests.llm.support import prose

# Tuning set: the training layouts were adjusted until these pages were extracted correctly.
TUNING_TEMPLATES = {
    "blog": """<body class="single single-post"><div id="page" class="site"><header id="masthead" class="site-header">
        <p class="site-title"><a>{label}</a></p><nav class="main-navigation">{links}</nav></header><main id="primary">
        <article id="post-7" class="post-7 post type-post status-publish hentry category-news tag-search">
        <header class="entry-header"><h1 class="entry-title">{title}</h1></header><div class="entry-content">{body}
        <h2 class="wp-block-heading">{title}</h2>{body}</div></article><div id="comments" class="comments-area">
        <h2>{label}</h2><ol class="comment-list"><li class="comment even"><p>{note}</p></li></ol></div></main>
        <aside id="secondary" class="widget-area">{links}</aside><footer id="colophon">{note}</footer></div>""",
    "wiki": """<div id="mw-page-base"></div><div id="content" class="mw-body" role="main">
        <h1 id="firstHeading">{title}</h1><div id="bodyContent"><div class="mw-parser-output">{body}
        <div id="toc" class="toc" role="navigation">{links}</div><h2><span class="mw-headline" id="Social_history">
        {title}</span></h2>{body}</div></div></div><div id="mw-navigation"><div id="mw-panel">{links}{links}</div></div>
        <div id="footer" role="contentinfo"><ul><li>{note}</li></ul></div>""",
    "manual": """<div class="related" role="navigation">{links}</div><div class="document"><div class="bodywrapper">
        <div class="body" role="main"><section id="cookie-handling"><h1>{title}</h1>{body}
        <section id="header-fields"><h2>{title}</h2>{body}<div class="highlight"><pre>{line}</pre></div></section>
        <section id="login-flow"><h2>{title}</h2>{body}</section></section></div></div>
        <div class="sphinxsidebar" role="navigation">{links}</div></div><div class="footer">{note}</div>""",
    "utility classes": """<div class="flex h-16 items-center">{links}</div><div class="mx-auto max-w-3xl px-4">
        <article class="prose lg:prose-xl"><h1 class="text-4xl font-bold">{title}</h1><div class="mt-8">{body}</div>
        </article></div><footer class="border-t py-8 text-sm"><p>{note}</p></footer>""",
    "hashed classes": """<div id="root"><div class="css-1x9zq"><nav class="css-k2j">{links}</nav>
        <main class="css-9ab"><article class="css-77h"><h1 class="css-t1">{title}</h1>
        <section class="css-b0">{body}</section></article>
        <aside class="css-r4"><h3>{label}</h3>{links}</aside></main><footer class="css-f0">{note}</footer></div></div>""",
    "grid": """<nav class="navbar navbar-expand-lg">{links}</nav><div class="container"><div class="row">
        <div class="col-md-8"><h1 class="mt-4">{title}</h1>{body}</div><div class="col-md-4"><div class="card">
        <h5 class="card-header">{label}</h5><div class="card-body">{links}</div></div></div></div></div>
        <footer class="py-5 bg-dark"><p>{note}</p></footer>""",
    "newspaper": """<div class="consent-banner"><p>{note}</p><button>{label}</button></div><header>{links}</header>
        <main><article class="story"><h1 class="story__headline">{title}</h1><div class="story__body">{body}
        <div class="ad-container ad--inline">{label}</div>{body}<aside class="read-more">{links}</aside></div>
        </article><section class="most-read"><h2>{label}</h2>{links}</section></main><footer>{links}</footer>""",
    "portal": """<div id="page-wrapper"><div id="header"><div class="region region-header">{links}</div></div>
        <div id="main-wrapper"><div id="sidebar-first"><div class="block"><div class="content">{links}</div></div></div>
        <div id="content" class="column"><h1 id="page-title">{title}</h1><div class="node node-article">
        <div class="field field-name-body"><div class="field-item even">{body}</div></div></div></div></div>
        <div id="footer-wrapper"><p>{note}</p></div></div>""",
    "hosted diary": """<div class="header-outer"><h1 class="title"><a>{label}</a></h1></div><div class="main-outer">
        <div class="blog-posts hfeed"><div class="post hentry"><h3 class="post-title entry-title">{title}</h3>
        <div class="post-body entry-content">{line}<br><br>{line}<br><br>{line}</div></div><div class="comments">
        <dl><dt>{label}</dt><dd><p>{note}</p></dd></dl></div></div></div><div class="column-right">{links}</div>""",
    "French daily": """<div id="entete">{links}</div><div id="conteneur"><div class="texte-article"><h1>{title}</h1>
        {body}<div class="bloc-publicite">{note}</div>{body}</div><div id="commentaires"><p>{note}</p><p>{note}</p>
        </div></div><div id="pied-de-page">{note}</div>""",
    "old home page": """<body bgcolor="white"><center>{links}</center><hr><h2>{title}</h2>{body}<hr>
        <address>{label}</address></body>""",
    "page builder": """<header class="elementor-location-header">{links}</header><div class="elementor elementor-12">
        <section class="elementor-section"><div class="elementor-column"><div class="elementor-widget-wrap">
        <div class="elementor-widget elementor-widget-heading"><h1>{title}</h1></div>
        <div class="elementor-widget elementor-widget-text-editor">{body}{body}</div></div></div></section></div>
        <footer class="elementor-location-footer">{note}</footer>""",
    "newsletter": """<header class="gh-head">{links}</header><main class="gh-main"><article class="gh-article post">
        <header class="gh-article-header"><h1>{title}</h1></header><section class="gh-content">{body}<blockquote>{line}
        </blockquote></section></article></main><section class="gh-cta"><h2>{label}</h2><form><input><button>{label}
        </button></form></section><footer class="gh-foot">{note}</footer>""",
}

# Holdout set: written after tuning and never used for it.
HOLDOUT_TEMPLATES = {
    "static site": """<header class="header"><nav class="nav">{links}</nav></header><main class="main">
        <article class="post-single"><header class="post-header"><h1 class="post-title">{title}</h1></header>
        <div class="post-content">{body}<h2 id="modal-logic">{title}</h2><ul><li>{line}</li><li>{line}</li></ul>{body}
        </div><footer class="post-footer">{links}</footer></article></main><footer class="footer">{label}</footer>""",
    "project guide": """<header class="md-header">{links}</header><div class="md-container"><main class="md-main">
        <div class="md-sidebar md-sidebar--primary">{links}</div><div class="md-content">
        <article class="md-content__inner md-typeset"><h1 id="getting-started">{title}</h1>{body}
        <div class="admonition tip"><p>{line}</p></div>{body}</article></div></main>
        <footer class="md-footer">{note}</footer></div>""",
    "public service": """<div class="gov-cookie-banner"><p>{note}</p><button>{label}</button></div>
        <header class="gov-header" role="banner">{links}</header><div class="gov-width-container">
        <div class="gov-breadcrumbs">{links}</div><main id="main-content" role="main"><div class="gov-grid-row">
        <div class="gov-grid-column-two-thirds"><h1 class="gov-heading-xl">{title}</h1>{body}</div></div></main></div>
        <footer class="gov-footer">{links}</footer>""",
    "club": """<div class="body"><div class="container"><div class="navigation">{links}</div><div class="row-fluid">
        <div id="content" class="span9"><div class="item-page"><div class="page-header"><h2>{title}</h2></div>
        <div itemprop="articleBody">{body}</div></div></div><div id="aside" class="span3"><div class="well">
        <h3>{label}</h3>{links}</div></div></div></div></div><div class="footer">{note}</div>""",
    "recipes": """<div id="top">{links}</div><div id="wrap"><div class="recipe"><h1>{title}</h1>{body}
        <div class="ingredients"><h2>{title}</h2><ul><li>{title}</li><li>{title}</li><li>{title}</li></ul></div>
        <div class="adslot">{label}</div><div class="steps"><ol><li>{line}</li><li>{line}</li></ol></div></div>
        <div class="user-comments"><p>{note}</p><p>{note}</p></div></div><div id="bottom">{links}</div>""",
    "German magazine": """<div id="kopf">{links}</div><div id="seite"><div class="artikel"><h1>{title}</h1>
        <p class="vorspann">{line}</p>{body}<div class="anzeige-box">{note}</div>{body}</div><div class="randspalte">
        {links}</div></div><div id="fuss">{links}</div>""",
    "magazine": """<div class="c-masthead">{links}</div><main class="l-wrapper"><article class="l-main-content">
        <div class="c-entry-hero"><h1 class="c-page-title">{title}</h1><p class="c-entry-summary">{line}</p></div>
        <div class="c-social-buttons">{links}</div><div class="c-entry-content">{body}<figure><img>
        <figcaption>{title}</figcaption></figure>{body}<div class="c-newsletter_signup"><p>{note}</p><form>
        <button>{label}</button></form></div></div></article></main><footer class="c-footer">{links}</footer>""",
    "laboratory": """<table width="100%"><tr><td colspan="2" class="banner">{label}</td></tr><tr><td valign="top">
        {links}</td><td><h1>{title}</h1>{body}<h3>{title}</h3>{body}</td></tr></table>""",
    "help centre": """<header class="header">{links}</header><main role="main"><nav class="sub-nav">{links}</nav>
        <div class="article-container"><aside class="article-sidebar">{links}</aside><article class="article">
        <header class="article-header"><h1>{title}</h1></header><section class="article-info">
        <div class="article-body">{body}</div></section><section class="related-articles">{links}</section>
        <div class="article-comments"><p>{note}</p></div></article></div></main><footer>{label}</footer>""",
}


def render_page(template: str, rng: Random) -> tuple[str, str]:
    """Fill the template with random text and return the HTML and its expected main text."""
    main_text_parts = []

    def generate_words(max_words: int) -> str:
        return " ".join(prose(rng, rng.randint(max_words // 3, max_words)).split())

    def add_main_text(max_words: int) -> str:
        main_text_parts.append(generate_words(max_words).upper())
        return main_text_parts[-1]

    generators = {
        "title": lambda: add_main_text(9),
        "line": lambda: add_main_text(45),
        "body": lambda: "".join(
            f"<p>{add_main_text(90)}</p>" for _ in range(rng.randint(1, 6))
        ),
        "label": lambda: generate_words(3),
        "note": lambda: generate_words(30),
        "links": lambda: "<ul>"
        + "".join(
            f"<li><a>{generate_words(4)}</a></li>" for _ in range(rng.randint(3, 7))
        )
        + "</ul>",
    }
    page = "".join(
        literal + (generators[field]() if field else "")
        for literal, field, _, _ in Formatter().parse(template)
    )
    return page, " ".join(main_text_parts)
