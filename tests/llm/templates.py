"""Hand-written page templates modeled on common site layouts and held out from model training.

All templates are synthetic. The article placeholders are T (title), H (heading) and A, B and C
(paragraphs). The boilerplate placeholders are M (list of links), X (long text) and Y (short text).
"""

import re

from tests.llm.corpora import prose

_ARTICLE_PARTS = {"T": "What the river told", "H": "The second day"}
_ARTICLE_PARTS |= {"A": prose(11, 70), "B": prose(12, 45), "C": prose(13, 25)}
_NON_ARTICLE_PARTS = {"X": prose(14, 40), "Y": prose(15, 9)}
_NON_ARTICLE_PARTS["M"] = (
    "<ul>" + "".join(f"<li><a href='/'>{prose(n, 2)}</a>" for n in range(5)) + "</ul>"
)

HELD_OUT_TEMPLATES = [
    """<body class="post-template logged-out"><div id="page"><header id="masthead">$M</header>
    <div id="primary"><article class="hentry category-news"><header class="entry-header"><h1>$T</h1>
    </header><div class="entry-content"><p>$A<p>$B</div></article></div><aside>$X</aside></div>""",
    """<div id="top-panel">$M</div><div id="content"><h1>$T</h1><div id="bodyContent"><p>$A</p>
    <h2><span id="History">$H</span></h2><p>$B</p><p>$C</p></div></div><div id="footer">$Y</div>""",
    """<div class="container"><div class="row"><div class="col-md-8"><h1>$T</h1><p class="lead">$A
    <p>$B</div><div class="col-md-4"><h4>Archive</h4>$M</div></div></div><footer>$Y</footer>""",
    """<nav class="docs-toc">$M</nav><div role="main"><section id="installation"><h1>$T</h1>
    <p>$A</p><section id="search-paths"><h2>$H</h2><p>$B<pre>$C</pre></section></section></div>""",
    """<center><table><tr><td colspan=2><a href="/">Home</a> | <a href="/l">Links</a><tr><td>$M
    <td><font size=5><h1>$T</h1></font>$A<br><br>$B</table></center>""",
    """<div class="flex min-h-screen"><nav class="w-64">$M</nav><main class="px-4 py-8">
    <h1 class="text-3xl font-bold">$T</h1><p class="mt-4">$A</p><p class="mt-4">$B</p></main>""",
    """<div id="kopf">$M</div><div id="inhalt"><h1>$T</h1><p>$A</p><p>$B</p></div>
    <div id="fuss"><a href="/">Impressum</a> <a href="/">Datenschutz</a></div>""",
    """<div class="entete">$M</div><article><h1>$T</h1><p>$A</p><p>$B</p></article>
    <div class="commentaires"><div class="avis"><b>Luc</b><p>$X</p></div>
    <div class="avis"><b>Eve</b><p>$Y</p></div></div>""",
    """<div class="css-1x9f"><div class="css-k2p0">$M</div><article class="css-77ab">
    <div class="css-q1"><h1>$T</h1></div><div class="css-z8"><p>$A</p></div>
    <div class="css-z8"><p>$B</p></div><div class="css-z8"><p>$C</p></div></article></div>""",
    """<header>$M</header><article><h1>$T</h1><figure><img src=a><figcaption>$H</figcaption>
    </figure><p>$A<aside class="pull">$Y</aside><p>$B<div class="ad-slot">$Y</div><p>$C""",
    """<div role="dialog"><p>$X</p><button>OK</button></div><div role="navigation">$M</div>
    <div role="main"><h1>$T</h1><p>$A</p></div><div role="contentinfo">$Y</div>""",
    """<body class="no-sidebar header-fixed"><div class="navbar">$M</div><div class="post">
    <h2 class="post-title"><a href="/p">$T</a></h2><div class="post-body">$A<br>$B</div></div>""",
    """<main><h1>$T</h1><p>$A</p><h2>$H</h2><ol><li>$B<li>$C</ol></main>
    <section class="more-stories"><h3>More</h3>$M</section>""",
    """<div itemscope><h1 itemprop="headline">$T</h1><div itemprop="articleBody"><p>$A<p>$B</div>
    </div><div class="newsletter-box"><p>$X</p><form><input></form></div>""",
    """<form id="aspnetForm"><div id="ctl00_menu">$M</div><div id="ctl00_MainContent"><h1>$T</h1>
    <p>$A</p><p>$B</p></div><div id="ctl00_footer">$Y</div></form>""",
    """<article><h1>$T</h1><p>$A</p><blockquote><p>$B</p></blockquote><p>$C</p>
    <footer class="meta">$Y</footer></article><ol class="commentlist"><li>$X<li>$Y</ol>""",
    """<div class="layout layout--sidebar-left"><div class="layout__aside">$M<p>$X</div>
    <div class="layout__main"><h1>$T</h1><p>$A</p><p>$B</p></div></div>""",
    """<nav>$M</nav><article><h1>$T</h1><p>$A</p><h2 id="social-policy">$H</h2><p>$B</p>
    <div class="note"><p>$C</p></div></article>""",
    """<nav>$M</nav><main><h1>$T</h1><dl><dt>$H<dd>$A</dl><details open><summary>$C</summary>
    <p>$B</p></details></main><footer>$M</footer>""",
    """<div id="wrap"><div id="nav">$M</div><div id="main"><h1>$T</h1><p>$A</p>
    <table><tr><th>$H<tr><td>$C</table><p>$B</p></div><div id="copyright">$Y</div></div>""",
    """<header><h1>My site</h1>$M</header><div class="story"><h2>$T</h2><p>$A</p><p>$B</p></div>
    <div id="disqus_thread"><p>$X</p></div>""",
    """<div class="region region-header">$M</div><div class="node node-article"><h1>$T</h1>
    <div class="field field-name-body"><div class="field-item"><p>$A<p>$B</div></div></div>
    <div class="region region-sidebar-second"><p>$X</p></div>""",
    """<article class="recipe tag-cookies"><h1>$T</h1><p>$A</p><section class="ingredients">
    <h2>$H</h2><ul><li>$C</ul></section><section class="method"><p>$B</section></article>$M""",
    """<h1>$T</h1><hr><p>$A<p>$B<p>$C<hr><div><a href="..">Up</a> <a href="2">Next</a></div>""",
    """<div class="topbar">$Y</div><main><article><h1>$T</h1><p>$C</p></article>
    <div class="related"><article><h3><a href="/">Other</a></h3><p>$X</p></article></div></main>""",
    """<div id="cabecera">$M</div><main><h1>$T</h1><p>$A</p><p>$B</p></main>
    <div id="publicidad"><p>$X</p></div><div id="pie">$Y</div>""",
    """<article><div class="breadcrumbs">$M</div><h1>$T</h1><div class="share-bar">$M</div><p>$A</p>
    <p>$B</p><div class="tags">$M</div></article>""",
    """<div class="page has-ads has-banner"><div class="banner">$Y</div><div class="article-text">
    <h1>$T</h1><p>$A</p><ins class="adsbygoogle">$Y</ins><p>$B</p></div></div>""",
    """<nav>$M</nav><div class="markdown-body"><h1 id="login-flow">$T</h1><p>$A</p>
    <h2 id="form-fields">$H</h2><div class="highlight"><pre>$C</pre></div><p>$B</p></div>""",
    """<section class="hero"><h1>$T</h1></section><section class="chapter"><p>$A</p></section>
    <section class="chapter"><h2>$H</h2><p>$B</p></section><footer><p>$X</p></footer>""",
    """<div class="menu">$M</div><div class="blog"><div class="entry"><h3>$T</h3>$A<p>$B</div>
    <div class="responses"><h3>2 responses</h3><div><p>$X</div><div><p>$Y</div></div></div>""",
    """<aside><h2>About</h2><p>$X</p></aside><article><header><h1><a href="/t">$T</a></h1></header>
    <p>$A</p><ul><li><a href="/s">$H</a></li></ul><p>$B</p></article>""",
]


def filled(template):
    """Render a template and return the page HTML and its expected article text."""
    page = re.sub(
        r"\$(\w)",
        lambda match: (_ARTICLE_PARTS | _NON_ARTICLE_PARTS)[match[1]],
        template,
    )
    placeholders = re.findall(r"\$(\w)", template)
    return page, " ".join(
        _ARTICLE_PARTS[name] for name in placeholders if name in _ARTICLE_PARTS
    )
