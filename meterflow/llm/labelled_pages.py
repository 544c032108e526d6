"""Web pages written for training the content model.

``data-main`` marks an element and all below it as main text ("yes") or not
("no"), until another mark. ``[n]`` stands for n filler words. The pages are
made up; they show common layouts, with and without HTML5 elements.
"""

PAGES = [
    """<html><head><title>[6]</title></head><body><nav><ul><li><a>[1]</a></li><li><a>[2]</a></li><li><a>[1]</a></li></ul></nav>
    <div class="ad">[9]</div><article data-main="yes"><h1>[8]</h1><p>[60]</p><p>[45]</p><p>[12]</p><p>[80]</p></article>
    <footer>[8]</footer></body></html>""",
    """<body><header><div class="logo">[2]</div><nav class="menu"><a>[1]</a><a>[1]</a><a>[2]</a></nav></header>
    <main data-main="yes"><h1>[7]</h1><p>[50]</p><h2>[4]</h2><p>[70]</p><ul><li>[9]</li><li>[12]</li><li>[8]</li></ul><p>[40]</p></main>
    <aside class="sidebar" data-main="no"><h3>[2]</h3><ul><li><a>[6]</a></li><li><a>[5]</a></li></ul><p>[14]</p></aside>
    <footer><p>[10]</p><p><a>[2]</a> <a>[2]</a></p></footer></body>""",
    """<body><div id="header"><h1>[3]</h1><ul class="nav"><li><a>[1]</a></li><li><a>[1]</a></li></ul></div>
    <div id="content" data-main="yes"><h2>[8]</h2><div class="entry"><p>[65]</p><p>[30]</p><blockquote>[25]</blockquote><p>[55]</p></div></div>
    <div id="comments" class="comments"><h3>[2]</h3><div class="comment"><p>[20]</p></div><div class="comment"><p>[35]</p></div>
    <form><label>[1]</label><textarea></textarea><button>[1]</button></form></div>
    <div id="sidebar"><div class="widget"><h3>[2]</h3><ul><li><a>[5]</a></li><li><a>[4]</a></li></ul></div></div>
    <div id="footer">[9]</div></body>""",
    """<body><div class="cookie-notice banner">[18]<button>[1]</button></div><div class="topbar"><a>[2]</a></div>
    <div class="wrapper"><div class="post article" data-main="yes"><h1>[9]</h1><p>[3]</p><p>[90]</p><p>[40]</p><table><tr><td>[2]</td><td>[3]</td></tr>
    <tr><td>[2]</td><td>[4]</td></tr></table><p>[35]</p><div class="share social" data-main="no"><a>[1]</a><a>[1]</a></div></div>
    <div class="related"><h4>[2]</h4><ul><li><a>[7]</a></li><li><a>[8]</a></li></ul></div></div><div class="footer copyright"><p>[12]</p></div></body>""",
    """<body><article data-main="yes"><header><h1>[10]</h1></header><p>[20]</p><div class="ad advert sponsored" data-main="no"><p>[15]</p></div>
    <p>[75]</p><figure><figcaption>[9]</figcaption></figure><p>[5]</p><p>[60]</p><footer data-main="no"><p>[8]</p></footer></article>
    <section class="comments"><h2>[1]</h2><article class="comment"><p>[25]</p></article><article class="comment"><p>[12]</p></article></section>
    <aside><p>[22]</p></aside><footer><ul><li><a>[1]</a></li><li><a>[2]</a></li></ul>[7]</footer></body>""",
    """<body><table><tr><td><a>[1]</a></td><td><a>[1]</a></td><td><a>[2]</a></td></tr></table><div class="breadcrumb"><a>[1]</a><a>[2]</a></div>
    <div class="main text" data-main="yes"><h1>[5]</h1>[40]<p>[50]</p><pre>[30]</pre><p>[45]</p><ol><li>[15]</li><li>[20]</li></ol></div>
    <div class="newsletter subscribe"><p>[12]</p><form><input><button>[1]</button></form></div><div class="bottom">[10]</div></body>""",
    """<body><nav><a>[1]</a><a>[1]</a></nav><section class="content story" data-main="yes"><h1>[8]</h1><p>[4]</p><p>[2]</p><p>[7]</p><p>[110]</p></section>
    <div role="alert" class="notice popup"><p>[16]</p></div><section class="reviews"><h3>[2]</h3><p>[30]</p></section>
    <form class="search"><label>[1]</label><select><option>[1]</option><option>[1]</option></select></form><footer><p>[14]</p></footer></body>""",
    """<body><div class="menu"><ul><li><a>[2]</a><ul><li><a>[1]</a></li><li><a>[1]</a></li></ul></li></ul></div><p data-main="yes">[55]</p>
    <p data-main="yes">[70]</p><h2 data-main="yes">[5]</h2><p data-main="yes">[35]</p><div class="promo banner ad"><p>[8]</p></div><hr><address>[9]</address></body>""",
    """<body><nav><ul><li><a>[1]</a></li><li><a>[1]</a></li></ul></nav><div class="ad">[8]</div><article data-main="yes"><h1>[2]</h1>
    <p>[2]</p></article><footer>[12]</footer></body>""",
    """<body><article data-main="yes"><p>[3]</p></article><aside>[9]</aside><footer>[11]</footer></body>""",
    """<body><article data-main="yes"><h1>[6]</h1><p>[5]</p><p>[1]</p></article><div class="banner">[9]</div></body>""",
    """<body><div class="content" data-main="yes"><p>[60]</p><p>[4]</p><ul><li><a>[4]</a></li><li><a>[2]</a> [9]</li><li><a>[6]</a></li></ul><p>[30]</p></div><div class="comments"><p>[60]</p><p>[50]</p><p>[2]</p><p>[70]</p></div>
    <ul class="comments"><li>[40]</li><li><p>[30]</p></li></ul></body>""",
    """<body><nav><a>[1]</a></nav><article data-main="yes"><h1>[3]</h1><p>[10]</p><ul><li>[4]</li><li>[6]</li><li>[3]</li></ul><p>[9]</p><ol><li>[2]</li>
    <li>[3]</li><li>[8]</li><li>[1]</li></ol></article><div class="comments"><div><p>[50]</p></div><div><p>[40]</p></div></div></body>""",
    """<body><nav><ul><li><a>[1]</a></li></ul></nav><article data-main="yes"><h1>[5]</h1><p>[30]</p><ul><li><a>[5]</a></li><li><a>[3]</a></li><li>[7]</li></ul>
    <p>[25]</p><p><a>[4]</a></p></article><aside><ul><li><a>[5]</a></li><li><a>[3]</a></li></ul></aside><footer>[6]</footer></body>""",
    """<body><article data-main="yes"><h1>[7]</h1><p>[50]</p><ul><li><a>[2]</a></li><li>[3]</li></ul><p>[40]</p><ul><li><a>[4]</a></li><li><a>[1]</a></li></ul>
    <h2>[3]</h2><ol><li><a>[3]</a></li><li>[2]</li><li>[5]</li></ol><p>[30]</p></article><footer>[6]</footer></body>""",
    """<body><main data-main="yes"><p>[35]</p><ul><li>[2]</li><li><a>[2]</a></li><li>[4]</li></ul><p>[60]</p><ul><li><a>[6]</a></li></ul></main></body>""",
]
