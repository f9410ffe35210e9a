from pyspark.sql import functions as F

from pitwall.llm import pages

LONG = "A paragraph that is long enough to carry the text of an article by itself, with some words to spare."


def texts(spark, html):
    df = spark.createDataFrame(list(enumerate(html)), "i int, html string")
    return [r[0] for r in df.orderBy("i").select(pages.main_text(F.col("html"))).collect()]


def test_article_without_its_surroundings(spark):
    # Pages made up for the test.
    around = "<head><title>T</title><style>p{}</style></head><body><header>Site</header><nav><ul><li><a href='/'>Home</a></ul></nav>"
    page = f"""{around}<div class="cookie-notice">{LONG}</div><article><h1>A &amp; b</h1><p>{LONG}<br>  more\n text<p>Ok.
    <div class="ad">{LONG}</div><script>var x = "</p><p>no";</script><form><p>{LONG}</form><p>The <b>e</b>nd&nbsp;&lt;3</article>
    <section id="comments"><p>{LONG}</p></section><aside>{LONG}</aside><footer>&copy; {LONG}</footer>"""
    assert texts(spark, [page]) == [f"A & b\n{LONG} more text\nOk.\nThe end <3"]


def test_distribution_decides_without_an_article(spark):
    menu = "".join(f"<div><a href='/{i}'>A link with a rather long label {i}</a></div>" for i in range(9))
    page = f"<body>{menu}<div><h2>Title</h2><p>{LONG}</p><p>Short.</p><p>{LONG}</p></div>{menu}<p>(c)</p></body>"
    assert texts(spark, [page]) == [f"Title\n{LONG}\nShort.\n{LONG}"]


def test_parts_between_paragraphs_end_nothing(spark):
    # Pages made up for the test.
    many, menu = f"<p>{LONG * 4}</p>" * 5, "<div><a href='/'>Home</a> | site of the day</div>"
    parts = ["<script>var x;</script>", '<div class="ad">Buy</div>', "<form>Your name</form>", "<iframe src=x></iframe>"]
    pages_ = [f"<body>{menu}<nav>N</nav><div>{many}{part}<p>{LONG}<p>The end.</div><footer>F</footer><div>Some place</div>" for part in parts]
    assert texts(spark, pages_) == ["\n".join([LONG * 4] * 5 + [LONG, "The end."])] * 4


def test_names_inside_an_article_remove_only_other_parts(spark):
    # Pages made up for the test.
    parts = [
        '<h1 class="article-header">Title</h1>',
        '<h2 class="section-header">Part</h2>',
        '<table class="share-prices"><tr><td>A</td><td>1</td></tr></table>',
        '<div class="code-widget"><pre>x = 1</pre></div>',
        '<div class="share-buttons">Share this</div><div class="ad-slot">Buy</div><div id="comments">Me too</div>',
    ]
    want = f"Title\nPart\nA 1\nx = 1\n{LONG}"
    around = ["<article>{}</article>", "<main><header>{}</header></main>", "<main><div class='header-block'>{}</div></main>"]
    assert texts(spark, [f"<body><nav>Menu</nav>{a.format(''.join(parts) + f'<p>{LONG}</p>')}" for a in around]) == [want] * 3


def test_short_sections_stay_without_an_article(spark):
    menu = "<ul class=menu><li><a href=/>Home</a></ul>"
    page = f"<body><section><p>{LONG * 9}</p></section>{menu}<section><p>{LONG}</p></section>"
    assert texts(spark, [page]) == [f"{LONG * 9}\n{LONG}"]


def test_odd_pages(spark):
    odd = [None, "", "   ", "plain", "<p>a</p><p>b</p>", "<form><p>all in a form</form>", "<p title='>open", "<!-- never closed <p>x", "<a href=x>link</a>"]
    assert texts(spark, odd) == ["", "", "", "plain", "a\nb", "all in a form", "open", "", ""]
    long = "<div>" * 20000 + LONG + "<p>" * 20000
    assert texts(spark, [long, "<" * 100000]) == [LONG, "<" * 100000]
