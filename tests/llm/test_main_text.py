from streamlens.llm.main_text import extract, read_page

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body class="single sidebar-left">
<header><h1>Site</h1></header><nav><ul><li><a href="/">Home</a></ul></nav><!-- note --><div class="cookieNotice">We use cookies</div>
<article><header><h1>A  title &amp; more</h1></header><p>First <b>bold</b>&nbsp;text<br>next<p>x &lt; y &#233;<ul><li>one<li>two</ul>
<div class="share-buttons">Share</div><form>Mail <input></form><table><tr><td>a<td>b</table>tail</article>
<aside>More</aside><section id="comments"><p>Nice!</p></section><footer>&copy; site</footer></body></html>"""
TEXT = "A title & more\nFirst bold text next\nx < y é\none\ntwo\na\nb\ntail"


def test_article_without_what_surrounds_it(spark):
    odd = [(1, "https://a.example/x", PAGE), (2, None, None), (3, "nonsense", ""), (4, "http://a.example", "plain &amp; <b>text"),
           (5, "http://a.example", "<p>cut off <a hre"), (5, "http://a.example", "</p></div><p>" + "long word " * 200_000)]
    df = spark.createDataFrame([(*r, "clash") for r in odd], "page_id long, url string, html string, text string")
    found = [r.text for r in extract(df).collect()]
    assert found[:4] == [TEXT, "", "", "plain & text"]
    assert found[4].startswith("cut off") and found[5] == ("long word " * 200_000).strip()
    assert extract(df.limit(0)).count() == 0


def test_names_that_mislead(spark):
    """Layout around the article, its own header, and names that hold a telling word by chance keep their text."""
    story = "<h1>Title</h1><p>Story</p>"
    pages = ['<article><header class="entry-header"><h1>Title</h1></header><p>Story</p></article>', f"<form id=aspnet><div>{story}</div></form>",
             f'<div id="menu-page">{story}</div>', '<article><h1>Title</h1><p id="social-history">Story</p></article>',
             '<article><h1>Title</h1><div class="search-results-study">Story</div></article>',
             f'<div class="sidebar-right"><form><article>{story}<div class="share-buttons">Share</div></article></form></div>'
             '<div id="comments"><article>Nice</article></div><form>Mail</form>']
    df = spark.createDataFrame([(i, "http://site.example", page) for i, page in enumerate(pages)], "page_id long, url string, html string")
    assert [r.text for r in extract(df).collect()] == ["Title\nStory"] * len(pages)


def test_template_without_telling_names(spark):
    """What a site repeats goes; a repeated text that its pages mark as their article stays."""
    rows = []
    for i in range(60):
        paragraphs = "".join(f"<p>story {i} part {k}</p>" for k in range(1 + i % 5))
        rows.append((i, "http://one.example/", f"<div class=top>Welcome to one</div><div class=body>{paragraphs}</div><div class=end>Call {i % 2}</div>"))
        rows.append((100 + i, "http://two.example/", f"<article><p>The same article</p></article><div class=news>News {i}</div>"))
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r.text for r in extract(df).collect()}
    assert all(found[i] == "\n".join(f"story {i} part {k}" for k in range(1 + i % 5)) for i in range(60))
    assert all(found[100 + i] == f"The same article\nNews {i}" for i in range(60))


def test_fixed_layout_keeps_articles_at_every_size(spark):
    """Copies, recurring headings and table cells stay whole, however many pages a host has."""
    texts, rows = {}, []
    for size in (12, 100, 1500):
        for i in range(size):
            story = 0 if i % 4 == 0 else i
            texts[len(rows)] = f"Title {i}\nSummary\nstory {story}\nPrice\nyes"
            rows.append((len(rows), f"http://host{size}.example/{i}", f"<div class=top>Welcome</div><div class=post><h1>Title {i}</h1><div class=content>"
                         f"<h2>Summary</h2><p>story {story}</p><table><tr><td>Price<td>yes</table></div></div>"))
    # Many fetches of one page do not make it a template.
    for i in range(40):
        texts[len(rows)] = "Only page"
        rows.append((len(rows), "http://single.example/", "<div class=single>Only page</div>"))
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert {r.page_id: r.text for r in extract(df).collect()} == texts


def test_paths_name_blocks_only():
    assert read_page("<div class='b a'><span>x</span><p>y</div>z").blocks == [("div.a.b", "x"), ("div.a.b>p", "y"), ("", "z")]
