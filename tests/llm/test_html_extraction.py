from __future__ import annotations

from clinstar.llm.html_extraction import extract, extract_pages

PAGE = """<html><head><title>T</title><style>p{{}}</style></head><body><div><a href=/>Home</a> <a href=/n>News</a></div>
<div><h2>Story {0}</h2><p>Body &amp; soul   of <b>story</b> {0}<p>Second {0} part</div><div>All rights kept by us</div></body></html>"""


def test_template_of_a_host_is_left_out(spark):
    rows = [(i, f"http://a.example/{i}", PAGE.format(f"w{i}")) for i in range(12)]
    rows += [(90, "http://b.example/", "<p>Alone</p><nav>menu</nav>"), (91, None, None), (92, "x", ""), (93, "http://a.example/z", "<p>" * 3000 + "deep")]
    pages = spark.createDataFrame([(*r, "x", "x") for r in rows], "page_id long, url string, html string, text string, host string")
    found = {r.page_id: r.text for r in extract_pages(pages).collect()}
    assert all(found[i] == f"Story w{i}\nBody & soul of story w{i}\nSecond w{i} part" for i in range(12))
    assert (found[90], found[91], found[92], found[93]) == ("Alone", "", "", "deep")
    assert extract_pages(pages.limit(0)).count() == 0


def test_template_is_counted_over_all_pages(spark):
    # Two of three pages carry the line, which is too few, and all carry the menu; long pages count like others.
    page = "<div>Home and news</div><div>{}</div><p>Story {} {}</p>"
    rows = [(i, f"http://a.example/{i}", page.format("Seen often" if i % 3 else f"Seen {i}", i, "long " * 11_000)) for i in range(60)]
    rows += [(100 + i, f"http://b.example/{i}", f"<p>One story on every page</p><i>{i}</i>") for i in range(9)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r.text.split("\n") for r in extract_pages(pages).collect()}
    assert all(found[i][0] == ("Seen often" if i % 3 else f"Seen {i}") and len(found[i]) == 2 for i in range(60))
    assert all(found[100 + i] == ["One story on every page", str(i)] for i in range(9))


def test_parts_that_are_never_content():
    page = """<body><header>Top</header><nav>Menu</nav><div class="cookie-notice">Accept</div><article><header><h1>Title</h1></header>
    <p>One&nbsp;two<br>three</p><ul><li>a<li>b</ul><form>Name</form><script>if (a < b) "</p>"</script><!-- x <p>no</p> --></article>
    <section id="comments"><p>Nice</p></section><aside>Also</aside><footer>&copy;</footer></body>"""
    assert extract(page) == "Title\nOne two three\na\nb"


def test_broken_markup():
    assert extract("a < b and <i>c</i") == "a < b and c"
    assert extract("<p>one</div></p><b>two") == "one\ntwo"
    assert extract("<script>never closed") == ""


def test_content_whose_names_sound_like_page_parts():
    page = """<div class="header">Site</div><article><div class="post-header"><h1>Title</h1></div><p class="share-price">Up</p>
    <div class="share-buttons">Send</div><p class="search">Find</p></article>"""
    assert extract(page) == "Title\nUp"


def test_short_article_beside_the_text():
    text = "The whole story is told here. " * 20
    assert extract(f"<article>Read also</article><div><p>{text}</p></div>") == f"Read also\n{text.strip()}"
