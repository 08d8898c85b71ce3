"""Page texts from small made-up pages."""

import pytest

from tripcraft.llm.page_text import Page, main_text

PLAIN = [
    ("<p>a  b\n c<p>d&amp;e", "a b c\nd&e"),
    ("<nav><ul><li>Menu</ul></nav><article><h1>T</h1><p><b>one<br><p>two</p></article><footer>f</footer>",
     "T\none\ntwo"),
    ("<body class='with-sidebar'><div class='sidebar'>x</div><div>kept <i>text</i></div></body>", "kept text"),
    ("<article><header><h2>Title</h2></header>a<form>b</form><div class='commentList'>c</div></article>", "Title\na"),
    ("<article>text</article><article class='comment'>reader</article>", "text"),
    ("<main><h1>T</h1><article>a</article></main><div>beside</div>", "T\na"),
    ("<script>var t='</p><p>no'; if (a<b) c()</script><style>p{}</style><!-- <p>no --><p>yes", "yes"),
    ("<table><tr><td>a<td>b<tr><td>c</table>", "a b\nc"),
    ("a&nbsp;<b>b</b> 1 < 2 &copy; &am", "a b 1 < 2 © &am"),
    ("<ul><li>a<ul><li>b</ul><li>c</ul></div></p>d", "a\nb\nc\nd"),
    ("<script>never ended", ""), ("<p", "<p"), ("", ""), ("<div class=\"a>b", "b"),
]


@pytest.mark.parametrize("html, text", PLAIN)
def test_blocks_of_one_page(html, text):
    assert Page(html).text(set()) == text


def test_equal_subtrees_hash_alike_wherever_they_stand():
    a = dict(Page("<div><p>x</p></div><section><p>y</p><div class=m>same <b>text</b></div></section>").recurring_parts())
    b = dict(Page("<span>z</span><div class='m'>same\n<b>text</b></div><div class=n>same <b>text</b></div>")
             .recurring_parts())
    assert len(set(a) & set(b)) == 2  # the div and the b inside it


def pages(spark, rows):
    return spark.createDataFrame([(i, url, html, "old", "h") for i, (url, html) in enumerate(rows)],
                                 "page_id long, url string, html string, text string, host string")


def test_parts_that_a_site_repeats_are_removed(spark):
    notice = "<div><p>We moved</p><p>Read on</p></div>"
    site = [(f"http://A.example/{i}", f"<body>{notice}<div><p>story {i}</p><p>Read on</p></div></body>")
            for i in range(20)]
    other = [("http://b.example/", f"<body>{notice}</body>"), (None, f"<body>{notice}</body>"), ("no address", None),
             ("http://a.example:80/copy", f"<body>{notice}</body>")]
    # An article keeps sentences that recur.
    articles = [("https://c.example/x", f"<div>Shop</div><article><p>Licensed</p><p>{i}</p></article>") for i in range(9)]
    found = main_text(pages(spark, site + other + articles))
    assert found.columns == ["page_id", "url", "html", "host", "text"]
    texts = [r.text for r in found.orderBy("page_id").collect()]
    assert texts[:20] == [f"story {i}" for i in range(20)]
    assert texts[20:24] == ["We moved\nRead on", "We moved\nRead on", "", "We moved\nRead on"]
    assert texts[24:] == [f"Licensed\n{i}" for i in range(9)]


def test_no_pages_and_long_pages(spark):
    assert main_text(pages(spark, [("u", "x")]).where("false")).count() == 0
    long = "<p>word " * 50_000
    assert len(main_text(pages(spark, [("http://a.example", long)])).first().text.split("\n")) == 50_000
