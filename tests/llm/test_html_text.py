from larder.llm.html_text import Page, extract_text

SCHEMA = "page_id bigint, url string, html string, host string, text string"


def test_blocks_of_broken_markup():
    html = "<div><p>One <b>two<br>three</p><p>fo&uuml;r&amp<ul><li>a<li>b</ul><!-- no --><script>if (a < b) {}</script><nav>menu</nav>end"
    assert [text for _, _, text in Page(html).blocks] == ["One two three", "foür&", "a", "b", "end"]


def test_articles_and_site_templates(spark):
    # Made-up pages of one site: an unmarked notice repeats, the rest differs.
    rows = [(i, f"http://a.com/{i}", f"<body><div class=x1>Welcome  to us</div><div class=c>Story {i}</div><div class='ad top'>Buy {i}</div>", "h", "t")
            for i in range(30)]
    rows += [(100, "http://b.com/", "<header>Logo</header><article><header><h1>A</h1></header><p>B\n c<aside>x</aside></article><p>after", "h", "t"),
             (101, "http://b.com/", None, "h", "t"), (102, None, "", "h", "t"), (103, "bad", "plain &lt;text&gt; only", "h", "t"),
             (104, "http://b.com/", "<p>" * 3000 + "deep", "h", "t")]
    got = {r.page_id: r for r in extract_text(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert all(got[i].text == f"Story {i}" for i in range(30))
    assert [got[i].text for i in range(100, 105)] == ["A B c", "", "", "plain <text> only", "deep"]
    assert got[100].n_chars == 5
    assert extract_text(spark.createDataFrame([], SCHEMA)).collect() == []


def test_elements_around_the_text_are_no_clutter():
    texts = lambda html: [text for _, _, text in Page(html).blocks]
    assert texts("<div class='has-sidebar'><article><p>Story</article><div class=ad>Buy</div></div>") == ["Story"]
    assert texts("<body><form><nav>Menu</nav><div>A long story</div><div class=share>Share</div></form>") == ["A long story"]
    assert texts("<article>Story</article><div class=comments><article>A much longer comment</article></div>") == ["Story"]


def test_importance_decides_inside_and_outside_articles(spark):
    # Made-up pages: a notice repeats inside each article; on the other site, the article is only a teaser.
    rows = [(i, f"http://a.com/{i}", f"<article><p>Story {i} goes on</p><div class=n>Subscribers read more</div></article>", "h", "t") for i in range(30)]
    rows += [(100 + i, f"http://b.com/{i}", f"<div class=s>The whole long story {i}</div><article>Next {i}</article>", "h", "t") for i in range(30)]
    rows += [(200, "http://c.com/", "<div>The whole long story</div><article>Next</article>", "h", "t")]
    got = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert all(got[i] == f"Story {i} goes on" and got[100 + i] == f"The whole long story {i} Next {i}" for i in range(30))
    assert got[200] == "The whole long story Next"


def test_long_comments_footers_and_notices_are_no_text():
    texts = lambda html: [text for _, _, text in Page(html).blocks]
    long = "many more words than the story has " * 20
    for clutter in (f"<div class=comments><p>{long}</div>", f"<section id='comment-list'><article>{long}</article></section>",
                    f"<footer>{long}</footer>", f"<div class='cookie-consent'>{long}</div>"):
        assert texts(f"<div class=story>The short story</div>{clutter}") == ["The short story"], clutter
    assert texts("<div class='page has-comments'><div>The story</div></div>") == ["The story"]
    assert texts("<article><p class='related-work'>Related work</p><p>Story</p><div class=related>More</div></article>") == ["Related work", "Story"]
