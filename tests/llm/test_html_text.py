from lakeshore.llm.html_text import Page, extract_text


def test_article_without_its_surroundings():
    page = Page('<html><head><title>T</title><script>var t="</p>";</script></head><body><header>Site</header>'
                '<nav><ul><li>Menu</ul></nav><div class="ad">Buy</div><article><header><h1>A &amp; B</h1></header>'
                '<p><b>One\n  two<br>three<p>Caf&eacute;</p><div id="comments"><p>Nice!</p></div></article>'
                '<footer>&copy;</footer></body></html>')
    assert page.main_text() == "A & B\nOne two three\nCafé"
    assert Page(None).main_text() == Page("").main_text() == Page("<p><div>").main_text() == ""
    assert Page("plain <b>words</b>").main_text() == "plain words"


def test_containers_of_many_pages_go(spark):
    rows = [(i, f"http://a.org/{i}", f"<body><div>Join our club <p>today</p></div><p>Text {i}</p></body>") for i in range(12)]
    rows += [(20 + i, f"http://b.org/{i}", "<body><div>Same article</div></body>") for i in range(12)]
    rows += [(40, None, None), (41, "x", ""), (41, "x", "")]
    texts = [(r.page_id, r.text) for r in
             extract_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()]
    assert sorted(texts) == ([(i, f"Text {i}") for i in range(12)] + [(20 + i, "Same article") for i in range(12)]
                             + [(40, ""), (41, ""), (41, "")])


def test_parts_of_articles_stay(spark):
    table = "<table><tr><td>Same table</td></tr></table>"
    body = f"<div><p>{'A body under several headlines. ' * 8}</p>{table}</div>"
    rows = [(i, f"<article><p>Text {i} of this large site</p>{table if i < 15 else ''}</article>") for i in range(300)]
    rows += [(1000 + i, f"<article><h1>Headline {i}</h1>{body}</article>") for i in range(40)]
    rows += [(2000 + i, f"<h1>Headline {i}</h1>{body}") for i in range(40)]
    pages = spark.createDataFrame([(i, f"http://{'cba'[i // 1000]}.org/{i}", html) for i, html in rows],
                                  "page_id int, url string, html string")
    texts = {r.page_id: r.text for r in extract_text(pages).collect()}
    assert all(("Same table" in texts[i]) == ("Same table" in html) for i, html in rows)
    assert all("A body under" in texts[i] for i, _ in rows if i >= 1000)


def test_wrappers_do_not_hide_the_article():
    text = "An article that is long enough to be the body of a page, and that no wrapper around it may hide. " * 2
    whole = text.strip()
    assert Page(f"<head><title>T</title><body><p>{text}</p>").main_text() == whole
    assert Page(f"<head><title>T</title><p>{text}</p>").main_text() == whole
    assert Page(f'<div class="layout no-sidebar"><article><p>{text}</p></article></div>').main_text() == whole
    assert Page(f'<div class="sidebar"><article><p>{text}</p></article></div>').main_text() == whole
    assert Page(f'<article class="post related-topic"><p>{text}</p></article>').main_text() == whole
    assert Page(f"<form><div><p>{text}</p><input><button>Go</button></div></form>").main_text() == whole
    assert Page(f"<form><article><p>{text}</p></article></form>").main_text() == whole
    assert Page("<p>Hello <script>var a</script>world<span class='ad'><div>Buy</div></span>!</p>").main_text() == "Hello world!"


def test_forms_comments_and_asides_stay_out():
    text = "The body of the page. " * 9
    comments = f'<section id="comments"><article class="comment-body"><p>{text * 3}</p></article></section>'
    assert Page(f"<div><p>{text}</p></div>{comments}").main_text() == text.strip()
    assert Page(f"<p>{text}</p><div id='comments'><article>Nice!</article></div>").main_text() == text.strip()
    assert Page(f"<article><p>{text}</p></article><div class='related-posts'><article>Other</article></div>"
                f"<form><p>Your name, please</p></form>").main_text() == text.strip()
    assert Page("<form><label>Name</label><input></form>").main_text() == ""
    assert Page(f"<p>{text}</p><form><p>{text}</p></form><div class='siteFooter'>(c)</div>").main_text() == text.strip()
