import html
import re

from verbaspark.llm.html_text import aligned, article_path, article_text, blocks, page_articles, page_texts, stream
from tests.conftest import data_dir

# Pages made up for these tests: two templates, one with an article element and one with plain boxes.
NEWS = ('<html><head><title>t</title><style>p{{}}</style></head><body><nav><a href="/">Home</a></nav><div class="cookie-notice">We use cookies</div>'
        '<article><h1>{0}</h1><p>Tom &amp; Ann   said <b>so</b>.<br>Twice {0}<p>Second {0}</p><div class="ad">Buy</div>'
        '<form>Mail<input></form></article><section id="comments"><p>Nice {0}!</p></section><footer>&copy; x</footer></body></html>')
BOXES = ('<body><div class="menu"><ul><li>One<li>Two</ul></div><div id="c"><h2>Head {0}</h2><div><p>Body {0} text that is long enough to matter</p></div>'
         '<script>if (a < b) "</p>"</script></div><div class=sidebar>Links {0}</div></body>')


def test_documents_match_their_article_element(spark):
    folder = data_dir("sf0.001")
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    got = {r.page_id: r for r in page_articles(spark, folder).collect()}
    assert set(got) == set(pages)
    for page_id, page in pages.items():
        parts = re.split("</?(?:p|h1)>", page.split("<article>")[1].split("</article>")[0])
        texts = [" ".join(html.unescape(re.sub("</?b>", "", p).replace("<br>", " ")).split()) for p in parts]
        want = "\n\n".join(t for t in texts if t)
        assert (got[page_id].text, got[page_id].n_chars) == (want, len(want))


def test_furniture_is_left_out_and_blocks_are_cleaned():
    path = article_path(aligned(stream(blocks(NEWS.format(w))) for w in ("red", "green")))
    assert path == "html/body/article"
    assert article_text(NEWS.format("blue"), path) == "blue\n\nTom & Ann said so. Twice blue\n\nSecond blue"


def test_layout_words_on_the_frame_of_a_page_keep_its_article():
    for page in (NEWS.replace("<body>", '<body class="has-sidebar">').replace("<article>", '<article class="post social">'),
                 NEWS.replace("<body>", '<body><div id="header-layout">').replace("</body>", "</div></body>")):
        path = article_path(aligned(stream(blocks(page.format(w))) for w in ("red", "green")))
        assert article_text(page.format("blue"), path) == "blue\n\nTom & Ann said so. Twice blue\n\nSecond blue"
    assert article_text('<div class="share"><p>All there is</p></div>', "") == "All there is"


def test_only_hidden_elements_are_hidden_and_articles_keep_their_headline():
    page = ('<body><header>Site {0}</header><article title="The hidden garden" data-note="display: none"><header><h1>{0}</h1></header><p>Text {0}</p>'
            '<p hidden>No {0}</p><p style="color: red; display : none">No</p><p aria-hidden="true">No</p><p class="x" HIDDEN="">No</p></article></body>')
    path = article_path(aligned(stream(blocks(page.format(w))) for w in ("red", "green")))
    assert article_text(page.format("blue"), path) == "blue\n\nText blue"


def test_article_is_found_without_an_article_element():
    path = article_path(aligned(stream(blocks(BOXES.format(w))) for w in ("a", "b", "c")))
    text = article_text(BOXES.format("z"), path)
    assert text == "Head z\n\nBody z text that is long enough to matter"
    assert "Body z text" in text and "Links" not in text and "One" not in text and "a < b" not in text


def test_texts_that_start_alike_still_count_as_changing():
    page = "<body><div><p>Day {0}</p></div><section><p>" + "The same long opening. " * 5 + "News of day {0}</p></section></body>"
    path = article_path(aligned(stream(blocks(page.format(w))) for w in ("a", "b")))
    assert article_text(page.format("c"), path).endswith("News of day c")


def test_a_single_page_keeps_its_headline():
    page = "<body><div><h1>Head</h1><div><p>One</p><p>Two</p></div></div></body>"
    assert article_text(page, article_path(stream(blocks(page)))) == "Head\n\nOne\n\nTwo"


def test_mismatches_become_slots_groups_and_optional_parts():
    pages = ["<div>Same</div><h1>A</h1><p>x</p>", "<div>Same</div><h1>B</h1><p>x</p><p>y</p>", "<div>Same</div><h1>C</h1><ul><li>z</ul><p>x</p>"]
    parts = {p.path: p for p in aligned(stream(blocks(p)) for p in pages)}
    assert parts["div"].text == "Same" and parts["h1"].text is None
    assert parts["p"].repeated and parts["ul/li"].optional and not parts["h1"].optional


def test_odd_rows(spark):
    rows = [(1, None, None, "x"), (2, "http://a.example/1", "", "x"), (2, "http://a.example/1", "", "x"), (None, "//a.example", "plain", "x"),
            (3, "no url", "<p>open <b>tags", "x"), (4, "http://a.example/2", "<!-- never closed", "x"), (5, "", "<script>x", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host string")
    got = sorted(((r.page_id, r.text) for r in page_texts(pages).collect()), key=str)
    assert got == sorted([(1, ""), (2, ""), (2, ""), (None, "plain"), (3, "open tags"), (4, ""), (5, "")], key=str)
    assert page_texts(pages.limit(0)).collect() == []
