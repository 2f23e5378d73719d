import re
from html import unescape

from lossrun.llm.html_text import _trained, leaf_blocks, main_text, main_text_table
from lossrun.llm.page_layouts import MARK, labelled_pages

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body>
<header><h1>Site name</h1><nav><ul><li><a href=/>Home</a><li><a href=/b>News</a></ul></nav></header>
<div class="cookie-notice"><p>We use cookies to make this site work for you, as all sites do nowadays.</p></div>
<article><h1>A &amp; B&nbsp;&lt;tag&gt;</h1><p>First <b>bold</b>
 text, long enough to be read as a sentence of prose.<br>Next<p>Second one<script>var x="<p>no</p>"</script> goes on.
<div class="ad">Buy this now</div><ul><li>one point</li></ul></article>
<section id="comments"><h3>Comments</h3><div class="comment"><p>I read this and liked it very much, thank you for writing it all down.</p></div></section>
<aside><p>Most read stories of this week, picked by our editors for you.</p></aside>
<form><label>Name</label><input></form><footer>&copy; Site</footer></body></html>"""


def test_article_of_a_full_page():
    assert _trained().extract(PAGE) == "A & B <tag>\nFirst bold text, long enough to be read as a sentence of prose. Next\nSecond one goes on.\none point"


def test_unseen_labelled_pages():
    right = total = 0
    for page in labelled_pages(200, seed=99):
        truth = {text for _, text, _ in leaf_blocks(page) if not text.startswith(MARK)}
        found = set(_trained().extract(page.replace(MARK, "")).split("\n")) - {""}
        right, total = right + len(truth & found), total + len(truth | found)
    assert right >= 0.95 * total


def test_long_menus_without_end_tags_end_before_the_article():
    menus = {
        "nav": "<nav><ul>" + "<li><p><a href=/>Entry</a>" * 200 + "</ul></nav>",
        "aside": "<aside><table>" + "<tr><td>Entry<td>Other" * 200 + "</table></aside>",
        "ul": "<nav><ul>" + "<li><div>Entry" * 200 + "</ul></nav>",
    }
    article = "<article><h1>Title of it</h1><p>Some text here, long enough to be read as a sentence of prose.</article>"
    for tag, menu in menus.items():
        page = f"<html><body>{menu}{article}</body></html>"
        above, text, _ = leaf_blocks(page)[-1]
        assert text.startswith("Some text") and above == {"tag html", "tag body", "tag article", "tag p"}, tag
        assert _trained().extract(page) == "Title of it\nSome text here, long enough to be read as a sentence of prose."


def test_pages_with_omitted_head_and_body_tags():
    """Pages written by hand, in layouts that the training pages don't have."""
    body = "Some text here, long enough to be read as a sentence of prose."
    pages = [
        f"<head><title>t</title><article><p>{body}</article>",
        f"<head><meta charset=utf-8><title>t</title><style>p {{}}</style><p>{body}",
        f"<html><head><title>t</title><script>var a = '<p>';</script><main><p>{body}</main></html>",
        f"<!doctype html><title>t</title><article><svg/><p>{body}</p></article>",
        f"<body><article><p><svg viewBox='0 0 1 1'/>{body}</p></article>",
        f"<body><article><svg><title>logo</title><path d=''/></svg><p>{body}</p></article>",
        f"<head><title>t</title>\n<a name=top></a><article><p>{body}</article>",
        f"<head><title>t</title></head><nav><a href=/>Home</a></nav><article><p>{body}</article><footer>© us</footer>",
    ]
    for page in pages:
        assert _trained().extract(page) == body, page


def test_odd_pages(spark):
    pages = ["", None, "plain words only", "<p>", "<" * 500, "<div>" * 3000 + "x", "<article><p>" + "word " * 50_000 + "</p></article>", "</p></div><article><p>Some text here.</article>"]
    frame = spark.createDataFrame([(i, None, p, "clash") for i, p in enumerate(pages)], "page_id long, url string, html string, text string")
    rows = {r.page_id: r for r in main_text(frame).collect()}
    assert len(rows) == len(pages) and all(r.n_chars == len(r.text) for r in rows.values())
    assert rows[0].text == rows[1].text == rows[3].text == ""
    assert rows[6].n_chars == 249_999 and rows[7].text == "Some text here."
    assert main_text(frame.limit(0)).count() == 0


def test_articles_of_the_pages_table(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{root}/pages.parquet").collect()}
    wrong = 0
    for row in main_text_table(spark, root).collect():
        article = re.search(r"<article>(.*?)</article>", pages[row.page_id], re.S)[1]
        blocks = [" ".join(unescape(re.sub(r"<br>", " ", re.sub(r"</?b>", "", b))).split()) for b in re.split(r"</?(?:p|h1)>", article)]
        wrong += row.text != "\n".join(b for b in blocks if b)
    assert wrong == 0
