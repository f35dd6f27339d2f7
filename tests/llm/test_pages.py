"""Page and embedding operators over small rows made for the test."""

from __future__ import annotations

import numpy as np
import pytest

from tallyspark.llm.language import identify_languages
from tallyspark.llm.page_text import extract_main_text, main_text
from tallyspark.llm.url_rules import judge_addresses, split_name
from tallyspark.llm.vector_duplicates import group_near_vectors

PAGES = "page_id long, url string, html string, host string, main_path string"

ARTICLE = """<!DOCTYPE html><html lang=en><head><title>T</title><style>p{}</style></head><body>
<header><h2>Site</h2></header><nav><ul><li><a href=/>Home</a></ul></nav>
<div class="cookie-notice">We use cookies</div>
<div class="content c12"><h1>Head &amp; <i>tail</i></h1><p>First   text
goes &lt;here&gt;<p>Second<br>text<script>var a="<p>no</p>";</script>
<div class="ad">Buy</div><form><p>Your mail</p></form><ul><li>One<li>Two</ul>
<section id="comments"><p>A reader writes</p></section></div>
<aside><p>See also</p></aside><footer>&copy; us</footer></body></html>"""
MAIN = "Head & tail\nFirst text goes <here>\nSecond text\nOne\nTwo"


def test_main_text(spark):
    rows = [
        (1, "http://a.example.org/1", ARTICLE, "", ""),
        (2, "http://a.example.org/2", ARTICLE.replace("First", "Other")[:-60], "", ""),
        (3, None, None, "", ""),
        (4, "x", "", "", ""),
        (5, "http://b.example.org/", "just <b>text", "", ""),
        (5, "http://b.example.org/", "just <b>text", "", ""),
        (6, "http://b.example.org/", "<nav>menu</nav>", "", ""),
    ]
    found = extract_main_text(spark.createDataFrame(rows, PAGES)).collect()
    texts = {row.page_id: row.text for row in found}
    assert len(found) == len(rows)
    assert texts == {1: MAIN, 2: MAIN.replace("First", "Other"), 3: "", 4: "", 5: "just text", 6: ""}
    assert all(row.n_chars == len(row.text) for row in found)


def test_address_rules(spark):
    # Addresses made up for the test.
    urls = {
        "http://WWW.Example.NET/en/a?x=1": ("www.example.net", "/en/a", "example.net/en/", "allow"),
        "http://example.net": ("example.net", "", None, "allow"),
        "http://example.net/de": ("example.net", "/de", "net/", "block"),
        "https://m.example.com/de/1#top": ("m.example.com", "/de/1", "example.com/de/", "block"),
        "http://freecasino.example.org/fr/": ("freecasino.example.org", "/fr/", "org/fr/", "allow"),
        "http://freecasino.example.org/x": ("freecasino.example.org", "/x", None, "block"),
        "http://gardenbook.example.org/x": ("gardenbook.example.org", "/x", None, "allow"),
        "no address": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    text = "<p>free garden book free garden book</p>" * 20
    rows = [(n, url, text, "", "") for n, url in enumerate(urls)]
    rows += [(100 + n, f"http://garden{n}.example.org/x", text, "", "") for n in range(9)]
    found = judge_addresses(spark.createDataFrame(rows, PAGES)).where("page_id < 100").orderBy("page_id").collect()
    assert [(row.host, row.path, row.rule, row.verdict) for row in found] == list(urls.values())


def test_names_are_split_at_words():
    chances = {"free": -5.0, "casino": -6.0, "no": -3.0, "fre": -9.0}
    assert split_name("freecasino", chances, -12.0) == ["free", "casino"]
    assert split_name("", chances, -12.0) == []


def test_languages(spark):
    samples = {
        "en": "the house with the garden and the old tree that they have seen this morning",
        "de": "das haus mit dem garten und der alte baum den sie heute morgen gesehen haben",
    }
    documents = spark.createDataFrame([(text, name) for name, text in samples.items()] * 5, "text string, lang string")
    rows = [(n, f"http://h{n % 2}.example.org/{n}", f"<html lang='{'en' if n % 2 else 'de'}'><p>{samples['en' if n % 2 else 'de']}", "", "") for n in range(40)]
    # A page that declares another language than its text has, and pages with no text.
    rows += [(90, "http://h1.example.org/", f"<html lang=de><p>{samples['en']} {samples['en']}", "", "")]
    rows += [(91, "http://h0.example.org/", "<html lang=de>", "", ""), (92, None, None, "", "")]
    found = {row.page_id: row for row in identify_languages(spark.createDataFrame(rows, PAGES), documents, ("de", "en")).collect()}
    assert len(found) == len(rows)
    assert all(found[n].language == ("en" if n % 2 else "de") for n in range(40))
    assert found[90].language == "en"
    assert found[91].language == "de"


@pytest.mark.parametrize("block", [400, 9])
def test_vector_links_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr("tallyspark.llm.vector_duplicates.BLOCK_VECTORS", block)
    monkeypatch.setattr("tallyspark.llm.vector_duplicates.LEAF_VECTORS", 60)
    draw = np.random.default_rng(2)
    centres = draw.standard_normal((60, 16))
    vectors = np.repeat(centres, 6, axis=0) + 0.12 * draw.standard_normal((360, 16))
    rows = [(n, own.tolist(), 0, "x") for n, own in enumerate(vectors.astype(np.float32))]
    rows += [(400 + n, rows[0][1], 0, "x") for n in range(4)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15, [1.0, 2.0]]
    frame = spark.createDataFrame(
        rows + [(500 + n, own, 0, "x") for n, own in enumerate(odd)],
        "vec_id long, embedding array<float>, label int, key string",
    )
    found = {row.vec_id: row for row in group_near_vectors(frame).collect()}
    assert len(found) == len(rows) + len(odd)
    own = np.array([row[1] for row in rows], dtype=np.float64)
    own /= np.linalg.norm(own, axis=1, keepdims=True)
    near = own @ own.T >= 0.95
    links = near.sum(axis=1) - 1
    got = np.array([found[row[0]].n_links for row in rows])
    assert (got <= links).all()
    assert got.sum() >= 0.97 * links.sum()
    assert all(found[500 + n].n_links == 0 and found[500 + n].kept for n in range(len(odd)))
    assert group_near_vectors(frame.limit(0)).count() == 0


def test_headings_beside_the_main_container_stay():
    # Made-up page whose article keeps its heading outside of the body's container.
    body = "A long story about gardens and the people who keep them. " * 5
    page = f"<body><div>Hello</div><article><h1>Gardens</h1><div class='body'><p>{body}</p></div></article></body>"
    assert main_text(page, None) == f"Gardens\n{body.strip()}"


def test_no_part_of_an_article_is_dropped():
    # Made-up pages.
    body = "A long story about gardens and the people who keep them. " * 8
    short = body[:100].strip()
    body = body.strip()
    intro = f"<body><div class='intro'>{short}</div><div class='text'><p>{body}</p></div></body>"
    assert main_text(intro, None) == f"{short}\n{body}"
    assert main_text(intro, "/body/div.text") == f"{short}\n{body}"
    title = f"<body><main><h1>Gardens</h1><article><p>{body}</p></article></main></body>"
    assert main_text(title, None) == f"Gardens\n{body}"
    beside = f"<body><h1>Gardens</h1><div class='lead'>{short}</div><article>{body}</article></body>"
    assert main_text(beside, "/body/article") == f"Gardens\n{short}\n{body}"


def test_a_host_agrees_on_its_template(spark):
    # Made-up pages whose containers have no telling names.
    names = ["one", "two", "three", "four", "five", "six"]
    page = (
        "<body><div class='top'>Our site</div><div class='qa'><a href=/>Home of {0}</a> <a href=/a>About</a></div>"
        "<div class='text'><h1>Story {0}</h1><p>A long story about {0} gardens and the people who keep them.</p>"
        "<p>They met {0} times.</p></div><div class='qb'><p>I liked {0}</p></div><div class='bottom'>Our rights</div></body>"
    )
    rows = [(n, "http://a.example.org/", page.format(name), "", "") for n, name in enumerate(names)]
    # A page with more comments than article, and one that is built in another way.
    rows.append((6, "http://a.example.org/", page.format("no").replace("I liked no", "I liked it very much. " * 20), "", ""))
    rows.append((7, "http://a.example.org/", "<body><div class='bottom'>A story that stands where others have their rights</div></body>", "", ""))
    story = "Story {0}\nA long story about {0} gardens and the people who keep them.\nThey met {0} times."
    found = {row.page_id: row.text for row in extract_main_text(spark.createDataFrame(rows, PAGES)).collect()}
    assert {n: found[n] for n in range(6)} == {n: story.format(name) for n, name in enumerate(names)}
    assert found[6] == story.format("no")
    assert found[7] == "A story that stands where others have their rights"
    assert extract_main_text(spark.createDataFrame(rows, PAGES).limit(0)).count() == 0


def test_copies_of_an_article_are_no_template(spark, monkeypatch):
    monkeypatch.setattr("tallyspark.llm.page_text.PAGES_PER_PART", 3)
    # Made-up pages of one host with the same article beside other text.
    page = "<body><div class='note'>Visit {0}</div><div class='text'><p>The one story that all pages tell again</p></div></body>"
    rows = [(n, "http://a.example.org/", page.format(n), "", "") for n in range(9)]
    found = extract_main_text(spark.createDataFrame(rows, PAGES)).collect()
    assert len(found) == 9
    assert all("The one story that all pages tell again" in row.text for row in found)


def test_a_page_built_unlike_its_host_stays_whole(spark):
    # Made-up pages of one host.
    usual = "<body><div class='post'><p>A story of the usual kind</p></div></body>"
    other = "<body><div class='post'><p>First part</p></div><div class='more'><p>Second part</p></div></body>"
    rows = [(n, "http://a.example.org/", usual if n else other, "", "") for n in range(9)]
    found = {row.page_id: row.text for row in extract_main_text(spark.createDataFrame(rows, PAGES)).collect()}
    assert found == {0: "First part\nSecond part"} | dict.fromkeys(range(1, 9), "A story of the usual kind")


@pytest.mark.parametrize(
    "page",
    [
        "<body class='single-post has-sidebar'>{}</body>",
        "<body><div class='content-with-sidebar'>{}<div class='sidebar'>See also</div></div></body>",
        "<body><article class='post comments-open'>{}</article></body>",
        "<body><form id='page'>{}<form><p>Your mail</p></form></form></body>",
        "<html><head><meta charset=utf-8><title>T</title><body>{}</body></html>",
        "<body><div class='layout-sidebar'><main>{}</main></div><div>{}</div></body>",
        "<body><span class='search-content'>{}</span></body>",
    ],
)
def test_names_of_wrappers_leave_no_article_out(page):
    # Made-up pages.
    body = "A long story about gardens and the people who keep them."
    times = page.count("{}")
    assert main_text(page.replace("{}", f"<h1>Gardens</h1><p>{body}</p>"), None) == "\n".join([f"Gardens\n{body}"] * times)


def test_spans_named_like_adverts():
    assert main_text("<p>One <span class=ad>Buy <b>now</b></span>line of text here", None) == "One line of text here"
    assert main_text("<p><span class='search-text'>All of the text</span></p>", None) == "All of the text"
    assert main_text("<p>One <span class=ad>line<p>and another", None) == "One line\nand another"
