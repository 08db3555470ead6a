"""Web pages, archives and embeddings over small made-up rows."""

import hashlib

import numpy as np
import pytest

from tripflow.llm.main_text import extract_main_text, parse
from tripflow.llm.near_vectors import near_vectors
from tripflow.llm.warc import read_archives, write_archives
from tripflow.session import new_work_dir


def test_page_furniture_is_left_out():
    html = """<html><head><title>t</title></head><body class="has-sidebar"><header>site</header>
    <div id="cookie-notice">we use</div><main><article><header><h1>A&amp;B  title</h1></header>
    <p>One<br>two &lt;b&gt; <b>bold<p>Three<ul><li>a<li>b</ul><div class="comments"><p>nice</div>
    <script>"</p>"</script> tail</article></main><form>name</form><footer>end</footer>"""
    assert parse(html).text().split("\n\n") == ["A&B title", "One two <b> bold", "Three", "a", "b", "tail"]


@pytest.mark.parametrize("html", ["", "<", "<p", "</p></p>", "<!--", "<div>" * 3000, "<a '" * 3000, "<script>x"])
def test_broken_pages_give_no_text(html):
    assert parse(html).text() in ("", "<")


def test_text_comes_from_the_part_that_holds_most_of_it():
    story = "<p>" + "a long story " * 20
    teaser = "<article><h2>Other</h2><p>Read on</article>"
    found = parse(f"<body><p>site</p><main><div><h1>Title</h1>{story}</div>{teaser}</main>").text().split("\n\n")
    assert found[:2] == ["Title", ("a long story " * 20).strip()] and "site" not in found
    found = parse(f"<body><div>{story}</div>{teaser}").text()
    assert found.startswith("a long story")


def test_headings_before_the_article_belong_to_it():
    story = "a long story " * 20
    html = f"""<main><h2>Topics</h2><p>one, two</p><header><h1>Title</h1><p>by us</p></header><h2>Subtitle</h2>
    <article><p>{story}</article><h2>More</h2><p>Read on</p></main>"""
    assert parse(html).text().split("\n\n") == ["Title", "Subtitle", story.strip()]


def test_templates_go_by_recurrence_and_quoted_boxes_stay(spark):
    # Nothing but recurrence tells menu and slogan: no known class, tag or place.
    links = "".join("<li><a href='/{0}'>topic {0}</a></li>".format(i) for i in range(3))
    page = "<div class='x1'><ul>{}</ul></div><div>our slogan</div><div>{}story {}</div>"
    rows = []
    for i in range(60):
        box = "<table><tr><td>quoted box</td></tr></table>" if i < 8 else ""
        rows.append((i, "http://a.example/", page.format(links.replace("topic", f"topic {i}"), box, i)))
    rows += [(100 + i, "http://few.example/", f"<div>shared</div><div>own {i}</div>") for i in range(4)]
    found = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, PAGES)).collect()}
    assert all(found[i].split("\n\n") == (["quoted box"] if i < 8 else []) + [f"story {i}"] for i in range(60))
    assert all(found[100 + i] == f"shared\n\nown {i}" for i in range(4))


def test_site_template_is_removed_and_copies_are_not(spark):
    # No markup tells the slogan from the article; only its recurrence does.
    page = "<div>our slogan</div><div><p>story {}</p></div>"
    rows = [(i, "http://a.example/x", page.format(i)) for i in range(12)]
    rows += [(100 + i, "http://b.example/x", page.format("same")) for i in range(12)]
    rows += [(200, None, None), (201, None, "")]
    found = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, PAGES)).collect()}
    assert all(found[i] == f"story {i}" for i in range(12))
    assert all(found[100 + i] == "our slogan\n\nstory same" for i in range(12))
    assert found[200] == found[201] == ""


PAGES = "page_id long, url string, html string"


def test_archives_give_back_every_page(spark):
    large = "ü" * 80
    rows = [(3, "http://a/ b\r\n", large), (1, None, large), (2, "http://a", large), (4, "u", None), (5, "u", ""), (6, "u", "s"), (7, "u", "s")]
    folder = new_work_dir(spark, "archives")
    pages = spark.createDataFrame(rows, PAGES)
    found = {r.page_id: r for r in read_archives(write_archives(pages, folder), folder).collect()}
    assert len(found) == len(rows) and all(r.intact for r in found.values())
    for page_id, _, html in rows:
        body = (html or "").encode()
        record = found[page_id]
        assert (record.payload_bytes, record.payload_digest) == (len(body), hashlib.sha256(body).hexdigest())
        assert record.record_type == ("revisit" if page_id in (2, 3) else "response")
        assert record.refers_to == (1 if page_id in (2, 3) else None)
        assert record.payload is None or bytes(record.payload) == body
    assert read_archives(write_archives(pages.limit(0), folder), folder).count() == 0


def test_vector_links_match_brute_force(spark):
    random = np.random.default_rng(3)
    centres = random.normal(size=(6, 64))
    vectors = np.repeat(centres, 40, axis=0) + random.normal(size=(240, 64)) * random.uniform(0, 0.2, (240, 1))
    rows = [(i, [float(x) for x in vector], i % 2) for i, vector in enumerate(vectors)]
    rows += [(1000 + i, rows[0][1], 0) for i in range(3)]
    odd = [(2000, None, 0), (2001, [0.0] * 64, 0), (2002, [float("nan")] * 64, 0), (2003, rows[0][1], None), (2004, [], 0), (2005, [None] * 64, 0)]
    units = np.array([row[1] for row in rows])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    labels = np.array([row[2] for row in rows])
    linked = (units @ units.T >= 0.98) & (labels[:, None] == labels)
    np.fill_diagonal(linked, False)
    lowest = np.array([row[0] for row in rows])
    for _ in rows:
        lowest = np.array([min(lowest[i], lowest[linked[i]].min(initial=lowest[i])) for i in range(len(rows))])
    expected = {(row[0], int(linked[i].sum()), int(lowest[i])) for i, row in enumerate(rows)}
    expected |= {(row[0], 0, row[0]) for row in odd}
    found = near_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()
    assert {(r.vec_id, r.n_links, r.component_id) for r in found} == expected
    assert linked.sum() > 1000
