"""Templates deduced from what the pages of a host share. All pages are made up for the tests."""

from __future__ import annotations

import time

from martgraph.llm import page_text


def texts(spark, pages: list[str], host: str = "g.example") -> dict[int, str]:
    rows = [(i, f"http://{host}/{i}", html) for i, html in enumerate(pages)]
    found = page_text.page_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert len(found) == len(rows)
    return {r.page_id: r.text for r in found}


def story(i: int) -> list[str]:
    return [f"Story {i}"] + [f"Paragraph {k} of story {i} tells what happened on day {i * k}." for k in range(4 + i % 3)]


def test_comments_and_teasers_in_plain_divs_go(spark):
    pages = []
    for i in range(12):
        head, *rest = story(i)
        comments = "".join(f"<div><b>Reader {k}</b> likes {i}</div>" for k in range(i % 4))
        pages.append(f"<body><div><a href=/>Home</a> <a href=/x>News</a></div><div><h1>{head}</h1>"
                     + "".join(f"<p>{x}</p>" for x in rest) + f"</div><div>{comments}</div></body>")
    assert texts(spark, pages) == {i: "\n".join(story(i)) for i in range(12)}


def test_sections_of_the_article_stay(spark):
    pages = []
    for i in range(12):
        head, *rest = story(i)
        pages.append(f"<body><div class=x><h1>{head}</h1>" + "".join(f"<div><p>{x}</p></div>" for x in rest)
                     + "</div><div class=y>All rights reserved</div></body>")
    assert texts(spark, pages) == {i: "\n".join(story(i)) for i in range(12)}


def test_small_hosts_have_templates_and_near_copies_none(spark):
    page = "<body><div class=x>{}</div><div class=y>All rights reserved</div></body>"
    assert texts(spark, [page.format(" ".join(story(i))) for i in range(3)]) == {
        i: " ".join(story(i)) for i in range(3)}
    copies = [f"<body><div class=x>{' '.join(story(1))}</div><i>{i}</i></body>" for i in range(2)]
    assert texts(spark, copies) == {i: f"{' '.join(story(1))}\n{i}" for i in range(2)}


def test_classes_nest_in_one_place_each():
    def slot(token, parent, pages, vector):
        return page_text.Token(token, parent, page_text.HOLDER, pages, vector, vector, 1, 0, 0)

    slots = {x.token: x for x in (slot(1, 0, 9, 90), slot(2, 1, 9, 90), slot(3, 1, 9, 90), slot(4, 2, 5, 70),
                                  slot(5, 3, 5, 70), slot(6, 4, 5, 70))}
    classes = {key: [x.token for x in members] for key, members in page_text.nested_classes(slots).items()}
    assert classes == {(0, 90, 9): [1, 2, 3], (2, 70, 5): [4, 6], (3, 70, 5): [5]}


def test_deep_pages_take_linear_time():
    start = time.monotonic()
    page_text.article_text("<div>" * 100_000 + "deep" + "</b>" * 100_000)
    page_text.page_tokens("<p>" + "<b>" * 50_000 + "<p>x" * 50_000)
    assert time.monotonic() - start < 10


def test_empty_table(spark):
    assert texts(spark, []) == {}
