import random

import pytest

from reelmine.llm.html_text import TreeMatcher, extract_text, host_templates, main_text, parse, prepared


@pytest.mark.parametrize(
    "html,text",
    [
        ("", ""),
        ("plain &amp; simple", "plain & simple"),
        ("<p>One<br>two <b>x</b>&nbsp;y<p>Three", "One two x y\n\nThree"),
        ("<nav>m</nav><article><header><h1>T</h1></header><p>a\n  b</p></article><footer>f</footer>", "T\n\na b"),
        ("<p>a <span class='ad'>x</span> b</p><div id=comments><p>first!</p></div><form>f</form>", "a b"),
        ("<p>press <button>Go</button> or <svg><text>x</text></svg>wait<p>a <span class=ad>x<span>y</span>z</span>b <span class=ad>no</p><p>c", "press or wait\n\na b\n\nc"),
        ("<article>text</article><article class='comment'>first!</article><article class='comment-12'>second!</article>", "text"),
        ('<script>var t="</p><p>no";</script><style>p{}</style><!-- <p>no</p> --><p title="a>b">yes</p>', "yes"),
        ("<body class='has-sidebar'><div><ul><li>i<li>j</ul></div><div class='sidebar'>no</div>", "i\n\nj"),
        ("<div>" * 5000 + "deep", "deep"),
        ("a < b and <unclosed", "a < b and <unclosed"),
    ],
)
def test_main_text(html, text):
    assert main_text(html) == text


PAGE = "<body><div><p>Welcome to the site</p></div><div><p>Story {0} tells of {0} things that no other story tells.</p><p>End {0}</p></div></body>"


@pytest.fixture()
def texts_of(spark):
    """The extracted texts of pages of one host."""

    def extract(pages):
        df = spark.createDataFrame([(i, "http://a.example/", html) for i, html in enumerate(pages)], "page_id bigint, url string, html string")
        return [r.text for r in extract_text(df, host_templates(df)).orderBy("page_id").collect()]

    return extract


def test_texts_that_stay_are_the_template(texts_of):
    story = "Story {0} tells of {0} things that no other story tells.\n\nEnd {0}"
    assert texts_of([PAGE.format(i) for i in range(5)]) == [story.format(i) for i in range(5)]
    assert texts_of([PAGE.format(1)] * 5) == ["Welcome to the site\n\n" + story.format(1)] * 5  # copies of one page teach nothing


def test_copies_of_an_article_are_no_template(texts_of):
    page = "<body><p>An advert for thing number {0} that stands above the story</p><article><p>Story {1}</p><p>More of {1}</p><p>Read on</p></article></body>"
    assert texts_of([page.format(i, 1) for i in range(6)]) == ["Story 1\n\nMore of 1\n\nRead on"] * 6
    # What a declared article holds stays, even if all articles of the host have it.
    mixed = texts_of([page.format(i, max(i, 8)) for i in range(12)])
    assert mixed == [f"Story {max(i, 8)}\n\nMore of {max(i, 8)}\n\nRead on" for i in range(12)]


def test_declared_articles_that_the_host_repeats_are_template(texts_of):
    teaser = "<article><p>Join our tour</p><p>Seats are free</p></article>"
    page = "<body><div>{1}</div><article><p>Story {0} tells of many things</p><p>Read on</p></article></body>"
    got = texts_of([page.format(i, teaser) for i in range(5)] + [f"<body><div></div>{teaser}</body>"])
    assert got == [f"Story {i} tells of many things\n\nRead on" for i in range(5)] + ["Join our tour\n\nSeats are free"]


def test_tree_matching_equals_the_plain_recursion():
    rng = random.Random(2)

    def made(depth):
        return "".join(f"<{t}>{made(depth - 1) if depth else rng.choice('ab')}</{t}>" for t in rng.choices(["div", "section"], k=rng.randint(1, 3)))

    def plain(a, b):
        if a.tag != b.tag:
            return 0
        rows = [[0] * (len(b.children) + 1) for _ in range(len(a.children) + 1)]
        for i, x in enumerate(a.children):
            for j, y in enumerate(b.children):
                rows[i + 1][j + 1] = max(rows[i][j + 1], rows[i + 1][j], rows[i][j] + plain(x, y))
        return 1 + (a.tag == "#" and a.text == b.text) + rows[-1][-1]

    for _ in range(200):
        a, b = prepared(parse(made(2))), prepared(parse(made(2)))
        assert TreeMatcher().weight(a, b) == plain(a, b)


def test_only_the_repeated_place_is_template(texts_of):
    page = "<body><div><p>Recipes</p></div><div><h1>Cake {0}</h1><p>Recipes</p><p>Mix {0} eggs with {0} cups of flour</p></div><div>All rights reserved</div></body>"
    rare = "<body><div><p>Recipes</p></div><div><h1>Cake 9</h1><p>Mix nine eggs well and bake them</p></div><div>All rights reserved</div></body>"
    got = texts_of([page.format(i) for i in range(3)] + [rare])
    assert got[3] == "Cake 9\n\nMix nine eggs well and bake them" and all("All rights" not in t for t in got)


def test_templates_of_long_pages_and_rare_layouts(texts_of):
    long = "<body><div>" + "".join(f"<p>Part {k} of {{0}}</p>" for k in range(400)) + "<p>All rights reserved</p></div></body>"
    rare = "<body><section><p>Printed version</p><p>Note {0}</p></section></body>"
    got = texts_of([long.format(i) for i in range(20)] + [rare.format(i) for i in range(4)])
    assert all(t.endswith(f"Part 399 of {i}") for i, t in enumerate(got[:20]))
    assert got[20:] == [f"Note {i}" for i in range(4)]


def test_extraction_over_a_table(spark):
    rows = [(i, f"http://A.example:80/{i}", PAGE.format(i)) for i in range(6)]
    rows += [(10, "http://b.example/", PAGE.format(1)), (11, None, None), (12, "no address", ""), (13, "http://a.example/", None), (5, "http://a.example/5", PAGE.format(5))]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string").selectExpr("*", "1 AS template", "2 AS n", "3 AS host", "4 AS layout", "5 AS article")
    got = extract_text(pages, host_templates(pages))
    assert got.columns == [*pages.columns, "text"] and got.count() == len(rows)
    text = {r.page_id: r.text for r in got.collect()}
    assert text[3] == "Story 3 tells of 3 things that no other story tells.\n\nEnd 3"
    assert text[10].startswith("Welcome") and text[11] == text[12] == text[13] == ""
    assert extract_text(pages.limit(0), host_templates(pages.limit(0))).count() == 0
