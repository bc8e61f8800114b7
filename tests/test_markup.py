"""Test the HTML parser. All malformed markup in this module is synthetic."""

import time
from html.parser import HTMLParser

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from boardsift.functions.markup import (
    PART_TYPES,
    TagCache,
    Selector,
    extract_page_parts,
)


def read(
    html: str, part: str, description=Selector("d e"), criterion=Selector("c k", "span")
):
    return extract_page_parts(html, [part], TagCache(description, criterion))[0]


@pytest.mark.parametrize(
    "html, title",
    [
        ("<title>A &amp; B</title><title>C</title>", "A & B"),
        ("<TITLE lang=en> x </TITLE >", " x "),
        ("<title></title>", ""),
        ("<title>&am &amp</title>", "&am &"),
        ("<title>a<b>c</b></title>", "ac"),
        ("<head><title>open</head>after", "open"),
        ("<title>cut off", "cut off"),
        ("<!-- <title>no</title> --><script>'<title>no</title>'</script>", None),
        ('<p data-tip="<title>no</title>">', None),
        ("<titles>no</titles>", None),
        ("", None),
    ],
)
def test_extracts_title(html, title):
    assert read(html, "title") == title


def test_heading_text_excludes_comments_scripts_and_styles():
    html = "<h1> Data <b>Lead</b><!--x--><script>a<b</script><STYLE>p{}</STYLE> 1 < 2</h1><h1>Other</h1>"
    assert read(html, "h1") == " Data Lead 1 < 2"


def test_entities_are_not_decoded_across_tags():
    assert read("<h1>&am<b></b>p;&#x41;&nbsp;</h1>", "h1") == "&amp;A\N{NO-BREAK SPACE}"


def test_extracts_hrefs_with_any_quoting_style():
    html = """<a href="/a?x=1&amp;y=>"><A HREF='/b'><a href=/c/d><a name=top><a href><a data-href="/no">
    <area href="/no"><a title="href=/no" href = "/e"><a href="/cut"""
    assert read(html, "hrefs") == ["/a?x=1&y=>", "/b", "/c/d", "", "/e"]


def test_class_lists_match_exactly_and_in_order():
    html = (
        '<span class=" c\n  k">yes</span><span class="k c">order</span><span class="c k x">extra</span>'
        '<div class="c k">div</div><span class="cc k">part</span><span id="c k">id</span>'
    )
    assert read(html, "criteria") == ["yes"]
    assert read(html, "criteria", criterion=Selector("c", "span")) == [
        "yes",
        "order",
        "extra",
    ]
    assert read(html, "criterion_classes", criterion=Selector("c", "span")) == [
        "c k",
        "k c",
        "c k x",
    ]


def test_label_is_the_last_heading_before_a_criterion():
    span = '<span class="c k"></span>'
    assert read(
        f"{span}<h3>a</h3><h3>b</h3>{span}{span}<h3>c{span}</h3>", "labels"
    ) == [None, "b", "b", "c"]


@pytest.mark.parametrize(
    "inside, blocks",
    [
        ("", []),
        (
            "a<br>b<!--c--><p></p>",
            [(None, "a"), ("br", ""), (None, "b"), (None, ""), ("p", "")],
        ),
        ("<p>a<p>b", [("p", "ab")]),
        ("<UL><LI>a<LI>b</UL>c", [("ul", "ab"), (None, "c")]),
        ("<div><div>a</div>b</div>c", [("div", "ab"), (None, "c")]),
        ("<p>a</b>b</p></br>", [("p", "ab")]),
        ("<script>'</div>'</script>a", [("script", ""), (None, "a")]),
        ("<p>a</main>b", [("p", "a")]),
    ],
)
def test_blocks_are_direct_children_of_description(inside, blocks):
    assert (
        read(f'<main><div class="d e">{inside}</div>after</main>', "blocks") == blocks
    )


def test_page_without_description_has_no_blocks():
    assert read('<div class="e d">a</div>', "blocks") is None


def test_body_is_independent_of_title():
    titles = ["", "<title>a</title>", "<TITLE>b<i>c</i></TITLE><title>d</title>"]
    bodies = [read(f"<head>{title}</head><p>text</p>", "body") for title in titles]
    assert [(tag_names, text.split()) for tag_names, text in bodies] == [
        (["head", "p"], ["text"])
    ] * 3


@pytest.mark.parametrize(
    "piece", ["<a ", "<div>", "<b></i>", "<!--", '<a x="', "<script>", "<", "&#9", "9"]
)
def test_parses_pathological_markup_in_linear_time(piece):
    start_time = time.process_time()
    extract_page_parts(
        f'<h1 class="d e">&#{piece * 50_000}',
        list(PART_TYPES),
        TagCache(Selector("d e"), Selector("c")),
    )
    assert time.process_time() - start_time < 3


class ReferenceTreeParser(HTMLParser):
    """Build a reference tree with the standard library's tokenizer. Each node is (name, attributes, children)."""

    def __init__(self, html: str):
        super().__init__()
        self.open = [("", {}, [])]
        self.elements = []
        self.in_text = False
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        node, self.in_text = (tag, dict(attrs), []), False
        self.open[-1][2].append(node)
        self.elements.append(node)
        if tag not in ("br", "img"):
            self.open.append(node)

    def handle_endtag(self, tag):
        self.in_text = False
        if tag in [name for name, _, _ in self.open]:
            while self.open.pop()[0] != tag:
                pass

    def handle_data(self, data):
        # The tokenizer may emit a single text node in multiple chunks.
        children = self.open[-1][2]
        children.append(children.pop() + data if self.in_text else data)
        self.in_text = True

    def handle_comment(self, data):
        self.in_text = False
        self.open[-1][2].append((None, {}, []))


def text_of(node) -> str:
    if isinstance(node, str):
        return node
    return "" if node[0] in ("script", "style") else "".join(map(text_of, node[2]))


HTML_FRAGMENTS = [
    *(
        f"<{slash}{name}>"
        for slash in ("", "/")
        for name in ("div", "P", "ul", "li", "h1", "span", "a", "br")
    ),
    '<div class="d e">',
    "<p class='d\ne'>",
    '<span class="c k">',
    '<img class="d e">',
    "<br/>",
    '<a href="/x?a>b">',
    "<a href=/y>",
    "<!-- <h1> -->",
    "<script>'</p><h1>'</script>",
    "<style>p{}</style>",
    "text",
    " \n",
    "&amp;",
    "1 < 2",
]


@settings(max_examples=1500, deadline=None, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=30).map("".join))
def test_matches_reference_parser(html):
    elements = ReferenceTreeParser(html).elements
    descriptions = [
        node for node in elements if node[1].get("class", "").split() == ["d", "e"]
    ]
    blocks = [
        [(None if isinstance(c, str) else c[0], text_of(c)) for c in node[2]]
        for node in descriptions
    ]
    assert read(html, "h1") == next(
        (text_of(node) for node in elements if node[0] == "h1"), None
    )
    assert read(html, "hrefs") == [
        node[1]["href"] for node in elements if "href" in node[1]
    ]
    assert read(html, "criteria") == [
        text_of(node) for node in elements if node[1].get("class") == "c k"
    ]
    assert read(html, "blocks") == next(iter(blocks), None)


@settings(max_examples=1000, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([*HTML_FRAGMENTS, "<title>", "</title>", *"<>\"'=/!-&#"]),
        max_size=25,
    ),
    st.integers(0, 150),
)
def test_title_fast_path_matches_full_parse_on_truncated_html(fragments, length):
    html = "".join(fragments)[:length]
    all_parts = extract_page_parts(
        html, list(PART_TYPES), TagCache(Selector("d e"), Selector("c"))
    )
    assert all_parts[0] == read(html, "title")
