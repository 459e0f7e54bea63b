"""Tests for main text extraction. All pages, including the malformed HTML, are synthetic."""

import random
import re
from functools import reduce

import pytest

from metrogauge.llm.html_blocks import BlockParser, Text
from metrogauge.llm.main_text import extract_main_text, infer_wrappers
from metrogauge.llm.wrappers import (
    GROUP,
    TEXT,
    build_expression,
    from_bytes,
    generalize,
    to_bytes,
)
from tests.llm.corpus import documents, generate_text
from tests.support import rows_of

PAGES_SCHEMA = "page_id bigint, url string, html string"


def induce_wrapper(*pages):
    return reduce(
        generalize, (build_expression(BlockParser().read(page)) for page in pages)
    )


def collect_texts(node):
    return (
        [node.text]
        if isinstance(node, Text)
        else [text for child in node.children for text in collect_texts(child)]
    )


def find_match_ends(terms, nodes, starts):
    """Return the positions in ``nodes`` where a match of ``terms`` can end, using regular expression semantics."""
    for term in terms:
        reached, frontier = set(), starts
        while frontier:
            if term.label == GROUP:
                frontier = find_match_ends(term.body, nodes, frontier) - reached
            else:
                frontier = {
                    pos + 1
                    for pos in frontier
                    if pos < len(nodes) and matches(term, nodes[pos])
                } - reached
            reached |= frontier
            frontier = frontier if term.repeated else set()
        starts = reached | starts if term.optional else reached
    return starts


def matches(term, node):
    if isinstance(node, Text):
        return term.label == TEXT and term.constant in (
            None,
            build_expression(node).constant,
        )
    return term.label == node.label and len(node.children) in find_match_ends(
        term.body, node.children, {0}
    )


def article(n, words=60):
    return [
        f"Headline {n}",
        *(generate_text(n * 10 + part, words) for part in range(1 + n % 4)),
    ]


def links(n, count):
    return "".join(
        f'<li><a href="/{item}">{generate_text(n * 7 + item, 3)}</a></li>'
        for item in range(count)
    )


def to_html_paragraphs(blocks):
    return "".join(f"<p>{block}</p>" for block in blocks)


def semantic_page(n, blocks):
    replies = "".join(
        f"<div class=comment-body>{to_html_paragraphs([generate_text(n + k, 200)])}</div>"
        for k in range(n % 3)
    )
    return f"""<header><h1>The Site</h1><nav><ul>{links(n, 5)}</ul></nav></header><div role=alert>{generate_text(n, 9)}</div>
        <main><article><header><h1>{blocks[0]}</h1></header><div class="ad-slot">{generate_text(n + 1, 20)}</div>
        <div class=text>{to_html_paragraphs(blocks[1:])}</div><form><p>Sign up {n}</p></form>
        <section id=comments>{replies}</section></article></main><aside>{generate_text(n + 2, 300)}</aside><footer>©</footer>"""


def unmarked_page(n, blocks):
    """Build a page with no markup identifying the article, and with boilerplate longer than the article."""
    notice = "<div class=k>We use biscuits.</div>" * (n % 2)
    return f"""{notice}<div><ul>{links(0, 4 + n % 2)}</ul></div>
        <div><h1>{blocks[0]}</h1><div class=x{n}>{to_html_paragraphs(blocks[1:])}<div class=q>Please tell your friends.</div>
        <ul>{links(n, 3)}</ul></div></div><div>{to_html_paragraphs([generate_text(1, 400)])}</div>"""


def table_page(n, blocks):
    return f"""<form id=page><table><tr><td class=l><ul>{links(n, 9)}</ul><td class=m><h1>{blocks[0]}</h1>
        {"<br><br>".join(blocks[1:])}<tr><td class=f>All rights reserved</table></form>"""


def test_parses_malformed_html_like_a_browser():
    page = """<!DOCTYPE html><TITLE>no</TITLE><script>var t="</p>";</script><!-- <p>no --><style>p{}</style>
        <P title="a > b">one <b>t</b>wo<svg><text>no</text></svg>\n&amp;&nbsp;3 &lt; 4 < 5<br>six<p><b>seven</span>
        <ul><li>eight<span hidden>no</span><li>&#x1F600;&am</ul><pre><span class=comment># nine</span></pre><a href="""
    assert collect_texts(BlockParser().read(page)) == [
        "one two & 3 < 4 < 5",
        "six",
        "seven",
        "eight",
        "😀&am",
        "# nine",
    ]


def test_mismatches_generalize_to_slots_optionals_and_repeats():
    first = (
        "<h1>Books</h1><div class=photo>x</div><ul><li>a<li>b</ul><dl><dt>k<dd>1</dl>"
    )
    second = "<h1>Books</h1><ul><li>c<li>d<li>e</ul><dl><dt>k<dd>2<dt>k<dd>3</dl>"
    wrapper = induce_wrapper(first, second, first)
    assert wrapper.pattern() == (
        "<body><h1>#CONSTANT</h1>(<div.photo>#CONSTANT</div>)?<ul>(<li>#SLOT</li>)+</ul>"
        "<dl>(<dt>#CONSTANT</dt><dd>#SLOT</dd>)+</dl></body>"
    )
    assert from_bytes(to_bytes(wrapper)) == wrapper


def test_wrapper_matches_all_training_pages_and_captures_each_text_once():
    def generate_html(rng, depth):
        parts = []
        count = rng.choice([0, 1, 2, 3, 5, 8, 40][: 7 - depth])
        for tag in rng.choices(["div", "section", "aside", "figure", ""], k=count):
            parts.append(
                f"<{tag}>{generate_html(rng, depth + 2)}</{tag}>"
                if tag
                else f"{rng.choice('ab')}<br>"
            )
        return "".join(parts)

    for seed in range(150):
        rng = random.Random(seed)
        pages = [generate_html(rng, 0) for _ in range(8)]
        wrapper = induce_wrapper(*pages)
        for root in map(BlockParser().read, pages):
            assert matches(wrapper, root), seed
            captures = [
                x
                for term in generalize(wrapper, build_expression(root, True)).walk()
                for x in term.captures
            ]
            assert [capture.text for capture in sorted(captures)] == collect_texts(root)


def test_extracts_articles_across_templates_with_skewed_hosts(spark, tiny_tasks):
    layouts = {
        "a": [semantic_page],
        "b": [unmarked_page],
        "c": [table_page],
        "d": [semantic_page, unmarked_page],
    }
    rows, expected = [], []
    for n, host in enumerate("abbcbdb" * 14):
        blocks = article(n, words=2 if n % 9 == 0 else 60)
        rows.append(
            (
                n,
                f"https://u@{host}.Example:8{n}/?{n}",
                layouts[host][n % len(layouts[host])](n, blocks),
            )
        )
        expected.append((n, "\n".join(blocks)))
    assert (
        rows_of(
            extract_main_text(documents(spark, rows, PAGES_SCHEMA)), "page_id", "text"
        )
        == expected
    )


def test_wrappers_are_independent_of_partitioning_and_apply_to_unseen_pages(spark):
    pages = documents(
        spark,
        [(n, "//b.example", unmarked_page(n, article(n))) for n in range(30)],
        PAGES_SCHEMA,
    )
    wrappers = infer_wrappers(pages, salts=3)
    assert rows_of(wrappers) == rows_of(infer_wrappers(pages.coalesce(1), salts=3))

    blocks = article(99, words=3)
    unseen_rows = [
        (n, url, unmarked_page(99, blocks))
        for n, url in enumerate(["//b.example", "//unknown.example"])
    ]
    known_host_row, unknown_host_row = rows_of(
        extract_main_text(documents(spark, unseen_rows, PAGES_SCHEMA), wrappers),
        "page_id",
        "text",
    )
    assert known_host_row[1] == "\n".join(blocks) != unknown_host_row[1]


def test_wrapper_respects_term_limit_without_losing_pages(spark):
    names = [re.sub(r"\W", "", generate_text(n, 3)) for n in range(60)]
    rows = [
        (n, "//a.example", f"<nav>Home</nav><div class={name}><p>{name}</div>")
        for n, name in enumerate(names)
    ]
    pages = documents(spark, rows, PAGES_SCHEMA)
    wrappers = infer_wrappers(pages, most_terms=20)
    assert len(list(from_bytes(wrappers.first().wrapper).walk())) <= 20
    assert rows_of(extract_main_text(pages, wrappers), "page_id", "text") == list(
        enumerate(names)
    )


def test_extracts_full_article_from_single_page_hosts(spark):
    reply = f"<article>{to_html_paragraphs([generate_text(1, 200)])}</article>"
    body = generate_text(2, 60)
    cases = {
        "<main><header><h1>Title</h1></header><p>Text</main>": "Title\nText",
        "<script src=x /><div id=story><div>Short.</div><div>Rather longer.</div></div>": "Short.\nRather longer.",
        "<p><a href=/>Home</a><article><p><a href=/x>Only a link</a></article>": "Only a link",
        f"<main><article><p>{body}<div class=comment-list>{reply * 2}</div></article></main>": body,
        f"<div class=has-sidebar><div class=text><p>{body}</div><div class=sidebar>{reply}</div></div>": body,
    }
    pages = documents(
        spark,
        [(n, f"//site{n}.example", page) for n, page in enumerate(cases)],
        PAGES_SCHEMA,
    )
    assert rows_of(extract_main_text(pages), "page_id", "text") == list(
        enumerate(cases.values())
    )


@pytest.mark.parametrize("tag", ["section", "div class=section"])
def test_keeps_documentation_sections_with_boilerplate_like_titles(spark, tag):
    def build_section(title, text, *subsections):
        anchor = title.lower().replace(" ", "-")
        markup = f'<{tag} id={anchor}><h2>{title}<a href="#{anchor}">&para;</a></h2><p>{text}</p>'
        blocks = [
            title,
            text,
            *(block for _, child_blocks in subsections for block in child_blocks),
        ]
        return (
            f"{markup}{''.join(child_markup for child_markup, _ in subsections)}</{tag.split()[0]}>",
            blocks,
        )

    def build_manual(n):
        topic = ["Menus", "Cookies", "Search and replace"][n % 3]
        parts = [
            build_section(
                topic,
                generate_text(n, 20),
                build_section("File menu", generate_text(n + 1, 9)),
            )
        ]
        parts += [
            build_section(
                "Usage",
                generate_text(n + 2, 9),
                build_section("Details", generate_text(n + 3, 500)),
            )
        ] * (1 + n % 2)
        markup, blocks = build_section(f"Guide {n}", generate_text(n + 4, 9), *parts)
        navigation = build_section("Navigation", generate_text(n + 5, 9))
        comments = build_section("Comments", generate_text(n + 6, 90))
        return f"<div>{navigation[0]}{markup}{comments[0]}</div>", "\n".join(blocks)

    rows = [
        (n, "//manual.example" if n else "//alone.example", build_manual(n)[0])
        for n in range(9)
    ]
    expected = [(n, build_manual(n)[1]) for n in range(9)]
    assert (
        rows_of(
            extract_main_text(documents(spark, rows, PAGES_SCHEMA)), "page_id", "text"
        )
        == expected
    )


def test_keeps_article_body_with_boilerplate_like_class_names(spark):
    class_names = [
        "has-sidebar",
        "content-with-ads",
        "post tag-social-media",
        "noComments",
    ]
    body = generate_text(1, 60)
    page = "<article><h1>Title</h1><div class='{}'><p>{}</div><div class=ad-with-image>Buy</div></article>"
    pages = documents(
        spark,
        [
            (n, f"//{n}.example", page.format(name, body))
            for n, name in enumerate(class_names)
        ],
        PAGES_SCHEMA,
    )
    assert rows_of(extract_main_text(pages), "text") == [(f"Title\n{body}",)] * len(
        class_names
    )


def test_extracts_semantic_content_inside_boilerplate_only_as_fallback(spark):
    body = generate_text(1, 80)
    other = generate_text(2, 120)
    story, teaser = (
        f"<article><h1>Title</h1><p>{text}</article>" for text in (body, other)
    )
    cases = {
        f"<nav>Home</nav><div class=ad>Buy now{story}<footer>Legal</footer>": f"Title\n{body}",
        f"<div aria-hidden=true><nav>Home</nav><main><p>{body}</main></div><div role=dialog>{other}</div>": body,
        f"<p>My blog<div class='widget Blog'><div itemprop='description articleBody'>{body}</div></div>": body,
        f"<aside>{teaser}</aside>{story}": f"Title\n{body}",
        f"<aside>{teaser}</aside><div class=text><p>{body}</div>": body,
        f"<section id=comments><article><p>{other}</article></section>": "",
    }
    pages = documents(
        spark,
        [(n, f"//site{n}.example", page) for n, page in enumerate(cases)],
        PAGES_SCHEMA,
    )
    assert rows_of(extract_main_text(pages), "page_id", "text") == list(
        enumerate(cases.values())
    )


def test_handles_edge_case_pages(spark):
    many_blocks = [f"block {n}" for n in range(30_000)]
    cases = [
        (None, None, "<p>no address", "no address"),
        (1, "//a.example", None, ""),
        (2, "//a.example", "", ""),
        (3, "not a url", "plain  text &#" + "9" * 5000, "plain text �"),
        (
            4,
            "//b.example",
            "<nav>menu</nav><article></article><footer>legal</footer>",
            "",
        ),
        (
            5,
            "//c.example",
            f"<article>{to_html_paragraphs(many_blocks)}",
            "\n".join(many_blocks),
        ),
        (6, "//d.example", "<article>" + "<div><i>x" * 3000, "\n".join("x" * 3000)),
        (
            7,
            "//e.example",
            "<div class=a><p>first</div><div><div class=b><p>other</div></div>",
            "first",
        ),
        *[(8, "//f.example", "<article><p>copy<div>box</div></article>", "copy\nbox")]
        * 5,
    ]
    extracted_df = extract_main_text(
        documents(spark, [case[:3] for case in cases], PAGES_SCHEMA)
    )
    assert rows_of(extracted_df) == [(n, url, text) for n, url, _, text in cases]


@pytest.mark.parametrize("operator", [infer_wrappers, extract_main_text])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(documents(spark, [], PAGES_SCHEMA)).collect() == []
