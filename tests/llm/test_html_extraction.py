"""Tests for HTML wrapper inference and main text extraction. The pages defined here are synthetic."""

import html
import re
from functools import reduce

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import prose, read_sample_rows, with_conflicting_columns
from tests.support import assert_close, get_sample_data_dir, values
from wattshed.llm.html_blocks import Page
from wattshed.llm.html_extraction import (
    extract_main_text,
    infer_wrappers,
    extract_page_text,
)
from wattshed.llm.queries import html_extraction
from wattshed.llm.wrappers import from_json, generalise, build_page_pattern
from wattshed.sources.frames import create_local_df

LAYOUTS = {
    "semantic.test": (
        "<header><h1>Site</h1></header><main><article><header><h1>{title}</h1><p>{noise}</p></header>{body}"
        "<div class='share-bar'>{noise}</div><aside>{noise}</aside></article>"
        "<section id=comments><article><p>{noise} {noise}</p></article></section></main><footer>{noise}</footer>"
    ),
    "obscure.test": (
        "<div class=x1><a href=/>{noise}</a></div><div class=q>We use cookies, as every site does.</div>"
        "<div class=w><div class=k><h1>{title}</h1>{body}<div class=z>Please support our work.</div></div>"
        "<div class=s><h3>More</h3><p>{noise}</p></div><div class=r><div class=t><p>{noise}</p></div></div></div>"
    ),
    "bare.test": (
        "<div><ul><li><a href=/a>{noise}</a><li><a href=/b>Home</a></ul></div><div>{noise}</div>"
        "<div><h1>{title}</h1><div>{body}</div></div><form><p>{noise}<input></form><p>All rights reserved.</p>"
    ),
    "table.test": (
        "<form class=has-sidebar><table><tr><td><a href=/>{noise}</a><td><h1>{title}</h1>{body}"
        "<tr><td>Imprint and terms</table></form>"
    ),
}


def pages(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, "page_id bigint, url string, html string")
    )


def make_site_pages():
    """Yield ``(page_id, url, html, expected_text)`` rows for each site layout."""
    for page_id in range(24):
        host = list(LAYOUTS)[page_id % len(LAYOUTS)]
        tags = [
            "p",
            *["h2", "p", "p", "blockquote"] * (page_id % 3),
            *["li"] * (page_id % 5),
        ]
        title, *blocks = (
            prose((page_id, index), 40 if index else 5)
            for index in range(len(tags) + 1)
        )
        body = "".join(
            f"<{tag}>{block}</{tag}>" for tag, block in zip(tags, blocks, strict=True)
        )
        source = LAYOUTS[host].format(title=title, body=body, noise=prose(-page_id, 8))
        yield page_id, f"https://{host}/{page_id}", source, "\n".join([title, *blocks])


def make_large_page(layout_id, page_index, num_sections):
    """Return ``(page_id, url, html, expected_text)`` for a page with boilerplate and layout-specific section classes."""
    class_names = prose(("names", layout_id), num_sections).split()
    title, *blocks = (
        prose((layout_id, page_index, index), 8)
        for index in range(num_sections + 2 + page_index)
    )
    body = "".join(
        f"<section class=x{name}><p>{text}</p></section>"
        for name, text in zip(class_names, blocks, strict=False)
    )
    body += "".join(f"<p>{text}</p>" for text in blocks[num_sections:])
    if layout_id % 3:
        body += f"<div class=y{class_names[0]}>Buy issue {layout_id} now.</div>"
    source = f"<article><h1>{title}</h1>{body}<div class=z>Please support our work.</div></article>"
    return (
        10 * layout_id + page_index,
        f"https://large.test/{layout_id}/{page_index}",
        source,
        "\n".join([title, *blocks]),
    )


def test_generalises_mismatches_to_slots_optionals_and_repeated_groups():
    first_html = "<h1>Books</h1><p>By Ann</p><dl><dt>A<dd>1<dt>B<dd>2</dl>"
    second_html = (
        "<h1>Books</h1><blockquote>New!</blockquote><p>By Bob</p><dl><dt>C<dd>3</dl>"
    )
    wrapper = generalise(
        build_page_pattern(Page(first_html)), build_page_pattern(Page(second_html))
    )
    assert wrapper.expression() == (
        "<body><h1>#constant</h1>(<blockquote>#text</blockquote>)?<p>#text</p>"
        "<dl>(<dt>#text</dt><dd>#text</dd>)+</dl></body>"
    )
    assert from_json(wrapper.to_json()) == wrapper


def test_extracts_only_article_text_for_each_layout(spark, either_scale):
    result_df = extract_main_text(pages(spark, [row[:3] for row in make_site_pages()]))
    assert values(result_df) == [
        (page_id, url, text) for page_id, url, _, text in make_site_pages()
    ]


@pytest.mark.parametrize(
    "layout",
    [
        "<main><header><h1>{title}</h1><p>{noise}</p></header>{body}</main><footer>{noise}</footer>",
        "<main><header><h1>Site</h1></header><h2>{title}</h2>{body}</main>",
        "<article><div class=entry-header><h1>{title}</h1>{noise}</div><div class=entry>{body}</div></article>",
        "<article><header><div><h1>{title}</h1><h1 hidden>{noise}</h1></div></header>{body}</article>",
        "<div class=post><h1 class=post-header>{title}</h1>{body}</div><div class=side>{noise}</div>",
        "<header><h1>{noise}</h1></header><div class=post><header><h1>{title}</h1></header>{body}</div>",
        "<article class='post has-comments tag-social'><h2>{title}</h2>{body}</article><div>{noise}</div>",
        "<div class=with-sidebar><article><h2>{title}</h2>{body}</article><aside>{noise}</aside></div>",
        "<main class=sidebar-left><h2>{title}</h2>{body}</main><div>{noise}</div>",
        "<div class=sidebar-layout><div><h1>{title}</h1>{body}</div><div class=sidebar>{noise}</div></div>",
    ],
    ids=range(10),
)
def test_keeps_titles_and_articles_inside_boilerplate_like_containers(layout):
    expected_by_source = {}
    for page_id in range(6):
        title, *blocks = (
            prose((page_id, index), 40 if index else 5)
            for index in range(2 + page_id % 3)
        )
        body = "".join(f"<p>{block}</p>" for block in blocks)
        expected_by_source[
            layout.format(title=title, body=body, noise=prose(-page_id, 8))
        ] = "\n".join([title, *blocks])
    wrapper = reduce(
        generalise, (build_page_pattern(Page(source)) for source in expected_by_source)
    )
    assert {
        source: extract_page_text(source, wrapper) for source in expected_by_source
    } == expected_by_source


def test_keeps_template_text_inside_article_without_wrapper():
    _, _, source, _ = list(make_site_pages())[1]
    assert "Please support" in extract_page_text(source)


def test_removes_boilerplate_when_host_layouts_exceed_wrapper_capacity(
    spark, either_scale
):
    rows = [
        make_large_page(layout_id, page_index, 40)
        for layout_id in range(10, 40)
        for page_index in range(1 + layout_id % 3)
    ]
    rows = [*make_site_pages(), *rows, make_large_page(42, 0, 400)]
    result_df = extract_main_text(
        pages(spark, [row[:3] for row in rows]).repartition(3)
    )
    assert values(result_df) == [(page_id, url, text) for page_id, url, _, text in rows]


def test_collapses_boilerplate_subtree_to_single_term():
    menu = "".join(
        f"<div class={name}><a href=/>{name}</a></div>"
        for name in prose("menu", 600).split()
    )
    assert (
        build_page_pattern(Page(f"<nav>{menu}</nav><p>text")).expression()
        == "<body><!nav></nav><p>#text</p></body>"
    )


def test_wrapper_inference_is_independent_of_partitioning(spark):
    pages_df = pages(spark, [row[:3] for row in make_site_pages()])
    assert values(infer_wrappers(pages_df.coalesce(1))) == values(
        infer_wrappers(pages_df.repartition(5))
    )


@pytest.mark.parametrize(
    ("source", "text"),
    [
        ("plain  text", "plain text"),
        (
            "<P>a<b>b</b> &amp;amp; &#233;&am\n<I>c</I><p>1 < 2 > 0",
            "ab &amp; é&am c\n1 < 2 > 0",
        ),
        (
            "<title>t</title><script>'</p><p>x'</script><style>p{}</style><!-- <p>y --><p title='>'>z",
            "z",
        ),
        (
            "<p>see <a href=x>this</a> page<br>or not</p><p hidden>no</p><script>never closed",
            "see this page\nor not",
        ),
        ("<nav>only a menu</nav>", ""),
        ("<div>" * 5_000 + "deep", "deep"),
        ("<p>a<svg>" * 5_000, "\n".join("a" * 5_000)),
    ],
    ids=range(7),
)
def test_extracts_text_from_single_page(source, text):
    assert extract_page_text(source) == text


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(["p", "h2", "pre", "li"]), min_size=1, max_size=30),
        min_size=2,
        max_size=2,
    )
)
def test_preserves_all_blocks_with_arbitrary_wrapper(tag_sequences):
    training_html, unseen_html = (
        "<article>"
        + "".join(
            f"<{tag}>{page_index}.{index}</{tag}>" for index, tag in enumerate(tags)
        )
        for page_index, tags in enumerate(tag_sequences)
    )
    assert extract_page_text(
        unseen_html, build_page_pattern(Page(training_html))
    ).split() == [f"1.{index}" for index in range(len(tag_sequences[1]))]


def test_handles_edge_case_rows_and_host_with_only_duplicates(spark):
    long_text = prose("long", 100_000)
    rows = [
        (1, None, None),
        (None, "no host", ""),
        *[(2, "http://copies.test", "<div>Same</div>")] * 3,
    ]
    rows.append((3, None, f"<p>{long_text}"))
    expected_texts = ["", "", "Same", "Same", "Same", long_text]
    expected = [
        (*row[:2], text) for row, text in zip(rows, expected_texts, strict=True)
    ]
    assert_close(values(extract_main_text(pages(spark, rows))), expected)


def test_extracts_articles_from_sample_pages(spark):
    def extract_expected_text(source):
        parts = re.split(
            r"</?(?:h1|p|br)>",
            re.search("<article>(.*)</article>", source, re.DOTALL)[1],
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(part.replace("<b>", "")).split())
                    for part in parts
                ),
            )
        )

    actual = values(
        html_extraction(spark, get_sample_data_dir("sf0.01")), "page_id", "text"
    )
    assert actual == sorted(
        (row["page_id"], extract_expected_text(row["html"]))
        for row in read_sample_rows("pages")
    )
