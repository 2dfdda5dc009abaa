"""Tests for wrapper inference and article extraction. All pages, including the malformed ones, are synthetic."""

import html
import random
import re
from itertools import product

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loamlake.llm import extraction, queries
from loamlake.llm.article import main_text
from loamlake.llm.markup import tokenize
from loamlake.llm.wrappers import build_page_expression, from_json, generalise, to_json
from tests.building import create_df
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import PAGE_SCHEMA, prose, with_clashing_columns, words

LAYOUTS = {
    "marked": (
        "<title>{noise}</title><script>a='</p>'</script><header><h1>Site</h1></header><nav>{noise}</nav>"
        "<div class='cookie-bar'>{noise}</div><main><article><header><h1>{title}</h1></header>{body}"
        "<ins class=ad>{noise}</ins><form><label>{noise}</label></form><footer>{noise}</footer></article>"
        "<section id=comments><article><p>{noise}</p></article></section></main><aside>{noise}</aside>"
    ),
    "unmarked": (
        "<div class=a><a href=/1>{noise}</a> <a href=/2>Home</a></div><div class=b>We store small files on your device."
        "</div><div class=c><div class=d><h1>{title}</h1>{body}<div class=e>Tell your friends!</div></div>"
        "<div class=f>{noise}</div></div><div class=g>All about us.</div>"
    ),
    "wrapped": "<form><div class='page has-sidebar'><main><h1>{title}</h1><div>{body}</div></main></div></form>",
    "table": "<table><tr><td class=l><a href=/>{noise}</a><td class=r><h2>{title}</h2>{body}</table><p>Our imprint.",
    "layout-class": (
        "<div class=content-sidebar-wrap><div class=d><h1>{title}</h1>{body}</div><div class=sidebar>{aside}</div>"
    ),
    "state-class": "<nav>{noise}</nav><article class='post comments-open'><h1>{title}</h1>{body}</article>",
    "form-page": "<form id=f><div class=menu>{noise}</div><div class=d><h1>{title}</h1>{body}</div></form>",
    "post-header": (
        "<div class=site-header><h1>{noise}</h1><p>{aside}</div>"
        "<div class=post><div class=post-header><h1>{title}</h1></div><div class=post-body>{body}</div></div>"
    ),
    "main-header": "<header>{noise}</header><main><header><h1>{title}</h1></header>{body}</main>",
    "unnamed-sidebar": "<div class=s><h3>{noise}</h3><p>{aside}</div><div class=d><h1>{title}</h1>{body}</div>",
    "teasers": "<div class=d><h1>{title}</h1>{body}</div><div class=t><article><h3>{noise}</h3><p>{noise}</article>",
    "thread-beside": "<div class=d><h2>{title}</h2>{body}</div><div class=k><h3>Readers say</h3>{thread}</div>",
    "thread-below": "<div class=c><h1>{title}</h1>{body}<div class=k>{thread}</div></div>",
    "thread-after-boxes": "<div class=t><h1>{title}</h1></div><div class=d>{body}</div>{thread}",
    "thread-in-article": "<article><h1>{title}</h1>{body}<div class=k><h3>Readers say</h3>{thread}</div></article>",
}
# Repeated records at the end of an article that are part of its content.
ENDINGS = {
    "sections": ("div", "<section><h2>{label}</h2><p>{text}</section>"),
    "code": ("div", "<div class=m><div class=n>{label}</div><pre>{text}</pre></div>"),
    "list": ("div", "<ol><li>{label}<p>{text}</ol>"),
    "table": ("div", "<table><tr><th>{label}<td>{text}</table>"),
    "interview": ("article", "<div class=m><div class=n>{label}</div><p>{text}</div>"),
}


def learn_wrapper_pattern(*pages: str) -> str:
    wrapper = build_page_expression(tokenize(pages[0]))
    for page in pages[1:]:
        wrapper = generalise(
            from_json(to_json(wrapper)), build_page_expression(tokenize(page))
        )
    return str(wrapper)


def build_site_pages() -> list[tuple[int, str, str, str]]:
    """Build six pages per layout, each with its expected extracted text."""
    rng, rows = random.Random(1), []
    for host, layout in [*LAYOUTS.items()] * 6:
        blocks = [
            prose(rng, 5),
            *(prose(rng, rng.randint(30, 80)) for _ in range(rng.randint(1, 5))),
        ]
        replies = [
            (prose(rng, 2), prose(rng, 70)) for _ in range(len(rows) // len(LAYOUTS))
        ]
        page = layout.format(
            title=blocks[0],
            body="".join(f"<p>{block}" for block in blocks[1:]),
            noise=prose(rng, 8),
            aside=prose(rng, 70),
            thread="".join(
                f"<div class=m><div class=n>{author}</div><p>{reply}</div>"
                for author, reply in replies
            ),
        )
        rows.append(
            (len(rows), f"http://{host}.example/{len(rows)}", page, "\n\n".join(blocks))
        )
    return rows


def test_mismatches_generalise_to_slots_optionals_and_repetitions():
    assert (
        learn_wrapper_pattern("<h1>Same</h1><p>a", "<h1>Same</h1><p>b")
        == "<h1>#literal</h1><p>#slot</p>"
    )
    assert (
        learn_wrapper_pattern("<h1>a</h1><p>b", "<p>c<p>d")
        == "(<h1>#literal</h1>)?(<p>#slot</p>)+"
    )
    assert (
        learn_wrapper_pattern("<dt>a<dd>b<dt>c<dd>d<dd>e", "<dt>f<dd>g")
        == "(<dt>#slot</dt>(<dd>#slot</dd>)+)+"
    )
    assert (
        learn_wrapper_pattern("<h1>a</h1>", "<h1>b</h1><li>c<li>d")
        == "<h1>#slot</h1>(<li>#slot</li>)*"
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<article><p> a \n b&amp;c&#233;&lt;p&gt;<br>d <b>e</b>f<p><p>g</article>",
            "a b&cé<p> d ef\n\ng",
        ),
        (
            "<article><p title='a>b'>1 < 2<!-- <p>no --><style>p{}</style></P></i>x<script>open",
            "1 < 2\n\nx",
        ),
        (
            "<article><h1><a href=/>Title</a></h1><ul><li>a<li>b</ul><p hidden>no</p>",
            "Title\n\na\n\nb",
        ),
        ("<article><h2>a</h2><p>b<h2>c</h2><p>d<p>d", "a\n\nb\n\nc\n\nd\n\nd"),
        (
            "<article><p>a <span class=ad>b <span>c</span> d</span>e<pre><i class=comment>f",
            "a e\n\nf",
        ),
        ("<nav>only</nav><footer>furniture</footer>", ""),
        (
            "<div class=ad><h1>Buy</h1><p>now</div><div class=site-header><h1>Site</h1><p>motto</div>",
            "",
        ),
        (
            "<div class=left-sidebar><h1>Site</h1><p>a long motto</div><article><p>a</article>",
            "a",
        ),
        (
            "<article><p>a<h2><a href=#b>b</a></h2><blockquote><a href=/c>c</a></blockquote>",
            "a\n\nb\n\nc",
        ),
        ("<article><p>a</p><div><a href=/>Home</a></div>", "a"),
        ("<nav><a href=/>Home</a><article><h1>a</h1><p>b", "a\n\nb"),
        ("<header><div>Site</div><main><h1>a</h1><p>b", "a\n\nb"),
        ("<article><p>a<!--><p>b<video>No player</video>", "a\n\nb"),
        ("plain text", "plain text"),
        pytest.param(f"&#{'9' * 5000};", "\ufffd", id="overlong number"),
        pytest.param(f"<div class={'a-' * 200_000}>x", "x", id="overlong class"),
        pytest.param("<div>" * 5000 + "deep", "deep", id="deep"),
    ],
)
def test_extracts_main_text_without_wrapper(page, text):
    assert main_text(page, None) == text


@pytest.mark.parametrize("ending", ENDINGS)
def test_repeated_article_records_are_not_classified_as_comments(ending):
    rng, (tag, template) = random.Random(4), ENDINGS[ending]
    title, intro = prose(rng, 5), prose(rng, 40)
    records = [(prose(rng, 2), prose(rng, 60)) for _ in range(4)]
    page = f"<{tag}><h1>{title}</h1><p>{intro}</p>" + "".join(
        template.format(label=a, text=b) for a, b in records
    )
    assert main_text(page, None) == "\n\n".join(
        [title, intro, *(text for pair in records for text in pair)]
    )


HTML_FRAGMENTS = [
    "<p>",
    "</p>",
    "<div>",
    "</div>",
    "<li>",
    "<h2>",
    "</h2>",
    "<td>",
    "<dd>",
    "<b>",
    "<hr>",
    "word ",
    "word ",
]


@settings(max_examples=300)
@given(soups=st.tuples(*[st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=40)] * 2))
def test_alignment_preserves_article_words_in_order(soups):
    page, other_page = (
        "".join(f"w{n} " if part == "word " else part for n, part in enumerate(soup))
        for soup in soups
    )
    wrapper = build_page_expression(tokenize(f"<article>{other_page}"))
    assert main_text(f"<article>{page}", wrapper).split() == re.findall(r"w\d+", page)


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_extracts_articles_with_per_host_wrappers(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(extraction, "MAX_BROADCAST_BYTES", broadcast_bytes)
    pages_df = create_df(spark, PAGE_SCHEMA, [row[:3] for row in build_site_pages()])
    expected = [
        (page_id, url, text, len(text)) for page_id, url, _, text in build_site_pages()
    ]
    assert_same_rows(extraction.extract_main_text(pages_df), expected)


def test_wrappers_do_not_depend_on_partitioning(spark):
    pages_df = create_df(
        spark,
        PAGE_SCHEMA,
        [
            (page_id, "http://one.example/", page)
            for page_id, _, page, _ in build_site_pages()
        ],
    )
    assert_same_rows(
        extraction.infer_wrappers(pages_df.coalesce(1)),
        extraction.infer_wrappers(pages_df.repartition(7)),
    )


def test_handles_edge_case_rows(spark):
    long_text = "\n\n".join(f"🌿 {n}" for n in range(30_000))
    rows = [
        (1, "http://a/", None, ""),
        (2, "http://a/", "", ""),
        (None, None, "<p>x", "x"),
    ]
    rows += [(3, "http://b/", "<p>same", "same")] * 4 + [
        (4, "http://c/", long_text.replace("🌿", "<p>🌿"), long_text)
    ]
    pages_df = with_clashing_columns(
        create_df(spark, f"{PAGE_SCHEMA}, text string", rows)
    )
    assert_same_rows(
        extraction.extract_main_text(pages_df),
        [(n, url, text, len(text)) for n, url, _, text in rows],
    )


def test_large_page_is_fully_extracted_and_counted_in_host_wrapper(spark):
    names = words(random.Random(2), 3000)
    large_body = "".join(f"<p class={name}>{name}" for name in names)
    pages_df = create_df(
        spark,
        PAGE_SCHEMA,
        [(1, "http://a/", f"<article>{large_body}"), (2, "http://a/", "<article><p>x")],
    )
    wrappers_df = extraction.infer_wrappers(pages_df)
    assert (
        sum(term.matches for term in from_json(wrappers_df.first().wrapper).terms())
        == len(names) + 1
    )
    assert_same_rows(
        extraction.extract_main_text(pages_df, wrappers_df).select("text"),
        [("\n\n".join(names),), ("x",)],
    )


@pytest.mark.parametrize("copied_bytes", [0, 16 << 10, 1 << 30])
def test_extracted_text_does_not_depend_on_wrapper_size(
    spark, monkeypatch, copied_bytes
):
    monkeypatch.setattr(extraction, "MAX_COPIED_BYTES", copied_bytes)
    rng, rows = random.Random(5), []
    class_names = ["".join(letters) for letters in product("jkqvwxyz", repeat=4)]
    for host, num_layouts, num_paragraphs in [
        ("small", 2, 1),
        ("many-layouts", 200, 1),
        ("long-pages", 1, 600),
    ]:
        for layout in class_names[:num_layouts] * 3:
            title, blocks = prose(rng, 5), {
                name: prose(rng, 30) for name in class_names[:num_paragraphs]
            }
            body = "".join(f"<p class={name}>{block}" for name, block in blocks.items())
            page = f"<div class={layout}><article><h1>{title}</h1>{body}<div class=e>Tell your friends of {host}!"
            rows.append(
                (
                    len(rows),
                    f"http://{host}.example/",
                    page,
                    "\n\n".join([title, *blocks.values()]),
                )
            )
    rows.append((None, None, "<p>no host", "no host"))
    actual_df = extraction.extract_main_text(
        create_df(spark, PAGE_SCHEMA, [row[:3] for row in rows])
    )
    assert_same_rows(
        actual_df, [(page_id, url, text, len(text)) for page_id, url, _, text in rows]
    )


def test_handles_empty_input(spark):
    assert extraction.extract_main_text(create_df(spark, PAGE_SCHEMA, [])).isEmpty()


def test_page_texts_query_extracts_all_snapshot_articles(spark, medium_snapshot):
    expected = []
    for page_id, url, page in collect_rows(
        pq.read_table(f"{medium_snapshot}/pages.parquet")
    ):
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = "\n\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(queries.page_texts(spark, medium_snapshot), expected)
