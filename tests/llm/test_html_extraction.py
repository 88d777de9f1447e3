"""Test main text extraction by wrapper induction on synthetic sites."""

import html
import re
from random import Random

import pytest

from reportflow.llm.html_extraction import extract_main_text
from reportflow.llm.html_tree import parse_html
from reportflow.llm.queries import html_main_text
from reportflow.llm.wrappers import Slot, extract_site_texts, match_trees
from tests.llm.support import pages, generate_text, with_conflicting_columns
from tests.support import assert_rows, records

LAYOUTS = {
    "semantic": (
        "<header><h1>The site</h1></header><nav><a href=/>{noise}</a></nav><main><article><header><h1>{title}</h1>"
        "</header>{body}<aside>{noise}</aside></article><section id=comments><article><p>{noise}</p></article>"
        "</section></main><form><label>{noise}</label></form><footer>{noise}</footer>"
    ),
    "named": (
        '<div class="page has-sidebar"><div class=cookieNotice>{noise}</div><div id="post-{number}"><h1>{title}</h1>'
        '<div class="ad-slot">{noise}</div>{body}</div><div class=sidebar>{noise}</div></div>'
    ),
    "unmarked": (
        "<div>Welcome to the site, where all is said at length.</div><div><a href=/a>{noise}</a></div>"
        "<div><h1>{title}</h1><div>{body}<p>Thanks for reading.</p></div></div><div>Page {number}</div>"
    ),
    "obscure": (
        "<div class=qa><div class=zx><div class=post-header><h1>{title}</h1></div>{body}</div>"
        "<div class=kw><div><p>{noise} {noise} {noise} {noise}</div><div><p>{noise} {noise} {noise}</div></div></div>"
    ),
    "table": "<form><table><tr><td>Our motto<td><h1>{title}</h1>{body}<tr><td>Seen {number} times</table></form>",
}


def site(layout, num_pages):
    """Yield (HTML, expected article text) pairs for pages with the given layout."""
    for page_id in range(num_pages):
        blocks = [
            generate_text(10 * page_id + i, 30 if i else 4)
            for i in range(3 + page_id % 4)
        ]
        body = "".join(f"<p>{block}</p>" for block in blocks[1:])
        markup = LAYOUTS[layout].format(
            title=blocks[0], body=body, noise=generate_text(-page_id, 9), number=page_id
        )
        yield markup, "\n".join(blocks)


def extract_main_texts(*markup):
    return extract_site_texts([parse_html(page) for page in markup])


def test_tree_matching_agrees_with_full_dp_table():
    rng = Random(0)

    def build_random_tree(depth):
        slot = Slot((rng.choice("ab"), ()))
        slot.children = [
            build_random_tree(depth - 1)
            for _ in range(rng.randint(0, 5) if depth else 0)
        ]
        return slot

    def compute_dp_score(left_tree, right_tree):
        dp = [
            [0] * (len(right_tree.children) + 1)
            for _ in range(len(left_tree.children) + 1)
        ]
        for i, left in enumerate(left_tree.children):
            for j, right in enumerate(right_tree.children):
                match_score = dp[i][j] + (
                    compute_dp_score(left, right) if left.label == right.label else 0
                )
                dp[i + 1][j + 1] = max(dp[i][j + 1], dp[i + 1][j], match_score)
        return 1 + dp[-1][-1]

    def count_aligned_nodes(alignment):
        assert all(
            a[0] < b[0] and a[1] < b[1]
            for a, b in zip(alignment, alignment[1:], strict=False)
        )
        return 1 + sum(
            count_aligned_nodes(child_alignment) for *_, child_alignment in alignment
        )

    for _ in range(300):
        left_tree, right_tree = build_random_tree(3), build_random_tree(3)
        score, alignment = match_trees(left_tree, right_tree)
        assert (
            score
            == compute_dp_score(left_tree, right_tree)
            == count_aligned_nodes(alignment)
        )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_removes_template_and_preserves_articles(layout):
    markup, articles = zip(*site(layout, 8), strict=True)
    assert extract_main_texts(*markup) == list(articles)


def test_induces_separate_wrapper_for_each_layout_on_a_host():
    markup, articles = zip(*site("semantic", 24), *site("unmarked", 5), strict=True)
    assert extract_main_texts(*markup) == list(articles)


def test_duplicate_pages_and_common_lines_are_not_classified_as_template():
    articles = [
        f"{generate_text(n, 20)}\nA common line." if n % 3 else generate_text(n, 20)
        for n in [0] * 20 + list(range(9))
    ]
    assert (
        extract_main_texts(
            *["<div><p>" + article.replace("\n", "<p>") for article in articles]
        )
        == articles
    )


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        (
            "<title>T</title><script>var t='</p>';</script><STYLE>p{}</STYLE><!-- <p>no -->yes",
            "yes",
        ),
        (
            "<p>a <b>bo</b>ld\n\t &amp;lt; &#233;&#x1F600; 1 < 2<br>next<p>last",
            "a bold &lt; é😀 1 < 2\nnext\nlast",
        ),
        (
            '<p title="a > b">in</div></p>out<p hidden>no<p style="display: none">no',
            "in\nout",
        ),
        ("<ul><li>one<li>two <a href=x>links</a> within</ul>", "one\ntwo links within"),
        (
            "<h1><a href=x>Linked title</a></h1><p>text<script>never closed",
            "Linked title\ntext",
        ),
        ("<nav>only a menu</nav>", ""),
        pytest.param("<div>" * 5000 + "deep", "deep", id="deep"),
        pytest.param("<div>a</div>" * 20_000, "\n".join("a" * 20_000), id="wide"),
        pytest.param("text" + '<a b="' * 50_000, "text", id="unfinished tags"),
    ],
)
def test_single_page_uses_markup_heuristics(markup, text):
    assert extract_main_texts(markup) == [text]


@pytest.mark.parametrize("depth", [99, 150, 5000])
def test_removes_boilerplate_at_any_depth(depth):
    open_tags = "<div>" * depth
    close_tags = "</div>" * depth
    assert extract_main_texts(
        f"{open_tags}<nav>menu</nav><p>one<div class=ad>buy</div><p>two<footer>end"
    ) == ["one\ntwo"]
    assert extract_main_texts(
        f"<div class=comments>{open_tags}first{close_tags}second</div><p>text"
    ) == ["text"]
    assert extract_main_texts(
        f"{open_tags}by<article><h1><a href=x>Title</a></h1><p>text</article>"
    ) == ["Title\ntext"]


def test_handles_varied_host_sizes_and_edge_case_rows(spark):
    cases = [
        (page_id, f"https://{layout}.example/{page_id}", markup, article)
        for layout, num_pages in {
            "unmarked": 700,
            "table": 33,
            "named": 2,
            "semantic": 1,
        }.items()
        for page_id, (markup, article) in enumerate(site(layout, num_pages))
    ]
    long_text = generate_text(0, 100_000)
    cases += [
        (None, None, "<p>a", "a"),
        (1, "no host", None, ""),
        (2, "http://x/", "", ""),
    ]
    cases += [(3, "http://x/", long_text, long_text), *cases[:3]]
    result_df = extract_main_text(
        with_conflicting_columns(pages(spark, [case[:3] for case in cases]))
    )
    assert_rows(result_df, [(page_id, url, text) for page_id, url, _, text in cases])
    assert extract_main_text(pages(spark, [])).isEmpty()


def assert_articles_extracted(spark, pages_by_host, **options):
    cases = [
        (n, f"https://{host}.example/{n}", *case)
        for host in pages_by_host
        for n, case in enumerate(pages_by_host[host])
    ]
    result_df = extract_main_text(pages(spark, [case[:3] for case in cases]), **options)
    assert_rows(result_df, [(page_id, url, text) for page_id, url, _, text in cases])


def test_template_detection_uses_all_pages_of_a_host(spark):
    unique_pages = list(site("unmarked", 8))
    pages_by_host = {
        "rare-layout": [*site("semantic", 380), *site("unmarked", 20)],
        "copies": unique_pages + unique_pages[:1] * 600,
    }
    assert_articles_extracted(spark, pages_by_host)


def test_batched_alignment_of_many_layouts_matches_single_pass(spark, either_plan):
    def make_identifier(number):
        return "x" + "".join("abcdefghij"[int(digit)] for digit in str(number))

    unmarked, semantic = (
        [markup for markup, _ in site(layout, 40)]
        for layout in ("unmarked", "semantic")
    )
    banner = "<div><ul><li>Closed on Sundays</ul></div>"
    markup_by_host = {
        "shifted": [
            f"{banner * (n % 9 == 0)}{page}<div class={make_identifier(n)}></div>"
            for n, page in enumerate(unmarked)
        ],
        "mains": [
            page.replace("<main>", f"<main id={make_identifier(n)}>")
            for n, page in enumerate(semantic)
        ],
        "shell": ["<main></main>", *unmarked],
        "restyled": [
            *unmarked[:6],
            *[
                f"{unmarked[0]}<div class={make_identifier(n)}></div>"
                for n in range(60)
            ],
        ],
    }
    expected = {
        host: list(zip(markup, extract_main_texts(*markup), strict=True))
        for host, markup in markup_by_host.items()
    }
    assert_articles_extracted(spark, expected, cohort_pages=8)


def test_large_host_does_not_cause_partition_skew(spark):
    pages_df = spark.range(8000).selectExpr(
        "id AS page_id", "concat('http://big/', id) AS url", "string(id) AS html"
    )
    partition_counts = (
        extract_main_text(pages_df)
        .selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    )
    assert max(row["count"] for row in partition_counts) < 2000


def test_html_main_text_report_on_sample_data(spark, sample_dir):
    expected = []
    for page in records(sample_dir, "pages"):
        blocks = re.split(
            r"<[^>]*>", re.search(r"<article>(.*)</article>", page["html"], re.S)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_rows(html_main_text(spark, sample_dir), expected)
