"""Tests for HTML main text extraction. All pages here are synthetic."""

import itertools
import random

import pytest
from pyspark.sql.functions import regexp_replace

from dayloom.llm.html_blocks import extract_text_blocks
from dayloom.llm.html_extraction import (
    PRIOR_WEIGHTS,
    extract_main_text,
    fit_block_classifier,
)
from dayloom.llm.min_cut import find_min_cut_labels
from tests.helpers import assert_same_rows
from tests.llm.corpus import generate_text, table

SCHEMA = "page_id bigint, url string, html string"
MENU = "<ul><li><a href='/'>Home</a><li><a href='/n'>News</a><li><a href='/c'>Contact us</a></ul>"
LAYOUTS = [
    "<header><h1>Site</h1><nav>{menu}</nav></header>"
    "<main><article><header><h1>{title}</h1></header>"
    "{first}<div class='ad-slot'>{noise}</div>{rest}<footer>{noise}</footer></article>"
    "<section id='comments'><article><p>{noise}</p></article></section></main>"
    "<aside>{noise}</aside>",
    "<body class='sidebar-left'><div id='cookieNotice'>{noise}</div><div id=header>{menu}</div>"
    "<div class='wrap has-sidebar'><div class='post-body'><h1>{title}</h1>{first}{rest}</div>"
    "<div class='sidebar'><p>{noise}</p></div></div>"
    "<form><label>Mail</label><button>Go</button></form>",
    "<div>{menu}</div><div><h1>{title}</h1>{first}{rest}</div><div><h3>More</h3>{menu}</div>"
    "<div><p>© Site. <a href='/t'>Terms</a></p></div>",
    "<div><p>{noise}</p></div><div>{menu}</div><div><h1>{title}</h1><div>{first}<blockquote>"
    "{quoted}</blockquote>{end}</div><div><div><div>Sam</div><p>{noise}</p></div></div></div>",
    "<a href='#top'>Skip</a><div class='sidebar-right'><article><h1>{title}</h1>{first}{rest}"
    "<article><p>{noise}</p></article></article><article><h2>Next</h2><p>{noise}</p></article>"
    "</div><footer>{noise}</footer>",
    "<table><tr><td>{menu}<td><h1>{title}</h1>{first}{rest}<tr><td>{menu}</table>",
    "<form id='page'><nav>{menu}</nav><div role='main'><h1>{title}</h1><div>{first}</div>"
    "<div>{rest}</div></div><div><p>{noise}</p></div></form>",
]


def page(seed: int) -> tuple[str, str]:
    rng = random.Random(seed)
    lines = [
        generate_text(5, seed),
        *(generate_text(n, rng.random()) + "." for n in (60, 1, 30, 2, 90, 1)),
    ]
    first, *rest = (f"<p>{line}" + rng.choice(["</p>", ""]) for line in lines[1:])
    parts = {
        "title": lines[0],
        "first": first,
        "rest": "".join(rest),
        "noise": generate_text(50, 0) + ".",
    }
    parts |= {"quoted": "".join(rest[:2]), "end": "".join(rest[2:])}
    return LAYOUTS[seed % len(LAYOUTS)].format(menu=MENU, **parts), "\n".join(lines)


def test_min_cut_matches_brute_force():
    rng = random.Random(0)
    for _ in range(300):
        gains = [rng.randint(-6, 6) for _ in range(7)]
        edges = [(*rng.sample(range(7), 2), rng.randint(0, 5)) for _ in range(10)]
        costs = {
            labels: sum(weight for a, b, weight in edges if labels[a] != labels[b])
            - sum(itertools.compress(gains, labels))
            for labels in itertools.product([False, True], repeat=7)
        }
        optimal_labels = min(costs, key=lambda labels: (costs[labels], sum(labels)))
        assert tuple(find_min_cut_labels(gains, edges)) == optimal_labels


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        (
            "<P>a &amp;amp; <b>b</b>c&#233;&#x41;\n d<br>e<p>f",
            ["a &amp; bcéA d e", "f"],
        ),
        ("<script>x='</p><p>no'</script>a<!-- <p>no --><style>p{}</style >b", ["ab"]),
        (
            "<p title='a>b' x=it's>1 < 2 &lt;p&gt;</p></div></p>3<a href='cut",
            ["1 < 2 <p>", "3"],
        ),
        (
            "<p hidden>no</p><p title='a hidden b'>yes<svg/>!<select><option>no</select>",
            ["yes!"],
        ),
        ("a<script>never closed<p>no", ["a"]),
        ("<div>" * 50_000 + "deep" + "</b>" * 50_000, ["deep"]),
        ("&#" + "0" * 9000 + "65;&#" + "9" * 9000 + ";", ["A\ufffd"]),
    ],
    ids=range(7),
)
def test_extracts_visible_blocks_from_malformed_html(html, texts):
    assert [block.text for block in extract_text_blocks(html)] == texts


def test_extracts_articles_from_all_layouts_and_preserves_edge_case_pages(spark):
    paragraphs = [generate_text(30, seed) for seed in range(5000)]
    pages = [page(seed) for seed in range(25)]
    pages += [
        (None, ""),
        ("", ""),
        (f"<nav>{MENU}</nav>", ""),
        ("<article></article>", ""),
    ]
    pages += [
        ("".join(f"<p>{line}" for line in paragraphs), "\n".join(paragraphs)),
        ("<main>🙂</main>", "🙂"),
    ]
    rows = [(n // 2 or None, None, html) for n, (html, _) in enumerate(pages)]
    expected = [(*row[:2], text, len(text)) for row, (_, text) in zip(rows, pages)]
    assert_same_rows(extract_main_text(table(spark, rows * 2, SCHEMA)), expected * 2)
    assert extract_main_text(table(spark, [], SCHEMA)).collect() == []


def test_classifier_generalizes_to_pages_without_semantic_markup(spark, sample_dir):
    pages_df = spark.read.parquet(f"{sample_dir}/pages.parquet")
    weights = fit_block_classifier(pages_df.filter("page_id < 100"))
    assert weights != PRIOR_WEIGHTS

    holdout_df = pages_df.filter("page_id >= 100")
    non_semantic_html = regexp_replace(
        "html", r"<(/?)(?:article|nav|footer|div)[^>]*>", "<$1div>"
    )
    result_df = extract_main_text(
        holdout_df.withColumn("html", non_semantic_html), weights
    )
    assert (
        result_df.subtract(extract_main_text(holdout_df)).count()
        <= 0.03 * holdout_df.count()
    )
