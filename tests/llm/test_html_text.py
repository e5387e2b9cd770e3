"""Tests for main-text extraction on synthetic pages held out from model training."""

import html
import random
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import read_sample_table, make_df_with_conflicting_columns
from tests.support import assert_rows
from tickweave.llm import html_text, jobs
from tickweave.llm.boosting import fit_trees
from tickweave.llm.dom import Forest
from tickweave.llm.page_layouts import practice_page, generate_synthetic_pages

TITLE = "Rivers & canals"
FIRST_PARAGRAPH = "The first paragraph tells, at some length, how the water finds its way down to the sea."
LAST_PARAGRAPH = "The last paragraph sums up what was said, and thanks everybody who kept the locks in order."
MAIN_TEXT = f"{TITLE}\n\n{FIRST_PARAGRAPH}\n\nShort.\n\n{LAST_PARAGRAPH}"
READER_COMMENT = (
    "A reader has a great deal to say about this, more than the author had. " * 6
)
HTML_FRAGMENTS = {
    "title": "<h1>Rivers &amp; canals</h1>",
    "body": f"<p>{FIRST_PARAGRAPH}</p><p>Short.</p><p>{LAST_PARAGRAPH.replace('locks', '<a href=/>locks</a>')}</p>",
    "links": "<ul><li><a href=/>Home</a><li><a href=/>News</a><li><a href=/>About us</a></ul>",
    "small": "Copyright the publisher. All prices include tax, and errors are excepted.",
    "remark": f"<p>{READER_COMMENT}</p>",
}
LAYOUTS = {
    "semantic": """<header><h1>Site</h1><nav>{links}</nav></header><main><article>{title}{body}
        </article><section id=comments><article><b>Ann</b>{remark}</article></section></main>
        <aside>{remark}</aside><footer>{small}</footer>""",
    "class names": """<div class="page has-sidebar"><div id=topNav>{links}</div>
        <div class=cookie-notice><p>{small}</p><button>Accept</button></div>
        <div class=post>{title}<div class=ad-box>{small}</div><div class=post-text>{body}</div>
        </div><div class=comment-thread><div>{remark}</div><div>{remark}</div></div>
        <div id=footer>{small}</div></div>""",
    "no hints": """<div><div>{links}</div><div><div>{title}{body}</div><div><div><b>Ann</b>{remark}
        </div><div><b>Bob</b>{remark}</div></div></div><div><p>{small}</p></div></div>""",
    "table": "<table><tr><td>{links}<td>{title}{body}<tr><td colspan=2>{small}</table>",
    "in a form": "<form><nav>{links}</nav><div>{title}{body}</div><footer>{small}</footer></form>",
    "cluttered article": """<article><header>{title}</header><aside>{remark}</aside>{body}
        <form><p>{small}</p><input></form><div class=share>{links}</div>
        <div class=comments>{remark}</div><footer>{small}</footer></article>""",
    "misleading names": """<div class=content-sidebar-wrap><article>{title}
        <div class="entry ad-free">{body}</div><div>{links}</div></article></div>""",
    "fragment": "{title}{body}",
}


@pytest.fixture(scope="module")
def model(spark):
    return html_text.fit_extractor(generate_synthetic_pages(spark))


@pytest.mark.parametrize(
    "markup, blocks",
    [
        ("<p>a<b>b</b>\n c<br>d<p>e&lt;&#233;&nbsp;&amp;amp;", ["ab c d", "e<é &amp;"]),
        (
            "<title>t</title><style>p{}</style><script>'</p>x'</script>a<!-- <p>b -->",
            ["a"],
        ),
        ("<ul><li>a<ul><li>b</ul>c<li><p>d<li>e</ul>f", list("abcdef")),
        (
            "<p hidden>a</p><i style='display: none'>b</i><svg><text>c</svg><p title='>'>d",
            ["d"],
        ),
        ("</div><b><p>a</b> b</p>1 < 2<![odd]><p>R&D", ["a b", "1 < 2", "R&D"]),
        ("<p>a<noscript><p>b</p></noscript><p>c", ["a", "c"]),
        ("<p>cut <a href='/of", ["cut"]),
        (f"&#{'9' * 5_000};", ["\N{REPLACEMENT CHARACTER}"]),
    ],
    ids=[
        "inline",
        "scripts",
        "lists",
        "hidden",
        "broken",
        "noscript",
        "cut off",
        "endless number",
    ],
)
def test_parses_markup_into_text_blocks(markup, blocks):
    assert list(filter(None, Forest([markup]).texts)) == blocks


def test_decode_finds_optimal_labels_consistent_with_tree():
    rng = random.Random(0)
    for _ in range(100):
        parents = [rng.randrange(-1, node) for node in range(8)]
        log_odds = [rng.gauss(0, 1) for _ in parents]
        valid_masks = [
            mask
            for mask in product([False, True], repeat=8)
            if all(
                parent < 0 or mask[parent] >= is_kept
                for parent, is_kept in zip(parents, mask)
            )
        ]
        best_mask = max(valid_masks, key=lambda mask: np.dot(mask, log_odds))
        assert html_text.decode(parents, log_odds) == list(best_mask)


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).integers(0, 6, (5, 4_000)).astype(np.float32)
    labels = (features[0] > 2) != (features[1] > 1)
    trees = fit_trees(features[:, :3_000], labels[:3_000], trees=40, depth=3)
    assert ((trees.log_odds(features[:, 3_000:]) > 0) == labels[3_000:]).all()


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_main_text_from_handwritten_layouts(model, layout):
    assert list(
        html_text.iter_main_texts(model, [LAYOUTS[layout].format(**HTML_FRAGMENTS)])
    ) == [MAIN_TEXT]


def test_accuracy_on_held_out_synthetic_pages(model):
    pages, expected = zip(*map(practice_page, range(10_000, 10_500)))
    assert (
        np.mean(np.array(list(html_text.iter_main_texts(model, pages))) == expected)
        > 0.9
    )


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    expected = []
    for page_id, url, page in read_sample_table(
        sample_dir, "pages", "page_id", "url", "html"
    ):
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = "\n\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )
        expected.append((page_id, url, text, len(text)))
    assert_rows(jobs.page_texts(spark, sample_dir), expected)


def test_handles_edge_case_pages(spark, model):
    article = "<article>{title}{body}</article>".format(**HTML_FRAGMENTS)
    cases = [
        (None, ""),
        ("", ""),
        ("<nav>{links}</nav><footer>{small}</footer>".format(**HTML_FRAGMENTS), ""),
        (article, MAIN_TEXT),
        (article, MAIN_TEXT),
        ("<div>" * 5_000 + article, MAIN_TEXT),
        (
            f"<article>{f'<p>{FIRST_PARAGRAPH}' * 30_000}",
            "\n\n".join([FIRST_PARAGRAPH] * 30_000),
        ),
    ]
    columns = {
        "html": pa.array([page for page, _ in cases]),
        "text": pa.array([1] * len(cases)),
    }
    pages_df = make_df_with_conflicting_columns(spark, columns)
    extracted_df = html_text.extract_main_text(pages_df, model)
    assert extracted_df.columns == pages_df.columns
    assert_rows(extracted_df.select("html", "text"), cases)
    assert html_text.extract_main_text(pages_df.limit(0), model).isEmpty()
