"""HTML extraction tests. Pages are synthetic and handwritten, not built from training layouts."""

import numpy as np
import pytest

from keystow.llm import bilstm
from keystow.llm.html_blocks import Page
from keystow.llm.html_extraction import fit_labeller, extract_main_text_batch

TITLE = "Beavers return to the valley"
FIRST_PARAGRAPH = "After a century of absence, beavers have built three dams along the upper river this year."
SECOND_PARAGRAPH = (
    "Farmers were wary at first. They now report that their wells stay full all summer."
)
THIRD_PARAGRAPH = "The county will count the lodges again next spring, once the snow has left the meadows."
READER_COMMENT = (
    "I walked there last week with my family and we saw nothing at all, which was a pity. "
    * 3
)
MENU = "<a href=/>Front page</a> <a href=/nature>Nature</a> <a href=/sport>Sport</a>"
BODY = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p><p>{THIRD_PARAGRAPH}</p>"
ARTICLE_HTML = f"<h1>{TITLE}</h1>{BODY}"


def framed(content: str) -> str:
    return f"<nav>{MENU}</nav>{content}<footer>© 2020 The Daily Example</footer>"


LAYOUTS = {
    "semantic": f"""<header><h1><a href=/>The Daily Example</a></h1><nav>{MENU}</nav></header>
        <div role=dialog>This site stores small files on your device.<button>Fine</button></div>
        <main><article><header><h1>{TITLE}</h1></header><p>{FIRST_PARAGRAPH}</p>
        <aside><p>{READER_COMMENT}</p></aside><p>{SECOND_PARAGRAPH}<div class="ad-slot">Cheap boots here.</div>
        <p>{THIRD_PARAGRAPH}</p><footer>Filed under nature</footer></article>
        <section id=comments><h2>2 comments</h2><article><p>{READER_COMMENT}</p></article>
        <article><p>{READER_COMMENT}</p></article><form><label>Name</label><input></form></section>
        </main><footer><p>Made by nobody in particular.</p></footer>""",
    "class names": f"""<body class="has-sidebar"><div id=topNav>{MENU}</div>
        <div class="content-sidebar-wrap"><div class="sidebar"><h3>About</h3><p>{READER_COMMENT}</p></div>
        <div class="post tag-social">{ARTICLE_HTML}<div class="share">{MENU}</div></div>
        <div class="comment-list"><div class="comment-content"><p>{READER_COMMENT}</p></div></div></div>
        <div id=footer>Imprint and other small print.</div>""",
    "no hints": f"""<div class=a1>{MENU}</div><div class=b2><div class=c3>{ARTICLE_HTML}</div>
        <div class=d4><h3>More</h3><ul><li><a href=1>Otters seen</a><li><a href=2>Rain due</a></ul>
        </div></div><div class=e5>© 2020 The Daily Example</div>""",
    "table": f"""<table><tr><td colspan=2>{MENU}<tr><td><a href=1>Archive</a><br><a href=2>Links</a>
        <td><h1>{TITLE}</h1>{FIRST_PARAGRAPH}<br><br>{SECOND_PARAGRAPH}<br><br>{THIRD_PARAGRAPH}<tr><td>© 1999</table>""",
    "unmarked comments": f"""<nav>{MENU}</nav><main><article>{ARTICLE_HTML}</article><section>
        <h3>Your views</h3><div><span>walker7</span><p>{READER_COMMENT}</p></div>
        <div><span>angler</span><p>{READER_COMMENT}</p></div></section></main>""",
    "inside a form": f"<form><div id=menu>{MENU}</div><div id=content>{ARTICLE_HTML}</div></form>",
    "bare": ARTICLE_HTML,
    "form without h1": f"<form>{framed(f'<article><h2>{TITLE}</h2>{BODY}</article>')}</form>",
    "page builder": framed(f"""<main><div class="builder-widget"><h1>{TITLE}</h1></div>
        <div class="builder-widget builder-widget-post-content">{BODY}</div></main>"""),
    "named body": framed(
        f"<h1>{TITLE}</h1><div class=ads-on itemprop=articleBody>{BODY}</div>"
    ),
    "state in a class": framed(
        f"""<article class="post comments-open">{ARTICLE_HTML}</article>
        <div id=comments>{f'<div><p>{READER_COMMENT}</p></div>' * 6}</div>"""
    ),
    "spoken only": framed(
        f"<main>{ARTICLE_HTML}<span class=sr-only>Opens a new window</span></main>"
    ),
    "self-closed link": framed(f"<a href='#top'/><article>{ARTICLE_HTML}</article>"),
    "titled comments": framed(
        f"""<article>{ARTICLE_HTML}<section id=reader-comments><h2>Reader comments</h2>
        <p>{READER_COMMENT}</p><p>{READER_COMMENT}</p></section></article>"""
    ),
}

# Article content whose class or id attributes resemble those of boilerplate.
BOILERPLATE_LIKE_CONTENT = {
    "# count the dams": "<pre><code><span class=code-comment># count the dams</span></code></pre>",
    "Legal status": "<h2 id=legal-status>Legal status</h2>",
    "Social life": "<h2><span id=Social_life>Social life</span></h2>",
    "Popular beliefs": "<section id=popular-beliefs><h2>Popular beliefs</h2>",
}


@pytest.fixture(scope="module")
def labeller(spark, data_root):
    return fit_labeller(
        spark.read.parquet(str(data_root / "sf0.001" / "pages.parquet"))
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extraction_generalizes_to_unseen_layouts_and_wording(labeller, layout):
    assert extract_main_text_batch([LAYOUTS[layout]], labeller)[0].as_py().split(
        "\n"
    ) == ([TITLE, FIRST_PARAGRAPH, SECOND_PARAGRAPH, THIRD_PARAGRAPH])


@pytest.mark.parametrize("text", BOILERPLATE_LIKE_CONTENT)
def test_preserves_article_content_with_boilerplate_like_attributes(labeller, text):
    page = framed(
        f"<article>{ARTICLE_HTML}{BOILERPLATE_LIKE_CONTENT[text]}<p>{FIRST_PARAGRAPH}</p></article>"
    )
    actual = extract_main_text_batch([page], labeller)[0].as_py()
    assert actual.split("\n") == [
        TITLE,
        FIRST_PARAGRAPH,
        SECOND_PARAGRAPH,
        THIRD_PARAGRAPH,
        text,
        FIRST_PARAGRAPH,
    ]


def test_handles_single_word_and_missing_articles(labeller):
    bodies = [
        "<article><p>Hi</p></article>",
        "<div class=cookie>This site stores small files on your device.</div>",
        f"<article></article><div id=comments><article><p>{READER_COMMENT}</p></article></div>",
    ]
    assert extract_main_text_batch(list(map(framed, bodies)), labeller).to_pylist() == [
        "Hi",
        "",
        "",
    ]


def test_batch_extraction_matches_single_page_extraction(labeller):
    pages = ["", *LAYOUTS.values(), "<p>"]
    expected = [extract_main_text_batch([page], labeller)[0].as_py() for page in pages]
    assert extract_main_text_batch(pages, labeller).to_pylist() == expected


@pytest.mark.parametrize(
    "source, blocks",
    [
        ("<P>a <b>b</B><x-y>c</x-y>\n d<p>e<br/>f", ["a bc d", "e", "f"]),
        (
            "1 < 2 &amp;amp; &lt;p&gt;&nbsp;&#x1F600; &zz; &amp",
            ["1 < 2 &amp; <p> 😀 &zz; &"],
        ),
        ("a<script>'<p>x</p>'</SCRIPT >b<!-- <p>y -->c<!-->d<style>p{}", ["abcd"]),
        ("<a title='x>y' href=\"a>b\">link</a><img alt=it's>", ["link"]),
        (
            "<div hidden><p>x</div>a<span style='display: none'>y</span><svg><text>z</svg>b",
            ["ab"],
        ),
        ("<select><option>x</select><svg/>a</nothing></p>b<unfinished c='", ["a", "b"]),
        (
            "&#" + "0" * 5000 + "65;&#" + "9" * 5000 + ";",
            ["A\N{REPLACEMENT CHARACTER}"],
        ),
        ("<div>" * 30_000 + "deep" + "</span>" * 30_000, ["deep"]),
        ("<a " * 30_000, []),
        ("a<script src=/b/>x = 1</script>b<script src='c'/>c<iframe />d", ["abcd"]),
    ],
    ids=range(10),
)
def test_parses_blocks_from_malformed_and_unusual_html(source, blocks):
    assert [block.text for block in Page(source).blocks] == blocks


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: w.astype(float) for name, w in bilstm.init_weights(4, 5, 3, rng).items()
    }
    features = rng.normal(size=(9, 4))
    labels = rng.integers(2, size=9)
    lengths = np.array([2, 0, 6, 1])

    def compute_loss(name, delta):
        logits = bilstm.compute_logits(
            weights | {name: weights[name] + delta}, features, lengths
        )
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for name, gradient in bilstm.compute_gradients(
        weights, features, lengths, labels
    ).items():
        delta = 1e-6 * rng.normal(size=gradient.shape)
        central_difference = (
            compute_loss(name, delta) - compute_loss(name, -delta)
        ) / 2
        assert np.sum(gradient * delta) == pytest.approx(central_difference, rel=1e-4)


def test_bilstm_learns_from_bidirectional_context():
    rng, examples = np.random.default_rng(0), []
    for first, last in ((0, 0), (0, 1), (1, 0), (1, 1)):
        features = np.zeros((9, 2), np.float32)
        features[0, 0], features[-1, 1] = first, last
        examples.append((features, np.full(9, first and last, np.float32)))
    weights = bilstm.train(examples, 150, rng, batch_size=8)
    for features, labels in examples:
        assert list(
            bilstm.compute_logits(weights, features, np.array([9])) > 0
        ) == list(labels)
