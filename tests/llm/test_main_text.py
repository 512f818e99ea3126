"""Test main text extraction. All pages, including the malformed ones, are synthetic."""

import html
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support.tables import collect_sorted_rows
from yieldframe.llm import queries
from yieldframe.llm.main_text import extract_main_text
from yieldframe.llm.text import STOP_WORDS

FIRST_PARAGRAPH = (
    "The harvest was late in the valley this year, and farmers say that it is the rain of June"
    + " and July" * 9
)
SECOND_PARAGRAPH = FIRST_PARAGRAPH.replace("late", "small")
MEDIUM_PARAGRAPH = "It is a paragraph of middle length with enough of the usual words to pass for prose."
KEYWORDS = "soybean maize wheat barley sorghum millet canola sunflower alfalfa cotton peanut lentil"
HTML_FRAGMENTS = [
    " ",
    *"< > </ <! <? -- [ & # a p h1 td li svg main form script ' = / <b> <p>".split(),
]
MENU_HTML = '<ul><li><a href="/">Home</a><li><a href="/news">News</a></ul>'


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            f"{MENU_HTML}<div><p>{FIRST_PARAGRAPH}</div><p>Yes.<div><p>{SECOND_PARAGRAPH}</div>{MENU_HTML}",
            [FIRST_PARAGRAPH, "Yes.", SECOND_PARAGRAPH],
        ),
        (f"{MENU_HTML}<p>Yes.</p>{MENU_HTML}<p>{FIRST_PARAGRAPH}", [FIRST_PARAGRAPH]),
        (
            f"<div><p>{FIRST_PARAGRAPH}<p>The end.</div><div>Back to top</div>{MENU_HTML}",
            [FIRST_PARAGRAPH, "The end."],
        ),
        (
            f"{MENU_HTML}<h2>Harvest</h2><div><p>{FIRST_PARAGRAPH}</p></div>",
            ["Harvest", FIRST_PARAGRAPH],
        ),
        (
            f"<p>{FIRST_PARAGRAPH}</p><div><p>{MEDIUM_PARAGRAPH}</div>{MENU_HTML}<p>{MEDIUM_PARAGRAPH}</p>{MENU_HTML}",
            [FIRST_PARAGRAPH, MEDIUM_PARAGRAPH],
        ),
        (
            f"<p>{FIRST_PARAGRAPH}<p>{KEYWORDS}<p><a href=x>{SECOND_PARAGRAPH}</a><p>© {SECOND_PARAGRAPH}",
            [FIRST_PARAGRAPH],
        ),
    ],
    ids=[
        "short between good",
        "short between bad",
        "short at the edge",
        "heading",
        "near good",
        "bad",
    ],
)
def test_classifies_blocks_without_semantic_markup(page, blocks):
    assert extract_main_text(page).split("\n\n") == blocks


@pytest.mark.parametrize(
    "furniture",
    [
        "<nav>{}</nav>",
        "<aside><article>{}</article></aside>",
        "<footer><p>{}</footer>",
        "<form><label>{}</label></form>",
        '<div class="cookieBanner">{}</div>',
        '<div class="box ad-slot"><div>{}</div></div>',
        '<section id="comments"><article><p>{0}{0}{0}</article></section>',
        '<p style="display: none">{}</p>',
        '<script>let end = "</p>{}";</script>',
        "<!-- <p>{}</p> -->",
    ],
)
def test_removes_boilerplate_containing_prose(furniture):
    boilerplate = furniture.format(SECOND_PARAGRAPH)
    assert (
        extract_main_text(
            f"{boilerplate}<article><p>{FIRST_PARAGRAPH}</p>{boilerplate}<p>So.</p></article>{boilerplate}"
        )
        == f"{FIRST_PARAGRAPH}\n\nSo."
    )
    assert (
        extract_main_text(
            f"{boilerplate}<div><p>{FIRST_PARAGRAPH}</p>{boilerplate}<p>So.</p></div>{boilerplate}"
        )
        == f"{FIRST_PARAGRAPH}\n\nSo."
    )


def test_article_element_keeps_headline_and_non_prose_blocks_inside_wrappers():
    article = f"<article><header><h1>Rain</h1><p>Posted today</header><p>{KEYWORDS}</p>{MENU_HTML}</article>"
    page = f'<body class="sidebar"><form><div class="layout-sidebar">{article}</div></form><div>{MEDIUM_PARAGRAPH}</div>'
    assert extract_main_text(page) == f"Rain\n\n{KEYWORDS}"


@pytest.mark.parametrize(
    "wrapper",
    [
        '<div class="page header-fixed">{}</div>',
        "<form><div>{}</div></form>",
        '<div class="content-sidebar-wrap"><article>{}</article><aside>Archive</aside></div>',
    ],
)
def test_keeps_text_in_page_wrapper_without_headline(wrapper):
    assert (
        extract_main_text(
            MENU_HTML + wrapper.format(f"<p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</p>")
        )
        == f"{FIRST_PARAGRAPH}\n\n{SECOND_PARAGRAPH}"
    )


@pytest.mark.parametrize(
    "page",
    [
        f'<div class="comments-wrapper"><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</div>',
        f'<div class="sidebar"><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</div>',
        f'<div class="footer-container"><p>{FIRST_PARAGRAPH}</div>',
        f"<form><p>{FIRST_PARAGRAPH}</form>",
        f"<p>{KEYWORDS} {KEYWORDS}",
    ],
    ids=lambda page: page[:20],
)
def test_boilerplate_only_page_returns_empty_text(page):
    assert extract_main_text(MENU_HTML + page) == ""


@pytest.mark.parametrize(
    "page",
    [
        "<article>{story}<section><article><p>{other}<p>{other}</article></section></article>",
        "<main><article>{story}</article><article><h3><a href=x>Hail</a></h3><p>{other}</article></main>",
        "<div>{story}</div><div><h3>Comments</h3><h4>A reader</h4><p>{other}</div>",
        "<main>{story}<h2>12 Kommentare</h2><p>{other}</main>",
        "<article>{story}<h2>Comments (2)</h2><p>{other}<h2>Leave a Reply</h2><p>{other}</article>",
        "<article>{story}<h2>Comments</h2><p>{other}<p>Nice!</article>",
    ],
    ids=["nested", "teaser", "bare heading", "counted", "two sections", "last section"],
)
def test_removes_comments_and_teasers_without_class_names(page):
    assert (
        extract_main_text(
            page.format(
                story=f"<h1>Rain</h1><p>{FIRST_PARAGRAPH}</p>", other=SECOND_PARAGRAPH
            )
        )
        == f"Rain\n\n{FIRST_PARAGRAPH}"
    )


@pytest.mark.parametrize(
    ("inside", "blocks"),
    [
        (
            f"<article><p>{FIRST_PARAGRAPH}</article><article><p>{SECOND_PARAGRAPH}</article>",
            [FIRST_PARAGRAPH, SECOND_PARAGRAPH],
        ),
        (
            f"<p>{FIRST_PARAGRAPH}<h2>Comments</h2><p>{SECOND_PARAGRAPH}<h2>Loops</h2>",
            [FIRST_PARAGRAPH, "Comments", SECOND_PARAGRAPH, "Loops"],
        ),
        (
            f"<p>{FIRST_PARAGRAPH}<h2>3 replies</h2><p>{MEDIUM_PARAGRAPH}<h2>Outlook</h2><p>{SECOND_PARAGRAPH}",
            [FIRST_PARAGRAPH, "Outlook", SECOND_PARAGRAPH],
        ),
        (f"<h4>3 comments</h4><p>{FIRST_PARAGRAPH}", ["3 comments", FIRST_PARAGRAPH]),
    ],
    ids=[
        "body in parts",
        "part about comments",
        "text after comments",
        "counter under the headline",
    ],
)
def test_article_sections_are_not_misclassified_as_comments(inside, blocks):
    assert extract_main_text(f"<article><h1>Rain</h1>{inside}</article>").split(
        "\n\n"
    ) == ["Rain", *blocks]


@pytest.mark.parametrize(
    "page",
    [
        '<div class="x1"><p>{other}</div><div class="x2">{story}</div><div class="x3"><p>{middling}</div>',
        "<div>{story}</div><div>{comment}{comment}{comment}</div>",
        "<article>{story}<a href=x>Reply</a><ol><li>{comment}<li>{comment}</ol></article>",
    ],
    ids=["notice and side box", "comments beside", "comments inside"],
)
def test_finds_article_without_descriptive_class_names(page):
    story = f"<h1>Rain</h1><p>{FIRST_PARAGRAPH}<p>{FIRST_PARAGRAPH}</p>"
    comment = f"<div>A reader<p>{SECOND_PARAGRAPH}</p><a href=x>Reply</a></div>"
    text = extract_main_text(
        page.format(
            story=story,
            other=SECOND_PARAGRAPH,
            middling=MEDIUM_PARAGRAPH,
            comment=comment,
        )
    )
    assert text.split("\n\n") == ["Rain", FIRST_PARAGRAPH, FIRST_PARAGRAPH]


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            f"{MENU_HTML}<div><h1>Rain</h1><p>It fell.</p></div>{MENU_HTML}",
            ["It fell."],
        ),
        (
            f"<section><h1>Rain</h1>{f'<p>{FIRST_PARAGRAPH}' * 3}</section><section><p>{SECOND_PARAGRAPH}",
            [*[FIRST_PARAGRAPH] * 3, SECOND_PARAGRAPH],
        ),
        (
            f'<div class="x1"><h1>Rain</h1><p>{FIRST_PARAGRAPH}</div><div><p>{SECOND_PARAGRAPH}<p>{SECOND_PARAGRAPH}',
            [FIRST_PARAGRAPH, SECOND_PARAGRAPH, SECOND_PARAGRAPH],
        ),
        (
            f"<div><h2>Rain</h2><p>{FIRST_PARAGRAPH}</p><a href=x>Reply</a></div>",
            [FIRST_PARAGRAPH],
        ),
        (
            f'<article class="post comments-open"><h2>Rain</h2><p>{FIRST_PARAGRAPH}</article>',
            [FIRST_PARAGRAPH],
        ),
        (
            f'<h1><a href="/">Valley News</a></h1><article><h2>Rain</h2><p>{FIRST_PARAGRAPH}</article>',
            [FIRST_PARAGRAPH],
        ),
        (
            f"<article><h1>Rain</h1><p>{FIRST_PARAGRAPH}<p>See <a href=x>the report</a>.</article>",
            [FIRST_PARAGRAPH, "See the report."],
        ),
        (
            '<article><h1>Rain</h1><pre><span class="comment"># in mm</span></pre></article>',
            ["# in mm"],
        ),
        (
            f'<article class="{"x" * 300_000}"><h1>Rain</h1><p>{FIRST_PARAGRAPH}',
            [FIRST_PARAGRAPH],
        ),
    ],
    ids=[
        "short",
        "parts",
        "lead",
        "answerable",
        "state class",
        "site name",
        "linked sentence",
        "code",
        "long class",
    ],
)
def test_keeps_entire_article(page, blocks):
    assert extract_main_text(page).split("\n\n") == ["Rain", *blocks]


@pytest.mark.parametrize(
    "page",
    [
        '<div class="elementor-widget-container">{}{}{}</div>',
        '<div class="elementor-widget-container">{}</div>' * 3,
        f"<nav>{MENU_HTML}<div>{{}}{{}}{{}}</div>",
        f"<nav>{MENU_HTML}<article>{{}}{{}}{{}}</article>",
        '{}<div>{}</div><div class="entry">{}</div>',
        *(
            f'<{tag}>{{}}{{}}<section id="{name}">{{}}</section><div class="share">Tell a friend</div></{tag}>'
            for tag in ("article", "main")
            for name in (
                "discussion",
                "related-work",
                "binary-search",
                "social-history",
                "cookies",
            )
        ),
    ],
)
def test_keeps_prose_despite_misleading_attributes_or_unclosed_tags(page):
    page = page.format(
        "<h1>Rain</h1>",
        f"<p>{FIRST_PARAGRAPH}</p>",
        f"<h2>Cookies</h2><p>{SECOND_PARAGRAPH}<p>So.</p>",
    )
    assert extract_main_text(MENU_HTML + page).split("\n\n") == [
        "Rain",
        FIRST_PARAGRAPH,
        "Cookies",
        SECOND_PARAGRAPH,
        "So.",
    ]


@pytest.mark.parametrize(
    "advert", [f"<div>{KEYWORDS}</div>", "<p>Cheap tractors, 50% off, buy now!</p>"]
)
def test_removes_unlabeled_ad_without_stop_words_from_article(advert):
    assert (
        extract_main_text(
            f"<article><p>{FIRST_PARAGRAPH}</p>{advert}<p>So.</p></article>"
        )
        == f"{FIRST_PARAGRAPH}\n\nSo."
    )


@pytest.mark.parametrize(
    "sentence",
    [
        "河水在夜里上涨了，农民把牲畜转移到山上。",
        "Река поднялась ночью, и скот угнали на холмы.",
        "Joki nousi yöllä.",
    ],
)
def test_keeps_prose_in_language_without_stop_word_list(sentence):
    text = " ".join([sentence] * 9)
    assert (
        extract_main_text(
            f"{MENU_HTML}<div><p>{text}</div><p>{KEYWORDS}</p>{MENU_HTML}"
        )
        == text
    )


@pytest.mark.parametrize(
    ("inside", "text"),
    [
        ("<p> a &amp;\n\t b&nbsp;&#233;&lt;i&gt; </p>", "a & b é<i>"),
        ("<p><b>un<i>closed<br>line<p>next", "unclosed line\n\nnext"),
        ("one<br> <br>two</span></div>three", "one\n\ntwo\n\nthree"),
        ("<table><tr><td>a<td>b<tr><td>c</table>", "a\n\nb\n\nc"),
        ('kept<![odd[ x ]]> too <a href="cut', "kept too"),
        ("&#" + "9" * 5000 + ";", "�"),
        ("<div>" * 20_000 + "deep", "deep"),
    ],
    ids=lambda value: value[:12],
)
def test_parses_entities_and_malformed_markup(inside, text):
    assert extract_main_text(f"<title>Title</title><article>{inside}") == text


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_arbitrary_markup_yields_whitespace_normalized_blocks(fragments):
    assert all(
        block == " ".join(block.split())
        for block in extract_main_text("<article>" + "".join(fragments)).split("\n\n")
    )


def split_on_tags(tag_pattern, markup):
    texts = (
        html.unescape(re.sub("<.*?>", " ", block))
        for block in re.split(tag_pattern, markup)
    )
    return [" ".join(text.split()) for text in texts if text.strip()]


def extract_article_text(page):
    return "\n\n".join(
        split_on_tags(
            "</?p>|</?h1>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
    )


def reference_classify_blocks(blocks):
    """Return the texts kept by both classification passes over (text, link density) pairs, assuming one block per container."""

    def classify(text, link_density):
        words = re.findall(r"\w+", text.lower())
        stop_word_density = sum(word in STOP_WORDS for word in words) / max(
            len(words), 1
        )
        if link_density > 0.25 or "©" in text:
            return "bad"
        if len(text) < 70:
            return "short"
        return (
            "bad"
            if stop_word_density < 0.1
            else "good" if stop_word_density >= 0.15 and len(text) >= 140 else "near"
        )

    def has_content_neighbor(neighbor_labels):
        return next(
            (label != "bad" for label in neighbor_labels if label != "short"), False
        )

    labels = [classify(*block) for block in blocks]
    neighbor_counts = [
        has_content_neighbor(labels[:i][::-1]) + has_content_neighbor(labels[i + 1 :])
        for i in range(len(labels))
    ]
    min_neighbors = {"good": 0, "near": 1, "short": 2, "bad": 3}
    return [
        text
        for (text, _), label, n in zip(blocks, labels, neighbor_counts)
        if n >= min_neighbors[label]
    ]


def test_flattened_sample_pages_match_reference_classifier(sample):
    for page in pq.read_table(f"{sample.folder}/pages.parquet")["html"].to_pylist():
        menu, rest = page.partition("<body>")[2].split("</nav>")
        blocks = [(text, 1) for text in split_on_tags("<li>", menu)] + [
            (FIRST_PARAGRAPH, 0)
        ]
        blocks += [(text, 0) for text in split_on_tags("</?(?:p|h1|div|footer)>", rest)]
        flat_page = "".join(
            f"<div><p>{'<a href=x>' * is_link}{html.escape(text)}</div>"
            for text, is_link in blocks
        )
        assert extract_main_text(flat_page).split("\n\n") == reference_classify_blocks(
            blocks
        )


def test_extracts_sample_articles_without_semantic_tags_or_classes(sample):
    pages = pq.read_table(f"{sample.folder}/pages.parquet")["html"].to_pylist()
    extracted_texts = [
        extract_main_text(
            re.sub('(?<=[</])(?:nav|article|footer|div class="ad")>', "div>", page)
        )
        for page in pages
    ]
    assert all(extracted_texts)
    assert sum(
        text == extract_article_text(page) for text, page in zip(extracted_texts, pages)
    ) > 0.95 * len(pages)


def test_query_extracts_article_from_every_sample_page(sample):
    pages = (
        pq.read_table(f"{sample.folder}/pages.parquet").sort_by("page_id").to_pylist()
    )
    expected = [
        (
            page["page_id"],
            page["url"],
            text := extract_article_text(page["html"]),
            len(text),
        )
        for page in pages
    ]
    assert (
        collect_sorted_rows(queries.page_main_text(sample.spark, sample.folder))
        == expected
    )
