"""Main text of made-up pages whose article is known."""

import random
from html import escape

from tarmac.llm.html_text import extract_main_text, main_texts


def page(r, number, article, box):
    """A made-up page around some paragraphs: menu, advert, box for the article, comments, footer."""
    menu = "".join(f'<li><a href="/{w}">{w}</a>' for w in r.sample(["Home", "News", "Sport", "Map"], 3))
    body = "".join(r.choice(["<p>{}</p>", "<p>{}", "<p><b>{}</b>\n", "<div>{}</div>"]).format(escape(x).replace(" ", r.choice([" ", " \n "]), 1)) for x in article)
    return (f'<!DOCTYPE html><html><head><title>T{number}</title><style>p{{}}</style><script>x="</p>";</script></head><body><header>Site</header>'
            f'<nav><ul>{menu}</ul></nav><!-- <p>no --><div class="ad">Buy {number}</div>{box[0]}{body}<div class="share">Share</div>{box[1]}'
            f'<div id="comments"><p>I agree {number}</p></div><footer>&copy; 2024</footer>' + r.choice(["</body></html>", ""]))


def test_article_text_is_whole_and_alone(spark):
    r = random.Random(6)
    rows, want = [], {}
    for i in range(260):
        host = r.choice(["big.example", "big.example", "a.example", f"only{i}.example"])
        box = ('<div class="story">', "</div>") if host == "a.example" else ("<article>", "</article>")
        article = ["The same first line."] * (r.random() < 0.3) + [f"W{r.randrange(10**6)} é <b> & \"q\" {k}" for k in range(r.choice([1, 3, 30]))]
        rows.append((i, f"https://{host}/{i}", page(r, i, article, box), "k"))
        want[i] = " ".join(article)
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string").repartition(5)
    got = extract_main_text(pages).collect()
    assert {x.page_id: x.text for x in got} == want
    assert all(x.n_chars == len(x.text) for x in got)


def test_inline_tags_do_not_cut_words_and_odd_markup():
    assert main_texts(["<article>a<b>b</b>c<br>d &lt;p&gt; 1 < 2</article>"]) == ["abc d <p> 1 < 2"]
    for html, text in {"": "", "plain words": "plain words", "<article>": "", "<main><article></article></main>": "", "<p title='>'>x<p>y</div>z": "x y z", "<article><p>open <i": "open <i"}.items():
        assert main_texts([html]) == [text]
    copies = ["<article><h1>T</h1><p>same text</article>"] * 40
    assert main_texts(copies) == ["T same text"] * 40


def test_sentences_that_many_articles_share_stay():
    pages = [f"<body><article><p>text {i}</p><p>The airport reopens on Monday.</p></article>" for i in range(12)]
    assert main_texts(pages) == [f"text {i} The airport reopens on Monday." for i in range(12)]


def test_paragraphs_that_near_copies_share_stay():
    shared = [" ".join(f"w{k}{n}" for n in range(20)) for k in range(4)]
    texts = [[f"Seen on day {i}", *shared[:3], shared[3] + f" {i}" * (i % 2)] for i in range(30)]
    assert main_texts(["<article>" + "".join(f"<p>{x}</p>" for x in text) + "</article>" for text in texts]) == [" ".join(text) for text in texts]


def test_what_encloses_the_article_is_no_aside():
    story = "<h1>Title</h1><p>A story of some length about a long runway</p>"
    around = '<nav>Home News</nav>{}<div class="sidebar">Most read</div><form>Your mail <input></form><footer>2024</footer>'
    for html in (
        "<body><form id=aspnetForm>" + around.format(f"<article>{story}</article>") + "</form></body>",
        '<body class="no-sidebar">' + around.format(f"<main>{story}</main>") + "</body>",
        "<body>" + around.format(f'<div class="content-sidebar-wrap"><article>{story}</article><div class="share">Share</div></div>') + "</body>",
        f'<body class="no-sidebar"><nav>Home News</nav><form><div>{story}</div></form></body>',
    ):
        assert main_texts([html]) == ["Title A story of some length about a long runway"]
        assert main_texts([html] * 12) == ["Title A story of some length about a long runway"] * 12


def test_odd_rows(spark):
    rows = [(None, None, "<p>a</p>"), (2, "x", None), (2, "x", None), (3, "http://h/", ""), (4, None, "<article>" + "<p>w " * 60_000)]
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert sorted((x.page_id or 0, x.n_chars) for x in got) == [(0, 1), (2, 0), (2, 0), (3, 0), (4, 119_999)]
    assert extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
