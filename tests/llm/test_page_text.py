"""Main texts of small made-up pages, none of them laid out like those that the model learned from."""

import numpy as np
import pytest

from kgframe.llm import page_text
from kgframe.llm.text_arrays import prepare_workers

LONG = "the river rises in the hills and reaches the sea after many slow turns through fields and small towns"

PAGES = {
    "article with everything around it": (
        f"""<!DOCTYPE html><html><head><title>River &amp; sea</title><style>p {{}}</style></head><body class="has-sidebar">
        <div id="cookieConsent"><p>We use cookies to make this page better for you, and you can say no.</p></div>
        <header><a href=/>Home</a> <p>The daily paper of the valley</p></header><ul role="navigation"><li><a>One</a><li><a>Two</a></ul>
        <article class="post"><header><h1>River &amp;&nbsp;sea</h1></header><p>{LONG}.<p>Sh<b>ort</b>.
        <script>if (a < b) "</p>"</script><div class="ad-box">Buy two boats and get one more free of charge today</div>
        <p>{LONG}<br>again<ul><li>fish<li>boats</ul><form><label>Name</label><input><button>Send</button></form>
        <section id="comments"><article>I liked this text about the river a lot, thank you for it.</article></section></article>
        <aside><p>{LONG}</p></aside><footer>&copy; The paper</footer></body></html>""",
        f"River & sea {LONG}. Short. {LONG} again fish boats"),
    "nothing is named": (
        f"<div><a>Home</a></div><div><a>News</a> <a>Sport</a></div><h2>A river</h2><div>{LONG}</div><div>{LONG}, {LONG}</div><div><a>Next page</a></div>",
        f"A river {LONG} {LONG}, {LONG}"),
    "named by id, and cut off": (
        f"<body><div class='topMenu'><p>Start here</p></div><div id=content><p>{LONG}</p><p>&lt;b&gt; &#233;&#x20AC; &am", f"{LONG} <b> é€ &am"),
    "menu only": ("<nav><ul><li><a>One</a></li></ul></nav>", ""),
}


@pytest.mark.parametrize("name", PAGES)
def test_main_text(name):
    html, want = PAGES[name]
    assert page_text.main_texts([html], page_text.train_page_model()) == [want]


def test_odd_pages(spark):
    prepare_workers(spark)
    odd = [None, "", " ", "<", "</p></div>", "<!-- open", "<script>never closed", "&nbsp;", "<article>" * 3000 + "deep",
           f"<article><p>{'word ' * 200_000}</article>"]
    pages = spark.createDataFrame([(i, h, "old") for i, h in enumerate(odd)], "page_id long, html string, text string")
    found = pages.select("page_id", page_text.main_text("html", page_text.train_page_model()).alias("main")).collect()
    texts = [r.main for r in sorted(found)]
    assert texts[:3] == [""] * 3 and texts[4:8] == [""] * 4 and texts[8] == "deep"
    assert texts[9] == " ".join(["word"] * 200_000)
    assert pages.limit(0).select(page_text.main_text("html", page_text.train_page_model())).count() == 0


def test_tree_of_rows_that_one_column_cannot_split():
    x = np.array([[a, b, 0] for a in range(4) for b in range(4)] * 3, dtype=float)
    wanted = ((x[:, 0] > 1) & (x[:, 1] > 0)).astype(int)
    assert page_text.tree_answers(page_text.fit_tree(x, wanted), x).tolist() == (wanted > 0).tolist()
