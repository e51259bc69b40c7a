"""Vector search and page text."""

import numpy as np

from hitflow.llm.covertree import top_products, whole_vectors
from hitflow.llm.html import extract_pages, main_text
from hitflow.llm.workspace import Workspace


def test_top_products_against_all_products(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 8))
    rows = [(i, [float(x) for x in centres[i % 6] + rng.normal(size=8) / 5]) for i in range(900)]
    rows += [(900 + i, rows[0][1]) for i in range(300)]  # many equal vectors: ties
    rows += [(2000, None), (2001, [1.0, None]), (2002, [float("nan")] * 8), (2003, [float("inf")] * 8)]
    vectors = whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    got = top_products(vectors, vectors.filter("vec_id % 20 = 0").select("vec_id"), 20, Workspace(spark, "test")).collect()
    held = np.floor(64 * np.array([v for _, v in rows[:1200]], dtype=np.float32).astype(np.float64))
    want = set()
    for q in range(0, 1200, 20):
        scores = held @ held[q]
        order = [int(i) for i in np.lexsort((np.arange(1200), -scores)) if i != q][:20]
        want |= {(q, rank + 1, i, int(scores[i])) for rank, i in enumerate(order)}
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_fewer_vectors_than_asked_for(spark):
    vectors = spark.createDataFrame([(0, [1.0]), (1, [2.0])], "vec_id long, embedding array<double>")
    for table, want in ((vectors, {(0, 1, 1, 2)}), (vectors.filter("false"), set())):
        got = top_products(table, table.filter("vec_id = 0").select("vec_id"), 20, Workspace(spark, "test"))
        assert {tuple(r) for r in got.collect()} == want


PAGE = """<html><head><title>Title</title><style>p{}</style><script>"</p>"</script></head><body>
<header>Site name</header><nav><ul><li><a href=/>Home</a><li><a href=/b>News</a></ul></nav><div class="cookie-notice">We use cookies.</div>
<article><header><h1>A &amp; B</h1></header><p>This is the first   line of the
text and it is <b>long</b> enough to be judged.<br><p>Short.</p><form><input>Send</form><div class="ad">Buy this.</div>
<p>No marks at the end<section id=comments><article>Nice text, I like it!</article></section></article>
<aside>See also</aside><footer>&copy; us</footer></body></html>"""  # made up for this test


def test_main_text_of_a_marked_article():
    assert main_text(PAGE) == "A & B\nThis is the first line of the text and it is long enough to be judged.\nShort.\nNo marks at the end"


def test_main_text_without_marks():
    text = "<div>This is a text that has no article around it but is as long as running text.</div><div>So is it.</div>"
    assert main_text(f"<body><div><a href=/>One</a> <a href=/>Two</a></div>{text}</body>").endswith("running text.\nSo is it.")
    assert main_text("") == main_text("<p") == ""


def test_pages_of_short_or_foreign_blocks_keep_their_text():
    # Made-up pages without an article mark, each with a menu and a footer.
    around = '<div class="main-nav"><a href="/">Home</a></div>{}<p><a href="/a">More</a></p><div class="site-footer">Imprint</div>'
    russian = "Утром над рекой поднялся густой туман, поэтому лодки вышли позже обычного и вернулись только вечером."
    chinese = "今天早上河面上起了大雾，所以渔船比平时晚了很久才出发，直到傍晚才回到港口。"
    polish = "Rano nad rzeką podniosła się gęsta mgła, dlatego łodzie wypłynęły później niż zwykle, wróciły dopiero wieczorem."
    for blocks in (["A short one.", "Another short one."], [russian, "Коротко."], [chinese, "短句。"], [polish, "Krótko."]):
        assert main_text(around.format("".join(f"<p>{b}</p>" for b in blocks))) == "\n".join(blocks)


def test_only_whole_names_mark_furniture():
    # Made-up article whose class names hold words that also name furniture.
    article = '<article class="post has-sidebar"><header class="entry-header header"><h1>Title</h1></header><p>Text.</p><div class="{}">Other</div></article>'
    for name in ("comments", "cookie-banner", "box site-footer", "related-posts"):
        assert main_text(article.format(name)) == "Title\nText."
    assert main_text(article.format("with-comments no-nav")) == "Title\nText.\nOther"


def test_pages_keep_other_columns(spark):
    pages = spark.createDataFrame([(1, None, None, "x"), (1, "u", PAGE, "y"), (None, "u", PAGE, "y")], "page_id long, url string, html string, text string")
    got = extract_pages(pages).collect()
    assert [r.n_chars for r in got] == [0, len(main_text(PAGE)), len(main_text(PAGE))]
    assert extract_pages(pages.filter("false")).columns == ["page_id", "url", "text", "n_chars"]
