from __future__ import annotations

import random
from functools import lru_cache

import pytest

from helpers import rows_of
from tablesync.llm import page_text


@pytest.mark.parametrize(("page", "text"), [
    ("<article><h1>A &amp; B</h1><p>one\n two<b>three</b>&nbsp;x<br>y<p>next</article><p>after", "A & B\none twothree x y\nnext"),
    ("<nav>menu</nav><article><header><h1>T</h1></header><div class='ad big'>buy <div>now</div></div><p>x</p>"
     "<section id=comments><p>reader</p></section></article>", "T\nx"),
    ("<article><p>1 &lt; 2 <!-- no > text --><script>if (a<b) '</p>'</script><p title='a>b'>fish &am", "1 < 2\nfish &am"),
    ("<article><p>cut</p><p cla", "cut"),
    ("<article><ul><li>a<li class=share>s<li>b</ul><table><tr><td>1<td>2<tr><td>3</table>", "a\nb\n1 2\n3"),
    ("<form><input name=q>find</form><p>no article</p><p>no article</p>", "no article\nno article"),
    ("<article><div class='entry-content has-comments'><p>The story.</p></div></article>", "The story."),
    ("<main><div class='with-sidebar'><p>The story.</p><div class='sidebar'>links</div></div></main>", "The story."),
    ("<body class='sidebar'><div class='page sidebar-right comments-open'><article>Text</article></div>", "Text"),
    ("<div id=widget><h1>Title</h1><p>Text</p><div class=comment-list><p>a reader</p></div></div><p>after", "Title\nText\nafter"),
    ("<article>Text<div class=comments><article class='comment-body'>a reader</article></div></article>", "Text"),
    ("<div class=banner><h1>Cut off</h1><p>te", "Cut off\nte"),
    ("<article>Text<div class='site-comments wide'><p>a reader</p></div><div class='cookie-notice'>ok</div></article>", "Text"),
    ("plain &#233;&#x20AC; a < b", "plain é€ a < b"),
    ("", ""),
])
def test_single_pages(page, text):
    assert page_text.main_text(page_text.blocks(page), None) == text


def test_shared_lines_are_a_longest_common_subsequence():
    rng = random.Random(6)
    for _ in range(200):
        a, b = (rng.sample("abcdefghij", rng.randint(0, 9)) for _ in range(2))

        @lru_cache(None)
        def longest(i, j):
            if i == len(a) or j == len(b):
                return 0
            return max(longest(i + 1, j), longest(i, j + 1), (a[i] == b[j]) and 1 + longest(i + 1, j + 1))

        shared = [a[i] for i in sorted(page_text.shared_lines(a, b))]
        rest = iter(b)
        assert all(x in rest for x in shared) and len(shared) == longest(0, 0)
    assert page_text.shared_lines(["x", "a", "x", "x"], ["x", "x", "b"]) == {0, 2}


def test_neighbours_share_a_template(spark):
    template = "<div>Site name</div><p>{}</p><div>Follow us</div><p>All about {}</p>"
    rows = [(i, f"https://a.org/news/{i}.html?x=1", template.format(f"story {i}", i), "x") for i in range(1, 6)]
    rows += [(20, "http://A.org/news/5/", template.format("story 5", 5), "x"), (21, "https://b.org/", template.format("alone", 0), "x")]
    rows += [(22, "https://a.org/news/7", None, "x"), (23, None, "<p>no address</p>", "x"), (None, "https://c.org", "", None)]
    rows += [(30, "https://a.org/news/8", f"<article><p>Follow us</p><p>{'long ' * 50_000}</p></article>", "x")] * 2
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = page_text.extract(pages).collect()
    assert len(got) == len(rows) and all(len(r.text) == r.n_chars for r in got)
    want = [(i, f"story {i}\nAll about {i}") for i in range(1, 6)] + [(20, "story 5\nAll about 5")]
    want += [(21, "Site name\nalone\nFollow us\nAll about 0"), (22, ""), (23, "no address"), (None, "")]
    want += [(30, "Follow us\n" + ("long " * 50_000).strip())] * 2
    assert rows_of((r.page_id, r.text) for r in got) == rows_of(want)
    assert page_text.extract(pages.limit(0)).count() == 0


@pytest.mark.parametrize("url", ["https://a.org/index.php?id={}", "https://a.org/" + "long/" * 50 + "{}"])
def test_addresses_that_differ_late(spark, url):
    rows = [(i, url.format(i), f"<p>Site name</p><p>story {i}</p><p>Follow us</p>") for i in range(1, 6)]
    rows.append((6, url.format(5) + "#top", rows[-1][2]))
    got = page_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)).collect()
    assert {r.page_id: r.text for r in got} == {i: f"story {min(i, 5)}" for i in range(1, 7)}
