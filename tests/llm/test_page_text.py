"""Main texts of pages that the test builds, and the alignment against a plain table."""

import random

from vitrine.llm.page_text import main_text, page_lines, page_texts, shared_places


def common_length(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        previous = row[:]
        for k, y in enumerate(b):
            row[k + 1] = previous[k] + 1 if x == y else max(row[k], previous[k + 1])
    return row[-1]


def test_alignment_is_longest_and_common():
    rng = random.Random(1)
    for _ in range(400):
        a, b = (rng.choices("abcdef", k=rng.randrange(25)) for _ in range(2))
        places = list(shared_places(a, b))
        assert places == sorted(set(places)) and len(places) == common_length(a, b)
        rest = iter(b)
        assert all(a[k] in rest for k in places)


def page(body, title="T"):
    return f"<!DOCTYPE html><html><head><title>{title}</title><style>p{{}}</style></head><body>{body}</body></html>"


def test_article_without_its_surroundings():
    html = page(
        "<header>Site</header><nav><ul><li>Home<li>News</ul></nav><div class='side-bar ad'>Buy</div><article>"
        "<h1>A &amp; B</h1><p><b>One\n  two<br>three<p>caf&eacute; &#8212; 1 &lt; 2<script>x='</p>'</script>"
        "<div class=comments><p>First!</div><form><input><p>Mail</form><aside>More</aside></article><footer>&copy;</footer>"
    )
    assert main_text(page_lines(html), []) == "A & B\nOne two three\ncafé — 1 < 2"


def test_long_menus_without_end_tags_end():
    cells = "<table>" + "<tr>" + "<td>Cell" * 300 + "</table>"
    for menu in (
        f"<nav><ul>{'<li>Item' * 300}</ul></nav>",
        f"<select>{'<option>Land' * 300}</select>",
        f"<nav>{cells}</nav>",
        f"<nav><dl>{'<dt>Word<dd>Meaning' * 300}</dl></nav>",
        f"<nav>{'<span>x' * 300}</nav>",
    ):
        assert main_text(page_lines(page(f"{menu}<p>Text")), []) == "Text"


def test_what_an_item_holds_stays_in_it():
    html = "<ul><li class=ad>Buy<ul><li>This<li>That</ul>Now<li>Text</ul><table><tr><td class=ad><table><tr><td>Ad</table>Ad<td>End</table>"
    assert main_text(page_lines(page(html)), []) == "Text\nEnd"


def test_page_that_breaks_off():
    assert main_text(page_lines("<article><p>One &amp</p><p>Two</p><p cla"), []) == "One &\nTwo"


def test_names_around_the_article_do_not_remove_it():
    story = "<h1>Title</h1><p>A story of some length.</p>"
    menu = "<div>Home</div><div class=sidebar>Links</div>"
    for body in (
        f"<form id=aspnet>{menu}{story}</form>",
        f"<div class='content has-sidebar'>{menu}{story}</div>",
        f"<div class='sidebar-right'>{menu}{story}</div>",
        f"{menu}<article class='post category-social'>{story}</article><div class=comments>{'<p>Long comment' * 9}</div>",
        f"{menu}<main class=social>{story}</main><ol id=comments><li><article>{'Me too! ' * 2}</article></ol>",
    ):
        text = main_text(page_lines(page(body)), page_lines(page("<div>Home</div><p>Other")))
        assert text == "Title\nA story of some length.", body


def test_teasers_beside_a_plain_story():
    html = "<article><p>Read this next</p></article><div><p>The story itself, which is longer.</p></div>"
    assert main_text(page_lines(page(html)), []) == "The story itself, which is longer."


def test_inline_elements_do_not_split_a_line():
    cases = {
        "<p>one <script>x()</script>two": "one two",
        "<p>one <svg><text>x</text></svg> <button>Go</button> two": "one two",
        "<p>Good text <span class='share'>S</p><p>More": "Good text\nMore",
        "<p>Good <span class=share>S<p>More": "Good\nMore",
        "<p>I <3 you": "I <3 you",
    }
    for html, text in cases.items():
        assert main_text(page_lines(html), []) == text


def test_reprints_and_partitions(spark):
    body = "<div>Site</div><div>%s</div>" + "".join(f"<p>Line {k} of a story %s.</p>" for k in range(12))
    rows = [(k, f"http://a.org/{k:04}", page(body % ((f"Title {k}",) + (f"no {k // 3}",) * 12))) for k in range(90)]
    rows += [(1000 + k, "http://b.org/x", page(body % ((f"Copy {k}",) + ("so",) * 12))) for k in range(30)]
    rows += [(2000 + k, f"http://c.org/{k}", page(f"<p>Own {k}<p>Frame")) for k in range(2500)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = []
    before = spark.conf.get("spark.sql.shuffle.partitions")
    for parts in (1, 37):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        got.append({r.page_id: r.text for r in page_texts(pages.repartition(parts)).collect()})
    spark.conf.set("spark.sql.shuffle.partitions", before)
    assert got[0] == got[1] and len(got[0]) == len(rows)
    story = "\n".join(f"Line {k} of a story no %s." for k in range(12))
    assert all(got[0][k] == f"Title {k}\n" + story.replace("%s", str(k // 3)) for k in range(90))
    assert all(got[0][1000 + k].startswith(f"Site\nCopy {k}\nLine 0 of a story so.") for k in range(30))
    assert all(got[0][2000 + k] == f"Own {k}" for k in range(2500))


def test_pages_of_hosts(spark):
    rows = []
    for k in range(40):
        frame = f"<div>Welcome to our site</div><div>%s</div><div>All rights of host {k % 2}</div>"
        story = f"<p>Story {k}</p><p>told {k} times</p>"
        rows.append((k, f"http://h{k % 2}.org/{k:03}", page(frame % story), "x"))
    article = "<div>Ad</div><article><p>Shared passage.</p><p>%s</p></article>"
    rows += [(100 + k, f"http://art.org/{k}", page(article % f"Own {k}"), "x") for k in range(3)]
    rows += [(200, "http://copy.org/a", page("<p>Same</p>"), "x"), (201, "http://copy.org/b", page("<p>Same</p>"), "x")]
    rows += [(300, None, None, "x"), (301, "", "", "x"), (302, "http://alone.org", "no markup & more", "x")]
    rows += [(303, "//deep.org", "<div>" * 20_000 + "deep <", "x"), (None, "http://z.org", page("<p>No id</p>"), "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string").repartition(5)
    got = {r.page_id: r.text for r in page_texts(pages).collect()}
    assert all(got[k] == f"Story {k}\ntold {k} times" for k in range(40))
    assert [got[100 + k] for k in range(3)] == [f"Shared passage.\nOwn {k}" for k in range(3)]
    assert [got[k] for k in (200, 201, 300, 301, 302, 303, None)] == ["Same", "Same", "", "", "no markup & more", "deep <", "No id"]
    assert page_texts(pages.limit(0)).collect() == []
