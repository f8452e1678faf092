"""The article text of small pages made up for the test."""

import time

import pytest

from gradewise.llm.main_text import main_text

LONG = "Here is a sentence, one of many, that fills a paragraph. " * 8
PARAGRAPHS = f"<p>{LONG}</p>" * 3
SHORT = {
    "list": ("<ul><li>Salt</li><li>Flour</li></ul>", ["Salt", "Flour"]),
    "table": ("<table><tr><th>Size</th><td>12</td></tr></table>", ["Size", "12"]),
    "links": ('<ul><li><a href="/a">First part</a></li><li><a href="/b">Second part</a></li></ul>', ["First part", "Second part"]),
}
MENU = '<div><ul><li><a href="/">Home</a></li><li><a href="/all">All pages</a></li></ul></div>'


@pytest.mark.parametrize("kind", SHORT)
@pytest.mark.parametrize("around", ["<article>{}</article>", "<main><section>{}</section></main>", "<div>{}</div>", "<div><div>{}</div></div>"])
def test_short_blocks_of_an_article_stay(kind, around):
    html, lines = SHORT[kind]
    page = f"<html><body>{MENU}{around.format(PARAGRAPHS + html + PARAGRAPHS)}<footer>Imprint</footer></body></html>"
    assert main_text(page).split("\n") == [LONG.strip()] * 3 + lines + [LONG.strip()] * 3


@pytest.mark.parametrize("kind", ["list", "table"])
def test_short_sections_of_an_article_stay(kind):
    html, lines = SHORT[kind]
    page = f"<body>{MENU}<div><div>{PARAGRAPHS}</div><div>{html}</div></div></body>"
    assert main_text(page).split("\n") == [LONG.strip()] * 3 + lines


def test_articles_without_a_group_and_of_links_only():
    assert main_text(f"{MENU}{PARAGRAPHS}{SHORT['list'][0]}").split("\n")[3:] == ["Salt", "Flour"]
    assert main_text(f"<body>{MENU}<main>{SHORT['links'][0]}</main></body>").split("\n") == ["First part", "Second part"]
    assert main_text(f"<body>{MENU}</body>") == ""


@pytest.mark.parametrize("name", ["content-sidebar-wrap", "has-sidebar", "site menu-left"])
@pytest.mark.parametrize("tag", ["article", "main"])
def test_a_layout_with_a_marked_name_keeps_its_article(name, tag):
    page = f'<body><div class="{name}"><{tag}>{PARAGRAPHS}</{tag}><div class="sidebar"><p>{LONG}</p></div></div></body>'
    assert main_text(page).split("\n") == [LONG.strip()] * 3


@pytest.mark.parametrize("around", ["<aside>{}</aside>", '<div class="comments">{}</div>', '<div class="has-sidebar"><div id="comment-list">{}</div></div>', '<div class="sidebar">{}</div>'])
def test_articles_in_what_surrounds_an_article_go(around):
    assert main_text(f"<body>{around.format(f'<article><p>{LONG}</p></article>')}<article>{PARAGRAPHS}</article></body>").split("\n") == [LONG.strip()] * 3


@pytest.mark.parametrize("page", ["<form><main>{}</main></form>", "<form id=f><div id=content>{}</div><select><option>One</select></form><p>© 2026</p>", "<form><nav>Home</nav><article>{}</article></form>"])
def test_a_form_around_the_page_keeps_its_article(page):
    assert main_text(f"<body>{MENU}{page.format(PARAGRAPHS)}</body>").split("\n")[:3] == [LONG.strip()] * 3


def test_forms_and_comments_of_an_article_go():
    page = f'<article>{PARAGRAPHS}<form><p>{LONG}</p><label>Your name</label></form><div id="comments"><p>{LONG}</p></div><p class="ad">{LONG}</p></article>'
    assert main_text(page).split("\n") == [LONG.strip()] * 3
    assert main_text(f"<div>{PARAGRAPHS}</div><form><p>Your name, please.</p></form>").split("\n") == [LONG.strip()] * 3


@pytest.mark.parametrize("named", ['<h2 id="search">Word</h2>', '<h2 id="comments">Word</h2>', '<section id="related-work">Word</section>', '<p class="share-price">Word</p>', '<section id="search"><h3>Word</h3></section>'])
def test_names_inside_an_article_are_part_of_it(named):
    assert main_text(f"<article>{PARAGRAPHS}{named}</article>").split("\n") == [*[LONG.strip()] * 3, "Word"]


@pytest.mark.parametrize("page", ["<div>" * 4000 + LONG + "</div>" * 4000, "<div>Some text" * 4000, "<a b='" * 20_000, "<b><p>word" * 5000, "<li><span>" * 5000 + LONG, "<!-- " * 20_000])
def test_deep_and_broken_pages_take_little_time(page):
    begin = time.process_time()
    main_text(page)
    assert time.process_time() - begin < 1
