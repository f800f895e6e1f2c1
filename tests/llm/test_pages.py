"""The web pages in these tests are invented."""

import random

import pytest

from pyspark.sql import functions as F

from quarry.llm.pages import extract_text, fit_extraction, main_text
from tests.llm.rows import words


def page(rnd, marked=True):
    """A page and the text of its article."""
    def text(low, high):
        return " ".join(words(rnd, rnd.randint(low, high))) + "."

    title, paragraphs = text(4, 9), [", ".join((text(15, 60), text(15, 60))) for _ in range(rnd.randint(2, 6))]
    links = "".join(f"<li><a href='/{i}'>{text(1, 2)}</a>" for i in range(rnd.randint(4, 9)))
    nav, article, foot = ("nav", "article", "footer") if marked else ("div", "div", "div")
    body = "".join(f"<p>{p.replace(' ', ' <b>', 1).replace(' ', '</b>  ', 1)}</p>\n" for p in paragraphs)
    source = (f"<!DOCTYPE html><html><head><title>{title}</title><style>p {{}}</style></head><body>"
              f"<script>if (a < b) '</p>'</script><{nav}><ul>{links}</ul></{nav}><!-- <p>no</p> -->"
              f"<{article}><h1>{title} &amp; &eacute;</h1>{body}</{article}>"
              f"<div class='comments'><p>{text(3, 6)}</p></div>" * 1 + f"<{foot}>&copy; {text(2, 4)}</{foot}></body>")
    return source, " ".join([title, "& é", *paragraphs])


def plain(text):
    return " ".join(text.split())


def test_articles_and_odd_pages(spark):
    rnd = random.Random(1)
    made = [page(rnd) for _ in range(120)] + [page(rnd, marked=False) for _ in range(30)]
    rows = [(i, source) for i, (source, _) in enumerate(made)]
    odd = [(900, None), (901, ""), (902, "<"), (903, "<article><p>unclosed <b>text here, with words. "),
           (904, "<div>" * 3000 + "deep"), (905, "<a \"" * 200), (906, rows[0][1])]
    pages = (spark.createDataFrame(rows + odd, "page_id long, html string").withColumn("text", F.lit("extra"))
             .repartition(4))
    trees = fit_extraction(spark)
    got = {r.page_id: r.text for r in extract_text(pages, trees, ["page_id"]).collect()}
    right = [got[i] == plain(want.replace("</b>", "")) for i, (_, want) in enumerate(made)]
    assert all(right[:120]), (got[0], made[0])
    assert sum(len(got[i]) > 0.7 * len(made[i][1]) for i in range(120, 150)) >= 25
    assert got[900] == got[901] == "" and got[906] == got[0]
    assert got[903] == "unclosed text here, with words."


@pytest.fixture(scope="module")
def trees(spark):
    return fit_extraction(spark)


TEXT = ("<h2>How bridges age</h2><p>Steel bridges rust from the inside, which is hard to see.</p>"
        "<p>Engineers listen to them instead. A crack sings, and a sound joint hums.</p>")
PLAIN = ("How bridges age Steel bridges rust from the inside, which is hard to see. "
         "Engineers listen to them instead. A crack sings, and a sound joint hums.")
SENTENCES = ("<p>I crossed one of these last year, and it did sway a little.</p>"
             "<p>Thank you for this. My father built two of them, both still in use.</p>")


@pytest.mark.parametrize("around", [
    "<section id='comments'><h3>Two replies</h3>{}</section>", "<ol class='comment-list'><li>{}</li></ol>",
    "<aside>{}</aside>", "<div class='left-sidebar'>{}</div>", "<div id='cookie-consent' role='dialog'>{}</div>",
    "<div class='notice'>{}</div>", "<div class='advertisement'>{}</div>", "<div class='sponsored'><div>{}</div></div>",
    "<form class='signup'>{}</form>", "<footer>{}</footer>",
])
@pytest.mark.parametrize("page", [
    "<body><article>{text}{around}</article></body>", "<body><article>{text}</article>{around}</body>",
    "<body>{around}<main><div>{text}</div></main></body>", "<body><div class='post-body'>{text}</div>{around}</body>",
    "<body class='x'><div class='layout has-sidebar'>{around}<div>{text}</div></div></body>",
    "<table><tr><td>{text}</td><td>{around}</td></tr></table>",
])
def test_what_surrounds_the_text_is_left_out(trees, page, around):
    assert main_text(page.format(text=TEXT, around=around.format(SENTENCES)), trees) == PLAIN
