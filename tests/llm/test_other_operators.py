"""Vector search, archive audits, page extraction and the unigram fold against plain versions."""

import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from upshot.llm.html_text import block_text, extract_text, fit_extractor, parse_page
from upshot.llm.sentencepiece_codec import PieceModel, encode_units
from upshot.llm.vector_search import nearest
from upshot.llm.warc import archive_pages, audit_replicas


def test_top_k_matches_a_full_scan(spark):
    rng = np.random.default_rng(1)
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(np.round(rng.normal(0, 0.2, (400, 8)), 2))]
    rows += [(500 + i, rows[0][1]) for i in range(30)] + [(600, None), (601, [1.0, None] * 4), (602, [float("nan")] * 8), (603, [float("inf")] * 8), (700, [])]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>").repartition(4)
    found = {(r.query_id, r.rank): (r.vec_id, r.score) for r in nearest(vectors, vectors.where("vec_id % 100 = 0")).collect()}
    sound = {i: np.floor(1024 * np.array((v or [0.0]) + [0.0] * (8 - len(v or [0.0])))) for i, v in rows if v is not None and all(x is not None and np.isfinite(x) for x in v)}
    expected = {}
    for query in (i for i in sound if i % 100 == 0):
        best = sorted((-int(v @ sound[query]), i) for i, v in sound.items() if i != query)[:10]
        expected.update({(query, rank): (i, -score) for rank, (score, i) in enumerate(best, 1)})
    assert found == expected


def test_repeated_queries_keep_all_their_neighbours(spark):
    vectors = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(30)], "vec_id bigint, embedding array<double>")
    queries = spark.createDataFrame([(50, [1.0, 0.0]), (50, [1.0, 0.0]), (51, [1.0, 0.0]), (51, [-1.0, 0.0])], vectors.schema)
    found = sorted((row.query_id, row["rank"], row.vec_id) for row in nearest(vectors, queries).collect())
    high, low = ([(rank, i) for rank, i in enumerate(ids, 1)] for ids in (range(29, 19, -1), range(10)))
    assert found == sorted([(50, *x) for x in high] + [(51, *x) for x in high + low])


def test_audit_finds_exactly_the_damaged_records(spark):
    pages = spark.range(500).select(F.col("id").alias("page_id"), F.lit("http://example.com/a b").alias("url"), F.repeat(F.col("id").cast("string"), 20).alias("html"))
    damaged = pages.withColumn("html", F.when(F.col("page_id").isin(7, 300), F.reverse(F.concat("html", F.lit("x")))).otherwise(F.col("html")))
    same = archive_pages(pages, 3)
    assert audit_replicas(same, same).count() == 0
    found = {row.first_record_id for row in audit_replicas(same, archive_pages(damaged, 3)).where("first_length <> second_length").collect()}
    assert found == {7, 300}
    assert audit_replicas(same.limit(0), same.limit(0)).count() == 0


def test_audit_locates_lost_added_and_changed_records_among_shifted_ones(spark):
    pages = spark.range(300).select(F.when(F.col("id") > 290, None).otherwise(F.col("id")).alias("page_id"), F.lit("u").alias("url"), F.repeat((F.col("id") % 290).cast("string"), 9).alias("html"))
    first = archive_pages(pages.unionByName(pages.where("page_id = 120")), 2)
    second = archive_pages(pages.where("page_id is null or page_id not in (40, 200)").withColumn("html", F.when(F.col("page_id") == 77, "rot").otherwise(F.col("html"))), 2)
    second = second.unionByName(archive_pages(spark.createDataFrame([(1000, "u", "new")], "page_id long, url string, html string"), 2))
    found = sorted((row.finding, row.first_record_id, row.second_record_id) for row in audit_replicas(first, second).collect())
    assert found == [("added", None, 1000), ("differs", 77, 77), ("missing", 40, None), ("missing", 120, None), ("missing", 200, None)]


PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var a = "</p>";</script></head><body><nav><ul><li><a href="/x">Menu</a></li></ul></nav>
<div class="ad">Buy now</div><article><h1>Fish &amp; chips</h1><p>First   <b>bold</b>er line of text that is long enough<br><p>Second line of the text &lt;here&gt;</article>
<footer>All rights</footer></body></html>"""


@pytest.mark.parametrize("trained", [True, False])
def test_article_text_without_surroundings(spark, small_dir, trained):
    model = fit_extractor(spark.read.parquet(f"{small_dir}/pages.parquet")) if trained else None
    pages = spark.createDataFrame([(1, "u", PAGE), (2, None, None), (3, "v", ""), (4, "w", "<p <<< & broken")], "page_id int, url string, html string")
    found = {row.page_id: (row.url, row.text, row.n_chars) for row in extract_text(pages, model).collect()}
    text = "Fish & chips\nFirst bolder line of text that is long enough\nSecond line of the text <here>"
    assert found[1] == ("u", text, len(text)) and found[2] == (None, "", 0) and found[3] == ("v", "", 0) and 4 in found


@pytest.mark.parametrize(("source", "text"), [
    ("<p>One</p><svg class='x' /><p>Two</p>", "One\nTwo"),
    ("<title-block>One</title-block><p>Two</p><button-group>Three</button-group>", "One\nTwo\nThree"),
    ("<div><button>Menu</div>One<p>Two</p>", "One\nTwo"),
    ("<button>Menu<p>One</p><select><option>a<option>b<p>Two</p>", "One\nTwo"),
    ("<button>Menu<p>One</p><button>More</button> two", "One\ntwo"),
    ("<p>One <select><option>a<option>b</select>two <button><div>Menu</div></button>three</p>", "One two three"),
    ("<svg><title/><svg><path/></svg><text>Label</text></svg><p>One</p><svg><g><p>Two</p>", "One\nTwo"),
    ("<script>var a = '<p>'</script ><p>One</p><style>p {}", "One"),
])
def test_only_hidden_text_is_left_out(source, text):
    page = parse_page(source)
    assert block_text(page, [True] * len(page.parent)) == text


def test_unigram_fold_takes_the_best_path(spark):
    pieces = [(10, "▁", -3.0), (11, "a", -2.0), (12, "b", -2.5), (13, "ab", -3.0), (14, "▁a", -3.5), (15, "bab", -4.0), (16, "aba", -6.5)]
    model = PieceModel("", False, pieces, {})
    score = {piece: value for _, piece, value in pieces}

    def best(text):
        options = [(score[text[:n]] + rest[0], [text[:n], *rest[1]]) for n in range(1, len(text) + 1) if text[:n] in score for rest in [best(text[n:])]]
        return max(options) if text else (0.0, [])

    units = [" abab", "abba", " bab", "a", "babab"]
    frame = spark.createDataFrame([(0, i, unit) for i, unit in enumerate(units)], "owner bigint, key bigint, unit string")
    names = {i: piece for i, piece, _ in pieces}
    for row in encode_units(frame, model).collect():
        found = [names[i] for i in row.ids]
        text = units[row.key].replace(" ", "▁")
        assert "".join(found) == text and sum(score[x] for x in found) == pytest.approx(best(text)[0])


TITLE, ONE, TWO = "Title of it", "A first paragraph of text with enough words to be an article, surely, and then some more.", "Another one that follows with words about the same matter."
STORY = f"<h1>{TITLE}</h1><p>{ONE}</p><p>{TWO}</p>"
MENU, END = "<nav><ul><li><a href=/a>Home</a></li><li><a href=/b>News</a></li></ul></nav>", "<footer>All rights reserved</footer>"


@pytest.fixture(scope="module")
def extractor(spark, data_root):
    return fit_extractor(spark.read.parquet(f"{data_root}/sf0.01/pages.parquet"))


def test_names_alone_neither_condemn_an_article_nor_save_comments(spark, extractor):
    """Pages made up for this test: each holds the same story among other parts."""
    reader = "<p>Nice post, thanks a lot for it, I liked it.</p>"
    bodies = [
        f"<body class='single has-sidebar'>{MENU}<article>{STORY}</article>{END}", f"<body>{MENU}<article class='post has-sidebar'>{STORY}</article>{END}",
        f"<body><form action=/>{MENU}<article>{STORY}</article>{END}</form>", f"<body><form action=/>{MENU}<div class=content>{STORY}</div>{END}</form>",
        f"<body>{MENU}<article>{STORY.replace('<h1>', '<header><h1>').replace('</h1>', '</h1></header>')}</article>{END}",
        f"<body>{MENU}<article>{STORY}<div class='responses'>{reader}</div></article>{END}", f"<body>{MENU}<article>{STORY}<section class=usercomments>{reader}</section></article>{END}",
        f"<body>{MENU}<article>{STORY}</article><section id='comments'><article class='comment'>{reader}</article></section>{END}",
        f"<body><header><h1>Site</h1><p>Its slogan</p></header>{MENU}<main>{STORY}</main><aside><p>See also this</p></aside>{END}",
        f"<body>{MENU}<article title='x>{STORY}</article>{END}",
    ]
    pages = spark.createDataFrame([(i, "u", f"<html>{body}</body></html>") for i, body in enumerate(bodies)], "page_id int, url string, html string")
    wrong = {row.page_id: row.text for row in extract_text(pages, extractor).collect() if row.text != f"{TITLE}\n{ONE}\n{TWO}"}
    assert not wrong


@pytest.mark.parametrize("part", ["<div></span>", "<a '", "<script ", "<svg ", "<b><i>x</li>"])
def test_broken_pages_are_read_in_linear_time(part):
    source = part * (1_000_000 // len(part))
    started = time.process_time()
    parse_page(source)
    assert time.process_time() - started < 20
