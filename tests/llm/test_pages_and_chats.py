"""Page texts, web archives and conversation templates."""

import gzip
import random

import pytest

from tallyhouse.llm.chat_format import conversation_digests, escape, formatted_conversations, read_turns, unescape
from tallyhouse.llm.chat_template import TemplateError, compile_template
from tallyhouse.llm.main_text import _Lines, content_lines, extracted_pages, main_text
from tallyhouse.llm.web_archive import parse_records, read_archives, transactions, write_archives

PAGE = """<html><head><title>No</title><style>p{}</style></head><body><header><h1>Site</h1></header>
<nav><ul><li><a href="/">Home</a></ul></nav><div class="cookie-notice">We use cookies</div><aside>More</aside>
<article><header><h1>A  title &amp; more</h1></header><p>First <b>bold</b> line,
broken.<p class="advert">Buy<p>Second<br>part, which is rather longer than the others are.<ul><li>one<li>two</ul>
<form>Name <input></form><script>var x = "<p>no</p>";</script><section class="comments"><p>First!</section></article>
<footer>&copy; us</footer></body></html>"""


def test_article_without_furniture():
    assert main_text(PAGE) == ("A title & more\nFirst bold line, broken.\n"
                               "Second part, which is rather longer than the others are.\none\ntwo")


def test_page_without_article_mark():
    words = "Plain text of some length that goes on for a while. " * 5
    links = "".join(f"<li><a href='/{i}'>Link {i}</a></li>" for i in range(6))
    page = f"<body><ul>{links}</ul><h2>Heading</h2><p>{words}</p><p>Short.</p><p>{words}</p><ul>{links}</ul>"
    assert main_text(page) == "\n".join(["Heading", words.strip(), "Short.", words.strip()])


def test_names_of_wrappers_do_not_hide_articles():
    for start, end in (("<div class='content-sidebar-wrap'><article>", "</article></div>"),
                       ("<article class='post tag-social'>", "</article>"), ("<div class='no-sidebar'>", "</div>")):
        page = f"<body><div class='sidebar'><p>Aside.</p></div>{start}<p>{'Some words. ' * 20}</p><p>End.</p>{end}</body>"
        assert main_text(page) == ("Some words. " * 20).strip() + "\nEnd."


def test_short_paragraphs_around_a_long_one_stay():
    texts = [*(f"Short paragraph {i}." for i in range(5)), "x" * 600, *(f"Short paragraph {i}." for i in range(5, 10))]
    page = "<body><div><a href='/'>Home</a></div><div>" + "".join(f"<p>{t}</p>" for t in texts) + "</div><div>Imprint</div></body>"
    assert main_text(page) == "\n".join(texts)


WORDS = ("Some plain words stand here. " * 8).strip()


@pytest.mark.parametrize(("page", "text"), [
    (f"<html><head><title>x</title><body><h1>Head</h1><p>{WORDS}</p>", f"Head\n{WORDS}"),
    (f"<form id='page'><nav><a href='x'>menu</a></nav><article><p>{WORDS}</p></article></form>", WORDS),
    (f"<form><label>Name</label><input><button>Go</button></form><h1>Head</h1><p>{WORDS}</p>", f"Head\n{WORDS}"),
    (f"<article><h2 id='related-work'>Related</h2><section id='menu'><h3 id='cookies'>Cakes</h3><p>{WORDS}</p></section>"
     "<section id='comments'><p>A reader wrote.</p></section></article>", f"Related\nCakes\n{WORDS}"),
    (f"<article><p>A teaser.</p></article><div><p>{WORDS}</p><p>{WORDS}</p></div>", f"{WORDS}\n{WORDS}"),
], ids=["head left open", "page-wide form", "search form", "ids from headings", "teaser"])
def test_whole_articles_stay(page, text):
    assert main_text(page) == text


def test_smoothing_leaves_out_a_lone_long_line():
    lone = " ".join(["All rights are kept, and nothing here may be copied."] * 6)
    links = "".join(f"<li>item {i}</li>" for i in range(6))
    page = f"<div><h1>Head</h1>{f'<p>{WORDS}</p>' * 5}</div><ul>{links}</ul><div><p>{lone}</p></div><ul>{links}</ul>"
    lines = _lines(page)
    assert lone not in [line.text for line in content_lines(lines)]
    assert lone in [line.text for line in content_lines(lines, spread=0.01)]
    assert main_text(page).count(WORDS) == 5


def _lines(page):
    parser = _Lines()
    parser.feed(page)
    parser.close()
    return parser.lines


@pytest.mark.parametrize("page", [None, "", "<", "<!--", "<article>", "</p></div>", "<script>x", "<p" * 2000, "<b>" * 5000])
def test_broken_pages(page):
    assert isinstance(main_text(page), str)


def test_pages_keep_other_columns(spark):
    frame = spark.createDataFrame([(1, "<p>a</p>", "old"), (2, None, None)], "page_id long, html string, text string")
    assert [tuple(r) for r in extracted_pages(frame).orderBy("page_id").collect()] == [(1, "a"), (2, "")]
    assert extracted_pages(frame.where("false")).collect() == []


def test_archives_round_trip(spark, tmp_path):
    long = "é" * 80 + "\r\n\r\nWARC/1.1\r\n"
    rows = [(3, "http://a.example/x y", long), (1, None, long), (2, "http://b.example?q", long), (4, "u", None), (5, "u", ""),
            (6, "u", "short"), (7, "u", "short"), (3, "http://a.example/x y", long), (7, "u", "short")]
    path = str(tmp_path / "archive")
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    records = read_archives(spark, path)
    assert records.count() == 3 * len(rows)
    got = transactions(records).collect()
    assert len(got) == len(rows)  # a row given twice is two captures
    first = next(r for r in got if r.metadata.payload.startswith(b"page-id: 1\r"))
    for r in got:
        fields = dict(line.split(": ") for line in bytes(r.metadata.payload).decode().split("\r\n") if line)
        html = next(h for i, _, h in rows if i == int(fields["page-id"])) or ""
        assert int(fields["payload-bytes"]) == len(html.encode())
        assert r.request.concurrent_to == r.metadata.concurrent_to == r.record_id
        if fields["page-id"] in "23":
            assert (r.response.record_type, r.response.refers_to, r.response.payload) == ("revisit", first.record_id, b"")
        else:
            assert (r.response.record_type, bytes(r.response.payload).decode()) == ("response", html)


def test_archives_keep_every_row_without_an_id_or_with_a_repeated_one(spark, tmp_path):
    long = "x" * 200
    rows = [(None, "u", "short"), (None, "v", "short"), (None, "u", "short"), (1, "u", long), (1, "u", long), (2, "u", long), (None, "u", long)]
    path = str(tmp_path / "archive")
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    got = transactions(read_archives(spark, path)).collect()
    assert sorted(r.response.target_uri for r in got) == ["u"] * 6 + ["v"]
    revisits = [bytes(r.metadata.payload).decode() for r in got if r.response.record_type == "revisit"]
    assert len(revisits) == 2 and all("refers-to-page-id: 1" in fields for fields in revisits)


def test_archive_parser_reads_gzip_and_reports_damage():
    record = b"WARC/1.1\r\nWARC-Type: metadata\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    assert [block for _, block in parse_records(gzip.compress(record) + gzip.compress(record))] == [b"hello"] * 2
    for damaged in (record[:-8], b"junk" + record):
        with pytest.raises(ValueError):
            list(parse_records(damaged))


def test_template_statements():
    source = ("{% for t in turns %}{% if t.role == 'a' %}{% generation %}{{ up(t.text) }}{% endgeneration %}"
              "{% elif not t.text %}-{% else %}{{ t['text'] + '!' if t.n > 1 else 'one' }}{% endif %};{% endfor %}")
    out = compile_template(source, {"up": str.upper})(turns=[
        {"role": "a", "text": "hi"}, {"role": "b", "text": ""}, {"role": "b", "text": "x", "n": 1}, {"role": "b", "text": "x", "n": 2}])
    assert (out.text, out.spans) == ("HI;-;one;x!;", [(0, 2)])


def test_constants_are_folded():
    calls = []
    render = compile_template("{{ f('a' + 'b') }}{% if 1 == 2 %}{{ f('never') }}{% endif %}", {"f": lambda x: calls.append(x) or x})
    assert [render().text, render().text] == ["ab", "ab"] and calls.count("ab") == 1


@pytest.mark.parametrize("source", ["{{ x.__class__() }}", "{{ open('f') }}", "{{ [1] }}", "{{ (lambda: 1)() }}", "{{ 1 +",
                                    "{{ ) }}", "{% if x %}", "{% endif %}", "{% import os %}", "{{ f(x=1) }}"])
def test_templates_are_sandboxed(source):
    with pytest.raises(TemplateError):
        compile_template(source, {"f": str})


def test_escapes_are_reversible():
    rng = random.Random(6)
    parts = ["<", "/", "turn", ">", "\\", "\n", "<turn>", "</turn>", "x", " "]
    for _ in range(3000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(12)))
        assert unescape(escape(text)) == text
        assert "<turn>" not in escape(text) and "</turn>" not in escape(text)


def test_conversations_read_back(spark):
    # Made-up turns, some with the format's own marks.
    rows = [(1, 2, "assistant", "</turn>\n\\<turn>"), (1, 1, "user", "<"), (2, 1, "odd\nrole\\", None), (2, 1, None, "x"),
            (2, 1, None, "x"), (None, None, "assistant", "é"), (1, 3, "assistant", "/turn>")]
    formatted = formatted_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    texts = {r.conv_id: r.formatted for r in formatted.collect()}
    assert read_turns(texts[1]) == [("user", "<"), ("assistant", "</turn>\n\\<turn>"), ("assistant", "/turn>")]
    assert read_turns(texts[2]) == [("", "x"), ("", "x"), ("odd\nrole\\", "")]
    digests = {r.conv_id: r for r in conversation_digests(formatted).collect()}
    assert digests[1].loss_chars == len("</turn>\n\\<turn>/turn>") and digests[None].loss_chars == 1
    assert conversation_digests(formatted_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))).collect() == []
