import gzip
import random
import time
import zlib
from collections import defaultdict

from airstate.llm import warc
from airstate.llm.line_dedup import remove_shared_lines
from airstate.llm.url_filter import judge_urls


def test_lines_that_many_sites_share_go(spark):
    rnd = random.Random(4)
    common = {f" line on {k} sites ": k for k in (1, 2, 3, 4, 5, 6, 9, 40)}
    rows = []
    for line, k in common.items():
        for site in range(k):
            for _ in range(rnd.choice([1, 3])):
                own = [f"own {rnd.random()}", line, "", *rnd.choice([[], [line.strip()]]), "x" * rnd.choice([1, 9])]
                rnd.shuffle(own)
                rows.append((len(rows), "\n".join(own), f"s{site}"))
    rows += [(900, None, "s1"), (901, "", None), (902, " line on 40 sites ", None), (0, rows[0][1], "s99"), (None, "\n".join(["a", *common] * 500), "s1")]
    sites = defaultdict(set)
    for _, text, site in rows:
        for line in (text or "").split("\n"):
            sites[line.strip(" ")].add(site)
    gone = {l for l, s in sites.items() if l and len(s - {None}) >= 5}
    want = []
    for i, text, _ in rows:
        lines = [] if text is None else text.split("\n")
        left = [l for l in lines if l.strip(" ") not in gone]
        want.append((i, None if text is None else "\n".join(left), len(lines), len(lines) - len(left)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "1 AS id", "2 AS line", "3 AS site")
    assert sorted(map(tuple, remove_shared_lines(docs, min_sites=5).collect()), key=str) == sorted(want, key=str)
    assert remove_shared_lines(docs.limit(0)).count() == 0


def test_url_verdicts(spark):
    fixed = [
        ("http://Example.ORG/es/1?x", "example.org", "/es/1", "example.org/es/", "block"),
        ("https://a.example.org/en/12#t", "a.example.org", "/en/12", "example.org/en/1", "block"),
        ("https://a.example.org/en/2", "a.example.org", "/en/2", "org/", "allow"),
        ("x://b.com/de/", "b.com", "/de/", "com/de/", "block"),
        ("x://org", "org", "", None, None), ("x://notexample.organ/es/", "notexample.organ", "/es/", None, None),
        ("no scheme.org/", "", "", None, None), (None, "", "", None, None), ("", "", "", None, None), ("a://b://c.org/", "b:", "//c.org/", None, None),
    ]
    rnd = random.Random(1)
    name = lambda signs: "".join(rnd.choices(signs, k=9))
    rules = {"good.example/": "allow", "bad.example/": "block", "org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/de/": "block"}
    urls = [u for u, *_ in fixed] + [f"http://good.example/{name('abcde')}" for _ in range(300)] + [f"http://bad.example/{name('vwxyz')}" for _ in range(300)]
    held = [(f"http://other.example/{name(s)}", v) for s, v in (("abcde", "allow"), ("vwxyz", "block")) for _ in range(50)]
    pages = spark.createDataFrame(list(enumerate(urls + [u for u, _ in held] + ["h://" + "a/" * 20_000])), "page_id long, url string").selectExpr("*", "1 AS host", "2 AS name")
    got = {r.page_id: r for r in judge_urls(pages, rules=rules).collect()}
    assert len(got) == len(urls) + 101
    for i, (_, host, path, rule, verdict) in enumerate(fixed):
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, rule)
        assert got[i].verdict == verdict or verdict is None and got[i].verdict in ("allow", "block")
    assert sum(got[len(urls) + i].verdict == v for i, (_, v) in enumerate(held)) > 95
    assert judge_urls(pages.limit(0)).count() == 0


def test_derivatives_lead_back_to_the_response(spark):
    page = "<title>A &amp; B</title><p>One<br>two</p><script>no</script><a href='/x?a=1&amp;b=2'>three  </a><!-- no"
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=latin-1\r\nX-Own: yes\r\n\r\n" + page.encode() + b"\xe9"
    made = [("WARC-Record-ID", "<urn:uuid:1>"), ("WARC-Target-URI", "http://a.example/"), ("WARC-Date", "2026-01-01T00:00:00Z"), ("WARC-Payload-Digest", "sha1:ABC")]
    response, other = warc.format_record("response", made, block), warc.format_record("request", [], b"GET /")
    whole = gzip.compress(other) + gzip.compress(response)
    rows = [(whole,), (response * 2 + b"WARC/1.1 damaged" + other,), (None,), (b"",), (b"WARC/1.1\r\nContent-Length: 99\r\n\r\nshort",), (whole[:-20],)]
    got = warc.derivatives(spark.createDataFrame(rows, "content binary")).collect()
    assert len(got) == 6 and {r.refers_to for r in got} == {"<urn:uuid:1>"} and len({r.record_id for r in got}) == 2
    for row in got:
        (headers, content), = warc.parse_records([bytes(row.record)])
        assert headers["warc-type"] == row.warc_type and headers["warc-refers-to"] == "<urn:uuid:1>"
        assert headers["x-source-payload-digest"] == "sha1:ABC" and headers["warc-block-digest"] == warc.digest(content)
        assert content.decode() == row.content
        if row.warc_type == "conversion":
            assert row.content == "A & B\nOne\ntwo\nthree"
        else:
            assert "title: A & B" in row.content and "outlink: /x?a=1&b=2" in row.content and "source-x-own: yes" in row.content


def test_encoded_bodies_and_other_types(spark):
    page = "<title>T</title><p>" + "word " * 5000 + "é</p>"
    raw = page.encode()
    chunked = b"".join(b"%x;x=1\r\n%s\r\n" % (len(raw[i : i + 999]), raw[i : i + 999]) for i in range(0, len(raw), 999)) + b"0\r\n\r\n"
    squeezed = gzip.compress(raw)
    text = warc.page_text(page)
    cases = [
        (b"Content-Encoding: gzip", squeezed, text), (b"Content-Encoding: gzip", raw, text),  # some crawlers undo it and keep the header
        (b"Content-Encoding: deflate", zlib.compress(raw), text), (b"Content-Encoding: deflate", zlib.compress(raw)[2:-4], text),
        (b"Transfer-Encoding: chunked", chunked, text), (b"Transfer-Encoding: chunked", raw, text), (b"Transfer-Encoding: chunked", b"0\r\n\r\n", ""),
        (b"Transfer-Encoding: chunked\r\nContent-Encoding: gzip", b"%x\r\n%s\r\n0\r\n\r\n" % (len(squeezed), squeezed), text),
        (b"Content-Type: text/plain", b"1 < 2 > 0\n", "1 < 2 > 0\n"), (b"Content-Type: image/png", b"\x89PNG", None), (b"Content-Encoding: other", b"?", None),
    ]
    records = [warc.format_record("response", [("WARC-Record-ID", str(i))], b"HTTP/1.1 200 OK\r\n" + head + b"\r\n\r\n" + body) for i, (head, body, _) in enumerate(cases)]
    whole = spark.createDataFrame([(gzip.compress(b"".join(records)),)], "content binary")
    got = warc.derivatives(whole).collect()
    assert sorted(int(r.refers_to) for r in got if r.warc_type == "metadata") == list(range(len(cases)))
    assert {int(r.refers_to): r.content for r in got if r.warc_type == "conversion"} == {i: want for i, (*_, want) in enumerate(cases) if want is not None}


def test_records_come_whole_from_pieces_of_any_length():
    blocks = [random.Random(n).randbytes(n) + b"WARC/" for n in (0, 1, 700, 3)]
    data = b"junk" + b"".join(warc.format_record("resource", [], b) for b in blocks) + b"WARC/1.1\r\nContent-Length: 999999\r\n\r\n" + warc.format_record("resource", [], b"last")
    for size in (1, 7, 64, len(data)):
        assert [b for _, b in warc.parse_records(data[i : i + size] for i in range(0, len(data), size))] == [*blocks, b"last"]


def test_unpacking_takes_time_in_proportion_to_the_file():
    def steps(n: int) -> float:
        data = b"".join(gzip.compress(b"x" * 50) for _ in range(n))
        start = time.process_time()
        assert sum(map(len, warc.unpack(data))) == 50 * n
        return time.process_time() - start

    steps(1000)
    assert steps(80_000) < 16 * steps(10_000)
