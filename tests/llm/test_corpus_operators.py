"""Corpus operators against plain Python versions on small made-up rows, odd ones included."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

import corpus_pipeline
from viewpulse.llm import (
    decontamination, html_text, line_dedup, mixing, quality_rules, similarity_join, substring_dedup, token_counts, warc,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def _documents(seed=3, n=60):
    """Made-up texts: copies, near copies, shared passages, symbols, NULLs, blanks and repeated rows."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdeéß", k=rng.randint(2, 7))) for _ in range(400)]
    passage = rng.choices(vocabulary, k=60)
    texts = [None, "", " \n ", "two words", "x" * 5000, "| a | b | c |"]
    while len(texts) < n:
        own = rng.choices(vocabulary, k=rng.randint(15, 160))
        if rng.random() < 0.3 and len(texts) > 8:
            own = _words(rng.choice(texts[6:])) or own
            if rng.random() < 0.6:
                own = [w if rng.random() > 0.01 else "changed" for w in own]
        if rng.random() < 0.2:
            own = own[:20] + passage + own[20:]
        texts.append("\n".join(" ".join(own[i:i + 12]) for i in range(0, len(own), 12)))
    rows = [(i, t, "en", rng.choice(["a", "b", None]), None if t is None else len(t)) for i, t in enumerate(texts)]
    return [*rows, rows[9], (None, texts[10], None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_documents(), SCHEMA)


def test_quality_counts_match_plain_python(docs):
    for row in quality_rules.judge(docs).collect():
        found, windows = _words(row.text), defaultdict(list)
        for i in range(len(found) - 4):
            windows[tuple(found[i:i + 5])].append(i)
        repeated = {k for at in windows.values() if len(at) > 1 for i in at for k in range(i, i + 5)}
        lines = [x for x in (row.text or "").split("\n") if _words(x)]
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (
            len(found), sum(map(len, found)), len(lines) - len(set(lines)), len(repeated))
        assert row.base_failed == (len(found) < 10 or 100 * len(repeated) > 20 * len(found))
        assert not (row.kept and row.base_failed)


def test_a_host_of_junk_goes_as_a_whole(spark):
    good = " ".join(f"word{i}" for i in range(30))
    rows = [(i, good if i % 50 == 0 else "bad", "en", "junk", 0) for i in range(200)]
    rows += [(1000 + i, good if i else "bad", "en", "fine", 0) for i in range(200)]
    kept = quality_rules.judge(spark.createDataFrame(rows, SCHEMA)).filter("kept").groupBy("source").count().collect()
    assert [tuple(r) for r in kept] == [("fine", 199)]


def test_site_lines_go_and_others_stay(spark):
    rows = [(i, f"own {i}\n Menu \nend {i}", "en", "a" if i < 40 else None, 0) for i in range(60)]
    rows += [(100 + i, f"other {i}\nMenu" if i == 0 else f"other {i}", "en", "b", 0) for i in range(50)]
    out = {r.doc_id: r for r in line_dedup.drop_boilerplate(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert out[3].text == "own 3\nend 3" and out[50].text == "own 50\nend 50" and out[3].n_dropped == 1
    assert out[100].text == "other 0\nMenu"


def test_site_lines_go_on_small_hosts_too(spark):
    rows = [(100 * n + i, f"own {i}\nMenu" + "\nrare" * (i < 3), "en", f"host{n}", 0) for n in (1, 3, 9, 20, 30) for i in range(n)]
    out = {r.doc_id: r.text for r in line_dedup.drop_boilerplate(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [out[100 * n] for n in (1, 3, 9, 20, 30)] == ["own 0\nMenu\nrare", "own 0", "own 0", "own 0", "own 0\nrare"]


def test_repeated_passages_match_all_windows(docs):
    rows = [(substring_dedup.LAST if r.doc_id is None else r.doc_id, _words(r.text)) for r in docs.collect()]
    first = {}
    for doc, found in rows:
        for i in range(len(found) - 19):
            key = tuple(found[i:i + 20])
            first[key] = min(doc, first.get(key, doc))
    expected = Counter()
    for doc, found in rows:
        gone = {k for i in range(len(found) - 19) if first[tuple(found[i:i + 20])] < doc for k in range(i, i + 20)}
        expected[len(gone), " ".join(w for i, w in enumerate(found) if i not in gone)] += 1
    got = substring_dedup.drop_repeated_passages(docs, window=20).collect()
    assert Counter((r.n_removed, r.text) for r in got) == expected
    assert any(n for n, _ in expected)


@pytest.mark.parametrize("width, percent", [(3, 90), (5, 80)])
def test_similar_groups_match_all_pairs(docs, width, percent):
    sets = [(r.doc_id, frozenset(tuple(w[i:i + width]) for i in range(max(1, len(w) - width + 1))) if w else frozenset())
            for r in docs.collect() for w in [_words(r.text)] if r.doc_id is not None]
    group = {doc: doc for doc, _ in sets}
    for _ in sets:
        for a, x in sets:
            for b, y in sets:
                if x and y and 100 * len(x & y) >= percent * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    got = similarity_join.similar_groups(docs, by=similarity_join.Similarity(width, percent)).collect()
    assert Counter(tuple(r) for r in got if r.doc_id is not None) == Counter((d, len(s), group[d]) for d, s in sets)
    assert len(set(group.values())) < len(group)


def test_near_copies_of_book_length_are_linked(spark):
    book = [f"w{i}" for i in range(100_000)]
    rows = [(1, " ".join(book)), (2, " ".join([*book[:50_000], "changed", *book[50_001:]])), (3, " ".join(book[:50_000]))]
    got = similarity_join.similar_groups(spark.createDataFrame(rows, "doc_id long, text string"), by=similarity_join.Similarity(3, 90))
    assert {r.doc_id: r.component_id for r in got.collect()} == {1: 1, 2: 1, 3: 3}


def test_leaked_items_match_all_windows(spark, docs):
    lines = [_words(t) for _, t, *_ in _documents()]
    items = [(1, " ".join(lines[20][2:40])), (2, "TWO, words!"), (3, None), (4, "!!"), (5, " ".join(lines[30][:13])), (6, "not there at all")]
    plain = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = defaultdict(set)
    for key, text in items:
        found = plain(text)
        for i in range(max(1, len(found) - 12) if found else 0):
            windows[tuple(found[i:i + 13])].add(str(key))
    got = decontamination.find_contamination(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    for row in got:
        found, hit, ids = plain(row.text), set(), set()
        for window, keys in windows.items():
            for i in range(len(found) - len(window) + 1):
                if tuple(found[i:i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    ids |= keys
        assert (row.n_words, row.n_hit, row["items"]) == (len(found), len(hit), sorted(ids))
    assert sum(r.contaminated for r in got) > 2


def test_items_without_an_id_are_found(spark):
    items = spark.createDataFrame([(None, "one two three"), (None, "four five"), (7, "one two")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "one two three four five"), (2, "six")], "doc_id long, text string")
    got = {r.doc_id: (r.n_hit, r["items"], r.n_items, r.contaminated) for r in decontamination.find_contamination(docs, items).collect()}
    assert got == {1: (5, ["7", None], 2, True), 2: (0, [], 0, False)}


def test_a_document_at_the_limit_is_contaminated(spark):
    item = " ".join(f"item{i}" for i in range(7))
    rows = [(n, f"{item} " + " ".join(f"own{i}" for i in range(n - 7))) for n in (139, 140, 141)]
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    got = decontamination.find_contamination(spark.createDataFrame(rows, "doc_id long, text string"), items).collect()
    assert {r.n_words: r.contaminated for r in got} == {139: True, 140: True, 141: False}


def test_token_counts_match_a_unigram_tokenizer():
    from tokenizers import Tokenizer, models, pre_tokenizers

    rng = random.Random(5)
    scores = {c: -rng.randint(6, 9) / 1 for c in "▁abcd"}
    scores |= {"".join(rng.choices("abcd", k=rng.randint(2, 4))): -float(rng.randint(3, 9)) for _ in range(60)} | {"▁ab": -2.0}
    scores |= {"▁▁": -7.0, "▁▁▁▁": -6.0, "▁▁▁▁▁▁▁▁": -5.0}
    lowest = min(scores.values())
    pieces = [("<unk>", lowest), *((f"<0x{b:02X}>", lowest) for b in range(256)), *scores.items()]
    known = Tokenizer(models.Unigram(pieces, 0, True))
    known.pre_tokenizer = pre_tokenizers.Metaspace(replacement="▁", prepend_scheme="always", split=False)
    counter = token_counts.PieceCounter(scores)
    texts = ["", " ", "  a", "ab\n\ncd é😀 x", "a\n    ab\n         cd  ", *(" ".join(rng.choices(["", "ab", "c\n"], k=40)) for _ in range(50)), *("".join(rng.choices("abcd \né", k=rng.randint(1, 80))) for _ in range(300))]
    assert [counter.text(t) for t in texts] == [len(known.encode(t, add_special_tokens=False).ids) for t in texts]
    assert counter.text(None) == 0


def test_mix_meets_its_targets(docs):
    rows = mixing.mix(docs).collect()
    again = mixing.mix(docs.repartition(3)).collect()
    key = lambda r: (str(r.doc_id), str(r.source), r.copies)
    assert sorted(map(key, rows)) == sorted(map(key, again))
    for source in ("a", "b", None):
        own = [r for r in rows if r.source == source]
        assert all(r.taken <= 2 * r.size and r.source_size == sum(x.size for x in own) for r in own)
        assert abs(sum(r.taken for r in own) - own[0].target) <= max(r.size for r in own)
    assert sum({r.source: r.target for r in rows}.values()) == pytest.approx(1.5 * sum(r.size for r in rows))


def test_archives_round_trip(spark, scratch_dir):
    pages = [(3, "http://a/", "<p>é</p>"), (1, "http://b/", "<p>é</p>"), (2, None, None), (5, "u", ""), (None, "x", "last"), (7, "u", "z" * 300_000)]
    folder = f"{scratch_dir}/archives-{random.random()}"
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), folder)
    got = {r.record_key: r for r in warc.read_archives(spark, folder).collect()}
    assert len(got) == len(pages)
    assert (got["3"].record_type, got["3"].refers_to_key, got["3"].payload_bytes) == ("revisit", "1", 9)
    assert (got["5"].record_type, got["5"].refers_to_key) == ("revisit", "2")
    assert bytes(got["7"].payload) == b"z" * 300_000 and got[None].url == "x"
    assert got["2"].payload_digest == "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"


def test_shuffled_pages_keep_every_content(spark, scratch_dir):
    pages = [(i // 2 if i < 40 else i, f"http://a/{i}", f"<p>{i % 500}</p>") for i in range(2000)] + [(7, "again", "<p>14</p>")] * 3
    folder = f"{scratch_dir}/archives-{random.random()}"
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(7), folder, archive_bytes=3000)
    got = warc.read_archives(spark, folder).collect()
    assert Counter((r.record_key, r.url) for r in got) == Counter((str(k), u) for k, u, _ in pages)
    first = {}
    for k, _, html in pages:
        first[html] = min(k, first.get(html, k))
    responses = {bytes(r.payload).decode(): int(r.record_key) for r in got if r.record_type == "response"}
    assert responses == first and sum(r.record_type == "response" for r in got) == 500
    known = {warc.payload_digest(html.encode()): str(k) for html, k in first.items()}
    assert all(r.refers_to_key == known[r.payload_digest] for r in got if r.record_type == "revisit")


def test_archives_of_an_empty_table(spark, scratch_dir):
    folder = f"{scratch_dir}/archives-{random.random()}"
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), folder)
    assert warc.read_archives(spark, folder).count() == 0


def test_damaged_archives_are_refused():
    record = warc.response_record(1, "u", b"text", "2026-01-01T00:00:00Z")
    archive = b"".join(warc.archive_frames(iter([record] * 3)))
    assert list(warc.archive_records(archive)) == [record] * 3
    with pytest.raises(warc.ArchiveError):
        list(warc.archive_records(archive[:-5]))
    with pytest.raises(warc.ArchiveError):
        warc.parse_record(record.replace(b"text", b"longer text"))


def test_article_text_without_the_rest_of_the_page(spark):
    def page(i, body):
        return (f"<html><body><header>Site</header><nav><a href=/>Home</a></nav><div class='cookie-notice'>Accept</div>"
                f"<div class=wrap><div class='post id{i}'>{body}<div class=comments><p>Nice</div></div></div><footer>(c)</footer>")
    rows = [(i, f"http://s.example/{i}", page(i, f"<h1>T{i} &amp; co</h1><p>One <b>t</b>wo\n {i}<p>More text {i}<script>x='</p>'</script>")) for i in range(8)]
    rows += [(20, None, None), (21, "no url", "<p>plain &lt; text"), (22, "http://s.example/x", "")]
    got = {r.page_id: r.text for r in html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[4] == "T4 & co\nOne two 4\nMore text 4"
    assert (got[20], got[21], got[22]) == ("", "plain < text", "")


def test_title_and_lead_beside_the_text_stay():
    pages = [f"<body><nav>Menu</nav><div class=wrap><div class=title>Title {i}</div><div class=lead>Lead {i}</div>"
             f"<div class=text>{f'<p>long text {i}</p>' * 50}</div></div><footer>(c)</footer>" for i in range(3)]
    root = html_text.article_path(html_text.merged(*map(html_text.page_wrapper, pages[:2])))
    assert root == ("html", "body", "div.wrap")
    assert html_text.article_text(pages[2], root).split("\n")[:2] == ["Title 2", "Lead 2"]


def test_text_after_deep_nesting_stays():
    page = f"<body><div><article><p>first</p>{'<div>' * 250}deep{'</div>' * 250}<p>last</p></article></div><p>outside</p>"
    assert html_text.article_text(page, ("html", "body", "div", "article")) == "first\ndeep\nlast"


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    items = spark.createDataFrame([], "item_id long, text string")
    results = [quality_rules.judge(none), line_dedup.drop_boilerplate(none), substring_dedup.drop_repeated_passages(none),
               similarity_join.one_per_group(none), decontamination.find_contamination(none, items), mixing.mix(none)]
    assert [x.count() for x in results] == [0] * len(results)


def test_pipeline_keeps_the_documents_columns(spark, docs, data_dir):
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, f"{data_dir}/sf0.001")
        assert out.columns == docs.columns and 0 < out.count() <= docs.count(), name
