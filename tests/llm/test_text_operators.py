"""Text operators against plain versions, round trips and odd rows that the tests make up."""

from __future__ import annotations

import json
import os
import random
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from puckframe.llm import byte_bpe, credentials, host_paths, interpolated_lm, prefix_join, quality_rules, shards, surrogates, template_leaks, token_blocks, words

# Invented texts: empty, null, short, repeated, very long words, text without spaces.
ODD = [None, "", " \n ", "one", "one two", "one two three four five", "ONE two three four five", "x" * 2000, "a\tb\x0bc d e f\r\ng", "é ß 中文 test's  <|endoftext|> 12"]


def _prose(seed: int, size: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(("lake", "river", "stone", "cloud", "green", "walks", "over", "under", "seven", "quiet")) + draw.choice("abcdefghij") for _ in range(size)) + "."


@pytest.fixture(scope="module")
def docs(spark):
    base = _prose(1, 120).split()
    near = [" ".join(base[:k] + ["changed"] + base[k + 1 :]) for k in (10, 60, 61, 110)]
    texts = ODD + [" ".join(base), " ".join(base)] + near + [_prose(s, 80 + s) for s in range(2, 40)]
    rows = [(i, t, "en", None if i % 7 == 0 else f"s{i % 2}", len(t or ""), "extra") for i, t in enumerate(texts)]
    path = "doc_id long, text string, lang string, source string, n_chars long, n_words string"
    return spark.createDataFrame(rows, path).coalesce(2)


@pytest.fixture(scope="module")
def texts(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


def test_words_match_a_plain_split():
    hashes, first = words.hashed_words(__import__("pyarrow").array(ODD))
    plain = [(t or "").encode().lower().split() for t in ODD]
    assert np.diff(first).tolist() == [len(w) for w in plain]
    flat = [w for own in plain for w in own]
    assert len(set(zip(flat, hashes.tolist()))) == len(set(flat)) == len(set(hashes.tolist()))


def test_prefix_join_holds_few_words_at_a_time(monkeypatch):
    sizes, find = [], prefix_join.hashed_words
    monkeypatch.setattr(prefix_join, "TaskContext", type("Task", (), {"get": classmethod(lambda cls: cls()), "partitionId": lambda self: 3}))
    monkeypatch.setattr(prefix_join, "SLICE_BYTES", 5000)
    monkeypatch.setattr(prefix_join, "CHUNK_WORDS", 1000)
    monkeypatch.setattr(prefix_join, "hashed_words", lambda texts: sizes.append(len(texts)) or find(texts))
    pa = __import__("pyarrow")
    batch = pa.RecordBatch.from_arrays([pa.array(range(100)), pa.array([_prose(i, 100) for i in range(100)])], ["doc_id", "text"])
    dealt = [r for part in prefix_join._dealer(5, 4)([batch]) for r in part.to_pylist()]
    about = [np.frombuffer(r["about"], prefix_join._ABOUT)["doc_id"].tolist() for r in dealt if r["about"]]
    assert max(sizes) < 12 and len(about) > 5 and sum(about, []) == list(range(100))


@pytest.mark.parametrize("block_sets", [1000, 2])
def test_prefix_join_matches_all_pairs(docs, texts, monkeypatch, block_sets):
    monkeypatch.setattr(prefix_join, "BLOCK_SETS", block_sets)
    sets = {}
    for i, text in texts.items():
        w = text.encode().lower().split()
        sets[i] = {tuple(w[k : k + 5]) for k in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} if w else set()
    lowest = {i: i for i in sets}
    links = [(a, b) for a, b in combinations(sets, 2) if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    degree = Counter(i for link in links for i in link)
    for _ in sets:
        for a, b in links:
            lowest[a] = lowest[b] = min(lowest[a], lowest[b])
    found = {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in prefix_join.linked_documents(docs).collect()}
    assert len(links) > 5
    assert found == {i: (len(sets[i]), lowest[i], degree[i]) for i in sets}


@pytest.fixture(scope="module")
def tokenizers():
    return pytest.importorskip("tokenizers")


def test_byte_bpe_matches_the_library(docs, texts, tokenizers):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = tokenizers.Tokenizer.from_file(path)
    for row in byte_bpe.encode_documents(docs, path).collect():
        assert row.token_ids == library.encode(texts[row.doc_id], add_special_tokens=False).ids
        assert row.decoded == texts[row.doc_id]


def test_repeated_letters_merge_from_the_left():
    vocab = {c: i for i, c in enumerate(byte_bpe._byte_letters())} | {"aa": 256, "aaa": 257}
    bpe = byte_bpe.ByteBpe(json.dumps({"added_tokens": [], "model": {"vocab": vocab, "merges": ["a a", "aa a"]}}))
    assert [np.frombuffer(x, "<u4").tolist() for x in bpe.merge([b"aaaaa", b"b", b"aaa"])] == [[256, 257], [vocab["b"]], [257]]


def test_token_files_round_trip(spark, docs, texts, tokenizers, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = tokenizers.Tokenizer.from_file(path)
    files = token_blocks.write_id_files(docs, str(tmp_path / "ids"), path)
    found = {r.doc_id: r for r in token_blocks.read_id_files(spark, str(tmp_path / "ids"), files).collect()}
    start = 0
    for i in sorted(texts):
        ids = [*library.encode(texts[i], add_special_tokens=False).ids, 1]
        assert (found[i].start, found[i].token_ids) == (start, ids)
        assert found[i].ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


@pytest.mark.parametrize("size", [0, 1, 1023, 1024, 5000])
def test_blocks_keep_outliers(size):
    ids = np.random.default_rng(size).integers(0, 50_000, size)
    ids[::97] = 2**32 - 1
    stored = token_blocks.IdFile(token_blocks.packed_file(np.array([7]), np.array([size]), ids))
    assert (stored.ids() == ids).all()
    assert (stored.ids(size // 3, size // 2) == ids[size // 3 : size // 2]).all()


def test_quality_counts_and_verdict(docs, texts):
    for row in quality_rules.judged(docs).select("doc.doc_id", "counts.*", "base_failed", "kept").collect():
        w = texts[row.doc_id].encode().split()
        windows = list(zip(w, w[1:], w[2:]))
        often = Counter(windows)
        repeated = {k + j for k, x in enumerate(windows) if often[x] > 1 for j in range(3)}
        assert (row.n_words, row.n_repeat_words) == (len(w), len(repeated))
        assert row.base_failed == (len(w) < 50 or 100 * len(repeated) > 50 * len(w))
        assert row.kept == (not row.base_failed)  # the made-up prose is all of one kind


def test_quality_drops_symbols_only(spark, docs):
    junk = spark.createDataFrame([(999, " ".join(f"w{i}###" for i in range(80)), "en", "s1", 0, "")], docs.schema)
    kept = quality_rules.keep_good(docs.union(junk))
    assert kept.columns == docs.columns
    assert 999 not in {r.doc_id for r in kept.collect()}


def test_quality_drops_symbols_that_fill_a_source(spark, docs):
    # Made-up junk: 40 % of the documents of the largest source.
    rows = [(i, _prose(i, 80), "en", f"s{i % 4}", 0, "") for i in range(480)]
    rows += [(1000 + i, _prose(i, 80) if i % 5 > 1 else " ".join(f"w{k}###" for k in range(80)), "en", "hot", 0, "") for i in range(1000)]
    kept = {r.doc_id for r in quality_rules.keep_good(spark.createDataFrame(rows, docs.schema)).select("doc_id").collect()}
    assert kept == {r[0] for r in rows if "#" not in r[1]}


def test_leaks_with_new_values(spark):
    # Made-up questions; the third document replaces a name in one of two places, the sixth makes two numbers equal.
    item = "A farmer called Miller has 12 cows and sells 5 of them, so how many cows does Miller keep after the sale of these animals?"
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, "too short")], "item_id long, text string")
    rows = [(1, f"Some words before. {item} And after."), (2, item.replace("Miller", "Baker").replace("12", "30")), (3, item.replace("Miller has", "Baker has")), (4, None), (5, _prose(3, 60)), (6, item.replace("12", "8").replace("5", "8"))]
    found = template_leaks.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.changed_values) for r in found} == {(1, 1, 0), (2, 1, 2), (3, 1, 1), (6, 1, 2)}


def test_every_text_of_a_benchmark_is_searched(spark):
    # Made-up questions: two texts under one id, two without an id, a short one, and one of numbers.
    long = [_prose(s, 12) for s in (50, 51, 52)]
    items = [(1, long[0]), (1, long[1]), (None, long[2]), (None, "Name this  river"), (2, "12 30 42 17 9\n11 5 8"), (3, ""), (4, None)]
    benchmark = spark.createDataFrame(items + items[:1], "item_id long, text string")
    texts = [f"Before. {long[0]} After.", long[1], long[2], "A quiz\n name this river \nand more", "We name this river daily", "Sums:\n12 30 42  17 9\n\n 11 5 8", "12 30 42 17 9\n11 5 7", "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = template_leaks.find_leaks(docs.unionByName(docs), benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.covered_pct) for r in found) == [(0, 1, 100), (1, 1, 100), (2, None, 100), (3, None, 100), (5, 2, 100)]
    assert template_leaks.find_leaks(docs.limit(0), benchmark).isEmpty() and template_leaks.find_leaks(docs, benchmark.limit(0)).isEmpty()


def test_leaks_with_new_names_that_begin_sentences(spark):
    # Made-up question.
    item = "Miller has 12 cows on the farm. Miller sells five of them at the market. Miller then buys two more. How many cows are on the farm now?"
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    rows = [(1, item.replace("Miller", "Baker")), (2, item.replace(". How", ", how"))]
    found = template_leaks.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    assert {(r.doc_id, r.covered_pct) for r in found} == {(1, 100), (2, 100)}


def test_templates_keep_one_entry_for_each_word(spark):
    texts = ["He paid $12,000 - to Anna  Smith. Then (5 km, on) foot", " \t--- a\n12. Next ", "", None]
    rows = template_leaks._templates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "doc_id").collect()
    assert all(len(r.words or []) == len(r.plain or []) for r in rows)
    named = [r.plain for r in rows if r.plain and r.plain[0] == "<name>"]
    assert named == ["<name> paid <number> # to <name> <name> <name> <number> <unit> on foot".split()]
    rows = sorted((r for r in rows if r.plain not in named and r.plain != ["#", "a", "<number>", "<name>"]), key=lambda r: r.doc_id)
    assert rows[0].plain == "he paid <number> # to <name> <name> then <number> <unit> on foot".split()
    assert rows[1].plain == ["#", "a", "<number>", "next"] and rows[2].plain == [""] and rows[3].plain is None
    assert all(len(r.words or []) == len(r.plain or []) for r in rows)


def test_secrets_and_linked_parts(spark):
    # Made-up credentials.
    key = "Zx9Kq2Lm8Pw4Tr6Vb1"
    assert [s[0] for s in credentials.secret_spans(f"login: bob\npw {key}\nhost: db.example.com")] == ["linked_id", "linked_secret", "linked_endpoint"]
    for secret in (key, key.lower(), key.upper()):
        text = f"POSTGRES_USER=app1\nDB_HOST=db.example.com\nDB_PASS={secret}"
        assert [(kind, text[a:b]) for kind, a, b in credentials.secret_spans(text)] == [("linked_id", "app1"), ("linked_endpoint", "db.example.com"), ("linked_secret", f"DB_PASS={secret}")]
        assert [s[0] for s in credentials.secret_spans(f"MAIL_LOGIN=bob {secret}")] == ["linked_id", "linked_secret"]
        assert credentials.secret_spans(f"only {secret} here") == []
    assert credentials.secret_spans("https://a.example.com/x?id=zx9kq2lm8pw4tr6vb1 https://b.example.com/2024-how-to-cook-well") == []
    assert credentials.secret_spans(f"login: bob\n\n{key}") == []
    assert credentials.secret_spans("token=abc secret: 'abcdef'")[0][1:] == (10, 25)
    docs = spark.createDataFrame([(1, 'a token = "abcdef123" b', 5), (2, None, 0)], "doc_id long, text string, n_chars long")
    assert [tuple(r) for r in credentials.mask_secrets(docs).orderBy("doc_id").collect()] == [(1, 'a [ASSIGN]" b', 13), (2, None, None)]


def test_surrogates_are_distinct_and_consistent(spark):
    # Made-up personal data.
    rows = [(1, "Call +1 (200) 555-1000 or +1 200 555 1000, ann@mail.example.com"), (2, "ANN@mail.example.com at 10.20.30.40"), (3, "nothing here"), (4, None), (5, "Frau Anna Beispiel, Mr. Paul Example")]
    rows += [(10 + i, f"host 192.168.{i}.7") for i in range(60)]
    found = {r.doc_id: r for r in surrogates.replace_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), "key").collect()}
    assert len(found) == len(rows) and found[3].text == "nothing here" and found[4].text is None
    first, second = (x.strip() for x in found[1].text[5:].split(",")[0].split(" or "))
    assert [c for c in first if c.isdigit()] == [c for c in second if c.isdigit()] and "200" not in first[:8]
    assert found[1].text.split(", ")[1] == found[2].text.split(" at ")[0]
    assert len({found[10 + i].text for i in range(60)}) == 60
    assert found[5].text.startswith("Frau ") and "Beispiel" not in found[5].text


def test_surrogates_follow_a_person_through_the_document(spark):
    # Made-up persons and numbers.
    text = "Mr John Smith met Mrs Anna Jones. John Smith smiled, and Smith's friend Jones left. Mr. Smith stayed. Smithson too."
    numbers = ["(555) 010-1234", "555-010-1234", "020 7946 0958", "01 23 45 67 89", "0171/1234567"]
    rows = [(1, text), (2, "Smith and Jones alone"), (3, "On 01/02/2024 or 2024-01-02: 1 000 000"), *((10 + i, f"Call {n} now") for i, n in enumerate(numbers))]
    found = {r.doc_id: r.text for r in surrogates.replace_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), "key").collect()}
    words = found[1].split()
    first, last, other = words[1], words[2], words[6].rstrip(".")
    assert found[1] == f"Mr {first} {last} met Mrs {words[5]} {other}. {first} {last} smiled, and {last}'s friend {other} left. Mr. {last} stayed. Smithson too."
    assert len({first, last, other, words[5], "John", "Smith", "Anna", "Jones"}) == 8
    assert (found[2], found[3]) == (rows[1][1], rows[2][1])
    shape = lambda x: "".join("0" if c.isdigit() else c for c in x)
    for i, n in enumerate(numbers):
        assert n not in found[10 + i] and shape(found[10 + i]) == shape(f"Call {n} now")
    assert [c for c in found[10] if c.isdigit()] == [c for c in found[11] if c.isdigit()]


def test_names_never_run_out(spark):
    # Made-up names.
    people = spark.range(6000).selectExpr("'last' AS kind", "translate(cast(id AS string), '0123456789', 'абвгдежзик') AS plain")
    drawn = [r.drawn for r in surrogates.draw_surrogates(people, "key").collect()]
    assert len(drawn) == len(set(drawn)) == 6000


def test_pages(spark):
    page = '<html><body><nav><a>Menu</a></nav><div class="post p{}"><h1>Title &amp; more</h1><p>First  block<br>here.<p>Second <b>block</b></div><div class="comments">Nice!</div><footer>End</footer></body></html>'
    rows = [(i, "http://a.example.com/x", page.format(i)) for i in range(5)] + [(9, None, None), (10, "x", "")]
    found = {r.page_id: r.text for r in host_paths.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: "Title & more First block here. Second block" for i in range(5)} | {9: "", 10: ""}


@pytest.mark.parametrize("stories", [True, False])
def test_hosts_built_from_divs_agree_on_the_article(spark, stories):
    # Made-up pages: a site bar that all share, the article, and a box with links to other stories.
    page = '<body><div class="top">The Daily Lake</div><div class="wrap"><div class="text"><h1>Title {0}</h1><p>Lead <span class="ad">Buy <span>now</span></span>{0}.</p><p class="advert">Buy a boat</p><div class="part"><p>{1} <math><mi>x</mi><annotation>tex</annotation></math></p></div></div>{2}</div></body>'
    box = '<div class="latest"><p><a href="/{0}">Another story, number {0}</a></p><p><a href="/x">One more</a></p></div>'
    texts = {i: _prose(100 + i, 30) for i in range(8)}
    rows = [(i, f"http://h.example.com/{i}", page.format(i, text, box.format(i) if stories else "")) for i, text in texts.items()]
    found = host_paths.extract_pages(spark.createDataFrame(rows + rows[:1], "page_id long, url string, html string")).collect()
    assert {(r.page_id, r.text) for r in found} == {(i, f"Title {i} Lead {i}. {text} x") for i, text in texts.items()} and len(found) == 9
    assert host_paths.extract_pages(spark.createDataFrame([], "page_id long, url string, html string")).isEmpty()


def test_pages_keep_title_and_lead():
    page = "<body><article><h1>Title</h1><p>A lead.</p><div class=content><p>{}</p></div></article></body>"
    text = _prose(4, 40)
    own = host_paths.own_container(host_paths.text_blocks(page.format(text)))
    assert host_paths.main_text(page.format(text), [own]) == f"Title A lead. {text}"
    assert host_paths.main_text(f"<body><div><h1>Title</h1><div><p>{text}</div></div></body>", []) == f"Title {text}"
    # A small box under the host's path is not the article.
    assert text in host_paths.main_text(f"<body><article>Box</article><div><p>{text}</div></body>", [own])


@pytest.mark.parametrize("wrapper", ['<div class="content-sidebar-wrap"><main>{}</main></div>', '<div class="has-sidebar"><div>{}</div><div class="sidebar">Links</div></div>', "<form>{}</form>", '<main><section class="no-header">{}</section></main>'])
def test_pages_inside_wrappers_that_look_like_boilerplate(wrapper):
    text = _prose(5, 40)
    assert host_paths.main_text(f"<body><nav>Menu</nav>{wrapper.format(text)}<footer>End</footer></body>", []) == text


def test_pages_leave_out_long_boilerplate():
    text = _prose(6, 40)
    assert host_paths.main_text(f'<body><div class="ad">{text}</div><article>Short</article></body>', []) == "Short"
    assert host_paths.main_text(f'<body><div>Short</div><div class="comments"><article>{text}</article></div></body>', []) == "Short"


def test_shards_are_level_and_gapless(docs, texts):
    rows = shards.sharded_documents(docs, shards=4).collect()
    assert len(rows) == len(texts)
    sizes = Counter()
    for r in rows:
        assert (r.size, r.text_crc32) == (len(texts[r.doc_id].encode()) + 1, zlib.crc32(texts[r.doc_id].encode()))
        sizes[r.shard] += r.size
    assert max(sizes.values()) - min(sizes.values()) < 0.05 * sum(sizes.values()) / 4
    for shard in sizes:
        own = sorted(r.slot for r in rows if r.shard == shard)
        assert own == list(range(len(own)))


def test_language_model(docs, texts):
    counts = Counter()
    tokens = {i: [*t.encode().lower().split(), None] for i, t in texts.items()}
    for i, own in tokens.items():
        if not interpolated_lm.is_held_out(i):
            counts.update(own)
    total, kinds = sum(counts.values()), len(counts)
    rows = interpolated_lm.score_texts(docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        base = sum(np.log10((counts[t] + 1) / (total + kinds + 1)) for t in tokens[r.doc_id])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens[r.doc_id]), sum(counts[t] > 0 for t in tokens[r.doc_id]), total)
        assert r.base_score == pytest.approx(base) and np.isfinite(r.score)


@pytest.mark.parametrize("operator", [prefix_join.linked_documents, credentials.find_secrets, shards.sharded_documents, interpolated_lm.score_texts, quality_rules.keep_good])
def test_empty_tables(docs, operator):
    assert operator(docs.limit(0)).collect() == []


def test_linked_secrets_of_any_length_and_distance_in_a_scope():
    # Made-up credentials.
    draw = random.Random(8)
    key = "".join(draw.choice("abcdefghjkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ23456789") for _ in range(400))
    far = "user=somebody\n" + "plain words " * 200 + key
    assert ("linked_secret", len(far) - 400, len(far)) in credentials.secret_spans(far)
    apart = far.replace("plain words", "plain\n\nwords", 1)
    assert not [x for x in credentials.secret_spans(apart) if x[0] == "linked_secret"]


@pytest.mark.parametrize("copies", [11, 40])
def test_equal_texts_always_share_a_shard(spark, copies):
    # One text holds 0.7 or 2.5 fair shares of 16.
    rows = [(i, "x" * 999) for i in range(copies)] + [(100 + i, _prose(i, 20)) for i in range(1500)]
    found = shards.sharded_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == len(rows) and len({r.shard for r in found if r.doc_id < 100}) == 1
    sizes = Counter()
    for r in found:
        sizes[r.shard] += r["size"]
    others = [n for s, n in sizes.items() if copies == 11 or s != max(sizes, key=sizes.get)]
    assert len(sizes) == 16 and max(others) - min(others) < 0.02 * max(others)
