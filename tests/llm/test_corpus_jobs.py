"""Corpus jobs against brute force on small invented texts, odd rows included."""

from __future__ import annotations

import itertools
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from storelens.llm import (
    decontamination, language, main_text, near_duplicates, packing, repeated_passages, repetition, sharding, token_files,
    url_rules,
)

SPLIT = re.compile("[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_words string"


def _words(text):
    return SPLIT.findall(text or "")


@pytest.fixture(scope="module")
def rows():
    """Invented texts: random words with copies, near copies, shared passages, nulls and one huge word."""
    pick = random.Random(5)
    vocabulary = ["".join(pick.choices("abcdeéß", k=pick.randint(1, 9))) for _ in range(900)]
    text = lambda n: " ".join(pick.choices(vocabulary, k=n))
    passage, base = text(40), text(120).split(" ")
    texts = [text(80) + "\n" + passage, passage.upper() + " " + text(60), passage, "", None, " \n\t", "one two", "x" * 5000,
             text(30) + " " + passage + " " + text(9), text(3000)]
    texts += [" ".join(w if pick.random() > 0.02 else "new" for w in base) for _ in range(8)]
    texts += [texts[0], texts[9], "a b " * 40]
    return [(i * 3, t, "de" if i % 2 else "en", None if i % 3 else "hot", "kept") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("name,drops_space", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)])
def test_token_files_hold_the_tokenizers_ids(spark, docs, none, rows, name, drops_space):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    whole = Tokenizer.from_file(path)
    added = [token.content for token in whole.get_added_tokens_decoder().values()]
    rows = [*rows, (9000, "a " + " b".join(added) + " end", "en", None, None)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    files = token_files.write_token_files(docs, path, 1, drops_space)
    got, start = {r.doc_id: r for r in token_files.read_token_files(files).collect()}, 0
    for doc_id, text, *_ in rows:
        ids = np.array(whole.encode(text or "", add_special_tokens=False).ids + [1], dtype="<u4")
        assert tuple(got[doc_id])[1:] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert token_files.read_token_files(token_files.write_token_files(none, path, 1, drops_space)).count() == 0


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 32])
def test_packed_ids_come_back(bits):
    ids = np.random.default_rng(1).integers(0, 1 << bits, 999, dtype=np.uint64).astype(np.uint32)
    assert (token_files.unpack(token_files.pack(ids, bits), bits, len(ids)) == ids).all()


def test_shards_are_even_and_slots_gapless(spark, none):
    rows = [(i, "w" * (i * 7 % 400), None if i % 5 == 0 else "en", "hot" if i % 3 else str(i)) for i in range(4000)]
    placed = sharding.shard_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"), 7)
    shards = {}
    for r in placed.collect():
        shards.setdefault(r.shard, []).append(r)
    sizes = [sum(r["size"] for r in own) for own in shards.values()]
    assert len(shards) == 7 and max(sizes) < 1.02 * min(sizes)
    assert all(sorted(r.slot for r in own) == list(range(len(own))) for own in shards.values())
    assert sharding.shard_documents(none, 7).count() == 0


def test_copies_of_a_text_share_a_shard(spark):
    """Copies differ in source and language; only a text that outweighs a shard is parted."""
    rows = [(i, f"text {i % 2900} " + "w" * (i % 2900 % 300), str(i % 7), None if i % 3 else "en") for i in range(5000)]
    rows += [(5000 + i, "the same everywhere " * 9, str(i % 5), "de") for i in range(2500)]
    placed = sharding.shard_documents(spark.createDataFrame(rows, "doc_id long, text string, source string, lang string"), 7).collect()
    text, sizes, shards = {r[0]: r[1] for r in rows}, [0] * 7, {}
    for r in placed:
        sizes[r.shard] += r["size"]
        shards.setdefault(text[r.doc_id], set()).add(r.shard)
    assert len(placed) == len(rows) and max(sizes) < 1.02 * min(sizes)
    assert [t[:8] for t, own in shards.items() if len(own) > 1] == ["the same"]


@pytest.mark.parametrize("block_bytes", [repeated_passages.BLOCK_BYTES, 2_000])
def test_repeated_passages_are_cut_as_by_brute_force(docs, none, rows, monkeypatch, block_bytes):
    monkeypatch.setattr(repeated_passages, "BLOCK_BYTES", block_bytes)
    first = {}
    for doc_id, text, *_ in rows:
        words = _words(text)
        for i in range(len(words) - 12):
            first.setdefault(tuple(words[i:i + 13]), doc_id)
    cut = repeated_passages.remove_repeats(docs)
    assert cut.columns == ["doc_id", "text", "lang", "source", "n_words", "n_removed"]
    got = {r.doc_id: r for r in cut.collect()}
    for doc_id, text, *_ in rows:
        words, gone = _words(text), set()
        for i in range(len(words) - 12):
            if first[tuple(words[i:i + 13])] < doc_id:
                gone |= set(range(i, i + 13))
        r = got[doc_id]
        assert (r.n_words, r.n_removed, _words(r.text)) == (len(words), len(gone), [w for i, w in enumerate(words) if i not in gone])
        assert gone or r.text == text
    assert repeated_passages.remove_repeats(none).count() == 0


def test_near_duplicates_match_brute_force(docs, none, rows):
    sets = {}
    for doc_id, text, *_ in rows:
        words = _words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in sets}
    for _ in sets:  # enough rounds for any chain
        for a, b in itertools.combinations(sets, 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                root[a] = root[b] = min(root[a], root[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicates(docs).collect()}
    assert got == {i: (len(s), root[i]) for i, s in sets.items()}
    assert near_duplicates.near_duplicates(none).count() == 0


def test_leaks_are_found_and_clean_texts_left_alone(spark, docs, none, rows):
    words = _words(rows[9][1])
    items = [(1, " ".join(words[700:730]) + ".\n" + " ".join(words[730:740])), (2, "never seen words stand here. nor there"), (3, None), (4, "")]
    items = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.contained_items(docs, items).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(27, 1), (57, 1)}  # the text and its exact copy
    assert decontamination.contained_items(docs, items.limit(0)).count() == decontamination.contained_items(none, items).count() == 0


def test_leaks_are_found_wherever_they_stand():
    names = [f"{a}{b}" for a in "bcdfghklmn" for b in ("aro", "elu", "ino", "opa")]
    items = [f"Question: what is the {n}?\nIt is {n}x {n}y {n}z" for n in names]
    index = decontamination.ItemIndex(list(range(len(items))), items)
    texts = [" ".join(["filler"] * n + [items[7]] + ["filler"] * 90) for n in range(200)]
    found = {(text, item) for text, item, *_ in index.matches(pa.array(["other words", *texts]))}
    assert found == {(n + 1, 7) for n in range(200)}


def test_leaks_do_not_depend_on_how_items_are_split(spark, docs, rows, monkeypatch):
    words = _words(rows[9][1])
    items = [(i, " ".join(words[at:at + 30 + i]) + ".\n" + " ".join(words[at + 30 + i:at + 40 + i])) for i, at in enumerate(range(0, 2800, 200))]
    items = spark.createDataFrame([*items, (50, None), (None, "no such words")], "item_id long, text string")
    whole = sorted(decontamination.contained_items(docs, items).collect())
    assert {r.item_id for r in whole} == set(range(14))
    monkeypatch.setattr(decontamination, "MAX_INDEX_ITEMS", 4)
    assert len(list(decontamination._indexes(items))) == 4
    split = sorted(decontamination.contained_items(docs, items).collect())
    assert [r[:2] for r in split] == [r[:2] for r in whole]
    assert np.allclose([r[2:] for r in split], [r[2:] for r in whole])


def test_longest_url_rule_decides(spark):
    rules = [("allow", "org", "/"), ("block", "example.org", "/en/1"), ("block", "example.org", "/es/")]
    urls = {"http://A.Example.org/en/12?x=/es/": ("example.org/en/1", "block"), "https://example.org/en/2": ("org/", "allow"),
            "https://example.org": (None, "allow"), "x://badexample.org/es/": ("org/", "allow"), "example.org/es/": (None, "allow"),
            None: (None, "allow"), "x://example.com/": (None, "allow")}
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: (r.rule, r.verdict) for r in url_rules.judge_urls(pages, rules).collect()}
    assert list(urls.values()) == [got[i] for i in range(len(urls))]


def test_repetition_fails_repeated_texts_only(docs, none):
    got = {r.doc_id: r for r in repetition.judge_repetition(docs).collect()}
    assert got[27].kept and got[0].kept and not got[27].base_failed
    assert got[60].n_repeat_words == got[60].n_words == 80 and not got[60].kept  # "a b" forty times
    assert got[12].n_words == 0 and got[12].base_failed and not got[12].kept  # null
    assert repetition.judge_repetition(none).count() == 0


def test_main_text_leaves_out_the_rest():
    page = ('<head><title>T</title></head><body><nav><a href="x">Home</a></nav><div class="ad">Buy this long advert now, really do.</div>'
            '<article><h1>Head &amp; more</h1><p>Some <b>text</b>\n here,<br>and on.<p>Short.</p><div class="comments">Nice post!</div></article>'
            "<footer>&copy; us</footer><script>var a = '<p>no</p>'</script>")
    assert main_text.main_text(page) == "Head & more\nSome text here, and on.\nShort."
    assert main_text.main_text(None) == main_text.main_text("") == main_text.main_text("<p") == ""


@pytest.mark.parametrize("before,after", [
    ('<body class="has-sidebar">', ""), ('<body><div id="content-sidebar-wrap">', "</div>"), ('<body><form action="/">', "</form>")])
@pytest.mark.parametrize("part", ["<article>{}</article>", "<main>{}</main>", '<div id="content">{}</div>'])
def test_main_text_survives_a_wrapper_around_the_page(before, after, part):
    text = "The bridge was closed for repairs in spring and opened again before the first snow fell."
    page = (before + '<nav><a href="x">Home</a></nav>' + part.format(f"<p>{text}</p><div class='comments'>Nice post, I read it twice!</div>")
            + '<div class="sidebar">Other things that happened this week, all in one place.</div>' + after + "<footer>About us</footer></body>")
    assert main_text.main_text(page) == text


def test_main_text_of_a_form_page_without_named_parts():
    text = "The bridge was closed for repairs in spring and opened again before the first snow fell."
    assert main_text.main_text(f"<body><form><table><tr><td><p>{text}</table></form>") == text
    assert main_text.main_text(f"<body><p>{text}</p><p>{text}</p><form>{text}</form>") == f"{text}\n{text}"
    assert main_text.main_text(f"<body><p>{text}</p><p>{text}</p><aside><article>{text}</article></aside>") == f"{text}\n{text}"
    assert main_text.main_text(f"<body><div hidden><main>{text}</main></div>") == ""


LONG = "The bridge was closed for repairs in spring and opened again before the first snow fell, as the town had hoped."
MENU = "<nav><a href='a'>Home</a><p><a href='b'>All news of the week</a></nav>"
# Pages without a marked main part, and their text.
UNMARKED = [
    ("<p><a href='x'>Read more about it</a></p>".join([f"<p>{LONG}</p>"] * 3), "\n".join([LONG] * 3)),
    ("<h1>Old bridge</h1><p>It rains.</p><p>We stay in.</p>", "Old bridge\nIt rains.\nWe stay in."),
    ("<div><div><a href='a'>Home</a></div><div><a href='b'>News</a></div></div><div>" + LONG + "</div>", LONG),
    ("<div class='ad'>Buy this long advert now, really do.</div>", ""),
]


@pytest.mark.parametrize("learned", [True, False])
def test_main_text_of_pages_without_a_marked_part(spark, learned):
    """The classifier learns from other pages; with none to learn from, it uses what it starts with."""
    marked = [f"{MENU}<article><h1>Bridge {i}</h1><p>{LONG}</p><p>It rains.</p></article><footer>About us</footer>" for i in range(40)]
    pages = [MENU + page for page, _ in UNMARKED] + (marked if learned else []) + [None, ""]
    pages = spark.createDataFrame([(i, None, p) for i, p in enumerate(pages)], "page_id long, url string, html string")
    assert (main_text.learn_weights(pages) == main_text.PRIOR) is not learned
    got = {r.page_id: r.text for r in main_text.extract_main_text(pages).collect()}
    assert [got[i] for i in range(len(UNMARKED))] == [text for _, text in UNMARKED]
    assert len(got) == pages.count() and (not learned or got[10] == f"Bridge 6\n{LONG}\nIt rains.")
    assert main_text.extract_main_text(pages.limit(0)).count() == 0


def test_minimum_cut_is_the_cheapest_labelling():
    pick = random.Random(3)
    for _ in range(200):
        gain = [pick.randint(-9, 9) for _ in range(6)]
        edges = [(a, b, pick.randint(0, 6)) for a, b in itertools.combinations(range(6), 2)]
        cost = lambda kept: (sum(max(g, 0) if not k else max(-g, 0) for g, k in zip(gain, kept))
                             + sum(c for a, b, c in edges if kept[a] != kept[b]))
        assert cost(main_text.minimum_cut(gain, edges)) == min(map(cost, itertools.product([False, True], repeat=6)))


def test_packing_places_every_token_once(docs, none, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    got = packing.pack_documents(docs, path, 0).collect()
    by_doc, by_sequence = {}, {}
    for r in got:
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
    assert set(by_doc) == {r[0] for r in rows}
    for parts in by_doc.values():
        at = 0
        for r in sorted(parts, key=lambda r: r.start):
            assert r.start == at
            at += r.length
        assert at == parts[0].doc_tokens
    for parts in by_sequence.values():
        at = 0
        for r in sorted(parts, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= parts[0].context
    short = sum(sum(r.length for r in p) < p[0].context for p in by_sequence.values())
    assert short <= docs.rdd.getNumPartitions()
    assert packing.pack_documents(none, path, 0).count() == 0


def test_language_of_held_out_texts(spark, none):
    pick = random.Random(8)
    stems = {"en": ["the", "ing", "tion", "and"], "fr": ["eau", "oux", "les", "que"]}
    text = lambda lang: " ".join("".join(pick.choices(stems[lang], k=2)) for _ in range(40))
    rows = [(i, text(lang), lang) for i, lang in enumerate(["en", "fr"] * 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    filters = language.learn_filters(docs.where("doc_id < 80"))
    got = language.identify_language(docs.where("doc_id >= 80"), filters).collect()
    assert all(r.lang_pred == r.lang and 0.9 < r.score <= 1 for r in got)
    odd = spark.createDataFrame([(1, None, None), (2, "12 %", "en"), (3, "", "en")], docs.schema)
    assert {r.lang_pred for r in language.identify_language(odd, filters).collect()} == {language.UNKNOWN}
    assert language.keep_identified(none, language.learn_filters(none)).count() == 0


def test_rare_languages_are_learned_from_all_their_rows(spark):
    pick = random.Random(4)
    text = lambda letters: " ".join("".join(pick.choices(letters, k=6)) for _ in range(60))
    rows = [(text("abcde"), "en") for _ in range(900)] + [(text("vwxyz"), "fr") for _ in range(12)]
    docs = spark.createDataFrame(rows, "text string, lang string")
    whole = language.learn_filters(docs.where("lang = 'fr'"))
    bounded = language.learn_filters(docs, train_docs=12)
    assert bounded.languages == ["en", "fr"]
    assert ((bounded.table >> 1 & 1) == whole.table).all()


def test_more_languages_than_bits_in_a_slot():
    """Made-up languages, each with words of its own letters."""
    pick = random.Random(4)
    words = {f"l{i:03}": ["".join(pick.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(30)] for i in range(70)}
    filters = language.LanguageFilters.build({k: np.unique(language.grams(pa.array([" ".join(v)]))[0]) for k, v in words.items()})
    shares = filters.shares(pa.array([" ".join(v[:12]) for v in words.values()]))
    assert [filters.languages[i] for i in shares.argmax(axis=1)] == sorted(words)
