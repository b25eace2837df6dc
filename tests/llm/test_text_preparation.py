"""Each operator on small made-up rows, odd ones included, against direct computations."""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from vetrina.llm import (
    bpe_trie, decontamination, line_quality, main_text, personal_data, sharding, similar_texts, token_files, toxicity, web_archive)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string"
WORDS = [f"word{chr(97 + i % 26)}{i}" for i in range(400)]
PROSE = " ".join(WORDS[:120]) + "."


@pytest.fixture(scope="module")
def docs(spark):
    # Made-up texts: null, empty, blank, repeated rows, a repeated id, a near copy, signs and a very long text.
    texts = [None, "", " \n\t ", PROSE, PROSE, PROSE.replace("wordc2 ", "changed "), "short text", "é😀 <|endoftext|> ñ  x",
             " ".join(WORDS) * 200, None]
    rows = [(i if i < 9 else None, t, "en", "s", 1, "clashing") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3]], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json"])
def test_trie_encoding_equals_the_tokenizers_library(docs, no_docs, name):
    from tokenizers import Tokenizer

    definition = bpe_trie.tokenizer_file(name)
    library = Tokenizer.from_str(definition)
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    for row in bpe_trie.encode_documents(docs, definition).collect():
        ids = library.encode(texts[row["doc_id"]], add_special_tokens=False).ids
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids
        assert row["decoded"] == library.decode(ids, skip_special_tokens=False) == texts[row["doc_id"]]
    assert bpe_trie.encode_documents(no_docs, definition).count() == 0


def test_token_files_round_trip(spark, docs, no_docs, tmp_path):
    from tokenizers import Tokenizer

    definition = bpe_trie.tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_str(definition)
    token_files.write_token_files(docs, definition, 2, str(tmp_path / "ids"))
    stored = sorted(token_files.read_token_files(spark, str(tmp_path / "ids")).collect(), key=lambda r: r["start"])
    texts = [r["text"] or "" for r in docs.collect()]
    expected = sorted(library.encode(t, add_special_tokens=False).ids + [2] for t in texts)
    assert sorted(np.frombuffer(r["ids"], "<u4").tolist() for r in stored) == expected
    assert [r["doc_id"] for r in stored] == [None, 0, 1, 2, 3, 3, 4, 5, 6, 7, 8]
    assert [r["start"] for r in stored] == [0, *np.cumsum([len(r["ids"]) // 4 for r in stored])[:-1].tolist()]
    token_files.write_token_files(no_docs, definition, 2, str(tmp_path / "none"))
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_word_ids_of_unusual_signs_equal_the_tokenizers_library():
    from tokenizers import Tokenizer

    definition = bpe_trie.tokenizer_file("word_bpe_49k.json")
    # Made-up texts: every character of the first blocks beside letters, special tokens in both cases, and contractions.
    texts = [f"{chr(c)}A{chr(c)}'s 'LL {chr(c)}" for c in range(0x2100)] + ["ΑΣ <|ENDOFTEXT|> <|endoftext|>a", "('s don'T İ ŉ x² ‘q’ — €"]
    got = token_files.StretchEncoder(definition, np.dtype("<u4")).encode(texts)
    expected = Tokenizer.from_str(definition).encode_batch(texts, add_special_tokens=False)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in got] == [e.ids for e in expected]


def test_shards_are_level_and_gapless(spark, docs, no_docs):
    records = spark.range(3000).select(F.when(F.col("id") % 3 > 0, F.col("id")).alias("doc_id"), (F.col("id") % 90 + 1).alias("bytes"))
    rows = sharding.assign_shards(records, "doc_id", "bytes", 7).collect()
    totals = [sum(r["bytes"] for r in rows if r["shard"] == s) for s in range(7)]
    assert len(rows) == 3000 and max(totals) - min(totals) <= 2 * 90
    for shard in range(7):
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert sharding.assign_shards(no_docs, "doc_id", "n_chars", 7).count() == 0


def test_main_text_leaves_out_what_surrounds_the_article():
    page = ("<html><head><title>t</title></head><body><nav><a href=a>Home</a></nav><div class='ad'>Buy &amp; save</div><article>"
            "<h1>A  title</h1><p>First&nbsp;part<br>goes on.<p>Second &lt;part&gt;.<script>x('</p>')</script></article>"
            "<div id=comments><p>me too</p></div><footer>end</footer>")
    assert main_text.main_text(page) == "A title\n\nFirst part goes on.\n\nSecond <part>."
    assert main_text.main_text("") == "" and main_text.main_text("<div>" * 3000 + "deep") == "deep"


def test_main_text_of_unmarked_parts_is_chosen_by_density():
    links = "<div><ul>" + "".join(f"<li><a href=/{i}>Entry {i}</a></li>" for i in range(12)) + "</ul></div>"
    first, second = (f"<div><h2>{title}</h2>" + f"<p>{PROSE}</p>" * 3 + "</div>" for title in ("One", "Two"))
    page = f"<html><body><div>{links}</div><div>{first}<div>{links}</div>{second}</div><div>Accept this</div></body></html>"
    assert main_text.main_text(page).split("\n\n") == ["One", PROSE, PROSE, PROSE, "Two", PROSE, PROSE, PROSE]
    marked = f"<body><main>{links}{first}</main>{second}</body>"
    assert main_text.main_text(marked).split("\n\n") == ["One", PROSE, PROSE, PROSE]


@pytest.mark.parametrize("wrapper", ["div class='content has-sidebar'", "div id=menu-open", "form"])
@pytest.mark.parametrize("holder", ["article", "div"])
def test_wrappers_of_the_article_are_not_left_out(wrapper, holder):
    page = (f"<body><{wrapper}><{holder}><h1>Title</h1><p>{PROSE}</p><p>{PROSE}</p></{holder}><div class=sidebar><p>Aside</p></div>"
            f"</{wrapper.split()[0]}><div class=no-menu>Other</div></body>")
    assert main_text.main_text(page).split("\n\n") == ["Title", PROSE, PROSE]


COMMENTS = "<div id=comments>" + f"<p>{PROSE}</p>" * 9 + "</div>"
SOURCES = "<a href=/1>First source</a> <a href=/2>Second source</a> <a href=/3>Third source</a>"


@pytest.mark.parametrize("body, text", [
    (f"<article><h1>Title</h1><p>Short but whole.</p></article>{COMMENTS}", ["Title", "Short but whole."]),
    (f"<div><h1>Title</h1><p>Short but whole.</p></div>{COMMENTS}", ["Title", "Short but whole."]),
    (f"<article><p>{PROSE}</p><p>{SOURCES}</p></article>", [PROSE, "First source Second source Third source"]),
    (f"<article><p>{PROSE}</p><ul>{SOURCES.replace('<a', '<li><a')}</ul></article>", [PROSE, "First source", "Second source", "Third source"]),
    (f"<div><h1>Title</h1><p>{PROSE}</p><p>{SOURCES}</p></div>", ["Title", PROSE, "First source Second source Third source"]),
    (f"<div><h1>Title</h1><div>{PROSE}</div></div>", ["Title", PROSE]),
    (f"<div><h1>Title</h1><p>{PROSE}</p></div><form><label>Terms</label>{f'<p>{PROSE}</p>' * 5}<input></form>", ["Title", PROSE]),
    (f"<article><p>{PROSE}</p></article><form>{f'<p>{PROSE}</p>' * 5}<input></form>", [PROSE]),
])
def test_main_text_is_the_article_and_nothing_else(body, text):
    assert main_text.main_text(f"<html><body><nav>Menu</nav>{body}</body></html>").split("\n\n") == text


def test_main_text_of_null_pages_and_no_pages(spark):
    pages = spark.createDataFrame([(1, "u", None, "clashing"), (2, None, "<p>é😀", "clashing")], "page_id long, url string, html string, text string")
    got = main_text.extract_main_text(pages)
    assert sorted(map(tuple, got.collect())) == [(1, "u", "", 0), (2, None, "é😀", 2)]
    assert main_text.extract_main_text(pages.limit(0)).count() == 0


def test_archives_hold_each_payload_once(spark, tmp_path):
    # Made-up pages: copies, an empty and a null page, a repeated row, and a payload that looks like a record's end.
    pages = [(1, "u", "a"), (2, "u v", "a"), (3, None, None), (4, "w", ""), (5, "x", "b\r\n\r\nWARC/1.1\r\n\r\n"), (2, "u v", "a")]
    web_archive.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "w"))
    rows = web_archive.read_archives(spark, str(tmp_path / "w")).collect()
    assert sorted((r["page_id"], r["record_type"], r["refers_to"], r["payload_bytes"], r["payload"]) for r in rows if r["page_id"] > 2) == [
        (3, "revisit", 4, 0, None), (4, "response", None, 0, ""), (5, "response", None, 17, pages[4][2])]
    assert sorted((r["page_id"], r["record_type"], r["refers_to"]) for r in rows if r["page_id"] < 3) == [
        (1, "revisit", 2), (2, "response", None), (2, "revisit", 2)]


def test_archives_are_rolled_by_size_and_have_a_member_for_each_record(spark, tmp_path):
    random = np.random.default_rng(5)
    pages = [(i, "u", "".join(map(chr, random.integers(40, 120, 5_000 if i else 90_000)))) for i in range(20)]
    frame = spark.createDataFrame([*pages, (99, "v", pages[0][2])], "page_id long, url string, html string")
    web_archive.write_archives(frame, str(tmp_path / "w"), file_bytes=20_000)
    files = sorted((tmp_path / "w" / "responses").glob("*.warc.gz"))
    assert len(files) > 4 and sum(f.stat().st_size > 20_000 for f in files) == 1
    for file in files:
        data = file.read_bytes()
        while data:
            member = zlib.decompressobj(31)
            record = member.decompress(data)
            assert record.startswith(b"WARC/1.1\r\n") and record.endswith(b"\r\n\r\n") and record.count(b"WARC-Type") == 1
            data = member.unused_data
    rows = web_archive.read_archives(spark, str(tmp_path / "w")).collect()
    assert {r["page_id"]: r["payload"] for r in rows} == {i: html for i, _, html in pages[1:]} | {0: None, 99: pages[0][2]}
    web_archive.write_archives(frame.limit(0), str(tmp_path / "none"))
    assert web_archive.read_archives(spark, str(tmp_path / "none")).count() == 0


def test_similar_texts_are_one_class(spark, docs, no_docs):
    rows = similar_texts.similar_texts(docs).collect()
    classes = {}
    for row in rows:
        classes.setdefault(row["class"], []).append(row["doc_id"])
    assert sorted(map(sorted, (c for c in classes.values() if len(c) > 1))) == [[3, 3, 4, 5]]
    assert {r["links"] for r in rows if r["doc_id"] in (3, 4, 5)} == {1}
    assert similar_texts.one_of_each_class(docs).count() == 8
    assert similar_texts.one_of_each_class(no_docs).count() == 0


def test_texts_that_differ_in_case_or_blanks_are_links(spark):
    near = PROSE.replace("wordc2 ", "changed ")
    texts = [PROSE, PROSE.upper(), PROSE.replace(" ", "  "), PROSE, near, near.upper(), "Two words", "two  words", "alone"]
    rows = similar_texts.similar_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["links"] for r in rows} == dict(enumerate([4, 4, 4, 4, 4, 4, 1, 1, 0]))
    assert len({r["class"] for r in rows}) == 3


def test_benchmark_passages_are_found_whole(spark, docs, no_docs):
    items = [(1, " ".join(WORDS[5:17]).upper()), (2, "short text"), (3, None), (4, "nowhere " * 12)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {r["doc_id"]: r for r in decontamination.contamination(docs, benchmark).collect()}
    assert (found[3]["n_hit"], found[3]["items"]) == (12, ["1"])
    assert (found[6]["n_hit"], found[6]["items"]) == (2, ["2"])
    assert found[0]["n_hit"] == found[1]["n_hit"] == found[7]["n_hit"] == 0
    assert decontamination.without_benchmark_passages(docs, benchmark.limit(0)).count() == docs.count()
    assert decontamination.contamination(no_docs, benchmark).count() == 0


def test_personal_data_is_masked(spark):
    # Made-up contact data and a test card number.
    texts = ["Write to a.b@mail.example or +1 (202) 555-0101 now", "ip 10.0.0.255 not 10.0.0.256", "card 4111 1111 1111 1111, not 4111 1111 1111 1112",
             None, "", "plain"]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, entity int")
    masked = [r["text"] for r in personal_data.mask_personal_data(docs).orderBy("doc_id").collect()]
    assert masked == ["Write to [email] or [phone] now", "ip [ip] not 10.0.0.256", "card [card], not 4111 1111 1111 1112", None, "", "plain"]


def test_terms_that_only_occur_with_one_entity_are_masked(spark):
    # Made-up: one rare name stands beside one address in different contexts; other words are common.
    near = [f"{a} zaphodine {b} z@mail.example {c}" for a, b, c in zip(WORDS, WORDS[50:], WORDS[90:])][:4]
    rest = [" ".join(WORDS[i:i + 100]) for i in range(200)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*near, *rest])], "doc_id long, text string")
    masked = personal_data.mask_personal_data(docs).where("doc_id < 4").collect()
    assert all("[term]" in r["text"] and "[email]" in r["text"] and "zaphodine" not in r["text"] for r in masked)


def test_terms_far_from_the_rare_addresses_of_one_domain_are_masked(spark):
    # Made-up: each address occurs once, and the name stands 40 words before it.  A passage with an address is copied with small changes.
    random = np.random.default_rng(3)
    words = ["".join(random.choice(list("abcdefgh"), 6)) for _ in range(60)]

    def prose() -> str:
        return " ".join(random.choice(words, 40))

    named = [f"{prose()} zaphodine {prose()} clerk{i}@firm.example {prose()}" for i in range(4)]
    copied = f"{prose()} quillfeather {prose()} {prose()} 10.0.0.7".split(" ")
    copies = [" ".join([*copied[:i], "changed", *copied[i + 1:]]) for i in range(0, 36, 3)]
    docs = spark.createDataFrame(list(enumerate([*named, *copies, *(prose() for _ in range(300))])), "doc_id long, text string")
    masked = [r["text"] for r in personal_data.mask_personal_data(docs).orderBy("doc_id").collect()]
    assert all(t.count("[term]") == 1 and "[email]" in t and "zaphodine" not in t for t in masked[:4])
    assert all("quillfeather" in t and "[ip]" in t for t in masked[4:16])


def test_words_that_meet_an_address_by_chance_are_not_masked(spark):
    # Made-up: random rare words among many addresses of a few domains.
    random = np.random.default_rng(11)
    words = ["".join(random.choice(list("abcdefghij"), 5)) for _ in range(1500)]
    texts = [" ".join(random.choice(words, 40)) + (f" u{i}@host{i % 9}.example" if i % 4 == 0 else "") for i in range(1200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert personal_data.mask_personal_data(docs).where("text like '%[term]%'").count() == 0


def test_menus_with_an_entry_a_line_are_removed(spark):
    prose = "\n".join(" ".join(WORDS[i:i + 20]) + "." for i in range(0, 100, 20))
    menu = "Startseite\nÜber uns\nНовости\nContacto y ayuda\n"
    texts = [menu + prose, prose + "\nA title\n\nAnother title\n" + prose, "\n".join(["Yes.", "No.", "Why so.", "So be it."] * 20)]
    rows = line_quality.clean_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert [r["cleaned_text"] for r in rows.orderBy("doc_id").collect()] == [prose, *texts[1:]]


def test_filters_keep_further_columns_whatever_their_names(spark, small):
    names = ["score", "row", "class", "links", "entities", "revealing", "text_key", "held_terms", "lines", "column_1"]
    rows = [(1, PROSE, *names), (2, "Write to a@b.example", *names), (3, None, *names)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", *names]).withColumn("n_chars", F.char_length("text").cast("bigint"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, small)
        assert kept.columns == docs.columns
        assert sorted(tuple(r[n] for n in names) for r in kept.collect()) == [tuple(names)] * 3
        assert stage(spark, docs.limit(0), small).count() == 0
    assert line_quality.clean_documents(docs).select(names).distinct().count() == 1


def test_lines_are_judged_first(spark, docs, no_docs):
    good = "\n".join(" ".join(WORDS[i:i + 20]) + "." for i in range(0, 100, 20))
    texts = [good, good + "\nHome | News | Shop | About", good.replace(" ", "!! "), "too short", None, " ".join(["same"] * 99)]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    rows = line_quality.clean_documents(frame).orderBy("doc_id").collect()
    assert [r["kept"] for r in rows] == [True, True, False, False, False, False]
    assert rows[1]["cleaned_text"] == good and rows[5]["n_repeat_words"] == 99
    assert line_quality.clean_documents(no_docs).count() == 0


def test_phrases_remove_only_lines_that_they_make_up(spark):
    lines = [" ".join([*WORDS[:60], "read more", *WORDS[60:120]]), "Our blog in brief", "The catalog insert", "Copyright ©2020 by us", "Please read more", "read more, click here, sign up " * 9]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(lines)], "doc_id long, text string")
    cleaned = {r["doc_id"]: r for r in line_quality.clean_documents(rows).collect()}
    assert [cleaned[i]["cleaned_text"] for i in range(6)] == [*lines[:3], "", "", ""]
    assert cleaned[0]["kept"]


def test_unseen_spellings_are_scored_as_toxic(spark):
    # Made-up training texts: an insult among random words marks the label.
    random = np.random.default_rng(1)
    texts = [" ".join(random.choice(WORDS, 40)) for _ in range(400)]
    labels = np.arange(400) % 4 == 0
    texts = [t + " grumblefool" if toxic else t for t, toxic in zip(texts, labels)]
    model = toxicity.train(texts, labels.astype(int), np.ones(400))
    assert model.text("wordb1 grumblefoool wordc2 wordd3", {}) > model.text("wordb1 worde4 wordc2 wordd3", {})
    scores = toxicity.score_documents(spark.createDataFrame([(1, None), (2, ""), (3, texts[0])], "doc_id long, text string"), model)
    assert [r["score"] >= 0.5 for r in scores.orderBy("doc_id").collect()] == [False, False, True]


def test_pipeline_keeps_clean_documents(spark, small):
    encoded = corpus_pipeline.run(spark, small)
    assert 100 < encoded.count() < 200 and encoded.where("n_tokens is null").count() == 0
