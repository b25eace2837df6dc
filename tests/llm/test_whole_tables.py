"""The jobs over whole tables, against direct computations in plain Python on made-up tables."""

import base64
import hashlib
import re
import zlib
from collections import Counter

import pytest

from vetrina.llm import decontamination, line_quality, personal_data, sharding, similar_texts, toxicity, web_archive

WORDS = [f"word{chr(97 + i % 26)}{i}" for i in range(300)]
LONG = " ".join(WORDS[:90])
# Made-up texts with contact data, test card numbers, repeated lines and odd signs.
TEXTS = [
    None, "", " \n\t", LONG, LONG, LONG.replace("wordc2 ", "changed "), "a b c " * 40, f"{LONG}\n{LONG}\n\nx # * | <y>",
    "x@y.example, a.b@c-d.example. 10.0.0.1 256.1.1.1 1.2.3.4.5", "4111 1111 1111 1111 and 4111-1111-1111-1112 +1 (202) 555-0101 +12",
    "é😀 me@é.example é@mail.example +49 30 1234567", " ".join(WORDS[20:32]).upper() + " tail " + " ".join(WORDS[200:215]), "Short Item!"]
ITEMS = [("a", " ".join(WORDS[18:40])), ("b", "short, item"), ("c", None), ("d", " ".join(WORDS[202:212])), ("d", " ".join(WORDS[202:212])), ("e", " ".join(WORDS[25:36]))]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    target = tmp_path_factory.mktemp("tables")
    rows = [(i, t, "en", "s", len(t or "")) for i, t in enumerate(TEXTS)]
    pages = [(i, f"u{i}", t) for i, t in enumerate(TEXTS)]
    for name, values, schema in (
            ("documents", rows, "doc_id long, text string, lang string, source string, n_chars long"),
            ("benchmark", ITEMS, "item_id string, text string"), ("pages", pages, "page_id long, url string, html string"),
            ("labels", [(i, 1, i % 2) for i in range(9)], "doc_id long, quality int, toxic int")):
        spark.createDataFrame(values, schema).write.parquet(f"{target}/{name}.parquet")
    return str(target)


def test_shards_have_sizes_and_checksums(spark, folder):
    rows = {r["doc_id"]: r for r in sharding.document_shards(spark, folder).collect()}
    assert {i: (r["size"], r["text_crc32"]) for i, r in rows.items() if TEXTS[i]} == {
        i: (len(t.encode()) + 16, zlib.crc32(t.encode())) for i, t in enumerate(TEXTS) if t}
    assert rows[0]["size"] == rows[1]["size"] == 16 and len(rows) == len(TEXTS)


def test_archived_pages_have_digests_and_originals(spark, folder):
    last = {(t or ""): i for i, t in enumerate(TEXTS)}
    expected = []
    for i, text in enumerate(t or "" for t in TEXTS):
        original = last[text]
        digest = base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()
        expected.append((i, len(text.encode()), digest, "response" if i == original else "revisit", None if i == original else original))
    assert sorted(map(tuple, web_archive.archived_pages(spark, folder).collect())) == expected


def test_similar_documents_are_those_of_all_pairs(spark, folder):
    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()

    sets = {t: shingles(t) for t in TEXTS if t and t.strip()}
    links = {a: sum(a != b and len(x & y) >= 0.8 * len(x | y) for b, y in sets.items()) for a, x in sets.items()}
    rows = similar_texts.similar_documents(spark, folder).collect()
    assert {r["doc_id"]: r["n_links"] for r in rows if TEXTS[r["doc_id"]] in sets} == {i: links[t] for i, t in enumerate(TEXTS) if t in sets}


def test_document_quality_counts(spark, folder):
    def counted(text):
        words = re.findall("[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        often = Counter(windows)
        repeated = {i + n for i, window in enumerate(windows) if often[window] > 1 for n in range(3)}
        lines = [line for line in text.split("\n") if re.search("[^\x20\x09-\x0D]", line)]
        return (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated),
                len(words) < 50 or 100 * len(repeated) > 50 * len(words))

    rows = line_quality.document_quality(spark, folder).orderBy("doc_id").collect()
    assert [tuple(r)[1:7] for r in rows] == [counted(t or "") for t in TEXTS]
    assert not any(r["kept"] and r["base_failed"] for r in rows)


def luhn(digits):
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def test_personal_data_spans(spark, folder):
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(part) < 256 for part in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(d := re.sub("[^0-9]", "", m)) <= 19 and luhn(d)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(re.sub("[^0-9]", "", m)) <= 15)}
    for row in personal_data.personal_data(spark, folder).collect():
        text = TEXTS[row["doc_id"]] or ""
        found = {k: [m for m in re.finditer(pattern, text) if valid(m[0])] for k, (pattern, valid) in kinds.items()}
        listed = ",".join(f"{k}:{m.start()}:{m.end()}" for k, matches in found.items() for m in matches)
        assert [row[f"n_{k}"] for k in kinds] == [len(matches) for matches in found.values()]
        assert row["base_sha256"] == hashlib.sha256(listed.encode()).hexdigest() and row["spans"].startswith(listed)


def test_contaminated_documents(spark, folder):
    def words(text):
        return re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    for row in decontamination.contaminated_documents(spark, folder).collect():
        own, hit, items = words(TEXTS[row["doc_id"]]), set(), set()
        for item, text in ITEMS:
            held = words(text)
            size = min(len(held), 10)
            windows = {tuple(held[i:i + size]) for i in range(len(held) - size + 1)} if held else set()
            for at in range(len(own) - size + 1):
                if tuple(own[at:at + size]) in windows:
                    hit |= set(range(at, at + size))
                    items.add(item)
        digest = hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()
        assert tuple(row) == (row["doc_id"], len(own), len(hit), len(items), digest, bool(hit))


def test_toxic_documents_are_scored_whole(spark, folder):
    rows = toxicity.toxic_documents(spark, folder).collect()
    assert {r["doc_id"]: r["held_out"] for r in rows} == {i: zlib.crc32(str(i).encode()) % 5 == 0 for i in range(len(TEXTS))}
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.5) for r in rows)
