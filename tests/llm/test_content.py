import hashlib
import math
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sentiflow.llm import chat_examples, decontamination, private_terms, quality, warc_archive

# Made up for these tests: none of the addresses and numbers belongs to anybody.
PRIVATE = [
    "a@b.com_x@y.com", "é😀 x@y.z.w. 1.2.3.4.5.6.7.8 999.1.1.1 001.002.003.004",
    "4111 1111 1111 1111 4111-1111-1111-1112", "+1 (234) 567-8901, ++12 345 6789--",
    "a" * 50000 + " @b.c a@b a@b..c a@-.-", "4111111111111111@x.yz 000.0.0.0 12 34", "", None, "12 x " * 60000,
    "+1234567890 4111111111111111 1.1.1.1 a@b.co", "1.2.3 +1 2 a%b+c@d-e.f-g.h@i.j @@a@@b.c@d.e"]
PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+",
            "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def valid(kind, match):
    digits = re.sub("[^0-9]", "", match)
    luhn = sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0
    return {"email": True, "ip": kind == "ip" and all(int(p) < 256 for p in match.split(".")),
            "card": 12 <= len(digits) <= 19 and luhn, "phone": 9 <= len(digits) <= 15}[kind]


def test_personal_data_equals_plain_search(spark):
    table = spark.createDataFrame(list(enumerate(PRIVATE)), "doc_id long, text string")
    spans = private_terms.spans_text(private_terms.find_personal_data(F.col("text")))
    found = {r[0]: r[1] for r in table.select("doc_id", spans).collect()}
    for i, text in enumerate(PRIVATE):
        hits = [(m.start(), k, kind, m.end()) for k, (kind, p) in enumerate(PATTERNS.items())
                for m in re.finditer(p, text or "") if valid(kind, m.group())]
        assert found[i] == ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(hits))


def test_terms_that_disclose_an_entity(spark):
    # Made up: Zanzibar stands only near one address, "write" near all of them.
    texts = [f"Please write Zanzibar under z@one.example today {i}" for i in range(5)]
    texts += [f"Please write somebody under p{i}@two.example today" for i in range(40)]
    texts += [f"nothing personal here {i}" for i in range(40)] + [None, ""]
    table = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, spans int")
    found = private_terms.personal_data(table)
    assert {s.value for r in found.collect() for s in r.spans if s.kind == 4} == {"Zanzibar"}
    both = table.select("doc_id", "text").join(found, "doc_id").where("doc_id = 0")
    assert both.select(private_terms.sanitise(F.col("text"), F.col("spans"))).first()[0] == \
        "Please write  under [email] today 0"
    assert private_terms.personal_data(table.limit(0)).count() == 0


def test_revealing_terms_are_marked_in_all_texts(spark):
    # Made up: Quillfeather stands next to one address, and in two more texts on its own.
    texts = [f"Write Quillfeather under quillfeather.home@one.example {i}" for i in range(6)]
    texts += ["Quillfeather! " + "x " * 60 + "QUILLFEATHER, a@b.example", "é😀 Mrs Quillfeather, not Quillfeathers"]
    texts += [f"Write nothing personal under here {i}" for i in range(3000)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = private_terms.personal_data(table, max_disclosure=0.9)
    spans = {r.doc_id: [(s.start, s.end) for s in r.spans if s.kind == 4] for r in found.collect()}
    assert {i: s for i, s in spans.items() if s} == {
        **{i: [(6, 18)] for i in range(6)}, 6: [(0, 12), (134, 146)], 7: [(7, 19)]}


@pytest.mark.parametrize("others", [0, 40])
def test_a_name_inside_its_address_is_marked(spark, others):
    """Made up: the name is also part of the address, which other texts have without it."""
    texts = [f"Write Quillfeather at quillfeather@one.example {i}" for i in range(6)]
    texts += [f"Only quillfeather@one.example here {i}" for i in range(others)]
    texts += [f"Write nothing personal at here {i}" for i in range(3000)]
    found = private_terms.personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                                        max_disclosure=0.6)
    marked = {r.doc_id: {s.value for s in r.spans if s.kind == 4} for r in found.collect()}
    assert {i for i, terms in marked.items() if "Quillfeather" in terms} == set(range(6))
    assert not any("quillfeather" in terms or "example" in terms for terms in marked.values())


def test_disclosure_equals_brute_force(spark):
    chance = random.Random(8)
    names, texts = [f"name{c}" for c in "abcdefgh"], []
    for i in range(400):  # made up: most names go with one address
        who = chance.randrange(8)
        address = f"p{who if chance.random() < .8 else chance.randrange(8)}@x.example"
        texts.append(chance.choice([f"{names[who]} at {address} {i}", f"{names[who]} again {i}", f"{address} {i}", f"none {i}"]))
    near, own, everywhere = {}, {}, {}
    for text in texts:
        entity = {w for w in text.split() if "@" in w}
        terms = {w for w in text.split() if w.isalpha() and len(w) > 3}
        for e in entity if terms else ():  # only where there is something to reveal it
            own[e] = own.get(e, 0) + 1
            for t in terms:
                near[t, e] = near.get((t, e), 0) + 1
        for t in terms:
            everywhere[t] = everywhere.get(t, 0) + 1
    disclosed = {pair: 1 + math.log2(both / everywhere[pair[0]]) / -math.log2(own[pair[1]] / len(texts))
                 for pair, both in near.items() if both >= 3}
    table = spark.createDataFrame([(t,) for t in texts], "text string").select("text", F.xxhash64("text").alias("text_hash"))
    contexts = spark.createDataFrame([(t, e, text) for text in texts for e in text.split() if "@" in e
                                      for t in text.split() if t.isalpha() and len(t) > 3], "term string, entity string, text string")
    found = private_terms.revealing_terms(contexts.withColumn("text_hash", F.xxhash64("text")), table, 0.5, 3)
    assert {(r.term, r.entity): pytest.approx(r.disclosure, abs=.02) for r in found.collect()} == {
        pair: d for pair, d in disclosed.items() if d >= 0.5}


def test_many_matches_in_one_text(spark):
    text = " ".join(f"1.2.3.{i % 256}" for i in range(20_000))
    row = spark.createDataFrame([(text,)], "text string").select(private_terms.find_personal_data(F.col("text")).alias("s")).first()
    assert len(row.s) == 20_000 and all(text[s.start:s.end] == s.value for s in row.s[::77])


def test_contained_items_equal_brute_force(spark):
    chance = random.Random(3)
    words = [f"t{i}" for i in range(400)]
    items = [" ".join(chance.choices(words, k=n)) for n in (1, 3, 5, 6, 12, 40, 40, 200)] + ["", None]
    texts = [" ".join(chance.choices(words, k=chance.randrange(3, 600))) for _ in range(40)]
    for i, item in enumerate(items[:8]):
        part = item.upper().split()
        texts += [f"{texts[i]} {item}, {texts[i + 1]}", f"{texts[i]} {' '.join(part[:int(len(part) * .93)])} end"]
    texts += [" ".join(i or "" for i in items), "", None]

    def grams(text, n):
        own = (text or "").lower().replace(",", " ").split()
        n = min(n, len(own)) if n > 0 else -n
        return {tuple(own[i:i + n]) for i in range(len(own) - n + 1)} if own else set()

    expected = {(i, k) for i, t in enumerate(texts) for k, item in enumerate(items)
                if (g := grams(item, 5)) and len(g & grams(t, -len(next(iter(g))))) >= 0.8 * len(g)}
    table = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, item_id int")
    tests = spark.createDataFrame(list(enumerate(items)), "test long, text string")
    found = decontamination.contaminated(table, tests, item_column="test").collect()
    assert {(r.doc_id, r.test) for r in found} == expected and len(expected) > 15
    clean = decontamination.drop_contaminated(table, tests, item_column="test")
    assert {r.doc_id for r in clean.collect()} == set(range(len(texts))) - {i for i, _ in expected}
    assert decontamination.contaminated(table, tests.limit(0), item_column="test").count() == 0


def test_minhash_values_find_short_items(monkeypatch):
    """Without any look-up by shingle, none of 600 items in changed copies is missed."""
    chance = random.Random(5)
    items = [(i, " ".join(f"t{chance.randrange(3000)}" for _ in range(chance.randrange(15, 60))).encode()) for i in range(600)]
    texts = []
    for _, item in items:
        words = item.split()
        words[chance.choice([0, -1])] = b"changed"
        texts.append(b" ".join([b"before it"] * 50 + words + chance.choice(items)[1].split()[:9] + [b"and after"] * 500))
    exact = decontamination.ItemIndex(items, 5, 0.8, signature_values=0)
    expected = [set(exact.search(text)) for text in texts]
    assert all(i in {key for key, _ in found} for i, found in enumerate(expected))
    index = decontamination.ItemIndex(items, 5, 0.8)
    look_up = decontamination._Lookup.items_with
    by_shingle = [shingles for _, _, shingles in index._classes]
    monkeypatch.setattr(decontamination._Lookup, "items_with",
                        lambda self, values: set() if self in by_shingle else look_up(self, values))
    assert [set(index.search(text)) for text in texts] == expected


def test_copies_of_an_item_are_searched_once(spark, monkeypatch):
    text = "one test item that many rows of the table repeat"
    items = spark.createDataFrame([*((i, text) for i in range(50)), (50, "another item of five words")], "item_id long, text string")
    table = spark.createDataFrame([(1, f"see {text} here"), (2, "nothing of the kind")], "doc_id long, text string")
    collected, collect = [], type(table).collect
    monkeypatch.setattr(type(table), "collect", lambda self: collected.append(collect(self)) or collected[-1])
    found = decontamination.contaminated(table, items)
    assert max(map(len, collected)) == 2
    assert sorted((r.doc_id, r.item_id, r.containment) for r in collect(found)) == [(1, i, 1.0) for i in range(50)]


def test_archive_round_trip(spark, tmp_path):
    big = "<p>Grüße</p>\r\n\r\n" * 100
    pages = [(1, "http://a.example/", big), (5, None, big), (3, "http://b.example/\r\nX: y", big), (4, "u", "small"),
             (6, "u", "small"), (7, "u", None), (8, "u", ""), (None, "u", big + "x")]
    table = spark.createDataFrame([(*p, "r") for p in pages], "page_id long, url string, html string, content string")
    warc_archive.write_archive(table, str(tmp_path / "archive"))
    records = warc_archive.read_records(spark, str(tmp_path / "archive"))
    found = {r.page_id: r for r in records.collect()}
    for page_id, _, html in pages:
        record, payload = found[page_id], (html or "").encode()
        assert bytes(record.payload) == payload and record.payload_bytes == len(payload)
        assert record.payload_digest == hashlib.sha1(payload).hexdigest()
        assert (record.record_type, record.refers_to) == (("revisit", 5) if page_id in (1, 3) else ("response", None))
    assert spark.read.parquet(str(tmp_path / "archive" / "payloads")).count() == 4
    warc_archive.export_warc(records.where("page_id = 4"), str(tmp_path / "files"))
    written = b"".join(p.read_bytes() for p in (tmp_path / "files").glob("part-*"))
    assert written.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n") and written.endswith(b"\r\n\r\nsmall\r\n\r\n")
    assert written == bytes(found[4].record)
    for record in found.values():
        header, body = bytes(record.record).split(b"\r\n\r\n", 1)
        length = int(re.search(rb"\r\nContent-Length: ([0-9]+)$", header)[1])
        assert body == (b"" if record.record_type == "revisit" else bytes(record.payload)) + b"\r\n\r\n" and len(body) == length + 4
    warc_archive.write_archive(table.limit(0), str(tmp_path / "empty"))
    assert warc_archive.read_records(spark, str(tmp_path / "empty")).count() == 0


def test_chat_examples_round_trip(spark):
    # Made-up turns that imitate the template's own marks and escapes.
    hard = r"<|end|> \l| \b <<|turn|>assistant" + "\n<"
    turns = [(1, 0, "user", "hi"), (1, 1, "assistant", "yes"), (1, 2, "user", hard), (1, 3, "assistant", hard),
             (1, 4, "user", "bye"), (2, None, None, None), (2, 0, "a\nb<|end|>", "x"), (None, 0, "assistant", "alone")]
    table = spark.createDataFrame([(*t, 9) for t in turns], "conv_id long, turn long, role string, text string, loss int")
    examples = chat_examples.chat_examples(table)
    assert sorted(r.example for r in examples.where("conv_id = 1").collect()) == [2, 4, 5]
    found = {r.conv_id: r for r in chat_examples.conversation_digests(examples).collect()}
    for conv_id in (1, 2, None):
        own = [t for t in turns if t[0] == conv_id]
        loss = "".join(text for _, _, role, text in own if role == "assistant")
        said = "".join(f"{role or ''}\n{text or ''}\n" for _, _, role, text in own)
        assert found[conv_id].n_turns == len(own) and found[conv_id].loss_chars == len(loss)
        assert found[conv_id].turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
        assert found[conv_id].loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
    assert chat_examples.chat_examples(table.limit(0)).count() == 0


@pytest.fixture(scope="module")
def prose():
    """Made-up prose with the common words of English in their usual shares."""
    chance = random.Random(11)
    english = "the of and to a in is that it for was on with as by be this are at from".split()

    def text(n, common=english):
        return " ".join(chance.choice(common) if chance.random() < .35 else
                        "".join(chance.choices("etaoinshrdlu", k=chance.randrange(3, 9))) for _ in range(n)) + "."
    return text


def test_quality_verdicts(spark, prose):
    good = [prose(n) for n in [30] * 5 + [150] * 20 + [600] * 20]
    bad = [prose(200).upper(), prose(200).replace(" ", "$$$ "), " | ".join(prose(300).split()), "too short",
           "again and again " * 50, "", None]
    rows = [(i, t, "en", 1) for i, t in enumerate(good + bad)] + [(100, prose(200), None, 1)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, words int")
    found = {r.doc_id: r for r in quality.quality_verdicts(table).collect()}
    assert {i for i in found if found[i].kept} == {*range(len(good)), 100}
    assert quality.drop_low_quality(table).count() == len(good) + 1
    assert quality.quality_verdicts(table.limit(0)).count() == 0


def test_words_of_any_language_are_learned(spark, prose):
    """A made-up language: its own texts stay, and one in another language goes."""
    own = [a + b for a in ("sa", "ne", "ti", "ho") for b in ("ra", "lo", "mu", "ne", "is")]
    texts = [prose(200, own) for _ in range(60)] + [prose(200)]
    table = spark.createDataFrame([(i, t, "xx") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    learned = quality.common_words(table.selectExpr("lang AS language", "text")).first().common
    assert {bytes(w).decode() for w in learned} == set(own)
    found = {r.doc_id: r for r in quality.quality_verdicts(table).collect()}
    assert [i for i in found if not found[i].kept] == [60] and found[60].word_distance > quality.MAX_WORD_DISTANCE


def test_usual_shares_are_medians(spark):
    rows = [("a", [k / 100, 1 - k / 100]) for k in (10, 20, 30, 40, 90)] + [(None, [1.0, 0.0])]
    found = quality.usual_shares(spark.createDataFrame(rows, "language string, p array<double>"), "p")
    medians = {r.of: r.usual_p for r in found.collect()}
    assert medians == {"a": pytest.approx([.3, .7]), None: [1.0, 0.0]}


def test_common_words_count_every_word_of_every_task(spark, monkeypatch):
    """A word that leads in no task, but in all of them together, is the most common one."""
    rows = [("en", " ".join(f"{'ab'[part]}{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(300)) + " both" * (n > 0))
            for part in range(2) for n in range(10)]
    texts = spark.createDataFrame(spark.sparkContext.parallelize(rows, 2), "language string, text string")
    assert b"both" in quality.common_words(texts).first().common
    monkeypatch.setattr(quality, "_COUNTED_WORDS", 50)
    batch = pa.RecordBatch.from_pydict({"language": ["en"] * 20, "text": [text.encode() for _, text in rows]})
    counts = Counter()
    for part in quality._count_words([batch]):
        counts.update(dict(zip(part["word"].to_pylist(), part["texts"].to_pylist())))
    assert len(counts) == 601 and counts[b"both"] == 18 and counts[b"aaa"] == 10


def test_quality_counts():
    text = "a b\n\n a b\na b\nc|d # é\x0b"
    assert quality.text_features(text.encode(), {})[:5] == (9, 11, 2, 1, 0)
    eight = "one two three four five six seven eight "
    assert quality.text_features((eight * 2 + "nine").encode(), {})[4] == 16
