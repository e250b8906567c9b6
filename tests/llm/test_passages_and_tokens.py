"""Benchmark passages, token files, fingerprints and personal data against plain versions."""
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from dqengine.llm import decontamination, fingerprints
from dqengine.llm.personal_data import KINDS, personal_data
from dqengine.llm.token_files import Encoder, open_flat, read_token_files, write_token_files
from dqengine.session import output_dir

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def split(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def test_passages_match_brute_force(spark, monkeypatch):
    rng = random.Random(1)
    letters = ["a", "B", "c", "é", "x1", "日"]
    items = [(i, " ".join(rng.choices(letters, k=k))) for i, k in enumerate([3, 10, 14, 2, 25, 11])] + [(9, None), (10, "?!"), (None, "zz yy xx")]
    texts = [" ".join(rng.choices(letters, k=rng.randint(0, 60))) + ", " + rng.choice(items[:6])[1].upper() + "." for _ in range(150)]
    texts += [None, "", "ZZ yy-xx", "!"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")

    def expected(text):
        words, hit, ids = split(text), set(), set()
        for item_id, item in items:
            of = split(item)
            for k in range(max(1, len(of) - 9) if of else 0):
                window = of[k:k + 10]
                for at in range(len(words) - len(window) + 1):
                    if words[at:at + len(window)] == window:
                        hit.update(range(at, at + len(window)))
                        ids |= {str(item_id)} - {"None"}
        return len(words), hit, sorted(ids)

    for block in (400_000, 60):  # one scan, and several that add up
        monkeypatch.setattr(decontamination, "BLOCK_CHARS", block)
        found = decontamination.benchmark_passages(docs, benchmark).collect()
        assert len(found) == len(texts)
        for row in found:
            text = texts[row.doc_id]
            hit = {i for s in row.spans for i in range(s["first"], s["last"])}
            assert (row.n_words, hit, row.item_ids) == expected(text)
            assert [split(text[s["start"]:s["end"]]) for s in row.spans] == [split(text)[s["first"]:s["last"]] for s in row.spans]


def test_passages_are_looked_for_in_small_parts_and_texts_are_not_sent_back():
    texts = ["so it is said here " * 5_000, None, "", *["so it is said here " * 500] * 300]
    batch = pa.RecordBatch.from_pydict({"doc_id": pa.array(range(len(texts)), pa.int64()), "text": pa.array(texts, pa.string())})
    found = list(decontamination._finder([("7", "it is said")], keep_text=False)(iter([batch])))
    assert len(found) > 2 and all("text" not in part.schema.names for part in found)
    rows = [row for part in found for row in part.to_pylist()]
    assert [r["doc_id"] for r in rows] == list(range(len(texts)))
    assert [len(r["spans"]) for r in rows] == [5_000, 0, 0, *[500] * 300]


def test_clean_documents_stay(spark):
    docs = spark.createDataFrame([(1, "so it is said here"), (2, "nothing of it"), (None, None)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, "It is said")], "item_id long, text string")
    assert {r.doc_id for r in decontamination.drop_contaminated(docs, benchmark).collect()} == {2, None}
    assert decontamination.drop_contaminated(docs, benchmark.where("false")).count() == 3


def test_contaminated_rows_go_by_their_text_not_their_id(spark):
    rows = [(1, "so it is said here", "a"), (1, "clean words", "b"), (None, "it is said", "c"), (None, "clean words", "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key string")
    benchmark = spark.createDataFrame([(7, "It is said")], "item_id long, text string")
    assert {r.key for r in decontamination.drop_contaminated(docs, benchmark).collect()} == {"b", "d"}


def test_encoder_equals_the_tokenizer_on_odd_texts():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        definition = f.read()
    plain, own = Tokenizer.from_str(definition), Encoder(definition)
    rng = random.Random(3)
    parts = ["word", "It's", " ", "  ", "\n", "\t", "\x85", "\x1c", "é", "日本", "12", "...", "​", "<|endoftext|>", "x"]
    for _ in range(4000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 12)))
        assert np.frombuffer(own.encode(text), own.dtype).tolist() == plain.encode(text, add_special_tokens=False).ids


def test_token_files_round_trip(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        definition = f.read()
    rows = [(i * 7 % 100, f"Text {i}\nwith  gaps" * (i % 4)) for i in range(100)] + [(5, "again"), (None, "no id"), (200, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    parts = write_token_files(docs, definition, output_dir(spark, "test"), 2)
    tokenizer = Tokenizer.from_str(definition)
    start = 0
    found = sorted(read_token_files(parts).collect(), key=lambda r: r.start)
    for row, (doc_id, text) in zip(found, sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")), strict=True):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert tuple(row) == (doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert sum(len(open_flat(f"{p.file}.ids", p.dtype)) for p in parts.collect()) == start
    assert read_token_files(write_token_files(docs.where("false"), definition, output_dir(spark, "test"), 2)).count() == 0


def test_fingerprints_estimate_likeness_and_merge():
    rng = random.Random(4)
    text = "".join(rng.choices("abcdefgh ", k=40_000))
    part, other = text[:4_000], "".join(rng.choices("abcdefgh ", k=40_000))
    whole, passage, far, none, short = fingerprints.sketches([text, part, other, None, "abc"])
    assert fingerprints.containment(passage, whole) == 1 and abs(fingerprints.likeness(passage, whole) - 0.1) < 0.03
    assert fingerprints.likeness(whole, far) < 0.01 and fingerprints.likeness(none, none) == 1 and fingerprints.likeness(none, short) == 0
    assert np.array_equal(fingerprints.from_text(fingerprints.to_text(whole)), whole)
    both, = fingerprints.sketches([text + other])
    assert fingerprints.likeness(fingerprints.merge(whole, far), both) > 0.99


def test_personal_data_formats_and_phrases(spark):
    """All identifiers here are made up for the test."""
    def checks(digits):
        turned = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return sum(d - 9 if d > 9 else d for d in turned) % 10 == 0

    def digits(s):
        return re.sub("[^0-9]", "", s)

    rules = [(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
             (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
             (r"[0-9]([\x20-]?[0-9])+", lambda s: 14 <= len(digits(s)) <= 19 and checks(digits(s))),
             (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 10 <= len(digits(s)) <= 15)]
    rng = random.Random(6)
    parts = ["a", "b.c", "@", "@x.y", "1", "12", "255", ".", "-", " ", "+", "(", ")", "4111 1111 1111 1111", "+1 (415) 555-0100", "10.0.0.1", "\n", "é", "😀"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(1500)] + [None, ""]
    texts += [f"please write to user{i}@mail.example today" for i in range(9)] + ["please write to someone7@home today", "it took 12345 days"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in personal_data(docs).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        expected = sorted((m.start(), kind, m.end()) for kind, (p, good) in enumerate(rules) for m in re.finditer(p, text or "") if good(m.group()))
        assert [(s["start"], s["kind"], s["end"]) for s in found[i].known] == expected
    assert [(s["value"], KINDS[s["kind"]]) for s in found[len(texts) - 2].further] == [("someone7@home", "email")]
    assert found[len(texts) - 1].further == []
    assert personal_data(docs.where("false")).collect() == []


def further(spark, texts):
    """What phrases announce in each text, as (value, kind)."""
    found = personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    return [[(s["value"], KINDS[s["kind"]]) for s in r.further] for r in sorted(found, key=lambda r: r.doc_id)]


def test_phrases_may_touch_the_identifier(spark):
    """All identifiers here are made up for the test."""
    known = [t for i in range(9) for t in (f"the server id=10.0.0.{i} is up", f"his mail:user{i}@mail.example works", f'the "<host{i}@mail.example>" wrote')]
    unknown = ["the server id=node-77 is up", "his mail: someone7@home works", 'the "<relay-12>" wrote', "the server ids are 12345"]
    assert further(spark, known + unknown)[-4:] == [[("node-77", "ip")], [("someone7@home", "email")], [("relay-12", "email")], []]


def test_phrases_may_follow_other_numbers(spark):
    """All identifiers here are made up for the test."""
    known = [f"claim {4000 + i} code user{i}@mail.example" for i in range(9)] + [f"10.0.0.{i} 10.0.1.{i} 10.0.2.{i}" for i in range(9)]
    unknown = ["claim 4711 code QX-88121", "code QX-88122", "10.0.0.1 10.0.0.2 12345"]
    assert further(spark, known + unknown)[-3:] == [[("QX-88121", "email")], [("QX-88122", "email")], []]


def test_found_identifiers_bring_in_further_phrases(spark):
    """All identifiers here are made up for the test."""
    known = [f"please write to user{i}@mail.example today" for i in range(12)]
    first = [t for i in range(4) for t in (f"please write to desk-{i}00 today", f"she asked for desk-{i}00 twice")]
    unknown = ["she asked for desk-900 twice", "desk-900 is closed", "it took 12345 days"]
    found = further(spark, known + first + unknown)
    assert found[len(known):] == [[(f"desk-{i}00", "email")] for i in range(4) for _ in range(2)] + [[("desk-900", "email")]] * 2 + [[]]
