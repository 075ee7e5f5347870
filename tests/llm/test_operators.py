"""Text operators against brute force, the tokenizers library and round trips, on small invented rows.

All texts, addresses, card numbers and phone numbers here are made up for the tests.
"""

import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from macrocast.llm import (
    bpe, decontamination, language, line_templates, near_duplicates, pii, quality, token_store, warc,
)

PIECES = ["a", "the", " the", "é", "ñ", "Σς", "'ll", "'S", " ", "  ", "\n", "\t", "\xa0", "\x1c", "12", "²", "漢字", "🙂",
          "J̌", ".", ",", "!?", "<|endoftext|>", "<|ENDOFTEXT|>", "zzz"]


def invented(n, seed=0, longest=20):
    rng = random.Random(seed)
    return ["".join(rng.choice(PIECES) for _ in range(rng.randint(0, longest))) for _ in range(n)]


def prose(rng, n):
    return [rng.choice("river stone market cloud the of and window seven paper green to in letter").strip() or "a"
            if rng.random() < 0.1 else "".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n)]


def vocabulary(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def docs_of(spark, texts):
    """Documents with a null text, an empty one, a repeated row and columns named like internal ones."""
    rows = [*enumerate(texts), (len(texts), None), (len(texts) + 1, ""), (len(texts) + 1, "")]
    rows = [(i, text, None, "x", 1, "clash") for i, text in rows]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, key string, n long, words string")


def test_byte_pairs_equal_the_library():
    definition = vocabulary("byte_bpe_50k.json")
    own, library = bpe.load(definition), Tokenizer.from_str(definition)
    for text in [*invented(3000), "word " * 3000, "x" * 20000]:
        ids = library.encode(text, add_special_tokens=False).ids
        assert own.encode(text).tolist() == ids
        assert own.count(text) == len(ids)
        assert own.decode(own.encode(text)) == text


def test_token_columns(spark):
    docs = docs_of(spark, invented(40))
    rows = docs.select("text", bpe.count_tokens(docs).alias("n"), bpe.encode_texts(docs).alias("ids"))
    rows = rows.select("*", bpe.decode_ids(rows).alias("back")).collect()
    assert all(row.n == len(row.ids) and row.back == (row.text or "") for row in rows)
    assert docs.limit(0).select(bpe.count_tokens(docs)).count() == 0


def test_store_gives_every_document_back(spark):
    texts = invented(150, 4, 60)
    docs = docs_of(spark, texts).dropDuplicates()
    library = Tokenizer.from_str(vocabulary("word_bpe_49k.json"))
    at = 0
    for row in token_store.store(docs).orderBy("doc_id").collect():
        text = texts[row.doc_id] if row.doc_id < len(texts) else ""
        want = [*library.encode(text, add_special_tokens=False).ids, token_store.END]
        assert np.frombuffer(row.ids, "<u4").tolist() == want
        assert (row.start, row.n_tokens) == (at, len(want))
        at += len(want)


def test_one_document_expands_alone():
    ids = np.array(([5, 6, 7] * 50 + [1]) * 8 + [9, 1], "<u4")
    ends = np.cumsum([151] * 8 + [2])
    rules, symbols, kept = token_store.compress(ids, ends)
    assert len(symbols) < len(ids) / 3
    assert (token_store.expand(symbols, rules) == ids).all()
    assert (token_store.expand(symbols[kept[2] : kept[3]], rules) == ids[:151]).all()
    assert token_store.rule_lengths(rules)[1:].min() == 2


def test_no_pair_of_a_document_is_left_twice():
    rng = np.random.default_rng(4)
    ids = np.concatenate([rng.integers(2, 400, 40_000), np.full(9, 7), [1], np.full(6, 7), [1]]).astype("<u4")
    ends = np.array([20_000, 40_010, 40_017])
    rules, symbols, kept = token_store.compress(ids, ends)
    assert (token_store.expand(symbols, rules) == ids).all()
    starts = [0, *kept[:-1]]
    pairs = [pair for a, b in zip(starts, kept) for pair in zip(symbols[a:b].tolist(), symbols[a + 1 : b].tolist())]
    assert len(pairs) == len(set(pairs))
    assert [token_store.expand(symbols[a:b], rules).tolist() for a, b in zip(starts, kept)] == [
        ids[a:b].tolist() for a, b in zip([0, *ends[:-1]], ends)
    ]


def test_leaks_equal_brute_force(spark):
    rng = random.Random(2)
    items = [prose(rng, n) for n in (30, 12, 10, 4, 1)]
    texts = []
    for i in range(60):
        words = prose(rng, 40)
        item = items[i % 5]
        start = rng.randrange(len(item))
        words[5:5] = item if i % 3 else item[start : start + rng.randint(8, 12)]
        texts.append(rng.choice([" ", ", "]).join(words).title() if i % 2 else " ".join(words))
    bench = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)] + [(8, None), (9, "!")], "item_id int, text string")
    windows = {tuple(w[i : i + 10]): k for k, w in enumerate(items) for i in range(max(len(w) - 9, 1))}
    found = {row.doc_id: row for row in decontamination.contamination(docs_of(spark, texts), bench).collect()}
    assert len(found) == 62
    for i, text in enumerate(texts):
        words = re.findall("[a-z]+", text.lower())
        hit, leaked = set(), set()
        for window, item in windows.items():
            for at in range(len(words) - len(window) + 1):
                if tuple(words[at : at + len(window)]) == window:
                    hit |= set(range(at, at + len(window)))
                    leaked.add(item)
        assert (found[i].n_words, found[i].n_hit, set(found[i]["items"])) == (len(words), len(hit), leaked)


def test_near_matches_allow_another_order(spark):
    docs = docs_of(spark, ["one two four three six five seven eight ten nine"])
    bench = spark.createDataFrame([(1, "one two three four five six seven eight nine ten")], "item_id int, text string")
    assert decontamination.matches(docs, bench).count() == 0
    assert {row.phrase for row in decontamination.matches(docs, bench, near=10).collect()} == {False}


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(3)
    texts = []
    for _ in range(25):
        base = prose(rng, rng.choice([1, 2, 60, 90]))
        for _ in range(rng.choice([1, 2, 5])):
            copy = list(base)
            for _ in range(rng.randint(0, 5) if len(copy) > 9 else 0):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    texts += [" ".join(prose(random.Random(9), 80)[:79] + [str(i)]) for i in range(120)]
    sets = {i: set(zip(t.split(), t.split()[1:])) or {tuple(t.split())} for i, t in enumerate(texts)}
    label = {i: i for i in sets}
    for _ in range(6):
        for a in sets:
            for b in sets:
                if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    label[a] = min(label[a], label[b])
    found = near_duplicates.near_duplicates(docs_of(spark, texts), size=2).collect()
    assert {r.doc_id: r.component_id for r in found if r.doc_id < len(texts)} == label
    assert all(r.n_shingles == (len(sets[r.doc_id]) if r.doc_id in sets else 0) for r in found)


def test_close_pairs_in_a_large_family(spark, monkeypatch):
    """Forms that are all somewhat alike, below the threshold, with one closer copy of each."""
    monkeypatch.setattr(near_duplicates, "NODE_SIZE", 4)
    monkeypatch.setattr(near_duplicates, "TILE", 16, raising=False)
    rng = random.Random(8)
    form = [f"w{i}" for i in range(200)]

    def edited(words, n):
        words = list(words)
        for place in rng.sample(range(len(words)), n):
            words[place] = f"v{rng.random()}"
        return words

    forms = [edited(form, 8) for _ in range(120)]
    texts = [" ".join(words) for words in forms + [edited(words, 10) for words in forms]]
    sets = [set(zip(t.split(), t.split()[1:])) for t in texts]
    label = list(range(len(texts)))
    close = [(a, b) for a in label for b in range(a) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    assert len(close) >= 60
    for _ in range(6):
        for a, b in close:
            label[a] = label[b] = min(label[a], label[b])
    found = near_duplicates.near_duplicates(docs_of(spark, texts), size=2).collect()
    assert {r.doc_id: r.component_id for r in found if r.doc_id < len(texts)} == dict(enumerate(label))


def test_language_of_held_out_texts():
    alphabets = {"aa": "abcde", "bb": "cdefgh", "cc": "жзиклм"}
    rng = random.Random(1)

    def text(of):
        return " ".join("".join(rng.choices(alphabets[of], k=5)) for _ in range(30))

    labels = [of for of in alphabets for _ in range(40)]
    model = language.fit([text(of) for of in labels], labels)
    assert all(model.predict(text(of))[0] == of for of in labels)
    assert model.predict(None) == model.predict("12 !") == ("und", 0.0)
    assert language.fit([], []).predict("word")[0] == "und"


def test_quality_counts_and_verdict(spark):
    good = " ".join(["the river and the stone of a market in the city is old"] + prose(random.Random(1), 90)) + "."
    texts = [good, good.upper().replace(" ", "!! "), "spam " * 200, "short text", "a b\na b\n\n \n" * 30, good.replace(" ", " | ")]
    rows = {r.doc_id: r for r in quality.judged(docs_of(spark, texts)).select("doc_id", "quality.*").collect()}
    assert [rows[i].kept for i in range(6)] == [True, False, False, False, False, False]
    assert (rows[4].n_words, rows[4].n_dup_lines, rows[4].n_repeat_words) == (120, 59, 120)
    assert rows[2].base_failed and rows[6].base_failed and not rows[1].base_failed


def test_long_texts_in_other_languages_are_kept(spark):
    rng = random.Random(13)
    texts = []
    for letters in ("абвгдежзиклмнопрст", "αβγδεζηθικλμνξοπρστ", "abdeghiklmnoprstuvz"):
        sentences = [" ".join("".join(rng.choices(letters, k=rng.randint(3, 9))) for _ in range(12)) for _ in range(30)]
        texts.append(" ".join(s.capitalize() + "." for s in sentences))
    rows = quality.judged(docs_of(spark, texts)).collect()
    assert [row.doc_id for row in rows if row.quality.kept] == [0, 1, 2]


def test_personal_data():
    text = "Mail é a.b@mail.example.org or 10.0.0.255, 10.0.0.256; card 4111 1111 1111 1111, 4111 1111 1111 1112; +49 (170) 1234567"
    found = [(kind, text[a:b]) for kind, a, b, _ in pii.find(text)]
    assert found == [
        ("email", "a.b@mail.example.org"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"),
        ("phone", "+49 (170) 1234567"),
    ]
    assert [s[0] for s in pii.find("my IBAN DE89 3704 0044 0532 0130 00 PLEASE")] == ["iban"]
    assert pii.find("DE88 3704 0044 0532 0130 00") == pii.find("@" * 5000) == pii.find("1" * 50000) == []


def test_boilerplate_stays_once(spark):
    rng = random.Random(4)
    texts = [" ".join(prose(rng, 60)) + f"\nAll rights reserved by example number {i}\n" + " ".join(prose(rng, 60)) for i in range(6)]
    texts += [texts[0]] * 5 + ["Les.\n" + " ".join(prose(rng, 30)) for _ in range(4)]
    rows = line_templates.drop_boilerplate(docs_of(spark, texts)).collect()
    assert len(rows) == len(texts) + 3
    kept = {row.doc_id: row.text for row in rows}
    assert "reserved" in kept[0] and not any("reserved" in kept[i] for i in range(1, 6))
    assert [i for i in range(11, 15) if "Les." in kept[i]] == [11] and kept[15] is None and kept[16] == ""


def test_rows_of_numbers_stay(spark):
    rng = random.Random(11)

    def table(label):
        return "\n".join(f"{label}{rng.randrange(99)} {rng.randrange(999)} {rng.randrange(9999)} 0.{rng.randrange(999)}" for _ in range(3))

    texts = [" ".join(prose(rng, 30)) + "\n" + table(label) + "\n---\n\nPage 3 of 12" for label in ("", "Total ") for _ in range(6)]
    docs = docs_of(spark, texts).withColumn("_key", F.lit("clash")).withColumn("numbers", F.lit("clash"))
    kept = {row.doc_id: row.text for row in line_templates.drop_boilerplate(docs).collect()}
    assert [i for i, text in enumerate(texts) if kept[i] == text] == [0]
    assert all(kept[i] == text.removesuffix("\nPage 3 of 12") for i, text in enumerate(texts) if i)


def test_families_of_lines_with_the_same_start(spark):
    rng = random.Random(5)
    lines = [f"Read more about {''.join(rng.choices('abcdef', k=9))} in our travel guide" for _ in range(12)]
    lines += ["Read more about this topic on our blog"] * 4
    texts = ["\n".join([" ".join(prose(rng, 40)), line, " ".join(prose(rng, 41))]) for line in lines]
    rows = line_templates.drop_boilerplate(docs_of(spark, texts)).collect()
    assert sorted(row.doc_id for row in rows if "Read more" in (row.text or "")) == [0, 12]


def test_long_passages_are_dropped_but_copies_stay(spark):
    rng = random.Random(6)
    passage = " ".join(prose(rng, 60))
    texts = [passage + "\n" + " ".join(prose(rng, 40)) for _ in range(5)]
    copied = [" ".join(prose(rng, 20)) for _ in range(20)]
    texts += ["\n".join([*copied, " ".join(prose(rng, 20))]) for _ in range(4)]
    kept = {row.doc_id: row.text for row in line_templates.drop_boilerplate(docs_of(spark, texts)).collect()}
    assert [i for i in range(5) if passage in kept[i]] == [0]
    assert all(kept[i] == texts[i] for i in range(5, 9))


def test_archive_round_trip(spark, tmp_path):
    rows = [(3, "http://www.b.example/x y", "<p>é</p>"), (1, "http://a.example/", "WARC/1.1\r\n\r\nsame"), (2, None, "<p>é</p>"),
            (4, "http://a.example/", None), (5, "http://a.example/", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc.write_archives(pages, str(tmp_path / "archives"))
    index = warc.read_index(pages, str(tmp_path / "archives")).collect()
    assert [(row.url_key, row.page_id) for row in index] == sorted((row.url_key, row.page_id) for row in index)
    found = {row.page_id: (row.record_type, row.refers_to, row.payload_bytes) for row in index}
    assert found == {"1": ("response", None, 16), "2": ("response", None, 9), "3": ("revisit", "2", 9),
                     "4": ("response", None, 0), "5": ("revisit", "4", 0)}


@pytest.mark.parametrize("k", [0, 1, 2, 3, 7])
def test_loser_tree_merges(k):
    rng = random.Random(k)
    runs = [sorted((rng.choice("abc"), str(rng.randint(0, 9)), str(rng.randint(0, 99))) for _ in range(rng.randint(0, 20))) for _ in range(k)]
    runs = [sorted(run, key=warc._order) for run in runs]
    assert list(warc.merge_runs(runs)) == sorted((e for run in runs for e in run), key=warc._order)


def test_checksums_of_a_store_match(spark):
    rows = token_store.store(docs_of(spark, ["one two"])).select("ids", F.crc32("ids").alias("crc")).collect()
    assert all(zlib.crc32(row.ids) == row.crc for row in rows)
