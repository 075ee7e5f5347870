"""Source divergence against plain Python over small invented texts."""

import random
import re
from collections import Counter, defaultdict

from macrocast.llm import divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
SCHEMA = "doc_id int, text string, lang string, source string, term string, n int"


def gap(p, q):
    return (p - q) ** 2 // q


def expected(rows):
    """All rows that the audit should return, from (text, lang, source)."""
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = TERM.findall((text or "").translate(LOWER))
        counts[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    found = set()
    for lang in docs:
        kept = [term for term, n in docs[lang].items() if n >= 3]
        sources = [s for at, s in counts if at == lang]
        counts[lang, None] = sum((counts[lang, s] for s in sources), Counter())
        shares = {}
        for s in [*sources, None]:
            size = sum(counts[lang, s][t] for t in kept) + len(kept)
            shares[s] = {t: 1 + 10**9 * (counts[lang, s][t] + 1) // size for t in kept}
        for s in sources:
            own = {o: sum(gap(shares[s][t], shares[o][t]) for t in kept) for o in sources if o != s}
            above = [t for t in kept if counts[lang, s][t] and shares[s][t] > shares[None][t]]
            terms = {t: gap(shares[s][t], shares[None][t]) for t in above}
            for part, values, top in (("pair", own, None), ("term", terms, 200)):
                ranked = sorted(values.items(), key=lambda item: (-item[1], item[0].encode()))[:top]
                found |= {(lang, s, part, item, value, i + 1) for i, (item, value) in enumerate(ranked)}
        del counts[lang, None]
    return found


def test_equals_plain_counting(spark):
    rng = random.Random(5)
    words = ["river", "Stone", "naïve", "ΣΑΣ", "漢字", "x", "it's", "a1b", "MARKET", "[cloud]", *(f"w{chr(97 + i)}" for i in range(20))]
    rows = []
    for _ in range(300):
        source = rng.choice(["a", "b", "b", "b", "c", "é", None])
        text = " ".join(rng.choices(words, weights=range(1, len(words) + 1), k=rng.randint(0, 25)))
        rows.append((text, rng.choice(["en", "en", "de", None]), source))
    rows += [(None, "en", "a"), ("", "en", "without terms"), ("once only", "fr", "a"), ("12 !", "fr", "b"), ("same", "es", "a")]
    rows += [("river " * 50_000, "en", "long")] + [("copied text", "de", "b")] * 50
    table = spark.createDataFrame([(i, *row, "clash", 1) for i, row in enumerate(rows)], SCHEMA)
    assert set(map(tuple, divergence.source_divergence(table.repartition(5)).collect())) == expected(rows)


def test_empty_table(spark):
    assert divergence.source_divergence(spark.createDataFrame([], SCHEMA)).collect() == []


def test_counts_are_sent_on_in_parts(spark, monkeypatch):
    rows = [(f"one two {'three' * (i % 4)}", "en", "ab"[i % 2]) for i in range(40)]
    monkeypatch.setattr(divergence, "HELD", 1)
    table = spark.createDataFrame([(i, *row, "", 0) for i, row in enumerate(rows)], SCHEMA)
    assert set(map(tuple, divergence.source_divergence(table).collect())) == expected(rows)
