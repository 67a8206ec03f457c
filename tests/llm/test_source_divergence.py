import random
import re
from collections import Counter, defaultdict

from churnkit.llm.source_divergence import audit_sources

SCHEMA = "doc_id long, text string, lang string, source string, term string, folder int, n double"


def by_hand(rows, min_docs, top):
    """The definition, with every term of every two sources."""
    texts, held = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        texts[lang or "", source or ""].update(words)
        held[lang or ""].update(set(words))
    for lang in held:
        kept = {w for w, n in held[lang].items() if n >= min_docs}
        own = {source: counts for (l, source), counts in texts.items() if l == lang}
        own_total = {s: sum(c[w] for w in kept) for s, c in own.items()}
        p = lambda count, total: 1 + 10**9 * (count + 2) // (total + 2 * len(kept))
        f = lambda p, q: (p - q) ** 2 // (p + q)
        for s, counts in own.items():
            pairs = [(-sum(f(p(counts[w], own_total[s]), p(own[o][w], own_total[o])) for w in kept), o) for o in own if o != s]
            above = []
            for w in kept:
                mine, langs = p(counts[w], own_total[s]), p(sum(c[w] for c in own.values()), sum(own_total.values()))
                if counts[w] and mine > langs:
                    above.append((-f(mine, langs), w))
            for part, found in ("pair", sorted(pairs)), ("term", sorted(above, key=lambda x: (x[0], x[1].encode()))[:top]):
                yield from ((lang, s, part, item, -value, rank) for rank, (value, item) in enumerate(found, 1))


def test_equals_comparing_all_terms(spark):
    draw = random.Random(3)
    words = ["The", "the", "É", "é", "naïve", "x", "don't", "a1b", "漢字", "😀", "\x7fz", "Zoo", "rare", "Ünder_score"]
    rows = []
    for k in range(400):
        lang, source = draw.choice(["en", "de", "", None]), draw.choice(["a", "b", "b", "b", "c", None, "", "Ω"])
        text = draw.choice([None, "", " ", " ".join(draw.choices(words, range(1, 15), k=draw.randint(1, 40)))])
        rows.append((k, text, lang, source, "x", 1, 2.0))
    rows += rows[:20]
    rows += [(900 + k, "only few", "a/b=c " * 60, f"s{k}", "x", 1, 2.0) for k in range(3)]  # no term is kept
    rows += [(950 + k, f"word{k}", "xx", "s", "x", 1, 2.0) for k in range(12)]  # documents enough, but no term in enough of them
    found = audit_sources(spark.createDataFrame(rows, SCHEMA).repartition(3), min_docs=8, top_terms=4)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, found.collect())) == sorted(by_hand(rows, 8, 4))


def test_empty_table(spark):
    assert audit_sources(spark.createDataFrame([], SCHEMA)).count() == 0
