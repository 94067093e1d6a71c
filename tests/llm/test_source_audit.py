import random
import re
from collections import Counter, defaultdict

import pytest

from fleetwatch.llm.source_audit import source_divergence

DDL = "doc_id long, text string, lang string, source string, term string"


def plain(rows, min_docs, top):
    """The same report by dictionaries, with Python's own exact numbers."""
    counts, docs, groups = defaultdict(Counter), defaultdict(Counter), set()
    for _, text, lang, source, _ in rows:
        lang, source = lang or "", source or ""
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered)
        groups.add((lang, source))
        counts[lang, source].update(words)
        docs[lang].update(set(words))
    result = set()
    for lang in {g[0] for g in groups}:
        kept = [t for t, n in docs[lang].items() if n >= min_docs]
        sources = sorted(s for g, s in groups if g == lang)
        counts[lang, None] = sum((counts[lang, s] for s in sources), Counter())
        share = {}
        for s in [*sources, None]:
            total = sum(counts[lang, s][t] for t in kept) + 5 * len(kept)
            share[s] = {t: 1 + 10**9 * (counts[lang, s][t] + 5) // total for t in kept}
        for s in sources:
            pairs = [(o, sum(abs(share[s][t] - share[o][t]) for t in kept)) for o in sources if o != s]
            terms = [(t, share[s][t] - share[None][t]) for t in kept if counts[lang, s][t] and share[s][t] > share[None][t]]
            for part, found, last in (("pair", pairs, None), ("term", terms, top)):
                found = sorted(found, key=lambda x: (-x[1], x[0].encode()))[:last]
                result |= {(lang, s, part, item, value, i) for i, (item, value) in enumerate(found, 1)}
    return result


@pytest.mark.parametrize("block_terms", [7, 4_096])
def test_equals_plain_counting(spark, block_terms):
    rng = random.Random(2)
    words = [f"Wort{chr(97 + i % 26)}{chr(97 + i // 26)}é" for i in range(60)]
    rows = []
    for i in range(400):
        source = rng.choice(["a", "b", "c", None])
        start = {"a": 0, "b": 20}.get(source, 0)
        text = rng.choice([" ", "\n", "7", "--"]).join(rng.choices(words[start : start + 40], k=rng.randint(0, 30)))
        rows.append((i, text, rng.choice(["de", "fr", "fr", None]), source, "a column of another name"))
    rows += [(None, None, "de", "silent", None), (1, "", "alone", "a", None), (2, "few words", "two", "a", None), (3, "", "two", "b", None)]
    rows += [(4, "the " * 50_000, "de", "a", None), rows[0], rows[0]]
    got = source_divergence(spark.createDataFrame(rows, DDL).repartition(3), 30, 20, block_terms).collect()
    want = plain(rows, 30, 20)
    assert len(got) == len(want) and {tuple(r) for r in got} == want
    assert ("two", "a", "pair", "b", 0, 1) in want


def test_no_documents(spark):
    assert source_divergence(spark.createDataFrame([], DDL)).count() == 0
