import random
import re
from collections import Counter

from fleetwatch.llm.queries import document_rules, rule_ablations
from fleetwatch.llm.quality_rules import POLICIES, RULES, ablations, fails, rule_ledger


def slow_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = list(zip(words, words[1:], words[2:]))
    counts = Counter(windows)
    covered = {j for i, w in enumerate(windows) if counts[w] > 1 for j in (i, i + 1, i + 2)}
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(covered),
    )


def texts():
    rng = random.Random(3)
    out = [None, "", " \n\t", "a", "a a a", "a a a a", "x y\n x y\nx y\n\n \nx y", "É😀 <b> | $5\r\n\x1c \xa0 A"]
    for _ in range(60):
        out.append("".join(rng.choice("abAB#") * rng.randint(1, 2) + rng.choice("  \n\t") for _ in range(rng.randint(1, 120))))
    return out + ["one two three four " * 3000, " ".join(map(str, range(20000)))]


def test_measures_match_brute_force(spark):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts())], "doc_id long, text string, words int")
    ledger = rule_ledger(docs)
    got = ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()
    assert {r[0]: tuple(r[1:]) for r in got} == {i: slow_measures(t) for i, t in enumerate(texts())}
    assert rule_ledger(docs.limit(0)).count() == 0


def test_policies_and_ablations(spark):
    docs = spark.createDataFrame(
        [(1, "word " * 60), (2, "few"), (3, " ".join(f"w{i}$" for i in range(60))), (4, " ".join(f"w{i}" for i in range(60)))],
        "doc_id long, text string",
    )
    ledger = rule_ledger(docs)
    failed = {p: {r.doc_id for r in ledger.where(fails(p)).collect()} for p in POLICIES}
    assert failed == {"base": {1, 2}, "v1": {1, 2, 3}, "v2": {1, 2, 3}}
    rows = {(r.policy, r.rule): (r.n_failed, r.n_failed_alone) for r in ablations(ledger).collect()}
    assert rows["base", "few_words"] == (1, 1)
    assert rows["v1", "many_symbols"] == (1, 1)
    assert set(rows) == {(p, rule) for p, rules in POLICIES.items() for rule in rules}
    assert set(RULES) == set(POLICIES["v2"])


def test_jobs_apply_every_rule(spark, scratch):
    fine = [f"w{i}" for i in range(60)]
    texts = {
        "fine": " ".join(fine),
        "repeated_lines": "\n".join(fine + ["again"] * 2 + ["x", "x", "y", "y"] * 10),
        "odd_word_length": " ".join(w * 8 for w in fine),
        "shouting": " ".join(f"LOUD{i}" for i in range(60)),
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id string, text string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    rows = document_rules(spark, scratch).where("not base_failed").collect()
    assert {r.doc_id: r.kept for r in rows} == {name: name == "fine" for name in texts}
    alone = {r.rule: r.n_failed_alone for r in rule_ablations(spark, scratch).where("policy = 'v2'").collect()}
    assert alone == {rule: int(rule in texts) for rule in RULES}
