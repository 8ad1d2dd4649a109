"""What is measured and found in single texts, compared with plain readings of small made-up ones."""

import random
import re
from collections import Counter
from re import _parser as parser

from pyspark.sql import functions as F

from tests.llm import rows
from tests.llm.test_dedup import LOWER, WORDS
from tickbars.llm import decontamination, license_rules, licenses, personal_data, quality, toxicity

ALNUM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+").findall


def test_ledger_measures_and_policies(spark):
    texts = [*rows.texts(4), "# a|b <c>\nsame line\nsame line\n \n \n!!!"]
    found = quality.measured(rows.documents(spark, texts))
    ledger = {r.doc_id: r for r in found.collect()}
    for i, text in enumerate(texts):
        words, seen, again = WORDS(text or ""), set(), 0
        windows = Counter(zip(words, words[1:], words[2:], strict=False))
        repeated = {k + j for k in range(len(words) - 2) if windows[tuple(words[k : k + 3])] > 1 for j in range(3)}
        for line in (text or "").split("\n"):
            if WORDS(line):
                again, seen = again + (line in seen), seen | {line}
        facts = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), again, len(repeated))
        r = ledger[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == facts
        assert r.failures & 3 == (len(words) < 50) + 2 * (100 * len(repeated) > 50 * len(words))
    costs = {r.rule: (r.n_failing, r.n_failing_alone) for r in quality.ablations(found, "base").collect()}
    bits = Counter(r.failures & 3 for r in ledger.values())
    assert costs == {"few_words": (bits[1] + bits[3], bits[1]), "repeated_words": (bits[2] + bits[3], bits[2])}


def test_license_statements_and_what_covers_them(spark):
    texts = [
        "Licensed under the Apache License, Version 2.0. See the MIT_LICENSE!",
        "the general\npublic license; submit license", None, "", "nothing here", "SPDX-License-Identifier: MIT",
    ]
    found = {r.doc_id: r for r in licenses.license_scan(rows.documents(spark, texts)).collect()}
    assert [(p.first, p.label) for p in found[0].phrases] == [(10, "mit"), (3, "apache")]
    assert [(d.first, d.last, d.label) for d in found[0].detections] == [(0, 7, "apache-2.0"), (9, 11, "mit")]
    assert [(p.first, p.label) for p in found[1].phrases] == [(1, "gpl")] and found[1].n_words == 6
    assert not any(found[i].phrases or found[i].detections for i in (2, 3, 4))
    assert found[5].detections[0].confidence == 1.0


def _matches(pattern):
    """Texts that a pattern matches: each alternative, each optional part with and without."""
    found = [""]
    for kind, value in pattern:
        name = str(kind)
        if name == "LITERAL":
            more = [chr(value)]
        elif name == "NOT_LITERAL":
            more = ["x"]
        elif name == "IN":
            more = [chr(v if isinstance(v, int) else v[0]) for _, v in value]
        elif name == "BRANCH":
            more = [m for branch in value[1] for m in _matches(branch)]
        elif name == "SUBPATTERN":
            more = _matches(value[-1])
        elif name == "MAX_REPEAT":
            least, most, part = value
            more = [m * n for n in sorted({least, max(1, least)} if most else {0}) for m in _matches(part)]
        else:
            assert name == "ASSERT_NOT"
            more = [""]
        found = [f + m for f in found for m in more]
    return list(dict.fromkeys(found))


def test_an_example_of_every_license_rule_is_found(spark):
    rules = license_rules.rules()
    examples = [_matches(parser.parse(r.pattern))[0] for r in rules]
    texts = [e.title().replace(" ", gap) for e in examples for gap in (" ", ",\n", "-")]
    found = {r.doc_id: r.detections for r in licenses.license_scan(rows.documents(spark, texts)).collect()}
    assert [texts[i] for i in range(len(texts)) if not found[i]] == []


def test_every_match_of_a_license_rule_holds_its_keyword():
    for rule in license_rules.rules():
        for example in _matches(parser.parse(rule.pattern)):
            assert re.fullmatch(rule.pattern, example) and rule.keyword in example
            assert re.search(license_rules.GATE, example.title().replace(" ", "-\n"))


def test_fixed_patterns_match_plain_regular_expressions():
    def luhn(digits):
        return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0

    def plain(text):
        only = lambda m: re.sub(r"\D", "", m.group())
        found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        ips = re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
        found += [("ip", *m.span()) for m in ips if all(int(x) <= 255 for x in m.group().split("."))]
        cards = re.finditer(r"[0-9]([\x20-]?[0-9])+", text)
        found += [("card", *m.span()) for m in cards if 16 <= len(only(m)) <= 19 and luhn(only(m))]
        phones = re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
        return found + [("phone", *m.span()) for m in phones if 8 <= len(only(m)) <= 15]

    rng = random.Random(5)
    bits = ["a", "b@", "@", "c.d", ".", "1", "22", "255.", "300.", "+1", "(", " ", "-", "4111111111111111", "\n", "é", "%", "x@y.z", "1.2.3.4"]
    for _ in range(5000):
        text = "".join(rng.choice(bits) for _ in range(rng.randint(1, 14)))
        assert personal_data.fixed_spans(text) == plain(text)


def test_identifiers_are_learned_from_their_surroundings(spark):
    # made-up addresses and keys stand after the same word; other numbers do not
    texts = [f"write to user{i}@mail.example now" for i in range(30)] + ["write to KEY-44812-X now", "in room 1234-5678-x it is", None, ""]
    found = {r.doc_id: r for r in personal_data.personal_data(rows.documents(spark, texts)).collect()}
    assert [(s.kind, s.start, s.end) for s in found[0].fixed] == [("email", 9, 27)] and not found[0].learned
    assert [(s.start, s.end) for s in found[30].learned] == [(9, 20)]
    assert not any(found[i].learned or found[i].fixed for i in (31, 32, 33))


def test_quoted_identifiers_are_learned_from_quoted_seeds(spark):
    # made-up addresses and keys
    texts = [f'{{"owner": "user{i}@mail.example", "size": 3}}' for i in range(30)]
    texts += ['{"owner": "KEY-44812-X", "size": 3}', 'owner="KEY-44813-X" size=3', 'room "1234-5678-x" is']
    found = {r.doc_id: r for r in personal_data.personal_data(rows.documents(spark, texts)).collect()}
    assert [texts[i][s.start : s.end].split('"')[-1] for i in (30, 31) for s in found[i].learned] == ["KEY-44812-X", "KEY-44813-X"]
    assert not found[32].learned


def test_ordinary_words_next_to_values_teach_nothing(spark):
    # made-up addresses; "the" and "of" stand by other words as often
    texts = [f"the user{i}@mail.example of the house and the end of it" for i in range(30)] + ["the 1998-2004 of the war"]
    found = personal_data.personal_data(rows.documents(spark, texts)).collect()
    assert not any(r.learned for r in found)


def test_benchmark_windows_are_found_exactly(spark):
    texts = rows.texts(6)
    items = [(1, texts[10]), (2, "Kal pun"), (30, texts[12][:90]), (4, None), (5, ""), (6, "one")]
    windows = {}
    for item, text in items:
        words = ALNUM((text or "").translate(LOWER))
        for k in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[k : k + 10]), set()).add(str(item))
    frame = spark.createDataFrame(items, "item_id long, text string")
    for block_bytes in (1 << 20, 200):
        found = {r.doc_id: r for r in decontamination.contamination(rows.documents(spark, texts), frame, 10, block_bytes).collect()}
        for i, text in enumerate(texts):
            words, hit, names = ALNUM((text or "").translate(LOWER)), set(), set()
            for window, owners in windows.items():
                for k in range(len(words) - len(window) + 1):
                    if tuple(words[k : k + len(window)]) == window:
                        hit, names = hit | set(range(k, k + len(window))), names | owners
            assert {w for s in found[i].spans for w in range(s.first, s.end)} == hit
            assert (found[i].n_words, found[i].items) == (len(words), sorted(names))


def test_toxic_texts_of_held_out_rows_score_higher(spark):
    # made-up insults: "zorgel" and "blimpo" only occur in texts labelled toxic
    rng = random.Random(8)
    plain = [f"w{k}" for k in range(80)]
    toxic = [rng.random() < 0.3 for _ in range(600)]
    texts = [" ".join(rng.choices(plain, k=40) + rng.choices(["zorgel", "blimpo"], k=3) * t) for t in toxic]
    labels = spark.createDataFrame([(i, int(t)) for i, t in enumerate(toxic)], "doc_id long, toxic int")
    found = toxicity.toxicity(rows.documents(spark, [*texts, None, ""]), labels).where("held_out").collect()
    right = [(r.score >= 0.5) == toxic[r.doc_id] for r in found if r.doc_id < 600]
    assert len(right) > 80 and sum(right) >= 0.95 * len(right)


def test_toxicity_without_labels_still_scores(spark):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    found = toxicity.toxicity(rows.documents(spark, ["fine words", None, "you stupid idiot"]), labels).select(F.col("score")).collect()
    assert all(0 <= r.score <= 1 for r in found) and len(found) == 3


def test_rows_are_judged_by_their_own_text(spark):
    good, leaked = " ".join(f"word{i}" for i in range(80)), " ".join(f"item{i}" for i in range(70))
    table = [(1, good, 5), (1, "bad", 6), (None, "bad", 7), (None, good, 8), (2, None, 9), (1, leaked, 10)]
    documents = spark.createDataFrame(table, "doc_id long, text string, failures int")
    kept = quality.good_documents(documents)
    assert kept.columns == documents.columns and sorted(r.failures for r in kept.collect()) == [5, 8, 10]
    assert "Exchange" not in kept._jdf.queryExecution().executedPlan().toString()
    items = spark.createDataFrame([(None, leaked[20:300]), ("x", None)], "item_id string, text string")
    clean = decontamination.without_contaminated(documents, items)
    assert sorted(r.failures for r in clean.collect()) == [5, 6, 7, 8, 9]


def test_machine_made_keys_are_learned_where_they_keep_standing(spark):
    rng = random.Random(8)
    # made-up keys, not real credentials
    keys = ["".join(rng.choice("abcdef") + rng.choice("0123456789") for _ in range(16)) for _ in range(24)]
    texts = [f'some words and secretkey = "{k}" then more of them' for k in keys]
    # such a value by itself, and ordinary numbers elsewhere, are left alone
    texts += ["of a1b2c3d4e5f6a7b8c9 once"] + [f"the years 2019-202{k} of peace" for k in range(9)] * 3 + [None, ""]
    found = {r.doc_id: r for r in personal_data.personal_data(rows.documents(spark, texts)).collect()}
    learned = {i: [texts[i][s.start : s.end] for s in r.learned] for i, r in found.items() if r.learned}
    assert learned == {i: [k] for i, k in enumerate(keys)} and not any(r.fixed for r in found.values())
