"""Filter audit, toxicity and infilling against plain versions, over rows made for the test."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from tallyspark.llm.filter_audit import audit_filters, path_counts
from tallyspark.llm.infilling import fill_in_middle, restored_text
from tallyspark.llm.toxicity import decoder, letter_costs, score_toxicity, word_reader

WORD = re.compile(r"[^\x20\x09-\x0D]+")
UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, part string, filter string, form string, toxic int, draw0 int"


def invented_texts() -> list[str | None]:
    """Made-up texts: odd spacing, markers, control characters, copies, one long text."""
    draw = random.Random(11)
    words = ["".join(draw.choices("abcdeé", k=draw.randint(1, 6))) for _ in range(400)]
    texts: list[str | None] = [None, "", " ", "\n\t ", "one", " one", "one ", "a\x0bb\x0cc", "ends <P> early"]
    texts += ["nul \x00 and \x00\x02 marks \x00", "𝒳 ß x y", "<", "<P <S <M ", "x" * 300]
    for number in range(80):
        text = "".join(draw.choice(words) + draw.choice([" ", "  ", "\n"]) for _ in range(draw.randint(1, 500)))
        texts.append(text.upper() if number % 9 == 0 else text + "#" * (number % 4 == 0))
    return texts + texts[20:40] + ["long words " * 60_000]


@pytest.fixture(scope="module")
def documents(spark):
    sources = [None, "", "a", "b", "b", "b"]
    rows = [(n, text, sources[n % 6], "x", "y", "z", 1, 2) for n, text in enumerate(invented_texts())]
    rows += [rows[30], rows[30], (None, "no id", "a", "x", "y", "z", 1, 2)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


def fails(text: str) -> set[str]:
    words = WORD.findall(text)
    capitals = sum("A" <= letter <= "Z" for letter in text)
    failed = {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * capitals > 2 * len(text),
        "D": re.search(r"[#$%&*|]", text) is not None,
    }
    return {name for name, own in failed.items() if own}


def test_audit_equals_running_the_filters_in_every_order(spark, documents):
    labels = {n: (n % 2, int(n % 5 == 0)) for n in range(0, 100, 3)}
    marks = spark.createDataFrame(
        [(n, good, toxic, "x") for n, (good, toxic) in labels.items()] + [(3, None, None, "x")],
        "doc_id long, quality int, toxic int, part string",
    )
    rows = [(row.doc_id, row.text or "", row.source or "") for row in documents.collect()]
    first: dict[str, int] = {}
    for one, text, _ in rows:
        if one is not None:
            first[text] = min(one, first.get(text, one))
    judged = [
        (part, fails(text) | ({"E"} if one is not None and one > first[text] else set()), *labels.get(one, (0, 0)))
        for one, text, part in rows
    ]
    expected, shapley = {}, Counter()
    for part in {part for part, *_ in judged}:
        own = [one for one in judged if one[0] == part]
        for order in map("".join, permutations("ABCDE")):
            left = own
            for step, name in enumerate(order, start=1):
                removed = [one for one in left if name in one[1]]
                left = [one for one in left if name not in one[1]]
                failing = [one for one in own if name in one[1]]
                shapley[part, name] += len(removed)
                expected[part, order, step] = (
                    len(left),
                    len(removed),
                    len(failing) - len(removed),
                    sum(one[1] == {name} for one in own),
                    sum(one[2] == 1 for one in removed),
                    sum(one[3] == 1 for one in removed),
                )
    found = audit_filters(documents, marks).collect()
    assert len(found) == len(expected)
    assert {tuple(row[:3]): tuple(row[3:9]) for row in found} == expected
    assert all(row.shapley == shapley[row.part, row.filter_order[row.step - 1]] for row in found)


def test_paths_add_up_to_all_orders():
    reach, leave = path_counts(5)
    assert reach[-1] == leave[0] == 120
    assert all(reach[state] * leave[state] == [120, 24, 12, 12, 24, 120][state.bit_count()] for state in range(32))


def test_infilling_equals_cutting_one_text_at_a_time(documents):
    cut = fill_in_middle(documents)
    found = cut.withColumn("restored", restored_text(F.col("output"), F.col("form"))).collect()
    texts = {row.doc_id: row.text or "" for row in documents.collect()}
    assert len(found) == documents.count()
    forms = Counter()
    for row in found:
        text = texts[row.doc_id]
        units = UNIT.findall(text)
        digest = hashlib.sha256(f"42:{'' if row.doc_id is None else row.doc_id}".encode()).hexdigest()
        draws = [int(digest[8 * n : 8 * n + 8], 16) for n in range(4)]
        first, last = sorted(draw % (len(units) + 1) for draw in draws[:2])
        prefix, middle, suffix = ("".join(own) for own in (units[:first], units[first:last], units[last:]))
        form = "spm" if draws[3] % 100 < 80 else "psm"
        if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= 50:
            form = "plain"
        output = {
            "plain": text,
            "psm": f"<P>{prefix}<S>{suffix}<M>{middle}",
            "spm": f"<S>{suffix}<P>{prefix}<M>{middle}",
        }[form]
        sizes = (None, None) if form == "plain" else (len(prefix), len(middle))
        assert (row.n, row.form, row.prefix_chars, row.middle_chars) == (len(units), form, *sizes)
        assert row.output == output
        assert row.restored == text
        forms[form] += 1
    assert min(forms[form] for form in ("plain", "psm", "spm")) > 0


INSULTS = ("blockhead", "nitwit", "rotter")


@pytest.fixture(scope="module")
def posts(spark):
    """Made-up posts; every fifth holds an insult of a list made for the test."""
    draw = random.Random(2)
    words = ["garden", "river", "walking", "slowly", "under", "bridges", "with", "people", "in", "the", "morning", "sun"]
    rows = []
    for number in range(600):
        text = draw.choices(words, k=60)
        if number % 5 == 0:
            text.insert(draw.randrange(60), draw.choice(INSULTS))
        rows.append((number, " ".join(text), int(number % 5 == 0)))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int").repartition(3).cache()


def test_disguised_words_are_restored(posts):
    costs = letter_costs(posts)
    decode, read = decoder(costs), word_reader(costs)
    disguised = ["bl0ckh3ad", "n1tw1t", "b.l.o.c.k.h.e.a.d", "rrrotterrr", "n*twit", "r0tt3r", "g@rden", "wa1k1ng"]
    assert [decode(word) for word in disguised] == [
        "blockhead", "nitwit", "blockhead", "rotter", "nitwit", "rotter", "garden", "walking"
    ]
    assert read("The  Garden, walking!!! (in) ***") == ["the", "garden", "walking", "in", ""]
    assert "nitwit" in read("you n i t w i t there")


def test_toxic_documents_are_found_behind_disguises(spark, posts):
    hidden = {
        1000: "people in the garden n1tw1t under the sun",
        1001: "river walking b l o c k h e a d slowly",
        1002: "the rooootter with people",
        1003: "the garden in the morning sun 2nd of 10 bridges",
        1004: "",
        1005: None,
        1006: "walking " * 100_000,
    }
    everything = posts.unionByName(
        spark.createDataFrame([(one, text, None) for one, text in hidden.items()], posts.schema)
    ).withColumn("score", F.lit("x"))
    known = posts.where("doc_id % 4 > 0").select("doc_id", "toxic")
    found = {row.doc_id: row for row in score_toxicity(everything, known).collect()}
    assert len(found) == 607
    assert all((found[row.doc_id].score >= 0.5) == (row.toxic == 1) for row in posts.collect())
    assert [found[one].score >= 0.5 for one in hidden] == [True, True, True, False, False, False, False]
    assert found[1001].evidence == ["blockhead"]


def test_a_copied_passage_is_no_evidence(spark, posts):
    copies = [(n, "some odd passage that was copied very often", 1) for n in range(2000, 2200)]
    everything = posts.unionByName(spark.createDataFrame(copies, posts.schema))
    scored = score_toxicity(everything, everything.select("doc_id", "toxic"))
    assert scored.where("array_contains(evidence, 'passage')").count() == 0
    assert scored.where("doc_id < 2000 and score >= 0.5").count() == 120


def test_no_documents(spark):
    empty = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit_filters(empty, labels).count() == 0
    assert fill_in_middle(empty).count() == 0
    assert score_toxicity(empty, labels).count() == 0
