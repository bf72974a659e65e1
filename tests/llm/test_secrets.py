"""Held-out accuracy on findings made up for the test, and odd rows."""

import random

from pyspark.sql import functions as F

from tarmac.llm.secrets import find_candidates, judge_findings, train_forest

WORDS = ["release", "deploy", "server", "config", "archive", "report", "station", "runway"]


def _made_up(r: random.Random) -> tuple[str, bool]:
    """A sentence with a credential or something that resembles one; none of them is real."""
    mixed = "".join(r.choices("ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnpqrstuvwxyz0123456789", k=r.randrange(20, 44)))
    hexes = "".join(r.choices("0123456789abcdef", k=40))
    short = "".join(r.choices("ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnpqrstuvwxyz!$%", k=r.randrange(8, 12)))
    a, b = r.choices(WORDS, k=2)
    return r.choice([
        (f"the {a} has password = \"{mixed}\" for the {b}", True),
        (f"set api token: {hexes}0 before the {b}", True),
        (f"the {a} has password = '{short}' for the {b}", True),
        (f"the {a} has password = {b}_{a} for the {b}", False),
        (f"see commit {hexes}0 of the {a}", False),
        (f"open https://{a}.example.com/{b}/{a}-{r.randrange(99)}.html in the {a}", False),
        (f"the {a} is {b}_{a}_{r.randrange(1000)}_{b} now", False),
        (f"write to {a}.{b}{r.randrange(100)}@mail.example.com today", False),
    ])


def test_forest_on_held_out_findings(spark):
    r = random.Random(3)
    rows = [(i, *_made_up(r)) for i in range(1500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, truth boolean")
    found = find_candidates(docs, WORDS).join(docs.select("doc_id", "truth"), "doc_id")
    forest = train_forest(found.where("doc_id < 1000"), "truth")
    judged = judge_findings(found.where("doc_id >= 1000"), forest)
    right, total = judged.agg(F.count_if(F.col("truth") == F.col("is_secret")), F.count("*")).first()
    assert total >= 500 and right >= 0.97 * total
    assert "features" in judged.columns and judged.where("score < 0 or score > 1").count() == 0


def test_values_after_a_credential_name_are_candidates(spark):
    # All of these credentials are made up.
    texts = {
        'password = "hunter"': ["hunter"], "DB_PASSWORD=ab$cd!ef, next": ["ab$cd!ef"], '{"api_key": "OnlyLettersHere"}': ["OnlyLettersHere"],
        "the passphrase is 'four plain made words'": ["four plain made words"], 'token: "a\\"b"': ['a\\"b'], "secret='open": ["open"],
        "token = " + "0a" * 20: ["0a" * 20], "tokens of thanks, no secret": [], "password:": []}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = find_candidates(docs, WORDS).orderBy("doc_id", "start").collect()
    assert [[x.value for x in found if x.doc_id == i] for i in range(len(texts))] == list(texts.values())


def test_odd_rows(spark):
    key = "f00dfeed" * 4
    rows = [(1, None, 0), (2, "", 0), (None, f"é {key}", 0), (3, "a" * 200_000 + "1", 0), (3, "a" * 200_000 + "1", 0), (4, "short1 wordsonlyhere", 0)]
    found = find_candidates(spark.createDataFrame(rows, "doc_id long, text string, value int"), [])
    assert sorted((x.doc_id or 0, x.start, len(x.value)) for x in found.collect()) == [(0, 2, 32), (3, 0, 200_001), (3, 0, 200_001)]
    labelled = found.withColumn("is_secret", F.lit(False))
    assert train_forest(labelled) is None
    assert judge_findings(labelled, None).where("is_secret and score is null").count() == 3
    assert find_candidates(spark.createDataFrame([], "doc_id long, text string"), []).count() == 0
