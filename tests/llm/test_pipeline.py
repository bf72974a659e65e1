"""The stages in order on documents made up for the test."""

import random

import corpus_pipeline


def test_stages_keep_clean_documents(spark, tmp_path):
    r = random.Random(5)

    def prose(lines=6):
        return "\n".join(" ".join("".join(r.choices("etaoinshr", k=r.randrange(2, 9))) for _ in range(14)) for _ in range(lines))

    clean = [prose() for _ in range(20)]
    exam = " ".join(prose(1).split()[:12])
    rows = [(i, t, "en", "web", len(t)) for i, t in enumerate(clean)]
    rows += [(20, "too short", "en", "web", 9), (21, None, None, None, None), (22, "", "en", "web", 0), (23, prose(2) + "\n" + exam, "en", "web", 1)]
    shared = prose(1)
    rows += [(24, shared + "\n" + prose(2), "en", "web", 1), (25, prose(2) + "\n" + shared, "en", "web", 1)]
    short = [" ".join(x.split()[:9]) for x in prose(40).split("\n")]
    rows += [(26, "\n".join(short), "en", "web", 1), (27, "\n".join(short), "en", "web", 1), (27, "\n".join(short), "en", "web", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("q1", exam), ("q2", None)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    seen, kept = {}, docs
    for name, stage in corpus_pipeline.STAGES:
        kept = stage(spark, kept, str(tmp_path))
        seen[name] = {x.doc_id: x for x in kept.collect()}
        if name != "sentencepiece":
            assert kept.columns == docs.columns
    assert set(seen["quality_rules"]) == {*range(20), 23, 24, 25, 26, 27}
    assert shared in seen["line_dedup"][24].text and shared not in seen["line_dedup"][25].text
    assert seen["line_dedup"][25].n_chars == len(seen["line_dedup"][25].text)
    assert set(seen["near_duplicates"]) == {*range(20), 23, 24, 25, 26}
    assert set(seen["decontamination"]) == {*range(20), 24, 25, 26}
    result = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {x.doc_id for x in result} == {*range(20), 24, 25, 26} and all(x.n_tokens == len(x.token_ids) > 0 for x in result)
