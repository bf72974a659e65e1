"""Held-out accuracy of language identification, and odd rows."""

import random

from tarmac.llm.language import identify_language, train_language_model

SPEECH = {
    "en": "the and of that with this from have which there would their about could people other into than first water been called who its now find long down day did get come made may part over new sound take only little work know place year live me back give most very after thing our just name good sentence man think say great where help through much before line right too mean old any same tell boy follow came want show also around form three small set put end does another well large must big even such because turn here why ask went men read need land different home us move try kind hand picture again change off play spell air away animal house point page letter mother answer found study still learn should",
    "es": "que de no la el es y en lo un por qué me una te los se con para mi está si bien pero yo eso las su tu aquí del al como le más esto ya todo esta vamos muy hay ahora algo estoy tengo nos tú nada cuando ha este sé estás así puedo cómo quiero sólo soy tiene gracias o él bueno fue ser hacer son todos era eres vez tienes creo ella he ese voy puede sabes hola sus porque dios quién nunca dónde quieres casa favor esa dos tan señor tiempo verdad estaba mejor están va hombre usted mucho hace entonces siento tenemos puedes ahí ti vida ver alguien sin hasta otra tenía noche mañana",
    "de": "ich sie das ist du nicht die und es der was wir zu er ein in ja mit mir den wie so auf mich haben für eine hat dich dass hier sind war wenn nein von bin dir noch ihr sich uns einen hast ihn kann dem aber an alles habe nur im gut da nichts als wo auch jetzt doch mal wird muss werden um schon nach keine warum meine oder aus will etwas bitte diese wissen einer weiß hab nie los mehr immer einem zum machen über wirklich dann können mein leben gehen sagen ihnen kommen sehen danke leute vielleicht geht zeit zwei heute müssen",
}


def test_held_out_accuracy(spark):
    r = random.Random(8)
    rows = [(i, " ".join(r.choices(SPEECH[lang].split(), k=r.choice([6, 15, 80]))) + r.choice(["", " 123", "!!"]), lang) for i, lang in enumerate(r.choices(list(SPEECH), weights=[8, 1, 2], k=900))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = train_language_model(docs.where("doc_id % 4 != 2"), per_language=60, landmarks=20)
    got = {x.doc_id: x for x in identify_language(docs.where("doc_id % 4 = 2"), model).collect()}
    right = [got[i].lang_pred == lang for i, _, lang in rows if i % 4 == 2]
    assert len(right) == len(got) and sum(right) >= 0.97 * len(right)
    assert all(0 <= x.score <= 1 for x in got.values())


def test_odd_rows(spark):
    learn = spark.createDataFrame([(1, "the water and the land", "en"), (2, "und die ist nicht", "de"), (3, None, "de"), (4, "the", None)], "doc_id long, text string, lang string")
    rows = [(1, None), (2, ""), (3, " 12 !? — \n"), (None, "日本"), (5, "the land"), (5, "the land"), (6, "nicht die " * 50_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = train_language_model(learn)
    got = [(x.doc_id, x.lang_pred) for x in identify_language(docs, model).collect()]
    assert sorted(x for x in got if x[0]) == [(1, "und"), (2, "und"), (3, "und"), (5, "en"), (5, "en"), (6, "de")]
    assert [x[1] for x in got if x[0] is None][0] in ("en", "de")
    assert identify_language(docs, train_language_model(learn.limit(0))).where("lang_pred != 'und'").count() == 0
    assert identify_language(docs.limit(0), model).count() == 0
