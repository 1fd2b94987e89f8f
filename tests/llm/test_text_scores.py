import numpy as np
from pyspark.sql import functions as F

from reelytics.llm import language_id, toxicity

PLAIN = ["the river runs past the old mill", "a stupid idea is still an idea", "we walk to the market today",
         "the idiot box is an old name", "bread and cheese for lunch"]


def test_disguised_words_are_restored():
    model = np.log(1 + toxicity.trigram_counts(PLAIN * 20).reshape((toxicity.ALPHABET,) * 3)).astype(np.float32)
    restore = toxicity.Restorer(model)
    # made-up disguises for the test
    assert "stupid" in restore("so 5tup1d !").split()
    assert "stupid" in restore("s t u p i d").split()
    assert "idiot" in restore("an idiooooot").split()
    assert "idiot" in restore("an idi" + "o" * 50 + "t").split()
    assert "stupid" in restore("the_river_runs_past_the_old_mill_a_5tup1d_idea").replace("_", " ").split()
    assert "idiot" in restore("the_old_idiot").split()
    assert "idiot" in restore("1 d 1 0 t !").split() and "idiot" in restore("an 1d1000000t").split()
    assert "runs" in restore("it run$").split() and "runs" in restore("run$, then").split()
    assert restore("1 2 3 4 5") == "1 2 3 4 5"
    assert restore("Nothing to see, 24 of 7") == "nothing to see, 24 of 7"


def test_toxic_documents_are_found_among_odd_rows(spark, documents):
    # made-up insults stand for toxic text
    rows = [(i, f"{PLAIN[i % 5].replace('stupid', 'good').replace('idiot', 'tv')} number {'abcdefghij'[i % 10] * 2}"
             + (" you zorgblat" if i % 4 == 0 else "")) for i in range(200)]
    docs = documents([*rows, (900, None), (901, ""), (902, "y0u z0rgblat"), (0, rows[0][1]), (None, "x")])
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)] + [(900, None), (5000, 1)],
                                   "doc_id long, toxic int")
    got = toxicity.toxicity_scores(docs, labels).collect()
    assert len(got) == 205
    by_id = {r.doc_id: r for r in got}
    assert all(by_id[i].predicted == int(i % 4 == 0) for i in range(200))
    assert by_id[902].predicted == 1 and by_id[900].predicted == 0 and 0 <= by_id[901].score < 0.5
    nothing = labels.filter(F.lit(False))
    assert toxicity.toxicity_scores(docs, nothing).filter("predicted = 1").count() == 0
    assert toxicity.toxicity_scores(docs.filter(F.lit(False)), labels).count() == 0


def test_a_beginning_that_long_texts_hold_by_chance_counts_only_where_it_is_frequent(spark, documents):
    # made-up stem: toxic texts begin many different words with it, clean ones at most one
    endings = [a + b for a in "bdfgklmn" for b in "aeiou"]
    rows = []
    for i in range(300):
        words = PLAIN[i % 5].replace("stupid", "good").replace("idiot", "tv").split() * 6
        for k in range(4 if i % 5 == 0 else i % 2):
            words.insert(7 * k, "zorg" + endings[(i + 11 * k) % 40])
        rows.append((i, " ".join(words) + f" {'abcdefghij'[i % 10] * 2}{endings[i % 40]}"))
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(300)], "doc_id long, toxic int")
    got = toxicity.toxicity_scores(documents(rows), labels).collect()
    assert {r.doc_id for r in got if r.predicted} == set(range(0, 300, 5))


def test_copies_of_a_text_count_once_for_its_language(spark):
    texts = [(t, "en") for t in PLAIN]
    rarity = np.ones(language_id.BINS, np.float32)
    once, copied = (language_id.learn_centroids(spark.createDataFrame(rows, "text string, lang string"), rarity, 1)
                    for rows in (texts, texts + texts[:1] * 50))
    assert np.allclose(once[0][1], copied[0][1]) and once[0][2] == copied[0][2]


def test_languages_are_told_apart_and_odd_rows_are_und(spark, documents):
    english = "the weather is good and they think that this will be the best of all days "
    german = "das wetter ist schön und sie denken dass dies der beste von allen tagen sein wird "
    rows = [(i, (english, german)[i % 2] * (1 + i % 3) + str(i), ("en", "de")[i % 2]) for i in range(60)]
    docs = documents([*rows, (100, None, "en"), (101, "123 ...", "de"),
                      *((200 + i, t, "en") for i, t in enumerate(["😀😀", "。、！", "１２３", "\u200b \ufeff", ""])),
                      (102, "und sie denken", None)])
    got = {r.doc_id: r for r in language_id.predicted_languages(docs).collect()}
    assert all(got[i].lang_pred == ("en", "de")[i % 2] for i in range(60))
    assert all(got[i].lang_pred == "und" for i in range(200, 205))
    assert got[100].lang_pred == got[101].lang_pred == "und" and got[102].lang_pred == "de"
    assert any(r.held_out for r in got.values()) and all(0 <= r.score <= 1 for r in got.values())
    assert language_id.predicted_languages(docs.filter("lang is null")).first().lang_pred == "und"
