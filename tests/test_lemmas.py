from sentiflow.operators.lemmas import lemma_lookup, lemmatize_column

# A made-up lexicon with a null lemma, a repeated row, a title-case form and a form with two lemmas.
LEXICON = [("cats", "cat"), ("were", "be"), ("Running", "run"), ("mice", "mouse"), ("saw", "see"),
           ("saw", "see"), ("saw", "saw"), ("ok", None)]


def test_lemmatize_examples(spark):
    lex = lemma_lookup(spark.createDataFrame(LEXICON, "form string, lemma string"))
    docs = spark.createDataFrame([(1, "The cats were running."), (2, "I saw 42 mice in b2b"),
                                  (3, "ok"), (4, ""), (5, "Über café, naïve CATS")],
                                 "id bigint, text string")
    got = {r.id: r.lemmas for r in lemmatize_column(docs, "id", "text", lex).collect()}
    assert got == {1: ["the", "cat", "run"], 2: ["saw", "mouse"], 3: [], 4: [],
                   5: ["über", "café", "naïve", "cat"]}
