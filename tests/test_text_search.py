import math
import re

import pytest
from pyspark.sql import functions as F
from tributary.functions.edit_distance import fuzzy_allowance, osa_distance
from tributary.functions.highlight import highlight_text
from tributary.operators import search as srch
from tributary.operators import text as txt
from tributary.plans import products

SENTENCE = "2 guys walk into   a bar, but the third... DUCKS! :-)"


def _terms(df):
    return [r.term for r in df.orderBy("id", "pos").collect()]


def _docs(spark, *texts):
    return spark.createDataFrame(list(enumerate(texts)), "id long, text string")


def test_tokenizers(spark):
    d = _docs(spark, SENTENCE)
    assert _terms(txt.tokens_standard(d, "id", "text")) == "2 guys walk into a bar but the third ducks".split()
    assert _terms(txt.tokens_simple(d, "id", "text")) == "guys walk into a bar but the third ducks".split()
    ws = _terms(txt.tokens_whitespace(d, "id", "text"))
    assert len(ws) == 11 and "bar," in ws and "DUCKS!" in ws and ":-)" in ws


def test_standard_tokens_keep_joined_words(spark):
    d = _docs(spark, "don't 3.14 a-b l’été 1,000 a.b.c x. 5.a", None, "")
    assert _terms(txt.tokens_standard(d, "id", "text")) == ["don't", "3.14", "a", "b", "l’été", "1,000", "a.b.c",
                                                            "x", "5", "a"]
    assert _terms(txt.tokens_simple(_docs(spark, "don't"), "id", "text")) == ["don", "t"]


def test_english_analysis_leaves_gaps(spark):
    d = _docs(spark, "The chef's recipes are running")
    rows = [(r.pos, r.term) for r in txt.tokens_english(txt.tokens_standard(d, "id", "text")).orderBy("pos").collect()]
    assert rows == [(1, "chef"), (2, "recip"), (4, "run")]


def test_synonyms_share_positions(spark):
    d = _docs(spark, "awesome kibana weird awful")
    toks = txt.tokens_with_synonyms(txt.tokens_standard(d, "id", "text"), products.SYNONYM_RULES)
    got = sorted((r.pos, r.term) for r in toks.collect())
    assert got == [(0, "great"), (0, "super"), (1, "elk"), (2, "strange"), (2, "weird"), (3, "terrible")]


def test_custom_chain(spark):
    d = _docs(spark, "I love working for my firm!")
    toks = txt.tokens_custom_chain(txt.tokens_standard(d, "id", "text"), products.CHAIN_RULES)
    got = sorted((r.pos, r.term) for r in toks.collect())
    assert got == [(0, "i"), (1, "enjoi"), (1, "love"), (2, "work"), (3, "for"), (4, "my"), (5, "compani")]


def test_portuguese_analysis_folds_accents(spark):
    d = _docs(spark, "as ações do coração")
    terms = _terms(txt.tokens_portuguese(txt.tokens_standard(d, "id", "text")))
    assert "as" not in terms and "do" not in terms
    assert all(t.isascii() for t in terms) and len(terms) == 2


def test_term_statistics_laws(spark):
    d = _docs(spark, "a b a c", "b b", "")
    stats = txt.term_statistics(txt.tokens_standard(d, "id", "text"), "id").collect()
    by = {(r.id, r.term): r for r in stats}
    assert by[(0, "a")].tf == 2 and by[(0, "a")].positions == [0, 2] and by[(0, "a")].field_length == 4
    assert by[(1, "b")].doc_freq == 2 and by[(1, "b")].field_length == 2
    assert all(r.tf == len(r.positions) for r in stats)


def _bm25(tf, df, n, dl, avgdl, k1=1.2, b=0.75):
    idf = math.log(1 + (n - df + 0.5) / (df + 0.5))
    return idf * tf * (k1 + 1) / (tf + k1 * (1 - b + b * dl / avgdl))


def test_bm25_against_the_formula(spark):
    texts = ["spicy tomato sauce", "tomato soup with tomato", "sauce", "plain bread here now"]
    ix = srch.build_index(_docs(spark, *texts), "id", "text", txt.tokens_standard)
    lengths = [3, 4, 1, 4]
    avgdl = sum(lengths) / 4
    got = {r.id: r.score for r in srch.search_match(ix, "Tomato TOMATO sauce").collect()}
    exp = {0: _bm25(1, 2, 4, 3, avgdl) + _bm25(1, 2, 4, 3, avgdl), 1: _bm25(2, 2, 4, 4, avgdl),
           2: _bm25(1, 2, 4, 1, avgdl)}
    assert got.keys() == exp.keys()
    for k in exp:
        assert got[k] == pytest.approx(exp[k], rel=1e-12)
    # the term query is not analyzed
    assert srch.search_term(ix, "Tomato").count() == 0


@pytest.mark.parametrize("analysis,query", [("standard", "tomato soup"), ("synonyms", "awesome"), ("chain", "enjoy work")])
def test_one_scan_scores_like_the_whole_index(spark, analysis, query):
    texts = ["Awesome tomato soup, great soup", "I love working on tomato", "works of art", "super soup", None, "", "plain bread"]
    docs, analyzer = _docs(spark, *texts), products.analyzer(analysis)
    terms = [t for _, t in srch.analyze_query(spark, analyzer, query)]
    scanned = srch.scan_index(docs, "id", products.ANALYSES[analysis](F.col("text")), analyzer, lambda term: term.isin(terms))
    whole = srch.build_index(docs, "id", "text", analyzer)
    expected = {r.id: r.score for r in srch.search_match(whole, query).collect()}
    assert expected and {r.id: r.score for r in srch.search_match(scanned, query).collect()} == pytest.approx(expected)
    assert (scanned.n_docs, scanned.avgdl) == (whole.n_docs, pytest.approx(whole.avgdl))


def test_stemmed_search_and_highlight(spark, sf):
    """Every hit holds a word whose stem or synonym was asked for, and only such words are marked."""
    hits = {r.product_id: r.highlighted for r in products.search_highlight(spark, sf).collect()}
    assert hits.keys() == {r.product_id for r in products.search_stemmed(spark, sf).collect()} and len(hits) == 10
    marked = {w.lower() for text in hits.values() for w in re.findall("<em>(.*?)</em>", text)}
    assert marked and all(w.startswith(("enjoy", "lov", "work")) for w in marked)
    assert all("<em>" in text for text in hits.values())


def test_keyword_reindex_keeps_whole_names(spark, sf):
    rows = products.products_reindex_keyword(spark, sf).where("name LIKE 'Tuna - %'").collect()
    assert rows and all("tuna" in r.name_terms and "tuna" != r.name for r in rows)


def test_bool_queries(spark):
    texts = ["sauce tomato", "sauce", "tomato", "bread"]
    ix = srch.build_index(_docs(spark, *texts), "id", "text", txt.tokens_standard)
    sauce, tomato = srch.search_match(ix, "sauce"), srch.search_match(ix, "tomato")
    should = {r.id: r.score for r in srch.bool_query("id", must=[sauce], should=[tomato]).collect()}
    s = {r.id: r.score for r in sauce.collect()}
    t = {r.id: r.score for r in tomato.collect()}
    assert should.keys() == {0, 1} and should[0] == pytest.approx(s[0] + t[0]) and should[1] == pytest.approx(s[1])
    only = {r.id for r in srch.bool_query("id", should=[sauce, tomato]).collect()}
    assert only == {0, 1, 2}
    excl = spark.createDataFrame([(0,)], "id long")
    assert {r.id for r in srch.bool_query("id", must=[sauce], must_not=[excl]).collect()} == {1}
    assert {r.id for r in srch.bool_query("id", must=[sauce], filters=[excl]).collect()} == {0}


@pytest.mark.parametrize("positions,d", [
    ({"spicy": [0], "sauce": [1]}, 0), ({"spicy": [1], "sauce": [0]}, 2), ({"spicy": [0, 7], "sauce": [3, 9]}, 1),
    ({"spicy": [0]}, None)])
def test_phrase_distance(positions, d):
    assert srch.phrase_distance(["spicy", "sauce"], positions) == d


def test_phrase_distance_with_repeated_terms():
    assert srch.phrase_distance(["a", "a"], {"a": [4]}) is None
    assert srch.phrase_distance(["a", "a"], {"a": [4, 5]}) == 0


def test_phrase_search_and_slop(spark):
    texts = ["spicy sauce", "spicy hot sauce", "sauce spicy", "spicy x y z sauce"]
    ix = srch.build_index(_docs(spark, *texts), "id", "text", txt.tokens_standard)
    hits1 = {r.id for r in srch.search_phrase(ix, "spicy sauce", 1).collect()}
    hits2 = {r.id for r in srch.search_phrase(ix, "spicy sauce", 2).collect()}
    assert hits1 == {0, 1} and hits2 == {0, 1, 2}


def test_edit_distance_and_fuzzy(spark):
    assert osa_distance("l0bster", "lobster") == 1
    assert osa_distance("rnig", "ring") == 1
    assert osa_distance("rxnx", "ring") == 2
    assert [fuzzy_allowance(t) for t in ("ab", "abc", "abcde", "abcdef")] == [0, 1, 1, 2]
    ix = srch.build_index(_docs(spark, "lobster ring", "rings", "lobsters"), "id", "text", txt.tokens_standard)
    assert {r.id for r in srch.search_fuzzy(ix, "l0bster").collect()} == {0, 2}
    assert {r.id for r in srch.search_fuzzy(ix, "rnig").collect()} == {0}
    assert srch.search_fuzzy(ix, "rxnx").count() == 0


def test_highlight_marks_original_words():
    chain = txt.chain_terms(products.CHAIN_RULES)
    out = highlight_text("I love working for my firm!", ["love", "enjoi", "work"], chain)
    assert out == "I <em>love</em> <em>working</em> for my firm!"
    assert out.replace("<em>", "").replace("</em>", "") == "I love working for my firm!"


def test_field_terms(spark):
    df = spark.createDataFrame([(1, "Tuna - Canned", ["Meat", "Fish"]), (2, "tuna", None), (3, "Tunafish", ["meat"]),
                                (4, "TUNA", ["Red MEAT"])], "product_id long, name string, tags array<string>")
    got = {r.product_id for r in products.field_terms(df, {"tags": "meat", "name": "tuna"}).collect()}
    assert got == {1, 4}
