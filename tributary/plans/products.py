"""Product-document jobs: typing, filters, corpus analysis, index statistics and search.

A search scans the descriptions once and keeps the postings of its own terms.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tributary.functions.highlight import highlight_text
from tributary.operators import relational as rel
from tributary.operators import search as srch
from tributary.operators import text as txt
from tributary.operators.documents import conform_documents, reindex_documents
from tributary.session import read_table, ship_package, work_dir

# Declared mapping of the product collection.
PRODUCT_MAPPING = {
    "product_id": "bigint", "name": "string", "price": "float", "in_stock": "int", "sold": "int",
    "description": "string", "is_active": "boolean", "created": "date", "tags": "array<string>",
}
CREATED_FORMAT = "yyyy/MM/dd"

# Synonym rules of the synonym-aware description analysis.
SYNONYM_RULES = ["awful => terrible", "awesome => great, super", "elasticsearch, logstash, kibana => elk",
                 "weird, strange"]
# Synonym rules of the custom analysis chain (followed by English stemming).
CHAIN_RULES = ["firm => company", "love, enjoy"]

GET_IDS = [1, 2, 3, 100, 987654321]


def products(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "products")


# ---------------------------------------------------------------------------------- analyzers

#: The terms at each position of a text, for each analysis.
ANALYSES = {
    "standard": lambda text: F.transform(txt.standard_terms(text), lambda term: F.array(term)),
    "synonyms": lambda text: F.transform(txt.standard_terms(text), lambda term: txt.synonyms_of(term, SYNONYM_RULES)),
    "chain": lambda text: txt.terms_by_position(txt.standard_terms(text), txt.chain_terms(CHAIN_RULES)),
}


def analyzer(analysis: str) -> srch.Analyzer:
    """Texts to tokens (id, pos, term)."""
    def tokens(docs: DataFrame, id_col: str, col: str) -> DataFrame:
        return docs.select(id_col, F.posexplode(ANALYSES[analysis](F.col(col))).alias("pos", "terms")).select(
            id_col, "pos", F.explode("terms").alias("term"))

    return tokens


def description_index(spark: SparkSession, data_dir: str, query: str, analysis: str = "standard", fuzzy: bool = False) -> srch.TextIndex:
    """What a search for ``query`` needs from the descriptions: the postings of its terms, or with
    ``fuzzy`` of all terms near them."""
    ship_package(spark)
    docs = products(spark, data_dir).select("product_id", "description")
    terms = sorted({term for _, term in srch.analyze_query(spark, analyzer(analysis), query)})
    return srch.scan_index(docs, "product_id", ANALYSES[analysis](F.col("description")), analyzer(analysis),
                           (lambda term: srch.near_any(term, terms)) if fuzzy else (lambda term: term.isin(terms)))


# ------------------------------------------------------------------------------ documents


def products_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products typed by the declared mapping; created text becomes a date.  Rows whose
    created text does not fit the pattern are written to a report table."""
    typed, bad = conform_documents(products(spark, data_dir), PRODUCT_MAPPING, {"created": CREATED_FORMAT},
                                   "product_id")
    bad.write.mode("overwrite").parquet(f"{work_dir(spark, 'conform')}/bad_created")
    return typed


def products_reindex_keyword(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products reloaded with ``name`` as a whole-value keyword.  ``name_terms`` shows what
    the former text mapping indexed for the name, so a term query for ``tuna`` matched
    there but only the whole value matches the keyword now."""
    docs = products(spark, data_dir)
    out = reindex_documents(docs, PRODUCT_MAPPING, {"created": CREATED_FORMAT}, keyword_fields=["name"],
                            path=f"{work_dir(spark, 'reindex')}/products")
    return out.select("product_id", "name", txt.standard_terms(F.col("name")).alias("name_terms"),
                      "price", "in_stock", "sold", "is_active", "created", "tags")


def products_match_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every product with score 1.0; first page of ten by id."""
    return rel.match_all(products(spark, data_dir), "product_id", 10).select("rank", "product_id", "score")


def products_created_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products created between 2010/01/01 and 2012/12/31 inclusive."""
    return rel.filter_date_range(products(spark, data_dir), "created", "2010/01/01", "2012/12/31",
                                 fmt="yyyy/MM/dd", value_fmt=CREATED_FORMAT).select("product_id")


def products_with_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return rel.filter_exists(products(spark, data_dir), "tags").select("product_id")


def products_tag_keyword(spark: SparkSession, data_dir: str) -> DataFrame:
    return rel.filter_keyword(products(spark, data_dir), "tags", "Meat").select("product_id")


def products_tag_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    return rel.filter_prefix(products(spark, data_dir), "tags", "Vege").select("product_id")


def products_tag_wildcard(spark: SparkSession, data_dir: str) -> DataFrame:
    return rel.filter_wildcard(products(spark, data_dir), "tags", "Veg*ble").select("product_id")


def products_tag_regexp(spark: SparkSession, data_dir: str) -> DataFrame:
    return rel.filter_regexp(products(spark, data_dir), "tags", "Veg[a-zA-Z]+ble").select("product_id")


def field_terms(docs: DataFrame, terms: dict[str, str]) -> DataFrame:
    """Documents whose analyzed field holds the term, for every ``{field: term}`` (ANDed)."""
    cond = F.lit(True)
    for field, term in terms.items():
        t = F.lit(term.lower())
        if rel.is_array(docs, field):
            holds = F.exists(F.col(field), lambda x: F.array_contains(txt.standard_terms(x), t))
        else:
            holds = F.array_contains(txt.standard_terms(F.col(field)), t)
        cond = cond & F.coalesce(holds, F.lit(False))
    return docs.where(cond)


def products_field_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products tagged ``meat`` and named ``tuna`` after analysis."""
    return field_terms(products(spark, data_dir), {"tags": "meat", "name": "tuna"}).select("product_id")


def products_get_by_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return rel.get_by_ids(products(spark, data_dir), "product_id", GET_IDS)


# ------------------------------------------------------------------------------ analysis


def _desc(spark, data_dir):
    return products(spark, data_dir).select("product_id", "description")


def tokens_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    return txt.tokens_standard(_desc(spark, data_dir), "product_id", "description")


def tokens_simple(spark: SparkSession, data_dir: str) -> DataFrame:
    return txt.tokens_simple(_desc(spark, data_dir), "product_id", "description")


def tokens_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    return txt.tokens_whitespace(_desc(spark, data_dir), "product_id", "description")


def tokens_english(spark: SparkSession, data_dir: str) -> DataFrame:
    return txt.tokens_english(tokens_standard(spark, data_dir))


def tokens_portuguese(spark: SparkSession, data_dir: str) -> DataFrame:
    return txt.tokens_portuguese(tokens_standard(spark, data_dir))


def tokens_with_synonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    return txt.tokens_with_synonyms(tokens_standard(spark, data_dir), SYNONYM_RULES)


def tokens_custom_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    return txt.tokens_custom_chain(tokens_standard(spark, data_dir), CHAIN_RULES)


def term_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index statistics of descriptions, stored as a table sorted by term."""
    held: list = []
    stats = txt.term_statistics(tokens_standard(spark, data_dir), "product_id", held)
    path = f"{work_dir(spark, 'term_statistics')}/table"
    stats.orderBy("term", "product_id").write.mode("overwrite").parquet(path)
    for frame in held:
        frame.unpersist()
    return spark.read.parquet(path)


# -------------------------------------------------------------------------------- search


def _page(hits: DataFrame) -> DataFrame:
    return srch.page(hits, "product_id", 10)


def search_term(spark: SparkSession, data_dir: str) -> DataFrame:
    return _page(srch.search_term(description_index(spark, data_dir, "lobster"), "lobster"))


def search_match(spark: SparkSession, data_dir: str) -> DataFrame:
    return _page(srch.search_match(description_index(spark, data_dir, "spicy tomato sauce"), "spicy tomato sauce"))


def search_score_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return srch.search_score_breakdown(description_index(spark, data_dir, "lobster"), "lobster")


def _cheap(spark, data_dir) -> DataFrame:
    return rel.filter_range(products(spark, data_dir), "price", lte=20).select("product_id")


def search_bool_must(spark: SparkSession, data_dir: str) -> DataFrame:
    ix = description_index(spark, data_dir, "sauce")
    hits = srch.bool_query("product_id", must=[srch.search_match(ix, "sauce"),
                                               srch.constant_score(_cheap(spark, data_dir), "product_id")])
    return _page(hits)


def search_bool_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    ix = description_index(spark, data_dir, "sauce")
    return _page(srch.bool_query("product_id", must=[srch.search_match(ix, "sauce")],
                                 filters=[_cheap(spark, data_dir)]))


def search_bool_must_not(spark: SparkSession, data_dir: str) -> DataFrame:
    ix = description_index(spark, data_dir, "sauce")
    meat = rel.filter_keyword(products(spark, data_dir), "tags", "Meat").select("product_id")
    return _page(srch.bool_query("product_id", must=[srch.search_match(ix, "sauce")],
                                 filters=[_cheap(spark, data_dir)], must_not=[meat]))


def search_bool_should(spark: SparkSession, data_dir: str) -> DataFrame:
    ix = description_index(spark, data_dir, "sauce tomato")
    return _page(srch.bool_query("product_id", must=[srch.search_match(ix, "sauce")],
                                 should=[srch.search_match(ix, "tomato")]))


def search_should_only(spark: SparkSession, data_dir: str) -> DataFrame:
    ix = description_index(spark, data_dir, "lobster tuna")
    return _page(srch.bool_query("product_id", should=[srch.search_match(ix, "lobster"),
                                                       srch.search_match(ix, "tuna")]))


def search_phrase(spark: SparkSession, data_dir: str) -> DataFrame:
    return _page(srch.search_phrase(description_index(spark, data_dir, "spicy sauce"), "spicy sauce", slop=1))


def search_fuzzy(spark: SparkSession, data_dir: str) -> DataFrame:
    return _page(srch.search_fuzzy(description_index(spark, data_dir, "l0bster", fuzzy=True), "l0bster"))


def search_synonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    return _page(srch.search_match(description_index(spark, data_dir, "awesome", "synonyms"), "awesome"))


def search_stemmed(spark: SparkSession, data_dir: str) -> DataFrame:
    return _page(srch.search_match(description_index(spark, data_dir, "enjoy work", "chain"), "enjoy work"))


def search_highlight(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stemmed search's top hits with matched original words wrapped in ``<em>``."""
    query = "enjoy work"
    ix = description_index(spark, data_dir, query, "chain")
    query_terms = sorted({t for _, t in ix.analyze(query)})
    hits = _page(srch.search_match(ix, query))  # at most ten rows
    docs = products(spark, data_dir).select("product_id", "description")
    ship_package(spark)
    chain = txt.chain_terms(CHAIN_RULES)

    @pandas_udf("string")
    def mark(text: pd.Series) -> pd.Series:
        return text.map(lambda t: highlight_text(t, query_terms, chain))

    joined = docs.join(F.broadcast(hits), "product_id")
    return joined.select("rank", "product_id", mark("description").alias("highlighted"))


# --------------------------------------------------------------------------- change log

# Fields of the changed collection and their types; supplier_note appears through patches.
CHANGED_FIELDS = {
    "name": "string", "price": "float", "in_stock": "int", "sold": "int", "description": "string",
    "is_active": "boolean", "created": "string", "tags": "array<string>", "supplier_note": "string",
}


def product_changes_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the ordered change log to the products and write the new collection.

    Changes whose document is not a JSON object are skipped and written, with their seq, to
    a quarantine table; the input tables are left as they are.
    """
    from tributary.operators.documents import apply_change_log, split_change_log

    out_dir = work_dir(spark, "product_changes")
    changes, skipped = split_change_log(read_table(spark, data_dir, "product_changes"))
    skipped.write.mode("overwrite").parquet(f"{out_dir}/skipped_changes")
    result = apply_change_log(products(spark, data_dir), changes, "product_id", CHANGED_FIELDS)
    result.write.mode("overwrite").parquet(f"{out_dir}/products")
    return spark.read.parquet(f"{out_dir}/products")


def product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every product under the change log, with the changes that started and ended it."""
    from tributary.operators.documents import split_change_log
    from tributary.operators.history import document_history

    changes, _ = split_change_log(read_table(spark, data_dir, "product_changes"))
    return document_history(products(spark, data_dir), changes, "product_id", CHANGED_FIELDS)
