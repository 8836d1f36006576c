"""SQL statements (DuckDB dialect) stating what the product jobs return.

DuckDB's regular expressions have no look-around, so the standard token rule is stated by
first marking the punctuation that joins two letters (' ’ . :) or two digits (. ,) with
control characters, then taking runs of word characters and markers, then restoring the
marks.  Two passes per mark cover chains such as ``a.b.c``.
"""

from __future__ import annotations

# Joining punctuation, the class it must stand between, and its temporary mark.
_JOINERS = [("'", r"\pL", 1), ("’", r"\pL", 2), (".", r"\pL", 3), (":", r"\pL", 4),
            (".", r"\pN", 3), (",", r"\pN", 5)]


def _marked(expr: str) -> str:
    for ch, cls, mark in _JOINERS:
        lit = "''" if ch == "'" else ("\\." if ch == "." else ch)
        for _ in range(2):
            expr = f"regexp_replace({expr}, '({cls}){lit}({cls})', '\\1' || chr({mark}) || '\\2', 'g')"
    return expr


def _restore(expr: str) -> str:
    return f"translate({expr}, chr(1) || chr(2) || chr(3) || chr(4) || chr(5), '''’.:,')"


def standard_terms_sql(expr: str) -> str:
    """SQL list of the standard tokens of a text expression."""
    toks = f"regexp_extract_all({_marked(f'lower({expr})')}, '[\\pL\\pM\\pN_\\x01-\\x05]+')"
    return f"list_transform({toks}, lambda x: {_restore('x')})"


STANDARD_TOKENS_CTE = f"""
standard_tokens AS (
  SELECT product_id, CAST(generate_subscripts(a, 1) - 1 AS INTEGER) AS pos, unnest(a) AS term
  FROM (SELECT product_id, {standard_terms_sql('description')} AS a FROM products)
)"""

TOKENS_STANDARD_SQL = f"WITH {STANDARD_TOKENS_CTE}\nSELECT product_id, pos, term FROM standard_tokens"

TOKENS_SIMPLE_SQL = r"""
SELECT product_id, CAST(generate_subscripts(a, 1) - 1 AS INTEGER) AS pos, unnest(a) AS term
FROM (SELECT product_id, regexp_extract_all(lower(description), '\pL+') AS a FROM products)
"""

TOKENS_WHITESPACE_SQL = r"""
SELECT product_id, CAST(generate_subscripts(a, 1) - 1 AS INTEGER) AS pos, unnest(a) AS term
FROM (SELECT product_id, regexp_extract_all(description, '[^\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+') AS a FROM products)
"""

SYNONYM_RULES_VALUES = """
rules(term, alt) AS (VALUES ('awful', 'terrible'), ('awesome', 'great'), ('awesome', 'super'),
  ('elasticsearch', 'elk'), ('logstash', 'elk'), ('kibana', 'elk'),
  ('weird', 'weird'), ('weird', 'strange'), ('strange', 'weird'), ('strange', 'strange'))"""

SYNONYM_TOKENS_CTE = f"""{STANDARD_TOKENS_CTE},
{SYNONYM_RULES_VALUES},
synonym_tokens AS (
  SELECT t.product_id, t.pos, coalesce(r.alt, t.term) AS term
  FROM standard_tokens t LEFT JOIN rules r ON r.term = t.term
)"""

TOKENS_WITH_SYNONYMS_SQL = f"WITH {SYNONYM_TOKENS_CTE}\nSELECT product_id, pos, term FROM synonym_tokens"

TERM_STATISTICS_SQL = f"""
WITH {STANDARD_TOKENS_CTE},
post AS (SELECT product_id, term, CAST(count(*) AS INTEGER) AS tf, list_sort(list(pos)) AS positions
         FROM standard_tokens GROUP BY product_id, term),
dl AS (SELECT product_id, CAST(count(DISTINCT pos) AS INTEGER) AS field_length FROM standard_tokens GROUP BY product_id),
df AS (SELECT term, count(*) AS doc_freq FROM post GROUP BY term)
SELECT p.product_id, p.term, p.tf, p.positions, dl.field_length, df.doc_freq
FROM post p JOIN dl USING (product_id) JOIN df USING (term)
"""


def _bm25(tokens_cte: str, tokens: str) -> str:
    return f"""WITH {tokens_cte},
post AS (SELECT product_id, term, count(*) AS tf FROM {tokens} GROUP BY product_id, term),
dl AS (SELECT product_id, count(DISTINCT pos) AS dl FROM {tokens} GROUP BY product_id),
stats AS (SELECT count(*) AS n, avg(dl) AS avgdl FROM dl),
df AS (SELECT term, count(*) AS df FROM post GROUP BY term),
scores AS (
  SELECT p.product_id, p.term, CAST(p.tf AS INTEGER) AS tf, df.df, stats.n AS n_docs,
         ln(1 + (stats.n - df.df + 0.5) / (df.df + 0.5)) AS idf, CAST(dl.dl AS INTEGER) AS dl, stats.avgdl,
         ln(1 + (stats.n - df.df + 0.5) / (df.df + 0.5)) * p.tf * 2.2
           / (p.tf + 1.2 * (0.25 + 0.75 * dl.dl / stats.avgdl)) AS score
  FROM post p JOIN df USING (term) JOIN dl USING (product_id), stats
)"""


BM25_CTE = _bm25(STANDARD_TOKENS_CTE, "standard_tokens")
SYNONYM_BM25_CTE = _bm25(SYNONYM_TOKENS_CTE, "synonym_tokens")


def _page(hits: str, cte: str = BM25_CTE) -> str:
    return f"""{cte},
hits AS ({hits})
SELECT CAST(row_number() OVER (ORDER BY round(score, 10) DESC, product_id) AS INTEGER) AS rank,
       product_id, round(score, 10) AS score
FROM hits ORDER BY rank LIMIT 10"""


def _match(terms: list[str]) -> str:
    quoted = ", ".join(f"'{t}'" for t in terms)
    return f"SELECT product_id, sum(score) AS score FROM scores WHERE term IN ({quoted}) GROUP BY product_id"


CHEAP = "SELECT product_id FROM products WHERE price <= 20"
MEAT = "SELECT product_id FROM products WHERE list_contains(tags, 'Meat')"

SEARCH_TERM_SQL = _page("SELECT product_id, score FROM scores WHERE term = 'lobster'")
SEARCH_MATCH_SQL = _page(_match(["spicy", "tomato", "sauce"]))
SEARCH_SCORE_BREAKDOWN_SQL = f"""{BM25_CTE}
SELECT product_id, tf, df, n_docs, idf, dl, avgdl, score FROM scores WHERE term = 'lobster'"""
SEARCH_BOOL_MUST_SQL = _page(f"SELECT product_id, score + 1 AS score FROM ({_match(['sauce'])}) "
                             f"WHERE product_id IN ({CHEAP})")
SEARCH_BOOL_FILTER_SQL = _page(f"SELECT product_id, score FROM ({_match(['sauce'])}) WHERE product_id IN ({CHEAP})")
SEARCH_BOOL_MUST_NOT_SQL = _page(f"SELECT product_id, score FROM ({_match(['sauce'])}) "
                                 f"WHERE product_id IN ({CHEAP}) AND product_id NOT IN ({MEAT})")
SEARCH_BOOL_SHOULD_SQL = _page(f"""SELECT s.product_id, s.score + coalesce(t.score, 0) AS score
FROM ({_match(['sauce'])}) s LEFT JOIN ({_match(['tomato'])}) t USING (product_id)""")
SEARCH_SHOULD_ONLY_SQL = _page(f"""SELECT product_id, sum(score) AS score FROM (
  {_match(['lobster'])} UNION ALL {_match(['tuna'])}) GROUP BY product_id""")
SEARCH_PHRASE_SQL = _page(f"""SELECT m.product_id, m.score / (1 + d.d) AS score FROM ({_match(['spicy', 'sauce'])}) m
JOIN (SELECT a.product_id, min(abs(b.pos - 1 - a.pos)) AS d
      FROM standard_tokens a JOIN standard_tokens b ON a.product_id = b.product_id
      WHERE a.term = 'spicy' AND b.term = 'sauce' GROUP BY a.product_id) d USING (product_id)
WHERE d.d <= 1""")
SEARCH_FUZZY_SQL = _page("""SELECT product_id, max(score / (1 + damerau_levenshtein('l0bster', term))) AS score
FROM scores WHERE damerau_levenshtein('l0bster', term) <= 2 GROUP BY product_id""")
SEARCH_SYNONYMS_SQL = _page("""SELECT product_id, max(score) AS score FROM scores
WHERE term IN ('great', 'super') GROUP BY product_id""", SYNONYM_BM25_CTE)

# ----------------------------------------------------------------------------- documents

STRICT_CREATED = ("CASE WHEN regexp_full_match(created, '[0-9]{4}/[0-9]{2}/[0-9]{2}') "
                  "THEN CAST(try_strptime(created, '%Y/%m/%d') AS DATE) END")

PRODUCTS_CONFORM_SQL = f"""
SELECT product_id, name, price, in_stock, sold, description, is_active, {STRICT_CREATED} AS created, tags
FROM products
"""

PRODUCTS_CREATED_BETWEEN_SQL = f"""
SELECT product_id FROM products WHERE {STRICT_CREATED} BETWEEN DATE '2010-01-01' AND DATE '2012-12-31'
"""

PRODUCTS_WITH_TAGS_SQL = """
SELECT product_id FROM products WHERE len(list_filter(tags, lambda x: x IS NOT NULL)) > 0
"""

PRODUCTS_TAG_KEYWORD_SQL = "SELECT product_id FROM products WHERE len(list_filter(tags, lambda x: x = 'Meat')) > 0"
PRODUCTS_TAG_PREFIX_SQL = ("SELECT product_id FROM products "
                           "WHERE len(list_filter(tags, lambda x: starts_with(x, 'Vege'))) > 0")
PRODUCTS_TAG_WILDCARD_SQL = ("SELECT product_id FROM products "
                             "WHERE len(list_filter(tags, lambda x: x LIKE 'Veg%ble')) > 0")
PRODUCTS_TAG_REGEXP_SQL = ("SELECT product_id FROM products "
                           "WHERE len(list_filter(tags, lambda x: regexp_full_match(x, 'Veg[a-zA-Z]+ble'))) > 0")

PRODUCTS_FIELD_TERMS_SQL = f"""
SELECT product_id FROM products
WHERE len(list_filter(tags, lambda x: list_contains({standard_terms_sql('x')}, 'meat'))) > 0
  AND list_contains({standard_terms_sql('name')}, 'tuna')
"""

PRODUCTS_GET_BY_IDS_SQL = """
SELECT product_id, name, price, in_stock, sold, description, is_active, created, tags
FROM products WHERE product_id IN (1, 2, 3, 100, 987654321)
"""

PRODUCTS_MATCH_ALL_SQL = """
SELECT CAST(row_number() OVER (ORDER BY product_id) AS INTEGER) AS rank, product_id, 1.0::DOUBLE AS score
FROM products ORDER BY product_id LIMIT 10
"""
