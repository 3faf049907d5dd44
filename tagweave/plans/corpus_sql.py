"""Reference SQL (DuckDB dialect) for the corpus jobs, used to test them.

Each statement reads the input tables registered as views under their own
names (``doc_texts``, ``pos_lexicon``, ``word_lists``, ``tag_index``,
``documents``) and states a job's result directly, step by step, as common
table expressions.  Segmentation is a recursive walk over each Han run.
"""

from __future__ import annotations

WS = r"[ \t\n\x0B\f\r]"

NORMALIZED_TEXT = (
    f"regexp_replace(regexp_replace(coalesce(text, ''), '^{WS}*\\n', ''), '{WS}*\\n', chr(10), 'g')"
)


def _clean(col: str) -> str:
    return (f"regexp_replace(regexp_replace({col}, '^\\x{{FEFF}}', ''), "
            f"'^[ \\t\\r]+|[ \\t\\r]+$', '', 'g')")


LATEST_CTE = """
latest AS (
  SELECT doc_id, path, source, text, updated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY updated_at DESC, ingested_at DESC,
           text DESC NULLS LAST, path DESC NULLS LAST, source DESC NULLS LAST) AS rn
    FROM doc_texts) WHERE rn = 1)"""

DOCS_CTE = f"""
normed AS (SELECT doc_id, path, {NORMALIZED_TEXT} AS t FROM latest),
docs AS (
  SELECT doc_id, regexp_replace(path, '^file:', '') AS path,
         CASE WHEN strpos(t, chr(10)) > 0 THEN split_part(t, chr(10), 1) ELSE '' END AS first_line,
         translate(t, chr(10) || chr(13), '  ') AS content
  FROM normed WHERE length(t) > 0)"""

LEXICON_CTE = f"""
lex_lines AS (SELECT line_no, c, string_split_regex(c, '[ \\t]+') AS f
              FROM (SELECT line_no, {_clean('line')} AS c FROM pos_lexicon)),
lex_ok AS (SELECT line_no, f[1] AS term, f[2] AS tag FROM lex_lines WHERE length(c) > 0 AND len(f) >= 2),
lexicon AS (SELECT term, arg_max(tag, line_no) AS tag, max(line_no) AS line_no FROM lex_ok GROUP BY term)"""

WORDS_CTE = f"""
words AS (SELECT DISTINCT list_name, term FROM (SELECT list_name, {_clean('line')} AS term FROM word_lists)
          WHERE length(term) > 0)"""

SEGMENT_CTE = r"""
segdict AS (SELECT DISTINCT term FROM (SELECT term FROM lexicon UNION ALL SELECT term FROM words)
            WHERE regexp_full_match(term, '\p{Han}+')),
maxlen AS (SELECT coalesce(max(length(term)), 1) AS m FROM segdict),
runs AS (SELECT doc_id, unnest(l) AS run, generate_subscripts(l, 1) - 1 AS run_idx
         FROM (SELECT doc_id, regexp_extract_all(content, '[A-Za-z0-9]+|\p{Han}+') AS l FROM docs)),
hruns AS (SELECT DISTINCT run FROM runs WHERE regexp_full_match(run, '\p{Han}+')),
cand AS (SELECT h.run, t.i, u.L FROM hruns h, range(0, length(h.run)) t(i),
         range(1, least((SELECT m FROM maxlen), length(h.run) - t.i) + 1) u(L)),
best AS (SELECT c.run, c.i, max(c.L) AS L FROM cand c LEFT JOIN segdict d ON d.term = substring(c.run, c.i + 1, c.L)
         WHERE c.L = 1 OR d.term IS NOT NULL GROUP BY c.run, c.i),
walk AS (SELECT run, 0 AS i, 0 AS k FROM hruns
         UNION ALL
         SELECT w.run, w.i + b.L, w.k + 1 FROM walk w JOIN best b ON b.run = w.run AND b.i = w.i
         WHERE w.i + b.L < length(w.run)),
htoks AS (SELECT w.run, w.k, substring(w.run, w.i + 1, b.L) AS term FROM walk w
          JOIN best b ON b.run = w.run AND b.i = w.i),
pieces AS (SELECT doc_id, run_idx, 0 AS k, lower(run) AS term FROM runs WHERE NOT regexp_full_match(run, '\p{Han}+')
           UNION ALL
           SELECT r.doc_id, r.run_idx, h.k, h.term FROM runs r JOIN htoks h ON h.run = r.run),
seg AS (SELECT doc_id, CAST(row_number() OVER (PARTITION BY doc_id ORDER BY run_idx, k) - 1 AS INTEGER) AS pos, term
        FROM pieces)"""

FILTER_CTE = """
stop AS (SELECT DISTINCT lower(term) AS s FROM words WHERE list_name = 'stop'),
nostop AS (SELECT * FROM seg WHERE lower(term) NOT IN (SELECT s FROM stop)),
tagged AS (SELECT n.doc_id, n.pos, n.term, l.tag, coalesce(substring(l.tag, 1, 1), '-') AS pos_class
           FROM nostop n LEFT JOIN lexicon l ON l.term = n.term),
filtered AS (SELECT doc_id, pos, term FROM tagged WHERE length(term) >= 2 AND pos_class IN ('n', 'a')),
tokens AS (SELECT d.doc_id, coalesce(list(f.term ORDER BY f.pos) FILTER (WHERE f.term IS NOT NULL), []) AS tokens
           FROM docs d LEFT JOIN filtered f ON f.doc_id = d.doc_id GROUP BY d.doc_id),
occ AS (SELECT doc_id, unnest(tokens) AS term FROM tokens)"""

COUNTS_CTE = """
term_counts AS (SELECT term, count(*) AS n FROM occ GROUP BY term),
vocab AS (SELECT CAST(row_number() OVER (ORDER BY n DESC, term) - 1 AS INTEGER) AS term_id, term, n
          FROM (SELECT * FROM term_counts ORDER BY n DESC, term LIMIT 30000)),
tf AS (SELECT doc_id, term, count(*) AS tf FROM occ GROUP BY doc_id, term),
ndocs AS (SELECT count(*) AS N FROM tokens),
idf AS (SELECT term, count(*) AS df, ln(((SELECT N FROM ndocs) + 1.0) / (count(*) + 1.0)) AS idf FROM tf GROUP BY term),
scores AS (SELECT tf.doc_id, tf.term, tf.tf, tf.tf * idf.idf AS score FROM tf JOIN idf USING (term)),
top4 AS (SELECT * FROM (SELECT doc_id, CAST(row_number() OVER (PARTITION BY doc_id ORDER BY score DESC, term) AS INTEGER) AS rank,
         term, score FROM scores) WHERE rank <= 4)"""

# The bucket of Java's string hash modulo 2^18, over UTF-16 code units.
HASH_CTE = """
units AS (SELECT term, list_reduce(list_concat([0], flatten(list_transform(string_split(term, ''), lambda c:
            CASE WHEN unicode(c) > 65535
                 THEN [55296 + ((unicode(c) - 65536) // 1024), 56320 + ((unicode(c) - 65536) % 1024)]
                 ELSE [unicode(c)] END))), lambda h, u: (h * 31 + u) % 262144) AS bucket
          FROM (SELECT DISTINCT term FROM occ)),
htf AS (SELECT t.doc_id, CAST(u.bucket AS INTEGER) AS bucket, CAST(sum(t.tf) AS BIGINT) AS tf
        FROM tf t JOIN units u USING (term) GROUP BY t.doc_id, u.bucket),
bucket_terms AS (SELECT CAST(bucket AS INTEGER) AS bucket, min(term) AS term, count(*) AS n_terms FROM units GROUP BY bucket)"""

STANDIN_CTE = """
term_topics AS (SELECT term_id, term, n, CAST(unicode(term) % 50 AS INTEGER) AS topic FROM vocab),
topics AS (SELECT topic, rank, term, weight FROM (
             SELECT topic, term, CAST(row_number() OVER (PARTITION BY topic ORDER BY n DESC, term) AS INTEGER) AS rank,
                    n / sum(n) OVER (PARTITION BY topic) AS weight FROM term_topics) WHERE rank <= 15),
labels AS (SELECT topic, list(term ORDER BY rank) AS terms FROM topics GROUP BY topic),
doc_topic AS (SELECT o.doc_id, tt.topic, count(*) AS c FROM occ o JOIN term_topics tt USING (term) GROUP BY 1, 2),
dominant AS (SELECT doc_id, topic, rate FROM (
               SELECT doc_id, topic, c / sum(c) OVER (PARTITION BY doc_id) AS rate,
                      row_number() OVER (PARTITION BY doc_id ORDER BY c DESC, topic DESC) AS rn FROM doc_topic)
             WHERE rn = 1),
doc_terms AS (SELECT doc_id, list(term ORDER BY rank) AS doc_terms FROM top4 GROUP BY doc_id),
assembled AS (SELECT d.doc_id, d.topic, d.rate, x.path, x.first_line, x.content, t.doc_terms
              FROM dominant d JOIN docs x USING (doc_id) JOIN doc_terms t USING (doc_id)),
with_terms AS (SELECT a.*, l.terms AS topic_terms FROM assembled a JOIN labels l USING (topic)),
merged AS (SELECT doc_id, list_slice(list_reduce(list_concat([[]::VARCHAR[]], list_transform(list_concat(doc_terms, topic_terms), lambda t: [t])),
             lambda acc, x: CASE WHEN len(list_filter(acc, lambda k: contains(k, x[1]) OR contains(x[1], k))) > 0
                              THEN acc ELSE list_concat(acc, x) END), 1, 8) AS keywords FROM with_terms)"""

# Title rules in priority order, then the heading markers deleted in order.
TITLE_PATTERNS = ("《.*?[^》]通知》", "关于.*?(通知|请示|意见|函)",
                  ".*(通知|请示|意见|函|号|纪要|安排表|处理表|编发)", "《.*?》", ".*? ")
TITLE_MARKERS = ("内部资料", "注意保管", "特急", "缓 急", "紧急程度", "密级", "《", "》")


def _title_sql(content: str = "content") -> str:
    # DuckDB's regexp_extract gives '' when nothing matches; no rule matches ''.
    picks = ", ".join(f"nullif(regexp_extract({content}, '{p}'), '')" for p in TITLE_PATTERNS)
    expr = f"coalesce({picks}, '')"
    for marker in TITLE_MARKERS:
        expr = f"replace({expr}, '{marker}', '')"
    return expr


def _with(*ctes: str) -> str:
    return "WITH RECURSIVE " + ",".join(c.strip("\n") for c in ctes) + "\n"


_TOKENS = (LATEST_CTE, DOCS_CTE, LEXICON_CTE, WORDS_CTE, SEGMENT_CTE, FILTER_CTE)
_COUNTS = _TOKENS + (COUNTS_CTE,)
_STANDIN = _COUNTS + (STANDIN_CTE,)

LATEST_DOCUMENT_VERSIONS_SQL = _with(LATEST_CTE) + "SELECT * FROM latest"
NORMALIZE_WHITESPACE_SQL = (f"SELECT doc_id, ingested_at, {NORMALIZED_TEXT} AS text, "
                            f"{NORMALIZED_TEXT} = '' AS empty FROM doc_texts")
PREPARE_DOCUMENTS_SQL = _with(LATEST_CTE, DOCS_CTE) + "SELECT * FROM docs"
ASSIGN_DOC_IDS_SQL = _with(LATEST_CTE, DOCS_CTE) + "SELECT doc_id, row_number() OVER (ORDER BY doc_id) - 1 AS seq FROM docs"
LOAD_POS_LEXICON_SQL = _with(LEXICON_CTE) + "SELECT term, tag, line_no FROM lexicon"
LEXICON_CONFLICTS_SQL = _with(LEXICON_CTE) + """
SELECT o.term, count(*) AS n_lines, list_sort(list_distinct(list(o.tag))) AS tags, any_value(l.tag) AS winner
FROM lex_ok o JOIN lexicon l USING (term) GROUP BY o.term HAVING count(DISTINCT o.tag) >= 2"""
LOAD_WORD_LISTS_SQL = _with(WORDS_CTE) + "SELECT * FROM words"
SEGMENT_TEXT_SQL = _with(*_TOKENS[:5]) + "SELECT doc_id, pos, term FROM seg"
REMOVE_STOPWORDS_SQL = _with(*_TOKENS) + "SELECT doc_id, pos, term FROM nostop"
TAG_POS_SQL = _with(*_TOKENS) + "SELECT doc_id, pos, term, tag, pos_class FROM tagged"
FILTER_TERMS_SQL = _with(*_TOKENS) + "SELECT doc_id, pos, term FROM filtered"
TOKENIZE_DOCUMENTS_SQL = _with(*_TOKENS) + "SELECT doc_id, tokens, CAST(len(tokens) AS INTEGER) AS n_tokens FROM tokens"
TERM_COUNTS_SQL = _with(*_COUNTS) + "SELECT term, n FROM term_counts"
DISTINCT_TERMS_SQL = _with(*_COUNTS) + """
SELECT (SELECT count(*) FROM term_counts) AS n_terms, (SELECT coalesce(sum(n), 0) FROM term_counts) AS n_tokens,
       (SELECT N FROM ndocs) AS n_docs"""
BUILD_VOCABULARY_SQL = _with(*_COUNTS) + "SELECT term_id, term, n FROM vocab"
DOC_TERM_MATRIX_SQL = _with(*_COUNTS) + "SELECT t.doc_id, v.term_id, t.tf FROM tf t JOIN vocab v USING (term)"
CORPUS_SUMMARY_SQL = _with(*_COUNTS) + """
SELECT (SELECT N FROM ndocs) AS n_docs, (SELECT count(*) FROM vocab) AS vocab_size,
       (SELECT coalesce(sum(n), 0) FROM vocab) AS n_tokens"""
INVERSE_DOC_FREQ_SQL = _with(*_COUNTS) + "SELECT term, df, idf FROM idf"
TFIDF_SCORES_SQL = _with(*_COUNTS) + "SELECT doc_id, term, tf, score FROM scores"
RELATED_DOCUMENTS_SQL = _with(*_COUNTS) + """
, vectors AS (SELECT doc_id, term, score / sqrt(sum(score * score) OVER (PARTITION BY doc_id)) AS w FROM scores WHERE score > 0),
pairs AS (SELECT a.doc_id, b.doc_id AS related_id, round(sum(a.w * b.w), 6) AS similarity
          FROM vectors a JOIN vectors b ON a.term = b.term AND a.doc_id <> b.doc_id GROUP BY ALL)
SELECT doc_id, rank, related_id, similarity FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY doc_id ORDER BY similarity DESC, related_id) AS INTEGER) AS rank
  FROM pairs WHERE similarity > 0)
WHERE rank <= 5"""
TOP_TFIDF_TERMS_SQL = _with(*_COUNTS) + "SELECT doc_id, rank, term, score FROM top4"
TOP_TFIDF_TERMS_COLLAPSED_SQL = _with(*_COUNTS) + """
SELECT doc_id, CAST(row_number() OVER (PARTITION BY doc_id ORDER BY score DESC) AS INTEGER) AS rank, term, score
FROM (SELECT doc_id, score, max(term) AS term FROM top4 GROUP BY doc_id, score)"""
HASHED_TF_SQL = _with(*_COUNTS, HASH_CTE) + "SELECT doc_id, bucket, tf FROM htf"
BUCKET_TERMS_SQL = _with(*_COUNTS, HASH_CTE) + "SELECT bucket, term, n_terms FROM bucket_terms"
TOP_TFIDF_TERMS_HASHED_SQL = _with(*_COUNTS, HASH_CTE) + """
, hdf AS (SELECT bucket, count(*) AS df FROM htf GROUP BY bucket),
hs AS (SELECT h.doc_id, h.bucket, b.term, h.tf * ln(((SELECT N FROM ndocs) + 1.0) / (d.df + 1.0)) AS score
       FROM htf h JOIN hdf d USING (bucket) JOIN bucket_terms b USING (bucket))
SELECT doc_id, rank, bucket, term, score FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY doc_id ORDER BY score DESC, term, bucket) AS INTEGER) AS rank FROM hs)
WHERE rank <= 4"""
TOP_TERMS_LATIN_DOCUMENTS_SQL = r"""
WITH occ AS (SELECT doc_id, t AS term FROM (
               SELECT doc_id, unnest(list_transform(regexp_extract_all(coalesce(text, ''), '\p{L}+'), lambda r: lower(r))) AS t
               FROM documents) WHERE length(t) >= 2),
tf AS (SELECT doc_id, term, count(*) AS tf FROM occ GROUP BY 1, 2),
n AS (SELECT count(*) AS N FROM documents),
idf AS (SELECT term, ln(((SELECT N FROM n) + 1.0) / (count(*) + 1.0)) AS idf FROM tf GROUP BY term),
s AS (SELECT tf.doc_id, tf.term, tf.tf * idf.idf AS score FROM tf JOIN idf USING (term))
SELECT doc_id, rank, term, score FROM (
  SELECT doc_id, CAST(row_number() OVER (PARTITION BY doc_id ORDER BY score DESC, term) AS INTEGER) AS rank, term, score
  FROM s) WHERE rank <= 4"""
TOPIC_LABELS_SQL = _with(*_STANDIN) + "SELECT topic, terms, array_to_string(terms, ',') AS label FROM labels"
DOMINANT_TOPIC_SQL = _with(*_STANDIN) + "SELECT doc_id, topic, rate FROM dominant"
ASSEMBLE_DOCUMENTS_SQL = _with(*_STANDIN) + "SELECT * FROM assembled"
ATTACH_TOPIC_TERMS_SQL = _with(*_STANDIN) + "SELECT doc_id, topic, topic_terms FROM with_terms"
MERGE_KEYWORDS_SQL = _with(*_STANDIN) + "SELECT doc_id, keywords FROM merged"
EXTRACT_TITLE_SQL = _with(LATEST_CTE, DOCS_CTE) + f"SELECT doc_id, {_title_sql()} AS title FROM docs"
TAG_RECORDS_STANDIN_SQL = _with(*_STANDIN) + f"""
SELECT w.path AS document, {_title_sql('w.content')} AS title, m.keywords, w.topic, w.rate, w.content, w.first_line
FROM with_terms w JOIN merged m USING (doc_id)"""
FORMAT_RECORDS_SQL = _with(*_STANDIN) + f"""
SELECT w.path AS document, {_title_sql('w.content')} AS title, array_to_string(m.keywords, ',') AS keywords,
       CAST(w.topic AS VARCHAR) AS topic, CAST(w.rate AS VARCHAR) AS rate, w.content
FROM with_terms w JOIN merged m USING (doc_id)"""

REPORT_TOPIC_TRENDS_SQL = _with(*_STANDIN).rstrip() + """,
counted AS (
  SELECT CAST(date_trunc('month', l.updated_at) AS DATE) AS month, s.scope, s.office, d.topic, count(*) AS n
  FROM dominant d JOIN latest l USING (doc_id),
       LATERAL (SELECT 'office' AS scope, trim(coalesce(l.source, ''), ' ') AS office UNION ALL SELECT 'all', '') s
  GROUP BY ALL),
shares AS (SELECT *, n / sum(n) OVER (PARTITION BY month, scope, office) AS share FROM counted)
SELECT s.month, s.scope, s.office, s.topic, s.n AS n_documents, s.share,
       CASE WHEN EXISTS (SELECT 1 FROM counted c WHERE c.month = s.month - INTERVAL 1 MONTH AND c.scope = s.scope AND c.office = s.office)
            THEN s.share - coalesce(p.share, 0) END AS change
FROM shares s LEFT JOIN shares p ON p.month = s.month - INTERVAL 1 MONTH AND p.scope = s.scope AND p.office = s.office AND p.topic = s.topic"""

CURRENT_INDEX_STATE_SQL = """
SELECT document, title, keywords, topic, rate, content, indexed_at FROM (
  SELECT *, row_number() OVER (PARTITION BY document ORDER BY indexed_at DESC, title DESC NULLS LAST,
         keywords DESC NULLS LAST, topic DESC NULLS LAST, rate DESC NULLS LAST, content DESC NULLS LAST) AS rn
  FROM tag_index) WHERE rn = 1"""
