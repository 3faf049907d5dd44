"""Reference SQL (DuckDB dialect) for the file jobs that SQL can state, used to test them."""

from __future__ import annotations

# Suffix: lower-cased text after the file name's last '.', null without a '.'; format by suffix.
ROUTE_BY_SUFFIX_SQL = r"""
WITH named AS (SELECT path, regexp_extract(path, '[^/]*$') AS name FROM doc_files),
suffixed AS (SELECT path, CASE WHEN strpos(name, '.') > 0 THEN lower(regexp_extract(name, '\.([^.]*)$', 1)) END AS suffix
             FROM named)
SELECT path, suffix,
       CASE WHEN suffix = 'txt' THEN 'text'
            WHEN suffix IN ('doc', 'docx', 'xls', 'xlsx', 'ppt', 'pptx') THEN 'office'
            WHEN suffix = 'pdf' THEN 'pdf'
            ELSE 'unsupported' END AS format
FROM suffixed"""
