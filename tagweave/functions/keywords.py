"""Keyword merging and title extraction as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KEYWORDS_MAX = 8

# Title rules, tried in this order on the one-line content; the title is the
# whole leftmost match of the first rule that matches:
#   1 a bracketed notice name:            《.*?[^》]通知》
#   2 "regarding ..." up to the nearest document-type word: 关于.*?(通知|请示|意见|函)
#   3 the text up to the last document-type word:  .*(通知|请示|意见|函|号|纪要|安排表|处理表|编发)
#   4 the first bracketed name:           《.*?》
#   5 the text up to and including the first space: .*?<space>
# Every pattern below is anchored at a line start, and its first group is the match.
# A rule that matches from some opening mark of a line also matches from the line's
# first one, so only that one is tried; an unanchored pattern would retry every
# position of a long line (quadratic time).
TITLE_RULES = (
    "(?m)^(?>.*?(?=《))(《.*?[^》]通知》)",
    "(?m)^(?>.*?(?=关于))(关于.*?(?:通知|请示|意见|函))",
    "(?m)^(.*(?:通知|请示|意见|函|号|纪要|安排表|处理表|编发))",
    "(?m)^(?>.*?(?=《))(《.*?》)",
    "(?m)^(.*? )",
)

# Heading markers deleted from a title, one after another in this order:
# 内部资料 (internal), 注意保管 (keep safe), 特急 (urgent), 缓 急 (priority),
# 紧急程度 (urgency), 密级 (classification), and the brackets 《 and 》.
TITLE_MARKERS = ("内部资料", "注意保管", "特急", "缓 急", "紧急程度", "密级", "《", "》")


def keyword_overlaps(kept: Column, term: Column) -> Column:
    """True if a kept keyword contains ``term`` or ``term`` contains one; false for none kept."""
    return F.exists(kept, lambda k: F.contains(k, term) | F.contains(term, k))


def merge_keywords(doc_terms: Column, topic_terms: Column, n: int = KEYWORDS_MAX) -> Column:
    """Walk document terms then topic terms, keep each not overlapping an earlier kept one; first ``n``."""
    candidates = F.concat(F.coalesce(doc_terms, F.array().cast("array<string>")),
                          F.coalesce(topic_terms, F.array().cast("array<string>")))
    kept = F.aggregate(candidates, F.array().cast("array<string>"),
                       lambda acc, t: F.when(keyword_overlaps(acc, t), acc).otherwise(F.concat(acc, F.array(t))))
    return F.slice(kept, 1, n)


def extract_title(content: Column) -> Column:
    """The first matching title rule's leftmost whole match, else ''."""
    picks = [F.nullif(F.regexp_extract(content, pattern, 1), F.lit("")) for pattern in TITLE_RULES]
    return F.coalesce(*picks, F.lit(""))


def clean_title(title: Column) -> Column:
    """Delete the heading markers in order; no trimming."""
    for marker in TITLE_MARKERS:
        title = F.replace(title, F.lit(marker), F.lit(""))
    return title
