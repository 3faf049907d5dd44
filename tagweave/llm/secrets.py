"""Finding credentials in texts without drowning in false alarms.

Long strings are candidates, and so is whatever follows the name of a credential.  Words such
as ``token=abc`` or a line of JSON are judged whole and in their parts.  A random forest, trained on labelled findings,
judges each by its length, how its characters alternate, how much of it is dictionary
words, and the path and words around it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .store import written

SHORTEST = 16  # characters of a candidate that follows no credential's name
NAMES = "token|secret|passw|api.?key|auth|credential|private"
MARKS = "\"'`=:,;(){}<>\\[\\]"  # inside a word, these stand between names and values
LABELLED_FINDINGS = 5000  # the forest learns from at most so many
DICTIONARY_WORDS = 5000  # the most common words of the texts
# Parts of words that show a name, an address or a stand-in rather than a key.
STAND_INS = ("example", "sample", "test", "dummy", "your", "insert", "here", "change", "placeholder", "user", "name", "mail", "http", "www",
              "com", "org", "version", "commit", "file", "image", "index", "page", "document", "password", "secret", "token", "key")
FEATURES = ("length", "switches", "digits", "capitals", "distinct", "vowels", "dictionary", "named", "assigned", "quoted", "test_path", "hash_near")


def candidates(docs: DataFrame, text_col: str = "text", path_col: str = "source") -> DataFrame:
    """``doc_id``, ``word`` (its number, from 0), ``value``, ``before``, ``after`` and ``path`` of every candidate.

    Candidates of the same word share its number.
    """
    words = docs.select("doc_id", F.coalesce(F.col(path_col), F.lit("")).alias("path"),
                        F.split(F.coalesce(F.col(text_col), F.lit("")), r"\s+").alias("words"))
    named = lambda c: F.coalesce(c.rlike(f"(?i){NAMES}"), F.lit(False))
    near = lambda i: F.get("words", i)
    # A mark with a letter or digit after it: the word may have several parts.
    wanted = lambda w, i: (F.length(w) >= SHORTEST) | w.rlike(rf"[{MARKS}][^{MARKS}]*[\p{{L}}\p{{N}}]") | named(near(i - 1)) | named(near(i - 2))
    found = F.filter(F.transform("words", lambda w, i: F.when(wanted(w, i), F.struct(
        i.alias("word"), w.alias("value"), F.concat_ws(" ", near(i - 2), near(i - 1)).alias("before"),
        F.coalesce(near(i + 1), F.lit("")).alias("after")))), lambda x: x.isNotNull())
    found = words.select("doc_id", "path", F.explode(found).alias("f")).select("doc_id", "path", "f.*")

    # Marks and what stands between them take turns; a part keeps the quotation mark before it.
    found = found.withColumn("parts", F.split(F.regexp_replace("value", f"[{MARKS}]+", " $0 "), " "))
    part = lambda j: F.get("parts", j)
    whole = F.struct("value", "before", "after")
    inner = F.transform("parts", lambda p, j: F.struct(
        F.concat(F.coalesce(F.regexp_extract(part(j - 1), "[\"'`]$", 0), F.lit("")), p).alias("value"),
        F.concat_ws(" ", F.when(j < 3, F.col("before")), part(j - 3), part(j - 2), part(j - 1)).alias("before"),
        F.concat_ws(" ", part(j + 1), part(j + 2), F.when(j > F.size("parts") - 3, F.col("after"))).alias("after")))
    spelled = lambda x: x["value"].rlike(r"[\p{L}\p{N}]")
    several = F.size(F.filter("parts", lambda p: p.rlike(r"[\p{L}\p{N}]"))) > 1
    found = found.select("doc_id", "path", "word", F.explode(F.when(several, F.concat(F.array(whole), inner)).otherwise(F.array(whole))).alias("f"))
    return found.where(spelled(F.col("f")) & ((F.length("f.value") >= SHORTEST) | named(F.col("f.before")))).select("doc_id", "path", "word", "f.*")


def common_words(docs: DataFrame, text_col: str = "text", n: int = DICTIONARY_WORDS) -> list[str]:
    """The ``n`` most common words of three or more letters in all texts, in lower case."""
    words = docs.select(F.explode(F.regexp_extract_all(F.lower(F.col(text_col)), F.lit(r"\p{L}{3,}"), F.lit(0))).alias("word"))
    return [r.word for r in words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(n).collect()]


def with_features(found: DataFrame, dictionary: Sequence[str] = ()) -> DataFrame:
    """Add the FEATURES of each finding (``value``, ``before``, ``after``, ``path``); ``dictionary`` has known words."""
    core = F.regexp_replace("value", r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$", "")
    size = F.greatest(F.length("core"), F.lit(1))
    count = lambda pattern: F.regexp_count("core", F.lit(pattern)) / size
    flag = lambda column, pattern: F.lower(column).rlike(pattern).cast("double")
    # Words begin at capitals too.  Stand-ins count wherever they are, dictionary words only whole.
    parts = F.lower(F.regexp_replace("core", r"(?<=\p{Ll})(?=\p{Lu})", " "))
    rest = F.regexp_replace(parts, "|".join(sorted(STAND_INS, key=len, reverse=True)), " ")
    whole = F.filter(F.regexp_extract_all(rest, F.lit(r"\p{L}{3,}"), F.lit(0)), lambda w: w.isin(list(dictionary)))
    unknown = F.length(F.replace(rest, F.lit(" "), F.lit(""))) - F.length(F.array_join(whole, ""))
    features: dict[str, Column] = {
        "length": F.length("core").cast("double"),
        "switches": count("[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])|[a-z](?=[A-Z])"),
        "digits": count("[0-9]"), "capitals": count("[A-Z]"), "vowels": count("[aeiouAEIOU]"),
        "distinct": F.size(F.array_distinct(F.split("core", ""))) / size,
        "dictionary": 1 - unknown / size,
        "named": flag(F.col("before"), NAMES),
        "assigned": flag(F.col("before"), "[=:][\"'`\\s]*$"), "quoted": flag(F.col("value"), "^[\"'`]"),
        "test_path": flag(F.col("path"), "test|example|sample|doc"),
        "hash_near": flag(F.concat_ws(" ", "before", "after"), "commit|sha|md5|checksum|digest|revision"),
    }
    return found.withColumn("core", core).withColumns(features)


def fit_forest(labelled: DataFrame, dictionary: Sequence[str] = (), max_rows: int = LABELLED_FINDINGS) -> PipelineModel | None:
    """Train on findings with ``is_secret`` (0 or 1), in the order of a hash of their value; None without findings."""
    rows = labelled.where("is_secret IS NOT NULL").orderBy(F.xxhash64("value", "before"), "value").limit(max_rows)
    rows = written(with_features(rows, dictionary).select(*FEATURES, F.col("is_secret").cast("double").alias("label")), "labelled-findings")
    if rows.isEmpty():
        return None
    return Pipeline(stages=[VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
                            RandomForestClassifier(numTrees=30, maxDepth=6, seed=1)]).fit(rows)


def find_secrets(docs: DataFrame, labelled: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Every candidate with its ``score`` and whether it ``is_secret``.

    Returns ``doc_id``, ``word``, ``length``, ``value_sha256`` (never the value), ``score`` and ``is_secret``.
    Null texts have no candidates.  Repeated rows give repeated findings.  Without ``labelled`` findings
    nothing can be judged: ``score`` and ``is_secret`` are null.
    """
    dictionary = common_words(docs)
    found, forest = with_features(candidates(docs), dictionary), fit_forest(labelled, dictionary)
    score = F.lit(None).cast("double") if forest is None else vector_to_array("probability")[1]
    return (found if forest is None else forest.transform(found)).select(
        "doc_id", "word", F.col("length").cast("int").alias("length"), F.sha2("core", 256).alias("value_sha256"),
        score.alias("score"), (score >= threshold).alias("is_secret"))
