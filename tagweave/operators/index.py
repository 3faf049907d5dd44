"""The search index: replaying its write log, merging a run's records, bulk lines.

The index stores six string fields per document.  Its write log
(``tag_index``) adds ``indexed_at``; a document can be written many times,
repeats included, in no time order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagweave.sources.published import publish_set, published_sets

INDEX_FIELDS = ["document", "title", "keywords", "topic", "rate", "content"]
STORED_FIELDS = INDEX_FIELDS[1:]


def current_index_state(log: DataFrame) -> DataFrame:
    """One row per document: its latest write.

    Latest means greatest ``indexed_at``, then the greatest stored fields
    compared in order (null lowest), so simultaneous writes resolve the same
    way wherever the rows lie.  A struct ``max`` is combined map-side.
    """
    best = F.max(F.struct("indexed_at", *STORED_FIELDS)).alias("w")
    return (log.groupBy("document").agg(best)
            .select("document", *[F.col(f"w.{c}").alias(c) for c in STORED_FIELDS],
                    F.col("w.indexed_at").alias("indexed_at")))


def one_per_document(records: DataFrame) -> DataFrame:
    """A run's records, of several for one document the greatest by its fields."""
    return current_index_state(records.withColumn("indexed_at", F.lit(0))).drop("indexed_at")


def upsert_index_records(old: DataFrame, new: DataFrame) -> DataFrame:
    """Merge a run's records into the index by document: new records replace stored ones.

    Both sides are unioned with a priority flag and reduced per document in
    one aggregation (one shuffle of both sides, like a full outer join).  Of
    several records of a run for one document, the greatest by its fields stays,
    whatever their order.
    """
    o = old.select(*INDEX_FIELDS, F.lit(False).alias("from_run"))
    n = new.select(*INDEX_FIELDS, F.lit(True).alias("from_run"))
    best = F.max(F.struct("from_run", *STORED_FIELDS)).alias("w")
    return (o.unionByName(n).groupBy("document").agg(best)
            .select("document", *[F.col(f"w.{c}").alias(c) for c in STORED_FIELDS], "w.from_run"))


def index_diff(stored: DataFrame, new: DataFrame) -> DataFrame:
    """``document, change, changed_fields``: what writing a run's records would do to the index.

    ``add`` if only the run has the document, ``change`` if a field differs, else ``keep``.
    Fields compare as exact text, but two rates that are numbers compare as numbers.
    """
    new = one_per_document(new)
    both = (stored.select(*INDEX_FIELDS, F.lit(True).alias("there")).alias("o")
            .join(new.withColumn("there", F.lit(True)).alias("n"), "document", "full"))

    def same(field: str):
        equal = F.col(f"o.{field}").eqNullSafe(F.col(f"n.{field}"))
        if field == "rate":
            return equal | F.coalesce(F.expr("try_cast(o.rate AS double) = try_cast(n.rate AS double)"), F.lit(False))
        return equal
    differ = F.filter(F.array(*(F.when(~same(c), F.lit(c)) for c in STORED_FIELDS)), lambda c: c.isNotNull())
    in_both = F.col("o.there").isNotNull() & F.col("n.there").isNotNull()
    changed = F.when(in_both, differ).otherwise(F.array().cast("array<string>"))
    return both.select("document", F.when(F.col("o.there").isNull(), "add").when(F.size(changed) > 0, "change").otherwise("keep").alias("change"),
                       changed.alias("changed_fields"))


def outdated(stored: DataFrame, corpus: DataFrame) -> DataFrame:
    """``document`` of the corpus that the index lacks or holds in an older version.

    ``stored`` has ``document, indexed_at``; ``corpus`` has ``document, updated_at``, once each.
    """
    fresh = stored.select("document", "indexed_at").join(corpus, "document").where("indexed_at >= updated_at")
    return corpus.join(fresh, "document", "left_anti").select("document")


def sync_actions(stored: DataFrame, corpus: DataFrame, new: DataFrame) -> DataFrame:
    """One row per document stored or tagged anew: its ``action``, its fields afterwards and ``indexed_at``.

    ``keep``: stored and not updated since.  ``retag``: updated since, with a new record.  ``add``:
    not stored.  ``remove``: gone from the corpus, or updated since and without a record.
    ``indexed_at`` is null for new records.
    """
    new = one_per_document(new)
    rows = (stored.alias("o").join(corpus.alias("c"), "document", "left")
            .select("document", F.struct("o.*").alias("o"), "updated_at")
            .join(new.select("document", F.struct("*").alias("n")), "document", "full"))
    action = (F.when(F.col("o").isNull(), "add").when(F.col("o.indexed_at") >= F.col("updated_at"), "keep")
              .when(F.col("updated_at").isNotNull() & F.col("n").isNotNull(), "retag").otherwise("remove"))
    after = lambda c: F.when(F.col("action") == "keep", F.col(f"o.{c}")).when(F.col("action") != "remove", F.col(f"n.{c}"))
    return rows.withColumn("action", action).select(
        "document", "action", *[after(c).alias(c) for c in STORED_FIELDS],
        F.when(F.col("action") == "keep", F.col("o.indexed_at")).alias("indexed_at"))


def bulk_index_lines(records: DataFrame, index: str = "docs/tag") -> DataFrame:
    """``document, action, source``: the bulk-load action line and JSON source of each record.

    ``index`` is ``name`` or ``name/type``.  Null fields are written as JSON null.
    """
    name, _, typ = index.partition("/")
    meta = [F.lit(name).alias("_index")]
    if typ:
        meta.append(F.lit(typ).alias("_type"))
    meta.append(F.col("document").alias("_id"))
    action = F.to_json(F.struct(F.struct(*meta).alias("index")))
    source = F.to_json(F.struct(*INDEX_FIELDS), {"ignoreNullFields": "false"})
    return records.select("document", action.alias("action"), source.alias("source"))


def bulk_lines(bulk: DataFrame) -> DataFrame:
    """Each record's action line and source line as one value, so no file boundary comes between them."""
    return bulk.select(F.concat_ws("\n", "action", "source").alias("value"))


def write_bulk_lines(bulk: DataFrame, path: str) -> None:
    """Write each record's action line followed by its source line, as text files."""
    bulk_lines(bulk).write.mode("errorifexists").text(path)


def publish_bulk_lines(bulk: DataFrame, root: str) -> str:
    """Write bulk lines as the new complete set below ``root``, in place of the one before; returns its folder.

    If the run fails, the set before stays published and no line of the new one is read.
    """
    return publish_set(bulk_lines(bulk), root, "text")


def read_bulk_lines(spark: SparkSession, path: str) -> DataFrame:
    """``action``, ``source`` and the source's fields of every record in bulk-load files."""
    # Line breaks inside values are escaped, so an action line's beginning ends the record before.
    begin = '{"index":'
    record = F.split(F.regexp_replace("value", r'^\{"index":', ""), "\n")
    rows = spark.read.text(path, lineSep="\n" + begin).select(F.concat(F.lit(begin), F.get(record, F.lit(0))).alias("action"), F.get(record, F.lit(1)).alias("source"))
    fields = F.from_json("source", ", ".join(f"{c} string" for c in INDEX_FIELDS))
    return rows.withColumn("fields", fields).select("action", "source", "fields.*")


def read_published_lines(spark: SparkSession, root: str) -> DataFrame:
    """The records of the published set of bulk lines below ``root``."""
    sets = published_sets(spark, root)
    if not sets:
        raise FileNotFoundError(f"nothing is published below {root}")
    return read_bulk_lines(spark, sets[-1][1])
