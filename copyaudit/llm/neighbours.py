"""Each document beside the next one in id order, without sorting all documents in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Error allowed for the share of documents in a run, as one part in this many.
_ACCURACY = 100_000


def with_next_text(docs: DataFrame, runs: int | None = None) -> DataFrame:
    """Add ``next_text``: the text of the next document in ascending doc_id order, of the first one after the last.

    Documents are dealt into ``runs`` (by default one per shuffle partition)
    of about equal numbers of rows, however the ids are spread. A run also
    gets a copy of the next run's first document. A null id comes first;
    documents with equal ids follow each other by text. A null text counts as
    empty. Returns doc_id, text and next_text; an empty table gives an empty
    result.
    """
    spark = docs.sparkSession
    runs = runs or int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    cuts = docs.agg(F.percentile_approx("doc_id", [i / runs for i in range(1, runs)] or [0.5], _ACCURACY)).first()[0]
    starts = sorted(set(cuts or [])) if runs > 1 else []
    run = F.coalesce(F.size(F.filter(F.lit(starts).cast("array<long>"), lambda s: s <= F.col("doc_id"))), F.lit(0)) \
        if starts else F.lit(0)
    run = F.when(F.col("doc_id").isNull(), 0).otherwise(run).cast("int")
    # The smallest row of each run; its text is looked at only where ids repeat.
    firsts = docs.groupBy(run.alias("run")).agg(F.min(F.coalesce("doc_id", F.lit(-(1 << 63)))).alias("first_id"))
    known = sorted(tuple(r) for r in firsts.collect())
    ends = {first: known[i - 1][0] for i, (_, first) in enumerate(known)}
    if not ends:
        return docs.withColumn("next_text", F.col("text"))
    table = spark.createDataFrame(list(ends.items()), "first_id long, ends int")
    places = F.array_compact(F.array(F.struct(run.alias("run"), F.lit(False).alias("is_end")), F.when(
        F.col("ends").isNotNull(), F.struct(F.col("ends").alias("run"), F.lit(True).alias("is_end")))))
    dealt = docs.join(F.broadcast(table), F.coalesce("doc_id", F.lit(-(1 << 63))) == F.col("first_id"), "left") \
        .select("doc_id", "text", F.inline(places)).repartitionById(len(starts) + 1, F.col("run"))
    in_order = Window.partitionBy("run").orderBy("is_end", F.col("doc_id").asc_nulls_first(), "text")
    return dealt.withColumn("next_text", F.lead("text").over(in_order)).where(~F.col("is_end")) \
        .select("doc_id", "text", "next_text")
