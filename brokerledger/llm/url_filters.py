"""URL filters that change over time.

Block lists are kept as dated entries: on a date a host is put on a list or
taken off it. The entries of a host become intervals during which it is
listed, and every capture is judged by the entries that were active when it
was fetched, not by today's list. An entry covers the host and its subdomains.

Everything is built-in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ADD, REMOVE = "add", "remove"


def host(url: Column) -> Column:
    """The lower-cased host of a URL without port, user and closing dot; NULL where there is none."""
    found = F.regexp_extract(url, r"^\s*[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:@\s]+)", 1)
    return F.nullif(F.regexp_replace(F.lower(found), r"\.+$", ""), F.lit(""))


def listed_intervals(entries: DataFrame) -> DataFrame:
    """Intervals from entries (host, category, action, effective_at): host, category, listed_from, listed_to.

    ``listed_to`` is excluded, and NULL while the host is still listed. Entries
    that repeat the state a host is already in add no interval. Of entries at
    the same time the removal counts. Entries without host, time or a known
    action are ignored; a NULL category is a category of its own.
    """
    known = entries.where(
        F.col("host").isNotNull() & F.col("effective_at").isNotNull() & F.lower("action").isin(ADD, REMOVE)
    )
    states = known.groupBy(F.regexp_replace(F.lower("host"), r"\.+$", "").alias("host"), "category", "effective_at").agg(
        F.min(F.lower("action") == ADD).alias("on")
    )
    by_host = Window.partitionBy("host", "category").orderBy("effective_at")
    changes = states.withColumn("was_on", F.lag("on", 1, False).over(by_host)).where(F.col("on") != F.col("was_on"))
    return (
        changes.withColumn("listed_to", F.lead("effective_at").over(by_host))
        .where("on")
        .select("host", "category", F.col("effective_at").alias("listed_from"), "listed_to")
    )


def judge_captures(captures: DataFrame, entries: DataFrame, capture_id: str = "page_id") -> DataFrame:
    """Whether each capture's host was listed when it was fetched.

    ``captures`` has an id, ``url`` and ``fetched_at``. Returned per capture:
    its id, host, fetched_at, ``blocked``, and the listed ``categories`` and
    ``matched_hosts`` in order. A capture without a host or a time is not
    blocked. Rows that repeat a capture's id, URL and time are one capture.
    """
    named = captures.select(F.col(capture_id).alias("id"), host(F.col("url")).alias("host"), "fetched_at")
    labels = F.split("host", r"\.")
    suffixes = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    # An address is listed as a whole; a name also through each domain above it.
    keys = F.when(F.col("host").rlike(r"^[0-9.]+$"), F.array("host")).otherwise(suffixes)
    sought = named.where(F.col("host").isNotNull() & F.col("fetched_at").isNotNull()).select(
        "id", "host", "fetched_at", F.explode(keys).alias("key")
    )
    listed = listed_intervals(entries).withColumnRenamed("host", "listed_host")
    active = (F.col("fetched_at") >= F.col("listed_from")) & (
        F.col("listed_to").isNull() | (F.col("fetched_at") < F.col("listed_to"))
    )
    hits = sought.join(listed, (F.col("key") == F.col("listed_host")) & active).select(
        "id", "host", "fetched_at", "category", "listed_host", F.lit(True).alias("hit")
    )
    everything = named.select("*", F.lit(None).cast("string").alias("category"), F.lit(None).cast("string").alias("listed_host"), F.lit(False).alias("hit"))
    return (
        everything.unionByName(hits)
        .groupBy("id", "host", "fetched_at")
        .agg(
            F.max("hit").alias("blocked"),
            F.sort_array(F.collect_set("category")).alias("categories"),
            F.sort_array(F.collect_set("listed_host")).alias("matched_hosts"),
        )
        .withColumnRenamed("id", capture_id)
    )
