"""Greedy packing of ordered texts into groups of bounded length.

Texts are taken in key order; a text joins the current group if the group's
length (code points, plus one per newline separator) stays within ``limit``,
otherwise it starts a new group; a text longer than ``limit`` is a group of
its own.  Whether a text starts a group depends on every text before it, so
the job is a distributed scan with a carried state:

1. Range-partition by key, sort within partitions and checkpoint, so both
   passes below see the same partitions.
2. Each partition summarises itself (``mapInPandas``): for every number of
   leading texts that could still join a group left open by earlier
   partitions (at most ``limit / 2`` of them), the group state it would hand
   on and how many groups it would open.  Summaries are bounded by the
   partition count times ``limit / 2`` numbers.
3. The Spark driver walks the partition summaries in order to fix each
   partition's entry state and first group number.
4. Each partition emits its group fragments (``mapInPandas``); fragments of a
   group that spans partitions are merged with a ``groupBy`` on the group id.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import ensure_spark_checkpoint_dir

SUMMARY_SCHEMA = "pid int, n long, prefix array<long>, exits array<long>, groups array<long>, total long"
FRAGMENT_SCHEMA = "group_id long, pid int, n_posts int, first_id string, last_id string, text string"


def _next_starts(lengths: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """For a group starting at each index: the index after it, and the
    prefix sums ``P[k] = sum(len + 1 for the first k texts)``."""
    n = len(lengths)
    prefix = np.concatenate([[0], np.cumsum(lengths + 1)])
    reach = np.searchsorted(prefix, prefix[:n] + limit + 1, side="right") - 1
    nxt = np.minimum(np.maximum(reach, np.arange(n) + 1), n)
    return nxt, prefix


def _summarise(lengths: np.ndarray, limit: int) -> tuple[list[int], list[int], list[int], int]:
    n = len(lengths)
    nxt, prefix = _next_starts(lengths, limit)
    exits = np.zeros(n + 1, dtype=np.int64)
    groups = np.zeros(n + 1, dtype=np.int64)
    for j in range(n - 1, -1, -1):
        t = nxt[j]
        if t >= n:
            exits[j] = prefix[n] - prefix[j] - 1
            groups[j] = 1
        else:
            exits[j] = exits[t]
            groups[j] = 1 + groups[t]
    # Leading texts that could join an open group of length >= 1.
    k_max = int(np.searchsorted(prefix[1:], limit - 1, side="right"))
    k_max = min(k_max, n)
    return (
        [int(v) for v in prefix[1 : k_max + 1]],
        [int(v) for v in exits[: k_max + 1]],
        [int(v) for v in groups[: k_max + 1]],
        int(prefix[n]),
    )


def pack_in_order(
    df: DataFrame,
    key: str,
    text: str,
    limit: int,
    partitions: int | None = None,
) -> DataFrame:
    """``group_id, n_posts, first_id, last_id, text`` of the packed groups,
    numbered from 0 in key order.  ``df`` must hold each key once."""
    spark = df.sparkSession
    ensure_spark_checkpoint_dir(spark)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        df.select(F.col(key).alias("k"), F.col(text).alias("t"))
        .repartitionByRange(n_parts, "k")
        .sortWithinPartitions("k")
        .checkpoint()
        .withColumn("pid", F.spark_partition_id())
        .withColumn("len", F.length("t").cast("long"))
    )

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frames = [b for b in batches if len(b)]
        if not frames:
            return
        part = pd.concat(frames)
        prefix, exits, groups, total = _summarise(part["len"].to_numpy(dtype=np.int64), limit)
        yield pd.DataFrame(
            {
                "pid": [int(part["pid"].iloc[0])],
                "n": [len(part)],
                "prefix": [prefix],
                "exits": [exits],
                "groups": [groups],
                "total": [total],
            }
        )

    summaries = sorted(
        ordered.select("pid", "len").mapInPandas(summarise, SUMMARY_SCHEMA).collect(), key=lambda r: r["pid"]
    )

    # Walk the partitions in key order: entry state -> joined texts, first group.
    plan: dict[int, tuple[int, int, int]] = {}
    open_len, open_gid, next_gid = None, -1, 0
    for s in summaries:
        n = s["n"]
        k = 0 if open_len is None else bisect_right(list(s["prefix"]), limit - open_len)
        k = min(k, n)
        plan[s["pid"]] = (k, open_gid, next_gid)
        if k == n:
            open_len = open_len + s["total"]
            continue
        next_gid += s["groups"][k]
        open_len, open_gid = s["exits"][k], next_gid - 1

    def fragments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frames = [b for b in batches if len(b)]
        if not frames:
            return
        part = pd.concat(frames)
        pid = int(part["pid"].iloc[0])
        k, open_id, gid = plan[pid]
        ids, texts = part["k"].tolist(), part["t"].tolist()
        nxt, _ = _next_starts(part["len"].to_numpy(dtype=np.int64), limit)
        rows = []
        if k > 0:
            rows.append((open_id, pid, k, ids[0], ids[k - 1], "\n".join(texts[:k])))
        j = k
        while j < len(ids):
            t = int(nxt[j])
            rows.append((gid, pid, t - j, ids[j], ids[t - 1], "\n".join(texts[j:t])))
            gid, j = gid + 1, t
        yield pd.DataFrame(rows, columns=["group_id", "pid", "n_posts", "first_id", "last_id", "text"])

    frags = ordered.mapInPandas(fragments, FRAGMENT_SCHEMA)
    merged = frags.groupBy("group_id").agg(
        F.array_sort(F.collect_list(F.struct("pid", "n_posts", "first_id", "last_id", "text"))).alias("f")
    )
    return merged.select(
        "group_id",
        F.aggregate("f", F.lit(0), lambda acc, x: acc + x["n_posts"]).alias("n_posts"),
        F.col("f")[0]["first_id"].alias("first_id"),
        F.element_at("f", -1)["last_id"].alias("last_id"),
        F.array_join(F.transform("f", lambda x: x["text"]), "\n").alias("text"),
    )
