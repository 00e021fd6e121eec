"""Per-observer rolling counts.

Two definitions are offered:

* ``rolling_row_sums``: the sum over a row and the ``preceding`` rows before it in a per-group
  order, whatever their dates (the feature mart's "30" counts are 31 rows).
* ``rolling_day_sums``: true calendar windows, this day and the ``days - 1`` before it.

One observer can hold a large share of all rows, so neither puts a whole observer into one task.
The row version range-partitions on (observer, order), which splits a heavy observer over many
tasks, computes each task's sums locally in one Arrow pass, and then repairs only the first
``preceding`` rows of each task from the last rows of the tasks before it. Those repair tables hold
at most ``preceding`` rows per task, so their size is fixed by the partition count, not the data.
The day version pre-aggregates to one row per observer and day before its window, which bounds a
window group by the number of calendar days an observer spans.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sightline.session import checkpoint_root, materialize


def _segment_pass(
    batches: Iterator[pa.RecordBatch], group: str, values: Sequence[str], outputs: Sequence[str], width: int
) -> Iterator[pa.RecordBatch]:
    """Within one sorted partition, number each group's rows and sum ``values`` over windows of
    ``width`` rows that do not reach before the partition. Also re-emit, marked ``_tail``, the last
    ``width - 1`` rows of the partition's last group, which the next partitions may need."""
    keep = width - 1
    carry_key: tuple[bool, int] | None = None  # (is_null, value) of the open segment
    carry_li = 0
    carry_first = True
    carry_vals = np.zeros((0, len(values)), dtype=np.int64)
    tail: pa.RecordBatch | None = None
    started = False

    for batch in batches:
        b = batch.num_rows
        if b == 0:
            continue
        g = batch.column(batch.schema.get_field_index(group))
        g_null = np.asarray(g.is_null().to_numpy(zero_copy_only=False), dtype=bool)
        g_val = np.asarray(g.fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
        vals = np.column_stack(
            [
                np.asarray(
                    batch.column(batch.schema.get_field_index(v)).fill_null(0).to_numpy(zero_copy_only=False),
                    dtype=np.int64,
                )
                for v in values
            ]
        ).reshape(b, len(values))

        changed = np.empty(b, dtype=bool)
        changed[1:] = (g_null[1:] != g_null[:-1]) | (g_val[1:] != g_val[:-1])
        continuing = carry_key is not None and carry_key == (bool(g_null[0]), int(g_val[0]))
        changed[0] = not continuing
        k = carry_vals.shape[0] if continuing else 0

        # Extended arrays: the open segment's last rows from earlier batches, then this batch.
        ext_vals = np.vstack([carry_vals[:k], vals]) if k else vals
        ext_new = np.concatenate([np.zeros(k, dtype=bool), changed]) if k else changed
        if k:
            ext_new[0] = True
        n_ext = k + b
        idx = np.arange(n_ext)
        seg_start = np.maximum.accumulate(np.where(ext_new, idx, 0))
        cs = np.cumsum(ext_vals, axis=0)
        lo = np.maximum(idx - width, seg_start - 1)
        prior = np.where((lo >= 0)[:, None], cs[np.clip(lo, 0, None)], 0)
        sums = (cs - prior)[k:]

        starts_b = seg_start[k:] - k  # segment start within the batch (negative: started earlier)
        pos = np.arange(b) - np.maximum(starts_b, 0)
        seg_no = np.cumsum(changed) - (0 if continuing else 1)
        # Rows of segment 0 continue the open segment when ``continuing``.
        li = pos + 1 + np.where((seg_no == 0) & continuing, carry_li, 0)
        first0 = carry_first if continuing else (not started)
        first = (seg_no == 0) & first0

        out = pa.RecordBatch.from_arrays(
            list(batch.columns)
            + [
                pa.array(li.astype(np.int64)),
                pa.array(first),
                pa.array(np.zeros(b, dtype=bool)),
            ]
            + [pa.array(sums[:, j].astype(np.int64)) for j in range(len(values))],
            names=list(batch.schema.names) + ["_li", "_first", "_tail"] + list(outputs),
        )
        yield out

        # Carry the open (last) segment forward.
        last_start = int(max(starts_b[-1], 0))
        last_is_carried = starts_b[-1] < 0 or (continuing and seg_no[-1] == 0)
        seg_rows = out.slice(last_start)
        if last_is_carried and tail is not None:
            merged = pa.Table.from_batches([tail, seg_rows]).combine_chunks().to_batches()
            merged_batch = merged[0] if merged else seg_rows
            tail = merged_batch.slice(max(merged_batch.num_rows - keep, 0))
        else:
            tail = seg_rows.slice(max(seg_rows.num_rows - keep, 0))
        last_vals = ext_vals[seg_start[-1]:]
        carry_vals = last_vals[-keep:] if keep else last_vals[:0]
        carry_key = (bool(g_null[-1]), int(g_val[-1]))
        carry_li = int(li[-1])
        carry_first = bool(first[-1])
        started = True

    if tail is not None and tail.num_rows:
        cols = list(tail.columns)
        tail_idx = tail.schema.get_field_index("_tail")
        cols[tail_idx] = pa.array(np.ones(tail.num_rows, dtype=bool))
        yield pa.RecordBatch.from_arrays(cols, names=tail.schema.names)


def rolling_row_sums(
    df: DataFrame,
    group: str,
    order: Sequence[Column],
    values: Sequence[str],
    outputs: Sequence[str],
    preceding: int = 30,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``outputs[i]`` = sum of ``values[i]`` over the row and up to ``preceding`` rows before it
    within ``group`` (null forms one group), in ``order``. Rows that tie on every order key must
    carry equal values, or which of them gets which sum is arbitrary.

    Exact for any group size: no group is gathered into one task. Writes the partitioned pass and
    its edge rows to the shared checkpoint folder, which also fixes the partitioning for the repair.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    width = preceding + 1
    sort_keys = [F.col(group).asc_nulls_first(), *order]
    # One range partition per shuffle partition keeps the Arrow pass as parallel as the session
    # is configured for. (Adaptively merged partitions would also be exact: they stay contiguous.)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("_pid", F.spark_partition_id())
    )
    out_schema = T.StructType(
        ranged.schema.fields
        + [
            T.StructField("_li", T.LongType(), False),
            T.StructField("_first", T.BooleanType(), False),
            T.StructField("_tail", T.BooleanType(), False),
        ]
        + [T.StructField(o, T.LongType(), False) for o in outputs]
    )
    vals, outs = list(values), list(outputs)

    def local_pass(batches):
        return _segment_pass(batches, group, vals, outs, width)

    # Written once to the shared folder: the repair reads it twice, and the range partitioning
    # (sampled at run time) must not be recomputed differently for the two reads.
    local = materialize(ranged.mapInArrow(local_pass, out_schema), "rolling")

    is_head = F.col("_first") & (F.col("_li") <= preceding)
    small = local.where(F.col("_tail") | is_head).select(group, "_pid", "_li", "_first", "_tail", *vals)
    small = materialize(small, "rolling-edges")

    tails = small.where("_tail").select(group, "_pid", "_li", F.lit(1).alias("_kind"), *vals)
    markers = small.where(~F.col("_tail") & F.col("_first") & (F.col("_li") == 1)).select(
        group, "_pid", F.lit(0).cast("bigint").alias("_li"), F.lit(0).alias("_kind"),
        *[F.lit(0).cast("bigint").alias(v) for v in vals],
    )
    # Index each group's tail rows in global order; a marker's index counts the tail rows of its
    # group in earlier partitions.
    w = Window.partitionBy(group).orderBy("_pid", "_kind", "_li").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    indexed = tails.unionByName(markers).withColumn("_t", F.sum("_kind").over(w))
    tail_idx = indexed.where("_kind = 1").select(F.col(group).alias("_g"), F.col("_t").alias("_ti"), *vals)
    need = (
        indexed.where("_kind = 0 AND _t > 0")
        .select(group, "_pid", "_t", F.explode(F.sequence(F.lit(1), F.least(F.col("_t"), F.lit(preceding)).cast("int"))).alias("_k"))
        .withColumn("_need", F.col("_t") - F.col("_k") + 1)
    )
    halo = need.join(
        tail_idx, F.col(group).eqNullSafe(F.col("_g")) & (F.col("_need") == F.col("_ti")), "inner"
    ).select("_pid", "_k", *vals)
    heads = small.where(~F.col("_tail") & is_head).select("_pid", "_li")
    corr = (
        heads.join(halo.withColumnRenamed("_pid", "_hp"), (F.col("_pid") == F.col("_hp")) & (F.col("_k") <= width - F.col("_li")))
        .groupBy("_pid", "_li")
        .agg(*[F.sum(v).alias(f"_c{j}") for j, v in enumerate(vals)])
        .withColumn("_first", F.lit(True))
    )
    # ``corr`` holds at most ``preceding`` rows per partition, so broadcasting it is size-bounded.
    fixed = local.where(~F.col("_tail")).join(F.broadcast(corr), ["_pid", "_li", "_first"], "left")
    result = fixed.select(
        *df.columns,
        *[
            (F.col(o) + F.coalesce(F.col(f"_c{j}"), F.lit(0))).cast("bigint").alias(o)
            for j, o in enumerate(outs)
        ],
    )
    return result


def rolling_row_sums_window(
    df: DataFrame,
    group: str,
    order: Sequence[Column],
    values: Sequence[str],
    outputs: Sequence[str],
    preceding: int = 30,
) -> DataFrame:
    """The same sums with one window per group: exact and simple, but each group sorts in one
    task. Kept as the plain version the partitioned one is tested against."""
    w = Window.partitionBy(group).orderBy(*order).rowsBetween(-preceding, Window.currentRow)
    return df.select(
        *df.columns, *[F.sum(v).over(w).cast("bigint").alias(o) for v, o in zip(values, outputs)]
    )


def rolling_day_sums(
    df: DataFrame,
    group: str,
    time_col: str,
    values: Sequence[str],
    outputs: Sequence[str],
    days: int = 30,
) -> DataFrame:
    """Add ``outputs[i]`` = sum of ``values[i]`` over all rows of the group whose date lies from
    ``days - 1`` days before this row's date up to and including it (later rows of the same day
    included). Rows with a null time get nulls and count for no one.

    Rows are first summed per group and day, so the window sees at most one row per calendar day.
    """
    day = F.unix_date(F.to_date(F.col(time_col)))
    dated = df.where(F.col(time_col).isNotNull()).withColumn("_day", day)
    daily = dated.groupBy(group, "_day").agg(*[F.sum(v).alias(f"_d{j}") for j, v in enumerate(values)])
    w = Window.partitionBy(group).orderBy("_day").rangeBetween(-(days - 1), 0)
    rolled = daily.select(
        F.col(group).alias("_g"),
        F.col("_day").alias("_dd"),
        *[F.sum(f"_d{j}").over(w).cast("bigint").alias(o) for j, o in enumerate(outputs)],
    )
    with_day = df.withColumn("_day", F.when(F.col(time_col).isNotNull(), day))
    joined = with_day.join(
        rolled,
        F.col(group).eqNullSafe(F.col("_g")) & (F.col("_day") == F.col("_dd")),
        "left",
    )
    return joined.select(*df.columns, *outputs)
