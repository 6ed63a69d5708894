"""Feed monitoring: field profiling, schema drift, partition health and volume alerts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_if,
    explode,
    greatest,
    inline,
    lit,
    ltrim,
    octet_length,
    pmod,
    sequence,
    size,
    sort_array,
    transform,
    when,
)

from postflow.functions.digests import hash_if_long
from postflow.functions.json_text import integer_fields, member_types
from postflow.functions.times import (
    epoch_micros,
    from_epoch_micros,
    to_micros,
    count_whole_intervals,
)
from postflow.operators.ordered import with_preceding_aggregates
from postflow.schemas import MESSAGE_POSITION, POST, WIRE_POST, drop_fields

TEXT_FIELDS = tuple(drop_fields(POST, *integer_fields(POST)).names)

_HOUR = timedelta(hours=1)
_HOURS_PER_DAY = 24


def profile_fields(records: DataFrame) -> DataFrame:
    """Compute null, blank, non-ASCII and distinct counts and length stats for each text field."""
    value = col("value")
    row_count = col("count")
    length = col("length")
    value_counts = (
        records.unpivot([], list(TEXT_FIELDS), "field_name", "value")
        .groupBy(
            "field_name",
            hash_if_long(value).alias("value"),
            F.length(value).alias("length"),
            octet_length(value).alias("bytes"),
            (ltrim(value) == "").alias("is_blank"),
        )
        .count()
    )
    counts = {
        "null_rows": F.sum(when(value.isNull(), row_count)),
        "blank_rows": F.sum(when(col("is_blank"), row_count)),
        "non_ascii_rows": F.sum(when(col("bytes") > length, row_count)),
        "distinct_values": F.count(value),
    }
    profiles = value_counts.groupBy("field_name").agg(
        *[count.alias(name) for name, count in counts.items()],
        F.max(length).alias("max_length"),
        (F.sum(length * row_count) / F.sum(when(value.isNotNull(), row_count))).alias(
            "mean_length"
        ),
    )
    all_fields = records.sparkSession.range(1).select(
        explode(lit(list(TEXT_FIELDS))).alias("field_name")
    )
    return all_fields.join(profiles, "field_name", "left").fillna(0, list(counts))


def schema_drift(requests: DataFrame) -> DataFrame:
    """Report each submitted field and JSON type, when it was seen and if it matches the schema."""
    name = col("field_name")
    declared_type = when(name.isin(integer_fields(WIRE_POST)), "number").when(
        name.isin(WIRE_POST.names), "string"
    )
    return (
        requests.select("received_at", inline(member_types(col("body"))))
        .groupBy("field_name", "json_type")
        .agg(
            F.count("*").alias("requests"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
        .withColumn("as_declared", declared_type.eqNullSafe(col("json_type")))
    )


def partition_health(deliveries: DataFrame) -> DataFrame:
    """Report duplicate deliveries, offset gaps and out-of-order messages per topic partition."""
    offset = col("msg_offset")
    micros = col("micros")
    messages = deliveries.groupBy(*MESSAGE_POSITION).agg(
        epoch_micros(F.min("msg_ts")).alias("micros"), F.count("*").alias("deliveries")
    )
    with_running_max = with_preceding_aggregates(
        messages,
        "msg_partition",
        ["msg_offset"],
        maxima={"previous": offset, "newest": micros},
    )
    lag = greatest(col("newest") - micros, lit(0))
    return with_running_max.groupBy("msg_partition").agg(
        F.count("*").alias("messages"),
        F.sum(col("deliveries") - 1).alias("repeated_rows"),
        F.min(offset).alias("first_offset"),
        F.max(offset).alias("last_offset"),
        count_if(offset - col("previous") > 1).alias("gaps"),
        (F.max(offset) - F.min(offset) - F.count("*") + 1).alias("missing_offsets"),
        count_if(lag > 0).alias("late_messages"),
        count_whole_intervals(F.max(lag), timedelta(milliseconds=1)).alias(
            "max_lag_ms"
        ),
    )


def volume_alerts(
    arrivals: DataFrame, lookback_days: int = 7, factor: int = 3, min_baseline: int = 5
) -> DataFrame:
    """Compare hourly arrivals with the median for the same hour over the prior `lookback_days`.

    An hour that deviates by more than `factor` is flagged as a `drop` or a `surge`. The alert is
    `unknown` if the history is incomplete or the baseline is below `min_baseline`.
    """
    epoch_hour = count_whole_intervals(epoch_micros(col("arrived_at")), _HOUR).alias(
        "hour_no"
    )
    hourly_counts = arrivals.groupBy(epoch_hour).agg(F.count("*").alias("arrivals"))
    time_range = arrivals.agg(
        array(F.min("arrived_at"), F.max("arrived_at")).alias("ends")
    )
    bounds = transform(
        "ends", lambda ts: count_whole_intervals(epoch_micros(ts), _HOUR)
    )
    all_hours = time_range.select(
        explode(sequence(bounds[0], bounds[1])).alias("hour_no")
    )

    hour_window = Window.partitionBy(pmod("hour_no", lit(_HOURS_PER_DAY))).orderBy(
        "hour_no"
    )
    history = sort_array(
        collect_list("arrivals").over(hour_window.rowsBetween(-lookback_days, -1))
    )
    count = col("arrivals")
    baseline = col("baseline")
    alert = (
        when(baseline.isNull() | (baseline < min_baseline), "unknown")
        .when(count * factor < baseline, "drop")
        .when(count > baseline * factor, "surge")
        .otherwise("normal")
    )
    return (
        all_hours.join(hourly_counts, "hour_no", "left")
        .fillna(0)
        .select(
            from_epoch_micros(col("hour_no") * to_micros(_HOUR)).alias("hour_start"),
            count,
            when(size(history) == lookback_days, history[lookback_days // 2]).alias(
                "baseline"
            ),
        )
        .withColumn("alert", alert)
    )
