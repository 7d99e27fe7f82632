"""Templates of free-text errors, such as "Access to <*> was refused".

Numbers and locations are masked by rule. Names are learned: among lines of one length, a template's fixed words recur
in the same place in many distinct lines, while each name occurs in few.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    from_json,
    get,
    lit,
    md5,
    min_by,
    posexplode,
    regexp_replace,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from fleetsnap.audit import messages as text
from fleetsnap.functions.text import after, normalize_whitespace, strip
from fleetsnap.operators.keyed import skew_safe_join
from fleetsnap.operators.snapshots import get_failed_entries
from fleetsnap.workspace import checkpoint

WILDCARD = "<*>"
# A token becomes a wildcard if its line's median token frequency is at least this many times its own.
WILDCARD_RATIO = 3


def extract_errors(documents: DataFrame, export_log_df: DataFrame) -> DataFrame:
    """Return ``(origin, seen_at, message)`` for each reason of a failed entry (``install``) and each failed ``copy``."""
    failed_entries_df = (
        get_failed_entries(documents)
        .select("doc_id", "pos", "fetched_at", "messages")
        .distinct()
    )
    message = col("message")
    copy_error = after(after(message, text.COPY_FAILED), text.ARROW)
    reasons = after(message, text.LIBRARY_FAILED_PREFIX)
    # Older runs logged an entry's reasons as the repr of a Python list.
    reasons_json = regexp_replace(reasons, r"(?<=\[|, )None(?=[,\]])", "null")
    reasons_array = coalesce(from_json(reasons_json, "array<string>"), array(reasons))
    logged_errors_df = (
        export_log_df.filter(
            message.contains(text.COPY_FAILED)
            | message.contains(text.LIBRARY_FAILED_PREFIX)
        )
        .select("unique_identifier", "record_timestamp", "message")
        .distinct()
        .select(
            when(copy_error.isNotNull(), "copy").otherwise("install").alias("origin"),
            col("record_timestamp").alias("seen_at"),
            explode(
                when(copy_error.isNotNull(), array(copy_error)).otherwise(reasons_array)
            ).alias("message"),
        )
    )
    errors_df = logged_errors_df.union(
        failed_entries_df.select(lit("install"), "fetched_at", explode("messages"))
    )
    return errors_df.withColumn("message", strip(message)).filter(message != "")


def _merge_wildcards(line: Column) -> Column:
    return regexp_replace(line, r"<\*>(?: <\*>)++", WILDCARD)


def _mask_message_lines(message: Column) -> Column:
    """Mask numbers, paths and URLs, then deduplicate the lines. This reduces a long stack trace to a few lines."""
    masked = regexp_replace(message, r"(?<!\S)(?=[^\s0-9/]*+[0-9/])\S++", WILDCARD)
    lines = transform(
        split(masked, "\n"), lambda line: _merge_wildcards(normalize_whitespace(line))
    )
    return array_remove(array_distinct(lines), "")


def _learn_line_templates(lines_df: DataFrame) -> DataFrame:
    """Return ``(line_digest, template)`` for each of the distinct masked lines."""
    token_key = ["length", "index", "word"]
    tokenized_df = lines_df.select(
        md5("line").alias("line_digest"), split("line", " ").alias("words")
    )
    tokens_df = tokenized_df.withColumn("length", size("words")).select(
        "line_digest", "length", posexplode("words").alias("index", "word")
    )
    line_stats_df = (
        skew_safe_join(tokens_df, tokens_df.groupBy(token_key).count(), token_key)
        .groupBy("line_digest")
        .agg(
            sort_array(collect_list(struct("index", "word", "count"))).alias("words"),
            sort_array(collect_list(when(col("word") != WILDCARD, col("count")))).alias(
                "counts"
            ),
        )
        .withColumn("typical", get("counts", shiftright(size("counts"), 1)))
    )
    template_tokens = transform(
        "words",
        lambda w: when(
            w["count"] * WILDCARD_RATIO <= col("typical"), WILDCARD
        ).otherwise(w["word"]),
    )
    return line_stats_df.select(
        "line_digest",
        _merge_wildcards(array_join(template_tokens, " ")).alias("template"),
    )


def learn_templates(errors_df: DataFrame) -> DataFrame:
    """Return one row per template with its counts, first and last seen times, and most frequent message as an example."""
    count_columns = ("n_messages", "n_install_errors", "n_copy_errors")
    messages_df = checkpoint(
        errors_df.groupBy("message")
        .agg(
            count("*").alias("n_messages"),
            count_if(col("origin") == "install").alias("n_install_errors"),
            count_if(col("origin") == "copy").alias("n_copy_errors"),
            F.min("seen_at").alias("first_seen_at"),
            F.max("seen_at").alias("last_seen_at"),
        )
        .withColumn("lines", _mask_message_lines(col("message")))
        .withColumn("shape", md5(array_join("lines", "\n")))
    )
    masked_messages_df = checkpoint(
        messages_df.select("shape", "lines").dropDuplicates(["shape"])
    )
    lines_df = masked_messages_df.select(
        "shape", posexplode("lines").alias("line_no", "line")
    )
    line_templates_df = _learn_line_templates(lines_df.select("line").distinct())
    ordered_templates = sort_array(collect_list(struct("line_no", "template")))[
        "template"
    ]
    templates_df = (
        skew_safe_join(
            lines_df.withColumn("line_digest", md5("line")),
            line_templates_df,
            "line_digest",
        )
        .groupBy("shape")
        .agg(array_join(array_distinct(ordered_templates), "\n").alias("template"))
    )
    return (
        skew_safe_join(messages_df, templates_df, "shape")
        .groupBy("template")
        .agg(
            *(F.sum(column).alias(column) for column in count_columns),
            count("*").alias("n_wordings"),
            F.min("first_seen_at").alias("first_seen_at"),
            F.max("last_seen_at").alias("last_seen_at"),
            min_by("message", struct(-col("n_messages"), "message")).alias("example"),
        )
    )
