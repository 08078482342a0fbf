"""Which log output comes with failures of which stage.

Lines that differ only in numbers and spacing form one pattern.  Each run counts once per
stage and pattern, however often the line occurs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkgate.plans.logs import _PARSED, START, run_log_parse, stage_spans
from sparkgate.sources.tables import read_table


def line_pattern(message: Column) -> Column:
    """The message with each number as '#' and each stretch of white space as one space."""
    return F.trim(F.regexp_replace(F.regexp_replace(message, "[0-9]+", "#"), r"[ \t\n\x0B\f\r]+", " "))


def stage_output(parsed: DataFrame) -> DataFrame:
    """(run_id, stage, status, first, last): the lines of each stage's output lie between first and last.

    They end at the stage's outcome; without one, at the next start of another stage or
    with the log.
    """
    spans, message = stage_spans(parsed), F.col("message")
    starts = parsed.where(message.startswith(START) & message.contains(":")).select(
        "run_id", F.col("line_no").alias("next_line"),
        F.substring_index(message.substr(F.lit(len(START) + 1), F.length(message)), ":", 1).alias("next_stage"),
    )
    # Every stage sees the first start of each other stage after its own.
    later = (
        spans.where("out_line is null").select("run_id", "stage", "start_line").join(starts, "run_id")
        .where("next_line > start_line and next_stage != stage")
        .groupBy("run_id", "stage").agg(F.min("next_line").alias("next_line"))
    )
    return spans.join(later, ["run_id", "stage"], "left").select(
        "run_id", "stage", "status", F.col("start_line").alias("first"), F.coalesce("out_line", "next_line").alias("last")
    )


def failure_log_patterns(log: DataFrame) -> DataFrame:
    """Per stage and pattern: runs in which the stage failed, passed or never finished."""
    parsed = run_log_parse(log)
    lines = parsed.select("run_id", "line_no", line_pattern(F.col("message")).alias("pattern")).where("pattern != ''")
    within = "line_no > first and (last is null or line_no < last)"
    seen = lines.join(stage_output(parsed), "run_id").where(within).select("run_id", "stage", "pattern", "status").distinct()
    counts = {"failed_runs": "FAIL", "passed_runs": "PASS", "unfinished_runs": "PENDING"}
    return seen.groupBy("stage", "pattern").agg(
        *(F.count_if(F.col("status") == status).alias(name) for name, status in counts.items()),
        (F.lit(100.0) * F.count_if(F.col("status") == "FAIL") / F.count("*")).alias("fail_pct"),
    )


def failure_log_patterns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patterns of stage output in the gate logs, and how often the stage failed with them."""
    return failure_log_patterns(read_table(spark, data_dir, "run_log"))


FAILURE_LOG_PATTERNS_SQL = _PARSED + r"""
, starts AS (
  SELECT run_id, line_no, split_part(substr(message, 16), ':', 1) AS stage
  FROM p WHERE starts_with(message, 'Starting Stage ') AND contains(message, ':')
), s AS (SELECT run_id, stage, min(line_no) AS a FROM starts GROUP BY run_id, stage),
o AS (
  SELECT s.run_id, s.stage, s.a, min(p.line_no) AS b, arg_min(ends_with(p.message, 'PASSED'), p.line_no) AS ok
  FROM s LEFT JOIN p ON p.run_id = s.run_id AND p.line_no > s.a AND starts_with(p.message, 'Stage ' || s.stage || ':')
    AND (ends_with(p.message, 'PASSED') OR ends_with(p.message, 'FAILED'))
  GROUP BY ALL
), e AS (
  SELECT *, coalesce(b, (SELECT min(t.line_no) FROM starts t WHERE t.run_id = o.run_id AND t.stage <> o.stage AND t.line_no > o.a),
                     9223372036854775807) AS z
  FROM o
), seen AS (
  SELECT DISTINCT e.run_id, e.stage, e.ok,
    trim(regexp_replace(regexp_replace(p.message, '[0-9]+', '#', 'g'), '[ \t\n\x0B\f\r]+', ' ', 'g')) AS pattern
  FROM e JOIN p ON p.run_id = e.run_id AND p.line_no > e.a AND p.line_no < e.z
)
SELECT stage, pattern, count(*) FILTER (WHERE NOT ok) AS failed_runs, count(*) FILTER (WHERE ok) AS passed_runs,
  count(*) FILTER (WHERE ok IS NULL) AS unfinished_runs, 100.0 * count(*) FILTER (WHERE NOT ok) / count(*) AS fail_pct
FROM seen WHERE pattern <> '' GROUP BY stage, pattern
"""
