"""Gate run logs: timed lines, order markers, stage timelines and run spans.

``run_log`` holds one row per log line with its ``line_no``.  Times often
tie, so order is always taken from ``line_no``.  Per-run results are
aggregates (``max_by`` / ``min_by`` over the line number) rather than
windows, so a run with a huge log never has to be sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkgate.sources.tables import read_table

# The gate's legacy default when a log names no order.
DEFAULT_ORDER_ID = "1001"
ORDER_MARKER = "ORDER_ID:"
TIME_PREFIX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} - "


def line_time(line: Column) -> Column:
    """The leading 'yyyy-MM-dd HH:mm:ss - ' time of a line; null for bare lines
    and impossible times such as month 13 or second 60."""
    part = lambda start, length: line.substr(start, length).try_cast("int")
    ts = F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), part(18, 2))
    return F.when(line.rlike(TIME_PREFIX) & (part(18, 2) < 60), ts)


def run_log_parse(log: DataFrame) -> DataFrame:
    """Each line split into time and message; untimed lines keep the whole line."""
    ts = line_time(F.col("line"))
    return log.select(
        "run_id", "line_no", ts.alias("ts"),
        F.when(ts.isNotNull(), F.col("line").substr(F.lit(23), F.length("line"))).otherwise(
            F.col("line")
        ).alias("message"),
    )


def marker_text(line: Column) -> Column:
    """The text between a line's first and second colon, all spaces removed."""
    return F.replace(F.split_part(line, F.lit(":"), F.lit(2)), F.lit(" "), F.lit(""))


def order_marker_extract(log: DataFrame, default: str = DEFAULT_ORDER_ID) -> DataFrame:
    """Per run, the order id named by its last ORDER_ID marker, else the default."""
    has_marker = F.col("line").contains(ORDER_MARKER)
    last = log.groupBy("run_id").agg(
        F.max_by(F.col("line"), F.when(has_marker, F.col("line_no"))).alias("_marker")
    )
    text = marker_text(F.col("_marker"))
    used_default = F.col("_marker").isNull() | (text == "")
    return last.select(
        "run_id",
        F.when(used_default, F.lit(default)).otherwise(text).alias("order_text"),
        used_default.alias("used_default"),
    ).select(
        "run_id", "order_text",
        F.when(F.col("order_text").rlike(r"^[+-]?[0-9]+\z"), F.col("order_text").try_cast("bigint")).alias(
            "order_id"
        ),
        "used_default",
    )


def log_marker_lines(log: DataFrame, marker: str = "FAILED") -> DataFrame:
    return log.where(F.col("line").contains(marker)).select("run_id", "line_no", "line")


START = "Starting Stage "


def stage_starts(parsed: DataFrame) -> DataFrame:
    """First start line per (run, stage): 'Starting Stage X: ...'."""
    msg = F.col("message")
    starts = parsed.where(msg.startswith(START) & msg.contains(":")).select(
        "run_id", "line_no", "ts",
        F.substring_index(msg.substr(F.lit(len(START) + 1), F.length(msg)), ":", 1).alias("stage"),
    )
    return starts.groupBy("run_id", "stage").agg(
        F.min_by(F.struct("line_no", "ts"), F.col("line_no")).alias("_s")
    ).select("run_id", "stage", F.col("_s.line_no").alias("start_line"), F.col("_s.ts").alias("start_ts"))


def stage_spans(parsed: DataFrame) -> DataFrame:
    """Each started stage with its first later outcome: lines, times and status.

    Outcome lines are few per (run, stage), so joining them to the starts
    on (run, stage) and keeping the earliest later one stays small.
    """
    starts = stage_starts(parsed)
    msg = F.col("message")
    outcome = F.when(msg.endswith("PASSED"), "PASS").when(msg.endswith("FAILED"), "FAIL")
    outcomes = parsed.where(msg.startswith("Stage ") & outcome.isNotNull()).select(
        "run_id", F.col("line_no").alias("out_line"), F.col("ts").alias("out_ts"),
        F.substring_index(msg.substr(F.lit(7), F.length(msg)), ":", 1).alias("stage"),
        msg.alias("_msg"), outcome.alias("_status"),
    ).where(F.col("_msg").startswith(F.concat(F.lit("Stage "), F.col("stage"), F.lit(":"))))
    paired = starts.join(outcomes, ["run_id", "stage"], "left").where(
        F.col("out_line").isNull() | (F.col("out_line") > F.col("start_line"))
    )
    first = paired.groupBy("run_id", "stage").agg(
        F.min_by(F.struct("_status", "out_ts", "out_line"), F.col("out_line")).alias("_o")
    )
    return starts.join(first, ["run_id", "stage"], "left").select(
        "run_id", "stage", "start_line", "start_ts", "_o.out_line", "_o.out_ts",
        F.coalesce(F.col("_o._status"), F.lit("PENDING")).alias("status"),
    )


def stage_timeline(parsed: DataFrame) -> DataFrame:
    """Status and duration of each started stage."""
    seconds = F.unix_timestamp("out_ts") - F.unix_timestamp("start_ts")
    return stage_spans(parsed).select(
        "run_id", "stage", "status", F.when(F.col("status") != "PENDING", seconds).cast("bigint").alias("duration_s")
    )


def stage_duration_summary(parsed: DataFrame) -> DataFrame:
    """Per stage across runs: starts, outcomes and the duration of finished stages.

    Built on the per-run timeline, so each run contributes one row per
    stage; p95 interpolates linearly over the finished stages' durations.
    """
    timeline = stage_timeline(parsed)
    return timeline.groupBy("stage").agg(
        F.count(F.lit(1)).cast("bigint").alias("runs"),
        F.count_if(F.col("status") == "PASS").cast("bigint").alias("passed"),
        F.count_if(F.col("status") == "FAIL").cast("bigint").alias("failed"),
        F.count_if(F.col("status") == "PENDING").cast("bigint").alias("pending"),
        F.avg("duration_s").alias("mean_duration_s"),
        F.percentile("duration_s", 0.95).alias("p95_duration_s"),
    )


def run_windows(parsed: DataFrame) -> DataFrame:
    """Per run: earliest and latest valid time of its timed lines."""
    return parsed.groupBy("run_id").agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))


def run_durations(log: DataFrame) -> DataFrame:
    parsed = run_log_parse(log)
    msg = F.col("message")
    started = F.when(
        msg.startswith(START) & msg.contains(":"),
        F.substring_index(msg.substr(F.lit(len(START) + 1), F.length(msg)), ":", 1),
    )
    return parsed.groupBy("run_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count_distinct(started).cast("bigint").alias("stages_started"),
    ).select(
        "run_id", "lines", "first_ts", "last_ts",
        (F.unix_timestamp("last_ts") - F.unix_timestamp("first_ts")).cast("bigint").alias("duration_s"),
        "stages_started",
    )


def expected_status_check(
    log: DataFrame, orders: DataFrame, expected: str = "COMPLETED", strip_whitespace: bool = False
) -> DataFrame:
    """Per run: is the order its log names stored exactly once with ``expected``?"""
    return stored_orders_of_runs(log, orders, expected, strip_whitespace).drop("order_rows")


def stored_orders_of_runs(
    log: DataFrame, orders: DataFrame, expected: str = "COMPLETED", strip_whitespace: bool = False
) -> DataFrame:
    """The outcome of ``expected_status_check`` with the number of stored rows behind it.

    The status compares exactly (a null status is a MISMATCH); with
    ``strip_whitespace`` all white space is removed from the stored status
    first, as a shell comparison of the printed value would.  Only the named
    ids are looked up: the orders are semi-joined to the markers' ids (one
    per run) before they are counted per id.
    """
    markers = order_marker_extract(log)
    wanted = markers.where(F.col("order_id").isNotNull()).select(F.col("order_id").alias("_oid")).distinct()
    found = (
        orders.join(wanted, orders["id"] == wanted["_oid"], "left_semi")
        .groupBy(F.col("id").alias("order_id"))
        .agg(F.count(F.lit(1)).alias("_rows"), F.max("order_status").alias("_status"))
    )
    status = (
        F.regexp_replace(F.col("_status"), r"\s", "") if strip_whitespace else F.col("_status")
    )
    joined = markers.join(found, "order_id", "left")
    rows = F.coalesce(F.col("_rows"), F.lit(0))
    outcome = (
        F.when(F.col("order_id").isNull() | (rows == 0), "NOT_FOUND")
        .when(rows > 1, "MULTIPLE")
        .when(status == expected, "PASS")
        .otherwise("MISMATCH")
    )
    return joined.select("run_id", "order_text", "order_id", outcome.alias("outcome"), rows.alias("order_rows"))


# ---------------------------------------------------------------- jobs


def _log(spark, data_dir):
    return read_table(spark, data_dir, "run_log")


def run_log_parse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_log_parse(_log(spark, data_dir))


def order_marker_extract_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_marker_extract(_log(spark, data_dir))


def log_marker_lines_job(spark: SparkSession, data_dir: str, marker: str = "FAILED") -> DataFrame:
    return log_marker_lines(_log(spark, data_dir), marker)


def stage_timeline_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_timeline(run_log_parse(_log(spark, data_dir)))


def stage_duration_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_duration_summary(run_log_parse(_log(spark, data_dir)))


def run_durations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_durations(_log(spark, data_dir))


def expected_status_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return expected_status_check(_log(spark, data_dir), read_table(spark, data_dir, "shop_orders"))


# ------------------------------- the same results in SQL (checked against DuckDB in tests)

_PARSED = r"""
WITH parsed AS (
  SELECT run_id, line_no,
    CASE WHEN regexp_matches(line, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} - ')
         THEN TRY_STRPTIME(left(line, 19), '%Y-%m-%d %H:%M:%S') END AS ts,
    line
  FROM run_log
), p AS (
  SELECT run_id, line_no, ts, CASE WHEN ts IS NOT NULL THEN substr(line, 23) ELSE line END AS message
  FROM parsed
)
"""

RUN_LOG_PARSE_SQL = _PARSED + "SELECT * FROM p"

_MARKERS = """
WITH last AS (
  SELECT run_id, arg_max(line, line_no) FILTER (WHERE contains(line, 'ORDER_ID:')) AS marker
  FROM run_log GROUP BY run_id
), m AS (
  SELECT run_id, replace(split_part(marker, ':', 2), ' ', '') AS t FROM last
), markers AS (
  SELECT run_id, CASE WHEN t IS NULL OR t = '' THEN '1001' ELSE t END AS order_text,
         (t IS NULL OR t = '') AS used_default FROM m
)
"""

ORDER_MARKER_EXTRACT_SQL = _MARKERS + """
SELECT run_id, order_text,
  CASE WHEN regexp_full_match(order_text, '[+-]?[0-9]+') THEN TRY_CAST(order_text AS BIGINT) END AS order_id,
  used_default
FROM markers
"""

LOG_MARKER_LINES_SQL = "SELECT run_id, line_no, line FROM run_log WHERE contains(line, 'FAILED')"

EXPECTED_STATUS_CHECK_SQL = _MARKERS + """
, ids AS (
  SELECT run_id, order_text,
    CASE WHEN regexp_full_match(order_text, '[+-]?[0-9]+') THEN TRY_CAST(order_text AS BIGINT) END AS order_id
  FROM markers
), found AS (
  SELECT id, count(*) AS n, max(order_status) AS st FROM shop_orders GROUP BY id
)
SELECT ids.run_id, ids.order_text, ids.order_id,
  CASE WHEN ids.order_id IS NULL OR f.n IS NULL THEN 'NOT_FOUND' WHEN f.n > 1 THEN 'MULTIPLE'
       WHEN f.st = 'COMPLETED' THEN 'PASS' ELSE 'MISMATCH' END AS outcome
FROM ids LEFT JOIN found f ON f.id = ids.order_id
"""

STAGE_TIMELINE_SQL = _PARSED + """
, starts AS (
  SELECT run_id, split_part(substr(message, 16), ':', 1) AS stage, min(line_no) AS start_line
  FROM p WHERE starts_with(message, 'Starting Stage ') AND contains(message, ':')
  GROUP BY ALL
), s AS (
  SELECT starts.*, p.ts AS start_ts FROM starts JOIN p
    ON p.run_id = starts.run_id AND p.line_no = starts.start_line
), o AS (
  SELECT s.run_id, s.stage, s.start_ts,
    arg_min(CASE WHEN ends_with(p.message, 'PASSED') THEN 'PASS' ELSE 'FAIL' END, p.line_no) AS status,
    arg_min(p.ts, p.line_no) AS out_ts,
    count(p.line_no) AS n
  FROM s LEFT JOIN p ON p.run_id = s.run_id AND p.line_no > s.start_line
    AND starts_with(p.message, 'Stage ' || s.stage || ':')
    AND (ends_with(p.message, 'PASSED') OR ends_with(p.message, 'FAILED'))
  GROUP BY s.run_id, s.stage, s.start_ts
)
SELECT run_id, stage, CASE WHEN n = 0 THEN 'PENDING' ELSE status END AS status,
  CASE WHEN n > 0 THEN CAST(epoch(out_ts) - epoch(start_ts) AS BIGINT) END AS duration_s
FROM o
"""

RUN_DURATIONS_SQL = _PARSED + """
SELECT run_id, CAST(count(*) AS BIGINT) AS lines, min(ts) AS first_ts, max(ts) AS last_ts,
  CAST(epoch(max(ts)) - epoch(min(ts)) AS BIGINT) AS duration_s,
  CAST(count(DISTINCT CASE WHEN starts_with(message, 'Starting Stage ') AND contains(message, ':')
                      THEN split_part(substr(message, 16), ':', 1) END) AS BIGINT) AS stages_started
FROM p GROUP BY run_id
"""

STAGE_DURATION_SUMMARY_SQL = (
    "WITH t AS (" + STAGE_TIMELINE_SQL + ")"
    + """
SELECT stage, CAST(count(*) AS BIGINT) AS runs,
  CAST(count(*) FILTER (WHERE status = 'PASS') AS BIGINT) AS passed,
  CAST(count(*) FILTER (WHERE status = 'FAIL') AS BIGINT) AS failed,
  CAST(count(*) FILTER (WHERE status = 'PENDING') AS BIGINT) AS pending,
  avg(duration_s) AS mean_duration_s, quantile_cont(duration_s, 0.95) AS p95_duration_s
FROM t GROUP BY stage
"""
)
