"""Load-test analysis: run summaries, the endpoint report, SLA verdicts and timelines.

Input is one row per request as the load tool records it (``load_samples``).
Every measure is an aggregate that Spark combines map-side, so a month-long
soak run holding a large share of all samples still leaves each task as one
partial row per group.  Exact percentiles use ``percentile``, whose buffer is
a map of distinct values to counts: latencies are whole milliseconds, so the
buffer is bounded by the number of distinct latencies, not by the run size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sparkgate.functions.numbers import timestamp_from_millis
from sparkgate.sources.result_files import SUMMARY_MARKER, latest_summary_per_run, samples_from_csv
from sparkgate.sources.tables import read_table

# Service levels of stage D: requests per second, mean response in ms, error percentage.
MIN_THROUGHPUT = 100.0
MAX_MEAN_MS = 500.0
MAX_ERROR_PCT = 1.0

# The load report's default Apdex thresholds in milliseconds.
APDEX_SATISFIED_MS = 500
APDEX_TOLERATED_MS = 1500

PERCENTILES = (0.5, 0.9, 0.95, 0.99)
TOTAL_LABEL = "TOTAL"


def summary_measures() -> list[Column]:
    """Aggregates shared by the run summary, the endpoint report and streaming.

    duration = last end (start + elapsed) minus first start over rows with
    both values; rate = samples per second of that duration.
    """
    both = F.col("time_stamp").isNotNull() & F.col("elapsed").isNotNull()
    return [
        F.count(F.lit(1)).alias("samples"),
        F.count_if(~F.col("success")).alias("errors"),
        F.avg("elapsed").alias("mean_ms"),
        F.min("elapsed").alias("min_ms"),
        F.max("elapsed").alias("max_ms"),
        F.min(F.when(both, F.col("time_stamp"))).alias("_first_ms"),
        F.max(F.when(both, F.try_add("time_stamp", "elapsed"))).alias("_last_ms"),
    ]


def finish_summary(df: DataFrame) -> DataFrame:
    """Derive duration, rate and error share from the raw measures."""
    duration = F.try_subtract("_last_ms", "_first_ms") / F.lit(1000.0)
    return (
        df.withColumn("duration_s", duration)
        .withColumn(
            "rate",
            F.when(F.col("duration_s") != 0, F.col("samples") / F.col("duration_s")),
        )
        .withColumn("error_pct", F.col("errors") * 100.0 / F.col("samples"))
        .drop("_first_ms", "_last_ms")
    )


SUMMARY_COLUMNS = [
    "run_id", "samples", "duration_s", "rate", "mean_ms", "min_ms", "max_ms", "errors", "error_pct",
]


def load_run_summary(samples: DataFrame) -> DataFrame:
    """Per run: samples, duration, rate, latency and errors (repeats count)."""
    raw = samples.groupBy("run_id").agg(*summary_measures())
    return finish_summary(raw).select(
        "run_id",
        F.col("samples").cast("bigint").alias("samples"),
        "duration_s", "rate", "mean_ms", "min_ms", "max_ms",
        F.col("errors").cast("bigint").alias("errors"),
        "error_pct",
    )


def _with_total(samples: DataFrame, *aggs: Column) -> DataFrame:
    """Aggregate per (run, label) and per run, labelling the run row TOTAL.

    One Expand feeds both grouping sets, so the samples are read once.  ``_total`` tells the
    run row from a label of that name.
    """
    grouped = samples.groupingSets([["run_id", "label"], ["run_id"]], "run_id", "label").agg(
        (F.grouping_id() == 1).alias("_total"), *aggs
    )
    return grouped.withColumn("label", F.when(F.col("_total"), F.lit(TOTAL_LABEL)).otherwise(F.col("label")))


def _exact_percentiles(samples: DataFrame) -> DataFrame:
    """``_pct``, the latency percentiles for each row of ``_with_total``.

    Over many groups, Spark sorts a task's rows to find their percentiles.  So these rows hold
    only their group and latency, and those of run and label are sorted apart from those of the run.
    """
    exact = F.percentile("elapsed", list(PERCENTILES)).alias("_pct")
    per_label = samples.groupBy("run_id", "label").agg(exact).withColumn("_total", F.lit(False))
    per_run = samples.groupBy("run_id").agg(exact).withColumns({"label": F.lit(TOTAL_LABEL), "_total": F.lit(True)})
    return per_label.unionByName(per_run)


def endpoint_report(samples: DataFrame) -> DataFrame:
    """The load report's statistics table per run and label, plus a TOTAL row per run."""
    raw = _with_total(
        samples,
        *summary_measures(),
        F.try_sum("bytes").alias("_bytes"),
        F.try_sum("sent_bytes").alias("_sent"),
    ).alias("raw")
    same_group = [F.col(f"raw.{c}").eqNullSafe(F.col(f"exact.{c}")) for c in ("run_id", "label", "_total")]
    done = finish_summary(raw.join(_exact_percentiles(samples).alias("exact"), same_group).select("raw.*", "_pct"))
    kb_rate = lambda c: F.when(F.col("rate").isNotNull(), F.col(c) / 1024.0 / F.col("duration_s"))
    return done.select(
        "run_id", "label",
        F.col("samples").cast("bigint").alias("samples"),
        F.col("errors").cast("bigint").alias("errors"),
        "error_pct", "mean_ms", "min_ms", "max_ms",
        *[F.col("_pct")[i].alias(f"p{int(q * 100)}") for i, q in enumerate(PERCENTILES)],
        "rate",
        kb_rate("_bytes").alias("received_kb_s"),
        kb_rate("_sent").alias("sent_kb_s"),
    )


def endpoint_percentiles_approx(samples: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Latency percentiles per run and label from a bounded-size quantile sketch.

    ``percentile_approx`` keeps a Greenwald-Khanna summary whose size depends
    on ``accuracy`` only; its rank error is at most n / accuracy, well within
    1 % of n at the default.
    """
    return (
        samples.where(F.col("elapsed").isNotNull())
        .groupBy("run_id", "label")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("samples"),
            F.percentile_approx("elapsed", list(PERCENTILES), accuracy).alias("_p"),
        )
        .select(
            "run_id", "label", "samples",
            *[F.col("_p")[i].cast("bigint").alias(f"p{int(q * 100)}") for i, q in enumerate(PERCENTILES)],
        )
    )


def sla_rules(
    min_throughput: float = MIN_THROUGHPUT,
    max_mean_ms: float = MAX_MEAN_MS,
    max_error_pct: float = MAX_ERROR_PCT,
) -> list[tuple[str, str, float, bool]]:
    """(rule, summary column, limit, higher is better) for the three service levels."""
    return [
        ("throughput", "rate", min_throughput, True),
        ("mean_response", "mean_ms", max_mean_ms, False),
        ("error_rate", "error_pct", max_error_pct, False),
    ]


def _passes(observed: Column, limit: Column, higher_is_better: bool) -> Column:
    ok = observed >= limit if higher_is_better else observed <= limit
    return F.coalesce(observed.isNotNull() & ~F.isnan(observed) & ok, F.lit(False))


def sla_check(summary: DataFrame, **limits) -> DataFrame:
    """Three rows per run: observed value, limit, exact verdict and whole-number verdict.

    A value at its limit passes.  The whole-number verdict compares the
    integer part of the observed value, as the legacy gate did.
    """
    rules = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(rule).alias("rule"),
                    F.col(col).cast("double").alias("observed"),
                    F.lit(float(limit)).alias("limit_value"),
                    F.lit(higher).alias("_higher"),
                )
                for rule, col, limit, higher in sla_rules(**limits)
            ]
        )
    )
    # One pass over the summary: each run row becomes its three rule rows.
    out = summary.select("run_id", rules.alias("_r")).select("run_id", "_r.*")
    obs, lim = F.col("observed"), F.col("limit_value")
    truncated = F.when(~F.isnan(obs), F.floor(obs).cast("double"))
    passed = F.when(F.col("_higher"), _passes(obs, lim, True)).otherwise(_passes(obs, lim, False))
    passed_t = F.when(F.col("_higher"), _passes(truncated, lim, True)).otherwise(
        _passes(truncated, lim, False)
    )
    return out.select("run_id", "rule", "observed", "limit_value",
                      passed.alias("passed"), passed_t.alias("passed_truncated"))


def failed_rules(**limits) -> Column:
    """Names (ascending) of the rules whose exact comparison fails, over columns
    ``rate``, ``mean_ms`` and ``error_pct``; empty when all pass."""
    failed = []
    for rule, col, limit, higher in sla_rules(**limits):
        obs = F.col(col).cast("double")
        failed.append(F.when(~_passes(obs, F.lit(float(limit)), higher), F.lit(rule)))
    return F.array_sort(F.array_compact(F.array(*failed)))


def sla_verdict(summary: DataFrame, **limits) -> DataFrame:
    """Per run: the failed rules (names ascending) and PASS or FAIL; all rules are evaluated."""
    rules = failed_rules(**limits)
    return summary.select(
        "run_id",
        rules.alias("failed_rules"),
        F.when(F.size(rules) == 0, "PASS").otherwise("FAIL").alias("status"),
    )


def load_sla_stage(samples: DataFrame, **limits) -> DataFrame:
    return sla_verdict(load_run_summary(samples), **limits)


def result_file_verdict(lines: DataFrame, **limits) -> DataFrame:
    """Judge every raw result file: by its CSV records, else by its last summary line.

    A file with neither, and any missing value, fails the rules concerned.
    """
    is_header = (F.col("line_no") == 1) & F.array_contains(F.split("line", ","), "timeStamp")
    runs = lines.groupBy("run_id").agg(
        F.when(F.bool_or(is_header), "csv")
        .when(F.bool_or(F.col("line").contains(SUMMARY_MARKER)), "summary")
        .otherwise("none").alias("form")
    )
    samples = samples_from_csv(lines).where("valid").withColumn("time_stamp", F.unix_millis(F.col("ts")))
    columns = ("run_id", "rate", "mean_ms", "error_pct")
    figures = load_run_summary(samples).select(F.lit("csv").alias("form"), *columns).union(
        latest_summary_per_run(lines).select(F.lit("summary").alias("form"), *columns)
    )
    judged = runs.join(figures, ["run_id", "form"], "left").withColumn("failed_rules", failed_rules(**limits))
    return judged.select(
        "run_id", "form", "rate", "mean_ms", "error_pct", "failed_rules",
        F.when(F.size("failed_rules") == 0, "PASS").otherwise("FAIL").alias("status"),
    )


def result_file_verdict_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which load-test result files meet the service levels."""
    return result_file_verdict(read_table(spark, data_dir, "result_files"))


def error_breakdown(samples: DataFrame) -> DataFrame:
    """Failed samples per run, response code and message, as shares of errors and samples."""
    per_run = samples.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("_all"), F.count_if(~F.col("success")).alias("_failed")
    )
    groups = (
        samples.where(~F.col("success"))
        .groupBy("run_id", "response_code", "response_message")
        .agg(F.count(F.lit(1)).alias("errors"))
    )
    return groups.join(per_run, "run_id").select(
        "run_id", "response_code", "response_message",
        F.col("errors").cast("bigint").alias("errors"),
        (F.col("errors") * 100.0 / F.col("_failed")).alias("pct_of_errors"),
        (F.col("errors") * 100.0 / F.col("_all")).alias("pct_of_samples"),
    )


def top_errors_by_label(samples: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most frequent error types per run and label.

    Errors are counted per type first; the ranking window then sees one row
    per distinct error type of a (run, label), never the raw samples.
    """
    # As in SQL, a missing message leaves the error type unknown (null).
    error_type = F.concat(F.col("response_code"), F.lit("/"), F.col("response_message"))
    counted = (
        samples.where(~F.col("success"))
        .groupBy("run_id", "label", error_type.alias("error_type"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("errors"))
    )
    w = Window.partitionBy("run_id", "label").orderBy(F.desc("errors"), F.asc_nulls_last("error_type"))
    return (
        counted.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("run_id", "label", F.col("rank").cast("int").alias("rank"), "error_type", "errors")
    )


def minute_of(epoch_ms: Column) -> Column:
    """The UTC minute an epoch-millisecond instant falls in."""
    return timestamp_from_millis(epoch_ms - F.pmod(epoch_ms, F.lit(60000)))


def throughput_timeline(samples: DataFrame) -> DataFrame:
    return (
        samples.where(F.col("time_stamp").isNotNull())
        .groupBy("run_id", minute_of(F.col("time_stamp")).alias("minute"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("samples"),
            F.count_if(~F.col("success")).cast("bigint").alias("errors"),
            F.avg("elapsed").alias("mean_ms"),
        )
    )


def active_threads_timeline(samples: DataFrame) -> DataFrame:
    return (
        samples.where(F.col("time_stamp").isNotNull())
        .groupBy("run_id", minute_of(F.col("time_stamp")).alias("minute"))
        .agg(
            F.max("all_threads").cast("int").alias("max_threads"),
            F.avg("all_threads").alias("mean_threads"),
        )
    )


def apdex_by_label(
    samples: DataFrame,
    satisfied_ms: int = APDEX_SATISFIED_MS,
    tolerated_ms: int = APDEX_TOLERATED_MS,
) -> DataFrame:
    ok, el = F.col("success"), F.col("elapsed")
    sat = F.coalesce(ok & (el <= satisfied_ms), F.lit(False))
    tol = F.coalesce(ok & (el > satisfied_ms) & (el <= tolerated_ms), F.lit(False))
    raw = _with_total(
        samples,
        F.count(F.lit(1)).alias("samples"),
        F.count_if(sat).alias("satisfied"),
        F.count_if(tol).alias("tolerating"),
    )
    return raw.select(
        "run_id", "label",
        F.col("samples").cast("bigint").alias("samples"),
        F.col("satisfied").cast("bigint").alias("satisfied"),
        F.col("tolerating").cast("bigint").alias("tolerating"),
        ((F.col("satisfied") + F.col("tolerating") / 2.0) / F.col("samples")).alias("apdex"),
    )


def connect_latency_breakdown(samples: DataFrame) -> DataFrame:
    return samples.groupBy("run_id", "label").agg(
        F.avg("connect").alias("mean_connect_ms"),
        F.avg("latency").alias("mean_latency_ms"),
        F.avg("elapsed").alias("mean_elapsed_ms"),
        F.max("connect").cast("bigint").alias("max_connect_ms"),
    )


def response_time_distribution(samples: DataFrame, width_ms: int = 100) -> DataFrame:
    bucket = (F.floor(F.col("elapsed") / F.lit(width_ms)) * width_ms).cast("bigint")
    return (
        samples.where(F.col("elapsed").isNotNull())
        .groupBy("run_id", "label", bucket.alias("bucket_ms"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("samples"))
    )


# ---------------------------------------------------------------- jobs


def _samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "load_samples")


def load_run_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_run_summary(_samples(spark, data_dir))


def endpoint_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return endpoint_report(_samples(spark, data_dir))


def endpoint_percentiles_approx_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return endpoint_percentiles_approx(_samples(spark, data_dir))


def sla_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sla_check(load_run_summary(_samples(spark, data_dir)))


def load_sla_stage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_sla_stage(_samples(spark, data_dir))


def error_breakdown_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return error_breakdown(_samples(spark, data_dir))


def top_errors_by_label_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_errors_by_label(_samples(spark, data_dir))


def throughput_timeline_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return throughput_timeline(_samples(spark, data_dir))


def active_threads_timeline_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return active_threads_timeline(_samples(spark, data_dir))


def apdex_by_label_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return apdex_by_label(_samples(spark, data_dir))


def connect_latency_breakdown_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return connect_latency_breakdown(_samples(spark, data_dir))


def response_time_distribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return response_time_distribution(_samples(spark, data_dir))


# ------------------------------- the same results in SQL (checked against DuckDB in tests)

_SUMMARY_CTE = """
WITH s AS (
  SELECT run_id, count(*) AS samples, count(*) FILTER (WHERE NOT success) AS errors,
    avg(elapsed) AS mean_ms, min(elapsed) AS min_ms, max(elapsed) AS max_ms,
    (max(time_stamp + elapsed) FILTER (WHERE time_stamp IS NOT NULL AND elapsed IS NOT NULL)
     - min(time_stamp) FILTER (WHERE time_stamp IS NOT NULL AND elapsed IS NOT NULL)) / 1000.0
     AS duration_s
  FROM load_samples GROUP BY run_id
), summary AS (
  SELECT run_id, CAST(samples AS BIGINT) AS samples, duration_s,
    CASE WHEN duration_s <> 0 THEN samples / duration_s END AS rate,
    mean_ms, min_ms, max_ms, CAST(errors AS BIGINT) AS errors, 100.0 * errors / samples AS error_pct
  FROM s
)
"""

LOAD_RUN_SUMMARY_SQL = _SUMMARY_CTE + "SELECT * FROM summary"

SLA_CHECK_SQL = _SUMMARY_CTE + """
SELECT run_id, 'throughput' AS rule, rate AS observed, 100.0 AS limit_value,
  coalesce(rate >= 100, false) AS passed, coalesce(floor(rate) >= 100, false) AS passed_truncated
FROM summary
UNION ALL
SELECT run_id, 'mean_response', mean_ms, 500.0, coalesce(mean_ms <= 500, false),
  coalesce(floor(mean_ms) <= 500, false) FROM summary
UNION ALL
SELECT run_id, 'error_rate', error_pct, 1.0, coalesce(error_pct <= 1, false),
  coalesce(floor(error_pct) <= 1, false) FROM summary
"""

LOAD_SLA_STAGE_SQL = _SUMMARY_CTE + """
, f AS (
  SELECT run_id, list_sort(list_filter([
    CASE WHEN NOT coalesce(error_pct <= 1, false) THEN 'error_rate' END,
    CASE WHEN NOT coalesce(mean_ms <= 500, false) THEN 'mean_response' END,
    CASE WHEN NOT coalesce(rate >= 100, false) THEN 'throughput' END], lambda x: x IS NOT NULL)) AS failed_rules
  FROM summary
)
SELECT run_id, failed_rules, CASE WHEN len(failed_rules) = 0 THEN 'PASS' ELSE 'FAIL' END AS status FROM f
"""

_GROUP_SETS = "GROUP BY GROUPING SETS ((run_id, label), (run_id))"
_LABEL = "CASE WHEN grouping(label) = 1 THEN 'TOTAL' ELSE label END AS label"

ENDPOINT_REPORT_SQL = f"""
WITH g AS (
  SELECT run_id, {_LABEL}, count(*) AS samples, count(*) FILTER (WHERE NOT success) AS errors,
    avg(elapsed) AS mean_ms, min(elapsed) AS min_ms, max(elapsed) AS max_ms,
    quantile_cont(elapsed, 0.5) AS p50, quantile_cont(elapsed, 0.9) AS p90,
    quantile_cont(elapsed, 0.95) AS p95, quantile_cont(elapsed, 0.99) AS p99,
    (max(time_stamp + elapsed) FILTER (WHERE time_stamp IS NOT NULL AND elapsed IS NOT NULL)
     - min(time_stamp) FILTER (WHERE time_stamp IS NOT NULL AND elapsed IS NOT NULL)) / 1000.0
     AS duration_s,
    sum(bytes) AS b, sum(sent_bytes) AS sb
  FROM load_samples {_GROUP_SETS}
)
SELECT run_id, label, CAST(samples AS BIGINT) AS samples, CAST(errors AS BIGINT) AS errors,
  100.0 * errors / samples AS error_pct, mean_ms, min_ms, max_ms, p50, p90, p95, p99,
  CASE WHEN duration_s <> 0 THEN samples / duration_s END AS rate,
  CASE WHEN duration_s <> 0 THEN b / 1024.0 / duration_s END AS received_kb_s,
  CASE WHEN duration_s <> 0 THEN sb / 1024.0 / duration_s END AS sent_kb_s
FROM g
"""

ERROR_BREAKDOWN_SQL = """
WITH r AS (SELECT run_id, count(*) AS n, count(*) FILTER (WHERE NOT success) AS f
           FROM load_samples GROUP BY run_id)
SELECT e.run_id, e.response_code, e.response_message, CAST(count(*) AS BIGINT) AS errors,
  100.0 * count(*) / any_value(r.f) AS pct_of_errors, 100.0 * count(*) / any_value(r.n) AS pct_of_samples
FROM load_samples e JOIN r USING (run_id) WHERE NOT e.success
GROUP BY e.run_id, e.response_code, e.response_message
"""

TOP_ERRORS_BY_LABEL_SQL = """
WITH c AS (
  SELECT run_id, label, response_code || '/' || response_message AS error_type,
         CAST(count(*) AS BIGINT) AS errors
  FROM load_samples WHERE NOT success GROUP BY ALL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY run_id, label ORDER BY errors DESC, error_type) AS rank
  FROM c
)
SELECT run_id, label, CAST(rank AS INT) AS rank, error_type, errors FROM r WHERE rank <= 5
"""

THROUGHPUT_TIMELINE_SQL = """
SELECT run_id, make_timestamp((time_stamp // 60000) * 60000 * 1000) AS minute,
  CAST(count(*) AS BIGINT) AS samples, CAST(count(*) FILTER (WHERE NOT success) AS BIGINT) AS errors,
  avg(elapsed) AS mean_ms
FROM load_samples WHERE time_stamp IS NOT NULL GROUP BY ALL
"""

ACTIVE_THREADS_TIMELINE_SQL = """
SELECT run_id, make_timestamp((time_stamp // 60000) * 60000 * 1000) AS minute,
  CAST(max(all_threads) AS INT) AS max_threads, avg(all_threads) AS mean_threads
FROM load_samples WHERE time_stamp IS NOT NULL GROUP BY ALL
"""

APDEX_BY_LABEL_SQL = f"""
SELECT run_id, {_LABEL}, CAST(count(*) AS BIGINT) AS samples,
  CAST(count(*) FILTER (WHERE success AND elapsed <= 500) AS BIGINT) AS satisfied,
  CAST(count(*) FILTER (WHERE success AND elapsed > 500 AND elapsed <= 1500) AS BIGINT) AS tolerating,
  (count(*) FILTER (WHERE success AND elapsed <= 500)
   + count(*) FILTER (WHERE success AND elapsed > 500 AND elapsed <= 1500) / 2.0) / count(*) AS apdex
FROM load_samples {_GROUP_SETS}
"""

CONNECT_LATENCY_BREAKDOWN_SQL = """
SELECT run_id, label, avg(connect) AS mean_connect_ms, avg(latency) AS mean_latency_ms,
  avg(elapsed) AS mean_elapsed_ms, CAST(max(connect) AS BIGINT) AS max_connect_ms
FROM load_samples GROUP BY run_id, label
"""

RESPONSE_TIME_DISTRIBUTION_SQL = """
SELECT run_id, label, CAST(floor(elapsed / 100) * 100 AS BIGINT) AS bucket_ms,
  CAST(count(*) AS BIGINT) AS samples
FROM load_samples WHERE elapsed IS NOT NULL GROUP BY ALL
"""
