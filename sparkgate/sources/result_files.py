"""Raw load-test result files: console summary lines and CSV sample files.

``result_files`` holds one row per text line (run_id, line_no, line).  Both
parsers work line by line with built-in string functions, so they scale with
the number of lines and never need a whole file in one task:

* a cumulative console line ``summary = <n> in <hh:mm:ss> = <rate>/s Avg: ...``
  becomes numbers plus a consistency flag;
* a CSV run (line 1 is a header naming ``timeStamp``) becomes typed samples,
  each field bound by its header name, so column order may differ per run.
  The header is joined to its run's lines on ``run_id``; it is one row per
  run, so AQE broadcasts it when small and splits a hot run's partition
  otherwise.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkgate.functions.numbers import INTEGER_PATTERN, NUMBER_PATTERN, strip, timestamp_from_millis
from sparkgate.operators.aggregates import latest_per_key
from sparkgate.session import new_location
from sparkgate.sources.tables import read_table

# ------------------------------------------------------------ summary lines

SUMMARY_MARKER = "summary ="


def _field(parts: Column, i: int) -> Column:
    return F.try_element_at(parts, F.lit(i))


def _number(text: Column, to: str) -> Column:
    pattern = NUMBER_PATTERN if to == "double" else INTEGER_PATTERN
    return F.when(text.rlike(pattern), text.try_cast(to))


def parse_summary_line(line: Column) -> dict[str, Column]:
    """Fields of a cumulative summary line, split on runs of white space.

    Field numbers (1-based): 3 samples, 5 duration hh:mm:ss, 7 rate with
    '/s', 9 mean, 11 min, 13 max, 15 errors, 16 '(pct%)'.  A missing or
    non-numeric field, or NaN, becomes null.
    """
    parts = F.split(strip(line), r"\s+")
    hms = F.split(_field(parts, 5), ":")
    h, m, s = (_number(F.try_element_at(hms, F.lit(i)), "bigint") for i in (1, 2, 3))
    duration = F.when(
        F.size(hms) == 3, F.try_add(F.try_add(F.try_multiply(h, F.lit(3600)), F.try_multiply(m, F.lit(60))), s)
    )
    rate_text = _field(parts, 7)
    return {
        "samples": _number(_field(parts, 3), "bigint"),
        "duration_s": duration,
        "rate": _number(F.regexp_replace(rate_text, "/s\\z", ""), "double"),
        "mean_ms": _number(_field(parts, 9), "double"),
        "min_ms": _number(_field(parts, 11), "bigint"),
        "max_ms": _number(_field(parts, 13), "bigint"),
        "errors": _number(_field(parts, 15), "bigint"),
        "error_pct": _number(F.translate(_field(parts, 16), "()%", ""), "double"),
    }


def consistency_flag(c: dict[str, Column], tol: float = 1e-9) -> Column:
    """True when every value is present and the values agree with each other."""
    present = F.lit(True)
    for col in c.values():
        present = present & col.isNotNull()
    rate_ok = F.abs(c["rate"] - F.try_divide(c["samples"], c["duration_s"])) <= 0.05 + tol
    order_ok = (c["min_ms"] <= c["mean_ms"] + tol) & (c["mean_ms"] <= c["max_ms"] + tol)
    pct_ok = F.abs(c["error_pct"] - F.try_divide(c["errors"] * 100.0, c["samples"])) <= 0.005 + tol
    checks = (c["duration_s"] > 0) & rate_ok & order_ok & (c["errors"] <= c["samples"]) & pct_ok
    return F.coalesce(present & checks, F.lit(False))


SUMMARY_COLUMNS = [
    "samples", "duration_s", "rate", "mean_ms", "min_ms", "max_ms", "errors", "error_pct",
]


def summary_line_parse(lines: DataFrame) -> DataFrame:
    """Every cumulative summary line, parsed, with a consistency flag."""
    marked = lines.where(F.col("line").contains(SUMMARY_MARKER))
    fields = parse_summary_line(F.col("line"))
    parsed = marked.select("run_id", "line_no", *[fields[k].alias(k) for k in SUMMARY_COLUMNS])
    flag = consistency_flag({k: F.col(k) for k in SUMMARY_COLUMNS})
    return parsed.withColumn("consistent", flag)


def latest_summary_per_run(lines: DataFrame) -> DataFrame:
    """Per run, only the last cumulative summary line (highest line_no), parsed."""
    parsed = summary_line_parse(lines)
    return latest_per_key(parsed, ["run_id"], [F.col("line_no")]).select(
        "run_id", "line_no", *SUMMARY_COLUMNS, "consistent"
    )


# ---------------------------------------------------------------- CSV files

# Header names of the load tool's CSV columns that the typed samples keep.
CSV_FIELDS = {
    "ts": ("timeStamp", "ms"),
    "elapsed": ("elapsed", "bigint"),
    "label": ("label", "string"),
    "response_code": ("responseCode", "string"),
    "response_message": ("responseMessage", "string"),
    "success": ("success", "boolean"),
    "failure_message": ("failureMessage", "string"),
    "bytes": ("bytes", "bigint"),
    "latency": ("Latency", "bigint"),
    "connect": ("Connect", "bigint"),
}

SAMPLE_COLUMNS = ["run_id", "line_no", "valid", *CSV_FIELDS]

# A comma splits fields only when an even number of quotes follows it.  The
# quantifiers are possessive: quote and non-quote runs cannot overlap, so
# the matches are the same and the engine never backtracks into them.
_SPLIT_OUTSIDE_QUOTES = r',(?=(?:[^"]*+"[^"]*+")*+[^"]*+$)'


def split_csv_line(line: Column) -> Column:
    """Fields of one CSV line: commas inside double quotes do not split,
    and a doubled quote inside a quoted field stands for one quote.

    A line cut inside a quoted field is closed first, so its open field runs
    to the end of the line.
    """
    quotes = F.length(line) - F.length(F.regexp_replace(line, '"', ""))
    closed = F.when(quotes % 2 == 1, F.concat(line, F.lit('"'))).otherwise(line)
    raw = F.split(closed, _SPLIT_OUTSIDE_QUOTES, -1)

    def unquote(f: Column) -> Column:
        quoted = (F.length(f) >= 2) & f.startswith('"') & f.endswith('"')
        inner = f.substr(F.lit(2), F.length(f) - 2)
        return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(f)

    return F.transform(raw, unquote)


def samples_from_csv(lines: DataFrame) -> DataFrame:
    """Typed samples from every CSV run, one row per record line.

    ``valid`` requires as many fields as the header, integer timeStamp and
    elapsed, and success 'true' or 'false'.  Invalid records keep only
    run_id and line_no.  Blank lines and repeated headers are not records.
    """
    headers = lines.where(F.col("line_no") == 1).select(
        "run_id", F.col("line").alias("_header"), F.split("line", ",").alias("_names")
    ).where(F.array_contains("_names", "timeStamp"))
    records = (
        lines.where(F.col("line_no") > 1)
        .join(headers, "run_id")
        .where((strip(F.col("line")) != "") & (F.col("line") != F.col("_header")))
        .withColumn("_fields", split_csv_line(F.col("line")))
    )

    def field(name: str) -> Column:
        pos = F.array_position(F.col("_names"), name)
        return F.try_element_at(F.col("_fields"), F.when(pos > 0, pos.cast("int")))

    ts_ms = field("timeStamp").try_cast("bigint")
    elapsed = field("elapsed").try_cast("bigint")
    success_text = field("success")
    valid = (
        (F.size("_fields") == F.size("_names"))
        & ts_ms.isNotNull()
        & elapsed.isNotNull()
        & success_text.isin("true", "false")
    )
    typed = []
    for out, (name, kind) in CSV_FIELDS.items():
        if kind == "ms":
            value = timestamp_from_millis(ts_ms)
        elif kind == "boolean":
            value = F.when(success_text.isin("true", "false"), success_text == "true")
        elif kind == "string":
            value = field(name)
        else:
            value = field(name).try_cast(kind)
        typed.append(F.when(F.col("valid"), value).alias(out))
    return records.withColumn("valid", F.coalesce(valid, F.lit(False))).select(
        "run_id", "line_no", "valid", *typed
    )


def ingest_samples_csv(
    spark: SparkSession, lines: DataFrame, location: str
) -> tuple[DataFrame, DataFrame]:
    """Write valid samples to ``<location>/table=samples`` and invalid lines to
    ``<location>/table=quarantine`` in one pass; return both as read back.

    The parse runs once: the output is split by a partition column, so both
    tables come from the same write and are committed together.
    """
    parsed = samples_from_csv(lines).withColumn(
        "table", F.when(F.col("valid"), F.lit("samples")).otherwise(F.lit("quarantine"))
    )
    parsed.write.mode("overwrite").partitionBy("table").parquet(location)
    samples = _read_part(spark, location, "samples", parsed.schema)
    quarantine = _read_part(spark, location, "quarantine", parsed.schema).select("run_id", "line_no")
    return samples.select(*SAMPLE_COLUMNS), quarantine


def _read_part(spark: SparkSession, location: str, table: str, schema) -> DataFrame:
    cols = [f for f in schema.fields if f.name != "table"]
    try:
        return spark.read.parquet(f"{location}/table={table}")
    except AnalysisException:
        from pyspark.sql import types as T

        return spark.createDataFrame([], T.StructType(cols))


# ---------------------------------------------------------------- jobs


def summary_line_parse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary_line_parse(read_table(spark, data_dir, "result_files"))


def latest_summary_per_run_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_summary_per_run(read_table(spark, data_dir, "result_files"))


def samples_csv_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse, store and read back the CSV samples: valid rows, then quarantined lines."""
    lines = read_table(spark, data_dir, "result_files")
    samples, quarantine = ingest_samples_csv(spark, lines, new_location(spark, "samples_csv"))
    invalid = quarantine.select(
        "run_id", "line_no", F.lit(False).alias("valid"),
        *[F.lit(None).cast(samples.schema[c].dataType).alias(c) for c in CSV_FIELDS],
    )
    return samples.select(*SAMPLE_COLUMNS).unionByName(invalid)


# ------------------------------- the same results in SQL (checked against DuckDB in tests)

SUMMARY_LINE_PARSE_SQL = r"""
WITH p AS (
  SELECT run_id, line_no, regexp_split_to_array(trim(line), '\s+') AS f
  FROM result_files WHERE contains(line, 'summary =')
), v AS (
  SELECT run_id, line_no,
    TRY_CAST(f[3] AS BIGINT) AS samples,
    CASE WHEN len(string_split(f[5], ':')) = 3
      THEN TRY_CAST(string_split(f[5], ':')[1] AS BIGINT) * 3600
         + TRY_CAST(string_split(f[5], ':')[2] AS BIGINT) * 60
         + TRY_CAST(string_split(f[5], ':')[3] AS BIGINT) END AS duration_s,
    nullif(TRY_CAST(regexp_replace(f[7], '/s$', '') AS DOUBLE), 'NaN'::DOUBLE) AS rate,
    nullif(TRY_CAST(f[9] AS DOUBLE), 'NaN'::DOUBLE) AS mean_ms,
    TRY_CAST(f[11] AS BIGINT) AS min_ms, TRY_CAST(f[13] AS BIGINT) AS max_ms,
    TRY_CAST(f[15] AS BIGINT) AS errors,
    nullif(TRY_CAST(translate(f[16], '()%', '') AS DOUBLE), 'NaN'::DOUBLE) AS error_pct
  FROM p
)
SELECT *, coalesce(
  samples IS NOT NULL AND duration_s IS NOT NULL AND rate IS NOT NULL AND mean_ms IS NOT NULL
  AND min_ms IS NOT NULL AND max_ms IS NOT NULL AND errors IS NOT NULL AND error_pct IS NOT NULL
  AND duration_s > 0 AND abs(rate - samples / duration_s) <= 0.05 + 1e-9
  AND min_ms <= mean_ms + 1e-9 AND mean_ms <= max_ms + 1e-9 AND errors <= samples
  AND abs(error_pct - 100.0 * errors / samples) <= 0.005 + 1e-9, false) AS consistent
FROM v
"""

LATEST_SUMMARY_PER_RUN_SQL = (
    "WITH parsed AS (" + SUMMARY_LINE_PARSE_SQL + ") SELECT * FROM parsed "
    "QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY line_no DESC) = 1"
)
