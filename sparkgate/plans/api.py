"""Recorded API traffic: parsing, contract checks and latency budgets (stage B).

Parsing is per row with built-in expressions.  The route contract is small
configuration: when its size is within ``MAX_INLINE_ROUTES`` it is read once
and inlined into the plan as a literal array, so matching a request costs a
few string comparisons and no join or shuffle at all.  A larger contract is
matched with an equi-join on every prefix of the request path instead, which
scales with the data rather than with the contract.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkgate.functions import exchanges as X
from sparkgate.functions.numbers import NUMBER_PATTERN, strip
from sparkgate.sources.tables import read_table

HEALTH_PREFIX = "/api/v2/health"
CRITICAL_METHOD = "POST"
CRITICAL_LIMIT_MS = 200


def allow_repeated_keys(exchanges: DataFrame) -> None:
    """Let the session parse JSON objects that name a key twice, which are valid; the last value counts."""
    exchanges.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def exchange_parse(exchanges: DataFrame) -> DataFrame:
    """Status code, body and elapsed milliseconds of each recorded exchange."""
    return exchanges.select(
        "request_id", "run_id", "method", "path",
        X.status_code(F.col("response")).alias("status_code"),
        X.elapsed_ms(F.col("start_ns"), F.col("end_ns")).alias("elapsed_ms"),
        X.body(F.col("response")).alias("body"),
    )


def response_body_parse(exchanges: DataFrame) -> DataFrame:
    """Top-level fields of JSON object bodies; all null when the body is not JSON."""
    allow_repeated_keys(exchanges)
    parsed = exchange_parse(exchanges).select(
        "request_id", X.json_object(F.col("body")).alias("_v")
    )
    v = F.col("_v")
    return parsed.select(
        "request_id",
        v.isNotNull().alias("is_json"),
        X.json_integer(v, "$.id").alias("id"),
        X.json_string(v, "$.status").alias("status"),
        X.json_string(v, "$.message").alias("message"),
        X.json_string(v, "$.timestamp").alias("timestamp_text"),
        X.json_string(v, "$.error").alias("error"),
    )


def _money(text_or_number: Column) -> Column:
    return F.round(text_or_number, 2).try_cast("decimal(10,2)")


def order_requests(exchanges: DataFrame) -> DataFrame:
    """Each POST body, JSON or form encoded: whether it parses, its customer, total and items.

    A form body is split into '&'-separated pairs and URL-decoded; its ``items`` value
    is JSON text.  ``items`` is a VARIANT, null where there is none or it isn't valid.
    """
    allow_repeated_keys(exchanges)
    posts = exchanges.where((F.col("method") == "POST") & F.col("request_body").isNotNull())
    raw = F.col("request_body")
    looks_json = strip(raw).startswith("{")
    obj = F.when(looks_json, X.json_object(raw))

    pairs = F.transform(
        F.split(raw, "&"),
        lambda p: F.struct(
            F.try_url_decode(F.substring_index(p, "=", 1)).alias("k"),
            F.when(F.instr(p, "=") > 0, F.try_url_decode(p.substr(F.instr(p, "=") + 1, F.length(p))))
            .otherwise(F.lit(""))
            .alias("v"),
        ),
    )

    def form(key: str) -> Column:
        return F.try_element_at(F.filter(F.col("_pairs"), lambda x: x["k"] == key), F.lit(1))["v"]

    form_ok = ~looks_json & F.exists(F.col("_pairs"), lambda x: x["k"] == "customer_id")
    digits = lambda c: F.when(c.rlike(r"^[0-9]+\z"), c.try_cast("bigint"))
    number_text = lambda c: F.when(F.trim(c).rlike(NUMBER_PATTERN), F.trim(c).try_cast("decimal(38,18)"))

    customer = F.when(
        F.col("_obj").isNotNull(),
        F.coalesce(
            X.json_integer(F.col("_obj"), "$.customer_id"),
            digits(X.json_string(F.col("_obj"), "$.customer_id")),
        ),
    ).when(F.col("_form_ok"), digits(form("customer_id")))
    total = F.when(
        F.col("_obj").isNotNull(), _money(X.json_number_or_text(F.col("_obj"), "$.total", "decimal(38,18)"))
    ).when(F.col("_form_ok"), _money(number_text(form("total"))))
    items = F.when(
        F.col("_obj").isNotNull(), F.variant_get(F.col("_obj"), "$.items", "variant")
    ).when(F.col("_form_ok"), X.json_value(form("items")))
    return (
        posts.select("request_id", raw.alias("request_body"), looks_json.alias("_looks_json"),
                     obj.alias("_obj"), pairs.alias("_pairs"))
        .withColumn("_form_ok", F.when(F.col("_looks_json"), F.lit(False)).otherwise(form_ok))
        .select(
            "request_id",
            (F.col("_obj").isNotNull() | F.col("_form_ok")).alias("parsed"),
            customer.alias("customer_id"),
            total.alias("total"),
            items.alias("items"),
        )
    )


def order_request_items(exchanges: DataFrame) -> DataFrame:
    """One row per ordered item of each POST body.

    Unparsed bodies, and bodies with missing, empty or invalid items, give one row
    with null item fields.
    """
    held = F.try_variant_get(F.col("items"), "$", "array<variant>")
    exploded = order_requests(exchanges).withColumn("_arr", F.when(F.size(held) > 0, held)).select(
        "request_id", "parsed", "customer_id", "total",
        F.posexplode_outer("_arr").alias("item_pos", "_item"),
    )
    item = F.col("_item")
    return exploded.select(
        "request_id", "parsed", "customer_id", "total",
        F.col("item_pos").cast("int").alias("item_pos"),
        X.json_integer(item, "$.product_id").alias("product_id"),
        X.json_integer(item, "$.quantity", "int").alias("quantity"),
    )


# ------------------------------------------------------------ route contract


def route_contract_check(exchanges: DataFrame, routes: DataFrame) -> DataFrame:
    """Each request with the status its route contract expects and a mismatch flag.

    The longest matching prefix counts, then a rule naming the method over one for any
    method.  A request meets the contract under those prefixes of its path that are as
    long as some rule's, so the driver learns the distinct lengths only.
    """
    parsed = exchange_parse(exchanges).withColumn("_path", X.path_only(F.col("path")))
    lengths = [r[0] for r in routes.where("prefix IS NOT NULL").select(F.length("prefix")).distinct().collect()]
    possible = F.filter(
        F.array(*map(F.lit, sorted(lengths))).cast("array<int>"), lambda n: n <= F.length("_path")
    )
    prefixes = parsed.select("request_id", "method", "_path", F.explode(possible).alias("_length")).select(
        "request_id", "method", F.left("_path", F.col("_length")).alias("_prefix")
    )
    rules = routes.select(F.col("prefix").alias("_prefix"), F.col("method").alias("_rule"), "expected_status")
    best = (
        prefixes.join(rules.dropDuplicates(["_prefix", "_rule"]), "_prefix")
        .where(F.col("_rule").isNull() | (F.col("_rule") == F.col("method")))
        .groupBy("request_id")
        .agg(F.max_by("expected_status", F.struct(F.length("_prefix"), F.col("_rule").isNotNull())).alias("expected_status"))
    )
    mismatch = ~F.col("status_code").eqNullSafe(F.col("expected_status"))
    return parsed.join(best, "request_id", "left").select(
        "request_id", "method", "path", "status_code", "expected_status", mismatch.alias("mismatch")
    )


# ------------------------------------------------------------ simple checks


def status_code_check(exchanges: DataFrame, expected: int | None = None) -> DataFrame:
    """Requests without the status they should get.

    With ``expected`` given, every request whose status differs from it (a
    missing status differs too); without, every request whose status is
    missing, below 100, or 400 and above.
    """
    sc = F.col("status_code")
    if expected is None:
        bad = sc.isNull() | (sc < 100) | (sc >= 400)
    else:
        bad = ~sc.eqNullSafe(F.lit(expected))
    return exchange_parse(exchanges).where(bad).select("request_id", "run_id", "status_code")


def post_latency_budget(
    exchanges: DataFrame, method: str = CRITICAL_METHOD, limit_ms: int = CRITICAL_LIMIT_MS
) -> DataFrame:
    return exchange_parse(exchanges).where(
        (F.col("method") == method) & (F.col("elapsed_ms") >= limit_ms)
    ).select("request_id", "path", "elapsed_ms")


def api_response_time_summary(exchanges: DataFrame) -> DataFrame:
    sc = F.col("status_code")
    return (
        exchange_parse(exchanges)
        .groupBy("method", X.endpoint(F.col("path")).alias("endpoint"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("calls"),
            F.avg("elapsed_ms").alias("mean_ms"),
            F.percentile("elapsed_ms", 0.95).alias("p95_ms"),
            F.count_if(sc.isNull() | (sc < 200) | (sc >= 300)).cast("bigint").alias("failed"),
        )
    )


def bad_health_calls(exchanges: DataFrame) -> DataFrame:
    """The parsed health calls that did not answer 200."""
    return exchange_parse(exchanges).where(
        (F.col("method") == "GET") & F.col("path").startswith(HEALTH_PREFIX)
        & ~F.coalesce(F.col("status_code") == 200, F.lit(False))
    )


def health_endpoint_check(exchanges: DataFrame, prefix: str = HEALTH_PREFIX) -> DataFrame:
    allow_repeated_keys(exchanges)
    calls = exchange_parse(exchanges).where(F.col("path").startswith(prefix))
    status = X.json_string(X.json_object(F.col("body")), "$.status")
    healthy = (F.col("status_code") == 200) & (status == "healthy")
    return (
        calls.groupBy("run_id")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("health_calls"),
            F.count_if(F.coalesce(healthy, F.lit(False))).cast("bigint").alias("healthy_calls"),
        )
        .withColumn("available", F.col("healthy_calls") > 0)
    )


# ---------------------------------------------------------------- jobs


def _ex(spark, data_dir):
    return read_table(spark, data_dir, "api_exchanges")


def exchange_parse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return exchange_parse(_ex(spark, data_dir))


def response_body_parse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return response_body_parse(_ex(spark, data_dir))


def order_request_items_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_request_items(_ex(spark, data_dir))


def route_contract_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return route_contract_check(_ex(spark, data_dir), read_table(spark, data_dir, "api_routes"))


def status_code_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return status_code_check(_ex(spark, data_dir))


def post_latency_budget_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return post_latency_budget(_ex(spark, data_dir))


def api_response_time_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return api_response_time_summary(_ex(spark, data_dir))


def health_endpoint_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return health_endpoint_check(_ex(spark, data_dir))


# ------------------------------- the same results in SQL (checked against DuckDB in tests)

_PARSED = r"""
WITH parsed AS (
  SELECT request_id, run_id, method, path,
    CASE WHEN regexp_full_match(string_split(response, chr(10))[-1], '[0-9]{1,3}')
         THEN CAST(string_split(response, chr(10))[-1] AS INTEGER) END AS status_code,
    CASE WHEN end_ns IS NOT NULL THEN
      CAST(sign(end_ns - start_ns) * (abs(end_ns - start_ns) // 1000000) AS BIGINT) END AS elapsed_ms,
    CASE WHEN contains(response, chr(10))
         THEN left(response, length(response) - length(string_split(response, chr(10))[-1]) - 1)
         ELSE '' END AS body
  FROM api_exchanges
)
"""

EXCHANGE_PARSE_SQL = _PARSED + "SELECT * FROM parsed"

STATUS_CODE_CHECK_SQL = _PARSED + """
SELECT request_id, run_id, status_code FROM parsed
WHERE status_code IS NULL OR status_code < 100 OR status_code >= 400
"""

POST_LATENCY_BUDGET_SQL = _PARSED + """
SELECT request_id, path, elapsed_ms FROM parsed WHERE method = 'POST' AND elapsed_ms >= 200
"""

API_RESPONSE_TIME_SUMMARY_SQL = _PARSED + r"""
SELECT method,
  array_to_string(list_transform(string_split(split_part(path, '?', 1), '/'),
    lambda s: CASE WHEN regexp_full_match(s, '[0-9]+') THEN '{id}' ELSE s END), '/') AS endpoint,
  CAST(count(*) AS BIGINT) AS calls, avg(elapsed_ms) AS mean_ms,
  quantile_cont(elapsed_ms, 0.95) AS p95_ms,
  CAST(count(*) FILTER (WHERE status_code IS NULL OR status_code < 200 OR status_code >= 300) AS BIGINT)
    AS failed
FROM parsed GROUP BY ALL
"""

ROUTE_CONTRACT_CHECK_SQL = _PARSED + """
, candidates AS (
  SELECT p.request_id, r.expected_status,
    row_number() OVER (PARTITION BY p.request_id
                       ORDER BY length(r.prefix) DESC, (r.method IS NOT NULL) DESC) AS rk
  FROM parsed p JOIN api_routes r
    ON starts_with(split_part(p.path, '?', 1), r.prefix) AND (r.method IS NULL OR r.method = p.method)
)
SELECT p.request_id, p.method, p.path, p.status_code, c.expected_status,
  p.status_code IS DISTINCT FROM c.expected_status AS mismatch
FROM parsed p LEFT JOIN candidates c ON c.request_id = p.request_id AND c.rk = 1
"""

HEALTH_ENDPOINT_CHECK_SQL = _PARSED + """
, h AS (
  SELECT run_id, status_code,
    CASE WHEN json_valid(body) AND json_type(body::JSON) = 'OBJECT'
          AND json_type(body::JSON, '$.status') = 'VARCHAR'
         THEN json_extract_string(body::JSON, '$.status') END AS status
  FROM parsed WHERE starts_with(path, '/api/v2/health')
)
SELECT run_id, CAST(count(*) AS BIGINT) AS health_calls,
  CAST(count(*) FILTER (WHERE status_code = 200 AND status = 'healthy') AS BIGINT) AS healthy_calls,
  count(*) FILTER (WHERE status_code = 200 AND status = 'healthy') > 0 AS available
FROM h GROUP BY run_id
"""

RESPONSE_BODY_PARSE_SQL = _PARSED + """
, j AS (
  SELECT request_id,
    CASE WHEN json_valid(body) AND json_type(body::JSON) = 'OBJECT' THEN body::JSON END AS v
  FROM parsed
)
SELECT request_id, v IS NOT NULL AS is_json,
  CASE WHEN json_type(v, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(v, '$.id') AS BIGINT) END
    AS id,
  CASE WHEN json_type(v, '$.status') = 'VARCHAR' THEN json_extract_string(v, '$.status') END AS status,
  CASE WHEN json_type(v, '$.message') = 'VARCHAR' THEN json_extract_string(v, '$.message') END AS message,
  CASE WHEN json_type(v, '$.timestamp') = 'VARCHAR' THEN json_extract_string(v, '$.timestamp') END
    AS timestamp_text,
  CASE WHEN json_type(v, '$.error') = 'VARCHAR' THEN json_extract_string(v, '$.error') END AS error
FROM j
"""
