"""Classification lookups with the retry policy of the enrichment job.

Each distinct InChIKey is requested until an attempt succeeds (HTTP 200 and a
valid JSON body) or is not found (HTTP 404, or a failure whose text holds a
not-found marker), at most ``retries + 1`` attempts with a pause between
attempts.  Keys are never looked up per compound: callers pass distinct keys
and join the outcomes back.

A *service* answers one attempt for a table of keys:

* :class:`RecordedService` replays a table of recorded exchanges; an attempt is
  a join with the recorded answers of that attempt number, and pauses advance a
  virtual clock instead of sleeping.
* :class:`HttpService` sends real GET requests from the executors through an
  injectable transport, with the number of partitions as the concurrency limit.

:func:`lookup_in_rounds` runs attempt ``n`` for all unsettled keys in round
``n`` and pauses once per round rather than once per key.  Within a round the
answers are kept after every few keys, so a lost task or a stopped job repeats
little of what was asked before.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from triplewise import vocab
from triplewise.functions.json_fields import with_json_validity
from triplewise.session import complete_batches, kept_table, scratch_path

OUTCOME_SCHEMA = T.StructType(
    [
        T.StructField("inchikey", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("attempts", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)
ANSWER_SCHEMA = T.StructType(
    [
        T.StructField("inchikey", T.StringType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)


@dataclass(frozen=True)
class RetryPolicy:
    """Retries after a failed attempt, and the pause before each retry."""

    retries: int = vocab.DEFAULT_RETRIES
    pause_seconds: float = vocab.DEFAULT_PAUSE_SECONDS
    not_found_markers: tuple[str, ...] = vocab.NOT_FOUND_MARKERS

    @property
    def max_attempts(self) -> int:
        return self.retries + 1


def attempt_outcome(http_status: Column, body: Column, valid: Column,
                    markers: tuple[str, ...] = vocab.NOT_FOUND_MARKERS) -> Column:
    """'ok', 'not_found' or 'retry' for one attempt's answer."""
    ok = (http_status == 200) & valid
    marked = F.lit(False)
    for m in markers:
        marked = marked | F.coalesce(body.contains(m), F.lit(False))
    return (
        F.when(F.coalesce(ok, F.lit(False)), F.lit("ok"))
        .when(F.coalesce(http_status == 404, F.lit(False)) | marked, F.lit("not_found"))
        .otherwise(F.lit("retry"))
    )


def final_status(outcome: Column) -> Column:
    return F.when(outcome == "retry", F.lit("failed")).otherwise(outcome)


class RecordedService:
    """The service as recorded in ``(exchange_id, inchikey, attempt, requested_at, http_status, body)``.

    The answer to attempt ``n`` of a key is its recorded row with that attempt
    (when recorded twice: latest ``requested_at``, then largest ``exchange_id``);
    no row means no answer.
    """

    def __init__(self, exchanges: DataFrame):
        self.exchanges = exchanges
        self.clock_seconds = 0.0

    def answers(self) -> DataFrame:
        """One answer per (inchikey, attempt).

        Dealt out by key first: answers are long and seldom repeated, and choosing among them sorts them, which
        a task that reads a large part of the table could not do in memory.
        """
        rank = F.struct("requested_at", "exchange_id")
        return self.exchanges.repartition("inchikey").groupBy("inchikey", "attempt").agg(
            F.max_by("http_status", rank).cast("int").alias("http_status"),
            F.max_by("body", rank).alias("body"),
        ).select("inchikey", F.col("attempt").cast("int").alias("attempt"), "http_status", "body")

    def shares(self, keys: DataFrame) -> list[DataFrame]:
        """Keys to ask for together; a recorded service answers all at once."""
        return [keys]

    def attempt(self, keys: DataFrame, n: int) -> DataFrame:
        answered = self.answers().where(F.col("attempt") == n).drop("attempt")
        return keys.select("inchikey").join(answered, "inchikey", "left")

    def wait(self, seconds: float) -> None:
        self.clock_seconds += seconds


Transport = Callable[[str, int], tuple[int | None, str | None]]


def _urllib_transport(url_template: str, timeout: float) -> Transport:
    def get(key: str, attempt: int):
        import urllib.error
        import urllib.request

        req = urllib.request.Request(url_template.format(key=key), headers={"Content-Type": "application/json"})
        try:
            with urllib.request.urlopen(req, timeout=timeout) as resp:
                return resp.status, resp.read().decode("utf-8", "replace")
        except urllib.error.HTTPError as err:
            return err.code, f"{err} {err.url}:{err.code}"
        except Exception as err:
            return None, str(err)

    return get


@dataclass
class HttpService:
    """Live lookups: one GET per key and attempt, sent from the executors.

    ``transport(key, attempt) -> (http_status, body)`` is injectable for tests; the
    default sends the request with a timeout and reports network failures as
    ``(None, message)``.  ``concurrency`` partitions bound the parallel requests; each
    sends about ``unit_keys`` of them before the answers are written.
    """

    url_template: str = vocab.LOOKUP_URL_TEMPLATE
    timeout_seconds: float = 30.0
    concurrency: int = 12
    unit_keys: int = 500
    transport: Transport | None = None
    sleep: Callable[[float], None] = field(default=time.sleep)

    def shares(self, keys: DataFrame) -> list[DataFrame]:
        """The keys in shares of one unit for each parallel request."""
        shares = max(1, -(-keys.count() // (self.concurrency * self.unit_keys)))
        return [keys.where(F.pmod(F.xxhash64("inchikey"), F.lit(shares)) == i) for i in range(shares)]

    def attempt(self, keys: DataFrame, n: int) -> DataFrame:
        send = self.transport or _urllib_transport(self.url_template, self.timeout_seconds)

        def requests(batches):
            import pandas as pd

            for batch in batches:
                statuses, bodies = [], []
                for key in batch["inchikey"]:
                    try:
                        status, body = send(key, n)
                    except Exception as err:
                        status, body = None, str(err)
                    statuses.append(status)
                    bodies.append(body)
                yield pd.DataFrame(
                    {"inchikey": batch["inchikey"], "http_status": pd.array(statuses, dtype="Int32"), "body": bodies}
                )

        return keys.select("inchikey").repartition(self.concurrency).mapInPandas(requests, ANSWER_SCHEMA)

    def wait(self, seconds: float) -> None:
        self.sleep(seconds)


def _with_outcome(answers: DataFrame, policy: RetryPolicy) -> DataFrame:
    flagged = with_json_validity(answers, "body", "__valid")
    return flagged.withColumn(
        "outcome",
        attempt_outcome(F.col("http_status"), F.col("body"), F.col("__valid"), policy.not_found_markers),
    ).drop("__valid")


def lookup_outcomes_recorded(keys: DataFrame, service: RecordedService, policy: RetryPolicy = RetryPolicy()) -> DataFrame:
    """Final outcome per key for a recorded service, computed in one pass.

    Equals running the attempts one by one: the first attempt that is ok or not
    found settles the key; a key with no such attempt within the limit fails
    after ``max_attempts`` requests.  Columns: inchikey, status, attempts, body.
    """
    keys = keys.select("inchikey").distinct()
    answers = service.answers().where(F.col("attempt").between(1, policy.max_attempts))
    answers = answers.join(keys, "inchikey", "left_semi")
    rated = _with_outcome(answers, policy).where(F.col("outcome") != "retry")
    first = rated.groupBy("inchikey").agg(
        F.min("attempt").alias("__attempt"),
        F.min_by("outcome", "attempt").alias("__outcome"),
        F.min_by("body", "attempt").alias("__body"),
    )
    out = keys.join(first, "inchikey", "left")
    return out.select(
        "inchikey",
        F.coalesce(F.col("__outcome"), F.lit("failed")).alias("status"),
        F.coalesce(F.col("__attempt"), F.lit(policy.max_attempts)).cast("int").alias("attempts"),
        F.when(F.col("__outcome") == "ok", F.col("__body")).alias("body"),
    )


def lookup_in_rounds(keys: DataFrame, service, policy: RetryPolicy = RetryPolicy(),
                     state_dir: str | None = None) -> DataFrame:
    """Run attempt ``n`` for every unsettled key in round ``n`` until all settle.

    The answers of a round are written share by share, as the service deals its keys,
    and both the settled and the pending keys are read from them.  A lost task asks again for
    its part of one share, and with the same ``state_dir`` a restart asks only for what no
    finished write holds.  The service pauses once between rounds.
    Columns: inchikey, status, attempts, body, settled_round.
    """
    spark = keys.sparkSession
    state_dir = state_dir or scratch_path(spark, "lookup-rounds")
    pending = kept_table(keys.select("inchikey").distinct(), scratch_path(spark, "pending"))
    settled = spark.createDataFrame([], T.StructType([*OUTCOME_SCHEMA.fields, T.StructField("settled_round", T.IntegerType())]))
    for n in range(1, policy.max_attempts + 1):
        folder = f"{state_dir}/round-{n}"
        kept = complete_batches(spark, folder)
        missing = pending
        if kept:
            missing = kept_table(pending.join(spark.read.parquet(*kept), "inchikey", "left_anti"), scratch_path(spark, "missing"))
        if not missing.isEmpty():
            if n > 1:
                service.wait(policy.pause_seconds)
            for share in service.shares(missing):
                batch = f"{folder}/batch-{uuid.uuid4().hex[:12]}"
                _with_outcome(service.attempt(share, n), policy).write.parquet(batch)
                kept.append(batch)
        rated = spark.read.parquet(*kept).join(pending, "inchikey", "left_semi")
        again = (F.col("outcome") == "retry") & F.lit(n < policy.max_attempts)
        settled = settled.unionByName(
            rated.where(~again).select(
                "inchikey",
                final_status(F.col("outcome")).alias("status"),
                F.lit(n).cast("int").alias("attempts"),
                F.when(F.col("outcome") == "ok", F.col("body")).alias("body"),
                F.lit(n).cast("int").alias("settled_round"),
            )
        )
        pending = kept_table(rated.where(again).select("inchikey"), scratch_path(spark, "pending"))
        if pending.isEmpty():
            break
    return settled


def lookup_entities(keys: DataFrame, service, policy: RetryPolicy = RetryPolicy(), state_dir: str | None = None) -> DataFrame:
    """Final outcome of each distinct key: (inchikey, status, attempts, body); see ``lookup_in_rounds`` for ``state_dir``."""
    if isinstance(service, RecordedService):
        return lookup_outcomes_recorded(keys, service, policy)
    return lookup_in_rounds(keys, service, policy, state_dir).drop("settled_round")


def attempt_log(outcomes: DataFrame, service: RecordedService) -> DataFrame:
    """Every request made per key: (inchikey, attempt, outcome, http_status).

    Attempts before the last are 'retry'; the last is 'ok', 'not_found' or
    'gave_up'.  Recorded attempts after a settled one were never sent.
    """
    made = outcomes.select(
        "inchikey", "status", "attempts", F.explode(F.sequence(F.lit(1), F.col("attempts"))).alias("attempt")
    )
    answers = service.answers().select("inchikey", "attempt", "http_status")
    logged = made.join(answers, ["inchikey", "attempt"], "left")
    outcome = F.when(F.col("attempt") < F.col("attempts"), F.lit("retry")).otherwise(
        F.when(F.col("status") == "failed", F.lit("gave_up")).otherwise(F.col("status"))
    )
    return logged.select(
        "inchikey", F.col("attempt").cast("int").alias("attempt"), outcome.alias("outcome"),
        F.col("http_status").cast("int").alias("http_status"),
    )


def lookup_cost(outcomes: DataFrame, policy: RetryPolicy = RetryPolicy()) -> DataFrame:
    """Keys, requests and pause seconds per final status (every status present)."""
    statuses = outcomes.sparkSession.createDataFrame([("ok",), ("not_found",), ("failed",)], "status string")
    agg = outcomes.groupBy("status").agg(
        F.count(F.lit(1)).alias("keys"),
        F.sum("attempts").alias("attempts"),
        F.sum(F.col("attempts") - 1).alias("__waits"),
    )
    out = statuses.join(agg, "status", "left")
    return out.select(
        "status",
        F.coalesce(F.col("keys"), F.lit(0)).cast("bigint").alias("keys"),
        F.coalesce(F.col("attempts"), F.lit(0)).cast("bigint").alias("attempts"),
        (F.coalesce(F.col("__waits"), F.lit(0)) * F.lit(policy.pause_seconds)).cast("bigint").alias("pause_seconds"),
    )


def validate_responses(exchanges: DataFrame) -> DataFrame:
    """Classify each recorded exchange by what it can yield.

    kind: no_response, not_found, http_error, not_json, empty, partial or
    full; duplicate_attempt marks a (key, attempt) recorded more than once.
    """
    from pyspark.sql import Window

    from triplewise.functions.json_fields import json_alternative_parents, json_direct_parent

    exchanges = with_json_validity(exchanges, "body", "__valid")
    status = F.col("http_status")
    valid = F.col("__valid")
    d = json_direct_parent(F.col("body"))
    a = json_alternative_parents(F.col("body"))
    kind = (
        F.when(status.isNull(), "no_response")
        .when(status == 404, "not_found")
        .when(status != 200, "http_error")
        .when(~valid, "not_json")
        .when(d.isNull() & a.isNull(), "empty")
        .when(d.isNull() | a.isNull(), "partial")
        .otherwise("full")
    )
    dup = F.count(F.lit(1)).over(Window.partitionBy("inchikey", "attempt")) > 1
    return exchanges.select(
        F.col("exchange_id").cast("bigint").alias("exchange_id"), "inchikey", kind.alias("kind"),
        dup.alias("duplicate_attempt"),
    )
