"""Model calls as Spark jobs: embeddings, batch generation and tokenisation over Arrow batches.

Models are passed as zero-argument factories. Each Python worker builds its model once
(on the first batch of a task) and reuses it for every batch, never per row.
"""

from __future__ import annotations

import concurrent.futures as cf
import hashlib
import json
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import StorageLevel, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from ..session import ship_package
from ..sources.run_log import new_run, read_or_none
from .joins import keep as persisted, small_side

_CACHE: dict[str, object] = {}
MAX_BROADCAST_VECTORS = 50_000
#: Prompts whose answers are written together.
ROUND_PROMPTS = 50_000


def _cached(factory: Callable[[], object]):
    """The model built by ``factory`` in this worker process, built on first use."""
    key = hashlib.sha1(cloudpickle.dumps(factory)).hexdigest()
    model = _CACHE.get(key)
    if model is None:
        model = factory()
        _CACHE[key] = model
    return model


def embed_column(text: Column, encoder_factory: Callable[[], object]) -> Column:
    """``array<float>`` embedding of a text column; the encoder is built once per worker."""

    @pandas_udf("array<float>")
    def _embed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = _cached(encoder_factory)
        for texts in batches:
            vecs = encoder.encode(texts.fillna("").tolist())
            yield pd.Series(list(vecs))

    return _embed(text)


def embed_text(df: DataFrame, column: str, encoder_factory, out: str = "embedding") -> DataFrame:
    """Add ``out`` with the embedding of ``column``."""
    ship_package(df.sparkSession)
    return df.withColumn(out, embed_column(F.col(column), encoder_factory))


def embed_distinct(df: DataFrame, column: str, encoder_factory, out: str = "embedding") -> DataFrame:
    """Like :func:`embed_text`, but each distinct text is encoded once and joined back.

    Texts are keyed by md5; repeated texts (one text under many ids) cost one encoder call.
    The vectors are computed once; when at most ``MAX_BROADCAST_VECTORS`` distinct texts exist
    they are broadcast, so a text shared by a large share of rows creates no skewed shuffle.
    Beyond that a shuffle join is used (adaptive skew-join handling splits hot keys).
    """
    keyed = df.withColumn("_tk", F.md5(F.coalesce(F.col(column), F.lit(""))))
    distinct = keyed.select("_tk", column).dropDuplicates(["_tk"])
    vectors = embed_text(distinct, column, encoder_factory, out).select("_tk", out)
    return keyed.join(small_side(vectors, max_rows=MAX_BROADCAST_VECTORS), "_tk").drop("_tk")


def batch_generate(df: DataFrame, prompt: str, generator_factory: Callable[[], Callable[..., str]],
                   keep: tuple[str, ...] = (), timeout_s: float = 120.0, concurrency: int = 1,
                   **params) -> DataFrame:
    """Call the generator once per prompt: ``response`` (stripped, '' when empty) and ``error``.

    A call that raises or runs past ``timeout_s`` gives a null response and an error text
    starting with 'ERROR: '; the other rows are unaffected and the job continues. Up to
    ``concurrency`` calls per task are in flight at once (for latency-bound model servers);
    each call gets its own timeout. Callers that reuse the answers should write them out
    once (a retried task calls the model again).
    """
    ship_package(df.sparkSession)
    out_cols = list(keep)
    schema = ", ".join([f"`{c}` {df.schema[c].dataType.simpleString()}" for c in out_cols]
                       + ["response string", "error string"])
    width = max(1, int(concurrency))

    def _generate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        gen = _cached(generator_factory)
        pool = cf.ThreadPoolExecutor(max_workers=width)
        try:
            for pdf in batches:
                prompts = pdf[prompt].tolist()
                responses, errors = [None] * len(prompts), [None] * len(prompts)
                for start in range(0, len(prompts), width):
                    group = range(start, min(start + width, len(prompts)))
                    futures = {i: pool.submit(gen, prompts[i], **params) for i in group}
                    deadline = time.monotonic() + timeout_s
                    stuck = False
                    for i, fut in futures.items():
                        try:
                            answer = fut.result(timeout=max(0.0, deadline - time.monotonic()))
                            responses[i] = (answer or "").strip()
                        except cf.TimeoutError:
                            errors[i] = f"ERROR: timed out after {timeout_s:g} s"
                            stuck = True
                        except Exception as exc:
                            errors[i] = f"ERROR: {exc}"
                    if stuck:
                        # Abandon threads still blocked in a call; later calls get fresh ones.
                        pool.shutdown(wait=False, cancel_futures=True)
                        pool = cf.ThreadPoolExecutor(max_workers=width)
                res = pdf[out_cols].copy() if out_cols else pd.DataFrame(index=pdf.index)
                res["response"] = responses
                res["error"] = errors
                yield res
        finally:
            pool.shutdown(wait=False)

    return df.select(*dict.fromkeys([*out_cols, prompt])).mapInPandas(_generate, schema)


def generate_stored(df: DataFrame, prompt: str, generator_factory: Callable[[], Callable[..., str]], store: str,
                    round_prompts: int = ROUND_PROMPTS, timeout_s: float = 120.0, concurrency: int = 1,
                    **params) -> DataFrame:
    """Like :func:`batch_generate`, but answers are kept under ``store`` and never asked for again.

    Each distinct prompt is asked once, in rounds of about ``round_prompts`` prompts whose answers are
    written before the next round begins. A job that was stopped thus goes on with the prompts that
    are still open, and later jobs reuse all answers to the same prompt and ``params``. Failed calls are kept out of the answers: the next job tries them again.
    Returns the columns of ``df`` with ``response`` and ``error``; a null prompt counts as empty.
    """
    spark = df.sparkSession
    settings = json.dumps(params, sort_keys=True, default=str)
    text = F.coalesce(F.col(prompt), F.lit(""))
    key = F.sha2(F.concat(F.lit(settings + "\n"), text), 256).alias("_key")

    columns = "_key string, response string, error string, run string"
    found = read_or_none(spark, store, columns)
    prompts = df.select(key, text.alias("_prompt")).dropDuplicates(["_key"])
    if found is not None:
        prompts = prompts.join(found.where("error IS NULL").select("_key"), "_key", "left_anti")
    prompts = persisted(prompts, StorageLevel.DISK_ONLY)
    rounds, run = -(-prompts.count() // round_prompts), new_run()
    for i in range(rounds):
        part = prompts.where(F.pmod(F.xxhash64("_key"), F.lit(rounds)) == i)
        (batch_generate(part, "_prompt", generator_factory, keep=("_key",), timeout_s=timeout_s, concurrency=concurrency, **params)
         .withColumn("run", F.lit(run)).write.mode("append").partitionBy("run").parquet(store))
    found = read_or_none(spark, store, columns)
    if found is None:
        return df.select("*", F.lit(None).cast("string").alias("response"), F.lit(None).cast("string").alias("error"))
    usable = found.where(F.col("error").isNull() | (F.col("run") == run)).drop("run").dropDuplicates(["_key"])
    return df.select("*", key).join(usable, "_key", "left").drop("_key")


def tokenize_column(text: Column, tokenizer_factory) -> Column:
    """Full tokenisation of a text column as ``array<int>``."""

    @pandas_udf("array<int>")
    def _tok(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tok = _cached(tokenizer_factory)
        for texts in batches:
            yield pd.Series([tok.encode(t or "") for t in texts.tolist()])

    return _tok(text)


def token_count(text: Column, tokenizer_factory) -> Column:
    """Number of tokens of a whole text; only the number leaves the Python worker."""

    @pandas_udf("bigint")
    def _count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tok = _cached(tokenizer_factory)
        for texts in batches:
            yield pd.Series([len(tok.encode(t or "")) for t in texts.tolist()], dtype="int64")

    return _count(text)


def tokenize_examples(df: DataFrame, tokenizer_factory, max_tokens: int = 2048, text: str = "text",
                      keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Tokens cut to the context length: ``tokens``, ``n_tokens`` and ``truncated``."""
    ship_package(df.sparkSession)
    full = df.select(*keep, tokenize_column(F.col(text), tokenizer_factory).alias("_all"))
    return full.select(*keep, F.slice("_all", 1, max_tokens).alias("tokens"),
                       F.least(F.size("_all"), F.lit(max_tokens)).cast("int").alias("n_tokens"),
                       (F.size("_all") > max_tokens).alias("truncated"))
