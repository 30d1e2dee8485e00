"""Review preparation: cap, clean, label, union, and render instruction examples."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import text as T
from ..functions.hashing import seeded_index
from ..functions.layouts import DEFAULT_SYSTEM, compile_template, fill_pieces, format_example, template_pieces
from ..functions.reports import REPORTS, ReportInputs, brief_report
from .joins import small_side
from .ranking import SINGLE_KEY_ROWS, find_cuts

#: Up to so many templates are part of the plan itself; more are joined as a table of text pieces.
PLANNED_TEMPLATES = 100


def drop_null_text(df: DataFrame, column: str = "text") -> DataFrame:
    """Drop rows whose text is null; empty strings stay."""
    return df.filter(F.col(column).isNotNull())


def clean_reviews(df: DataFrame, column: str = "text") -> DataFrame:
    """Drop null text and normalise it (trim U+0020 at both ends, lower-case)."""
    return drop_null_text(df, column).withColumn(column, T.normalize_text(column))


def label_reviews(df: DataFrame, text: str = "text", rating: str = "rating",
                  overall: str = "overall") -> DataFrame:
    """Add ``topic`` (keyword rules on cleaned text) and ``sentiment`` (from the star rating)."""
    r = T.effective_rating(rating, overall) if overall in df.columns else F.col(rating)
    return df.withColumn("topic", T.detect_topic(text)).withColumn("sentiment", T.rating_sentiment(r))


def cap_per_category(df: DataFrame, n: int = 10000, order_by: str = "review_id",
                     group: str = "category", single_key_rows: int = SINGLE_KEY_ROWS) -> DataFrame:
    """Keep the first ``n`` rows per group in ``order_by`` order; every other column is kept.

    :func:`~.ranking.find_cuts` finds the last key that is kept per group, by counting ranges of keys.
    Rows below it pass a filter against that small table, so texts are never shuffled. Rows with
    equal keys are copies; those at the cut-off are emitted from one representative.
    """
    keyed = df.withColumn("_k", F.struct(order_by))
    cuts = small_side(find_cuts(keyed.select(F.col(group).alias("_g"), "_k"), n, single_key_rows))
    if cuts.isEmpty():
        return df  # no group has more than n rows: everything is kept
    joined = keyed.join(cuts, F.col(group).eqNullSafe(F.col("_g")), "left")
    below = joined.filter(F.col("_cut").isNull() | (F.col("_k") < F.col("_cut")))
    at_cut = (joined.filter(F.col("_k") == F.col("_cut")).dropDuplicates([group, order_by])
              .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_fits").cast("int")))).drop("_copy"))
    return below.unionByName(at_cut).drop("_k", "_g", "_cut", "_fits")


def generation_inputs(df: DataFrame, key: str = "review_id", keep: Sequence[str] = ()) -> DataFrame:
    """Per-review rendering inputs from cleaned, topic-labelled reviews.

    stars: rating unless null or 0, else overall, truncated; 3 when nothing is left.
    category defaults to 'General', topic to 'Unknown'; context and quote are snippets.
    """
    overall = F.col("overall") if "overall" in df.columns else F.lit(None).cast("double")
    text = F.coalesce(F.col("text"), F.lit(""))
    return df.select(
        F.col(key), *keep,
        T.whole_stars(F.col("rating"), overall).alias("stars"),
        F.coalesce(F.col("category"), F.lit("General")).alias("category"),
        F.coalesce(F.col("topic"), F.lit("Unknown")).alias("topic"),
        T.context_snippet(text).alias("context"),
        T.quote_snippet(text).alias("quote"),
    )


@dataclass(frozen=True)
class Template:
    template_id: int
    task_type: str
    instruction: str


def load_templates(templates: DataFrame) -> list[Template]:
    """Collect the template table, sorted by template_id. Templates are written by people: they fit the driver."""
    rows = templates.select("template_id", "task_type", "instruction").orderBy("template_id").collect()
    if not rows:
        raise ValueError("no instruction templates")
    return [Template(int(r.template_id), r.task_type, r.instruction) for r in rows]


def template_index(key, templates: Sequence[Template], seed: int = 42):
    """Uniform, reproducible template position for a key (independent of everything else)."""
    return seeded_index(key, "task", len(templates), seed)


def task_assignment(df: DataFrame, templates: Sequence[Template], key: str = "review_id",
                    seed: int = 42) -> DataFrame:
    """One template per key: ``template_id`` and ``task_type``."""
    if len(templates) > PLANNED_TEMPLATES:
        return _with_template(df, templates, key, seed).drop("_pieces")
    idx = template_index(F.col(key), templates, seed)
    tid = _case(idx, [F.lit(t.template_id) for t in templates])
    ttype = _case(idx, [F.lit(t.task_type) for t in templates])
    return df.withColumn("template_id", tid.cast("bigint")).withColumn("task_type", ttype)


def _with_template(df: DataFrame, templates: Sequence[Template], key: str, seed: int) -> DataFrame:
    """Join each row's template by its position: ``template_id``, ``task_type`` and the ``_pieces`` of its text."""
    table = df.sparkSession.createDataFrame(
        [(i, t.template_id, t.task_type, template_pieces(t.instruction)) for i, t in enumerate(templates)],
        "_position int, template_id bigint, task_type string, _pieces array<string>")
    placed = df.withColumn("_position", template_index(F.col(key), templates, seed).cast("int"))
    return placed.join(F.broadcast(table), "_position", "left").drop("_position")


def _case(idx, values):
    expr = F.when(idx == 0, values[0])
    for i, v in enumerate(values[1:], start=1):
        expr = expr.when(idx == i, v)
    return expr


def generate_examples(inputs: DataFrame, templates: Sequence[Template], key: str = "review_id",
                      seed: int = 42, system: str = DEFAULT_SYSTEM, keep: Sequence[str] = ()) -> DataFrame:
    """Render one instruction example per input row (output of :func:`generation_inputs`).

    The template (and so the task) is drawn uniformly per key; its instruction is filled in a
    single pass; the response is the task's report. Everything is a native expression: the
    instruction is a CASE over compiled templates and the report a CASE over task types, each
    report expression built once however many templates share its task. Many templates are joined
    as a table instead, as a plan of thousands of cases can't be compiled.
    """
    spark = inputs.sparkSession
    if len(templates) > PLANNED_TEMPLATES:
        carried = list(dict.fromkeys([key, *keep, "category", "topic", "quote", "stars", "context"]))
        staged = _with_template(inputs.select(*carried), templates, key, seed)
        used = [t for t in dict.fromkeys(t.task_type for t in templates) if t in REPORTS]
        instruction = fill_pieces("_pieces", "context", "category")
        return staged.select(F.col(key), *keep, "template_id", "task_type",
                             format_example(system, instruction, _report(used, _report_inputs(key, seed))).alias("text"))
    cache_key = (spark.sparkContext.applicationId, tuple(templates), key, seed, system)
    exprs = _RENDER_CACHE.get(cache_key)
    if exprs is None:
        exprs = _render_expressions(templates, key, seed, system)
        if len(_RENDER_CACHE) > 32:
            _RENDER_CACHE.clear()
        _RENDER_CACHE[cache_key] = exprs
    template_id, task, instruction, report = exprs
    carried = list(dict.fromkeys([*keep, "category", "topic", "quote", "stars"]))
    staged = inputs.select(F.col(key), *carried, template_id.alias("template_id"), task.alias("task_type"),
                           instruction.alias("_instruction"))
    return staged.select(F.col(key), *keep, "template_id", "task_type",
                         format_example(system, F.col("_instruction"), report).alias("text"))


# Built rendering expressions, reused by later jobs of the same application. They refer to
# columns by name only, so they are valid for any frame with the generation-input columns.
_RENDER_CACHE: dict = {}


def _report_inputs(key: str, seed: int) -> ReportInputs:
    return ReportInputs(key=F.col(key), category=F.col("category"), topic=F.col("topic"),
                        quote=F.col("quote"), stars=F.col("stars"), seed=seed)


def _report(known: Sequence[str], inp: ReportInputs):
    """The report of each row's ``task_type``; a type without one of its own gets the brief."""
    report = brief_report(inp)
    for task_type in known:
        report = F.when(F.col("task_type") == F.lit(task_type), REPORTS[task_type](inp)).otherwise(report)
    return report


def _render_expressions(templates: Sequence[Template], key: str, seed: int, system: str):
    idx = template_index(F.col(key), templates, seed)
    task_types = list(dict.fromkeys(t.task_type for t in templates))
    instruction = _case(idx, [compile_template(t.instruction, F.col("context"), F.col("category"))
                              for t in templates])
    task = _case(idx, [F.lit(t.task_type) for t in templates])
    report = _report([t for t in task_types if t in REPORTS], _report_inputs(key, seed))
    template_id = _case(idx, [F.lit(t.template_id) for t in templates]).cast("bigint")
    return template_id, task, instruction, report
