"""Source mixing to target weights using pivotal sampling in Spark SQL.

A source's target gives each of its documents the same fractional number of copies. Rounding those independently would
give an error that grows with the square root of the source's size. The pivotal method (Deville and Tillé, 1998) instead
pairs two fractions and randomly transfers mass (words) between them, preserving both expectations, until one is 0 or 1.
The other is paired again, so any group reduces to a single fraction. This runs as a tree aggregation in which each node
passes only that residual fraction to its parent.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr, get, inline, lit, struct

from isobarn.functions import exprs
from isobarn.llm.documents import deduplicate_by_id, normalize_whitespace, split_words
from isobarn.llm.scratch import ScratchDir
from isobarn.operators.joins import join_lookup
from isobarn.session import checkpoint

_SINGLE_LINE_TEXT = rf"replace(coalesce({normalize_whitespace('text')}, ''), '\n', ' ')"

# `held` and `next` each have a `mass` of between 0 and `size` words. A step transfers as much as possible in one
# direction, so one of them reaches a bound. Each direction's probability is inversely proportional to its amount.
_GAIN = "least(state.held.size - state.held.mass, next.mass)"
_LOSS = "least(state.held.mass, next.size - next.mass)"
_RANKED_PAIR = f"if(next.draw * ({_GAIN} + {_LOSS}) < {_LOSS}, array(state.held, next), array(next, state.held))"
_COMBINED_MASS = "state.held.mass + next.mass"
_WITH_MASS = (
    "named_struct('draw', 0D, 'doc_id', {0}.doc_id, 'size', {0}.size, 'mass', {1})"
)
_PIVOTAL_STEP = f"""transform(array({_RANKED_PAIR}), pair -> if(
    {_COMBINED_MASS} >= pair[0].size,
    named_struct(
        'held', {_WITH_MASS.format("pair[1]", f"{_COMBINED_MASS} - pair[0].size")},
        'raised', array_append(state.raised, pair[0].doc_id)),
    named_struct('held', {_WITH_MASS.format("pair[0]", _COMBINED_MASS)}, 'raised', state.raised)))[0]"""
_NODE_AGGREGATE = f"""aggregate(
    slice(entrants, 2, size(entrants)),
    named_struct('held', entrants[0], 'raised', slice(entrants.doc_id, 1, 0)),
    (state, next) -> {_PIVOTAL_STEP})"""


class MixConfig(NamedTuple):
    """Source weights and size limits for a mix.

    `weights` is either a dict keyed by source, where missing sources get zero weight, or a sequence that is cycled over
    the sources in code point order, nulls last. The weights divide a budget of `total` times the corpus word count.
    Each source is capped at `most_epochs` epochs; any shortfall is redistributed among the other sources by weight.
    """

    weights: dict[str | None, float] | tuple[float, ...]
    total: float = 1.0
    most_epochs: float = 2.0


def plan_mix(
    docs: DataFrame, config: MixConfig, seed: int = 0, fan_in: int = 64
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    Returns one row per document: doc_id, source, size (word count), source_size, target (the source's target word
    count) and copies.

    `copies` is the source's sampling rate, rounded up or down. Each source's final fraction is rounded to the nearest
    integer, so a source misses its target by at most half a document. The result depends on the seed, but not on the
    partitioning. Each node of the aggregation tree has about `fan_in` children, regardless of source size.

    A null source is treated as a separate source. Texts that are null or have no words get size 0 and no copies. For
    null and duplicate ids, see `deduplicate_by_id`.
    """
    if fan_in < 2:
        raise ValueError("the nodes of the tree need at least two children")
    docs = deduplicate_by_id(docs.select("doc_id", "source", "text"))
    size_expr = f"CAST(size({split_words(_SINGLE_LINE_TEXT)}) AS BIGINT) AS size"
    with ScratchDir(docs.sparkSession) as scratch:
        doc_sizes = scratch.keep(docs.selectExpr("doc_id", "source", size_expr))
        sources = doc_sizes.groupBy("source").agg(
            *exprs("sum(size) AS source_size", "count(*) AS documents")
        )
        sources = scratch.keep(
            _with_targets(scratch.keep(_with_weights(sources, config)), config)
        )
        doc_rates = join_lookup(doc_sizes, sources, ["source"]).selectExpr(
            "*", "if(size > 0, target / source_size, 0) AS rate"
        )

        max_source_docs = sources.selectExpr("coalesce(max(documents), 0)").first()[0]
        rounded_up = _sample_round_up_ids(
            doc_rates, max_source_docs, seed, fan_in, scratch
        ).selectExpr("doc_id", "1 AS extra")
        copies_expr = "CAST(floor(rate) + coalesce(extra, 0) AS INT) AS copies"
        plan = doc_rates.join(rounded_up, "doc_id", "left")
        return checkpoint(
            plan.selectExpr(
                "doc_id", "source", "size", "source_size", "target", copies_expr
            )
        )


def mix_sources(docs: DataFrame, config: MixConfig, seed: int = 0) -> DataFrame:
    """Resample the documents to the copy counts computed by `plan_mix`, keeping all columns."""
    docs = deduplicate_by_id(docs)
    copy_counts = (
        plan_mix(docs, config, seed).filter("copies > 0").select("doc_id", "copies")
    )
    sampled = docs.select("doc_id", struct("*").alias("row")).join(
        copy_counts.hint("shuffle_hash"), "doc_id"
    )
    return sampled.selectExpr("inline(array_repeat(row, copies))")


def _with_weights(sources: DataFrame, config: MixConfig) -> DataFrame:
    is_mapping = isinstance(config.weights, dict)
    weights = [
        float(weight)
        for weight in (config.weights.values() if is_mapping else config.weights)
    ]
    if not weights or min(*weights, config.total, config.most_epochs) < 0:
        raise ValueError(
            "a recipe needs weights, and none of its numbers can be negative"
        )
    if is_mapping:
        entries = (
            struct(lit(name).cast("string"), lit(value))
            for name, value in zip(config.weights, weights)
        )
        source_weights = (
            sources.sparkSession.range(1)
            .select(inline(array(*entries)))
            .toDF("source", "weight")
        )
        return join_lookup(sources, source_weights, ["source"]).fillna(0.0, "weight")
    weight_index = expr(
        f"(row_number() OVER (ORDER BY source NULLS LAST) - 1) % {len(weights)}"
    )
    return sources.withColumn("weight", get(lit(weights), weight_index))


def _with_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate target word counts by water-filling: every source gets the same words per unit weight, up to its cap.

    Sources reach their caps in order of cap / weight. Assuming that exactly the sources before a given one are capped
    gives a lower bound on the level, which is tight at the true cutoff, so the level is the maximum of those bounds.
    The unpartitioned windows process only one row per source.
    """
    order_by = "ORDER BY try_divide(cap, weight) NULLS LAST, source"
    capped_words = f"coalesce(sum(cap) OVER ({order_by} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)"
    uncapped_weight = "sum(weight) OVER (ORDER BY try_divide(cap, weight) DESC NULLS FIRST, source DESC)"
    level_expr = f"try_divide({float(config.total)!r}D * sum(source_size) OVER () - {capped_words}, {uncapped_weight})"
    return (
        sources.selectExpr("*", f"{float(config.most_epochs)!r}D * source_size AS cap")
        .selectExpr("*", f"{level_expr} AS level")
        .selectExpr(
            "*", "if(weight > 0, least(cap, weight * max(level) OVER ()), 0) AS target"
        )
        .select("source", "source_size", "documents", "target")
    )


def _sample_round_up_ids(
    doc_rates: DataFrame,
    max_source_docs: int,
    seed: int,
    fan_in: int,
    scratch: ScratchDir,
) -> DataFrame:
    """Return the ids of the documents whose fractional copy count is rounded up."""
    fractions = doc_rates.filter("rate > floor(rate)").selectExpr(
        "source",
        f"pmod(xxhash64(doc_id, {seed}L), documents) AS node",
        "doc_id",
        "size",
        "rate % 1 * size AS mass",
    )
    rounded_up = doc_rates.select("doc_id").limit(0)
    level = 0
    while fan_in**level < max_source_docs:
        level += 1
        draw_expr = f"shiftrightunsigned(xxhash64(doc_id, {seed}L, {level}), 11) / {2.0**53}D AS draw"
        node_inputs = (
            fractions.selectExpr("*", draw_expr)
            .groupBy("source", expr(f"node DIV {fan_in} AS node"))
            .agg(
                *exprs(
                    "sort_array(collect_list(struct(doc_id, struct(draw, doc_id, size, mass) AS it))) AS met"
                )
            )
            .selectExpr("source", "node", "met.it AS entrants")
        )
        nodes = scratch.keep(
            node_inputs.selectExpr("source", "node", f"{_NODE_AGGREGATE} AS outcome")
        )
        rounded_up = rounded_up.union(nodes.selectExpr("explode(outcome.raised)"))
        fractions = nodes.select("source", "node", "outcome.held.*").drop("draw")
    return rounded_up.union(fractions.filter("2 * mass >= size").select("doc_id"))
