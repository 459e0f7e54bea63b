"""Source mixing to target weights by pivotal sampling (dependent rounding), in native Spark expressions.

A source sampled at a rate of 1.4 contributes every document once, and a second time with probability 0.4.
Independent draws would miss the target due to sampling variance. The pivotal method (Deville and Tillé, "Unequal
probability sampling without replacement through a splitting method", 1998) instead pairs two undecided documents and
randomly shifts expected word count from one to the other until one is fully selected or rejected. This preserves both
the pair's total and each document's inclusion probability. The undecided document (the residual) is paired with the
next one, and each small group's final residual moves up a reduction tree, so no task has to process a whole source.
"""

import itertools
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrogauge.llm.documents import join_on_key, with_row_key, text_or_empty
from metrogauge.operators.ordered import scan, sum_before
from metrogauge.operators.skew import lookup_join
from metrogauge.session import materialize

_WORD = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class Mixture:
    """Sampling configuration for mixing sources. Sizes are word counts."""

    # A mapping by source (0 if unlisted), or a list cycled over the sources in code point order, nulls last.
    weights: Mapping[str | None, float] | Sequence[float]
    # Target output size, as a multiple of the corpus size.
    budget: float = 1.0
    # Cap on each source's output, as a multiple of its size. The excess is redistributed to other sources by weight.
    max_epochs: float = 4.0
    seed: int = 0
    # Mean number of documents or residuals per node of the reduction tree.
    fan_in: int = 64

    def __post_init__(self) -> None:
        weights = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if (
            not weights
            or min(*weights, self.budget, self.max_epochs) < 0
            or self.fan_in < 2
        ):
            raise ValueError(
                "A mixture needs weights, no negative number and a fan-in of at least 2."
            )


def plan_mixture(
    docs: DataFrame,
    mixture: Mixture,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Return ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, ``copies`` and ``source`` for each row.

    ``taken`` is ``copies`` times ``size``, and ``copies`` is the source's sampling rate rounded up or down. The root
    residual is rounded to the nearest whole copy, so a source misses its ``target`` by at most half a document. The
    result is deterministic for a given input and seed.

    Null is treated as a regular source. Null or blank text has size 0 and is never sampled; long texts are never
    truncated. Rows with null or duplicate ids are separate documents. Other columns are ignored, and empty input
    returns no rows.
    """
    keyed_docs = with_row_key(docs.select(id_col, text_col, source_col), id_col)
    _, doc_rates, rounded_up = _plan_sampling(
        _with_source(keyed_docs, source_col), mixture, text_col
    )
    plan = doc_rates.join(rounded_up.hint("merge"), "key", "left")
    return plan.withColumn(
        "copies", F.expr("floor(rate) + coalesce(extra, 0)")
    ).selectExpr(
        "key.id AS doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "copies",
        "source.name AS source",
    )


def mix_sources(
    docs: DataFrame,
    mixture: Mixture,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Return each row as many times as ``plan_mixture`` specifies, with all columns unchanged.

    The number of whole copies depends only on the source, so only rounded-up keys need joining back to the documents.
    """
    keyed_docs = _with_source(with_row_key(docs, id_col), source_col)
    sources, _, rounded_up = _plan_sampling(keyed_docs, mixture, text_col)
    base_copies = sources.filter("source_size > 0").selectExpr(
        "source", "floor(target / source_size) AS whole"
    )
    nonblank_docs = lookup_join(
        keyed_docs.filter(F.col("row")[text_col].rlike(_WORD)),
        base_copies,
        ["source"],
        ["key"],
    )
    replicate_expr = "explode(array_repeat(true, int(whole + coalesce(extra, 0))))"
    return (
        join_on_key(nonblank_docs, rounded_up, "left")
        .selectExpr("row", replicate_expr)
        .select("row.*")
    )


def with_source_targets(sources: DataFrame, mixture: Mixture) -> DataFrame:
    """Add ``target`` to a DataFrame with one row per ``source`` (a struct with its ``name``) and its ``source_size``.

    Uses water-filling: every source gets the same level of words per unit of weight, up to its cap. With sources
    sorted by the level at which they reach their cap, the final level is the maximum ratio of remaining budget to
    remaining weight once all preceding sources are capped.
    """
    cap = F.col("source_size") * float(mixture.max_epochs)
    sources = materialize(
        _with_weights(sources, mixture.weights).withColumn("cap", cap)
    )
    total_size, total_weight = sources.selectExpr(
        "coalesce(sum(source_size), 0)", "coalesce(sum(weight), 0)"
    ).first()

    active_sources = sources.filter("weight > 0").withColumn(
        "fills_at", F.expr("cap / weight")
    )
    prefix_sums = {"head_caps": sum_before("cap"), "head_weight": sum_before("weight")}
    tail_budget = F.lit(float(mixture.budget) * total_size) - F.col("head_caps")
    tail_weight = F.greatest(F.lit(total_weight) - F.col("head_weight"), "weight")
    level = (
        scan(active_sources, [], ["fills_at", "source"], prefix_sums)
        .select(F.max(tail_budget / tail_weight))
        .first()[0]
    )
    return sources.withColumn(
        "target", F.least("cap", F.col("weight") * (level or 0.0))
    ).drop("weight", "cap")


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        names = [name for name in weights if name is not None]
        values = F.lit([float(weights[name]) for name in names]).cast("array<double>")
        mapped_weight = F.try_element_at(
            F.map_from_arrays(F.lit(names).cast("array<string>"), values), "source.name"
        )
        weight = F.when(F.isnull("source.name"), float(weights.get(None, 0))).otherwise(
            mapped_weight
        )
        return sources.withColumn("weight", F.coalesce(weight, F.lit(0.0)))
    ranked = scan(sources, [], ["source"], {"rank": sum_before("1")})
    index = (F.col("rank") % len(weights)).cast("int")
    return ranked.withColumn(
        "weight", F.get(F.lit([float(weight) for weight in weights]), index)
    ).drop("rank")


def _with_source(keyed_docs: DataFrame, source_col: str) -> DataFrame:
    name = F.col("row")[source_col].cast("string")
    return keyed_docs.withColumn(
        "source", F.struct(F.isnull(name).alias("unknown"), name.alias("name"))
    )


def _plan_sampling(
    keyed_docs: DataFrame, mixture: Mixture, text_col: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the source targets, the ``size`` and ``rate`` per ``key``, and the keys that get an ``extra`` copy."""
    word_count = F.regexp_count(
        text_or_empty(F.col("row")[text_col]), F.lit(_WORD)
    ).cast("bigint")
    doc_sizes = materialize(
        keyed_docs.select("key", "source", word_count.alias("size"))
    )
    sources = doc_sizes.groupBy("source").agg(
        F.expr("sum(size) AS source_size"), F.expr("count(*) AS documents")
    )
    sources = with_source_targets(materialize(sources), mixture)

    rate = F.expr("IF(size = 0, 0, target / source_size)")
    doc_rates = lookup_join(doc_sizes, sources, ["source"], ["key"]).withColumn(
        "rate", rate
    )
    max_docs_per_source = sources.selectExpr("coalesce(max(documents), 0)").first()[0]
    return (
        sources,
        doc_rates,
        _round_fractions(doc_rates, max_docs_per_source, mixture).withColumn(
            "extra", F.lit(1)
        ),
    )


def _round_fractions(
    doc_rates: DataFrame, max_docs_per_source: int, mixture: Mixture
) -> DataFrame:
    """Return the ``key`` of every document whose fractional sampling rate is rounded up."""
    seed, fan_in = mixture.seed, mixture.fan_in
    residuals = doc_rates.filter("rate > floor(rate)").selectExpr(
        "source",
        f"pmod(xxhash64({seed:d}, key), ceil(documents / {fan_in:d})) AS node",
        "struct(key, size, (rate - floor(rate)) * size AS mass) AS residual",
    )
    selected_by_level = []
    for level in itertools.count(1):
        hashed = F.expr(
            f"struct(xxhash64({seed:d}, {level}, residual.key) AS lot, residual)"
        )
        nodes = residuals.groupBy("source", "node").agg(
            F.sort_array(F.collect_list(hashed))["residual"].alias("queue")
        )
        outcome = _pivotal_sample(F.col("queue"), seed, level).alias("outcome")
        outcomes = materialize(nodes.select("source", "node", outcome))
        selected_by_level.append(outcomes.selectExpr("explode(outcome.chosen) AS key"))
        residuals = outcomes.selectExpr(
            "source", f"node DIV {fan_in:d} AS node", "outcome.residual"
        )
        if fan_in**level >= max_docs_per_source:
            break
    selected_roots = residuals.filter("2 * residual.mass >= residual.size").select(
        "residual.key"
    )
    return reduce(DataFrame.unionByName, selected_by_level, selected_roots)


def _pivotal_sample(queue: Column, seed: int, level: int) -> Column:
    """Reduce a node's documents to the selected keys (``chosen``) and one undecided ``residual``."""

    def make_state(selected_keys: Column, document: Column, mass: Column) -> Column:
        return F.struct(
            selected_keys.alias("chosen"),
            document.withField("mass", mass).alias("residual"),
        )

    def pivotal_step(acc: Column, second: Column) -> Column:
        first = acc["residual"]
        mass = first["mass"] + second["mass"]

        def transfer_mass(receiver: Column, donor: Column) -> Column:
            selected = make_state(
                F.array_append(acc["chosen"], receiver["key"]),
                donor,
                mass - receiver["size"],
            )
            return F.when(mass >= receiver["size"], selected).otherwise(
                make_state(acc["chosen"], receiver, mass)
            )

        # The first document gets its maximum or minimum feasible mass, with probabilities that preserve its expectation.
        max_mass = F.least(mass, first["size"])
        min_mass = mass - F.least(mass, second["size"])
        uniform_draw = F.shiftrightunsigned(
            F.xxhash64(F.lit(seed), F.lit(-level), second["key"]), 11
        ) / float(1 << 53)
        first_receives = uniform_draw * (max_mass - min_mass) < first["mass"] - min_mass
        return F.when(first_receives, transfer_mass(first, second)).otherwise(
            transfer_mass(second, first)
        )

    empty_keys = F.slice(queue["key"], 1, 0)
    return F.aggregate(
        F.slice(queue, 2, F.size(queue)),
        make_state(empty_keys, queue[0], queue[0]["mass"]),
        pivotal_step,
    )
