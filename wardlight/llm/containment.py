"""An exact set-containment join with prefix, length and positional filters (based on Xiao, Wang, Lin and Yu, 2008)."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.llm.corpus import broadcast_if_small
from wardlight.scratch import Scratch, stored


def _sort_tokens_by_frequency(
    tokens: DataFrame, id_col: str, frequencies: DataFrame
) -> DataFrame:
    return (
        tokens.join(frequencies, "token")
        .groupBy(id_col)
        .agg(
            F.expr(
                f"sort_array(collect_list(struct(frequency, token))).token AS {id_col}_tokens"
            )
        )
        .withColumn(f"{id_col}_size", F.size(f"{id_col}_tokens"))
    )


def containment_join(
    blocks: DataFrame, templates: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return ``block``, ``template`` and ``containment`` for blocks with at least `threshold` of a template's tokens.

    Each input has a unique ``block`` or ``template`` key and a ``tokens`` array, treated as a set. Exact duplicate
    block rows are allowed. Empty sets never match.

    Tokens are sorted by ascending block frequency. A match that may omit k template tokens must include one of the
    first k + 1, so only that prefix is indexed and frequent tokens generate no candidates. Blocks are restricted to
    the template vocabulary, which bounds their size. Every step is an equi-join or an aggregation.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    min_overlap = f"int((template_size * {threshold.numerator}L + {threshold.denominator - 1}) div {threshold.denominator})"
    # explode_outer stops the optimizer from recomputing the tokens just to filter out empty arrays.
    token = F.explode_outer(F.array_distinct("tokens")).alias("token")
    with Scratch(blocks.sparkSession) as scratch:
        template_tokens = scratch.stored(templates.select("template", token).dropna())
        vocabulary = scratch.stored(template_tokens.select("token").distinct())
        block_tokens = scratch.stored(
            blocks.select("block", token).join(vocabulary, "token", "semi")
        )
        frequencies = scratch.stored(
            block_tokens.select("token")
            .union(vocabulary)
            .groupBy("token")
            .agg((F.count("*") - 1).alias("frequency"))
        )

        template_sets = scratch.stored(
            _sort_tokens_by_frequency(
                template_tokens, "template", frequencies
            ).withColumn("needed", F.expr(min_overlap))
        )
        prefix_index = template_sets.selectExpr(
            "template",
            "template_size",
            "needed",
            "posexplode(slice(template_tokens, 1, template_size - needed + 1)) AS (template_place, token)",
        )
        # Most blocks contain no indexed token, so prune them before sorting.
        candidate_blocks = scratch.stored(
            block_tokens.join(prefix_index, "token", "semi").select("block").distinct()
        )
        candidate_tokens = block_tokens.join(
            broadcast_if_small(candidate_blocks), "block", "semi"
        ).distinct()
        block_sets = scratch.stored(
            _sort_tokens_by_frequency(candidate_tokens, "block", frequencies)
        )

        length_filter = "block_size >= needed"
        prefix_filter = "block_place <= block_size - needed"
        positional_filter = "shared + least(block_size - block_place, template_size - template_place) - 1 >= needed"
        candidate_pairs = (
            block_sets.selectExpr(
                "block",
                "block_size",
                "posexplode(block_tokens) AS (block_place, token)",
            )
            .join(prefix_index, "token")
            .filter(f"{length_filter} AND {prefix_filter}")
            .groupBy("block", "block_size", "template", "template_size", "needed")
            .agg(
                F.count("*").alias("shared"),
                *(
                    F.max(name).alias(name)
                    for name in ("block_place", "template_place")
                ),
            )
            .filter(positional_filter)
            .select("block", "template")
        )
        return stored(
            candidate_pairs.join(block_sets, "block")
            .join(template_sets, "template")
            .withColumn(
                "shared", F.size(F.array_intersect("block_tokens", "template_tokens"))
            )
            .filter("shared >= needed")
            .selectExpr("block", "template", "shared / template_size AS containment")
        )
